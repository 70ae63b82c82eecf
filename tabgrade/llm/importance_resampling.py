"""Quality filter by importance resampling.

Two generative models of hashed byte n-grams are counted: one over all texts,
one over texts that people marked as good. A text's weight is the logarithm of
how much likelier its least likely passage is under the good texts' model. Texts
are then drawn without replacement in proportion to their weights, by adding
Gumbel noise to the logarithm and taking the highest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .byte_ngrams import ngram_buckets, text_bytes
from .components import cut_lineage
from .word_hashes import slices

# N-grams of four bytes are too short to tell an abusive word from its harmless
# parts, and in a long passage one such word is lost among the others' noise.
NGRAM, BITS, PASSAGE = 6, 20, 20
PRIOR_COUNT = 3
LABELLED_ROWS = 50_000
_BINS_PER_UNIT, _LARGEST_KEY = 1000, 100


def labelled_sample(labels: DataFrame, rows: int = LABELLED_ROWS) -> DataFrame:
    """At most ``rows`` labelled documents, always the same: ``doc_id, good``. A
    document is good if it is marked as of quality and not as toxic. A document
    with a missing or with contradictory marks is left out."""
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    return (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL AND toxic IS NOT NULL")
            .groupBy("doc_id").agg(F.min(good).alias("good"), F.max(good).alias("also"))
            .where("good = also").select("doc_id", "good").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))


def log_ratios(docs: DataFrame, labelled: DataFrame) -> np.ndarray:
    """Per bucket, the logarithm of its count in good texts over the count that its
    share of all texts lets expect. ``PRIOR_COUNT`` more on both sides keeps rare
    n-grams from deciding. Only the 2**BITS summed counts reach the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 1 << BITS), np.int64)
        for batch in slices(batches):
            data, bounds = text_bytes(batch.column("text"))
            buckets = ngram_buckets(data, NGRAM, BITS)
            good = np.repeat(batch.column("good").fill_null(False).to_numpy(zero_copy_only=False), np.diff(bounds))
            totals[0] += np.bincount(buckets, minlength=1 << BITS)
            totals[1] += np.bincount(buckets[good[:len(buckets)]], minlength=1 << BITS)
        seen = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[0][seen]), pa.array(totals[1][seen])],
                                         ["bucket", "everywhere", "good"])

    counted = (docs.select("doc_id", "text").join(F.broadcast(labelled), "doc_id", "left").select("text", "good")
               .mapInArrow(count, "bucket long, everywhere long, good long")
               .groupBy("bucket").agg(F.sum("everywhere").alias("everywhere"), F.sum("good").alias("good")).toArrow())
    everywhere, good = np.zeros(1 << BITS), np.zeros(1 << BITS)
    buckets = counted["bucket"].to_numpy()
    everywhere[buckets], good[buckets] = counted["everywhere"].to_numpy(), counted["good"].to_numpy()
    if not good.sum():
        return np.zeros(1 << BITS)
    return np.log((good + PRIOR_COUNT) / (everywhere * good.sum() / everywhere.sum() + PRIOR_COUNT))


def _weights(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, bounds = text_bytes(batch.column("text"))
            scores = ratios[ngram_buckets(data, NGRAM, BITS)]
            weights = np.zeros(batch.num_rows)
            ends = np.maximum(bounds[1:] - NGRAM + 1, bounds[:-1])
            filled = np.flatnonzero(ends > bounds[:-1])
            if len(filled):
                counts = -(-(ends - bounds[:-1])[filled] // PASSAGE)
                firsts = np.cumsum(counts) - counts
                starts = (np.arange(counts.sum()) - np.repeat(firsts, counts)) * PASSAGE + np.repeat(bounds[filled], counts)
                stops = np.minimum(starts + PASSAGE, np.repeat(ends[filled], counts))
                sums = np.concatenate([[0], np.cumsum(scores)])
                weights[filled] = np.minimum.reduceat(sums[stops] - sums[starts], firsts)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(weights)], ["doc_id", "log_weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(weigh, f"doc_id {kind}, log_weight double")


def _gumbel(doc_id: Column, seed: int) -> Column:
    """Gumbel noise that a document gets again in every run."""
    uniform = (F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(-F.log(uniform))


def _highest(scored: DataFrame, k: int) -> DataFrame:
    """``scored`` with ``kept``, true for the k rows of highest ``key``. Counts
    per narrow bin of keys tell which bins are in, and only the bin on the border
    is sorted."""
    limit = _LARGEST_KEY * _BINS_PER_UNIT
    binned = scored.withColumn("bin", F.floor(F.greatest(F.lit(-limit), F.least(F.lit(limit), F.col("key") * _BINS_PER_UNIT))))
    above = F.coalesce(F.sum("n").over(Window.orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    bins = binned.groupBy("bin").agg(F.count("*").alias("n")).withColumn("above", above)
    border = bins.where((F.col("above") < k) & (F.col("above") + F.col("n") > k)).first()
    least = bins.where(F.col("above") < k).agg(F.min("bin")).first()[0]
    sure = F.col("bin") > (border["bin"] if border else (least if least is not None else limit + 1) - 1)
    if not border:
        return binned.withColumn("kept", sure).drop("bin")
    rank = F.row_number().over(Window.partitionBy("bin").orderBy(F.desc("key"), "doc_id"))
    at_border = (binned.where(F.col("bin") == border["bin"]).withColumn("kept", rank <= k - border["above"]))
    return binned.where(F.col("bin") != border["bin"]).withColumn("kept", sure).unionByName(at_border).drop("bin")


def resample_by_quality(docs: DataFrame, labels: DataFrame, keep_good: float = 0.98, seed: int = 7,
                        labelled_rows: int = LABELLED_ROWS) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``; other columns are ignored):
    ``doc_id, log_weight, key, kept``.

    As many documents are drawn as weigh at least what ``keep_good`` of the good
    labelled ones do. The models count all texts; at most ``labelled_rows``
    labelled documents are used. One in four of them sets the bar and the others
    make the good model, so the bar holds for texts that the model doesn't know.
    Null and empty texts weigh 0, as much as a text that both models find equally
    likely. Without any good label all documents stay."""
    labelled = cut_lineage(labelled_sample(labels, labelled_rows))
    sets_bar = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(4)) == 0
    scored = cut_lineage(_weights(docs, log_ratios(docs, labelled.where(~sets_bar)))
                         .withColumn("key", F.col("log_weight") + _gumbel(F.col("doc_id"), seed)))
    bar = (scored.join(F.broadcast(labelled.where("good").where(sets_bar)), "doc_id")
           .agg(F.percentile("log_weight", F.lit(1 - keep_good))).first()[0])
    if bar is None:
        return scored.withColumn("kept", F.lit(True))
    return _highest(scored, scored.where(F.col("log_weight") >= bar).count())
