"""Near-duplicate documents: which texts share most of their shingles, found by
MinHash banding and settled on the full shingle sets.

1. Each text's shingle set gets a digest and the minima of many universal hash
   functions, cut into bands. Texts of equal sets form one class; only its
   first document goes on.
2. Documents that agree in a band meet in a bucket. Linking each to the
   bucket's first gives candidate clusters, which hold every pair that shares
   any bucket, without listing pairs.
3. Clusters are compared on full sets, in blocks of bounded size. A document
   already reached from another is not compared again, so a group of copies
   costs about one comparison each.
4. In clusters of several blocks, the documents left outside the cluster's
   largest component meet all blocks.
5. Components of the confirmed links come from alternating large-star and
   small-star steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components, cut_lineage
from .min_hashes import Bands, band_keys, minima, set_digest, shingle_sets
from .word_hashes import slices

BLOCK_SHINGLES = 1 << 19


def _sketches(docs: DataFrame, shingle_words: int, bands: Bands) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values, bounds = shingle_sets(batch.column("text"), shingle_words)
            keys = band_keys(minima(values, bounds, bands), bands).view(np.int64)
            flat = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1, dtype=np.int32) * bands.count),
                                            pa.array(keys.reshape(-1)))
            digests = [set_digest(values[a:b]) for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(bounds)), pa.array(digests, pa.binary()), flat],
                ["doc_id", "n_shingles", "digest", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, digest binary, bands array<long>")


def _with_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Documents with their shingle set as bytes in place of the text."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values, bounds = shingle_sets(batch.column("text"), shingle_words)
            packed = [values[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "cluster", "blocks")),
                                              pa.array(packed, pa.binary())], ["doc_id", "cluster", "blocks", "shingles"])

    return docs.select("doc_id", "cluster", "blocks", "text").mapInArrow(
        sets, "doc_id long, cluster long, blocks long, shingles binary")


class _Sets:
    """Shingle sets of one block, renumbered so that a set is a row of flags."""

    def __init__(self, packed: pd.Series):
        sets = [np.frombuffer(x, np.uint64) for x in packed]
        self.sizes = np.array([len(s) for s in sets])
        distinct, self.values = np.unique(np.concatenate(sets), return_inverse=True)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.flags = np.zeros(len(distinct), dtype=bool)

    def of(self, i: int) -> np.ndarray:
        return self.values[self.starts[i]:self.starts[i] + self.sizes[i]]

    def linked(self, i: int, others: np.ndarray, percent: int) -> np.ndarray:
        """Which of ``others`` are at least ``percent`` similar to set i."""
        near = others[(self.sizes[others] * 100 >= self.sizes[i] * percent)
                      & (self.sizes[i] * 100 >= self.sizes[others] * percent)]
        if not len(near):
            return near
        self.flags[self.of(i)] = True
        ends = np.cumsum(self.sizes[near])
        at = np.arange(ends[-1]) + np.repeat(self.starts[near] - ends + self.sizes[near], self.sizes[near])
        shared = np.add.reduceat(self.flags[self.values[at]], ends - self.sizes[near], dtype=np.int64)
        self.flags[self.of(i)] = False
        return near[shared * 100 >= percent * (self.sizes[i] + self.sizes[near] - shared)]


def _links_within(percent: int):
    """Links that connect what is connected within a block: each document looks
    for links among those not reached yet."""
    def links(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("doc_id", ignore_index=True)
        ids, sets, found = block["doc_id"].to_numpy(), _Sets(block["shingles"]), []
        unreached, waiting = np.arange(1, len(ids)), [0]
        while len(unreached):
            if not waiting:
                waiting, unreached = [unreached[0]], unreached[1:]
                continue
            i = waiting.pop()
            new = sets.linked(i, unreached, percent)
            found += [(ids[i], ids[j]) for j in new]
            waiting += new.tolist()
            unreached = np.setdiff1d(unreached, new, assume_unique=True)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")
    return links


def _links_across(percent: int):
    """Links between the documents left over and those of other components, one
    for each document and component."""
    def links(block: pd.DataFrame) -> pd.DataFrame:
        ids, component, sets, found = block["doc_id"].to_numpy(), block["component"].to_numpy(), _Sets(block["shingles"]), []
        for i in np.flatnonzero(block["left_over"]):
            new = sets.linked(i, np.flatnonzero((component != component[i]) & ~block["left_over"].to_numpy()), percent)
            found += [(ids[i], ids[new[k]]) for k in np.unique(component[new], return_index=True)[1]]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")
    return links


def _candidate_clusters(firsts: DataFrame) -> DataFrame:
    """Documents that share a bucket with another, directly or through others:
    ``doc_id, cluster``, the cluster named by its first document."""
    met = firsts.select("doc_id", F.explode("bands").alias("bucket"))
    buckets = met.groupBy("bucket").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("last")).where("head < last")
    links = connected_components(met.join(buckets, "bucket").where("doc_id > head").select("doc_id", "head").distinct())
    return cut_lineage(links.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))
                       .union(links.select("component", "component").distinct()))


def _left_over_links(members: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """Links that blocks of one cluster missed because the two documents lay in
    different blocks."""
    parts = connected_components(links)
    known = (members.where("blocks > 1").join(parts, F.col("doc_id") == F.col("node"), "left")
             .withColumn("component", F.coalesce("component", "doc_id")).drop("node"))
    counts = known.groupBy("cluster", "component").agg(F.countDistinct("doc_id").alias("n"))
    main = counts.groupBy("cluster").agg(F.max_by("component", F.struct("n", "component")).alias("main"))
    known = known.join(main, "cluster").withColumn("left_over", F.col("component") != F.col("main"))
    loose = known.where("left_over")
    shares = loose.groupBy("cluster").agg(F.ceil(F.sum(F.length("shingles")) / (8 * BLOCK_SHINGLES)).alias("shares"))
    share = F.pmod(F.xxhash64("doc_id"), F.col("shares"))
    columns = ["cluster", "doc_id", "component", "shingles"]
    all_blocks = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    all_shares = F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)
    asking = (loose.join(shares, "cluster")
              .select(*columns, share.alias("share"), F.explode(all_blocks).alias("block"), F.lit(True).alias("left_over")))
    asked = (known.join(shares, "cluster")
             .select(*columns, F.explode(all_shares).alias("share"), F.pmod(F.xxhash64("doc_id"), "blocks").alias("block"),
                     F.lit(False).alias("left_over")))
    return (asking.unionByName(asked).groupBy("cluster", "block", "share")
            .applyInPandas(_links_across(percent), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, bands: Bands = Bands()) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``; other columns are ignored):
    ``doc_id, n_shingles, component_id``.

    Two documents are linked when their sets of ``shingle_words``-word shingles
    have a similarity (shared over all) of at least ``percent`` in a hundred.
    ``component_id`` is the least doc_id reachable over links. A text with fewer
    words is one shingle; a null, empty or blank text has none and stands
    alone. Rows that repeat a doc_id are taken as one document. Rows without a
    doc_id get no component."""
    sketches = cut_lineage(_sketches(docs, shingle_words, bands))
    filled = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = filled.groupBy("digest").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("last"),
                                           F.any_value("n_shingles").alias("n_shingles"), F.any_value("bands").alias("bands"))
    firsts = classes.select(F.col("head").alias("doc_id"), "n_shingles", "bands")
    same = (filled.join(classes.where("head < last").select("digest", "head"), "digest")
            .where("doc_id > head").select("doc_id", "head"))
    clusters = _candidate_clusters(firsts)
    sized = clusters.join(firsts.select("doc_id", "n_shingles"), "doc_id")
    blocks = sized.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    members = cut_lineage(_with_sets(
        docs.select("doc_id", "text").join(clusters.join(blocks, "cluster").hint("shuffle_hash"), "doc_id"), shingle_words))
    head_everywhere = F.when(F.col("doc_id") == F.col("cluster"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)) \
        .otherwise(F.array(F.pmod(F.xxhash64("doc_id"), "blocks")))
    links = cut_lineage(members.select("cluster", "doc_id", "shingles", F.explode(head_everywhere).alias("block"))
                        .groupBy("cluster", "block").applyInPandas(_links_within(percent), "a long, b long"))
    if not members.where("blocks > 1").isEmpty():
        links = links.union(_left_over_links(members, links, percent))
    parts = connected_components(links.union(same))
    return (sketches.select("doc_id", "n_shingles").join(parts, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
