"""How text filters interact: what each would remove, first or last, alone or not.

Each document fails some set of filters. Spark counts documents by that set, and
only the counts go on. For a matrix of sets by filters (0 where the set has the
filter, else infinity) and one of filters by orders (the place of each filter in
each order), the min-plus product is the step at which an order removes a set.
Adding counts up by that step gives all figures for all orders.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FILTERS = "ABCDE"
BLANK = "[\\x20\\x09-\\x0D]+"
_COUNTED = ("docs", "good", "toxic")
_STEPS = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


def failed_filters(text: Column) -> Column:
    """The filters A to D that a text fails, as bits: A under 50 words, B under 65 %
    of the words distinct, C over 5 % of the characters capitals from A to Z, D any of
    ``# $ % & * |``. A null counts as an empty text."""
    # A lambda's variable is computed once, however often it is used.
    by_words = F.transform(F.array(F.array_remove(F.split(text, BLANK), "")), lambda words: (
        F.when(F.size(words) < 50, 1).otherwise(0)
        + F.when(100 * F.size(F.array_distinct(words)).cast("long") < 65 * F.size(words).cast("long"), 2).otherwise(0)))[0]
    capitals = F.regexp_count(text, F.lit("[A-Z]"))
    return (by_words + F.when(100 * capitals.cast("long") > 5 * F.length(text).cast("long"), 4).otherwise(0)
            + F.when(text.rlike("[#$%&*|]"), 8).otherwise(0))


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, failed, docs, good, toxic``: how many documents of each source fail
    exactly that set of filters, and how many of these are labelled good or toxic.
    Filter E fails where a document with a smaller doc_id has the same text.

    Equal texts are counted together before anything is shuffled by text, so a text
    with very many copies leaves at most a row for each source and label."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    facts = docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
                        failed_filters(text).alias("failed"), F.sha2(text, 256).alias("digest"))
    says = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    labelled = facts.join(says, "doc_id", "left").select(
        "doc_id", "part", "failed", "digest", *(F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")))
    copies = (labelled.groupBy("digest", "failed", "part", "good", "toxic").agg(F.count("*").alias("docs"), F.min("doc_id").alias("first"))
              .withColumn("is_first", (F.row_number().over(Window.partitionBy("digest").orderBy(F.asc_nulls_last("first"))) == 1).cast("long")))
    # The first document of a text passes filter E, all others fail it.
    both = F.array(F.struct(F.col("failed"), F.col("is_first").alias("n")),
                   F.struct((F.col("failed") + 16).alias("failed"), (F.col("docs") - F.col("is_first")).alias("n")))
    of = lambda flag: F.sum(F.when(F.col(flag), F.col("s.n")).otherwise(0))
    return (copies.select("part", "good", "toxic", F.explode(both).alias("s")).groupBy("part", F.col("s.failed").alias("failed"))
            .agg(F.sum("s.n").alias("docs"), of("good").alias("good"), of("toxic").alias("toxic")))


def removal_steps(filters: int, orders: np.ndarray) -> np.ndarray:
    """For each set of filters (by its bits) and each order (a row of filter numbers):
    the step, from 0, at which documents that fail that set go; the number of filters
    if none does."""
    fails = np.arange(1 << filters)[:, None] >> np.arange(filters) & 1
    masks = np.where(fails == 1, 0, filters)  # as good as infinite
    return (masks[:, :, None] + np.argsort(orders, axis=1).T[None]).min(axis=1, initial=filters)


def audit_part(counts: np.ndarray, orders: np.ndarray) -> dict[str, np.ndarray]:
    """All figures by order and step, from ``counts`` of documents, good and toxic
    ones (columns) by the set of filters they fail (rows)."""
    n = orders.shape[1]
    steps = removal_steps(n, orders)
    removed = np.zeros((len(orders), n + 1, counts.shape[1]), dtype=np.int64)
    np.add.at(removed, (np.arange(len(orders)), steps), counts[:, None])
    fails = (np.arange(1 << n)[:, None] >> np.arange(n) & 1).astype(np.int64)
    gone = removed[:, :n]
    shapley = np.zeros(n, dtype=np.int64)
    np.add.at(shapley, orders, gone[:, :, 0])
    return {"kept": counts[:, 0].sum() - gone[:, :, 0].cumsum(axis=1), "removed": gone[:, :, 0],
            "redundant": (counts[:, 0] @ fails)[orders] - gone[:, :, 0], "unique_fails": counts[1 << np.arange(n), 0][orders],
            "good_lost": gone[:, :, 1], "toxic_lost": gone[:, :, 2], "shapley": shapley[orders]}


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per source (``part``; null counts as an empty name), order of the five filters
    (``filter_order``) and ``step``: documents ``kept`` after it and ``removed`` by it;
    those that fail its filter but are gone already (``redundant``) and those that fail
    no other (``unique_fails``); removed ones labelled good or toxic (``good_lost``,
    ``toxic_lost``); and ``shapley``, what the filter removes summed over all orders.

    ``docs`` has ``doc_id, text, source`` and ``labels`` ``doc_id, quality, toxic``;
    other columns are ignored. A document with several labels is good, or toxic, if
    one of them says so. A row without a doc_id is no one's original if its text has a
    row with one. An empty table has no parts."""
    orders = np.array(list(permutations(range(len(FILTERS)))))
    names = np.repeat(["".join(FILTERS[i] for i in order) for order in orders], len(FILTERS))

    def audit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part, sets in zip(frame["part"], frame["sets"]):
                counts = np.zeros((1 << len(FILTERS), len(_COUNTED)), dtype=np.int64)
                for found in sets:
                    counts[found["failed"]] = [found[c] for c in _COUNTED]
                figures = {name: values.ravel() for name, values in audit_part(counts, orders).items()}
                yield pd.DataFrame({"part": part, "filter_order": names, "step": np.tile(np.arange(1, len(FILTERS) + 1), len(orders))} | figures)

    sets = count_failures(docs, labels).groupBy("part").agg(F.collect_list(F.struct("failed", *_COUNTED)).alias("sets"))
    return sets.mapInPandas(audit, _STEPS)
