"""Classification metrics as DataFrame aggregations.

Every metric here starts from one hash aggregation of the scored rows into
confusion cells ``(by..., label, prediction) -> rows``. That aggregation is
partial on the map side, so whatever the input size only
``groups x classes x classes`` rows cross the shuffle, and a group holding a
large share of the rows costs no more than any other. Per-class and per-group
figures are then sums over those few cells.

For a set of rows where class ``c`` has ``n_c`` true rows, ``m_c`` predicted
rows and ``tp_c`` correct rows out of ``N``::

    accuracy    = sum(tp_c) / N
    weighted F1 = sum(n_c * 2 * tp_c / (n_c + m_c)) / N

A class that is never predicted scores 0; a class that is only predicted has
weight 0. These are the accuracy and weighted F1 of Spark's
``MulticlassClassificationEvaluator``, without its RDD pass per metric.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import quote


def _by_cols(by) -> list[Column]:
    return [F.col(quote(b)) for b in by]


def confusion_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction",
                     by=(), weight: str | None = None) -> DataFrame:
    """Rows per group, true class and predicted class. Rows with a null label
    or prediction are left out, since they cannot be judged. With ``weight``,
    each input row stands for that many rows (a pre-aggregated count)."""
    lab, pred = F.col(quote(label)), F.col(quote(prediction))
    rows = F.sum(F.col(quote(weight))) if weight else F.count(F.lit(1))
    return (scored
            .where(lab.isNotNull() & pred.isNotNull())
            .groupBy(*_by_cols(by),
                     lab.cast("double").alias("label"),
                     pred.cast("double").alias("prediction"))
            .agg(rows.cast("bigint").alias("rows")))


def class_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction",
                 by=(), weight: str | None = None) -> DataFrame:
    """Per group and class: n (true rows), m (predicted rows), tp (correct rows)."""
    cells = confusion_counts(scored, label, prediction, by, weight)
    zero = F.lit(0).cast("bigint")
    sides = F.array(
        F.struct(F.col("label").alias("grade"), F.col("rows").alias("n"), zero.alias("m"),
                 F.when(F.col("label") == F.col("prediction"), F.col("rows"))
                 .otherwise(zero).alias("tp")),
        F.struct(F.col("prediction").alias("grade"), zero.alias("n"), F.col("rows").alias("m"),
                 zero.alias("tp")),
    )
    return (cells
            .select(*_by_cols(by), F.explode(sides).alias("s"))
            .groupBy(*_by_cols(by), F.col("s.grade").alias("grade"))
            .agg(F.sum("s.n").alias("n"), F.sum("s.m").alias("m"), F.sum("s.tp").alias("tp")))


def metrics_from_class_counts(counts: DataFrame, by=()) -> DataFrame:
    """rows, accuracy and weighted F1 per group from per-class counts."""
    n, m, tp = F.col("n"), F.col("m"), F.col("tp")
    total = F.sum(n)
    return (counts
            .groupBy(*_by_cols(by))
            .agg(F.coalesce(total, F.lit(0).cast("bigint")).alias("rows"),
                 F.try_divide(F.sum(tp), total).alias("accuracy"),
                 F.try_divide(F.sum(n * 2.0 * tp / (n + m)), total).alias("f1")))


def metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction",
            by=(), weight: str | None = None) -> DataFrame:
    """One row per group of ``by`` (one row in all when ``by`` is empty):
    rows, accuracy and weighted F1. Accuracy and F1 are null without rows."""
    return metrics_from_class_counts(class_counts(scored, label, prediction, by, weight), by)


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Share of rows whose prediction equals the label, as a one-row table."""
    return metrics(scored, label, prediction).select("accuracy")


def weighted_f1(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per-class F1 weighted by true class size, as a one-row table."""
    return metrics(scored, label, prediction).select("f1")


def per_class_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction",
                      by=()) -> DataFrame:
    """Support, predicted count, correct count, precision, recall and F1 of
    every class that occurs as a label or a prediction within each group."""
    counts = class_counts(scored, label, prediction, by)
    n, m, tp = F.col("n"), F.col("m"), F.col("tp")
    return counts.select(
        *_by_cols(by),
        F.col("grade").cast("int").alias("grade"),
        n.alias("support"), m.alias("predicted"), tp.alias("correct"),
        F.when(m > 0, tp / m).alias("precision"),
        F.when(n > 0, tp / n).alias("recall"),
        (tp * 2.0 / (n + m)).alias("f1"),
    )


def majority_grade(train: DataFrame, label: str = "label"):
    """Most common label among the given rows; ties go to the smaller label.
    Returns a Python value (a single aggregated scalar), or None without rows."""
    row = (train.where(F.col(quote(label)).isNotNull())
           .groupBy(F.col(quote(label)).alias("g")).count()
           .orderBy(F.col("count").desc(), F.col("g").asc())
           .limit(1).collect())
    return row[0]["g"] if row else None
