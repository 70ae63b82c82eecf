"""Table profiles that a data team checks before fitting anything.

Each profile is one pass over the table: a grouped aggregation with one
conditional aggregate per column, turned into long form with ``stack`` on the
few aggregated rows. No profile shuffles raw rows except the duplicate
report, which must compare whole rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import is_fractional, quote
from .cleaning import require_columns

MAX_CLASSES = 100  # tree learners refuse to infer more classes than this


def label_domain(df: DataFrame, label: str, by: str = "split") -> DataFrame:
    """Per group: rows, null labels, smallest and largest label, the class
    count a classifier will use (largest + 1) and whether labels are usable
    class indices (some label present, none negative, at most 100 classes)."""
    lab = F.col(quote(label))
    agg = (df.groupBy(quote(by))
           .agg(F.count(F.lit(1)).alias("rows"),
                F.count_if(lab.isNull()).alias("null_labels"),
                F.min(lab).cast("int").alias("min_grade"),
                F.max(lab).cast("int").alias("max_grade")))
    classes = (F.col("max_grade") + 1).cast("int")
    ok = (F.col("min_grade").isNotNull() & (F.col("min_grade") >= 0) & (classes <= MAX_CLASSES))
    return agg.select(quote(by), "rows", "null_labels", "min_grade", "max_grade",
                      classes.alias("classes"), F.coalesce(ok, F.lit(False)).alias("ok"))


class LabelDomainError(ValueError):
    """Labels cannot serve as class indices."""


def check_label_domain(df: DataFrame, label: str = "label") -> int:
    """Fail with a clear error unless the labels are usable class indices.
    Returns the class count. One small aggregation; only its single row
    reaches the driver."""
    lab = F.col(quote(label))
    row = df.agg(F.min(lab).alias("lo"), F.max(lab).alias("hi")).first()
    lo, hi = row["lo"], row["hi"]
    if lo is None:
        raise LabelDomainError(f"no non-null {label!r} value to learn from")
    if lo < 0:
        raise LabelDomainError(f"{label!r} has negative value {lo}; class indices start at 0")
    if int(hi) + 1 > MAX_CLASSES:
        raise LabelDomainError(f"{label!r} implies {int(hi) + 1} classes; at most {MAX_CLASSES} are allowed")
    if float(hi) != int(hi) or float(lo) != int(lo):
        raise LabelDomainError(f"{label!r} values must be whole numbers")
    return int(hi) + 1


def feature_profile(df: DataFrame, features, by: str = "split") -> DataFrame:
    """Per group and feature, over values that are neither null nor NaN:
    n, mean, sample standard deviation (null when n < 2), min and max."""
    aggs = []
    for f in features:
        c = F.col(quote(f))
        valid = c.isNotNull() & ~F.isnan(c) if is_fractional(df, f) else c.isNotNull()
        v = F.when(valid, c.cast("double"))
        aggs += [F.count(v).alias(f"{f}__n"), F.avg(v).alias(f"{f}__mean"),
                 F.stddev_samp(v).alias(f"{f}__sd"), F.min(v).alias(f"{f}__min"),
                 F.max(v).alias(f"{f}__max")]
    wide = df.groupBy(quote(by)).agg(*aggs)
    rows = F.array(*[F.struct(F.lit(f).alias("feature"),
                              F.col(f"`{f}__n`").alias("n"),
                              F.col(f"`{f}__mean`").alias("mean"),
                              F.col(f"`{f}__sd`").alias("stddev"),
                              F.col(f"`{f}__min`").alias("min_value"),
                              F.col(f"`{f}__max`").alias("max_value")) for f in features])
    return wide.select(quote(by), F.inline(rows))


def feature_quantiles(df: DataFrame, features, quantiles=(0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99),
                      accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of every feature over its non-null, non-NaN
    values. Uses Spark's mergeable quantile sketch; the rank error is at most
    N / accuracy, so the default keeps it within 0.01% of the rows."""
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    aggs = []
    for f in features:
        c = F.col(quote(f)).cast("double")
        aggs.append(F.percentile_approx(F.when(~F.isnan(c), c), qs, accuracy).alias(f))
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(quote(f)).alias("values"))
                     for f in features])
    return (wide.select(F.inline(rows))
            .select("feature", F.arrays_zip(qs.alias("q"), F.col("values").alias("value")).alias("z"))
            .select("feature", F.inline("z"))
            .where(F.col("value").isNotNull())
            .select("feature", F.col("q").cast("double").alias("q"), F.col("value").cast("double").alias("value")))


def missing_value_profile(df: DataFrame) -> DataFrame:
    """Per column: table rows, null values, and NaN values (0 for columns that
    are not floating point). An empty string is neither."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for name in df.columns:
        c = F.col(quote(name))
        aggs.append(F.count_if(c.isNull()).alias(f"{name}__nulls"))
        aggs.append((F.count_if(F.isnan(c)) if is_fractional(df, name) else F.lit(0).cast("bigint"))
                    .alias(f"{name}__nans"))
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col("__rows").alias("rows"),
                              F.col(f"`{n}__nulls`").alias("nulls"),
                              F.col(f"`{n}__nans`").alias("nans")) for n in df.columns])
    return wide.select(F.inline(rows))


def class_balance(df: DataFrame, label: str = "label", by="split") -> DataFrame:
    """Rows per group and class, with each class's share of its group; ``by``
    names one grouping column or several."""
    keys = [quote(c) for c in ([by] if isinstance(by, str) else by)]
    counts = df.groupBy(*keys, F.col(quote(label)).cast("int").alias("grade")).agg(
        F.count(F.lit(1)).alias("rows"))
    # The window runs over the aggregated counts (groups x classes rows), not raw rows.
    total = F.sum("rows").over(Window.partitionBy(*keys))
    return counts.select(*keys, "grade", "rows", (F.col("rows") / total).alias("share"))


def duplicate_rows(df: DataFrame, columns, key: str) -> DataFrame:
    """Groups of exactly equal values over ``columns`` held by at least two
    distinct keys: the values, the distinct key count and the row count."""
    require_columns(df, [*columns, key])
    return (df.groupBy(*[quote(c) for c in columns])
            .agg(F.count_distinct(F.col(quote(key))).alias("samples"), F.count(F.lit(1)).alias("rows"))
            .where(F.col("samples") >= 2))


def approx_distinct_rows(df: DataFrame, columns, by: str = "split", rsd: float = 0.01) -> DataFrame:
    """Estimated count of distinct value combinations per group, from a
    HyperLogLog++ sketch (relative standard deviation ``rsd``), so memory stays
    fixed however many rows there are."""
    row = F.struct(*[F.col(quote(c)) for c in columns])
    return df.groupBy(quote(by)).agg(F.approx_count_distinct(row, rsd).cast("double").alias("distinct_rows"))
