"""Jobs over the lab table ``wine_samples``: cleaning, profiling and feature
preparation. Each job takes the Spark session and the folder holding the
tables and returns a lazy DataFrame; jobs that keep results also write them.

Where the answer can be stated in plain SQL, a ``*_SQL`` constant beside the
job says what it returns, over tables registered under their own names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import quote, utc_month
from ..operators.cleaning import (dedupe_by_key, drop_incomplete, file_view, incomplete_reason,
                                  project, with_label)
from ..operators.features import FEATURES, SCALED, as_array, assembler, scaler
from ..operators.metrics import majority_grade, metrics
from ..operators.profiling import (approx_distinct_rows, class_balance, duplicate_rows,
                                   feature_profile, feature_quantiles, label_domain,
                                   missing_value_profile)
from ..schema import FILE_COLUMNS, LABEL, MEASUREMENTS, REFERENCE_FEATURE_ORDER, TARGET, WINE
from ..sources.tables import wine_samples
from ..workspace import job_dir

# SQL building blocks: a row is complete when no file column is null or NaN.
_COMPLETE = " AND ".join([f"{c} IS NOT NULL AND NOT isnan({c})" for c in MEASUREMENTS]
                         + ["quality IS NOT NULL"])
_FILE_COLS = ", ".join(FILE_COLUMNS)
_CLEAN_COLS = ", ".join(["quality AS label", *REFERENCE_FEATURE_ORDER])


def complete_rows(samples: DataFrame) -> DataFrame:
    """Rows with no null or NaN among the twelve file columns, every other
    column kept."""
    return drop_incomplete(samples, FILE_COLUMNS)


def clean_split(samples: DataFrame, split: str, keep=()) -> DataFrame:
    """The clean table of one split: ``label`` then the features in the
    classic order, plus any ``keep`` columns in front."""
    rows = complete_rows(samples).where(F.col("split") == split)
    return with_label(rows).select(*[quote(k) for k in keep], LABEL, *REFERENCE_FEATURE_ORDER)


DROP_INCOMPLETE_ROWS_SQL = f"SELECT {_FILE_COLS} FROM wine_samples WHERE {_COMPLETE}"


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The file view of the lab table without rows that have a null or NaN."""
    return drop_incomplete(file_view(wine_samples(spark, data_dir)))


RENAME_LABEL_SQL = ("SELECT " + ", ".join([*FILE_COLUMNS[:-1], "quality AS label"])
                    + " FROM wine_samples")


def rename_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The file view with the target renamed ``label``; nothing else changes."""
    return with_label(file_view(wine_samples(spark, data_dir)), TARGET)


PROJECT_COLUMNS_SQL = f"SELECT {_CLEAN_COLS} FROM wine_samples"


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and the eleven features in the classic order, every row kept."""
    return project(with_label(file_view(wine_samples(spark, data_dir))), REFERENCE_FEATURE_ORDER)


PREVIEW_ROWS_SQL = (f"SELECT {_CLEAN_COLS} FROM wine_samples WHERE split = 'train' AND {_COMPLETE} "
                    "ORDER BY ALL LIMIT 5")


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the clean training table ordered by every
    column, so the preview is the same on every run. Spark plans this as a
    top-k per partition, not a full sort."""
    clean = clean_split(wine_samples(spark, data_dir), "train")
    return clean.orderBy(*[F.col(quote(c)).asc() for c in clean.columns]).limit(n)


LABEL_DOMAIN_CHECK_SQL = """
SELECT split, count(*) AS rows, count(*) FILTER (WHERE quality IS NULL) AS null_labels,
       min(quality) AS min_grade, max(quality) AS max_grade, max(quality) + 1 AS classes,
       coalesce(min(quality) IS NOT NULL AND min(quality) >= 0 AND max(quality) + 1 <= 100, false) AS ok
FROM wine_samples GROUP BY split
"""


def label_domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split, whether grades can serve as class indices before fitting."""
    return label_domain(wine_samples(spark, data_dir), TARGET, "split")


DEDUPE_REDELIVERED_SAMPLES_SQL = "SELECT DISTINCT ON (sample_id) * FROM wine_samples"


def dedupe_redelivered_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per sample: re-sent copies collapse; distinct samples with equal
    measurements both stay."""
    return dedupe_by_key(wine_samples(spark, data_dir), ["sample_id"])


DUPLICATE_ROWS_REPORT_SQL = f"""
SELECT {_FILE_COLS}, count(DISTINCT sample_id) AS samples, count(*) AS rows
FROM wine_samples WHERE {_COMPLETE}
GROUP BY {_FILE_COLS} HAVING count(DISTINCT sample_id) >= 2
"""


def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurement rows shared by more than one distinct sample."""
    clean = complete_rows(wine_samples(spark, data_dir))
    return duplicate_rows(clean, FILE_COLUMNS, "sample_id")


def approx_distinct_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct measurement rows per split, from a fixed-size sketch."""
    clean = complete_rows(wine_samples(spark, data_dir))
    return approx_distinct_rows(clean, FILE_COLUMNS, "split")


_FEATURE_ARRAY = "[" + ", ".join(REFERENCE_FEATURE_ORDER) + "]::DOUBLE[]"
ASSEMBLE_FEATURES_SQL = (f"SELECT quality AS label, {_FEATURE_ARRAY} AS features FROM wine_samples "
                         f"WHERE split = 'train' AND {_COMPLETE}")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean training rows as ``label`` and one feature vector (shown as
    an array of doubles); the label is never in the vector."""
    clean = clean_split(wine_samples(spark, data_dir), "train")
    return assembler(WINE).transform(clean).select(LABEL, as_array(FEATURES).alias("features"))


SCALE_FEATURES_SQL = f"""
WITH s AS (SELECT {", ".join(f"stddev_samp({c}) AS s_{c}" for c in REFERENCE_FEATURE_ORDER)}
           FROM wine_samples WHERE split = 'train' AND {_COMPLETE})
SELECT quality AS label,
       [{", ".join(f"CASE WHEN s_{c} = 0 THEN 0.0 ELSE {c} / s_{c} END" for c in REFERENCE_FEATURE_ORDER)}]::DOUBLE[]
       AS scaled_features
FROM wine_samples, s WHERE split = 'valid' AND {_COMPLETE}
"""


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation rows with each feature divided by its sample standard
    deviation over the training rows (no centring; 0 for a constant feature).
    The scaler is fitted on training rows only."""
    samples = wine_samples(spark, data_dir)
    va = assembler(WINE)
    train = va.transform(clean_split(samples, "train"))
    valid = va.transform(clean_split(samples, "valid"))
    model = scaler(FEATURES, SCALED).fit(train)
    return model.transform(valid).select(LABEL, as_array(SCALED).alias("scaled_features"))


PREPARE_TRAIN_VALID_SQL = (f"SELECT split, quality AS label, {_FEATURE_ARRAY} AS features FROM wine_samples "
                           f"WHERE split IN ('train', 'valid') AND {_COMPLETE}")


def prepare_train_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and validation rows in one shared layout: split, label and
    feature vector."""
    rows = with_label(complete_rows(wine_samples(spark, data_dir))
                      .where(F.col("split").isin("train", "valid")))
    return assembler(WINE).transform(rows).select("split", LABEL, as_array(FEATURES).alias("features"))


def _profile_sql() -> str:
    cols = ", ".join(MEASUREMENTS)
    return f"""
SELECT split, feature, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev,
       min(v) AS min_value, max(v) AS max_value
FROM (SELECT split, feature, CASE WHEN isnan(v) THEN NULL ELSE v END AS v
      FROM (SELECT split, {cols} FROM wine_samples)
      UNPIVOT INCLUDE NULLS (v FOR feature IN ({cols})))
GROUP BY split, feature
"""


FEATURE_PROFILE_SQL = _profile_sql()


def feature_profile_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, standard deviation, min and max of every measurement per
    split, over values that are neither null nor NaN."""
    return feature_profile(wine_samples(spark, data_dir), MEASUREMENTS, "split")


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of every measurement, the cut points a tree's
    binning works from."""
    return feature_quantiles(wine_samples(spark, data_dir), MEASUREMENTS)


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls and NaN in every column of the lab table."""
    return missing_value_profile(wine_samples(spark, data_dir))


def missing_value_profile_sql(columns: dict[str, str]) -> str:
    """SQL of the missing-value profile for a table with these column types."""
    parts = []
    for name, kind in columns.items():
        nans = f"count(*) FILTER (WHERE isnan({name}))" if kind in ("double", "float") else "0::BIGINT"
        parts.append(f"SELECT '{name}' AS column_name, count(*) AS rows, "
                     f"count(*) FILTER (WHERE {name} IS NULL) AS nulls, {nans} AS nans FROM wine_samples")
    return "\nUNION ALL\n".join(parts)


# Column types of the lab table, in table order.
WINE_SAMPLES_COLUMNS = {
    "sample_id": "bigint", "producer_id": "bigint", "lot_code": "string", "wine_type": "string",
    "split": "string", **{m: "double" for m in MEASUREMENTS}, "quality": "int",
    "sampled_at": "timestamp", "received_at": "timestamp", "lab_note": "string",
}
MISSING_VALUE_PROFILE_SQL = missing_value_profile_sql(WINE_SAMPLES_COLUMNS)


CLASS_BALANCE_SQL = f"""
SELECT split, quality AS grade, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM wine_samples WHERE {_COMPLETE} GROUP BY split, quality
"""


def class_balance_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per split and grade among complete rows, with each grade's share."""
    return class_balance(complete_rows(wine_samples(spark, data_dir)), TARGET, "split")


GRADE_MIX_BY_PRODUCER_SQL = """
WITH s AS (SELECT DISTINCT ON (sample_id) producer_id,
                  strftime(timezone('UTC', received_at), '%Y-%m') AS month, quality
           FROM wine_samples WHERE quality IS NOT NULL)
SELECT producer_id, month, quality AS grade, count(*) AS samples,
       count(*) / sum(count(*)) OVER (PARTITION BY producer_id, month) AS share
FROM s GROUP BY producer_id, month, quality
"""


def grade_mix_by_producer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per producer and UTC month of receipt: graded samples (each re-sent
    sample once) per grade, with the grade's share of that producer's month,
    to see a producer's wines change before any model is retrained.

    Copies collapse map-side in the de-duplication, the counts are one grouped
    aggregation with partial sums (a producer sending a third of all samples
    costs no more than any other), and the share's window runs over the
    aggregated counts, at most one row per grade in each producer's month."""
    samples = dedupe_by_key(wine_samples(spark, data_dir).where(F.col(TARGET).isNotNull())
                            .select("sample_id", "producer_id", "received_at", TARGET), ["sample_id"])
    monthly = samples.select("producer_id", utc_month(spark, F.col("received_at")).alias("month"), TARGET)
    return class_balance(monthly, TARGET, ["producer_id", "month"]).withColumnRenamed("rows", "samples")


def _reason_sql() -> str:
    whens = []
    for c in FILE_COLUMNS:
        whens.append(f"WHEN {c} IS NULL THEN 'null:{c}'")
        if c != "quality":
            whens.append(f"WHEN isnan({c}) THEN 'nan:{c}'")
    return "CASE " + " ".join(whens) + " END"


QUARANTINE_INCOMPLETE_ROWS_SQL = (f"SELECT sample_id, split, {_reason_sql()} AS reason "
                                  f"FROM wine_samples WHERE NOT ({_COMPLETE})")


def split_clean_and_quarantine(samples: DataFrame, out_dir: str) -> str:
    """Write every row once, to ``status=clean`` or ``status=quarantined``
    under ``out_dir/rows``, quarantined rows with the first missing file
    column as ``reason``. One scan and one write; a rerun replaces the
    output. Returns the folder."""
    path = f"{out_dir}/rows"
    reason = incomplete_reason(samples, FILE_COLUMNS)
    (samples.withColumn("reason", reason)
     .withColumn("status", F.when(F.col("reason").isNull(), "clean").otherwise("quarantined"))
     .write.mode("overwrite").partitionBy("status").parquet(path))
    return path


def quarantine_incomplete_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split lab rows into a clean table and a quarantine with the reason;
    returns the quarantine as ``sample_id, split, reason``."""
    out_dir = out_dir or job_dir(spark, "quarantine_incomplete_rows", data_dir)
    path = split_clean_and_quarantine(wine_samples(spark, data_dir), out_dir)
    return (spark.read.schema("sample_id bigint, split string, reason string, status string").parquet(path)
            .where("status = 'quarantined'").select("sample_id", "split", "reason"))


MAJORITY_CLASS_BASELINE_SQL = f"""
WITH clean AS (SELECT split, quality FROM wine_samples WHERE {_COMPLETE}),
maj AS (SELECT quality AS g FROM clean WHERE split = 'train' GROUP BY quality
        ORDER BY count(*) DESC, quality ASC LIMIT 1),
s AS (SELECT split, count(*) AS rows, count(*) FILTER (WHERE quality = (SELECT g FROM maj)) AS tp
      FROM clean WHERE split IN ('valid', 'test') GROUP BY split)
SELECT split, (SELECT g FROM maj) AS majority_grade, rows, tp / rows AS accuracy,
       (tp * 2.0 * tp / (tp + rows)) / rows AS f1
FROM s
"""


def majority_class_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and weighted F1, on valid and test, of always predicting the
    most common training grade: the floor any model must beat."""
    clean = with_label(complete_rows(wine_samples(spark, data_dir)))
    grade = majority_grade(clean.where(F.col("split") == "train"))
    scored = (clean.where(F.col("split").isin("valid", "test"))
              .withColumn("prediction", F.lit(grade).cast("double")))
    return (metrics(scored, by=["split"])
            .select("split", F.lit(grade).cast("int").alias("majority_grade"), "rows", "accuracy", "f1"))
