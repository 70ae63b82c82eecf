"""Monitoring deployed classifiers from their logged predictions.

``model_scores`` holds one log line per prediction; a repeated log line is an
exact copy under the same ``score_id``. Every job first keeps one row per
``score_id`` (a hash aggregation that collapses copies map-side), leaves out
rows whose true grade is unknown, then aggregates into confusion cells. Only
those cells (groups x classes x classes) cross the second shuffle, so a
model, month or producer that holds a large share of the rows costs no more
than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import normalize_label_text, utc_month
from ..operators.cleaning import dedupe_by_key, drop_incomplete
from ..operators.metrics import (accuracy, confusion_counts, metrics, per_class_metrics,
                                 weighted_f1)
from ..schema import FILE_COLUMNS, MEASUREMENTS
from ..sources.tables import model_scores, wine_samples


SCORED = ("model_name", "model_version", "label", "prediction")


def logged_scores(spark: SparkSession, data_dir: str, dedupe: bool = True, columns=SCORED) -> DataFrame:
    """Logged predictions with a known true grade, with only ``columns``, one
    row per ``score_id`` unless ``dedupe`` is off. Projecting before the
    de-duplication keeps wide columns such as probability vectors out of the
    shuffle."""
    scores = model_scores(spark, data_dir).where(F.col("label").isNotNull())
    if dedupe:
        scores = dedupe_by_key(scores.select("score_id", *columns), ["score_id"])
    return scores.select(*columns)


# SQL of accuracy and weighted F1 per group over a scored source; ``{keys}``
# lists the grouping columns (with a trailing comma) and ``{src}`` the rows.
_METRICS_SQL = """
WITH s AS (SELECT {keys} CAST(label AS DOUBLE) AS label, prediction FROM ({src}) WHERE label IS NOT NULL),
a AS (SELECT {keys} label AS c, count(*) AS n,
             count(*) FILTER (WHERE label = prediction) AS tp FROM s GROUP BY {keys} label),
p AS (SELECT {keys} prediction AS c, count(*) AS m FROM s GROUP BY {keys} prediction)
SELECT {keys} CAST(sum(n) AS BIGINT) AS rows, sum(tp) / sum(n) AS accuracy,
       sum(n * 2.0 * tp / (n + coalesce(m, 0))) / sum(n) AS f1
FROM a LEFT JOIN p USING ({using} c) {group}
"""


def metrics_sql(src: str, keys=()) -> str:
    """Accuracy and weighted F1 per group of ``keys`` over the rows of ``src``."""
    k = "".join(f"{x}, " for x in keys)
    group = ("GROUP BY " + ", ".join(keys)) if keys else ""
    return _METRICS_SQL.format(keys=k, src=src, using=k, group=group)


_DEDUPED = "SELECT DISTINCT ON (score_id) * FROM model_scores"

EVAL_ACCURACY_SQL = ("SELECT sum(CASE WHEN prediction = label THEN 1 ELSE 0 END) / count(*) AS accuracy "
                     "FROM model_scores WHERE label IS NOT NULL")


def eval_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of logged predictions (every log line counted) equal to the label."""
    return accuracy(logged_scores(spark, data_dir, dedupe=False))


EVAL_WEIGHTED_F1_SQL = f"SELECT f1 FROM ({metrics_sql('SELECT * FROM model_scores')})"


def eval_weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted F1 of all logged predictions (every log line counted)."""
    return weighted_f1(logged_scores(spark, data_dir, dedupe=False))


METRICS_REPORT_SQL = metrics_sql("SELECT * FROM model_scores")


def metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, accuracy and weighted F1 of all logged predictions together."""
    return metrics(logged_scores(spark, data_dir, dedupe=False))


METRICS_BY_MODEL_SQL = metrics_sql(_DEDUPED, ["model_name", "model_version"])


def metrics_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and weighted F1 of each deployed model version."""
    return metrics(logged_scores(spark, data_dir), by=["model_name", "model_version"])


METRICS_BY_MONTH_SQL = metrics_sql(
    "SELECT *, strftime(timezone('UTC', scored_at), '%Y-%m') AS month FROM "
    f"({_DEDUPED})", ["model_name", "month"])


def metrics_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and weighted F1 per model and UTC calendar month of scoring."""
    scores = (logged_scores(spark, data_dir, columns=(*SCORED, "scored_at"))
              .withColumn("month", utc_month(spark, F.col("scored_at"))))
    return metrics(scores, by=["model_name", "month"])


def _pre_aggregated(scores: DataFrame) -> DataFrame:
    """Collapse logged predictions to counts per sample before joining them to
    the samples, so a sample scored many times joins once per cell."""
    return (scores.groupBy("sample_id", "model_name", "label", "prediction")
            .agg(F.count(F.lit(1)).alias("weight")))


def _sample_attribute(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """One row per sample with one of its attributes (re-sent copies agree)."""
    return dedupe_by_key(wine_samples(spark, data_dir).select("sample_id", column), ["sample_id"])


METRICS_BY_PRODUCER_SQL = metrics_sql(
    "SELECT d.*, w.producer_id FROM (" + _DEDUPED + ") d "
    "JOIN (SELECT DISTINCT ON (sample_id) sample_id, producer_id FROM wine_samples) w USING (sample_id)",
    ["producer_id", "model_name"])


def metrics_by_producer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and weighted F1 per producer and model. Logged predictions are
    counted per sample first, then joined to the sample's producer; scores of
    samples missing from the lab table are left out."""
    cells = _pre_aggregated(logged_scores(spark, data_dir, columns=(*SCORED, "sample_id")))
    joined = cells.join(_sample_attribute(spark, data_dir, "producer_id"), "sample_id")
    return metrics(joined, by=["producer_id", "model_name"], weight="weight")


_TYPE_SQL = ("coalesce(lower(regexp_replace(regexp_replace(wine_type, '[\\x{200B}\\x{200C}\\x{200D}\\x{2060}\\x{FEFF}]', '', 'g'), "
             "'^\\s+|\\s+$', '', 'g')), 'unknown')")
METRICS_BY_WINE_TYPE_SQL = metrics_sql(
    "SELECT d.*, w.wine_type FROM (" + _DEDUPED + ") d "
    f"JOIN (SELECT DISTINCT ON (sample_id) sample_id, {_TYPE_SQL} AS wine_type FROM wine_samples) w "
    "USING (sample_id)", ["model_name", "wine_type"])


def metrics_by_wine_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and weighted F1 per model and normalised wine type (zero-width
    characters removed, blanks trimmed, case folded; null is ``unknown``)."""
    cells = _pre_aggregated(logged_scores(spark, data_dir, columns=(*SCORED, "sample_id")))
    types = _sample_attribute(spark, data_dir, "wine_type").select(
        "sample_id", normalize_label_text(F.col("wine_type")).alias("wine_type"))
    return metrics(cells.join(types, "sample_id"), by=["model_name", "wine_type"], weight="weight")


CONFUSION_MATRIX_SQL = f"""
SELECT model_name, model_version, label, CAST(prediction AS INTEGER) AS prediction, count(*) AS rows
FROM ({_DEDUPED}) WHERE label IS NOT NULL
GROUP BY model_name, model_version, label, CAST(prediction AS INTEGER)
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged predictions per model version, true grade and predicted grade."""
    cells = confusion_counts(logged_scores(spark, data_dir), by=["model_name", "model_version"])
    return cells.select("model_name", "model_version", F.col("label").cast("int").alias("label"),
                        F.col("prediction").cast("int").alias("prediction"), "rows")


PER_CLASS_METRICS_SQL = f"""
WITH s AS (SELECT model_name, model_version, CAST(label AS DOUBLE) AS label, prediction
           FROM ({_DEDUPED}) WHERE label IS NOT NULL),
g AS (SELECT model_name, model_version, label AS grade FROM s
      UNION SELECT model_name, model_version, prediction FROM s),
c AS (SELECT g.model_name, g.model_version, g.grade,
             (SELECT count(*) FROM s WHERE s.model_name = g.model_name AND s.model_version = g.model_version
                AND s.label = g.grade) AS n,
             (SELECT count(*) FROM s WHERE s.model_name = g.model_name AND s.model_version = g.model_version
                AND s.prediction = g.grade) AS m,
             (SELECT count(*) FROM s WHERE s.model_name = g.model_name AND s.model_version = g.model_version
                AND s.label = g.grade AND s.prediction = g.grade) AS tp
      FROM g)
SELECT model_name, model_version, CAST(grade AS INTEGER) AS grade, n AS support, m AS predicted, tp AS correct,
       CASE WHEN m > 0 THEN tp / m END AS precision, CASE WHEN n > 0 THEN tp / n END AS recall,
       tp * 2.0 / (n + m) AS f1
FROM c
"""


def per_class_metrics_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of every grade for each model version."""
    return per_class_metrics(logged_scores(spark, data_dir), by=["model_name", "model_version"])


PROBABILITY_EXPORT_SQL = f"""
SELECT score_id, model_name, CAST(g.i - 1 AS INTEGER) AS grade, probability[g.i] AS probability
FROM ({_DEDUPED}) d, range(1, len(d.probability) + 1) AS g(i)
WHERE d.probability IS NOT NULL
"""


def probability_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged class probability vectors as one row per score and grade
    (0-based position), zeros included."""
    scores = dedupe_by_key(model_scores(spark, data_dir).where(F.col("probability").isNotNull())
                           .select("score_id", "model_name", "probability"), ["score_id"])
    return scores.select("score_id", "model_name",
                         F.posexplode("probability").alias("grade", "probability")).select(
        "score_id", "model_name", F.col("grade").cast("int").alias("grade"), "probability")


CALIBRATION_BY_MODEL_SQL = f"""
WITH s AS (SELECT model_name, model_version,
                  CASE WHEN prediction >= 0 THEN probability[CAST(prediction AS INTEGER) + 1] END AS confidence,
                  CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END AS hit
           FROM ({_DEDUPED}) WHERE label IS NOT NULL AND probability IS NOT NULL),
b AS (SELECT *, CAST(greatest(0, least(floor(confidence * 10), 9)) AS INTEGER) AS decile
      FROM s WHERE confidence IS NOT NULL AND NOT isnan(confidence))
SELECT model_name, model_version, decile, count(*) AS rows, avg(confidence) AS mean_probability,
       avg(hit) AS accuracy, avg(hit) - avg(confidence) AS gap
FROM b GROUP BY model_name, model_version, decile
"""


def calibration_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reliability table per model version: logged predictions with a known
    grade and a probability vector are put in ten bins by the probability the
    model gave its predicted grade (``decile`` 0 holds [0, 0.1), 9 holds
    [0.9, 1]); each bin reports its rows, the mean of that probability, the
    share of correct predictions and their difference. A well calibrated model
    has ``gap`` near zero in every bin; a negative gap means overconfidence.

    The probability of the predicted grade is taken from the vector before the
    de-duplication, so only scalars cross the shuffle, and the bins are one
    grouped aggregation with map-side partial sums."""
    scores = model_scores(spark, data_dir).where(
        F.col("label").isNotNull() & F.col("probability").isNotNull())
    prediction = F.col("prediction")
    confidence = F.when(prediction >= 0, F.try_element_at(
        "probability", prediction.cast("int") + F.lit(1)))
    hit = F.when(F.col("label") == prediction, F.lit(1.0)).otherwise(F.lit(0.0))
    narrow = dedupe_by_key(scores.select("score_id", "model_name", "model_version",
                                         confidence.alias("confidence"), hit.alias("hit")),
                           ["score_id"])
    binned = (narrow.where(F.col("confidence").isNotNull() & ~F.isnan("confidence"))
              .withColumn("decile", F.greatest(F.lit(0), F.least(
                  F.floor(F.col("confidence") * 10), F.lit(9))).cast("int")))
    return (binned.groupBy("model_name", "model_version", "decile")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.avg("confidence").alias("mean_probability"),
                 F.avg("hit").alias("accuracy"))
            .withColumn("gap", F.col("accuracy") - F.col("mean_probability")))


# Share given to a grade that one side never has, so the log ratio of the
# stability index stays finite; 1e-4 is the usual floor.
PSI_FLOOR = 1e-4

_PSI_TERM = "(greatest({o}, {f}) - greatest({e}, {f})) * ln(greatest({o}, {f}) / greatest({e}, {f}))"
_TRAIN_COMPLETE = " AND ".join([f"{c} IS NOT NULL AND NOT isnan({c})" for c in MEASUREMENTS]
                               + ["quality IS NOT NULL", "split = 'train'"])
PREDICTION_DRIFT_BY_MONTH_SQL = f"""
WITH s AS (SELECT model_name, model_version, strftime(timezone('UTC', scored_at), '%Y-%m') AS month, prediction
           FROM ({_DEDUPED}) WHERE prediction IS NOT NULL),
o AS (SELECT model_name, model_version, month, prediction AS grade, count(*) AS n FROM s
      GROUP BY model_name, model_version, month, prediction),
g AS (SELECT model_name, model_version, month, sum(n) AS rows FROM o GROUP BY model_name, model_version, month),
t AS (SELECT CAST(quality AS DOUBLE) AS grade FROM wine_samples WHERE {_TRAIN_COMPLETE}),
e AS (SELECT grade, count(*) / (SELECT count(*) FROM t) AS share FROM t GROUP BY grade),
grades AS (SELECT grade FROM e UNION SELECT grade FROM o),
grid AS (SELECT g.model_name, g.model_version, g.month, g.rows, grades.grade,
                coalesce(o.n, 0) / g.rows AS observed, coalesce(e.share, 0) AS expected
         FROM g CROSS JOIN grades
         LEFT JOIN o ON o.model_name = g.model_name AND o.model_version = g.model_version
                    AND o.month = g.month AND o.grade = grades.grade
         LEFT JOIN e ON e.grade = grades.grade)
SELECT model_name, model_version, month, CAST(max(rows) AS BIGINT) AS rows,
       sum({_PSI_TERM.format(o="observed", e="expected", f=PSI_FLOOR)}) AS psi
FROM grid GROUP BY model_name, model_version, month
"""


def _psi_term(observed, expected):
    o = F.greatest(observed, F.lit(PSI_FLOOR))
    e = F.greatest(expected, F.lit(PSI_FLOOR))
    return (o - e) * F.log(o / e)


def prediction_drift(scores: DataFrame, train: DataFrame) -> DataFrame:
    """Population stability index of the predicted grades per model version
    and UTC month of scoring, against the grade mix of the training rows:
    ``sum((o - e) * ln(o / e))`` over grades, with shares floored at
    ``PSI_FLOOR``. Below 0.1 is usually read as stable, above 0.25 as a
    shift worth a look.

    Both sides are grouped aggregations with map-side partial counts; they
    meet in an equi-join on the grade over a few aggregated rows. Grades of
    the training mix that a month never predicts add ``term(0, e)`` each:
    that is the sum over all training grades (one scalar) minus the terms of
    the grades the month did predict, so no month x grade grid is built."""
    key = ["model_name", "model_version", "month"]
    cells = (scores.groupBy(*key, F.col("prediction").cast("double").alias("grade"))
             .agg(F.count(F.lit(1)).alias("n")))
    mix = train.groupBy(F.col("label").cast("double").alias("grade")).agg(F.count(F.lit(1)).alias("n"))
    total = mix.agg(F.sum("n")).first()[0] or 0
    if total == 0:
        raise ValueError("no complete training rows to compare predictions with")
    expected = mix.select("grade", (F.col("n") / F.lit(float(total))).alias("expected"))
    unseen_all = expected.agg(F.sum(_psi_term(F.lit(0.0), F.col("expected")))).first()[0] or 0.0
    rows = F.sum("n").over(Window.partitionBy(*key))
    shares = (cells.join(expected, "grade", "left")
              .withColumn("rows", rows)
              .withColumn("observed", F.col("n") / F.col("rows")))
    term = (_psi_term(F.col("observed"), F.coalesce(F.col("expected"), F.lit(0.0)))
            - F.when(F.col("expected").isNotNull(), _psi_term(F.lit(0.0), F.col("expected")))
            .otherwise(F.lit(0.0)))
    return (shares.groupBy(*key)
            .agg(F.max("rows").cast("bigint").alias("rows"), F.sum(term).alias("seen"))
            .select(*key, "rows", (F.col("seen") + F.lit(float(unseen_all))).alias("psi")))


def prediction_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether what each deployed model predicts drifts away, month by month,
    from the grade mix it was trained on; every logged prediction counts once,
    with or without a known grade (a null prediction is no grade and is left
    out)."""
    logged = model_scores(spark, data_dir).where(F.col("prediction").isNotNull())
    scores = dedupe_by_key(logged.select("score_id", "model_name", "model_version", "prediction", "scored_at"),
                           ["score_id"])
    scores = scores.select("model_name", "model_version", "prediction",
                           utc_month(spark, F.col("scored_at")).alias("month"))
    train = drop_incomplete(wine_samples(spark, data_dir).where(F.col("split") == "train"), FILE_COLUMNS)
    return prediction_drift(scores, train.select(F.col("quality").alias("label")))


COMPARE_MODELS_ON_SHARED_SAMPLES_SQL = """
WITH latest AS (
    SELECT model_name, model_version, sample_id, arg_max(prediction = label, (scored_at, score_id)) AS ok
    FROM model_scores WHERE label IS NOT NULL GROUP BY model_name, model_version, sample_id),
pairs AS (
    SELECT a.model_name AS model_a, a.model_version AS version_a, b.model_name AS model_b, b.model_version AS version_b,
           count(*) AS samples, count(*) FILTER (a.ok AND b.ok) AS both_right, count(*) FILTER (a.ok AND NOT b.ok) AS only_a_right,
           count(*) FILTER (b.ok AND NOT a.ok) AS only_b_right, count(*) FILTER (NOT a.ok AND NOT b.ok) AS neither_right
    FROM latest a JOIN latest b ON a.sample_id = b.sample_id AND (a.model_name, a.model_version) < (b.model_name, b.model_version)
    GROUP BY ALL)
SELECT *, (only_a_right - only_b_right) / sqrt(nullif(only_a_right + only_b_right, 0)) AS z FROM pairs
"""


def paired_outcomes(scores: DataFrame) -> DataFrame:
    """For each two model versions that scored some of the same samples: on how
    many of these both, one or neither was right, and McNemar's ``z``, positive
    if the first is better and null if they never differ.

    A version's latest score of a sample counts. Samples on which the same
    versions were right and wrong are counted first, and pairs are made of those
    few counts, so their number doesn't grow with the samples."""
    latest = (scores.where(F.col("label").isNotNull()).groupBy("sample_id", "model_name", "model_version")
              .agg(F.max(F.struct("scored_at", "score_id", (F.col("prediction") == F.col("label")).alias("ok"))).alias("last")))
    outcome = F.struct("model_name", "model_version", F.col("last.ok").alias("ok"))
    patterns = (latest.groupBy("sample_id").agg(F.array_sort(F.collect_list(outcome)).alias("outcomes"))
                .groupBy("outcomes").agg(F.count("*").alias("n")))
    pairs = (patterns.select("outcomes", "n", F.posexplode("outcomes").alias("at", "a"))
             .select("n", "a", F.explode(F.slice("outcomes", F.col("at") + 2, F.size("outcomes"))).alias("b")))
    a, b = F.col("a.ok"), F.col("b.ok")
    samples = lambda which: F.sum(F.when(which, F.col("n")).otherwise(0))
    counts = (pairs.groupBy(F.col("a.model_name").alias("model_a"), F.col("a.model_version").alias("version_a"),
                            F.col("b.model_name").alias("model_b"), F.col("b.model_version").alias("version_b"))
              .agg(F.sum("n").alias("samples"), samples(a & b).alias("both_right"), samples(a & ~b).alias("only_a_right"),
                   samples(~a & b).alias("only_b_right"), samples(~a & ~b).alias("neither_right")))
    differ = F.col("only_a_right") + F.col("only_b_right")
    return counts.withColumn("z", F.when(differ > 0, (F.col("only_a_right") - F.col("only_b_right")) / F.sqrt(differ)))


def compare_models_on_shared_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deployed model versions in pairs, on the samples that both have scored:
    tells a better model from one that met easier wines."""
    return paired_outcomes(model_scores(spark, data_dir))
