"""Batch scoring of waiting requests and upkeep of the latest-score table."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import missing, utc_date
from ..operators.cleaning import dedupe_by_key, drop_incomplete
from ..operators.features import as_array
from ..operators.models import LOGISTIC_REGRESSION, fitted_classifier, load_model, save_model
from ..operators.moments import fill_gaps, mahalanobis, moments
from ..operators.profiling import feature_profile
from ..operators.running import numbered
from ..schema import MEASUREMENTS
from ..sources.tables import model_scores, pending_samples, read_if_there, wine_samples
from ..workspace import job_dir
from .training import fit_models, training_rows


def default_regression(spark: SparkSession, data_dir: str, path: str) -> PipelineModel:
    """Fit the default regression on the complete training rows, save it to
    ``path`` and return it as loaded back from there, as a scoring job would
    use it."""
    model = fit_models(training_rows(wine_samples(spark, data_dir), "train"),
                       kinds=[LOGISTIC_REGRESSION])[LOGISTIC_REGRESSION]
    save_model(model, path)
    return load_model(path)


REQUEST_COLUMNS = ("request_id", "submitted_at", *MEASUREMENTS)


def split_requests(requests: DataFrame, dedupe: bool = True):
    """One row per request (resubmissions are copies), split into scorable
    rows and rejected ones (a null or NaN measurement). Only the columns
    scoring needs are kept, before the de-duplication shuffle."""
    unique = requests.select(*REQUEST_COLUMNS)
    if dedupe:
        unique = dedupe_by_key(unique, ["request_id"])
    bad = F.lit(False)
    for m in MEASUREMENTS:
        bad = bad | F.col(m).isNull() | F.isnan(F.col(m))
    return unique.where(~bad), unique.where(bad)


def score_requests(spark: SparkSession, model: PipelineModel, requests: DataFrame) -> DataFrame:
    """``request_id, submitted_date, prediction, max_probability`` of each
    scorable request; the date is the UTC date of submission."""
    scored = model.transform(requests)
    return scored.select("request_id", utc_date(spark, F.col("submitted_at")).alias("submitted_date"),
                         "prediction", F.array_max(as_array("probability")).alias("max_probability"))


def score_pending(spark: SparkSession, model_path: str, requests: DataFrame, out_dir: str) -> dict[str, str]:
    """Score all waiting requests with the saved model at ``model_path``:
    predictions go to ``out_dir/predictions`` partitioned by submission date,
    rejected request ids to ``out_dir/rejected``. A rerun replaces both."""
    model = load_model(model_path)
    # Both writes read the de-duplicated requests: they are computed once
    # (one scan, one shuffle) and kept for the second write.
    unique = dedupe_by_key(requests.select(*REQUEST_COLUMNS), ["request_id"]).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        good, bad = split_requests(unique, dedupe=False)
        pred_path, rej_path = f"{out_dir}/predictions", f"{out_dir}/rejected"
        # Range-partitioning on (time, id) gives each task a few whole dates,
        # and splits a date holding many requests over several tasks, so the
        # write makes about one file per date instead of one per date and task.
        # It samples its input first, so it comes before the scoring.
        (score_requests(spark, model, good.repartitionByRange("submitted_at", "request_id"))
         .write.mode("overwrite").partitionBy("submitted_date").parquet(pred_path))
        bad.select("request_id").write.mode("overwrite").parquet(rej_path)
    finally:
        unique.unpersist()
    return {"predictions": pred_path, "rejected": rej_path}


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Predictions as written, by date; empty if there was nothing to score."""
    columns = "request_id bigint, prediction double, max_probability double, submitted_date date"
    return spark.read.schema(columns).parquet(path).select("request_id", "submitted_date", "prediction", "max_probability")


def score_pending_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every waiting request in batch with the saved default regression
    and write the predictions (by submission date) and the rejected ids."""
    out_dir = out_dir or job_dir(spark, "score_pending_requests", data_dir)
    model_path = f"{out_dir}/model"
    default_regression(spark, data_dir, model_path)
    paths = score_pending(spark, model_path, pending_samples(spark, data_dir), out_dir)
    return read_predictions(spark, paths["predictions"])


# ---------------------------------------------------------------------------
# Latest score per model version and sample.

MERGE_KEY = ("model_name", "model_version", "sample_id")
MERGE_BUCKETS = 64


def latest_per_key(rows: DataFrame) -> DataFrame:
    """Per key, the row with the latest ``scored_at``; ties go to the larger
    ``score_id``. A max over a struct is a partial aggregation, so a key
    with many rows collapses map-side before the shuffle."""
    best = F.max(F.struct("scored_at", "score_id", "prediction")).alias("best")
    return (rows.groupBy(*MERGE_KEY).agg(best)
            .select(*MERGE_KEY, "best.score_id", "best.prediction", "best.scored_at"))


def merge_scores(spark: SparkSession, batch: DataFrame, target: str, buckets: int = MERGE_BUCKETS) -> None:
    """Upsert a batch of logged scores into the latest-score table at
    ``target``.

    The table is partitioned into hash buckets of the key. Only buckets that
    the batch touches are read, merged with the batch and rewritten (dynamic
    partition overwrite), so a daily merge costs about the batch and the
    buckets it hits. The merged rows are checkpointed first: that cuts the
    lineage back to the files being replaced. Keeping the latest row per key
    is commutative and idempotent, so merging batches in any order, or the
    same batch twice, gives the same table.
    """
    bucket = F.pmod(F.xxhash64(*MERGE_KEY), F.lit(buckets)).cast("int")
    incoming = latest_per_key(batch).withColumn("bucket", bucket)
    current = read_if_there(spark, target)
    if current is not None:
        touched = incoming.select("bucket").distinct()
        current = current.join(touched, "bucket", "left_semi")
        incoming = latest_per_key(incoming.drop("bucket").unionByName(current.drop("bucket"))).withColumn(
            "bucket", bucket)
    merged = incoming.checkpoint(eager=True)
    # One task per bucket, so a merge writes one file in each.
    (merged.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(target))


def merge_latest_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The latest score per model version and sample, kept by upserting logged
    scores into a target table."""
    out_dir = out_dir or job_dir(spark, "merge_latest_scores", data_dir)
    target = f"{out_dir}/latest"
    # Pending daily batches are merged in one pass: keeping the latest row
    # per key gives the same table whatever the order or grouping of batches.
    merge_scores(spark, model_scores(spark, data_dir), target)
    return spark.read.parquet(target).select(*MERGE_KEY, "score_id", "prediction", "scored_at")


MERGE_LATEST_SCORES_SQL = """
SELECT model_name, model_version, sample_id,
       arg_max(score_id, (scored_at, score_id)) AS score_id,
       arg_max(prediction, (scored_at, score_id)) AS prediction,
       max(scored_at) AS scored_at
FROM model_scores GROUP BY model_name, model_version, sample_id
"""


def feature_drift(requests: DataFrame, train: DataFrame, spark: SparkSession) -> DataFrame:
    """Per UTC month of submission and measurement: how far the mean of the
    waiting requests sits from the training mean, in training standard
    deviations. Both sides are one grouped aggregation; they meet in an
    equi-join on the measurement name over a few aggregated rows."""
    monthly = feature_profile(requests.withColumn("month", F.date_format(utc_date(spark, F.col("submitted_at")),
                                                                         "yyyy-MM")),
                              MEASUREMENTS, by="month")
    base = (feature_profile(train.withColumn("all", F.lit("train")), MEASUREMENTS, by="all")
            .select("feature", F.col("mean").alias("train_mean"), F.col("stddev").alias("train_stddev")))
    shift = F.when(F.col("train_stddev") > 0, (F.col("mean") - F.col("train_mean")) / F.col("train_stddev"))
    return (monthly.join(base, "feature")
            .select("month", "feature", F.col("n").alias("requests"), "mean", "train_mean", "train_stddev",
                    shift.alias("shift")))


def feature_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the measurements of incoming requests drift away from what the
    models were trained on, month by month."""
    requests = dedupe_by_key(pending_samples(spark, data_dir).select(*REQUEST_COLUMNS), ["request_id"])
    train = training_rows(wine_samples(spark, data_dir), "train", keep=())
    return feature_drift(requests, train, spark)


def measurement_effects(model: PipelineModel, requests: DataFrame, means: dict[str, float]) -> DataFrame:
    """Per request and measurement: the grade that a multinomial regression
    predicts, its probability, and ``effect``, by how much that probability
    exceeds the one with this measurement alone at its mean.

    The regression is linear before the last step, so moving one measurement
    shifts each grade's score by a known amount; requests are scored once."""
    weights = fitted_classifier(model).coefficientMatrix.toArray()
    moved = [F.struct(F.lit(name).alias("measurement"), (F.col(name) - F.lit(means[name])).alias("distance"),
                      F.array(*[F.lit(float(w)) for w in weights[:, i]]).alias("weights"))
             for i, name in enumerate(model.stages[0].getInputCols())]

    def probability(scores):
        top = F.array_max(scores)
        total = F.aggregate(scores, F.lit(0.0), lambda so_far, s: so_far + F.exp(s - top))
        return F.exp(F.get(scores, F.col("prediction").cast("int")) - top) / total

    scored = (model.transform(requests).withColumn("scores", as_array("rawPrediction"))
              .select("request_id", "prediction", "scores", probability(F.col("scores")).alias("probability"),
                      F.explode(F.array(*moved)).alias("moved")))
    at_mean = F.zip_with("scores", "moved.weights", lambda s, w: s - w * F.col("moved.distance"))
    return scored.select("request_id", "moved.measurement", "prediction", "probability",
                         (F.col("probability") - probability(at_mean)).alias("effect"))


def explain_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each measurement of a waiting request speaks for or against the
    predicted grade. Requests that lack a measurement are left out."""
    train = training_rows(wine_samples(spark, data_dir), "train", keep=())
    model = fit_models(train, kinds=[LOGISTIC_REGRESSION])[LOGISTIC_REGRESSION]
    means = train.agg(*[F.avg(m).alias(m) for m in MEASUREMENTS]).first().asDict()
    complete, _ = split_requests(pending_samples(spark, data_dir))
    return measurement_effects(model, complete, means)


def outliers(requests: DataFrame, train: DataFrame, percent: int = 1) -> DataFrame:
    """``request_id, distance, unusual``: how far each request lies from the training
    rows (Mahalanobis distance), and whether fewer than ``percent`` in a hundred of
    those lie as far. The distance that decides is found by its number in the order of
    all distances, which is spread over tasks."""
    known = moments(train, MEASUREMENTS)
    distance = mahalanobis(known)
    last_usual = -(-known.n * percent // 100)
    limit = numbered(train.select((-distance).alias("nearness")), "nearness").where(F.col("number") == last_usual - 1).first()["nearness"]
    return requests.select("request_id", distance.alias("distance"), (-distance < F.lit(limit)).alias("unusual"))


def unusual_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Waiting requests whose measurements are unlike those of the training wines."""
    complete, _ = split_requests(pending_samples(spark, data_dir))
    return outliers(complete, training_rows(wine_samples(spark, data_dir), "train", keep=()))


def score_incomplete_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that lack measurements, scored with what the others suggest for the
    gaps: ``request_id, measurement, value, prediction``, one row for each gap."""
    train = training_rows(wine_samples(spark, data_dir), "train", keep=())
    model = fit_models(train, kinds=[LOGISTIC_REGRESSION])[LOGISTIC_REGRESSION]
    _, incomplete = split_requests(pending_samples(spark, data_dir))
    gaps = F.array_compact(F.array(*[F.when(missing(incomplete, m), F.lit(m)) for m in MEASUREMENTS]))
    filled = fill_gaps(incomplete.select("request_id", *MEASUREMENTS, gaps.alias("gaps")), moments(train, MEASUREMENTS))
    value = F.create_map(*[part for m in MEASUREMENTS for part in (F.lit(m), F.col(m))])
    return (model.transform(filled).withColumn("value", value).withColumn("measurement", F.explode("gaps"))
            .select("request_id", "measurement", F.col("value")[F.col("measurement")].alias("value"), "prediction"))
