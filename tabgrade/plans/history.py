"""What was known at an earlier time, for features that don't see the future."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleaning import dedupe_by_key
from ..operators.running import totals_before
from ..sources.tables import model_scores, wine_samples


def record_at_receipt(samples: DataFrame, scores: DataFrame) -> DataFrame:
    """For each sample what was known of its producer before its receipt: how many
    samples were graded, their mean and last grade, and the last logged prediction.

    Everything that happened to a producer at one time is summed up in one row. Totals
    over earlier rows are then added up in ranges of time, so that a producer of any
    size is spread over tasks. Ties go to the larger sample_id or score_id."""
    received = samples.select(
        "producer_id", F.col("received_at").alias("at"), F.when(F.col("quality").isNotNull(), F.struct("sample_id", "quality")).alias("grade"),
        F.lit(None).cast("struct<score_id: bigint, prediction: double>").alias("score"))
    scored = scores.join(samples.select("sample_id", "producer_id"), "sample_id").select(
        "producer_id", F.col("scored_at").alias("at"), F.lit(None).cast(received.schema["grade"].dataType).alias("grade"),
        F.struct("score_id", "prediction").alias("score"))
    times = received.union(scored).groupBy("producer_id", "at").agg(
        F.count("grade").alias("graded"), F.coalesce(F.sum("grade.quality"), F.lit(0)).alias("total"),
        F.max("grade")["quality"].alias("last_grade"), F.max("score")["prediction"].alias("last_prediction"))
    known = totals_before(times, ["producer_id"], ["at"], sums=["graded", "total"], lasts=["last_grade", "last_prediction"])
    return (samples.join(known.withColumnRenamed("at", "received_at"), ["producer_id", "received_at"])
            .select("sample_id", "producer_id", F.col("before_graded").cast("long").alias("graded"),
                    F.when(F.col("before_graded") > 0, F.col("before_total") / F.col("before_graded")).alias("mean_grade"),
                    F.col("before_last_grade").alias("last_grade"), F.col("before_last_prediction").alias("last_prediction")))


PRODUCER_RECORD_AT_RECEIPT_SQL = """
WITH w AS (SELECT DISTINCT ON (sample_id) sample_id, producer_id, received_at, quality FROM wine_samples),
grades AS (SELECT a.sample_id, count(b.quality) AS graded, avg(b.quality) AS mean_grade, arg_max(b.quality, (b.received_at, b.sample_id)) AS last_grade
           FROM w a LEFT JOIN w b ON a.producer_id = b.producer_id AND b.received_at < a.received_at AND b.quality IS NOT NULL GROUP BY a.sample_id),
scores AS (SELECT a.sample_id, arg_max(s.prediction, (s.scored_at, s.score_id)) AS last_prediction
           FROM w a JOIN w b ON a.producer_id = b.producer_id JOIN model_scores s ON s.sample_id = b.sample_id AND s.scored_at < a.received_at GROUP BY a.sample_id)
SELECT sample_id, producer_id, graded, mean_grade, last_grade, last_prediction FROM w JOIN grades USING (sample_id) LEFT JOIN scores USING (sample_id)
"""


def producer_record_at_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sample with its producer's record as known when it arrived."""
    samples = dedupe_by_key(wine_samples(spark, data_dir).select("sample_id", "producer_id", "received_at", "quality"), ["sample_id"])
    return record_at_receipt(samples, model_scores(spark, data_dir).select("score_id", "sample_id", "prediction", "scored_at"))
