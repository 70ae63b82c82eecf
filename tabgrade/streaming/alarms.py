"""Alarms while scores stream in, as soon as a model version errs too often.

Each model version keeps a sum that starts at 0. A wrong score adds 0.75, a right one
takes away 0.25, never below 0, so the sum climbs while over a quarter are wrong. At 10
it raises an alarm, which lasts until the sum is back at 0.

A climb begins when the sum leaves 0 and ends when it is back there, so each climb
raises one alarm or none. A micro-batch finds its climbs by running totals spread over
tasks, also if one version has most of the scores. What is left of an unfinished climb is
written under the micro-batch's number, as are its alarms. So a micro-batch repeated
after a failure starts from the same sums and replaces what it had written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators.running import totals_before
from ..sources.tables import read_if_there
from .jobs import file_stream

VERSION = ["model_name", "model_version"]
ORDER = ["scored_at", "score_id"]
# The sum in quarters, so that it stays a whole number.
WRONG, RIGHT, ALARM = 3, -1, 40

_ALARM = "raised struct<score_id: bigint, raised_at: timestamp>"
_CLIMB = f"model_name string, model_version int, step bigint, began_at timestamp, {_ALARM}"
_ALARMS = ("model_name string, model_version int, score_id bigint, began_at timestamp, raised_at timestamp, "
           "cleared_at timestamp")


def climbs(scores: DataFrame, unfinished: DataFrame) -> DataFrame:
    """Every climb among new ``scores`` (each once, with a label), one row each: its
    version, ``began_at``, the score that ``raised`` an alarm or null, whether that was
    ``known`` before, ``cleared_at`` or null, and the sum that is left (``step``).
    ``unfinished`` climbs of earlier scores go on; they come before any new score."""
    wrong = F.col("prediction") != F.col("label")
    new = scores.select(*VERSION, F.when(wrong, WRONG).otherwise(RIGHT).cast("bigint").alias("step"),
                        F.col("scored_at").alias("began_at"), F.lit(None).cast(_ALARM.partition(" ")[2]).alias("raised"), *ORDER)
    carried = unfinished.select("*", F.lit(None).cast("timestamp").alias("scored_at"), F.lit(None).cast("bigint").alias("score_id"))
    summed = totals_before(new.union(carried), VERSION, ORDER, sums=["step"]).withColumn("total", F.col("before_step") + F.col("step"))
    floor = F.least(F.lit(0), F.col("before_total"), F.col("total"))
    level = totals_before(summed, VERSION, ORDER, lows=["total"]).withColumn("level", F.col("total") - floor)
    place = F.struct(*ORDER)
    ends = totals_before(level.withColumn("end", F.when(F.col("level") == 0, place)), VERSION, ORDER, lasts=["end"])
    raised = F.when(F.col("score_id").isNull(), F.col("raised")).when(
        F.col("level") >= ALARM, F.struct("score_id", F.col("scored_at").alias("raised_at")))
    return (ends.withColumn("raised", raised).groupBy(*VERSION, "before_end").agg(
                F.min_by("began_at", F.when(F.col("level") > 0, place)).alias("began_at"),
                F.min_by("raised", F.when(F.col("raised").isNotNull(), place)).alias("raised"),
                F.max(F.col("score_id").isNull() & F.col("raised").isNotNull()).alias("known"),
                F.max(F.when(F.col("level") == 0, F.col("scored_at"))).alias("cleared_at"),
                F.max_by("level", place).alias("step"))
            .where("began_at IS NOT NULL").drop("before_end"))


def run_error_alarms(spark: SparkSession, source: str, schema: StructType, out: str, checkpoint: str,
                     files_per_batch: int | None = None) -> None:
    """Process all log files now in ``source``. Runs, or with ``files_per_batch`` files,
    arrive in order of time. Repeated log lines count once, lines without a label not at all."""
    lines = (file_stream(spark, source, schema, files_per_batch).where("label IS NOT NULL")
             .select(*VERSION, *ORDER, "label", "prediction").dropDuplicates(["score_id"]))

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        before = read_if_there(session, f"{out}/climbs/batch={batch_id - 1}") if batch_id else None
        unfinished = session.createDataFrame([], _CLIMB) if before is None else before.select(*VERSION, "step", "began_at", "raised")
        found = climbs(batch, unfinished).persist()
        try:
            (found.where("raised IS NOT NULL AND (NOT known OR cleared_at IS NOT NULL)")
             .select(*VERSION, "raised.score_id", "began_at", "raised.raised_at", "cleared_at")
             .coalesce(1).write.mode("overwrite").parquet(f"{out}/alarms/batch={batch_id}"))
            (found.where("step > 0").select(*VERSION, "step", "began_at", "raised")
             .coalesce(1).write.mode("overwrite").parquet(f"{out}/climbs/batch={batch_id}"))
        finally:
            found.unpersist()

    query = (lines.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_error_alarms(spark: SparkSession, out: str) -> DataFrame:
    """One row per alarm. An alarm that outlasts its micro-batch is written when it is
    raised and again when it is cleared; here both are one row."""
    written = spark.read.schema(_ALARMS).parquet(f"{out}/alarms")
    return (written.groupBy(*VERSION, "score_id", "began_at", "raised_at").agg(F.max("cleared_at").alias("cleared_at")))
