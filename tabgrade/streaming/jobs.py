"""Structured Streaming versions of the monitoring, scoring and ingest jobs.

Each job reads files landing in a folder, keeps its progress in a
checkpoint folder and writes results whose final state equals the batch job
over all the input, also when it is stopped and restarted in between:

* running metrics: streaming de-duplication of log lines by ``score_id``,
  then confusion cells in complete mode (the cells are few: versions x
  classes x classes), each micro-batch turning them into the metrics table;
* request scoring: de-duplication by ``request_id`` and scoring with a saved
  model; each micro-batch writes its own partition, so a replay replaces it;
* upload ingest: lines are staged per micro-batch, and an upload is loaded
  once a later upload has started (lines arrive in upload order) or when the
  input is declared finished. If lines of it arrive later still, it is loaded
  again as a whole, and readers take each upload from its last loading.

De-duplication without a watermark keeps every key seen in state, since a
copy may arrive any time later; large deployments should run with the
RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators.metrics import metrics
from ..operators.models import load_model
from ..plans.scoring import REQUEST_COLUMNS, read_predictions, score_requests, split_requests
from ..plans.uploads import ingest_frames
from ..sources.tables import read_if_there
from ..sources.uploads import TYPED_COLUMNS, TYPED_SCHEMA


def file_stream(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int | None) -> DataFrame:
    """Files landing in ``folder`` as a stream. Without ``files_per_batch``, all that have
    landed since the last run are one micro-batch, so the number of micro-batches, and
    what each costs besides its rows, doesn't grow with the number of files."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_running_metrics(spark: SparkSession, source: str, schema: StructType, out: str, checkpoint: str,
                        files_per_batch: int | None = None) -> None:
    """Process all log files now in ``source`` and keep ``out`` equal to the
    per-model-version metrics of every distinct log line seen so far."""
    lines = file_stream(spark, source, schema, files_per_batch).select(
        "score_id", "model_name", "model_version", "label", "prediction")
    cells = (lines.where(F.col("label").isNotNull()).dropDuplicates(["score_id"])
             .groupBy("model_name", "model_version", F.col("label").cast("double").alias("label"),
                      F.col("prediction").cast("double").alias("prediction"))
             .count())

    def publish(batch: DataFrame, batch_id: int) -> None:
        table = metrics(batch, by=["model_name", "model_version"], weight="count")
        table.write.mode("overwrite").parquet(out)

    query = (cells.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_running_metrics(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).select("model_name", "model_version", "rows", "accuracy", "f1")


def run_request_scoring(spark: SparkSession, source: str, schema: StructType, model_path: str, out: str,
                        checkpoint: str, files_per_batch: int | None = None) -> dict[str, str]:
    """Score every request file now in ``source`` with the saved model, each
    request once however often it is resubmitted. Predictions go to
    ``out/predictions`` by micro-batch and submission date, rejected ids to
    ``out/rejected`` by micro-batch. One query feeds both, so the source is read
    and de-duplicated once."""
    model = load_model(model_path)
    requests = file_stream(spark, source, schema, files_per_batch).select(*REQUEST_COLUMNS).dropDuplicates(["request_id"])
    pred_path, rej_path = f"{out}/predictions", f"{out}/rejected"

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            good, bad = split_requests(batch, dedupe=False)
            # Ranges of time give each task whole dates, hence about one file per date.
            scored = score_requests(spark, model, good.repartitionByRange("submitted_at", "request_id"))
            for rows, path, parts in ((scored, pred_path, ["batch_id", "submitted_date"]),
                                      (bad.select("request_id"), rej_path, ["batch_id"])):
                (rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
                 .option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path))
        finally:
            batch.unpersist()

    query = (requests.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return {"predictions": pred_path, "rejected": rej_path}


def read_streamed_predictions(spark: SparkSession, out: str) -> DataFrame:
    return read_predictions(spark, f"{out}/predictions")


def _low_mark(spark: SparkSession, out: str, step: int) -> int:
    """First staged batch that may still hold lines of an unloaded upload, as
    recorded by the last step before ``step``."""
    progress = read_if_there(spark, f"{out}/progress")
    if progress is None:
        return 0
    row = progress.where(F.col("step") < step).orderBy(F.col("step").desc()).select("low").first()
    return int(row["low"]) if row else 0


def staged_batches(spark: SparkSession, out: str, uploads: DataFrame) -> list[int]:
    """Numbers of the staged batches that hold lines of ``uploads``."""
    held = spark.read.parquet(f"{out}/staged_uploads").join(uploads, "upload_id", "left_semi")
    return sorted(int(r["batch_id"]) for r in held.select("batch_id").distinct().collect())


def _load_ready(spark: SparkSession, out: str, step: int, final: bool, staged: StructType) -> None:
    """Load the staged uploads that are complete and not loaded before
    ``step``, and load again those that got more lines since, writing under
    partition ``step`` so that a replay of the same step replaces its own output.
    Only staged batches from the low-water mark on are read (partition pruning on
    ``batch_id``), so a step costs about the lines of the uploads still open, not
    all lines seen so far. Of older batches, only those are read that hold lines of an
    upload to which late lines came. ``staged`` is the schema of the staged lines, since
    there may be none yet."""
    last_batch = step // 2
    low = _low_mark(spark, out, step)
    staging = spark.read.schema(staged).parquet(f"{out}/staging")
    seen = (staging
            .where((F.col("batch_id") >= low) & (F.col("batch_id") <= last_batch)))
    open_uploads = seen.select("upload_id", "uploaded_at").distinct()
    done, late = read_if_there(spark, f"{out}/loaded_uploads"), None
    if done is not None:
        done = done.where(F.col("step") < step).select("upload_id").distinct()
        open_uploads = open_uploads.join(done, "upload_id", "left_anti")
        if not final:
            late = seen.where(F.col("batch_id") == last_batch).select("upload_id").distinct().join(done, "upload_id")
            late = None if late.isEmpty() else late
    ready = open_uploads
    if not final:
        # Lines arrive in upload order: an upload is complete once a later one
        # has started. The horizon is one scalar, so it is applied as a literal.
        horizon = seen.agg(F.max("uploaded_at")).first()[0]
        ready = open_uploads.where(F.col("uploaded_at") < F.lit(horizon)) if horizon is not None else \
            open_uploads.limit(0)
    ready_ids = ready.select("upload_id")
    still_open = seen.join(open_uploads.join(ready_ids, "upload_id", "left_anti"), "upload_id", "left_semi")
    if late is not None:
        ready_ids = ready_ids.union(late)
        needed = (F.col("batch_id") >= low) | F.col("batch_id").isin(staged_batches(spark, out, late))
        seen = staging.where(needed & (F.col("batch_id") <= last_batch))
    lines = seen.join(ready_ids, "upload_id", "left_semi").drop("batch_id")
    records, refused = ingest_frames(lines)
    dynamic = {"partitionOverwriteMode": "dynamic"}
    (records.withColumn("step", F.lit(step)).write.mode("overwrite").options(**dynamic)
     .partitionBy("step", "status").parquet(f"{out}/records"))
    (refused.withColumn("step", F.lit(step)).write.mode("overwrite").options(**dynamic)
     .partitionBy("step").parquet(f"{out}/refused"))
    (ready_ids.withColumn("step", F.lit(step)).write.mode("overwrite").options(**dynamic)
     .partitionBy("step").parquet(f"{out}/loaded_uploads"))
    new_low = still_open.agg(F.min("batch_id")).first()[0]
    (spark.createDataFrame([(step, int(new_low) if new_low is not None else last_batch + 1)],
                           "step int, low int")
     .write.mode("overwrite").options(**dynamic).partitionBy("step").parquet(f"{out}/progress"))


def run_upload_ingest(spark: SparkSession, source: str, schema: StructType, out: str, checkpoint: str,
                      files_per_batch: int | None = None) -> None:
    """Stage every line file now in ``source`` and load the uploads that are
    complete. Micro-batch ``n`` stages its lines under ``staging/batch_id=n``,
    notes which uploads they belong to, and loads under step ``2n``; every write replaces its own partition, so a
    micro-batch replayed after a failure changes nothing twice."""
    lines = file_stream(spark, source, schema, files_per_batch)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("batch_id", F.lit(batch_id))
        for rows, name in ((batch, "staging"), (batch.select("batch_id", "upload_id").distinct(), "staged_uploads")):
            (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(f"{out}/{name}"))
        _load_ready(spark, out, 2 * batch_id, final=False, staged=batch.schema)

    query = (lines.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def finish_upload_ingest(spark: SparkSession, out: str) -> None:
    """Declare the input finished: load the uploads still waiting for a later
    upload to start. Safe to repeat."""
    staged = read_if_there(spark, f"{out}/staging")
    if staged is None:
        return
    last = staged.agg(F.max("batch_id")).first()[0]
    _load_ready(spark, out, 2 * int(last) + 1, final=True, staged=staged.schema)


def _last_loading(spark: SparkSession, out: str, rows: DataFrame) -> DataFrame:
    """Rows of each upload from the step that loaded it last."""
    loaded = read_if_there(spark, f"{out}/loaded_uploads")
    if loaded is None:
        return rows
    return rows.join(loaded.groupBy("upload_id").agg(F.max("step").cast("int").alias("step")), ["upload_id", "step"], "left_semi")


def read_streamed_typed(spark: SparkSession, out: str) -> DataFrame:
    """The typed table that the upload ingest keeps; empty if nothing was loaded."""
    rows = spark.read.schema(f"{TYPED_SCHEMA}, step int, status string").parquet(f"{out}/records")
    return _last_loading(spark, out, rows.where("status = 'loaded'")).select(*TYPED_COLUMNS)


def read_streamed_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Records that the upload ingest did not load, with the reason."""
    rows = (spark.read.schema("upload_id bigint, record_no int, reason string, fields array<string>, step int, status string")
            .parquet(f"{out}/records"))
    return _last_loading(spark, out, rows.where("status = 'quarantined'")).select("upload_id", "record_no", "reason", "fields")
