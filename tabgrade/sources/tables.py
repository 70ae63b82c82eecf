"""Parquet tables of the lab: samples, pending requests, logged scores, raw
upload lines and the model catalog. Reads are lazy; Catalyst prunes columns
and pushes filters into the Parquet scan."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

WINE_SAMPLES = "wine_samples"
PENDING_SAMPLES = "pending_samples"
MODEL_SCORES = "model_scores"
CSV_UPLOADS = "csv_uploads"
MODEL_CATALOG = "model_catalog"
EMBEDDINGS = "embeddings"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def wine_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, WINE_SAMPLES)


def pending_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PENDING_SAMPLES)


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MODEL_SCORES)


def csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CSV_UPLOADS)


def model_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MODEL_CATALOG)


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EMBEDDINGS)


def read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is no folder or no file in
    it, as after writing no rows by partition. Any other trouble is an error."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
