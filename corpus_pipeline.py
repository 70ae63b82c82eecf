"""Cleans a table of documents for training, stage by stage.

Each stage takes the session, the documents left so far and the folder of the
tables, and returns the documents that go on, with the same columns. The last
one returns tokens. ``run`` writes every stage's result to the shared checkpoint
folder and reads it again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabgrade.llm.chunk_encoding import encode_and_decode, read_tokenizer
from tabgrade.llm.importance_resampling import resample_by_quality
from tabgrade.llm.latent_retrieval import find_benchmark_passages
from tabgrade.llm.near_duplicates import near_duplicates
from tabgrade.llm.queries import WORD_TOKENIZER
from tabgrade.llm.site_lines import drop_boilerplate_lines
from tabgrade.sources.tables import read_table
from tabgrade.workspace import job_dir


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without those that the quality filter rejects."""
    rejected = resample_by_quality(docs, read_table(spark, sf_dir, "labels")).where("NOT kept").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def drop_site_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats."""
    return (drop_boilerplate_lines(docs).withColumn("n_chars", F.when(F.col("lines_dropped") > 0, F.length("text").cast("long"))
                                                    .otherwise(F.col("n_chars"))).select(*docs.columns))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    copies = near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without those that hold a benchmark item."""
    leaks = find_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document."""
    tokenizer = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))
    return encode_and_decode(docs, tokenizer).select("doc_id", "ids")


STAGES = [
    ("quality filter", keep_quality),
    ("site lines", drop_site_lines),
    ("near duplicates", keep_one_of_each),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokens of the documents that pass every stage."""
    folder = f"{job_dir(spark, 'corpus_pipeline', sf_dir)}/{spark.sparkContext.applicationId}-{os.urandom(4).hex()}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
