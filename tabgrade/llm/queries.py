"""Training-text jobs over the Parquet tables of a folder. Each takes the session
and the folder, applies one operator to the whole table and returns all rows."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from ..workspace import job_dir
from .chunk_encoding import encode_and_decode, read_tokenizer
from .filter_audit import audit_filters
from .importance_resampling import resample_by_quality
from .language_mixture import held_out, identify_languages
from .latent_retrieval import find_benchmark_passages
from .merge_queries import encode_bytes, read_ranks
from .near_duplicates import near_duplicates
from .repeated_passages import remove_repeated_passages
from .site_lines import drop_boilerplate_lines
from .vector_lists import nearest_vectors
from .virtual_slots import rebalance, shard_rows

SHARDS = 40
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors of largest inner product for every twentieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes. ``slot`` is the document's
    place in its shard."""
    # A map of its own for each run: what an earlier run stored must not move this one's rows.
    maps = f"{job_dir(spark, 'slot_maps', data_dir)}/{spark.sparkContext.applicationId}-{os.urandom(4).hex()}"
    docs = read_table(spark, data_dir, "documents")
    rebalance(docs, SHARDS, maps)
    return shard_rows(docs, maps).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").cast("long").alias("slot"),
                       F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents the quality filter keeps, and their weights."""
    return resample_by_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return find_benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    kept_out = held_out(F.col("doc_id"))
    return (identify_languages(docs, docs.where(~kept_out))
            .select("doc_id", kept_out.alias("held_out"), "lang_pred", "score", "languages"))


def documents_without_site_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that their source repeats."""
    return drop_boilerplate_lines(read_table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of all documents, and digests of their ids and of the text
    decoded from them. ``tokenizers`` is the folder of tokenizer files; it
    defaults to the environment variable TOKENIZER_DIR."""
    tokenizer = read_tokenizer(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))
    return (encode_and_decode(read_table(spark, data_dir, "documents"), tokenizer)
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                    sha256(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
                    sha256(F.col("decoded")).alias("decoded_sha256")))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in repeated passages of 35 words or
    more, and a digest of the words left."""
    return (remove_repeated_passages(read_table(spark, data_dir, "documents"))
            .select("doc_id", "n_words", "n_removed", sha256(F.col("kept")).alias("kept_sha256")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs; the first
    of each group is kept."""
    return (near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=2)
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def document_byte_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Counts of byte-level tokens of all documents, and digests of their ids and
    of the bytes decoded from them. ``tokenizers`` is as in ``document_tokens``."""
    ranks = read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], BYTE_RANKS))
    return (encode_bytes(read_table(spark, data_dir, "documents"), ranks)
            .select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five text filters removes from each source, in every order."""
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
