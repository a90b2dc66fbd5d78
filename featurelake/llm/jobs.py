"""The operators of this package as jobs over the tables ``documents``, ``benchmark``, ``labels`` and ``embeddings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.llm import (compression, decontaminate, jaccard, mixing, neighbours, packing, quality, repeats, shards,
                             surrogates, vector_codes)
from featurelake.llm.tokenizer import Tokenizer
from featurelake.tables import read_table


def compression_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base text rules and compression bands for every document."""
    return compression.compression_quality(read_table(spark, tables_dir, "documents"))


def near_duplicate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near-duplicates and number of links for every document."""
    return jaccard.link_documents(read_table(spark, tables_dir, "documents"))


def _remainder():
    """Splits the labels in five by document; the documents with remainder 0 are held out."""
    return F.crc32(F.col("doc_id").cast("string")) % 5


def labelled_quality_scores(docs: DataFrame, labels: DataFrame, score_col: str = "score") -> DataFrame:
    """``docs`` with a quality score, learned from the labels that aren't held out."""
    model = quality.train_quality_model(docs, labels.filter(_remainder() != 0))
    return quality.score_quality(docs, model, score_col=score_col)


def quality_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, by a model that never sees a fifth of the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return labelled_quality_scores(docs, read_table(spark, tables_dir, "labels")).select(
        "doc_id", F.coalesce(_remainder() == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def benchmark_leak_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, and where."""
    return decontaminate.find_benchmark_items(read_table(spark, tables_dir, "documents"),
                                              read_table(spark, tables_dir, "benchmark")).drop("content")


def surrogate_job(spark: SparkSession, tables_dir: str, key: str = "change this key") -> DataFrame:
    """Every document with its personal data replaced by surrogates; pass a secret key of your own."""
    return surrogates.replace_entities(read_table(spark, tables_dir, "documents").select("doc_id", "text"), key)


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents, repeated so that large and small sources are evened out, in random order."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"))


def packed_token_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token ids in rows of 2,048."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), Tokenizer.from_file())


def balanced_shards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of near-equal bytes; equal texts share one."""
    placed = shards.balanced_shards(read_table(spark, tables_dir, "documents"), n_shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def repeated_bytes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur twice in the corpus."""
    return repeats.repeat_report(read_table(spark, tables_dir, "documents"))


def vector_code_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding as 16 bytes, with the error of its code."""
    return vector_codes.code_report(read_table(spark, tables_dir, "embeddings"))


def nearest_neighbour_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one."""
    return neighbours.nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
