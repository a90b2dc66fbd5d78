"""From raw documents to packed training rows: one stage after another, each on all that the one before kept.

``STAGES`` lists (name, function); a function takes (spark, docs, tables_dir) and returns the next stage's documents,
the last one packed token rows.  ``run`` writes each result as Parquet below the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featurelake.llm import decontaminate, jaccard, mixing, packing
from featurelake.llm.jobs import labelled_quality_scores
from featurelake.llm.quality import THRESHOLD
from featurelake.llm.tokenizer import Tokenizer
from featurelake.session import stage
from featurelake.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    scored = labelled_quality_scores(docs, read_table(spark, tables_dir, "labels"), score_col="quality score")
    return scored.filter(scored["quality score"] >= THRESHOLD).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return jaccard.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return decontaminate.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def even_out_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin out documents towards the sources' target weights, and shuffle them."""
    return mixing.mix_sources(docs).select(*docs.columns)


def pack_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize and pack everything into rows of equal length."""
    return packing.pack_documents(docs, Tokenizer.from_file())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate join", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", even_out_sources),
    ("packed token ids", pack_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
