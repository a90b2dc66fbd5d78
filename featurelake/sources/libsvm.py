"""LIBSVM text: parse lines into label and dense features, and write data sets back.

A line is ``<label> <index>:<value> ...`` with 1-based indices.  Parsing is
done with built-in array and regular-expression functions, so it runs in the
JVM over whole partitions; invalid lines are flagged, not dropped silently,
so callers can quarantine them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.ml.functions import array_to_vector, vector_to_array

# A decimal number (label or feature value); a whole line is a label followed
# by index:value tokens separated by blanks.
NUMBER = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
LINE = rf"^{NUMBER}(?:[ \t]+\d+:{NUMBER})*\z"


def parse_libsvm(df: DataFrame, line_col: str = "line", num_features: int = 8) -> DataFrame:
    """Add ``label`` (double), ``features`` (array of ``num_features`` doubles) and ``valid``.

    Surrounding spaces and tabs are ignored and tokens are split on runs of
    blanks.  A line is valid when its first token is a number and every other
    token is ``index:value`` with an integer index in 1..num_features,
    indices strictly increasing.  Absent indices are 0.0.  For invalid lines
    ``label`` and ``features`` are NULL.

    The checks are one whole-line pattern plus array functions that compile
    to generated code (no per-token lambdas).
    """
    body = F.regexp_replace(F.col(line_col), r"^[ \t]+|[ \t]+\z", "")
    idx = F.regexp_extract_all(body, F.lit(r"[ \t](\d+):"), 1).try_cast("array<int>")
    vals = F.regexp_extract_all(body, F.lit(rf":({NUMBER})"), 1).try_cast("array<double>")
    valid = (
        body.rlike(LINE)
        & (F.size(F.array_compact(idx)) == F.size(idx))
        & (F.coalesce(F.array_min(idx), F.lit(1)) >= 1)
        & (F.coalesce(F.array_max(idx), F.lit(1)) <= num_features)
        & (F.array_sort(idx) == idx)
        & (F.size(F.array_distinct(idx)) == F.size(idx))
    )
    dense = F.array(*[F.coalesce(F.get(vals, F.array_position(idx, k) - 1), F.lit(0.0))
                      for k in range(1, num_features + 1)])
    valid = F.coalesce(valid, F.lit(False))
    label = F.regexp_extract(body, rf"^({NUMBER})", 1).try_cast("double")
    return df.select("*", F.when(valid, label).alias("label"), F.when(valid, dense).alias("features"),
                     valid.alias("valid"))


def feature(i: int, col: str = "features") -> Column:
    """Feature ``i`` (1-based, as in the file) of a dense feature array."""
    return F.element_at(F.col(col), i)


def valid_specimens(specimens: DataFrame, distinct_ids: bool = True) -> DataFrame:
    """Valid parsed specimens (``specimen_id, source, label, features``).

    Rows with one specimen_id are copies of one delivery, so with
    ``distinct_ids`` each id is kept once.
    """
    parsed = parse_libsvm(specimens).where("valid")
    if distinct_ids:
        parsed = parsed.dropDuplicates(["specimen_id"])
    return parsed.select("specimen_id", "source", "label", "features")


def quarantine_invalid(parsed: DataFrame, path: str, cols=("specimen_id", "line")) -> None:
    """Write invalid lines, unchanged, to ``path`` as Parquet."""
    parsed.where(~F.col("valid")).select(*cols).write.mode("overwrite").parquet(path)


def write_libsvm(df: DataFrame, path: str, label: str = "label", features: str = "features") -> None:
    """Write rows as LIBSVM text (1-based indices, zero values left out) with Spark's libsvm writer."""
    out = df.select(F.col(label).cast("double").alias("label"), array_to_vector(features).alias("features"))
    out.write.mode("overwrite").format("libsvm").save(path)


def read_libsvm(spark: SparkSession, path: str, num_features: int) -> DataFrame:
    """Read a LIBSVM folder into ``label`` and a dense ``features`` array."""
    raw = spark.read.format("libsvm").option("numFeatures", num_features).load(path)
    return raw.select("label", vector_to_array("features").alias("features"))
