"""Mix sources to target weights by Poisson replication.

A source that should make up more of the mix than it does is repeated, one
that should make up less is thinned out.  Each document gets a number of
copies drawn from a Poisson distribution whose mean is its source's target
repetition rate; the draw inverts the distribution at a uniform number hashed
from the document, so it depends on neither partitioning nor retries.  All
steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelake.session import stage

#: Means above this are drawn as a sum of parts, since exp(-mean) loses precision.
MAX_MEAN = 32.0


def uniform(seed: int, *cols) -> Column:
    """A number in [0, 1) that depends only on the seed and the columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11) / F.lit(float(2**53))


def poisson_steps(mean: Column) -> Column:
    """The cumulative Poisson probabilities of 0, 1, 2, ... as far as a double can tell them from 1."""
    first = F.exp(-mean)
    last = (mean + 12 * F.sqrt(mean) + 30).cast("int")
    step = F.aggregate(
        F.sequence(F.lit(1), last),
        F.struct(first.alias("p"), first.alias("total"), F.array(first).alias("steps")),
        lambda acc, k: F.struct(
            (acc["p"] * mean / k).alias("p"), (acc["total"] + acc["p"] * mean / k).alias("total"),
            F.concat(acc["steps"], F.array(acc["total"] + acc["p"] * mean / k)).alias("steps")),
        lambda acc: acc["steps"])
    return step


def repetition_rates(docs: DataFrame, targets: DataFrame | None = None, exponent: float = 0.5) -> DataFrame:
    """One row per source with its size in characters and its mean number of copies.

    ``targets`` has a row (source, weight) for each source wanted; a source without one gets rate 0.  Without
    ``targets``, a source weighs its size to the power ``exponent``, which evens out large and small sources.  The
    mix keeps the size of the input.  Rows without a source form a source of their own.
    """
    sizes = stage(docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).alias("size")),
                  "source-sizes")
    if targets is None:
        weighed = sizes.withColumn("weight", F.pow("size", F.lit(exponent)))
    else:
        wanted = targets.select(F.col("source").alias("wanted"), "weight")
        weighed = (sizes.join(wanted, F.col("source").eqNullSafe(F.col("wanted")), "left").drop("wanted")
                   .withColumn("weight", F.coalesce(F.col("weight").cast("double"), F.lit(0.0))))
    size, weight = weighed.agg(F.sum("size"), F.sum("weight")).first()
    return weighed.withColumn("rate", F.col("weight") / F.lit(weight or 1.0) * F.lit(size or 0) / F.col("size"))


def mix_sources(docs: DataFrame, targets: DataFrame | None = None, exponent: float = 0.5, seed: int = 17) -> DataFrame:
    """All columns of ``docs`` plus ``copy`` (from 1), repeated to the target weights and shuffled globally.

    Documents that draw no copy are left out.  Repeated rows draw the same number; NULL and empty texts count one
    character.  A column of ``docs`` named ``copy`` is replaced.  An empty table gives an empty mix.
    """
    rates = repetition_rates(docs, targets, exponent)
    parts = F.greatest(F.lit(1), F.ceil(F.col("rate") / MAX_MEAN)).cast("int")
    # written out: one small row per source, whose measured size lets Spark broadcast it or not
    draws = stage(rates.select(F.col("source").alias("rate_source"), parts.alias("parts"),
                               poisson_steps(F.col("rate") / parts).alias("steps")), "source-draws")
    content = F.xxhash64("row.doc_id", "row.text")
    copies = F.aggregate(
        F.sequence(F.lit(1), F.col("parts")), F.lit(0),
        lambda total, part: total + F.size(F.filter("steps", lambda p: p <= uniform(seed, F.col("content"), part))))
    out = [c for c in docs.columns if c != "copy"]
    return (docs.select(F.struct("*").alias("row")).withColumn("content", content)
            .join(draws, F.col("row.source").eqNullSafe(F.col("rate_source")))
            .withColumn("n_copies", copies).filter("n_copies > 0")
            .select("row", "content", F.explode(F.sequence(F.lit(1), F.col("n_copies"))).alias("copy"))
            .withColumn("place", F.xxhash64(F.lit(seed + 1), "content", "copy"))
            .repartition("place").sortWithinPartitions("place")
            .select(*[F.col("row")[c].alias(c) for c in out], "copy"))
