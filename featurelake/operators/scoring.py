"""Scoring with fixed linear models, model variants and request payloads.

A linear model here is an intercept and one weight per feature; its score is
a plain array expression, so scoring stays in generated JVM code and a row's
prediction never depends on which other rows are scored with it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelake.operators.splits import uniform_draw


@dataclass(frozen=True)
class LinearModel:
    """``prediction = intercept + sum(weights[i] * x[i])``."""

    intercept: float
    weights: tuple[float, ...]

    def score(self, features: str | Column = "features") -> Column:
        """The prediction as a column expression over a dense feature array."""
        return linear_score(features, F.lit(float(self.intercept)), [F.lit(float(w)) for w in self.weights])


@dataclass(frozen=True)
class Variant:
    """A named model with a share of traffic."""

    name: str
    weight: float
    model: LinearModel


def linear_score(features: str | Column, intercept: Column, weights: list[Column]) -> Column:
    """``intercept + sum(w_i * x_i)`` summed left to right over the feature positions.

    Written out term by term (the width is known), so it compiles to plain
    arithmetic instead of an interpreted array lambda.
    """
    x = F.col(features) if isinstance(features, str) else features
    total = intercept.cast("double")
    for i, w in enumerate(weights):
        total = total + F.get(x, i) * w
    return total


def score_linear(df: DataFrame, model: LinearModel, features: str = "features", out: str = "prediction") -> DataFrame:
    """One prediction per input row."""
    return df.withColumn(out, model.score(features))


def score_variants(df: DataFrame, variants: Sequence[Variant], key: str, mode: str = "split", seed: int = 7,
                   features: str = "features") -> DataFrame:
    """Route rows to weighted variants (``split``) or score every row with every variant (``shadow``).

    In split mode each row's variant comes from a seeded hash of its key with
    a salt of its own, so routing is independent of partitioning and of the
    train/validation/test split hash.  Variants travel as a literal array, so
    shadow mode is an ``explode`` with no join.
    """
    specs = F.array(*[
        F.struct(F.lit(v.name).alias("name"), F.lit(float(v.model.intercept)).alias("b"),
                 F.array(*[F.lit(float(w)) for w in v.model.weights]).alias("w"))
        for v in variants
    ])
    if mode == "shadow":
        chosen = df.select("*", F.explode(specs).alias("_v"))
    elif mode == "split":
        total = float(sum(v.weight for v in variants))
        u = uniform_draw(f"{seed}:variant", key)
        idx = F.lit(len(variants) - 1)
        acc = 0.0
        bounds = []
        for i, v in enumerate(variants[:-1]):
            acc += v.weight / total
            bounds.append((i, acc))
        for i, bound in reversed(bounds):
            idx = F.when(u < F.lit(bound), F.lit(i)).otherwise(idx)
        chosen = df.withColumn("_v", F.element_at(specs, idx + 1))
    else:
        raise ValueError(f"unknown mode {mode!r}; use 'split' or 'shadow'")
    width = len(variants[0].model.weights)
    weights = [F.get(F.col("_v.w"), i) for i in range(width)]
    return chosen.select(
        "*", F.col("_v.name").alias("variant"),
        linear_score(features, F.col("_v.b"), weights).alias("prediction"),
    ).drop("_v")


def format_number(c: Column) -> Column:
    """Text of a double that reads back as the same double."""
    return c.cast("double").cast("string")


def scoring_payloads(batched: DataFrame, key: str, batch: str = "batch", features: str = "features") -> DataFrame:
    """One CSV request payload per batch: one line of comma-joined features per row, in key order.

    A batch holds a bounded number of rows (its size), so gathering it into
    one payload value is bounded too.
    """
    lines = batched.select(batch, key, F.array_join(F.transform(features, format_number), ",").alias("_line"))
    grouped = lines.groupBy(batch).agg(
        F.count(F.lit(1)).alias("rows"), F.min(key).alias("first_id"), F.max(key).alias("last_id"),
        F.sort_array(F.collect_list(F.struct(F.col(key), F.col("_line")))).alias("_items"))
    return grouped.select(batch, "rows", "first_id", "last_id",
                          F.array_join(F.transform("_items", lambda s: s["_line"]), "\n").alias("payload"))


def libsvm_requests(batched: DataFrame, key: str, line: str = "line", batch: str = "batch") -> DataFrame:
    """One LIBSVM request text per batch: its lines as delivered, trimmed, in key order.

    ``items`` keeps the batch's rows in the same order, to pair a reply with them.
    """
    others = [c for c in batched.columns if c not in (batch, key, line)]
    items = batched.groupBy(batch).agg(F.sort_array(F.collect_list(F.struct(
        key, F.btrim(F.col(line), F.lit(" \t")).alias("line"), *others))).alias("items"))
    return items.select(batch, F.array_join("items.line", "\n").alias("request"), "items")


def pair_replies(replied: DataFrame, reply: str = "reply", out: str = "prediction") -> DataFrame:
    """One row per item with its 0-based ``position`` and the reply's value there.

    A reply with more or fewer values than items, or with one that isn't a number, fails the job.
    """
    values = F.split(reply, ",")
    checked = F.when(F.size(values) == F.size("items"), values).otherwise(
        F.raise_error(F.concat(F.lit("reply does not fit its request: "), F.col(reply))))
    rows = replied.withColumn("_values", checked).select(
        "*", F.posexplode("items").alias("position", "_item"))
    text = F.get("_values", F.col("position"))
    number = text.try_cast("double")
    value = F.when(number.isNotNull() & ~F.isnan(number), number).otherwise(
        F.raise_error(F.concat(F.lit("reply value is not a number: "), text)).cast("double"))
    return rows.withColumn(out, value).select("*", "_item.*").drop("_item", "_values", "items", reply)
