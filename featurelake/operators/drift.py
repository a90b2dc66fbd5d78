"""How far each month's values lie from all earlier ones: the two-sample Kolmogorov-Smirnov distance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurelake.operators.ranking import running_total
from featurelake.session import stage


def monthly_drift(df: DataFrame, month: str, features: Sequence[str]) -> DataFrame:
    """Per feature and month (but the first): row counts and the distance to the values of all earlier months.

    The distance needs, for each value of a month, how many earlier values are no greater.  Comparing every month
    with its whole past would grow with the square of the months.  Instead months are halved again and again: the
    months before a given one are a few left halves, one for each level where it lies in the right half.  So each
    distinct value takes part in one running total per level, and these are split by value range.
    """
    features = list(features)
    long = df.select(month, F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in features])).alias("f")
    ).groupBy("f.feature", F.col(month).alias("month"), "f.value").agg(F.count("*").alias("n"))
    counts = stage(long, "monthly-values")

    in_order = Window.partitionBy("feature").orderBy("month")
    months = counts.groupBy("feature", "month").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"))
    months = months.select("*", (F.row_number().over(in_order) - 1).alias("at"),
                           (F.sum("rows").over(in_order) - F.col("rows")).alias("earlier_rows"))
    months = stage(months, "months")
    levels = (months.agg(F.max("at")).first()[0] or 0).bit_length()

    # earlier values equal to this one; a window holds one row per month
    same_value = Window.partitionBy("feature", "value").orderBy("month")
    valued = counts.where(F.col("value").isNotNull()).withColumn("tied", F.sum("n").over(same_value) - F.col("n"))
    valued = valued.join(months.select("feature", "month", "at"), ["feature", "month"])
    # level -1 counts the month's own values; from level 0 on, left halves are counted and right halves ask
    halves = [F.struct(F.lit(-1).alias("level"), F.col("at").alias("block"), F.col("n").alias("amount"),
                       F.lit(True).alias("asks"))]
    for level in range(levels):
        right = F.shiftright("at", level) % 2 == 1
        halves.append(F.struct(F.lit(level).alias("level"), F.shiftright("at", level + 1).alias("block"),
                               F.when(right, F.lit(0)).otherwise(F.col("n")).alias("amount"), right.alias("asks")))
    parts = valued.select("feature", "month", "value", "n", "tied", F.explode(F.array(*halves)).alias("h")).select(
        "feature", "month", "value", "n", "tied", "h.*")
    summed = running_total(parts, "amount", F.struct("value", "asks"), ["feature", "level", "block"], "upto", "all")
    ranks = summed.where("asks").groupBy("feature", "month", "value", "n", "tied").agg(
        F.sum(F.when(F.col("level") < 0, F.col("upto")).otherwise(0)).alias("own"),
        F.sum(F.when(F.col("level") >= 0, F.col("upto")).otherwise(0)).alias("earlier"))

    # both shares are steps, so they differ most at a value of the month or just below one
    def apart(own, earlier):
        return F.abs(F.try_divide(own, F.col("rows")) - F.try_divide(earlier, F.col("earlier_rows")))

    distance = ranks.join(months, ["feature", "month"]).groupBy("feature", "month").agg(F.max(F.greatest(
        apart(F.col("own"), F.col("earlier")),
        apart(F.col("own") - F.col("n"), F.col("earlier") - F.col("tied")))).alias("distance"))
    return months.where(F.col("at") > 0).join(distance, ["feature", "month"], "left").select(
        "month", "feature", "rows", "earlier_rows", "nulls", "distance")
