"""Daily medians of forecast errors, from stored summaries that add up.

A date's errors are kept as a quantile sketch of bounded size.  Sketches merge,
so the median over all dates so far needs no error of an earlier date again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelake.operators.delivery_table import DeliveryTable

#: Size of the sketches: a median's rank is off by less than 0.4% of the errors (with 99% confidence).
SKETCH_SIZE = 1_024


def summary_table(spark: SparkSession, path: str) -> DeliveryTable:
    """The table at ``path`` with one summary per date."""
    return DeliveryTable(spark, path, "date date, errors bigint, sketch binary", ("date",))


def add_dates(table: DeliveryTable, errors: DataFrame) -> None:
    """Summarize ``errors`` (date, error) and store the summaries of dates that the table doesn't have yet.

    Dates must be whole: to add one again changes nothing.  NULL errors are left out.
    """
    fresh = errors.where(F.col("error").isNotNull()).join(table.read().select("date"), "date", "left_anti")
    daily = fresh.groupBy("date").agg(F.count("*").alias("errors"),
                                      F.kll_sketch_agg_double("error", SKETCH_SIZE).alias("sketch"))
    table.merge(daily, F.lit("dates"))


def error_trend(table: DeliveryTable) -> DataFrame:
    """Per date: ``errors``, their median ``mdape``, and both over all dates so far."""
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)  # one row per date

    def median(sketch: str):
        return F.kll_sketch_get_quantile_double(sketch, F.lit(0.5))

    summed = table.read().withColumn("errors_to_date", F.sum("errors").over(so_far)).withColumn(
        "to_date", F.kll_merge_agg_double("sketch", SKETCH_SIZE).over(so_far))
    return summed.select("date", "errors", median("sketch").alias("mdape"), "errors_to_date",
                         median("to_date").alias("mdape_to_date"))
