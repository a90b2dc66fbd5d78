"""Jobs over the delivered price-bar table.

Each ``*_job(spark, tables_dir)`` reads the ``bars`` table from a folder of
Parquet tables and returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelake.functions.parsing import utc_day
from featurelake.operators.bar_quality import bar_quality_report, current_bar_table, current_bars, merge_deliveries
from featurelake.operators.features import (bar_features, category_codebook, next_value_label, parse_bar_fields,
                                            relative_range)
from featurelake.operators.label_revisions import merge_and_report
from featurelake.operators.metrics import exact_median
from featurelake.operators.ranking import preview
from featurelake.operators.related import related_series
from featurelake.operators.splits import split_weighted
from featurelake.session import scratch_path
from featurelake.tables import read_table

# Raw bar columns in the order the table stores them.
BAR_TABLE_COLUMNS = [
    "file_path", "line_no", "marketsegment", "isin", "securitytype", "startprice", "maxprice", "minprice",
    "endprice", "numberofcontracts", "numberoftrades", "date", "time", "received_at",
]


def bar_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next-bar feature table: one row per bar with label, range, prices, counts and codes."""
    return bar_features(read_table(spark, tables_dir, "bars"))


def category_codebook_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every distinct text value of the three category columns."""
    return category_codebook(read_table(spark, tables_dir, "bars"))


def bar_quality_job(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Good and bad line counts per delivered file; bad lines go to a quarantine table."""
    bars = read_table(spark, tables_dir, "bars")
    path = quarantine_path or scratch_path(spark, "bar-quarantine")
    return bar_quality_report(bars, path)


def bar_current_job(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge every delivery into the current-bars table, and return it: one row per (isin, bar time)."""
    table = current_bar_table(spark, table_path or scratch_path(spark, "current-bars"))
    merge_deliveries(table, read_table(spark, tables_dir, "bars"))
    return table.read()


def label_revision_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Merge every delivery day, and report the bars and next-bar labels that each one added or changed."""
    return merge_and_report(spark, root or scratch_path(spark, "labelled-bars"), read_table(spark, tables_dir, "bars"))


def bar_preview(bars: DataFrame, n: int = 20, offset: int = 0) -> DataFrame:
    """Rows ``offset + 1`` to ``offset + n`` by (received_at, file_path, line_no), with their position."""
    order = [F.col("received_at").asc_nulls_first(), F.col("file_path").asc_nulls_first(),
             F.col("line_no").asc_nulls_first()]
    return preview(bars.select(*BAR_TABLE_COLUMNS), order, n, offset)


def bar_preview_job(spark: SparkSession, tables_dir: str, n: int = 20, offset: int = 0) -> DataFrame:
    return bar_preview(read_table(spark, tables_dir, "bars"), n, offset)


def weighted_split_job(spark: SparkSession, tables_dir: str, seed: int = 42,
                       weights: tuple[float, float, float] = (0.6, 0.2, 0.2)) -> DataFrame:
    """Every bar assigned to train, validation or test from a seeded hash of its key."""
    bars = read_table(spark, tables_dir, "bars").select("file_path", "line_no")
    return split_weighted(bars, ["file_path", "line_no"], seed, weights)


def bar_gap_report(bars: DataFrame, min_gap_hours: float = 24.0) -> DataFrame:
    """Bars whose instrument's next bar comes more than ``min_gap_hours`` later.

    The next bar is found with the same skew-safe window as the next-bar
    label (instrument and day buckets), so a label that spans such a gap can
    be spotted or dropped.  Bars without a time, and last bars, are not listed.
    """
    parsed = parse_bar_fields(bars).where(F.col("isin").isNotNull())
    nxt = next_value_label(parsed.withColumn("_t", F.col("gmt_datetime")), "_t", "isin", "gmt_datetime",
                           ["file_path", "line_no"], "next_gmt_datetime")
    gap = (F.unix_micros("next_gmt_datetime") - F.unix_micros("gmt_datetime")) / F.lit(3_600_000_000.0)
    return nxt.where(F.col("gmt_datetime").isNotNull()).select(
        "isin", "file_path", "line_no", "gmt_datetime", "next_gmt_datetime", gap.alias("gap_hours")
    ).where(F.col("gap_hours") > min_gap_hours)


def bar_gap_job(spark: SparkSession, tables_dir: str, min_gap_hours: float = 24.0) -> DataFrame:
    """Bars followed by a gap of more than a day before the instrument's next bar."""
    return bar_gap_report(read_table(spark, tables_dir, "bars"), min_gap_hours)


def late_delivery_report(bars: DataFrame) -> DataFrame:
    """Per delivery day: bars received, bars received a day or more after their bar date, and corrections.

    A correction is a bar (instrument and bar time) delivered again in a later
    file with a different close.  Deliveries of one bar are ordered by
    (received_at, file_path, line_no) in a window keyed by instrument and bar
    time, so no window holds more than one bar's deliveries.
    """
    parsed = parse_bar_fields(bars)
    w = Window.partitionBy("isin", "gmt_datetime").orderBy("received_at", "file_path", "line_no")
    keyed = F.col("isin").isNotNull() & F.col("gmt_datetime").isNotNull()
    late = (F.datediff(utc_day("received_at"), utc_day("gmt_datetime")) >= 1).alias("late")
    prev_file = F.lag("file_path").over(w)
    prev_close = F.lag("endprice").over(w)
    flagged = parsed.where(keyed).select(
        utc_day("received_at").alias("delivery_day"), late,
        (prev_file.isNotNull() & (prev_file != F.col("file_path"))
         & ~prev_close.eqNullSafe(F.col("endprice"))).alias("correction"))
    # bars without an instrument or a time can't be corrections, and would all share one window
    flagged = flagged.unionByName(parsed.where(~keyed).select(
        utc_day("received_at").alias("delivery_day"), late, F.lit(False).alias("correction")))
    return flagged.groupBy("delivery_day").agg(
        F.count(F.lit(1)).alias("bars"),
        F.count_if(F.col("late")).alias("late_bars"),
        F.count_if(F.col("correction")).alias("corrections"),
    )


def late_delivery_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late bars and corrected closes per delivery day."""
    return late_delivery_report(read_table(spark, tables_dir, "bars"))


def instrument_activity(bars: DataFrame) -> DataFrame:
    """Per instrument and bar date (UTC): bars, traded contracts and trades, first and last bar time.

    Bars without an instrument or a valid time are left out.  The grouping
    key includes the day, and the sums are combined on each partition before
    the shuffle, so a busy instrument never lands whole in one task.
    """
    parsed = parse_bar_fields(bars).where(F.col("isin").isNotNull() & F.col("gmt_datetime").isNotNull())
    return parsed.groupBy("isin", utc_day("gmt_datetime").alias("bar_date")).agg(
        F.count(F.lit(1)).alias("bars"),
        F.sum("numberofcontracts").alias("contracts"),
        F.sum("numberoftrades").alias("trades"),
        F.min("gmt_datetime").alias("first_bar"),
        F.max("gmt_datetime").alias("last_bar"),
    )


def instrument_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily activity of every instrument in the bar feed."""
    return instrument_activity(read_table(spark, tables_dir, "bars"))


def segment_range_summary(bars: DataFrame) -> DataFrame:
    """Per market segment (exact text) and bar date: bars with a range, mean and exact median of pct_change.

    The median is the distributed exact median, so a busy segment-day is
    never gathered into one task.
    """
    ranged = relative_range(parse_bar_fields(bars)).where(
        F.col("gmt_datetime").isNotNull() & F.col("pct_change").isNotNull())
    keyed = ranged.select("marketsegment", utc_day("gmt_datetime").alias("bar_date"), "pct_change",
                          "file_path", "line_no")
    groups = ["marketsegment", "bar_date"]
    stats = keyed.groupBy(*groups).agg(F.count(F.lit(1)).alias("bars"), F.avg("pct_change").alias("mean_range"))
    med = exact_median(keyed, "pct_change", groups, out="median_range")
    cond = stats["marketsegment"].eqNullSafe(med["marketsegment"]) & (stats["bar_date"] == med["bar_date"])
    return stats.join(med, cond, "left").select(stats["marketsegment"], stats["bar_date"], "bars", "mean_range",
                                                "median_range")


def segment_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily distribution of bar ranges per market segment."""
    return segment_range_summary(read_table(spark, tables_dir, "bars"))


def daily_prices(current: DataFrame) -> DataFrame:
    """Open, high, low, close, volume and day-over-day return per instrument and UTC date of a current-bars table.

    NULLs are passed over within a day.  The previous close is that of the instrument's previous date with bars.
    """
    def at(price: str) -> Column:
        return F.when(F.col(price).isNotNull(), F.col("gmt_datetime"))

    days = current.groupBy("isin", F.to_date("gmt_datetime").alias("date")).agg(
        F.count("*").alias("bars"), F.min_by("startprice", at("startprice")).alias("open"),
        F.max("maxprice").alias("high"), F.min("minprice").alias("low"),
        F.max_by("endprice", at("endprice")).alias("close"),
        F.try_sum("numberofcontracts").alias("contracts"), F.try_sum("numberoftrades").alias("trades"))
    previous = F.lag("close").over(Window.partitionBy("isin").orderBy("date"))
    return days.withColumn("previous_close", previous).withColumn(
        "daily_return", F.try_divide("close", "previous_close") - 1)


def daily_price_job(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Replace the lake's daily price table from corrected bars, and return it."""
    path = table_path or scratch_path(spark, "daily-prices")
    daily_prices(current_bars(read_table(spark, tables_dir, "bars"))).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def related_instruments_job(spark: SparkSession, tables_dir: str, k: int = 5, min_days: int = 20) -> DataFrame:
    """For every instrument, those whose daily returns move most closely with its own."""
    days = daily_prices(current_bars(read_table(spark, tables_dir, "bars")))
    return related_series(days.select("isin", "date", F.col("daily_return").alias("value")), "isin", k, min_days)
