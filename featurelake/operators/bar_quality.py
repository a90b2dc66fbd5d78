"""Validation and current-state maintenance of delivered price bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.functions.parsing import compose_utc_timestamp, parse_decimal, parse_long, utc_day
from featurelake.operators.delivery_table import DeliveryTable
from featurelake.operators.features import COUNT_COLUMNS, PRICE_COLUMNS, parse_bar_fields

# Reasons a bar line is bad, in report order.
BAD_REASONS = ["missing_isin", "bad_time", "bad_price", "bad_count"]


def flag_bad_lines(bars: DataFrame, tz: str = "UTC") -> DataFrame:
    """Keep the raw columns and add one boolean per reason plus ``reasons`` (array of names)."""
    flags = {
        "missing_isin": F.col("isin").isNull(),
        "bad_time": compose_utc_timestamp("date", "time", tz).isNull(),
        "bad_price": F.greatest(*[parse_decimal(c).isNull() for c in PRICE_COLUMNS]),
        "bad_count": F.greatest(*[parse_long(c).isNull() for c in COUNT_COLUMNS]),
    }
    out = bars.select("*", *[e.alias(k) for k, e in flags.items()])
    reasons = F.filter(F.array(*[F.when(F.col(k), F.lit(k)) for k in BAD_REASONS]), lambda x: x.isNotNull())
    return out.withColumn("reasons", reasons)


def bar_quality_report(bars: DataFrame, quarantine_path: str | None = None, tz: str = "UTC") -> DataFrame:
    """Per delivered file: lines, bad lines and the count of each reason.

    When ``quarantine_path`` is given, the bad lines are written there
    unchanged, with their reasons, as Parquet.
    """
    flagged = flag_bad_lines(bars, tz)
    if quarantine_path is not None:
        (flagged.where(F.size("reasons") > 0).drop(*BAD_REASONS)
         .write.mode("overwrite").parquet(quarantine_path))
    return flagged.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.size("reasons") > 0).alias("bad_lines"),
        *[F.count_if(F.col(k)).alias(k) for k in BAD_REASONS],
    )


CURRENT_BAR_COLUMNS = [
    "isin", "gmt_datetime", "marketsegment", "securitytype", *PRICE_COLUMNS, *COUNT_COLUMNS,
    "received_at", "file_path", "line_no",
]
CURRENT_BAR_SCHEMA = ("isin string, gmt_datetime timestamp, marketsegment string, securitytype string, startprice double, "
                      "maxprice double, minprice double, endprice double, numberofcontracts bigint, numberoftrades bigint, "
                      "received_at timestamp, file_path string, line_no int")


def current_bars(rows: DataFrame, tz: str | None = "UTC") -> DataFrame:
    """One row per (isin, gmt_datetime): the latest delivery wins.

    The winner has the greatest (received_at, file_path, line_no).  ``rows``
    are raw bars (parsed here when ``tz`` is given) or an earlier result of
    this function; because the winner is a maximum, merging is associative and
    idempotent.  The aggregation is partial on each partition before the
    shuffle, so repeated deliveries of one bar never pile up in one task.
    """
    parsed = parse_bar_fields(rows, tz) if tz is not None else rows
    keyed = parsed.where(F.col("isin").isNotNull() & F.col("gmt_datetime").isNotNull())
    payload = [c for c in CURRENT_BAR_COLUMNS if c not in ("isin", "gmt_datetime")]
    best = keyed.groupBy("isin", "gmt_datetime").agg(
        F.max(F.struct(F.col("received_at"), F.col("file_path"), F.col("line_no"),
                       *[F.col(c) for c in payload if c not in ("received_at", "file_path", "line_no")])).alias("w"))
    return best.select("isin", "gmt_datetime", *[F.col(f"w.{c}").alias(c) for c in payload]).select(*CURRENT_BAR_COLUMNS)


def current_bar_table(spark: SparkSession, path: str) -> DeliveryTable:
    """The current-bars table at ``path``."""
    return DeliveryTable(spark, path, CURRENT_BAR_SCHEMA, ("isin", "gmt_datetime"), ("received_at", "file_path", "line_no"))


def merge_deliveries(table: DeliveryTable, bars: DataFrame, tz: str = "UTC") -> None:
    """Merge raw bars into a current-bars table, one delivery day (UTC) after another."""
    parsed = parse_bar_fields(bars, tz).where(F.col("isin").isNotNull() & F.col("gmt_datetime").isNotNull())
    table.merge(parsed.select(*CURRENT_BAR_COLUMNS), utc_day("received_at").cast("string"))
