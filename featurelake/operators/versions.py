"""The version history of delivered bars: every state of a bar with the time span in which it was current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelake.operators.delivery_table import DeliveryTable
from featurelake.operators.features import COUNT_COLUMNS, PRICE_COLUMNS, parse_bar_fields

BAR_KEY = ["isin", "gmt_datetime"]
VERSION_VALUES = ["marketsegment", "securitytype", *PRICE_COLUMNS, *COUNT_COLUMNS]
STATE_SCHEMA = ("isin string, gmt_datetime timestamp, valid_from timestamp, marketsegment string, securitytype string, "
                "startprice double, maxprice double, minprice double, endprice double, numberofcontracts bigint, "
                "numberoftrades bigint")


def delivered_states(bars: DataFrame, tz: str = "UTC") -> DataFrame:
    """The state of each bar after each delivery time: the last line by (file_path, line_no) counts.

    Repeated lines of one delivery time are reduced before the shuffle.
    """
    parsed = parse_bar_fields(bars, tz).where(F.col("isin").isNotNull() & F.col("gmt_datetime").isNotNull())
    last = parsed.groupBy(*BAR_KEY, F.col("received_at").alias("valid_from")).agg(
        F.max(F.struct("file_path", "line_no", *VERSION_VALUES)).alias("last"))
    return last.select(*BAR_KEY, "valid_from", *[f"last.{c}" for c in VERSION_VALUES])


def version_spans(states: DataFrame) -> DataFrame:
    """Join neighbouring states with equal values into numbered versions.

    A window holds one bar's delivery times, of which there are few, however busy the instrument.
    """
    in_time = Window.partitionBy(*BAR_KEY).orderBy("valid_from")
    values = F.struct(*VERSION_VALUES)
    starts = states.withColumn("_same", F.lag(values).over(in_time).eqNullSafe(values)).where(~F.col("_same"))
    return starts.select(*BAR_KEY, F.row_number().over(in_time).cast("bigint").alias("version"), *VERSION_VALUES,
                         "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"))


def history_table(spark: SparkSession, path: str) -> DeliveryTable:
    """The states behind the history table at ``path``."""
    return DeliveryTable(spark, path, STATE_SCHEMA, (*BAR_KEY, "valid_from"))


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The history table at ``path``, empty when there is none yet."""
    return version_spans(history_table(spark, path).read())


def merge_into_history(spark: SparkSession, path: str, deliveries: DataFrame) -> None:
    """Merge raw bars of one or more whole deliveries into the history table at ``path``, one after another.

    Only the states that a delivery brings are stored; to merge one again changes nothing.
    """
    history_table(spark, path).merge(delivered_states(deliveries), F.unix_micros("valid_from").cast("string"))
