"""Feature transforms of the market-bar job.

The job turns raw price bars into a training table: each bar's relative
range, the next bar's range of the same instrument as the label, and
frequency-ranked codes for the three text columns.  All steps are DataFrame
expressions; the only shuffles are the instrument-ordered window and the
small code-book aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurelake.functions.parsing import compose_utc_timestamp, parse_decimal, parse_long
from featurelake.operators.ranking import ordinal_rank
from featurelake.session import stage

# The eleven text columns of a delivered bar file, in delivery order.
BAR_COLUMNS = [
    "marketsegment", "isin", "securitytype",
    "startprice", "maxprice", "minprice", "endprice",
    "numberofcontracts", "numberoftrades", "date", "time",
]
PRICE_COLUMNS = ["startprice", "maxprice", "minprice", "endprice"]
COUNT_COLUMNS = ["numberofcontracts", "numberoftrades"]
CATEGORY_COLUMNS = ["marketsegment", "isin", "securitytype"]
# The training table: label first, then the ten features.
FEATURE_COLUMNS = [
    "next_pct_change", "pct_change", *PRICE_COLUMNS, *COUNT_COLUMNS,
    "marketsegment_category", "isin_category", "securitytype_category",
]


def parse_bar_fields(bars: DataFrame, tz: str = "UTC") -> DataFrame:
    """Cast prices to double and counts to bigint (bad text -> NULL) and add ``gmt_datetime``."""
    cols = []
    for name in bars.columns:
        if name in PRICE_COLUMNS:
            cols.append(parse_decimal(name).alias(name))
        elif name in COUNT_COLUMNS:
            cols.append(parse_long(name).alias(name))
        else:
            cols.append(F.col(name))
    return bars.select(*cols, compose_utc_timestamp("date", "time", tz).alias("gmt_datetime"))


def relative_range(df: DataFrame, high: str = "maxprice", low: str = "minprice", close: str = "endprice",
                   out: str = "pct_change") -> DataFrame:
    """``(high - low) / close``: the range within one bar as a fraction; NULL for a zero close."""
    return df.withColumn(out, F.try_divide(F.col(high) - F.col(low), F.col(close)))


def next_value_label(df: DataFrame, value: str, key: str, time_col: str, tiebreak: Sequence[str],
                     out: str, bucket_seconds: int = 86_400) -> DataFrame:
    """``out`` = ``value`` of the next row of the same ``key`` (NULL on the key's last row).

    Rows are ordered by ``time_col`` (NULL first) and then ``tiebreak``, which
    must make the order total.  NULL keys form one group.

    A plain ``lead`` over ``partitionBy(key)`` puts a whole instrument into one
    task, and one instrument may hold a large share of all bars.  Here the
    window runs per (key, time bucket); rows without a time are bucketed by the
    first tie-break column instead.  The last row of a bucket takes the first
    value of the key's next non-empty bucket, found on a table with one row
    per bucket.  The result equals the plain ``lead`` for any gap length.
    """
    tiebreak = list(tiebreak)
    t = F.col(time_col)
    bucketed = df.withColumn(
        "_gk",
        F.struct(
            F.col(key).alias("k"),
            F.floor(F.unix_micros(t) / F.lit(bucket_seconds * 1_000_000)).alias("d"),
            F.when(t.isNull(), F.col(tiebreak[0])).alias("f"),
        ),
    )
    order = [t.asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in tiebreak]]
    w = Window.partitionBy("_gk").orderBy(*order)
    within = (bucketed.withColumn("_lead", F.lead(value).over(w))
              .withColumn("_last", F.lead(F.lit(True)).over(w).isNull()))
    # Each bucket's first value: aggregated on every partition before the
    # shuffle, so only one small row per bucket and partition moves.
    firsts = bucketed.groupBy("_gk").agg(
        F.min(F.struct(t.alias("t"), *[F.col(c) for c in tiebreak], F.col(value).alias("v"))).getField("v")
        .alias("_first_value"))
    wb = Window.partitionBy(F.col("_gk.k")).orderBy(F.col("_gk.d").asc_nulls_first(), F.col("_gk.f").asc_nulls_first())
    following = firsts.select("_gk", F.lead("_first_value").over(wb).alias("_next_first"))
    joined = within.join(following, "_gk", "left")
    return joined.withColumn(out, F.when(F.col("_last"), F.col("_next_first")).otherwise(F.col("_lead"))).drop(
        "_gk", "_lead", "_last", "_next_first")


def category_codebook(df: DataFrame, cols: Sequence[str] = tuple(CATEGORY_COLUMNS)) -> DataFrame:
    """One row per (column, distinct value): ``rows`` holding it and its ``code``.

    code = 0-based rank by descending row count, ties by ascending code-point
    order of the text; a NULL value gets the number of distinct non-NULL
    values of its column.  All columns are counted in one scan with map-side
    partial aggregation.
    """
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("p")).select("p.column", "p.value")
    counts = pairs.groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))
    # NULL comes last, so its place is the number of other values
    place = F.struct(F.col("value").isNull().alias("n"), (-F.col("rows")).alias("r"), F.col("value").alias("v"))
    return ordinal_rank(counts, place, ["column"]).select(
        "column", "value", "rows", (F.col("rank") - 1).cast("double").alias("code"))


def encode_categories(df: DataFrame, cols: Sequence[str], codebook: DataFrame, suffix: str = "_category") -> DataFrame:
    """Add ``<col>_category`` from a code book (NULL text gets the NULL code)."""
    out = df
    for c in cols:
        book = codebook.where(F.col("column") == c).select(F.col("value").alias(f"_v_{c}"), F.col("code").alias(c + suffix))
        out = out.join(book, out[c].eqNullSafe(book[f"_v_{c}"]), "left").drop(f"_v_{c}")
    return out


def training_table(df: DataFrame, label: str, features: Sequence[str], drop_incomplete: bool = True,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Label first, then the features; optionally drop rows with any NULL among them."""
    cols = [*keep, label, *features]
    out = df.select(*cols)
    if drop_incomplete:
        out = out.dropna(subset=[label, *features])
    return out


def bar_features(bars: DataFrame, tz: str = "UTC", order_cols: Sequence[str] = ("file_path", "line_no"),
                 keep: Sequence[str] = ("file_path", "line_no", "isin", "gmt_datetime")) -> DataFrame:
    """Raw text bars to the next-bar feature table, one row per input row.

    ``order_cols`` break ties between bars of one instrument with equal times.
    """
    parsed = parse_bar_fields(bars, tz)
    ranged = relative_range(parsed)
    labelled = next_value_label(ranged, "pct_change", "isin", "gmt_datetime", list(order_cols), "next_pct_change")
    # The code book is small (one row per distinct value) and feeds three
    # joins, so it is computed once and written as a snapshot of this run
    # (a cache could serve an older snapshot of the same path).
    book = stage(category_codebook(bars), "category-codebook")
    coded = encode_categories(labelled, CATEGORY_COLUMNS, book)
    return coded.select(*keep, *FEATURE_COLUMNS)
