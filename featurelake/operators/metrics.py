"""Evaluation measures over prediction tables, per group and overall.

All measures are aggregations.  The exact median uses a distributed running
total (:func:`featurelake.operators.ranking.running_total`) instead of Spark's
``median``, which keeps every value of a group in one task's memory; the
approximate median uses ``percentile_approx``'s bounded sketch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelake.functions.labels import ceil_predictions
from featurelake.operators.ranking import running_total, running_totals
from featurelake.session import stage

ALL = "all"


def with_overall(df: DataFrame, group: str, label: str = ALL) -> DataFrame:
    """The rows once per group and once more under the group value ``label``."""
    return df.unionByName(df.withColumn(group, F.lit(label)))


def with_overall_row(report: DataFrame, group: str, label: str, counts: Sequence[str]) -> DataFrame:
    """The report with a row for ``label`` even if no row was counted: zero ``counts``, NULL elsewhere."""
    blank = report.sparkSession.range(1).select(*[
        (F.lit(label) if f.name == group else F.lit(0 if f.name in counts else None)).cast(f.dataType).alias(f.name)
        for f in report.schema.fields])
    others = [F.max(c).alias(c) for c in report.columns if c != group]
    return report.unionByName(blank).groupBy(group).agg(*others).select(*report.columns)


def exact_median(df: DataFrame, value: str, group_cols: Sequence[str], out: str = "median") -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values for an even count).

    Equal values are counted before they move, and a running total over the different values finds the middle, so no
    task holds a whole group.  Groups whose values are all NULL are absent from the result.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*group_cols, value).agg(F.count("*").alias("_n"))
    summed = running_total(counts, "_n", F.col(value), group_cols, "_upto", "_total")

    def holds(position: Column) -> Column:
        return (F.col("_upto") - F.col("_n") < position) & (position <= F.col("_upto"))

    middle = summed.where(holds(F.floor((F.col("_total") + 1) / 2)) | holds(F.floor(F.col("_total") / 2) + 1))
    return middle.groupBy(*group_cols).agg(F.avg(value).alias(out))


def rmse(df: DataFrame, label: str, prediction: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Root mean squared error and row count per group."""
    err = F.pow(F.col(label) - F.col(prediction), 2)
    return df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(err)).alias("rmse"))


def ape_ceil(label: str, prediction: str, absolute_label: bool = False) -> Column:
    """``|label - ceil(prediction)| / label`` (``/ |label|`` when asked); NULL for a zero label."""
    denom = F.abs(F.col(label)) if absolute_label else F.col(label)
    return F.try_divide(F.abs(F.col(label) - ceil_predictions(prediction)), F.when(denom != 0, denom))


def mdape(df: DataFrame, label: str, prediction: str, group_cols: Sequence[str] = (),
          absolute_label: bool = False) -> DataFrame:
    """Exact median absolute percentage error of rounded-up predictions, per group.

    Returns ``rows`` (all rows), ``zero_labels`` (rows left out) and ``mdape``.
    """
    group_cols = list(group_cols)
    overall = not group_cols
    if overall:
        # The whole table as one group keyed by a constant, so the two parts meet in an equi-join.
        df, group_cols = df.withColumn("_all", F.lit(1)), ["_all"]
    scored = df.withColumn("_e", ape_ceil(label, prediction, absolute_label))
    counts = scored.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(label) == 0).alias("zero_labels"))
    med = exact_median(scored.where(F.col(label) != 0), "_e", group_cols, out="mdape")
    cond = None
    for g in group_cols:
        c = counts[g].eqNullSafe(med[g])
        cond = c if cond is None else cond & c
    out = counts.join(med, cond, "left").select(*[counts[g] for g in group_cols], "rows", "zero_labels", "mdape")
    return out.drop("_all") if overall else out


def approx_mdape(df: DataFrame, label: str, prediction: str, group_cols: Sequence[str] = (),
                 accuracy: int = 10_000) -> DataFrame:
    """Approximate MdAPE per group: a value of the group whose rank is within n / accuracy of the middle."""
    scored = df.withColumn("_e", ape_ceil(label, prediction))
    return scored.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(F.when(F.col(label) != 0, F.col("_e")), 0.5, accuracy).alias("mdape_approx"),
    )


def accuracy(df: DataFrame, label: str, prediction: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Row count and share of rows whose prediction equals the label, per group."""
    return df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"),
    )


def confusion_matrix(df: DataFrame, actual: str, predicted: str, classes: Sequence, prefix: str = "pred_",
                     actual_type: str = "int") -> DataFrame:
    """Counts with actual classes as rows and predicted classes as columns; empty cells are 0.

    Every class of ``classes`` gets a row and a column, even without records.
    The pivot is a single aggregation with explicit columns, so it needs no
    extra pass to discover the classes.
    """
    cells = df.groupBy(actual).agg(*[
        F.count_if(F.col(predicted) == F.lit(c)).alias(f"{prefix}{_name(c)}") for c in classes])
    spark = df.sparkSession
    all_rows = spark.createDataFrame([(c,) for c in classes], f"{actual} {actual_type}")
    out = all_rows.join(cells, actual, "left")
    return out.select(actual, *[F.coalesce(F.col(f"{prefix}{_name(c)}"), F.lit(0)).cast("bigint").alias(f"{prefix}{_name(c)}")
                                for c in classes])


def _name(c) -> str:
    return str(int(c)) if isinstance(c, float) and float(c).is_integer() else str(c)


def threshold_curve(scored: DataFrame, min_recall: float = 0.95) -> DataFrame:
    """Precision and recall at every distinct training score, taken as the least score that is predicted 1.

    ``scored`` has ``score``, ``label`` (0 or 1) and ``train`` (false: a test row, which never influences a choice).
    ``chosen`` marks the threshold of greatest precision among those with a recall of ``min_recall`` or more; the greater
    one in a tie.  ``position`` counts from the greatest threshold.
    """
    def hits(train: bool, label: int) -> Column:
        return F.count_if((F.col("train") == F.lit(train)) & (F.col("label") == label))

    counts = scored.groupBy("score").agg(hits(True, 1).alias("tp"), hits(True, 0).alias("fp"), hits(False, 1).alias("test_tp"),
                                         hits(False, 0).alias("test_fp"), F.max(F.col("train").cast("long")).alias("place"))
    summed = stage(running_totals(counts, ["tp", "fp", "test_tp", "test_fp", "place"], -F.col("score")), "threshold-totals")
    positives, test_positives = summed.agg(F.sum("tp"), F.sum("test_tp")).first()
    tp, fp, test_tp, test_fp = (F.col(f"{c}_so_far") for c in ("tp", "fp", "test_tp", "test_fp"))
    curve = summed.where("place = 1").select(
        F.col("place_so_far").alias("position"), F.col("score").alias("threshold"), tp.alias("true_positives"),
        fp.alias("false_positives"), (F.lit(positives) - tp).alias("false_negatives"),
        F.try_divide(tp, tp + fp).alias("precision"), F.try_divide(tp, F.lit(positives)).alias("recall"),
        F.try_divide(test_tp, test_tp + test_fp).alias("test_precision"),
        F.try_divide(test_tp, F.lit(test_positives)).alias("test_recall"))
    best = curve.where(F.col("recall") >= min_recall).orderBy(F.desc("precision"), "position").select("position").first()
    return curve.withColumn("chosen", F.col("position") == F.lit(best[0] if best else -1))
