"""Jobs over replies of a scoring service: CSV and JSON predictions, softmax."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.functions.arrays import softmax, top_class
from featurelake.functions.jsonfn import parsed_variant
from featurelake.functions.parsing import parse_decimal
from featurelake.session import scratch_path
from featurelake.tables import read_table

BINARY_SHAPE = "predictions array<struct<score: double, predicted_label: double>>"
MULTICLASS_SHAPE = "array<array<double>>"


def explode_csv_predictions(replies: DataFrame, body: str = "body") -> DataFrame:
    """One row per comma-separated value: ``batch_id, position, value``.

    One trailing newline is removed first; tokens are trimmed; ``nan`` in any
    case is NaN; other text that is not a number is NULL; an empty body gives
    no rows.
    """
    text = F.regexp_replace(F.col(body), r"\n\z", "")
    tokens = F.when(text != "", F.split(text, ","))
    exploded = replies.select("batch_id", F.posexplode(tokens).alias("position", "tok"))
    tok = F.regexp_replace("tok", r"^\s+|\s+\z", "")
    value = F.when(F.lower(tok) == "nan", F.lit(float("nan"))).otherwise(parse_decimal(tok))
    return exploded.select("batch_id", F.col("position").cast("int"), value.alias("value"))


def prediction_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    replies = read_table(spark, tables_dir, "responses").where(F.col("content_type") == "text/csv")
    return explode_csv_predictions(replies)


def _parsed_replies(replies: DataFrame) -> DataFrame:
    ctype = F.col("content_type")
    shape = F.schema_of_variant(parsed_variant("body"))
    binary = F.from_json(F.when(ctype == "application/json", F.col("body")), BINARY_SHAPE)
    multi = F.from_json(F.when(ctype == "application/json;probs", F.col("body")), MULTICLASS_SHAPE)
    ok = (((ctype == "application/json") & shape.startswith("OBJECT") & binary["predictions"].isNotNull())
          | ((ctype == "application/json;probs") & shape.startswith("ARRAY") & multi.isNotNull()))
    # a value of another type parses to NULL as a number, but not as text
    binary_text, multi_text = (F.from_json("body", shape.replace("double", "string")) for shape in (BINARY_SHAPE, MULTICLASS_SHAPE))

    def missing(rows):
        return F.transform(rows, lambda p: F.struct(p["score"].isNull(), p["predicted_label"].isNull()))

    def missing_scores(lists):
        return F.transform(lists, lambda row: F.transform(row, lambda p: p.isNull()))

    complete = F.when(ctype == "application/json", missing(binary["predictions"]) == missing(binary_text["predictions"])
                      ).otherwise(missing_scores(multi) == missing_scores(multi_text))
    ok = ok & complete
    return replies.select("batch_id", "content_type", "body", F.coalesce(ok, F.lit(False)).alias("ok"),
                          binary["predictions"].alias("bin"), multi.alias("multi"))


def explode_json_predictions(replies: DataFrame, failures_path: str | None = None) -> DataFrame:
    """Rows of JSON replies: score and predicted_label (binary) or probabilities (multiclass).

    Replies that do not parse to the expected shape give no rows; when
    ``failures_path`` is given they are listed there.  A JSON null is a NULL
    value and concerns only its own row.
    """
    parsed = _parsed_replies(replies.where(F.col("content_type").isin("application/json", "application/json;probs")))
    if failures_path is not None:
        parsed.where(~F.col("ok")).select("batch_id", "content_type", "body").write.mode("overwrite").parquet(
            failures_path)
    good = parsed.where("ok")
    binary = good.where(F.col("content_type") == "application/json").select(
        "batch_id", F.posexplode("bin").alias("position", "p")).select(
        "batch_id", "position", "p.score", "p.predicted_label",
        F.lit(None).cast("array<double>").alias("probabilities"))
    multi = good.where(F.col("content_type") == "application/json;probs").select(
        "batch_id", F.posexplode("multi").alias("position", "probabilities")).select(
        "batch_id", "position", F.lit(None).cast("double").alias("score"),
        F.lit(None).cast("double").alias("predicted_label"), "probabilities")
    out = binary.unionByName(multi)
    return out.withColumn("position", F.col("position").cast("int"))


def prediction_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explode_json_predictions(read_table(spark, tables_dir, "responses"),
                                    scratch_path(spark, "reply-failures"))


def softmax_top_class(rows: DataFrame, scores: str = "probabilities") -> DataFrame:
    """Softmax probabilities, the top class (first on ties) and its probability."""
    usable = rows.where((F.size(scores) > 0) & ~F.exists(scores, lambda x: x.isNull()))
    probs = usable.select("batch_id", "position", softmax(scores).alias("probs"), top_class(scores).alias("top_class"))
    return probs.withColumn("top_prob", F.element_at("probs", F.col("top_class") + 1))


def softmax_top_class_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = explode_json_predictions(read_table(spark, tables_dir, "responses"))
    return softmax_top_class(parsed.where(F.col("probabilities").isNotNull()))
