"""Jobs over JSON documents received by event handlers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.functions.jsonfn import integer_field, is_json_object, nest_result, to_json_keep_nulls
from featurelake.session import scratch_path
from featurelake.tables import read_table

# Declared shape of a profile document.
PROFILE_SCHEMA = "name string, age bigint, handles map<string,string>, languages map<string,array<string>>"
PROFILE_FIELDS = ["name", "age", "handles", "languages"]


def enrich_events(events: DataFrame, field: str = "S_state1", body: str = "body",
                  quarantine_path: str | None = None) -> DataFrame:
    """``S = A + B`` per calculation event, nested into the event text under ``field``.

    Bodies that are not one JSON object are written to ``quarantine_path``
    (when given) and left out.  S is NULL when A or B is missing or the sum
    leaves the 64-bit range.
    """
    flagged = events.withColumn("_ok", is_json_object(body))
    if quarantine_path is not None:
        flagged.where(~F.col("_ok")).drop("_ok").write.mode("overwrite").parquet(quarantine_path)
    good = flagged.where("_ok").select(
        "event_id", body, *[integer_field(body, k).alias(k) for k in ("A", "B", "D")])
    good = good.withColumn("S", F.try_add("A", "B"))
    return good.select("event_id", "A", "B", "D", "S", nest_result(body, field, F.col("S")).alias("enriched"))


def event_enrichment_job(spark: SparkSession, tables_dir: str, field: str = "S_state1") -> DataFrame:
    calc = read_table(spark, tables_dir, "payloads").where(F.col("source") == "calc")
    return enrich_events(calc, field, quarantine_path=scratch_path(spark, "event-quarantine"))


def parse_profiles(docs: DataFrame, body: str = "body") -> DataFrame:
    """Typed profile fields and their JSON text (NULLs kept) for bodies that are JSON objects."""
    good = docs.where(is_json_object(body))
    typed = good.select("event_id", F.from_json(F.col(body), PROFILE_SCHEMA).alias("p")).select("event_id", "p.*")
    return typed.withColumn("json", to_json_keep_nulls(F.struct(*PROFILE_FIELDS)))


def nested_json_roundtrip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    profiles = read_table(spark, tables_dir, "payloads").where(F.col("source") == "profile")
    return parse_profiles(profiles)
