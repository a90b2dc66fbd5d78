"""Lake folders registered in the catalog."""

from __future__ import annotations

import os

from pyspark.sql import types as T

from featurelake.operators.features import BAR_COLUMNS
from featurelake.plans import bar_lake
from featurelake.sources import catalog
from featurelake.sources.catalog import register_lake_tables


def test_rows_written_later_are_visible(spark, tmp_dir):
    parquet, csv = f"{tmp_dir}/parquet", f"{tmp_dir}/csv"

    def write(n):
        rows = spark.range(n).selectExpr("id", "id / 4 AS share")
        rows.write.mode("append").parquet(parquet)
        rows.write.mode("append").option("header", "true").csv(csv)

    write(5)
    typed = T.StructType().add("id", "long").add("share", "double")
    tables = {"raw_rows": (parquet, "parquet", None, {}), "text_rows": (csv, "csv", typed, {"header": "true"})}
    spark.sql("DROP DATABASE IF EXISTS catalog_test CASCADE")
    for _ in range(2):  # registering again replaces
        columns = register_lake_tables(spark, "catalog_test", tables).collect()
        assert [tuple(c) for c in columns] == [(t, c, k, i) for t in tables
                                               for i, (c, k) in enumerate((("id", "bigint"), ("share", "double")), 1)]
    assert [spark.table(f"catalog_test.{t}").count() for t in tables] == [5, 5]
    write(3)
    assert [spark.table(f"catalog_test.{t}").count() for t in tables] == [8, 8]
    assert spark.table("catalog_test.text_rows").selectExpr("sum(share)").first()[0] == 3.25
    spark.sql("DROP DATABASE catalog_test CASCADE")


def test_lake_catalog_registers_each_table_once(spark, tmp_dir, monkeypatch):
    registered, register = [], catalog.register_folder

    def noted(session, database, name, *args, **options):
        registered.append(name)
        register(session, database, name, *args, **options)

    monkeypatch.setattr(catalog, "register_folder", noted)
    os.makedirs(f"{tmp_dir}/src")
    with open(f"{tmp_dir}/src/bars.csv", "w") as f:
        f.write(",".join(BAR_COLUMNS) + "\n")
        f.writelines(f"SEGA,AA1,FUT,10,12,9,10,5,2,2018-08-15,08:{minute:02}\n" for minute in range(60))
    columns = bar_lake.lake_catalog(spark, f"{tmp_dir}/src", f"{tmp_dir}/lake", "catalog_once").collect()
    assert registered == ["raw", "train", "validation", "test"]
    assert [sum(c["table_name"] == t for c in columns) for t in registered] == [11] * 4
    assert sum(spark.table(f"catalog_once.{t}").count() for t in registered[1:]) == 59
    spark.sql("DROP DATABASE catalog_once CASCADE")
