"""Registering lake folders in the catalog and describing their columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def register_folder(spark: SparkSession, database: str, name: str, path: str, source: str,
                    schema: T.StructType | None = None, **options: str) -> None:
    """Create or replace ``database.name`` over the files in ``path``; ``schema`` gives columns of a text format a type.

    It is a view, which lists the folder for each query.  Spark remembers the files of a table over a folder, so that
    rows written to the folder later would stay unseen.
    """
    columns = "*" if schema is None else ", ".join(
        f"try_cast({_quoted(f.name)} AS {f.dataType.simpleString()}) AS {_quoted(f.name)}" for f in schema)
    given = ", ".join(f"{_quoted(key)} = '{value}'" for key, value in options.items())
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(database)}")
    spark.sql(f"CREATE OR REPLACE VIEW {_quoted(database)}.{_quoted(name)} AS SELECT {columns} "
              f"FROM {source}.{_quoted(path)}{f' WITH ({given})' if given else ''}")


def describe_tables(spark: SparkSession, database: str, names: list[str]) -> DataFrame:
    """One row per table and column: ``table_name, column_name, data_type, position`` (1-based)."""
    rows = []
    for name in names:
        for i, col in enumerate(spark.catalog.listColumns(f"{database}.{name}")):
            rows.append((name, col.name, col.dataType, i + 1))
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string, position int")


def register_lake_tables(spark: SparkSession, database: str, tables: Mapping[str, tuple[str, str, T.StructType | None,
                                                                                       dict]]) -> DataFrame:
    """Register each ``name -> (path, source, schema, options)`` and describe the columns."""
    for name, (path, source, schema, options) in tables.items():
        register_folder(spark, database, name, path, source, schema, **options)
    return describe_tables(spark, database, list(tables))
