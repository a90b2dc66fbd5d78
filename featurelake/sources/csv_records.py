"""CSV files with quoted line breaks, read by many tasks each, with the line number of every record.

Spark's line reader splits a file anywhere, but whether a line begins a record
depends on the quotes before it.  A first scan counts lines and quotes in each
split.  Running totals over the splits, one small row each, tell where every
split stands, so the second scan puts records together on its own.  Only
records that cross from one split into the next are gathered.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelake.session import stage
from featurelake.sources.csv import relative_path

SPLIT = ["source_file", "split"]


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(root).select(
        relative_path(F.col("_metadata.file_path"), root).alias("source_file"),
        F.col("_metadata.file_block_start").alias("split"), "value")


def _pieces(batch: pa.RecordBatch) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """The rows of each split in a batch; those of one split follow one another."""
    if batch.num_rows:
        files, splits = batch.column(0).dictionary_encode().indices.to_numpy(), batch.column(1).to_numpy()
        cuts = np.flatnonzero((np.diff(files) != 0) | (np.diff(splits) != 0)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            rows = batch.slice(a, b - a)
            yield (rows.column(0)[0].as_py(), int(splits[a])), rows


def _quotes(rows: pa.RecordBatch) -> np.ndarray:
    return pc.count_substring(rows.column(2), '"').to_numpy(zero_copy_only=False)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per split: lines, quotes, and its last line that begins a record if the split begins outside or inside quotes."""
    found: dict[tuple, list] = {}
    for batch in batches:
        for split, rows in _pieces(batch):
            state = found.setdefault(split, [0, 0, None, None])
            inside = (state[1] + np.concatenate([[0], np.cumsum(_quotes(rows))])) % 2
            for parity in (0, 1):
                begins = np.flatnonzero(inside[:-1] == parity)
                if len(begins):
                    state[2 + parity] = state[0] + int(begins[-1])
            state[0], state[1] = state[0] + rows.num_rows, int(inside[-1])
    if found:
        types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*[(*k, *v) for k, v in found.items()]), types)],
                                         [*SPLIT, "lines", "quotes", "last_outside", "last_inside"])


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines (source_file, split, value, lines before, inside quotes, first line of an open record) to records.

    A record that may go on in the next split, or that comes from the one before, is marked as a part.
    """
    current, held, first, line, quotes, part = None, [], 0, 0, 0, False
    made: list[tuple] = []

    def flush() -> pa.RecordBatch:
        columns = list(zip(*made)) or [()] * 5
        types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.bool_()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                          [*SPLIT, "first_line", "record", "part"])

    for batch in batches:
        for split, rows in _pieces(batch):
            if split != current:
                if held:
                    made.append((*current, first, "\n".join(held), True))
                before, inside, opened = (rows.column(k)[0].as_py() for k in (3, 4, 5))
                current, held, line, quotes, part = split, [], before, inside, bool(inside)
                first = opened if inside else before + 1
            open_after = (quotes + np.cumsum(_quotes(rows))) % 2
            for text, still_open in zip(rows.column(2).to_pylist(), open_after.tolist()):
                line += 1
                if not held and not part:
                    first = line
                held.append(text)
                if not still_open:
                    made.append((*current, first, "\n".join(held), part))
                    held, part = [], False
            quotes = int(open_after[-1])
        yield flush()
        made = []
    if held:
        made.append((*current, first, "\n".join(held), True))
        yield flush()


def _fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(2 ** 31 - 1)
    for batch in batches:
        fields = pa.array([next(csv.reader([r]), []) for r in batch.column(2).to_pylist()], pa.list_(pa.string()))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), fields], ["source_file", "first_line", "fields"])


def csv_records(spark: SparkSession, root: str) -> DataFrame:
    """``source_file`` (relative), ``first_line`` (from 1) and ``record`` (raw text) of every record, headers included.

    Lines end at line feeds only.  A quote that is never closed makes the rest of its file one record.
    """
    splits = stage(_lines(spark, root).mapInArrow(
        _counted, "source_file string, split long, lines long, quotes long, last_outside long, last_inside long"), "csv-splits")
    earlier = Window.partitionBy("source_file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    placed = splits.withColumns({"before": F.coalesce(F.sum("lines").over(earlier), F.lit(0)),
                                 "inside": F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2})
    begun = F.col("before") + 1 + F.when(F.col("inside") == 0, F.col("last_outside")).otherwise(F.col("last_inside"))
    placed = placed.withColumn("begun", begun).withColumn("opened", F.last("begun", ignorenulls=True).over(earlier))
    # one row per file split, so this table is smaller than the files by a factor of millions; the join keeps line order
    lines = _lines(spark, root).join(F.broadcast(placed.select(*SPLIT, "before", "inside", "opened")), SPLIT)
    records = lines.select(*SPLIT, "value", "before", "inside", "opened").mapInArrow(
        _joined, "source_file string, split long, first_line long, record string, part boolean")
    records = stage(records, "csv-records")
    crossing = records.filter("part").groupBy("source_file", "first_line").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("split", "record"))), lambda p: p["record"]), "\n")
        .alias("record"))
    return records.filter("not part").select("source_file", "first_line", "record").unionByName(crossing)


def scan_numbered_csv(spark: SparkSession, root: str, columns: Sequence[str]) -> DataFrame:
    """``source_file``, ``first_line`` and the named ``columns`` (text) of every record below ``root``.

    Each file's first line names its columns; one that a file or a record lacks is NULL, and an empty field is ''.
    """
    parsed = csv_records(spark, root).select("source_file", "first_line", "record").mapInArrow(
        _fields, "source_file string, first_line long, fields array<string>")
    parsed = stage(parsed, "csv-fields")
    headers = parsed.filter("first_line = 1").select("source_file", F.col("fields").alias("header"))
    return parsed.filter("first_line > 1").join(headers, "source_file").select("source_file", "first_line", *[
        F.get("fields", F.nullif(F.array_position("header", F.lit(c)), F.lit(0)).cast("int") - 1).alias(c) for c in columns])
