"""Document lengths from flat token files that have no index, by scanning for the end-of-document id.

Files are cut into blocks that tasks read on their own.  A block knows where
its separators are, but not where the document at its start began; a prefix
scan over the blocks of a file carries that over from the blocks before.  The
scan sees one small row per block; the separators stay where they were read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelake.llm.tokenizer import END_OF_DOCUMENT
from featurelake.session import stage

BLOCK_BYTES = 8 << 20


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path in it for a path as Spark writes it (``file:/a`` has one slash)."""
    scheme, colon, rest = path.partition(":")
    if not colon:
        return fs.FileSystem.from_uri(f"file://{path}")
    return fs.FileSystem.from_uri(f"{scheme}:{'//' * (not rest.startswith('//'))}{rest}")


def scan_separators(spark: SparkSession, folder: str, separator: int = END_OF_DOCUMENT, id_bytes: int = 2,
                    block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``file, block_start, block_end, ends``: token positions in the file of each block's separators."""
    if block_bytes % id_bytes:
        raise ValueError("block_bytes must be a multiple of id_bytes")
    files = spark.read.format("binaryFile").load(folder).select("path", "length")
    blocks = (files.filter("length > 0")
              .select("path", "length", F.explode(F.expr(f"sequence(0L, length - 1, {block_bytes}L)")).alias("start"))
              .repartition("path", "start"))
    kind = f"<u{id_bytes}"

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, length, start in zip(*(c.to_pylist() for c in batch.columns)):
                if length % id_bytes:
                    raise ValueError(f"{path}: {length} bytes are no whole number of {id_bytes}-byte ids")
                store, name = open_store(path)
                with store.open_input_file(name) as file:
                    file.seek(start)
                    ids = np.frombuffer(file.read(min(block_bytes, length - start)), dtype=kind)
                first = start // id_bytes
                ends = np.flatnonzero(ids == separator) + first
                yield pa.RecordBatch.from_pydict({"file": [path], "block_start": [first],
                                                  "block_end": [first + len(ids)], "ends": [ends]})

    return blocks.mapInArrow(step, "file string, block_start long, block_end long, ends array<long>")


def document_lengths(spark: SparkSession, folder: str, separator: int = END_OF_DOCUMENT, id_bytes: int = 2,
                     block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``file, document, first_token, n_tokens`` for every document in the files of ``folder``.

    Documents are numbered from 0 in each file; the separator isn't counted, so two in a row enclose a document
    without tokens.  Ids after the last separator are a last document.  Empty files have no documents.
    """
    blocks = stage(scan_separators(spark, folder, separator, id_bytes, block_bytes), "token-blocks")
    whole = Window.partitionBy("file")
    before = whole.orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    # a file that doesn't end with a separator has one more document, which its last block closes
    open_end = ((F.col("block_end") == F.max("block_end").over(whole))
                & (F.coalesce("known", F.lit(-1)) != F.col("block_end") - 1))
    scanned = (blocks.select("file", "block_start", "block_end", F.size("ends").alias("n"),
                             F.when(F.size("ends") > 0, F.element_at("ends", -1)).alias("known"))
               .select("file", "block_start", open_end.alias("open_end"),
                       F.coalesce(F.last("known", ignorenulls=True).over(before), F.lit(-1)).alias("carried"),
                       F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier")))
    # written out, so that its measured size tells Spark to move this side of the join and not the separators
    stitched = (blocks.join(stage(scanned, "block-offsets"), ["file", "block_start"])
                .withColumn("ends", F.when(F.col("open_end"), F.concat("ends", F.array("block_end"))).otherwise(F.col("ends"))))
    starts = F.concat(F.array("carried"), "ends")
    return (stitched.select("file", "earlier", F.posexplode(F.arrays_zip(
        F.slice(starts, F.lit(1), F.size("ends")).alias("previous"), F.col("ends").alias("end"))).alias("k", "span"))
        .select("file", (F.col("earlier") + F.col("k")).alias("document"),
                (F.col("span.previous") + 1).alias("first_token"),
                (F.col("span.end") - F.col("span.previous") - 1).alias("n_tokens")))
