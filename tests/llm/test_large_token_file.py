"""One token file is worked on by several tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from featurelake.llm import separators


def test_documents_of_one_file_are_spread_over_tasks(spark, tmp_path):
    np.array([7, 7, 9] * 4_000 + [7], dtype="<u2").tofile(tmp_path / "a.bin")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        found = separators.document_lengths(spark, str(tmp_path), separator=9, block_bytes=200)
        rows = found.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set(setting, before)
    assert sorted((r.document, r.first_token, r.n_tokens) for r in rows) == [
        *((k, 3 * k, 2) for k in range(4_000)), (4_000, 12_000, 1)]
    assert len({r.task for r in rows}) > 1
