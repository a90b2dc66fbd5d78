"""Error reports of an empty table keep their overall row."""

from __future__ import annotations

import pytest

from featurelake.plans import specimens


@pytest.mark.parametrize("job", [specimens.mdape_report_job, specimens.rmse_report_job, specimens.approx_mdape_job])
def test_overall_row_without_input(spark, sf001, tmp_dir, job):
    spark.read.parquet(f"{sf001}/specimens.parquet").limit(0).write.parquet(f"{tmp_dir}/specimens.parquet")
    rows = job(spark, tmp_dir).collect()
    assert [(r["source"], r["rows"]) for r in rows] == [(specimens.ALL, 0)]
