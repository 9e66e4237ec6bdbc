"""The command-line runner and the session sizing rule."""

from __future__ import annotations

import tempfile

from fundlens.__main__ import job_names, main
from fundlens.session import TARGET_PARTITION_BYTES, session_settings, shuffle_partitions_for


def test_shuffle_partitions_follow_input_size():
    assert shuffle_partitions_for(0) == 8
    assert shuffle_partitions_for(100 * 2**40) == 100 * 2**40 // TARGET_PARTITION_BYTES
    assert session_settings(2**40)["spark.sql.shuffle.partitions"] == "4096"


def test_run_writes_the_job_result(spark, tiny):
    out = f"{tempfile.mkdtemp()}/fund_profile"
    assert "fund_profile" in job_names() and "fund_metrics" in job_names()
    assert main(["run", "fund_profile", "--tables", tiny, "--out", out]) == 0
    from fundlens import jobs

    stored = spark.read.parquet(out)
    expected = jobs.fund_profile(spark, tiny)
    assert stored.exceptAll(expected).count() == 0 and expected.exceptAll(stored).count() == 0
