"""The command-line job writes mart, outcomes and rejects."""

from parley.__main__ import main


def test_job_from_log(spark, sf001, tmp_path):
    mart, outcomes, rejects = (str(tmp_path / n) for n in ("mart", "outcomes", "rejects"))
    job = ["--tables", sf001, "--as-of", "2026-01-11 15:30", "--run-date", "2026-01-11",
           "--mart", mart, "--outcomes", outcomes, "--rejects", rejects]
    assert main(job) == 0
    assert spark.read.parquet(mart).count() > 0
    o = spark.read.parquet(outcomes)
    assert o.select("run_date").distinct().count() == 1
    assert o.count() == o.select("dialog_id").distinct().count()
    refused = spark.read.parquet(rejects).count()
    assert refused > 0
    assert main(job) == 0  # a repeated run adds nothing
    assert spark.read.parquet(outcomes).count() == o.count()
    assert spark.read.parquet(rejects).count() == refused
