"""The command line lists the jobs and runs one into a Parquet folder."""

from __future__ import annotations

from chartscope.cli import available_jobs, main


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert listed == set(available_jobs())
    assert {"wide_tier_comparison", "chart_rows", "rank_entities"} <= listed


def test_run_writes_parquet(spark, data_root, scratch_dir):
    out = f"{scratch_dir}/tiers"
    assert main(["wide_tier_comparison", f"{data_root}/sf0.001", "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["tier", "lo", "hi", "genre", "n", "pct", "rnk"]
    assert written.count() > 0
