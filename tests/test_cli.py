"""The command line runs a job and writes its result."""

from __future__ import annotations

from stepfree import cli


def test_list_names_every_job(capsys):
    assert cli.main(["--list"]) == 0
    printed = capsys.readouterr().out.split()
    assert "build_gold" in printed and printed == sorted(printed)


def test_unknown_job_is_refused(capsys):
    assert cli.main(["no_such_job", "/nowhere"]) == 2


def test_job_writes_parquet(spark, sf_small, scratch):
    out = f"{scratch}/levels"
    assert cli.main(["level_distribution", sf_small, "--output", out]) == 0
    written = spark.read.parquet(out)
    assert set(written.columns) == {"score_pmr", "n_stations", "taps", "tap_share", "station_share"}
    assert written.count() > 0
