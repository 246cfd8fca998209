"""Streaming jobs fed in several out-of-order files, with a restart in between.

The final result of every stream must equal the batch query over the whole
table, whatever the arrival order and however the run was cut.
"""

from __future__ import annotations

import os
import shutil
from collections import Counter

import pyarrow.parquet as pq
import pytest

from stepfree.operators.cleaning import clean_tap_counts
from stepfree.plans import gold, quality, traffic
from stepfree.streaming import taps as stream_taps
from stepfree.streaming.common import MAX_FILES_CONF, stream_folders

CHUNKS = 4


def same_rows(a, b) -> bool:
    """Same multiset of rows (the sample is small enough to compare on the driver)."""
    cols = a.columns
    return Counter(a.collect()) == Counter(b.select(*cols).collect())


def split_taps(source_dir: str, target_dir: str, chunks: list[int]) -> None:
    """Write the chosen chunks of the tap rows as separate files, latest rows first."""
    table = pq.read_table(f"{source_dir}/tap_counts.parquet")
    n = table.num_rows
    size = (n + CHUNKS - 1) // CHUNKS
    stamp = 1_700_000_000
    for k in chunks:
        part = table.slice((CHUNKS - 1 - k) * size, size)
        path = f"{target_dir}/tap_counts-{k}.parquet"
        pq.write_table(part, path)
        os.utime(path, (stamp + k, stamp + k))


@pytest.fixture()
def stream_dir(sf_small, scratch):
    for name in ("stop_areas", "access_ratings"):
        shutil.copyfile(f"{sf_small}/{name}.parquet", f"{scratch}/{name}.parquet")
    return scratch


@pytest.fixture()
def one_file_per_batch(spark):
    spark.conf.set(MAX_FILES_CONF, "1")
    yield
    spark.conf.unset(MAX_FILES_CONF)


def test_station_totals_survive_restart(spark, sf_small, stream_dir, one_file_per_batch, monkeypatch):
    monkeypatch.setattr(stream_taps, "COMPACT_EVERY", 2)
    split_taps(sf_small, stream_dir, [0, 1])
    stream_taps.stream_station_totals(spark, stream_dir)
    split_taps(sf_small, stream_dir, [2, 3])
    final = stream_taps.stream_station_totals(spark, stream_dir)
    batch = gold.first_row_totals(clean_tap_counts(spark.read.parquet(f"{sf_small}/tap_counts.parquet")))
    assert same_rows(final.select("ID_ZDC", "total_validations"), batch)
    _, out = stream_folders(spark, stream_dir, "station_totals")
    snapshots = spark.read.parquet(f"{out}/updates/snapshots").select("upto").distinct().collect()
    assert [r.upto for r in snapshots] == [2]


def test_state_covers_one_day_of_a_station(spark, sf_small, stream_dir, one_file_per_batch):
    split_taps(sf_small, stream_dir, list(range(CHUNKS)))
    stream_taps.stream_station_totals(spark, stream_dir)
    checkpoint, _ = stream_folders(spark, stream_dir, "station_totals")
    state = spark.read.format("statestore").load(checkpoint)
    clean = clean_tap_counts(spark.read.parquet(f"{sf_small}/tap_counts.parquet"))
    assert state.count() == clean.select("ID_ZDC", "JOUR").distinct().count()


def test_daily_taps_take_late_corrections(spark, sf_small, stream_dir, one_file_per_batch):
    split_taps(sf_small, stream_dir, [3, 0])
    stream_taps.stream_daily_taps(spark, stream_dir)
    split_taps(sf_small, stream_dir, [1, 2])
    final = stream_taps.stream_daily_taps(spark, stream_dir)
    assert same_rows(final, traffic.station_daily_taps(spark, sf_small))


def test_ranking_stream_equals_batch(spark, sf_small, stream_dir, one_file_per_batch):
    split_taps(sf_small, stream_dir, list(range(CHUNKS)))
    final = stream_taps.stream_priority_ranking(spark, stream_dir)
    assert same_rows(final, gold.priority_ranking(spark, sf_small))


def test_quarantine_and_dedup_streams(spark, sf_small, stream_dir, one_file_per_batch):
    split_taps(sf_small, stream_dir, [1, 3])
    stream_taps.stream_quarantine_taps(spark, stream_dir)
    stream_taps.stream_dedup_rows(spark, stream_dir)
    split_taps(sf_small, stream_dir, [0, 2])
    verdicts = stream_taps.stream_quarantine_taps(spark, stream_dir)
    assert same_rows(verdicts, quality.validate_tap_rows(spark, sf_small))
    deduped = stream_taps.stream_dedup_rows(spark, stream_dir)
    taps = spark.read.parquet(f"{sf_small}/tap_counts.parquet")
    assert deduped.count() == taps.select("src_file", "src_row").distinct().count()
    assert same_rows(deduped, taps.dropDuplicates(["src_file", "src_row"]))


def test_streams_read_tables_stored_as_folders(spark, sf_small, stream_dir, one_file_per_batch):
    taps = spark.read.parquet(f"{sf_small}/tap_counts.parquet")
    taps.where("src_row % 2 = 0").repartition(2).write.parquet(f"{stream_dir}/tap_counts.parquet")
    stream_taps.stream_dedup_rows(spark, stream_dir)
    taps.where("src_row % 2 = 1").write.parquet(f"{stream_dir}/tap_counts-late.parquet")
    assert same_rows(stream_taps.stream_dedup_rows(spark, stream_dir), taps.dropDuplicates(["src_file", "src_row"]))


@pytest.mark.parametrize("job", ["daily_taps", "station_totals", "priority_ranking"])
def test_running_totals_scale_with_the_days_seen(spark, sf_small, stream_dir, job):
    """State is merged by Spark's own aggregation, not a Python call per station and day, and lies on disk."""
    split_taps(sf_small, stream_dir, [0, 1])
    getattr(stream_taps, f"stream_{job}")(spark, stream_dir)
    checkpoint, _ = stream_folders(spark, stream_dir, job)
    operators = spark.read.format("state-metadata").load(checkpoint).collect()
    assert [r.operatorName for r in operators] == ["stateStoreSave"]
    assert any(name.endswith(".zip") for name in os.listdir(f"{checkpoint}/state/0/0"))


@pytest.mark.parametrize("keep, places", [("first", {None: 1, "A": 4}), ("last", {None: 2, "A": 5})])
def test_one_row_of_a_day_per_key(spark, keep, places):
    taps = spark.createDataFrame(
        [(7, None, None, "f", 2, 5.0), (7, None, None, "f", 1, None), (7, None, "A", "f", 5, 1.0)]
        + [(7, None, "A", "f", 4, 2.0)] * 2,
        "ID_ZDC bigint, day date, CATEGORIE_TITRE string, src_file string, src_row bigint, NB_VALD double",
    )
    (found,) = stream_taps.rows_of_day(taps.repartition(3), "day", ["CATEGORIE_TITRE"], keep).collect()
    assert {r.CATEGORIE_TITRE: r.src_row for r in found.rows} == places
    assert len(found.rows) == 2


def test_quarantine_reads_a_table_stored_as_a_folder(spark, sf_small, stream_dir):
    taps = spark.read.parquet(f"{sf_small}/tap_counts.parquet")
    taps.repartition(3).write.parquet(f"{stream_dir}/tap_counts.parquet")
    verdicts = stream_taps.stream_quarantine_taps(spark, stream_dir)
    assert same_rows(verdicts, quality.validate_tap_rows(spark, sf_small))
