"""Jobs that run again after their input changed."""

from __future__ import annotations

import json
import os
import shutil

import pytest
from pyspark.sql import functions as F

from stepfree.functions.numbers import strict_integer
from stepfree.plans import gold, ingest, quality
from stepfree.sources.snapshots import scan_json_records
from stepfree.sources.tables import TAP_COLUMNS, TAP_FIELDS


@pytest.fixture()
def own_copy(sf_small, scratch):
    """A writable copy of the small sample folder."""
    folder = f"{scratch}/copy"
    os.mkdir(folder)
    for name in os.listdir(sf_small):
        shutil.copyfile(f"{sf_small}/{name}", f"{folder}/{name}")
    return folder


def test_gold_and_its_table_follow_the_taps(spark, own_copy):
    total = lambda: spark.table(gold.GOLD_TABLE).agg(F.sum("total_validations")).first()[0]
    taps = spark.read.parquet(f"{own_copy}/tap_counts.parquet")
    fewer = taps.where("src_row % 3 = 0").toPandas()
    gold.register_gold_table(spark, own_copy)
    before = total()
    gold.build_gold(spark, own_copy, "2024_S1")
    assert total() == before  # the table holds the year
    fewer.to_parquet(f"{own_copy}/tap_counts.parquet")
    spark.catalog.refreshByPath(own_copy)
    after = gold.build_gold(spark, own_copy).agg(F.sum("total_validations")).first()[0]
    assert after < before
    assert total() == after


def test_other_inputs_leave_the_table_alone(spark, sf_small, own_copy):
    gold.register_gold_table(spark, sf_small)
    files = spark.table(gold.GOLD_TABLE).inputFiles()
    gold.build_gold(spark, own_copy)
    assert spark.table(gold.GOLD_TABLE).inputFiles() == files


def landed_snapshots(spark, *objects):
    """Snapshot objects as landed; the records are made up for the test."""
    rows = [(path, bytearray(json.dumps(records).encode())) for path, records in objects]
    return spark.createDataFrame(rows, "path string, content binary")


def test_snapshots_that_vanish_leave_no_records(spark, scratch):
    area, rating = [{"zdaid": "1", "zdcid": "7"}], [{"stop_point_id": "p:1", "accessibility_level_id": 2}]
    first = landed_snapshots(
        spark, ("a/snapshot-zones-1.json", area), ("a/snapshot-zones-2.json", area * 2), ("a/snapshot-accessibilite-1.json", rating)
    )
    run = ingest.run_snapshot_ingest(spark, first, scratch)
    assert (run.areas.count(), run.ratings.count()) == (3, 1)
    later = landed_snapshots(spark, ("a/snapshot-zones-1.json", area), ("a/snapshot-accessibilite-1.json", []))
    run = ingest.run_snapshot_ingest(spark, later, scratch)
    assert ([r.zdaid for r in run.areas.collect()], run.ratings.count()) == (["1"], 0)
    areas, ratings = ingest.snapshot_inputs(run.areas, run.ratings)
    assert "accessibility_level_id" in ratings.columns and areas.count() == 1


def _rows(spark, *keys):
    fields = [F.lit("x").alias(c) for c in TAP_FIELDS]
    return spark.createDataFrame([(k, n) for k, n in keys], "src_file string, src_row long").select("src_file", "src_row", *fields)


def test_members_are_replaced_whole(spark, scratch):
    path = f"{scratch}/bronze"
    ingest.write_bronze(_rows(spark, ("a", 1), ("a", 2), ("b", 1)), path)
    members = spark.createDataFrame([("a",)], "src_file string")
    ingest.replace_members(_rows(spark, ("a", 1)).where("false"), members, path)
    assert [r.src_file for r in ingest.read_bronze(spark, path).collect()] == ["b"]
    ingest.write_bronze(_rows(spark, ("c", 1)), path)
    assert [r.src_file for r in ingest.read_bronze(spark, path).collect()] == ["c"]


@pytest.mark.parametrize("content", [b'[{"zdaid": "1"}, {"zda', b'[{"zdaid": "\xff\xfe"}]'])
def test_broken_snapshots_stop_the_job(spark, content):
    """The contents are made up: a file that was cut off, and one that is not UTF-8."""
    landed = spark.createDataFrame([("snapshot-zones.json", bytearray(content))], "path string, content binary")
    with pytest.raises(Exception, match="unreadable JSON snapshot"):
        scan_json_records(landed).collect()


def test_integer_keys_end_with_the_text(spark):
    df = spark.createDataFrame([("71410",), ("71410\n",), ("71410.0",)], "k string")
    assert [r[0] for r in df.select(strict_integer("k")).collect()] == [71410, None, 71410]


def test_validation_leaves_no_rows_of_an_earlier_run(spark, scratch):
    for station, counts in ((None, {"valid": 0, "no_station": 1}), (7.0, {"valid": 1, "no_station": 0})):
        row = ("2024_S1_NB_FER.txt", 1, "2024-01-01", "a", "b", "c", "d", station, "e", "5")
        kinds = ["string", "long", *["string"] * 5, "double", "string", "string"]
        schema = ", ".join(f"{c} {kind}" for c, kind in zip(TAP_COLUMNS, kinds, strict=True))
        spark.createDataFrame([row], schema).write.mode("overwrite").parquet(f"{scratch}/tap_counts.parquet")
        run = quality.run_validation(spark, scratch)
        assert run.counts == counts | {"bad_day": 0, "bad_measure": 0}
        assert run.verdicts.count() == 1
