"""Shapes of the physical plans that matter at scale."""

from __future__ import annotations

from stepfree.operators.cleaning import period_rows
from stepfree.plans import gold, ingest, profiles, quality, silver, traffic
from stepfree.sources import archives

from .test_archives import T1, landed, make_zip, member_bytes


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_never_joins_taps_to_areas(spark, sf_medium):
    plan = physical(gold.station_scores(gold.Inputs.read(spark, sf_medium)))
    assert "LeftSemi" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    # the only inner joins are the small bridge and the final station-level join
    assert plan.count("BroadcastHashJoin Inner") + plan.count("SortMergeJoin Inner") <= 4


def test_tap_scan_gets_filters_and_pruned_columns(spark, sf_medium):
    plan = physical(gold.station_scores(gold.Inputs.read(spark, sf_medium)))
    assert "StringContains(src_file,2024)" in plan
    assert "IsNotNull(ID_ZDC)" in plan
    tap_scans = [line for line in plan.splitlines() if "tap_counts.parquet" in line or "ReadSchema" in line]
    assert not any("LIBELLE_ARRET" in line for line in tap_scans)


def test_silver_fan_out_is_a_broadcast_join(spark, sf_medium):
    inputs = gold.Inputs.read(spark, sf_medium)
    plan = physical(silver.silver_plan(inputs.taps, inputs.areas, inputs.ratings))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_daily_taps_pre_aggregate_before_each_shuffle(spark, sf_medium):
    plan = physical(traffic.station_daily_taps(spark, sf_medium))
    assert "Window" not in plan
    assert plan.count("partial_") >= 2


def test_profiles_never_use_a_global_sort(spark, sf_medium):
    for query in (profiles.taps_without_station, profiles.join_coverage, profiles.missing_values):
        plan = physical(query(spark, sf_medium))
        assert "rangepartitioning" not in plan
        assert "BroadcastNestedLoopJoin" not in plan


def test_period_read_of_bronze_prunes_member_partitions(spark, scratch):
    objs = landed(spark, [("landing/a.zip", T1, make_zip({
        "2024_S1_NB_FER.txt": member_bytes("utf-8"),
        "2023_S2_NB_FER.txt": member_bytes("utf-8"),
    }))])
    ingest.write_bronze(archives.bronze_rows(objs), f"{scratch}/bronze")
    period = period_rows(ingest.read_bronze(spark, f"{scratch}/bronze"), "2024")
    plan = physical(period)
    assert "PartitionFilters: [" in plan and "Contains(src_file" in plan
    assert {r.src_file for r in period.collect()} == {"2024_S1_NB_FER.parquet"}


def test_station_gaps_read_the_taps_once(spark, sf_medium):
    assert physical(quality.station_day_gaps(spark, sf_medium)).count("FileScan parquet") == 1


def test_late_rows_are_found_without_parsing_each_row(spark, sf_medium):
    plan = physical(quality.late_rows(spark, sf_medium))
    assert "FileScan parquet" not in plan[plan.index("RLIKE"):]
