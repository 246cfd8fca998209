"""Follow-up reports against values worked out by hand, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from stepfree.plans import upkeep
from stepfree.sources import tables

from .fixture_tables import RATING_SCHEMA, write_fixture


@pytest.fixture(scope="module")
def fixture_dir(spark, tmp_path_factory):
    return write_fixture(spark, str(tmp_path_factory.mktemp("upkeep")))


def test_age_of_the_rating_behind_a_score(spark, fixture_dir):
    old, new = dt.datetime(2024, 3, 2, 4), dt.datetime(2024, 9, 2, 4)
    snapshots = [
        (old, "p:201", "", 1, "", old),  # an older snapshot has no say
        (new, "p:101", "", 3, "", dt.datetime(2024, 9, 1, 23)),  # not the score of its station
        (new, "p:102", "", 1, "", dt.datetime(2024, 8, 1)),
        (new, "p:201", "", 4, "", dt.datetime(2024, 9, 3)),
        (new, "p:301", "", 2, "", None),
        (new, "p:401", "", 1, "", dt.datetime(2023, 9, 2)),
        (new, "402", "", 1, "", dt.datetime(2024, 9, 1, 23)),
        (new, "402", "", 1, "", dt.datetime(2024, 9, 1, 23)),
    ]
    frame = spark.createDataFrame(snapshots, f"snapshot_at timestamp, {RATING_SCHEMA}")
    out = upkeep.freshness_plan(tables.tap_counts(spark, fixture_dir), tables.stop_areas(spark, fixture_dir), frame)
    assert sorted((r.rank_priorite, r.ID_ZDC, r.score_pmr, r.age_days) for r in out.collect()) == [
        (1, 10, 1, 32), (2, 40, 1, 1), (3, 30, 2, None), (4, 20, 4, -1),
    ]


def test_areas_to_renovate(spark, fixture_dir):
    out = upkeep.renovation_worklist(spark, fixture_dir)
    assert sorted((r.rank_priorite, r.ID_ZDC, r.areas, r.n_areas, r.next_score) for r in out.collect()) == [
        (1, 10, ["102"], 1, 3), (2, 40, ["401", "402"], 2, None), (3, 30, ["301"], 1, None), (4, 20, ["201"], 1, None),
    ]


def test_half_years_without_an_archive(spark):
    manifest = spark.createDataFrame(
        [("2023", "S1", ("u",)), ("2023", "S1", None), ("2023", "S2", ("u",)), ("2024", "S1", None)],
        "annee string, semestre string, reseau_ferre struct<url: string>",
    )
    landed = spark.createDataFrame(
        [("a/x-2023-S1.zip",), ("b/y-2023-S1.zip",), ("a/x-2024-S2.zip",), ("a/x-2023-S2.ZIP",), ("a/x-2023-S2.zip\n",), (None,)],
        "path string",
    )
    out = upkeep.landing_gaps_plan(manifest, landed)
    assert sorted(tuple(r) for r in out.collect()) == [
        ("2023", "S1", True, 2, "landed"), ("2023", "S2", True, 0, "missing"),
        ("2024", "S1", False, 0, "no_archive"), ("2024", "S2", False, 1, "unnamed"),
    ]
