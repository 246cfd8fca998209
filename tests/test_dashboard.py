"""Positions, histories and stored reports against values worked out by hand, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from stepfree.functions import geo
from stepfree.plans import dashboard, evolution, reports
from stepfree.plans.gold import Inputs

from .fixture_tables import AREA_SCHEMA, write_fixture


@pytest.fixture(scope="module")
def fixture_dir(spark, tmp_path_factory):
    return write_fixture(spark, str(tmp_path_factory.mktemp("dashboard")))


def project(lon, lat):
    """Lambert-93 metres of a position, by the textbook formula of the cone through 44 and 49 degrees north."""
    e = geo._E
    t = lambda p: math.tan(math.pi / 4 - p / 2) / ((1 - e * math.sin(p)) / (1 + e * math.sin(p))) ** (e / 2)
    m = lambda p: math.cos(p) / math.sqrt(1 - (e * math.sin(p)) ** 2)
    a, b, o, p = map(math.radians, (44, 49, 46.5, lat))
    n = (math.log(m(a)) - math.log(m(b))) / (math.log(t(a)) - math.log(t(b)))
    radius = lambda q: 6378137.0 * m(a) / n * (t(q) / t(a)) ** n
    turn = n * math.radians(lon - 3)
    return 700000 + radius(p) * math.sin(turn), 6600000 + radius(o) - radius(p) * math.cos(turn)


def test_projected_positions(spark):
    rng = random.Random(2)
    places = [(3.0, 46.5), (2.3488, 48.8534)] + [(rng.uniform(-5, 9.5), rng.uniform(41.3, 51.1)) for _ in range(200)]
    metres = [(*place, *project(*place)) for place in places]
    assert metres[0][2:] == pytest.approx((700000, 6600000), abs=1e-6)  # the defined origin
    lon, lat = geo.lambert93_to_degrees("x", "y")
    for r in spark.createDataFrame(metres, "a double, b double, x double, y double").select("a", "b", lon.alias("lon"), lat.alias("lat")).collect():
        assert (r.lon, r.lat) == pytest.approx((r.a, r.b), abs=1e-9)


def test_dashboard_keeps_stations_without_position(spark, fixture_dir):
    inputs = Inputs.read(spark, fixture_dir)
    nowhere = F.when(F.col("zdcid") == "20", F.lit(float("nan"))).otherwise(F.col("zdaxepsg2154"))
    moved = F.when(F.col("zdaid") == "101", F.col("zdayepsg2154") + 2000).otherwise(F.col("zdayepsg2154"))
    areas = inputs.areas.withColumn("zdaxepsg2154", nowhere).withColumn("zdayepsg2154", moved)
    rows = {r.ID_ZDC: r for r in dashboard.dashboard_plan(Inputs(inputs.taps, areas.union(areas), inputs.ratings)).collect()}
    assert sorted(rows) == [10, 20, 30, 40]
    assert (rows[20].lon, rows[20].lat, rows[20].area_types) == (None, None, ["railStation"])
    assert project(rows[10].lon, rows[10].lat) == pytest.approx((600000, 6801000), abs=1e-3)
    assert project(rows[40].lon, rows[40].lat) == pytest.approx((600000, 6800000), abs=1e-3)


def test_stations_without_position_have_no_neighbour(spark, fixture_dir):
    inputs = Inputs.read(spark, fixture_dir)
    x = F.when(F.col("zdcid") == "30", F.lit(None)).otherwise(F.col("zdaxepsg2154") + F.col("zdcid").cast("double"))
    areas = inputs.areas.withColumn("zdaxepsg2154", x)
    found = dashboard.nearest_better_plan(Inputs(inputs.taps, areas, inputs.ratings)).collect()
    assert {r.ID_ZDC: (r.nearest_id, r.nearest_score, r.distance_m) for r in found} == {
        10: (20, 4, 10.0), 40: (20, 4, 20.0), 30: (None, None, None), 20: (None, None, None),
    }


def times(n):
    return [dt.datetime(2022 + k // 2, 3 + 6 * (k % 2), 2, 4, 15) for k in range(n)]


def snapshot_rows(spark, levels):
    """One row per snapshot for each area's levels; '-' leaves the area out of a snapshot."""
    at = times(max(len(v) for v in levels.values()))
    rows = [(t, f"p:{area}", None if c == "?" else int(c)) for area, line in levels.items() for t, c in zip(at, line) if c != "-"]
    return spark.createDataFrame(rows, "snapshot_at timestamp_ntz, stop_point_id string, accessibility_level_id long")


def test_history_of_ratings(spark):
    frame = snapshot_rows(spark, {"1": "11222", "2": "1-111", "3": "12121", "4": "??3?-", "": "11111"})
    frame = frame.union(frame).union(frame.where("stop_point_id = 'p:1'").withColumn("accessibility_level_id", F.lit(4).cast("long")))
    at = [*times(5), None]
    got = evolution.rating_history_plan(frame).collect()
    assert sorted((r.zdaid, at.index(r.valid_from), at.index(r.valid_to), r.level, r.n_snapshots) for r in got) == [
        ("1", 0, 2, 1, 2), ("1", 2, 5, 2, 3), ("2", 0, 1, 1, 1), ("2", 2, 5, 1, 3),
        ("3", 0, 1, 1, 1), ("3", 1, 2, 2, 1), ("3", 2, 3, 1, 1), ("3", 3, 4, 2, 1), ("3", 4, 5, 1, 1), ("4", 2, 3, 3, 1),
    ]


def test_taps_by_the_level_of_the_day(spark):
    snapshots = snapshot_rows(spark, {"101": "123", "102": "3?3", "201": "--4"})  # March, September, March
    areas = [(a, "1", "", "", "", "railStation", s, 0.0, 0.0, None) for a, s in [("101", "10"), ("102", "10"), ("201", "20"), ("201", "20")]]
    day = dt.date
    daily = [(10, day(2022, 3, 1), 1.0), (10, day(2022, 3, 2), 2.0), (10, day(2022, 9, 2), 4.0), (20, day(2022, 9, 3), 4.0), (20, day(2023, 5, 1), 0.0)]
    out = evolution.taps_by_level_plan(
        spark.createDataFrame(daily, "ID_ZDC long, day date, taps double"), spark.createDataFrame(areas, AREA_SCHEMA), snapshots
    )
    assert sorted((r.month.isoformat(), r.level or 0, r.n_stations, r.taps, r.share) for r in out.collect()) == [
        ("2022-03-01", 0, 1, 1.0, 1 / 3), ("2022-03-01", 1, 1, 2.0, 2 / 3),
        ("2022-09-01", 0, 1, 4.0, 0.5), ("2022-09-01", 2, 1, 4.0, 0.5), ("2023-05-01", 4, 1, 0.0, None),
    ]


def test_reports_of_earlier_runs_stay(spark, fixture_dir):
    first = reports.run_quality_report(spark, fixture_dir, "first")
    assert {r.check_name: (r.n_rows, r.n_failed) for r in first.collect()} == {
        "tap_station": (11, 2), "tap_measure": (11, 1), "tap_day": (11, 0), "tap_repeat": (11, 0),
        "area_station": (9, 0), "area_repeat": (9, 0), "rating_area": (8, 1), "rating_level": (8, 0), "rating_repeat": (8, 0),
    }
    reports.run_quality_report(spark, fixture_dir, "second")
    reports.run_quality_report(spark, fixture_dir, "second")  # a retry
    stored = reports.stored_quality_reports(spark, fixture_dir)
    assert {r["run"]: r["count"] for r in stored.groupBy("run").count().collect()} == {"first": 9, "second": 9}


def tap_file(spark, name, values):
    return spark.createDataFrame([(name, v) for v in values], "src_file string, NB_VALD string")


def test_periods_described_from_stored_summaries(spark, scratch):
    rng = random.Random(9)
    values = {f"d/2024_{k}.txt": [round(rng.lognormvariate(3 + k, 1), 2) for _ in range(3000)] for k in range(4)}
    values["d/2023_0.txt"] = [5.0]
    for name, found in values.items():
        reports.store_summaries(tap_file(spark, name, [str(v) for v in found] + ["n.d.", None]), f"{scratch}/s")
    reports.store_summaries(tap_file(spark, "d/2022_0.txt", ["<5"]), f"{scratch}/s")
    values["d/2024_1.txt"] = [7.5] * 500  # landed again
    reports.store_summaries(tap_file(spark, "d/2024_1.txt", ["7.5"] * 500), f"{scratch}/s")
    out = {r.period: r for r in reports.describe_periods(spark.read.parquet(f"{scratch}/s"), ("2024", "2023", "2022", "2021")).collect()}
    assert (out["2023"].n_files, out["2023"].n, out["2023"].mean, out["2023"].std, out["2023"].q50) == (1, 1, 5.0, None, 5.0)
    assert [tuple(out[p])[1:4] for p in ("2022", "2021")] == [(1, 0, None), (0, 0, None)]
    everything = sorted(v for name, found in values.items() if "2024" in name for v in found)
    n, got = len(everything), out["2024"]
    mean = math.fsum(everything) / n
    std = math.sqrt(math.fsum((v - mean) ** 2 for v in everything) / (n - 1))
    assert (got.n_files, got.n, got.min, got.max) == (4, n, everything[0], everything[-1])
    assert (got.mean, got.std) == pytest.approx((mean, std), rel=1e-9)
    for p, v in zip((0.25, 0.5, 0.75), (got.q25, got.q50, got.q75)):
        assert sum(x < v for x in everything) <= (p + 0.01) * n
        assert sum(x > v for x in everything) <= (1 - p + 0.01) * n
