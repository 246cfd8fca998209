"""Forecasts, published rankings, run logs and recovered stations, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from stepfree.operators.cleaning import clean_tap_counts
from stepfree.plans import accounting, forecast, gold, ingest, publishing
from stepfree.plans.traffic import station_daily_taps
from stepfree.sources import tables

from .fixture_tables import AREA_SCHEMA, FILE, RATING_SCHEMA, TAP_SCHEMA, write_fixture


@pytest.fixture(scope="module")
def fixture_dir(spark, tmp_path_factory):
    return write_fixture(spark, str(tmp_path_factory.mktemp("planning")))


# --- forecast -----------------------------------------------------------------------------


def test_forecast_follows_the_weekdays_and_ignores_later_days(spark):
    monday = dt.date(2024, 9, 2)
    past = [(1, monday + dt.timedelta(d), 100.0 if d % 7 < 5 else 10.0) for d in range(28)]
    past += [(2, monday, 7.0), (2, monday + dt.timedelta(1), 9.0), (3, monday, -4.0)]
    later = [(1, dt.date(2024, 9, 30), 55.0), (9, dt.date(2024, 10, 1), 5.0)]
    schema = "ID_ZDC bigint, day date, taps double"
    out = {
        (r.ID_ZDC, r.day): (r.expected, r.taps)
        for r in forecast.forecast_daily(spark.createDataFrame(past + later, schema), "2024-09-30", 7).collect()
    }
    assert len(out) == 21
    assert out[1, dt.date(2024, 9, 30)] == (pytest.approx(100), 55.0)
    assert out[1, dt.date(2024, 10, 6)] == (pytest.approx(10), None)
    assert out[2, dt.date(2024, 10, 1)] == (pytest.approx(9), None)
    assert out[2, dt.date(2024, 10, 2)][0] == pytest.approx(8, abs=0.01)  # no such weekday before
    assert out[3, dt.date(2024, 9, 30)] == (0.0, None)
    without = forecast.forecast_daily(spark.createDataFrame(past, schema), "2024-09-30", 7)
    assert {(r.ID_ZDC, r.day): r.expected for r in without.collect()} == {k: v[0] for k, v in out.items()}


def test_forecast_is_as_good_as_the_weekday_averages(spark, sf_small):
    rows = forecast.forecast_station_taps(spark, sf_small).where("taps is not null").collect()
    past = {}
    for r in station_daily_taps(spark, sf_small).where("day < '2024-10-01'").collect():
        past.setdefault((r.ID_ZDC, r.day.weekday()), []).append(r.taps)
        past.setdefault(r.ID_ZDC, []).append(r.taps)
    mean = lambda values: sum(values) / len(values)
    plain = sum(abs(r.taps - mean(past.get((r.ID_ZDC, r.day.weekday()), past[r.ID_ZDC]))) for r in rows)
    assert rows and sum(abs(r.taps - r.expected) for r in rows) <= 1.05 * plain


# --- published rankings -------------------------------------------------------------------


def test_a_damaged_delivery_is_not_published(spark, fixture_dir, scratch):
    times = [dt.datetime(2024, month, 1) for month in (1, 3, 6, 9)]
    deliveries = [["101", "201"], ["101"], ["999"], ["101", "201", "301"]]
    rows = [(t, f"p:{a}", "", 1, "low", t) for t, ids in zip(times, deliveries, strict=True) for a in ids]
    ratings = spark.createDataFrame(rows + rows[:1], f"snapshot_at timestamp_ntz, {RATING_SCHEMA}")
    taps, areas = tables.tap_counts(spark, fixture_dir), tables.stop_areas(spark, fixture_dir)

    out = publishing.publish_releases(taps, areas, ratings, scratch, "made up")
    assert [tuple(r) for r in out.sort("snapshot_at").collect()] == [
        (times[0], 2, 0, True, times[0]),
        (times[1], 1, 1, False, times[0]),
        (times[2], 0, 2, False, times[0]),
        (times[3], 3, 0, True, times[3]),
    ]
    expected = gold.gold_plan(gold.Inputs(taps, areas, ratings.where("snapshot_at = '2024-09-01'")))
    published = spark.table(publishing.PUBLISHED_TABLE)
    assert published.columns == expected.columns
    assert sorted(published.collect()) == sorted(expected.collect())

    lenient = publishing.publish_releases(taps, areas, ratings, scratch, "made up", max_lost=1).sort("snapshot_at")
    assert [r.accepted for r in lenient.collect()] == [True, True, False, True]


# --- run log ------------------------------------------------------------------------------


def test_run_log_names_the_sources_of_each_dataset(spark, sf_small):
    first = publishing.record_run_lineage(spark, sf_small, run="a")
    rows = {(r.layer, r.dataset): (r.n_rows, r.sources) for r in first.collect()}
    landed = {r.path for r in tables.landed_files(spark, sf_small).select("path").collect()}
    members = {k[1]: v for k, v in rows.items() if k[0] == "bronze" and k[1] not in ("areas", "ratings")}
    counts = {r.src_file: r["count"] for r in ingest.ingest_archives(spark, sf_small).groupBy("src_file").count().collect()}
    assert {name: n for name, (n, _) in members.items() if n} == counts
    assert all(len(sources) == 1 and sources[0] in landed for _, sources in members.values())
    behind = {p for k in ("areas", "ratings") for p in rows["bronze", k][1]}
    behind |= {s[0] for name, (_, s) in members.items() if "2024" in name}
    assert rows["gold", "gold"][1] == rows["silver", "silver"][1] == sorted(behind)
    assert rows["gold", "gold"][0] == ingest.refresh_all_layers(spark, sf_small).count()

    publishing.record_run_lineage(spark, sf_small, run="b")
    again = publishing.record_run_lineage(spark, sf_small, run="b")
    assert {(r.layer, r.dataset): (r.n_rows, r.sources) for r in again.collect()} == rows
    stored = publishing.stored_lineage(spark, sf_small).groupBy("run").count().collect()
    assert {r.run: r["count"] for r in stored} == {"a": len(rows), "b": len(rows)}


# --- stray taps ---------------------------------------------------------------------------


def test_stray_taps_find_their_station_by_code_then_by_label(spark):
    taps = [
        (1, "a", "ALPHA", 10.0), (2, "b", "BETA", 20.0), (3, "x", "BETA", 20.0), (4, "x", "ALPHA", 10.0),
        (5, "a", "BETA", None),  # the code decides before the label
        (6, "x", " béta ", 99.0),  # the code has two stations, the label one
        (7, "z", "Gare  de\tl'Étoile", None),  # named by a stop area only
        (8, None, "", None), (8, None, "", None),  # a copy; nothing matches nothing
        (9, "z", "DELTA", None),  # an area of that name lies at another station than its taps
        (10, "d", "DELTA", 10.0),
    ]
    rows = [(FILE, n, "2024-01-01", "1", "1", code, label, station, "PASS", "5") for n, code, label, station in taps]
    areas = [("1", "10", "Alpha"), ("2", "20.0", "Beta"), ("3", "30", "GARE DE L'ETOILE"), ("4", "40", "Delta"), ("5", "?", "Beta")]
    when = dt.datetime(2024, 1, 1)
    area_rows = [(a, "1", name, "", "", "busStation", s, 0.0, 0.0, when) for a, s, name in areas]
    out = accounting.recovered_taps(spark.createDataFrame(rows, TAP_SCHEMA), spark.createDataFrame(area_rows, AREA_SCHEMA))
    assert sorted((r.src_row, r.label, r.new_id, r.found_by) for r in out.collect()) == [
        (5, "BETA", 10, "code"),
        (6, "BETA", 20, "label"),
        (7, "GARE DE L'ETOILE", 30, "label"),
        (8, None, None, None),
        (9, "DELTA", None, None),
    ]


def test_fates_add_up_to_the_ranking(spark, sf_small):
    fates = accounting.account_for_tap_rows(spark, sf_small).collect()
    taps = tables.tap_counts(spark, sf_small)
    assert sum(r.n_rows for r in fates) == taps.where("contains(src_file, '2024')").count()
    ranked = gold.priority_ranking(spark, sf_small).agg({"total_validations": "sum"}).first()[0]
    assert sum(r.taps for r in fates if r.fate == "counted") == pytest.approx(ranked)
    no_station = sum(r.n_rows for r in fates if r.fate == "no_station")
    assert sum(r.n_rows for r in fates) - no_station == clean_tap_counts(taps).count()
