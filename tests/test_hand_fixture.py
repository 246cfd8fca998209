"""Every query family checked against values worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stepfree.operators.cleaning import clean_ratings, clean_stop_areas
from stepfree.plans import gold, profiles, quality, silver, traffic
from stepfree.plans.gold import Inputs, gold_plan

from .fixture_tables import write_fixture


@pytest.fixture(scope="module")
def fixture_dir(spark, tmp_path_factory):
    return write_fixture(spark, str(tmp_path_factory.mktemp("hand")))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_gold_ranking(spark, fixture_dir):
    out = gold.build_gold(spark, fixture_dir)
    assert out.columns == gold.GOLD_COLUMNS
    got = rows(out, "rank_priorite", "ID_ZDC", "score_pmr", "zdaname", "total_validations")
    assert got == [
        (1, 10, 1, "Alpha S", 150.0),
        (2, 40, 1, "Delta E", 150.0),
        (3, 30, 1, "Gamma", 0.0),
        (4, 20, 4, "Beta", 500.0),
    ]
    labels = {r.ID_ZDC: r.score_pmr_label for r in out.collect()}
    assert labels[20] == "level 4"


def test_complete_totals_count_every_row(spark, fixture_dir):
    got = rows(gold.priority_ranking_complete(spark, fixture_dir), "ID_ZDC", "total_validations", "rank_priorite")
    assert got == [(10, 190.0, 1), (20, 500.0, 4), (30, 7.0, 3), (40, 150.0, 2)]


def test_silver_fans_out(spark, fixture_dir):
    s = silver.build_silver(spark, fixture_dir)
    assert s.count() == 11
    assert s.agg(F.sum("NB_VALD")).first()[0] == 100 * 2 + 40 * 2 + 50 * 2 + 500 + 7 + 150 * 2


def test_first_rows_and_totals(spark, fixture_dir):
    firsts = gold.silver_first_rows(spark, fixture_dir)
    assert firsts.count() == 5
    totals = rows(gold.silver_station_totals(spark, fixture_dir), "ID_ZDC", "total_validations")
    assert totals == [(10, 150.0), (20, 500.0), (30, 0.0), (40, 150.0)]


def test_worst_level_ties_by_area_id(spark, fixture_dir):
    got = rows(gold.station_worst_level(spark, fixture_dir), "ID_ZDC", "score_pmr", "zdaid")
    assert got == [(10, 1, "102"), (20, 4, "201"), (30, 1, "301"), (40, 1, "401")]


def test_null_levels_are_skipped(spark):
    # made-up rows: station 1 has a null and a level-2 rating, station 2 only a null one
    taps = spark.createDataFrame(
        [("f2024", 1, "2024-01-01", None, None, "x", None, 1.0, "A", "5"),
         ("f2024", 2, "2024-01-01", None, None, "x", None, 2.0, "A", "6")],
        "src_file string, src_row bigint, JOUR string, CODE_STIF_TRNS string, CODE_STIF_RES string, "
        "CODE_STIF_ARRET string, LIBELLE_ARRET string, ID_ZDC double, CATEGORIE_TITRE string, NB_VALD string",
    )
    areas = spark.createDataFrame(
        [("11", "1", "n", "t", "railStation"), ("12", "1", "n", "t", "railStation"),
         ("21", "2", "m", "t", "railStation")],
        "zdaid string, zdcid string, zdaname string, zdatown string, zdatype string",
    )
    ratings = spark.createDataFrame(
        [("11", None, None), ("12", 2, "level 2"), ("21", None, None)],
        "stop_point_id string, accessibility_level_id bigint, accessibility_level_name string",
    )
    out = gold_plan(Inputs(taps, areas, ratings))
    assert rows(out, "ID_ZDC", "score_pmr") == [(1, 2)]


def test_profiles(spark, fixture_dir):
    share = profiles.taps_without_station(spark, fixture_dir).first()
    assert (share.null_key_taps, share.all_taps) == (9.0, 2567.0)
    assert round(share.pct, 4) == 0.3506
    assert profiles.measure_parse_losses(spark, fixture_dir).first().n_lost == 1
    d = profiles.measure_summary(spark, fixture_dir).first()
    assert (d.n, d.min, d.q25, d.q50, d.q75, d.max) == (10, 7.0, 18.25, 75.0, 412.5, 900.0)
    assert round(d.mean, 1) == 256.7 and round(d.std, 4) == 346.0735
    b = profiles.measure_box(spark, fixture_dir).first()
    assert (b.whisker_low, b.whisker_high, b.n_low, b.n_high) == (7.0, 900.0, 0, 0)
    approx = profiles.measure_summary_approx(spark, fixture_dir).first()
    assert (approx.n, approx.min, approx.max) == (10, 7.0, 900.0)


def test_coverage_and_keys(spark, fixture_dir):
    cov = {r.check_name: (r.n_rows, r.n_unmatched) for r in profiles.join_coverage(spark, fixture_dir).collect()}
    assert cov == {"taps_to_areas": (11, 2), "ratings_to_areas": (8, 1)}
    text = {r.check_name: r.pct_text for r in profiles.coverage_text(spark, fixture_dir).collect()}
    assert text == {"taps_to_areas": "18.2%", "ratings_to_areas": "12.5%"}
    dup = {r.table_name: r.n_duplicates for r in profiles.key_duplicates(spark, fixture_dir).collect()}
    assert dup == {"stop_areas": 0, "access_ratings": 0}
    assert profiles.area_station_dependency(spark, fixture_dir).first().holds is True
    names = {(r.zdaname, r.zdatown): r.n_ids for r in profiles.namesake_areas(spark, fixture_dir).collect()}
    assert names[("Beta", "Bville")] == 2 and max(v for k, v in names.items() if k != ("Beta", "Bville")) == 1
    orphans = rows(profiles.orphan_taps(spark, fixture_dir), "src_row")
    assert orphans == [(8,), (9,)]


def test_histogram_covers_every_bin(spark, fixture_dir):
    hist = profiles.measure_histogram(spark, fixture_dir).collect()
    assert [r.bin for r in hist] == list(range(1, 50)) or sorted(r.bin for r in hist) == list(range(1, 50))
    assert sum(r.n for r in hist) == 10


def test_validation_reasons(spark, fixture_dir):
    verdicts = {r.src_row: r.reason for r in quality.validate_tap_rows(spark, fixture_dir).collect()}
    assert verdicts[8] == "no_station" and verdicts[5] == "bad_measure"
    assert sum(v is None for v in verdicts.values()) == 9


def test_daily_taps(spark, fixture_dir):
    daily = rows(traffic.station_daily_taps(spark, fixture_dir), "ID_ZDC", "day", "taps", "n_rows", "n_missing")
    first = [r for r in daily if r[0] == 10]
    assert [(r[2], r[3]) for r in first] == [(140.0, 2), (50.0, 1)]
    assert [r for r in daily if r[0] == 30][0][2:] == (7.0, 2, 1)


def test_clean_inputs(spark, fixture_dir):
    areas = clean_stop_areas(spark.read.parquet(f"{fixture_dir}/stop_areas.parquet"))
    assert areas.count() == 7
    ratings = clean_ratings(spark.read.parquet(f"{fixture_dir}/access_ratings.parquet"))
    assert sorted(r.stop_point_id for r in ratings.collect())[:2] == ["101", "102"]
