"""Approximate reports against brute-force exact answers on the sample data."""

from __future__ import annotations

from pyspark.sql import functions as F

from stepfree.operators.cleaning import clean_tap_counts
from stepfree.plans import approx, profiles
from stepfree.sources import tables


def test_distinct_counts_within_five_percent(spark, sf_medium):
    est = {r.ID_ZDC: (r.n_codes, r.n_categories) for r in approx.approx_distinct_stop_codes(spark, sf_medium).collect()}
    clean = clean_tap_counts(tables.tap_counts(spark, sf_medium))
    exact = {
        r.ID_ZDC: (r.c, r.k)
        for r in clean.groupBy("ID_ZDC")
        .agg(F.count_distinct("CODE_STIF_ARRET").alias("c"), F.count_distinct("CATEGORIE_TITRE").alias("k"))
        .collect()
    }
    assert est.keys() == exact.keys()
    for station, (codes, cats) in exact.items():
        got_codes, got_cats = est[station]
        assert abs(got_codes - codes) <= max(1, 0.05 * codes)
        assert abs(got_cats - cats) <= max(1, 0.05 * cats)


def test_sketch_quartiles_within_rank_error(spark, sf_medium):
    approx_row = profiles.measure_summary_approx(spark, sf_medium).first()
    exact_row = profiles.measure_summary(spark, sf_medium).first()
    assert (approx_row.n, approx_row.min, approx_row.max) == (exact_row.n, exact_row.min, exact_row.max)
    assert abs(approx_row.mean - exact_row.mean) <= 1e-9 * abs(exact_row.mean)
    values = [r.v for r in profiles.period_measures(spark, sf_medium).where(F.col("v").isNotNull()).collect()]
    n = len(values)
    for p, q in ((0.25, approx_row.q25), (0.5, approx_row.q50), (0.75, approx_row.q75)):
        below = sum(v < q for v in values) / n
        above = sum(v > q for v in values) / n
        assert below <= p + 0.01 and above <= 1 - p + 0.01


def test_heavy_stations_brute_force(spark, sf_medium):
    heavy = {r.ID_ZDC: r.n_rows for r in approx.heavy_stations(spark, sf_medium).collect()}
    clean = clean_tap_counts(tables.tap_counts(spark, sf_medium))
    counts = {r.ID_ZDC: r["count"] for r in clean.groupBy("ID_ZDC").count().collect()}
    total = sum(counts.values())
    assert heavy == {k: v for k, v in counts.items() if v >= 0.01 * total}
