"""Properties the ranking must keep whatever the data layout."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from stepfree.plans import gold
from stepfree.plans.gold import Inputs, gold_plan
from stepfree.plans.silver import silver_plan


def collected(df):
    return Counter(df.collect())


def test_ranks_are_one_to_n(spark, sf_medium):
    out = gold.priority_ranking(spark, sf_medium)
    ranks = sorted(r.rank_priorite for r in out.collect())
    assert ranks == list(range(1, len(ranks) + 1))


def test_result_survives_repartitioning(spark, sf_medium):
    inputs = Inputs.read(spark, sf_medium)
    base = collected(gold_plan(inputs))
    shuffled = Inputs(inputs.taps.repartition(13, "src_row"), inputs.areas.repartition(3), inputs.ratings.repartition(5))
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert collected(gold_plan(shuffled)) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_repeated_reference_rows_do_not_change_totals(spark, sf_medium):
    inputs = Inputs.read(spark, sf_medium)
    base = {r.ID_ZDC: r.total_validations for r in gold_plan(inputs).collect()}
    doubled = Inputs(inputs.taps, inputs.areas.unionByName(inputs.areas), inputs.ratings.unionByName(inputs.ratings))
    again = {r.ID_ZDC: r.total_validations for r in gold_plan(doubled).collect()}
    assert again == base


def test_rerun_gives_same_gold(spark, sf_medium):
    first = collected(gold.build_gold(spark, sf_medium))
    second = collected(gold.build_gold(spark, sf_medium))
    assert first == second


def test_complete_totals_never_below_first_row_totals(spark, sf_medium):
    first = {r.ID_ZDC: r.total_validations for r in gold.priority_ranking(spark, sf_medium).collect()}
    complete = {r.ID_ZDC: r.total_validations for r in gold.priority_ranking_complete(spark, sf_medium).collect()}
    assert first.keys() == complete.keys()
    assert all(complete[k] >= first[k] for k in first)


def test_silver_never_summed_directly(spark, sf_medium):
    inputs = Inputs.read(spark, sf_medium)
    silver_sum = silver_plan(inputs.taps, inputs.areas, inputs.ratings).agg(F.sum("NB_VALD")).first()[0]
    gold_sum = gold.priority_ranking(spark, sf_medium).agg(F.sum("total_validations")).first()[0]
    assert silver_sum > gold_sum


def test_sql_table_follows_latest_gold(spark, sf_medium, tmp_path):
    from .fixture_tables import write_fixture

    first = gold.register_gold_table(spark, sf_medium)
    assert collected(first) == collected(gold.priority_ranking(spark, sf_medium))
    hand = write_fixture(spark, str(tmp_path))
    gold.register_gold_table(spark, hand)
    latest = spark.sql(f"SELECT * FROM {gold.GOLD_TABLE}")
    assert sorted(r.ID_ZDC for r in latest.collect()) == [10, 20, 30, 40]
