"""Operators that work range by range or round by round, against simple versions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from stepfree.operators import quantiles
from stepfree.operators.components import component_roots, connected_components
from stepfree.operators.ranking import global_row_number, row_rank
from stepfree.operators.relational import broadcast_if_bounded


@pytest.fixture()
def skewed_values(spark):
    rng = random.Random(7)
    # one value carries a third of the rows, the rest spread out, plus nulls
    rows = [(5.0,)] * 300 + [(float(rng.randint(0, 10_000)),) for _ in range(600)] + [(None,)] * 20
    return spark.createDataFrame(rows, "v double")


def test_exact_quantiles(spark, skewed_values):
    probs = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = quantiles.exact_quantiles(skewed_values, "v", probs)
    want = skewed_values.agg(F.percentile("v", probs)).first()[0]
    assert got == pytest.approx(want)


def test_exact_quantiles_of_nothing(spark):
    empty = spark.createDataFrame([(None,)], "v double")
    assert quantiles.exact_quantiles(empty, "v", [0.5]) == [None]


def test_global_row_number_matches_window(spark):
    rng = random.Random(3)
    rows = [(i, rng.randint(0, 50), rng.random()) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, a long, b double")
    order = [F.col("a").asc(), F.col("b").desc(), F.col("id").asc()]
    ranged = {r.id: r.rank for r in global_row_number(df, "rank", order, partitions=7).collect()}
    windowed = {r.id: r.rank for r in row_rank(df, "rank", order).collect()}
    assert ranged == windowed
    assert sorted(ranged.values()) == list(range(1, 501))


def test_broadcast_only_within_bound(spark):
    small = spark.range(10)
    big = spark.range(100)
    assert "broadcast" in small.join(broadcast_if_bounded(small, 10), "id")._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" not in big.join(broadcast_if_bounded(big, 10), "id")._jdf.queryExecution().analyzed().toString().lower()


def test_connected_components_link_through_groups(spark):
    nodes = spark.createDataFrame([(n,) for n in ["a", "b", "c", "d", "e", "f"]], "node string")
    links = spark.createDataFrame(
        [("a", "g1"), ("b", "g1"), ("b", "g2"), ("c", "g2"), ("d", "g3"), ("e", "g3")],
        "node string, grp string",
    )
    comps = {r.node: (r.component, r.component_size) for r in connected_components(nodes, links).collect()}
    assert comps == {
        "a": ("a", 3), "b": ("a", 3), "c": ("a", 3),
        "d": ("d", 2), "e": ("d", 2), "f": ("f", 1),
    }


def test_exact_quantiles_of_many_values(spark):
    values = spark.range(200_000).select((F.xxhash64("id") % 10_000_019).cast("double").alias("v"))
    probs = [0.25, 0.5, 0.75]
    assert quantiles.exact_quantiles(values, "v", probs) == pytest.approx(values.agg(F.percentile("v", probs)).first()[0])


def test_ranks_of_many_rows_are_complete(spark):
    df = spark.range(100_000).select("id", (F.xxhash64("id") % 1000).alias("a"))
    ranks = global_row_number(df, "rank", [F.col("a").asc(), F.col("id").asc()])
    assert ranks.agg(F.min("rank"), F.max("rank"), F.count_distinct("rank")).first()[:] == (1, 100_000, 100_000)


def test_long_chain_is_one_component(spark):
    nodes = spark.range(300).select(F.col("id").alias("node"))
    pairs = spark.range(299).select(F.col("id").alias("grp"), F.explode(F.array("id", F.col("id") + 1)).alias("node"))
    assert {r[:] for r in connected_components(nodes, pairs).select("component", "component_size").distinct().collect()} == {(0, 300)}


def test_estimated_size_does_not_grow_with_each_round(spark):
    chain = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    roots = component_roots(chain)
    assert roots.groupBy("component").count().collect() == [(0, 301)]
    assert roots._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 10**12
