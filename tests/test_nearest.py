"""The nearest better point against a comparison of all pairs; points are made up for the tests."""

from __future__ import annotations

import math
import random

import pytest

from stepfree.operators.nearest import nearest_better

SCHEMA = "id long, score long, x double, y double"


def brute_force(points):
    out = {}
    for i, s, x, y in points:
        for j, t, u, v in points:
            if t > s:
                found = (math.sqrt((x - u) * (x - u) + (y - v) * (y - v)), j, t)
                out[i] = min(out.get(i, found), found)
    return out


def towns(rng, n, spread):
    """Dense towns far from each other, with several points per station and shared positions."""
    centres = [(rng.uniform(0, 9e5), rng.uniform(6.1e6, 7.1e6)) for _ in range(5)]
    rows = []
    for i in range(n):
        cx, cy = rng.choice(centres)
        score = rng.choice([1, 1, 1, 2, 3])
        rows += [(i, score, cx + rng.gauss(0, spread), cy + rng.gauss(0, spread)) for _ in range(rng.randint(1, 3))]
    return rows + [(n + k, k % 4, *rows[k][2:]) for k in range(20)]


@pytest.mark.parametrize(
    "points",
    [
        towns(random.Random(1), 250, 3000.0),
        # all better stations lie in one town, far from the many others
        [(i, 1, 10.0 * (i % 20), 7.0 * (i // 20)) for i in range(200)] + [(900 + i, 2, 8e5 + 10 * i, 9e5 + i % 3) for i in range(60)],
        # a grid full of equal distances, and one point far outside
        [(i * 7 % 101, 1 + i % 2, 100.0 * (i % 10), 100.0 * (i // 10)) for i in range(100)] + [(500, 1, 1e13, -1e13)],
    ],
    ids=["towns", "far", "ties"],
)
def test_equals_all_pairs(spark, points):
    got = nearest_better(spark.createDataFrame(points + points[:9], SCHEMA)).collect()
    assert {r.id: (r.distance, r.nearest_id, r.nearest_score) for r in got} == brute_force(points)


def test_without_anything_better(spark):
    assert nearest_better(spark.createDataFrame([(1, 3, 0.0, 0.0), (2, 3, 5.0, 5.0)], SCHEMA)).count() == 0
    assert nearest_better(spark.createDataFrame([], SCHEMA)).count() == 0
