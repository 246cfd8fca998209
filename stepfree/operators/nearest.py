"""The nearest point with a better score, found exactly without comparing all pairs.

A grid of ever smaller cells guides the search. At each size a point knows some cells that may
hold its nearest partner. Each is replaced by the smaller cells inside it, and every cell's
corners bound how near and how far its points can be: whatever begins beyond the nearest cell's
far end is dropped. The search for a point without a partner close by so spreads as far as
it must. Only points in the last cells left are compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepfree.session import written_once

#: Each cell is cut into 2 ** STEP cells a side for the next smaller size.
STEP = 4
#: Side of the smallest cells, and the most sizes that are tried. Wider inputs get larger cells.
SMALLEST, MOST_SIZES = 32.0, 12
#: Bounds are compared with this much room, so that rounding never drops an equally near point.
ROOM = 1 + 1e-9


def distance(dx: Column, dy: Column) -> Column:
    return F.sqrt(dx * dx + dy * dy)


def nearest_better(points: DataFrame) -> DataFrame:
    """Per ``id`` of points (``id``, ``score``, ``x``, ``y``), the nearest id with a greater score.

    An id may have several points; the distance between two ids is the smallest between
    their points, and ties go to the smaller id. Returns ``id``, ``nearest_id``, ``nearest_score``
    and ``distance`` for the ids that have a better one. Coordinates must be finite. Scores are
    levels: few different values, held by the driver.
    """
    points = written_once(points.select("id", "score", "x", "y").distinct())
    span = points.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y"), F.sort_array(F.collect_set("score"))).first()
    left, right, bottom, top, scores = span
    extent = max(right - left, top - bottom) if scores else 0.0
    sizes = 1
    while SMALLEST * 2 ** (STEP * sizes) <= extent and sizes < MOST_SIZES:
        sizes += 1
    side = max(SMALLEST, extent * ROOM / 2 ** (STEP * sizes))

    cell = lambda c, low: F.floor((F.col(c) - F.lit(low)) / side)
    places = points.groupBy("score", "x", "y").agg(F.min("id").alias("other")).select(
        F.col("score").alias("better"), "other", F.col("x").alias("ox"), F.col("y").alias("oy"),
        cell("x", left or 0.0).alias("cx"), cell("y", bottom or 0.0).alias("cy"),
    )
    better = F.filter(F.lit(scores).cast("array<long>"), lambda s: s > F.col("score"))
    search = points.select("id", "x", "y", F.explode(better).alias("better"), F.lit(0).cast("long").alias("cx"), F.lit(0).cast("long").alias("cy"))
    for size in reversed(range(sizes)):
        search = _look_closer(search, places, size)
    away = distance(F.col("x") - F.col("ox"), F.col("y") - F.col("oy"))
    nearest = F.min(F.struct(away.alias("distance"), "other", "better")).alias("n")
    return search.join(places, ["better", "cx", "cy"]).groupBy("id").agg(nearest).select(
        "id", F.col("n.other").alias("nearest_id"), F.col("n.better").alias("nearest_score"), "n.distance"
    )


def _look_closer(search: DataFrame, places: DataFrame, size: int) -> DataFrame:
    """Replace the cells of a search by those smaller cells that can hold the nearest point."""
    inner = [F.shiftright(c, STEP * size).alias(f"inner_{c}") for c in ("cx", "cy")]
    outer = [F.shiftright(c, STEP * (size + 1)).alias(c) for c in ("cx", "cy")]
    boxes = places.select("better", *outer, *inner, "ox", "oy").groupBy("better", "cx", "cy", "inner_cx", "inner_cy").agg(
        F.min("ox").alias("west"), F.max("ox").alias("east"), F.min("oy").alias("south"), F.max("oy").alias("north")
    )
    gap = lambda c, low, high: F.greatest(F.col(low) - F.col(c), F.col(c) - F.col(high), F.lit(0.0))
    reach = lambda c, low, high: F.greatest(F.abs(F.col(low) - F.col(c)), F.abs(F.col(c) - F.col(high)))
    sides = [("x", "west", "east"), ("y", "south", "north")]
    return (
        search.join(boxes, ["better", "cx", "cy"])
        .withColumn("near", distance(*[gap(*s) for s in sides]))
        .withColumn("within", F.min(distance(*[reach(*s) for s in sides])).over(Window.partitionBy("id", "x", "y")))
        .where(F.col("near") <= F.col("within") * ROOM)
        .select("id", "x", "y", "better", F.col("inner_cx").alias("cx"), F.col("inner_cy").alias("cy"))
    )
