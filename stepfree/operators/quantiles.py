"""Exact quantiles without gathering the values in one task.

The values are first reduced to a (value, count) table by a partially
aggregated group-by. That table is range-partitioned by value; each range
numbers its values with a running count, and the per-range totals (one
number per partition) become offsets through a tiny window. Every distinct
value then knows the block of ranks it covers, and the values at the ranks a
quantile needs are picked with a filtered aggregate. No task ever holds more
than its own range of distinct values.

The interpolation is the usual one: position ``p * (n - 1)`` in the sorted
values, linear between the two neighbouring values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stepfree.session import checkpoint_root, parallelism


def rank_blocks(freq: DataFrame) -> DataFrame:
    """(value, count, first rank, last rank) for a (value ``v``, count ``c``) table."""
    spark = freq.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    # counts and offsets must come from the same ranges
    ranged = freq.repartitionByRange(parallelism(spark), "v").withColumn("_part", F.spark_partition_id()).checkpoint()
    running = Window.partitionBy("_part").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_cum", F.sum("c").over(running))
    sizes = local.groupBy("_part").agg(F.sum("c").alias("_size"))
    offsets = sizes.select(
        "_part", (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset")
    )
    return local.join(F.broadcast(offsets), "_part").select(
        "v",
        "c",
        (F.col("_offset") + F.col("_cum") - F.col("c")).alias("first_rank"),
        (F.col("_offset") + F.col("_cum") - 1).alias("last_rank"),
    )


def value_blocks(values: DataFrame, col: str) -> DataFrame:
    """Each distinct value of ``col`` with its count and ranks; null and NaN are left out.

    The input is read once, here; any statistic of the values can be taken from the result.
    """
    v = F.col(col)
    freq = (
        values.where(v.isNotNull() & ~F.isnan(v))
        .groupBy(v.cast("double").alias("v"))
        .agg(F.count(F.lit(1)).alias("c"))
    )
    return rank_blocks(freq)


def exact_quantiles(values: DataFrame, col: str, probs: Sequence[float]) -> list[float | None]:
    """Exact interpolated quantiles of the non-null values of ``col``; None when there are none."""
    return block_quantiles(value_blocks(values, col), probs)


def block_quantiles(blocks: DataFrame, probs: Sequence[float]) -> list[float | None]:
    """Exact interpolated quantiles of ranked values; None when there are none."""
    n = blocks.agg(F.sum("c")).first()[0] or 0
    if n == 0:
        return [None for _ in probs]
    positions = [p * (n - 1) for p in probs]
    ranks = sorted({r for pos in positions for r in (math.floor(pos), math.ceil(pos))})
    picks = [
        F.min(F.when((F.col("first_rank") <= r) & (F.lit(r) <= F.col("last_rank")), F.col("v"))).alias(f"r{r}")
        for r in ranks
    ]
    row = blocks.agg(*picks).first()
    at = {r: row[f"r{r}"] for r in ranks}
    out = []
    for pos in positions:
        lo, hi = math.floor(pos), math.ceil(pos)
        out.append(at[lo] + (pos - lo) * (at[hi] - at[lo]))
    return out
