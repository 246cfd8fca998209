"""Priority ordering and ranks.

A rank is a row number over a total order (ties broken by the entity id), so
every rank appears once. Ranks run over one row per station; that table is
bounded by the number of stations, not by the number of tap rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepfree.session import checkpoint_root, parallelism

def priority_order() -> list[Column]:
    """Worst level first, then busiest, then smallest station id."""
    return [
        F.col("score_pmr").asc_nulls_last(),
        F.col("total_validations").desc_nulls_last(),
        F.col("ID_ZDC").asc_nulls_last(),
    ]


def row_rank(
    df: DataFrame,
    name: str,
    order: Sequence[Column],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``name`` = 1..N by ``order`` within each partition (no ties)."""
    w = Window.partitionBy(*partition_by).orderBy(*order) if partition_by else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("bigint"))


def global_row_number(df: DataFrame, name: str, order: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """1..N over a total order without moving all rows into one task.

    Rows are range-partitioned by the order and numbered inside each range;
    the per-range counts (one number per partition) are turned into offsets
    with a tiny window and joined back by partition id. The ranges are written
    to the checkpoint folder first: numbers and offsets must come from the
    same ranges, and a second range partitioning may cut them elsewhere.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    ranged = (
        df.repartitionByRange(partitions or parallelism(spark), *order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint()
    )
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    )
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_part", "_local", "_offset")
    )


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, name: str) -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order``, numbered 1..k.

    Spark plans a ``WindowGroupLimit`` that trims each group before the shuffle.
    """
    ranked = row_rank(df, name, order, group)
    return ranked.where(F.col(name) <= k)
