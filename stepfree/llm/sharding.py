"""Shards that all hold the same mixture of sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepfree.llm.common import running_total, stratum

#: Slices of the interleaved order that are numbered apart from each other.
SLICES = 4096


def assign_shards(docs: DataFrame, n_shards: int, seed: int = 0, by: str = "source", carry: Sequence[Column] = ()) -> DataFrame:
    """Give every row a shard and a slot, so that each shard matches the whole mixture.

    The rows of each source are shuffled by a seeded hash and ranked; a row's rank as a
    fraction of its source places it among the rows of all others. Cutting that order
    into equal parts gives shards whose row counts differ by one at most and whose
    share of every source is that of the corpus.

    Returns ``doc_id``, the ``carry`` columns, ``shard`` from 0 and ``slot``, without gaps
    from 0 in each shard. A null source is a source of its own. Repeated rows each get a
    slot of their own. An empty table gives no rows.
    """
    total = docs.count()
    rows = docs.select(F.struct("doc_id", *carry).alias("row"), "doc_id", stratum(by).alias("stratum"))
    rows = rows.withColumn("order", F.xxhash64(F.lit(seed), "doc_id"))
    rows = running_total(rows, ["stratum"], "order", ["doc_id"], F.lit(1), "rank")
    sizes = docs.select(stratum(by).alias("stratum")).groupBy("stratum").agg(F.count("*").alias("n"))

    # a row lies at (rank + 1/2) / n of the order, in slice floor(SLICES * that); how many
    # rows come before a slice then follows from the sources' sizes alone
    starts = (
        sizes.select("n", F.explode(F.expr(f"sequence(0L, {SLICES - 1}L)")).alias("slice"))
        .groupBy("slice").agg(F.sum(F.expr(f"(2 * n * slice + {SLICES - 1}) div {2 * SLICES}")).alias("start"))
    )
    within = Window.partitionBy("slice").orderBy((2 * F.col("rank") + 1) / F.col("n"), "stratum", "rank")
    return (
        rows.join(sizes, "stratum")
        .withColumn("slice", F.expr(f"((2 * rank + 1) * {SLICES}) div (2 * n)"))
        .join(starts, "slice")
        .withColumn("place", F.col("start") + F.row_number().over(within) - 1)
        .withColumn("shard", F.expr(f"place * {n_shards} div {max(total, 1)}").cast("int"))
        .select("row.*", "shard", F.expr(f"place - (shard * {total}L + {n_shards - 1}) div {n_shards}").alias("slot"))
    )


def write_shards(docs: DataFrame, shards: DataFrame, path: str) -> None:
    """Write whole documents to one folder per shard, in slot order inside each file."""
    placed = docs.join(shards.select("doc_id", "shard", "slot"), "doc_id")
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
