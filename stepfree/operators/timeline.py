"""Values that change from one snapshot to the next: how long each held, and which was in force."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def snapshot_order(snapshots: DataFrame, at: str) -> DataFrame:
    """Each snapshot time with its ``place`` in time and the time of the ``next_at`` one.

    One row per snapshot, so a single task orders them however many rows the snapshots have.
    """
    order = Window.orderBy(at)
    return snapshots.select(at).distinct().select(
        at, F.row_number().over(order).alias("place"), F.lead(at).over(order).alias("next_at")
    )


def held_periods(values: DataFrame, order: DataFrame, keys: Sequence[str], value: str, at: str) -> DataFrame:
    """One row per key and longest run of consecutive snapshots with the same value.

    ``values`` has one row per key and snapshot that gives it a value; a snapshot without one
    ends the run. Returns the keys, ``value``, ``valid_from``, ``valid_to`` (the next
    snapshot after the run, null if there is none) and ``n_snapshots``.
    """
    # in a run, the snapshot's place and the row's number among equal values grow together
    same = Window.partitionBy(*keys, value).orderBy("place")
    return (
        values.join(F.broadcast(order), at)
        .withColumn("run", F.col("place") - F.row_number().over(same))
        .groupBy(*keys, value, "run")
        .agg(F.min(at).alias("valid_from"), F.max_by("next_at", "place").alias("valid_to"), F.count("*").alias("n_snapshots"))
        .drop("run")
    )


def snapshot_in_force(days: DataFrame, snapshots: DataFrame, day: str, at: str) -> DataFrame:
    """For each distinct day, the latest snapshot taken on or before it; null if none is that old.

    Days and snapshots are put on one line of time and read along it, so no pair is compared.
    There is one row per calendar day and snapshot, whatever the tables' sizes.
    """
    line = days.select(day).distinct().withColumn(at, F.lit(None).cast(snapshots.schema[at].dataType)).union(
        snapshots.select(F.to_date(at), at).distinct()
    )
    latest = line.groupBy(day).agg(F.max(at).alias("taken"), F.bool_or(F.col(at).isNull()).alias("asked"))
    return latest.withColumn(at, F.max("taken").over(Window.orderBy(day))).where("asked").select(day, at)
