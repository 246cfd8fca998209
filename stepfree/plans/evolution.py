"""How accessibility changes over time: the history of ratings, and the traffic that gains from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stepfree.functions.text import last_token
from stepfree.operators.cleaning import DEFAULT_PERIOD, clean_stop_areas
from stepfree.operators.relational import broadcast_if_bounded
from stepfree.operators.timeline import held_periods, snapshot_in_force, snapshot_order
from stepfree.plans.layout import layer_path
from stepfree.plans.traffic import station_daily_taps
from stepfree.session import written_once
from stepfree.sinks.layers import write_layer
from stepfree.sources import tables


def area_levels(snapshots: DataFrame) -> DataFrame:
    """Per snapshot and area, the lowest level its ratings give; without a level there is no row."""
    rated = snapshots.select(
        "snapshot_at", last_token("stop_point_id").alias("zdaid"), F.col("accessibility_level_id").cast("bigint").alias("level")
    )
    return rated.where("zdaid <> '' and level is not null").groupBy("snapshot_at", "zdaid").agg(F.min("level").alias("level"))


def rating_history_plan(snapshots: DataFrame) -> DataFrame:
    """Per area, each level with the time it held; an area's periods never overlap."""
    order = snapshot_order(snapshots, "snapshot_at")
    return held_periods(area_levels(snapshots), order, ["zdaid"], "level", "snapshot_at")


def build_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: write the history of all ratings, in place of the earlier one, and return it."""
    path = layer_path(spark, data_dir, "history", "ratings")
    report = write_layer(rating_history_plan(tables.rating_snapshots(spark, data_dir)), path, "rating_history")
    return spark.read.parquet(report.path)


def taps_by_level_plan(daily: DataFrame, areas: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Monthly taps by the level that each station had on the day.

    A station has the lowest level of its areas in the latest snapshot taken until that day, and
    none if nothing is known. Each daily row counts once.
    """
    daily = written_once(daily.select("ID_ZDC", "day", "taps"))
    stations = clean_stop_areas(areas).where("zdcid is not null").select("zdaid", F.col("zdcid").alias("ID_ZDC")).distinct()
    levels = area_levels(snapshots).join(stations, "zdaid").groupBy("snapshot_at", "ID_ZDC").agg(F.min("level").alias("level"))
    in_force = snapshot_in_force(daily, snapshots, "day", "snapshot_at")
    dated = daily.join(F.broadcast(in_force), "day").join(broadcast_if_bounded(levels), ["snapshot_at", "ID_ZDC"], "left")
    months = dated.groupBy(F.trunc("day", "month").alias("month"), "level").agg(
        F.count_distinct("ID_ZDC").alias("n_stations"), F.sum("taps").alias("taps")
    )
    whole = F.sum("taps").over(Window.partitionBy("month"))
    return months.withColumn("share", F.when(whole != 0, F.col("taps") / whole))


def monthly_taps_by_level(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Whether passengers gain access as stations are improved, month by month."""
    return taps_by_level_plan(
        station_daily_taps(spark, data_dir, period), tables.stop_areas(spark, data_dir), tables.rating_snapshots(spark, data_dir)
    )
