"""The ranking on the map: positions, area types and the nearest more accessible station."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfree.functions.geo import is_position, lambert93_to_degrees
from stepfree.operators.cleaning import clean_stop_areas
from stepfree.operators.nearest import nearest_better
from stepfree.plans.gold import Inputs, gold_plan
from stepfree.plans.layout import layer_path
from stepfree.session import written_once
from stepfree.sinks.layers import write_layer


def station_areas(areas: DataFrame) -> DataFrame:
    """Wanted-type areas with the station they belong to and projected coordinates in metres."""
    located = clean_stop_areas(areas, also=["zdaxepsg2154", "zdayepsg2154"]).where("zdcid is not null")
    return located.select(
        F.col("zdcid").alias("ID_ZDC"), "zdaid", "zdatype",
        F.col("zdaxepsg2154").cast("double").alias("x"), F.col("zdayepsg2154").cast("double").alias("y"),
    ).distinct()


def dashboard_plan(inputs: Inputs) -> DataFrame:
    """The ranking with each station's area types and map position.

    The position is the mean of the station's areas. Areas without a real position are skipped,
    and a station without any keeps its row.
    """
    areas = station_areas(inputs.areas)
    types = areas.groupBy("ID_ZDC").agg(F.sort_array(F.collect_set("zdatype")).alias("area_types"))
    means = areas.where(is_position("x", "y")).select("ID_ZDC", "zdaid", "x", "y").distinct().groupBy("ID_ZDC").agg(
        F.avg("x").alias("x"), F.avg("y").alias("y")
    )
    lon, lat = lambert93_to_degrees("x", "y")
    return gold_plan(inputs).join(types, "ID_ZDC", "left").join(means, "ID_ZDC", "left").select(
        "ID_ZDC", "rank_priorite", "score_pmr", "score_pmr_label", "zdaname", "zdatown", "zdatype", "total_validations",
        "area_types", lon.alias("lon"), lat.alias("lat"),
    )


def build_dashboard_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: write the dashboard's table, in place of the earlier one, and return it."""
    path = layer_path(spark, data_dir, "dashboard", "stations")
    return spark.read.parquet(write_layer(dashboard_plan(Inputs.read(spark, data_dir)), path, "dashboard").path)


def nearest_better_plan(inputs: Inputs) -> DataFrame:
    """Per ranked station, the closest one with a better level; null if none can be placed.

    Stations are as far apart as their two closest areas.
    """
    ranking = written_once(gold_plan(inputs).select("ID_ZDC", "rank_priorite", "score_pmr"))
    points = ranking.join(station_areas(inputs.areas).where(is_position("x", "y")), "ID_ZDC")
    nearest = nearest_better(points.select(F.col("ID_ZDC").alias("id"), F.col("score_pmr").alias("score"), "x", "y"))
    return ranking.join(nearest.withColumnRenamed("id", "ID_ZDC"), "ID_ZDC", "left").select(
        "ID_ZDC", "rank_priorite", "score_pmr", "nearest_id", "nearest_score", F.col("distance").alias("distance_m")
    )


def nearest_better_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where passengers lack a more accessible station nearby."""
    return nearest_better_plan(Inputs.read(spark, data_dir))
