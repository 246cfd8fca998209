"""Silver: clean tap rows joined to every rated, wanted-type area of their station.

Plan shape: the areas-to-ratings bridge is built from the two small reference
snapshots first, then broadcast (after a bounded row count) into the tap scan.
The tap rows are never shuffled; the fan-out happens inside the scan stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfree.operators.cleaning import (
    DEFAULT_PERIOD,
    WANTED_TYPES,
    clean_ratings,
    clean_stop_areas,
    clean_tap_counts,
)
from stepfree.operators.relational import broadcast_if_bounded, join_fact_bridge, join_ratings
from stepfree.plans.layout import ALL_PERIODS, layer_path
from stepfree.sinks.layers import LayerReport, write_layer
from stepfree.sources import tables

SILVER_COLUMNS = [
    "src_file",
    "src_row",
    "JOUR",
    "CODE_STIF_RES",
    "CODE_STIF_ARRET",
    "CATEGORIE_TITRE",
    "NB_VALD",
    "ID_ZDC",
    "zdaid",
    "zdcid",
    "zdaname",
    "zdatown",
    "zdatype",
    "stop_point_id",
    "accessibility_level_id",
    "accessibility_level_name",
]


def rated_bridge(
    areas: DataFrame, ratings: DataFrame, types: Sequence[str] = WANTED_TYPES
) -> DataFrame:
    """Wanted-type areas with a station id, each joined to its rating rows."""
    bridge = join_ratings(clean_stop_areas(areas, types), clean_ratings(ratings))
    return bridge.where(F.col("zdcid").isNotNull())


def silver_plan(
    taps: DataFrame,
    areas: DataFrame,
    ratings: DataFrame,
    period: str = DEFAULT_PERIOD,
    types: Sequence[str] = WANTED_TYPES,
) -> DataFrame:
    """One row per (clean tap row, rated area of its station, rating row)."""
    clean = clean_tap_counts(taps, period)
    bridge = broadcast_if_bounded(rated_bridge(areas, ratings, types))
    return clean.join(bridge, clean["ID_ZDC"] == bridge["zdcid"], "inner").select(*SILVER_COLUMNS)


def write_silver(
    spark: SparkSession, silver: DataFrame, data_dir: str, period: str = DEFAULT_PERIOD
) -> LayerReport:
    return write_layer(silver, layer_path(spark, data_dir, "silver", period or ALL_PERIODS), "silver")


def build_silver(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Job: build Silver from the stored inputs, replace the Silver layer, return it."""
    silver = silver_plan(
        tables.tap_counts(spark, data_dir),
        tables.stop_areas(spark, data_dir),
        tables.access_ratings(spark, data_dir),
        period,
    )
    report = write_silver(spark, silver, data_dir, period)
    return spark.read.parquet(report.path)


def clean_tap_rows(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Period tap rows with a station id, measure and id typed."""
    return clean_tap_counts(tables.tap_counts(spark, data_dir), period)


def clean_area_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop areas of the wanted types with an integer station id."""
    return clean_stop_areas(tables.stop_areas(spark, data_dir))


def clean_rating_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings keyed by the extracted area id."""
    return clean_ratings(tables.access_ratings(spark, data_dir))


def taps_with_areas(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Clean tap rows repeated once per wanted-type area of their station."""
    return join_fact_bridge(
        clean_tap_counts(tables.tap_counts(spark, data_dir), period),
        clean_stop_areas(tables.stop_areas(spark, data_dir)),
    )


def areas_with_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wanted-type areas joined to their rating rows."""
    return join_ratings(
        clean_stop_areas(tables.stop_areas(spark, data_dir)),
        clean_ratings(tables.access_ratings(spark, data_dir)),
    ).drop("stop_point_id")
