"""Cleaning of the three inputs: period selection, typing and key extraction.

All are narrow transformations (no shuffle). Filters sit right above the scan
so Catalyst pushes them into the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepfree.functions.numbers import integral_id, lenient_number, strict_integer_or_fail
from stepfree.functions.text import last_token

# The period analysed by default: files whose key contains this text.
DEFAULT_PERIOD = "2024"

# Stop-area types kept for the ranking: metro, rail and lift areas.
WANTED_TYPES = ("metroStation", "railStation", "liftStation")


def period_rows(taps: DataFrame, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Tap rows whose source file key contains the period text (folders included)."""
    return taps.where(F.col("src_file").contains(period))


def clean_tap_counts(taps: DataFrame, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Period rows with a station id; measure parsed leniently, id made an integer.

    Repeats are kept; the source position (``src_file``, ``src_row``) travels
    with every row so later steps can tell which copy came first.
    """
    return (
        period_rows(taps, period)
        .where(F.col("ID_ZDC").isNotNull() & ~F.isnan("ID_ZDC"))
        .select(
            "src_file",
            "src_row",
            "JOUR",
            "CODE_STIF_TRNS",
            "CODE_STIF_RES",
            "CODE_STIF_ARRET",
            "LIBELLE_ARRET",
            integral_id("ID_ZDC").alias("ID_ZDC"),
            "CATEGORIE_TITRE",
            lenient_number("NB_VALD").alias("NB_VALD"),
        )
    )


def clean_stop_areas(areas: DataFrame, types: Sequence[str] = WANTED_TYPES, also: Sequence[str] = ()) -> DataFrame:
    """Areas of the wanted types (exact text) with the station id as an integer.

    A station id that is neither null nor an integer text fails the job, so bad
    reference data cannot silently drop stations. ``also`` names further columns to keep.
    """
    return areas.where(F.col("zdatype").isin(list(types))).select(
        "zdaid",
        strict_integer_or_fail("zdcid", "zdcid").alias("zdcid"),
        "zdaname",
        "zdatown",
        "zdatype",
        *also,
    )


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings with the stop point id reduced to the area id after its last ':'."""
    return ratings.select(
        last_token("stop_point_id").alias("stop_point_id"),
        F.col("accessibility_level_id").cast("bigint").alias("accessibility_level_id"),
        "accessibility_level_name",
    )
