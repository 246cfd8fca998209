"""Joins and keyed reductions between taps, stop areas and ratings.

The fact table (tap rows) is the only large input. The area and rating
snapshots are reference tables; they are broadcast only after their row
count has been checked against a bound, otherwise the join is left to the
sort-merge path and adaptive execution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepfree.functions.numbers import lenient_number

# Largest reference table (rows) that is broadcast to every executor.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it provably has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the frame
    is returned unchanged and Spark picks a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def join_ratings(clean_areas: DataFrame, clean_ratings: DataFrame) -> DataFrame:
    """Areas joined to their ratings on ``zdaid = stop_point_id`` (exact text).

    One row per matching (area row, rating row) pair; unrated areas and
    ratings of unknown areas vanish; null levels are kept.
    """
    r = clean_ratings.where(F.col("stop_point_id").isNotNull())
    return clean_areas.join(r, clean_areas["zdaid"] == r["stop_point_id"], "inner").select(
        clean_areas["zdaid"],
        clean_areas["zdcid"],
        clean_areas["zdaname"],
        clean_areas["zdatown"],
        clean_areas["zdatype"],
        r["stop_point_id"],
        r["accessibility_level_id"],
        r["accessibility_level_name"],
    )


def join_fact_bridge(clean_taps: DataFrame, clean_areas: DataFrame) -> DataFrame:
    """Each clean tap row once per wanted-type area of its station (inner equi-join).

    The area side is broadcast when bounded, so the tap rows are never shuffled.
    """
    areas = broadcast_if_bounded(clean_areas.where(F.col("zdcid").isNotNull()))
    return clean_taps.join(areas, clean_taps["ID_ZDC"] == areas["zdcid"], "inner").select(
        "src_file",
        "src_row",
        "JOUR",
        "CATEGORIE_TITRE",
        "CODE_STIF_ARRET",
        "NB_VALD",
        "ID_ZDC",
        "zdaid",
        "zdcid",
        "zdaname",
        "zdatown",
        "zdatype",
    )


def first_by_position(
    df: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    order: Sequence[str] = ("src_file", "src_row"),
    last: bool = False,
) -> DataFrame:
    """Per key, the values of the row with the smallest (or largest) position.

    An aggregation with map-side partial aggregation: each task keeps one
    candidate per key before the shuffle, so a hot key or a pile of copies
    costs no more than a cold key. The struct payload makes Spark choose its
    sort-based aggregate, which spills gracefully. Null keys group together.
    """
    pos = F.struct(*[F.col(c) for c in order])
    payload = F.struct(*[F.col(c) for c in list(order) + list(values)])
    pick = F.max_by(payload, pos) if last else F.min_by(payload, pos)
    out = df.groupBy(*keys).agg(pick.alias("_first"))
    return out.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in list(order) + list(values)])


def dedup_keep_first(silver: DataFrame, keys: Sequence[str] = ("ID_ZDC", "JOUR", "CATEGORIE_TITRE")) -> DataFrame:
    """First tap row per (station, day, category) by source position.

    Undoes the fan-out of the area join: every copy of a tap row carries the
    same tap values, so only tap columns are returned.
    """
    return first_by_position(silver, keys, ["CODE_STIF_ARRET", "NB_VALD"]).select(
        "ID_ZDC", "JOUR", "CATEGORIE_TITRE", "src_file", "src_row", "CODE_STIF_ARRET", "NB_VALD"
    )


def sum_or_zero(col: str | Column) -> Column:
    """Sum skipping nulls; 0.0 when nothing adds."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0.0))


def station_totals(first_rows: DataFrame, key: str = "ID_ZDC") -> DataFrame:
    """Total taps per station over deduplicated rows; missing measures count zero."""
    return first_rows.groupBy(key).agg(sum_or_zero("NB_VALD").alias("total_validations"))


def worst_level(rated_areas: DataFrame, key: str = "zdcid") -> DataFrame:
    """Per station, the rated area with the lowest level, its fields kept together.

    Null levels are skipped, ties go to the smallest ``zdaid``. Stations whose
    levels are all null have no row.
    """
    best = F.min(
        F.struct(
            F.col("accessibility_level_id").alias("score_pmr"),
            F.col("zdaid"),
            F.col("accessibility_level_name").alias("score_pmr_label"),
            F.col("zdaname"),
            F.col("zdatown"),
            F.col("zdatype"),
        )
    )
    return (
        rated_areas.where(F.col("accessibility_level_id").isNotNull())
        .groupBy(F.col(key).alias("ID_ZDC"))
        .agg(best.alias("w"))
        .select(
            "ID_ZDC",
            F.col("w.score_pmr").alias("score_pmr"),
            F.col("w.zdaid").alias("zdaid"),
            F.col("w.score_pmr_label").alias("score_pmr_label"),
            F.col("w.zdaname").alias("zdaname"),
            F.col("w.zdatown").alias("zdatown"),
            F.col("w.zdatype").alias("zdatype"),
        )
    )


def known_station_ids(areas: DataFrame) -> DataFrame:
    """Distinct station ids of all stop areas as numbers ('123.0' equals 123)."""
    return (
        areas.select(lenient_number("zdcid").alias("station_num"))
        .where(F.col("station_num").isNotNull())
        .distinct()
    )


def anti_join_orphans(period_taps: DataFrame, areas: DataFrame) -> DataFrame:
    """Tap rows whose station id is null or matches no stop area's station id.

    A left anti join keeps rows with a null id, since a null matches nothing,
    so missing and unknown ids are counted together.
    """
    known = broadcast_if_bounded(known_station_ids(areas))
    return period_taps.join(
        known, period_taps["ID_ZDC"] == known["station_num"], "left_anti"
    ).select("src_file", "src_row", "JOUR", "ID_ZDC", "CODE_STIF_ARRET", "NB_VALD")
