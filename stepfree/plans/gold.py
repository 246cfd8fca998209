"""Gold: stations ranked for accessibility work, and the reports built on it.

The ranking orders stations by their worst rated area level (1 is worst),
then by total taps in the period, then by station id.

Plan shape (no fan-out): Silver repeats every tap row once per rated area,
so totals must not be taken from it directly. Gold is computed as two
station-level results joined at the end:

* the worst level per station from the small areas-to-ratings bridge;
* the tap total per station from the clean tap rows alone, reduced first to
  one row per (station, day, category) by a partially aggregated hash
  aggregate, after a broadcast semi-join that drops stations without a level.

Only station-level rows (one per station) reach the final numbering, which
is range-partitioned by priority and offset per range.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stepfree.functions.dates import FILE_PERIOD
from stepfree.operators.cleaning import DEFAULT_PERIOD, WANTED_TYPES, clean_tap_counts
from stepfree.operators.ranking import global_row_number, priority_order, row_rank
from stepfree.operators.relational import (
    broadcast_if_bounded,
    dedup_keep_first,
    first_by_position,
    station_totals,
    sum_or_zero,
    worst_level,
)
from stepfree.plans.layout import ALL_PERIODS, layer_path
from stepfree.plans.silver import rated_bridge, silver_plan
from stepfree.session import dataset_label
from stepfree.sinks.layers import LayerReport, register_external_table, table_content, write_layer
from stepfree.sources import tables

GOLD_COLUMNS = [
    "ID_ZDC",
    "score_pmr",
    "score_pmr_label",
    "zdaname",
    "zdatown",
    "zdatype",
    "total_validations",
    "rank_priorite",
]

GOLD_TABLE = "pmr_priority_ranking"


@dataclass
class Inputs:
    taps: DataFrame
    areas: DataFrame
    ratings: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Inputs:
        return cls(
            tables.tap_counts(spark, data_dir),
            tables.stop_areas(spark, data_dir),
            tables.access_ratings(spark, data_dir),
        )


def first_row_totals(clean_taps: DataFrame) -> DataFrame:
    """Per station, the sum over the first row of each (day, category) group."""
    firsts = first_by_position(clean_taps, ["ID_ZDC", "JOUR", "CATEGORIE_TITRE"], ["NB_VALD"])
    return station_totals(firsts)


def every_row_totals(clean_taps: DataFrame) -> DataFrame:
    """Per station, the sum over distinct (src_file, src_row) rows (copies once)."""
    rows = clean_taps.groupBy("ID_ZDC", "src_file", "src_row").agg(
        F.max("NB_VALD").alias("NB_VALD")
    )
    return station_totals(rows)


def rank_stations(worst: DataFrame, totals: DataFrame) -> DataFrame:
    """Join station-level levels and totals and number them by priority."""
    return number_by_priority(worst.join(totals, "ID_ZDC", "inner")).select(*GOLD_COLUMNS)


def number_by_priority(scores: DataFrame) -> DataFrame:
    """Add ``rank_priorite``; the numbering is range-partitioned (no task holds all stations)."""
    return global_row_number(scores, "rank_priorite", priority_order())


def ranked_inputs(inputs: Inputs, period: str = DEFAULT_PERIOD, types: Sequence[str] = WANTED_TYPES):
    """(worst level per station, clean tap rows of those stations).

    The station list comes from the small areas-to-ratings bridge and is
    broadcast after a bounded count, so the semi-join never shuffles taps.
    """
    worst = worst_level(rated_bridge(inputs.areas, inputs.ratings, types))
    ranked_ids = broadcast_if_bounded(worst.select("ID_ZDC"))
    clean = clean_tap_counts(inputs.taps, period).join(ranked_ids, "ID_ZDC", "left_semi")
    return worst, clean


def station_scores(
    inputs: Inputs,
    period: str = DEFAULT_PERIOD,
    types: Sequence[str] = WANTED_TYPES,
    complete: bool = False,
) -> DataFrame:
    """Worst level and tap total of each station to rank, as a lazy plan without the numbering.

    ``complete=False`` is the ranking rule: per station, only the first row of
    each (day, category) counts. ``complete=True`` counts every
    distinct tap row once.
    """
    worst, clean = ranked_inputs(inputs, period, types)
    totals = every_row_totals(clean) if complete else first_row_totals(clean)
    return worst.join(totals, "ID_ZDC", "inner")


def gold_plan(
    inputs: Inputs,
    period: str = DEFAULT_PERIOD,
    types: Sequence[str] = WANTED_TYPES,
    complete: bool = False,
) -> DataFrame:
    """The priority ranking: the scored stations, numbered."""
    return number_by_priority(station_scores(inputs, period, types, complete)).select(*GOLD_COLUMNS)


@dataclass
class GoldRun:
    gold: DataFrame
    reports: list[LayerReport]


def write_silver_and_gold(
    spark: SparkSession, inputs: Inputs, data_dir: str, period: str = DEFAULT_PERIOD, label: str = ""
) -> GoldRun:
    """Write the Silver and Gold layers built from ``inputs`` and report both.

    Each Gold gets a new folder. A SQL table registered for the same input folder and period
    is switched to it in one catalog update: it always reads their latest Gold, never one
    half written, and runs over other inputs or periods leave it alone.
    """
    silver_report = write_layer(
        silver_plan(inputs.taps, inputs.areas, inputs.ratings, period),
        layer_path(spark, data_dir, "silver", label, period or ALL_PERIODS),
        "silver",
    )
    folder = f"{layer_path(spark, data_dir, 'gold', label, period or ALL_PERIODS)}/{uuid.uuid4().hex[:12]}"
    gold_report = write_layer(gold_plan(inputs, period), folder, "gold")
    if table_content(spark, GOLD_TABLE) == ranking_name(data_dir, period):
        register_external_table(spark, GOLD_TABLE, folder, ranking_name(data_dir, period))
    return GoldRun(spark.read.parquet(gold_report.path), [silver_report, gold_report])


def ranking_name(data_dir: str, period: str) -> str:
    """What a SQL table over Gold holds: the ranking of one input folder and period."""
    return f"{dataset_label(data_dir)}/{period or ALL_PERIODS}"


def run_gold_job(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> GoldRun:
    """Job: read the inputs, replace the Silver and Gold layers, report both."""
    return write_silver_and_gold(spark, Inputs.read(spark, data_dir), data_dir, period)


def build_gold(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Flagship job: rank stations and write Silver and Gold; returns the written Gold."""
    return run_gold_job(spark, data_dir, period).gold


def register_gold_table(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Write Gold and point the SQL table ``pmr_priority_ranking`` at it.

    Later Golds of the same folder and period take its place.
    """
    run = run_gold_job(spark, data_dir, period)
    register_external_table(spark, GOLD_TABLE, run.reports[-1].path, ranking_name(data_dir, period))
    return spark.sql(f"SELECT * FROM {GOLD_TABLE}")


def priority_ranking(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """The Gold ranking computed in memory, without writing layers."""
    return gold_plan(Inputs.read(spark, data_dir), period)


def priority_ranking_complete(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Gold where every distinct tap row of a station counts once."""
    return gold_plan(Inputs.read(spark, data_dir), period, complete=True)


def station_worst_level(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Worst rated level per station that has clean tap rows, with that area's fields."""
    inputs = Inputs.read(spark, data_dir)
    worst = worst_level(rated_bridge(inputs.areas, inputs.ratings))
    with_taps = clean_tap_counts(inputs.taps, period).select("ID_ZDC").distinct()
    return worst.join(with_taps, "ID_ZDC", "left_semi").select(
        "ID_ZDC", "score_pmr", "zdaid", "score_pmr_label", "zdaname", "zdatown", "zdatype"
    )


def rated_station_taps(inputs: Inputs, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Clean tap rows of stations that have at least one rated, wanted-type area.

    These are exactly the tap rows that appear in Silver (each once per rated
    area), obtained with a broadcast semi-join instead of the fan-out.
    """
    stations = broadcast_if_bounded(
        rated_bridge(inputs.areas, inputs.ratings).select(F.col("zdcid").alias("ID_ZDC")).distinct()
    )
    return clean_tap_counts(inputs.taps, period).join(stations, "ID_ZDC", "left_semi")


def silver_first_rows(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """First Silver row per (station, day, category), tap columns only.

    Every copy of a tap row in Silver carries the same tap values, so the
    first Silver row of a key is the first clean tap row of that key among
    stations present in Silver; no fan-out is built.
    """
    return dedup_keep_first(rated_station_taps(Inputs.read(spark, data_dir), period))


def silver_station_totals(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Total taps per Silver station after the first-row dedup, without the fan-out."""
    return first_row_totals(rated_station_taps(Inputs.read(spark, data_dir), period))


def rank_shift_between_periods(
    spark: SparkSession, data_dir: str, first: str = "2024_S1", second: str = "2024_T"
) -> DataFrame:
    """How each station's rank moves from the first to the second half of the year."""
    inputs = Inputs.read(spark, data_dir)
    a = gold_plan(inputs, first).select(
        "ID_ZDC", "score_pmr", F.col("total_validations").alias("total_first"),
        F.col("rank_priorite").alias("rank_first"),
    )
    b = gold_plan(inputs, second).select(
        "ID_ZDC", F.col("total_validations").alias("total_second"),
        F.col("rank_priorite").alias("rank_second"),
    )
    return a.join(b, "ID_ZDC").select(
        "ID_ZDC", "score_pmr", "total_first", "total_second", "rank_first", "rank_second",
        (F.col("rank_first") - F.col("rank_second")).alias("shift"),
    )


def level_distribution(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Stations and traffic per worst level, with shares of all ranked stations.

    The shares divide by totals taken over the per-level rows (at most one
    row per level) with a window, so no join is needed.
    """
    scores = station_scores(Inputs.read(spark, data_dir), period)
    per_level = scores.groupBy("score_pmr").agg(
        F.count(F.lit(1)).alias("n_stations"), F.sum("total_validations").alias("taps")
    )
    everything = Window.partitionBy()
    all_taps = F.sum("taps").over(everything)
    all_stations = F.sum("n_stations").over(everything)
    return per_level.select(
        "score_pmr",
        "n_stations",
        "taps",
        F.when(all_taps != 0, F.col("taps") / all_taps).alias("tap_share"),
        (F.col("n_stations") / all_stations).alias("station_share"),
    )


def town_accessibility_summary(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Per town: ranked stations, worst-rated ones and the traffic they carry."""
    gold = priority_ranking(spark, data_dir, period)
    level1 = F.col("score_pmr") == 1
    return gold.groupBy("zdatown").agg(
        F.count(F.lit(1)).alias("n_stations"),
        F.count_if(level1).alias("n_level1"),
        F.sum("total_validations").alias("taps"),
        sum_or_zero(F.when(level1, F.col("total_validations"))).alias("taps_level1"),
        F.min("rank_priorite").alias("best_rank"),
    )


def top_stations_per_town(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD, k: int = 3) -> DataFrame:
    """The ``k`` highest-priority stations of each town."""
    from stepfree.operators.ranking import top_k_per_group

    gold = priority_ranking(spark, data_dir, period)
    top = top_k_per_group(gold, ["zdatown"], [F.col("rank_priorite").asc()], k, "town_rank")
    return top.select("zdatown", "town_rank", "ID_ZDC", "score_pmr", "total_validations", "rank_priorite")


def totals_with_network(clean_taps: DataFrame) -> DataFrame:
    """Per station, its first-row total and the network code on most of its tap rows.

    Both come from one pass over the taps, reduced to a row for each (station, day, category,
    network). Ties between networks go to the smallest code; null if no row has one.
    """
    station, day = ["ID_ZDC"], ["JOUR", "CATEGORIE_TITRE"]
    first = F.min(F.struct("src_file", "src_row", "NB_VALD")).alias("first")
    days = (
        clean_taps.groupBy(*station, *day, "CODE_STIF_RES").agg(first, F.count("*").alias("n"))
        .groupBy(*station, *day)
        .agg(F.min("first")["NB_VALD"].alias("NB_VALD"), F.collect_list(F.struct("CODE_STIF_RES", "n")).alias("networks"))
    )
    networks = (
        days.select(*station, "NB_VALD", F.posexplode("networks"))
        .groupBy(*station, "col.CODE_STIF_RES")
        .agg(F.sum("col.n").alias("n"), sum_or_zero(F.when(F.col("pos") == 0, F.col("NB_VALD"))).alias("taps"))
    )
    code = F.col("CODE_STIF_RES")
    best = F.min(F.when(code.isNotNull(), F.struct((-F.col("n")).alias("few"), code)))
    return networks.groupBy(*station).agg(
        F.sum("taps").alias("total_validations"), best["CODE_STIF_RES"].alias("network")
    )


def rank_within_network(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Priority ranking restarted within each station's main network."""
    worst, clean = ranked_inputs(Inputs.read(spark, data_dir), period)
    gold = number_by_priority(worst.join(totals_with_network(clean), "ID_ZDC"))
    ranked = row_rank(gold, "network_rank", priority_order(), ["network"])
    return ranked.select(
        "network", "network_rank", "ID_ZDC", "score_pmr", "total_validations", "rank_priorite"
    )


def unrated_busy_stations(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Stations with wanted-type areas and traffic but no rated level, so unranked."""
    from stepfree.operators.cleaning import clean_ratings, clean_stop_areas

    inputs = Inputs.read(spark, data_dir)
    areas = clean_stop_areas(inputs.areas).where(F.col("zdcid").isNotNull())
    ratings = clean_ratings(inputs.ratings).where(F.col("stop_point_id").isNotNull())
    rated_any = ratings.select(F.col("stop_point_id").alias("zdaid")).distinct()
    rated_level = (
        ratings.where(F.col("accessibility_level_id").isNotNull())
        .select(F.col("stop_point_id").alias("zdaid"))
        .distinct()
        .withColumn("_has_level", F.lit(True))
    )
    per_station = (
        areas.join(rated_any.withColumn("_rated", F.lit(True)), "zdaid", "left")
        .join(rated_level, "zdaid", "left")
        .groupBy(F.col("zdcid").alias("ID_ZDC"))
        .agg(
            F.count_distinct("zdaid").alias("n_areas"),
            F.count_distinct(F.when(F.col("_rated"), F.col("zdaid"))).alias("n_rated"),
            F.max(F.coalesce(F.col("_has_level"), F.lit(False))).alias("has_level"),
        )
        .where(~F.col("has_level"))
        .drop("has_level")
    )
    stations = broadcast_if_bounded(per_station)
    clean = clean_tap_counts(inputs.taps, period).join(stations.select("ID_ZDC"), "ID_ZDC", "left_semi")
    totals = first_row_totals(clean)
    return totals.join(stations, "ID_ZDC").select("ID_ZDC", "total_validations", "n_areas", "n_rated")


def rank_sensitivity(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """How far each station moves when every tap row counts instead of the first per day and category.

    Both rankings share the worst-level table and the ranked-station tap rows;
    only the total differs. ``rank_change`` is positive when the complete
    count moves the station up.
    """
    worst, clean = ranked_inputs(Inputs.read(spark, data_dir), period)
    first = rank_stations(worst, first_row_totals(clean)).select(
        "ID_ZDC", "score_pmr", F.col("total_validations").alias("total_first_rows"),
        F.col("rank_priorite").alias("rank_first_rows"),
    )
    complete = rank_stations(worst, every_row_totals(clean)).select(
        "ID_ZDC", F.col("total_validations").alias("total_all_rows"),
        F.col("rank_priorite").alias("rank_all_rows"),
    )
    return first.join(complete, "ID_ZDC").select(
        "ID_ZDC", "score_pmr", "total_first_rows", "total_all_rows",
        (F.col("total_all_rows") - F.col("total_first_rows")).alias("uncounted_taps"),
        "rank_first_rows", "rank_all_rows",
        (F.col("rank_first_rows") - F.col("rank_all_rows")).alias("rank_change"),
    )


def half_year(src_file: str = "src_file"):
    """'<YYYY>-H1' or '<YYYY>-H2' from a tap file name (S1, T1, T2 are the first half)."""
    part = F.regexp_extract(F.col(src_file), FILE_PERIOD, 2)
    year = F.regexp_extract(F.col(src_file), FILE_PERIOD, 1)
    half = F.when(part.isin("S1", "T1", "T2"), F.lit("H1")).otherwise(F.lit("H2"))
    return F.when(year != "", F.concat(year, F.lit("-"), half))


def station_rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The priority ranking recomputed for every half-year found in the tap file names.

    One plan for all periods: totals are grouped by (period, station, day,
    category), and the rank restarts within each period (one window
    partition per period, one row per station in it).
    """
    inputs = Inputs.read(spark, data_dir)
    worst, clean = ranked_inputs(inputs, period="")
    dated = clean.withColumn("period", half_year()).where(F.col("period").isNotNull())
    firsts = first_by_position(dated, ["period", "ID_ZDC", "JOUR", "CATEGORIE_TITRE"], ["NB_VALD"])
    totals = firsts.groupBy("period", "ID_ZDC").agg(sum_or_zero("NB_VALD").alias("total_validations"))
    joined = totals.join(worst, "ID_ZDC")
    ranked = row_rank(joined, "rank_priorite", priority_order(), ["period"])
    return ranked.select("period", "ID_ZDC", "score_pmr", "total_validations", "rank_priorite")
