"""Profiling reports over the stored inputs, as run during data exploration.

Each function takes (spark, data folder) and returns one report DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfree.functions.numbers import lenient_number, strict_integer
from stepfree.functions.text import last_token, percent_text, thousands
from stepfree.operators import profiling
from stepfree.operators.cleaning import DEFAULT_PERIOD, period_rows
from stepfree.operators.relational import anti_join_orphans, broadcast_if_bounded, known_station_ids
from stepfree.sources import tables

AREA_COLUMNS = ["zdaid", "zdaversion", "zdaname", "zdatown", "zdatype", "zdcid"]

# Area name looked up by default: the busiest station of the network.
DEFAULT_AREA_NAME = "Carrefour-Vireloup"


def period_taps(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    return period_rows(tables.tap_counts(spark, data_dir), period)


def period_measures(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Parsed tap measure of every period row (station id null or not), as ``v``."""
    return period_taps(spark, data_dir, period).select(lenient_number("NB_VALD").alias("v"))


def tap_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column types, row count and column count of the period tap rows."""
    return profiling.profile_structure(period_taps(spark, data_dir))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of period taps, stop areas and ratings."""
    return (
        profiling.profile_nulls(period_taps(spark, data_dir), tables.TAP_COUNTS)
        .unionByName(profiling.profile_nulls(tables.stop_areas(spark, data_dir), tables.STOP_AREAS))
        .unionByName(
            profiling.profile_nulls(tables.access_ratings(spark, data_dir), tables.ACCESS_RATINGS)
        )
    )


def taps_without_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and share of the measure on period rows with no station id."""
    return profiling.null_key_share(
        period_taps(spark, data_dir), "ID_ZDC", lenient_number("NB_VALD")
    )


def measure_parse_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures lost by lenient numeric parsing of the period rows."""
    return profiling.coercion_losses(period_taps(spark, data_dir), "NB_VALD", lenient_number("NB_VALD"))


def measure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact summary statistics of the parsed measure."""
    return profiling.describe_numeric(period_measures(spark, data_dir), exact=True)


def measure_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics with sketch-based quartiles, for inputs too large for exact ones."""
    return profiling.describe_numeric(period_measures(spark, data_dir), exact=False)


def measure_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of the parsed measure."""
    return profiling.box_stats(period_measures(spark, data_dir))


def measure_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the parsed measure in 49 logarithmic bins from 1 to 100,000."""
    return profiling.log_histogram(spark, period_measures(spark, data_dir))


def key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows beyond the first for the area id and the raw stop point id."""
    return profiling.duplicate_count(
        tables.stop_areas(spark, data_dir), tables.STOP_AREAS, "zdaid"
    ).unionByName(
        profiling.duplicate_count(
            tables.access_ratings(spark, data_dir), tables.ACCESS_RATINGS, "stop_point_id"
        )
    )


def area_station_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every stop area belongs to exactly one station."""
    return profiling.functional_dependency(tables.stop_areas(spark, data_dir), "zdaid", "zdcid")


def join_coverage(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Share of period tap rows and of ratings that find no stop area."""
    areas = tables.stop_areas(spark, data_dir)
    known = broadcast_if_bounded(known_station_ids(areas).withColumn("_hit", F.lit(True)))
    taps = period_taps(spark, data_dir, period)
    taps_hit = taps.join(known, taps["ID_ZDC"] == known["station_num"], "left")
    area_ids = broadcast_if_bounded(
        areas.select(F.col("zdaid").alias("_zdaid")).distinct().withColumn("_hit", F.lit(True))
    )
    ratings = tables.access_ratings(spark, data_dir).select(last_token("stop_point_id").alias("tok"))
    ratings_hit = ratings.join(area_ids, ratings["tok"] == area_ids["_zdaid"], "left")
    return profiling.coverage_row("taps_to_areas", taps_hit, F.col("_hit").isNull()).unionByName(
        profiling.coverage_row("ratings_to_areas", ratings_hit, F.col("_hit").isNull())
    )


def coverage_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join coverage with thousands separators and one-decimal percentages."""
    return join_coverage(spark, data_dir).select(
        "check_name",
        thousands("n_unmatched").alias("n_text"),
        percent_text("pct_unmatched").alias("pct_text"),
    )


def namesake_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct area ids per exact (name, town) pair."""
    areas = tables.stop_areas(spark, data_dir).dropna(subset=["zdaname", "zdatown"])
    return areas.groupBy("zdaname", "zdatown").agg(
        F.count_distinct("zdaid").alias("n_ids"), F.count(F.lit(1)).alias("n_rows")
    )


def grain_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each (day, station, stop code, category, measure) combination."""
    cols = ["JOUR", "ID_ZDC", "CODE_STIF_ARRET", "CATEGORIE_TITRE", "NB_VALD"]
    return profiling.value_counts(period_taps(spark, data_dir).select(*cols), cols)


def measure_parse_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every distinct raw measure text parses, with its row count."""
    counts = tables.tap_counts(spark, data_dir).groupBy("NB_VALD").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    return counts.select("NB_VALD", lenient_number("NB_VALD").alias("value"), "n_rows")


def station_id_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw station id text of the areas against the strict integer rule."""
    counts = (
        tables.stop_areas(spark, data_dir)
        .where(F.col("zdcid").isNotNull())
        .groupBy("zdcid")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    parsed = strict_integer("zdcid")
    return counts.select("zdcid", parsed.alias("station_id"), parsed.isNotNull().alias("valid"), "n_rows")


def stop_point_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area id extracted from each distinct stop point id."""
    counts = tables.access_ratings(spark, data_dir).groupBy("stop_point_id").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    return counts.select("stop_point_id", last_token("stop_point_id").alias("token"), "n_rows")


def areas_without_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop areas whose type is missing."""
    return tables.stop_areas(spark, data_dir).where(F.col("zdatype").isNull()).select(*AREA_COLUMNS)


def areas_named(spark: SparkSession, data_dir: str, name: str = DEFAULT_AREA_NAME) -> DataFrame:
    """Stop areas whose name equals ``name`` exactly (case, accents and spaces matter)."""
    return tables.stop_areas(spark, data_dir).where(F.col("zdaname") == F.lit(name)).select(*AREA_COLUMNS)


def orphan_taps(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Period tap rows with no station id or an id unknown to all stop areas."""
    return anti_join_orphans(period_taps(spark, data_dir, period), tables.stop_areas(spark, data_dir))


def period_files(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Tap files of a period with their row counts."""
    return period_taps(spark, data_dir, period).groupBy("src_file").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
