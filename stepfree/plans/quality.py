"""Quality and lineage reports on the tap files and reference snapshots.

They answer "can this input be trusted?" before the ranking is built: date
formats and coverage per file, late corrections, repeated deliveries, codes
that drift between stations, conflicting ratings and area versions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stepfree.functions.dates import day_format, file_period_bounds, parse_day
from stepfree.functions.numbers import integral_id, is_bad_number, is_integral, lenient_number, strict_integer
from stepfree.functions.text import last_token
from stepfree.operators.cleaning import (
    DEFAULT_PERIOD,
    clean_ratings,
    clean_stop_areas,
    clean_tap_counts,
    period_rows,
)
from stepfree.operators.relational import broadcast_if_bounded, sum_or_zero
from stepfree.plans.layout import ALL_PERIODS, layer_path
from stepfree.session import written_once
from stepfree.sources import tables

# Verdicts of the tap-row validation, in the order the checks run.
REASONS = ("no_station", "bad_day", "bad_measure")


def late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tap rows whose day lies outside the period their file is named for.

    Files repeat few day texts, so each is judged once per file, not once per row.
    """
    taps = tables.tap_counts(spark, data_dir)
    texts = written_once(
        tables.read_table(spark, data_dir, tables.TAP_COUNTS).select("src_file", "JOUR").distinct()
    )
    start, end = file_period_bounds("src_file")
    day = parse_day("JOUR")
    late = texts.where((day < start) | (day > end)).withColumn("day", day)
    return taps.join(broadcast_if_bounded(late), ["src_file", "JOUR"]).select(
        "src_file", "src_row", "JOUR", "day", "ID_ZDC", "NB_VALD"
    )


def day_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day texts per tap file counted by format: ISO, day-first, null and other."""
    fmt = day_format("JOUR")
    return tables.tap_counts(spark, data_dir).groupBy("src_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(fmt == "iso").alias("n_iso"),
        F.count_if(fmt == "dmy").alias("n_dmy"),
        F.count_if(fmt == "other").alias("n_other"),
        F.count_if(fmt == "null").alias("n_null"),
    )


def date_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tap file with a named period: covered, missing and outside days.

    Two partially aggregated levels: first one row per (file, day), then per
    file, so distinct days are counted without an expanded row stream.
    """
    start, end = file_period_bounds("src_file")
    days = (
        tables.tap_counts(spark, data_dir)
        .select("src_file", parse_day("JOUR").alias("day"), start.alias("period_start"), end.alias("period_end"))
        .where(F.col("period_start").isNotNull())
        .groupBy("src_file", "period_start", "period_end", "day")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    day = F.col("day")
    inside = day.between(F.col("period_start"), F.col("period_end"))
    out = days.groupBy("src_file", "period_start", "period_end").agg(
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
        F.count_if(day.isNotNull() & inside).alias("n_days"),
        F.count_if(day.isNotNull() & ~inside).alias("n_outside"),
    )
    span = F.datediff(F.col("period_end"), F.col("period_start")) + 1
    return out.select(
        "src_file", "period_start", "period_end", "first_day", "last_day", "n_days",
        (span - F.col("n_days")).cast("bigint").alias("n_missing"), "n_outside",
    )


def file_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lineage per tap file: rows, rows without station, bad measures, parsed total."""
    return tables.tap_counts(spark, data_dir).groupBy("src_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("ID_ZDC").isNull()).alias("n_no_station"),
        F.count_if(is_bad_number("NB_VALD")).alias("n_bad_measure"),
        sum_or_zero(lenient_number("NB_VALD")).alias("total"),
    )


def cross_file_duplicates(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Counts for one station, stop code, category and day sent in several files.

    Rows are first reduced per (key, file), then per key; both levels
    aggregate partially before their shuffle.
    """
    clean = clean_tap_counts(tables.tap_counts(spark, data_dir), period).withColumn(
        "day", parse_day("JOUR")
    ).where(F.col("day").isNotNull())
    keys = ["ID_ZDC", "CODE_STIF_ARRET", "CATEGORIE_TITRE", "day"]
    per_file = clean.groupBy(*keys, "src_file").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("NB_VALD").alias("_min"),
        F.max("NB_VALD").alias("_max"),
    )
    return (
        per_file.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.sum("_rows").alias("n_rows"),
            F.min("_min").alias("min_measure"),
            F.max("_max").alias("max_measure"),
        )
        .where(F.col("n_files") >= 2)
    )


def stop_code_station_drift(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Stop codes whose period rows point to more than one station id.

    Reduced per (code, station) first, then per code.
    """
    taps = period_rows(tables.tap_counts(spark, data_dir), period).where(
        F.col("CODE_STIF_ARRET").isNotNull()
    )
    per_station = taps.groupBy("CODE_STIF_ARRET", "ID_ZDC").agg(F.count(F.lit(1)).alias("_rows"))
    station = F.col("ID_ZDC")
    return (
        per_station.groupBy("CODE_STIF_ARRET")
        .agg(
            F.count_if(station.isNotNull()).alias("n_stations"),
            F.coalesce(F.sum(F.when(station.isNull(), F.col("_rows"))), F.lit(0)).alias("n_null_station"),
            F.sum("_rows").alias("n_rows"),
        )
        .where(F.col("n_stations") >= 2)
    )


def rating_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas rated more than once with different levels."""
    ratings = tables.access_ratings(spark, data_dir).select(
        last_token("stop_point_id").alias("zdaid"), "accessibility_level_id"
    ).where(F.col("zdaid").isNotNull())
    lvl = F.col("accessibility_level_id")
    return (
        ratings.groupBy("zdaid")
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.count_distinct(lvl).alias("n_levels"),
            F.min(lvl).alias("min_level"),
            F.max(lvl).alias("max_level"),
        )
        .where(F.col("n_levels") >= 2)
    )


def area_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area ids filed more than once, and how their records differ."""
    areas = tables.stop_areas(spark, data_dir)
    whole = F.struct(*[F.col(c) for c in areas.columns])
    return (
        areas.groupBy("zdaid")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("zdaversion").alias("n_versions"),
            F.count_distinct("zdcid").alias("n_stations"),
            F.count_distinct("zdaname").alias("n_names"),
            F.count_distinct(whole).alias("_distinct_rows"),
        )
        .where(F.col("n_rows") > 1)
        .select(
            "zdaid", "n_rows", "n_versions", "n_stations", "n_names",
            (F.col("n_rows") - F.col("_distinct_rows")).alias("exact_repeats"),
        )
    )


def station_area_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: its stop areas by type and how many carry a rated level."""
    areas = tables.stop_areas(spark, data_dir).select(
        strict_integer("zdcid").alias("zdcid"), "zdaid", "zdatype"
    ).where(F.col("zdcid").isNotNull())
    rated = (
        tables.access_ratings(spark, data_dir)
        .where(F.col("accessibility_level_id").isNotNull())
        .select(last_token("stop_point_id").alias("zdaid"))
        .where(F.col("zdaid").isNotNull())
        .distinct()
        .withColumn("_rated", F.lit(True))
    )
    joined = areas.join(broadcast_if_bounded(rated), "zdaid", "left")
    t = F.col("zdatype")
    wanted = t.isin("railStation", "metroStation", "liftStation")

    def ids_where(cond):
        return F.count_distinct(F.when(cond, F.col("zdaid")))

    return joined.groupBy("zdcid").agg(
        F.count_distinct("zdaid").alias("n_areas"),
        ids_where(t == "railStation").alias("n_rail"),
        ids_where(t == "metroStation").alias("n_metro"),
        ids_where(t == "liftStation").alias("n_lift"),
        ids_where(t.isNull() | ~wanted).alias("n_other"),
        ids_where(F.col("_rated")).alias("n_rated"),
    )


def tap_row_verdicts(taps: DataFrame, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Each period row with its first failing check (null when it passes)."""
    reason = (
        F.when(~is_integral("ID_ZDC"), F.lit("no_station"))
        .when(parse_day("JOUR").isNull(), F.lit("bad_day"))
        .when(is_bad_number("NB_VALD"), F.lit("bad_measure"))
    )
    return period_rows(taps, period).withColumn("reason", reason).withColumn(
        "valid", F.col("reason").isNull()
    )


@dataclass
class ValidationRun:
    verdicts: DataFrame
    path: str
    counts: dict[str, int]


def run_validation(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> ValidationRun:
    """Job: split period rows into the clean table and the quarantine table.

    They are the ``status=clean`` and ``status=quarantine`` parts of one folder,
    written one after the other: writing both at once would sort all rows by
    status. Counts per reason are observed during the writes.
    """
    verdicts = tap_row_verdicts(tables.tap_counts(spark, data_dir), period)
    path = layer_path(spark, data_dir, "validated", period or ALL_PERIODS)
    clean, quarantine = Observation("clean"), Observation("quarantine")
    parts = {
        "clean": verdicts.where("valid").observe(clean, F.count("*").alias("valid")),
        "quarantine": verdicts.where("not valid").observe(
            quarantine, *[F.count_if(F.col("reason") == r).alias(r) for r in REASONS]
        ),
    }
    for status, rows in parts.items():
        rows.write.mode("overwrite").parquet(f"{path}/status={status}")
    counts = {k: int(v) for k, v in (clean.get | quarantine.get).items()}
    written = spark.read.parquet(path)
    return ValidationRun(written, path, counts)


def validate_tap_rows(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Verdict per period tap row after writing the clean and quarantine tables."""
    run = run_validation(spark, data_dir, period)
    return run.verdicts.select("src_file", "src_row", "valid", "reason")


def station_rating_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and wanted area type: areas with a level, with only null levels, or unrated.

    Shows where missing ratings keep a station out of the ranking or let an
    unrepresentative area decide its worst level.
    """
    areas = clean_stop_areas(tables.stop_areas(spark, data_dir)).where(F.col("zdcid").isNotNull())
    ratings = (
        clean_ratings(tables.access_ratings(spark, data_dir))
        .where(F.col("stop_point_id").isNotNull())
        .groupBy(F.col("stop_point_id").alias("zdaid"))
        .agg(F.count_if(F.col("accessibility_level_id").isNotNull()).alias("_levels"))
    )
    per_area = areas.join(broadcast_if_bounded(ratings), "zdaid", "left")
    lv = F.col("_levels")

    def ids_where(cond):
        return F.count_distinct(F.when(cond, F.col("zdaid")))

    return per_area.groupBy("zdcid", "zdatype").agg(
        F.count_distinct("zdaid").alias("n_areas"),
        ids_where(lv > 0).alias("n_with_level"),
        ids_where(lv == 0).alias("n_null_level_only"),
        ids_where(lv.isNull()).alias("n_unrated"),
    )


def station_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tap file and station seen in it: days of the file's period with no row of the station.

    A gap points at gates that were down or counts that were lost. Rows are
    first reduced to distinct day texts per (file, station), then parsed. The
    filter on their count keeps Spark from merging the two steps into one that
    parses every row. The days of one station in one file fit in a set.
    """
    texts = (
        tables.read_table(spark, data_dir, tables.TAP_COUNTS)
        .where(F.col("ID_ZDC").isNotNull() & ~F.isnan("ID_ZDC"))
        .groupBy("src_file", "ID_ZDC", "JOUR")
        .agg(F.count("*").alias("n_rows"))
        .where("n_rows > 0")
    )
    stations = texts.groupBy("src_file", "ID_ZDC").agg(F.collect_set(parse_day("JOUR")).alias("days"))
    start, end = file_period_bounds("src_file")
    period = F.sequence(start, end)
    missing = F.array_except(period, "days")
    return stations.where(missing.isNotNull()).select(
        "src_file",
        integral_id("ID_ZDC").alias("ID_ZDC"),
        F.size(F.array_intersect(period, "days")).cast("bigint").alias("n_days_present"),
        F.size(missing).cast("bigint").alias("n_days_missing"),
        F.array_min(missing).alias("first_missing"),
    )
