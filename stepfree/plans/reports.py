"""Stored reports: data quality per run, and summaries of tap files that stand in for their rows."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stepfree.functions.dates import parse_day
from stepfree.functions.numbers import lenient_number
from stepfree.functions.text import last_token
from stepfree.operators.cleaning import DEFAULT_PERIOD, period_rows
from stepfree.operators.relational import broadcast_if_bounded, known_station_ids
from stepfree.plans.gold import Inputs
from stepfree.plans.layout import layer_path
from stepfree.sinks.layers import write_layer
from stepfree.sources import tables

REPORT_SCHEMA = "check_name string, n_rows long, n_failed long, pct_failed double, run string"

#: Periods described by default: text that the names of their tap files contain.
PERIODS = ("2023", "2024", "2024_S1", "2024_T3", "2024_T4")
#: Size of a quantile sketch; ranks are off by about 0.3 % of all values, however many sketches are merged.
SKETCH_SIZE = 1000


# --- data quality ---------------------------------------------------------------------


def _checks(counts: DataFrame, **failed: Column) -> DataFrame:
    """One row per check from a single row of totals with ``n_rows``."""
    rows = [F.struct(F.lit(name).alias("check_name"), F.col("n_rows"), value.alias("n_failed")) for name, value in failed.items()]
    return counts.select(F.explode(F.array(*rows)).alias("c")).select("c.*")


def _totals(df: DataFrame, keys: list[str], **failed: Column) -> DataFrame:
    """Rows, distinct keys (null being one value) and sums of per-row failures, in one pass."""
    per_key = df.groupBy(*keys).agg(F.count("*").alias("n"), *[F.count_if(c).alias(name) for name, c in failed.items()])
    sums = {"n_rows": F.sum("n"), "repeats": F.sum(F.col("n") - 1), **{name: F.sum(name) for name in failed}}
    return per_key.agg(*[F.coalesce(value, F.lit(0)).alias(name) for name, value in sums.items()])


def quality_plan(inputs: Inputs, period: str = DEFAULT_PERIOD) -> DataFrame:
    """How many rows fail each check that the ranking relies on.

    ``tap_station``: no area has the row's station. ``tap_measure``: no readable number.
    ``tap_day``: not a real day of the period's year. ``area_station``: the area has no station or
    several. ``rating_area``: no area has the rating's id. ``rating_level``: no level. The
    ``_repeat`` checks count the rows beyond the first per line of a tap file, area and rated point.
    """
    stations = broadcast_if_bounded(known_station_ids(inputs.areas))
    taps = period_rows(inputs.taps, period)
    day = parse_day("JOUR")
    tap_totals = _totals(
        taps.join(stations, taps["ID_ZDC"] == stations["station_num"], "left"), ["src_file", "src_row"],
        station=F.col("station_num").isNull(), measure=lenient_number("NB_VALD").isNull(),
        day=day.isNull() | (F.year(day) != int(period[:4])),
    )

    per_area = inputs.areas.groupBy("zdaid").agg(F.count("*").alias("n"), F.count_distinct("zdcid").alias("stations"))
    area_totals = per_area.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"), F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("repeats"),
        F.coalesce(F.sum(F.when(F.col("stations") != 1, F.col("n"))), F.lit(0)).alias("station"),
    )

    ids = broadcast_if_bounded(inputs.areas.select(F.col("zdaid").alias("known")).distinct())
    rated = inputs.ratings.withColumn("area", last_token("stop_point_id"))
    rating_totals = _totals(
        rated.join(ids, rated["area"] == ids["known"], "left"), ["stop_point_id"],
        area=F.col("known").isNull(), level=F.col("accessibility_level_id").isNull(),
    )

    c = F.col
    report = (
        _checks(tap_totals, tap_station=c("station"), tap_measure=c("measure"), tap_day=c("day"), tap_repeat=c("repeats"))
        .union(_checks(area_totals, area_station=c("station"), area_repeat=c("repeats")))
        .union(_checks(rating_totals, rating_area=c("area"), rating_level=c("level"), rating_repeat=c("repeats")))
    )
    return report.withColumn("pct_failed", F.when(c("n_rows") > 0, 100.0 * c("n_failed") / c("n_rows")))


def stored_quality_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reports of all runs so far, told apart by ``run``."""
    return tables.read_parquet_or_empty(spark, layer_path(spark, data_dir, "reports", "quality"), REPORT_SCHEMA)


def run_quality_report(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Job: store the quality report of this run beside those of earlier runs, and return it.

    ``run`` names the run, by default by its time. A run that is repeated under its name
    replaces its own report only.
    """
    run = run or datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S.%fZ")
    report = quality_plan(Inputs.read(spark, data_dir)).withColumn("run", F.lit(run))
    write_layer(report, layer_path(spark, data_dir, "reports", "quality"), "quality_report", partition_by=["run"])
    return stored_quality_reports(spark, data_dir).where(F.col("run") == run).drop("run")


# --- summaries of tap files -------------------------------------------------------------


def file_summaries(taps: DataFrame) -> DataFrame:
    """Per tap file, count, mean, squared deviations, extremes and a quantile sketch of its measures."""
    v = F.col("v")
    return taps.select("src_file", lenient_number("NB_VALD").alias("v")).groupBy("src_file").agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), (F.var_pop(v) * F.count(v)).alias("deviation"),
        F.min(v).alias("min"), F.max(v).alias("max"), F.kll_sketch_agg_double(v, SKETCH_SIZE).alias("sketch"),
    )


def store_summaries(taps: DataFrame, path: str) -> None:
    """Store a summary for each file of ``taps``, in place of that file's earlier one; others stay."""
    write_layer(file_summaries(taps), path, "tap_summaries", partition_by=["src_file"])


def describe_periods(summaries: DataFrame, periods: tuple[str, ...] = PERIODS) -> DataFrame:
    """Statistics of each period's measures, from the summaries of its files alone.

    A period's files have its text in their names. Quartiles are values whose rank is at most
    1 % off. Without any measure ``n`` is 0 and the statistics are null.
    """
    names = summaries.sparkSession.createDataFrame([(p,) for p in periods], "period string")
    matching = F.filter(F.lit(list(periods)), lambda p: F.contains("src_file", p))
    files = summaries.withColumn("period", F.explode(matching))
    whole = F.sum(F.col("mean") * F.col("n")).over(Window.partitionBy("period")) / F.sum("n").over(Window.partitionBy("period"))
    merged = (
        files.where("n > 0").withColumn("whole", whole).groupBy("period")
        .agg(
            F.sum("n").alias("n"), F.max("whole").alias("mean"), F.min("min").alias("min"), F.max("max").alias("max"),
            F.sum(F.col("deviation") + F.col("n") * F.pow(F.col("mean") - F.col("whole"), 2)).alias("deviation"),
            F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"),
        )
    )
    quartile = lambda p, name: F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(name)
    described = merged.select(
        "period", "n", "mean", F.when(F.col("n") > 1, F.sqrt(F.col("deviation") / (F.col("n") - 1))).alias("std"), "min",
        quartile(0.25, "q25"), quartile(0.5, "q50"), quartile(0.75, "q75"), "max",
    )
    counts = files.groupBy("period").agg(F.count("*").alias("n_files"))
    return names.join(counts, "period", "left").join(described, "period", "left").fillna(0, ["n_files", "n"]).select(
        "period", "n_files", "n", "mean", "std", "min", "q25", "q50", "q75", "max"
    )


def build_tap_summaries(spark: SparkSession, data_dir: str, periods: tuple[str, ...] = PERIODS) -> DataFrame:
    """Job: store a summary of every tap file, then describe periods without reading taps again."""
    path = layer_path(spark, data_dir, "summaries", "taps")
    store_summaries(tables.tap_counts(spark, data_dir), path)
    return describe_periods(spark.read.parquet(path), periods)
