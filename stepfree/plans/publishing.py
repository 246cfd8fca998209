"""Runs that others rely on: rankings checked before readers see them, and a log of what came from where."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfree.functions.text import bronze_key
from stepfree.operators.cleaning import DEFAULT_PERIOD, clean_stop_areas, clean_tap_counts
from stepfree.operators.relational import broadcast_if_bounded, worst_level
from stepfree.plans.gold import first_row_totals, rank_stations, ranking_name
from stepfree.plans.ingest import RefreshRun, run_refresh
from stepfree.plans.layout import layer_path
from stepfree.plans.silver import rated_bridge
from stepfree.sinks.layers import register_external_table, write_layer
from stepfree.sources import archives, snapshots, tables

#: SQL table that readers of the ranking use.
PUBLISHED_TABLE = "pmr_published_ranking"


def publish_releases(
    taps: DataFrame,
    areas: DataFrame,
    rating_snapshots: DataFrame,
    root: str,
    content: str,
    max_lost: int = 0,
    period: str = DEFAULT_PERIOD,
) -> DataFrame:
    """Rank the stations anew for each ratings snapshot, oldest first, and publish what passes.

    A ranking passes if it has stations and lacks at most ``max_lost`` of the published ones.
    Each is written to a folder of its own under ``root`` and checked there; the SQL table then
    moves to that folder in one step, or stays as it is. Taps are summed once for all releases.
    Returns one row per snapshot, with the snapshot whose ranking was published after it.
    """
    spark = taps.sparkSession
    stations = clean_stop_areas(areas).select(F.col("zdcid").alias("ID_ZDC")).dropna().distinct()
    clean = clean_tap_counts(taps, period).join(broadcast_if_bounded(stations), "ID_ZDC", "left_semi")
    totals = spark.read.parquet(write_layer(first_row_totals(clean), f"{root}/station_totals", "station_totals").path)

    moment = F.col("snapshot_at").cast("string")
    releases = [r[0] for r in rating_snapshots.select(moment).distinct().sort("snapshot_at").collect()]
    published, published_from, log = None, None, []
    for release in releases:
        worst = worst_level(rated_bridge(areas, rating_snapshots.where(moment == release)))
        ranking = rank_stations(worst, totals)
        report = write_layer(ranking, f"{root}/rankings/{uuid.uuid4().hex[:12]}", "ranking")
        candidate = spark.read.schema(ranking.schema).parquet(report.path)
        n_lost = published.join(candidate, "ID_ZDC", "left_anti").count() if published else 0
        accepted = report.rows > 0 and n_lost <= max_lost
        if accepted:
            register_external_table(spark, PUBLISHED_TABLE, report.path, content)
            published, published_from = candidate, release
        log.append((release, report.rows, n_lost, accepted, published_from))

    rows = spark.createDataFrame(log, "snapshot_at string, n_stations bigint, n_lost bigint, accepted boolean, published_from string")
    kind = rating_snapshots.schema["snapshot_at"].dataType
    return rows.withColumns({c: F.col(c).cast(kind) for c in ("snapshot_at", "published_from")})


def publish_checked_ranking(spark: SparkSession, data_dir: str, max_lost: int = 0, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Job: publish the ranking of each ratings delivery unless too many stations dropped out of it."""
    return publish_releases(
        tables.tap_counts(spark, data_dir),
        tables.stop_areas(spark, data_dir),
        tables.rating_snapshots(spark, data_dir),
        layer_path(spark, data_dir, "published", period),
        ranking_name(data_dir, period),
        max_lost,
        period,
    )


# --- lineage ------------------------------------------------------------------------------

LINEAGE_SCHEMA = "layer string, dataset string, n_rows bigint, sources array<string>, run string"


def run_lineage(landed: DataFrame, run: RefreshRun, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Each dataset that a run wrote, with its rows and the paths of the landed objects behind it.

    A tap file comes from the one archive whose copy of it won; areas and ratings come from all their
    snapshots, empty ones too; Silver and Gold from those and the tap files of the period.
    """
    spark = landed.sparkSession
    counts = run.taps.groupBy(F.col("src_file").alias("dataset")).agg(F.count("*").alias("n_rows"))
    members = archives.winning_members(archives.list_tap_members(landed)).select(bronze_key("member").alias("dataset"), "path")
    files = members.join(counts, "dataset", "left").select(
        F.lit("bronze").alias("layer"), "dataset", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), F.array("path").alias("sources")
    )

    marks = {"areas": snapshots.AREAS_MARK, "ratings": snapshots.RATINGS_MARK}
    used = {name: snapshots.snapshot_objects(landed, mark).select("path") for name, mark in marks.items()}
    used["silver"] = used["gold"] = used["areas"].union(used["ratings"]).union(
        members.where(F.contains("dataset", F.lit(period))).select("path")
    )
    for name, paths in used.items():
        sources = paths.agg(F.array_sort(F.collect_set("path")).alias("sources"))
        layer = name if name in ("silver", "gold") else "bronze"
        files = files.union(sources.select(F.lit(layer), F.lit(name), F.lit(run.rows[name]).cast("bigint"), "sources"))
    return files


def stored_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lineage of all runs so far, told apart by ``run``."""
    return tables.read_parquet_or_empty(spark, layer_path(spark, data_dir, "reports", "lineage"), LINEAGE_SCHEMA)


def record_run_lineage(
    spark: SparkSession, data_dir: str, run: str | None = None, period: str = DEFAULT_PERIOD
) -> DataFrame:
    """Job: refresh all layers and store which landed objects each written dataset was made from.

    ``run`` names the run, by default by its time; a run repeated under its name replaces its own log only.
    """
    run = run or datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S.%fZ")
    lineage = run_lineage(tables.landed_files(spark, data_dir), run_refresh(spark, data_dir, period), period)
    path = layer_path(spark, data_dir, "reports", "lineage")
    write_layer(lineage.withColumn("run", F.lit(run)), path, "lineage", partition_by=["run"])
    return stored_lineage(spark, data_dir).where(F.col("run") == run).drop("run")
