"""Streaming jobs over arriving tap rows.

Tap rows may arrive in any order, and a correction may land months after its
day, so none of these jobs drops late rows with a watermark. The totals keep
one state value per (station, day): the rows of that day which were the first
(or latest) of their key in a block of arriving rows. A state value does not
grow with the station's history, and the days of a busy station are spread
over all tasks. The day's totals follow from it with column expressions.

That state lives in Spark's state store, which is checkpointed with the query,
so a restart resumes exactly where the last committed batch ended. Sinks are
``foreachBatch`` writers that replace the partition of their batch id, so a
replayed batch never doubles output.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfree.functions.dates import parse_day
from stepfree.operators.cleaning import DEFAULT_PERIOD, clean_tap_counts
from stepfree.operators.ranking import global_row_number, priority_order
from stepfree.operators.relational import broadcast_if_bounded, worst_level
from stepfree.plans.gold import GOLD_COLUMNS
from stepfree.plans.quality import tap_row_verdicts
from stepfree.plans.silver import rated_bridge
from stepfree.sources import tables
from stepfree.sources.tables import read_parquet_or_empty
from stepfree.streaming.common import run_to_end, stream_folders, stream_table

STATION_DAYS_SCHEMA = "ID_ZDC bigint, JOUR string, total_validations double, n_keys bigint"
DAILY_SCHEMA = "ID_ZDC bigint, day date, taps double, n_rows bigint, n_missing bigint"

LATEST_KEYS = ["CODE_STIF_ARRET", "CATEGORIE_TITRE"]

# Arriving rows that a task reduces to one row per key at a time.
COMBINE_ROWS = 250_000


def _blocks(batches: Iterator[pa.RecordBatch], n_rows: int) -> Iterator[pa.Table]:
    """The batches joined into tables of about ``n_rows`` rows."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= n_rows:
            yield pa.Table.from_batches(held)
            held, n = [], 0
    if n:
        yield pa.Table.from_batches(held)


def _combine(keys: list[str], keep: str):
    """Per block of rows, keep one row per key (first or last by position): a map-side combine."""
    pick = "min" if keep == "first" else "max"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, COMBINE_ROWS):
            rows = block.sort_by([("src_file", "ascending"), ("src_row", "ascending")])
            numbered = rows.select(keys).append_column("place", pa.array(range(len(rows)), pa.int64()))
            kept = numbered.group_by(keys).aggregate([("place", pick)])
            yield from rows.take(kept[f"place_{pick}"]).to_batches()

    return run


def combine_by_position(stream: DataFrame, keys: list[str], keep: str) -> DataFrame:
    """Reduce the rows of a micro-batch, block by block, to one row per key before the keyed state.

    Like the partial aggregation of a batch group-by: a station holding a
    large share of the rows reaches its state task as at most one row per
    key and block.
    """
    cols = [*keys, "src_file", "src_row", "NB_VALD"]
    narrowed = stream.select(*cols)
    return narrowed.mapInArrow(_combine(keys, keep), narrowed.schema)


def rows_of_day(stream: DataFrame, day: str, keys: list[str], keep: str) -> DataFrame:
    """Per (station, day) that a batch touches, ``rows``: the first or last row of each key so far."""
    combined = combine_by_position(stream, ["ID_ZDC", day, *keys], keep)
    # sorted by key, then by position: the row to keep opens or closes the run of its key
    arrived = F.sort_array(F.collect_set(F.struct(*keys, "src_file", "src_row", "NB_VALD")))
    days = combined.groupBy("ID_ZDC", day).agg(arrived.alias("arrived"))
    step = -1 if keep == "first" else 1

    def at_edge(row: Column, i: Column) -> Column:
        beside = F.get("arrived", i + step)
        return reduce(or_, [~row[k].eqNullSafe(beside[k]) for k in keys], beside.isNull())

    return days.select("ID_ZDC", day, F.filter("arrived", at_edge).alias("rows"))


def _taps(rows: str) -> Column:
    """Sum of the rows' measures, missing ones adding 0."""
    return F.aggregate(rows, F.lit(0.0), lambda total, row: total + F.coalesce(row["NB_VALD"], F.lit(0.0)))


def station_day_totals(clean_stream: DataFrame) -> DataFrame:
    """Totals of each (station, day) that a batch touches, over the first row of each category."""
    return rows_of_day(clean_stream, "JOUR", ["CATEGORIE_TITRE"], "first").select(
        "ID_ZDC", "JOUR", _taps("rows").alias("total_validations"), F.size("rows").cast("bigint").alias("n_keys")
    )


# Batches between two compactions of an update log.
COMPACT_EVERY = 50


def _append_batch(path: str):
    """Sink writing each batch as its own ``batch_id`` partition (replaced on replay)."""

    def sink(df: DataFrame, batch_id: int) -> None:
        (
            df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )

    return sink


def latest_per_key(log: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """From an update log with ``batch_id``, the most recent values of every key."""
    last = F.max_by(F.struct(*[F.col(v) for v in values]), F.col("batch_id"))
    return log.groupBy(*keys).agg(last.alias("_v")).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


@dataclass
class UpdateLog:
    """Per-batch updates of keyed values: an append-only log plus periodic snapshots.

    Every ``compact_every`` batches the current value of every key is written
    as a snapshot; the current state is the newest snapshot plus the log
    partitions after it (partition pruning on ``batch_id``), so reading it
    does not grow with the age of the stream. Both writes replace their own
    partition, so a replayed batch rewrites exactly what it wrote.
    """

    path: str
    schema: str
    keys: list[str]
    values: list[str]
    compact_every: int | None = None

    @property
    def log_path(self) -> str:
        return f"{self.path}/log"

    @property
    def snapshot_path(self) -> str:
        return f"{self.path}/snapshots"

    def append(self, df: DataFrame, batch_id: int) -> None:
        _append_batch(self.log_path)(df, batch_id)
        every = self.compact_every or COMPACT_EVERY
        if batch_id > 0 and batch_id % every == 0:
            current = self.current(df.sparkSession, upto=batch_id)
            (
                current.withColumn("upto", F.lit(batch_id).cast("bigint"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("upto")
                .parquet(self.snapshot_path)
            )

    def current(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """Current values per key, counting batches up to ``upto`` (all when None)."""
        snaps = read_parquet_or_empty(spark, self.snapshot_path, self.schema + ", upto bigint")
        log = read_parquet_or_empty(spark, self.log_path, self.schema + ", batch_id bigint")
        if upto is not None:
            snaps = snaps.where(F.col("upto") < upto)
            log = log.where(F.col("batch_id") <= upto)
        newest = snaps.agg(F.max("upto")).first()[0]
        if newest is not None:
            base = snaps.where(F.col("upto") == newest).withColumnRenamed("upto", "batch_id")
            log = base.unionByName(log.where(F.col("batch_id") > newest))
        return latest_per_key(log, self.keys, self.values)


def station_days_log(out: str) -> UpdateLog:
    """The stations' totals of each day, stored under the output folder of a stream."""
    return UpdateLog(f"{out}/updates", STATION_DAYS_SCHEMA, ["ID_ZDC", "JOUR"], ["total_validations", "n_keys"])


def totals_so_far(spark: SparkSession, station_days: UpdateLog) -> DataFrame:
    """The stations' totals over all days that have arrived."""
    totals = [F.sum(v).alias(v) for v in station_days.values]
    return station_days.current(spark).groupBy("ID_ZDC").agg(*totals)


def stream_station_totals(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Job: keep per-station totals up to date as tap rows arrive; return the final totals."""
    checkpoint, out = stream_folders(spark, data_dir, "station_totals")
    clean = clean_tap_counts(stream_table(spark, data_dir, tables.TAP_COUNTS), period)
    updates = station_days_log(out)
    run_to_end(station_day_totals(clean), checkpoint, updates.append, "update")
    return totals_so_far(spark, updates)


def stream_daily_taps(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Job: daily station totals over the tap stream, later corrections replacing counts."""
    checkpoint, out = stream_folders(spark, data_dir, "daily_taps")
    clean = clean_tap_counts(stream_table(spark, data_dir, tables.TAP_COUNTS), period)
    dated = clean.withColumn("day", parse_day("JOUR")).where(F.col("day").isNotNull())
    daily = rows_of_day(dated, "day", LATEST_KEYS, "last").select(
        "ID_ZDC",
        "day",
        _taps("rows").alias("taps"),
        F.size("rows").cast("bigint").alias("n_rows"),
        F.size(F.filter("rows", lambda row: row["NB_VALD"].isNull())).cast("bigint").alias("n_missing"),
    )
    updates = UpdateLog(f"{out}/updates", DAILY_SCHEMA, ["ID_ZDC", "day"], ["taps", "n_rows", "n_missing"])
    run_to_end(daily, checkpoint, updates.append, "update")
    return updates.current(spark)


def stream_priority_ranking(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Job: keep the priority ranking current while tap rows stream in.

    Areas and ratings are read whole; only tap rows of stations with a rated
    level enter the state. After each batch the full ranking is rewritten.
    """
    checkpoint, out = stream_folders(spark, data_dir, "priority_ranking")
    worst = worst_level(
        rated_bridge(tables.stop_areas(spark, data_dir), tables.access_ratings(spark, data_dir))
    ).cache()
    clean = clean_tap_counts(stream_table(spark, data_dir, tables.TAP_COUNTS), period)
    ranked_only = clean.join(broadcast_if_bounded(worst.select("ID_ZDC")), "ID_ZDC", "left_semi")
    updates = station_days_log(out)
    ranking_path = f"{out}/ranking"

    def sink(df: DataFrame, batch_id: int) -> None:
        updates.append(df, batch_id)
        totals = totals_so_far(df.sparkSession, updates).select("ID_ZDC", "total_validations")
        ranking = global_row_number(worst.join(totals, "ID_ZDC"), "rank_priorite", priority_order())
        ranking.select(*GOLD_COLUMNS).write.mode("overwrite").parquet(ranking_path)

    try:
        run_to_end(station_day_totals(ranked_only), checkpoint, sink, "update")
    finally:
        worst.unpersist()
    empty = "ID_ZDC bigint, score_pmr bigint, score_pmr_label string, zdaname string, zdatown string, " \
            "zdatype string, total_validations double, rank_priorite bigint"
    return read_parquet_or_empty(spark, ranking_path, empty)


def stream_quarantine_taps(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Job: validate arriving tap rows into a clean table and a quarantine table."""
    checkpoint, out = stream_folders(spark, data_dir, "quarantine")
    verdicts = tap_row_verdicts(stream_table(spark, data_dir, tables.TAP_COUNTS), period)
    clean_sink = _append_batch(f"{out}/clean")
    quarantine_sink = _append_batch(f"{out}/quarantine")

    def sink(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        clean_sink(df.where(F.col("valid")).drop("reason", "valid"), batch_id)
        quarantine_sink(df.where(~F.col("valid")).drop("valid"), batch_id)
        df.unpersist()

    run_to_end(verdicts, checkpoint, sink)
    clean = read_parquet_or_empty(spark, f"{out}/clean", "src_file string, src_row bigint").select(
        "src_file", "src_row", F.lit(True).alias("valid"), F.lit(None).cast("string").alias("reason")
    )
    quarantined = read_parquet_or_empty(spark, f"{out}/quarantine", "src_file string, src_row bigint, reason string").select(
        "src_file", "src_row", F.lit(False).alias("valid"), "reason"
    )
    return clean.unionByName(quarantined)


def stream_dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: append each distinct (src_file, src_row) tap row once as rows stream in.

    The output table itself is the memory of what was seen: each batch is
    deduplicated, then anti-joined with the rows already written for the same
    files (partition pruning on ``src_file``), then appended.
    """
    checkpoint, out = stream_folders(spark, data_dir, "dedup_rows")
    out = f"{out}/rows"
    stream = stream_table(spark, data_dir, tables.TAP_COUNTS)
    columns = stream.columns
    schema = stream.schema

    def sink(df: DataFrame, batch_id: int) -> None:
        fresh = df.dropDuplicates(["src_file", "src_row"])
        seen = read_parquet_or_empty(df.sparkSession, out, schema)
        files = fresh.select("src_file").distinct()
        seen_keys = seen.join(files, "src_file", "left_semi").select("src_file", "src_row")
        new = fresh.join(seen_keys, ["src_file", "src_row"], "left_anti")
        new.select(*columns).write.mode("append").partitionBy("src_file").parquet(out)

    run_to_end(stream, checkpoint, sink)
    return read_parquet_or_empty(spark, out, schema).select(*columns)
