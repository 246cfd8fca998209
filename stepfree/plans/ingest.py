"""Landing jobs: archives and snapshots to Bronze, and the full half-yearly refresh.

Bronze tap data is one Parquet folder partitioned by ``src_file`` (the Bronze
key of a member). Writes use dynamic partition overwrite, so writing a
member replaces exactly that member's dataset and leaves the others alone.
A small commit log records each member once it is completely written, which
lets an interrupted run resume without losing or doubling members.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stepfree.functions.numbers import strict_integer
from stepfree.functions.text import bronze_key
from stepfree.operators.cleaning import DEFAULT_PERIOD
from stepfree.plans.gold import Inputs, write_silver_and_gold
from stepfree.plans.layout import layer_path
from stepfree.sinks.layers import LayerReport, write_layer
from stepfree.sources import archives, snapshots, tables
from stepfree.sources.tables import TAP_COLUMNS, TAP_FIELDS

BRONZE_SCHEMA = T.StructType(
    [T.StructField("src_row", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in TAP_FIELDS]
    + [T.StructField("src_file", T.StringType())]
)
#: Members written and logged together, about; an interrupted run repeats no more than these.
MEMBERS_PER_COMMIT = 200
LOG_SCHEMA = "src_file string, member string, path string, modificationTime timestamp, n_rows bigint"


def read_bronze(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Bronze tap rows in their documented column order (all text but ``src_row``)."""
    return bronze_taps(spark.read.schema(BRONZE_SCHEMA).parquet(bronze_path))


def bronze_taps(stored: DataFrame) -> DataFrame:
    """Stored Bronze rows without the marks that ``replace_members`` leaves."""
    return stored.where("src_row is not null").select(*TAP_COLUMNS)


def write_bronze(rows: DataFrame, bronze_path: str) -> LayerReport:
    """Replace all of Bronze by ``rows``; members that are no longer landed disappear.

    Rows are written by the tasks that parsed them (no shuffle); each task
    writes one file per member it holds.
    """
    return _write(rows, bronze_path, keep_others=False)


def replace_members(rows: DataFrame, members: DataFrame, bronze_path: str) -> LayerReport:
    """Replace the Bronze datasets of ``members`` (src_file) by ``rows``, and leave the others.

    A write replaces only the partitions it puts rows into, so each member also gets one
    row without a line number. A member delivered without data rows thus loses its old ones.
    """
    nothing = [F.lit(None).cast("long").alias("src_row"), *[F.lit(None).cast("string").alias(c) for c in TAP_FIELDS]]
    marks = members.select("src_file", *nothing)
    return _write(rows.select("src_file", "src_row", *TAP_FIELDS).unionByName(marks), bronze_path, keep_others=True)


def _write(rows: DataFrame, bronze_path: str, keep_others: bool) -> LayerReport:
    rows = rows.select("src_row", *TAP_FIELDS, "src_file")
    return write_layer(rows, bronze_path, "bronze", partition_by=["src_file"], keep_others=keep_others)


def bronze_location(spark: SparkSession, data_dir: str, label: str = "") -> str:
    return layer_path(spark, data_dir, "bronze", label, "taps")


def ingest_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: land every ZIP's winning tap members as Bronze datasets; return Bronze."""
    landed = tables.landed_files(spark, data_dir)
    path = bronze_location(spark, data_dir)
    write_bronze(archives.bronze_rows(landed), path)
    return read_bronze(spark, path)


# --- resumable and incremental ingestion ------------------------------------------


def _read_log(spark: SparkSession, log_path: str) -> DataFrame:
    return tables.read_parquet_or_empty(spark, log_path, LOG_SCHEMA)


@dataclass
class ResumeRun:
    bronze: DataFrame
    written: int
    skipped: int


def pending_members(spark: SparkSession, landed: DataFrame, log_path: str) -> tuple[DataFrame, DataFrame]:
    """(winning members, members still to write): winners without a matching log entry."""
    winners = archives.winning_members(archives.list_tap_members(landed)).withColumn(
        "src_file", bronze_key("member")
    )
    done = _read_log(spark, log_path)
    todo = winners.join(
        done.select("src_file", "path", "modificationTime"),
        ["src_file", "path", "modificationTime"],
        "left_anti",
    )
    return winners, todo


def commit_members(spark: SparkSession, landed: DataFrame, todo: DataFrame, bronze_path: str, log_path: str) -> None:
    """Write the Bronze datasets of ``todo`` members whole, then log them as complete.

    Dynamic overwrite replaces any partial files left in their partitions. The
    log entries are appended only after the write has committed.
    """
    rows = archives.scan_tap_rows(landed, members=todo.select("path", "member")).select(
        bronze_key("member").alias("src_file"), "src_row", *TAP_FIELDS
    )
    replace_members(rows, todo.select("src_file"), bronze_path)
    written = spark.read.schema(BRONZE_SCHEMA).parquet(bronze_path).join(
        todo.select("src_file"), "src_file", "left_semi"
    )
    counts = written.groupBy("src_file").agg(F.count("src_row").alias("n_rows"))
    entries = todo.join(counts, "src_file", "left").select(
        "src_file", "member", "path", "modificationTime",
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
    )
    entries.write.mode("append").parquet(log_path)


def resume_archive_ingest(spark: SparkSession, landed: DataFrame, bronze_path: str, log_path: str) -> ResumeRun:
    """Ingest archives, skipping members the commit log shows as complete.

    Members without a log entry (never written, or cut off part-way) are
    rewritten whole; members already logged are not read again.
    """
    winners, todo = pending_members(spark, landed, log_path)
    todo = todo.cache()
    n_todo = todo.count()
    n_skip = winners.count() - n_todo
    groups = -(-n_todo // MEMBERS_PER_COMMIT)
    for k in range(groups):
        part = todo.where(F.pmod(F.xxhash64("src_file"), F.lit(groups)) == k)
        commit_members(spark, landed, part, bronze_path, log_path)
    todo.unpersist()
    keys = winners.select("src_file")
    bronze = read_bronze(spark, bronze_path).join(keys, "src_file", "left_semi")
    return ResumeRun(bronze.select(*TAP_COLUMNS), n_todo, n_skip)


def apply_delivery(spark: SparkSession, landed: DataFrame, bronze_path: str, after: datetime) -> DataFrame:
    """Apply objects landed after ``after``: their members replace those Bronze datasets only.

    For each member name in the new objects the latest object (by
    modificationTime, then path) wins; members not in the delivery keep their
    Bronze rows untouched.
    """
    delivery = landed.where(F.col("modificationTime") > F.lit(after))
    members = archives.winning_members(archives.list_tap_members(delivery)).select(bronze_key("member").alias("src_file"))
    replace_members(archives.bronze_rows(delivery), members, bronze_path)
    return read_bronze(spark, bronze_path)


def upsert_member_partitions(spark: SparkSession, data_dir: str, cutoff: datetime | None = None) -> DataFrame:
    """Bronze built from objects up to ``cutoff``, then updated with later deliveries.

    Without a cutoff, the first landed archive forms the initial Bronze and
    every later object is applied as a new delivery.
    """
    landed = tables.landed_files(spark, data_dir)
    if cutoff is None:
        first = archives.zip_objects(landed).agg(F.min("modificationTime")).first()[0]
        cutoff = first or datetime(1970, 1, 1)
    path = bronze_location(spark, data_dir, "upsert")
    initial = landed.where(F.col("modificationTime") <= F.lit(cutoff))
    write_bronze(archives.bronze_rows(initial), path)
    return apply_delivery(spark, landed, path, cutoff)


# --- snapshots -----------------------------------------------------------------------


def snapshot_dataset(landed: DataFrame, mark: str) -> tuple[DataFrame, list[str]]:
    """Records of all snapshots with ``mark``, one column per key present in any record.

    The key names (a handful of strings) are gathered first; the records are
    then read again with one column per key.
    """
    records = snapshots.snapshot_maps(landed, mark)
    keys = sorted(
        r[0] for r in records.select(F.explode(F.map_keys("record")).alias("k")).distinct().collect()
    )
    cols = [F.col("record")[k].alias(k) for k in keys]
    typed = records.select(F.col("path").alias("snapshot"), "record_index", *cols)
    if "accessibility_level_id" in keys:
        typed = typed.withColumn(
            "accessibility_level_id", F.col("accessibility_level_id").try_cast("bigint")
        )
    return typed, keys


@dataclass
class SnapshotRun:
    areas: DataFrame
    ratings: DataFrame
    reports: dict[str, tuple[LayerReport, int]]


def run_snapshot_ingest(spark: SparkSession, landed: DataFrame, root: str) -> SnapshotRun:
    """Write the areas and ratings Bronze datasets, one part per snapshot object.

    Each dataset is replaced whole: records of a snapshot that is no longer landed, or that
    has become empty, disappear. Without any record the dataset is empty.
    """
    out = {}
    frames = {}
    for dataset, mark in (("areas", snapshots.AREAS_MARK), ("ratings", snapshots.RATINGS_MARK)):
        df, keys = snapshot_dataset(landed, mark)
        path = f"{root}/{dataset}"
        report = write_layer(df, path, f"bronze_{dataset}", partition_by=["snapshot"], keep_others=False)
        out[dataset] = (report, len(keys))
        frames[dataset] = spark.read.schema(df.schema).parquet(path)
    return SnapshotRun(frames["areas"], frames["ratings"], out)


def ingest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: land area and rating snapshots; one report row per written dataset."""
    root = layer_path(spark, data_dir, "bronze", "snapshots")
    run = run_snapshot_ingest(spark, tables.landed_files(spark, data_dir), root)
    rows = [(name, rep.rows, n_keys) for name, (rep, n_keys) in run.reports.items()]
    return spark.createDataFrame(rows, "dataset string, n_rows bigint, n_columns bigint")


# --- full refresh ----------------------------------------------------------------------


def bronze_taps_for_ranking(bronze: DataFrame) -> DataFrame:
    """Bronze text rows shaped like stored tap rows: the id text becomes a number.

    An id is a station when it is digits optionally followed by '.0'; other
    text, including the empty field, counts as no station.
    """
    return bronze.withColumn("ID_ZDC", strict_integer("ID_ZDC").cast("double"))


def snapshot_inputs(areas: DataFrame, ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Area and rating records with every column the cleaning steps read."""

    def with_cols(df: DataFrame, cols: dict[str, str]) -> DataFrame:
        for name, typ in cols.items():
            if name not in df.columns:
                df = df.withColumn(name, F.lit(None).cast(typ))
        return df

    a = with_cols(areas, {c: "string" for c in ["zdaid", "zdcid", "zdaname", "zdatown", "zdatype"]})
    r = with_cols(
        ratings,
        {"stop_point_id": "string", "accessibility_level_id": "bigint", "accessibility_level_name": "string"},
    )
    return a, r


@dataclass
class RefreshRun:
    """What a half-yearly run wrote: the Bronze taps, the ranking, and the rows of its other datasets."""

    taps: DataFrame
    gold: DataFrame
    rows: dict[str, int]


def run_refresh(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> RefreshRun:
    """Take all landed objects to Bronze, then build Silver and Gold from them."""
    landed = tables.landed_files(spark, data_dir)
    bronze_path = bronze_location(spark, data_dir, "refresh")
    write_bronze(archives.bronze_rows(landed), bronze_path)
    snap = run_snapshot_ingest(spark, landed, layer_path(spark, data_dir, "bronze", "refresh", "snapshots"))
    areas, ratings = snapshot_inputs(snap.areas, snap.ratings)
    bronze = read_bronze(spark, bronze_path)
    run = write_silver_and_gold(spark, Inputs(bronze_taps_for_ranking(bronze), areas, ratings), data_dir, period, label="refresh")
    rows = {name: report.rows for name, (report, _) in snap.reports.items()} | {r.layer: r.rows for r in run.reports}
    return RefreshRun(bronze, run.gold, rows)


def refresh_all_layers(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Half-yearly run: landed objects to Bronze, then Silver and Gold; returns Gold."""
    return run_refresh(spark, data_dir, period).gold
