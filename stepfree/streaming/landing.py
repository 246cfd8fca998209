"""Continuous ingestion of landed archives into Bronze.

Objects arrive in any order and batching. A small registry table (one row
per member name and winning object, appended per batch) remembers which
object currently owns each member's Bronze dataset. A member found in a new
object replaces the Bronze dataset only when that object is later by
(modificationTime, path) than the registered winner, so the final Bronze
equals a one-shot ingestion over all objects, whatever the arrival order.

Bronze is written before the registry entry; a batch replayed after a crash
either finds no entry (and rewrites the same member whole) or finds its own
entry (and skips it), so nothing is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfree.functions.text import bronze_key
from stepfree.plans.ingest import BRONZE_SCHEMA, bronze_taps, replace_members
from stepfree.sources import archives, tables
from stepfree.sources.tables import TAP_COLUMNS, TAP_FIELDS, read_parquet_or_empty
from stepfree.streaming.common import run_to_end, stream_folders, stream_table

REGISTRY_SCHEMA = "src_file string, member string, path string, modificationTime timestamp, batch_id bigint"


def current_winners(registry: DataFrame) -> DataFrame:
    """Per Bronze key, the registered object latest by (modificationTime, path)."""
    best = F.max_by(F.struct("path", "modificationTime"), F.struct("modificationTime", "path"))
    return registry.groupBy("src_file").agg(best.alias("w")).select(
        "src_file", F.col("w.path").alias("path"), F.col("w.modificationTime").alias("modificationTime")
    )


def ingest_batch(objects: DataFrame, bronze_path: str, registry_path: str, batch_id: int) -> int:
    """Apply one batch of landed objects; returns the number of members (re)written."""
    spark = objects.sparkSession
    objects = objects.persist()
    candidates = archives.winning_members(archives.list_tap_members(objects)).withColumn(
        "src_file", bronze_key("member")
    )
    registry = read_parquet_or_empty(spark, registry_path, REGISTRY_SCHEMA)
    owners = current_winners(registry).select(
        "src_file", F.col("path").alias("_path"), F.col("modificationTime").alias("_mtime")
    )
    newer = F.struct("modificationTime", "path") > F.struct("_mtime", "_path")
    todo = (
        candidates.join(owners, "src_file", "left")
        .where(F.col("_path").isNull() | newer)
        .select("src_file", "member", "path", "modificationTime")
        .cache()
    )
    n = todo.count()
    if n:
        rows = archives.scan_tap_rows(objects, members=todo.select("path", "member")).select(
            bronze_key("member").alias("src_file"), "src_row", *TAP_FIELDS
        )
        replace_members(rows, todo.select("src_file"), bronze_path)
        todo.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(registry_path)
    todo.unpersist()
    objects.unpersist()
    return n


def stream_ingest_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: ingest archives as objects land; returns the Bronze tap rows."""
    checkpoint, out = stream_folders(spark, data_dir, "ingest_landed")
    bronze_path = f"{out}/bronze"
    registry_path = f"{out}/_registry"
    landed = stream_table(spark, data_dir, tables.LANDED_FILES)

    def sink(df: DataFrame, batch_id: int) -> None:
        ingest_batch(df, bronze_path, registry_path, batch_id)

    run_to_end(landed, checkpoint, sink)
    return bronze_taps(read_parquet_or_empty(spark, bronze_path, BRONZE_SCHEMA))
