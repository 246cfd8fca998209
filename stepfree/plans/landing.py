"""Reports over the landed objects: members, encodings, parsed rows and headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfree.functions.text import bronze_key
from stepfree.sources import archives, snapshots, tables
from stepfree.sources.tables import TAP_FIELDS


def zip_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tap members of the landed ZIP archives with their uncompressed bytes."""
    return archives.scan_zip_members(tables.landed_files(spark, data_dir)).select(
        "path", "member", "size", "content"
    )


def member_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tap member decoded to text, with the encoding the rule chose."""
    return archives.decode_members(tables.landed_files(spark, data_dir))


def member_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data rows of every tap member, fields matched by header name."""
    rows = archives.scan_tap_rows(tables.landed_files(spark, data_dir))
    return rows.select("path", "member", "src_row", *TAP_FIELDS)


def period_member_rows(spark: SparkSession, data_dir: str, period: str = "2024") -> DataFrame:
    """Rows of all tap members named for the period, appended by column name."""
    landed = tables.landed_files(spark, data_dir)
    listing = archives.list_tap_members(landed).where(F.col("member").contains(period))
    rows = archives.scan_tap_rows(landed, members=listing.select("path", "member"))
    return rows.select(
        F.concat(F.col("path"), F.lit("!"), F.col("member")).alias("src_file"), "src_row", *TAP_FIELDS
    )


def member_bronze_keys(spark: SparkSession, data_dir: str, period: str = "2024") -> DataFrame:
    """Bronze key each tap member is written under, and whether it is in the period."""
    listing = archives.list_tap_members(tables.landed_files(spark, data_dir))
    return listing.select(
        "path",
        "member",
        bronze_key("member").alias("bronze_key"),
        F.col("member").contains(period).alias("in_period"),
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tap member: its header, expected columns it lacks, extra ones, and order drift."""
    headers = archives.member_headers(tables.landed_files(spark, data_dir))
    expected = F.array(*[F.lit(c) for c in TAP_FIELDS])
    h = F.col("header")
    present_file_order = F.filter(h, lambda x: F.array_contains(expected, x))
    present_listed_order = F.filter(expected, lambda x: F.array_contains(h, x))
    return headers.select(
        "path",
        "member",
        "encoding",
        "header",
        F.filter(expected, lambda x: ~F.array_contains(h, x)).alias("missing"),
        F.filter(h, lambda x: ~F.array_contains(expected, x)).alias("extra"),
        (present_file_order != present_listed_order).alias("reordered"),
    )


def snapshot_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the JSON snapshot arrays, one row each."""
    return snapshots.scan_json_records(tables.landed_files(spark, data_dir))


def manifest_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rail archive URLs named by the archive manifest."""
    return snapshots.scan_manifest_urls(tables.archive_index(spark, data_dir))
