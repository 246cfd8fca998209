"""Readers for the stored input tables.

Each input table is a Parquet dataset named after the table inside one data
folder. Reads are plain ``spark.read.parquet`` so Catalyst prunes columns and
pushes filters down to the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stepfree.session import parallelism

TAP_COUNTS = "tap_counts"
STOP_AREAS = "stop_areas"
ACCESS_RATINGS = "access_ratings"
ARCHIVE_INDEX = "archive_index"
LANDED_FILES = "landed_files"
RATING_SNAPSHOTS = "rating_snapshots"

# Column order of a tap-count row as stored in Bronze.
TAP_COLUMNS = [
    "src_file",
    "src_row",
    "JOUR",
    "CODE_STIF_TRNS",
    "CODE_STIF_RES",
    "CODE_STIF_ARRET",
    "LIBELLE_ARRET",
    "ID_ZDC",
    "CATEGORIE_TITRE",
    "NB_VALD",
]

# Fields of a tap member file, in the order the publisher documents them.
TAP_FIELDS = [
    "JOUR",
    "CODE_STIF_TRNS",
    "CODE_STIF_RES",
    "CODE_STIF_ARRET",
    "LIBELLE_ARRET",
    "ID_ZDC",
    "CATEGORIE_TITRE",
    "NB_VALD",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def is_under_split(df: DataFrame) -> bool:
    """Whether a scan has fewer partitions than the session has cores."""
    try:
        return df.rdd.getNumPartitions() < parallelism(df.sparkSession)
    except Exception:
        return False


def spread(df: DataFrame) -> DataFrame:
    """Give an under-split scan at least one partition per core.

    A large table stored as a few big row groups is read by a few tasks, and
    every narrow step above the scan (the broadcast fan-out join, a layer
    write) would run in those tasks only. Such a scan is spread round-robin
    over the session's default parallelism. A scan that already has enough
    splits, as any large input has, is returned unchanged; filters and column
    pruning still reach the scan below the repartition. Parsing days and
    numbers is the main per-row cost of most jobs, so even jobs that
    aggregate right away gain from it on such inputs.
    """
    return df.repartition(parallelism(df.sparkSession)) if is_under_split(df) else df


def tap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze tap rows, spread over the cores when stored in too few splits."""
    return spread(read_table(spark, data_dir, TAP_COUNTS))


def stop_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STOP_AREAS)


def access_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ACCESS_RATINGS)


def rating_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratings of every snapshot taken, each row with its ``snapshot_at``."""
    return read_table(spark, data_dir, RATING_SNAPSHOTS)


def archive_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ARCHIVE_INDEX)


def landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed objects as a binary-file listing (path, modificationTime, length, content).

    The same shape ``spark.read.format('binaryFile')`` gives for a landing folder.
    """
    return read_table(spark, data_dir, LANDED_FILES)


def read_landing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Binary-file listing of a landing folder on storage."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(landing_dir)
        .select("path", "modificationTime", "length", "content")
    )


def read_parquet_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet table at ``path`` read with ``schema``, or an empty frame when none was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], schema)
        raise
