"""JSON snapshots (arrays of records) and the archive manifest.

Snapshot objects are decoded and parsed JVM-side with ``from_json``; each
array becomes one row per record through ``posexplode``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Record fields of the area and rating snapshots, with the JSON integer level.
RECORD_SCHEMA = (
    "array<struct<zdaid: string, zdcid: string, zdaname: string, zdatown: string, zdatype: string, "
    "stop_point_id: string, accessibility_level_id: bigint, accessibility_level_name: string>>"
)
RECORD_FIELDS = [
    "zdaid",
    "zdcid",
    "zdaname",
    "zdatown",
    "zdatype",
    "stop_point_id",
    "accessibility_level_id",
    "accessibility_level_name",
]

AREAS_MARK = "snapshot-zones"
RATINGS_MARK = "snapshot-accessibilite"


def object_text(content: Column) -> Column:
    """UTF-8 text of an object's bytes, without a leading byte-order mark."""
    text = F.when(F.is_valid_utf8(content.cast("string")), F.decode(content, "UTF-8"))
    return F.regexp_replace(text, "^\\x{FEFF}", "")


def parse_records(schema: str) -> Column:
    """The records of a JSON object; one that is cut off or not UTF-8 stops the job."""
    records = F.coalesce(
        F.from_json(object_text(F.col("content")), schema),
        F.raise_error(F.concat(F.lit("unreadable JSON snapshot: "), "path")),
    )
    # Spark may parse before it drops the objects that are no snapshots
    return F.when(F.col("path").endswith(".json"), records)


def snapshot_objects(landed: DataFrame, mark: str = "snapshot-") -> DataFrame:
    """Landed JSON objects whose path contains ``mark``."""
    return landed.where(F.col("path").endswith(".json") & F.col("path").contains(mark))


def scan_json_records(landed: DataFrame, mark: str = "snapshot-") -> DataFrame:
    """One row per record of each JSON snapshot array, with its 0-based position."""
    parsed = snapshot_objects(landed, mark).select(
        "path", parse_records(RECORD_SCHEMA).alias("records")
    )
    return parsed.select("path", F.posexplode("records").alias("record_index", "r")).select(
        "path",
        F.col("record_index").cast("bigint").alias("record_index"),
        *[F.col(f"r.{c}").alias(c) for c in RECORD_FIELDS],
    )


def snapshot_maps(landed: DataFrame, mark: str) -> DataFrame:
    """Records of the snapshots as key-to-text maps, keeping every key present."""
    parsed = snapshot_objects(landed, mark).select(
        "path", parse_records("array<map<string,string>>").alias("records")
    )
    return parsed.select(
        "path", F.posexplode("records").alias("record_index", "record")
    ).withColumn("record_index", F.col("record_index").cast("bigint"))


def scan_manifest_urls(manifest: DataFrame) -> DataFrame:
    """Rail archive URLs of the manifest; entries without a rail archive are skipped."""
    return manifest.where(F.col("reseau_ferre").isNotNull()).select(
        "annee", "semestre", F.col("reseau_ferre.url").alias("url")
    )
