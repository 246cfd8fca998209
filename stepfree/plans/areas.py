"""Stop-area reconciliation: one place under several ids or spellings, one area in several versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfree.functions.numbers import strict_integer
from stepfree.functions.text import name_key, strip_integral_suffix, tidy_name
from stepfree.operators.components import connected_components
from stepfree.plans.layout import layer_path
from stepfree.sinks.layers import write_layer
from stepfree.sources import tables


def area_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of area ids linked by a shared name key and station id, transitively.

    The name key is (name, town) after Unicode NFC, trimming and case folding.
    Two ids are linked when they share a name key and a station id text
    ('123.0' read as '123'). Each id gets the smallest id of its cluster.
    """
    areas = tables.stop_areas(spark, data_dir)
    nodes = areas.select(F.col("zdaid").alias("node")).distinct()
    keyed = areas.select(
        F.col("zdaid").alias("node"),
        name_key("zdaname").alias("k_name"),
        name_key("zdatown").alias("k_town"),
        strip_integral_suffix("zdcid").alias("k_station"),
    ).dropna(subset=["k_name", "k_town", "k_station"])
    memberships = keyed.select("node", F.struct("k_name", "k_town", "k_station").alias("grp"))
    comps = connected_components(nodes, memberships)
    return comps.select(
        F.col("node").alias("zdaid"),
        F.col("component").alias("cluster_id"),
        F.col("component_size").cast("bigint").alias("cluster_size"),
    )


def area_reference(areas: DataFrame) -> DataFrame:
    """One record per stop area, taken whole from its newest version.

    Versions that are whole numbers are ordered as numbers and are newer than any other text;
    a missing version is the oldest. An unreadable station id is null. ``former_zdcids`` lists
    the other stations that the area was filed under.
    """
    version = F.col("zdaversion")
    number = F.when(version.rlike(r"^[0-9]+\z"), version.try_cast("decimal(38,0)"))
    fields = ["zdaname", "zdatown", "zdapostalregion", "zdatype", "zdaxepsg2154", "zdayepsg2154", "zdachanged"]
    # a struct is compared field by field, with nulls lowest
    newest = F.max(F.struct(number.alias("number"), version.alias("version"), "station", *fields))
    records = areas.withColumn("station", strict_integer("zdcid")).groupBy("zdaid").agg(
        newest.alias("r"),
        (F.count_distinct(version) + F.max(version.isNull().cast("bigint"))).alias("n_versions"),
        F.collect_set("station").alias("stations"),
    )
    return records.select(
        "zdaid",
        F.col("r.station").alias("zdcid"),
        tidy_name("r.zdaname").alias("zdaname"),
        tidy_name("r.zdatown").alias("zdatown"),
        *[F.col(f"r.{c}").alias(c) for c in fields[2:]],
        "n_versions",
        F.array_sort(F.filter("stations", lambda s: ~s.eqNullSafe(F.col("r.station")))).alias("former_zdcids"),
    )


def build_area_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: replace the stored reference of stop areas, and return it."""
    reference = area_reference(tables.stop_areas(spark, data_dir))
    report = write_layer(reference, layer_path(spark, data_dir, "silver", "area_reference"), "area_reference")
    return spark.read.parquet(report.path)
