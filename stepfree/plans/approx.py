"""Bounded-memory estimates for inputs too large for exact answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfree.operators.cleaning import DEFAULT_PERIOD, clean_tap_counts
from stepfree.sources import tables

# Relative standard deviation of the distinct-count sketches (HyperLogLog++).
DISTINCT_RSD = 0.01


def approx_distinct_stop_codes(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Estimated distinct stop codes and ticket categories per station.

    HyperLogLog++ sketches are merged across tasks; memory per station is a
    few kilobytes whatever the number of rows.
    """
    clean = clean_tap_counts(tables.tap_counts(spark, data_dir), period)
    return clean.groupBy("ID_ZDC").agg(
        F.approx_count_distinct("CODE_STIF_ARRET", DISTINCT_RSD).cast("bigint").alias("n_codes"),
        F.approx_count_distinct("CATEGORIE_TITRE", DISTINCT_RSD).cast("bigint").alias("n_categories"),
    )


def heavy_stations(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD, threshold: float = 0.01) -> DataFrame:
    """Stations carrying at least ``threshold`` of the clean period tap rows.

    One pass over the rows: per-station counts are combined in every task
    before the shuffle (so the hot station costs one partial count per task),
    and the overall count is a subquery over the same per-station counts.
    Counts are exact, well inside the allowed error.
    """
    clean = clean_tap_counts(tables.tap_counts(spark, data_dir), period)
    per_station = clean.groupBy("ID_ZDC").agg(F.count(F.lit(1)).alias("n_rows"))
    total = per_station.agg(F.sum("n_rows")).scalar()
    return per_station.withColumn("share", F.col("n_rows") / total).where(F.col("share") >= threshold)
