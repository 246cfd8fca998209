"""Follow-up on the ranking and its inputs: stale ratings, areas to renovate, archives to fetch.

The ranking is computed once per report; everything joined to it is a small reference
table, so no tap row is shuffled for these reports beyond the ranking's own totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfree.functions.text import last_token
from stepfree.operators.cleaning import clean_stop_areas
from stepfree.plans.gold import Inputs, gold_plan
from stepfree.plans.silver import rated_bridge
from stepfree.sources import tables

#: Year and half-year in the name of a landed rail archive.
ARCHIVE_NAME = r"-([0-9]{4})-(S[12])\.zip\z"


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """The rating rows of the newest snapshot."""
    newest = snapshots.agg(F.max("snapshot_at").alias("snapshot_at"))
    return snapshots.join(F.broadcast(newest), "snapshot_at")


def freshness_plan(taps: DataFrame, areas: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per ranked station, the newest record that gives it its score, and that record's age in days.

    The ranking uses the newest snapshot's ratings. ``rated_at`` and ``age_days`` are null
    if no record behind the score has a time; a record later than the snapshot has a negative age.
    """
    ratings = latest_snapshot(snapshots)
    ranking = gold_plan(Inputs(taps, areas, ratings)).select("ID_ZDC", "rank_priorite", "score_pmr")
    records = ratings.select(
        last_token("stop_point_id").alias("zdaid"),
        F.col("accessibility_level_id").cast("bigint").alias("score_pmr"),
        "record_timestamp",
        "snapshot_at",
    )
    stations = clean_stop_areas(areas).select("zdaid", F.col("zdcid").alias("ID_ZDC"))
    rated = records.join(stations, "zdaid").groupBy("ID_ZDC", "score_pmr").agg(
        F.max("record_timestamp").alias("rated_at"), F.max("snapshot_at").alias("snapshot_at")
    )
    age = F.datediff(F.to_date("snapshot_at"), F.to_date("rated_at")).cast("bigint")
    return ranking.join(rated, ["ID_ZDC", "score_pmr"]).select(
        "ID_ZDC", "rank_priorite", "score_pmr", "rated_at", age.alias("age_days")
    )


def rating_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age of the rating behind each ranked station's score."""
    return freshness_plan(
        tables.tap_counts(spark, data_dir),
        tables.stop_areas(spark, data_dir),
        tables.rating_snapshots(spark, data_dir),
    )


def worklist_plan(inputs: Inputs) -> DataFrame:
    """Per ranked station, the areas at its score, and the score once they are accessible.

    An area rated more than once counts with its lowest level. ``next_score`` is null if
    every rated area of the station shares the score.
    """
    ranking = gold_plan(inputs).select("ID_ZDC", "rank_priorite", "score_pmr")
    levels = (
        rated_bridge(inputs.areas, inputs.ratings)
        .groupBy(F.col("zdcid").alias("ID_ZDC"), "zdaid")
        .agg(F.min("accessibility_level_id").alias("level"))
        .where(F.col("level").isNotNull())
    )
    worst = F.col("level") == F.col("score_pmr")
    return (
        ranking.join(levels, "ID_ZDC")
        .groupBy("ID_ZDC", "rank_priorite", "score_pmr")
        .agg(
            F.array_sort(F.collect_list(F.when(worst, F.col("zdaid")))).alias("areas"),
            F.count_if(worst).alias("n_areas"),
            F.min(F.when(~worst, F.col("level"))).alias("next_score"),
        )
    )


def renovation_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop areas to renovate first at each ranked station."""
    return worklist_plan(Inputs.read(spark, data_dir))


def landing_gaps_plan(manifest: DataFrame, landed: DataFrame) -> DataFrame:
    """Per half-year, whether the manifest names its rail archive and how many have landed."""
    named = manifest.select(
        "annee", "semestre", F.col("reseau_ferre").isNotNull().alias("named"), F.lit(0).alias("landed")
    )
    archives = landed.where(F.col("path").rlike(ARCHIVE_NAME)).select(
        F.regexp_extract("path", ARCHIVE_NAME, 1).alias("annee"),
        F.regexp_extract("path", ARCHIVE_NAME, 2).alias("semestre"),
        F.lit(False).alias("named"),
        F.lit(1).alias("landed"),
    )
    halves = named.union(archives).groupBy("annee", "semestre").agg(
        F.bool_or("named").alias("named"), F.sum("landed").alias("n_landed")
    )
    has_landed = F.col("n_landed") > 0
    status = (
        F.when(F.col("named") & has_landed, "landed")
        .when(F.col("named"), "missing")
        .when(has_landed, "unnamed")
        .otherwise("no_archive")
    )
    return halves.withColumn("status", status)


def manifest_landing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half-years whose rail archive is named but has not landed, or the reverse."""
    return landing_gaps_plan(tables.archive_index(spark, data_dir), tables.landed_files(spark, data_dir))
