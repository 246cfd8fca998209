"""Where tap rows go on their way to the ranking, and how stray ones find their station."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfree.functions.numbers import lenient_number, strict_integer
from stepfree.functions.text import plain_label
from stepfree.operators.cleaning import DEFAULT_PERIOD, clean_stop_areas, period_rows
from stepfree.operators.relational import (
    broadcast_if_bounded,
    first_by_position,
    known_station_ids,
    sum_or_zero,
    worst_level,
)
from stepfree.plans.gold import Inputs
from stepfree.plans.layout import layer_path
from stepfree.plans.silver import rated_bridge
from stepfree.sinks.layers import write_layer
from stepfree.sources import tables

KNOWN, WANTED, RANKED = 1, 2, 3


def station_stages(inputs: Inputs) -> DataFrame:
    """How far each station of the stop areas gets: known, with an area of a wanted type, or ranked."""

    def reached(ids: DataFrame, stage: int) -> DataFrame:
        return ids.toDF("station").select(F.col("station").cast("double"), F.lit(stage).alias("stage"))

    return (
        reached(known_station_ids(inputs.areas), KNOWN)
        .union(reached(clean_stop_areas(inputs.areas).select("zdcid").dropna(), WANTED))
        .union(reached(worst_level(rated_bridge(inputs.areas, inputs.ratings)).select("ID_ZDC"), RANKED))
        .groupBy("station")
        .agg(F.max("stage").alias("stage"))
    )


def fates_plan(inputs: Inputs, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Per tap file and fate, its tap rows, those without a readable measure, and their taps.

    Every row has one fate, the first that fits: ``no_station``, ``unknown_station``,
    ``no_wanted_area``, ``no_level`` (its station is not ranked), ``repeat`` (a further copy of a
    row), ``not_first`` (another row counts for its station, day and category) or ``counted``.

    Copies and counted rows are told apart by file and line, so the rows of a busy station
    spread over all tasks.
    """
    stations = broadcast_if_bounded(station_stages(inputs))
    taps = period_rows(inputs.taps, period).select(
        "src_file", "src_row", "JOUR", "ID_ZDC", "CATEGORIE_TITRE", lenient_number("NB_VALD").alias("NB_VALD")
    )
    staged = taps.join(stations, taps["ID_ZDC"] == stations["station"], "left")
    stage = F.col("stage")
    reason = (
        F.when(F.col("ID_ZDC").isNull(), "no_station")
        .when(stage.isNull(), "unknown_station")
        .when(stage == KNOWN, "no_wanted_area")
        .otherwise("no_level")
    )
    lost = staged.where(stage.isNull() | (stage < RANKED)).select(
        "src_file", "NB_VALD", reason.alias("fate"), F.lit(1).cast("bigint").alias("n")
    )

    ranked = staged.where(stage == RANKED)
    firsts = first_by_position(ranked, ["ID_ZDC", "JOUR", "CATEGORIE_TITRE"], [])
    rows = (
        ranked.select("src_file", "src_row", "NB_VALD", F.lit(1).alias("n"), F.lit(False).alias("first"))
        .union(firsts.select("src_file", "src_row", F.lit(None).cast("double"), F.lit(0), F.lit(True)))
        .groupBy("src_file", "src_row")
        .agg(F.max("NB_VALD").alias("NB_VALD"), F.sum("n").alias("n"), F.bool_or("first").alias("first"))
    )
    own = F.struct(F.when(F.col("first"), "counted").otherwise("not_first").alias("fate"), F.lit(1).cast("bigint").alias("n"))
    copies = F.struct(F.lit("repeat").alias("fate"), (F.col("n") - 1).alias("n"))
    kept = rows.select("src_file", "NB_VALD", F.inline(F.array(own, copies))).where("n > 0")

    return lost.union(kept).groupBy("src_file", "fate").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col("NB_VALD").isNull(), F.col("n")).otherwise(0)).alias("n_unparsed"),
        sum_or_zero(F.col("NB_VALD") * F.col("n")).alias("taps"),
    )


def account_for_tap_rows(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """What became of every tap row of the period: counted in the ranking, or lost at which stage."""
    return fates_plan(Inputs.read(spark, data_dir), period)


def _only_station(pairs: DataFrame, key: str, name: str) -> DataFrame:
    """The station of each ``key`` that goes with one station only."""
    stations = pairs.where(F.col(key).isNotNull()).groupBy(key)
    return stations.agg(F.min("station").alias(name), F.max("station").alias("_last")).where(F.col(name) == F.col("_last")).drop("_last")


def recovered_taps(taps: DataFrame, areas: DataFrame) -> DataFrame:
    """Tap rows without a known station, each once, with the station found for them.

    A row's stop code decides if all rows of known stations with that code agree
    (``found_by`` is ``code``). Otherwise its label decides, if the known rows and the stop areas
    of that name agree (``label``). Otherwise ``new_id`` and ``found_by`` are null. Labels are
    compared in capitals, without accents and surplus white space.
    """
    named = areas.select(strict_integer("zdcid").alias("station"), "zdaname").where(F.col("station").isNotNull())
    known = broadcast_if_bounded(named.select("station").distinct())
    is_known = taps["ID_ZDC"] == known["station"]

    seen = taps.join(known, is_known).select("station", "CODE_STIF_ARRET", "LIBELLE_ARRET").distinct()
    by_code = _only_station(seen, "CODE_STIF_ARRET", "code_station")
    labels = seen.select("station", "LIBELLE_ARRET").union(named).distinct()
    by_label = _only_station(labels.select("station", plain_label("LIBELLE_ARRET").alias("label")), "label", "label_station")

    strays = taps.join(known, is_known, "left_anti").dropDuplicates(["src_file", "src_row"])
    kinds = strays.select("CODE_STIF_ARRET", "LIBELLE_ARRET").distinct().withColumn("label", plain_label("LIBELLE_ARRET"))
    found = kinds.join(by_code, "CODE_STIF_ARRET", "left").join(by_label, "label", "left").select(
        F.col("CODE_STIF_ARRET").alias("_code"),
        F.col("LIBELLE_ARRET").alias("_raw"),
        "label",
        F.coalesce("code_station", "label_station").alias("new_id"),
        F.when(F.col("code_station").isNotNull(), "code").when(F.col("label_station").isNotNull(), "label").alias("found_by"),
    )
    same = F.col("CODE_STIF_ARRET").eqNullSafe(F.col("_code")) & F.col("LIBELLE_ARRET").eqNullSafe(F.col("_raw"))
    return strays.join(broadcast_if_bounded(found), same).drop("_code", "_raw")


def recover_station_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: write the stray tap rows with their station, and sum them up by old id, stop code and label."""
    taps = recovered_taps(tables.tap_counts(spark, data_dir), tables.stop_areas(spark, data_dir))
    report = write_layer(taps, layer_path(spark, data_dir, "silver", "recovered_taps"), "recovered_taps")
    kinds = [F.col("ID_ZDC").alias("old_id"), F.col("CODE_STIF_ARRET").alias("stop_code"), "label", "new_id", "found_by"]
    return spark.read.schema(taps.schema).parquet(report.path).groupBy(*kinds).agg(
        F.count("*").alias("n_rows"), sum_or_zero(lenient_number("NB_VALD")).alias("taps")
    )
