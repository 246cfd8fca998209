"""Forecast of daily taps per station, from which works are planned for the passengers to come."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfree.functions.dates import iso_weekday
from stepfree.operators.cleaning import DEFAULT_PERIOD
from stepfree.plans.traffic import station_daily_taps

#: Days after which a day of the past counts half as much.
HALF_LIFE = 112
#: The least that a day counts, however old.
LEAST_WEIGHT = 1e-6


def forecast_daily(daily: DataFrame, start: str, days: int, half_life: int = HALF_LIFE) -> DataFrame:
    """Expected taps of each station for ``days`` days (at least one) from ``start`` on.

    A day is expected to be like the same weekdays before ``start``, recent ones counting more;
    without such a weekday, like all the station's earlier days. Later days never play a part in
    ``expected``; ``taps`` has what they really brought, null if nothing is known yet.
    """
    first = F.lit(start).cast("date")
    weight = F.greatest(F.pow(F.lit(0.5), F.datediff(first, "day") / half_life), F.lit(LEAST_WEIGHT))
    weekdays = (
        daily.where(F.col("day") < first)
        .withColumn("weight", weight)
        .groupBy("ID_ZDC", iso_weekday("day").alias("weekday"))
        .agg(F.sum(F.col("taps") * F.col("weight")).alias("weighted"), F.sum("weight").alias("weight"))
    )
    coming = F.explode(F.sequence(first, F.date_add(first, days - 1))).alias("day")
    # at most seven rows per station
    stations = weekdays.groupBy("ID_ZDC").agg(
        F.map_from_entries(F.collect_list(F.struct("weekday", F.col("weighted") / F.col("weight")))).alias("usual"),
        (F.sum("weighted") / F.sum("weight")).alias("overall"),
    )
    expected = F.coalesce(F.try_element_at("usual", iso_weekday("day")), F.col("overall"))
    actual = daily.where(F.col("day") >= first).select("ID_ZDC", "day", "taps")
    return (
        stations.select("ID_ZDC", "usual", "overall", coming)
        .select("ID_ZDC", "day", F.greatest(expected, F.lit(0.0)).alias("expected"))
        .join(actual, ["ID_ZDC", "day"], "left")
    )


def forecast_station_taps(
    spark: SparkSession, data_dir: str, start: str = "2024-10-01", days: int = 92, period: str = DEFAULT_PERIOD
) -> DataFrame:
    """Daily taps to expect at each station in the coming quarter, beside the actual ones."""
    return forecast_daily(station_daily_taps(spark, data_dir, period), start, days)
