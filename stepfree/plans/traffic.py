"""Traffic time series per station: daily, monthly, by weekday, outliers, ticket mix.

Counted rows: clean period tap rows with a real day. For each (station, stop
code, category, day) only the row with the greatest source position counts,
so a later correction replaces an earlier count and exact repeats count once.

Plan shape: the correction dedup groups by the fine key (station, stop
code, category, day) with a partial aggregation in every task before the
shuffle, so repeated copies or a hot key collapse where they are read; the
daily sums then group the much smaller per-key rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stepfree.functions.dates import iso_weekday, parse_day
from stepfree.operators.cleaning import DEFAULT_PERIOD, clean_tap_counts
from stepfree.operators.relational import first_by_position, sum_or_zero
from stepfree.sources import tables


def counted_rows(taps: DataFrame, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Latest row per (station, stop code, category, day) among clean rows with a real day."""
    clean = clean_tap_counts(taps, period).withColumn("day", parse_day("JOUR")).where(
        F.col("day").isNotNull()
    )
    return first_by_position(
        clean, ["ID_ZDC", "day", "CODE_STIF_ARRET", "CATEGORIE_TITRE"], ["NB_VALD"], last=True
    )


def daily_totals(counted: DataFrame) -> DataFrame:
    """Per (station, day): summed taps, counted rows and rows with no measure."""
    return counted.groupBy("ID_ZDC", "day").agg(
        sum_or_zero("NB_VALD").alias("taps"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("NB_VALD").isNull()).alias("n_missing"),
    )


def station_daily_taps(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Daily tap totals per station, corrections replacing earlier counts."""
    return daily_totals(counted_rows(tables.tap_counts(spark, data_dir), period))


def station_monthly_taps(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Monthly tap totals per station, with the number of days present."""
    daily = station_daily_taps(spark, data_dir, period)
    return daily.groupBy("ID_ZDC", F.trunc("day", "month").alias("month")).agg(
        F.sum("taps").alias("taps"), F.count(F.lit(1)).alias("n_days")
    )


def weekday_profile(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Average taps per ISO weekday for each station."""
    daily = station_daily_taps(spark, data_dir, period)
    return daily.groupBy("ID_ZDC", iso_weekday("day").alias("weekday")).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.sum("taps").alias("taps"),
    ).withColumn("avg_taps", F.col("taps") / F.col("n_days"))


def station_day_outliers(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Days whose taps fall strictly outside the station's own 1.5 IQR fences.

    Quartiles are exact per station over its daily values (at most one value
    per day), computed as a window aggregate so no join back is needed.
    """
    daily = station_daily_taps(spark, data_dir, period)
    w = Window.partitionBy("ID_ZDC")
    q = F.percentile("taps", [0.25, 0.75]).over(w)
    with_q = daily.withColumn("_q", q)
    q1 = F.col("_q")[0]
    q3 = F.col("_q")[1]
    low = q1 - F.lit(1.5) * (q3 - q1)
    high = q3 + F.lit(1.5) * (q3 - q1)
    return (
        with_q.select("ID_ZDC", "day", "taps", low.alias("low_fence"), high.alias("high_fence"))
        .where((F.col("taps") < F.col("low_fence")) | (F.col("taps") > F.col("high_fence")))
        .withColumn(
            "direction", F.when(F.col("taps") < F.col("low_fence"), F.lit("low")).otherwise(F.lit("high"))
        )
    )


def normalised_category(col: str = "CATEGORIE_TITRE"):
    """Ticket category trimmed of white space and upper-cased; null stays null."""
    return F.upper(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))


def category_mix(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Share of each normalised ticket category in each station's taps."""
    counted = counted_rows(tables.tap_counts(spark, data_dir), period)
    per_cat = counted.groupBy("ID_ZDC", normalised_category().alias("category")).agg(
        sum_or_zero("NB_VALD").alias("taps")
    )
    station_total = F.sum("taps").over(Window.partitionBy("ID_ZDC"))
    return per_cat.withColumn("_all", station_total).select(
        "ID_ZDC",
        "category",
        "taps",
        F.when(F.col("_all") != 0, F.col("taps") / F.col("_all")).alias("share"),
    )
