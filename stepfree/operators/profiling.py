"""Data-quality and distribution profiles, each returning a DataFrame.

Whole-table profiles are single aggregations: Spark computes partial results
in every task and merges only those, so no data reaches one task. Where a
statistic needs a previous one (box-plot fences need the quartiles), the first
result is computed as a few numbers and used as literals in the second pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stepfree.operators.quantiles import block_quantiles, value_blocks
from stepfree.operators.relational import sum_or_zero

QUARTILES = (0.25, 0.5, 0.75)


def _rows_from_one(df_one_row: DataFrame, structs: Sequence[Column]) -> DataFrame:
    """Turn a one-row aggregate into several rows (one per struct)."""
    return df_one_row.select(F.inline(F.array(*structs)))


def profile_structure(df: DataFrame) -> DataFrame:
    """One row per column: name, Spark SQL type, 1-based position, row and column counts."""
    n_cols = len(df.columns)
    counted = df.agg(F.count(F.lit(1)).alias("n_rows"))
    structs = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.lit(i).cast("bigint").alias("ordinal"),
            F.col("n_rows").alias("n_rows"),
            F.lit(n_cols).cast("bigint").alias("n_columns"),
        )
        for i, f in enumerate(df.schema.fields, start=1)
    ]
    return _rows_from_one(counted, structs)


def _missing(field: T.StructField) -> Column:
    c = F.col(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def profile_nulls(df: DataFrame, table_name: str) -> DataFrame:
    """Missing values per column (null, or NaN in floating columns) and the row count."""
    aggs = [F.count_if(_missing(f)).alias(f"m{i}") for i, f in enumerate(df.schema.fields)]
    counted = df.agg(F.count(F.lit(1)).alias("n_rows"), *aggs)
    structs = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(f.name).alias("column_name"),
            F.col(f"m{i}").alias("n_missing"),
            F.col("n_rows").alias("n_rows"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return _rows_from_one(counted, structs)


def null_key_share(df: DataFrame, key: str, measure: Column) -> DataFrame:
    """Sum of the measure on rows with a null key, the overall sum, and the percentage."""
    out = df.agg(
        sum_or_zero(F.when(F.col(key).isNull(), measure)).alias("null_key_taps"),
        sum_or_zero(measure).alias("all_taps"),
    )
    return out.withColumn(
        "pct",
        F.when(F.col("all_taps") != 0, F.lit(100.0) * F.col("null_key_taps") / F.col("all_taps")),
    )


def coercion_losses(df: DataFrame, raw: str, parsed: Column) -> DataFrame:
    """Rows, nulls before parsing, nulls after, and values lost by parsing."""
    out = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col(raw).isNull()).alias("n_null_before"),
        F.count_if(parsed.isNull()).alias("n_null_after"),
    )
    return out.withColumn("n_lost", F.col("n_null_after") - F.col("n_null_before"))


def describe_numeric(values: DataFrame, col: str = "v", exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of non-null values.

    ``exact=True`` reduces the values to a table of distinct ones with their counts
    and takes every statistic from it (distributed, no task holds all distinct values);
    ``exact=False`` uses Spark's mergeable quantile sketch with rank error 1/accuracy.
    Either way the values are read once.
    """
    names = ("q25", "q50", "q75")
    if exact:
        blocks = value_blocks(values, col)
        v, c = F.col("v"), F.col("c")
        mean = blocks.agg(F.sum(v * c) / F.sum(c)).first()[0]
        mean = F.lit(mean).cast("double")
        out = blocks.agg(
            F.coalesce(F.sum(c), F.lit(0)).alias("n"),
            F.sum(c * (v - mean) * (v - mean)).alias("deviation"),
            F.min(v).alias("min"),
            F.max(v).alias("max"),
        ).withColumns({"mean": mean, "std": F.sqrt(F.col("deviation") / F.nullif(F.col("n") - 1, F.lit(0)))})
        quartiles = [F.lit(q).cast("double") for q in block_quantiles(blocks, QUARTILES)]
    else:
        v = F.col(col)
        out = values.where(v.isNotNull()).agg(
            F.count(v).alias("n"),
            F.avg(v).alias("mean"),
            F.stddev_samp(v).alias("std"),
            F.min(v).cast("double").alias("min"),
            F.max(v).cast("double").alias("max"),
            F.percentile_approx(v, list(QUARTILES), accuracy).alias("_q"),
        )
        quartiles = [F.col("_q")[i].cast("double") for i in range(3)]
    return out.select(
        "n",
        "mean",
        F.when(F.col("n") >= 2, F.col("std")).alias("std"),
        "min",
        *[q.alias(name) for q, name in zip(quartiles, names, strict=True)],
        "max",
    )


def box_stats(values: DataFrame, col: str = "v") -> DataFrame:
    """Quartiles, 1.5 IQR fences, whisker ends (real values) and outlier counts.

    The values are read once and reduced to distinct ones with their counts. The quartiles
    come first; the fences are then plain numbers in a second look at that table.
    """
    blocks = value_blocks(values, col)
    v = F.col("v")
    q1, q3 = block_quantiles(blocks, (0.25, 0.75))
    if q1 is None:
        iqr = low = high = None
    else:
        iqr = q3 - q1
        low = q1 - 1.5 * iqr
        high = q3 + 1.5 * iqr

    def num(x):
        return F.lit(x).cast("double")

    def rows(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("c"))), F.lit(0))

    return blocks.agg(
        F.min(F.when(v >= num(low), v)).alias("whisker_low"),
        F.max(F.when(v <= num(high), v)).alias("whisker_high"),
        rows(v < num(low)).alias("n_low"),
        rows(v > num(high)).alias("n_high"),
    ).select(
        num(q1).alias("q1"),
        num(q3).alias("q3"),
        num(iqr).alias("iqr"),
        num(low).alias("low_fence"),
        num(high).alias("high_fence"),
        "whisker_low",
        "whisker_high",
        "n_low",
        "n_high",
    )


def log_bin(v: Column, bins: int = 49, decades: int = 5) -> Column:
    """Bin 1..bins of ``v`` on edges 10^(decades*k/bins); null outside [1, 10^decades].

    The logarithm gives a first guess; the guess is then checked against the
    exact edges so values next to an edge land on the right side.
    """
    width = float(decades) / bins

    def edge(k: Column) -> Column:
        return F.pow(F.lit(10.0), k.cast("double") * F.lit(width))

    guess = F.least(F.floor(F.log10(v) / F.lit(width)) + 1, F.lit(bins))
    lower_fixed = F.when(v < edge(guess - 1), guess - 1).otherwise(guess)
    fixed = F.when((v >= edge(lower_fixed)) & (lower_fixed < bins), lower_fixed + 1).otherwise(lower_fixed)
    inside = (v >= 1) & (v <= F.lit(10.0**decades))
    return F.when(inside, fixed.cast("bigint"))


def log_histogram(spark: SparkSession, values: DataFrame, col: str = "v", bins: int = 49, decades: int = 5) -> DataFrame:
    """Counts per logarithmic bin, empty bins included, with each bin's edges."""
    width = float(decades) / bins
    counts = (
        values.select(log_bin(F.col(col), bins, decades).alias("bin"))
        .where(F.col("bin").isNotNull())
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    edges = spark.range(1, bins + 1).select(
        F.col("id").alias("bin"),
        F.pow(F.lit(10.0), (F.col("id") - 1).cast("double") * F.lit(width)).alias("lower"),
        F.pow(F.lit(10.0), F.col("id").cast("double") * F.lit(width)).alias("upper"),
    )
    return edges.join(counts, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def duplicate_count(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Rows, distinct key values (null counted as one value) and rows beyond the first."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct(F.col(key))).alias("n_distinct"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.lit(key).alias("key_column"),
        "n_rows",
        "n_distinct",
        (F.col("n_rows") - F.col("n_distinct")).alias("n_duplicates"),
    )


def functional_dependency(df: DataFrame, determinant: str, dependent: str) -> DataFrame:
    """Does each determinant value map to exactly one non-null dependent value?"""
    per = df.groupBy(determinant).agg(F.count_distinct(F.col(dependent)).alias("k"))
    return per.agg(
        F.count(F.lit(1)).alias("n_areas"),
        F.count_if(F.col("k") != 1).alias("n_violating"),
    ).select("n_areas", "n_violating", (F.col("n_violating") == 0).alias("holds"))


def coverage_row(check_name: str, df: DataFrame, unmatched: Column) -> DataFrame:
    """Rows, unmatched rows and their percentage, labelled ``check_name``."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(unmatched).alias("n_unmatched")
    ).select(
        F.lit(check_name).alias("check_name"),
        "n_rows",
        "n_unmatched",
        F.when(F.col("n_rows") > 0, F.lit(100.0) * F.col("n_unmatched") / F.col("n_rows")).alias(
            "pct_unmatched"
        ),
    )


def value_counts(df: DataFrame, cols: Sequence[str], name: str = "n") -> DataFrame:
    """Frequency of each combination of non-null values."""
    present = df.dropna(subset=list(cols))
    return present.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))
