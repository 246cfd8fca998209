"""Pieces shared by the corpus operators: words, durable tables, running totals."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stepfree.session import checkpoint_root

#: The six characters that separate words, and a pattern for runs of them.
SPACE_CHARS = " \t\n\x0b\x0c\r"
SPACES = r"[\x20\x09-\x0D]+"

#: A group holding at least one row in this many is joined on its own.
HEAVY_SHARE = 1000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def durable(df: DataFrame) -> DataFrame:
    """Write the rows to the shared checkpoint folder and continue from there.

    Later steps then neither repeat the work before it nor depend on the disks of
    single executors.
    """
    spark = df.sparkSession
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint()


def text_or_empty(name: str = "text") -> Column:
    """A text column with null read as the empty text."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def words(text: Column) -> Column:
    """The words of a text, in order; an empty array if it has none."""
    trimmed = F.btrim(text, F.lit(SPACE_CHARS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACES))


def size_in_words(text: Column) -> Column:
    """How many words a text has."""
    trimmed = F.btrim(text, F.lit(SPACE_CHARS))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, SPACES))).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def stratum(name: str) -> Column:
    """A grouping key in which null is a value of its own, apart from every text."""
    return F.coalesce(F.concat(F.lit("="), F.col(name).cast("string")), F.lit(""))


def running_total(df: DataFrame, group: list[str], order: str, ties: list[str], value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the group that come earlier.

    ``order`` is a 64-bit hash. Its top 12 bits cut each group into 4,096 buckets of
    like size, so a group with a third of all rows is ordered by many tasks at once:
    bucket sums give each bucket's start, a window inside the bucket the rest.
    """
    rows = df.withColumn("__value", value).withColumn("__bucket", F.shiftrightunsigned(order, 52))
    keys = [*group, "__bucket"]
    earlier = Window.partitionBy(*group).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(*keys).agg(F.sum("__value").alias("__sum"))
        .select(*keys, F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__start"))
    )
    within = Window.partitionBy(*keys).orderBy(order, *ties).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.join(starts, keys)
        .withColumn(name, F.col("__start") + F.coalesce(F.sum("__value").over(within), F.lit(0)))
        .drop("__bucket", "__value", "__start")
    )


def attach_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Join each row to its group, one row per ``key`` in ``groups``, whatever the group's size.

    Groups with at least a thousandth of all rows, of which there can be a thousand at
    most, are broadcast, so their rows stay where they are. All others are shuffled.
    Both inputs are read twice and should be durable.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    heavy = F.col(size) * HEAVY_SHARE >= total
    hot = F.broadcast(groups.where(heavy))
    return rows.join(hot, key).unionByName(
        rows.join(F.broadcast(groups.where(heavy).select(key)), key, "left_anti").join(groups.where(~heavy), key)
    )
