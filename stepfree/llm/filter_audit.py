"""What each of several filters removes, alone and in every order of application.

Each filter is stored as one table: the ids of the documents that fail it. Joining the
documents with one table after another parts them into those the table names (left semi) and
the rest (left anti), until every document lies in the cell of exactly the filters it fails.
What a sequence of filters leaves, removes or finds removed already is then a sum over cells,
of which there are few however many documents there are.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepfree.llm.common import attach_groups, durable, let, text_or_empty, words
from stepfree.session import stored

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def text_failures(text: Column) -> dict[str, Column]:
    """Short texts, repeated words, capitals and symbols: one condition for each filter."""
    found = lambda condition: let(words(text), condition)
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]", ""))
    return {
        "A": found(lambda w: F.size(w) < 200),
        "B": found(lambda w: 100 * F.size(F.array_distinct(w)) < 50 * F.size(w)),
        "C": 100 * capitals > 3 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def later_copies(docs: DataFrame) -> DataFrame:
    """The ids of documents whose exact text also has a smaller id; null counts as empty."""
    digests = durable(docs.select("doc_id", F.unhex(F.sha2(text_or_empty(), 256)).alias("sha")))
    groups = durable(digests.groupBy("sha").agg(F.min("doc_id").alias("first"), F.count("*").alias("size")))
    return attach_groups(digests, groups, "sha", "size").where("doc_id > first").select("doc_id")


def failure_tables(docs: DataFrame) -> dict[str, DataFrame]:
    """A written table of failing ids for each of the filters A to E."""
    conditions = text_failures(text_or_empty())
    judged = durable(docs.select("doc_id", *[c.alias(name) for name, c in conditions.items()]))
    tables = {name: judged.where(name).select("doc_id") for name in conditions} | {"E": later_copies(docs)}
    return {name: stored(ids.distinct()) for name, ids in tables.items()}


def split_by_failures(docs: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """``docs`` with ``failed``: the names of the tables that hold its ``doc_id``, in order."""
    cells = durable(docs.withColumn("failed", F.lit("")))
    for name, ids in tables.items():
        same = cells["doc_id"].eqNullSafe(ids["doc_id"])
        named = cells.join(ids, same, "left_semi").withColumn("failed", F.concat("failed", F.lit(name)))
        cells = durable(cells.join(ids, same, "left_anti").union(named))
    return cells


def audit_filters(docs: DataFrame, labels: DataFrame, tables: Mapping[str, DataFrame], part: str = "lang") -> DataFrame:
    """Counts for each step of every order of the filters, within each value of ``part``.

    ``tables`` maps one-letter names to failing ids. For each part (null: the empty text),
    ``filter_order`` and ``step``: documents ``kept`` after the step, ``removed`` by it,
    ``redundant`` (failing its filter, removed earlier), ``unique_fails`` (failing no other
    filter), and of the removed ones ``good_lost`` and ``toxic_lost`` by their label.
    ``shapley`` is what the filter removes, summed over all orders. n filters have n! orders.

    A null ``doc_id`` is an id like any other; rows that repeat an id count each, and share its
    failures and labels. Without documents there are no parts and no rows.
    """
    names = sorted(tables)
    marks = labels.groupBy("doc_id").agg(
        F.coalesce(F.bool_or(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.bool_or(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    rows = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part")).join(marks, "doc_id", "left")
    cells = split_by_failures(rows, {name: tables[name] for name in names}).groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )

    earlier = [(name, "".join(before)) for name in names for k in range(len(names)) for before in combinations([x for x in names if x != name], k)]
    steps = F.explode(F.array(*[F.struct(F.lit(name).alias("filter"), F.lit(before).alias("before")) for name, before in earlier]))
    gone, fails = F.expr("translate(failed, before, '') <> failed"), F.contains("failed", "filter")
    total = lambda condition, value="n": F.coalesce(F.sum(F.when(condition, F.col(value))), F.lit(0))
    sums = (
        total(~gone & ~fails), total(~gone & fails), total(gone & fails), total(F.col("failed") == F.col("filter")),
        total(~gone & fails, "good"), total(~gone & fails, "toxic"),
    )
    counts = cells.select("*", steps.alias("step")).select("*", "step.*").groupBy("part", "filter", "before").agg(
        *[value.alias(name) for name, value in zip(COUNTS, sums, strict=True)]
    )

    orders = [
        ("".join(order), k + 1, order[k], "".join(sorted(order[:k]))) for order in permutations(names) for k in range(len(names))
    ]
    orders = docs.sparkSession.createDataFrame(orders, "filter_order string, step int, filter string, before string")
    return counts.join(F.broadcast(orders), ["filter", "before"]).select(
        "part", "filter_order", "step", *COUNTS, F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley")
    )
