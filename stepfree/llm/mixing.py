"""A training mixture: how often each document is read, to meet target weights.

Weights are set on a tree of domains, languages and sources. Each level splits its
parent's token budget by weight. A child that cannot use its share, even when read as
often as allowed, leaves the rest to its siblings; only what all of them together
cannot use goes back to the level above.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepfree.llm.common import durable, running_total, size_in_words, stratum, text_or_empty


def _weight(path: Sequence[str], weights: Mapping[tuple[str, ...], float]) -> Column:
    """The weight set for a node of the tree; 1 where none is."""
    chosen = F.lit(1.0)
    for node, weight in weights.items():
        if len(node) == len(path):
            here = F.lit(True)
            for column, value in zip(path, node, strict=True):
                here = here & (F.col(column) == "=" + value)
            chosen = F.when(here, float(weight)).otherwise(chosen)
    return chosen


def _split_budget(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Share each parent's ``budget`` among its children by ``weight``, none above its ``capacity``.

    With the children sorted by capacity / weight, those that fill up come first: one is
    full if all from there on could take as much for their weight as it can.
    """
    order = Window.partitionBy(*parent).orderBy(F.col("capacity") / F.col("weight"), "node")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    later = order.rowsBetween(0, Window.unboundedFollowing)
    left = F.col("budget") - F.coalesce(F.sum("capacity").over(earlier), F.lit(0.0))
    share = left * F.col("weight") / F.sum("weight").over(later)
    full = nodes.withColumn("full", F.col("capacity") <= share)
    rest = Window.partitionBy(*parent)
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(rest)
    used = F.coalesce(F.sum(F.when(F.col("full"), F.col("capacity"))).over(rest), F.lit(0.0))
    return (
        full.withColumn("open", (F.col("budget") - used) * F.col("weight") / open_weight)
        .withColumn("budget", F.when(F.col("full"), F.col("capacity")).otherwise(F.col("open")))
        .drop("full", "open")
    )


def leaf_budgets(
    leaves: DataFrame, levels: Sequence[str], weights: Mapping[tuple[str, ...], float], size: float, max_epochs: int
) -> DataFrame:
    """The token budget of each leaf; ``leaves`` has the levels and the leaf's ``tokens``.

    The result is one row per leaf with tokens, however many documents it has. Leaves that a
    weight of 0 leaves out at any level have none, and add nothing to what their parents can use.
    """
    leaves = leaves.where("tokens > 0")
    budget = size * (leaves.agg(F.sum("tokens")).first()[0] or 0)
    for depth in range(1, len(levels) + 1):
        leaves = leaves.where(_weight(levels[:depth], weights) > 0)
    budgets = None
    for depth in range(1, len(levels) + 1):
        path = list(levels[:depth])
        nodes = leaves.groupBy(*path).agg((F.sum("tokens") * float(max_epochs)).alias("capacity"))
        nodes = nodes.withColumn("weight", _weight(path, weights)).withColumn("node", F.col(path[-1]))
        nodes = nodes.withColumn("budget", F.lit(budget)) if budgets is None else nodes.join(budgets, path[:-1])
        parent = path[:-1] or ["root"]
        budgets = _split_budget(nodes.withColumn("root", F.lit(0)), parent).select(*path, "budget")
    return budgets


def mix_documents(
    docs: DataFrame,
    weights: Mapping[tuple[str, ...], float],
    levels: Sequence[str] = ("domain", "lang", "source"),
    size: float = 1.0,
    max_epochs: int = 4,
    seed: int = 0,
) -> DataFrame:
    """The documents of the mixture, each with ``n_epochs``, the times it is read.

    ``weights`` maps paths such as ``("web", "en")`` to weights among siblings; unnamed nodes
    weigh 1, and a weight of 0 leaves a node out. The mixture has ``size`` tokens for each token
    of the corpus, or fewer if ``max_epochs`` of all documents do not suffice. Each leaf reads whole epochs of its documents
    while its budget lasts, then the first documents of one more epoch, in an order shuffled by
    ``seed`` and epoch, up to the one that uses the budget up. Tokens are counted in words.

    Returns ``doc_id``, the levels, ``n_tokens`` and ``n_epochs``; documents that are never read
    are left out. Null levels form nodes of their own. Null or empty texts have no tokens
    and stay out. Repeated rows count as rows of their own. An empty table gives no rows.
    """
    levels = list(levels)
    rows = durable(
        docs.select("doc_id", *[stratum(c).alias(c) for c in levels], size_in_words(text_or_empty()).alias("n_tokens"))
        .where("n_tokens > 0")
    )
    leaves = rows.groupBy(*levels).agg(F.sum("n_tokens").alias("tokens"))
    budgets = leaf_budgets(leaves, levels, weights, size, max_epochs)
    plans = durable(
        leaves.join(budgets, levels).select(
            *levels, F.floor(F.col("budget") / F.col("tokens") + 1e-9).alias("whole"), "budget", "tokens"
        ).withColumn("part", F.greatest(F.lit(0.0), F.col("budget") - F.col("whole") * F.col("tokens")))
    )
    planned = rows.join(plans.select(*levels, "whole", "part"), levels)
    planned = planned.withColumn("order", F.xxhash64(F.lit(seed), F.col("whole"), "doc_id"))
    placed = running_total(planned, levels, "order", ["doc_id", "n_tokens"], F.col("n_tokens"), "before")
    return (
        placed.withColumn("n_epochs", (F.col("whole") + F.when(F.col("before") < F.floor("part"), 1).otherwise(0)).cast("int"))
        .where("n_epochs > 0")
        .select("doc_id", *[F.when(F.col(c) != "", F.substr(F.col(c), F.lit(2))).alias(c) for c in levels], "n_tokens", "n_epochs")
    )
