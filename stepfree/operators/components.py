"""Connected components by contraction.

In every round each node merges into the neighbour (or itself) with the most links, and
links between merged nodes disappear: a hub takes in all around it at once. Among equals,
as along a chain, an order shuffled anew decides, so a constant share of the nodes goes
in each round and n linked nodes take about log(n) rounds. The loop ends when no link is
left. The merges and links of each round are written to the session's checkpoint
folder, so a lost executor does not replay every round; nodes follow all merges at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stepfree.session import checkpoint_root, stored


def component_roots(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is its smallest node."""
    spark = links.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    links = links.where("a <> b").select("a", "b")
    links = stored(links.union(links.select("b", "a")).distinct())
    roots = links.select(F.col("a").alias("node")).distinct().withColumn("root", F.col("node"))
    turn = 0
    while not links.isEmpty():
        turn += 1
        first = lambda size, c: F.struct((-F.col(size)).alias("size"), F.xxhash64(F.lit(turn), c).alias("order"), F.col(c).alias("into"))
        merged = (
            links.withColumn("n", F.count("*").over(Window.partitionBy("b")))
            .groupBy("a").agg(F.min(first("n", "b")).alias("best"), F.count("*").alias("own"))
            .select(F.col("a").alias("root"), F.least("best", first("own", "a"))["into"].alias("into"))
            .checkpoint()
        )
        roots = roots.join(merged, "root", "left").select("node", F.coalesce("into", "root").alias("root"))
        ends = [merged.select(F.col("root").alias(c), F.col("into").alias(f"new_{c}")) for c in ("a", "b")]
        links = stored(
            links.join(ends[0], "a").join(ends[1], "b").where("new_a <> new_b")
            .select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).distinct()
        )
    roots = stored(roots)
    smallest = roots.groupBy("root").agg(F.min("node").alias("component"))
    return roots.join(smallest, "root").select("node", "component")


def connected_components(nodes: DataFrame, memberships: DataFrame, node: str = "node", group: str = "grp") -> DataFrame:
    """(node, component, component_size); component is the smallest node id in it.

    ``nodes`` has one column ``node``; ``memberships`` has (node, grp) pairs. Nodes that
    share a group are linked, through the group's smallest node instead of by every pair.
    Nodes without any membership form a component of their own.
    """
    members = memberships.select(F.col(node).alias("b"), F.col(group).alias("grp")).distinct()
    centres = members.groupBy("grp").agg(F.min("b").alias("a"))
    linked = component_roots(members.join(centres, "grp"))
    labels = (
        nodes.select(F.col(node).alias("node")).distinct()
        .join(linked, "node", "left")
        .select("node", F.coalesce("component", "node").alias("component"))
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(F.col("node").alias(node), "component", "component_size")
