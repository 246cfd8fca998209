"""Texts that share nearly all their word shingles, found exactly.

Jaccard distances obey the triangle inequality, and so do the counts of shingles in which
sets differ. Documents that could be similar share a key (see ``shingles``). Within a key's
documents, pivots found on the way create regions: a document near a pivot joins its region,
one near the border joins every region it could have a partner in, and any other becomes a
pivot. Regions that overlap are united, and each is joined by comparing pivots with all its
documents, round by round, until whatever was not a pivot is in one component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stepfree.llm.common import HEAVY_SHARE, attach_groups, durable, text_or_empty
from stepfree.llm.shingles import SizeClasses, parities, shingle_set
from stepfree.operators.components import component_roots
from stepfree.session import stored

#: Documents of a region that all its documents are compared with in one round.
PIVOTS = 512


class _Groups:
    """Which pivots are known to be connected; each new connection is told once."""

    def __init__(self) -> None:
        self.above: dict[int, int] = {}

    def top(self, key: int) -> int:
        while (up := self.above.get(key, key)) != key:
            self.above[key] = key = self.above.get(up, up)
        return key

    def connect(self, key: int, pivots: list[int]) -> list[tuple[int, int]]:
        """Links that connect a set and the pivots near it, no more than needed."""
        if not pivots:
            return []
        first, *others = sorted({self.top(p) for p in pivots})
        self.above.update(dict.fromkeys(others, first))
        return [(first, other) for other in [*others, key]]


def _links(found: list[tuple[int, int]]) -> pa.RecordBatch:
    columns = list(zip(*found, strict=True)) or [(), ()]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["a", "b"])


def _set_key(shingles: np.ndarray) -> int:
    return int(np.bitwise_xor.reduce(shingles * (shingles | np.uint64(1)))) - 2**63 if len(shingles) else 0


def _bits(n: int) -> int:
    """Parity bits for a set: at least 3 for 2 shingles, so that sets without common ones stay far apart."""
    return max(64, 1 << (n * 3 // 2).bit_length())


def _rows(docs: DataFrame) -> tuple[DataFrame, str]:
    rows = docs.select("doc_id", text_or_empty().cast("binary").alias("data"))
    return rows, rows.schema["doc_id"].dataType.simpleString()


def describe_sets(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, the set's parities and ``key``, which is equal for equal sets only.

    Keys have 64 bits: among a billion different sets, two share one with a chance of 3 %.
    """
    rows, kind = _rows(docs)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(x.as_py(), size) for x in batch.column(1)]
            columns = [
                batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(map(_set_key, sets), pa.int64()),
                pa.array([parities(s, _bits(len(s))) for s in sets], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "key", "odd"])

    return rows.mapInArrow(describe, f"doc_id {kind}, n_shingles long, key long, odd binary")


def shared_keys(docs: DataFrame, size: int, least: tuple[int, int], copied: dict[int, int]) -> DataFrame:
    """``part`` and ``key``: the keys of each set. Of the sets in ``copied`` one document speaks for all."""
    rows, _ = _rows(docs)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = SizeClasses(least)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                found, keys = [], []
                for doc_id, data in zip(part.column(0).to_pylist(), part.column(1), strict=True):
                    shingles = shingle_set(data.as_py(), size)
                    key = _set_key(shingles)
                    if copied.get(key, doc_id) == doc_id:
                        found.append(classes.keys(shingles))
                        keys.append(np.full(len(found[-1]), key, np.int64))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(np.concatenate(keys))], names=["part", "key"])

    return rows.mapInArrow(find, "part long, key long")


def sets_to_compare(shared: DataFrame) -> DataFrame:
    """``part`` and ``key`` of the sets that share a key with others.

    Most keys join just two sets, and similar sets share many: such a pair is named once.
    """
    part = Window.partitionBy("part")
    pair = (
        shared.select("*", F.min("key").over(part).alias("low"), F.max("key").over(part).alias("high")).where("low < high")
        .withColumn("more", F.bool_or((F.col("key") != F.col("low")) & (F.col("key") != F.col("high"))).over(part))
        .where("more or key = low")
        .groupBy("more", F.expr("if(more, key, low)").alias("a"), F.expr("if(more, part, high)").alias("b"))
        .agg(F.max_by("part", F.col("part").bitwiseAND(255)).alias("part"))
    )
    return pair.select("part", F.explode(F.expr("if(more, array(a), array(a, b))")).alias("key"))


def load_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """``region``, ``key`` and the shingles as packed numbers, for the ``wanted`` documents."""
    rows = _rows(docs)[0].join(wanted, "doc_id").select("region", "key", "data")

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(x.as_py(), size).tobytes() for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(sets, pa.binary())], names=["region", "key", "shingles"])

    return rows.mapInArrow(load, "region long, key long, shingles binary").dropDuplicates(["key"])


def _fold(odd: np.ndarray, bits: int) -> np.ndarray:
    """Parities for fewer hash values, from those for more."""
    while len(odd) * 8 > bits:
        odd = odd.reshape(2, -1)[0] ^ odd.reshape(2, -1)[1]
    return odd


def form_regions(members: DataFrame, least: tuple[int, int]) -> DataFrame:
    """Links (a, b) from documents to the pivots whose regions they belong to.

    ``members`` has ``part``, ``key`` and ``odd``. Similar sets differ in d shingles at most. A set
    within d / 2 of a pivot is no pivot itself; any partner of it is then within 3 d / 2 of
    that pivot. So if each set joins all pivots within 3 d / 2, similar sets are linked
    through one. Memory holds a part's pivots only, of 1 bit for each shingle or so.
    """
    rows = members.select("part", "key", "odd").repartition("part").sortWithinPartitions("part", "key")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = SizeClasses(least)
        part, pivots, keys, used, bits, allowed, groups = None, np.zeros((0, 0), np.uint8), [], 0, 0, 0, _Groups()
        for batch in batches:
            found: list[tuple[int, int]] = []
            for here, key, odd in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
                if here != part:
                    part, keys, used, groups = here, [], 0, _Groups()
                    allowed = classes.allowance(here)
                    bits = _bits(classes.smallest(here))
                    pivots = np.zeros((4, bits // 8), np.uint8)
                own = _fold(np.frombuffer(odd.as_py(), np.uint8), bits)
                away = np.bitwise_count(pivots[:used] ^ own).sum(axis=1)
                found += groups.connect(key, [keys[k] for k in np.flatnonzero(2 * away <= 3 * allowed)])
                if not used or 2 * away.min() > allowed:
                    if used == len(pivots):
                        pivots = np.vstack([pivots, np.zeros_like(pivots)])
                    pivots[used] = own
                    keys.append(key)
                    used += 1
            yield _links(found)

    return rows.mapInArrow(link, "a long, b long").distinct()


def compare_with_pivots(sets: DataFrame, pivots: DataFrame, least: tuple[int, int]) -> DataFrame:
    """Links (a, b) that connect each region's pivots with all its sets similar to them.

    A region with more than 5,000 sets is compared in several tasks, each with all pivots.
    """
    sizes = sets.groupBy("region").agg((F.count("*") / 5000).cast("int").alias("more"))
    pivots = pivots.join(sizes, "region").select("region", F.explode(F.sequence(F.lit(0), "more")).alias("share"), F.lit(0).alias("kind"), "key", "shingles")
    others = sets.join(sizes, "region").select(
        "region", F.pmod(F.xxhash64("key"), F.col("more") + 1).cast("int").alias("share"), F.lit(1).alias("kind"), "key", "shingles"
    )
    rows = pivots.union(others).repartition("region", "share").sortWithinPartitions("region", "share", "kind")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, keys, sets_of, ready, groups = None, [], [], None, _Groups()
        for batch in batches:
            links: list[tuple[int, int]] = []
            columns = (batch.column(k).to_pylist() for k in range(4))
            for region, share, kind, key, packed in zip(*columns, batch.column(4), strict=True):
                if (region, share) != now:
                    now, keys, sets_of, ready, groups = (region, share), [], [], None, _Groups()
                shingles = np.frombuffer(packed.as_py(), np.uint64)
                if not kind:
                    keys.append(key)
                    sets_of.append(shingles)
                    continue
                if ready is None:
                    lengths = np.array([len(s) for s in sets_of])
                    flat, owner = np.concatenate(sets_of), np.repeat(np.arange(len(keys)), lengths)
                    order = np.argsort(flat, kind="stable")
                    ready = flat[order], owner[order], lengths
                flat, owner, lengths = ready
                low, high = np.searchsorted(flat, shingles), np.searchsorted(flat, shingles, "right")
                counts = high - low
                places = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                shared = np.bincount(owner[places], minlength=len(keys))
                found = np.flatnonzero(shared * least[1] >= (lengths + len(shingles) - shared) * least[0])
                links += groups.connect(key, [keys[k] for k in found if keys[k] != key])
            yield _links(links)

    return rows.mapInArrow(compare, "a long, b long").where("a <> b")


def join_regions(sets: DataFrame, least: tuple[int, int]) -> DataFrame:
    """(node, component) of the sets with a similar one.

    After each round, whatever lies outside the largest component of its region must have been
    a pivot: then no link between two components can have been missed.
    """
    state = sets.select("region", "key", F.col("key").alias("component"), F.lit(False).alias("compared"))
    links = None
    while True:
        largest = (
            state.groupBy("region", "component").agg(F.count("*").alias("n"))
            .groupBy("region").agg(F.max(F.struct("n", "component"))["component"].alias("largest"), F.sum("n").alias("all"))
        )
        # before the first round each set is a component, and the largest is as good as any
        open_sets = state.where(~F.col("compared")).join(largest, "region").where("all > 1 and component <> largest")
        place = F.row_number().over(Window.partitionBy("region").orderBy(F.xxhash64("key")))
        chosen = durable(open_sets.withColumn("place", place).where(F.col("place") <= PIVOTS).select("region", "key"))
        if chosen.isEmpty():
            return state.select(F.col("key").alias("node"), "component")
        active = sets.join(chosen.select("region").distinct(), "region", "left_semi")
        found = compare_with_pivots(active, sets.join(chosen.select("key"), "key", "left_semi"), least)
        links = durable(found if links is None else links.union(found))
        linked = component_roots(links).select(F.col("node").alias("key"), F.col("component").alias("joined"))
        state = stored(
            state.join(linked, "key", "left").join(chosen.select("key", F.lit(True).alias("pivot")), "key", "left")
            .select("region", "key", F.coalesce("joined", "key").alias("component"), (F.col("compared") | F.col("pivot").isNotNull()).alias("compared"))
        )


def link_similar(docs: DataFrame, size: int = 5, least: tuple[int, int] = (80, 100)) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every document.

    Two documents are linked if their sets of ``size``-word shingles have at least ``least`` of
    their union in common, as a fraction. ``component_id`` is the smallest ``doc_id`` reachable
    by links. Null texts and texts without words have no shingles and are linked with nothing.
    Repeated rows are linked with each other. No pair is left out, however large a group.
    """
    described = durable(describe_sets(docs, size))
    sets = durable(
        described.where("n_shingles > 0").groupBy("key")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"), F.max("odd").alias("odd"))
    )
    total = sets.agg(F.sum("copies")).first()[0] or 0
    copied = {r["key"]: r["first"] for r in sets.where((F.col("copies") > 1) & (F.col("copies") * HEAVY_SHARE >= total)).collect()}

    members = sets_to_compare(shared_keys(docs, size, least, copied))
    links = form_regions(members.join(sets.select("key", "odd"), "key"), least)
    regions = component_roots(links)
    wanted = regions.join(sets, regions["node"] == sets["key"]).select(F.col("first").alias("doc_id"), "key", F.col("component").alias("region"))
    components = join_regions(durable(load_sets(docs, wanted, size)), least)

    grouped = sets.join(components.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    names = durable(grouped.join(smallest, "component").select("key", "copies", "component_id"))
    alone = described.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return attach_groups(described.where("n_shingles > 0").select("doc_id", "n_shingles", "key"), names, "key", "copies").select(
        "doc_id", "n_shingles", "component_id"
    ).union(alone)


def drop_near_copies(docs: DataFrame, size: int = 5, least: tuple[int, int] = (80, 100)) -> DataFrame:
    """The documents with one of each group of linked ones, that with the smallest ``doc_id``."""
    dropped = link_similar(docs, size, least).where("doc_id <> component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
