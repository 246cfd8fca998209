"""Long passages that occur more than once, found by a family of suffix indexes and removed.

Sorting every suffix of a corpus is more than needed to find long matches. In each stretch
of ``length`` bytes the smallest hash of about a third of them marks an anchor, so equal
stretches have their anchor at the same place. Stretches with one anchor form a segment, and
the suffixes at anchors are all that is indexed. New batches get an index of their own; indexes
of equal size are merged as in a binary counter, so each entry is merged log(batches) times.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepfree.llm.common import attach_groups, text_or_empty
from stepfree.llm.shingles import mix
from stepfree.session import stored

#: Batches that documents are dealt into when a whole corpus is indexed at once.
BATCHES = 4

#: Segments of one anchor that are compared in one task; those of a more common anchor are compared stretch by stretch.
CROWD = 4096

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def _eights(data: bytes) -> np.ndarray:
    """A hash of the eight bytes from each place."""
    return mix(np.ndarray(shape=(len(data) - 7,), dtype="<u8", buffer=data, strides=(1,)) + _STEP)


def _grams(data: bytes, length: int) -> np.ndarray:
    """A hash of the bytes from each place that can be an anchor: a third to a sixth of ``length``."""
    grams, size = _eights(data), 8
    while size * 6 <= length:
        grams = grams[:-size] * (_STEP + np.uint64(2 * size)) + grams[size:]
        size *= 2
    return mix(grams)


def segments(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last start of the stretches that share an anchor, and the hash at the anchor."""
    n = len(data) - length + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3
    grams = _grams(data, length)
    m = len(grams)
    # the place is the lower half, so the first of equal hashes is the smallest
    marks = grams & np.uint64(0xFFFFFFFF00000000) | np.arange(m, dtype=np.uint64)
    width = m - n + 1
    padded = np.full(-(-m // width) * width, ~np.uint64(0))
    padded[:m] = marks
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    anchors = np.minimum(behind[:n], ahead[width - 1 : width - 1 + n]) & np.uint64(0xFFFFFFFF)
    first = np.flatnonzero(np.diff(anchors, prepend=~np.uint64(0)))
    last = np.append(first[1:], n) - 1
    return first, last, grams[anchors[first].astype(np.int64)].view(np.int64)


def stretch_hashes(data: bytes, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each place."""
    eights = _eights(data)
    powers = np.cumprod(np.full(len(eights), _STEP))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(eights * powers)])
    n = len(data) - length + 1
    back = np.cumprod(np.full(n, _BACK))
    return mix((sums[length - 7 : length - 7 + n] - sums[:n]) * back).view(np.int64)


def _rows(docs: DataFrame) -> tuple[DataFrame, str]:
    rows = docs.select("doc_id", text_or_empty().cast("binary").alias("data"))
    return rows, rows.schema["doc_id"].dataType.simpleString()


def find_segments(docs: DataFrame, length: int) -> DataFrame:
    """One row per segment: ``doc_id``, ``first``, ``last``, ``gram`` at its anchor and ``content``, a hash of its bytes."""
    rows, kind = _rows(docs)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                data = batch.column(1)[k].as_py()
                first, last, grams = segments(data, length)
                if len(first):
                    view = memoryview(data)
                    content = [xxhash.xxh3_64_intdigest(view[a : b + length]) - 2**63 for a, b in zip(first.tolist(), last.tolist(), strict=True)]
                    ids = pa.array([batch.column(0)[k].as_py()] * len(first), batch.schema.field(0).type)
                    columns = [ids, pa.array(first), pa.array(last), pa.array(grams), pa.array(content, pa.int64())]
                    yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "first", "last", "gram", "content"])

    return rows.mapInArrow(find, f"doc_id {kind}, first long, last long, gram long, content long")


def merge_indexes(indexes: list[DataFrame]) -> DataFrame:
    """One index from several: ``gram``, how often it occurs, ``n``, and the ``low`` and ``high`` end of its contents."""
    both = indexes[0]
    for other in indexes[1:]:
        both = both.unionByName(other)
    return both.groupBy("gram").agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))


def index_segments(found: DataFrame, batches: int = BATCHES) -> DataFrame:
    """Index the segments batch by batch; two indexes of one size become one of twice the size."""
    levels: list[tuple[int, DataFrame]] = []
    entries = found.select("doc_id", "gram", F.lit(1).cast("long").alias("n"), F.col("content").alias("low"), F.col("content").alias("high"))
    for k in range(batches):
        new = merge_indexes([entries.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == k).drop("doc_id")])
        size = 1
        while levels and levels[-1][0] == size:
            new, size = merge_indexes([levels.pop()[1], new]), 2 * size
        levels.append((size, new))
    return merge_indexes([index for _, index in levels]) if len(levels) > 1 else levels[0][1]


def _with_parts(texts: DataFrame, places: DataFrame) -> DataFrame:
    """``doc_id``, ``data`` and the ``parts`` of each text that are wanted, or null."""
    parts = places.groupBy("doc_id").agg(F.collect_list(F.struct("gram", "first", "last", "open")).alias("parts"))
    # an outer join, so that all uses of the texts share one shuffle
    return texts.join(parts, "doc_id", "left")


def compare_segments(texts: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """(doc_id, first, last) of repeated stretches in ``open`` segments, from comparing all segments of an anchor."""
    kind = texts.schema["doc_id"].dataType.simpleString()

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                {"gram": p["gram"], "doc_id": doc_id.as_py(), "first": p["first"], "open": p["open"], "piece": data.as_py()[p["first"] : p["last"] + length]}
                for doc_id, data, parts in zip(*batch.columns, strict=True) if parts.is_valid for p in parts.as_py()
            ]
            fields = [("gram", pa.int64()), ("doc_id", batch.schema.field(0).type), ("first", pa.int64()), ("open", pa.bool_()), ("piece", pa.binary())]
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(fields))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, firsts, lasts = [], [], []
            for group in batch.column(0).to_pylist():
                sizes = np.array([len(p["piece"]) - length + 1 for p in group])
                ends = np.cumsum(sizes + length - 1)
                owner = np.repeat(np.arange(len(group)), sizes)
                offset = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                hashes = stretch_hashes(b"".join(p["piece"] for p in group), length)
                _, which, counts = np.unique(hashes[(ends - sizes - length + 1)[owner] + offset], return_inverse=True, return_counts=True)
                hit = (counts[which] > 1) & np.array([p["open"] for p in group])[owner]
                # runs of stretches that follow each other in one segment
                new = hit & ~(np.append(False, hit[:-1]) & (offset > 0))
                end = hit & ~(np.append(hit[1:], False) & (np.append(offset[1:], 0) > 0))
                for a, b in zip(np.flatnonzero(new).tolist(), np.flatnonzero(end).tolist(), strict=True):
                    place = group[owner[a]]
                    ids.append(place["doc_id"])
                    firsts.append(place["first"] + int(offset[a]))
                    lasts.append(place["first"] + int(offset[b]))
            id_type = batch.schema.field(0).type.value_type.field("doc_id").type
            yield pa.RecordBatch.from_arrays([pa.array(ids, id_type), pa.array(firsts, pa.int64()), pa.array(lasts, pa.int64())], names=["doc_id", "first", "last"])

    pieces = _with_parts(texts, places).mapInArrow(cut_out, f"gram long, doc_id {kind}, first long, open boolean, piece binary")
    groups = pieces.groupBy("gram").agg(F.collect_list(F.struct("doc_id", "first", "open", "piece")).alias("pieces")).select("pieces")
    return groups.mapInArrow(compare, f"doc_id {kind}, first long, last long")


def compare_stretches(texts: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """The same as ``compare_segments`` for anchors with any number of segments: stretches are counted by hash."""
    kind = texts.schema["doc_id"].dataType.simpleString()

    def take_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, data, parts in zip(*batch.columns, strict=True):
                for p in parts.as_py() or ():
                    hashes = stretch_hashes(data.as_py()[p["first"] : p["last"] + length], length)
                    ids = pa.array([doc_id.as_py()] * len(hashes), batch.schema.field(0).type)
                    starts = pa.array(np.arange(p["first"], p["last"] + 1))
                    yield pa.RecordBatch.from_arrays([ids, starts, pa.array([p["open"]] * len(hashes)), pa.array(hashes)], names=["doc_id", "first", "open", "hash"])

    stretches = stored(_with_parts(texts, places).mapInArrow(take_apart, f"doc_id {kind}, first long, open boolean, hash long"))
    repeated = stretches.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1")
    return stretches.where("open").join(repeated, "hash", "left_semi").select("doc_id", "first", F.col("first").alias("last"))


def find_repeats(docs: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """(doc_id, first, last): the starts of stretches that occur elsewhere too.

    A segment that occurs again as a whole is repeated throughout. Any other can still share some
    stretches with segments of the same anchor, of which each distinct one is compared once.
    """
    found = stored(find_segments(docs, length))
    repeated = stored(index_segments(found).where("n > 1").select("gram", "n", (F.col("low") < F.col("high")).alias("mixed")))
    hits = stored(attach_groups(found, repeated, "gram", "n").drop("n"))
    mixed = hits.where("mixed")
    kinds = stored(mixed.groupBy("gram", "content").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "first", "last")).alias("at")))
    copies = attach_groups(mixed, kinds.where("n > 1").select("content", "n"), "content", "n")
    spans = hits.where("not mixed").unionByName(copies.drop("n"))

    grams = kinds.groupBy("gram").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).where("least = 1")
    places = stored(kinds.join(grams, "gram").select("gram", "at.*", (F.col("n") == 1).alias("open"), (F.col("kinds") > CROWD).alias("crowded")))
    spans = spans.select("doc_id", "first", "last").union(compare_segments(texts, places.where("not crowded"), length))
    crowded = places.where("crowded")
    return spans if crowded.isEmpty() else spans.union(compare_stretches(texts, crowded, length))


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """``doc_id``, the ``kept`` bytes, ``n_bytes``, ``n_removed`` and ``n_spans`` of every document.

    A byte goes if it lies in a stretch of ``length`` bytes that starts anywhere else too, in this
    document or another; overlaps count, and matches never cross documents. Null texts are
    empty, and texts shorter than ``length`` stay whole. Rows that repeat a ``doc_id`` must have
    one text, and are repeats of each other.
    """
    rows, kind = _rows(docs)
    texts = rows.repartition("doc_id")
    spans = find_repeats(docs, texts, length).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], []
            for data, parts in zip(batch.column(1), batch.column(2), strict=True):
                raw = np.frombuffer(data.as_py(), np.uint8)
                edges = np.zeros(len(raw) + 1, np.int64)
                if parts.is_valid:
                    np.add.at(edges, parts.values.field("first").to_numpy(), 1)
                    np.add.at(edges, parts.values.field("last").to_numpy() + length, -1)
                gone = np.cumsum(edges[:-1]) > 0
                kept.append(raw[~gone].tobytes())
                counts.append((len(raw), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())))
            numbers = [pa.array(c, pa.int64()) for c in zip(*counts, strict=True)] if counts else [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()), *numbers], names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return texts.join(spans, "doc_id", "left").mapInArrow(cut, f"doc_id {kind}, kept binary, n_bytes long, n_removed long, n_spans long")
