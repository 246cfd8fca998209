"""Documents drawn so that their words come to resemble those of a target text collection.

Every word and every pair of neighbouring words falls into one of a fixed number of buckets by
its checksum. Buckets that the target fills more than the corpus does carry a gain, and a
document's weight is the mean gain of its words and pairs. Adding random noise of the right
shape to the weights and taking the highest draws documents in proportion to their
importance, without replacement (the Gumbel top-k rule).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepfree.llm.common import durable, text_or_empty
from stepfree.operators.ranking import global_row_number
from stepfree.session import stored

BUCKETS = 10_000
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
#: Bytes handed to the splitter at once, up to the next end of a word.
PIECE = 1 << 16

#: What lies between words: all ASCII characters but digits and letters.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_GAP = re.compile(_BETWEEN.encode())


@cache
def _splitter():
    """A splitting rule of the tokenizers library; it has no vocabulary and is not trained."""
    from tokenizers import Regex
    from tokenizers.pre_tokenizers import Split

    return Split(Regex(_BETWEEN), behavior="removed")


def word_offsets(text: str) -> list[tuple[int, int]]:
    """Start and end of each word of a text whose A-Z are in lower case, in UTF-8 bytes."""
    from tokenizers import PreTokenizedString

    whole = PreTokenizedString(text)
    _splitter().pre_tokenize(whole)
    return [span for _, span, _ in whole.get_splits("original", "byte")]


def pieces(data: bytes) -> Iterator[bytes]:
    """A long text in parts that no word crosses."""
    start = 0
    while len(data) - start > PIECE:
        gap = _GAP.search(data, start + PIECE)
        if gap is None:
            break
        yield data[start : gap.start()]
        start = gap.end()
    yield data[start:]


def feature_buckets(data: bytes) -> np.ndarray:
    """The bucket of each word of a UTF-8 text and of each pair of neighbours; n words give 2n - 1."""
    found, last = [], []
    for piece in pieces(data.lower()):
        words = [piece[start:end] for start, end in word_offsets(piece.decode("utf-8"))]
        if words:
            single = [*last, *map(crc32, words)]
            second = words[1 - len(last) :]
            # a checksum continues from that of the word before, so no pair is ever built
            found += [single[len(last) :], list(map(crc32, map(b" ".__add__, second), single))]
            last = single[-1:]
    return (np.array([x for part in found for x in part], np.uint32) % BUCKETS).astype(np.uint16)


def text_features(texts: DataFrame) -> DataFrame:
    """``doc_id`` and ``buckets``: those of the text's words and pairs, as packed 16-bit numbers."""
    rows = texts.select("doc_id", text_or_empty().cast("binary").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = pa.array([feature_buckets(text.as_py()).tobytes() for text in batch.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), buckets], names=["doc_id", "buckets"])

    return rows.mapInArrow(describe, f"doc_id {kind}, buckets binary")


def bucket_counts(features: DataFrame) -> np.ndarray:
    """How many words and pairs of all texts lie in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for packed in batch.column(0):
                total += np.bincount(np.frombuffer(packed.as_py(), np.uint16), minlength=BUCKETS)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], names=["bucket", "n"])

    counts = features.select("buckets").mapInArrow(count, "bucket long, n long")
    out = np.zeros(BUCKETS, np.int64)
    for row in counts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much more often the target fills each bucket, floored."""
    s, t = corpus.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def weigh_texts(features: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_features`` and ``weight``, the floored mean gain (0 without words)."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(packed.as_py(), np.uint16) for packed in batch.column(1)]
            weights = [int(gains[buckets].sum()) // max(1, len(buckets)) for buckets in found]
            columns = [pa.array(list(map(len, found)), pa.int64()), pa.array(weights, pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_features", "weight"])

    kind = features.schema["doc_id"].dataType.simpleString()
    return features.mapInArrow(weigh, f"doc_id {kind}, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents, by how closely they resemble the ``target`` texts.

    Returns every row's ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``: 1 for
    the highest score, ties to the smaller ``doc_id``, null if not drawn. The percentage is of the
    documents with ``LEAST_WORDS`` words or more, rounded down. ``seed`` and ``doc_id`` alone
    decide the noise, so a document keeps it however the corpus grows.

    Null and empty texts have no words and a weight of 0. A long text is split in pieces, so
    its memory grows by some bytes a word. Repeated rows are drawn each; an empty table gives no
    rows. Only ``doc_id`` and ``text`` are read.
    """
    features = stored(text_features(docs))
    gains = bucket_gains(bucket_counts(features), bucket_counts(text_features(target.select(F.lit(0).alias("doc_id"), "text"))))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = durable(weigh_texts(features, gains).withColumn("score", F.col("weight") + noise))
    long_enough = F.col("n_features") >= 2 * LEAST_WORDS - 1
    n = scored.where(long_enough).count() * percent // 100
    ranked = global_row_number(scored.where(long_enough), "place", [F.col("score").desc(), F.col("doc_id").asc()])
    rank = F.when(F.col("place") <= n, F.col("place"))
    return (
        ranked.withColumn("rank", rank).drop("place").unionByName(scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long")))
        .select("doc_id", "n_features", "weight", "score", "rank")
    )
