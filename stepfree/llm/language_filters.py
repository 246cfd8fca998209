"""The language of a text, from filters that tell which languages know each of its n-grams.

A language knows the n-grams that make up a fair share of its training text. One Bloom filter
for each language would take one look-up each; here the filters lie side by side, so that slot k
holds bit k of every language's filter as one mask. A look-up ANDs a few masks and gives all
languages that know the n-gram. Counting each language's bits over a text, less the hits that
its filter gives by chance, decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepfree.llm.common import durable, text_or_empty
from stepfree.llm.shingles import mix

#: Lengths of the n-grams, in characters. Words are lower-cased and have a space on each side.
SIZES = (3, 4)
#: A language knows an n-gram that is at least one in so many of its own, so it knows no more than these.
KNOWN = 20_000
#: A language that uses an n-gram this many times less than another does not count as knowing it.
RARER = 8
#: Slots for each n-gram of a full filter, and masks read in a look-up.
SLOTS, HASHES = 16, 4
#: N-grams counted in one task before they are summed up.
CHUNK = 1 << 20

UNKNOWN = "und"
_BETWEEN_WORDS = re.compile(r"[\W\d_]+")


def ngrams(text: str) -> np.ndarray:
    """The n-grams of a text, repeats included, as 64-bit hashes. None reaches beyond a word."""
    letters = _BETWEEN_WORDS.sub(" ", text.lower()).strip()
    if not letters:
        return np.zeros(0, np.uint64)
    codes = np.frombuffer(f" {letters} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    border = codes == 32
    found = []
    for size in SIZES:
        n = len(codes) - size + 1
        if n < 1:
            continue
        hashes, crosses = np.full(n, size, np.uint64), np.zeros(n, bool)
        for k in range(size):
            hashes = mix(hashes + codes[k : k + n])
            if 0 < k < size - 1:
                crosses |= border[k : k + n]
        found.append(hashes[~crosses])
    return np.concatenate(found)


@dataclass(frozen=True)
class LanguageFilters:
    """``masks[slot]`` holds one bit for each language, 64 to a number; ``chance`` is each filter's rate of false hits."""

    languages: list[str]
    masks: np.ndarray
    chance: np.ndarray

    @classmethod
    def build(cls, languages: list[str], owner: np.ndarray, grams: np.ndarray) -> LanguageFilters:
        """Filters in which language ``owner[k]`` knows ``grams[k]``."""
        most = int(np.bincount(owner).max()) if len(owner) else 1
        masks = np.zeros((most * SLOTS, -(-len(languages) // 64)), np.uint64)
        for slots in _slots(grams, len(masks)):
            np.bitwise_or.at(masks, (slots, owner >> 6), np.uint64(1) << (owner & 63).astype(np.uint64))
        filled = _bits(masks, len(languages)) / len(masks)
        return cls(languages, masks, filled**HASHES)

    def judge(self, text: str) -> tuple[str, float]:
        """The language whose n-grams the text has most of, and their share of all its n-grams.

        Of languages with equal counts, or if none knows any, the one with most training documents is taken.
        """
        grams = ngrams(text)
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        known = np.full((len(grams), self.masks.shape[1]), ~np.uint64(0))
        for slots in _slots(grams, len(self.masks)):
            known &= self.masks[slots]
        hits = _bits(known, len(self.languages))
        real = np.maximum(hits - len(grams) * self.chance, 0) / (1 - self.chance) / len(grams)
        best = int(np.argmax(real))
        return self.languages[best], min(1.0, float(real[best]))


def _slots(grams: np.ndarray, n: int) -> Iterator[np.ndarray]:
    for k in range(HASHES):
        yield (mix(grams + np.uint64(k + 1)) % np.uint64(n)).astype(np.int64)


def _bits(masks: np.ndarray, n: int) -> np.ndarray:
    """How many masks have each of the ``n`` bits."""
    return np.array([np.count_nonzero(masks[:, k >> 6] & np.uint64(1 << (k & 63))) for k in range(n)], float)


def count_ngrams(labelled: DataFrame) -> DataFrame:
    """``owner``, ``gram`` and ``n`` for rows of ``owner``, a language's number, and ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[np.ndarray]] = {}
        size = 0

        def summed() -> Iterator[pa.RecordBatch]:
            for owner, arrays in waiting.items():
                grams, n = np.unique(np.concatenate(arrays), return_counts=True)
                columns = [pa.array(np.full(len(grams), owner, np.int32)), pa.array(grams.view(np.int64)), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, names=["owner", "gram", "n"])
            waiting.clear()

        for batch in batches:
            for owner, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = ngrams(text.as_py())
                waiting.setdefault(owner, []).append(found)
                size += len(found)
                if size >= CHUNK:
                    yield from summed()
                    size = 0
        yield from summed()

    rows = labelled.mapInArrow(count, "owner int, gram long, n long")
    return rows.groupBy("owner", "gram").agg(F.sum("n").alias("n"))


def learn_filters(docs: DataFrame, label: str = "lang") -> LanguageFilters:
    """Filters for the languages named in ``label``, from all rows that have a label and a text.

    The filters' size depends on the number of languages only: each knows ``KNOWN`` n-grams
    at most, by arithmetic. Without a labelled row there are no languages.
    """
    labelled = docs.where(F.col(label).isNotNull() & F.col("text").isNotNull()).select(F.col(label).alias("label"), "text")
    sizes = labelled.groupBy("label").count().collect()
    languages = [r["label"] for r in sorted(sizes, key=lambda r: (-r["count"], r["label"]))]
    if not languages:
        return LanguageFilters([], np.zeros((1, 1), np.uint64), np.zeros(0))
    owner = F.array_position(F.lit(languages), F.col("label")).cast("int") - 1
    counts = durable(count_ngrams(labelled.select(owner.alias("owner"), "text")))
    totals = F.broadcast(counts.groupBy("owner").agg(F.sum("n").alias("total")))
    share = F.col("n") / F.col("total")
    known = (
        counts.join(totals, "owner").where(F.col("n") * KNOWN >= F.col("total"))
        .withColumn("share", share).withColumn("best", F.max("share").over(Window.partitionBy("gram")))
        .where(F.col("share") * RARER >= F.col("best")).select("owner", "gram").toArrow()
    )
    grams = known.column("gram").to_numpy().view(np.uint64)
    return LanguageFilters.build(languages, known.column("owner").to_numpy().astype(np.int64), grams)


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predict_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for every row, from its whole text.

    A null text, or one without a letter, is ``und`` with a score of 0, and so is every text
    if no language was learned. A very long text takes some 50 bytes of memory for each of
    its characters. Repeated rows are judged each; other columns are not read.
    """
    rows = docs.select("doc_id", text_or_empty().alias("text"), has_letter(F.col("text")).alias("readable"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            judged = [
                filters.judge(text.as_py()) if readable else (UNKNOWN, 0.0)
                for text, readable in zip(batch.column(1), batch.column(2).to_pylist(), strict=True)
            ]
            columns = [batch.column(0), pa.array([x for x, _ in judged], pa.string()), pa.array([x for _, x in judged], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang_pred", "score"])

    return rows.mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")
