"""Judge web addresses: by rules for hosts and paths, and where none fits by their letters.

Addresses that a rule allows or blocks train two character models. Any other address
belongs to the side whose model finds it likelier, per character.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepfree.llm.common import durable

#: Symbols the models tell apart: letters, any digit as 0, these marks, and all else as one.
SYMBOLS = "\0abcdefghijklmnopqrstuvwxyz0/.-_?=&%:#~+"
#: Characters of context that the longest model order sees.
CONTEXT = 3
#: Weight of the next shorter context, in characters seen.
SMOOTHING = 2.0
#: One labelled address in so many is kept out of the counts and sets the threshold.
HELD_OUT = 5

_N = len(SYMBOLS) + 1
_CODES = bytes(SYMBOLS.index(c) if (c := chr(b).lower()) in SYMBOLS[1:] else SYMBOLS.index("0") if 48 <= b < 58 else _N - 1 for b in range(256))


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, on paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty for null or without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of name and verdict; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def _grams(urls: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A number for each character with the ``CONTEXT`` before it, and where each address starts."""
    coded = [x.as_py().encode().translate(_CODES) for x in urls]
    flat = np.frombuffer(b"".join(b"\0" * CONTEXT + x for x in coded) + b"\0" * CONTEXT, np.uint8).astype(np.int64)
    n = len(flat) - CONTEXT
    grams = sum(flat[k : k + n] * _N ** (CONTEXT - k) for k in range(CONTEXT + 1))
    starts = np.cumsum([0, *(len(x) + CONTEXT for x in coded)])
    real = np.concatenate([np.arange(a, b - CONTEXT) for a, b in zip(starts, starts[1:], strict=False)] or [np.array([], np.int64)])
    return grams[real], np.array([len(x) for x in coded], np.int64)


def count_grams(labelled: DataFrame) -> DataFrame:
    """How often each symbol follows each context, for allowed and for blocked addresses."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, _N ** (CONTEXT + 1)), np.int64)
        for batch in batches:
            allowed = np.array(batch.column(1).to_pylist(), bool)
            grams, lengths = _grams(batch.column(0))
            side = np.repeat(allowed, lengths)
            for k in (0, 1):
                np.add.at(totals[k], grams[side == k], 1)
        for k in (0, 1):
            seen = np.flatnonzero(totals[k])
            columns = [pa.array(np.full(len(seen), bool(k))), pa.array(seen), pa.array(totals[k][seen])]
            yield pa.RecordBatch.from_arrays(columns, names=["allowed", "gram", "n"])

    counts = labelled.select("url", "allowed").mapInArrow(count, "allowed boolean, gram long, n long")
    return counts.groupBy("allowed", "gram").agg(F.sum("n").alias("n"))


def likelihood_ratios(counts: DataFrame) -> np.ndarray:
    """For every context and symbol, the log of how much likelier it is in allowed addresses.

    Each order smooths the next shorter one. The table has ``len(SYMBOLS) + 1`` to the power
    ``CONTEXT + 1`` entries, some 3 million, whatever the number of addresses; no more rows
    than twice that come to the driver.
    """
    logs = np.zeros((2, _N ** (CONTEXT + 1)))
    table = counts.toArrow()
    for k in (0, 1):
        mine = table.filter(pc.equal(table["allowed"], bool(k)))
        seen = np.zeros(_N ** (CONTEXT + 1))
        seen[mine["gram"].to_numpy()] = mine["n"].to_numpy()
        chance = np.full(_N, 1 / _N)
        for order in range(CONTEXT + 1):
            own = seen.reshape(-1, _N ** (order + 1)).sum(axis=0).reshape(-1, _N)
            shorter = np.tile(chance.reshape(-1, _N), (own.shape[0] // max(1, chance.size // _N), 1))
            chance = (own + SMOOTHING * shorter) / (own.sum(axis=1, keepdims=True) + SMOOTHING)
        logs[k] = np.log(chance).ravel()
    return (logs[1] - logs[0]).astype(np.float32)


def score_urls(rows: DataFrame, ratios: np.ndarray) -> DataFrame:
    """Add ``score``: the mean log ratio per character of ``url``; 0 for an empty one."""
    shared = rows.sparkSession.sparkContext.broadcast(ratios)

    @F.pandas_udf("double")
    def score(urls: pd.Series) -> pd.Series:
        grams, lengths = _grams(pa.array(urls))
        sums = np.concatenate([[0.0], np.cumsum(shared.value[grams], dtype=np.float64)])
        ends = np.cumsum(lengths)
        return pd.Series((sums[ends] - sums[ends - lengths]) / np.maximum(lengths, 1))

    return rows.withColumn("score", score(F.coalesce("url", F.lit(""))))


def best_threshold(scored: DataFrame) -> float:
    """The score that parts allowed from blocked addresses with the fewest errors on either side.

    Scores are counted in steps of 0.01 between -10 and 10 first. Without addresses of both
    kinds it is 0.
    """
    step = F.round(F.greatest(F.lit(-10.0), F.least(F.lit(10.0), "score")) * 100).cast("int")
    counts = scored.groupBy(step.alias("step")).agg(
        F.count_if("allowed").alias("good"), F.count_if(~F.col("allowed")).alias("bad")
    ).orderBy("step").collect()
    good, bad = sum(r["good"] for r in counts), sum(r["bad"] for r in counts)
    if not good or not bad:
        return 0.0
    best, at, lost, stopped = -1.0, 0.0, 0, 0
    for row, following in zip(counts, [*counts[1:], None], strict=True):
        lost, stopped = lost + row["good"], stopped + row["bad"]
        balance = (good - lost) / good + stopped / bad
        if balance > best:
            best, at = balance, (row["step"] + (following["step"] if following else row["step"] + 2)) / 200
    return at


def judge_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``page_id``, ``host``, ``path``, the ``rule`` that fits or null, ``verdict`` and ``score``.

    Where no rule fits, the verdict is ``allow`` if the score reaches the threshold learnt from
    held-out addresses, else ``block``. A null url counts as empty and scores 0. Without
    addresses that rules allow and block, all scores are 0 and such addresses are allowed.
    """
    host, path = split_url(F.col("url"))
    rows = durable(
        pages.select("page_id", "url", host.alias("host"), path.alias("path"))
        .select("*", matching_rule(F.col("host"), F.col("path"), rules).alias("found"))
    )
    labelled = rows.where("found is not null").select("url", (F.col("found.verdict") == "allow").alias("allowed"))
    held_out = F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) == 0
    ratios = likelihood_ratios(count_grams(labelled.where(~held_out)))
    threshold = best_threshold(score_urls(labelled.where(held_out), ratios))
    by_letters = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return score_urls(rows, ratios).select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", by_letters).alias("verdict"), "score",
    )
