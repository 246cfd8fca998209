"""Text quality by weak supervision: rules vote, their agreement weighs the votes.

No single rule decides. Each rule votes good, bad or abstains; expectation
maximisation estimates from the votes alone how often each rule is right, and the
posterior probability of good text replaces a demand that all rules pass.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepfree.llm.common import durable, let, text_or_empty, words

#: Words in a window that counts as repeated when it occurs twice.
WINDOW = 5

#: Before any votes are seen: the share of good texts, and how often good and bad votes are right.
FIRST_SHARE = 0.8
FIRST_GUESS = (0.85, 0.95)
#: Weight of the first guess against the votes cast.
PRIOR_VOTES = 4.0


def _repeated_words(tokens: Column) -> Column:
    """Words of the text inside a window that occurs twice or more in it."""

    def grams(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))

    def starts_of_repeats(by_hash: Column) -> Column:
        same = lambda i, j: F.coalesce(F.get(by_hash, i)["h"] == F.get(by_hash, j)["h"], F.lit(False))
        places = F.filter(F.sequence(F.lit(0), F.size(by_hash) - 1), lambda i: same(i, i + 1) | ((i > 0) & same(i, i - 1)))
        return F.sort_array(F.transform(places, lambda i: F.get(by_hash, i)["at"]))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, i: F.when(i == 0, WINDOW).otherwise(F.least(F.lit(WINDOW), s - F.get(starts, i - 1))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def count(g: Column) -> Column:
        by_hash = F.sort_array(F.transform(g, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(g)) == F.size(g), 0).otherwise(
            let(by_hash, lambda pairs: let(starts_of_repeats(pairs), covered))
        )

    hashes = F.transform(tokens, lambda w: F.xxhash64(w))
    return F.when(F.size(tokens) <= WINDOW, 0).otherwise(let(hashes, lambda h: let(grams(h), count)))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts that the rules judge, per row: ``doc_id`` and one column for each count.

    A null text counts as empty, and an empty text has zero everywhere. Other columns
    of the input are ignored, repeated rows are counted alike.
    """
    text = text_or_empty()

    def measure(tokens: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        return F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(tokens).cast("long").alias("n_repeat_words"),
            F.regexp_count(text, F.lit(r"[\p{Lu}!?]")).cast("long").alias("n_loud"),
        )

    return docs.select("doc_id", let(words(text), measure).alias("s")).select("doc_id", "s.*")


def base_failed() -> Column:
    """Too short to judge, or over a fifth of the words in repeated passages."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def default_rules() -> dict[str, Column]:
    """Votes on ``text_statistics``: 1 for good text, -1 for bad, 0 to abstain."""
    n = F.greatest(F.col("n_words"), F.lit(1))
    mean_length = F.col("word_chars") / n
    symbols, loud = F.col("n_symbols") / n, F.col("n_loud") / F.greatest(F.col("word_chars"), F.lit(1))
    lines, repeats = F.col("n_dup_lines"), F.col("n_repeat_words") / n
    return {
        "length": _vote(F.col("n_words") >= 20, F.col("n_words") < 10),
        "word_length": _vote(mean_length.between(3, 9), (mean_length < 2) | (mean_length > 14)),
        "symbols": _vote(symbols < 0.03, symbols > 0.15),
        "loudness": _vote(loud < 0.12, loud > 0.3),
        "lines": _vote(lines == 0, lines > 3),
        "repeats": _vote(repeats < 0.05, repeats > 0.2),
    }


def rule_accuracies(votes: DataFrame, rules: list[str], rounds: int = 30) -> tuple[float, dict[str, tuple[float, float]]]:
    """Estimate the share of good texts and how often each rule's votes are right.

    Expectation maximisation over all rows; for each rule, the result has the accuracy of
    its good and of its bad votes. Both start from ``FIRST_GUESS``, which also counts as
    ``PRIOR_VOTES`` times the votes cast, as votes alone cannot tell which side is the good one.
    Rows with equal votes are counted first: there are at most 3 ** len(rules) patterns,
    however many rows. An empty table leaves the first guess.
    """
    share, right = FIRST_SHARE, dict.fromkeys(rules, FIRST_GUESS)
    patterns = durable(votes.groupBy(*rules).agg(F.count("*").alias("n")).coalesce(1))
    n = F.col("n")
    for _ in range(rounds):
        good = posterior(share, right)
        sums = [F.sum(n).alias("all"), F.sum(n * good).alias("good")]
        for r in rules:
            for side, agrees in ((1, good), (-1, 1 - good)):
                cast = F.when(F.col(r) == side, n)
                sums += [F.sum(cast * agrees).alias(f"right {r} {side}"), F.sum(cast).alias(f"cast {r} {side}")]
        got = patterns.agg(*sums).first()
        if not got["all"]:
            break
        before = [share, *(x for pair in right.values() for x in pair)]
        share = min(0.99, max(0.5, got["good"] / got["all"]))
        right = {
            r: tuple(
                min(0.999, (got[f"right {r} {side}"] / cast + PRIOR_VOTES * guess) / (1 + PRIOR_VOTES))
                if (cast := got[f"cast {r} {side}"]) else guess
                for side, guess in ((1, FIRST_GUESS[0]), (-1, FIRST_GUESS[1]))
            )
            for r in rules
        }
        if max(abs(x - y) for x, y in zip(before, [share, *(x for pair in right.values() for x in pair)], strict=True)) < 1e-4:
            break
    return share, right


def posterior(share: float, right: Mapping[str, tuple[float, float]]) -> Column:
    """Probability that a text is good, given its votes.

    A vote tells as much as it moves the odds of good text away from those of any text.
    No rule counts as worse than a guess: a good vote never lowers the odds, a bad one never
    raises them.
    """
    odds = lambda p: math.log(p / (1 - p))
    score = F.lit(odds(share))
    for rule, (good, bad) in right.items():
        vote = F.col(rule)
        for_good, for_bad = max(0.0, odds(good) - odds(share)), min(0.0, odds(1 - bad) - odds(share))
        score = score + F.when(vote > 0, for_good).when(vote < 0, for_bad).otherwise(0.0)
    return 1 / (1 + F.exp(-score))


def judge_quality(docs: DataFrame, rules: Mapping[str, Column] | None = None, threshold: float = 0.5) -> DataFrame:
    """One row per document: its counts, votes, ``quality`` and ``kept``.

    ``quality`` is the posterior probability of good text; texts that fail
    ``base_failed`` or fall below ``threshold`` are not kept. Null and empty texts fail.
    """
    rules = dict(rules or default_rules())
    votes = durable(text_statistics(docs).select("*", *[v.alias(f"vote_{r}") for r, v in rules.items()]))
    share, right = rule_accuracies(votes, [f"vote_{r}" for r in rules])
    return (
        votes.withColumn("base_failed", base_failed())
        .withColumn("quality", posterior(share, right))
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))
    )
