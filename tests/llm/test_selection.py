"""Languages, filter audits and target samples against plain Python; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from itertools import permutations
from zlib import crc32

import numpy as np
import pytest

from stepfree.llm import filter_audit, language_filters, resampling

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "re"], "bb": ["sch", "ung", "ein", "ich", "ver"], "cc": ["ción", "os", "ado", "que", "ña"]}
COLUMNS = "doc_id long, text string, lang string, score double, failed string, part string"


def sentence(rng: random.Random, lang: str, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def labelled(spark):
    """Columns named like results are among the input, and a few labels are missing."""
    rng = random.Random(3)
    rows = [(i, sentence(rng, lang := rng.choice("aaa bbb cc".split())[:2], rng.randint(1, 80)), lang if i % 9 else None) for i in range(600)]
    return spark.createDataFrame([(*row, 0.5, "x", "y") for row in rows], COLUMNS).repartition(4).cache()


def test_languages_of_unseen_texts(spark, labelled):
    rng = random.Random(4)
    filters = language_filters.learn_filters(labelled)
    assert sorted(filters.languages) == ["aa", "bb", "cc"]
    unseen = [(i, sentence(rng, "aa bb cc".split()[i % 3], 12)) for i in range(300)]
    odd = [(300, None), (301, ""), (302, " 12 ½ -- "), (303, "漢字"), (304, "lo"), (305, "KALO " * 50_000), (None, "kalo mitu")]
    docs = spark.createDataFrame(unseen + odd + unseen[:3], "doc_id long, text string")
    found = {r.doc_id: r for r in language_filters.predict_languages(docs, filters).collect()}
    assert sum(found[i].lang_pred == "aa bb cc".split()[i % 3] for i in range(300)) >= 297
    assert [found[i].lang_pred for i in (300, 301, 302)] == ["und"] * 3
    assert found[303].lang_pred == filters.languages[0] and found[303].score == 0
    assert found[305].lang_pred == found[None].lang_pred == "aa"
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language_filters.predict_languages(docs, filters).count() == docs.count()


def test_filters_hold_every_known_ngram():
    """Against one plain set for each of 70 languages: nothing known is missed, little else is found."""
    rng = np.random.default_rng(1)
    known = [set(rng.integers(0, 2**63, 200).tolist()) for _ in range(70)]
    owner = np.repeat(np.arange(70), [len(k) for k in known])
    filters = language_filters.LanguageFilters.build(
        [f"l{k}" for k in range(70)], owner, np.array([g for k in known for g in k], np.uint64)
    )
    others = rng.integers(0, 2**63, 2000).astype(np.uint64)
    for grams, share in [(np.array(list(known[68]), np.uint64), 1.0), (others, filters.chance[68])]:
        masks = np.full((len(grams), 2), ~np.uint64(0))
        for slots in language_filters._slots(grams, len(filters.masks)):
            masks &= filters.masks[slots]
        assert abs(language_filters._bits(masks, 70)[68] / len(grams) - share) < 0.01


def test_no_language_without_labels(spark, labelled):
    filters = language_filters.learn_filters(labelled.where("lang is null"))
    assert {r.lang_pred for r in language_filters.predict_languages(labelled, filters).collect()} == {"und"}
    assert language_filters.predict_languages(labelled.limit(0), filters).count() == 0


def expected_audit(rows, labels, conditions):
    """Counts of every order, by applying the filters one after another to lists."""
    first = {}
    for doc_id, text, _ in rows:
        first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    fails = {i: {n for n, c in conditions.items() if c(t or "")} | ({"E"} if i > first[t or ""] else set()) for i, t, _ in rows}
    out = {}
    for part in {lang or "" for *_, lang in rows}:
        ids = [i for i, _, lang in rows if (lang or "") == part]
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = ids
            for step, name in enumerate(order, 1):
                removed = [i for i in left if name in fails[i]]
                left = [i for i in left if name not in fails[i]]
                failing = [i for i in ids if name in fails[i]]
                shapley[name] += len(removed)
                out[part, "".join(order), step] = [
                    len(left), len(removed), len(failing) - len(removed), sum(fails[i] == {name} for i in failing),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in removed), sum(labels.get(i, (0, 0))[1] == 1 for i in removed),
                ]
        for (p, order, step), counts in out.items():
            if p == part:
                counts.append(shapley[order[step - 1]])
    return out


def test_audit_equals_filters_applied_in_turn(spark):
    rng = random.Random(8)
    words = [f"w{k}" for k in range(500)]
    texts = [" ".join(rng.choices(words[: rng.choice([60, 500])], k=rng.choice([20, 150, 250, 400]))) for _ in range(80)]
    texts = [t.upper() if rng.random() < 0.2 else t + " #" if rng.random() < 0.2 else t for t in texts]
    texts += texts[:20] + [None, "", "", " \t"]
    rows = [(i * 7 % 1009, t, rng.choice(["en", "de", None, ""])) for i, t in enumerate(texts)]
    labels = {i: (rng.randint(0, 1), rng.choice([0, 1, None])) for i, *_ in rows if rng.random() < 0.6}
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t)
    conditions = {
        "A": lambda t: len(split(t)) < 200,
        "B": lambda t: 100 * len(set(split(t))) < 50 * len(split(t)),
        "C": lambda t: 100 * len(re.findall("[A-Z]", t)) > 3 * len(t),
        "D": lambda t: bool(re.search(r"[#$%&*|]", t)),
    }
    docs = spark.createDataFrame([(*row, 0.0, "x", "y") for row in rows], COLUMNS)
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()], "doc_id long, quality int, toxic int")
    got = filter_audit.audit_filters(docs, marks, filter_audit.failure_tables(docs)).collect()
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in got} == expected_audit(rows, labels, conditions)
    assert len(got) == 3 * 600
    assert filter_audit.audit_filters(docs.limit(0), marks, filter_audit.failure_tables(docs.limit(0))).count() == 0


def test_audit_of_rows_without_id(spark):
    docs = spark.createDataFrame([(None, "short", "en"), (1, "short", "en"), (1, "short", "en")], "doc_id long, text string, lang string")
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    got = filter_audit.audit_filters(docs, marks, filter_audit.failure_tables(docs)).where("filter_order = 'ABCDE' and step = 1").first()
    assert (got.kept, got.removed, got.unique_fails, got.shapley) == (0, 3, 3, 360)


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode())
    return words, [crc32(f.encode()) % 10000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def test_sample_equals_the_formula(spark, monkeypatch):
    monkeypatch.setattr(resampling, "PIECE", 64)
    rng = random.Random(6)
    words = [f"W{k}é" if k % 5 == 0 else f"w{k}" for k in range(300)]
    texts = [rng.choice([" ", "-", ", "]).join(rng.choices(words[: rng.choice([50, 300])], k=rng.randint(1, 90))) for _ in range(150)]
    texts += texts[:30] + [None, "", "... ", "x" * 5000, "漢字 ÀB"]
    target = [" ".join(rng.choices(words[:50], k=40)) for _ in range(20)] + [None]
    corpus, wanted = Counter(), Counter()
    for counts, rows in ((corpus, texts), (wanted, target)):
        for text in rows:
            counts.update(features(text)[1])
    s, t = sum(corpus.values()), sum(wanted.values())
    expected, drawn = {}, []
    for i, text in enumerate(texts):
        found, buckets = features(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 10000) / ((corpus[b] + 1) * (t + 10000)))) for b in buckets]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected[i] = [len(buckets), weight, score, None]
        if len(found) >= 20:
            drawn.append((-score, i))
    for rank, (_, i) in enumerate(sorted(drawn)[: 25 * len(drawn) // 100], 1):
        expected[i][3] = rank
    docs = spark.createDataFrame([(i, x, "en", 0.5, "x", "y") for i, x in enumerate(texts)], COLUMNS).repartition(3)
    got = resampling.resample(docs, spark.createDataFrame([(x,) for x in target], "text string"))
    assert {r.doc_id: list(r[1:]) for r in got.collect()} == expected


def test_sample_of_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a " * 30), (1, "a " * 30), (1, "a " * 30), (2, None)], "doc_id long, text string")
    nothing = spark.createDataFrame([], "text string")
    got = resampling.resample(docs, nothing, percent=100).collect()
    assert sorted(r["rank"] or 0 for r in got) == [0, 1, 2, 3]
    assert resampling.resample(docs.limit(0), docs).count() == 0
