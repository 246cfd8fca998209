"""The corpus operators against plain Python on small rows; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stepfree.llm import encoding, exact_dedup, html_text, jaccard_join, mixing, quality, quoting, repeats, sharding, url_filter

COLUMNS = "doc_id long, text string, source string, kept string, lang string"
WORDS = [f"w{k}" for k in range(400)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [" ".join(rng.choices(WORDS, k=rng.randint(30, 300))) for _ in range(40)]
    near = []
    for text in base[:20]:
        words = text.split()
        words[rng.randrange(len(words))] = "changed"
        near.append(" ".join(words))
    odd = [None, "", " \t\n", "one", "one two", "ÄÖ ß é 漢字", base[0], base[0] + "\n", "a\n\na\na", "x " * 3000]
    shared = " ".join(rng.choices(WORDS, k=150))
    return base + near + odd + [f"{b[:50]} {shared} {b[50:90]}" for b in base[:6]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Columns named like results are among the input."""
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "mine", "en") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def test_counts_for_quality(docs, texts):
    for row in quality.text_statistics(docs).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        grams = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        seen = Counter(grams)
        repeated = {k + d for k, g in enumerate(grams) if seen[g] > 1 for d in range(5)}
        lines = [x for x in text.split("\n") if x.strip()]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))


def test_rules_find_noise(spark, empty):
    rng = random.Random(1)
    clean = [(i, " ".join(rng.choices(WORDS, k=80))) for i in range(90)]
    noise = [(100 + i, " ".join(w + "%$#" for w in rng.choices(WORDS, k=80))) for i in range(10)]
    judged = quality.judge_quality(spark.createDataFrame(clean + noise, "doc_id long, text string"))
    assert {r.doc_id for r in judged.where("kept").collect()} == set(range(90))
    assert quality.judge_quality(empty).count() == 0


def test_exact_copies(docs, texts, empty):
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    for row in exact_dedup.find_exact_copies(docs).collect():
        bare = re.sub(r"[\x20\x09-\x0D]", "", texts[row.doc_id] or "")
        assert (row.keep_id, row.group_size, row.text_sha256) == (
            min(groups[bare])[1], len(groups[bare]), hashlib.sha256(bare.encode()).hexdigest())
    assert exact_dedup.drop_exact_copies(docs.union(docs)).count() == len(groups)
    assert exact_dedup.find_exact_copies(empty).count() == 0


def test_shards_match_the_mixture(docs, texts, empty):
    rows = sharding.assign_shards(docs, 4).join(docs.select("doc_id", "source"), "doc_id").collect()
    for shard in range(4):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    for _, shards in {s: Counter(r.shard for r in rows if r.source == s) for s in {r.source for r in rows}}.items():
        assert max(shards.values()) - min(shards[k] for k in range(4)) <= 2
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == len(texts) and max(sizes.values()) - min(sizes.values()) <= 1
    assert sharding.assign_shards(empty, 4).count() == 0


def test_mixture_moves_shortages_to_siblings(spark, empty):
    rows = [(i, "a b c d e", d, "en", s) for i, (d, s) in enumerate([("x", "1")] * 10 + [("x", "2")] * 200 + [("y", "3")] * 300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string, lang string, source string")
    mixed = mixing.mix_documents(docs, {("x",): 0.5, ("y",): 0.5}, size=0.5, max_epochs=2)
    got = {r.source: r.t for r in mixed.groupBy("source").agg(F.sum(F.col("n_tokens") * F.col("n_epochs")).alias("t")).collect()}
    # of 1,275 tokens x gets half; source 1 has 100 at most in two epochs, source 2 takes over the rest
    assert got["1"] == 100 and abs(got["2"] - 537.5) <= 5 and abs(got["3"] - 637.5) <= 5
    assert mixing.mix_documents(empty.withColumn("domain", F.lit("x")), {}).count() == 0


def test_mixture_fills_up_beside_left_out_sources(spark):
    rows = [(i, "a b c d e", d, "en", s) for i, (d, s) in enumerate([("x", "1")] * 10 + [("x", "2")] * 90 + [("y", "3")] * 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string, lang string, source string")
    mixed = mixing.mix_documents(docs, {("x", "en", "2"): 0}, size=0.5, max_epochs=2)
    got = {r.source: r.t for r in mixed.groupBy("source").agg(F.sum(F.col("n_tokens") * F.col("n_epochs")).alias("t")).collect()}
    # x can use 100 of its half of 500 tokens, y takes over the rest
    assert got == {"1": 100, "3": 400}


def test_mixed_corpus_holds_the_target_weights(spark):
    sources = ["src0"] * 70 + ["src1"] * 20 + ["src5"] * 10
    rows = [(i, f"{i} b c d e", s, "mine", "en") for i, s in enumerate(sources * 10)]
    docs = spark.createDataFrame(rows, COLUMNS).withColumn("n_epochs", F.lit(9))
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    got = Counter(r.source for r in mixed.collect())
    # of 1,000 texts of like size, web, books and reference get 50, 30 and 20 %
    assert mixed.columns == docs.columns and all(abs(got[s] - n) <= 1 for s, n in (("src0", 500), ("src1", 300), ("src5", 200)))


@pytest.mark.parametrize(("size", "least"), [(3, 90), (5, 80)])
def test_similar_texts(docs, texts, empty, size, least):
    sets = {}
    for i, text in enumerate(texts):
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.link_similar(docs, size, (least, 100)).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    assert jaccard_join.link_similar(empty).count() == 0


@pytest.mark.parametrize("crowd", [1, repeats.CROWD])
def test_repeated_passages(docs, texts, empty, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[k : k + 400] for d in data for k in range(len(d) - 399))
    for row in repeats.remove_repeats(docs).collect():
        raw = data[row.doc_id]
        gone = {k + d for k in range(len(raw) - 399) if seen[raw[k : k + 400]] > 1 for d in range(400)}
        assert bytes(row.kept) == bytes(b for k, b in enumerate(raw) if k not in gone)
        assert (row.n_bytes, row.n_removed) == (len(raw), len(gone))
    assert repeats.remove_repeats(empty).count() == 0


def test_token_ids_round_trip(docs, texts, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, json = Tokenizer.from_file(path), encoding.read_tokenizer(path)
    encoded = encoding.encode_texts(docs, json)
    for row in encoding.decode_ids(encoded.withColumn("n", F.size("ids")), json).collect():
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert (row.n, row.text) == (len(ids), tokenizer.decode(ids, skip_special_tokens=False))
    assert encoding.encode_texts(empty, json).count() == 0


def test_urls(spark):
    rules = [url_filter.Rule("net", "/", "block"), url_filter.Rule("example.net", "/en/", "allow")]
    good = [(k, f"https://example.net/en/story-{k}") for k in range(60)]
    bad = [(100 + k, f"http://win{k}.casino.net/bet?{k}") for k in range(60)]
    open_ones = [(200, "HTTP://A.Example.ORG/en/story-7#x"), (201, "http://win.casino.org/bet?3"), (202, None), (203, "no address"), (204, "http://x.net?q")]
    rows = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(good + bad + open_ones, "page_id long, url string"), rules).collect()}
    assert (rows[5].rule, rows[5].verdict, rows[105].rule, rows[105].verdict) == ("example.net/en/", "allow", "net/", "block")
    assert (rows[200].host, rows[200].path, rows[200].rule, rows[200].verdict) == ("a.example.org", "/en/story-7", None, "allow")
    assert rows[201].verdict == "block" and rows[204].rule is None
    assert all((rows[k].host, rows[k].path) == ("", "") for k in (202, 203))


def test_page_text(spark):
    page = (
        "<head><title>T</title></head><nav><a href=/>Home</a></nav><div class=ad>Buy now.</div><article><h1>A &amp; B</h1>"
        "<p>First  <b>bold\n words<p>Short.<script>var a='<p>x</p>'</script></article><div id=comments><p>I like it a lot.</p></div>"
    )
    rows = spark.createDataFrame([(1, "u", page, "t"), (2, None, None, "t"), (3, "u", "", "t")], "page_id long, url string, html string, text string")
    got = {r.page_id: (r.text, r.n_chars) for r in html_text.extract_text(rows).collect()}
    assert got == {1: ("A & B\nFirst bold words\nShort.", 29), 2: ("", 0), 3: ("", 0)}


ARTICLE = "<h1>On rivers</h1><p>Rivers carry water from the hills down to the sea, and silt with it.</p><p>In spring they rise and flood the low meadows on both banks.</p>"
MENU = "<ul class=menu><li><a href=/>Home</a><li><a href=/a>About us</a></ul>"


@pytest.mark.parametrize("page", [
    '<div class="site no-sidebar">{menu}<article>{article}</article></div>',
    '{menu}<article class="post comments-open">{article}</article>',
    '{menu}<main class="header-fixed">{article}</main>',
    '{menu}<div id=header-wrap><main>{article}</main></div><footer>All rights reserved</footer>',
    '<form action="/page.aspx">{menu}<article>{article}</article></form>',
    '<article>{article}</article><section id="responses"><p>What a fine text about rivers, I read all of it with joy.</p></section>',
    '<article>{article}</article><div class="comment-list"><article class=comment><p>I do not agree, rivers are just wet roads for boats.</p></article></div>',
    '<article>{article}</article><form><h3>Write to us</h3><p>Leave your name and your address, we answer within two days.</p></form>',
])
def test_articles_in_other_page_frames(page):
    """None of these frames is in the training table; the pages are made up."""
    text = html_text.main_text("<body>" + page.format(menu=MENU, article=ARTICLE) + "</body>", html_text.default_tree())
    assert text == re.sub("(<[^>]*>)+", "\n", ARTICLE).strip()


@pytest.mark.parametrize("head", ["<head>", "<head id=header>"])
def test_page_text_after_an_open_head(head):
    page = f"<html>{head}<title>T</title><meta charset=utf-8><style>p {{}}</style><body><article><h1>A</h1><p>First bold words.</p></article>"
    assert html_text.main_text(page, html_text.default_tree()) == "A\nFirst bold words."


def test_replies_lose_their_quotations(spark):
    rows = [
        (1, 0, "a", "Hello there\nHow are you"), (1, 1, "b", "> how  are you\nFine"), (1, 2, "a", ">> How are you\n> Fine\nGood"),
        (1, 3, "c", "Something else"), (1, 4, "b", "> Hello there\nHi"), (2, 0, "a", None), (2, None, "a", "> Fine"),
    ]
    got = quoting.unquote(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {(r.conv_id, r.turn, r.thread, r.reply_to, r.depth, r.text) for r in got} == {
        (1, 0, 0, None, 0, "Hello there\nHow are you"), (1, 1, 0, 0, 1, "Fine"), (1, 2, 0, 1, 2, "Good"),
        (1, 3, 3, None, 0, "Something else"), (1, 4, 0, 0, 1, "Hi"), (2, 0, 0, None, 0, ""), (2, None, None, None, 0, "> Fine"),
    }


def test_replies_that_keep_older_quotations_only(spark):
    rows = [  # made-up messages
        (1, 0, "a", "One\nTwo"), (1, 1, "b", "> One\n> Two\nThree"), (1, 2, "c", ">> One\nFour"),
        (1, 3, "d", "> One\n> Two\nFive"), (1, 4, "a", ">> One\n>> Two\n> Three\nSix"),
    ]
    got = quoting.unquote(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {(r.turn, r.thread, r.reply_to, r.depth, r.text) for r in got} == {
        (0, 0, None, 0, "One\nTwo"), (1, 0, 0, 1, "Three"), (2, 0, 1, 2, "Four"), (3, 0, 0, 1, "Five"), (4, 0, 1, 2, "Six"),
    }


def test_marked_lines_that_no_message_had_stay(spark):
    prompt, block = ">>> 1 + 1\n2", "> A proverb\n>\n> in two parts\nTrue?"
    rows = [  # made-up messages
        (1, 0, "a", prompt), (1, 1, "b", block), (1, 2, "a", "<b\n>\nx"), (1, 3, "b", "> True?\n>\n>> A proverb\n\nYes\n> Elsewhere"),
    ]
    got = quoting.unquote(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r.turn: r.text for r in got} == {0: prompt, 1: block, 2: "<b\n>\nx", 3: "Yes\n> Elsewhere"}
