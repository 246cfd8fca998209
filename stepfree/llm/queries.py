"""The corpus operators with production settings, each over its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfree.llm import (
    encoding,
    exact_dedup,
    filter_audit,
    html_text,
    jaccard_join,
    language_filters,
    mixing,
    quality,
    repeats,
    resampling,
    sharding,
    url_filter,
)
from stepfree.llm.common import read_table, text_or_empty

#: The domain each source is filed under; any other source belongs to the web.
DOMAINS = {
    "books": ("src1", "src2", "src3", "src4"),
    "reference": ("src5", "src6", "src7", "src8", "src9"),
}

#: Target weights among siblings of the domain, language and source tree.
MIXTURE = {
    ("web",): 0.5,
    ("books",): 0.3,
    ("reference",): 0.2,
    ("web", "en"): 0.6,
    ("web", "de"): 0.15,
    ("web", "fr"): 0.15,
    ("web", "es"): 0.1,
    ("web", "en", "src0"): 4.0,
}

N_SHARDS = 8

URL_RULES = (
    url_filter.Rule("net", "/", "block"),
    url_filter.Rule("example.net", "/en/", "allow"),
    url_filter.Rule("example.com", "/de/", "block"),
    url_filter.Rule("org", "/fr/", "allow"),
)


def with_domain(docs: DataFrame) -> DataFrame:
    """Documents with the domain of their source, in place of any column of that name."""
    domain = F.lit("web")
    for name, sources in DOMAINS.items():
        domain = F.when(F.col("source").isin(*sources), name).otherwise(domain)
    return docs.withColumn("domain", domain)


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document is read to meet the target weights, four times at most."""
    return mixing.mix_documents(with_domain(read_table(spark, data_dir, "documents")), MIXTURE)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, votes and verdict for every document."""
    return quality.judge_quality(read_table(spark, data_dir, "documents"))


def corpus_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in eight shards that mix all sources alike."""
    text = text_or_empty()
    size = (F.octet_length(text) + 1).cast("long").alias("size")
    docs = read_table(spark, data_dir, "documents")
    placed = sharding.assign_shards(docs, N_SHARDS, carry=[size, F.crc32(text).alias("text_crc32")])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which one stays for its text."""
    return exact_dedup.find_exact_copies(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every page, whether its address is allowed, and by which rule."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every whole text as tokens and back, as digests; the tokenizer lies in ``TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokenizer = encoding.read_tokenizer(os.path.join(folder, "word_bpe_49k.json"))
    return encoding.round_trip_digests(read_table(spark, data_dir, "documents"), tokenizer)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(read_table(spark, data_dir, "pages"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the group it belongs to by sharing 90 % of its three-word shingles."""
    return jaccard_join.link_similar(read_table(spark, data_dir, "documents"), size=3, least=(90, 100))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without passages of 400 bytes that occur elsewhere, as a digest."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four in five of the labelled ones.

    ``held_out`` marks the documents that nothing was learned from.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    filters = language_filters.learn_filters(docs.where(~held_out))
    return language_filters.predict_languages(docs, filters).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove in each language, in every order of application."""
    docs = read_table(spark, data_dir, "documents")
    tables = filter_audit.failure_tables(docs)
    return filter_audit.audit_filters(docs, read_table(spark, data_dir, "labels"), tables)


def target_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark texts."""
    return resampling.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
