"""From collected documents to a training set of token ids, in five stages.

Each stage reads what the one before it kept. All stages but the last return whole
documents with the columns they came with. The mixture repeats documents of sources that
are short, and each repeat is encoded as a row of its own.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfree.llm import encoding, exact_dedup, jaccard_join, mixing, quality
from stepfree.llm.common import read_table
from stepfree.llm.queries import MIXTURE, with_domain
from stepfree.session import checkpoint_root


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    kept = quality.judge_quality(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document for each text."""
    return exact_dedup.drop_exact_copies(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return jaccard_join.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as they are read to meet the target weights, one row for each time."""
    chosen = mixing.mix_documents(with_domain(docs), MIXTURE)
    times = chosen.select("doc_id", F.explode(F.array_repeat(F.lit(0), F.col("n_epochs")))).select("doc_id")
    return docs.join(times, "doc_id").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document; the tokenizer lies in ``TOKENIZER_DIR``."""
    tokenizer = encoding.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return encoding.encode_texts(docs, tokenizer).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality_rules", keep_good_texts),
    ("exact_copies", drop_copies),
    ("similar_texts", drop_similar),
    ("source_mixture", mix_sources),
    ("token_ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written to the shared folder and read again."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
