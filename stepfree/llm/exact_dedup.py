"""Exact duplicates by merging sorted runs of digests in a tree.

Every scan task starts a run: the digests of its texts, sorted, each with the best
document that has it. In each round the runs of ``FAN_IN`` neighbours are exchanged by
digest and merged; of equal digests the better document is retained. After
log(runs) rounds one run, spread over all tasks by digest, names the document that stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepfree.llm.common import SPACES, attach_groups, durable, text_or_empty

#: Runs merged into one in each round.
FAN_IN = 16


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, text length and the SHA-256 of the text without white space, with the run it belongs to."""
    text = text_or_empty()
    return (
        docs.select("doc_id", F.length(text).alias("n_chars"), F.regexp_replace(text, SPACES, "").alias("bare"))
        .select(
            "doc_id", "n_chars", F.unhex(F.sha2("bare", 256)).alias("sha"), F.crc32("bare").alias("crc"),
            F.spark_partition_id().alias("run"),
        )
    )


def merge_runs(digests: DataFrame) -> DataFrame:
    """One row per distinct text: ``sha``, ``keep_id`` and ``group_size``.

    Digests are equal only if a second checksum of the same text agrees, at every level;
    two texts that share a SHA-256 but not the checksum stop the job.
    """
    best = F.min(F.struct((-F.col("n_chars")).alias("shortness"), "doc_id")).alias("best")
    runs = digests.groupBy("run", "sha").agg(best, F.count("*").alias("rows"), F.min("crc").alias("low"), F.max("crc").alias("high"))
    width = (digests.agg(F.max("run")).first()[0] or 0) + 1
    while width > 1:
        runs = (
            runs.withColumn("run", F.expr(f"cast(run div {FAN_IN} as int)"))
            .groupBy("run", "sha")
            .agg(F.min("best").alias("best"), F.sum("rows").alias("rows"), F.min("low").alias("low"), F.max("high").alias("high"))
        )
        width = -(-width // FAN_IN)
    verified = F.when(F.col("low") == F.col("high"), F.col("best.doc_id")).otherwise(
        F.raise_error(F.lit("texts with equal SHA-256 but different checksums"))
    )
    return runs.select("sha", verified.alias("keep_id"), F.col("rows").alias("group_size"))


def find_exact_copies(docs: DataFrame) -> DataFrame:
    """Say for every row which document stays for its text.

    Texts are equal if they are so without white space; a null text counts as empty. The
    longest original text stays, then the smallest ``doc_id``. Returns ``doc_id``, ``keep_id``,
    ``group_size`` in rows, ``kept`` and ``text_sha256``. Rows that repeat a ``doc_id`` count as
    copies; the repeats of the document that stays are all marked kept, as they have one
    name (``drop_exact_copies`` leaves one). An empty table gives no rows.
    """
    digests = durable(text_digests(docs))
    groups = durable(merge_runs(digests))
    return attach_groups(digests.select("doc_id", "sha"), groups, "sha", "group_size").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents without exact copies, one row for each that stays, all columns."""
    kept = merge_runs(durable(text_digests(docs))).select(F.col("keep_id").alias("doc_id"))
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
