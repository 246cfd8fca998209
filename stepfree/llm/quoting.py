"""Conversations without quotations: each reply is linked to the message it quotes."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stepfree.llm.common import SPACE_CHARS, SPACES, durable, text_or_empty
from stepfree.session import stored

#: Marks of quotation at the start of a line, one for each level.
_MARKS = r"^(?:[ \t]*>)+[ \t]?"


def _key(line: Column) -> Column:
    """Equal for lines that differ in case and white space only."""
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(line, SPACES, " "))))


def _level(line: Column) -> Column:
    """How many marks of quotation a line starts with."""
    return F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), "[^>]", ""))


def _words(line: Column) -> Column:
    return F.regexp_replace(line, _MARKS, "")


def quoted_lines(messages: DataFrame) -> DataFrame:
    """One row per line that has text: ``level`` of quotation, 0 for own words, and ``key``."""
    line = F.col("line")
    return (
        messages.select("conv_id", "turn", F.explode(F.split(text_or_empty(), "\n")).alias("line"))
        .select("conv_id", "turn", _level(line).alias("level"), _words(line).alias("words"))
        .where(F.col("words").rlike(r"[^\x20\x09-\x0D]"))
        .select("conv_id", "turn", "level", _key(F.col("words")).alias("key"))
    )


def find_originals(messages: DataFrame) -> DataFrame:
    """One row per message and distinct quoted line that an earlier message has: ``level``, ``key``, ``source`` and ``n``.

    A line quoted n times comes from the latest earlier message of the conversation that
    has it quoted n - 1 times, so a line quoted once is found among a message's own words.
    """
    lines = quoted_lines(messages).groupBy("conv_id", "turn", "level", "key").agg(F.count("*").alias("n"))
    original = F.struct(F.col("level").alias("depth"), F.lit(False).alias("quoted"))
    quotation = F.struct((F.col("level") - 1).alias("depth"), F.lit(True).alias("quoted"))
    roles = F.when(F.col("level") == 0, F.array(original)).otherwise(F.array(original, quotation))
    rows = lines.withColumn("turn", F.col("turn").cast("long")).select("*", F.inline(roles))
    earlier = Window.partitionBy("conv_id", "key", "depth").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    found = rows.withColumn("source", F.max(F.when(~F.col("quoted"), F.col("turn"))).over(earlier))
    return found.where("quoted and source is not null").select("conv_id", "turn", "level", "key", "source", "n")


def link_replies(originals: DataFrame) -> DataFrame:
    """``conv_id``, ``turn`` and ``reply_to``, for messages that quote an earlier one.

    The message that most quoted lines come from is the one replied to, the latest of them
    if several have as many. Only the lowest level found counts, as several replies can
    quote the same older lines.
    """
    votes = originals.groupBy("conv_id", "turn", "level", "source").agg(F.sum("n").alias("n"))
    best = F.max(F.struct((-F.col("level")).alias("nearness"), "n", "source"))
    return votes.groupBy("conv_id", "turn").agg(best["source"].alias("reply_to"))


def find_threads(links: DataFrame) -> DataFrame:
    """Add ``thread``, the first message that a reply leads back to, and ``depth``, the replies up to it.

    Each round doubles the steps back, so a chain of n replies takes log2(n) rounds. Replies
    that have reached their first message take no part in later rounds.
    """
    paths = durable(links.select("conv_id", "turn", "reply_to", F.col("reply_to").alias("thread"), F.lit(1).alias("depth"), F.lit(False).alias("ended")))
    while not (moving := paths.where("not ended")).isEmpty():
        back = paths.select(
            "conv_id", F.col("turn").alias("thread"), F.col("thread").alias("before"), F.col("depth").alias("more"), F.col("ended").alias("last")
        )
        moved = moving.drop("ended").join(back, ["conv_id", "thread"], "left").select(
            "conv_id", "turn", "reply_to", F.coalesce("before", "thread").alias("thread"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.coalesce("last", F.lit(True)).alias("ended"),
        )
        paths = durable(paths.where("ended").unionByName(moved))
    return paths.drop("ended")


def drop_lines(text: str, names: list[int], quoted: set[int]) -> str:
    """The text without lines whose name is among ``quoted``; there is one name per line.

    Marks without words, as between quoted paragraphs, go with a quoted line beside them.
    """
    lines = text.split("\n")
    gone = [name in quoted for name in names]
    bare = [">" in line and not line.strip(SPACE_CHARS + ">") for line in lines]
    for k in range(1, len(lines)):
        gone[k] |= bare[k] and gone[k - 1]
    for k in range(len(lines) - 2, -1, -1):
        gone[k] |= bare[k] and gone[k + 1]
    return "\n".join(line for line, left_out in zip(lines, gone, strict=True) if not left_out)


@F.arrow_udf(StringType())
def _own_text(text: pa.Array, names: pa.Array, quoted: pa.Array) -> pa.Array:
    rows = zip(text, names, quoted, strict=True)
    return pa.array([drop_lines(t.as_py(), n.as_py(), set(q.as_py())) if q.is_valid else t.as_py() for t, n, q in rows], pa.string())


def unquote(messages: DataFrame) -> DataFrame:
    """Every message without the lines it quotes, placed in its thread.

    Only lines that an earlier message of the conversation has are left out. Other lines
    with marks of quotation, such as block quotes and prompts, are the message's own.
    Sorted by ``conv_id``, ``thread`` and ``turn``, each message follows the one it replies to.
    ``reply_to`` is null and ``depth`` 0 for messages that quote none. Null texts count as empty.
    Rows that repeat a conversation and turn count as one message when linked, and all stay.
    Messages without a turn are threads of their own, with a null ``thread``, and keep all lines.
    """
    originals = stored(find_originals(messages.where("turn is not null")))
    quoted = originals.groupBy("conv_id", "turn").agg(F.collect_list(F.xxhash64("level", "key")).alias("quoted"))
    threads = find_threads(link_replies(originals)).join(quoted, ["conv_id", "turn"])
    names = F.transform(
        F.split(text_or_empty(), "\n"),
        lambda line: F.when(line.rlike(_MARKS), F.xxhash64(_level(line), _key(_words(line)))).otherwise(F.lit(0)),
    )
    rows = messages.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", text_or_empty().alias("text"))
    own = F.btrim(_own_text("text", names, "quoted"), F.lit(" \t\r\n"))
    return rows.join(threads, ["conv_id", "turn"], "left").select(
        "conv_id", F.coalesce("thread", "turn").alias("thread"), "turn", "reply_to",
        F.coalesce("depth", F.lit(0)).alias("depth"), "role", own.alias("text"),
    )
