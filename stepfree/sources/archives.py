"""Landed ZIP archives of tab-separated tap files.

A ZIP cannot be split, so each archive is opened by one Python task
(``mapInPandas``) on the executor that holds its bytes. Members are
decompressed and decoded as streams and handed on in blocks of whole lines, so a
large member never has to fit in memory as one value. Blocks are dealt over the
cores where there are fewer archives than these. Splitting lines and fields, null
tokens, period filters and the Bronze layout are plain Spark expressions.

Per-file encoding rule: bytes starting with FF FE are UTF-16 little-endian
(after the mark); otherwise valid UTF-8 (a leading EF BB BF removed);
otherwise Latin-1.
"""

from __future__ import annotations

import codecs
import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepfree.functions.text import bronze_key
from stepfree.operators.relational import broadcast_if_bounded
from stepfree.session import parallelism, written_once
from stepfree.sources.tables import TAP_FIELDS, is_under_split

# Member names containing this text are tap files.
TAP_MEMBER = "NB_FER.txt"

# Field texts read as missing, besides the empty field.
NULL_TOKENS = ("NA", "N/A", "n/a", "#N/A", "#NA", "<NA>", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None")

_CHUNK = 1 << 20
#: Characters of a member that are decoded and handed on at once, up to the next line end.
BLOCK_CHARS = 1 << 20
#: Blocks of a member that stay together when blocks are dealt over the cores.
BLOCKS_TOGETHER = 64

MEMBER_SCHEMA = "path string, modificationTime timestamp, member string, size bigint, content binary"
LISTING_SCHEMA = "path string, modificationTime timestamp, member string, size bigint"
TEXT_SCHEMA = "path string, member string, encoding string, text string"
HEADER_SCHEMA = "path string, member string, encoding string, header array<string>"
BLOCK_SCHEMA = (
    "path string, modificationTime timestamp, member string, header array<string>, block bigint, first_row bigint, text string"
)


def zip_objects(landed: DataFrame) -> DataFrame:
    """Landed objects that are ZIP archives."""
    return landed.where(F.col("path").endswith(".zip"))


def _tap_infos(archive: zipfile.ZipFile, name_part: str):
    return [i for i in archive.infolist() if not i.is_dir() and name_part in i.filename]


# --- encoding detection -------------------------------------------------------


def _is_utf8(open_member) -> bool:
    decoder = codecs.getincrementaldecoder("utf-8")()
    try:
        with open_member() as f:
            for chunk in iter(lambda: f.read(_CHUNK), b""):
                decoder.decode(chunk)
        decoder.decode(b"", final=True)
    except UnicodeDecodeError:
        return False
    return True


def member_encoding(open_member) -> tuple[str, str]:
    """(label, codec) of a member; ``open_member()`` opens a fresh byte stream."""
    with open_member() as f:
        head = f.read(2)
    if head == b"\xff\xfe":
        return "utf-16", "utf-16-le"
    if _is_utf8(open_member):
        return "utf-8", "utf-8-sig"
    return "latin-1", "latin-1"


def decode_bytes(data: bytes) -> tuple[str, str]:
    """(label, text) of a whole member held in memory, by the same rule."""
    if data[:2] == b"\xff\xfe":
        return "utf-16", data[2:].decode("utf-16-le")
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return "latin-1", data.decode("latin-1")
    return "utf-8", text[1:] if text.startswith("\ufeff") else text


def _open_text(archive: zipfile.ZipFile, info: zipfile.ZipInfo) -> tuple[str, io.TextIOWrapper]:
    """Encoding label of a member, and its text as a stream in which only LF ends a line."""
    label, codec = member_encoding(lambda: archive.open(info))
    raw = archive.open(info)
    if label == "utf-16":
        raw.read(2)
    return label, io.TextIOWrapper(raw, encoding=codec, newline="\n")


def _header_names(text: io.TextIOWrapper) -> list[str]:
    return text.readline().removesuffix("\n").removesuffix("\r").split("\t")


# --- executor-side functions -----------------------------------------------------


def _list_members(name_part: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for path, mtime, content in zip(pdf["path"], pdf["modificationTime"], pdf["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    for info in _tap_infos(archive, name_part):
                        rows.append((path, mtime, info.filename, info.file_size))
            yield pd.DataFrame(rows, columns=["path", "modificationTime", "member", "size"])

    return run


def _extract_members(name_part: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, mtime, content in zip(pdf["path"], pdf["modificationTime"], pdf["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    for info in _tap_infos(archive, name_part):
                        data = archive.read(info)
                        yield pd.DataFrame(
                            [(path, mtime, info.filename, len(data), data)],
                            columns=["path", "modificationTime", "member", "size", "content"],
                        )

    return run


def _decode_members(name_part: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    for info in _tap_infos(archive, name_part):
                        label, text = decode_bytes(archive.read(info))
                        yield pd.DataFrame(
                            [(path, info.filename, label, text)],
                            columns=["path", "member", "encoding", "text"],
                        )

    return run


def _read_headers(name_part: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for path, content in zip(pdf["path"], pdf["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    for info in _tap_infos(archive, name_part):
                        label, text = _open_text(archive, info)
                        with text:
                            rows.append((path, info.filename, label, _header_names(text)))
            yield pd.DataFrame(rows, columns=["path", "member", "encoding", "header"])

    return run


def _read_blocks(name_part: str, wanted_column: str | None, block_chars: int):
    """Every tap member's text after the header, in blocks that end with a line."""
    columns = ["path", "modificationTime", "member", "header", "block", "first_row", "text"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            wanted = pdf[wanted_column] if wanted_column else [None] * len(pdf)
            for path, mtime, content, keep in zip(pdf["path"], pdf["modificationTime"], pdf["content"], wanted):
                keep = None if keep is None else set(keep)
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    for info in _tap_infos(archive, name_part):
                        if keep is not None and info.filename not in keep:
                            continue
                        with _open_text(archive, info)[1] as text:
                            header, block, row = _header_names(text), 0, 1
                            while part := text.read(block_chars):
                                part += text.readline()
                                yield pd.DataFrame([(path, mtime, info.filename, header, block, row, part)], columns=columns)
                                block, row = block + 1, row + part.count("\n")

    return run


# --- DataFrame operators ----------------------------------------------------------


def list_tap_members(landed: DataFrame, name_part: str = TAP_MEMBER) -> DataFrame:
    """(path, modificationTime, member, size) of every tap member, read from the ZIP directories only."""
    return zip_objects(landed).select("path", "modificationTime", "content").mapInPandas(
        _list_members(name_part), LISTING_SCHEMA
    )


def scan_zip_members(landed: DataFrame, name_part: str = TAP_MEMBER) -> DataFrame:
    """Tap members with their uncompressed bytes; other members are not read."""
    return zip_objects(landed).select("path", "modificationTime", "content").mapInPandas(
        _extract_members(name_part), MEMBER_SCHEMA
    )


def decode_members(landed: DataFrame, name_part: str = TAP_MEMBER) -> DataFrame:
    """Each tap member decoded to one text by the per-file encoding rule."""
    return zip_objects(landed).select("path", "content").mapInPandas(
        _decode_members(name_part), TEXT_SCHEMA
    )


def member_headers(landed: DataFrame, name_part: str = TAP_MEMBER) -> DataFrame:
    """Header names of each tap member (only the first line is decompressed)."""
    return zip_objects(landed).select("path", "content").mapInPandas(
        _read_headers(name_part), HEADER_SCHEMA
    )


def null_tokens(col: Column) -> Column:
    """Empty text and the missing-value tokens become null; other text is kept exactly."""
    return F.when((col == "") | col.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(col)


def scan_tap_rows(
    landed: DataFrame, name_part: str = TAP_MEMBER, members: DataFrame | None = None, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Data rows of tap members as text, one column per tap field.

    ``members`` (path, member), when given, restricts the scan to those
    members; other members are neither decompressed nor decoded. The list is
    broadcast, so the archives' bytes stay where they were read.
    """
    archives = zip_objects(landed).select("path", "modificationTime", "content")
    wanted_column = None
    if members is not None:
        per_archive = written_once(members.groupBy("path").agg(F.collect_set("member").alias("_members")))
        archives = archives.join(broadcast_if_bounded(per_archive), "path", "inner")
        wanted_column = "_members"
    blocks = archives.mapInPandas(_read_blocks(name_part, wanted_column, block_chars), BLOCK_SCHEMA)
    if is_under_split(landed):
        together = F.floor(F.col("block") / BLOCKS_TOGETHER)
        blocks = blocks.repartition(parallelism(landed.sparkSession), "path", "member", together)
    return parse_blocks(blocks)


def parse_blocks(blocks: DataFrame) -> DataFrame:
    """Split blocks of a member into rows, and their fields by the names of the header.

    A field that the header lacks, or that a short line does not reach, is null. Empty lines
    give no row but count in ``src_row``.
    """
    bare = F.when(F.endswith("line", F.lit("\r")), F.expr("left(line, length(line) - 1)")).otherwise(F.col("line"))
    lines = blocks.select("path", "modificationTime", "member", "header", "first_row", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    fields = lines.withColumn("line", bare).where("line <> ''").withColumn("fields", F.split("line", "\t"))
    field = lambda name: F.get("fields", F.array_position("header", F.lit(name)).cast("int") - 1)
    return fields.select(
        "path", "modificationTime", "member", (F.col("first_row") + F.col("at")).alias("src_row"),
        *[null_tokens(field(name)).alias(name) for name in TAP_FIELDS],
    )


def winning_members(listing: DataFrame) -> DataFrame:
    """Per member name, the archive latest by (modificationTime, path)."""
    latest = F.max_by(F.col("path"), F.struct("modificationTime", "path"))
    return listing.groupBy("member").agg(
        latest.alias("path"), F.max("modificationTime").alias("modificationTime")
    )


def bronze_rows(landed: DataFrame, name_part: str = TAP_MEMBER) -> DataFrame:
    """Tap rows of the winning member of each name, keyed by the Bronze key."""
    winners = winning_members(list_tap_members(landed, name_part))
    rows = scan_tap_rows(landed, name_part, winners.select("path", "member"))
    return rows.select(bronze_key("member").alias("src_file"), "src_row", *TAP_FIELDS)
