"""Token ids for whole texts, with the work on shared passages done once.

A rolling hash cuts texts into chunks where their content says so, so that documents
sharing a passage also share its chunks. Each worker encodes a chunk when it first meets it
and reuses the result. A cut may split a word; the pieces left and right of it are put
together and encoded anew up to the next white space, from where both sides agree.

This holds for tokenizers that never join characters across white space, as those with
word ends. The texts never leave their task, so nothing is shuffled.
"""

from __future__ import annotations

import functools
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepfree.llm.common import text_or_empty

#: A cut is made after one in so many places on average.
CHUNK_BYTES = 1024
#: A worker forgets chunks, and words not met lately, when they fill this much memory; it then encodes them anew.
CACHE_BYTES = 40_000_000

_MIX = np.uint64(0x9E3779B97F4A7C15)


def cut_points(data: bytes) -> list[int]:
    """Where to cut: the eight bytes before a cut decide, never inside a character."""
    n = len(data) - 8
    if n <= 0:
        return []
    last_eight = np.ndarray(shape=(n,), dtype="<u8", buffer=data, strides=(1,))
    found = np.flatnonzero(last_eight * _MIX < np.uint64(2**64 // CHUNK_BYTES)) + 8
    starts = np.frombuffer(data, np.uint8)[found] & 0xC0 != 0x80
    return found[starts].tolist()


class ChunkEncoder:
    """Encodes texts with memories of chunks and words; ids are kept as packed 32-bit numbers."""

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words: dict[bytes, bytes] = {}
        self.older_words: dict[bytes, bytes] = {}
        self.chunks: dict[bytes, tuple[bytes, bytes | None, bytes]] = {}
        self.word_bytes = self.chunk_bytes = 0

    def new_word(self, word: bytes) -> bytes:
        """Ids of a word that is not among the newer ones."""
        ids = self.older_words.get(word)
        if ids is None:
            stem = word.rstrip(b".,!?;:")
            if stem != word and stem.isalpha():
                # letters and marks are never in one token, so each part is looked up by itself
                mark = word[len(stem):]
                ids = (self.words.get(stem) or self.new_word(stem)) + (self.words.get(mark) or self.new_word(mark))
            elif word.isalpha() and (small := word.lower()) != word:
                ids = self.words.get(small) or self.new_word(small)
            else:
                text = word.decode("utf-8", "replace")
                ids = struct.pack(f"{len(got := self.tokenizer.encode(text, add_special_tokens=False).ids)}i", *got)
        self.words[word] = ids
        self.word_bytes += len(word) + len(ids) + 170
        return ids

    def chunk(self, chunk: bytes) -> tuple[bytes, bytes | None, bytes]:
        """The piece before the first white space, the ids up to the last, and the piece after it."""
        words = chunk.split()
        if len(words) == 1 and words[0] == chunk:
            parts = chunk, None, b""
        else:
            head = b"" if chunk[:1].isspace() or not words else words.pop(0)
            tail = b"" if chunk[-1:].isspace() or not words else words.pop()
            known, new = self.words.get, self.new_word
            parts = head, b"".join([known(w) or new(w) for w in words]), tail
        self.chunks[chunk] = parts
        self.chunk_bytes += len(chunk) + len(parts[1] or b"") + 300
        return parts

    def encode(self, data: bytes) -> bytes:
        if self.word_bytes > CACHE_BYTES:
            self.older_words, self.words, self.word_bytes = self.words, {}, 0
        if self.chunk_bytes > CACHE_BYTES:
            self.chunks, self.chunk_bytes = {}, 0
        out, open_word, start = [], b"", 0
        for end in [*cut_points(data), len(data)]:
            chunk = data[start:end]
            head, ids, tail = self.chunks.get(chunk) or self.chunk(chunk)
            start = end
            open_word += head
            if ids is not None:
                if open_word:
                    out.append(self.words.get(open_word) or self.new_word(open_word))
                out.append(ids)
                open_word = tail
        if open_word:
            out.append(self.words.get(open_word) or self.new_word(open_word))
        return b"".join(out)


@functools.lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> ChunkEncoder:
    """The encoder of this Python worker, which later tasks find with its memories."""
    return ChunkEncoder(tokenizer_json)


def read_tokenizer(path: str) -> str:
    """A tokenizer file of a few MB, read once and sent along with the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


@functools.lru_cache(maxsize=1)
def _tokens(tokenizer_json: str) -> list[str]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    return [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size(with_added_tokens=True))]


def encode_texts(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of the whole text, without special tokens added.

    Null and empty texts have an empty list. Every row is encoded, repeated ones too, and
    other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    rows = docs.select("doc_id", text_or_empty().cast("binary").alias("data"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                packed = [own.encode(x.as_py()) for x in part.column(1)]
                ends = np.cumsum([0, *(len(x) // 4 for x in packed)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), np.int32)))
                yield pa.RecordBatch.from_arrays([part.column(0), ids], names=["doc_id", "ids"])

    return rows.mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """Replace ``ids`` by ``text``, the decoded tokens; other columns stay.

    The tokens are joined as a tokenizer without a decoder of its own does it, by one space.
    """
    if '"decoder": null' not in tokenizer_json and '"decoder":null' not in tokenizer_json:
        raise ValueError("decode_ids handles tokenizers without a decoder only")
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer_json)
    others = [c for c in encoded.columns if c != "ids"]
    schema = ", ".join(f"`{c}` {encoded.schema[c].dataType.simpleString()}" for c in others)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [" ".join(map(tokens.__getitem__, x.values.to_numpy().tolist())) for x in part.column(len(others))]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string())], names=[*others, "text"])

    return encoded.select(*others, "ids").mapInArrow(decode, f"{schema}, text string")


def round_trip_digests(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``n_tokens`` and digests of the ids and of the text they decode to, per document."""
    encoded = encode_texts(docs, tokenizer_json).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), "ids",
    )
    return decode_ids(encoded, tokenizer_json).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256")
    )
