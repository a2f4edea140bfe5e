"""Byte-level BPE encoding and decoding by tree reduction.

Encoding is a reduction over a binary tree of text halves. Leaves are encoded
on their own; two neighbours are joined by re-encoding a window around the cut
between them. The window grows on both sides until it ends at a place where a
piece of the split pattern is bound to end, whatever surrounds it. Tokens
never cross such a place, so the tokens outside the window are those of the
whole text. Decoding concatenates the bytes of halves up the same tree.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratabase.llm.tables import table, tokenizer_file

#: How text is split before merging; every piece is encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A piece of the pattern always ends between these two characters: white space only opens
#: a piece, and letters, digits and other signs never share one. An apostrophe may join
#: the letters after it, so nothing is concluded after one.
SAFE_CUT = regex.compile(r"(?<=\P{White_Space})(?=\p{White_Space})|(?<=\p{L})(?=[^\p{White_Space}\p{L}])"
                         r"|(?<=\p{N})(?=[^\p{White_Space}\p{N}])"
                         r"|(?<=[^\p{White_Space}\p{L}\p{N}'])(?=[\p{L}\p{N}])")
#: Characters in a leaf of the tree, and in the first window on either side of a cut.
LEAF, WINDOW = 2048, 24


class TreeCodec:
    """Encodes and decodes single texts with one vocabulary of ranks."""

    def __init__(self, vocabulary: str, leaf: int = LEAF):
        with open(vocabulary, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.leaf = leaf
        self.bpe = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                     special_tokens={})
        self.bytes_of = {rank: token for token, rank in ranks.items()}

    def encode(self, text: str) -> list[int]:
        if len(text) <= self.leaf:
            return self.bpe.encode_ordinary(text)
        middle = len(text) // 2
        left, right = text[:middle], text[middle:]
        return self.join(left, self.encode(left), right, self.encode(right))

    def join(self, left: str, left_ids: list[int], right: str, right_ids: list[int]) -> list[int]:
        """Tokens of left + right from the tokens of each."""
        size, start = WINDOW, None
        while start is None:  # the last safe cut in a growing tail of the left text
            tail = left[-size:]
            cuts = [m.start() for m in SAFE_CUT.finditer(tail)]
            if cuts:
                start = len(left) - len(tail) + cuts[-1]
            elif size >= len(left):
                start = 0
            size *= 2
        size, end = WINDOW, None
        while end is None:  # the first safe cut in a growing head of the right text
            cut = SAFE_CUT.search(right[:size])
            if cut:
                end = cut.start()
            elif size >= len(right):
                end = len(right)
            size *= 2
        kept = len(left_ids) - self.count(reversed(left_ids), left[start:])
        skipped = self.count(right_ids, right[:end])
        return left_ids[:kept] + self.bpe.encode_ordinary(left[start:] + right[:end]) + right_ids[skipped:]

    def count(self, ids, text: str) -> int:
        """How many of the next ids make up ``text``."""
        size, n = len(text.encode()), 0
        for token in ids:
            if size <= 0:
                break
            size -= len(self.bytes_of[token])
            n += 1
        return n

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= self.leaf:
            return self.bpe.decode_bytes(ids.tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


@lru_cache(maxsize=2)
def codec(vocabulary: str) -> TreeCodec:
    """One codec for each vocabulary and Python worker."""
    return TreeCodec(vocabulary)


def _map_column(df: DataFrame, source: str, target: str, convert) -> DataFrame:
    """Add the binary column ``target`` = convert(value of ``source``), batch by batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(source))
            for at in range(0, max(len(column), 1), 256):  # bounds what one output batch holds
                part = pa.array([convert(x.as_py()) for x in column[at:at + 256]], pa.binary())
                rows = batch.slice(at, 256)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(i) for i, name in enumerate(rows.schema.names) if name != target] + [part],
                    [name for name in rows.schema.names if name != target] + [target])

    fields = [f for f in df.schema.fields if f.name != target]
    return df.mapInArrow(run, T.StructType([*fields, T.StructField(target, T.BinaryType())]))


def encode(df: DataFrame, vocabulary: str, text_col: str = "text", ids_col: str = "ids",
           verify: bool = False) -> DataFrame:
    """Add ``ids_col``: the token ids of ``text_col`` as packed little-endian unsigned 32-bit integers.

    A null text is encoded as the empty text, which has no tokens. Repeated
    rows are encoded alike; an existing column named ``ids_col`` is replaced.
    With ``verify`` the ids are decoded again, and any difference fails the run.
    """
    def packed(text: str | None) -> bytes:
        text = text or ""
        ids = np.array(codec(vocabulary).encode(text), "<u4")
        if verify and codec(vocabulary).decode(ids) != text.encode():
            raise ValueError(f"token ids don't decode to their text, which starts with {text[:80]!r}")
        return ids.tobytes()

    return _map_column(df, text_col, ids_col, packed)


def decode(df: DataFrame, vocabulary: str, ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """Add ``bytes_col``: the bytes that the packed token ids of ``ids_col`` stand for (null ids: none)."""
    return _map_column(df, ids_col, bytes_col, lambda ids: codec(vocabulary).decode(
        np.frombuffer(ids or b"", "<u4")))


def token_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode and decode every document: token count, and digests of the ids and of the decoded text."""
    return round_trip(table(spark, source_dir, "documents").select("doc_id", "text"),
                      tokenizer_file("byte_bpe_50k.tiktoken"))


def round_trip(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Replace the text by its token count and the digests of its ids and of what they decode to."""
    encoded = encode(documents, vocabulary).drop("text")
    return decode(encoded, vocabulary).select(
        *[c for c in encoded.columns if c != "ids"],
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
