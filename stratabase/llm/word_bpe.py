"""Encoding and decoding with a word-level BPE vocabulary through a trie of distinct words.

A text is cut at blanks and line ends, which no token of such a vocabulary
spans, and every distinct word is encoded once. Sorted, the words are their
trie in depth-first order: neighbours share the path to the point where they
part. Each prefix on the path knows its last token and its ids. These follow
from shorter prefixes: the last token of a prefix is the one ending there that
no earlier merge joins with what stands before it. So a prefix that many words
share is encoded once.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from stratabase.llm.tables import table, tokenizer_file
from stratabase.llm.words import row_ranges

#: Stretches of text whose ids a Python worker remembers. Beyond it, only those of the current batch stay.
REMEMBERED = 250_000
#: Bytes of text encoded at a time.
STEP = 8 << 20
#: The vocabulary's split pattern, for lower-case words of printable ASCII characters.
PLAIN = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")


class WordTrie:
    """Encodes sets of words by the merges of a vocabulary in which a word's last letter carries a mark."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], mark: str):
        self.rank = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(merges)}
        self.made_of = {vocabulary[a + b]: (vocabulary[a], vocabulary[b], rank) for rank, (a, b) in enumerate(merges)}
        # A token whose own text is merged in another way never occurs.
        possible = {name: t for name, t in vocabulary.items()
                    if t not in self.made_of or not self.merged_across(*self.made_of[t])}
        self.inner = {name: t for name, t in possible.items() if not name.endswith(mark)}
        self.final = {name.removesuffix(mark): t for name, t in possible.items() if name.endswith(mark)}
        self.longest = max(map(len, possible), default=0)
        self.joined = lru_cache(1 << 18)(lambda left, right: self.merged_across(left, right, inf))

    def edge(self, token: int, side: int, until: float) -> list[tuple[int, float]]:
        """Tokens that stand at one side (0: left, 1: right) of ``token`` while it is built, each with the merge that ends it."""
        found = [(token, until)]
        while token in self.made_of:
            *parts, until = self.made_of[token]
            token = parts[side]
            found.append((token, until))
        return found

    def merged_across(self, left: int, right: int, until: float) -> bool:
        """Whether a merge before number ``until`` joins parts of two neighbouring tokens.

        Of equal merges the one further left comes first.
        """
        return any(self.rank.get((a, b), inf) < a_ends and self.rank.get((a, b), inf) <= b_ends and
                   self.rank.get((a, b), inf) < until
                   for a, a_ends in self.edge(left, 1, until) for b, b_ends in self.edge(right, 0, until))

    def encode(self, words: set[str]) -> dict[str, bytes]:
        """Packed ids of each word."""
        inner, final, joined, longest = self.inner, self.final, self.joined, self.longest
        encoded, before = {}, ""
        last, ids = [-1], [b""]  # of every prefix on the path, by its length
        for word in sorted(words):
            n, shared = len(word), 0
            most = min(n, len(before)) - 1
            while shared < most and word[shared] == before[shared]:
                shared += 1
            del last[shared + 1:], ids[shared + 1:]
            for end in range(shared + 1, n + 1):
                tokens = inner if end < n else final
                for start in range(max(0, end - longest), end):
                    token = tokens.get(word[start:end])
                    if token is not None and (not start or not joined(last[start], token)):
                        break
                else:
                    raise ValueError(f"the vocabulary has no tokens for {word!r}")
                last.append(token)
                ids.append(ids[start] + token.to_bytes(4, "little"))
            encoded[word], before = ids[n], word
        return encoded


class WordCodec:
    """Encodes and decodes Arrow arrays with one vocabulary file of the tokenizers library."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        self.trie = WordTrie(model["vocab"], [tuple(m) for m in model["merges"]], model["end_of_word_suffix"])
        self.special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.special_pattern = re.compile(f"({'|'.join(map(re.escape, self.special))})")
        self.names = pa.array([self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())],
                              pa.large_string())
        self.known: dict[str, bytes] = {}

    def pieces(self, text: str) -> list[str]:
        """The words that the library's own normalizer and splitter find in a stretch of text."""
        if text.isascii() and text.isprintable():
            return PLAIN.findall(text.lower())
        return [word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(
            self.tokenizer.normalizer.normalize_str(text))]

    def look_up(self, stretches: list[str]) -> list[bytes]:
        """Packed ids of different stretches of text, from memory or by way of the words in them."""
        if len(self.known) > REMEMBERED:
            self.known = {s: self.known[s] for s in stretches if s in self.known}
        known, special = self.known, self.special
        new = {s: self.pieces(s) if "<|" not in s else [  # special tokens are found before anything else
            w for part in self.special_pattern.split(s) for w in ([part] if part in special else self.pieces(part))]
            for s in stretches if s not in known}
        ids = self.trie.encode({w for words in new.values() for w in words if w not in special})
        ids |= {name: i.to_bytes(4, "little") for name, i in special.items()}
        for s, words in new.items():
            known[s] = ids[words[0]] if len(words) == 1 else b"".join([ids[w] for w in words])
        return [known[s] for s in stretches]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Packed ids of each text; a null text has none."""
        stretches = pc.split_pattern_regex(pc.fill_null(texts.cast(pa.large_string()), ""), "[ \n]+")
        distinct = pc.dictionary_encode(stretches.flatten())
        ids = pa.array(self.look_up(distinct.dictionary.to_pylist()), pa.large_binary())
        return pc.binary_join(pa.LargeListArray.from_arrays(
            pc.subtract(stretches.offsets.cast(pa.int64()), stretches.offsets[0].cast(pa.int64())),
            ids.take(distinct.indices)), pa.scalar(b"", pa.large_binary()))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The token names that packed ids stand for, with a blank between them; null ids have none."""
        ids = pc.fill_null(ids.cast(pa.large_binary()), b"")
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(ids).to_numpy(zero_copy_only=False))]) // 4
        every = np.frombuffer(b"".join(ids.to_pylist()), "<u4")
        return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), self.names.take(pa.array(every))),
                              pa.scalar(" ", pa.large_string()))


@lru_cache(maxsize=1)
def codec(path: str) -> WordCodec:
    """One codec for each Python worker."""
    return WordCodec(path)


def _with_columns(df: DataFrame, source: str, added: dict[str, T.DataType], convert) -> DataFrame:
    """Add columns: convert(array of ``source``) gives their arrays, for about STEP bytes of ``source`` at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, end in row_ranges(batch[source], STEP):
                rows = batch.slice(at, end - at)
                kept = [n for n in rows.schema.names if n not in added]
                yield pa.RecordBatch.from_arrays([*(rows[n] for n in kept), *convert(rows[source])], [*kept, *added])

    return df.mapInArrow(run, T.StructType([*(f for f in df.schema if f.name not in added),
                                            *(T.StructField(n, kind) for n, kind in added.items())]))


def encode(df: DataFrame, vocabulary: str, text_col: str = "text", ids_col: str = "ids",
           decoded_col: str | None = None) -> DataFrame:
    """Add ``ids_col``: the token ids of ``text_col`` as packed little-endian unsigned 32-bit integers.

    A null text counts as empty and has no tokens. Strings of special tokens
    in a text become these tokens. Repeated rows are encoded alike; existing
    columns of the new names are replaced. With ``decoded_col``, what the ids
    decode to is added as well, which needs no second set of Python workers.
    """
    def convert(texts: pa.Array) -> list[pa.Array]:
        ids = codec(vocabulary).encode(texts).cast(pa.binary())
        return [ids] if decoded_col is None else [ids, codec(vocabulary).decode(ids).cast(pa.string())]

    decoded = {} if decoded_col is None else {decoded_col: T.StringType()}
    return _with_columns(df, text_col, {ids_col: T.BinaryType()} | decoded, convert)


def decode(df: DataFrame, vocabulary: str, ids_col: str = "ids", decoded_col: str = "decoded") -> DataFrame:
    """Add ``decoded_col``: the names of the tokens in ``ids_col``, special ones too, with a blank between two.

    Null ids decode to the empty text.
    """
    return _with_columns(df, ids_col, {decoded_col: T.StringType()},
                         lambda ids: [codec(vocabulary).decode(ids).cast(pa.string())])


def round_trip(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Replace the text by its token count and the digests of its ids and of what they decode to."""
    encoded = encode(documents, vocabulary, decoded_col="decoded").drop("text")
    return encoded.select(
        *[c for c in encoded.columns if c not in ("ids", "decoded")],
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def word_token_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode and decode every document with the word vocabulary."""
    return round_trip(table(spark, source_dir, "documents").select("doc_id", "text"), tokenizer_file("word_bpe_49k.json"))
