"""Token-id files: Parquet with one list of ids per document, readable in parts.

Documents are stored in ascending id order. The id lists are dictionary or
delta encoded, row groups and pages have set sizes, and Parquet's page index
lets a reader fetch the token counts without the tokens, or the tokens of a
range of documents without the rest.

Texts are cut at ASCII white space, which no token of these vocabularies
spans; the tokenizer library encodes each distinct word once and a bounded
cache keeps the frequent ones.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from stratabase.llm.tables import table, tokenizer_file
from stratabase.llm.words import row_ranges
from stratabase.session import scratch_path

#: Words whose ids a Python worker remembers.
CACHED = 300_000
#: Bytes of text encoded at a time.
STEP = 8 << 20
#: Words of printable ASCII characters and accented Latin letters, each of which has one lower-case letter.
SIMPLE = "^[!-~\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+$"
#: The lower-case letters of such words.
LETTERS = "a-z\u00df-\u00f6\u00f8-\u00ff"
#: What the vocabulary's split pattern finds in such words once they are in lower case.
PIECE = f"('s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[0-9]|[^{LETTERS}0-9]+)"


class BatchEncoder:
    """Encodes Arrow arrays of text with a tokenizer that drops white space."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        # For words that are already in lower case and cut into pieces, which is the slower half of the work.
        self.merger = Tokenizer.from_file(path)
        self.merger.encode_special_tokens = True
        self.merger.normalizer = None
        self.merger.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.ends_piece = np.array([str(self.tokenizer.id_to_token(i)).endswith("</w>")
                                    for i in range(self.tokenizer.get_vocab_size())])
        self.known, self.known_ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())
        self.marks = self.encode_words(pa.array(["", ",", "."], pa.large_string()))

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Packed ids of each word."""
        return pa.array([struct.pack(f"<{len(found)}I", *found.ids) for found in self.tokenizer.encode_batch_fast(
            words.to_pylist(), add_special_tokens=False)], pa.large_binary())

    def encode_together(self, words: pa.Array) -> pa.Array:
        """The same for simple words in lower case, which go to the library as one text.

        That is far quicker. The last token of every piece of a word is marked, so the words are
        told apart by counting their pieces.
        """
        words = pc.replace_substring_regex(words, PIECE, r"\1 ")
        text = str(words.buffers()[2], "utf-8")  # the pieces of all words, one after the other
        ids = np.array(self.merger.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        ends = np.concatenate([[0], np.flatnonzero(self.ends_piece[ids]) + 1])
        pieces = np.cumsum(pc.count_substring(words, " ").to_numpy(zero_copy_only=False))
        return packed(np.concatenate([[0], ends[pieces]]), ids)

    def look_up(self, words: pa.Array) -> pa.Array:
        """Packed ids of each word; the library sees only words that aren't remembered."""
        new = words.filter(pc.invert(pc.is_in(words, value_set=self.known))).unique()
        simple = pc.match_substring_regex(new, SIMPLE)
        known, known_ids = [self.known], [self.known_ids]
        for some, encode in ((new.filter(simple), self.encode_together),
                             (new.filter(pc.invert(simple)), self.encode_words)):
            for at in range(0, len(some), 5000):
                known.append(some[at:at + 5000])
                known_ids.append(encode(known[-1]))
        self.known, self.known_ids = pa.concat_arrays(known), pa.concat_arrays(known_ids)
        ids = self.known_ids.take(pc.index_in(words, value_set=self.known))
        if len(self.known) > CACHED:  # what this text uses stays
            self.known = words.unique()
            self.known_ids = ids.take(pc.index_in(self.known, value_set=words))
        return ids

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """(offsets, ids) of all texts, each followed by ``end_id``; a null text has only that.

        Only for simple words is the order of lower-casing and composing characters of no matter,
        and a full stop or comma after a letter is always a token of its own.
        """
        stretches = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
        distinct = pc.dictionary_encode(stretches.flatten())
        words = distinct.dictionary
        simple = pc.match_substring_regex(words, SIMPLE)
        words = pc.if_else(simple, pc.utf8_lower(words), words)
        marked = pc.and_(simple, pc.match_substring_regex(words, f"[{LETTERS}][,.]$"))
        mark = pc.if_else(marked, pc.if_else(pc.ends_with(words, ","), 1, 2), 0)
        words = pc.if_else(marked, pc.utf8_slice_codeunits(words, 0, -1), words)
        ids = pc.binary_join_element_wise(self.look_up(words), self.marks.take(mark), pa.scalar(b"", pa.large_binary()))
        # Every text's stretches, then one more entry for its end.
        ids = pa.concat_arrays([ids, pa.array([struct.pack("<I", end_id)], pa.large_binary())])
        bounds = np.asarray(stretches.offsets) - stretches.offsets[0].as_py()
        every = ids.take(pa.array(np.insert(np.asarray(distinct.indices), bounds[1:], len(ids) - 1)))
        ends = np.frombuffer(every.buffers()[1], np.int64)[:len(every) + 1] // 4
        return (ends[np.concatenate([[0], bounds[1:] + np.arange(1, len(texts) + 1)])],
                np.frombuffer(every.buffers()[2], "<i4")[:ends[-1]])


def packed(bounds: np.ndarray, ids: np.ndarray) -> pa.Array:
    """``ids`` cut at ``bounds``, as an array of bytes."""
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [
        None, pa.py_buffer((4 * bounds).astype(np.int64)), pa.py_buffer(ids)])


@lru_cache(maxsize=1)
def encoder(path: str) -> BatchEncoder:
    return BatchEncoder(path)


def tokenize(df: DataFrame, vocabulary: str, end_id: int, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """(id, tokens, n_tokens, part, part_start): the ids of each text with ``end_id`` after them.

    ``part`` is the task's partition and ``part_start`` the number of ids
    before the document in it, in the order the rows arrive.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at, end in row_ranges(batch.column(1), STEP):
                offsets, ids = encoder(vocabulary).encode(batch.column(1)[at:end], end_id)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[at:end], pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids)),
                     pa.array(np.diff(offsets)), pa.array(np.full(end - at, part, np.int32)),
                     pa.array(offsets[:-1] + before)],
                    [id_col, "tokens", "n_tokens", "part", "part_start"])
                before += len(ids)

    kind = df.schema[id_col].dataType.simpleString()
    return df.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {kind}, tokens array<int>, n_tokens long, part int, part_start long")


def write_token_files(df: DataFrame, path: str, vocabulary: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text", encoding: str = "dictionary", row_group_bytes: int = 32 << 20,
                      page_bytes: int = 256 << 10) -> None:
    """Encode every text and write the ids to ``path`` in ascending id order.

    ``encoding`` is "dictionary", or "delta" for vocabularies so large that
    dictionaries don't pay. A null text counts as empty, rows with a null id
    come first, and rows that repeat an id are all written, in any order.
    """
    if encoding not in ("dictionary", "delta"):
        raise ValueError(f"unknown encoding {encoding!r}")
    ordered = df.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col)
    (tokenize(ordered, vocabulary, end_id, id_col, text_col).write
     .option("parquet.enable.dictionary", str(encoding == "dictionary").lower())
     .option("parquet.writer.version", "v2").option("parquet.dictionary.page.size", 1 << 20)
     .option("parquet.block.size", row_group_bytes).option("parquet.page.size", page_bytes)
     .parquet(path))


def read_positions(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """(id, start, n_tokens, part) of every document, read without any token.

    ``start`` counts the ids of all documents before this one. The sums run
    over one row per written part.
    """
    rows = spark.read.parquet(path).select(id_col, "n_tokens", "part", "part_start")
    return _with_start(rows, rows).select(id_col, "start", "n_tokens", "part")


def _with_start(rows: DataFrame, counted: DataFrame) -> DataFrame:
    sizes = counted.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    return rows.join(F.broadcast(offsets), "part").withColumn("start", F.col("offset") + F.col("part_start"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Everything in the files with each document's start; filters on the id skip row groups and pages."""
    rows = spark.read.parquet(path)
    return _with_start(rows, rows).drop("part", "part_start", "offset")


def with_checksum(df: DataFrame) -> DataFrame:
    """Replace ``tokens`` by ids_crc32, the checksum of the ids as little-endian unsigned 32-bit integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("tokens")
            sums = [zlib.crc32(np.asarray(x.values).astype("<u4")) for x in batch.column(at)]
            yield pa.RecordBatch.from_arrays(
                [*(c for i, c in enumerate(batch.columns) if i != at), pa.array(sums, pa.int64())],
                [*(n for n in batch.schema.names if n != "tokens"), "ids_crc32"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name != "tokens")
    return df.mapInArrow(run, f"{fields}, ids_crc32 long")


def document_token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as token-id files, read them back, and list where each document's ids lie."""
    path = scratch_path(spark, "token-files")
    write_token_files(table(spark, source_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return with_checksum(read_tokens(spark, path).select("doc_id", "start", "n_tokens", "tokens"))
