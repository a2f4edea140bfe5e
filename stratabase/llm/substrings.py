"""Removing passages that occurred before, anywhere in the corpus.

A window is a run of twenty words. Every window has a minimiser, the smallest
hash among the three-word grams in it, and consecutive windows mostly share
it. Such a run of windows travels as one packed string of window fingerprints
to the bucket of its minimiser. Equal windows have equal minimisers, so each
bucket can tell by sorting which windows occurred before.

Windows that repeat within what one task holds at a time are settled there;
only the first of them travels. A passage that a third of all documents share
therefore reaches its bucket a few times per task, not once per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratabase.llm.tables import table
from stratabase.llm.words import WordHasher, mix, row_ranges, window_hashes

#: Words in the grams that minimisers are chosen from.
GRAM = 3
#: Bytes of text whose windows make one bucket, and bytes handled at a time.
BUCKET, STEP = 16 << 20, 16 << 20
#: Stands for a null id and sorts after all others.
NO_ID = np.iinfo(np.int64).max

_RUNS = ("bucket int, settled boolean, ids array<long>, marks array<long>, starts array<int>, "
         "counts array<int>, prints array<long>")
_SPANS = "id long, mark long, starts array<int>, ends array<int>"


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values, by doubling the stretch that is compared."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:len(values) - step], values[step:])
        done += step
    return values


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def _repeats(ids: np.ndarray, marks: np.ndarray, starts: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """Which windows occurred before; they come in order of document and start.

    Windows of rows that repeat a document are at the same place, none before the other.
    """
    order = np.argsort(prints, kind="stable")
    new = np.diff(prints[order], prepend=prints[order[0]] + np.uint64(1)) != 0 if len(order) else order > 0
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    again = np.zeros(len(order), bool)
    again[order] = (ids[first] != ids[order]) | (marks[first] != marks[order]) | (starts[first] != starts[order])
    return again


def _runs(width: int, buckets: int):
    """Map documents to packed runs of windows that share a minimiser."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for at, end in row_ranges(batch.column(2), STEP):
                ids = np.asarray(batch.column(0)[at:end])
                marks = np.asarray(batch.column(1)[at:end])
                order = np.lexsort((marks, ids))
                ids, marks = ids[order], marks[order]
                offsets, words = hasher.hash_words(batch.column(2)[at:end].take(pa.array(order)))
                prints = window_hashes(words, width)
                if not len(prints):
                    continue
                least = _sliding_min(window_hashes(words, min(GRAM, width)), width - min(GRAM, width) + 1)
                owner = np.repeat(np.arange(len(ids)), np.diff(offsets))
                inside = np.flatnonzero(owner[:len(prints)] == owner[width - 1:])
                owner, prints, least = owner[inside], prints[inside], least[inside]
                starts = (inside - offsets[owner]).astype(np.int32)
                again = _repeats(ids[owner], marks[owner], starts, prints)
                bucket = (mix(least) % np.uint64(buckets)).astype(np.int32)
                # A run ends where the document, the minimiser or the verdict changes or a window is missing.
                cut = np.ones(len(owner), bool)
                cut[1:] = (np.diff(owner) != 0) | (np.diff(least) != 0) | (again[1:] != again[:-1])
                heads = np.flatnonzero(cut)
                lengths = np.diff(np.append(heads, len(owner))).astype(np.int32)
                for settled in (False, True):
                    mine = np.flatnonzero(again[heads] == settled)
                    mine = mine[np.argsort(bucket[heads[mine]], kind="stable")]
                    if not len(mine):
                        continue
                    of, n = heads[mine], lengths[mine]
                    edge = np.flatnonzero(np.diff(bucket[of], prepend=-1))
                    bounds, ends = np.append(edge, len(of)), np.concatenate([[0], np.cumsum(n)])
                    if settled:
                        packed = pa.nulls(len(edge), pa.list_(pa.int64()))
                    else:
                        packed = _lists(prints[np.repeat(of - ends[:-1], n) + np.arange(ends[-1])].view(np.int64), ends[bounds])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(bucket[of[edge]]), pa.array(np.full(len(edge), settled)), _lists(ids[owner[of]], bounds),
                         _lists(marks[owner[of]], bounds), _lists(starts[of], bounds), _lists(n, bounds), packed],
                        ["bucket", "settled", "ids", "marks", "starts", "counts", "prints"])
    return run


def _spans(ids: np.ndarray, marks: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row per document with its spans of covered words."""
    order = np.lexsort((starts, marks, ids))
    ids, marks, starts, ends = ids[order], marks[order], starts[order], ends[order]
    heads = np.flatnonzero((np.diff(ids, prepend=-1) != 0) | (np.diff(marks, prepend=0) != 0) | (np.arange(len(ids)) == 0))
    bounds = np.append(heads, len(ids))
    for at in range(0, len(heads), 20_000):
        part = bounds[at:at + 20_001]
        inside = slice(part[0], part[-1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[part[:-1]]), pa.array(marks[part[:-1]]), _lists(starts[inside], part - part[0]),
             _lists(ends[inside], part - part[0])], ["id", "mark", "starts", "ends"])


def _sort_bucket(width: int):
    """Find the windows of a bucket that occurred before, and pass on what tasks have settled."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            for settled in (False, True):
                rows = batch.filter(pa.array(np.asarray(batch.column(1)) == settled))
                ids, marks, starts, counts, prints = (np.asarray(rows.column(i).flatten()) for i in range(2, 7))
                if settled and len(ids):
                    yield from _spans(ids, marks, starts, starts + counts + np.int32(width - 1))
                elif len(ids):
                    parts.append((ids, marks, starts, counts, prints.view(np.uint64)))
        if not parts:
            return
        ids, marks, starts, counts, prints = map(np.concatenate, zip(*parts, strict=True))
        parts.clear()
        order = np.lexsort((starts, marks, ids))
        heads = (np.cumsum(counts) - counts)[order]
        ids, marks, starts, counts = ids[order], marks[order], starts[order], counts[order]
        run_of = np.repeat(np.arange(len(ids), dtype=np.int32), counts)
        within = np.arange(len(prints)) - np.repeat(np.cumsum(counts) - counts, counts)
        prints = prints[heads[run_of] + within]
        at = starts[run_of] + within.astype(np.int32)
        del within
        again = np.flatnonzero(_repeats(ids[run_of], marks[run_of], at, prints))
        if len(again):  # neighbouring windows of a run make one span
            joined = (np.diff(run_of[again], prepend=-1) == 0) & (np.diff(at[again], prepend=-2) == 1)
            first = np.flatnonzero(~joined)
            last = np.append(first[1:], len(again)) - 1
            of = run_of[again[first]]
            yield from _spans(ids[of], marks[of], at[again[first]], at[again[last]] + np.int32(width))
    return run


def remove_repeated_passages(documents: DataFrame, width: int = 20, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """One row per document: id, n_words, n_removed, and kept, the words that stay joined by one space.

    A word goes if a window over it also starts earlier: in a document with a
    smaller id, or further ahead in the same one. Null and empty texts have no
    words. Documents without an id come last, and rows with one id but
    different texts are different documents. Rows that repeat id and text are
    one document, so neither makes the other a repetition.
    """
    keyed = documents.select(F.col(id_col).cast("long").alias("real_id"), F.coalesce(
        F.col(id_col).cast("long"), F.lit(int(NO_ID))).alias("id"), F.xxhash64(text_col).alias("mark"),
        F.col(text_col).alias("text"))
    buckets = int((documents.agg(F.sum(F.octet_length(text_col))).first()[0] or 0) // BUCKET) + 1
    spans = (keyed.select("id", "mark", "text").mapInArrow(_runs(width, buckets), _RUNS)
             .repartitionById(buckets, "bucket").mapInArrow(_sort_bucket(width), _SPANS)
             .groupBy("id", "mark").agg(F.flatten(F.collect_list("starts")).alias("starts"),
                                        F.flatten(F.collect_list("ends")).alias("ends")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, end in row_ranges(batch.column(1), STEP):
                rows = batch.slice(at, end - at)
                total, removed, kept = [], [], []
                for text, starts, ends in zip(rows.column(1), rows.column(2), rows.column(3), strict=True):
                    words = (text.as_py() or "").encode().split()
                    total.append(len(words))
                    if starts.is_valid:
                        depth = np.zeros(len(words) + 1, np.int64)
                        np.add.at(depth, np.asarray(starts.values), 1)
                        np.add.at(depth, np.asarray(ends.values), -1)
                        words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
                    removed.append(total[-1] - len(words))
                    kept.append(b" ".join(words))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                     pa.array(kept, pa.binary()).cast(pa.string())], [id_col, "n_words", "n_removed", "kept"])

    return keyed.join(spans, ["id", "mark"], "left").select("real_id", "text", "starts", "ends").mapInArrow(
        cut, f"`{id_col}` long, n_words long, n_removed long, kept string")


def document_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document: its words, how many were removed as repetition, and a digest of the rest."""
    return remove_repeated_passages(table(spark, source_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
