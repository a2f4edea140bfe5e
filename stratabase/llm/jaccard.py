"""Near-duplicate documents: a join on the Jaccard similarity of their word n-grams.

Documents and n-grams form a sparse incidence matrix. Its product with its
transpose would hold the overlap of every pair of documents, but nearly all of
them are far below the threshold. So the product is not computed; a prefix
filter finds the pairs that can reach the threshold, and only those are compared:

* The matrix is dealt out in blocks of columns (n-grams). A block knows how
  many documents have each of its n-grams; those of a single document can't
  add to any overlap and are dropped.
* At a threshold of 80 % a document shares at least 80 % of its n-grams with
  each partner. Documents that share fewer with all others together have no
  partner and leave the matrix.
* In the rest, two partners must meet in the rarest of their shared n-grams,
  in as many as the size bound leaves open. Only there are pairs proposed, and
  their overlap is counted by intersecting their two whole rows.

Documents with equal n-gram sets are one row of the matrix. In a large group
of near copies not every pair is needed to know that they belong together: all
are first compared with the one that shares most with the others, and then
every proposed pair that is still in two components is compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratabase.llm.tables import table
from stratabase.llm.words import WordHasher, mix, row_ranges, window_hashes
from stratabase.operators.components import connected_components
from stratabase.session import stored

#: Bytes of text whose n-grams make one block of columns, and bytes handled at a time.
BLOCK, STEP = 32 << 20, 16 << 20

_PACKED = ("block int, ids array<long>, id_rows array<long>, id_sizes array<int>, "
           "rows array<long>, sizes array<int>, counts array<int>, columns array<long>")
_ENTRIES = ("id long, row long, size int, block int, rows array<long>, sizes array<int>, counts array<int>, "
            "columns array<long>, spread array<int>")
_ROWS = "row long, size int, columns array<long>, prefix array<long>"


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(sizes, rows, shingles): each text's distinct n-grams, one after another, and a hash of the set.

    A text of fewer words has its whole sequence as its only n-gram; without words it has none.
    """
    offsets, words = WordHasher(fold=True).hash_words(texts)
    grams, sets = window_hashes(words, width), []
    for start, end in zip(offsets[:-1], offsets[1:], strict=True):
        if end - start >= width:
            sets.append(np.unique(grams[start:end - width + 1]))
        else:  # the number of words goes in so that no longer n-gram looks alike
            sets.append(window_hashes(words[start:end], int(end - start)) ^ np.uint64(end - start)
                        if end > start else words[:0])
    sizes = np.array([len(s) for s in sets], np.int32)
    rows = np.array([mix(np.add.reduce(mix(s + np.uint64(1)), keepdims=True))[0] for s in sets], np.uint64)
    return sizes, rows, np.concatenate([words[:0], *sets])


def _pack(width: int, blocks: int):
    """Map texts to parts of column blocks: sparse rows, and the ids of the documents they stand for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, end in row_ranges(batch.column(1), STEP):
                ids, (sizes, rows, grams) = batch.column(0)[at:end], shingle_sets(batch.column(1)[at:end], width)
                home = (rows % np.uint64(blocks)).astype(np.int64)
                first = np.zeros(len(rows), bool)
                first[np.unique(rows, return_index=True)[1]] = True  # equal sets are one row
                owner = np.repeat(np.arange(len(rows)), sizes)
                owner, grams = owner[first[owner]], grams[first[owner]]
                block = (mix(grams) % np.uint64(blocks)).astype(np.int64)
                order = np.argsort(block, kind="stable")  # rows stay together inside a block
                owner, grams, bounds = owner[order], grams[order], np.searchsorted(block[order], np.arange(blocks + 1))
                out = {name: [] for name in ("block", "ids", "id_rows", "id_sizes", "rows", "sizes", "counts", "columns")}
                for b in range(blocks):
                    docs, mine = np.flatnonzero(home == b), owner[bounds[b]:bounds[b + 1]]
                    if not len(docs) and not len(mine):
                        continue
                    starts = np.flatnonzero(np.diff(mine, prepend=-1))
                    for name, value in zip(out, (b, ids.take(pa.array(docs)), rows[docs].view(np.int64), sizes[docs],
                                                 rows[mine[starts]].view(np.int64), sizes[mine[starts]],
                                                 np.diff(np.append(starts, len(mine))).astype(np.int32),
                                                 grams[bounds[b]:bounds[b + 1]].view(np.int64)), strict=True):
                        out[name].append(value)
                yield pa.RecordBatch.from_pydict(
                    {name: pa.array(values, pa.int32()) if name == "block" else _lists(values, name)
                     for name, values in out.items()})
    return run


def _lists(parts: list, name: str) -> pa.ListArray:
    kind = pa.int32() if name in ("id_sizes", "sizes", "counts", "spread") else pa.int64()
    values = [p.cast(kind) if isinstance(p, pa.Array) else pa.array(p, kind) for p in parts]
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, parts)]), pa.int32()),
                                    pa.concat_arrays(values) if values else pa.array([], kind))


def _entries(n: int, **columns: pa.Array) -> pa.RecordBatch:
    """A batch of _ENTRIES with nulls in the columns not given."""
    lists = {"rows": pa.int64(), "sizes": pa.int32(), "counts": pa.int32(), "columns": pa.int64(), "spread": pa.int32()}
    kinds = {"id": pa.int64(), "row": pa.int64(), "size": pa.int32(), "block": pa.int32(),
             **{name: pa.list_(kind) for name, kind in lists.items()}}
    return pa.RecordBatch.from_pydict({name: columns.get(name, pa.nulls(n, kind)) for name, kind in kinds.items()})


def _shared_columns(batches: Iterator[pa.RecordBatch], blocks: int) -> Iterator[pa.RecordBatch]:
    """Of whole column blocks, the entries of columns with several rows, and the documents listed there.

    The entries leave as parts of row blocks.
    """
    parts = []
    for batch in batches:
        ids = batch.column(1).flatten()
        if len(ids):
            yield _entries(len(ids), id=ids, row=batch.column(2).flatten(), size=batch.column(3).flatten())
        parts.append([np.asarray(batch.column(i).flatten()) for i in (4, 5, 6, 7)])
    if not parts:
        return
    rows, sizes, counts, columns = map(np.concatenate, zip(*parts, strict=True))
    del parts
    known, first, number = np.unique(rows, return_index=True, return_inverse=True)
    # A set met by several tasks came several times; each column block needs it once.
    kept = np.zeros(len(rows), bool)
    kept[first] = True
    columns, owner = columns[np.repeat(kept, counts)], np.repeat(number[kept], counts[kept]).astype(np.int32)
    order = np.argsort(columns, kind="stable")
    starts = np.flatnonzero(np.diff(columns[order], prepend=columns[order[0]] - 1)) if len(order) else order
    lengths = np.diff(np.append(starts, len(order)))
    spread = np.empty(len(order), np.int32)
    spread[order] = np.repeat(lengths, lengths)
    several = spread > 1
    columns, owner, spread = columns[several], owner[several], spread[several]
    block = known.view(np.uint64)[owner] % np.uint64(blocks)
    order = np.argsort(block, kind="stable")
    block, columns, owner, spread = block[order], columns[order], owner[order], spread[order]
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    counts = np.diff(np.append(starts, len(owner))).astype(np.int32)
    heads, edges = (np.searchsorted(b, np.arange(blocks + 1).astype(np.uint64)) for b in (block[starts], block))
    for b in np.flatnonzero(np.diff(heads)):
        mine, inside = slice(heads[b], heads[b + 1]), slice(edges[b], edges[b + 1])
        of = owner[starts[mine]]
        yield _entries(1, block=pa.array([b], pa.int32()), **{name: _lists([value], name) for name, value in (
            ("rows", known[of]), ("sizes", sizes[first][of]), ("counts", counts[mine]), ("columns", columns[inside]),
            ("spread", spread[inside]))})


def _candidate_rows(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Whole rows that share enough columns for a partner, the rarest first, and the prefix they must meet in."""
    parts = [[np.asarray(batch.column(i).flatten()) for i in range(1, 6)] for batch in batches]
    if not parts:
        return
    rows, sizes, counts, columns, spread = map(np.concatenate, zip(*parts, strict=True))
    known, first, number = np.unique(rows, return_index=True, return_inverse=True)
    shared = np.bincount(number, counts, len(known)).astype(np.int64)
    needed = -(-sizes[first].astype(np.int64) * percent // 100)
    enough = np.repeat((shared >= needed)[number], counts)
    owner, columns, spread = np.repeat(number, counts)[enough], columns[enough], spread[enough]
    columns = columns[np.lexsort((columns, spread, owner))]
    bounds = np.concatenate([[0], np.cumsum(shared[shared >= needed])])
    for k, i in enumerate(np.flatnonzero(shared >= needed)):
        mine = columns[bounds[k]:bounds[k + 1]]
        yield pa.RecordBatch.from_pydict({
            "row": pa.array(known[i:i + 1]), "size": pa.array(sizes[first[i]:first[i] + 1]),
            "columns": _lists([mine], "columns"), "prefix": _lists([mine[:shared[i] - needed[i] + 1]], "columns")})


def incidence(documents: DataFrame, width: int, id_col: str, text_col: str) -> tuple[DataFrame, int]:
    """Stored entries of the matrix, documents (id, row, size) and parts of row blocks, and the number of blocks."""
    total = documents.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks = int(total // BLOCK) + 1
    packed = documents.select(F.col(id_col).cast("long").alias("id"), text_col).mapInArrow(_pack(width, blocks), _PACKED)
    return stored(packed.repartitionById(blocks, "block").mapInArrow(
        lambda batches: _shared_columns(batches, blocks), _ENTRIES), "incidence"), blocks


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: id, n_shingles, component_id.

    Two documents are linked if their n-gram sets overlap in at least
    ``percent`` % of their union. ``component_id`` is the smallest id that
    links reach, the document's own included. Null texts and texts without
    words have no n-grams and no links; their component is their own id. Rows
    that repeat an id are each returned; a null id is never the smallest if
    there is another.
    """
    entries, blocks = incidence(documents, width, id_col, text_col)
    rows = (entries.where("rows IS NOT NULL").select("block", "rows", "sizes", "counts", "columns", "spread")
            .repartitionById(blocks, "block").mapInArrow(lambda batches: _candidate_rows(batches, percent), _ROWS))
    roots = link_rows(stored(rows, "matrix-rows"), percent)
    found = (entries.where("rows IS NULL").select("id", "row", "size")
             .join(roots, F.col("row") == F.col("node"), "left")
             .select("id", "size", F.coalesce("root", "row").alias("root")))
    smallest = found.where("size > 0").groupBy("root").agg(F.min("id").alias("smallest"))
    return found.join(smallest, (found.root == smallest.root) & (found["size"] > 0), "left").select(
        F.col("id").alias(id_col), F.col("size").cast("long").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("smallest")).otherwise(F.col("id")).alias("component_id"))


def link_rows(rows: DataFrame, percent: int) -> DataFrame:
    """(node, root) of matrix rows: rows with one root are connected, a missing row is its own root."""
    # ``reach`` counts the shared columns from this one on: what two rows can have in
    # common if this is the first column where they meet.
    shared = F.size("columns")
    postings = stored(rows.select("row", "size", (shared / F.col("size")).alias("quality"), shared.alias("shared"),
                                  F.posexplode("prefix").alias("rank", "column"))
                      .select("column", "row", "size", "quality", (F.col("shared") - F.col("rank")).alias("reach")), "postings")
    centre = postings.groupBy("column").agg(F.max_by(
        F.struct("row", "size", "reach"), F.struct("quality", "row")).alias("b"))
    around = postings.join(centre, "column").where(F.col("row") != F.col("b.row")).where(
        _possible(F.col("size"), F.col("reach"), F.col("b.size"), F.col("b.reach"), percent))
    roots = connected_components(_linked(around.select("row", F.col("b.row").alias("other")), rows, percent))

    labelled = postings.join(roots, F.col("row") == F.col("node"), "left").withColumn("root", F.coalesce("root", "row"))
    main = labelled.groupBy("column").agg(F.max_by("root", F.struct("quality", "row")).alias("main"))
    others = labelled.select("column", *[F.col(c).alias(f"b_{c}") for c in ("row", "root", "size", "reach")])
    apart = (labelled.join(main, "column").where("root != main").join(others, "column").where("root != b_root")
             .where(_possible(F.col("size"), F.col("reach"), F.col("b_size"), F.col("b_reach"), percent)))
    links = _linked(apart.select("row", F.col("b_row").alias("other")), rows, percent)
    if links.isEmpty():
        return roots
    return connected_components(links.union(roots.select("node", "root")))


def _possible(size: Column, reach: Column, other_size: Column, other_reach: Column, percent: int) -> Column:
    """Whether the columns still ahead of two rows suffice for the overlap that their sizes ask for."""
    return F.least(reach, other_reach) * (100 + percent) >= (size + other_size) * percent


def _linked(pairs: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """Of the pairs (row, other), the different ones (a, b) whose overlap reaches the threshold."""
    pairs = pairs.select(F.least("row", "other").alias("a"), F.greatest("row", "other").alias("b")).distinct()
    a = rows.select(F.col("row").alias("a"), F.col("size").alias("a_size"), F.col("columns").alias("a_columns"))
    b = rows.select(F.col("row").alias("b"), F.col("size").alias("b_size"), F.col("columns").alias("b_columns"))
    overlap = F.size(F.array_intersect("a_columns", "b_columns"))
    return stored(pairs.join(a, "a").join(b, "b").where(
        overlap * 100 >= (F.col("a_size") + F.col("b_size") - overlap) * percent).select("a", "b"), "linked-rows")


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document: the size of its n-gram set and the component of near duplicates it is in."""
    return near_duplicates(table(spark, source_dir, "documents"))
