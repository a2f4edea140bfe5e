"""Hard negatives: rows of another label that score close to an anchor's positives, but not too close.

The anchors are joined into spanning trees of near neighbours. Two anchors'
scores for a row differ by at most their distance times the row's length. So
the score at a parent bounds the score at its children, and a row is only
scored again where these bounds meet the window of scores that is looked for.

Anchors are a stated set of queries against all rows. They pass by in blocks
of bounded size, each sent to all tasks; a task keeps the best rows it has
seen for each anchor, and Spark merges these.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratabase.session import scratch_path, stored

#: Entries are coded as floor(SCALE * x), so that scores are whole numbers and ties are exact.
SCALE = 256
#: Anchors in one tree, and entries of anchors that are sent to all tasks at a time.
TREE, BLOCK = 1024, 4 << 20
NONE = -(1 << 62)


@dataclass
class Tree:
    """Anchors in the order of a visit that enters the largest branch last, each with its parent and its distance from it."""

    ids: np.ndarray
    labels: np.ndarray
    codes: np.ndarray
    parents: np.ndarray
    distances: np.ndarray


def spanning_tree(ids: np.ndarray, labels: np.ndarray, codes: np.ndarray) -> Tree:
    """The shortest tree over the anchors; its root hangs on the zero vector, whose scores are 0."""
    x = codes.astype(float)
    squares = (x * x).sum(1)
    parents, distances = np.full(len(x), -1), squares.copy()
    outside, joined = np.ones(len(x), bool), []
    while outside.any():
        at = int(np.where(outside, distances, np.inf).argmin()) if joined else 0
        outside[at] = False
        joined.append(at)
        far = np.maximum(squares + squares[at] - 2 * x @ x[at], 0)
        nearer = outside & ((far < distances) | (len(joined) == 1))
        parents[nearer], distances[nearer] = at, far[nearer]
    sizes, children = np.ones(len(x), int), [[] for _ in ids]
    for at in reversed(joined[1:]):
        sizes[parents[at]] += sizes[at]
        children[parents[at]].append(at)
    order, waiting = [], [0]
    while waiting:
        order.append(at := waiting.pop())
        waiting += sorted(children[at], key=lambda c: -sizes[c])
    place = np.append(np.argsort(order), -1)  # the root's parent stays -1
    return Tree(ids[order], labels[order], codes[order], place[parents[order]], np.sqrt(distances[order]))


class Search:
    """The best rows seen so far for some windows of scores of every anchor of a tree."""

    def __init__(self, tree: Tree, lowest: np.ndarray, highest: np.ndarray, most: int, same_label: bool):
        self.tree, self.lowest, self.highest, self.same_label = tree, lowest.copy(), highest, same_label
        self.scores = np.full((*lowest.shape, most), NONE)
        self.ids = np.zeros_like(self.scores)
        self.last_children = np.full(len(tree.ids) + 1, -1)
        self.last_children[tree.parents] = np.arange(len(tree.ids))

    def visit(self, ids: np.ndarray, labels: np.ndarray, codes: np.ndarray) -> int:
        """Look through some rows; returns how many scores were computed."""
        tree, computed = self.tree, 0
        largest = float(np.abs(codes).max(initial=0)) * float(np.abs(tree.codes).max()) * codes.shape[1]
        if largest >= 2 ** 62:
            raise OverflowError("the vectors' entries are too large for 64-bit scores")
        exact = float if largest < 2 ** 53 else np.int64
        rows, anchors = codes.astype(exact), tree.codes.astype(exact)
        lengths = np.sqrt((codes.astype(float) ** 2).sum(1)) * (1 + 1e-9)
        # Of every anchor with branches still ahead: known scores, and how far away the anchor is that they belong to.
        states = {-1: (np.zeros(len(ids)), np.zeros(len(ids)))}
        for at, parent in enumerate(tree.parents.tolist()):
            last = self.last_children[parent] == at
            scores, away = states.pop(parent) if last else map(np.copy, states[parent])
            away += tree.distances[at]
            low, high = self.lowest[at].min(), self.highest[at].max()
            reach = away * lengths + 1e-3
            hit = np.flatnonzero((scores + reach >= low) & (scores - reach <= high) & (ids != tree.ids[at])
                                 & ((labels == tree.labels[at]) == self.same_label))
            found = rows[hit] @ anchors[at]
            scores[hit], away[hit], computed = found, 0, computed + len(hit)
            if self.last_children[at] >= 0:
                states[at] = scores, away
            for k in range(self.lowest.shape[1]):
                inside = (found >= self.lowest[at, k]) & (found <= self.highest[at, k])
                if inside.any():
                    self.keep(at, k, found[inside].astype(np.int64), ids[hit[inside]])
        return computed

    def keep(self, at: int, k: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores[at, k], scores), np.append(self.ids[at, k], ids)
        best = np.lexsort((ids, -scores))[:self.scores.shape[2]]
        self.scores[at, k], self.ids[at, k] = scores[best], ids[best]
        self.lowest[at, k] = max(self.lowest[at, k], scores[best[-1]])  # ties may still come in by their id


def search(rows: DataFrame, trees: list[Tree], lowest: list[np.ndarray], highest: list[np.ndarray], most: int,
           same_label: bool) -> DataFrame:
    """(anchor_id, place, id, score, rank): the ``most`` best rows in each window of each anchor."""
    sent = rows.sparkSession.sparkContext.broadcast((trees, lowest, highest))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [Search(*x, most, same_label) for x in zip(*sent.value, strict=True)]
        for batch in batches:
            codes = batch["code"].flatten().to_numpy().reshape(len(batch), -1)
            for one in searches:
                one.visit(batch["id"].to_numpy(), batch["label"].to_numpy(), codes)
        for one in searches:
            at, place, k = np.nonzero(one.scores > NONE)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (one.tree.ids[at], place, one.ids[at, place, k], one.scores[at, place, k])],
                ["anchor_id", "place", "id", "score"])

    best = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "id")
    return rows.select("id", "label", "code").mapInArrow(run, "anchor_id long, place long, id long, score long").withColumn(
        "rank", F.row_number().over(best)).where(F.col("rank") <= most)


def coded_rows(df: DataFrame, is_anchor: Column | str, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """(id, label, code, anchor, nearby) of all rows that take part; near vectors often share ``nearby``."""
    is_anchor = F.expr(is_anchor) if isinstance(is_anchor, str) else is_anchor
    vectors = df.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                        F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    whole = vectors.where("id is not null and label is not null and size(vector) > 0 and "
                          "forall(vector, x -> x is not null and abs(x) < double('infinity') and not isnan(x))")
    width = whole.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.floor(SCALE * batch["vector"].flatten().to_numpy().reshape(len(batch), -1))
            if np.abs(codes).max(initial=0) >= 2 ** 31:
                raise OverflowError("the vectors' entries are too large for 64-bit scores")
            sides = codes @ np.random.default_rng(1).normal(size=(codes.shape[1], 16)) > 0
            offsets = pa.array(np.arange(len(batch) + 1) * codes.shape[1], pa.int32())
            code = pa.ListArray.from_arrays(offsets, pa.array(codes.astype(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], code, batch["anchor"], pa.array(sides @ (1 << np.arange(16)))],
                                             ["id", "label", "code", "anchor", "nearby"])

    return whole.where(F.size("vector") == (width["width"] if width else 0)).mapInArrow(
        run, "id long, label long, code array<long>, anchor boolean, nearby long")


def anchor_trees(rows: DataFrame) -> Iterator[Tree]:
    """Trees of at most TREE near anchors each, built by the tasks and handed over one by one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), TREE):
                part = batch.slice(at, TREE)
                tree = spanning_tree(part["id"].to_numpy(), part["label"].to_numpy(),
                                     part["code"].flatten().to_numpy().reshape(len(part), -1))
                yield pa.RecordBatch.from_arrays([pa.array([np.ravel(x)]) for x in vars(tree).values()], [*vars(tree)])

    single = rows.where("anchor").groupBy("id").agg(F.min(F.struct("label", "code", "nearby")).alias("row")).select("id", "row.*")
    trees = single.repartitionByRange("nearby", "id").sortWithinPartitions("nearby", "id").mapInArrow(
        run, "ids array<long>, labels array<long>, codes array<long>, parents array<long>, distances array<double>")
    for row in stored(trees, "anchor-trees").toLocalIterator():
        yield Tree(np.array(row.ids), np.array(row.labels), np.array(row.codes).reshape(len(row.ids), -1),
                   np.array(row.parents), np.array(row.distances))


def blocks(trees: Iterator[Tree]) -> Iterator[list[Tree]]:
    """Lists of trees with about BLOCK entries together."""
    block, size = [], 0
    for tree in trees:
        block.append(tree)
        size += tree.codes.size
        if size >= BLOCK:
            yield block
            block, size = [], 0
    if block:
        yield block


def hard_negatives(df: DataFrame, is_anchor: Column | str, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for all rows where ``is_anchor`` holds.

    An anchor's positives are the rows of its label with the highest scores;
    the negatives of each are the best rows of other labels that score between
    ``least`` and ``most`` percent of it. Scores are inner products of coded
    vectors; among equal ones the smaller id comes first. Ids and labels are
    whole numbers.

    Rows without an id, a label or a complete, finite vector take no part, nor
    do vectors of another length than most have. Rows that repeat an id each
    count, but only one of them is an anchor, and none is its own partner.
    """
    rows = stored(coded_rows(df, is_anchor, id_col, vector_col, label_col), "coded-vectors")
    path = scratch_path(df.sparkSession, "hard-negatives")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    df.sparkSession.createDataFrame([], schema).write.parquet(path)
    for block in blocks(anchor_trees(rows)):
        free = [np.full((len(t.ids), 1), 1 << 62) for t in block]
        near = stored(search(rows, block, [-x for x in free], free, positives, same_label=True).select(
            "anchor_id", F.col("rank").alias("positive"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
        # Of the anchors of one block, so their number is bounded.
        scores = {(r.anchor_id, r.positive): r.positive_score for r in near.toLocalIterator()}
        # Without a positive the window is empty.
        wanted = [np.array([[scores.get((i, k), -1) for k in range(1, positives + 1)] for i in t.ids.tolist()]) for t in block]
        found = search(rows, block, [np.where(w < 0, 1 << 62, -(-least * w // 100)) for w in wanted],
                       [np.where(w < 0, NONE, most * w // 100) for w in wanted], negatives, same_label=False)
        found.withColumn("positive", F.col("place") + 1).join(F.broadcast(near), ["anchor_id", "positive"]).select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")).write.mode("append").parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)
