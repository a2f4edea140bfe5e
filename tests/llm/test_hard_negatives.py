import numpy as np
import pytest

from stratabase.llm import hard_negatives as hard

SCHEMA = "vec_id long, embedding array<float>, label int, id string, code int, anchor string, place int"
ANCHOR = "vec_id % 10 = 0"


def frame(spark, rows):
    return spark.createDataFrame([(i, v, label, "x", 1, "a", 2) for i, v, label in rows], SCHEMA)


def brute_force(rows, every=10, positives=5, negatives=10):
    rows = [(i, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int), label) for i, v, label in rows]
    found = set()
    for anchor, a, own in rows:
        if anchor % every:
            continue
        scored = sorted((-int(a @ x), i, label) for i, x, label in rows if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == own][:positives]:
            near = [(s, i) for s, i, label in scored if label != own and 30 * -p <= 100 * -s <= 90 * -p][:negatives]
            found |= {(anchor, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(near, 1)}
    return found


def clustered(n, width=8, seed=2):
    """Invented vectors around a few centres, a third of them exact copies of one vector."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, width))
    x = centres[rng.integers(0, 6, n)] + 0.3 * rng.normal(size=(n, width))
    x[::3] = x[0]
    return [(i, (v / 3).astype(np.float32).tolist(), int(label)) for i, (v, label) in enumerate(zip(x, rng.integers(0, 3, n), strict=True))]


@pytest.mark.parametrize("tree, block", [(1024, 1 << 22), (7, 100)])
def test_equals_brute_force(spark, monkeypatch, tree, block):
    monkeypatch.setattr(hard, "TREE", tree)
    monkeypatch.setattr(hard, "BLOCK", block)
    rows = clustered(400)
    got = [tuple(r) for r in hard.hard_negatives(frame(spark, rows).repartition(4), ANCHOR).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(rows)


def test_tree_is_shortest_and_in_order():
    codes = np.random.default_rng(0).integers(-50, 50, (60, 4))
    tree = hard.spanning_tree(np.arange(60), np.zeros(60, int), codes)
    assert tree.parents[0] == -1 and all(p < i for i, p in enumerate(tree.parents))
    between = np.sqrt(((codes[:, None] - codes[None]) ** 2).sum(2))
    joined, total = {0}, 0
    while len(joined) < 60:  # the shortest edge out of what is joined, again and again
        length, to = min((between[a, b], b) for a in joined for b in range(60) if b not in joined)
        joined.add(to)
        total += length
    assert tree.distances[1:].sum() == pytest.approx(total)


def test_bounds_spare_scores():
    """In far-apart clusters, most rows need no score of their own for most anchors."""
    rng = np.random.default_rng(1)
    codes = np.repeat(np.eye(10, dtype=int) * 1000, 100, 0) + rng.integers(-5, 5, (1000, 10))
    ids, labels = np.arange(1000), np.zeros(1000, int)
    tree = hard.spanning_tree(ids[::10], labels[::10], codes[::10])
    free = np.full((100, 1), 1 << 62)
    search = hard.Search(tree, -free, free, 5, same_label=True)
    first = search.visit(ids, labels, codes)  # knows no scores to compare with yet
    assert search.visit(ids, labels, codes) < 0.3 * first


def test_odd_rows(spark):
    """Missing ids, labels, vectors and entries, undefined ones, other lengths, zero vectors and repeated ids."""
    rows = clustered(60, width=3)
    odd = [(None, [1.0, 1.0, 1.0], 1), (100, [1.0, 1.0, 1.0], None), (110, None, 1), (120, [None, 1.0, 1.0], 1), (130, [float("nan"), 1.0, 1.0], 1),
           (140, [float("inf"), 1.0, 1.0], 1), (150, [1.0], 1), (160, [], 1)]
    zero = [(200, [0.0, 0.0, 0.0], 1), (201, [0.0, 0.0, 0.0], 2)]
    got = {tuple(r) for r in hard.hard_negatives(frame(spark, [*rows, *odd, *zero]), ANCHOR).collect()}
    assert got == brute_force([*rows, *zero])
    repeated = hard.hard_negatives(frame(spark, [*rows, rows[0], rows[0]]), ANCHOR).collect()
    assert not any(r.anchor_id in (r.positive_id, r.negative_id) for r in repeated)
    assert {r.anchor_id for r in repeated} == {a for a, *_ in brute_force(rows)}
    for few in ([], odd, rows[:1]):
        assert hard.hard_negatives(frame(spark, few), ANCHOR).count() == 0
