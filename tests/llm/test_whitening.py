import numpy as np
import pytest

from stratabase.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, label int, deviation string, whitened int, place int"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, None, "d", 1, 2) for i, v in vectors], SCHEMA)


def brute_force(vectors, most=16):
    """Exact whole-number deviations, and the library's own eigenvectors."""
    x = np.array([[int(np.floor(64 * float(np.float32(c)))) + 1_000_000 for c in v] for v in vectors])
    distinct = np.unique(x, axis=0)
    n, total = len(distinct), distinct.sum(0)
    centred = (n * distinct - total) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:most], axes[:, ::-1][:, :most]
    return n, ((n * x - total) ** 2).sum(1), (n * x - total) / n @ axes / np.sqrt(values), values / np.trace(centred.T @ centred / n)


@pytest.mark.parametrize("values", [[3, 2, 1], [5, 5, 5], [2, 2, 1, 1, 0, 0, 0], [1e6, 1, 1e-6, 0], [1, -1, 0], list(range(40)),
                                    [1 + 1e-9, 1, 7], [4]])
def test_eigenvectors(values):
    """Matrices with known eigenvalues: repeated, close, zero, and of very different size."""
    axes = np.linalg.qr(np.random.default_rng(len(values)).normal(size=(len(values),) * 2))[0]
    a = axes * values @ axes.T
    a = (a + a.T) / 2
    found, vectors = whitening.eigenvectors(a)
    size = np.abs(values).max()
    assert np.allclose(found, sorted(values, reverse=True), rtol=0, atol=1e-13 * size * len(values))
    assert np.abs(vectors.T @ vectors - np.eye(len(a))).max() < 1e-13 * len(a)
    assert np.abs(a @ vectors - vectors * found).max() < 1e-13 * size * len(a)


def test_rows_equal_brute_force(spark):
    """Invented vectors with repeats, which count once for the components but all get a result."""
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(150, 6)) * [3, 2, 1.5, 1, 0.5, 0.2]).astype(np.float32).tolist()
    vectors += vectors[:50] * 3
    n, deviation, whitened, explained = brute_force(vectors, most=4)
    got = whitening.components_of_rows(frame(spark, enumerate(vectors)).repartition(5), most=4).collect()
    assert len(got) == 4 * len(vectors)
    signs = {r.component: np.sign(r.whitened * whitened[0, r.component - 1]) for r in got if r.vec_id == 0}
    for r in got:
        assert (r.n, r.deviation) == (n, deviation[r.vec_id])
        assert r.whitened * signs[r.component] == pytest.approx(whitened[r.vec_id, r.component - 1], abs=1e-10)
        assert r.explained == pytest.approx(explained[r.component - 1]) and r.identity_error < 1e-10


def test_odd_rows(spark):
    """Null vectors and entries, undefined ones, other lengths and a direction without variance; missing and repeated ids."""
    odd = [(1, [1.0, 2.0, 0.0]), (1, [1.0, 2.0, 0.0]), (None, [3.0, 1.0, 0.0]), (2, None), (3, [None, 1.0, 1.0]), (4, [float("nan"), 1.0, 1.0]),
           (5, [float("inf"), 1.0, 1.0]), (6, []), (7, [1.0]), (8, [-2.0, 5.0, 0.0])]
    got = whitening.components_of_rows(frame(spark, odd)).collect()
    assert sorted((str(r.vec_id), r.component) for r in got) == sorted((str(i), k) for i in (1, 1, None, 8) for k in (1, 2))
    assert {r.n for r in got} == {3}
    for rows in ([], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):  # without variance there are no components
        assert whitening.components_of_rows(frame(spark, rows)).count() == 0


def test_embeddings(spark, sf_dir):
    rows = whitening.whitened_embeddings(spark, sf_dir).collect()
    data = spark.read.parquet(f"{sf_dir}/embeddings.parquet").orderBy("vec_id").collect()
    n, deviation, whitened, _ = brute_force([r.embedding for r in data])
    place = {r.vec_id: i for i, r in enumerate(data)}
    assert len(rows) == 16 * len(data) and max(r.identity_error for r in rows) < 1e-9
    assert all((r.n, r.deviation) == (n, deviation[place[r.vec_id]]) for r in rows)
    assert all(abs(abs(r.whitened) - abs(whitened[place[r.vec_id], r.component - 1])) < 1e-8 for r in rows)
