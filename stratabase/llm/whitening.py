"""Embedding whitening by spectral divide and conquer.

Vectors are coded as whole numbers, so that equal ones can be told exactly,
and the covariance is taken over the distinct ones. The polar factor of the
shifted covariance, found by dynamically weighted Halley iterations (QDWH),
gives the projector on all eigenvectors above the shift. It splits the space
into two invariant subspaces, which are split again until single components
remain. The components, a matrix as wide as the vectors, are then sent to all
tasks, which whiten the vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratabase.llm.tables import table
from stratabase.session import stored

#: A vector's entry c is coded as floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 64, 1_000_000
EPS = float(np.finfo(float).eps)


def polar(a: np.ndarray) -> np.ndarray:
    """Orthogonal polar factor of a symmetric matrix: its eigenvectors with the signs of their eigenvalues."""
    x, low, identity = a / np.linalg.norm(a), EPS, np.eye(len(a))
    for _ in range(12):
        # Weights that lift the smallest singular value, at least ``low``, as far as one iteration can.
        d = np.cbrt(4 * (1 - low ** 2) / low ** 4)
        root = np.sqrt(1 + d)
        p = root + 0.5 * np.sqrt(8 - 4 * d + 8 * (2 - low ** 2) / (low ** 2 * root))
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        before = x
        if r > 100:  # ill-conditioned: through an orthogonal basis
            upper, lower = np.split(np.linalg.qr(np.vstack([np.sqrt(r) * x, identity]))[0], 2)
            x = q / r * x + (p - q / r) / np.sqrt(r) * upper @ lower.T
        else:
            x = q / r * x + (p - q / r) * np.linalg.solve(identity + r * x @ x, x)
        x = (x + x.T) / 2
        low = min(low * (p + q * low ** 2) / (1 + r * low ** 2), 1.0)
        if np.linalg.norm(x - before) < 1e-9:
            break
    return x


def invariant_halves(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of the eigenvectors above and below a shift; None if all eigenvalues are equal."""
    n = len(a)
    center = np.trace(a) / n
    spread = np.linalg.norm(a - center * np.eye(n)) / np.sqrt(n)
    if spread <= 4 * EPS * np.linalg.norm(a):
        return None
    # The eigenvalues' mean always lies between two of them. A shift right at one gives no projector; then others are tried.
    for shift in (center, *(center + spread * np.linspace(-0.9, 0.9, 14))):
        projector = (polar(a - shift * np.eye(n)) + np.eye(n)) / 2
        rank = round(np.trace(projector))
        if 0 < rank < n and np.abs(projector @ projector - projector).max() < 1e-11:
            left, columns = projector.copy(), []
            for _ in range(rank):  # each time the column that reaches furthest out of the span of those before
                columns.append(int((left ** 2).sum(0).argmax()))
                unit = left[:, columns[-1]] / np.linalg.norm(left[:, columns[-1]])
                left -= np.outer(unit, unit @ left)
            basis = np.linalg.qr(projector[:, columns], mode="complete")[0]
            return basis[:, :rank], basis[:, rank:]
    return None


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix in falling order, and its unit eigenvectors as columns."""
    halves = invariant_halves(a) if len(a) > 1 else None
    if halves is None:
        return np.diag(a), np.eye(len(a))
    parts = [(basis, *eigenvectors(basis.T @ a @ basis)) for basis in halves]
    values, vectors = np.concatenate([e for _, e, _ in parts]), np.hstack([basis @ v for basis, _, v in parts])
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Whitening:
    """What all tasks need to know: the number and sums of the distinct codes, and the components."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def deviations(self, codes: np.ndarray) -> np.ndarray:
        """n * code - sum of codes, exactly."""
        if self.n * (np.abs(codes).max(initial=0) + 1.0) * 2 >= 2 ** 62:
            raise OverflowError("the vectors' entries are too large to be whitened exactly")
        return self.n * codes - self.sums

    def whiten(self, codes: np.ndarray) -> np.ndarray:
        return self.deviations(codes) / self.n @ self.components / np.sqrt(self.variances)


def _coded(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors take part, and the codes of these."""
    fits = pc.fill_null(pc.equal(pc.list_value_length(column), width), False)
    entries = column.filter(fits).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)
    finite, keep = np.isfinite(entries).all(1), fits.to_numpy(zero_copy_only=False).copy()
    keep[keep] = finite
    codes = np.floor(SCALE * entries[finite]) + SHIFT
    if np.abs(codes).max(initial=0) >= 2 ** 52:
        raise OverflowError("the vectors' entries are too large to be coded")
    return keep, codes.astype(np.int64)


def _total(codes: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of ``measure`` over all codes: every task adds up its own, and Spark adds those by place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total = total + measure(batch.column(0).flatten().to_numpy().reshape(-1, width))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    rows = codes.mapInArrow(run, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return rows.toPandas().sort_values("place")["value"].to_numpy()


def fit(df: DataFrame, vector_col: str = "embedding", most: int = 16) -> Whitening | None:
    """Components with the greatest variance, at most ``most``, over the distinct coded vectors of all rows.

    Null vectors and those with null, infinite or undefined entries take no
    part, nor do vectors of another length than most have. Directions without
    variance are no components, so equal vectors have none. None without vectors.
    """
    vectors = df.select(F.col(vector_col).alias("vector")).where("size(vector) > 0")
    commonest = vectors.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if commonest is None:
        return None
    width = commonest["width"]

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = _coded(batch.column(0), width)[1]
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(
                pa.array(np.arange(len(codes) + 1) * width, pa.int32()), pa.array(codes.ravel()))], ["code"])

    codes = stored(vectors.mapInArrow(code, "code array<long>").distinct(), "vector-codes")
    counted = _total(codes, width, lambda x: np.append(len(x), x.sum(0)), "long")
    if not len(counted):
        return None
    model = Whitening(int(counted[0]), counted[1:], np.ones(width), np.eye(width), np.ones(width))

    def products(x: np.ndarray) -> np.ndarray:
        centred = model.whiten(x)
        return (centred.T @ centred).ravel()

    covariance = _total(codes, width, products, "double").reshape(width, width) / model.n
    variances, components = eigenvectors((covariance + covariance.T) / 2)
    kept = (np.arange(width) < most) & (variances > width * EPS * np.trace(covariance))
    model = Whitening(model.n, model.sums, variances[kept], components[:, kept], variances[kept] / np.trace(covariance)
                      if kept.any() else variances[kept])
    if kept.any():
        found = _total(codes, width, products, "double").reshape(kept.sum(), -1) / model.n
        model.identity_error = float(np.abs(found - np.eye(len(found))).max())
    return model


def whiten(df: DataFrame, model: Whitening, vector_col: str = "embedding") -> DataFrame:
    """Add ``deviation``, the exact squared distance of n * code from the sum of codes, and the list ``whitened``.

    Rows whose vector takes no part (see ``fit``) are dropped; existing columns of these names are replaced.
    """
    fields = [f for f in df.schema if f.name not in ("deviation", "whitened")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, codes = _coded(batch[vector_col], len(model.sums))
            far = model.deviations(codes)
            if len(model.sums) * float(np.abs(far).max(initial=0)) ** 2 >= 2 ** 63:
                raise OverflowError("squared deviations don't fit 64 bits")
            values = model.whiten(codes)
            offsets = pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32())
            rows = batch.filter(pa.array(keep))
            yield pa.RecordBatch.from_arrays(
                [*(rows[f.name] for f in fields), pa.array((far ** 2).sum(1)), pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))],
                [*(f.name for f in fields), "deviation", "whitened"])

    return df.mapInArrow(run, T.StructType([*fields, T.StructField("deviation", T.LongType()),
                                            T.StructField("whitened", T.ArrayType(T.DoubleType()))]))


def components_of_rows(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", most: int = 16) -> DataFrame:
    """Whiten all vectors by their own components: one row per vector and component."""
    model = fit(df, vector_col, most)
    if model is None:
        model = Whitening(0, np.zeros(1, np.int64), np.ones(0), np.ones((1, 0)), np.ones(0))
    rows = whiten(df.select(id_col, vector_col), model, vector_col).select(
        id_col, "deviation", F.posexplode("whitened").alias("place", "whitened"))
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return rows.select(id_col, (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                       "whitened", explained[F.col("place")].alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whiten all embeddings: one row per vector and component."""
    return components_of_rows(table(spark, source_dir, "embeddings"))
