"""Quality classifier: a convolutional network over the bytes of a text, in numpy.

Learned filters slide over all bytes. Their responses are max-pooled in
overlapping chunks that cover the whole document, each chunk gets a score, and
the mean and the lowest of the chunk scores give one probability. Bytes that
repeat what stood a few places before are marked, so the filters can tell
running text from a repeated word.

The network is trained on a bounded sample of labelled documents, and then
applied to every document by all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratabase.llm.tables import fold_of, table

#: Filter width in bytes, number of filters, and half the length of a chunk: chunks overlap by half.
WIDTH, FILTERS, STEP = 4, 8, 256
#: Longest distance at which repetition is seen, and how many bytes must repeat.
LAG, RUN = 28, 8
#: Bytes taken through the network at a time.
PIECE = 1 << 17


def symbols(data: np.ndarray) -> np.ndarray:
    """Each byte, plus 256 where it belongs to a stretch that repeats text at most LAG bytes before."""
    repeated = np.zeros(len(data), bool)
    for lag in range(2, LAG + 1):
        if len(data) < lag + RUN:
            break
        same = data[lag:] == data[:-lag]
        for shift in (1, 2, 4):  # stretches of 2, 4 and then 8 equal bytes
            same = same[:-shift] & same[shift:]
        repeated[lag + RUN - 1:] |= same
    return data + repeated * np.intp(256)


class ByteNetwork:
    """Filters over byte positions, then a linear score for each chunk, then one probability."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.filters = rng.normal(0, 0.3, (WIDTH, FILTERS, 512)).astype(np.float32)
        self.bias = np.zeros(FILTERS, np.float32)
        self.chunk = rng.normal(0, 0.3, FILTERS).astype(np.float32)
        self.combine = np.array([1.0, 0.2, 0.0], np.float32)  # of the mean and lowest chunk score, and a constant

    def respond(self, data: np.ndarray, at: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Response of every filter at data[at:end], and the symbols it was computed from."""
        back = min(at, LAG + RUN)
        code = symbols(data[at - back:end + WIDTH - 1])[back:]
        code = np.concatenate([code, np.zeros(end - at + WIDTH - 1 - len(code), np.intp)])
        total = np.empty((FILTERS, end - at), np.float32)
        for f in range(FILTERS):
            self.filters[0, f].take(code[:end - at], out=total[f], mode="clip")
            for k in range(1, WIDTH):
                total[f] += self.filters[k, f].take(code[k:k + end - at], mode="clip")
        return total, code

    def combined(self, blocks: np.ndarray) -> float:
        """Probability from the largest response of each filter in every block of a text.

        Two neighbouring blocks make a chunk; a single block is a chunk of its own.
        """
        pooled = np.maximum(blocks[:, :-1], blocks[:, 1:]) if blocks.shape[1] > 1 else blocks
        scores = self.chunk @ np.maximum(pooled + self.bias[:, None], 0)
        z = self.combine[0] * scores.mean() + self.combine[1] * scores.min() + self.combine[2]
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    def score(self, texts: list[bytes]) -> list[float]:
        """Probability for each text that it is good. The empty text counts as one line end."""
        texts = [t or b"\n" for t in texts]
        lengths = np.array([len(t) for t in texts], np.int64)
        # Texts start at block borders, with room between them that no repetition reaches across.
        starts = np.concatenate([[0], np.cumsum(-(-(lengths + LAG + RUN) // STEP) * STEP)])
        data, outside = np.zeros(starts[-1], np.uint8), np.ones(starts[-1], bool)
        for text, start in zip(texts, starts[:-1], strict=True):
            data[start:start + len(text)] = np.frombuffer(text, np.uint8)
            outside[start:start + len(text)] = False
        blocks = []
        for at in range(0, len(data), PIECE):
            end = min(at + PIECE, len(data))
            total, _ = self.respond(data, at, end)
            total[:, outside[at:end]] = -np.inf
            blocks.append(total.reshape(FILTERS, -1, STEP).max(2))
        blocks = np.concatenate(blocks, 1)
        return [self.combined(blocks[:, start // STEP:(start + n - 1) // STEP + 1])
                for start, n in zip(starts[:-1], lengths, strict=True)]

    def fit(self, texts: list[bytes], labels: np.ndarray, epochs: int = 8, batch: int = 16,
            rate: float = 0.01, seed: int = 0) -> ByteNetwork:
        """Adam on the logistic loss; only the positions that won the pooling get a gradient."""
        rng = np.random.default_rng(seed)
        params = [self.filters, self.bias, self.chunk, self.combine]
        moments = [[np.zeros_like(p), np.zeros_like(p)] for p in params]
        steps = 0
        for _ in range(epochs):
            order = rng.permutation(len(texts))
            for at in range(0, len(order), batch):
                grads = [np.zeros_like(p) for p in params]
                for i in order[at:at + batch]:
                    self._add_gradient(texts[i], labels[i], grads)
                steps += 1
                for p, g, (m, v) in zip(params, grads, moments, strict=True):
                    g /= batch
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    p -= rate * (m / (1 - 0.9 ** steps)) / (np.sqrt(v / (1 - 0.99 ** steps)) + 1e-6)
        return self

    def _add_gradient(self, text: bytes, label: float, grads: list[np.ndarray]) -> None:
        data = np.frombuffer(text or b"\n", np.uint8)
        total, code = self.respond(data, 0, len(data))
        total = np.pad(total, ((0, 0), (0, -len(data) % STEP)), constant_values=-np.inf).reshape(FILTERS, -1, STEP)
        at = total.argmax(2)
        pooled = np.take_along_axis(total, at[:, :, None], 2)[:, :, 0].T
        at = at.T + np.arange(at.shape[1])[:, None] * STEP
        if len(pooled) > 1:
            later = pooled[1:] > pooled[:-1]
            pooled, at = np.where(later, pooled[1:], pooled[:-1]), np.where(later, at[1:], at[:-1])
        active = np.maximum(pooled + self.bias, 0)
        scores = active @ self.chunk
        lowest = int(scores.argmin())
        inputs = np.array([scores.mean(), scores[lowest], 1], np.float32)
        error = 1 / (1 + np.exp(-np.clip(self.combine @ inputs, -30, 30))) - label
        grads[3] += error * inputs
        by_chunk = np.full(len(scores), error * self.combine[0] / len(scores), np.float32)
        by_chunk[lowest] += error * self.combine[1]
        grads[2] += by_chunk @ active
        back = by_chunk[:, None] * self.chunk * (active > 0)
        grads[1] += back.sum(0)
        which = np.broadcast_to(np.arange(FILTERS), at.shape)
        for k in range(WIDTH):
            np.add.at(grads[0][k], (which, code[at + k]), back)


def training_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int, longest: int = 1 << 20,
                    most: int = 64 << 20, id_col: str = "doc_id", text_col: str = "text") -> pd.DataFrame:
    """(text, label) of at most ``rows`` labelled documents drawn by a hash of their id, the same in every run.

    The ids are drawn first, so that no other text leaves its task. Null texts
    and labels are left out, and so are texts of more than ``longest`` bytes and
    those that would take the sample over ``most`` bytes: it is held in memory.
    """
    documents = documents.select(F.col(id_col), F.col(text_col).alias("text")).where("text is not null")
    known = labels.where(F.col(label).isNotNull()).groupBy(id_col).agg(F.max(label).alias("label"))
    drawn = known.join(documents.select(id_col), id_col, "left_semi").orderBy(
        F.xxhash64(F.lit(17), id_col), id_col).limit(rows).toPandas()
    if drawn.empty:
        return pd.DataFrame({"text": [], "label": []})
    spark, kind = documents.sparkSession, known.schema
    found = documents.join(F.broadcast(spark.createDataFrame(drawn, kind)), id_col)
    sizes = found.groupBy(id_col).agg(F.sum(F.octet_length("text").cast("long")).alias("size")).toPandas()
    sizes = drawn.merge(sizes, on=id_col)
    sizes = sizes[sizes["size"] <= longest]
    drawn = sizes[sizes["size"].cumsum() <= most][[id_col, "label"]]
    found = documents.join(F.broadcast(spark.createDataFrame(drawn, kind)), id_col)
    return found.toPandas().sort_values([id_col, "text"])[["text", "label"]]


def train(documents: DataFrame, labels: DataFrame, rows: int = 2500, label: str = "quality", id_col: str = "doc_id",
          text_col: str = "text") -> ByteNetwork:
    """Fit the network on at most ``rows`` labelled documents.

    Without examples of both labels there is nothing to learn, and every text scores 0.5.
    """
    sample = training_sample(documents, labels, label, rows, id_col=id_col, text_col=text_col)
    network = ByteNetwork()
    if sample.label.nunique() < 2:
        network.combine[:] = 0
        return network
    return network.fit([t.encode() for t in sample.text], sample.label.to_numpy(np.float32))


def add_scores(df: DataFrame, network: ByteNetwork, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add ``score_col``, the probability that the text is good; a null text scores like an empty one.

    An existing column of that name is replaced.
    """
    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            encoded, scores, at = [(t or "").encode() for t in part], [], 0
            sizes = np.cumsum([len(t) for t in encoded])
            while at < len(encoded):
                end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + 8 * PIECE)))
                scores += network.score(encoded[at:end])
                at = end
            yield pd.Series(scores, dtype="float64")

    return df.withColumn(score_col, score(F.col(text_col)))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all documents with a network that never saw the labels of the held-out fifth."""
    documents, labels = table(spark, source_dir, "documents"), table(spark, source_dir, "labels")
    held_out = fold_of("doc_id", 5) == 0
    network = train(documents, labels.where(~held_out))
    return add_scores(documents.select("doc_id", "text"), network).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
