"""Toxicity scores by weak supervision.

Many simple voters look at a text: each votes if the text holds one word or
one word beginning of a lexicon, or shows a pattern such as shouting. The
lexicon is drawn from labelled examples. A generative model then explains the
votes by a hidden class: it estimates how often each voter votes in either
class, its accuracy, and how the voters' votes correlate, and so gives every
sample text a posterior label without counting agreeing voters twice. A linear
classifier over a wider vocabulary learns these posterior labels and scores
all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratabase.llm.quality import training_sample
from stratabase.llm.tables import fold_of, table
from stratabase.llm.words import NOT_ALPHANUMERIC, WordHasher

#: Bytes of a word beginning that counts as a token of its own.
STEM = 5
#: Share of the given labels taken to be wrong, and how many clean texts flagged are as bad as a toxic one missed
#: (if there were as many of either).
WRONG_LABELS, MISSED = 0.001, 5
#: Most lexicon voters, and most tokens that the classifier weighs.
VOTERS, VOCABULARY = 96, 1024


def tokens(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text number, token hash) pairs: words and word beginnings, A-Z as a-z.

    With ``wanted``, a sorted array of hashes, only those tokens are returned.
    """
    hasher, owners, found = WordHasher(NOT_ALPHANUMERIC, fold=True), [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for data, starts, ends, owner in hasher.pieces(texts):
        words, stems = hasher.hash_spans(data, starts, ends, np.minimum(starts + STEM, ends))
        for hashes in (words, stems ^ np.uint64(1)):  # a short word and the same beginning are two tokens
            if wanted is not None:
                near = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
                keep = wanted[near] == hashes
                hashes, kept = hashes[keep], owner[keep]
            else:
                kept = owner
            owners.append(kept)
            found.append(hashes)
    known, place = np.unique(np.concatenate(found), return_inverse=True)
    pairs = np.unique(np.concatenate(owners) * max(len(known), 1) + place)
    return pairs // max(len(known), 1), known[pairs % max(len(known), 1)] if len(pairs) else known


def patterns(texts: pd.Series) -> np.ndarray:
    """Votes of the pattern voters: shouting, rows of marks, and direct address next to an exclamation mark."""
    return np.column_stack([texts.str.count(r"[A-Z]") > 0.3 * texts.str.len() + 5, texts.str.contains(r"[!?]{3}"),
                            texts.str.contains(r"(?i)\byou\b[^.!?]{0,40}!")]).astype(float)


def label_model(votes: np.ndarray, start: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Posterior probability of the hidden class for each row of votes.

    A voter that fires adds the logarithm of how much likelier it fires in one
    class than in the other, its accuracy, divided by the number of voters that
    share this evidence: one plus its correlations, inside the classes, with
    the others that fire too. A voter that stays silent says nothing; that none fires at
    all is a vote of its own. Rates, correlations and the class of every row
    are estimated together. The label given to an example, ``start``, votes too, as one that is seldom wrong.
    """
    votes = np.column_stack([votes, ~votes.any(1)]).astype(float)
    posterior = start.astype(float)
    for _ in range(rounds):
        classes = (1 - posterior, posterior)
        rates = [(w @ votes + 1) / (w.sum() + 2) for w in classes]
        spread = sum((w[:, None] * (votes - r)).T @ (votes - r) for w, r in zip(classes, rates, strict=True))
        scale = np.sqrt(np.diag(spread)) + 1e-9
        shared = np.clip(spread / scale / scale[:, None], 0, 1)
        np.fill_diagonal(shared, 0)
        shared[shared < 0.1] = 0  # chance correlations of a finite sample
        share = np.clip(posterior.mean(), 1e-3, 1 - 1e-3)
        z = (votes / (1 + votes @ shared)) @ np.log(rates[1] / rates[0]) + np.log(share / (1 - share))
        z += np.where(start > 0.5, 1, -1) * np.log((1 - WRONG_LABELS) / WRONG_LABELS)
        posterior = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    return posterior


@dataclass
class ToxicityModel:
    """Token hashes in ascending order, their weights, and a constant."""

    hashes: np.ndarray
    weights: np.ndarray
    constant: float

    def score(self, texts: pa.Array) -> np.ndarray:
        total = np.full(len(texts), self.constant)
        if len(self.hashes):
            owner, token = tokens(texts, self.hashes)
            total += np.bincount(owner, self.weights[np.searchsorted(self.hashes, token)], len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit(sample: pd.DataFrame) -> ToxicityModel:
    """Lexicon, label model and classifier from a sample of (text, label) rows.

    Without examples of both labels every text gets the same score, the sample's share of toxic texts.
    """
    n, toxic = len(sample), sample.label.to_numpy(float)
    if not n or not 0 < toxic.sum() < n:
        share = np.clip(toxic.mean() if n else 0.0, 1e-3, 1 - 1e-3)
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log(share / (1 - share))))
    parts = [(at, *tokens(pa.array(sample.text[at:at + 500]))) for at in range(0, n, 500)]  # a part's repeats go before the next is split
    owner, token = np.concatenate([at + o for at, o, _ in parts]), np.concatenate([t for *_, t in parts])
    known, place = np.unique(token, return_inverse=True)
    inside, overall = np.bincount(place, toxic[owner]), np.bincount(place)
    # How surely a token is commoner in toxic texts: difference of rates over its standard error.
    rates, clean = inside / toxic.sum(), (overall - inside) / (n - toxic.sum())
    error = np.sqrt((overall + 1) / n * (1 / toxic.sum() + 1 / (n - toxic.sum())))
    order = np.argsort(-(rates - clean) / error, kind="stable")
    lexicon = order[:VOTERS][((rates - clean) / error)[order[:VOTERS]] > 4]
    chosen = np.unique(np.concatenate([lexicon, order[:VOCABULARY]]))
    column = np.full(len(known), -1)
    column[chosen] = np.arange(len(chosen))
    keep = column[place] >= 0
    present = np.zeros((n, len(chosen)), np.float32)
    present[owner[keep], column[place[keep]]] = 1
    votes = np.hstack([present[:, column[lexicon]], patterns(sample.text)])
    posterior = label_model(votes, toxic)
    return ToxicityModel(known[chosen], *_logistic(present, posterior))


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 400, rate: float = 0.05,
              penalty: float = 5e-5) -> tuple[np.ndarray, float]:
    """Weights and constant of a logistic regression on soft labels, by Adam over all rows.

    Clean texts weigh as much together as toxic ones would if a missed one counted once.
    """
    w, m, v = np.zeros(x.shape[1] + 1, np.float32), 0.0, 0.0
    y = y.astype(np.float32)
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    cost = np.where(y > 0.5, MISSED * 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
    for t in range(1, steps + 1):
        off = cost * (1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30))) - y)
        g = np.append(off @ x / len(x) + penalty * w[:-1], off.mean())
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        w -= (rate * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.99 ** t)) + 1e-8)).astype(np.float32)
    return w[:-1], float(w[-1])


def train(documents: DataFrame, labels: DataFrame, rows: int = 6000, label: str = "toxic",
          id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Fit a model on at most ``rows`` labelled documents."""
    return fit(training_sample(documents, labels, label, rows, id_col=id_col, text_col=text_col))


def add_scores(df: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add ``score_col``, the probability that the text is toxic; a null text scores like an empty one.

    An existing column of that name is replaced.
    """
    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series(model.score(pa.array(part, pa.large_string(), from_pandas=True)))

    return df.withColumn(score_col, score(F.col(text_col)))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all documents with a model that never saw the labels of the held-out third."""
    documents, labels = table(spark, source_dir, "documents"), table(spark, source_dir, "labels")
    held_out = fold_of("doc_id", 3) == 1
    model = train(documents, labels.where(~held_out))
    return add_scores(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
