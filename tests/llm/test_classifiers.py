"""Held-out accuracy of the trained scorers, and their results for odd rows."""

import numpy as np
import pytest

from extracts import data_dir
from stratabase.llm import quality, toxicity


def test_held_out_quality(spark, sf_dir):
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    rows = quality.document_quality(spark, sf_dir).where("held_out").join(labels, "doc_id").select("predicted", "quality").collect()
    assert sum(p == y for p, y in rows) >= 0.9 * len(rows)


def test_held_out_toxicity(spark):
    """Toxic texts are found and clean ones left alone, so that no constant answer passes."""
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null")
    rows = toxicity.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").select("predicted", "toxic").collect()
    found, flagged = ([p for p, y in rows if y == label] for label in (1, 0))
    assert sum(found) >= 0.88 * len(found) and sum(flagged) < 0.01 * len(flagged)


def test_scores_of_a_batch_are_those_of_single_texts():
    """Invented texts around the length of a piece, scored together and one by one."""
    rng = np.random.default_rng(4)
    texts = [bytes(rng.integers(97, 123, n, dtype=np.uint8)) for n in (0, 1, 3, 255, 256, 257, quality.PIECE - 1, quality.PIECE + 300, 40)]
    network = quality.ByteNetwork(3)
    assert network.score(texts) == pytest.approx([network.score([t])[0] for t in texts], abs=1e-6)


def test_training_sample(spark):
    """A bounded number of ids is drawn; long texts among them stay, too long ones and null texts do not."""
    documents = spark.createDataFrame([(i, "x" * (i * 1000), i) for i in range(1, 41)] + [(41, None, 1)], "doc_id long, text string, label int")
    labels = spark.createDataFrame([(i, i % 2) for i in range(1, 60)], "doc_id long, mark int")
    everything = quality.training_sample(documents, labels, "mark", 100)
    assert sorted(everything.text.map(len)) == [i * 1000 for i in range(1, 41)]
    assert all(label == len(text) // 1000 % 2 for text, label in everything.itertuples(index=False))
    assert len(quality.training_sample(documents, labels, "mark", 10)) == 10
    assert quality.training_sample(documents, labels, "mark", 100, longest=5000).text.map(len).max() == 5000
    assert quality.training_sample(documents, labels, "mark", 100, most=50_000).text.map(len).sum() <= 50_000


def test_nothing_is_rejected_without_labels(spark, odd_documents):
    for rows in ([], [(1, 1), (3, 1)]):
        network = quality.train(odd_documents, spark.createDataFrame(rows, "doc_id long, quality int"))
        assert {r.score for r in quality.add_scores(odd_documents, network).collect()} == {0.5}


def test_odd_rows(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, None)], "doc_id long, label int")
    for module in (quality, toxicity):
        model = module.train(odd_documents, labels, label="label")
        scores = module.add_scores(odd_documents, model, score_col="word").select("text", "word").collect()
        assert len(scores) == odd_documents.count() and all(0 <= s.word <= 1 for s in scores)
        assert len({s.word for s in scores if not s.text}) == 1
        assert module.add_scores(no_documents, module.train(no_documents, labels, label="label")).count() == 0
