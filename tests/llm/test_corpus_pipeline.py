from types import SimpleNamespace

import pytest

import corpus_pipeline
from stratabase.llm import byte_bpe


def test_near_copies_with_shared_or_missing_ids(spark):
    """Made-up texts: a near copy takes no other text of its id with it, and goes even if its id is shared or missing."""
    a, b, c, d = (" ".join(f"{letter}{i}" for i in range(100)) for letter in "abcd")
    rows = [(1, a), (2, f"{a} end"), (2, b), (3, c), (3, f"{c} end"), (None, d), (None, f"{d} end"), (None, f"{b} end"), (4, None)]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r.doc_id or 0, (r.text or "-")[0]) for r in kept) == [(0, "d"), (1, "a"), (2, "b"), (3, "c"), (4, "-")]


def test_ids_that_decode_to_another_text_fail(spark, monkeypatch):
    """Made-up texts, and a decoder that is wrong on purpose."""
    docs = spark.createDataFrame([(1, "Ünï códe"), (2, ""), (3, None)], "doc_id long, text string")
    found = corpus_pipeline.tokenize(spark, docs, "")
    assert found.columns == ["doc_id", "ids", "n_tokens"]
    assert {r.doc_id: r.n_tokens > 0 for r in found.collect()} == {1: True, 2: False, 3: False}
    wrong = SimpleNamespace(encode=lambda text: [0], decode=lambda ids: b"other")
    monkeypatch.setattr(byte_bpe, "codec", lambda vocabulary: wrong)
    with pytest.raises(Exception, match="don't decode to their text"):
        corpus_pipeline.tokenize(spark, docs.where("doc_id = 1"), "").collect()
