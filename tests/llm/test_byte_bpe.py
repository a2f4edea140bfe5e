import hashlib
import os
import random

import numpy as np
import pytest

from stratabase.llm import byte_bpe
from stratabase.llm.tables import tokenizer_file


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_file("byte_bpe_50k.tiktoken", os.environ["TOKENIZER_DIR"])


def test_tree_gives_the_tokens_of_the_whole_text(vocabulary):
    """Random made-up texts of characters that interact in the split pattern, cut everywhere."""
    codec, rng = byte_bpe.TreeCodec(vocabulary, leaf=3), random.Random(1)
    alphabet = ["'", "'s", "'re", "'ll", " ", "  ", "\n", "\t", "a", "the", "er", "7", "!", "é", "日", " ", "\x1c", "́"]
    for _ in range(3000):
        text = "".join(rng.choices(alphabet, k=rng.randint(0, 40)))
        ids = codec.encode(text)
        assert ids == codec.bpe.encode_ordinary(text), repr(text)
        assert codec.decode(np.array(ids, "<u4")) == text.encode()


def test_round_trip_of_documents(spark, documents, vocabulary):
    rows = {r.doc_id: r for r in byte_bpe.round_trip(documents.select("doc_id", "text"), vocabulary).collect()}
    bpe = byte_bpe.TreeCodec(vocabulary).bpe
    for doc_id, text in documents.select("doc_id", "text").collect():
        ids = bpe.encode_ordinary(text or "")
        assert rows[doc_id].n_tokens == len(ids)
        assert rows[doc_id].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert rows[doc_id].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_odd_rows(odd_documents, no_documents, vocabulary):
    encoded = byte_bpe.encode(odd_documents, vocabulary, ids_col="hash")
    decoded = byte_bpe.decode(encoded, vocabulary, ids_col="hash").collect()
    assert len(decoded) == odd_documents.count()
    assert all(bytes(r.decoded) == (r.text or "").encode() for r in decoded)
    assert byte_bpe.round_trip(no_documents.select("doc_id", "text"), vocabulary).count() == 0
