import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stratabase.llm import word_bpe
from stratabase.llm.tables import tokenizer_file


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_file("word_bpe_49k.json", os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def library(vocabulary):
    return Tokenizer.from_file(vocabulary)


def expected(library, text):
    ids = library.encode(text or "", add_special_tokens=False).ids
    return ids, library.decode(ids, skip_special_tokens=False)


def test_random_texts(vocabulary, library):
    """Made-up texts of letters that merge in many ways, signs, marks, odd blanks and special tokens."""
    rng, codec = random.Random(5), word_bpe.WordCodec(vocabulary)
    alphabet = [*"aaabeeinorst'.,!?<|>5 7ABC", "the", "ing", "'s", "'LL", "é", "É", "́", "ß", "İ", "Σ", "日本", "🎉",
                "\t", "\n", "\x1c", "\x85", "​", "　", "<|endoftext|>", "<|startoftext|>"]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 30))) for _ in range(4000)]
    ids = codec.encode(pa.array(texts))
    for text, got, decoded in zip(texts, ids.to_pylist(), codec.decode(ids).to_pylist(), strict=True):
        assert (np.frombuffer(got, "<u4").tolist(), decoded) == expected(library, text), repr(text)


def test_merges_that_compete():
    """In "aaa" the merge further left wins; "b c" comes before "a b", so "abc" keeps its a apart."""
    vocabulary = {t: i for i, t in enumerate(["a", "b", "c", "a_", "b_", "c_", "bc", "ab", "aa", "abc_", "bc_"])}
    trie = word_bpe.WordTrie(vocabulary, [("b", "c"), ("b", "c_"), ("a", "b"), ("a", "a"), ("ab", "c_")], "_")
    name = {i: t for t, i in vocabulary.items()}
    got = trie.encode({"abc", "abca", "aaaa", "abb", "a"})
    assert {w: [name[i] for i in np.frombuffer(ids, "<u4")] for w, ids in got.items()} == {
        "abc": ["a", "bc_"], "abca": ["a", "bc", "a_"], "aaaa": ["aa", "a", "a_"], "abb": ["ab", "b_"], "a": ["a_"]}


def test_memory_is_bounded(vocabulary, monkeypatch):
    monkeypatch.setattr(word_bpe, "REMEMBERED", 10)
    codec = word_bpe.WordCodec(vocabulary)
    first = codec.encode(pa.array([" ".join(f"word{i}" for i in range(50))]))
    codec.encode(pa.array(["word7 other"]))
    assert set(codec.known) == {"word7", "other"}
    assert codec.encode(pa.array([" ".join(f"word{i}" for i in range(50))])) == first


def test_round_trip_of_documents(documents, vocabulary, library):
    rows = {r.doc_id: r for r in word_bpe.round_trip(documents.select("doc_id", "text"), vocabulary).collect()}
    for doc_id, text in documents.select("doc_id", "text").collect():
        ids, decoded = expected(library, text)
        assert rows[doc_id].n_tokens == len(ids)
        assert rows[doc_id].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert rows[doc_id].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_odd_rows(odd_documents, no_documents, vocabulary, library):
    encoded = word_bpe.encode(odd_documents, vocabulary, ids_col="hash")
    rows = word_bpe.decode(encoded, vocabulary, ids_col="hash", decoded_col="word").collect()
    assert len(rows) == odd_documents.count()
    assert all((np.frombuffer(r.hash, "<u4").tolist(), r.word) == expected(library, r.text) for r in rows)
    assert word_bpe.round_trip(no_documents.select("doc_id", "text"), vocabulary).count() == 0
