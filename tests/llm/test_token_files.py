import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stratabase.llm import token_files
from stratabase.llm.tables import tokenizer_file


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_file("word_bpe_49k.json", os.environ["TOKENIZER_DIR"])


def whole_texts(vocabulary, rows):
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.encode_special_tokens = True
    return [(i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]) for i, t in rows]


@pytest.mark.parametrize("encoding", ["dictionary", "delta"])
def test_documents(spark, documents, vocabulary, scratch, encoding):
    token_files.write_token_files(documents.repartition(5), f"{scratch}/t", vocabulary, 2, encoding=encoding)
    got = token_files.with_checksum(token_files.read_tokens(spark, f"{scratch}/t")).orderBy("doc_id").collect()
    start = 0
    for row, (doc_id, ids) in zip(got, whole_texts(vocabulary, documents.select("doc_id", "text").orderBy("doc_id").collect()),
                                  strict=True):
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_odd_rows(spark, odd_documents, no_documents, vocabulary, scratch):
    token_files.write_token_files(odd_documents, f"{scratch}/odd", vocabulary, 2)
    got = token_files.read_tokens(spark, f"{scratch}/odd").collect()
    want = whole_texts(vocabulary, odd_documents.select("doc_id", "text").collect())
    assert sorted((str(r.doc_id), r.tokens) for r in got) == sorted((str(i), ids) for i, ids in want)
    ends = sorted((r.start, r.start + r.n_tokens) for r in got)
    assert ends[0][0] == 0 and all(a[1] == b[0] for a, b in zip(ends, ends[1:]))
    token_files.write_token_files(no_documents, f"{scratch}/none", vocabulary, 2)
    assert token_files.read_positions(spark, f"{scratch}/none").count() == 0


def test_positions_are_read_without_tokens(spark, documents, vocabulary, scratch):
    token_files.write_token_files(documents, f"{scratch}/p", vocabulary, 2)
    plan = token_files.read_positions(spark, f"{scratch}/p")._jdf.queryExecution().executedPlan().toString()
    assert "n_tokens" in plan and "tokens:array" not in plan


class Counting:
    """A tokenizer that counts the texts it is given."""

    def __init__(self, tokenizer):
        self.tokenizer, self.texts = tokenizer, 0

    def encode_batch_fast(self, texts, **options):
        self.texts += len(texts)
        return self.tokenizer.encode_batch_fast(texts, **options)


def test_printable_words_are_encoded_together(vocabulary, monkeypatch):
    monkeypatch.setattr(token_files, "CACHED", 8)
    texts = ["It's 3.14, x-12 ''s don't. A,B., <|endoftext|> o'llama\t\r\v 'twas\f\x1c1", None, " \n..,\nCAN'T  we'd've #1's. x-12 ", "Caf\u00e9, na\u00efve."]
    encoder = token_files.BatchEncoder(vocabulary)
    encoder.tokenizer = counting = Counting(encoder.tokenizer)
    for some, given in ((texts[:3], 3), (texts, 5), (texts[2:], 3)):
        counting.texts = 0
        offsets, ids = encoder.encode(pa.array(some), 2)
        assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [x for _, x in whole_texts(vocabulary, enumerate(some))]
        assert counting.texts <= given


def test_accented_words_are_encoded_together(vocabulary):
    texts = ["\u00c9l\u00e8ve, gar\u00e7on. Stra\u00dfe \u00c6SIR l'\u00e9t\u00e9 \u00dcbung's 'r\u00e9 \u00f8re3\u00ff,", "na\u00efve \u00d7 \u00f7 e\u0301t\u00e9 \u0130stanbul \u00aa\u00b5"]
    encoder = token_files.BatchEncoder(vocabulary)
    encoder.tokenizer = counting = Counting(encoder.tokenizer)
    for some, given in ((texts[:1], 0), (texts, 5)):
        offsets, ids = encoder.encode(pa.array(some), 2)
        assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [x for _, x in whole_texts(vocabulary, enumerate(some))]
        assert counting.texts <= given
