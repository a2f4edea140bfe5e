import re

import pytest

from stratabase.llm.decontaminate import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(documents, items, width=10):
    windows = {}
    for item_id, text in items:
        w = words(text)
        for i in range(max(len(w) - width, 0) + 1 if w else 0):
            windows.setdefault(tuple(w[i:i + width]), set()).add(str(item_id))
    sizes, out = {len(w) for w in windows}, []
    for doc_id, text in documents:
        w, hit, found = words(text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if (window := tuple(w[i:i + n])) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[window]
        out.append((doc_id, len(w), len(hit), sorted(found)))
    return sorted(out, key=str)


def result(df):
    return sorted(((r.doc_id, r.n_words, r.n_hit, list(r["items"])) for r in df.collect()), key=str)


@pytest.mark.parametrize("width", [10, 3])
def test_documents(spark, sf_dir, documents, width):
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    want = expected(documents.select("doc_id", "text").collect(), items.select("item_id", "text").collect(), width)
    assert result(contamination(documents, items, width)) == want
    assert any(n for _, _, n, _ in want)


def test_odd_rows(spark, odd_documents, no_documents):
    """Invented items: short ones, one with a repeated word, empty and null ones."""
    items = [(1, "One two"), (2, "five six seven five six"), (3, None), (4, "!?"), (5, "nowhere words"),
             (6, "two three four five six seven eight nine ten eleven twelve"), (7, "fifteen one two"), (7, "x")]
    table = spark.createDataFrame(items, "item_id int, text string")
    assert result(contamination(odd_documents, table)) == expected(odd_documents.select("doc_id", "text").collect(), items)
    assert contamination(no_documents, table).count() == 0
    none = contamination(odd_documents, table.where("false"))
    assert none.count() == odd_documents.count() and none.where("n_hit > 0").count() == 0


def test_large_item_tables_are_joined_by_shuffling(spark, sf_dir, documents, monkeypatch):
    from stratabase.llm import decontaminate
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    want = result(contamination(documents, items))
    monkeypatch.setattr(decontaminate, "broadcast_if_small", lambda df, size: df)
    assert result(contamination(documents, items)) == want
