from stratabase.llm import substrings
from stratabase.llm.substrings import remove_repeated_passages


def expected(rows, width=20):
    """Windows in order of document and start; rows that repeat id and text count once."""
    ordered = sorted({(i if i is not None else float("inf"), t or "") for i, t in rows}, key=lambda r: r[0])
    seen, kept = {}, {}
    for key in ordered:
        words = key[1].encode().split()
        gone = set()
        for at in range(len(words) - width + 1):
            window = tuple(words[at:at + width])
            if window in seen:
                gone.update(range(at, at + width))
            seen[window] = True
        kept[key] = (len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    return sorted(((i, *kept[i if i is not None else float("inf"), t or ""]) for i, t in rows), key=str)


def result(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_documents(documents, monkeypatch):
    monkeypatch.setattr(substrings, "BUCKET", 200_000)
    monkeypatch.setattr(substrings, "STEP", 300_000)
    want = expected(documents.select("doc_id", "text").collect())
    assert result(remove_repeated_passages(documents.repartition(4))) == want
    assert any(n for _, _, n, _ in want)


def test_odd_rows(odd_documents, no_documents):
    for width in (20, 10, 2):
        assert result(remove_repeated_passages(odd_documents, width)) == expected(
            odd_documents.select("doc_id", "text").collect(), width)
    assert remove_repeated_passages(no_documents).count() == 0
