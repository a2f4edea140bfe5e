import hashlib
import re
from collections import defaultdict

from stratabase.llm.exact import drop_exact_copies, exact_copies


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((doc_id, text or ""))
    out = []
    for normal, members in groups.items():
        most = max(len(t) for _, t in members)
        ids = [i for i, t in members if len(t) == most and i is not None]
        keep = min(ids) if ids else None
        out += [(i, keep, len(members), i == keep and len(t) == most, hashlib.sha256(normal.encode()).hexdigest())
                for i, t in members]
    return sorted(out, key=str)


def test_documents(documents):
    rows = documents.select("doc_id", "text").collect()
    assert sorted(map(tuple, exact_copies(documents).collect()), key=str) == expected(rows)


def test_odd_rows(odd_documents, no_documents):
    rows = odd_documents.select("doc_id", "text").collect()
    assert sorted(map(tuple, exact_copies(odd_documents).collect()), key=str) == expected(rows)
    kept = drop_exact_copies(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted((r.doc_id, len(r.text or "")) for r in kept.collect() if r.doc_id) == [
        (2, 89), (3, 177), (6, 4), (7, 57), (8, len(odd_documents.where("doc_id = 8").first().text)),
        (9, 9000), (10, 7), (10, 7)]
    assert no_documents.count() == exact_copies(no_documents).count() == drop_exact_copies(no_documents).count() == 0
