import random
import re

from stratabase.operators.components import connected_components
from stratabase.llm.jaccard import near_duplicates


def expected(rows, width=5, percent=80):
    """Every pair compared, then links followed."""
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i:i + width]) for i in range(max(len(w) - width, 0) + 1)} if w else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and min(len(a), len(b)) * 100 >= percent * max(len(a), len(b)) and (
                    100 * len(a & b) >= percent * len(a | b)):
                root[find(i)] = find(j)
    smallest = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            smallest[find(i)] = min(doc_id, smallest.get(find(i), doc_id))
    return sorted(((d, len(s), smallest.get(find(i)) if s else d) for i, ((d, _), s) in enumerate(zip(rows, sets, strict=True))),
                  key=str)


def result(df):
    return sorted(map(tuple, df.select("doc_id", "n_shingles", "component_id").collect()), key=str)


def test_documents(documents):
    assert result(near_duplicates(documents)) == expected(documents.select("doc_id", "text").collect())


def test_odd_rows(odd_documents, no_documents):
    assert result(near_duplicates(odd_documents)) == expected(odd_documents.select("doc_id", "text").collect())
    assert near_duplicates(no_documents).count() == 0


def test_large_group_of_near_copies(spark):
    """Invented texts: 150 edited copies of one, of which only some pairs are similar enough, and strangers."""
    rng = random.Random(5)
    base = [f"w{i}" for i in range(100)]
    rows = []
    for i in range(150):
        words = list(base)
        for _ in range(rng.choice([1, 2, 2, 3, 6])):
            words[rng.randrange(100)] = f"x{rng.random()}"
        rows.append((i * 7 % 150, " ".join(words)))
    rows += [(1000 + i, f"{' '.join(base[:12])} {i} " + " ".join(f"y{i}-{k}" for k in range(3))) for i in range(40)]
    assert result(near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))) == expected(rows)


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(hash((i, "a")), hash((i + 1, "a"))) for i in range(300)], "a long, b long")
    found = connected_components(chain.union(spark.createDataFrame([(1, 2)], "a long, b long")))
    assert found.count() == 303 and found.select("root").distinct().count() == 2
