from stratabase.llm.line_templates import drop_recurring_lines


def test_variable_fields_are_generalised(spark):
    """Made-up pages: one footer with changing fields, one heading, and sentences of their own."""
    names = ["ann", "bob", "cat", "dan", "eve", "fay"]
    rows = [(i, f"Own words number {'abcdef'[i]} are here today\nPosted by user {name} on day {i} of the month\nshort one\n"
                f"All rights of this page reserved") for i, name in enumerate(names)]
    found = drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"), documents=5, agreement=0.5, depth=3)
    for row in found.collect():
        assert row.n_lines == 4 and row.n_dropped >= 3
        assert "short one" not in row.kept and "Posted" not in row.kept and "rights" not in row.kept


def test_short_lines(spark):
    """Made-up pages: short lines recur with other numbers, but not with other words, and a year alone is no template."""
    rows = [(i, f"Contact us\nPage {i}\nBy {name}\n{1990 + i}\n\n2024") for i, name in enumerate(["ann", "bob", "cat", "dan", "eve"])]
    found = drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"), depth=1)
    assert {r.doc_id: r.kept for r in found.collect()} == {i: "\n".join(text.split("\n")[2:5]) for i, text in rows}


def test_long_lines_stay_once(spark):
    """Made-up pages: a passage in three documents stays in the first, a sentence in three documents stays in all."""
    passage, sentence = " ".join(f"word{c}" for c in "abcdefghijklmnopqrstuvwxyz"), "This sentence stands in three documents"
    own = {None: "first", 1: "second", 2: "third"}
    rows = [(i, f"{w} page\n{passage}\n{sentence}") for i, w in own.items()]
    found = drop_recurring_lines(spark.createDataFrame(rows[::-1], "doc_id long, text string"))
    assert {r.doc_id: r.kept for r in found.collect()} == {
        None: rows[0][1], 1: f"second page\n{sentence}", 2: f"third page\n{sentence}"}


def test_lines_of_their_own_stay(spark):
    """A leaf whose lines agree on little has no template."""
    rows = [(i, " ".join(["We", "saw", "the", *(f"{w}{'abcdefgh'[i]}" for w in ("p", "q", "r", "s", "t"))])) for i in range(8)]
    found = drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.n_dropped for r in found.collect()} == {0}


def test_odd_rows(odd_documents, no_documents):
    found = drop_recurring_lines(odd_documents, documents=2)
    assert found.count() == odd_documents.count() and drop_recurring_lines(no_documents).count() == 0
    by_id = {r.doc_id: r for r in found.collect() if r.doc_id}
    assert by_id[1].kept == "" and by_id[1].n_dropped == 1  # the same line as in document 2
    assert by_id[3].n_dropped == 0  # rows that repeat id and text are one document
    assert by_id[4].kept is None and by_id[4].n_lines == 0
