"""Small made-up document tables with every odd case the operators define a result for."""

import pytest

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars int, "
          "word string, id string, hash string, part int, n_words string")


def odd_rows(texts):
    """Rows of (id, text) with columns whose names operators use themselves."""
    return [(i, t, None, "s", None, "w", "i", "h", 7, "n") for i, t in texts]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Invented texts: null and empty ones, white space only, repeated rows, null ids, a very long text."""
    long_text = " ".join(f"tall{i % 977} tree{i % 1009}" for i in range(60_000))
    line = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen"
    texts = [(1, line), (2, line + " "), (3, f"{line} {line}"), (3, f"{line} {line}"), (4, None), (5, ""),
             (6, " \n\t "), (7, "Ünï códe ’quoted’ words — don't we'll I'M 12345 日本語テキスト x"),
             (8, long_text), (None, "no id here"), (None, None), (9, "x" * 9000), (10, "one two"), (10, "two one")]
    return spark.createDataFrame(odd_rows(texts), SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def documents(spark, sf_dir):
    return spark.read.parquet(f"{sf_dir}/documents.parquet")
