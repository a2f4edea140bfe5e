"""Property tests: column rules against a plain-Python version, numbering under any layout."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stratabase.functions import cleanse as C
from stratabase.operators.sequence import dense_sequence


def _trunc_div(a, b):
    if a is None or b is None or b == 0:
        return None
    q = abs(a) // abs(b)
    return q if (a >= 0) == (b > 0) else -q


def _repair(s, q, p):
    expected = None if q is None or p is None else q * abs(p)
    sales = expected if (s is None or s <= 0 or (expected is not None and s != expected)) else s
    quantity = _trunc_div(s, None if p is None else abs(p)) if (q is None or q <= 0) else q
    price = _trunc_div(s, q) if (p is None or p <= 0) else p
    return sales, quantity, price


def test_repairs_match_plain_python(spark):
    rng = random.Random(11)
    pool = [None, 0, 1, -1, 2, -2, 3, 7, -7, 10, 25, -25, 100, 999, -1000]
    rows = [tuple(rng.choice(pool) for _ in range(3)) for _ in range(600)]
    df = spark.createDataFrame(rows, "s INT, q INT, p INT")
    got = df.select("s", "q", "p", C.repaired_sales("s", "q", "p").alias("rs"),
                    C.repaired_quantity("s", "q", "p").alias("rq"),
                    C.repaired_price("s", "q", "p").alias("rp")).collect()
    for r in got:
        assert (r.rs, r.rq, r.rp) == _repair(r.s, r.q, r.p), tuple(r)


@settings(max_examples=8, deadline=None)
@given(values=st.lists(st.tuples(st.integers(0, 5), st.integers(-3, 3)), min_size=1, max_size=60),
       input_parts=st.integers(1, 5), ranges=st.integers(1, 6))
def test_dense_sequence_any_layout(spark, values, input_parts, ranges):
    df = spark.createDataFrame(values, "g INT, v INT").repartition(input_parts)
    out = dense_sequence(df, [F.col("v").asc(), F.col("g").asc()], "n", by=["g"],
                         num_partitions=ranges).collect()
    groups = {}
    for r in out:
        groups.setdefault(r.g, []).append((r.n, r.v))
    for items in groups.values():
        items.sort()
        assert [n for n, _ in items] == list(range(1, len(items) + 1))
        assert [v for _, v in items] == sorted(v for _, v in items)
    assert sum(len(i) for i in groups.values()) == len(values)
