"""Operators: numbering, version handling, size-checked joins and quality listings."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stratabase.operators import history, joins, quality, sequence


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_dense_sequence_is_one_to_n_in_order(spark, partitions):
    rows = [(i % 7, (i * 37) % 101) for i in range(500)]
    df = spark.createDataFrame(rows, "g INT, v INT").repartition(5)
    out = sequence.dense_sequence(df, [F.col("v").asc(), F.col("g").asc()], "n",
                                  num_partitions=partitions).collect()
    ordered = sorted(out, key=lambda r: r["n"])
    assert [r["n"] for r in ordered] == list(range(1, 501))
    keys = [(r["v"], r["g"]) for r in ordered]
    assert keys == sorted(keys)


def test_dense_sequence_per_group_with_a_hot_group_and_nulls(spark):
    # One made-up group holds most rows, so range partitioning splits it.
    rows = [(1, i) for i in range(300)] + [(2, i) for i in range(5)] + [(None, i) for i in range(4)]
    df = spark.createDataFrame(rows, "g INT, v INT")
    out = sequence.dense_sequence(df, [F.col("v").desc()], "rn", by=["g"], size_name="size",
                                  num_partitions=8).collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r["g"], []).append((r["rn"], r["v"], r["size"]))
    for g, items in by_group.items():
        items.sort()
        assert [i[0] for i in items] == list(range(1, len(items) + 1))
        assert [i[1] for i in items] == sorted((i[1] for i in items), reverse=True)
        assert {i[2] for i in items} == {len(items)}
    assert len(by_group[None]) == 4


def test_keep_latest_nulls_rank_last_and_null_ids_drop(spark):
    rows = [(1, dt.date(2024, 1, 1), "a"), (1, dt.date(2024, 2, 1), "b"), (1, None, "c"),
            (None, dt.date(2025, 1, 1), "d")]
    df = spark.createDataFrame(rows, "id INT, d DATE, x STRING")
    out = history.keep_latest(df, ["id"], "d", ["x"]).collect()
    assert [(r["id"], r["x"]) for r in out] == [(1, "b")]


def test_close_intervals_and_ties(spark):
    rows = [(10, "K", dt.datetime(2019, 3, 1)), (11, "K", dt.datetime(2020, 3, 1)),
            (20, "T", dt.datetime(2021, 1, 1, 5)), (21, "T", dt.datetime(2021, 1, 1, 5))]
    df = spark.createDataFrame(rows, "id INT, k STRING, s TIMESTAMP_NTZ")
    out = {r["id"]: r["e"] for r in history.close_intervals(df, "k", "s", ["id"], "e").collect()}
    assert out == {10: dt.date(2020, 2, 29), 11: None, 20: dt.date(2020, 12, 31), 21: None}


def test_next_in_order_does_not_cross_keys(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "k STRING, v INT")
    out = {(r["k"], r["v"]): r["nxt"] for r in
           history.next_in_order(df, "k", [F.col("v").asc()], "v", "nxt").collect()}
    assert out == {("a", 1): 2, ("a", 2): None, ("b", 3): None}


@pytest.fixture
def tiny_broadcast_limit(spark):
    old = spark.conf.get(joins.BROADCAST_ROWS_CONF, None)
    spark.conf.set(joins.BROADCAST_ROWS_CONF, "0")
    yield
    if old is None:
        spark.conf.unset(joins.BROADCAST_ROWS_CONF)
    else:
        spark.conf.set(joins.BROADCAST_ROWS_CONF, old)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(spark, tiny_broadcast_limit, how, monkeypatch):
    monkeypatch.setattr(joins, "HOT_MIN_ROWS", 50)
    monkeypatch.setattr(joins, "HOT_SAMPLE", 1.0)
    # A made-up fact where key 7 holds most rows, plus NULL and unmatched keys.
    left = spark.createDataFrame([(7, i) for i in range(400)] + [(i % 20, i) for i in range(100)]
                                 + [(None, 1), (99, 2)], "k INT, v INT")
    right = spark.createDataFrame([(i, f"n{i}") for i in range(15)] + [(7, "dup")],
                                  "rk INT, name STRING")
    got = joins.keyed_join(left, right, "k", "rk", how)
    want = left.join(right, left.k == right.rk, how)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "_salt" in plan and "BroadcastHint" not in plan


def test_orphans_follow_not_in(spark):
    child = spark.createDataFrame([(1,), (2,), (None,)], "k INT")
    with_null = spark.createDataFrame([(1,), (None,)], "p INT")
    plain = spark.createDataFrame([(1,)], "p INT")
    empty = spark.createDataFrame([], "p INT")
    assert sorted(r.k for r in joins.orphans(child, plain, "k", "p").collect()) == [2]
    assert joins.orphans(child, with_null, "k", "p").count() == 0
    assert joins.orphans(child, empty, "k", "p").count() == 3
    assert sorted((r.k for r in joins.orphans(child, plain, "k", "p", null_aware=False).collect()),
                  key=str) == [2, None]


def test_duplicate_keys_reports_lone_null(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k INT")
    got = {(r.k, r.row_count) for r in quality.duplicate_keys(df, ["k"]).collect()}
    assert got == {(1, 2), (None, 1)}


def test_untrimmed_sides(spark):
    df = spark.createDataFrame([(" a",), ("a ",), ("a",), (None,)], "c STRING")
    assert sorted(r.c for r in quality.untrimmed(df, ["c"]).collect()) == [" a", "a "]
    assert [r.c for r in quality.untrimmed(df, ["c"], side="leading").collect()] == [" a"]


def test_invalid_int_dates_show_zero_as_null(spark):
    df = spark.createDataFrame([(0,), (0,), (1234,), (20991231,), (20230230,), (None,)], "d INT")
    got = {(r.bad_value, r.row_count) for r in quality.invalid_int_dates(df, ["d"]).collect()}
    assert got == {(None, 2), (1234, 1), (20991231, 1)}


def test_join_fanout_multiplies_the_matches(spark):
    master = spark.createDataFrame([(None, "x"), (None, "x"), (1, "a"), (2, "b"), (3, None)], "k INT, j STRING")
    one = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), (None,), (None,)], "p STRING")
    two = spark.createDataFrame([("a",), ("a",)], "q STRING")
    got = quality.join_fanout(master, "k", [(one, "j", "p"), (two, "j", "q")])
    assert {(r.k, r.row_count) for r in got.collect()} == {(None, 2), (1, 6)}


def test_rows_without_a_key_are_spread(spark, tiny_broadcast_limit):
    left = spark.range(3000).selectExpr("CAST(NULL AS INT) AS k", "id AS v")
    right = spark.createDataFrame([(1, "n")], "rk INT, name STRING")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # it would merge the small partitions again
    try:
        got = joins.keyed_join(left, right, "k", "rk", "left")
        parts = got.select(F.spark_partition_id().alias("part"), "v").groupBy("part").count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert sum(r["count"] for r in parts) == 3000 and len(parts) > 2


def test_wide_lookups_are_not_broadcast(spark, monkeypatch):
    wide = spark.createDataFrame([(1, "n" * 500)], "rk INT, name STRING")
    assert joins.fits_broadcast(wide, 10)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 400)
    assert not joins.fits_broadcast(wide, 10)


def test_inconsistent_measures_use_signed_price(spark):
    df = spark.createDataFrame([(20, 2, 10), (20, 2, -10), (0, 2, 10), (None, 1, 1)],
                               "s INT, q INT, p INT")
    got = [tuple(r) for r in quality.inconsistent_measures(df, "s", "q", "p").collect()]
    assert got == [(None, 1, 1), (0, 2, 10), (20, 2, -10)]


def test_dense_sequence_spreads_exact_copies(spark):
    # Made-up rows: one row copied 800 times, arriving in 8 input partitions.
    copies = spark.createDataFrame([(5, "same")] * 800, "v INT, s STRING").repartition(8)
    out = sequence.dense_sequence(copies, [F.col("v").asc(), F.col("s").asc()], "n",
                                  num_partitions=8)
    numbers = sorted(r.n for r in out.collect())
    assert numbers == list(range(1, 801))
    sizes = (out.groupBy(F.spark_partition_id().alias("p")).count()
             .where(F.col("count") > 0).count())
    assert sizes > 1


@pytest.mark.parametrize("parent_rows", [[(1,)], [(1,), (None,)], []])
def test_orphan_flag_agrees_with_orphan_listing(spark, parent_rows):
    child = spark.createDataFrame([(1,), (2,), (None,), (2,)], "k INT")
    parent = spark.createDataFrame(parent_rows, "p INT")
    flagged = joins.with_orphan_flag(child, parent, "k", "p", "orphan")
    assert flagged.count() == child.count()
    listed = sorted((r.k for r in joins.orphans(child, parent, "k", "p").collect()), key=str)
    assert sorted((r.k for r in flagged.where("orphan").collect()), key=str) == listed


def test_large_sides_are_hashed_not_sorted(spark, tiny_broadcast_limit):
    left = spark.createDataFrame([(1, 1), (2, 2)], "k INT, v INT")
    right = spark.createDataFrame([(1, "n")], "rk INT, name STRING")
    plan = joins.keyed_join(left, right, "k", "rk", "left")._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_lines_with_few_unknown_keys_are_not_shuffled(spark, monkeypatch):
    monkeypatch.setattr(joins, "DEFAULT_BROADCAST_ROWS", 5)
    child = spark.range(40).selectExpr("CAST(id % 20 AS INT) AS k", "id AS v")
    parent = spark.range(18).selectExpr("CAST(id AS INT) AS p")
    got = joins.orphans(child, parent, "k", "p")
    assert sorted(r.v for r in got.collect()) == [18, 19, 38, 39]
    assert "Exchange hashpartitioning" not in got._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_rows_of_heavy_keys_stay_where_they_are(spark, monkeypatch, how):
    for name, value in {"DEFAULT_BROADCAST_ROWS": 3, "HOT_MIN_ROWS": 50, "HOT_SAMPLE": 1.0}.items():
        monkeypatch.setattr(joins, name, value)
    # Made-up lines: one key holds most of them, others have none or an unknown one.
    left = spark.createDataFrame([(7, i) for i in range(400)] + [(i % 20, i) for i in range(100)] + [(None, 1), (99, 2)], "k INT, v INT")
    right = spark.createDataFrame([(i, f"n{i}") for i in range(15)] + [(7, "dup"), (None, "none")], "rk INT, name STRING")
    got = joins.keyed_join(left, right, "k", "rk", how)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, left.join(right, left.k == right.rk, how).collect()), key=str)
    assert "BroadcastHashJoin" in (plan := got._jdf.queryExecution().executedPlan().toString()) and "ShuffledHashJoin" in plan


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_only_rows_of_rare_keys_are_shuffled(spark, monkeypatch, how):
    for name, value in {"DEFAULT_BROADCAST_ROWS": 15, "HOT_KEYS": 2, "FREQUENT_SAMPLE": 0.999999}.items():
        monkeypatch.setattr(joins, name, value)
    # Made-up lines: ten keys with 50 rows each (one of them unknown), 40 with a single row, and some without a key.
    left = spark.createDataFrame([(i % 10, i) for i in range(500)] + [(100 + i, i) for i in range(40)] + [(None, 1)] * 3, "k INT, v INT")
    right = spark.createDataFrame([(i, f"n{i}") for i in range(1, 130)] + [(7, "dup"), (None, "none")], "rk INT, name STRING")
    assert {r[0] for r in joins.frequent_keys(left, "k", 15).collect()} == {*range(10)}
    got = joins.keyed_join(left, right, "k", "rk", how, many_per_key=True)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, left.join(right, left.k == right.rk, how).collect()), key=str)
    salted = []
    monkeypatch.setattr(joins, "_salted_join", lambda rows, *rest: salted.append(rows.count()) or rows)
    joins.keyed_join(left, right, "k", "rk", "left_semi", many_per_key=True)
    assert salted == [43]


def test_large_lookups_on_one_key_share_a_shuffle(spark, tiny_broadcast_limit):
    # Made-up customers: one twice in a lookup, one in neither, one without a number.
    master = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3), (None, 4)], "k STRING, v INT")
    ages = spark.createDataFrame([("a", 30), ("a", 31), ("b", 40), (None, 50)], "ka STRING, age INT")
    places = spark.createDataFrame([("a", "x"), ("a", "y"), ("z", "w")], "kp STRING, place STRING")
    got = joins.enrich(master, [(ages, "k", "ka"), (places, "k", "kp")])
    assert got._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 3
    want = master.join(ages, master.k == ages.ka, "left").join(places, master.k == places.kp, "left")
    assert got.columns == want.columns and sorted(got.collect(), key=str) == sorted(want.collect(), key=str)
