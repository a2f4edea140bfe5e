"""Edge cases of the column rules, each checked on small literal rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stratabase.functions import cleanse as C


def _eval(spark, values, schema, expr):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


SALES_CASES = [
    ((20, 2, 10), (20, 2, 10)),
    ((None, 2, 10), (20, 2, 10)),
    ((0, 2, 10), (20, 2, 10)),
    ((-20, 2, 10), (20, 2, 10)),
    ((25, 2, 10), (20, 2, 10)),
    ((20, 2, None), (20, 2, 10)),
    ((20, 2, -10), (20, 2, 10)),
    ((20, None, 10), (20, 2, 10)),
    ((25, 2, None), (25, 2, 12)),
    ((-25, 2, None), (None, 2, -12)),
    ((30, 2, -10), (20, 2, 15)),
    ((20, 2, 0), (0, 2, 10)),
    ((20, 0, 10), (0, 2, 10)),
    ((20, -2, 10), (-20, 2, 10)),
    ((None, 2, None), (None, 2, None)),
    ((20, 0, 0), (0, None, None)),
]


def test_sales_repairs_read_original_values(spark):
    df = spark.createDataFrame([c[0] for c in SALES_CASES], "s INT, q INT, p INT")
    out = df.select(C.repaired_sales("s", "q", "p"), C.repaired_quantity("s", "q", "p"),
                    C.repaired_price("s", "q", "p")).collect()
    assert [tuple(r) for r in out] == [c[1] for c in SALES_CASES]


def test_crm_gender_does_not_know_full_words(spark):
    got = _eval(spark, [" f", "M", "Female", None], "g STRING", C.decode_codes("g", C.CRM_GENDER))
    assert got == ["Female", "Male", "n/a", "n/a"]


def test_erp_gender_knows_full_words(spark):
    got = _eval(spark, ["female ", "M", " ", None, " MALE", "x"], "g STRING",
                C.decode_codes("g", C.ERP_GENDER))
    assert got == ["Female", "Male", "n/a", "n/a", "Male", "n/a"]


def test_country_standardization_keeps_unknown_case(spark):
    got = _eval(spark, [" de", "usa ", " ", None, " peru", "FRANCE", ""], "c STRING",
                C.standardize_values("c", C.COUNTRY_SYNONYMS))
    assert got == ["Germany", "United States", "n/a", "n/a", "peru", "FRANCE", "n/a"]


def test_trim_removes_only_ascii_spaces(spark):
    got = _eval(spark, ["\ta ", " b "], "c STRING", C.trim_spaces("c"))
    assert got == ["\ta", "b "]


def test_key_split(spark):
    df = spark.createDataFrame([("AA-BB-P-1",), ("AA",)], "k STRING")
    out = df.select(C.key_head("k"), C.key_tail("k")).collect()
    assert [tuple(r) for r in out] == [("AA_BB", "P-1"), ("AA", "")]


def test_prefix_removed_once_and_case_sensitive(spark):
    got = _eval(spark, ["NASCU1", "CU1", "NASNAS1", None, "nasCU2"], "c STRING",
                C.strip_prefix("c", "NAS"))
    assert got == ["CU1", "CU1", "NAS1", None, "nasCU2"]


def test_strip_hyphens(spark):
    assert _eval(spark, ["CU-0-1"], "c STRING", C.strip_chars("c", "-")) == ["CU01"]


@pytest.mark.parametrize("value,expected", [
    (20240229, dt.date(2024, 2, 29)), (20991231, dt.date(2099, 12, 31)), (0, None),
    (-2024022, None), (1234, None), (None, None), (20230229, None), (20101340, None),
])
def test_parse_int_date(spark, value, expected):
    assert _eval(spark, [value], "d INT", C.parse_int_date("d")) == [expected]


def test_future_dates_cleared_without_lower_bound(spark):
    as_of = dt.date(2026, 1, 1)
    got = _eval(spark, [as_of, dt.date(2026, 1, 2), None, dt.date(1900, 1, 1)], "d DATE",
                C.null_future_dates("d", as_of))
    assert got == [as_of, None, None, dt.date(1900, 1, 1)]


def test_prefer_source(spark):
    df = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), ("n/a", None)],
                               "m STRING, f STRING")
    assert [r[0] for r in df.select(C.prefer_source("m", "f")).collect()] == [
        "Male", "Female", "n/a"]


def test_month_start(spark):
    got = _eval(spark, [dt.date(2024, 2, 29)], "d DATE", C.month_start(F.col("d")))
    assert got == [dt.date(2024, 2, 1)]
