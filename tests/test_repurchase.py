"""Repurchase scores: they must rank and estimate well on the outcome they never saw."""

from __future__ import annotations

import datetime as dt

import pytest
from stratabase.plans.repurchase import repurchase_scores
from stratabase.schemas import SILVER_DDL, struct

START, END = dt.date(2025, 7, 1), dt.date(2025, 12, 31)


def ranked_right(scores, buyers):
    """Share of pairs of a buyer and a non-buyer in which the buyer scores higher; ties count half."""
    yes, no = ([scores[c] for c in scores if (c in buyers) == side] for side in (True, False))
    return sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))


def test_little_history(spark):
    """Invented rows: nobody yet, and a single customer whose only order is recent."""
    def score(sales, customers):
        return repurchase_scores(spark.createDataFrame(sales, struct(SILVER_DDL["crm_sales_details"])),
                                 spark.createDataFrame(customers, struct(SILVER_DDL["crm_cust_info"])), START).collect()

    customer = (1, *[None] * 7)
    assert score([], [customer]) == []
    rows = score([("SO1", "P1", 1, dt.date(2025, 6, 30), *[None] * 6), ("SO2", "P1", 2, dt.date(2025, 6, 30), *[None] * 6)], [customer])
    assert [r.cst_id for r in rows] == [1] and 0 <= rows[0].score <= 1
