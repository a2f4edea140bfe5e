"""Each diagnostic on a few made-up rows whose right answer is written beside them."""

from __future__ import annotations

import datetime as dt

from extracts import AS_OF
from stratabase.operators import quality
from stratabase.plans import checks, reports
from stratabase.schemas import BRONZE_DDL, GOLD_DDL, SILVER_DDL, struct

D = dt.date


def table(spark, ddl, *rows):
    """Rows as dicts; columns left out are NULL."""
    fields = struct(ddl)
    return spark.createDataFrame([tuple(r.get(f.name) for f in fields) for r in rows], fields)


def values(df, *columns):
    return sorted((tuple(r[c] for c in columns or df.columns) for r in df.collect()), key=str)


def test_repeated_ids(spark):
    customers = table(spark, BRONZE_DDL["crm_cust_info"], *[
        {"cst_id": i, "cst_key": k, "cst_create_date": d} for i, k, d in [
            (1, "a", D(2020, 1, 1)), (1, "b", D(2021, 1, 1)), (1, "c", None), (2, "d", None), (None, "e", None)]])
    assert values(checks.duplicate_customer_ids(customers)) == [(1, 3), (None, 1)]
    assert values(checks.customer_duplicate_versions(customers), "cst_key", "flag_last") == [("a", 2), ("b", 1), ("c", 3), ("e", 1)]
    products = table(spark, BRONZE_DDL["crm_prd_info"], {"prd_id": 5}, {"prd_id": 5}, {"prd_id": 6})
    assert values(checks.duplicate_product_ids(products)) == [(5, 2)]


def test_products(spark):
    at = dt.datetime
    rows = table(spark, BRONZE_DDL["crm_prd_info"], *[
        {"prd_id": i, "prd_cost": cost, "prd_start_dt": at(2020, 5, 5), "prd_end_dt": end} for i, cost, end in [
            (1, 0, at(2020, 5, 5)), (2, -1, None), (3, None, at(2020, 5, 4))]])
    assert values(checks.negative_or_null_costs(rows), "prd_id") == [(2,), (3,)]
    assert values(checks.inverted_product_intervals(rows), "prd_id") == [(3,)]


def test_sales_dates(spark):
    dates = [(20200101, 20200102, 20200103), (0, 20200102, 20200103), (20200105, 0, 20200109), (20200105, None, 20200101),
             (None, -1, 20500102), (1234, 20200102, 19891231)]
    rows = [{"sls_ord_num": str(i), "sls_order_dt": o, "sls_ship_dt": s, "sls_due_dt": d} for i, (o, s, d) in enumerate(dates)]
    sales = table(spark, BRONZE_DDL["crm_sales_details"], *rows)
    assert values(checks.invalid_sales_dates(sales)) == sorted([
        ("sls_order_dt", None, 1), ("sls_order_dt", 1234, 1), ("sls_ship_dt", None, 1), ("sls_ship_dt", -1, 1),
        ("sls_due_dt", 20500102, 1), ("sls_due_dt", 19891231, 1)], key=str)
    assert values(checks.sales_dates_out_of_order(sales), "sls_ord_num") == [("2",), ("3",)]
    cleaned = table(spark, SILVER_DDL["crm_sales_details"], *[
        {"sls_ord_num": n, "sls_order_dt": D(2020, 1, 5), "sls_ship_dt": s} for n, s in [("x", D(2020, 1, 4)), ("y", D(2020, 1, 5)), ("z", None)]])
    assert values(checks.silver_date_order_violations(cleaned), "sls_ord_num") == [("x",)]


def test_measures_and_birthdates(spark):
    measures = [(6, 2, 3), (7, 2, 3), (None, 1, 1), (-6, 2, -3), (0, 0, 5), (6, 2, None)]
    for ddl, check in ((BRONZE_DDL, checks.inconsistent_sales_measures), (SILVER_DDL, checks.silver_measure_violations)):
        sales = table(spark, ddl["crm_sales_details"], *[dict(zip(("sls_sales", "sls_quantity", "sls_price"), m)) for m in measures])
        assert [tuple(r) for r in check(sales).collect()] == [(None, 1, 1), (-6, 2, -3), (0, 0, 5), (6, 2, None), (7, 2, 3)]
    born = table(spark, BRONZE_DDL["erp_cust_az12"], *[{"cid": str(d), "bdate": d} for d in (AS_OF, AS_OF + dt.timedelta(1), None)])
    assert values(checks.future_birthdates(born, AS_OF), "cid") == [("2026-01-02",)]


def test_orphans(spark):
    sales = table(spark, BRONZE_DDL["crm_sales_details"], *[
        {"sls_ord_num": n, "sls_prd_key": p, "sls_cust_id": c} for n, p, c in [("a", "P1", 1), ("b", "P1 ", 2), ("c", "P9", None)]])
    products = table(spark, SILVER_DDL["crm_prd_info"], {"prd_key": "P1"})
    customers = table(spark, SILVER_DDL["crm_cust_info"], {"cst_id": 1, "cst_key": "CX1"})
    assert values(checks.orphan_sales_products(sales, products), "sls_ord_num") == [("b",), ("c",)]
    assert values(checks.orphan_sales_customers(sales, customers), "sls_ord_num") == [("b",)]
    places = table(spark, BRONZE_DDL["erp_loc_a101"], {"cid": "CX-1"}, {"cid": "CX-2-"})
    assert values(checks.orphan_locations(places, customers)) == [("CX2",)]


def test_star(spark):
    silver = {"crm_cust_info": table(spark, SILVER_DDL["crm_cust_info"], *[{"cst_id": i, "cst_key": f"K{i}", "cst_gndr": g}
                                                                           for i, g in ((1, "n/a"), (2, "Male"), (3, "n/a"))]),
              "erp_cust_az12": table(spark, SILVER_DDL["erp_cust_az12"], {"cid": "K1", "gen": "Female"}, {"cid": "K2", "gen": "Female"}),
              "erp_loc_a101": table(spark, SILVER_DDL["erp_loc_a101"], {"cid": "K1"}, {"cid": "K1"}),
              "crm_prd_info": table(spark, SILVER_DDL["crm_prd_info"], {"prd_key": "P1", "cat_id": "A"}, {"prd_key": "P2", "cat_id": "B"},
                                    {"prd_key": "P2", "cat_id": "B", "prd_end_dt": D(2020, 1, 1)}),
              "erp_px_cat_g1v2": table(spark, SILVER_DDL["erp_px_cat_g1v2"], {"id": "A"}, {"id": "A"}, {"id": "B"})}
    assert values(checks.customer_join_fanout(silver)) == [(1, 2)]
    assert values(checks.product_join_fanout(silver)) == [("P1", 2)]
    assert values(checks.gender_source_conflicts(silver)) == sorted(
        [("n/a", "Female", "Female"), ("Male", "Female", "Male"), ("n/a", None, "n/a")], key=str)
    fact = table(spark, GOLD_DDL["fact_sales"], *[{"product_key": p, "customer_key": c} for p, c in ((1, 1), (None, 1), (1, None), (None, None))])
    assert values(checks.unresolved_fact_keys(fact), "missing") == [("both",), ("customer",), ("product",)]
    assert {r.check_name: r.violations for r in checks.check_gold(silver, fact).collect()} == {
        "customer_fanout": 1, "product_fanout": 1, "unresolved_fact_keys": 3}


def test_layer_reconciliation(spark):
    source = table(spark, BRONZE_DDL["crm_sales_details"], *[{"sls_order_dt": d, "sls_sales": s} for d, s in [
        (20200131, 5), (20200101, None), (20200230, 7), (0, None)]])
    cleaned = table(spark, SILVER_DDL["crm_sales_details"], *[{"sls_order_dt": d, "sls_sales": s} for d, s in [
        (D(2020, 1, 31), 5), (D(2020, 1, 1), 4), (None, 7), (None, None)]])
    fact = table(spark, GOLD_DDL["fact_sales"], *[{"order_date": d, "sales_amount": s} for d, s in [
        (D(2020, 1, 31), 5), (D(2020, 1, 31), 5), (D(2020, 1, 1), 4), (None, 7), (None, None)]])
    assert values(reports.layer_reconciliation(source, cleaned, fact)) == sorted(
        [(D(2020, 1, 1), 2, 2, 3, 5, 9, 14), (None, 2, 2, 2, 7, 7, 7)], key=str)


def test_column_profile_lists_empty_tables(spark):
    tables = {"crm_prd_info": table(spark, BRONZE_DDL["crm_prd_info"]),
              "erp_loc_a101": table(spark, BRONZE_DDL["erp_loc_a101"], {"cid": "a"}, {"cid": "b", "cntry": ""}, {"cid": "a"})}
    assert values(checks.approx_column_profile(tables)) == sorted(
        [("crm_prd_info", c, 0, 0, 0) for c in tables["crm_prd_info"].columns]
        + [("erp_loc_a101", "cid", 3, 0, 2), ("erp_loc_a101", "cntry", 3, 2, 1)], key=str)


def test_repeated_rows_compare_in_full_only_what_repeats_by_hash(spark):
    # The first two rows have the same hash, as NULLs don't count in it.
    rows = spark.createDataFrame([(1, None), (None, 1), (2, None), (2, None), (3, 3)], "a INT, b INT")
    got = quality.repeated_rows(rows)
    assert [tuple(r) for r in got.collect()] == [(2, None, 2)]
    assert "Join LeftSemi" in got._jdf.queryExecution().optimizedPlan().toString()
