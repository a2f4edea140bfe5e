"""Every job with a reference SQL statement returns the same rows as DuckDB, over the extracts and the built star."""

from __future__ import annotations

import tempfile

import duckdb
import pytest

from extracts import data_dir, register_star
from rowcompare import assert_same_rows
from stratabase.schemas import BRONZE_TABLES
from stratabase import jobs
from stratabase.plans import checks, gold, reports


@pytest.fixture(scope="module")
def star_duck(spark, sf_dir, duck):
    register_star(duck, spark, sf_dir, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    return duck


@pytest.fixture(scope="module")
def odd_duck(spark):
    """DuckDB views over the small table set with NULLs, repeated rows and repeated keys."""
    con = duckdb.connect()
    for table in BRONZE_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir('odd')}/{table}.parquet')")
    register_star(con, spark, data_dir("odd"), tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield con
    con.close()


def test_star_through_salted_shuffle_joins(spark, sf_dir, star_duck, monkeypatch):
    """With broadcasting disabled and hot keys salted, the star and its reports are unchanged."""
    from stratabase.operators import joins

    monkeypatch.setattr(joins, "HOT_MIN_ROWS", 500)
    monkeypatch.setattr(joins, "HOT_SAMPLE", 1.0)
    spark.conf.set(joins.BROADCAST_ROWS_CONF, "0")
    try:
        built = gold.build_star(jobs.silver_tables(spark, sf_dir))
        plan = built.fact_sales._jdf.queryExecution().optimizedPlan().toString()
        assert "_salt" in plan
        assert_same_rows(built.fact_sales, star_duck, "SELECT * FROM fact_sales")
        assert_same_rows(reports.sales_by_country(built), star_duck, reports.SALES_BY_COUNTRY_SQL)
        assert_same_rows(reports.sales_at_version_cost(built.silver["crm_sales_details"],
                                                       built.silver["crm_prd_info"]),
                         star_duck, reports.SALES_AT_VERSION_COST_SQL)
        sales = jobs.sources(spark, sf_dir)["crm_sales_details"]
        products = [r.prd_key for r in built.silver["crm_prd_info"].select("prd_key").distinct().collect()]
        assert checks.orphan_sales_products(sales, built.silver["crm_prd_info"]).count() == sales.where(
            ~sales.sls_prd_key.isin(products)).count() > 0
    finally:
        spark.conf.unset(joins.BROADCAST_ROWS_CONF)
