"""Physical plan properties: JVM-only evaluation, narrow transforms, pruning, no global windows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stratabase import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["monthly_sales", "sales_by_country", "rfm_segments",
                                  "sales_at_version_cost", "check_bronze", "product_pairs",
                                  "customer_history", "approx_column_profile"])
def test_no_python_evaluation(spark, sf_dir, name):
    plan = _plan(getattr(jobs, name)(spark, sf_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, sf_dir):
    sales = jobs.sources(spark, sf_dir)["crm_sales_details"]
    df = sales.where(F.col("sls_cust_id") == 11000).select("sls_ord_num")
    plan = _plan(df)
    assert "ReadSchema: struct<sls_ord_num:string,sls_cust_id:bigint>" in plan.replace("\n", " ") \
        or "struct<sls_ord_num:string,sls_cust_id:bigint>" in plan
    assert "EqualTo(sls_cust_id,11000)" in plan


def test_surrogate_keys_use_no_global_row_number(spark, sf_dir):
    for df in (jobs.dim_customers(spark, sf_dir), jobs.dim_products(spark, sf_dir)):
        plan = _plan(df)
        assert "row_number" not in plan


def test_stored_star_tables_use_zstandard(spark, tmp_path):
    rows = spark.range(10).toDF("customer_key")
    assert jobs._stored(rows, str(tmp_path / "rows")).count() == 10
    assert all(f.name.endswith(".zstd.parquet") for f in (tmp_path / "rows").glob("part-*"))
