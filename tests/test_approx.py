"""Approximate reports stay within their stated error against exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from stratabase import jobs


def test_column_profile_within_five_percent(spark, sf_dir):
    got = jobs.approx_column_profile(spark, sf_dir).collect()
    tables = jobs.sources(spark, sf_dir)
    assert len(got) == sum(len(df.columns) for df in tables.values())
    for r in got:
        df = tables[r.table_name]
        c = r.column_name
        exact = df.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(c).isNull()).alias("nulls"),
                       F.count_distinct(c).alias("d")).first()
        assert (r.row_count, r.null_count) == (exact.n, exact.nulls)
        if exact.d == 0:
            assert r.distinct_estimate == 0
        else:
            assert abs(r.distinct_estimate - exact.d) <= 0.05 * exact.d, (r, exact.d)


def test_monthly_reach_within_five_percent(spark, sf_dir):
    fact = jobs.fact_sales(spark, sf_dir).where(F.col("order_date").isNotNull())
    exact = {r.month: (r.lines, r.buyers) for r in fact.groupBy(
        F.trunc("order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("customer_key").alias("buyers")).collect()}
    got = jobs.approx_monthly_reach(spark, sf_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        lines, buyers = exact[r.month]
        assert r.line_count == lines
        assert abs(r.customers_estimate - buyers) <= 0.05 * buyers


def test_sales_quantiles_meet_rank_bounds(spark, sf_dir):
    s = jobs.star(spark, sf_dir)
    tagged = (s.fact_sales.where(F.col("sales_amount").isNotNull())
              .join(s.dim_products.select("product_key", "category"), "product_key", "left"))
    values = {}
    for r in tagged.select("category", "sales_amount").collect():
        values.setdefault(r.category, []).append(r.sales_amount)
    got = jobs.approx_sales_quantiles(spark, sf_dir).collect()
    assert {r.category for r in got} == set(values)
    for r in got:
        vals = values[r.category]
        n = len(vals)
        assert r.line_count == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vals
            assert sum(1 for x in vals if x <= v) >= (q - 0.01) * n
            assert sum(1 for x in vals if x < v) <= (q + 0.01) * n
