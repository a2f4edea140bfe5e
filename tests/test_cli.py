"""The command line runs a report and a full refresh."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from extracts import data_dir
from stratabase.__main__ import main
from stratabase.schemas import BRONZE_TABLES
from stratabase.sources.tables import read_sources

CSV_WRITE = {"header": "true", "quote": "", "nullValue": "", "emptyValue": "",
             "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def test_run_writes_the_report(spark, scratch):
    out = os.path.join(scratch, "top")
    main(["run", "top_selling_products", "--sources", data_dir("sf0.001"), "--out", out])
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and 0 < len(rows) <= 20


def test_a_cut_print_is_an_error(spark, capsys):
    main(["run", "top_selling_products", "--sources", data_dir("sf0.001")])
    assert "rank" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="first 50 rows"):
        main(["run", "silver_customers", "--sources", data_dir("sf0.001")])


def test_refresh_publishes_the_star(spark, scratch):
    tables = read_sources(spark, data_dir("sf0.001"))
    for t in BRONZE_TABLES:
        tables[t].write.options(**CSV_WRITE).csv(os.path.join(scratch, "landing", t))
    main(["refresh", "--warehouse", os.path.join(scratch, "wh"),
          "--extracts", os.path.join(scratch, "landing")])
    fact = spark.table("gold.fact_sales")
    assert fact.count() >= tables["crm_sales_details"].count()
    assert spark.table("checks.check_bronze").where(F.col("layer") == "bronze").count() == 25
