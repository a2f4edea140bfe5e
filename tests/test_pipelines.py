"""CSV ingestion, the load jobs, publishing and the run log."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from extracts import AS_OF, data_dir
from stratabase.plans import pipelines
from stratabase.schemas import BRONZE_TABLES, bronze_schema
from stratabase.sources.catalog import Warehouse
from stratabase.sources.csv import csv_ingest, ingest_with_quarantine
from stratabase.sources.tables import read_sources

CSV_WRITE = {"header": "true", "quote": "", "nullValue": "", "emptyValue": "",
             "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
LOADED_AT = dt.datetime(2026, 1, 1, 3, 0, 0)


def _write_lines(folder: str, name: str, lines: list[str]) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    return path


def _extracts(spark, scale: str, out: str) -> dict[str, str]:
    tables = read_sources(spark, data_dir(scale))
    paths = {}
    for t in BRONZE_TABLES:
        tables[t].write.mode("overwrite").options(**CSV_WRITE).csv(f"{out}/{t}")
        paths[t] = f"{out}/{t}"
    return paths


def test_csv_binds_by_position_keeping_spaces_and_quotes(spark, scratch):
    # Made-up extract lines; the header spelling differs from the schema on purpose.
    path = _write_lines(scratch, "cat.csv", ["ID,CATEGORY,SUB,MAINT", "AB_CD, Bath,\"Mats\",Yes",
                                            "EF_GH,,x ,"])
    rows = csv_ingest(spark, path, bronze_schema("erp_px_cat_g1v2")).collect()
    assert [tuple(r) for r in rows] == [("AB_CD", " Bath", "\"Mats\"", "Yes"),
                                        ("EF_GH", None, "x ", None)]


def test_csv_fails_on_malformed_line(spark, scratch):
    path2 = _write_lines(scratch, "sales.csv", [
        "h1,h2,h3,h4,h5,h6,h7,h8,h9", "SO1,P-1,notanumber,20200101,20200102,20200103,1,1,1"])
    with pytest.raises(Exception):
        csv_ingest(spark, path2, bronze_schema("crm_sales_details")).collect()


@pytest.mark.parametrize("line", ["AB_CD,Bath,Mats", "", "   "])
def test_no_line_of_a_load_is_lost(spark, scratch, line):
    """A made-up short, empty or blank line fails a strict load and is quarantined unchanged by the other."""
    path = _write_lines(scratch, "cat.csv", ["id,cat,subcat,maintenance", "AB_CD,Bath,Mats,Yes", line, "EF_GH,Bath,Mats,No"])
    schema = bronze_schema("erp_px_cat_g1v2")
    with pytest.raises(Exception):
        csv_ingest(spark, path, schema).collect()
    load = ingest_with_quarantine(spark, path, schema, f"{scratch}/out")
    assert [r.raw_line for r in load.rejected.collect()] == [line] and load.loaded == 2


def test_quarantine_keeps_good_rows_and_sets_aside_bad(spark, scratch):
    # Made-up lines: two good, one short, one with text in an integer field (twice).
    bad = "SO3,P-1,x,20200101,20200102,20200103,1,1,1"
    src = _write_lines(scratch + "/in", "sales.csv", [
        "h1,h2,h3,h4,h5,h6,h7,h8,h9", "SO1,P-1,5,20200101,20200102,20200103,10,2,5",
        "SO2,P-2,,,,,,,", "SO4,P-1,5,20200101", bad, bad])
    result = ingest_with_quarantine(spark, src, bronze_schema("crm_sales_details"),
                                    scratch + "/out")
    assert result.loaded == 2 and result.rejected_count == 3
    assert sorted(r.raw_line for r in result.rejected.collect()) == sorted(
        ["SO4,P-1,5,20200101", bad, bad])
    assert sorted(r.sls_ord_num for r in result.good.collect()) == ["SO1", "SO2"]
    per_file = result.per_file.collect()
    assert len(per_file) == 1 and (per_file[0].loaded, per_file[0].rejected) == (2, 3)
    assert per_file[0].source_file.endswith("sales.csv")


def test_refresh_twice_gives_same_tables_and_failure_keeps_published(spark, scratch):
    sources = _extracts(spark, "sf0.001", scratch + "/extracts")
    root = scratch + "/warehouse"
    first = pipelines.warehouse_refresh(spark, root, sources, AS_OF, LOADED_AT)
    counts = {(r.layer, r.table_name): r.row_count for r in first.collect()}
    assert len(counts) == 15
    raw = read_sources(spark, data_dir("sf0.001"))
    for t in BRONZE_TABLES:
        assert counts[("bronze", t)] == raw[t].count()
    assert counts[("silver", "crm_cust_info")] == raw["crm_cust_info"].where(
        F.col("cst_id").isNotNull()).select("cst_id").distinct().count()
    wh = Warehouse(spark, root)
    published = wh.latest_published()
    fact_first = sorted(map(tuple, wh.read("gold", "fact_sales", published).collect()), key=str)

    second = pipelines.warehouse_refresh(spark, root, sources, AS_OF, LOADED_AT)
    assert {(r.layer, r.table_name): r.row_count for r in second.collect()} == counts
    republished = wh.latest_published()
    assert republished != published
    assert sorted(map(tuple, wh.read("gold", "fact_sales", republished).collect()),
                  key=str) == fact_first

    # A made-up malformed line makes the next refresh fail part-way.
    _write_lines(sources["crm_sales_details"], "zz-broken.csv",
                 ["h1,h2,h3,h4,h5,h6,h7,h8,h9", "SO1,P-1,oops,1,1,1,1,1,1"])
    with pytest.raises(Exception):
        pipelines.warehouse_refresh(spark, root, sources, AS_OF, LOADED_AT)
    assert wh.latest_published() == republished
    log = wh.run_log().where(F.col("status") == "failed").collect()
    assert len(log) == 1 and log[0].table_name == "crm_sales_details" and log[0].error_message
    assert spark.table("gold.fact_sales").count() == len(fact_first)


def test_load_silver_counts_and_stamp(spark, scratch):
    wh = Warehouse(spark, scratch)
    bronze = read_sources(spark, data_dir("sf0.001"))
    out = {r.table_name: (r.rows_read, r.rows_written) for r in
           pipelines.load_silver(spark, wh, AS_OF, LOADED_AT, bronze=bronze).collect()}
    for t, (read, written) in out.items():
        assert read == bronze[t].count()
        if t != "crm_cust_info":
            assert written == read
    stamps = wh.read("silver", "crm_sales_details").select("dwh_create_date").distinct().collect()
    assert [r[0] for r in stamps] == [LOADED_AT]
    log = pipelines.run_log_entries(wh).collect()
    assert len(log) == 6 and all(r.status == "ok" and r.ended_at >= r.started_at for r in log)


def test_run_log_history_flags_large_changes(spark, scratch):
    # Made-up step results for two runs of the same warehouse.
    for rows in ((100, 50), (130, 52)):
        wh = Warehouse(spark, scratch)
        wh.step("bronze", "crm_sales_details", lambda n=rows[0]: (n, n))
        wh.step("bronze", "crm_cust_info", lambda n=rows[1]: (n, n))
        wh.flush_log()
    got = {(r.table_name, r.previous_rows_written): (r.row_change, r.flagged)
           for r in pipelines.run_log_history(wh).collect()}
    assert got[("crm_sales_details", 100)][1] is True
    assert abs(got[("crm_sales_details", 100)][0] - 0.3) < 1e-9
    assert got[("crm_cust_info", 50)] == (pytest.approx(0.04), False)
    assert got[("crm_sales_details", None)] == (None, False)
