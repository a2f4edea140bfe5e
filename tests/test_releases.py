"""Publishing a star in one step after an audit, declared tables, and a star that grows by deliveries."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from extracts import AS_OF, data_dir
from stratabase.plans import growing, pipelines
from stratabase.schemas import BRONZE_DDL, GOLD_DDL, struct
from stratabase.sources import catalog
from stratabase.sources.catalog import Warehouse, define_table
from stratabase.sources.tables import read_sources


def made_up_silver(spark, orders: int, products: int = 1):
    """Invented rows: one customer, and as many order lines as asked for."""
    rows = {
        "crm_cust_info": [(1, "CX1", "Ann", "Lee", "S", "F", dt.date(2020, 1, 1))],
        "crm_prd_info": [(1, "AB-CD-P1", "Bell", 1, "R", dt.datetime(2020, 1, 1), None)][:products],
        "crm_sales_details": [(f"SO{i}", "P1", 1, 20200101, 20200102, 20200103, 2, 1, 2) for i in range(orders)]}
    return {t: spark.createDataFrame(rows.get(t, []), struct(ddl)) for t, ddl in BRONZE_DDL.items()}


def refresh(spark, root, **made_up):
    wh = Warehouse(spark, root)
    pipelines.load_silver(spark, wh, AS_OF, bronze=made_up_silver(spark, **made_up), define=False)
    return pipelines.audited_star_publish(spark, wh)


def test_stars_switch_as_one(spark, scratch, monkeypatch):
    """Whatever write of a refresh fails, the three views show one run: the last that passed its audit."""
    def visible():
        return [spark.table(f"gold.{t}").count() for t in ("dim_customers", "dim_products", "fact_sales")]

    assert refresh(spark, scratch, orders=3).published and visible() == [1, 1, 3]
    assert not refresh(spark, scratch, orders=5, products=0).published and visible() == [1, 1, 3]
    assert not refresh(spark, scratch, orders=0).published and visible() == [1, 1, 3]
    wh = Warehouse(spark, scratch)
    pipelines.load_silver(spark, wh, AS_OF, bronze=made_up_silver(spark, orders=7), define=False)
    write = pipelines.write_counted
    for fails_at in range(3):
        left = iter(range(3))

        def failing(df, path, left=left, fails_at=fails_at):
            if next(left) == fails_at:
                raise OSError("made-up failure")
            return write(df, path)

        monkeypatch.setattr(pipelines, "write_counted", failing)
        with pytest.raises(OSError):
            pipelines.audited_star_publish(spark, wh)
        assert visible() == [1, 1, 3]
    monkeypatch.setattr(pipelines, "write_counted", write)
    # A stop right after the switch: the views were made before, and already show the new run.
    monkeypatch.setattr(Warehouse, "attach", lambda *_: (_ for _ in ()).throw(OSError("made-up failure")))
    with pytest.raises(OSError):
        pipelines.audited_star_publish(spark, wh)
    assert visible() == [1, 1, 7]
    assert {n: df.count() for n, df in wh.published({"gold": GOLD_DDL}).items()} == {
        "gold.dim_customers": 1, "gold.dim_products": 1, "gold.fact_sales": 7}


def test_declared_tables_replace_older_ones_and_keep_types_when_empty(spark, scratch):
    catalog.create_layers(spark, scratch)
    catalog._drop(spark, "bronze.crm_prd_info")
    define_table(spark, "bronze.crm_prd_info", "old INT", f"{scratch}/old")
    empty = {t: spark.createDataFrame([], struct(ddl)) for t, ddl in BRONZE_DDL.items()}
    rows = pipelines.warehouse_catalog(spark, Warehouse(spark, scratch), empty, AS_OF).collect()
    assert len({(r.layer, r.table_name) for r in rows}) == 15 and {(r.row_count, r.filled_count) for r in rows} == {(0, 0)}
    kinds = {"bronze": BRONZE_DDL, "gold": GOLD_DDL}
    for layer, declared in kinds.items():
        for name, ddl in declared.items():
            got = sorted((r.position, r.column_name, r.data_type) for r in rows if (r.layer, r.table_name) == (layer, name))
            assert got == [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(struct(ddl), 1)]


def test_catalog_counts_blank_text_as_filled(spark, scratch):
    tables = read_sources(spark, data_dir("odd"))
    rows = {(r.layer, r.table_name, r.column_name): r for r in pipelines.warehouse_catalog(
        spark, Warehouse(spark, scratch), tables, AS_OF).collect()}
    for name, df in tables.items():
        data = df.collect()
        for column in df.columns:
            row = rows["bronze", name, column]
            assert (row.row_count, row.filled_count) == (len(data), sum(r[column] is not None for r in data))


def test_growing_star(spark, scratch, monkeypatch):
    """Made-up deliveries: keys stay, early lines get theirs later, repeats and half-applied deliveries change nothing."""
    def frame(table, rows):
        width = len(struct(BRONZE_DDL[table]))
        return spark.createDataFrame([(*r, *[None] * (width - len(r))) for r in rows], struct(BRONZE_DDL[table]))

    def delivery(customers, products, sales):
        start = dt.datetime(2020, 1, 1)
        return (frame("crm_cust_info", [(c, f"CX{c}") for c in customers]),
                frame("crm_prd_info", [(i, f"AB-CD-{p}", None, None, None, start) for i, p in enumerate(products)]),
                frame("crm_sales_details", [(o, p, c, 20200101, 20200102, 20200103, 2, 1, 2) for o, p, c in sales]))

    def keys():
        return sorted((r.order_number, r.product_key, r.customer_key) for r in star.fact().collect())

    star = growing.GrowingStar(spark, scratch)
    assert star.fact().count() == 0
    first = delivery([7, 5, None, 5], ["P2"], [("a", "P2", 5), ("a", "P2", 5), ("b", "P1", 6), ("c", "P2", None)])
    second = delivery([6, 1, 7], ["P1", "P2", "P0"], [("d", "P0", 1), ("e", "P2", 99)])
    assert star.apply("first", *first) and not star.apply("first", *first)
    before = [("a", 1, 1), ("a", 1, 1), ("b", None, None), ("c", 1, None)]
    assert sorted(keys(), key=str) == sorted(before, key=str)
    create = type(spark).createDataFrame

    def stop(self, data, schema=None, **kwargs):
        if schema == struct(growing.JOURNAL_DDL) and data:
            raise OSError("made-up stop before the journal is written")
        return create(self, data, schema, **kwargs)

    monkeypatch.setattr(type(spark), "createDataFrame", stop)
    with pytest.raises(OSError):
        star.apply("second", *second)
    monkeypatch.setattr(type(spark), "createDataFrame", create)
    assert sorted(keys(), key=str) == sorted(before, key=str)
    assert star.apply("second", *second)
    # Customers 1 and 6 follow 5 and 7; products P0 and P1 follow P2.
    assert sorted(keys(), key=str) == sorted([("a", 1, 1), ("a", 1, 1), ("b", 3, 4), ("c", 1, None), ("d", 2, 3), ("e", 1, None)], key=str)
    assert {r.customer_id: r.customer_key for r in star.customer_keys().collect()} == {5: 1, 7: 2, 1: 3, 6: 4}
    # Each line is stored once, whether its keys come late or never.
    parts = [d.part for d in star.deliveries()]
    assert spark.read.parquet(f"{scratch}/lines").where(F.col("part").isin(parts)).count() == 6


def test_tables_are_written_small(spark, scratch):
    """A table takes less room than Spark's default compression gives it, and its rows are counted."""
    rows = spark.range(200_000).selectExpr("concat('SO', lpad(id, 11, '0')) AS order_number", "id * 7919 % 1000 AS amount").coalesce(1)
    rows.write.option("compression", "snappy").parquet(f"{scratch}/default")
    assert catalog.write_counted(rows, f"{scratch}/table") == 200_000
    sizes = {name: spark.read.format("binaryFile").load(f"{scratch}/{name}/*.parquet").agg(F.sum("length")).first()[0] for name in ("default", "table")}
    assert sizes["table"] < 0.9 * sizes["default"]
