"""The load jobs: CSV extracts to bronze, bronze to silver, silver to gold, then checks.

Each step writes one table into the run's own folder and appends a run-log
row with its row counts, timing and outcome; the first failure is logged and
re-raised, and later steps do not run. ``warehouse_refresh`` publishes the run
only after every table and check report is written, so readers keep seeing
the previous refresh until the new one is complete.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratabase.plans import checks, gold, silver
from stratabase.schemas import BRONZE_DDL, BRONZE_TABLES, GOLD_DDL, SILVER_DDL, bronze_schema
from stratabase.sources.catalog import Warehouse, full_refresh, now, write_counted
from stratabase.sources.csv import csv_ingest
from stratabase.sources.tables import conform

SILVER_STEPS = {
    "crm_cust_info": lambda b, as_of, t: silver.silver_customers(b, t),
    "crm_prd_info": lambda b, as_of, t: silver.silver_products(b, t),
    "crm_sales_details": lambda b, as_of, t: silver.silver_sales(b, t),
    "erp_cust_az12": lambda b, as_of, t: silver.silver_demographics(b, as_of, t),
    "erp_loc_a101": lambda b, as_of, t: silver.silver_locations(b, t),
    "erp_px_cat_g1v2": lambda b, as_of, t: silver.silver_categories(b, t),
}
GOLD_TABLES = tuple(GOLD_DDL)
CHECK_TABLES = ("check_bronze", "check_silver", "check_gold")


def load_bronze(spark: SparkSession, wh: Warehouse, sources: Mapping[str, str], define: bool = True) -> DataFrame:
    """Load each extract (``sources`` maps table name to CSV path) into its bronze table.

    A malformed line fails the load. After the last table, all six are declared
    in the catalog as ``bronze.<table>``, unless ``define`` is false. Returns
    (table_name, rows_loaded).
    """
    loaded = []
    for table in BRONZE_TABLES:
        def work(table=table):
            rows = csv_ingest(spark, sources[table], bronze_schema(table))
            n = full_refresh(rows, wh.table_path("bronze", table))
            return n, n
        loaded.append((table, wh.step("bronze", table, work)))
    wh.flush_log()
    if define:
        wh.define("bronze", BRONZE_DDL)
    return spark.createDataFrame(loaded, "table_name STRING, rows_loaded BIGINT")


def read_layer(wh: Warehouse, layer: str, ddl: Mapping[str, str],
               run_id: str | None = None) -> dict[str, DataFrame]:
    return {t: conform(wh.read(layer, t, run_id), d) for t, d in ddl.items()}


def store_bronze(wh: Warehouse, tables: Mapping[str, DataFrame]) -> None:
    """Write the given rows as this run's bronze tables."""
    for table, ddl in BRONZE_DDL.items():
        wh.step("bronze", table, lambda table=table, ddl=ddl: (None, full_refresh(
            conform(tables[table], ddl), wh.table_path("bronze", table))))
    wh.flush_log()


def load_silver(spark: SparkSession, wh: Warehouse, as_of: dt.date,
                loaded_at: dt.datetime | None = None,
                bronze: Mapping[str, DataFrame] | None = None, define: bool = True) -> DataFrame:
    """Refresh the six silver tables from bronze with one load timestamp.

    After the last one, all six are declared in the catalog as
    ``silver.<table>``, unless ``define`` is false. Returns (table_name,
    rows_read, rows_written).
    """
    stamp = loaded_at or now()
    sources = dict(bronze) if bronze is not None else read_layer(wh, "bronze", BRONZE_DDL)
    out = []
    for table, transform in SILVER_STEPS.items():
        counts = {}

        def work(table=table, transform=transform):
            src = sources[table]
            counts["read"] = src.count()
            cleaned = conform(transform(src, as_of, stamp), SILVER_DDL[table])
            return counts["read"], full_refresh(cleaned, wh.table_path("silver", table))
        written = wh.step("silver", table, work)
        out.append((table, counts["read"], written))
    wh.flush_log()
    if define:
        wh.define("silver", SILVER_DDL)
    return spark.createDataFrame(out, "table_name STRING, rows_read BIGINT, rows_written BIGINT")


def build_gold(spark: SparkSession, wh: Warehouse) -> dict[str, int]:
    """Write both dimensions from this run's silver tables, then the fact from the stored dimension keys.

    Readers don't see the result before the run is published.
    """
    stored = read_layer(wh, "silver", SILVER_DDL)
    counts = {}
    customers = gold.dim_customers(stored["crm_cust_info"], stored["erp_cust_az12"],
                                   stored["erp_loc_a101"])
    counts["dim_customers"] = wh.step("gold", "dim_customers", lambda: (None, write_counted(
        customers, wh.table_path("gold", "dim_customers"))))
    products = gold.dim_products(stored["crm_prd_info"], stored["erp_px_cat_g1v2"])
    counts["dim_products"] = wh.step("gold", "dim_products", lambda: (None, write_counted(
        products, wh.table_path("gold", "dim_products"))))
    fact = gold.fact_sales(stored["crm_sales_details"], wh.read("gold", "dim_products"),
                           wh.read("gold", "dim_customers"))
    counts["fact_sales"] = wh.step("gold", "fact_sales", lambda: (None, write_counted(
        fact, wh.table_path("gold", "fact_sales"))))
    wh.flush_log()
    return counts


@dataclass
class StarRefresh:
    """Outcome of one audited refresh: rows of the new tables, and whether readers see them now."""

    run_id: str
    rows: dict[str, int]
    published: bool


def audited_star_publish(spark: SparkSession, wh: Warehouse, most_unresolved: float = 0.1) -> StarRefresh:
    """Build a new star from this run's silver tables and publish it only if it passes the audit.

    The fact must have rows, and at most ``most_unresolved`` of them may lack a
    product or customer key. All three tables switch in one step; if the audit
    or any write fails, readers keep the star they had.
    """
    rows = build_gold(spark, wh)
    missing = F.count_if(F.col("product_key").isNull() | F.col("customer_key").isNull())
    unresolved = wh.read("gold", "fact_sales").agg(missing).first()[0]
    passed = 0 < rows["fact_sales"] and unresolved <= most_unresolved * rows["fact_sales"]
    if passed:
        wh.publish({"gold": GOLD_TABLES})
    return StarRefresh(wh.run_id, rows, passed)


def catalog_columns(spark: SparkSession, layers: Mapping[str, Iterable[str]]) -> DataFrame:
    """Every column of the named catalog tables with its type, the table's rows and how many of them fill it.

    One aggregate over each table's own types; an empty table has zeros.
    """
    profiles = []
    for layer, names in layers.items():
        for name in names:
            table = spark.table(f"{layer}.{name}")
            counts = table.agg(F.count(F.lit(1)).alias("row_count"), F.array(*[F.count(f"`{c}`") for c in table.columns]).alias("filled"))
            columns = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.lit(i).alias("position"),
                                         F.lit(f.dataType.simpleString()).alias("data_type"), F.col("filled")[i - 1].alias("filled_count"))
                                for i, f in enumerate(table.schema, 1)])
            profiles.append(counts.select("row_count", F.explode(columns).alias("c")).select(
                F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "c.column_name", "c.position", "c.data_type",
                "row_count", "c.filled_count"))
    return reduce(DataFrame.unionByName, profiles)


def warehouse_catalog(spark: SparkSession, wh: Warehouse, sources: Mapping[str, DataFrame], as_of: dt.date) -> DataFrame:
    """Declare and fill all tables of the warehouse from ``sources``, and list their columns (see ``catalog_columns``)."""
    store_bronze(wh, sources)
    wh.define("bronze", BRONZE_DDL)
    load_silver(spark, wh, as_of)
    build_gold(spark, wh)
    wh.publish({"gold": GOLD_TABLES})
    return catalog_columns(spark, {"bronze": BRONZE_TABLES, "silver": SILVER_DDL, "gold": GOLD_TABLES})


def run_checks(spark: SparkSession, wh: Warehouse, as_of: dt.date) -> dict[str, int]:
    """Write the three check reports as tables of this run."""
    bronze = read_layer(wh, "bronze", BRONZE_DDL)
    silver_tables = read_layer(wh, "silver", SILVER_DDL)
    reports = {
        "check_bronze": lambda: checks.check_bronze(bronze, silver_tables, as_of),
        "check_silver": lambda: checks.check_silver(silver_tables, as_of),
        "check_gold": lambda: checks.check_gold(silver_tables, wh.read("gold", "fact_sales")),
    }
    written = {}
    for name, build in reports.items():
        written[name] = wh.step("checks", name, lambda build=build, name=name: (
            None, write_counted(build().coalesce(1), wh.table_path("checks", name))))
    wh.flush_log()
    return written


def refine_and_publish(spark: SparkSession, wh: Warehouse, as_of: dt.date,
                       loaded_at: dt.datetime | None = None) -> list[tuple[str, str, int]]:
    """Build silver, gold and the check reports from this run's bronze tables, then publish the whole run.

    Returns (layer, table name, rows) of the silver and gold tables.
    """
    silver_counts = load_silver(spark, wh, as_of, loaded_at, define=False).collect()
    gold_counts = build_gold(spark, wh)
    run_checks(spark, wh, as_of)
    wh.publish({"bronze": BRONZE_TABLES, "silver": BRONZE_TABLES, "gold": GOLD_TABLES,
                "checks": CHECK_TABLES})
    return ([("silver", r["table_name"], r["rows_written"]) for r in silver_counts]
            + [("gold", t, n) for t, n in gold_counts.items()])


def warehouse_refresh(spark: SparkSession, root: str, sources: Mapping[str, str],
                      as_of: dt.date, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Full reload: CSV to bronze, silver, gold, the three check suites, then publish.

    Returns (layer, table_name, row_count) for the fifteen published tables.
    """
    wh = Warehouse(spark, root)
    bronze_counts = load_bronze(spark, wh, sources, define=False).collect()
    rows = [("bronze", r["table_name"], r["rows_loaded"]) for r in bronze_counts]
    rows += refine_and_publish(spark, wh, as_of, loaded_at)
    return spark.createDataFrame(rows, "layer STRING, table_name STRING, row_count BIGINT")


def run_log_entries(wh: Warehouse) -> DataFrame:
    """This run's bronze and silver steps from the persistent run log."""
    cols = ["layer", "table_name", "rows_written", "started_at", "ended_at", "duration_seconds",
            "status", "error_message"]
    log = wh.run_log(wh.run_id)
    return log.where(log.layer.isin("bronze", "silver")).select(*cols)


def run_log_history(wh: Warehouse, threshold: float = 0.1) -> DataFrame:
    """Each successful table step next to the same step of the run before it.

    One row per (layer, table_name, run) with the previous run's rows and
    duration, the relative change in rows written, and ``flagged`` when that
    change exceeds ``threshold`` either way. The run log holds one row per
    step per run, so the window per (layer, table) stays small.
    """
    log = wh.run_log().where(F.col("status") == "ok")
    w = Window.partitionBy("layer", "table_name").orderBy("started_at", "run_id")
    prev_rows = F.lag("rows_written").over(w)
    prev_secs = F.lag("duration_seconds").over(w)
    out = log.select("layer", "table_name", "run_id", "started_at", "rows_written",
                     prev_rows.alias("previous_rows_written"), "duration_seconds",
                     prev_secs.alias("previous_duration_seconds"))
    change = F.when(F.col("previous_rows_written") != 0,
                    (F.col("rows_written") - F.col("previous_rows_written")).cast("double")
                    / F.col("previous_rows_written").cast("double"))
    return (out.withColumn("row_change", change)
            .withColumn("flagged", F.coalesce(F.abs(F.col("row_change")) > threshold, F.lit(False))))
