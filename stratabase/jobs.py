"""Runnable jobs: one function of ``(spark, source_dir)`` per report or check.

``source_dir`` holds the six extracts as ``<table>.parquet``. Reports over the
gold star share one refresh per session: silver and gold are built once,
and stored as Parquet in the shared folder, and every report reads that same
star until a source table changes. Set
``stratabase.asOf`` (``yyyy-MM-dd``) to change the as-of date; it defaults to
the extracts' own as-of date.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratabase.functions.cleanse import months_before
from stratabase.operators.rows import preview_repair
from stratabase.plans import checks, erasure, identities, pipelines, repurchase, reports, silver
from stratabase.plans.gold import build_star
from stratabase.schemas import BRONZE_TABLES, CHECK_REPORT_DDL
from stratabase.session import scratch_path, spread
from stratabase.sources.catalog import Warehouse, full_refresh, now
from stratabase.sources.tables import read_sources

# As-of date of the CRM and ERP extracts: order dates run to the end of 2025.
EXTRACT_AS_OF = dt.date(2026, 1, 1)
AS_OF_CONF = "stratabase.asOf"

_STARS: dict[tuple, StoredStar] = {}


def as_of(spark: SparkSession) -> dt.date:
    value = spark.conf.get(AS_OF_CONF, None)
    return dt.date.fromisoformat(value) if value else EXTRACT_AS_OF


def sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return read_sources(spark, source_dir)


def silver_tables(spark: SparkSession, source_dir: str,
                  loaded_at: dt.datetime | None = None) -> dict[str, DataFrame]:
    return silver.build_silver(sources(spark, source_dir), as_of(spark), loaded_at)


def _version(spark: SparkSession, source_dir: str) -> tuple:
    """Number, size and last change of the source files, from their listing alone."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(
        [f"{source_dir.rstrip('/')}/{t}.parquet" for t in BRONZE_TABLES])
    return tuple(files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first())


def _stored(df: DataFrame, path: str, like: DataFrame | None = None) -> DataFrame:
    """``df`` as a Parquet table at ``path``, which reports can scan by column."""
    (df if like is None else spread(df, like=like)).write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class StoredSilver(dict):
    """The silver tables of one source folder; those that take a shuffle to build are stored when first asked for.

    Order lines are cleaned row by row, which costs less than storing them.
    """

    def __init__(self, raw: dict[str, DataFrame], date: dt.date):
        super().__init__()
        self.raw, self.built = raw, silver.build_silver(raw, date)

    def __missing__(self, name: str) -> DataFrame:
        table = self.built[name]
        if name in ("crm_cust_info", "crm_prd_info"):
            table = _stored(table, scratch_path(table.sparkSession, name), like=self.raw[name])
        self[name] = table
        return table


class StoredStar:
    """Silver tables and gold star of one source folder, as ``gold.Star`` has them, built when first asked for.

    The three gold tables belong together: they are stored in one run of a
    warehouse of their own and published as one.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark, self.silver = spark, StoredSilver(sources(spark, source_dir), as_of(spark))

    @cached_property
    def gold(self) -> dict[str, DataFrame]:
        wh = Warehouse(self.spark, scratch_path(self.spark, "star"))
        tables = {name: self.silver[name] for name in BRONZE_TABLES}
        built = build_star(tables)
        out = {name: _stored(df, wh.table_path("gold", name), self.silver.raw["crm_sales_details"] if name == "fact_sales" else None)
               for name, df in built.gold().items()}
        wh.publish({"gold": out})
        return out

    dim_customers = property(lambda self: self.gold["dim_customers"])
    dim_products = property(lambda self: self.gold["dim_products"])
    fact_sales = property(lambda self: self.gold["fact_sales"])


def star(spark: SparkSession, source_dir: str) -> StoredStar:
    """The silver tables and gold star of ``source_dir``, stored once and built anew when a source changes."""
    key = (spark.sparkContext.applicationId, source_dir, as_of(spark), _version(spark, source_dir))
    if key not in _STARS:
        _STARS[key] = StoredStar(spark, source_dir)
    return _STARS[key]


# ----------------------------------------------------------------- silver


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.silver_customers(sources(spark, source_dir)["crm_cust_info"], now())


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.silver_products(sources(spark, source_dir)["crm_prd_info"], now())


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.silver_sales(sources(spark, source_dir)["crm_sales_details"], now())


def silver_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.silver_demographics(sources(spark, source_dir)["erp_cust_az12"], as_of(spark),
                                      now())


def silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.silver_locations(sources(spark, source_dir)["erp_loc_a101"], now())


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.silver_categories(sources(spark, source_dir)["erp_px_cat_g1v2"], now())


def load_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh silver from the given tables (as bronze) into a new warehouse folder."""
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    return pipelines.load_silver(spark, wh, as_of(spark), now(), bronze=sources(spark, source_dir))


def warehouse_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill a new warehouse from the given tables and list every column of its fifteen tables."""
    return pipelines.warehouse_catalog(spark, Warehouse(spark, scratch_path(spark, "warehouse")), sources(spark, source_dir), as_of(spark))


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.customer_history(sources(spark, source_dir)["crm_cust_info"])


def customer_identities(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = silver_tables(spark, source_dir)
    return identities.customer_identities(tables["crm_cust_info"], tables["erp_cust_az12"], tables["erp_loc_a101"])


def erase_inactive_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill a new warehouse from the given tables, then erase the customers inactive for five years from it."""
    root = scratch_path(spark, "warehouse")
    loaded = Warehouse(spark, root)
    pipelines.store_bronze(loaded, sources(spark, source_dir))
    pipelines.refine_and_publish(spark, loaded, as_of(spark))
    return erasure.erase_inactive_customers(spark, Warehouse(spark, root), as_of(spark))


def customer_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.customer_changes(sources(spark, source_dir)["crm_cust_info"])


def product_version_ties(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.product_version_ties(sources(spark, source_dir)["crm_prd_info"])


def product_interval_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.product_interval_preview(sources(spark, source_dir)["crm_prd_info"])


def sales_repair_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    return preview_repair(sources(spark, source_dir)["crm_sales_details"], "sls_sales",
                          "sls_quantity", "sls_price")


# ------------------------------------------------------------------- gold


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return star(spark, source_dir).dim_customers


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return star(spark, source_dir).dim_products


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return star(spark, source_dir).fact_sales


# ----------------------------------------------------------------- checks


def _report(spark: SparkSession, name: str, report: DataFrame) -> DataFrame:
    """Write a check report as the table ``checks.<name>`` and return it."""
    wh = Warehouse(spark, scratch_path(spark, "checks"))
    full_refresh(report.coalesce(1), wh.table_path("checks", name))
    wh.define("checks", {name: CHECK_REPORT_DDL})
    return spark.table(f"checks.{name}")


def check_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    return _report(spark, "check_bronze", checks.check_bronze(
        sources(spark, source_dir), star(spark, source_dir).silver, as_of(spark)))


def check_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    return _report(spark, "check_silver", checks.check_silver(star(spark, source_dir).silver, as_of(spark)))


def check_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star(spark, source_dir)
    return _report(spark, "check_gold", checks.check_gold(s.silver, s.fact_sales))


def duplicate_customer_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.duplicate_customer_ids(sources(spark, source_dir)["crm_cust_info"])


def duplicate_product_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.duplicate_product_ids(sources(spark, source_dir)["crm_prd_info"])


def customer_duplicate_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.customer_duplicate_versions(sources(spark, source_dir)["crm_cust_info"])


def duplicate_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.duplicate_sales_lines(sources(spark, source_dir)["crm_sales_details"])


def untrimmed_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.untrimmed_values(sources(spark, source_dir))


def coded_value_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.coded_value_profile(sources(spark, source_dir))


def approx_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.approx_column_profile(sources(spark, source_dir))


def negative_or_null_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.negative_or_null_costs(sources(spark, source_dir)["crm_prd_info"])


def inverted_product_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.inverted_product_intervals(sources(spark, source_dir)["crm_prd_info"])


def invalid_sales_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.invalid_sales_dates(sources(spark, source_dir)["crm_sales_details"])


def sales_dates_out_of_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.sales_dates_out_of_order(sources(spark, source_dir)["crm_sales_details"])


def inconsistent_sales_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.inconsistent_sales_measures(sources(spark, source_dir)["crm_sales_details"])


def future_birthdates(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.future_birthdates(sources(spark, source_dir)["erp_cust_az12"], as_of(spark))


def orphan_sales_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.orphan_sales_products(sources(spark, source_dir)["crm_sales_details"],
                                        star(spark, source_dir).silver["crm_prd_info"])


def orphan_sales_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.orphan_sales_customers(sources(spark, source_dir)["crm_sales_details"],
                                         star(spark, source_dir).silver["crm_cust_info"])


def orphan_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.orphan_locations(sources(spark, source_dir)["erp_loc_a101"],
                                   star(spark, source_dir).silver["crm_cust_info"])


def customer_join_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.customer_join_fanout(star(spark, source_dir).silver)


def product_join_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.product_join_fanout(star(spark, source_dir).silver)


def unresolved_fact_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.unresolved_fact_keys(star(spark, source_dir).fact_sales)


def gender_source_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.gender_source_conflicts(star(spark, source_dir).silver)


def silver_measure_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.silver_measure_violations(star(spark, source_dir).silver["crm_sales_details"])


def silver_date_order_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.silver_date_order_violations(star(spark, source_dir).silver["crm_sales_details"])


# ---------------------------------------------------------------- reports


def layer_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star(spark, source_dir)
    return reports.layer_reconciliation(sources(spark, source_dir)["crm_sales_details"], s.silver["crm_sales_details"], s.fact_sales)


def monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_sales(star(spark, source_dir))


def sales_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_by_category(star(spark, source_dir))


def sales_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_by_country(star(spark, source_dir))


def top_products_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_products_by_category(star(spark, source_dir))


def customer_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_sales_summary(star(spark, source_dir))


def rfm_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.rfm_segments(star(spark, source_dir), as_of(spark))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.cohort_retention(star(spark, source_dir))


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.order_totals(star(spark, source_dir))


def product_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_pairs(star(spark, source_dir).silver["crm_sales_details"])


def shipping_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.shipping_performance(star(spark, source_dir))


def revenue_by_age_band(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_by_age_band(star(spark, source_dir), as_of(spark))


def sales_by_gender_marital(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_by_gender_marital(star(spark, source_dir))


def cumulative_revenue_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.cumulative_revenue_by_year(star(spark, source_dir))


def product_line_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_line_mix(star(spark, source_dir))


def product_cost_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_cost_history(sources(spark, source_dir)["crm_prd_info"])


def new_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.new_customers_by_month(star(spark, source_dir))


def inactive_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.inactive_customers(star(spark, source_dir))


def unsold_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.unsold_products(star(spark, source_dir))


def sales_at_version_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star(spark, source_dir)
    return reports.sales_at_version_cost(s.silver["crm_sales_details"], s.silver["crm_prd_info"])


def rolling_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.rolling_daily_revenue(star(spark, source_dir))


def approx_sales_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_sales_quantiles(star(spark, source_dir))


def approx_monthly_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_monthly_reach(star(spark, source_dir))


def repeat_purchase_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.repeat_purchase_rate(star(spark, source_dir))


def repurchase_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chance of each past buyer to order in the last half-year before the as-of date, learned from the time before."""
    tables = star(spark, source_dir).silver
    return repurchase.repurchase_scores(tables["crm_sales_details"], tables["crm_cust_info"],
                                        months_before(as_of(spark), 6))


def customer_pareto(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_pareto(star(spark, source_dir))


def source_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.source_coverage(star(spark, source_dir).silver)


def top_selling_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_selling_products(star(spark, source_dir).silver["crm_sales_details"])

