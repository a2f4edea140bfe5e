"""Data-quality checks over the bronze, silver and gold layers.

Each diagnostic returns the offending rows or groups. The three suites turn
them into one report row per assertion, ``(layer, table_name, check_name,
violations, passed)``. Row-level assertions of one table are evaluated
together as ``count_if`` aggregates in a single scan; only duplicate-key,
orphan and fan-out checks need their own shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratabase.functions.cleanse import strip_chars
from stratabase.operators.history import rank_versions
from stratabase.operators.joins import orphans, unresolved_keys, with_orphan_flag
from stratabase.operators.quality import (
    count_report,
    dates_out_of_order,
    duplicate_keys,
    duplicate_rows,
    future_dates,
    inconsistent_measures,
    invalid_int_dates,
    inverted_intervals,
    is_future,
    is_inconsistent_measure,
    is_invalid_int_date,
    is_inverted,
    is_negative_or_null,
    is_out_of_order,
    is_untrimmed,
    join_fanout,
    negative_or_null,
    repeated_rows,
    report_rows,
    source_conflicts,
    union_all,
    value_counts,
)
from stratabase.operators.rows import current_rows
from stratabase.plans.gold import enriched_customers
from stratabase.plans.silver import CUSTOMER_TIEBREAK
from stratabase.schemas import BRONZE_DDL

SALES_DATES = ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]
SALES_COLUMNS = ["sls_ord_num", "sls_prd_key", "sls_cust_id", *SALES_DATES, "sls_sales",
                 "sls_quantity", "sls_price"]
CUSTOMER_TEXT = ["cst_key", "cst_firstname", "cst_lastname", "cst_gndr", "cst_marital_status"]

# Columns whose distinct raw values are profiled (coded or categorical columns).
CODED_COLUMNS = {
    "crm_cust_info": ["cst_marital_status", "cst_gndr"],
    "crm_prd_info": ["prd_line"],
    "erp_cust_az12": ["gen"],
    "erp_loc_a101": ["cntry"],
    "erp_px_cat_g1v2": ["cat", "subcat", "maintenance"],
}

# ------------------------------------------------------------ diagnostics


def duplicate_customer_ids(bronze_customers: DataFrame) -> DataFrame:
    return duplicate_keys(bronze_customers, ["cst_id"])


def duplicate_product_ids(bronze_products: DataFrame) -> DataFrame:
    return duplicate_keys(bronze_products, ["prd_id"])


def customer_duplicate_versions(bronze_customers: DataFrame) -> DataFrame:
    """Every row whose id repeats or is NULL, numbered by recency within its id.

    Repeated ids are found with a grouped count (map-side combined), the rows
    are picked out with a size-checked semi join, and ranks come from
    ``rank_versions``, which does not put a large id group in one task.
    """
    rows = duplicate_rows(bronze_customers, "cst_id")
    ranked = rank_versions(rows, "cst_id", "cst_create_date", CUSTOMER_TIEBREAK, "flag_last")
    return ranked.withColumn("flag_last", F.col("flag_last").cast("int"))


def untrimmed_values(bronze: dict[str, DataFrame]) -> DataFrame:
    """Distinct text values with leading or trailing ASCII spaces, per table and column."""
    text_cols = {t: [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
                 for t, df in bronze.items()}
    flagged = F.col("value").isNotNull() & is_untrimmed("value")
    return value_counts(bronze, text_cols, where=flagged)


def approx_column_profile(bronze: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Rows, NULLs and a HyperLogLog++ distinct estimate for every column of every table.

    Every table is scanned once and unpivoted to (table_name, column_name,
    value) triples; the triples of all tables feed one aggregate, which keeps
    one sketch per column (merged map-side). Values are compared by their
    exact text form; the estimate's relative standard deviation is ``rsd``
    (1% by default).
    """
    triples = union_all([
        df.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(c).cast("string").alias("value"), F.lit(True).alias("is_row"))
            for c in df.columns])).alias("p")).select("p.*")
        for table, df in bronze.items()])
    # One entry for each column that is not a row, so that columns of empty tables are listed too.
    spark = next(iter(bronze.values())).sparkSession
    listed = spark.createDataFrame([(table, c, None, False) for table, df in bronze.items() for c in df.columns],
                                   triples.schema)
    return triples.union(listed).groupBy("table_name", "column_name").agg(
        F.count_if("is_row").alias("row_count"),
        F.count_if(F.col("is_row") & F.col("value").isNull()).alias("null_count"),
        F.approx_count_distinct("value", rsd).alias("distinct_estimate"))


def coded_value_profile(bronze: dict[str, DataFrame]) -> DataFrame:
    """Distinct raw values, NULL included, of every coded column, with counts."""
    return value_counts(bronze, CODED_COLUMNS)


def negative_or_null_costs(bronze_products: DataFrame) -> DataFrame:
    return negative_or_null(bronze_products, "prd_cost")


def inverted_product_intervals(bronze_products: DataFrame) -> DataFrame:
    return inverted_intervals(bronze_products, "prd_start_dt", "prd_end_dt")


def invalid_sales_dates(bronze_sales: DataFrame) -> DataFrame:
    return invalid_int_dates(bronze_sales, SALES_DATES)


def sales_dates_out_of_order(sales: DataFrame) -> DataFrame:
    """Lines whose order date is after the ship or due date (NULL never flags)."""
    return dates_out_of_order(sales, "sls_order_dt", "sls_ship_dt", "sls_due_dt")


def inconsistent_sales_measures(sales: DataFrame) -> DataFrame:
    return inconsistent_measures(sales, "sls_sales", "sls_quantity", "sls_price")


def future_birthdates(bronze_demographics: DataFrame, as_of: dt.date) -> DataFrame:
    return future_dates(bronze_demographics, "bdate", as_of)


def orphan_sales_products(sales: DataFrame, silver_products: DataFrame) -> DataFrame:
    """Lines whose product number is not among the (shortened) product keys, NOT IN semantics."""
    return orphans(sales, silver_products, "sls_prd_key", "prd_key")


def orphan_sales_customers(sales: DataFrame, silver_customers: DataFrame) -> DataFrame:
    return orphans(sales, silver_customers, "sls_cust_id", "cst_id")


def orphan_locations(bronze_locations: DataFrame, silver_customers: DataFrame) -> DataFrame:
    """Location ids, hyphens removed, that match no cleaned customer number."""
    cleaned = bronze_locations.select(strip_chars("cid", "-").alias("cid"))
    return orphans(cleaned, silver_customers, "cid", "cst_key")


def duplicate_sales_lines(bronze_sales: DataFrame) -> DataFrame:
    return repeated_rows(bronze_sales.select(*SALES_COLUMNS), "copies")


def customer_join_fanout(silver: dict[str, DataFrame]) -> DataFrame:
    """Customer ids that the ERP demographics and locations turn into several rows."""
    return join_fanout(silver["crm_cust_info"], "cst_id", [(silver["erp_cust_az12"], "cst_key", "cid"),
                                                           (silver["erp_loc_a101"], "cst_key", "cid")])


def product_join_fanout(silver: dict[str, DataFrame]) -> DataFrame:
    """Current product numbers that the category catalogue turns into several rows."""
    return join_fanout(current_rows(silver["crm_prd_info"], "prd_end_dt"), "prd_key",
                       [(silver["erp_px_cat_g1v2"], "cat_id", "id")])


def unresolved_fact_keys(fact: DataFrame) -> DataFrame:
    """Fact rows missing a product key, a customer key, or both."""
    return unresolved_keys(fact, ["product_key", "customer_key"])


def gender_source_conflicts(silver: dict[str, DataFrame]) -> DataFrame:
    """Distinct (CRM gender, ERP gender) pairs with the gender the dimension resolves."""
    joined = enriched_customers(silver["crm_cust_info"], silver["erp_cust_az12"],
                                silver["erp_loc_a101"])
    pairs = joined.select(F.col("cst_gndr").alias("crm_gender"), F.col("gen").alias("erp_gender"))
    return source_conflicts(pairs, "crm_gender", "erp_gender")


def silver_measure_violations(silver_sales: DataFrame) -> DataFrame:
    return inconsistent_measures(silver_sales, "sls_sales", "sls_quantity", "sls_price")


def silver_date_order_violations(silver_sales: DataFrame) -> DataFrame:
    return sales_dates_out_of_order(silver_sales.select(*SALES_COLUMNS))


# ------------------------------------------------------------------ suites


def _untrimmed_counts(cols: list[str]) -> dict:
    return {f"untrimmed:{c}": F.count_if(F.coalesce(is_untrimmed(c), F.lit(False))) for c in cols}


def _orphan_lines(layer: str, sales: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Report row with the number of order lines whose ``key`` is unknown to ``parent`` (NOT IN rules).

    Lines are counted by key before the keys are looked up, so they are never shuffled.
    """
    lines = sales.groupBy(key).agg(F.count(F.lit(1)).alias("_lines"))
    return report_rows(layer, "crm_sales_details", {f"orphan:{key}": F.sum(F.when(F.col("_orphan"), F.col("_lines")))},
                       with_orphan_flag(lines, parent, key, parent_key, "_orphan"))


def _count_groups(layer: str, table: str, check: str, groups: DataFrame) -> DataFrame:
    return count_report(layer, table, check, groups)


def check_bronze(bronze: dict[str, DataFrame], silver: dict[str, DataFrame],
                 as_of: dt.date) -> DataFrame:
    """The 25 raw-data assertions; orphan checks compare with the silver tables."""
    L = "bronze"
    cust, prd, sales = bronze["crm_cust_info"], bronze["crm_prd_info"], bronze["crm_sales_details"]
    parts = [
        _count_groups(L, "crm_cust_info", "duplicate_key:cst_id", duplicate_customer_ids(cust)),
        report_rows(L, "crm_cust_info", _untrimmed_counts(CUSTOMER_TEXT), cust),
        _count_groups(L, "crm_prd_info", "duplicate_key:prd_id", duplicate_product_ids(prd)),
        report_rows(L, "crm_prd_info", {
            **_untrimmed_counts(["prd_key", "prd_nm"]),
            "negative_or_null:prd_cost": F.count_if(is_negative_or_null("prd_cost")),
            "inverted_interval:prd_end_dt": F.count_if(is_inverted("prd_start_dt", "prd_end_dt")),
        }, prd),
        report_rows(L, "crm_sales_details", {
            **_untrimmed_counts(["sls_ord_num", "sls_prd_key"]),
            **{f"invalid_date:{c}": F.count_if(is_invalid_int_date(c)) for c in SALES_DATES},
            "date_order:sls_order_dt": F.count_if(
                is_out_of_order("sls_order_dt", "sls_ship_dt", "sls_due_dt")),
            "inconsistent_measures:sls_sales": F.count_if(
                is_inconsistent_measure("sls_sales", "sls_quantity", "sls_price")),
        }, sales),
        _orphan_lines(L, sales, "sls_prd_key", silver["crm_prd_info"], "prd_key"),
        _orphan_lines(L, sales, "sls_cust_id", silver["crm_cust_info"], "cst_id"),
        report_rows(L, "erp_cust_az12", {"future_date:bdate": F.count_if(is_future("bdate", as_of))},
                    bronze["erp_cust_az12"]),
        count_report(L, "erp_loc_a101", "orphan:cid",
                     orphan_locations(bronze["erp_loc_a101"], silver["crm_cust_info"])),
        report_rows(L, "erp_px_cat_g1v2", _untrimmed_counts(["cat", "subcat", "maintenance"]),
                    bronze["erp_px_cat_g1v2"]),
    ]
    return union_all(parts)


def check_silver(silver: dict[str, DataFrame], as_of: dt.date) -> DataFrame:
    """The 18 cleaned-data assertions."""
    L = "silver"
    cust, prd, sales = silver["crm_cust_info"], silver["crm_prd_info"], silver["crm_sales_details"]
    parts = [
        _count_groups(L, "crm_cust_info", "duplicate_key:cst_id", duplicate_keys(cust, ["cst_id"])),
        report_rows(L, "crm_cust_info", _untrimmed_counts(CUSTOMER_TEXT), cust),
        _count_groups(L, "crm_prd_info", "duplicate_key:prd_id", duplicate_keys(prd, ["prd_id"])),
        report_rows(L, "crm_prd_info", {
            **_untrimmed_counts(["prd_key", "prd_nm"]),
            "negative_or_null:prd_cost": F.count_if(is_negative_or_null("prd_cost")),
            "inverted_interval:prd_end_dt": F.count_if(is_inverted("prd_start_dt", "prd_end_dt")),
        }, prd),
        report_rows(L, "crm_sales_details", {
            **_untrimmed_counts(["sls_ord_num", "sls_prd_key"]),
            "date_order:sls_order_dt": F.count_if(
                is_out_of_order("sls_order_dt", "sls_ship_dt", "sls_due_dt")),
            "inconsistent_measures:sls_sales": F.count_if(
                is_inconsistent_measure("sls_sales", "sls_quantity", "sls_price")),
        }, sales),
        _orphan_lines(L, sales, "sls_prd_key", silver["crm_prd_info"], "prd_key"),
        _orphan_lines(L, sales, "sls_cust_id", silver["crm_cust_info"], "cst_id"),
        report_rows(L, "erp_cust_az12", {"future_date:bdate": F.count_if(is_future("bdate", as_of))},
                    silver["erp_cust_az12"]),
    ]
    return union_all(parts)


def check_gold(silver: dict[str, DataFrame], fact: DataFrame) -> DataFrame:
    """Customer fan-out, product fan-out and unresolved fact keys."""
    L = "gold"
    return union_all([
        count_report(L, "dim_customers", "customer_fanout", customer_join_fanout(silver)),
        count_report(L, "dim_products", "product_fanout", product_join_fanout(silver)),
        report_rows(L, "fact_sales", {"unresolved_fact_keys": F.count_if(
            F.col("product_key").isNull() | F.col("customer_key").isNull())}, fact),
    ])


# --------------------------------------------------- reference SQL (DuckDB)
# Each statement reads the bronze extracts registered under their names.


_SALES_COLS_SQL = ", ".join(SALES_COLUMNS)
_NOT_TRIMMED = "{c} <> trim({c}, ' ')"


def _text_columns() -> dict[str, list[str]]:
    return {t: [c.split()[0] for c in ddl.split(",") if c.split()[1] == "STRING"]
            for t, ddl in BRONZE_DDL.items()}


UNTRIMMED_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS row_count "
    f"FROM {t} WHERE {_NOT_TRIMMED.format(c=c)} GROUP BY {c}"
    for t, cols in _text_columns().items() for c in cols)

CODED_VALUE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS row_count "
    f"FROM {t} GROUP BY {c}"
    for t, cols in CODED_COLUMNS.items() for c in cols)

DUPLICATE_SALES_LINES_SQL = f"""
SELECT {_SALES_COLS_SQL}, count(*) AS copies FROM crm_sales_details
GROUP BY {_SALES_COLS_SQL} HAVING count(*) > 1
"""
