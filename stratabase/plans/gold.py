"""Silver to gold: the customer and product dimensions and the sales fact.

Surrogate keys are dense 1..N numbers valid for one refresh; the dimensions
and the fact are always rebuilt together. Numbering uses ``surrogate_key``,
which range-partitions instead of running a window over a single partition.
Lookups go through ``keyed_join``: broadcast when the lookup's row count is
under the limit, otherwise a shuffle join that leaves the rows of hot keys in place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratabase.functions.cleanse import prefer_source
from stratabase.operators.joins import enrich, keyed_join, lookup_keys
from stratabase.operators.rows import current_rows
from stratabase.operators.sequence import surrogate_key

CUSTOMER_ORDER = ["customer_id", "customer_number", "first_name", "last_name", "gender",
                  "birthdate", "country", "marital_status", "create_date"]
PRODUCT_ORDER = ["start_date", "product_number", "product_id", "category", "subcategory",
                 "maintenance"]


def enriched_customers(customers: DataFrame, demographics: DataFrame,
                       locations: DataFrame) -> DataFrame:
    """Each silver customer left-joined to ERP demographics and locations on the exact key."""
    return enrich(customers.drop("dwh_create_date"), [
        (demographics.select(F.col("cid").alias("_demo_cid"), "bdate", "gen"), "cst_key", "_demo_cid"),
        (locations.select(F.col("cid").alias("_loc_cid"), "cntry"), "cst_key", "_loc_cid"),
    ])


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer dimension: CRM master with ERP birthdate, gender fallback and country."""
    joined = enriched_customers(customers, demographics, locations)
    rows = joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        prefer_source("cst_gndr", "gen").alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        F.col("cst_create_date").alias("create_date"))
    return surrogate_key(rows, [F.col(c).asc_nulls_first() for c in CUSTOMER_ORDER], "customer_key")


def current_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Open product versions left-joined to the category catalogue on the exact id."""
    current = current_rows(products.drop("dwh_create_date"), "prd_end_dt")
    cats = categories.select(F.col("id").alias("_cat_id"), "cat", "subcat", "maintenance")
    return keyed_join(current, cats, "cat_id", "_cat_id", "left").drop("_cat_id")


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension: the current version of each product with its category."""
    joined = current_products(products, categories)
    rows = joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"))
    return surrogate_key(rows, [F.col(c).asc_nulls_first() for c in PRODUCT_ORDER], "product_key")


def keyed_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales lines with the ``product_key`` and ``customer_key`` of their business keys; misses keep a NULL key.

    A business key repeated in a dimension multiplies the line, as a left join does.
    """
    lines = sales.select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt",
        "sls_due_dt", "sls_sales", "sls_quantity", "sls_price")
    with_product = lookup_keys(lines, products, "sls_prd_key", "product_number", "product_key")
    return lookup_keys(with_product, customers, "sls_cust_id", "customer_id", "customer_key", hot_from=lines)


def fact_columns(keyed: DataFrame) -> DataFrame:
    """The fact's columns from sales lines that have their keys."""
    return keyed.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key", "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shippin_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"))


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """The sales fact. Lines join the current product version whatever the order date."""
    return fact_columns(keyed_sales(sales, products, customers))


@dataclass
class Star:
    """Silver tables and the gold star built from them in one refresh."""

    silver: dict[str, DataFrame]
    dim_customers: DataFrame
    dim_products: DataFrame
    fact_sales: DataFrame

    def gold(self) -> dict[str, DataFrame]:
        return {"dim_customers": self.dim_customers, "dim_products": self.dim_products,
                "fact_sales": self.fact_sales}


def build_star(silver: dict[str, DataFrame]) -> Star:
    """Dimensions first (their keys are fixed by a checkpoint), then the fact from them."""
    customers = dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"],
                              silver["erp_loc_a101"])
    products = dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"])
    fact = fact_sales(silver["crm_sales_details"], products, customers)
    return Star(silver, customers, products, fact)
