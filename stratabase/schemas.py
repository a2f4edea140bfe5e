"""Declared schemas of the three layers.

Bronze tables are typed copies of the six CRM and ERP extracts. Their columns
bind by position when read from CSV, so the order below is part of the
contract. Silver tables add a ``dwh_create_date`` load stamp; the gold star is
two dimensions and one fact.
"""

from __future__ import annotations

from pyspark.sql import types as T

BRONZE_DDL: dict[str, str] = {
    "crm_cust_info": (
        "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
        "cst_marital_status STRING, cst_gndr STRING, cst_create_date DATE"
    ),
    "crm_prd_info": (
        "prd_id BIGINT, prd_key STRING, prd_nm STRING, prd_cost INT, prd_line STRING, "
        "prd_start_dt TIMESTAMP_NTZ, prd_end_dt TIMESTAMP_NTZ"
    ),
    "crm_sales_details": (
        "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt INT, "
        "sls_ship_dt INT, sls_due_dt INT, sls_sales INT, sls_quantity INT, sls_price INT"
    ),
    "erp_cust_az12": "cid STRING, bdate DATE, gen STRING",
    "erp_loc_a101": "cid STRING, cntry STRING",
    "erp_px_cat_g1v2": "id STRING, cat STRING, subcat STRING, maintenance STRING",
}

BRONZE_TABLES: tuple[str, ...] = tuple(BRONZE_DDL)

SILVER_DDL: dict[str, str] = {
    "crm_cust_info": (
        "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
        "cst_marital_status STRING, cst_gndr STRING, cst_create_date DATE, "
        "dwh_create_date TIMESTAMP_NTZ"
    ),
    "crm_prd_info": (
        "prd_id BIGINT, cat_id STRING, prd_key STRING, prd_nm STRING, prd_cost INT, "
        "prd_line STRING, prd_start_dt DATE, prd_end_dt DATE, dwh_create_date TIMESTAMP_NTZ"
    ),
    "crm_sales_details": (
        "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt DATE, "
        "sls_ship_dt DATE, sls_due_dt DATE, sls_sales INT, sls_quantity INT, sls_price INT, "
        "dwh_create_date TIMESTAMP_NTZ"
    ),
    "erp_cust_az12": "cid STRING, bdate DATE, gen STRING, dwh_create_date TIMESTAMP_NTZ",
    "erp_loc_a101": "cid STRING, cntry STRING, dwh_create_date TIMESTAMP_NTZ",
    "erp_px_cat_g1v2": (
        "id STRING, cat STRING, subcat STRING, maintenance STRING, dwh_create_date TIMESTAMP_NTZ"
    ),
}

GOLD_DDL: dict[str, str] = {
    "dim_customers": (
        "customer_key BIGINT, customer_id BIGINT, customer_number STRING, first_name STRING, "
        "last_name STRING, gender STRING, birthdate DATE, country STRING, "
        "marital_status STRING, create_date DATE"
    ),
    "dim_products": (
        "product_key BIGINT, product_id BIGINT, product_number STRING, product_name STRING, "
        "category_id STRING, category STRING, subcategory STRING, maintenance STRING, "
        "cost INT, product_line STRING, start_date DATE"
    ),
    "fact_sales": (
        "order_number STRING, product_key BIGINT, customer_key BIGINT, order_date DATE, "
        "shippin_date DATE, due_date DATE, sales_amount INT, quantity INT, price INT"
    ),
}

CHECK_REPORT_DDL = (
    "layer STRING, table_name STRING, check_name STRING, violations BIGINT, passed BOOLEAN"
)

RUN_LOG_DDL = (
    "run_id STRING, layer STRING, table_name STRING, rows_read BIGINT, rows_written BIGINT, "
    "started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ, duration_seconds BIGINT, "
    "status STRING, error_message STRING"
)


# Spark types of the flat column types used in the declarations above.
_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "STRING": T.StringType(),
    "DATE": T.DateType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
    "BOOLEAN": T.BooleanType(),
    "DOUBLE": T.DoubleType(),
}


def struct(ddl: str) -> T.StructType:
    """Turn a flat ``name TYPE, ...`` declaration into a StructType (all columns nullable)."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name.upper()], True))
    return T.StructType(fields)


def columns(ddl: str) -> list[str]:
    """Column names of a declaration, in order."""
    return [part.split()[0] for part in ddl.split(",")]


def bronze_schema(table: str) -> T.StructType:
    return struct(BRONZE_DDL[table])


def silver_schema(table: str) -> T.StructType:
    return struct(SILVER_DDL[table])


def gold_schema(table: str) -> T.StructType:
    return struct(GOLD_DDL[table])
