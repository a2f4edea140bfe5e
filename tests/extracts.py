"""Where the test tables lie, and the date they are as of."""

import datetime as dt
import os

AS_OF = dt.date(2026, 1, 1)


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def register_star(con, spark, source_dir: str, folder: str) -> None:
    """Store the cleaned tables and the star of ``source_dir`` and register them in DuckDB."""
    from stratabase import jobs

    silver = jobs.silver_tables(spark, source_dir)
    built = jobs.star(spark, source_dir)
    names = {"customers": "crm_cust_info", "products": "crm_prd_info", "sales": "crm_sales_details",
             "demographics": "erp_cust_az12", "locations": "erp_loc_a101", "categories": "erp_px_cat_g1v2"}
    tables = {f"silver_{name}": silver[source].drop("dwh_create_date") for name, source in names.items()}
    tables |= {name: getattr(built, name) for name in ("dim_customers", "dim_products", "fact_sales")}
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}/*.parquet')")
