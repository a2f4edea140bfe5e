"""A sales star that grows by deliveries and never changes a surrogate key.

Customers and products get a key when a delivery first brings them, and keep
it: the keys given so far are stored beside the fact. Each delivery writes its
new keys and its order lines into partitions of its own and is then entered in
a journal, in one step. Only what the journal lists is ever read, so a delivery
that stops half-way leaves no trace and can be applied again, and one that is
listed is not applied twice.

Order lines whose customer or product is still unknown when they arrive are
stored apart from the others. They receive the keys that came later whenever the
fact is read, and only the keys they lack are looked up. So no line is written or
looked up again by later deliveries, however many lines never find their key.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratabase.functions.cleanse import key_tail
from stratabase.operators.joins import keyed_join, lookup_keys
from stratabase.operators.sequence import dense_sequence
from stratabase.plans.gold import fact_columns, keyed_sales
from stratabase.plans.silver import clean_sales
from stratabase.schemas import SILVER_DDL, columns, struct
from stratabase.sources.catalog import read_journal, write_counted

JOURNAL_DDL = "number BIGINT, delivery STRING, part STRING, customers BIGINT, products BIGINT"
CUSTOMER_KEYS_DDL = "customer_key BIGINT, customer_id BIGINT"
PRODUCT_KEYS_DDL = "product_key BIGINT, product_number STRING"
LINES_DDL = SILVER_DDL["crm_sales_details"].replace("dwh_create_date TIMESTAMP_NTZ", "product_key BIGINT, customer_key BIGINT")


class GrowingStar:
    """The star stored under ``root``. One delivery is applied at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def deliveries(self) -> list:
        """Journal rows of all applied deliveries, in order."""
        return read_journal(self.spark, f"{self.root}/journal", JOURNAL_DDL).orderBy("number").collect()

    def _read(self, table: str, parts: list[str], ddl: str) -> DataFrame:
        """Rows that the named parts, one for each delivery, added to a table."""
        if not parts:
            return self.spark.createDataFrame([], struct(ddl))
        rows = self.spark.read.schema(struct(f"{ddl}, part STRING")).parquet(f"{self.root}/{table}")
        return rows.where(F.col("part").isin(parts)).drop("part")

    def customer_keys(self) -> DataFrame:
        return self._read("customer_keys", [d.part for d in self.deliveries()], CUSTOMER_KEYS_DDL)

    def product_keys(self) -> DataFrame:
        return self._read("product_keys", [d.part for d in self.deliveries()], PRODUCT_KEYS_DDL)

    def fact(self) -> DataFrame:
        """All order lines delivered so far, with the keys known by now."""
        parts = [d.part for d in self.deliveries()]
        late = self._lines(parts, settled=False)
        late = self._fill(late, "sls_prd_key", "product_key", self._read("product_keys", parts, PRODUCT_KEYS_DDL))
        late = self._fill(late, "sls_cust_id", "customer_key", self._read("customer_keys", parts, CUSTOMER_KEYS_DDL))
        return fact_columns(self._lines(parts, settled=True).unionByName(late))

    @staticmethod
    def _fill(lines: DataFrame, business_key: str, key: str, known: DataFrame) -> DataFrame:
        """``lines`` with the ``key`` that they lacked, where it is known by now; the others are left as they are."""
        lacking = F.col(key).isNull() & F.col(business_key).isNotNull()
        filled = lookup_keys(lines.where(lacking).drop(key), known, business_key, known.columns[1], key)
        return lines.where(~lacking).unionByName(filled)

    def _lines(self, parts: list[str], settled: bool) -> DataFrame:
        lines = self._read("lines", parts, f"{LINES_DDL}, settled BOOLEAN")
        return lines.where(F.col("settled") == settled).drop("settled")

    def apply(self, delivery: str, customers: DataFrame, products: DataFrame, sales: DataFrame) -> bool:
        """Add the raw rows of one delivery; false if it was applied before.

        New customers are numbered onward by id, new products by number. A line
        without an id needs no key, so it counts as settled.
        """
        done = self.deliveries()
        if any(d.delivery == delivery for d in done):
            return False
        part = f"part-{uuid.uuid4().hex}"
        last = done[-1] if done else None
        earlier = [d.part for d in done]
        ids = customers.select(F.col("cst_id").alias("customer_id"))
        numbers = products.select(key_tail("prd_key").alias("product_number"))
        customer_count = self._add_keys(self._read("customer_keys", earlier, CUSTOMER_KEYS_DDL), ids,
                                        last.customers if last else 0, f"{self.root}/customer_keys/part={part}")
        product_count = self._add_keys(self._read("product_keys", earlier, PRODUCT_KEYS_DDL), numbers,
                                       last.products if last else 0, f"{self.root}/product_keys/part={part}")

        parts = [*earlier, part]
        lines = keyed_sales(clean_sales(sales), self._read("product_keys", parts, PRODUCT_KEYS_DDL),
                            self._read("customer_keys", parts, CUSTOMER_KEYS_DDL))
        settled = ((F.col("product_key").isNotNull() | F.col("sls_prd_key").isNull())
                   & (F.col("customer_key").isNotNull() | F.col("sls_cust_id").isNull()))
        write_counted(lines.select(*columns(LINES_DDL), settled.alias("settled")), f"{self.root}/lines/part={part}", ["settled"])

        entry = [(len(done) + 1, delivery, part, customer_count, product_count)]
        self.spark.createDataFrame(entry, struct(JOURNAL_DDL)).coalesce(1).write.mode("append").parquet(f"{self.root}/journal")
        return True

    def _add_keys(self, known: DataFrame, delivered: DataFrame, given: int, path: str) -> int:
        """Number the delivered values that have no key yet from ``given`` + 1 on; returns how many keys there are now."""
        key, value = known.columns
        new = keyed_join(delivered.where(F.col(value).isNotNull()).distinct(), known.select(F.col(value).alias("_known")),
                         value, "_known", "left_anti")
        numbered = dense_sequence(new, [F.col(value).asc()], "_place")
        return given + write_counted(numbered.select((F.col("_place") + given).cast("long").alias(key), value), path)
