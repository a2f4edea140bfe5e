"""A stored history of product versions into which late versions are merged.

A version that arrives late may start between two stored ones. The interval of
the earlier one, closed or open, then ends where the late one begins. Only
products that a delivery brings versions of are put in order again; all others
are carried over as they are.

Each delivery writes the merged history beside the earlier one and is then
entered in a journal, in one step. Readers take the history that the journal
names last, so a delivery that stops half-way leaves no trace and can be applied
again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratabase.operators.history import close_intervals
from stratabase.operators.joins import keyed_join
from stratabase.plans.silver import REBUILT_END, product_columns
from stratabase.schemas import BRONZE_DDL, columns, struct
from stratabase.sources.catalog import read_journal

JOURNAL_DDL = "number INT, delivery STRING, part STRING"
VERSIONS_DDL = BRONZE_DDL["crm_prd_info"].replace("prd_end_dt TIMESTAMP_NTZ", f"{REBUILT_END} DATE, delivery INT, end_changes INT")


class ProductHistory:
    """The history stored under ``root``. One delivery is applied at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _deliveries(self) -> list:
        return read_journal(self.spark, f"{self.root}/journal", JOURNAL_DDL).orderBy("number").collect()

    def _stored(self, deliveries: list) -> DataFrame:
        if not deliveries:
            return self.spark.createDataFrame([], struct(VERSIONS_DDL))
        return self.spark.read.schema(struct(VERSIONS_DDL)).parquet(f"{self.root}/versions/{deliveries[-1].part}")

    def versions(self) -> DataFrame:
        """All versions as the silver product table has them, with the number of the delivery that brought each.

        ``end_changes`` counts the later deliveries that moved the version's end date.
        """
        return product_columns(self._stored(self._deliveries()), "delivery", "end_changes")

    def apply(self, delivery: str, products: DataFrame) -> bool:
        """Merge the raw product rows of one delivery; false if it was applied before."""
        done = self._deliveries()
        if any(d.delivery == delivery for d in done):
            return False
        new = products.withColumns({REBUILT_END: F.lit(None).cast("date"), "delivery": F.lit(len(done) + 1), "end_changes": F.lit(0)})
        keys = products.where("prd_key is not null").select(F.col("prd_key").alias("_touched")).distinct()
        stored = keyed_join(self._stored(done), keys, "prd_key", "_touched", "left")
        touched = F.col("_touched").isNotNull() | F.col("prd_key").isNull()
        names = columns(VERSIONS_DDL)

        affected = stored.where(touched).select(names).unionByName(new.select(names)).withColumnRenamed(REBUILT_END, "_before")
        moved = (F.col("delivery") <= len(done)) & ~F.col("_before").eqNullSafe(F.col(REBUILT_END))
        merged = (close_intervals(affected, "prd_key", "prd_start_dt", ["prd_id"], REBUILT_END)
                  .withColumn("end_changes", F.col("end_changes") + moved.cast("int")))
        part = f"part-{uuid.uuid4().hex}"
        stored.where(~touched).select(names).unionByName(merged.select(names)).write.parquet(f"{self.root}/versions/{part}")
        entry = self.spark.createDataFrame([(len(done) + 1, delivery, part)], struct(JOURNAL_DDL))
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/journal")
        return True
