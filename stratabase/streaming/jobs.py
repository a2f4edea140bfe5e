"""Structured Streaming versions of the sales and customer loads.

All four jobs keep their progress in a checkpoint folder, so a job that is
stopped (or loses executors) resumes where it left off without losing or
repeating input:

* ``ingest_sales_files``: new CSV extract files in a landing folder are
  appended to the bronze sales table. The file source records which files
  it has taken and the file sink commits each batch once, so every file is
  loaded exactly once however often the job restarts.
* ``clean_sales_stream``: bronze rows are cleaned row by row, exactly as the
  batch silver load does, and appended to the silver sales table.
* ``daily_revenue_stream``: line counts and revenue per order date kept in
  streaming state. There is no watermark, so a line arriving long after
  newer ones still updates its day; the state holds one row per calendar
  day, a bound set by the calendar rather than the data volume.
* ``latest_customers_stream``: the winning version per customer kept in
  streaming state, chosen by the same order-independent rule as the batch
  silver load.

Stateful results are written by ``foreachBatch`` into one folder per batch
id (``batch_id=N``); a replayed batch overwrites its own folder with the same
rows, which makes the write idempotent. Readers take, per key, the row of the
highest batch id (``read_latest``). ``compact_result`` folds all batches up to
the newest into a snapshot under ``_snapshots/`` (a folder Spark's file
reader skips) and then records it in a commit table; readers start from the
newest committed snapshot and read only the batches after it, so reads stop
growing with the number of batches. A snapshot that was being written when a
job stopped is never committed and never read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratabase.functions.cleanse import CRM_GENDER, MARITAL_STATUS, decode_codes, trim_spaces
from stratabase.plans.silver import CUSTOMER_TIEBREAK, clean_sales
from stratabase.schemas import bronze_schema
from stratabase.sources.csv import READ_OPTIONS

BATCH = "batch_id"
# Files count as new until they have been read, whatever modification time a copying tool gave them.
ANY_AGE = {"maxFileAge": "365000d"}


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval)


def ingest_sales_files(spark: SparkSession, landing_dir: str, table_path: str,
                       checkpoint: str, available_now: bool = True,
                       interval: str = "1 minute", max_files: int | None = None) -> StreamingQuery:
    """Append each new order-lines CSV file in ``landing_dir`` to the bronze table once."""
    reader = (spark.readStream.options(**READ_OPTIONS, **ANY_AGE).option("mode", "FAILFAST")
              .schema(bronze_schema("crm_sales_details")))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    lines = reader.csv(landing_dir)
    writer = (lines.writeStream.format("parquet").outputMode("append")
              .option("path", table_path).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def clean_sales_stream(spark: SparkSession, bronze_path: str, silver_path: str, checkpoint: str,
                       available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Clean bronze order lines as they arrive and append them to the silver table."""
    bronze = spark.readStream.options(**ANY_AGE).schema(bronze_schema("crm_sales_details")).parquet(bronze_path)
    writer = (clean_sales(bronze).writeStream.format("parquet").outputMode("append")
              .option("path", silver_path).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def _batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")
    return write


def daily_revenue_stream(spark: SparkSession, bronze_path: str, result_path: str,
                         checkpoint: str, available_now: bool = True,
                         interval: str = "1 minute") -> StreamingQuery:
    """Keep (line_count, revenue) per cleaned order date up to date as lines arrive."""
    bronze = spark.readStream.options(**ANY_AGE).schema(bronze_schema("crm_sales_details")).parquet(bronze_path)
    daily = (clean_sales(bronze).where(F.col("sls_order_dt").isNotNull())
             .groupBy(F.col("sls_order_dt").alias("order_date"))
             .agg(F.count(F.lit(1)).alias("line_count"),
                  F.coalesce(F.sum("sls_sales"), F.lit(0)).cast("long").alias("revenue")))
    writer = (daily.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_batch_writer(result_path)))
    return _trigger(writer, available_now, interval).start()


def _customer_rank() -> Column:
    """Sort key whose minimum is the winning version: newest date first (NULL last),
    then the remaining raw columns ascending with NULLs first."""
    date = F.col("cst_create_date")
    return F.struct(date.isNull().alias("k0"), (-F.unix_date(date)).alias("k1"),
                    *[F.col(c).alias(f"t{i}") for i, c in enumerate(CUSTOMER_TIEBREAK)])


def latest_customers_stream(spark: SparkSession, source_path: str, result_path: str,
                            checkpoint: str, available_now: bool = True,
                            interval: str = "1 minute") -> StreamingQuery:
    """Keep the winning raw version of every customer id as extract rows arrive."""
    rows = spark.readStream.options(**ANY_AGE).schema(bronze_schema("crm_cust_info")).parquet(source_path)
    winners = (rows.where(F.col("cst_id").isNotNull())
               .groupBy("cst_id")
               .agg(F.min(F.struct(_customer_rank().alias("rank"),
                                   F.col("cst_create_date").alias("cst_create_date"))).alias("w")))
    flat = winners.select("cst_id", F.col("w.rank").alias("rank"),
                          F.col("w.cst_create_date").alias("cst_create_date"))
    writer = (flat.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_batch_writer(result_path)))
    return _trigger(writer, available_now, interval).start()


SNAPSHOT = "snapshot_id"


def _snapshot_paths(result_path: str) -> tuple[str, str]:
    root = f"{result_path.rstrip('/')}/_snapshots"
    return f"{root}/data", f"{root}/committed"


def _latest_snapshot(spark: SparkSession, result_path: str) -> int | None:
    _, committed = _snapshot_paths(result_path)
    try:
        row = spark.read.parquet(committed).agg(F.max(SNAPSHOT).alias("s")).first()
    except AnalysisException:
        return None
    return None if row is None else row["s"]


def result_rows(spark: SparkSession, result_path: str) -> DataFrame:
    """Rows of a ``foreachBatch`` result still needed: the newest committed snapshot
    (tagged with its batch id) and the batches written after it."""
    written = spark.read.parquet(result_path)
    snapshot = _latest_snapshot(spark, result_path)
    if snapshot is None:
        return written
    data, _ = _snapshot_paths(result_path)
    base = (spark.read.parquet(f"{data}/{SNAPSHOT}={snapshot}")
            .withColumn(BATCH, F.lit(snapshot).cast(written.schema[BATCH].dataType)))
    return written.where(F.col(BATCH) > snapshot).unionByName(base.select(*written.columns))


def _latest_per_key(rows: DataFrame, key: str) -> DataFrame:
    cols = [c for c in rows.columns if c not in (key, BATCH)]
    latest = rows.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(BATCH)).alias("_r"))
    return latest.select(key, *[F.col(f"_r.{c}").alias(c) for c in cols])


def read_latest(spark: SparkSession, result_path: str, key: str) -> DataFrame:
    """Per key, the row written by the highest batch id of a ``foreachBatch`` result."""
    return _latest_per_key(result_rows(spark, result_path), key)


def compact_result(spark: SparkSession, result_path: str,
                   reduce: Callable[[DataFrame], DataFrame]) -> int | None:
    """Fold every batch written so far into a committed snapshot; returns its batch id.

    ``reduce`` turns the needed rows (``result_rows``) into one row per key in
    the batch output's columns. Run it while the stream is stopped (between
    ``availableNow`` runs, say), so that no batch folder is half-written;
    batches written afterwards simply follow the snapshot.
    """
    rows = result_rows(spark, result_path)
    newest = rows.agg(F.max(BATCH).alias("b")).first()["b"]
    if newest is None or newest == _latest_snapshot(spark, result_path):
        return newest
    data, committed = _snapshot_paths(result_path)
    reduce(rows.where(F.col(BATCH) <= newest)).write.mode("overwrite").parquet(
        f"{data}/{SNAPSHOT}={newest}")
    (spark.createDataFrame([(int(newest),)], f"{SNAPSHOT} BIGINT")
     .coalesce(1).write.mode("append").parquet(committed))
    return newest


def compact_daily_revenue(spark: SparkSession, result_path: str) -> int | None:
    return compact_result(spark, result_path,
                          lambda rows: _latest_per_key(rows, "order_date"))


def _best_customer_versions(rows: DataFrame) -> DataFrame:
    best = rows.groupBy("cst_id").agg(F.min(F.struct("rank", "cst_create_date")).alias("w"))
    return best.select("cst_id", F.col("w.rank").alias("rank"),
                       F.col("w.cst_create_date").alias("cst_create_date"))


def compact_latest_customers(spark: SparkSession, result_path: str) -> int | None:
    return compact_result(spark, result_path, _best_customer_versions)


def daily_revenue_table(spark: SparkSession, result_path: str) -> DataFrame:
    return read_latest(spark, result_path, "order_date").select("order_date", "line_count",
                                                                "revenue")


def latest_customers_table(spark: SparkSession, result_path: str) -> DataFrame:
    """The current customer table: winners across all batches, trimmed and decoded.

    The winner rule is order independent, so the minimum rank over every
    batch's output is the winner over all rows seen so far.
    """
    best = _best_customer_versions(result_rows(spark, result_path))
    best = best.select("cst_id", F.struct("rank", "cst_create_date").alias("w"))
    r = "w.rank"
    return best.select(
        "cst_id",
        F.col(f"{r}.t0").alias("cst_key"),
        trim_spaces(F.col(f"{r}.t1")).alias("cst_firstname"),
        trim_spaces(F.col(f"{r}.t2")).alias("cst_lastname"),
        decode_codes(F.col(f"{r}.t3"), MARITAL_STATUS).alias("cst_marital_status"),
        decode_codes(F.col(f"{r}.t4"), CRM_GENDER).alias("cst_gndr"),
        F.col("w.cst_create_date").alias("cst_create_date"))


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` run to finish and re-raise its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
