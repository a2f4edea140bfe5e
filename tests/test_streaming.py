"""Streaming jobs survive restarts and agree with the batch results."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from extracts import data_dir
from rowcompare import rows_of_spark
from stratabase.sources.tables import read_sources
from stratabase.streaming import jobs as streams

CSV_WRITE = {"header": "true", "quote": "", "nullValue": "", "emptyValue": "",
             "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _chunks(df, n):
    tagged = df.withColumn("_c", F.pmod(F.xxhash64(*df.columns), F.lit(n)))
    return [tagged.where(F.col("_c") == i).drop("_c") for i in range(n)]


def test_file_ingest_loads_each_file_once(spark, scratch):
    sales = read_sources(spark, data_dir("sf0.001"))["crm_sales_details"]
    landing, table, ck = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ck"
    parts = _chunks(sales, 2)
    parts[0].write.mode("append").options(**CSV_WRITE).csv(landing)
    streams.run_to_end(streams.ingest_sales_files(spark, landing, table, ck))
    streams.run_to_end(streams.ingest_sales_files(spark, landing, table, ck))
    parts[1].write.mode("append").options(**CSV_WRITE).csv(landing)
    streams.run_to_end(streams.ingest_sales_files(spark, landing, table, ck))
    loaded = spark.read.parquet(table)
    assert loaded.count() == sales.count()
    assert rows_of_spark(loaded) == rows_of_spark(sales)
    assert os.path.isdir(f"{table}/_spark_metadata")


def test_replayed_batch_overwrites_its_own_output(spark, scratch):
    out = f"{scratch}/out"
    write = streams._batch_writer(out)
    first = spark.createDataFrame([("2024-01-01", 3, 30)], "order_date STRING, line_count BIGINT, revenue BIGINT")
    write(first, 0)
    second = spark.createDataFrame([("2024-01-01", 5, 70)], "order_date STRING, line_count BIGINT, revenue BIGINT")
    write(second, 1)
    write(second, 1)  # the same batch delivered again after a restart
    rows = streams.read_latest(spark, out, "order_date").collect()
    assert [(r.order_date, r.line_count, r.revenue) for r in rows] == [("2024-01-01", 5, 70)]
    assert spark.read.parquet(out).count() == 2
