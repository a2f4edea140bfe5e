"""Typed, positional CSV ingestion of the source extracts.

The extracts are comma-separated with one header row and no quoting. Fields
bind by position to a declared schema (the header's spelling is ignored and
nothing is inferred); an empty field is NULL, text keeps its spaces and any
quote characters. By default a malformed line (wrong field count, or text that
is not a whole number in range for an integer column) fails the load;
``ingest_with_quarantine`` sets such lines aside instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"
REJECTED = "_rejected"

# Reader options shared by every extract: header skipped, no quote character,
# empty field -> NULL, no whitespace trimming, columns bound by position.
READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": "",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "true",
    "inferSchema": "false",
}


def csv_ingest(spark: SparkSession, path: str, schema: T.StructType,
               mode: str = "FAILFAST") -> DataFrame:
    """Read extract file(s) at ``path`` into typed rows bound by position.

    In FAILFAST mode a malformed line fails the read, and so does a blank one,
    which the CSV reader would skip.
    """
    if mode == "FAILFAST" and not _blank_lines(spark, path).isEmpty():
        raise ValueError(f"{path} has blank lines")
    return spark.read.options(**READ_OPTIONS).option("mode", mode).schema(schema).csv(path)


SOURCE_FILE = "_source_file"


def _blank_lines(spark: SparkSession, path: str) -> DataFrame:
    """(line, file) of lines that are empty or hold only white space."""
    return spark.read.text(path).select("value", F.col("_metadata.file_path").alias(SOURCE_FILE)).where(
        ~F.col("value").rlike(r"\S"))


@dataclass
class QuarantinedLoad:
    """Result of a load that set malformed lines aside."""
    good: DataFrame          # typed rows of the well-formed lines
    rejected: DataFrame      # raw_line of each malformed line
    loaded: int
    rejected_count: int
    per_file: DataFrame      # source_file, loaded, rejected: one row per extract file


def ingest_with_quarantine(spark: SparkSession, path: str, schema: T.StructType,
                           out_path: str) -> QuarantinedLoad:
    """Parse once, writing good and malformed lines to one table split by a flag.

    A single scan parses every line; the output is written partitioned by
    ``_rejected`` so the good rows and the quarantine come from the same pass
    and neither needs a second parse. Both halves are then read back by
    partition, and the counts come from one aggregate over the written table.
    """
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])
    parsed = (spark.read.options(**READ_OPTIONS).option("mode", "PERMISSIVE")
              .option("columnNameOfCorruptRecord", CORRUPT).schema(with_corrupt).csv(path))
    flagged = parsed.select("*", F.col(CORRUPT).isNotNull().alias(REJECTED),
                            F.col("_metadata.file_path").alias(SOURCE_FILE))
    blank = _blank_lines(spark, path).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields], F.col("value").alias(CORRUPT),
        F.lit(True).alias(REJECTED), SOURCE_FILE)
    flagged = flagged.union(blank)
    flagged.write.mode("overwrite").partitionBy(REJECTED).parquet(out_path)
    stored = spark.read.schema(T.StructType(list(with_corrupt.fields) + [
        T.StructField(SOURCE_FILE, T.StringType()),
        T.StructField(REJECTED, T.BooleanType())])).parquet(out_path)
    good = stored.where(~F.col(REJECTED)).select(*[f.name for f in schema.fields])
    rejected = stored.where(F.col(REJECTED)).select(F.col(CORRUPT).alias("raw_line"))
    per_file = stored.groupBy(F.col(SOURCE_FILE).alias("source_file")).agg(
        F.count_if(~F.col(REJECTED)).alias("loaded"), F.count_if(F.col(REJECTED)).alias("rejected"))
    totals = per_file.agg(F.sum("loaded").alias("loaded"), F.sum("rejected").alias("rejected")).first()
    return QuarantinedLoad(good, rejected, int(totals["loaded"] or 0), int(totals["rejected"] or 0),
                           per_file)
