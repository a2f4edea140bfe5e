"""Reading the source tables and scanning published ones."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratabase.schemas import BRONZE_DDL, BRONZE_TABLES, struct


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select the declared columns by name, cast to the declared types, in declared order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in struct(ddl).fields])


def read_sources(spark: SparkSession, folder: str,
                 tables: Iterable[str] = BRONZE_TABLES) -> dict[str, DataFrame]:
    """The six extracts stored as ``<folder>/<table>.parquet``, conformed to the bronze schemas.

    Parquet scans keep predicate pushdown and column pruning, so a job that
    needs two columns of the sales table reads only those two.
    """
    return {t: conform(spark.read.parquet(f"{folder.rstrip('/')}/{t}.parquet"), BRONZE_DDL[t])
            for t in tables}


def table_scan(df: DataFrame, cols: Mapping[str, str] | Iterable[str] | None = None) -> DataFrame:
    """All columns, or the listed ones; a mapping renames source -> alias."""
    if cols is None:
        return df
    if isinstance(cols, Mapping):
        return df.select(*[F.col(src).alias(dst) for src, dst in cols.items()])
    return df.select(*cols)
