"""Reading source tables and small helpers shared by the text operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F



def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The table stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder`` or, without one, in $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def fold_of(id_col: str, folds: int) -> Column:
    """Fold of a row, from a checksum of its id: the same in every run and on every cluster."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def broadcast_if_small(df: DataFrame, size: Column, limit: int = 32 << 20) -> DataFrame:
    """Mark ``df`` for broadcasting if the sum of ``size`` over its rows is at most ``limit`` bytes.

    Beyond it, Spark is left to join by shuffling both sides.
    """
    total = df.agg(F.sum(size)).first()[0] or 0
    return F.broadcast(df) if total <= limit else df
