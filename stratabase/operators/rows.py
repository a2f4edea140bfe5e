"""Row and column reshaping used by the silver layer."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratabase.functions.cleanse import (
    key_head,
    key_tail,
    repaired_price,
    repaired_quantity,
    repaired_sales,
    trim_spaces,
)


def filter_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """Keep rows where the predicate is true (NULL counts as false)."""
    return df.where(predicate)


def current_rows(df: DataFrame, end: str) -> DataFrame:
    """Versions that are still open: no end date."""
    return df.where(F.col(end).isNull())


def trim_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Strip leading and trailing ASCII spaces from the given text columns."""
    return df.withColumns({c: trim_spaces(c) for c in cols})


def split_key(df: DataFrame, c: str, head: str, tail: str, head_len: int = 5,
              tail_start: int = 7) -> DataFrame:
    """Split a composite key into a head (``-`` swapped for ``_``) and a tail.

    Both parts are computed from the original column in one projection, so the
    tail may safely reuse the key's name.
    """
    return df.withColumns({head: key_head(c, head_len), tail: key_tail(c, tail_start)})


def fill_nulls(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULL with a default per column; other values are untouched."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def preview_repair(df: DataFrame, s: str, q: str, p: str) -> DataFrame:
    """Original and repaired measures side by side, each repair reading the originals."""
    return df.select(
        F.col(s).alias("old_sales"), F.col(q).alias("old_quantity"), F.col(p).alias("old_price"),
        repaired_sales(s, q, p).alias("sales"),
        repaired_quantity(s, q, p).alias("quantity"),
        repaired_price(s, q, p).alias("price"))
