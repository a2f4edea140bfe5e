"""Version handling: newest row per key, recency ranks, and validity intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratabase.operators.sequence import dense_sequence


def recency_order(newest: str, tiebreak: Sequence[str]) -> list[Column]:
    """Newest first with NULL dates last, then ``tiebreak`` ascending with NULLs first."""
    return [F.col(newest).desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in tiebreak]


def keep_latest(df: DataFrame, keys: Sequence[str], newest: str,
                tiebreak: Sequence[str] = ()) -> DataFrame:
    """Drop NULL keys and keep one row per key: the newest, ties broken by ``tiebreak``.

    ``row_number() = 1`` lets Spark insert a partial group limit before the
    shuffle, so each map task forwards at most one row per key and a key with
    millions of versions costs no more downstream than one with two.
    """
    clean = df.where(_all_not_null(keys))
    w =Window.partitionBy(*keys).orderBy(*recency_order(newest, tiebreak))
    return (clean.withColumn("_latest_rn", F.row_number().over(w))
            .where(F.col("_latest_rn") == 1).drop("_latest_rn"))


def _all_not_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def rank_versions(df: DataFrame, key: str, newest: str, tiebreak: Sequence[str] = (),
                  name: str = "flag_last", size_name: str | None = None) -> DataFrame:
    """Number the rows of each key 1..n by recency; NULL keys form one group.

    Built on ``dense_sequence``, so a key with a huge number of versions is
    spread over many tasks instead of one window partition.
    """
    return dense_sequence(df, recency_order(newest, tiebreak), name, by=[key], size_name=size_name)


def next_in_order(df: DataFrame, key: str, order: Sequence[Column], value: Column | str,
                  name: str) -> DataFrame:
    """Add ``name``: ``value`` of the next row of the same ``key`` in ``order``; NULL for the last.

    This is ``lead`` without a window partitioned by ``key``: rows are numbered
    globally along (key, order) and each row is joined to the row numbered one
    higher, an equi-join on a unique number that cannot skew.
    """
    value = F.col(value) if isinstance(value, str) else value
    numbered = dense_sequence(df.withColumn("_next_val", value),
                              [F.col(key).asc_nulls_first(), *order], "_next_seq")
    following = numbered.select((F.col("_next_seq") - 1).alias("_next_prev"),
                                F.col(key).alias("_next_key"), F.col("_next_val").alias("_next_v"))
    joined = numbered.join(following, F.col("_next_seq") == F.col("_next_prev"), "left")
    out = joined.withColumn(name, F.when(F.col(key).eqNullSafe(F.col("_next_key")), F.col("_next_v")))
    return out.drop("_next_seq", "_next_prev", "_next_key", "_next_v", "_next_val")


def close_intervals(df: DataFrame, key: str, start: str, tiebreak: Sequence[str], end: str) -> DataFrame:
    """Set ``end`` to the day before the next version's start; the newest stays open (NULL).

    Versions of one key are ordered by ``start`` (NULLs first), then ``tiebreak``.
    Two versions starting the same day leave the first ending before it starts.
    """
    order = [F.col(start).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in tiebreak]
    nxt = next_in_order(df, key, order, F.col(start), "_close_next")
    return nxt.withColumn(end, F.date_sub(F.col("_close_next").cast("date"), 1)).drop("_close_next")
