"""Dense row numbering that never funnels a table or a group into one task.

``row_number()`` over a window without partition keys moves every row to a
single partition, and a window partitioned by a skewed key sends the whole
hot group to one task. ``dense_sequence`` instead:

1. range-partitions on the full sort key (a hot group is split across many
   partitions because the boundaries are drawn on the complete key); the
   input partition id is the last tiebreak, so even exact copies of one row
   spread over as many partitions as they arrived in. Every key is a pure
   function of the row and of the task that read it, so a retried task
   sends each row to the same partition,
2. sorts within each partition and records each row's position,
3. checkpoints to the shared folder so the sampled boundaries and positions
   stay fixed even if tasks are retried,
4. derives, from one small aggregate per (partition, group), how many rows of
   the same group sit in earlier partitions, and adds that offset.

The per-partition statistics hold at most one row per (partition, group); for
global numbering that is one row per partition, a proven bound, so it is
broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratabase.session import shared_dir, shuffle_partitions

_POS = "_seq_pos"
_TIE = "_seq_tie"
_PID = "_seq_pid"
_LOCAL = "_seq_local"
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the in-partition position in the low 33 bits


def dense_sequence(df: DataFrame, order: Sequence[Column], name: str,
                   by: Sequence[str] = (), size_name: str | None = None,
                   num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..N following ``order``, restarting for each ``by`` group.

    ``order`` holds sort expressions (``F.col(c).asc_nulls_first()`` and the like);
    NULL ``by`` values form one group. With ``size_name`` the group's row count
    is added too. Ties in ``order`` are numbered in an arbitrary but fixed order.
    """
    spark = df.sparkSession
    shared_dir(spark)  # checkpoints need the shared folder
    n = num_partitions or shuffle_partitions(spark)
    keys = [F.col(b).asc_nulls_first() for b in by] + list(order) + [F.col(_TIE).asc()]
    ranged = (df.withColumn(_TIE, F.spark_partition_id())
              .repartitionByRange(n, *keys)
              .sortWithinPartitions(*keys)
              .withColumn(_POS, F.monotonically_increasing_id())
              .checkpoint(eager=True)
              .withColumn(_PID, F.shiftright(F.col(_POS), _LOCAL_BITS))
              .withColumn(_LOCAL, F.col(_POS).bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))
    before = Window.unboundedPreceding
    if not by:
        counts = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_seq_n"))
        w = Window.orderBy(_PID).rowsBetween(before, -1)
        offsets = counts.select(_PID, F.coalesce(F.sum("_seq_n").over(w), F.lit(0)).alias("_seq_off"),
                                F.sum("_seq_n").over(Window.partitionBy()).alias("_seq_size"))
        out = ranged.join(F.broadcast(offsets), _PID)
        out = out.withColumn(name, F.col("_seq_off") + F.col(_LOCAL) + F.lit(1))
    else:
        stats = ranged.groupBy(_PID, *by).agg(F.min(_LOCAL).alias("_seq_first"),
                                              F.count(F.lit(1)).alias("_seq_n"))
        per_group = Window.partitionBy(*by)
        stats = stats.select(
            F.col(_PID).alias("_seq_spid"),
            *[F.col(b).alias(f"_seq_by{i}") for i, b in enumerate(by)],
            "_seq_first",
            F.coalesce(F.sum("_seq_n").over(per_group.orderBy(_PID).rowsBetween(before, -1)),
                       F.lit(0)).alias("_seq_off"),
            F.sum("_seq_n").over(per_group).alias("_seq_size"))
        cond = [F.col(_PID) == F.col("_seq_spid")] + [
            F.col(b).eqNullSafe(F.col(f"_seq_by{i}")) for i, b in enumerate(by)]
        out = ranged.join(stats, cond)
        out = out.withColumn(
            name, F.col(_LOCAL) - F.col("_seq_first") + F.col("_seq_off") + F.lit(1))
    if size_name:
        out = out.withColumn(size_name, F.col("_seq_size"))
    helpers = [c for c in out.columns if c.startswith("_seq_")]
    return out.drop(*helpers)


def surrogate_key(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Dense 1..N ``bigint`` key in ``order``, placed as the first column."""
    numbered = dense_sequence(df, order, name)
    return numbered.select(F.col(name).cast("long").alias(name), *df.columns)
