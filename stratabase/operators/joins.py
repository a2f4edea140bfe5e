"""Equi-joins of a large table against a lookup, sized and skew-aware.

All joins in the pipeline are single-column equi-joins of a big table (sales,
customers) against a lookup (dimension, catalogue, parent keys). ``keyed_join``
measures the lookup first: under a limit of rows and bytes it is broadcast, so
the big side is never shuffled. Over the limit, the same is done for the keys of
the big side that hold many of its rows (a thousand customers can place half of
all order lines): their few lookup rows are broadcast, and only the other rows
are shuffled. If even these lookup rows are too many, the heavy keys are salted:
their rows spread over ``salt_buckets`` sub-keys and the matching lookup rows are
replicated once per sub-key. Rows without a key match nothing and are spread in
the same way. Each task then hashes its part of
the lookup, the smaller side, so the large side is neither sorted nor spilled. The heavy keys are found by a
small job on a sample. Only so many keys can hold a thousandth of all rows, so
their list is always small enough to pass along as literals.

Looking up the keys of a fact goes further: as many of its most frequent keys as
a broadcast may hold are looked up in place, since a million customers place most
order lines. Only the lines of the others are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratabase.session import shuffle_partitions, stored

BROADCAST_ROWS_CONF = "stratabase.broadcast.maxRows"
DEFAULT_BROADCAST_ROWS = 1_000_000  # about 50 MB for a two-column lookup
BROADCAST_BYTES = 256 << 20  # however few its rows, a larger lookup is not broadcast
HOT_KEYS = 1000         # most frequent keys treated apart; any other holds under a thousandth of the rows
HOT_MIN_ROWS = 10_000   # a key is hot once it holds this many rows
HOT_SAMPLE = 0.01       # share of rows sampled to find hot keys
FREQUENT_SAMPLE = 0.1   # share of rows sampled to find the most frequent keys of a fact


def broadcast_limit(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS)))


def fits_broadcast(df: DataFrame, limit: int) -> bool:
    """Whether ``df`` has at most ``limit`` rows and BROADCAST_BYTES bytes, by the length of its values as text."""
    width = F.octet_length(F.concat_ws("", *[F.col(f"`{c}`").cast("string") for c in df.columns])) + 8 * len(df.columns)
    size = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(width.cast("long")).alias("bytes")).first()
    return size["rows"] <= limit and (size["bytes"] or 0) <= BROADCAST_BYTES


def hot_keys(df: DataFrame, key: str, top: int | None = None, min_rows: int | None = None,
             sample: float | None = None) -> DataFrame:
    """At most ``top`` non-NULL values of ``key`` estimated to hold ``min_rows`` rows or more.

    Estimated on a fixed-seed sample: detection only decides which keys are
    spread out, so a miss costs speed, never rows. Unset arguments take the
    module settings ``HOT_KEYS``, ``HOT_MIN_ROWS`` and ``HOT_SAMPLE``.
    """
    top = HOT_KEYS if top is None else top
    min_rows = HOT_MIN_ROWS if min_rows is None else min_rows
    sample = HOT_SAMPLE if sample is None else sample
    sampled = df.sample(fraction=sample, seed=7) if sample < 1 else df
    counts = sampled.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_hot_n"))
    return (counts.where(F.col("_hot_n") >= max(1, int(min_rows * min(sample, 1.0))))
            .orderBy(F.col("_hot_n").desc()).limit(top)
            .select(F.col(key).alias("_hot_key")))


def frequent_keys(df: DataFrame, key: str, top: int) -> DataFrame:
    """The values of ``key`` with the most rows, about ``top`` at most, as ``_frequent_key``.

    Estimated on a sample and stored, so that every use sees the same keys.
    Values found only once in the sample are left out.
    """
    counts = stored(df.sample(FREQUENT_SAMPLE, seed=7).where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_frequent_key"))
                    .agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1"), "key-counts")
    found = counts.count()
    # The percentile is approximate, hence a tenth fewer keys than the limit.
    least = 1 if found <= top else counts.agg(F.percentile_approx("_rows", 1 - 0.9 * top / found)).first()[0]
    return counts.where(F.col("_rows") > least).select("_frequent_key")


def keyed_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
               how: str = "left", *, extra: Column | None = None,
               salt_buckets: int | None = None,
               hot_from: DataFrame | None = None, many_per_key: bool = False) -> DataFrame:
    """``left`` joined to ``right`` on ``left_key = right_key`` (NULL never matches).

    ``how`` is any join type that keeps the left side's rows as the driving
    side: left, inner, left_semi or left_anti. ``extra`` adds a non-equi
    condition (a range test, say) evaluated on each key match. Pass ``hot_from``
    when ``left`` is derived from a cheaper table that carries the same key
    column, so that finding heavy keys does not recompute ``left``. With
    ``many_per_key``, rows of all keys that a broadcast can hold stay in place,
    the most frequent first; their list is stored in the shared folder.
    """
    cond = F.col(left_key) == F.col(right_key)
    if extra is not None:
        cond = cond & extra
    limit = broadcast_limit(left)
    if fits_broadcast(right, limit):
        return left.join(F.broadcast(right), cond, how)
    buckets = salt_buckets or shuffle_partitions(left.sparkSession)
    if many_per_key and limit > HOT_KEYS:
        frequent = frequent_keys(hot_from if hot_from is not None else left, left_key, limit)
        frequent_right = right.join(F.broadcast(frequent), F.col(right_key) == F.col("_frequent_key"), "left_semi")
        if fits_broadcast(frequent, limit) and fits_broadcast(frequent_right, limit):
            among = F.col(left_key) == F.col("_frequent_key")
            in_place = left.join(F.broadcast(frequent), among, "left_semi").join(F.broadcast(frequent_right), cond, how)
            others = left.join(F.broadcast(frequent), among, "left_anti")
            return in_place.union(_salted_join(others, [(right, right_key, cond)], left_key, how, [], buckets))

    # At most HOT_KEYS values: a proven bound, so they travel as literals.
    hot = [r["_hot_key"] for r in hot_keys(hot_from if hot_from is not None else left,
                                           left_key).collect()]
    is_hot = F.coalesce(F.col(left_key).isin(hot), F.lit(False))
    hot_right = right.where(F.col(right_key).isin(hot))
    if hot and fits_broadcast(hot_right, limit):
        return left.where(is_hot).join(F.broadcast(hot_right), cond, how).union(
            _salted_join(left.where(~is_hot), [(right, right_key, cond)], left_key, how, [], buckets))
    return _salted_join(left, [(right, right_key, cond)], left_key, how, hot, buckets)


def _salted_join(left: DataFrame, lookups: Sequence[tuple[DataFrame, str, Column]], left_key: str, how: str,
                 hot: Sequence, buckets: int) -> DataFrame:
    """A shuffle join in which the rows of ``hot`` keys, and those without a key, spread over ``buckets`` sub-keys.

    Each of ``lookups`` is (table, its key, join condition). As all share ``left_key``, ``left`` is shuffled once.
    """
    # Content plus input partition: deterministic on retry, and exact copies of a
    # row that arrived in different partitions still spread over the buckets.
    row_hash = F.xxhash64(*[F.col(c) for c in left.columns], F.spark_partition_id())
    joined = left.withColumn("_salt", F.when(F.col(left_key).isNull() | F.col(left_key).isin(hot),
                                             F.pmod(row_hash, F.lit(buckets))).otherwise(F.lit(0)))
    for right, right_key, cond in lookups:
        replicated = right.withColumn("_rsalt", F.explode(
            F.when(F.col(right_key).isin(hot), F.sequence(F.lit(0), F.lit(buckets - 1)))
            .otherwise(F.array(F.lit(0))))).withColumn("_rsalt", F.col("_rsalt").cast("long"))
        joined = joined.join(replicated.hint("shuffle_hash"), cond & (F.col("_salt") == F.col("_rsalt")), how).drop("_rsalt")
    return joined.drop("_salt")


def enrich(master: DataFrame, lookups: Sequence[tuple[DataFrame, str, str]]) -> DataFrame:
    """Left-join each ``(lookup, master_key, lookup_key)`` onto ``master`` in turn.

    Misses give NULL attributes; a lookup key that repeats multiplies the
    master row, as a plain left join does. Large lookups that follow each other
    on the same master key share one shuffle of the master, unless it has heavy keys.
    """
    out, limit = master, broadcast_limit(master)
    for master_key, same_key in groupby(lookups, key=lambda lookup: lookup[1]):
        group = list(same_key)
        source = master if master_key in master.columns else out
        if (len(group) > 1 and not any(fits_broadcast(lookup, limit) for lookup, _, _ in group)
                and hot_keys(source, master_key).isEmpty()):
            out = _salted_join(out, [(lookup, key, F.col(master_key) == F.col(key)) for lookup, _, key in group],
                               master_key, "left", [], shuffle_partitions(master.sparkSession))
            continue
        for lookup, _, lookup_key in group:
            out = keyed_join(out, lookup, master_key, lookup_key, "left", hot_from=source)
    return out


def lookup_keys(fact: DataFrame, dim: DataFrame, business_key: str, dim_business_key: str,
                surrogate: str, hot_from: DataFrame | None = None) -> DataFrame:
    """Swap a business key for the dimension's surrogate key, keeping misses with a NULL key."""
    pairs = dim.select(F.col(dim_business_key).alias("_lk_bk"), F.col(surrogate))
    return keyed_join(fact, pairs, business_key, "_lk_bk", "left",
                      hot_from=hot_from, many_per_key=True).drop("_lk_bk")


def unresolved_keys(fact: DataFrame, keys: Sequence[str], label: str = "missing") -> DataFrame:
    """Rows of a fact whose surrogate keys did not resolve, labelled by which ones.

    ``label`` names the first missing key, or ``both`` when two keys are given
    and neither resolved.
    """
    missing = [F.col(k).isNull() for k in keys]
    any_missing = missing[0]
    for m in missing[1:]:
        any_missing = any_missing | m
    names = [k.removesuffix("_key") for k in keys]
    tag = F.when(missing[0] & missing[1], F.lit("both")) if len(keys) == 2 else None
    for m, n in zip(missing, names):
        tag = F.when(m, F.lit(n)) if tag is None else tag.when(m, F.lit(n))
    return fact.where(any_missing).withColumn(label, tag)


def with_orphan_flag(child: DataFrame, parent: DataFrame, child_key: Column | str,
                     parent_key: str, name: str) -> DataFrame:
    """``child`` plus a boolean ``name``: whether the row's key is NOT IN the parent's keys.

    Follows SQL ``NOT IN`` like ``orphans`` (decided from one single-row
    aggregate of the parent), but keeps every child row, so several orphan
    tests and other row checks can be counted in a single scan of the child.
    The distinct parent keys are attached with a left join through
    ``keyed_join``; being distinct, they never multiply a child row.
    """
    key = F.col(child_key) if isinstance(child_key, str) else child_key
    parent_keys = parent.select(F.col(parent_key).alias("_parent_key"))
    flags = parent_keys.agg(F.count(F.lit(1)).alias("rows"),
                            F.count_if(F.col("_parent_key").isNull()).alias("nulls")).first()
    if flags["nulls"] > 0:
        return child.withColumn(name, F.lit(False))
    if flags["rows"] == 0:
        return child.withColumn(name, F.lit(True))
    distinct_keys = parent_keys.distinct().select(F.col("_parent_key").alias(f"_{name}_key"))
    keyed = child.withColumn(f"_{name}_child", key)
    joined = keyed_join(keyed, distinct_keys, f"_{name}_child", f"_{name}_key", "left")
    flagged = joined.withColumn(name, F.col(f"_{name}_child").isNotNull()
                                & F.col(f"_{name}_key").isNull())
    return flagged.drop(f"_{name}_child", f"_{name}_key")


def orphans(child: DataFrame, parent: DataFrame, child_key: Column | str, parent_key: str,
            null_aware: bool = True) -> DataFrame:
    """Child rows whose key is not among the parent's keys.

    With ``null_aware`` (the default) membership follows SQL ``NOT IN``: nothing
    is returned when the parent holds a NULL key, and a NULL child key is
    returned only when the parent is empty. Otherwise it is a plain anti join,
    where NULL child keys are always returned. The two flags come from one
    single-row aggregate. Only the distinct keys of both sides are compared; the
    child's rows are then picked out by the keys found missing, which are few as
    a rule, so the child itself seldom has to be shuffled.
    """
    key = F.col(child_key) if isinstance(child_key, str) else child_key
    keyed = child.withColumn("_orphan_key", key)
    parent_keys = parent.select(F.col(parent_key).alias("_parent_key"))
    if null_aware:
        flags = parent_keys.agg(F.count(F.lit(1)).alias("rows"),
                                F.count_if(F.col("_parent_key").isNull()).alias("nulls")).first()
        if flags["nulls"] > 0:
            return child.where(F.lit(False))
        if flags["rows"] == 0:
            return child
        keyed = keyed.where(F.col("_orphan_key").isNotNull())
    distinct_keys = parent_keys.where(F.col("_parent_key").isNotNull()).distinct()
    child_keys = keyed.where(F.col("_orphan_key").isNotNull()).select(F.col("_orphan_key").alias("_missing_key")).distinct()
    missing = stored(keyed_join(child_keys, distinct_keys, "_missing_key", "_parent_key", "left_anti"), "missing-keys")
    out = keyed_join(keyed, missing, "_orphan_key", "_missing_key", "left_semi")
    if not null_aware:
        out = out.unionByName(keyed.where(F.col("_orphan_key").isNull()))
    return out.drop("_orphan_key")
