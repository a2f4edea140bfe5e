"""Data-quality predicates, profiles and the report shape of a check suite.

Row-level checks are plain predicates so that a suite can evaluate all of a
table's checks as ``count_if`` aggregates in a single scan. Each listing
function returns the violating rows; a predicate that evaluates to NULL is
not a violation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratabase.functions.cleanse import col, prefer_source
from stratabase.operators.joins import enrich, keyed_join
from stratabase.session import stored

# ---------------------------------------------------------------- predicates


def is_untrimmed(c: Column | str, side: str = "both") -> Column:
    """True when the text has leading (``side="leading"``) or any outer ASCII spaces."""
    c = col(c)
    return c != (F.ltrim(c) if side == "leading" else F.trim(c))


def is_negative_or_null(c: Column | str) -> Column:
    c = col(c)
    return c.isNull() | (c < 0)


def is_inverted(start: Column | str, end: Column | str) -> Column:
    return col(end) < col(start)


def is_invalid_int_date(c: Column | str, lo: int = 19900101, hi: int = 20500101) -> Column:
    """Integer date outside [lo, hi], as is every number without eight digits; NULL is valid."""
    return ~col(c).between(lo, hi)


def is_out_of_order(first: Column | str, *later: Column | str) -> Column:
    """``first`` after any of ``later``."""
    cond = None
    for other in later:
        term = col(first) > col(other)
        cond = term if cond is None else (cond | term)
    return cond


def is_inconsistent_measure(s: Column | str, q: Column | str, p: Column | str) -> Column:
    """Any of the three NULL or <= 0, or sales different from quantity * price (signed)."""
    s, q, p = col(s), col(q), col(p)
    missing = s.isNull() | q.isNull() | p.isNull()
    return missing | (s <= 0) | (q <= 0) | (p <= 0) | (s != q.cast("long") * p)


def is_future(c: Column | str, as_of: dt.date) -> Column:
    return col(c) > F.lit(as_of)


# ------------------------------------------------------------------ listings


def untrimmed(df: DataFrame, cols: Sequence[str], side: str = "both") -> DataFrame:
    """Rows with stray spaces in any of ``cols``."""
    cond = None
    for c in cols:
        term = F.coalesce(is_untrimmed(c, side), F.lit(False))
        cond = term if cond is None else (cond | term)
    return df.where(cond)


def negative_or_null(df: DataFrame, c: str) -> DataFrame:
    return df.where(is_negative_or_null(c))


def inverted_intervals(df: DataFrame, start: str, end: str) -> DataFrame:
    return df.where(is_inverted(start, end))


def dates_out_of_order(df: DataFrame, first: str, *later: str) -> DataFrame:
    return df.where(is_out_of_order(first, *later))


def inconsistent_measures(df: DataFrame, s: str, q: str, p: str) -> DataFrame:
    """The three measures of offending rows, sorted ascending with NULLs first."""
    return sort_rows(df.where(is_inconsistent_measure(s, q, p)).select(s, q, p), [s, q, p])


def future_dates(df: DataFrame, c: str, as_of: dt.date) -> DataFrame:
    return df.where(is_future(c, as_of))


def invalid_int_dates(df: DataFrame, cols: Sequence[str], lo: int = 19900101,
                      hi: int = 20500101) -> DataFrame:
    """One row per (column_name, bad_value) with its row count; 0 is shown as NULL.

    All columns are checked in one pass: each row is unpivoted to (column, value)
    pairs, filtered, then counted with a map-side partial aggregate.
    """
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("int").alias("value")) for c in cols
    ])).alias("p")).select("p.*")
    bad = pairs.where(is_invalid_int_date("value", lo, hi))
    return (bad.groupBy("column_name", F.nullif(F.col("value"), F.lit(0)).alias("bad_value"))
            .agg(F.count(F.lit(1)).alias("row_count")))


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "row_count") -> DataFrame:
    """Key values on more than one row, plus the NULL key if any row has one."""
    any_null = None
    for k in keys:
        term = F.col(k).isNull()
        any_null = term if any_null is None else (any_null | term)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
    return counts.where((F.col(count_name) > 1) | any_null)


def duplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Every row whose key occurs on more than one row, plus every row with a NULL key.

    The repeated keys come from a grouped count (combined map-side) and pick
    their rows out through a size-checked semi join, so a key with a huge
    number of rows is never gathered in one place.
    """
    repeated = (duplicate_keys(df, [key]).where(F.col(key).isNotNull())
                .select(F.col(key).alias("_dup_key")))
    return keyed_join(df, repeated, key, "_dup_key", "left_semi").unionByName(
        df.where(F.col(key).isNull()))


def join_fanout(master: DataFrame, key: str, lookups: Sequence[tuple[DataFrame, str, str]],
                count_name: str = "row_count") -> DataFrame:
    """Keys that occur more than once after ``enrich(master, lookups)``; NULL is an ordinary value.

    The enriched rows are counted without building them: each lookup is reduced to
    the number of rows per key, and a master row stands for the product of its numbers.
    """
    counted = [(lookup.where(F.col(lookup_key).isNotNull()).groupBy(F.col(lookup_key).alias(f"_key{i}"))
                .agg(F.count(F.lit(1)).alias(f"_n{i}")), master_key, f"_key{i}")
               for i, (lookup, master_key, lookup_key) in enumerate(lookups)]
    columns = dict.fromkeys([key, *(master_key for _, master_key, _ in lookups)])
    copies = F.lit(1).cast("long")
    for i in range(len(lookups)):
        copies = copies * F.coalesce(F.col(f"_n{i}"), F.lit(1))
    counts = enrich(master.select(*columns), counted).groupBy(key).agg(F.sum(copies).alias(count_name))
    return counts.where(F.col(count_name) > 1)


def repeated_rows(df: DataFrame, count_name: str = "copies") -> DataFrame:
    """Distinct rows that occur more than once, NULLs equal to NULLs, with their copy count.

    Rows are first counted by a hash of their values, which takes a fraction of
    the memory of whole rows. Only rows whose hash repeats are compared in full.
    """
    hashed = df.withColumn("_row_hash", F.xxhash64(*df.columns))
    repeated = stored(duplicate_keys(hashed, ["_row_hash"]).select(F.col("_row_hash").alias("_repeated")), "repeated-hashes")
    candidates = keyed_join(hashed, repeated, "_row_hash", "_repeated", "left_semi")
    counts = candidates.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_name))
    return counts.where(F.col(count_name) > 1)


def value_counts(tables: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]],
                 where: Column | None = None) -> DataFrame:
    """Distinct values of many columns, NULL included, with counts: one scan per table.

    ``columns`` maps a table name to the columns to profile. Each table's rows
    are unpivoted to (column_name, value) and counted with a partial aggregate.
    ``where`` filters the unpivoted pairs before counting.
    """
    parts = []
    for table, cols in columns.items():
        df = tables[table]
        pairs = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in cols])).alias("p")).select("p.*")
        if where is not None:
            pairs = pairs.where(where)
        parts.append(pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(table).alias("table_name"), "column_name", "value", "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``cols``, NULL included as a value."""
    return df.select(*cols).distinct()


def sort_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Ascending sort of a report on ``cols`` with NULLs first."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in cols])


def source_conflicts(joined: DataFrame, master: str, fallback: str,
                     resolved: str = "gender") -> DataFrame:
    """Sorted distinct (master, fallback, resolved) combinations."""
    pairs = distinct_values(joined, [master, fallback])
    return sort_rows(pairs.withColumn(resolved, prefer_source(master, fallback)), [master, fallback])


# ------------------------------------------------------------------- reports


def report_rows(layer: str, table: str, counts: Mapping[str, Column], df: DataFrame) -> DataFrame:
    """Evaluate several violation counts over ``df`` in one aggregate and unpivot them.

    ``counts`` maps a check name to an aggregate Column (usually ``count_if``).
    Returns (layer, table_name, check_name, violations, passed) rows.
    """
    names = list(counts)
    agg = df.agg(*[counts[n].cast("long").alias(f"c{i}") for i, n in enumerate(names)])
    rows = agg.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.col(f"c{i}").alias("violations"))
        for i, n in enumerate(names)])).alias("r")).select("r.*")
    return rows.select(F.lit(layer).alias("layer"), F.lit(table).alias("table_name"),
                       "check_name", F.coalesce("violations", F.lit(0)).alias("violations"),
                       (F.coalesce("violations", F.lit(0)) == 0).alias("passed"))


def count_report(layer: str, table: str, check: str, violations: DataFrame) -> DataFrame:
    """A one-row report from the number of rows of a violation listing."""
    return report_rows(layer, table, {check: F.count(F.lit(1))}, violations)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
