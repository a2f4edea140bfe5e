"""Column-level cleansing rules.

Each function maps Columns to a Column built only from Spark built-ins, so every
rule stays inside whole-stage code generation and never calls into Python.
Trimming removes ASCII spaces (U+0020) only, which is what Spark's ``trim`` does;
tabs and other white space are kept.
"""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

# Code-to-label mappings of the silver layer. Keys are trimmed, upper-cased codes;
# labels are published exactly as written (note the lower-case "s" in "Other sales").
MARITAL_STATUS = {"S": "Single", "M": "Married"}
CRM_GENDER = {"F": "Female", "M": "Male"}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other sales", "T": "Touring"}
ERP_GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
# Country synonyms: trimmed, upper-cased spellings and the standard name they map to.
COUNTRY_SYNONYMS = {"DE": "Germany", "US": "United States", "USA": "United States"}

UNKNOWN = "n/a"


def col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: ColumnLike) -> Column:
    """Strip leading and trailing ASCII spaces."""
    return F.trim(col(c))


def decode_codes(c: ColumnLike, mapping: Mapping[str, str], default: str = UNKNOWN) -> Column:
    """Map the trimmed, upper-cased code to its label; NULL and unknown codes get ``default``."""
    key = F.upper(trim_spaces(c))
    out = None
    for code, label in mapping.items():
        cond = key == F.lit(code)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default))


def standardize_values(c: ColumnLike, synonyms: Mapping[str, str], blank: str = UNKNOWN) -> Column:
    """Map known synonyms, label blanks, and pass other values through trimmed with case kept."""
    t = trim_spaces(c)
    key = F.upper(t)
    out = F.when(t.isNull() | (t == F.lit("")), F.lit(blank))
    for code, label in synonyms.items():
        out = out.when(key == F.lit(code), F.lit(label))
    return out.otherwise(t)


def strip_prefix(c: ColumnLike, prefix: str) -> Column:
    """Remove one leading ``prefix`` (case-sensitive) if present."""
    c = col(c)
    return F.when(c.startswith(prefix), F.substring(c, len(prefix) + 1, 2**31 - 1)).otherwise(c)


def strip_chars(c: ColumnLike, chars: str) -> Column:
    """Remove every occurrence of each character in ``chars``."""
    return F.translate(col(c), chars, "")


def key_head(c: ColumnLike, length: int = 5, sep: str = "-", replacement: str = "_") -> Column:
    """The first ``length`` characters of a composite key, with ``sep`` swapped for ``replacement``."""
    return F.replace(F.substring(col(c), 1, length), F.lit(sep), F.lit(replacement))


def key_tail(c: ColumnLike, start: int = 7) -> Column:
    """A composite key from its ``start``-th character on; empty when the key is shorter."""
    return F.substring(col(c), start, 2**31 - 1)


def truncate_to_date(c: ColumnLike) -> Column:
    """Drop the time of day."""
    return col(c).cast("date")


def parse_int_date(c: ColumnLike) -> Column:
    """A ``yyyyMMdd`` integer as a date; NULL when <= 0, not eight digits or not a real day."""
    c = col(c)
    eight_digits = (c >= F.lit(10_000_000)) & (c <= F.lit(99_999_999))
    return F.when(eight_digits, F.try_to_date(c.cast("string"), "yyyyMMdd"))


def null_future_dates(c: ColumnLike, as_of: dt.date) -> Column:
    """Keep dates on or before ``as_of``; later dates become NULL. No lower bound."""
    c = col(c)
    return F.when(c <= F.lit(as_of), c)


def _int_div(num: Column, den: Column) -> Column:
    """Integer division truncating toward zero; NULL for a zero or NULL divisor.

    Both operands are 32-bit, so the double quotient is exact enough that the
    cast truncates to the true integer quotient.
    """
    den = F.nullif(den, F.lit(0))
    return (num / den).cast("int")


def repaired_sales(s: ColumnLike, q: ColumnLike, p: ColumnLike) -> Column:
    """``q * |p|`` when sales is NULL, <= 0 or differs from that product; else sales.

    Reads the original three values. The product is taken with 64 bits; one
    that the amount column can't hold aborts the load.
    """
    s, q, p = col(s), col(q), col(p)
    expected = q.cast("long") * F.abs(p.cast("long"))
    bad = s.isNull() | (s <= 0) | (s != expected)
    return F.when(bad, expected).otherwise(s).cast("int")


def repaired_quantity(s: ColumnLike, q: ColumnLike, p: ColumnLike) -> Column:
    """``sales / |price|`` (truncated) when quantity is NULL or <= 0; else quantity."""
    s, q, p = col(s), col(q), col(p)
    return F.when(q.isNull() | (q <= 0), _int_div(s, F.abs(p))).otherwise(q)


def repaired_price(s: ColumnLike, q: ColumnLike, p: ColumnLike) -> Column:
    """``sales / quantity`` (truncated, NULL for quantity 0) when price is NULL or <= 0."""
    s, q, p = col(s), col(q), col(p)
    return F.when(p.isNull() | (p <= 0), _int_div(s, q)).otherwise(p)


def prefer_source(master: ColumnLike, fallback: ColumnLike, unknown: str = UNKNOWN) -> Column:
    """The master value unless it is ``unknown``; then the fallback; then ``unknown``."""
    master = col(master)
    return F.when(master != F.lit(unknown), master).otherwise(
        F.coalesce(col(fallback), F.lit(unknown)))


def month_start(c: ColumnLike) -> Column:
    """First day of the date's month."""
    return F.trunc(col(c), "month")


def months_before(day: dt.date, months: int) -> dt.date:
    """The same day that many months earlier, or the last day of a shorter month."""
    year, month = divmod(12 * day.year + day.month - 1 - months, 12)
    return dt.date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))
