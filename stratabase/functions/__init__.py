"""Column-level rules built from Spark built-in functions."""

from stratabase.functions.cleanse import (
    COUNTRY_SYNONYMS,
    CRM_GENDER,
    ERP_GENDER,
    MARITAL_STATUS,
    PRODUCT_LINE,
    UNKNOWN,
    decode_codes,
    key_head,
    key_tail,
    month_start,
    null_future_dates,
    parse_int_date,
    prefer_source,
    repaired_price,
    repaired_quantity,
    repaired_sales,
    standardize_values,
    strip_chars,
    strip_prefix,
    trim_spaces,
    truncate_to_date,
)

__all__ = [
    "COUNTRY_SYNONYMS", "CRM_GENDER", "ERP_GENDER", "MARITAL_STATUS", "PRODUCT_LINE", "UNKNOWN",
    "decode_codes", "key_head", "key_tail", "month_start", "null_future_dates", "parse_int_date",
    "prefer_source", "repaired_price", "repaired_quantity", "repaired_sales",
    "standardize_values", "strip_chars", "strip_prefix", "trim_spaces", "truncate_to_date",
]
