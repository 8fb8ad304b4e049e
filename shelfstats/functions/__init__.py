"""Column-level functions: every helper maps Columns to a Column."""

from shelfstats.functions.columns import (
    DECIMAL_PATTERN,
    classify,
    clean_token,
    extract_zip,
    full_address,
    is_decimal,
    join_categories,
    keyword_count,
    pad_id,
    parse_ymd,
    promo_frequency,
    search_radius,
    size_quantity,
    size_uom,
    strip_ws,
    to_number,
    tokenize,
    unit_price,
    week_start,
)

__all__ = [
    "DECIMAL_PATTERN",
    "classify",
    "clean_token",
    "extract_zip",
    "full_address",
    "is_decimal",
    "join_categories",
    "keyword_count",
    "pad_id",
    "parse_ymd",
    "promo_frequency",
    "search_radius",
    "size_quantity",
    "size_uom",
    "strip_ws",
    "to_number",
    "tokenize",
    "unit_price",
    "week_start",
]
