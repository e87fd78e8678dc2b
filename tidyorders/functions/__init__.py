"""Column expressions: field standardizers and SQL-callable functions."""

from tidyorders.functions.standardize import (
    DATE_FORMATS,
    STATUS_VOCABULARY,
    clean_email,
    clean_phone,
    coerce_price,
    date_format_name,
    halve_space_pairs,
    impute_quantity,
    is_missing,
    map_status,
    match_key,
    parse_order_id,
    phone_pattern,
    sentence_case,
    standardize_date,
    strip_whitespace,
    trim_spaces,
    upper_code,
)

__all__ = [
    "DATE_FORMATS",
    "STATUS_VOCABULARY",
    "clean_email",
    "clean_phone",
    "coerce_price",
    "date_format_name",
    "halve_space_pairs",
    "impute_quantity",
    "is_missing",
    "map_status",
    "match_key",
    "parse_order_id",
    "phone_pattern",
    "sentence_case",
    "standardize_date",
    "strip_whitespace",
    "trim_spaces",
    "upper_code",
]
