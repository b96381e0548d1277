"""Column-level building blocks: value cleaning and JSON record decoding."""

from strata.functions.values import (
    FALSE_FLAG_TEXTS,
    ISO_INSTANT_PATTERN,
    MONEY_TYPE,
    TRUE_FLAG_TEXTS,
    full_name,
    is_blank,
    iso_instant,
    line_amount,
    money,
    money_rounded,
    normalize_flag,
    title_case,
    trim_spaces,
    utc_date,
)

__all__ = [
    "FALSE_FLAG_TEXTS",
    "ISO_INSTANT_PATTERN",
    "MONEY_TYPE",
    "TRUE_FLAG_TEXTS",
    "full_name",
    "is_blank",
    "iso_instant",
    "line_amount",
    "money",
    "money_rounded",
    "normalize_flag",
    "title_case",
    "trim_spaces",
    "utc_date",
]
