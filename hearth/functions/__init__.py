"""Scalar and aggregate column expressions built only from Spark's native functions."""

from hearth.functions.dates import (
    parse_day_first_date,
    parse_iso_date_prefix,
    quarter_label,
    year_from_quarter,
)
from hearth.functions.numeric import (
    corr0,
    guarded_ratio,
    parse_decimal_comma,
    price_per_m2,
    round_half_even,
    sum0,
    threshold_label,
)
from hearth.functions.paths import lake_bucket, lake_key, path_segment
from hearth.functions.text import clean_code, is_missing_token, strip_space

__all__ = [
    "clean_code",
    "corr0",
    "guarded_ratio",
    "is_missing_token",
    "lake_bucket",
    "lake_key",
    "parse_day_first_date",
    "parse_decimal_comma",
    "parse_iso_date_prefix",
    "path_segment",
    "price_per_m2",
    "quarter_label",
    "round_half_even",
    "strip_space",
    "sum0",
    "threshold_label",
    "year_from_quarter",
]
