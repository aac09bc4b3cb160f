"""Column expressions: time parsing, recoding, validation and search helpers."""

from creditlens.functions.columns import (
    PRICING_LEVELS,
    exact_sum,
    is_plain_decimal,
    nan_to_null,
    recode_pricing,
    sample_std_or_zero,
    trimmed,
)
from creditlens.functions.timeparse import TIME_TEXT_PATTERN, utc_time

__all__ = [
    "PRICING_LEVELS", "TIME_TEXT_PATTERN", "exact_sum", "is_plain_decimal",
    "nan_to_null", "recode_pricing", "sample_std_or_zero",
    "trimmed", "utc_time",
]
