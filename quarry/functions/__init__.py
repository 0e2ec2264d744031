"""Column expressions. Every function here returns a ``Column`` built from Spark's
built-in functions, so it stays inside whole-stage code generation."""

from quarry.functions.missing import MISSING_TOKENS, null_if_missing, null_missing_tokens
from quarry.functions.dates import (days_until, format_dates, parse_date, parse_us_date,
                                    truncate_month)
from quarry.functions.text import (composite_key, extract_number, format_label, map_values,
                                   parse_range_midpoint, strip_text, is_plain_number)
from quarry.functions.exclusivity import (expiry_bucket, expiry_status, expiring_flag,
                                          generic_entry_flag, timeline_span)
from quarry.functions.numeric import round_half_even, total_price

__all__ = [
    "MISSING_TOKENS", "null_if_missing", "null_missing_tokens",
    "days_until", "format_dates", "parse_date", "parse_us_date", "truncate_month",
    "composite_key", "extract_number", "format_label", "map_values", "parse_range_midpoint",
    "strip_text", "is_plain_number",
    "expiry_bucket", "expiry_status", "expiring_flag", "generic_entry_flag", "timeline_span",
    "round_half_even", "total_price",
    
]
