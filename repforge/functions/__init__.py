"""Column expressions (``Column -> Column``) built from native Spark functions."""

from repforge.functions.numbers import (
    parse_decimal,
    parse_int,
    parse_plain_int,
    parse_rounded_int,
    DECIMAL_PATTERN,
)
from repforge.functions.dates import (
    epoch_day_key,
    parse_report_date,
    cutoff_date,
    cutoff_weekday,
)
from repforge.functions.text import (
    count_matches,
    first_match,
    normalize_phone,
    normalize_label,
    strip_ws,
    query_param,
)

__all__ = [
    "DECIMAL_PATTERN",
    "parse_decimal",
    "parse_int",
    "parse_plain_int",
    "parse_rounded_int",
    "epoch_day_key",
    "parse_report_date",
    "cutoff_date",
    "cutoff_weekday",
    "count_matches",
    "first_match",
    "normalize_phone",
    "normalize_label",
    "strip_ws",
    "query_param",
]
