"""Column expressions built from Spark's own functions, so they stay inside
whole-stage code generation."""

from orderstar.functions.dates import (
    calendar_attributes,
    calendar_columns,
    date_text_is_malformed,
    month_start,
    parse_date_text,
)
from orderstar.functions.keys import surrogate_key
from orderstar.functions.measures import late_rate, on_time_rate, ratio

__all__ = [
    "calendar_attributes",
    "calendar_columns",
    "date_text_is_malformed",
    "late_rate",
    "month_start",
    "on_time_rate",
    "parse_date_text",
    "ratio",
    "surrogate_key",
]
