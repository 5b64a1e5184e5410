"""Column expressions shared by the operators."""

from barforge.functions.columns import (  # re-exported for users
    full_frame,
    month_name,
    month_name_of,
    nan_to_null,
    parse_vendor_date,
    rolling,
    safe_div,
    series_window,
    weekday_index,
    weekday_name,
    weekday_name_of,
)

__all__ = [
    "full_frame",
    "month_name",
    "month_name_of",
    "nan_to_null",
    "parse_vendor_date",
    "rolling",
    "safe_div",
    "series_window",
    "weekday_index",
    "weekday_name",
    "weekday_name_of",
]
