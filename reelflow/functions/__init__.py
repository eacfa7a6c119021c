"""Column expressions shared by the jobs."""

from reelflow.functions.calendar import (
    day_start,
    iso_weekday,
    utc_date,
    utc_hour_of_day,
    utc_hour_start,
    utc_month_start,
)
from reelflow.functions.durations import watch_ratio, whole_minutes_between
from reelflow.functions.parsing import INSTANT_PATTERN, parse_instant, parse_whole_number

__all__ = [
    "INSTANT_PATTERN",
    "day_start",
    "iso_weekday",
    "parse_instant",
    "parse_whole_number",
    "utc_date",
    "utc_hour_of_day",
    "utc_hour_start",
    "utc_month_start",
    "watch_ratio",
    "whole_minutes_between",
]
