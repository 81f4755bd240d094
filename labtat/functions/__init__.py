"""Column expressions shared by the operators."""

from labtat.functions.rounding import floor_div, mean_minutes, pct, round_ratio, sum_us
from labtat.functions.time import (
    add_minutes, day_start, elapsed_us, hour_start, iso_weekday, is_weekend, micros,
    minutes_from_us, shift_of, utc_date, utc_hour, utc_minute,
)

__all__ = [
    "add_minutes", "day_start", "elapsed_us", "floor_div", "hour_start", "iso_weekday",
    "is_weekend", "mean_minutes", "micros", "minutes_from_us", "pct", "round_ratio",
    "shift_of", "sum_us", "utc_date", "utc_hour", "utc_minute",
]
