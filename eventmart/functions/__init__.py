"""Column expressions: parsing raw text, calendar parts and exactly rounded ratios."""

from eventmart.functions.calendar import day_of_week, day_type, event_date, is_weekend, week_start
from eventmart.functions.parsing import blank_to_null, is_missing, parse_amount, parse_timestamp
from eventmart.functions.ratios import half_up_pct, half_up_ratio, mean_half_up, to_cents

__all__ = [
    "blank_to_null",
    "day_of_week",
    "day_type",
    "event_date",
    "half_up_pct",
    "half_up_ratio",
    "is_missing",
    "is_weekend",
    "mean_half_up",
    "parse_amount",
    "parse_timestamp",
    "to_cents",
    "week_start",
]
