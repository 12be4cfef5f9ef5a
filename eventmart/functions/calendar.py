"""Calendar parts of a wall-clock timestamp (no zone conversion)."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def event_date(c="timestamp") -> Column:
    """Calendar date of the wall-clock time."""
    return F.to_date(_col(c))


def day_of_week(c="timestamp") -> Column:
    """1 for Sunday through 7 for Saturday."""
    return F.dayofweek(_col(c))


def is_weekend(c="timestamp") -> Column:
    """1 on Saturday and Sunday, else 0; 0 for a NULL time."""
    return F.when(F.dayofweek(_col(c)).isin(1, 7), F.lit(1)).otherwise(F.lit(0))


def day_type(c="timestamp") -> Column:
    """'Weekend' for Saturday and Sunday, else 'Weekday'."""
    return F.when(F.dayofweek(_col(c)).isin(1, 7), F.lit("Weekend")).otherwise(F.lit("Weekday"))


def week_start(c="timestamp") -> Column:
    """Monday on or before the date of the time (weeks start on Monday)."""
    return F.date_trunc("week", _col(c)).cast("date")
