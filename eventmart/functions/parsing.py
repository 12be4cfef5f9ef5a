"""Parsing raw feed text into typed values.

Both parsers accept only one well-defined text shape and return NULL for anything else,
so the result never depends on Spark's ANSI setting or on lenient casts (for example,
Spark would otherwise read the bare text ``2024`` as a timestamp).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventmart.schema import AMOUNT_TYPE

# Event time: yyyy-MM-dd, a space or T, HH:mm:ss with a 00-23 hour, and an optional 1-6 digit fraction.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?$"

# Money: an optional minus sign, digits, and optionally a point with one or two digits.
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?$"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """An empty field reads as NULL, as a CSV reader does; anything else is kept verbatim."""
    c = _col(c)
    return F.when(c != "", c)


def is_missing(c) -> Column:
    """True when a raw field is absent: NULL or the empty string."""
    c = _col(c)
    return c.isNull() | (c == "")


def parse_timestamp(c) -> Column:
    """Wall-clock event time without zone; NULL unless the text is a valid ISO date-time."""
    c = _col(c)
    # The cast itself rejects impossible calendar values such as February 30.
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def parse_amount(c) -> Column:
    """Exact money with two decimal places; NULL for text such as ``n/a`` or ``1,012.50``."""
    c = _col(c)
    return F.when(c.rlike(AMOUNT_PATTERN), c.try_cast(AMOUNT_TYPE))
