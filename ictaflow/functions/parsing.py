"""Typed parsing of text fields as column expressions.

ANSI mode is on, so every conversion goes through ``try_cast`` and a shape
check first: ``try_cast('2008' AS TIMESTAMP_NTZ)`` would succeed otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd HH:mm:ss with an optional fraction of 1 to 6 digits
TIMESTAMP_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
DIGITS_RE = r"^[0-9]+$"
SIGNED_INT_RE = r"^[+-]?[0-9]+$"
DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def strip_ws(c: Column) -> Column:
    """Trim all surrounding white space (spaces, tabs, CR, LF)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_timestamp(c: Column) -> Column:
    """A real calendar time in the accepted shape, else null."""
    return F.when(c.rlike(TIMESTAMP_RE), c.try_cast("timestamp_ntz"))


def parse_digits(c: Column, type_name: str) -> Column:
    """Unsigned decimal digits only; overflow of the target type gives null."""
    return F.when(c.rlike(DIGITS_RE), c.try_cast(type_name))


def parse_signed(c: Column, type_name: str) -> Column:
    return F.when(c.rlike(SIGNED_INT_RE), c.try_cast(type_name))


def parse_decimal(c: Column) -> Column:
    return F.when(c.rlike(DECIMAL_RE), c.try_cast("double"))


def parse_name_list(c: Column) -> Column:
    """``[A,B]`` or ``['A', 'B']`` -> array of trimmed names without quotes."""
    inner = F.regexp_replace(c, r"^\[|\]$", "")
    return F.when(c.isNotNull(), F.transform(
        F.split(inner, ","),
        lambda x: F.regexp_replace(strip_ws(x), "'", "")))
