"""Safe parsing of raw text into typed values: NULL instead of an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from emporium.functions.text import _col

# A number written as digits with an optional sign and an optional fraction,
# surrounded by optional spaces.  Exponents, units and words are rejected.
_PLAIN_NUMBER = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$"

# Timestamps must start with a full yyyy-MM-dd date; a space or 'T' may follow
# with a time of day and optional fractional seconds.
_ISO_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?$"


def try_int(c) -> Column:
    """Whole number from text, NULL when it is not a plain number.

    '35.0' gives 35, ' 2' gives 2, '2.5' rounds half up to 3; words, units,
    exponents and values outside the 64-bit range give NULL.
    """
    col = _col(c)
    as_decimal = F.when(col.rlike(_PLAIN_NUMBER), F.trim(col)).try_cast("decimal(38,0)")
    return as_decimal.try_cast("bigint")


def try_double(c) -> Column:
    """Floating-point number from text, NULL when unparseable ('-23,5', '?')."""
    return _col(c).try_cast("double")


def try_money(c, precision: int = 10, scale: int = 2) -> Column:
    """Fixed-point money from text, NULL when unparseable or too large.

    '12,50' and 'R$ 5' give NULL; more than two decimals round half up.
    """
    return _col(c).try_cast(f"decimal({precision},{scale})")


def try_timestamp(c) -> Column:
    """Zoneless timestamp from text starting with yyyy-MM-dd, else NULL.

    Other layouts ('dd/MM/yyyy HH:mm', 'sem resposta') and impossible dates
    ('0000-00-00 00:00:00') give NULL.
    """
    col = _col(c)
    return F.when(col.rlike(_ISO_TIMESTAMP), col).try_cast("timestamp_ntz")
