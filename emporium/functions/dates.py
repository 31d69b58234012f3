"""Calendar helpers: integer date keys, day counts and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from emporium.functions.text import _col

# Date key used when a date is unknown.
UNKNOWN_DATE_KEY = 19000101


def date_key(c, default: int | None = UNKNOWN_DATE_KEY) -> Column:
    """Integer yyyymmdd of a date or timestamp; ``default`` when NULL."""
    d = F.to_date(_col(c))
    key = (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint")
    return key if default is None else F.coalesce(key, F.lit(default).cast("bigint"))


def days_between(start, end) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end``.

    Counts midnights crossed, so 23:59 to 00:01 the next day is 1.
    """
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start))).cast("bigint")


def micros_between(start, end) -> Column:
    """Microseconds from ``start`` to ``end``, both zoneless, whatever the session's time zone."""
    seconds = (_col(end) - _col(start)).cast("interval second").cast("decimal(20,6)")
    return (seconds * 1_000_000).cast("bigint")


def add_days(c, n) -> Column:
    """Date plus ``n`` days."""
    return F.date_add(_col(c), n if isinstance(n, Column) else F.lit(n))


def year_month(c) -> Column:
    """'yyyy-MM' text of a date or timestamp."""
    return F.date_format(_col(c), "yyyy-MM")


def month_index(c) -> Column:
    """Months since year 0 (year times 12 plus month), for month differences."""
    return (F.year(_col(c)) * 12 + F.month(_col(c))).cast("bigint")


def day_of_week(c) -> Column:
    """Day of week from Sunday 0 to Saturday 6."""
    return (F.dayofweek(_col(c)) - 1).cast("bigint")


def is_weekend(c) -> Column:
    """True on Saturday and Sunday."""
    return day_of_week(c).isin(0, 6)


def month_name(c) -> Column:
    """Three-letter English month name ('Jan')."""
    return F.date_format(_col(c), "MMM")


def hours_between(start, end) -> Column:
    """Hours from ``start`` to ``end`` as a double (seconds over 3600)."""
    return micros_between(start, end) / 3.6e9
