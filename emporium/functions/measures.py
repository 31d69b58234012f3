"""Keys, sentinels, measures and business flags built from native expressions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from emporium.functions.text import _col

# Mean earth radius in kilometres used for great-circle distances.
EARTH_RADIUS_KM = 6371.009

# Fallback label for a member that no dimension row matches.
UNKNOWN = "UNKNOWN"
# Fallback category for products without an English translation.
UNASSIGNED = "UNASSIGNED"
# Hex MD5 of 'UNKNOWN': the key every fact uses for an unmatched dimension.
UNKNOWN_KEY = "696b031073e74bf2cb98e5ef201d4aa3"

# Order statuses that count as failed fulfilment.
FAILED_STATUSES = ("CANCELED", "UNAVAILABLE")

# Country box for geolocation points: latitude and longitude ranges, ends included.
LAT_RANGE = (-33.8, 5.3)
LNG_RANGE = (-74.0, -34.7)


def surrogate_key(c) -> Column:
    """Lower-case hex MD5 of a natural key."""
    return F.md5(_col(c).cast("string"))


def composite_key(*cols, sep: str | None = None) -> Column:
    """MD5 of several columns' text joined directly (or with ``sep``).

    Without a separator ('o1', 11) and ('o11', 1) collide; fixed-width ids are
    safe.  Any NULL part makes the key NULL.
    """
    parts = [_col(c).cast("string") for c in cols]
    if sep is not None:
        joined = parts[0]
        for p in parts[1:]:
            joined = F.concat(joined, F.lit(sep), p)
        return F.md5(joined)
    return F.md5(F.concat(*parts))


def or_default(c, value) -> Column:
    """Replace NULL with a sentinel value."""
    return F.coalesce(_col(c), value if isinstance(value, Column) else F.lit(value))


def clamp_negative(c, dtype: str = "decimal(10,2)") -> Column:
    """Negative becomes zero, NULL stays NULL."""
    col = _col(c)
    return F.when(col < 0, F.lit(0).cast(dtype)).otherwise(col).cast(dtype)


def within_bounds(lat, lng, lat_range=LAT_RANGE, lng_range=LNG_RANGE) -> Column:
    """True when both coordinates lie in the box, ends included; NULL fails."""
    return F.coalesce(
        _col(lat).between(lat_range[0], lat_range[1]) & _col(lng).between(lng_range[0], lng_range[1]),
        F.lit(False),
    )


def out_of_bounds(lat, lng, lat_range=LAT_RANGE, lng_range=LNG_RANGE) -> Column:
    """True when a parsed coordinate lies outside the box; an unparseable value alone never counts."""
    lat_out = _col(lat).isNotNull() & ~_col(lat).between(lat_range[0], lat_range[1])
    lng_out = _col(lng).isNotNull() & ~_col(lng).between(lng_range[0], lng_range[1])
    return lat_out | lng_out


def volume(length, height, width) -> Column:
    """Product of three sizes; NULL if any is NULL."""
    return (_col(length) * _col(height) * _col(width)).cast("bigint")


def haversine_km(lat1, lng1, lat2, lng2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in kilometres between two points in degrees.

    The ``asin`` argument is capped at 1 so rounding near antipodes cannot give NaN.
    """
    dlat = F.radians(_col(lat2) - _col(lat1)) / 2
    dlng = F.radians(_col(lng2) - _col(lng1)) / 2
    a = F.pow(F.sin(dlat), 2) + F.cos(F.radians(_col(lat1))) * F.cos(F.radians(_col(lat2))) * F.pow(F.sin(dlng), 2)
    root = F.sqrt(a)
    return 2 * radius_km * F.asin(F.when(root > 1, F.lit(1.0)).otherwise(root))


def as_timestamp(value) -> Column:
    """A literal zoneless timestamp from a datetime, date or ISO text."""
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        value = value.replace(tzinfo=None)
    if isinstance(value, _dt.date):
        return F.lit(value.isoformat()).cast("timestamp_ntz")
    return F.lit(str(value)).cast("timestamp_ntz")


def late_flag(status, delivered, estimated, as_of) -> Column:
    """Late-delivery flag of an order, first matching rule wins.

    1 when the status is CANCELED or UNAVAILABLE; 1 when undelivered and the
    estimate is before ``as_of``; 1 when delivered after the estimate; NULL when
    undelivered (still in transit); otherwise 0.  Full timestamps are compared,
    so a delivery at 10:00 on the promised day is late.
    """
    st, dl, est = _col(status), _col(delivered), _col(estimated)
    return (
        F.when(st.isin(*FAILED_STATUSES), F.lit(1))
        .when(dl.isNull() & (est < as_timestamp(as_of)), F.lit(1))
        .when(dl > est, F.lit(1))
        .when(dl.isNull(), F.lit(None))
        .otherwise(F.lit(0))
        .cast("bigint")
    )


def enforce_width(c, width: int, label: str) -> Column:
    """Pass a string through, failing the query if it is longer than ``width`` characters."""
    col = _col(c)
    return F.when(
        F.length(col) > width,
        F.raise_error(F.concat(F.lit(f"value too long for {label} (max {width}): "), F.substring(col, 1, 64))),
    ).otherwise(col)
