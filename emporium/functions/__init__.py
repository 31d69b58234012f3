"""Scalar ``Column`` builders.  All are native Spark expressions (no UDFs)."""

from emporium.functions.dates import (
    UNKNOWN_DATE_KEY,
    add_days,
    date_key,
    day_of_week,
    days_between,
    hours_between,
    micros_between,
    is_weekend,
    month_index,
    month_name,
    year_month,
)
from emporium.functions.measures import (
    EARTH_RADIUS_KM,
    FAILED_STATUSES,
    LAT_RANGE,
    LNG_RANGE,
    UNASSIGNED,
    UNKNOWN,
    UNKNOWN_KEY,
    as_timestamp,
    clamp_negative,
    composite_key,
    enforce_width,
    haversine_km,
    late_flag,
    or_default,
    out_of_bounds,
    surrogate_key,
    volume,
    within_bounds,
)
from emporium.functions.parse import try_double, try_int, try_money, try_timestamp
from emporium.functions.text import (
    CLEAN_TEXT_ACCENTS,
    clean_text,
    clean_text_pattern,
    normalize_id,
    normalize_label,
    normalize_zip,
    trim_spaces,
)

__all__ = [name for name in dir() if not name.startswith("_")]
