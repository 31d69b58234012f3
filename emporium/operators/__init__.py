"""Generic DataFrame operators; none of them knows the marketplace."""

from emporium.operators.dedup import earliest_per_key, latest_per_key, silver_dedup
from emporium.operators.merge import upsert, upsert_columns
from emporium.operators.relational import (
    Rule,
    centroid,
    count_violations,
    find_orphans,
    generate_days,
    lookup_key,
    max_label,
    union_all,
    with_unknown_member,
)

__all__ = [name for name in dir() if not name.startswith("_")]
