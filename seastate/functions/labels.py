"""Display labels and display order of regional SST series."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display label of each labelled region code; other codes have no label.
REGION_LABELS = {
    "EBS": "Eastern Bering Sea Shelf",
    "NBS": "Northern Bering Sea Shelf",
    "EGOA": "Eastern Gulf of Alaska",
    "WGOA": "Western Gulf of Alaska",
    "CGOA": "Central Gulf of Alaska",
}

# Region codes in display order; codes not listed come after them.
REGION_ORDER = ["NBS", "EBS", "EGOA", "WGOA", "SEAK Inside"]


def region_label(code, labels: dict[str, str] | None = None) -> Column:
    c = F.col(code) if isinstance(code, str) else code
    expr = None
    for k, v in (labels or REGION_LABELS).items():
        expr = F.when(c == k, F.lit(v)) if expr is None else expr.when(c == k, F.lit(v))
    return expr


def region_sort_key(code, order: list[str] | None = None) -> Column:
    """1-based position of the code in ``order``; unlisted codes share the
    next position."""
    levels = order or REGION_ORDER
    c = F.col(code) if isinstance(code, str) else code
    pos = F.array_position(F.array(*[F.lit(x) for x in levels]), c)
    return F.when(pos > 0, pos).otherwise(F.lit(len(levels) + 1)).cast("int")
