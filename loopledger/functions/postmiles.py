"""Expressions for parsing and normalizing postmiles (positions along a road)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from a postmile label before the numeric cast: everything except ASCII digits, '.' and '^'.
LABEL_STRIP_PATTERN = "[^0-9.^]"

# Postmiles and segment lengths beyond these limits are treated as invalid.
MAX_ROAD_MILES = 1e9
MAX_SEGMENT_MILES = 10


def parse_postmile_label(label: Column) -> Column:
    """Extract the number from a postmile label, e.g. 8.25 from ``R8.25``. Return null if unparseable or >= 10^12."""
    return F.regexp_replace(label, LABEL_STRIP_PATTERN, "").try_cast("decimal(18,6)")


def to_exact_postmile(miles: Column) -> Column:
    """Cast miles from the start of the road to a decimal of scale 3. Return null if out of range or not finite."""
    return F.when(F.abs(miles) < MAX_ROAD_MILES, miles.try_cast("decimal(18,3)"))
