"""Expressions for release dates and arrival timestamps, all independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date format used in documents: YYYY-MM-DD in ASCII digits.
DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
SECONDS_PER_DAY = 86_400


def expand_date_counts(date_counts: Column, multiplier: Column) -> Column:
    """Expand (``version``, ``copies``) structs into YYYY-MM-DD strings, each repeated ``copies * multiplier`` times."""
    return F.flatten(
        F.transform(
            date_counts,
            lambda entry: F.array_repeat(
                entry["version"].cast("string"),
                (entry["copies"] * multiplier).cast("int"),
            ),
        )
    )


def extract_date_strings(text: Column) -> Column:
    """Extract the first YYYY-MM-DD match from each comma-separated item, sorted. Null yields an empty array."""
    matches = F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(f"({DATE_PATTERN})[^,]*"), 1
    )
    return F.sort_array(matches)


def parse_strict_date(text: Column) -> Column:
    """Parse a string that is exactly a valid YYYY-MM-DD date in year 1 or later. Return null otherwise."""
    return F.when(text.rlike(rf"\A(?!0000){DATE_PATTERN}\z"), text.try_cast("date"))


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing a timestamp, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))
