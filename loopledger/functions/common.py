"""Shared column expression helpers."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` only once however often ``func`` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def explode_non_null(value: Column) -> Column:
    """Select an expensive expression and drop rows where it is null. A filter would evaluate it twice."""
    return F.explode(F.array_compact(F.array(value)))


def is_finite(number: Column) -> Column:
    """Check that a double is neither NaN nor infinite. Return null for null input."""
    return F.abs(number) < float("inf")


def ascii_upper(text: Column | str) -> Column:
    """Convert ASCII letters to uppercase, leaving other characters unchanged."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def array_sum(numbers: Column) -> Column:
    """Sum an integer array, ignoring null elements. Return null only if the array is null."""
    return F.aggregate(
        F.array_compact(numbers), F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )


def coalesce_zero(number: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(number, F.lit(0))
