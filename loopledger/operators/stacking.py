"""Helpers for DataFrame unions."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_placeholder_row(df: DataFrame, **key: object) -> DataFrame:
    """Append a row with only the ``key`` columns set, so that grouping returns that key even for empty input."""
    placeholder = df.sparkSession.range(1, numPartitions=1).select(
        *[F.lit(key[name]).alias(name) for name in key]
    )
    return union_by_name([df, placeholder])
