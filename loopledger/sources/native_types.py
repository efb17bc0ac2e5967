"""Cast database-native column types to the declared schema while preserving values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopledger.functions.dates import to_utc_date
from loopledger.sources.schemas import check_schema, column_types

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def conform_to_schema(table: str, df: DataFrame, strict: bool = False) -> DataFrame:
    """Select the declared columns of ``table`` from ``df``, using their declared names and types.

    Timestamps are converted to dates in UTC, or as written if they have no time zone. Integers and decimals
    of any width are accepted; a value that does not fit fails the job at read time with an error naming the table
    and column. Raises SchemaMismatch for missing columns, incompatible types and, if ``strict``, extra columns.
    """
    expected_types = column_types(table)
    if df.dtypes == list(expected_types.items()):
        return df
    actual_types = {name.lower(): data_type for name, data_type in df.dtypes}
    names = [
        name
        for name in (expected_types | actual_types if strict else expected_types)
        if name in actual_types
    ]
    conformed_df = df.select(
        *[
            _cast_column(
                table, name, actual_types[name], expected_types.get(name, "")
            ).alias(name, metadata={})
            for name in names
        ]
    )
    check_schema(table, conformed_df.schema)
    return conformed_df


def _cast_column(table: str, name: str, source_type: str, target_type: str) -> Column:
    value = F.col(name)
    if (source_type, target_type) == ("timestamp", "date"):
        return to_utc_date(value)
    if (source_type, target_type) in (
        ("timestamp_ntz", "date"),
        ("float", "double"),
    ) or _is_wider_integer(source_type, target_type):
        return value.cast(target_type)
    if (
        source_type != target_type
        and _is_exact_number(source_type)
        and _is_exact_number(target_type)
    ):
        narrowed = value.try_cast(target_type)
        error_msg = F.concat(
            F.lit(f"{table}.{name}: "),
            value.cast("string"),
            F.lit(f" does not fit {target_type}"),
        )
        return F.when(
            narrowed.try_cast(source_type).eqNullSafe(value), narrowed
        ).otherwise(F.raise_error(error_msg))
    return value


def _is_wider_integer(source_type: str, target_type: str) -> bool:
    return (
        source_type in _INTEGER_TYPES
        and target_type in _INTEGER_TYPES[_INTEGER_TYPES.index(source_type) :]
    )


def _is_exact_number(data_type: str) -> bool:
    return data_type in _INTEGER_TYPES or data_type.startswith("decimal")
