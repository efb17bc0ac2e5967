"""Helpers for building tables and comparing results."""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from loopledger.sources.schemas import SCHEMAS

ABSENT = object()

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(9,3)": pa.decimal128(9, 3),
    "decimal(9,6)": pa.decimal128(9, 6),
}


def build_arrow_table(table_name: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Convert rows to a table's schema. Omitted values are null; dates, timestamps and decimals may be strings."""
    column_types = {
        column: _ARROW_TYPES[dtype]
        for column, dtype in map(str.split, SCHEMAS[table_name].split(", "))
    }
    records = [
        row if isinstance(row, dict) else dict(zip(column_types, row, strict=False))
        for row in rows
    ]
    return pa.table(
        {
            column: pa.array(
                [_cast_value(row.get(column), dtype) for row in records], dtype
            )
            for column, dtype in column_types.items()
        }
    )


def write_tables(data_dir: Path, **tables: Iterable[tuple | dict]) -> str:
    """Write every table in ``SCHEMAS`` to a directory as Parquet. Tables not provided are written empty."""
    assert tables.keys() <= SCHEMAS.keys()
    for name in SCHEMAS:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir: str, query: str) -> list[dict]:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            # Use a table rather than a view: DuckDB relies on Parquet min/max statistics, which exclude NaN.
            connection.execute(
                f"CREATE TABLE {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.execute(query)
        columns = [column[0] for column in result.description]
        return [dict(zip(columns, row, strict=True)) for row in result.fetchall()]


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in df.select(*columns or df.columns).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_rows_equal(
    actual: DataFrame | list[dict],
    expected: list[dict],
    json_columns: Iterable[str] = (),
) -> None:
    """Assert that rows match in any order, including duplicates. Compare ``json_columns`` as parsed JSON."""

    def normalize_row(row: dict) -> tuple:
        return tuple(
            (
                name,
                (
                    _normalize_json_value(value)
                    if name in json_columns
                    else _normalize_value(value)
                ),
            )
            for name, value in sorted(row.items())
        )

    actual_counts = Counter(
        map(normalize_row, actual if isinstance(actual, list) else collect_rows(actual))
    )
    expected_counts = Counter(map(normalize_row, expected))
    unexpected, missing = (
        sorted(map(str, rows))
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} unexpected: {unexpected[:2]}\n{len(missing)} missing: {missing[:2]}"
        )


def parse_json(text: str | None) -> object:
    """Parse JSON without losing numeric precision. Return ``ABSENT`` if the input is not strictly valid JSON."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        return json.loads(text, parse_float=Decimal, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return ABSENT


def canonicalize_json(
    value: object, number_type=Decimal, unordered: bool = False
) -> object:
    """Return a hashable form of a JSON value that ignores the order of keys and of records in ``properties``."""
    if isinstance(value, dict):
        members = (
            (name, canonicalize_json(member, number_type, name == "properties"))
            for name, member in value.items()
        )
        return "object", tuple(sorted(members))
    if isinstance(value, list):
        elements = [canonicalize_json(element, number_type) for element in value]
        return "array", (
            frozenset(Counter(elements).items()) if unordered else tuple(elements)
        )
    if isinstance(value, int | float | Decimal) and not isinstance(value, bool):
        return "number", number_type(str(value))
    return type(value).__name__, value


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string with expression IDs removed."""
    return re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())


def count_input_rows(spark: SparkSession, job_group: str) -> int:
    """Return the number of rows read from files by all jobs in a job group."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def _cast_value(value: object, dtype: pa.DataType) -> object:
    if value is not None and pa.types.is_decimal(dtype):
        return round(Decimal(str(value)), dtype.scale)
    if isinstance(value, str) and pa.types.is_temporal(dtype):
        timestamp = datetime.fromisoformat(value).replace(tzinfo=UTC)
        return timestamp.date() if pa.types.is_date(dtype) else timestamp
    return value


def _normalize_value(value: object) -> object:
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.15g}")
    return value


def _normalize_json_value(value: object) -> object:
    """Canonicalize a value, parsing strings as JSON at full numeric precision. Return invalid JSON unchanged."""
    if not isinstance(value, str):
        return canonicalize_json(value)
    parsed = parse_json(value)
    return value if parsed is ABSENT else canonicalize_json(parsed)
