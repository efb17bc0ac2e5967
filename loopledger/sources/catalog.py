"""Register a copy of the source tables in the catalog so views and other sessions can query them by name."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import SparkSession

from loopledger.filesystem import Location
from loopledger.sources.schemas import SCHEMAS
from loopledger.sources.tables import SourceTables, table_path

# Subdirectory of a copy that holds an empty marker file for each prefix the copy is registered under.
_REGISTRATION_PATH = "_catalog"


def register_tables(spark: SparkSession, path: str, prefix: str) -> dict[str, str]:
    """Register the tables at ``path`` as external tables named ``<prefix>_<table>`` and return those names.

    The prefix is recorded in a marker file so that later changes to the copy are propagated to the catalog.
    """
    if not re.fullmatch(r"\w+(\.\w+){0,2}", prefix, re.ASCII):
        raise ValueError(
            f"{prefix!r} is not a plain name, with or without its database"
        )
    marker = Location(spark, f"{path}/{_REGISTRATION_PATH}/{prefix}")
    if not marker.exists():
        marker.create_text("")
    registered_names = {table: f"{prefix}_{table}" for table in SourceTables.names()}
    for table, name in registered_names.items():
        location = _quote_table_location(spark, path, table)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({SCHEMAS[table]}) USING parquet LOCATION {location}"
        )
        spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
    return registered_names


def update_table_locations(spark: SparkSession, path: str, tables: list[str]) -> None:
    """Point catalog tables that are still located under ``path`` to their current data directories."""
    for prefix in Location(spark, f"{path}/{_REGISTRATION_PATH}").names("*"):
        for table in tables:
            if _is_table_under_path(spark, name := f"{prefix}_{table}", path):
                spark.sql(
                    f"ALTER TABLE {name} SET LOCATION {_quote_table_location(spark, path, table)}"
                )


def _is_table_under_path(spark: SparkSession, name: str, path: str) -> bool:
    if not spark.catalog.tableExists(name):
        return False
    location = (
        spark.sql(f"DESCRIBE TABLE EXTENDED {name}")
        .filter("col_name = 'Location'")
        .first()
        .data_type
    )
    return (
        Location(spark, unquote(location))
        .uri()
        .startswith(f"{Location(spark, path).uri()}/")
    )


def _quote_table_location(spark: SparkSession, path: str, table: str) -> str:
    uri = Location(spark, table_path(spark, path, table)).uri()
    return "'" + re.sub(r"['\\]", r"\\\g<0>", uri) + "'"
