"""Readers for input tables stored in Parquet files or in a relational database."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, fields
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from loopledger.sources.native_types import conform_to_schema
from loopledger.sources.publishing import CommitLog
from loopledger.sources.schemas import SCHEMAS, column_types

# Assigns each row to a JDBC partition. The prime modulus avoids skew when ids increase by a fixed stride.
# Keys that are null or outside the 64-bit integer range go to partition 0.
_PARTITION_PREDICATE = (
    "CASE WHEN {key} BETWEEN -9223372036854775807 AND 9223372036854775807 "
    "THEN MOD(ABS(MOD(CAST({key} AS BIGINT), 1009)), {connections}) ELSE 0 END"
)

Result = TypeVar("Result")


def table_path(spark: SparkSession, base_dir: str, table: str) -> str:
    """Resolve a table's path within a plain directory or a published snapshot."""
    log = CommitLog(spark, base_dir)
    data_dir = log.latest().parts.get(table)
    return (
        f"{log.folder(data_dir) if data_dir else base_dir.rstrip('/')}/{table}.parquet"
    )


def read_table(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Read a table from ``base_dir`` with its declared schema. Source tables may be stored in database-native types."""
    path = table_path(spark, base_dir, table)
    if table in SourceTables.names():
        return conform_to_schema(table, spark.read.parquet(path))
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def for_each_table(
    spark: SparkSession, tables: Iterable[str], func: Callable[[str], Result]
) -> dict[str, Result]:
    """Call ``func`` on each table concurrently, so that a large table does not block the small ones."""
    with ThreadPoolExecutor(len(SCHEMAS)) as pool:
        futures = {
            table: pool.submit(inheritable_thread_target(spark)(func), table)
            for table in tables
        }
    return {table: future.result() for table, future in futures.items()}


@dataclass(frozen=True)
class FileSource:
    """A directory that contains ``<table>.parquet`` for every source table."""

    folder: str

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return read_table(spark, self.folder, table)

    def check(self, spark: SparkSession, table: str) -> None:
        """Raise SchemaMismatch if the files have missing or extra columns, or an incompatible column type."""
        conform_to_schema(
            table,
            spark.read.parquet(table_path(spark, self.folder, table)),
            strict=True,
        )


@dataclass(frozen=True)
class DatabaseSource:
    """A relational database, read over parallel JDBC ``connections``.

    Reads use modulo partitioning on each table's first column, which stays balanced when ids are clustered.
    ``relations`` maps a table name to its database relation where the two differ. This may be a subquery, such as
    ``(SELECT gid, ST_X(geom) AS x, ST_Y(geom) AS y FROM points) AS p``. ``options`` are passed to Spark's
    JDBC reader and include the credentials.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    relations: Mapping[str, str] = field(default_factory=dict)
    connections: int = 16

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        partition_expr = _PARTITION_PREDICATE.format(
            key=next(iter(column_types(table))), connections=self.connections
        )
        predicates = [
            f"{partition_expr} = {partition_id}"
            for partition_id in range(self.connections)
        ]
        options = {"fetchsize": "10000", "preferTimestampNTZ": "true", **self.options}
        relation = self.relations.get(table, table)
        return conform_to_schema(
            table,
            spark.read.jdbc(
                self.url, relation, predicates=predicates, properties=options
            ),
        )

    def check(self, spark: SparkSession, table: str) -> None:
        """Raise SchemaMismatch if a declared column is missing from the relation or has an incompatible type."""
        self.read(spark, table)


Origin = FileSource | DatabaseSource


def open_origin(origin: Origin | str) -> Origin:
    """Resolve a string to a DatabaseSource if it is a JDBC URL, or to a FileSource otherwise."""
    if not isinstance(origin, str):
        return origin
    return DatabaseSource(origin) if origin.startswith("jdbc:") else FileSource(origin)


@dataclass(frozen=True)
class SourceTables:
    """The seven normalised tables that describe the detectors."""

    detectors: DataFrame
    detector_versions: DataFrame
    point_links: DataFrame
    geo_points: DataFrame
    detector_types: DataFrame
    detector_districts: DataFrame
    detector_freeways: DataFrame

    @classmethod
    def names(cls) -> list[str]:
        return [table.name for table in fields(cls)]

    @classmethod
    def read(cls, spark: SparkSession, origin: Origin | str) -> SourceTables:
        """Read all seven tables with their declared schemas."""
        origin = open_origin(origin)
        return cls(
            **for_each_table(
                spark, cls.names(), lambda table: origin.read(spark, table)
            )
        )

    def by_name(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in self.names()}
