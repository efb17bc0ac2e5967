"""Verified snapshots of the source tables, so that jobs do not put load on the database."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopledger.operators.integrity import column_manifest
from loopledger.sources.catalog import update_table_locations
from loopledger.sources.publishing import Commit, CommitLog
from loopledger.sources.tables import (
    Origin,
    SourceTables,
    for_each_table,
    open_origin,
    read_table,
    table_path,
)


class SnapshotMismatch(RuntimeError):
    """A copied table differs from its source, which may have changed while it was read."""


def take_snapshot(spark: SparkSession, origin: Origin | str, path: str) -> DataFrame:
    """Run ``copy_source`` and return the column manifest of the snapshot."""
    return column_manifest(copy_source(spark, origin, path).by_name())


def copy_source(spark: SparkSession, origin: Origin | str, path: str) -> SourceTables:
    """Copy the seven tables to ``path`` with their declared schemas, one directory each, and read them back.

    The snapshot replaces the previous one only after every table is verified against its source. Any job
    can then use ``path`` as its source.
    """
    origin = open_origin(origin)
    for_each_table(
        spark, SourceTables.names(), lambda table: origin.check(spark, table)
    )
    replace_tables(spark, path, SourceTables.read(spark, origin).by_name(), verify=True)
    return SourceTables.read(spark, path)


def replace_tables(
    spark: SparkSession,
    path: str,
    tables: Mapping[str, DataFrame],
    after: Commit | None = None,
    verify: bool = False,
) -> None:
    """Overwrite the given tables of the snapshot at ``path`` in one atomic commit, leaving the others unchanged.

    If they were derived from the snapshot, pass the commit that was read as ``after`` to detect concurrent writes.
    """
    log = CommitLog(spark, path)
    after = after or log.latest()
    data_dir = log.new_folder(after)

    def write_table(table: str) -> None:
        tables[table].write.parquet(table_path(spark, data_dir.path, table))
        if verify and _fingerprint(tables[table]) != _fingerprint(
            read_table(spark, data_dir.path, table)
        ):
            raise SnapshotMismatch(f"the copy of {table} differs from its source")

    for_each_table(spark, tables, write_table)
    log.add(
        Commit(
            after.number + 1, parts=after.parts | dict.fromkeys(tables, data_dir.name)
        )
    )
    update_table_locations(spark, path, list(tables))


def _fingerprint(df: DataFrame) -> tuple:
    """Return an order-independent checksum: the row count and the sum of the row hashes."""
    # xxhash64 skips nulls, so include each column's null flag in the hash.
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
    return tuple(df.agg(F.count("*"), F.sum(row_hash.cast("decimal(28,0)"))).first())
