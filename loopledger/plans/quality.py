"""Data quality jobs that detect issues in the source tables before a sync propagates them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loopledger.operators import duplicates, integrity, proximity
from loopledger.sources.tables import SourceTables, read_table


def source_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report issues per table and id that cause dropped rows, nulls, fan-out or duplicate dates in the history."""
    return integrity.integrity_report(SourceTables.read(spark, data_dir))


def hidden_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find detectors whose type, district or freeway is known but null in the history due to a missing point link."""
    return integrity.hidden_lookups(SourceTables.read(spark, data_dir))


def clean_postmiles(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse postmile labels as numbers and flag unparseable ones, or fail on them if ``strict`` is set."""
    return integrity.clean_postmiles(read_table(spark, data_dir, "detectors"), strict)


def coordinate_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each detector's coordinates with its map point, since documents include both."""
    return integrity.coordinate_mismatches(*_read_position_tables(spark, data_dir))


def suggest_point_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the nearest map point within 1 km for each detector without a usable one."""
    return proximity.suggest_point_links(*_read_position_tables(spark, data_dir))


def duplicate_detector_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of ids that likely refer to the same detector."""
    return duplicates.duplicate_candidates(SourceTables.read(spark, data_dir))


def _read_position_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("detectors", "point_links", "geo_points")
    ]
