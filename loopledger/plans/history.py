"""Jobs that build and maintain detector configuration history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loopledger.operators import history, legacy, registration, releases
from loopledger.operators.selection import DetectorId, Selection, Years
from loopledger.session import small_tasks
from loopledger.sources.publishing import CommitLog, publish_table
from loopledger.sources.snapshot import replace_tables
from loopledger.sources.tables import SourceTables, for_each_table, read_table
from loopledger.workspace import materialize, output_folder


def yearly_history(
    spark: SparkSession,
    data_dir: str,
    detector_id: DetectorId = None,
    years: Years = None,
) -> DataFrame:
    """Return each detector's distinct configurations per year, with their release dates."""
    return history.yearly_history(
        SourceTables.read(spark, data_dir), Selection.of(detector_id, years)
    )


def complete_history(
    spark: SparkSession,
    data_dir: str,
    detector_id: DetectorId = None,
    years: Years = None,
) -> DataFrame:
    """Return the yearly history for only the detectors that have a release, point, type, district and freeway."""
    source = SourceTables.read(spark, data_dir)
    return history.yearly_history(
        source, Selection.of(detector_id, years), complete_only=True
    )


def audit_counts(
    spark: SparkSession,
    data_dir: str,
    detector_id: DetectorId = None,
    years: Years = None,
) -> DataFrame:
    """Compute an extract's control totals, per document and overall, for reconciling a sync's record counts."""
    return history.control_totals(
        SourceTables.read(spark, data_dir), Selection.of(detector_id, years)
    )


def fully_versioned_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a yearly history from the feed, using point-in-time rather than current values for every attribute."""
    return releases.fully_versioned_history(read_table(spark, data_dir, "release_feed"))


def configuration_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validity periods for lanes and segment length, for point-in-time joins with traffic counts."""
    return releases.configuration_periods(
        read_table(spark, data_dir, "detector_versions")
    )


def parse_legacy_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the release list and geometry strings in archived history rows into typed values."""
    return legacy.parse_rows(read_table(spark, data_dir, "legacy_rows"))


def upsert_releases(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lazy_report: bool = False,
) -> DataFrame:
    """Upsert the latest feed line per detector and release into the release table.

    The full table is written to ``out_dir``, which may be a copy of the source that other jobs read. If it
    already has a release table, that table is the upsert target. Lines missing an id or version are
    quarantined. Returns the action taken for each id and version. This report reads the table before and after
    the upsert; with ``lazy_report`` it is only evaluated on demand, using the session's configured task size.
    """
    out_dir = output_folder(spark, out_dir, "releases")
    feed = read_table(spark, data_dir, "release_feed")
    latest_commit = CommitLog(spark, out_dir).latest()
    _, invalid_lines = releases.split_by_key_validity(feed)
    publish_table(invalid_lines, f"{out_dir}/quarantine")
    table_name = "detector_versions"
    existing = read_table(
        spark, out_dir if table_name in latest_commit.parts else data_dir, table_name
    )
    with small_tasks(existing, feed):
        latest_lines = materialize(releases.get_latest_lines(feed))
        replace_tables(
            spark,
            out_dir,
            {table_name: releases.with_winners(existing, latest_lines)},
            after=latest_commit,
        )
        report = releases.build_upsert_report(
            existing, read_table(spark, out_dir, table_name), latest_lines
        )
        return report if lazy_report else materialize(report)


def register_new_detectors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert detectors found only in the feed into the source tables, so that the next sync includes them.

    Writes a copy of the source with the new rows to ``out_dir``, appending to any tables already there.
    Returns each new detector with the values added to its lookup tables.
    """
    out_dir = output_folder(spark, out_dir, "registered")
    latest_commit = CommitLog(spark, out_dir).latest()
    tables = for_each_table(
        spark,
        SourceTables.names(),
        lambda name: read_table(
            spark, out_dir if name in latest_commit.parts else data_dir, name
        ),
    )
    source = SourceTables(**tables)
    to_copy = {
        name: tables[name] for name in tables.keys() - latest_commit.parts.keys()
    }
    new_detectors = materialize(
        registration.find_new_detectors(
            source, read_table(spark, data_dir, "release_feed")
        )
    )
    replace_tables(
        spark,
        out_dir,
        to_copy | registration.append_new_detectors(source, new_detectors),
        after=latest_commit,
    )
    return registration.get_registered_values(
        SourceTables.read(spark, out_dir), new_detectors
    )
