"""Jobs that report the current and historical service status of detectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loopledger.operators import lineage, service, timeline
from loopledger.plans.history import upsert_releases
from loopledger.sources.catalog import register_tables
from loopledger.sources.snapshot import replace_tables
from loopledger.sources.tables import SourceTables, read_table
from loopledger.workspace import materialize, output_folder

_VIEW_SUMMARY = """
SELECT :stage AS stage, district, id, deployed, latest_update, count(*) AS view_rows,
       max(latest_lanes) AS latest_lanes, max(latest_length) AS latest_length
FROM IDENTIFIER(:view) GROUP BY district, id, deployed, latest_update
"""


def active_detectors(
    spark: SparkSession, data_dir: str, view: str = "active_detectors"
) -> DataFrame:
    """Register and return a temporary view of the detectors in each district's latest release."""
    service.active_detectors(
        SourceTables.read(spark, data_dir)
    ).createOrReplaceTempView(view)
    return spark.table(view)


def create_active_view(
    spark: SparkSession, source: str, out_dir: str, view: str
) -> None:
    """Copy the source tables to ``out_dir`` and create or replace a catalog view of their active detectors.

    The view persists for the lifetime of the catalog and reflects later loads and registrations of the copied tables.
    """
    replace_tables(spark, out_dir, SourceTables.read(spark, source).by_name())
    tables = register_tables(spark, out_dir, view)
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} AS {service.ACTIVE_VIEW.format(**tables)}"
    )


def publish_active_view(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    view: str = "detectors_in_service",
) -> DataFrame:
    """Create a persistent view of active detectors over a copy of the source, then upsert the feed into that copy.

    Returns a summary of the view per district and id, queried from a new session before the upsert
    (stage ``published``) and after it (stage ``loaded``).
    """
    out_dir = output_folder(spark, out_dir, "published-source")

    def summarize_in_new_session(stage: str) -> DataFrame:
        return materialize(
            spark.newSession().sql(_VIEW_SUMMARY, {"stage": stage, "view": view}), spark
        )

    create_active_view(spark, data_dir, out_dir, view)
    published_summary = summarize_in_new_session("published")
    upsert_releases(spark, data_dir, out_dir, lazy_report=True)
    return published_summary.unionByName(summarize_in_new_session("loaded"))


def service_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each detector's first and last release, and the release in which it was retired."""
    return timeline.service_spans(
        read_table(spark, data_dir, "detector_versions"),
        read_table(spark, data_dir, "detector_districts"),
    )


def district_release_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change log with one row per district release."""
    return timeline.release_log(*_read_listing_tables(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals in which a detector was missing from its district's releases before reappearing."""
    return timeline.reporting_gaps(*_read_listing_tables(spark, data_dir))


def year_end_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active detectors, with their lane counts and segment lengths, as of each year end."""
    return timeline.year_end_inventory(*_read_listing_tables(spark, data_dir))


def replacement_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each detector's chain of predecessors at the same location, for joining histories across ids."""
    return lineage.replacement_lineage(SourceTables.read(spark, data_dir))


def _read_listing_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("detectors", "detector_versions", "detector_districts")
    ]
