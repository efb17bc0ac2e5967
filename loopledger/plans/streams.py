"""Streaming jobs that replay stored tables as micro-batches.

Rerunning a job with the same ``out_dir`` resumes it from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loopledger.operators.selection import Selection, Years
from loopledger.plans.syncs import FIRST_YEAR, seeded_store, with_outline
from loopledger.sources.tables import SourceTables, read_table
from loopledger.streaming.arrivals import replay_as_stream
from loopledger.streaming.base import StreamingJob
from loopledger.streaming.feed import CurrentAttributes, LineIngest, ServiceStatus
from loopledger.streaming.history import ContinuousSync, YearlyConfigurations
from loopledger.streaming.monitoring import DailyArrivals, RacingPuts, ReleaseDeliveries
from loopledger.workspace import output_folder


def stream_sync_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    years: Years = FIRST_YEAR,
) -> DataFrame:
    """Sync the store incrementally as release rows arrive, and return the documents that received an update."""
    out_dir = output_folder(spark, out_dir, "continuous-sync")
    source = SourceTables.read(spark, data_dir)
    store = seeded_store(spark, data_dir, out_dir)
    job = ContinuousSync(spark, out_dir, source, store, Selection.of(years=years))
    documents = with_outline(_replay_tables(job, data_dir, "detector_versions"))
    return documents.select(
        "doc_id", "status", "years", "records", "annotations", "doc"
    )


def stream_yearly_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the yearly configurations and their dates as release rows arrive, accepting arbitrarily late data."""
    detectors = read_table(spark, data_dir, "detectors")
    job = YearlyConfigurations(
        spark, output_folder(spark, out_dir, "configurations"), detectors
    )
    return _replay_tables(job, data_dir, "detector_versions")


def stream_service_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track active detectors, marking those missing from their district's latest release as inactive."""
    job = ServiceStatus(
        spark,
        output_folder(spark, out_dir, "service-status"),
        read_table(spark, data_dir, "detector_versions"),
        read_table(spark, data_dir, "detector_districts"),
    )
    return _replay_tables(job, data_dir, "release_feed")


def stream_ingest_releases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest each release line exactly once and quarantine invalid lines."""
    lines = _replay_tables(
        LineIngest(spark, output_folder(spark, out_dir, "ingest")),
        data_dir,
        "release_feed",
    )
    return lines.select("line_id", "id", "version", "sent_at", "accepted", "problems")


def stream_current_attributes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each detector's name, postmile and position; an older release never overwrites a newer one."""
    detectors = read_table(spark, data_dir, "detectors")
    job = CurrentAttributes(
        spark, output_folder(spark, out_dir, "attributes"), detectors
    )
    return _replay_tables(job, data_dir, "release_feed")


def stream_daily_arrivals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor the feed's line, redelivery and detector counts and its delivery lag per day and district."""
    return _replay_tables(
        DailyArrivals(spark, output_folder(spark, out_dir, "arrivals")),
        data_dir,
        "release_feed",
    )


def stream_release_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize release lines into deliveries, so that a sync can start after an inactivity gap."""
    job = ReleaseDeliveries(spark, output_folder(spark, out_dir, "deliveries"))
    return _replay_tables(job, data_dir, "release_feed")


def stream_racing_puts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag full-document writes sent shortly after a release line, as they may overwrite its synced update."""
    job = RacingPuts(spark, output_folder(spark, out_dir, "racing-puts"))
    return _replay_tables(job, data_dir, "doc_puts", "release_feed")


def _replay_tables(job: StreamingJob, data_dir: str, *table_names: str) -> DataFrame:
    return job.catch_up(
        *[
            replay_as_stream(job.spark, data_dir, name, job.folder)
            for name in table_names
        ]
    )
