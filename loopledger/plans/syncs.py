"""Jobs that write to the document store.

The store is located at ``<out_dir>/store``. A new store is seeded from the ``stored_docs`` export.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loopledger.functions import documents as D
from loopledger.functions import json_values as J
from loopledger.functions.common import array_sum
from loopledger.operators import appending, legacy, reconcile
from loopledger.operators.contents import explode_years
from loopledger.operators.nesting import document_ids, extract_updates
from loopledger.operators.selection import (
    DetectorId,
    Selection,
    Years,
    find_busiest_detector,
)
from loopledger.sources.document_store import DocumentStore
from loopledger.sources.publishing import publish_table
from loopledger.sources.tables import SourceTables, read_table, table_path
from loopledger.sync import ResumableSync, sync, sync_feed
from loopledger.workspace import output_folder

# The first year that a routine sync refreshes.
FIRST_YEAR = 2014


def seeded_store(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> DocumentStore:
    """Open the store under ``out_dir``, seeding it from the export in ``data_dir`` if it is new."""
    if not data_dir:
        raise ValueError("the source is not named")
    path = f"{output_folder(spark, out_dir, 'sync')}/store"
    return DocumentStore(spark, path, export=table_path(spark, data_dir, "stored_docs"))


def with_outline(documents: DataFrame) -> DataFrame:
    """Add summary columns for each document: its ``years`` and its ``records`` and ``annotations`` counts."""
    return documents.withColumn("outline", D.summarize_document(F.col("doc"))).select(
        *documents.columns, "outline.*"
    )


def sync_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    detector_id: DetectorId = None,
    years: Years = FIRST_YEAR,
) -> DataFrame:
    """Run the routine sync of recent years and return every document in the store with its status."""
    store = seeded_store(spark, data_dir, out_dir)
    base_version = store.version()
    sync(spark, data_dir, store, detector_id, years)
    return with_outline(store.read_with_status(since=base_version)).select(
        "doc_id", "status", "rev", "years", "records", "annotations", "doc"
    )


def sync_all_years(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run a full refresh and return the action taken and a summary of the stored data for each detector-year."""
    outcomes = sync(spark, data_dir, seeded_store(spark, data_dir, out_dir))
    members = F.col("members")
    return _explode_year_changes(outcomes).select(
        "doc_id",
        "year",
        "action",
        F.when(members.isNotNull(), D.record_count(members)).alias("records"),
        D.release_date_count(members).alias("release_dates"),
        D.annotation_names(members).alias("annotations"),
    )


def sync_listed_years(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    years: Iterable[int] = (2012, 2014),
) -> DataFrame:
    """Refresh only the listed years and return every stored detector-year with a ``written`` flag."""
    store = seeded_store(spark, data_dir, out_dir)
    base_version = store.version()
    sync(spark, data_dir, store, years=list(years))
    return explode_years(
        store.read_with_status(since=base_version), D.YEAR_SIZES_SCHEMA
    ).select(
        "doc_id",
        "year",
        _was_written().alias("written"),
        D.record_count(F.col("members")).alias("records"),
        D.annotation_count(F.col("members")).alias("annotations"),
    )


def sync_one_detector(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    detector_id: DetectorId = None,
    years: Years = 2012,
) -> DataFrame:
    """Refresh one detector's document, e.g. after a manual correction, and return one row per year.

    ``detector_id`` defaults to the stored detector with the most release rows in ``years``.
    """
    source = SourceTables.read(spark, data_dir)
    store = seeded_store(spark, data_dir, out_dir)
    if detector_id is None:
        stored_df = source.detectors.join(
            store.read(), F.col("id").cast("string") == F.col("doc_id"), "left_semi"
        )
        detector_id = find_busiest_detector(
            stored_df, Selection.of(years=years).releases(source.detector_versions)
        )
    outcomes = sync(
        spark, source, store, detector_id, [] if detector_id is None else years
    )
    return explode_years(outcomes, exact=True).select(
        "doc_id",
        "year",
        _was_written().alias("written"),
        D.record_count(F.col("members")).alias("records"),
        F.transform(D.annotation_names(F.col("members")), J.restore).alias(
            "annotations"
        ),
        J.restore(J.serialize(F.col("members"))).alias("body"),
    )


def sync_resume_after_stop(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run half of the routine sync's batches, then resume with a new sync instance to complete it.

    Returns each updated document with the ``attempt`` that completed it.
    """
    out_dir = output_folder(spark, out_dir, "sync")

    def create_sync() -> ResumableSync:
        source = SourceTables.read(spark, data_dir)
        store = seeded_store(spark, data_dir, out_dir)
        return ResumableSync(source, store, "routine", Selection.of(years=FIRST_YEAR))

    interrupted = create_sync()
    interrupted.run(max_batches=interrupted.batches // 2)
    resumed = create_sync()
    resumed.run()
    return with_outline(resumed.outcomes()).select(
        "doc_id", "status", "years", "records", "annotations", "attempt"
    )


def sync_changed_years(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run an incremental sync that rewrites and returns only the detector-years affected by the feed."""
    source = SourceTables.read(spark, data_dir)
    feed = read_table(spark, data_dir, "release_feed")
    outcomes = sync_feed(source, feed, seeded_store(spark, data_dir, out_dir))
    return _explode_year_changes(outcomes).select(
        "doc_id",
        "year",
        "status",
        "records",
        "release_dates",
        D.annotation_count(F.col("members")).alias("annotations"),
    )


def append_versioned_releases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the feed's releases to the store as reported, preserving records from earlier releases.

    Returns one row per incoming detector-year with the number of records ``added``, the numbers of existing
    records ``kept``, ``trimmed`` (superseded date removed) and ``dropped``, and the ``properties`` as written.
    """
    feed = read_table(spark, data_dir, "release_feed")
    outcomes = seeded_store(spark, data_dir, out_dir).append(
        appending.build_feed_updates(feed), among=document_ids(feed)
    )
    is_accepted = F.col("status") != "rejected"

    def summarize_change(change: Column) -> Column:
        year = D.year_key(change["year"])
        return F.struct(
            change["year"].alias("year"),
            "status",
            change["records"].alias("added"),
            *[
                F.when(is_accepted, F.col("fates")[year][outcome])
                .cast("bigint")
                .alias(outcome)
                for outcome in appending.RECORD_OUTCOMES
            ],
            J.restore(J.serialize(F.col("written")[year][D.PROPERTIES])).alias(
                D.PROPERTIES
            ),
        )

    written_years = F.when(
        is_accepted,
        D.parse_year_objects(
            F.col("doc"), f"struct<{D.PROPERTIES}:variant>", exact=True
        ),
    )
    return outcomes.withColumn("written", written_years).select(
        "doc_id", F.inline(F.transform("changes", summarize_change))
    )


def sync_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which years a full sync would add, rewrite or leave untouched, without writing anything."""
    updates = extract_updates(SourceTables.read(spark, data_dir))
    return reconcile.preview_sync(updates, read_table(spark, data_dir, "stored_docs"))


def backfill_legacy_years(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the archived years into the store and quarantine rows without a valid year."""
    out_dir = output_folder(spark, out_dir, "backfill")
    valid_df, invalid_df = legacy.split_by_year_validity(
        read_table(spark, data_dir, "legacy_rows")
    )
    publish_table(invalid_df, f"{out_dir}/undated_rows")
    outcomes = seeded_store(spark, data_dir, out_dir).merge(
        legacy.build_archive_updates(valid_df)
    )
    return with_outline(outcomes).select(
        "doc_id",
        "status",
        array_sum(F.col("changes.records")).alias("new_records"),
        array_sum(F.col("changes.release_dates")).alias("new_dates"),
        "years",
        "annotations",
        "doc",
    )


def put_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply other jobs' whole-document writes to the store, and return the outcome of each."""
    out_dir = output_folder(spark, out_dir, "puts")
    store = seeded_store(spark, data_dir, out_dir)
    outcomes = store.put(
        read_table(spark, data_dir, "doc_puts"), quarantine=f"{out_dir}/refused_puts"
    )
    return outcomes.select("put_id", "doc_id", "status", "accepted_put")


def _explode_year_changes(outcomes: DataFrame) -> DataFrame:
    """Return one row per change with that year's ``members`` from the written document (null if rejected)."""
    written_years = F.when(
        F.col("status") != "rejected",
        D.parse_year_objects(F.col("doc"), D.YEAR_SIZES_SCHEMA),
    )
    changes = F.transform(
        "changes",
        lambda change: change.withField(
            "members", F.col("written")[D.year_key(change["year"])]
        ),
    )
    return outcomes.withColumn("written", written_years).select(
        "doc_id", "status", F.inline(changes)
    )


def _was_written() -> Column:
    """Return whether the document's last merge wrote the properties of this row's year."""
    is_incoming = F.coalesce(
        F.array_contains("changes.year", F.col("year")), F.lit(False)
    )
    return is_incoming & (F.col("status") != "rejected")
