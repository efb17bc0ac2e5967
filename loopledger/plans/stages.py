"""Intermediate stages of the history, active detector and sync pipelines, each exposed as a DataFrame.

Use them to trace an unexpected result back to the stage that dropped or duplicated a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopledger.functions import json_values as J
from loopledger.functions.dates import extract_date_strings, expand_date_counts
from loopledger.functions.documents import parse_document
from loopledger.functions.geo import geojson_point, normalize_coordinates, parse_geojson
from loopledger.operators import contents, history, nesting, service
from loopledger.operators.integrity import column_manifest
from loopledger.operators.merge import merge_documents
from loopledger.operators.selection import Selection, Years, find_busiest_detector
from loopledger.operators.skew import expand_row_copies, count_row_copies
from loopledger.plans.service import active_detectors
from loopledger.plans.syncs import FIRST_YEAR, seeded_store
from loopledger.sources.tables import SourceTables, read_table
from loopledger.sync import sync
from loopledger.workspace import output_folder

# Build the yearly history from the source tables.


def source_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null and distinct counts for each source column. ``data_dir`` is a directory or a JDBC URL."""
    return column_manifest(SourceTables.read(spark, data_dir).by_name())


def releases_since(
    spark: SparkSession, data_dir: str, years: Years = FIRST_YEAR
) -> DataFrame:
    """Return the release rows from the given start year onward."""
    return Selection.of(years=years).releases(
        read_table(spark, data_dir, "detector_versions")
    )


def releases_in_years(
    spark: SparkSession, data_dir: str, years: Years = (2012, 2014)
) -> DataFrame:
    """Return the release rows for the given list of years."""
    return Selection.of(years=years).releases(
        read_table(spark, data_dir, "detector_versions")
    )


def releases_with_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all release rows with a ``year`` column derived from the release date."""
    return read_table(spark, data_dir, "detector_versions").withColumn(
        "year", F.year("version")
    )


def detectors_with_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join detectors to their release rows; release columns are null where there is no match."""
    source = SourceTables.read(spark, data_dir)
    detector_releases = source.detectors.join(
        count_row_copies(source.detector_versions), "id", "left"
    )
    return expand_row_copies(detector_releases.fillna({"copies": 1}))


def detectors_with_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join detectors to their point links; rows with a null ``vds_id`` will not match any lookup table."""
    source = SourceTables.read(spark, data_dir)
    return source.detectors.join(
        source.point_links, F.col("id") == F.col("vds_id"), "left"
    )


def links_with_point_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point link with the ``gid`` of the referenced point, or null if that point does not exist."""
    return links_with_geometry(spark, data_dir).select("vds_id", "gid")


def links_with_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point link with the coordinates of the referenced point."""
    source = SourceTables.read(spark, data_dir)
    return history.join_point(source.point_links, source.geo_points)


def links_with_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join distinct point links to detector types; ``copies`` is each pair's join fan-out per release date."""
    return _join_links_to_lookup(spark, data_dir, "detector_types")


def links_with_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join distinct point links to districts; ``copies`` is each pair's join fan-out per release date."""
    return _join_links_to_lookup(spark, data_dir, "detector_districts")


def links_with_freeways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join distinct point links to freeways; ``copies`` is each pair's join fan-out per release date."""
    return _join_links_to_lookup(spark, data_dir, "detector_freeways")


def configurations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history grouped by its 14 key columns, with one date in ``versions`` per joined row."""
    groups = history.build_enriched_configurations(SourceTables.read(spark, data_dir))
    versions = F.coalesce(
        expand_date_counts(F.col("dates"), F.col("copies")), F.array()
    )
    return groups.select(
        *history.GROUP_KEY, versions.cast("array<date>").alias("versions")
    )


def sorted_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's release dates in ascending order, including duplicates, plus the first and last date."""
    return configurations(spark, data_dir).withColumns(
        {
            "first_version": F.get("versions", 0),
            "last_version": F.try_element_at("versions", F.lit(-1)),
        }
    )


def configurations_with_date_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return release dates per id, year, lanes and length, formatted as in documents and including duplicates."""
    versions = expand_date_counts(F.col("dates"), F.lit(1))
    groups = history.group_configurations(
        count_row_copies(read_table(spark, data_dir, "detector_versions"))
    )
    return groups.withColumn("versions", versions).drop("dates")


def points_as_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each map point as a GeoJSON string."""
    x, y = F.col("x"), F.col("y")
    points = read_table(spark, data_dir, "geo_points").withColumns(
        normalize_coordinates(x, y)
    )
    return points.withColumn("geojson", J.serialize(geojson_point(x, y)))


def unordered_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly history without the final sort."""
    history_df = history.project_history(
        history.build_enriched_configurations(SourceTables.read(spark, data_dir))
    )
    return history_df.withColumn("geojson", J.serialize(F.col("geojson")))


def busiest_detector_history(
    spark: SparkSession, data_dir: str, years: Years = None
) -> DataFrame:
    """Return the history of the detector with the most release rows, whose document is likely the largest."""
    source = SourceTables.read(spark, data_dir)
    detector_id = find_busiest_detector(
        source.detectors, Selection.of(years=years).releases(source.detector_versions)
    )
    return history.yearly_history(
        source, Selection.of(detector_id, [] if detector_id is None else years)
    )


def busiest_detector_recent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``busiest_detector_history`` for the years covered by a routine sync."""
    return busiest_detector_history(spark, data_dir, FIRST_YEAR)


# Derive the active detectors from the releases.


def releases_with_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each release row to every district its detector belongs to."""
    members = service.district_members(
        read_table(spark, data_dir, "detector_districts")
    )
    return expand_row_copies(
        count_row_copies(read_table(spark, data_dir, "detector_versions")).join(
            members, "id"
        )
    )


def district_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last release date per id and district."""
    return service.district_spans(
        read_table(spark, data_dir, "detector_versions"),
        read_table(spark, data_dir, "detector_districts"),
    )


def district_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest release date for each district."""
    return (
        district_spans(spark, data_dir)
        .groupBy("district")
        .agg(F.max("latest").alias("latest_update"))
    )


def spans_with_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each span with the lane count and segment length at its first and last release."""
    tables = [
        read_table(spark, data_dir, name)
        for name in ("detector_versions", "detector_districts")
    ]
    return service.pair_endpoint_rows(service.spans_with_endpoint_rows(*tables))


def spans_with_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each span with its district's latest release date."""
    return service.with_latest_update(district_spans(spark, data_dir))


def spans_in_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans that include their district's latest release."""
    return service.get_active_spans(SourceTables.read(spark, data_dir))


def located_spans_in_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the active spans with detector, point, type and freeway attributes."""
    source = SourceTables.read(spark, data_dir)
    return service.join_detector_locations(service.get_active_spans(source), source)


def active_per_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the temporary view of active detectors and count them per district with SQL."""
    active_detectors(spark, data_dir)
    return spark.sql(
        "SELECT district, latest_update, count(DISTINCT id) AS detectors, count(*) AS rows "
        "FROM active_detectors GROUP BY district, latest_update"
    )


# Sync the history to the document store.


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each history row as the JSON record to be stored in its document."""
    source = SourceTables.read(spark, data_dir)
    enriched_detectors = history.enrich_detectors(source)
    releases = count_row_copies(source.detector_versions)
    return nesting.serialize_records(
        nesting.build_partitioned_history(enriched_detectors, releases)
    )


def properties_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the records into one JSON array per detector and year."""
    return nesting.nest_properties(records(spark, data_dir))


def years_per_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each update's ``years`` and a parallel ``records`` array of record counts."""
    updates = nesting.nest_years(properties_per_year(spark, data_dir))
    return updates.withColumns(
        {"years": F.map_keys("years"), "records": F.map_values("years")["records"]}
    )


def update_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the updates of a routine sync as JSON documents."""
    return nesting.render_documents(_get_routine_sync_updates(spark, data_dir))


def update_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each update of a routine sync to a batch of at most 500, without sending it."""
    return nesting.assign_batches(_get_routine_sync_ids(spark, data_dir))


def documents_to_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored documents for which a routine sync has an update."""
    return contents.lookup_documents(
        read_table(spark, data_dir, "stored_docs"),
        _get_routine_sync_ids(spark, data_dir),
    )


def document_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the stored documents into one row per top-level member, with its JSON type and value."""
    members = F.explode(parse_document(F.col("doc"), exact=True)).alias(
        "member", "content"
    )
    return (
        read_table(spark, data_dir, "stored_docs")
        .select("doc_id", members)
        .select(
            "doc_id",
            J.restore(F.col("member")).alias("member"),
            J.kind(F.col("content")).alias("json_type"),
            J.restore(J.serialize(F.col("content"))).alias("value"),
        )
    )


def merged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged documents that a routine sync would write (dry run)."""
    stored_docs = read_table(spark, data_dir, "stored_docs")
    return merge_documents(
        stored_docs, _get_routine_sync_updates(spark, data_dir)
    ).drop("changes")


def sync_statuses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the routine sync and return only the document id and status of each update."""
    outcomes = sync(
        spark, data_dir, seeded_store(spark, data_dir, out_dir), years=FIRST_YEAR
    )
    return outcomes.select("doc_id", "status")


def store_after_puts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the pending full-document writes and return the resulting store contents."""
    out_dir = output_folder(spark, out_dir, "puts")
    store = seeded_store(spark, data_dir, out_dir)
    store.put(
        read_table(spark, data_dir, "doc_puts"), quarantine=f"{out_dir}/refused_puts"
    )
    return store.read()


# Parse the archived rows into typed values.


def archived_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived release list with the ``dates`` extracted from it."""
    archive = read_table(spark, data_dir, "legacy_rows")
    return archive.select(
        "id", "year", "versions", extract_date_strings(F.col("versions")).alias("dates")
    )


def archived_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived GeoJSON string with its parsed fields."""
    archive = read_table(spark, data_dir, "legacy_rows")
    return archive.withColumn("found", parse_geojson(F.col("geojson"))).select(
        "id", "year", "geojson", "found.*"
    )


def _join_links_to_lookup(spark: SparkSession, data_dir: str, lookup: str) -> DataFrame:
    links = count_row_copies(read_table(spark, data_dir, "point_links"))
    return history.join_lookup(links, read_table(spark, data_dir, lookup))


def _get_routine_sync_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return nesting.updated_ids(
        SourceTables.read(spark, data_dir), Selection.of(years=FIRST_YEAR)
    )


def _get_routine_sync_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return nesting.extract_updates(
        SourceTables.read(spark, data_dir), Selection.of(years=FIRST_YEAR)
    )
