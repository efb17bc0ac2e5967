"""Check that every job expressible in SQL matches its DuckDB reference query on the same tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from loopledger.plans import (
    exports,
    exports_sql,
    history,
    history_sql,
    network,
    network_sql,
    quality,
    quality_sql,
    service,
    service_sql,
    stages,
    stages_sql,
    store,
    store_sql,
    streams,
    streams_sql,
)
from tests.support import assert_rows_equal, collect_rows, run_sql

REFERENCE_QUERIES = {
    history.yearly_history: history_sql.YEARLY_HISTORY,
    history.complete_history: history_sql.COMPLETE_HISTORY,
    history.audit_counts: history_sql.AUDIT_COUNTS,
    history.fully_versioned_history: history_sql.FULLY_VERSIONED_HISTORY,
    history.configuration_periods: history_sql.CONFIGURATION_PERIODS,
    history.upsert_releases: history_sql.RELEASE_UPSERTS,
    history.register_new_detectors: quality_sql.NEW_DETECTORS,
    exports.snapshot_source_tables: exports_sql.SOURCE_MANIFEST,
    store.read_document_range: store_sql.DOCUMENT_RANGE,
    service.active_detectors: service_sql.ACTIVE_DETECTORS,
    service.publish_active_view: service_sql.ACTIVE_BEFORE_AND_AFTER_LOAD,
    service.service_spans: service_sql.SERVICE_SPANS,
    service.district_release_log: service_sql.DISTRICT_RELEASE_LOG,
    service.reporting_gaps: service_sql.REPORTING_GAPS,
    service.year_end_inventory: service_sql.YEAR_END_INVENTORY,
    service.replacement_lineage: service_sql.REPLACEMENT_LINEAGE,
    network.lane_miles_rollup: network_sql.LANE_MILES_ROLLUP,
    network.corridor_neighbors: network_sql.CORRIDOR_NEIGHBORS,
    network.corridor_coverage: network_sql.CORRIDOR_COVERAGE,
    network.ramp_to_mainline: network_sql.RAMP_TO_MAINLINE,
    quality.source_integrity_report: quality_sql.SOURCE_INTEGRITY_REPORT,
    quality.hidden_lookups: quality_sql.HIDDEN_LOOKUPS,
    quality.clean_postmiles: quality_sql.CLEAN_POSTMILES,
    quality.coordinate_mismatches: quality_sql.COORDINATE_MISMATCHES,
    quality.suggest_point_links: quality_sql.POINT_LINK_SUGGESTIONS,
    quality.duplicate_detector_candidates: quality_sql.DUPLICATE_CANDIDATES,
    streams.stream_yearly_history: streams_sql.YEARLY_CONFIGURATIONS,
    streams.stream_service_status: streams_sql.SERVICE_STATUS,
    streams.stream_ingest_releases: streams_sql.INGESTED_LINES,
    streams.stream_current_attributes: streams_sql.CURRENT_ATTRIBUTES,
    streams.stream_daily_arrivals: streams_sql.DAILY_ARRIVALS,
    streams.stream_release_deliveries: streams_sql.RELEASE_DELIVERIES,
    streams.stream_racing_puts: streams_sql.RACING_PUTS,
    stages.source_manifest: exports_sql.SOURCE_MANIFEST,
    stages.releases_since: stages_sql.RELEASES_SINCE,
    stages.releases_in_years: stages_sql.RELEASES_IN_YEARS,
    stages.releases_with_year: stages_sql.RELEASES_WITH_YEAR,
    stages.detectors_with_releases: stages_sql.DETECTORS_WITH_RELEASES,
    stages.detectors_with_links: stages_sql.DETECTORS_WITH_LINKS,
    stages.links_with_point_keys: stages_sql.LINKS_WITH_POINT_KEYS,
    stages.links_with_geometry: stages_sql.LINKS_WITH_GEOMETRY,
    stages.links_with_types: stages_sql.LINKS_WITH_TYPES,
    stages.links_with_districts: stages_sql.LINKS_WITH_DISTRICTS,
    stages.links_with_freeways: stages_sql.LINKS_WITH_FREEWAYS,
    stages.sorted_release_dates: stages_sql.SORTED_RELEASE_DATES,
    stages.configurations: stages_sql.CONFIGURATIONS,
    stages.configurations_with_date_texts: stages_sql.CONFIGURATIONS_WITH_DATE_TEXTS,
    stages.points_as_geojson: stages_sql.POINTS_AS_GEOJSON,
    stages.unordered_history: history_sql.YEARLY_HISTORY,
    stages.busiest_detector_history: stages_sql.BUSIEST_DETECTOR_HISTORY,
    stages.busiest_detector_recent_history: stages_sql.BUSIEST_DETECTOR_RECENT_HISTORY,
    stages.releases_with_districts: stages_sql.RELEASES_WITH_DISTRICTS,
    stages.district_spans: service_sql.DISTRICT_SPANS,
    stages.district_updates: stages_sql.DISTRICT_UPDATES,
    stages.spans_with_endpoints: stages_sql.SPANS_WITH_ENDPOINTS,
    stages.spans_with_updates: service_sql.SPANS_WITH_UPDATES,
    stages.spans_in_service: service_sql.SPANS_IN_SERVICE,
    stages.located_spans_in_service: service_sql.LOCATED_SPANS_IN_SERVICE,
    stages.active_per_district: stages_sql.ACTIVE_PER_DISTRICT,
    stages.years_per_document: stages_sql.YEARS_PER_DOCUMENT,
    stages.documents_to_update: stages_sql.DOCUMENTS_TO_UPDATE,
    stages.archived_dates: stages_sql.ARCHIVED_DATES,
}


@pytest.fixture(scope="module")
def results(spark, data_dir):
    """Return a future for each job's rows. Jobs mostly wait on tables this small, so they run concurrently."""

    def run_job(job):
        return collect_rows(job(spark.newSession(), data_dir))

    with ThreadPoolExecutor(6) as pool:
        return {job: pool.submit(run_job, job) for job in REFERENCE_QUERIES}


@pytest.mark.parametrize("job", REFERENCE_QUERIES, ids=lambda job: job.__name__)
def test_job_matches_sql(results, data_dir, job):
    assert_rows_equal(
        results[job].result(),
        run_sql(data_dir, REFERENCE_QUERIES[job]),
        json_columns=["geojson"],
    )


@pytest.mark.parametrize(
    "job",
    [
        network.corridor_neighbors,
        network.corridor_coverage,
        network.ramp_to_mainline,
        service.active_detectors,
    ],
    ids=lambda job: job.__name__,
)
def test_job_matches_sql_when_groups_span_partitions(spark, awkward, as_if_large, job):
    assert_rows_equal(job(spark, awkward), run_sql(awkward, REFERENCE_QUERIES[job]))
