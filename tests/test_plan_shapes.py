"""Tests for the physical plan properties that determine job performance at scale."""

import re

import pytest

from loopledger.operators.nesting import extract_updates
from loopledger.operators.reconcile import verify_sync
from loopledger.plans import history, network, service, stages, store, syncs
from loopledger.session import estimate_partition_count
from loopledger.sources.keyed_table import KeyedTable
from loopledger.sources.tables import SourceTables, read_table
from loopledger.sync import ResumableSync, sync
from loopledger.workspace import materialize
from tests.support import get_physical_plan


@pytest.fixture(autouse=True)
def whole_plans(configure, as_if_large):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    )


def get_shuffled_columns(df):
    """Return the names of all columns that pass through any shuffle."""
    column_names = set()
    nodes = [df._jdf.queryExecution().executedPlan().initialPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            column_names.update(node.schema().fieldNames())
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return column_names


def get_scanned_partitions(df):
    return set(re.findall(r"/part=(\w+)/", " ".join(df.inputFiles())))


def test_selection_filters_are_pushed_down_to_every_scan(spark, awkward):
    plan = get_physical_plan(
        history.yearly_history(spark, awkward, detector_id=7, years=[2012, 2014])
    )
    assert (
        "GreaterThanOrEqual(version,2012-01-01), LessThan(version,2015-01-01)" in plan
    )
    assert len(re.findall(r"EqualTo\((?:vds_)?id,7\)", plan)) == 6


def test_single_detector_sync_reads_only_its_document(
    spark, awkward, out_dir, monkeypatch
):
    target = syncs.seeded_store(spark, awkward, out_dir)
    monkeypatch.setattr(target.table, "upsert", lambda df, **_: df)
    merged_df = sync(spark, awkward, target, detector_id=7)
    assert "EqualTo(doc_id,7)" in get_physical_plan(merged_df)
    assert len(get_scanned_partitions(merged_df)) == 1


def test_store_read_remains_plain_scan_after_repeated_syncs(spark, awkward, out_dir):
    target = syncs.seeded_store(spark, awkward, out_dir)
    for year in range(2012, 2017):
        sync(spark, awkward, target, years=[year])
    assert not re.search("Window|Join|Exchange|Union", get_physical_plan(target.read()))
    assert len(target.read().inputFiles()) <= 2 * target.version().buckets


def test_resumable_sync_batches_read_disjoint_buckets(
    spark, awkward, out_dir, monkeypatch
):
    target = syncs.seeded_store(spark, awkward, out_dir)
    scanned_partitions = []
    monkeypatch.setattr(
        target.table,
        "upsert",
        lambda df, **_: scanned_partitions.extend(get_scanned_partitions(df)),
    )
    ResumableSync(SourceTables.read(spark, awkward), target, "nightly", batches=3).run()
    assert len(scanned_partitions) == len(set(scanned_partitions)) > 3


def test_verification_parses_each_side_once_and_shuffles_no_json(spark, awkward):
    stored_df = read_table(spark, awkward, "stored_docs")
    after_df = read_table(spark, awkward, "doc_puts")
    verified_df = verify_sync(
        extract_updates(SourceTables.read(spark, awkward)), stored_df, after_df
    )
    assert (
        verified_df._jdf.queryExecution().optimizedPlan().toString().count("parseJson(")
        == 3
    )
    assert "get_json_object" not in get_physical_plan(verified_df)
    assert not get_shuffled_columns(verified_df) & {"doc", "years"}


def test_stored_documents_are_reduced_before_join_with_puts(spark, awkward):
    assert "held" in get_shuffled_columns(store.put_data_loss(spark, awkward))


def test_documents_to_update_scans_three_tables(spark, awkward):
    assert (
        get_physical_plan(stages.documents_to_update(spark, awkward)).count("FileScan")
        == 3
    )


def test_active_detectors_scans_release_table_once(spark, awkward, monkeypatch):
    plans = []

    def materialize_spy(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr("loopledger.operators.service.materialize", materialize_spy)
    plans.append(get_physical_plan(service.active_detectors(spark, awkward)))
    assert "".join(plans).count("detector_versions.parquet") == 1


def test_partition_count_scales_with_input_size(spark, samples):
    releases_df = read_table(spark, str(samples / "sf0.1"), "detector_versions")
    size_bytes = (samples / "sf0.1" / "detector_versions.parquet").stat().st_size
    assert estimate_partition_count(releases_df.distinct(), size_bytes // 1000) == 1024


@pytest.mark.parametrize(
    "job", [stages.merged_documents, syncs.sync_dry_run], ids=lambda job: job.__name__
)
def test_generated_json_is_never_shuffled(spark, awkward, job):
    shuffled_columns = get_shuffled_columns(job(spark, awkward))
    assert "version" in shuffled_columns
    assert not shuffled_columns & {"record", "properties", "years", "versions", "buf"}


@pytest.mark.parametrize(
    "job",
    [
        stages.merged_documents,
        store.flatten_documents,
        store.imputation_progress,
        store.stale_field_report,
        store.recover_lost_releases,
        syncs.sync_dry_run,
    ],
    ids=lambda job: job.__name__,
)
def test_stored_documents_are_parsed_once_without_python_udfs(spark, awkward, job):
    plan = get_physical_plan(job(spark, awkward))
    assert len(re.findall(r"concat\(\[, (?:CASE WHEN \(*RLIKE\()?doc,", plan)) == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    "job",
    [
        history.yearly_history,
        history.audit_counts,
        history.configuration_periods,
        service.district_release_log,
    ],
    ids=lambda job: job.__name__,
)
def test_release_table_is_scanned_once(spark, awkward, job):
    assert (
        get_physical_plan(job(spark, awkward)).count("detector_versions.parquet") == 1
    )


@pytest.mark.parametrize(
    "job",
    [network.corridor_neighbors, network.corridor_coverage, network.ramp_to_mainline],
    ids=lambda job: job.__name__,
)
def test_no_window_sorts_entire_corridor(spark, awkward, job):
    windows = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe",
        get_physical_plan(job(spark, awkward)),
    )
    assert windows and all("block" in window for window in windows)


def test_upsert_shuffles_unchanged_rows_once(spark, out_dir, monkeypatch):
    schema, plans = "key int, value string", []
    table = KeyedTable(spark, out_dir, schema, ["key"])
    writer_cls = type(spark.range(1).write)
    table.replace(
        spark.createDataFrame([(key, "old") for key in (None, *range(40))], schema)
    )
    write_parquet = writer_cls.parquet
    monkeypatch.setattr(
        writer_cls,
        "parquet",
        lambda self, *args: plans.append(get_physical_plan(self._df))
        or write_parquet(self, *args),
    )
    table.upsert(
        spark.createDataFrame([(key, "new") for key in (None, *range(30, 50))], schema)
    )
    assert [plan.count("Exchange") for plan in plans] == [1, 1]
    assert dict(table.read().groupBy("value").count().collect()) == {
        "old": 30,
        "new": 21,
    }
