"""Sync guarantees: it preserves other writers' data, is idempotent, and recovers from interruptions and failures.

All documents here, including the truncated ones, are synthetic test data.
"""

import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from loopledger.operators import reconcile
from loopledger.operators.nesting import (
    assign_batches,
    extract_updates,
    render_documents,
    updates_from_documents,
)
from loopledger.plans.exports import build_documents
from loopledger.plans.syncs import seeded_store, sync_changed_years
from loopledger.sources.document_files import read_document_files
from loopledger.sources.document_store import DocumentStore
from loopledger.sources.schemas import SCHEMAS
from loopledger.sources.tables import SourceTables
from loopledger.sync import ResumableSync, sync
from tests.support import (
    assert_rows_equal,
    parse_json,
    collect_rows,
    collect_sorted_tuples,
)

RELEASES = [
    (1, "2014-06-01", 2, 0.7),
    (1, "2014-03-01", 3),
    (1, "2014-01-01", 2, 0.7),
    (1, "2015-01-01", 2),
]


def write_single_detector_tables(tables, *stored_docs):
    detector = (1, 'The "old" span', "R1", float("nan"), 33.5, None)
    return tables(
        detectors=[detector], detector_versions=RELEASES, stored_docs=stored_docs
    )


def list_files(path):
    return {file for file in Path(path).rglob("*") if file.is_file()}


def test_record_includes_all_fields_and_serializes_decimals_as_strings(spark, tables):
    source = SourceTables.read(spark, write_single_detector_tables(tables))
    document = json.loads(render_documents(extract_updates(source)).first().doc)
    first_record, second_record = document["2014"]["properties"]
    assert list(document) == ["_id", "2014", "2015"]
    assert second_record["versions"] == ["2014-03-01"]
    assert first_record == {
        "name": 'The "old" span',
        "cal_pm": "R1",
        "abs_pm": None,
        "latitude_4269": "33.500000",
        "longitude_4269": None,
        "lanes": 2,
        "segment_length": "0.700",
        "freeway": None,
        "direction": None,
        "vdstype": None,
        "district": None,
        "versions": ["2014-01-01", "2014-06-01"],
        "geojson": None,
    }


def test_merge_replaces_only_properties(spark, tables, out_dir):
    text = """{"_id": "1", "_rev": "3-a", "notes": [null, {}, 1e400, "2e5", -1.2345678901234567890E-5 ],
        "vast": 123456789012345678901234567890123456789012345, "2009": {"properties": [{"name": "old"}]},
        "2014": {"properties": [1, 2, 3], "flag": "1", "count": 1, "long": 90.628000000000000114}, "2015": null}"""
    data_dir = write_single_detector_tables(tables, ("1", "3-a", text))
    outcome = sync(spark, data_dir, seeded_store(spark, data_dir, out_dir)).first()
    before = parse_json(text)
    after = parse_json(outcome.doc)
    assert (outcome.status, outcome.rev) == ("merged", "3-a")
    assert [(change.year, change.action) for change in outcome.changes] == [
        (2014, "replaced"),
        (2015, "new_year"),
    ]
    assert len(after["2014"].pop("properties")) == 2
    assert len(after.pop("2015")["properties"]) == 1
    del before["2014"]["properties"], before["2015"]
    assert after == before


@pytest.mark.parametrize(
    "text",
    [
        '{"2015": "withdrawn"}',
        '{"2015": 1e5}',
        '{"_id": "1", "20',
        "[{}]",
        '{"n": 01e5}',
        "{1e5: 1}",
    ],
)
def test_unmergeable_document_is_rejected_and_left_unchanged(
    spark, tables, out_dir, text
):
    data_dir = write_single_detector_tables(tables, ("1", "3-a", text))
    store = seeded_store(spark, data_dir, out_dir)
    assert collect_sorted_tuples(sync(spark, data_dir, store), "status") == [
        ("rejected",)
    ]
    assert collect_sorted_tuples(store.read()) == [("1", "3-a", text)]


def test_sync_is_idempotent(spark, awkward, out_dir):
    store = seeded_store(spark, awkward, out_dir)
    sync(spark, awkward, store)
    first_run_rows = collect_sorted_tuples(store.read())
    sync(spark, awkward, store)
    assert collect_sorted_tuples(store.read()) == first_run_rows


def test_merging_exported_documents_matches_sync_from_tables(spark, awkward, tmp_path):
    direct_store, indirect_store = (
        seeded_store(spark, awkward, str(tmp_path / name))
        for name in ("direct", "indirect")
    )
    expected = collect_rows(sync(spark, awkward, direct_store))
    build_documents(spark, awkward, str(tmp_path / "files"))
    outcomes = indirect_store.merge(
        updates_from_documents(read_document_files(spark, str(tmp_path / "files")))
    )
    assert_rows_equal(outcomes, expected, ["doc", "changes"])


def test_updates_include_only_years_with_properties_array(spark):
    doc_texts = [
        '{"2014": {"properties": []}, "2015": {"properties": "[]"}, "2016": {}}',
        '{"2014": null}',
        '{"20',
    ]
    documents = spark.createDataFrame(
        [(str(n), "", text) for n, text in enumerate(doc_texts)], SCHEMAS["stored_docs"]
    )
    assert collect_sorted_tuples(updates_from_documents(documents)) == [
        ("0", {"2014": ("[]", 0, 0)})
    ]


def test_documents_do_not_depend_on_partitioning(
    spark, awkward, as_if_large, configure
):
    def collect_documents(num_partitions):
        configure({"spark.sql.shuffle.partitions": num_partitions})
        return collect_sorted_tuples(
            render_documents(extract_updates(SourceTables.read(spark, awkward))), "doc"
        )

    assert collect_documents("1") == collect_documents("7")


def test_single_detector_sync_leaves_other_documents_unchanged(spark, awkward, out_dir):
    store = seeded_store(spark, awkward, out_dir)
    rows_before = collect_sorted_tuples(store.read().filter("doc_id != '0'"))
    assert collect_sorted_tuples(
        sync(spark, awkward, store, detector_id="0"), "doc_id"
    ) == [("0",)]
    assert collect_sorted_tuples(store.read().filter("doc_id != '0'")) == rows_before


@pytest.mark.parametrize(
    "selection", [{"years": []}, {"years": 2030}, {"detector_id": 777}]
)
def test_empty_selection_writes_nothing(spark, awkward, out_dir, selection):
    store = seeded_store(spark, awkward, out_dir)
    files_before = list_files(out_dir)
    assert sync(spark, awkward, store, **selection).isEmpty()
    assert list_files(out_dir) == files_before


def test_empty_feed_writes_nothing(spark, tables, out_dir):
    data_dir = write_single_detector_tables(tables)
    seeded_store(spark, data_dir, out_dir)
    files_before = list_files(out_dir)
    assert sync_changed_years(spark, data_dir, out_dir).isEmpty()
    assert list_files(out_dir) == files_before


@pytest.mark.parametrize(
    ("source", "store", "role"),
    [("", "somewhere", "source"), ("somewhere", None, "store")],
)
def test_sync_fails_fast_without_source_or_store(source, store, role):
    with pytest.raises(ValueError, match=f"the {role} is not named"):
        sync(None, source, store)


def test_failed_merge_leaves_previous_store_version_readable(spark, awkward, out_dir):
    store = seeded_store(spark, awkward, out_dir)
    sync(spark, awkward, store, years=[2012])
    rows_before = collect_sorted_tuples(store.read())
    failing_expr = F.when(F.col("doc_id") == "0", F.raise_error("disk full")).otherwise(
        F.col("years")
    )
    with pytest.raises(Exception, match="disk full"):
        store.merge(
            extract_updates(SourceTables.read(spark, awkward)).withColumn(
                "years", failing_expr
            )
        )
    assert collect_sorted_tuples(DocumentStore(spark, store.path).read()) == rows_before


def test_sync_resumes_unfinished_batches_after_crash(
    spark, awkward, tmp_path, monkeypatch
):
    source = SourceTables.read(spark, awkward)
    reference_store, store = (
        seeded_store(spark, awkward, str(tmp_path / name)) for name in ("one", "other")
    )
    expected = collect_sorted_tuples(
        sync(spark, source, reference_store), "doc_id", "status"
    )
    job = ResumableSync(source, store, "nightly", batches=3)
    assert not job.run(max_batches=1)
    first_attempt_rows = set(collect_sorted_tuples(job.outcomes(), "doc_id", "attempt"))
    assert 0 < len(first_attempt_rows) < len(expected)

    def fail_commit(_):
        raise OSError("lost before the commit")

    with monkeypatch.context() as patched, pytest.raises(OSError, match="lost"):
        patched.setattr(store.table.log, "add", fail_commit)
        job.run()
    assert (
        set(collect_sorted_tuples(job.outcomes(), "doc_id", "attempt"))
        == first_attempt_rows
    )

    # A resumed sync uses the staged extract, even if the source has changed since staging.
    empty_source = replace(source, detector_versions=source.detector_versions.limit(0))
    resumed_job = ResumableSync(
        empty_source, DocumentStore(spark, store.path), "nightly", batches=3
    )
    assert resumed_job.run()
    assert collect_sorted_tuples(resumed_job.outcomes(), "doc_id", "status") == expected
    assert (
        set(
            collect_sorted_tuples(
                resumed_job.outcomes().filter("attempt = 1"), "doc_id", "attempt"
            )
        )
        == first_attempt_rows
    )
    assert collect_sorted_tuples(store.read()) == collect_sorted_tuples(
        reference_store.read()
    )

    files_before_rerun = list_files(store.path)
    assert resumed_job.run()
    assert list_files(store.path) == files_before_rerun


def test_verification_reports_each_mismatch_type(spark, tables):
    releases = [
        (1, f"{year}-0{lanes}-01", lanes)
        for year in range(2014, 2018)
        for lanes in (2, 3)
    ]
    updates = extract_updates(
        SourceTables.read(spark, tables(detectors=[(1,)], detector_versions=releases))
    )
    old_doc = {
        "2008": {"chains": [1, 2]},
        "2009": {"properties": [1, 2], "n": 100},
        "2010": None,
        "2016": {"flag": "1"},
    }
    new_doc = json.loads(render_documents(updates).first().doc)
    new_doc |= {
        "2008": {"chains": [2, 1]},
        "2009": {"n": 1e2, "properties": [2, 1]},
        "2010": {},
    }
    new_doc["2014"]["properties"].reverse()
    del new_doc["2015"]["properties"][0]["name"], new_doc["2017"]
    new_doc["2016"]["flag"] = 1
    before_df, after_df = (
        spark.createDataFrame(
            [("1", "", json.dumps(body)), ("2", "", '{"2008":7}')],
            SCHEMAS["stored_docs"],
        )
        for body in (old_doc, new_doc)
    )
    assert collect_sorted_tuples(
        reconcile.verify_sync(updates, before_df, after_df)
    ) == [
        ("1", 2008, "altered"),
        ("1", 2009, "preserved"),
        ("1", 2010, "altered"),
        ("1", 2014, "synced"),
        ("1", 2015, "wrong_properties"),
        ("1", 2016, "annotations_changed"),
        ("1", 2017, "missing"),
        ("2", 2008, "no_source"),
    ]


@pytest.mark.parametrize(
    ("documents", "fewest"),
    [(0, 0), (1, 1), (500, 1), (501, 2), (1001, 3), (20_000, 40)],
)
def test_batch_size_is_at_most_500_and_batch_count_is_near_minimum(
    spark, documents, fewest
):
    batched_df = assign_batches(
        spark.range(documents).select(F.col("id").cast("string").alias("doc_id"))
    )
    batch_sizes = [
        row["count"] for row in batched_df.groupBy("batch").count().collect()
    ]
    assert sum(batch_sizes) == documents
    assert all(size <= 500 for size in batch_sizes)
    assert fewest <= len(batch_sizes) <= 1.25 * fewest
