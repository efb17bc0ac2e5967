"""Test that streaming results are independent of arrival order, batching, failures and restarts."""

import random
import re
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from loopledger.operators.skew import count_row_copies
from loopledger.plans import streams, streams_sql
from loopledger.plans.syncs import seeded_store
from loopledger.sources.keyed_table import KeyedTable
from loopledger.sources.tables import SourceTables, read_table
from loopledger.streaming.arrivals import read_file_stream
from loopledger.streaming.feed import CurrentAttributes, LineIngest, ServiceStatus
from loopledger.streaming.history import ContinuousSync, YearlyConfigurations
from loopledger.streaming.journal import ReleaseLedger
from loopledger.streaming.monitoring import DailyArrivals, RacingPuts, ReleaseDeliveries
from loopledger.sync import sync
from loopledger.workspace import read_parquet
from tests.support import (
    build_arrow_table,
    assert_rows_equal,
    count_input_rows,
    run_sql,
    read_table_rows,
    collect_sorted_tuples,
)

# Job class -> (static tables, streamed tables, SQL for the expected result).
JOBS = {
    YearlyConfigurations: (
        ["detectors"],
        ["detector_versions"],
        streams_sql.YEARLY_CONFIGURATIONS,
    ),
    ServiceStatus: (
        ["detector_versions", "detector_districts"],
        ["release_feed"],
        streams_sql.SERVICE_STATUS,
    ),
    LineIngest: ([], ["release_feed"], streams_sql.INGESTED_LINES),
    CurrentAttributes: (
        ["detectors"],
        ["release_feed"],
        streams_sql.CURRENT_ATTRIBUTES,
    ),
    DailyArrivals: ([], ["release_feed"], streams_sql.DAILY_ARRIVALS),
    ReleaseDeliveries: ([], ["release_feed"], streams_sql.RELEASE_DELIVERIES),
    RacingPuts: ([], ["doc_puts", "release_feed"], streams_sql.RACING_PUTS),
}


class FileStreamSource:
    """A file stream source for tests. Each delivery writes one file, which becomes one micro-batch."""

    def __init__(self, spark, root, table):
        self.folder, self.table = root / table, table
        self.folder.mkdir()
        self.stream = read_file_stream(
            spark, str(self.folder), table, files_per_batch=1
        )

    def deliver(self, rows):
        staging_path = self.folder / "_draft"
        pq.write_table(build_arrow_table(self.table, rows), staging_path)
        staging_path.rename(self.folder / f"{len(list(self.folder.iterdir()))}.parquet")


def split_into_random_batches(data_dir, table, num_batches):
    rows = read_table_rows(data_dir, table)
    random.Random(8).shuffle(rows)
    return [rows[batch_index::num_batches] for batch_index in range(num_batches)]


def uncommit_last_batch(out_dir):
    """Simulate a crash after the last batch's writes but before its checkpoint commit."""
    for commits_dir in Path(out_dir).glob("progress/*/commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, awkward, tmp_path, out_dir, configure, job
):
    configure(
        {
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    static_tables, streamed_tables, expected_sql = JOBS[job]
    source = SourceTables.read(spark, awkward).by_name()
    file_sources = [
        FileStreamSource(spark, tmp_path, table) for table in streamed_tables
    ]
    for batch_index in range(3):
        for file_source in file_sources:
            file_source.deliver(
                split_into_random_batches(awkward, file_source.table, 3)[batch_index]
            )
        if batch_index == 2:
            uncommit_last_batch(out_dir)
        restarted_job = job(spark, out_dir, *[source[name] for name in static_tables])
        result = restarted_job.catch_up(
            *[file_source.stream for file_source in file_sources]
        )
        assert not result.isEmpty()
    expected = run_sql(awkward, expected_sql)
    assert_rows_equal(result.select(*expected[0]), expected)


def test_continuous_sync_recovers_from_failure_between_writes(
    spark, awkward, tmp_path, out_dir, monkeypatch
):
    source = SourceTables.read(spark, awkward)
    store = seeded_store(spark, awkward, out_dir)
    file_source = FileStreamSource(spark, tmp_path, "detector_versions")
    first_batch, second_batch = split_into_random_batches(awkward, file_source.table, 2)
    file_source.deliver(first_batch)
    ContinuousSync(spark, out_dir, source, store).catch_up(file_source.stream)
    file_source.deliver(second_batch)

    def failing_upsert(*_, **__):
        raise OSError("store unreachable")

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="store unreachable"
    ):
        patched.setattr(store.table, "upsert", failing_upsert)
        ContinuousSync(spark, out_dir, source, store).catch_up(file_source.stream)
    result = ContinuousSync(spark, out_dir, source, store).catch_up(file_source.stream)

    batch_store = seeded_store(spark, awkward, str(tmp_path / "batch"))
    assert collect_sorted_tuples(result, "doc_id", "status") == collect_sorted_tuples(
        sync(spark, source, batch_store), "doc_id", "status"
    )
    assert collect_sorted_tuples(store.read()) == collect_sorted_tuples(
        batch_store.read()
    )


def test_document_rejected_by_later_batch_reverts_to_original_text(
    spark, tables, tmp_path, out_dir
):
    # Synthetic test document.
    original_text = '{"_id": "1",  "2015": "withdrawn"}'
    data_dir = tables(detectors=[(1,)], stored_docs=[("1", "1-a", original_text)])
    job = ContinuousSync(
        spark,
        out_dir,
        SourceTables.read(spark, data_dir),
        seeded_store(spark, data_dir, out_dir),
    )
    file_source = FileStreamSource(spark, tmp_path, "detector_versions")
    outcomes = []
    for day in ("2014-05-01", "2015-05-01", "2016-05-01"):
        file_source.deliver([(1, day)])
        document = job.catch_up(file_source.stream).first()
        outcomes.append((document.status, document.doc == original_text))
    assert outcomes == [("merged", False), ("rejected", True), ("rejected", True)]


@pytest.mark.parametrize("small_batch", [0, 100])
def test_batch_reads_and_writes_its_buckets_once(
    spark, tables, tmp_path, out_dir, monkeypatch, small_batch
):
    monkeypatch.setattr("loopledger.streaming.journal.SMALL_BATCH", small_batch)
    # Synthetic test documents.
    docs_by_id = {"0": '{"2015":  "withdrawn"}'} | {
        str(detector_id): '{"note": 1}' for detector_id in range(1, 30)
    }
    data_dir = tables(
        detectors=[(n,) for n in range(40)],
        stored_docs=[(doc_id, "1-a", doc) for doc_id, doc in docs_by_id.items()],
    )
    store = seeded_store(spark, data_dir, out_dir)
    job = ContinuousSync(spark, out_dir, SourceTables.read(spark, data_dir), store)
    file_source = FileStreamSource(spark, tmp_path, "detector_versions")
    versions_read = []
    original_read = store.table.read_with_commits
    file_source.deliver([(detector_id, "2014-05-01") for detector_id in range(20)])
    job.catch_up(file_source.stream)
    file_source.deliver(
        [(detector_id, "2015-05-01") for detector_id in (0, *range(30, 40))]
    )
    with monkeypatch.context() as patched:
        patched.setattr(
            store.table,
            "read_with_commits",
            lambda at, parts: versions_read.append(at.number)
            or original_read(at, parts),
        )
        job.start(file_source.stream)[0].awaitTermination()
    assert (versions_read, store.version().number) == ([2, 1], 3)
    assert collect_sorted_tuples(job.read().groupBy("status").count()) == [
        ("inserted", 10),
        ("merged", 19),
        ("rejected", 1),
    ]
    assert collect_sorted_tuples(
        store.table.read_with_commits().groupBy("commit").count()
    ) == [(1, 10), (2, 19), (3, 11)]
    assert collect_sorted_tuples(
        store.read().filter("doc_id in ('0', '25')"), "doc"
    ) == [(docs_by_id["0"],), (docs_by_id["25"],)]
    assert not list(Path(out_dir).glob("store/*/part=pending"))


def test_large_batch_is_rescanned_only_for_buckets_and_years(
    spark, tables, tmp_path, out_dir, monkeypatch
):
    monkeypatch.setattr("loopledger.streaming.journal.SMALL_BATCH", 0)
    data_dir = tables(detectors=[(1,)])
    job = ContinuousSync(
        spark,
        out_dir,
        SourceTables.read(spark, data_dir),
        seeded_store(spark, data_dir, out_dir),
    )
    file_source = FileStreamSource(spark, tmp_path, "detector_versions")
    num_rows = 300
    file_source.deliver(
        [(1, date(2014, 9, 1) + timedelta(day)) for day in range(num_rows)]
    )
    (query,) = job.start(file_source.stream)
    query.awaitTermination()
    assert 3 * num_rows <= count_input_rows(spark, str(query.runId)) < 4 * num_rows
    assert collect_sorted_tuples(
        job.read().select(F.inline("changes")), "year", "release_dates"
    ) == [(2014, 122), (2015, 178)]


@pytest.mark.parametrize("small_batch", [0, 100])
def test_ledger_handles_empty_undated_and_replayed_batches(
    spark, tables, out_dir, monkeypatch, small_batch
):
    monkeypatch.setattr("loopledger.streaming.journal.SMALL_BATCH", small_batch)
    ledger = ReleaseLedger(spark, out_dir)

    def ingest_and_get_totals(batch_id, *rows):
        counts_df = count_row_copies(
            read_table(spark, tables(detector_versions=rows), "detector_versions")
        )
        totals_df = ledger.so_far(
            ledger.enter(counts_df, batch_id), lambda entries: entries.repartition("id")
        )
        return collect_sorted_tuples(totals_df, "id", "copies")

    assert ingest_and_get_totals(0) == ingest_and_get_totals(1, (1, None)) == []
    assert ingest_and_get_totals(
        2, (1, "2014-05-01"), (1, "2014-05-01"), (2, "2014-05-01"), (1, "2015-05-01")
    ) == [
        (1, 1),
        (1, 2),
        (2, 1),
    ]
    for _ in range(2):
        assert ingest_and_get_totals(3, (1, "2014-05-01"), (2, None)) == [(1, 3)]


def test_attributes_are_compared_with_initial_snapshot_across_batches(
    spark, tables, tmp_path, out_dir
):
    def line(line_id, detector_id, name, version="2016-07-01", time="10:00:00"):
        sent_at = time and f"2016-07-01 {time}"
        return {
            "line_id": line_id,
            "id": detector_id,
            "name": name,
            "version": version,
            "sent_at": sent_at,
        }

    detectors = [
        (1, "Elm"),
        (2, "Oak"),
        (2, "Ash"),
        (3,),
        (4, "Fir"),
        (4, "Fir"),
        (None, "Yew"),
        (None, "Yew"),
    ]
    source = SourceTables.read(spark, tables(detectors=detectors))
    file_source = FileStreamSource(spark, tmp_path, "release_feed")
    file_source.deliver(
        [
            line(5, 1, "Bay"),
            line(6, 2, "Oak"),
            line(7, 3, None, time=None),
            line(8, 9, "Box"),
        ]
    )
    file_source.deliver([line(9, None, "Gum"), line(10, 4, "Gum", version=None)])
    file_source.deliver(
        [
            line(1, 1, "Elm", time="10:00:00.000001"),
            line(11, 2, "Ash"),
            line(12, 9, None),
        ]
    )
    file_source.deliver(
        [
            line(13, 1, "Gum", time="09:00:00"),
            line(14, 3, "Gum", "2015-07-01"),
            line(6, 2, "Oak"),
        ]
    )
    result = CurrentAttributes(spark, out_dir, source.detectors).catch_up(
        file_source.stream
    )
    assert result.columns == [*source.detectors.columns, "version", "line_id", "action"]
    assert collect_sorted_tuples(result, "id", "name", "line_id", "action") == [
        *[(None, "Yew", None, "kept")] * 2,
        (1, "Elm", 1, "unchanged"),
        (2, "Ash", 11, "unchanged"),
        (2, "Ash", 11, "updated"),
        (3, None, 7, "unchanged"),
        *[(4, "Fir", None, "kept")] * 2,
        (9, None, 12, "inserted"),
    ]


def test_late_line_merges_two_delivery_sessions(spark, tmp_path, out_dir):
    def line(line_id, time):
        return {
            "line_id": line_id,
            "district_id": 4,
            "version": "2016-07-01",
            "sent_at": f"2016-07-01 {time}",
        }

    job = ReleaseDeliveries(spark, out_dir)
    file_source = FileStreamSource(spark, tmp_path, "release_feed")
    file_source.deliver(
        [line(1, "10:00:00"), line(2, "11:00:00"), line(3, "11:30:00.000001")]
    )
    assert collect_sorted_tuples(job.catch_up(file_source.stream), "lines") == [
        (1,),
        (1,),
        (1,),
    ]
    file_source.deliver([line(4, "10:30:00"), line(1, "10:00:00")])
    assert collect_sorted_tuples(job.catch_up(file_source.stream), "lines") == [
        (1,),
        (3,),
    ]


def test_running_job_processes_new_files_until_stopped(spark, tmp_path, out_dir):
    job = DailyArrivals(spark, out_dir)
    file_source = FileStreamSource(spark, tmp_path, "release_feed")
    (query,) = job.start(file_source.stream, every="100 milliseconds")
    try:
        for redeliveries in (0, 1):
            file_source.deliver(
                [{"line_id": 1, "district_id": 4, "sent_at": "2016-07-01 10:00:00"}]
            )
            query.processAllAvailable()
            # Wait again: a directory listing may have been in progress when the file arrived.
            query.processAllAvailable()
            assert collect_sorted_tuples(job.read(), "lines", "redeliveries") == [
                (1, redeliveries)
            ]
    finally:
        query.stop()


def test_replay_uses_multiple_batches_and_rerun_is_idempotent(spark, awkward, out_dir):
    table = KeyedTable(
        spark, f"{out_dir}/daily_arrivals", DailyArrivals.SCHEMA, DailyArrivals.KEY
    )
    first_run_rows = collect_sorted_tuples(
        streams.stream_daily_arrivals(spark, awkward, out_dir)
    )
    assert table.log.latest().number == 3
    assert (
        collect_sorted_tuples(streams.stream_daily_arrivals(spark, awkward, out_dir))
        == first_run_rows
    )
    assert table.log.latest().number == 3


def test_multi_file_table_is_replayed_in_place(spark, awkward, tmp_path, out_dir):
    table_dir = tmp_path / "release_feed.parquet"
    table_dir.mkdir()
    for file_index, rows in enumerate(
        split_into_random_batches(awkward, "release_feed", 6)
    ):
        pq.write_table(
            build_arrow_table("release_feed", rows), table_dir / f"{file_index}.parquet"
        )
    result = streams.stream_daily_arrivals(spark, str(tmp_path), out_dir)
    assert_rows_equal(result, run_sql(awkward, streams_sql.DAILY_ARRIVALS))
    assert DailyArrivals(spark, out_dir).table.log.latest().number == 3
    assert not Path(out_dir, "arrivals").exists()


@pytest.fixture
def opened(monkeypatch):
    """Return a function that reports the partitions read from each given table since its last call."""
    paths = []

    def read_parquet_spy(spark, schema, folders):
        paths.extend(folders)
        return read_parquet(spark, schema, folders)

    def pop_read_partitions(*table_names):
        joined_paths = " ".join(paths)
        paths.clear()
        return [
            set(re.findall(rf"/{table}/\S*=(\w+)", joined_paths))
            for table in table_names
        ]

    for module in ("sources.keyed_table", "streaming.journal"):
        monkeypatch.setattr(f"loopledger.{module}.read_parquet", read_parquet_spy)
    return pop_read_partitions


def test_continuous_sync_reads_one_year_and_one_bucket_for_single_row(
    spark, awkward, tmp_path, out_dir, opened
):
    job = ContinuousSync(
        spark,
        out_dir,
        SourceTables.read(spark, awkward),
        seeded_store(spark, awkward, out_dir),
    )
    file_source = FileStreamSource(spark, tmp_path, "detector_versions")
    for rows in (read_table_rows(awkward, file_source.table), [(0, "2013-05-01")]):
        opened()
        file_source.deliver(rows)
        job.start(file_source.stream)[0].awaitTermination()
    years, buckets = opened("ledger", "store")
    assert years == {"2013"} and len(buckets) == 1


def test_single_attribute_update_reads_only_one_bucket(
    spark, tables, tmp_path, out_dir, opened
):
    detectors = SourceTables.read(
        spark, tables(detectors=[(n, "Elm") for n in range(40)])
    ).detectors
    CurrentAttributes(spark, out_dir, detectors)
    job = CurrentAttributes(
        spark,
        out_dir,
        detectors.withColumn("name", F.raise_error("read again").cast("string")),
    )
    file_source = FileStreamSource(spark, tmp_path, "release_feed")
    file_source.deliver(
        [{"line_id": 1, "id": 7, "name": "Oak", "version": "2016-07-01"}]
    )
    (query,) = job.start(file_source.stream)
    query.awaitTermination()
    (buckets,) = opened("detectors")
    assert len(buckets) == 1 and not query.lastProgress.stateOperators
    counts_df = job.table.read_with_commits().groupBy("action", "commit").count()
    assert collect_sorted_tuples(counts_df) == [("kept", 1, 39), ("updated", 2, 1)]


def test_racing_puts_reads_only_adjacent_day_partitions(
    spark, tmp_path, out_dir, opened
):
    job, puts, feed = RacingPuts(spark, out_dir), *[
        FileStreamSource(spark, tmp_path, name) for name in JOBS[RacingPuts][1]
    ]
    feed.deliver(
        [
            {"line_id": day, "id": 1, "sent_at": f"1970-01-0{day} 23:50:00"}
            for day in range(1, 9)
        ]
    )
    job.catch_up(puts.stream, feed.stream)
    opened()
    puts.deliver([{"put_id": 1, "doc_id": "1", "sent_at": "1970-01-05 00:10:00"}])
    assert collect_sorted_tuples(
        job.catch_up(puts.stream, feed.stream), "lines", "last_line_id"
    ) == [(1, 4)]
    assert opened("events") == [{"3", "4"}]


def test_district_is_fully_scanned_only_for_newer_release(
    spark, tables, tmp_path, out_dir, opened
):
    ids = range(400)
    data_dir = tables(
        detector_versions=[(n, "2016-01-01") for n in ids],
        detector_districts=[(n, n % 2) for n in ids],
    )
    source = SourceTables.read(spark, data_dir)
    file_source = FileStreamSource(spark, tmp_path, "release_feed")
    job = ServiceStatus(
        spark, out_dir, source.detector_versions, source.detector_districts
    )
    partitions_read = []
    for version in ("2015-01-01", "2017-01-01"):
        opened()
        file_source.deliver(
            [{"line_id": 1, "id": 999, "district_id": 1, "version": version}]
        )
        job.start(file_source.stream)[0].awaitTermination()
        partitions_read += opened("status")
    assert len(partitions_read[0]) == 1 and partitions_read[1] == job.table.parts_in(
        [1]
    )
    assert collect_sorted_tuples(
        job.read().filter("district = 1 and is_active"), "id"
    ) == [(999,)]


def test_stream_preserves_session_config(spark, awkward):
    original_conf = spark.conf.getAll
    streams.stream_ingest_releases(spark, awkward)
    assert spark.conf.getAll == original_conf
