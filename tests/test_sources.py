"""Tests for tables, snapshots, published directories and document files. The malformed inputs are synthetic."""

import uuid
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loopledger.filesystem import Location
from loopledger.operators.integrity import column_manifest
from loopledger.plans.exports import (
    build_documents,
    export_active_features,
    export_bulk_requests,
)
from loopledger.plans.history import yearly_history
from loopledger.sources.document_files import load_document_files, read_document_files
from loopledger.sources.document_store import DocumentStore
from loopledger.sources.keyed_table import KeyedTable
from loopledger.sources.publishing import ConcurrentWrite, current_folder
from loopledger.sources.schemas import SchemaMismatch
from loopledger.sources.snapshot import take_snapshot
from loopledger.sources.tables import (
    DatabaseSource,
    FileSource,
    SourceTables,
    read_table,
)
from loopledger.workspace import materialize, shared_folder, short_lived_scratch
from tests import naive
from tests.support import (
    build_arrow_table,
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
    read_table_rows,
    collect_sorted_tuples,
)

KEY_VALUE_SCHEMA = "key int, value string"


@pytest.fixture
def table(spark, out_dir):
    return KeyedTable(spark, out_dir, KEY_VALUE_SCHEMA, ["key"])


@pytest.fixture(scope="module")
def database(spark, samples, tmp_path_factory):
    """Load the sample source tables into a Derby database embedded in Spark's JVM; one has a narrower column type."""
    log_path = tmp_path_factory.mktemp("database") / "database.log"
    spark._jvm.System.setProperty("derby.stream.error.file", str(log_path))
    url = f"jdbc:derby:memory:source{uuid.uuid4().hex};create=true"
    for name, df in (
        SourceTables.read(spark, str(samples / "sf0.001")).by_name().items()
    ):
        if name == "detector_districts":
            name = "regions"
            df = df.withColumn("district_id", F.col("district_id").cast("int"))
        df.toDF(*map(str.upper, df.columns)).write.jdbc(url, name)
    return DatabaseSource(
        url, relations={"detector_districts": "regions"}, connections=3
    )


def test_upsert_replaces_all_rows_with_matching_keys(spark, table):
    table.replace(
        spark.createDataFrame(
            [(1, "a"), (1, "a"), (2, "b"), (2, "b"), (None, "c")], KEY_VALUE_SCHEMA
        )
    )
    original_version = table.log.latest()
    table.upsert(
        spark.createDataFrame([(1, "x"), (None, "y"), (3, "z")], KEY_VALUE_SCHEMA)
    )
    table.upsert(spark.createDataFrame([(3, None), (None, "w")], KEY_VALUE_SCHEMA))
    expected = [(None, "w"), (1, "x"), (2, "b"), (2, "b"), (3, None)]
    assert collect_sorted_tuples(table.read()) == expected
    table.compact()
    assert collect_sorted_tuples(table.read()) == expected
    assert "Join" not in get_physical_plan(table.read())
    assert table.read(original_version).filter("value = 'a'").count() == 2


def test_upsert_rewrites_only_affected_partitions(spark, table, out_dir):
    table.replace(
        spark.createDataFrame([(key, "old") for key in range(100)], KEY_VALUE_SCHEMA)
    )
    original_partitions = table.log.latest().parts
    assert spark.read.parquet(current_folder(spark, out_dir)).count() == 100
    assert collect_sorted_tuples(
        table.upsert(spark.createDataFrame([(9, "new")], KEY_VALUE_SCHEMA))
    ) == [(9, "new")]
    assert (
        len(table.log.latest().parts.items() - original_partitions.items())
        == 1
        < len(original_partitions)
    )
    assert collect_sorted_tuples(table.read()) == [
        (key, "new" if key == 9 else "old") for key in range(100)
    ]
    with pytest.raises(ValueError, match="lies in 2 folders"):
        current_folder(spark, out_dir)


def test_store_is_unaffected_by_changes_to_seed_export(spark, tables, out_dir):
    documents = [(doc_id, "1-a", "{}") for doc_id in "123"]
    export_path = f"{tables(stored_docs=documents)}/stored_docs.parquet"
    DocumentStore(spark, out_dir, export_path)
    pq.write_table(build_arrow_table("stored_docs", documents[:1]), export_path)
    assert (
        collect_sorted_tuples(DocumentStore(spark, out_dir, export_path).read())
        == documents
    )


def test_rejects_write_based_on_stale_version(spark, table):
    stale_version = table.log.latest()
    table.upsert(spark.createDataFrame([(1, "first")], KEY_VALUE_SCHEMA))
    with pytest.raises(ConcurrentWrite):
        table.upsert(
            spark.createDataFrame([(1, "second")], KEY_VALUE_SCHEMA),
            after=stale_version,
        )
    assert collect_sorted_tuples(table.read()) == [(1, "first")]


def test_store_rejects_missing_seed_export(spark, out_dir):
    with pytest.raises(FileNotFoundError):
        DocumentStore(spark, out_dir, export=f"{out_dir}/absent.parquet")


def test_snapshot_contains_all_rows_and_is_usable_as_source(spark, awkward, out_dir):
    take_snapshot(spark, awkward, out_dir)
    for name in SourceTables.names():
        assert_rows_equal(
            read_table(spark, out_dir, name), read_table_rows(awkward, name)
        )
    assert_rows_equal(
        yearly_history(spark, out_dir), collect_rows(yearly_history(spark, awkward))
    )


def test_snapshot_is_replaced_atomically(spark, tables, out_dir):
    class FailingFileSource(FileSource):
        def read(self, spark, table):
            df = super().read(spark, table)
            error_expr = F.raise_error("connection lost").cast("double")
            return df.withColumn("x", error_expr) if table == "geo_points" else df

    take_snapshot(spark, tables(detectors=[(1,)]), out_dir)
    take_snapshot(spark, tables(detectors=[(2,)]), out_dir)
    with pytest.raises(Exception, match="connection lost"):
        take_snapshot(
            spark,
            FailingFileSource(tables(detectors=[(3,)], geo_points=[(1,)])),
            out_dir,
        )
    assert collect_sorted_tuples(read_table(spark, out_dir, "detectors"), "id") == [
        (2,)
    ]


def test_snapshot_rejects_schema_mismatch(spark, tables, out_dir):
    data_dir = tables()
    pq.write_table(
        pa.table({"gid": [1], "x": [Decimal(1)], "z": [0.0]}),
        f"{data_dir}/geo_points.parquet",
    )
    with pytest.raises(
        SchemaMismatch, match="x is decimal.* y is absent.* z is double"
    ):
        take_snapshot(spark, data_dir, out_dir)


def test_jdbc_source_matches_file_source(spark, samples, database, out_dir):
    data_dir = str(samples / "sf0.001")
    manifest_df = column_manifest(SourceTables.read(spark, data_dir).by_name())
    assert_rows_equal(
        take_snapshot(spark, database, out_dir), collect_rows(manifest_df)
    )
    assert_rows_equal(
        yearly_history(spark, database, years=2014),
        collect_rows(yearly_history(spark, data_dir, years=2014)),
    )


def test_jdbc_read_is_partitioned_and_pushes_down_filters(spark, database):
    plan = get_physical_plan(yearly_history(spark, database, detector_id=7, years=2014))
    assert "numPartitions=3" in plan
    assert "EqualTo(vds_id,7)" in plan.replace("VDS_ID", "vds_id")
    assert "GreaterThanOrEqual(version,2014-01-01)" in plan.replace(
        "VERSION", "version"
    )


def test_jdbc_partitions_are_balanced_despite_outlier_ids(spark, database):
    ids_df = (
        spark.range(0, 48_000, 16)
        .union(spark.range(7 * 10**12, 7 * 10**12 + 5))
        .union(spark.range(-3, 0))
    )
    ids_df.union(spark.sql("SELECT NULL")).selectExpr(
        "id AS VDS_ID", "id AS GID"
    ).write.jdbc(database.url, "clustered")
    df = DatabaseSource(database.url, relations={"point_links": "clustered"}).read(
        spark, "point_links"
    )
    rows_per_partition = Counter(
        partition_id for (partition_id,) in df.select(F.spark_partition_id()).collect()
    )
    assert rows_per_partition.total() == 3009
    assert max(rows_per_partition.values()) < 1.2 * 3009 / 16


def test_jdbc_source_casts_timestamps_and_wider_numeric_types(
    spark, database, configure
):
    configure({"spark.sql.session.timeZone": "Pacific/Kiritimati"})
    spark.sql(
        """SELECT 7000000000000::decimal(20,0) AS ID, TIMESTAMP_NTZ '2014-12-31 23:59:59.999999' AS VERSION,
                  3L AS LANES, 0.7::decimal(30,12) AS SEGMENT_LENGTH"""
    ).write.jdbc(database.url, "natural_types")
    source = DatabaseSource(
        database.url, relations={"detector_versions": "natural_types"}
    )
    assert collect_sorted_tuples(source.read(spark, "detector_versions")) == [
        (7 * 10**12, date(2014, 12, 31), 3, Decimal("0.7"))
    ]


@pytest.mark.parametrize(
    ("column", "value", "complaint"),
    [
        (
            "segment_length",
            Decimal("0.7001"),
            "detector_versions.segment_length: 0.7001 does not fit",
        ),
        (
            "segment_length",
            Decimal(10**6),
            "detector_versions.segment_length: 1000000 does not fit",
        ),
        (
            "id",
            Decimal(2**63),
            "detector_versions.id: 9223372036854775808 does not fit",
        ),
        ("id", Decimal("1.5"), "detector_versions.id: 1.5 does not fit"),
        ("lanes", 2**31, "detector_versions.lanes: 2147483648 does not fit"),
        ("version", "2014-12-31", "detector_versions: version is string"),
    ],
)
def test_load_fails_on_unsafe_cast(spark, tables, out_dir, column, value, complaint):
    data_dir = tables()
    row = {
        "id": 1,
        "version": datetime(2014, 12, 31, 23),
        "lanes": 3,
        "segment_length": Decimal(1),
    }
    pq.write_table(
        pa.Table.from_pylist([row | {column: value}]),
        f"{data_dir}/detector_versions.parquet",
    )
    with pytest.raises(Exception, match=complaint):
        take_snapshot(spark, data_dir, out_dir)


def test_jdbc_source_rejects_table_with_missing_column(spark, database):
    with pytest.raises(SchemaMismatch, match="type_id is absent"):
        DatabaseSource(database.url, relations={"detector_types": "point_links"}).check(
            spark, "detector_types"
        )


def test_json_lines_are_loaded_or_quarantined(spark, awkward, tmp_path):
    lines = [
        text.replace("\n", " ") for text in naive.read_stored_docs(awkward).values()
    ]
    lines += ['{"_id":"twice","_rev":"9-a"}', '{"_id":"twice","_rev":"10-b"}']
    (tmp_path / "lines.json").write_text("\n".join(lines), encoding="utf-8")
    store = DocumentStore(spark, str(tmp_path / "store"))
    quarantine_dir = str(tmp_path / "quarantine")

    expected = [naive.read_line(line) for line in lines]
    assert_rows_equal(
        load_document_files(spark, str(tmp_path / "lines.json"), store, quarantine_dir),
        expected,
    )
    stored_rows = collect_sorted_tuples(store.read())
    assert [doc_id for doc_id, _, _ in stored_rows] == sorted(
        {r["doc_id"] for r in expected if r["status"] == "loaded"}
    )
    assert ("twice", "10-b", lines[-1]) in stored_rows
    expected_quarantined = sorted(
        (row["status"], row["doc"]) for row in expected if row["status"] != "loaded"
    )
    assert (
        collect_sorted_tuples(spark.read.parquet(f"{quarantine_dir}/data-*"))
        == expected_quarantined
    )


def test_reads_one_multiline_document_per_file(spark, tmp_path):
    texts = ['{\n  "_id": "1",\n  "2014": {"flag": "1"}\n}\n', '{\n  "_id": "2",\n']
    for index, text in enumerate(texts):
        (tmp_path / f"{index}.json").write_text(text)
    assert_rows_equal(
        read_document_files(spark, str(tmp_path), one_per_file=True),
        list(map(naive.read_line, texts)),
    )


def test_rerun_replaces_published_documents(spark, awkward, out_dir):
    build_documents(spark, awkward, out_dir)
    rerun_df = build_documents(spark, awkward, out_dir, detector_id=0)
    assert collect_sorted_tuples(
        read_document_files(spark, out_dir), "doc_id", "doc"
    ) == [("0", rerun_df.first().doc)]


@pytest.mark.parametrize(
    "job",
    [build_documents, export_bulk_requests, export_active_features],
    ids=lambda job: job.__name__,
)
def test_direct_read_of_export_returns_only_latest_run(
    spark, awkward, tables, out_dir, job
):
    lookups = {
        "point_links": [(41, 1)],
        "geo_points": [(1, 8, 50)],
        "detector_districts": [(41, 99)],
    }
    job(spark, awkward, out_dir)
    job(
        spark,
        tables(
            detectors=[(41, "Only")], detector_versions=[(41, "2014-05-01")], **lookups
        ),
        out_dir,
    )
    for lines_df in (
        spark.read.text(out_dir),
        spark.read.text(out_dir, recursiveFileLookup=True),
    ):
        assert ['"Only"' in row.value for row in lines_df.collect()] == [True]


def test_materialize_writes_to_shared_directory(spark):
    shared_dir = shared_folder(spark).removeprefix("file:")
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(shared_dir in file for file in files)


def test_short_lived_scratch_removes_only_its_own_directories(spark):
    retained_df = materialize(spark.range(3))
    with short_lived_scratch():
        temp_files = materialize(spark.range(3)).inputFiles()
    assert retained_df.count() == 3
    assert temp_files and not any(Location(spark, file).exists() for file in temp_files)


def test_cluster_requires_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
