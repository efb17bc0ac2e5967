"""Test the document build and merge jobs against a plain Python reference implementation."""

import json
import math
from collections import Counter
from pathlib import Path

from loopledger.operators import reconcile
from loopledger.operators.nesting import extract_updates
from loopledger.plans import exports, stages, streams, syncs
from loopledger.plans.history_sql import LATEST_LINES, ROUNDED_POINTS, YEARLY_HISTORY
from loopledger.plans.service_sql import ACTIVE_DETECTORS
from loopledger.sources.document_store import DocumentStore
from loopledger.sources.document_files import CURRENT_EDITION
from loopledger.sources.publishing import current_folder
from loopledger.sources.tables import SourceTables
from tests import naive
from tests.support import (
    assert_rows_equal,
    parse_json,
    collect_rows,
    run_sql,
    read_table_rows,
)


def expected_synced_docs(data_dir):
    """Return the expected row for every document after syncing years from 2014 onward."""
    merged_docs = naive.merge(
        naive.read_stored_docs(data_dir), naive.updates(data_dir, "year >= 2014")
    )
    revisions = {
        row["doc_id"]: row["rev"] for row in read_table_rows(data_dir, "stored_docs")
    }
    return [
        {
            "doc_id": doc_id,
            "status": status,
            "rev": revisions.get(doc_id),
            **naive.summarize_document(body),
            "doc": body,
        }
        for doc_id, (status, body) in merged_docs.items()
    ]


def expected_updated_docs(data_dir, columns):
    return [
        {name: row[name] for name in columns}
        for row in expected_synced_docs(data_dir)
        if row["status"] != "untouched"
    ]


def expected_new_docs(updates):
    return [
        {
            "doc_id": doc_id,
            "years": sorted(years),
            "records": sum(map(len, years.values())),
            "release_dates": sum(map(naive.date_count, years.values())),
            "doc": {
                "_id": doc_id,
                **{year: {"properties": records} for year, records in years.items()},
            },
        }
        for doc_id, years in updates.items()
    ]


def read_published_lines(spark, path, pattern="part-*"):
    files = Path(path, CURRENT_EDITION).glob(pattern)
    return [line.decode() for file in files for line in file.read_bytes().splitlines()]


def read_published_rows(spark, path):
    return collect_rows(spark.read.parquet(current_folder(spark, path)))


def test_routine_sync(spark, data_dir):
    assert_rows_equal(
        syncs.sync_documents(spark, data_dir), expected_synced_docs(data_dir), ["doc"]
    )


def test_routine_sync_intermediate_stages(spark, data_dir):
    for job in (stages.merged_documents, stages.sync_statuses):
        result = job(spark, data_dir)
        assert_rows_equal(
            result, expected_updated_docs(data_dir, result.columns), ["doc"]
        )
    expected = expected_new_docs(naive.updates(data_dir, "year >= 2014"))
    assert_rows_equal(stages.update_documents(spark, data_dir), expected, ["doc"])
    assert_rows_equal(
        stages.update_batches(spark, data_dir).drop("batch"),
        [{"doc_id": row["doc_id"]} for row in expected],
    )


def test_continuous_sync_matches_routine_sync(spark, data_dir):
    result = streams.stream_sync_documents(spark, data_dir)
    assert_rows_equal(result, expected_updated_docs(data_dir, result.columns), ["doc"])
    original_texts = naive.read_stored_docs(data_dir)
    assert all(
        row.doc == original_texts[row.doc_id]
        for row in result.filter("status = 'rejected'").collect()
    )


def test_resumed_sync_matches_routine_sync(spark, data_dir, out_dir):
    result = syncs.sync_resume_after_stop(spark, data_dir, out_dir)
    assert_rows_equal(
        result.drop("attempt"), expected_updated_docs(data_dir, result.columns[:-1])
    )
    assert {row.attempt for row in result.collect()} in ({1, 2}, set())
    expected = [
        {name: row[name] for name in ("doc_id", "rev", "doc")}
        for row in expected_synced_docs(data_dir)
    ]
    assert_rows_equal(
        DocumentStore(spark, f"{out_dir}/store").read(), expected, ["doc"]
    )


def test_full_refresh(spark, data_dir):
    doc_texts = naive.read_stored_docs(data_dir)
    updates = naive.updates(data_dir)
    merged_docs = naive.merge(doc_texts, updates)
    expected = []
    for doc_id, years in updates.items():
        status, _ = merged_docs[doc_id]
        for year, records in years.items():
            old_year_body = naive.members(parse_json(doc_texts.get(doc_id))).get(year)
            action = (
                "new_year"
                if old_year_body is None
                else (
                    "replaced"
                    if "properties" in naive.members(old_year_body)
                    else "filled"
                )
            )
            row = {
                "action": "new_document" if status == "inserted" else action,
                "records": len(records),
                "release_dates": naive.date_count(records),
                "annotations": sorted(naive.get_annotations(old_year_body)),
            }
            if status == "rejected":
                row = dict.fromkeys(row) | {"action": "rejected"}
            expected.append({"doc_id": doc_id, "year": int(year), **row})
    assert_rows_equal(syncs.sync_all_years(spark, data_dir), expected)


def test_sync_listed_years(spark, data_dir):
    updates = naive.updates(data_dir, "year IN (2012, 2014)")
    expected = [
        {
            "doc_id": doc_id,
            "year": int(year),
            "written": status != "rejected" and year in updates.get(doc_id, {}),
            "records": len(naive.get_records(year_body)),
            "annotations": len(naive.get_annotations(year_body)),
        }
        for doc_id, (status, body) in naive.merge(
            naive.read_stored_docs(data_dir), updates
        ).items()
        for year, year_body in naive.get_year_objects(body).items()
    ]
    assert_rows_equal(
        syncs.sync_listed_years(spark, data_dir, years=[2014, 2012, 2014]), expected
    )


def test_sync_one_detector(spark, data_dir):
    top_detector_sql = """
        SELECT id FROM detector_versions JOIN detectors USING (id) JOIN stored_docs ON doc_id = id::VARCHAR
        WHERE year(version) >= 2012 GROUP BY id ORDER BY count(*) DESC, id LIMIT 1
    """
    updates = naive.updates(data_dir, f"year >= 2012 AND id = ({top_detector_sql})")
    expected = [
        {
            "doc_id": doc_id,
            "year": int(year),
            "written": status != "rejected" and year in updates[doc_id],
            "records": len(naive.get_records(year_body)),
            "annotations": sorted(naive.get_annotations(year_body)),
            "body": year_body,
        }
        for doc_id, (status, body) in naive.merge(
            naive.read_stored_docs(data_dir), updates
        ).items()
        for year, year_body in naive.get_year_objects(body).items()
        if doc_id in updates
    ]
    assert_rows_equal(syncs.sync_one_detector(spark, data_dir), expected, ["body"])


def test_sync_changed_years(spark, data_dir, out_dir):
    upserted_versions_sql = f"""(
        SELECT * FROM detector_versions ANTI JOIN ({LATEST_LINES}) USING (id, version)
        UNION ALL SELECT id, version, lanes, segment_length FROM ({LATEST_LINES})
    )"""
    changed_years_sql = "SELECT id, year(version) AS year FROM release_feed"
    history_sql = YEARLY_HISTORY.replace("detector_versions", upserted_versions_sql)
    updates = naive.group_by_doc_and_year(
        run_sql(
            data_dir,
            f"SELECT * FROM ({history_sql}) SEMI JOIN ({changed_years_sql}) USING (id, year)",
        )
    )
    merged_docs = naive.merge(naive.read_stored_docs(data_dir), updates)
    expected = [
        {
            "doc_id": doc_id,
            "year": int(year),
            "status": status,
            "records": len(records),
            "release_dates": naive.date_count(records),
            "annotations": (
                None if status == "rejected" else len(naive.get_annotations(body[year]))
            ),
        }
        for doc_id, (status, body) in merged_docs.items()
        for year, records in updates.get(doc_id, {}).items()
    ]
    assert_rows_equal(syncs.sync_changed_years(spark, data_dir, out_dir), expected)
    written_df = DocumentStore(spark, f"{out_dir}/store").read().drop("rev")
    assert_rows_equal(
        written_df,
        [{"doc_id": doc_id, "doc": body} for doc_id, (_, body) in merged_docs.items()],
        ["doc"],
    )


def test_dry_run(spark, data_dir):
    source_by_key = {
        (doc_id, int(year)): records
        for doc_id, years in naive.updates(data_dir).items()
        for year, records in years.items()
    }
    stored_by_key = {
        (doc_id, year): year_body["properties"]
        for doc_id, year, year_body in naive.iter_stored_years(data_dir)
        if isinstance(year_body.get("properties"), list)
    }
    expected = []
    for key in source_by_key.keys() | stored_by_key.keys():
        source_records = source_by_key.get(key)
        stored_records = stored_by_key.get(key)
        comparison_status = (
            "equal"
            if naive.json_equal(source_records, stored_records, unordered=True)
            else "stale"
        )
        expected.append(
            {
                "doc_id": key[0],
                "year": key[1],
                "status": (
                    "missing"
                    if stored_records is None
                    else "orphan" if source_records is None else comparison_status
                ),
                "source_records": (
                    None if source_records is None else len(source_records)
                ),
                "stored_records": (
                    None if stored_records is None else len(stored_records)
                ),
            }
        )
    assert_rows_equal(syncs.sync_dry_run(spark, data_dir), expected)


def test_full_refresh_verification(spark, data_dir, out_dir):
    updates = extract_updates(SourceTables.read(spark, data_dir))
    store = syncs.seeded_store(spark, data_dir, out_dir)
    before_df = store.read()
    store.merge(updates)
    snapshots = [
        {row.doc_id: parse_json(row.doc) for row in df.collect()}
        for df in (before_df, store.read())
    ]
    expected = naive.verify_sync(naive.updates(data_dir), *snapshots)
    assert_rows_equal(reconcile.verify_sync(updates, before_df, store.read()), expected)
    assert not {row["status"] for row in expected} & {"altered", "annotations_changed"}


def test_backfill(spark, data_dir, out_dir):
    legacy_rows = read_table_rows(data_dir, "legacy_rows")
    dated_rows = [row for row in legacy_rows if 1000 <= (row["year"] or 0) <= 9999]
    updates = naive.group_by_doc_and_year(
        [
            row | {"versions": naive.parse_release_dates(row["versions"])[0]}
            for row in dated_rows
        ]
    )
    expected = [
        {
            "doc_id": doc_id,
            "status": status,
            "new_records": sum(map(len, updates[doc_id].values())),
            "new_dates": sum(map(naive.date_count, updates[doc_id].values())),
            "years": naive.summarize_document(body)["years"],
            "annotations": naive.summarize_document(body)["annotations"],
            "doc": body,
        }
        for doc_id, (status, body) in naive.merge(
            naive.read_stored_docs(data_dir), updates
        ).items()
        if doc_id in updates
    ]
    assert_rows_equal(
        syncs.backfill_legacy_years(spark, data_dir, out_dir), expected, ["doc"]
    )
    assert len(read_published_rows(spark, f"{out_dir}/undated_rows")) == len(
        legacy_rows
    ) - len(dated_rows)


def test_put_documents(spark, data_dir, out_dir):
    stored_docs = {
        row["doc_id"]: row for row in read_table_rows(data_dir, "stored_docs")
    }
    doc_texts = naive.read_stored_docs(data_dir)
    accepted_puts = {}
    expected = []
    for put in naive.read_ordered_puts(data_dir):
        doc_id = put["doc_id"]
        if naive.members(parse_json(put["doc"])).get("_id") != doc_id:
            status = "invalid"
        elif doc_id in accepted_puts or put["rev"] != stored_docs.get(doc_id, {}).get(
            "rev"
        ):
            status = "conflict"
        else:
            status = "replaced" if doc_id in stored_docs else "created"
            accepted_puts[doc_id], doc_texts[doc_id] = put["put_id"], put["doc"]
        expected.append({"put_id": put["put_id"], "doc_id": doc_id, "status": status})

    result = syncs.put_documents(spark, data_dir, out_dir)
    assert_rows_equal(
        result,
        [row | {"accepted_put": accepted_puts.get(row["doc_id"])} for row in expected],
    )
    rejected_puts = {
        (row["put_id"], row["status"])
        for row in expected
        if row["status"] in ("invalid", "conflict")
    }
    assert {
        (row["put_id"], row["status"])
        for row in read_published_rows(spark, f"{out_dir}/refused_puts")
    } == rejected_puts

    written_rows = stages.store_after_puts(spark, data_dir).collect()
    assert sorted((row.doc_id, row.doc) for row in written_rows) == sorted(
        doc_texts.items()
    )
    assert {
        row.doc_id
        for row in written_rows
        if row.rev != stored_docs.get(row.doc_id, {}).get("rev")
    } == accepted_puts.keys()


def test_export_document_files(spark, data_dir, out_dir):
    result = collect_rows(exports.build_documents(spark, data_dir, out_dir))
    assert_rows_equal(result, expected_new_docs(naive.updates(data_dir)), ["doc"])
    assert sorted(read_published_lines(spark, out_dir)) == sorted(
        row["doc"] for row in result
    )


def test_nesting_intermediate_stages(spark, data_dir):
    expected_years = [
        {"doc_id": doc_id, "year": int(year), "body": {"properties": records}}
        for doc_id, records_by_year in naive.updates(data_dir).items()
        for year, records in records_by_year.items()
    ]
    body_expr = """'{"properties":' || properties || '}' AS body"""
    assert_rows_equal(
        stages.properties_per_year(spark, data_dir).selectExpr(
            "doc_id", "year", body_expr
        ),
        expected_years,
        ["body"],
    )
    records = [
        row | {"body": record}
        for row in expected_years
        for record in row["body"]["properties"]
    ]
    assert_rows_equal(
        stages.records(spark, data_dir).selectExpr("doc_id", "year", "record AS body"),
        records,
        ["body"],
    )


def test_export_bulk_requests(spark, data_dir, out_dir):
    expected = expected_new_docs(naive.updates(data_dir, "year >= 2014"))
    result = exports.export_bulk_requests(spark, data_dir, out_dir)
    columns = ["doc_id", "years", "records"]
    assert_rows_equal(
        result.select(*columns),
        [{name: row[name] for name in columns} for row in expected],
    )

    payloads = [
        json.loads(line)["docs"] for line in read_published_lines(spark, out_dir)
    ]
    assert_rows_equal(
        [{"doc": doc} for payload in payloads for doc in payload],
        [{"doc": row["doc"]} for row in expected],
        ["doc"],
    )
    assert all(1 <= len(payload) <= 500 for payload in payloads)
    assert len(payloads) <= 2 * math.ceil(len(expected) / 500)
    rows_per_batch = Counter((row.batch, row.batch_size) for row in result.collect())
    assert sorted(rows_per_batch.values()) == sorted(map(len, payloads))
    assert all(size == count for (_, size), count in rows_per_batch.items())


def test_export_geojson_features(spark, data_dir, out_dir):
    expected = run_sql(
        data_dir,
        f"""
        SELECT district, id, gid, name, p.x, p.y, list_sort(list_distinct(list(vdstype))) AS vdstypes,
               list_sort(list_distinct(list(freeway_id))) AS freeway_ids
        FROM ({ACTIVE_DETECTORS}) JOIN ({ROUNDED_POINTS}) p USING (gid) WHERE p.x IS NOT NULL GROUP BY ALL
        """,
    )
    crs = {"type": "name", "properties": {"name": "EPSG:4326"}}
    for row in expected:
        row["feature"] = {
            "type": "Feature",
            "geometry": {
                "type": "Point",
                "crs": crs,
                "coordinates": [row["x"], row["y"]],
            },
            "properties": {
                name: value for name, value in row.items() if name not in ("x", "y")
            },
        }
    assert_rows_equal(
        exports.export_active_features(spark, data_dir, out_dir), expected, ["feature"]
    )
    for district, count in Counter(row["district"] for row in expected).items():
        assert (
            len(read_published_lines(spark, out_dir, f"district={district}/part-*"))
            == count
        )
