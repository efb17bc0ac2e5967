"""Tests for appending releases with their as-reported attributes. All stored documents are synthetic."""

from collections import Counter

from pyspark.sql import functions as F

from loopledger.operators.appending import RECORD_OUTCOMES
from loopledger.plans.history_sql import FULLY_VERSIONED_HISTORY
from loopledger.plans.syncs import append_versioned_releases, seeded_store
from tests import naive
from tests.support import assert_rows_equal, parse_json, run_sql, collect_sorted_tuples

RECORDS_SQL = f"""
SELECT *, latitude AS latitude_4269, longitude AS longitude_4269, freeway_id AS freeway, freeway_dir AS direction,
       type_id AS vdstype, district_id AS district, NULL AS geojson
FROM ({FULLY_VERSIONED_HISTORY})
"""


def trim_versions(element, dates):
    versions = naive.as_list(naive.members(element).get("versions"))
    remaining = [version for version in versions if version not in dates]
    if remaining == versions:
        return "kept", [element]
    return (
        ("trimmed", [element | {"versions": remaining}])
        if remaining
        else ("dropped", [])
    )


def test_report_and_store_match_python_reference(spark, data_dir, out_dir):
    stored_docs = naive.read_stored_docs(data_dir)
    incoming = naive.group_by_doc_and_year(run_sql(data_dir, RECORDS_SQL))
    counts = {}
    for doc_id, years in incoming.items():
        for year, records in years.items():
            existing = naive.get_records(
                naive.get_year_objects(parse_json(stored_docs.get(doc_id))).get(
                    year, {}
                )
            )
            trim_results = [
                trim_versions(
                    element, [day for record in records for day in record["versions"]]
                )
                for element in existing
            ]
            counts[doc_id, year] = Counter(
                (outcome for outcome, _ in trim_results), added=len(records)
            )
            years[year] = [
                element for _, remaining in trim_results for element in remaining
            ] + records
    merged = naive.merge(stored_docs, incoming)
    expected = []
    for (doc_id, year), count in counts.items():
        status = merged[doc_id][0]
        fields = {outcome: count[outcome] for outcome in RECORD_OUTCOMES} | {
            "properties": {"properties": incoming[doc_id][year]}
        }
        fields = dict.fromkeys(fields) if status == "rejected" else fields
        expected.append(
            {
                "doc_id": doc_id,
                "year": int(year),
                "status": status,
                "added": count["added"],
                **fields,
            }
        )

    # Record order is unspecified, so wrap the array in a "properties" key, where the comparison ignores order.
    wrapped_properties = F.concat(F.lit('{"properties":'), "properties", F.lit("}"))
    report = append_versioned_releases(spark, data_dir, out_dir).withColumn(
        "properties", wrapped_properties
    )
    assert_rows_equal(report, expected, ["properties"])
    documents = [
        {"doc_id": doc_id, "doc": body} for doc_id, (_, body) in merged.items()
    ]
    assert_rows_equal(
        seeded_store(spark, data_dir, out_dir).read().drop("rev"), documents, ["doc"]
    )


def test_append_removes_release_from_old_records_and_is_idempotent(
    spark, tables, out_dir
):
    unaffected_json = (
        '[null, 1e400, "2016-07-01", {"versions": []}, {"versions": "2016-07-01"}'
    )
    affected_json = '{"versions": ["2016-07-01", null, "2016-01-01", "2016-07-01"], "n": 1}, {"versions": ["2016-07-01"]}]'
    line = {
        "line_id": 1,
        "id": 5,
        "version": "2016-07-01",
        "name": "Elm",
        "sent_at": "2016-07-02",
    }
    text = f'{{"2016": {{"rawdata": 1, "properties": {unaffected_json}, {affected_json}}}}}'
    data = tables(release_feed=[line], stored_docs=[("5", "1-a", text)])

    row = append_versioned_releases(spark, data, out_dir).first()
    assert row[:-1] == ("5", 2016, "merged", 1, 5, 1, 1)
    *unchanged, trimmed, added = parse_json(row.properties)
    assert unchanged == parse_json(unaffected_json + "]")
    assert trimmed == {"versions": [None, "2016-01-01"], "n": 1}
    assert (added["name"], added["versions"], added["geojson"]) == (
        "Elm",
        ["2016-07-01"],
        None,
    )

    store = seeded_store(spark, data, out_dir)
    first_run_rows = collect_sorted_tuples(store.read())
    append_versioned_releases(spark, data, out_dir)
    assert collect_sorted_tuples(store.read()) == first_run_rows
