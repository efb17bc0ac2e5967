"""Tests for JSON parser limits and lossless round trips. All documents are synthetic."""

import json
from decimal import Decimal

import pytest

from loopledger.plans import stages, store, syncs
from tests.support import parse_json, collect_sorted_tuples

LARGE_INTEGER = "1234567890123456789012345678901234567890123"
OVERSIZED_JSON_CASES = {
    "long string": json.dumps("x" * 20_000_001),
    "deep": "[" * 1100 + "]" * 1100,
    "long number": "7" * 1100,
    "long name": json.dumps({"n" * 60_000: 1}),
}


def write_tables_with_stored_doc(tables, text):
    return tables(
        detectors=[(5,)],
        detector_versions=[(5, "2014-05-01")],
        stored_docs=[("5", "1-a", text)],
    )


@pytest.mark.parametrize(
    "job", [store.flatten_documents, syncs.sync_documents], ids=lambda job: job.__name__
)
@pytest.mark.parametrize("value", OVERSIZED_JSON_CASES)
def test_valid_document_exceeding_parser_limits_raises_with_doc_id(
    spark, tables, job, value
):
    data = write_tables_with_stored_doc(
        tables,
        f'{{"2014": {{"properties": [{{}}], "note": {OVERSIZED_JSON_CASES[value]}}}}}',
    )
    with pytest.raises(Exception, match="limits of the JSON parser: document 5"):
        job(spark, data).collect()


def test_malformed_document_is_rejected_regardless_of_string_contents(spark, tables):
    text = json.dumps(
        {
            "a": "[" * 2000,
            "b": "7" * 2000,
            "c": [[]] * 2000,
            "d": "n" * 60_000,
            "e": '"[7' * 2000,
        }
    )
    assert collect_sorted_tuples(
        syncs.sync_documents(spark, write_tables_with_stored_doc(tables, text[:-9])),
        "status",
    ) == [("rejected",)]


def test_merge_preserves_lone_surrogates_and_sentinel_like_strings(spark, tables):
    edge_cases = {
        "half": "a\ud83db",
        "\ude00": "😀\ude00\ud83d",
        "spelt": "\\ud83d",
        "mark": "loopledger: number 5",
    }
    merged = stages.merged_documents(
        spark,
        write_tables_with_stored_doc(
            tables, json.dumps({"2014": edge_cases, "top": edge_cases})
        ),
    ).first()
    body = json.loads(merged.doc)
    assert len(body["2014"].pop("properties")) == 1
    assert body == {"2014": edge_cases, "top": edge_cases}


@pytest.mark.parametrize(
    "rest", [',"loopledger: end of text"', ',"loopledger: end of text"]', "]"]
)
def test_document_with_trailing_content_is_rejected(spark, tables, rest):
    assert (
        stages.merged_documents(
            spark, write_tables_with_stored_doc(tables, '{"_id":"5"}' + rest)
        )
        .first()
        .status
        == "rejected"
    )


def test_reports_preserve_numeric_precision(spark, tables):
    data = write_tables_with_stored_doc(
        tables, f'{{"2013": {{"vast": 1e400, "wide": {LARGE_INTEGER}}}, "vast": 1e400}}'
    )
    year_row = syncs.sync_one_detector(spark, data).filter("year = 2013").first()
    assert parse_json(year_row.body) == {
        "vast": Decimal("1e400"),
        "wide": int(LARGE_INTEGER),
    }
    assert collect_sorted_tuples(
        stages.document_members(spark, data).drop("doc_id")
    ) == [
        ("2013", "object", f'{{"vast":1e400,"wide":{LARGE_INTEGER}}}'),
        ("vast", "number", "1e400"),
    ]


def test_archived_geometry_preserves_numeric_precision(spark, tables):
    data = tables(
        legacy_rows=[
            {
                "id": 5,
                "year": 2008,
                "geojson": f'{{"coordinates": [1e400, {LARGE_INTEGER}]}}',
            }
        ]
    )
    (record,) = parse_json(syncs.backfill_legacy_years(spark, data).first().doc)[
        "2008"
    ]["properties"]
    assert record["geojson"] == {"coordinates": [Decimal("1e400"), int(LARGE_INTEGER)]}
