"""Tests that merges skip parsing stored records. All documents are synthetic, and one is deliberately truncated."""

from pyspark.sql import functions as F

from loopledger.operators.merge import (
    merge_joined_updates,
    merge_parsed_documents,
    parse_stored_documents,
)
from loopledger.operators.nesting import UPDATE_SCHEMA
from tests.test_digests import CHANGES, RECORD, compact, get_json_serializations


def make_fetched_df(spark, json_docs):
    rows = [
        (str(index), {"2014": ("[1]", 1, 0)}, "1-a", doc)
        for index, doc in enumerate(json_docs)
    ]
    return spark.createDataFrame(rows, f"{UPDATE_SCHEMA}, rev string, doc string")


def test_merge_output_exactly_matches_fully_parsed_merge(spark):
    year_entries = [{"properties": [RECORD, RECORD | change]} for change in CHANGES]
    json_docs = [
        doc
        for entry in year_entries
        for doc in get_json_serializations(
            {"2013": entry, "2014": entry | {"copy": entry}}
        )
    ]
    numeric_literals = (
        "1.250",
        "-0",
        "01",
        "1.",
        "1e2",
        "20.620999999999998664",
        "7" * 38,
        "7" * 39,
    )
    json_docs += [
        json_docs[0].replace(":1.25,", f":{literal},") for literal in numeric_literals
    ]
    stored_df = make_fetched_df(spark, [*json_docs, json_docs[0][:-1], None])
    assert (
        merge_joined_updates(stored_df).collect()
        == merge_parsed_documents(parse_stored_documents(stored_df)).collect()
    )


def test_merge_skips_parsing_records_written_by_sync(spark, monkeypatch):
    original_parse = F.try_parse_json
    year_entry = {"properties": [RECORD], "row": 1}
    written_doc, _, previously_merged_doc = get_json_serializations(
        {"2013": year_entry, "2014": year_entry}
    )
    monkeypatch.setattr(
        F,
        "try_parse_json",
        lambda col: original_parse(F.when(~col.contains("Elm St"), col)),
    )
    assert [
        row.status
        for row in merge_joined_updates(
            make_fetched_df(spark, [written_doc, previously_merged_doc])
        ).collect()
    ] == ["merged"] * 2
