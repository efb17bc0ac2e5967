"""Check that year digests are independent of JSON formatting. All documents are synthetic, some deliberately corrupt."""

import json

from pyspark.sql import functions as F

from loopledger.functions import digests
from loopledger.functions import json_values as J
from loopledger.operators.nesting import extract_updates, render_documents
from loopledger.operators.reconcile import verify_sync
from loopledger.sources.tables import SourceTables
from tests.support import collect_sorted_tuples

POINT = {
    "type": "Point",
    "crs": {"type": "name", "properties": {"name": "EPSG:4326"}},
    "coordinates": [-120.5, 38],
}
RECORD = {
    "name": "Elm St",
    "cal_pm": "R1.0",
    "abs_pm": 1.25,
    "latitude_4269": "38.000000",
    "longitude_4269": None,
    "lanes": 3,
    "segment_length": "0.500",
    "freeway": 5,
    "direction": "N",
    "vdstype": "ML",
    "district": 4,
    "versions": ["2014-01-01", "2014-02-01"],
    "geojson": POINT,
}
NUMBERS = [
    0,
    100,
    0.001,
    1e-9,
    -0.5,
    12.0,
    123.594493275427,
    0.30000000000000004,
    2**53 + 1,
    10**15,
    "1.25",
    None,
]
CHANGES = [
    *[{"abs_pm": number} for number in NUMBERS],
    *[
        {"name": name}
        for name in ("", "é😀/\x7f", 'a"b', "a\tb", "$1\\", "},{", '},{"name":', "[x]")
    ],
    {"versions": []},
    {"versions": ["2014-02-01", "2014-01-01"]},
    {"geojson": None},
    {"geojson": POINT | {"coordinates": [38, -120.5]}},
    {"extra": None},
]


def compact(value):
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def get_json_serializations(value):
    return [
        compact(value),
        json.dumps(value),
        json.dumps(value, sort_keys=True, separators=(",", ":")),
    ]


def test_digests_match_if_and_only_if_years_are_equal(spark):
    base_year = {"properties": [RECORD, RECORD | {"lanes": 2}]}
    reordered_year = {"properties": base_year["properties"][::-1]}
    years = [{"properties": [RECORD, RECORD | change]} for change in CHANGES]
    years += [
        base_year,
        base_year | {"copy": base_year},
        base_year | {"copy": reordered_year},
        [base_year],
        [reordered_year],
        {"properties": base_year},
    ]
    years += [
        {"properties": compact([RECORD])},
        {"properties": RECORD},
        {"properties": []},
        {"properties": None},
        {},
    ]
    rows = [
        (str(index), text)
        for index, year in enumerate(years)
        for text in get_json_serializations({"2014": year})
    ]
    rows.append((str(years.index(base_year)), compact({"2014": reordered_year})))
    documents = spark.createDataFrame(rows, "doc_id string, doc string")
    actual = set(
        collect_sorted_tuples(
            documents.withColumn(
                "doc", digests.year_digests(F.col("doc")).cast("string")
            )
        )
    )
    assert len(actual) == len({digest for _, digest in actual}) == len(years)


def test_properties_digest_matches_for_raw_and_parsed_json(spark):
    texts = [
        (text,)
        for change in CHANGES
        for text in get_json_serializations([RECORD | change, RECORD])
    ]
    digests_match = digests.properties_text_digest(
        F.col("text")
    ) == digests.properties_digest(F.parse_json("text"))
    assert spark.createDataFrame(texts, "text string").filter(
        digests_match
    ).count() == len(texts)


def test_malformed_json_with_valid_records_has_null_digests(spark):
    text = compact({"2014": {"properties": [RECORD]}})
    malformed_docs = [
        None,
        text[:-1],
        f"{text},",
        f'{{"2014":"{text}"}}',
        *[text.replace(" ", char) for char in "\x01\n"],
    ]
    documents = spark.createDataFrame(
        [("1", doc) for doc in malformed_docs], "doc_id string, doc string"
    )
    assert documents.filter(digests.year_digests(F.col("doc")).isNotNull()).isEmpty()


def test_synced_records_are_verified_without_canonicalizing_numbers(
    spark, tables, monkeypatch
):
    data = tables(
        detectors=[(1, "Elm St", "R1.0", 1.25, 38, -120.5), (2,)],
        detector_versions=[
            (1, "2014-01-01", 2, 0.5),
            (1, "2014-02-01", 3),
            (2, "2015-01-01"),
        ],
        point_links=[(1, 7)],
        geo_points=[(7, -120.5, 38.25)],
    )
    updates = extract_updates(SourceTables.read(spark, data))
    synced_docs = render_documents(updates)
    monkeypatch.setattr(
        J, "_with_canonical_numbers", lambda text: F.raise_error(text).cast("string")
    )
    assert collect_sorted_tuples(verify_sync(updates, synced_docs, synced_docs)) == [
        ("1", 2014, "synced"),
        ("2", 2015, "synced"),
    ]


def test_flat_documents_skip_parsing_and_match_parsed_digests(spark, monkeypatch):
    def compute_digests(texts):
        documents = spark.createDataFrame(
            [(str(n), text) for n, text in enumerate(texts)],
            "doc_id string, doc string",
        )
        return dict(
            documents.withColumn("doc", digests.year_digests(F.col("doc"))).collect()
        )

    extra_fields = {
        "row": 1,
        "chains": [3, None, "]"],
        "raw": "a,b:}",
        "raw_2": "1",
        "2013": 0.5,
    }
    years = [
        {"properties": [RECORD | {"abs_pm": number}, RECORD]}
        for number in NUMBERS
        if number != 1e-9
    ]
    years += [{}, {"row": 1}, extra_fields, extra_fields | years[0]]
    bodies = [
        {"_id": "}", "2015": year, "2014": {"properties": [RECORD]}} for year in years
    ] + [{"_id": "1"}]
    expected = compute_digests(map(json.dumps, bodies))
    monkeypatch.setattr(
        F, "try_parse_json", lambda text: F.raise_error(text).cast("variant")
    )
    assert (
        compute_digests(
            compact(body).replace(":1.25,", ":1.2500000000000000010,")
            for body in bodies
        )
        == expected
    )
    assert (
        compute_digests(get_json_serializations(body)[2] for body in bodies) == expected
    )


def test_flat_document_with_duplicate_keys_has_null_digests(spark):
    properties_json = f'"properties":{compact([RECORD])}'
    texts = [
        '{"2014":{},"2014":{}}',
        '{"a":1,"2014":{},"a":2}',
        '{"2014":{"a":1,"b":1,"a":1},"2015":{}}',
    ]
    texts.append(f'{{"2014":{{{properties_json},{properties_json}}}}}')
    documents = spark.createDataFrame(
        [("1", doc) for doc in texts], "doc_id string, doc string"
    )
    assert documents.filter(digests.year_digests(F.col("doc")).isNotNull()).isEmpty()
