"""Tests for the JSON column expressions, using generated values and deliberately malformed JSON."""

import json

from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loopledger.functions import json_values as J
from loopledger.operators.merge import merge_documents
from loopledger.operators.nesting import UPDATE_SCHEMA
from loopledger.sources.schemas import SCHEMAS
from tests import naive
from tests.awkward import INVALID_DOCUMENTS
from tests.support import ABSENT, assert_rows_equal, parse_json

YEARS = st.sampled_from(["2013", "2014", "2015"])
NAMES = st.one_of(YEARS, st.just("properties"), st.text(max_size=4))
NUMBERS = st.integers(-(10**45), 10**45) | st.floats(
    allow_nan=False, allow_infinity=False
)
VALUES = st.recursive(
    st.none() | st.booleans() | NUMBERS | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(NAMES, children, max_size=4),
    max_leaves=10,
)
DOCUMENTS = st.dictionaries(
    NAMES, st.dictionaries(NAMES, VALUES, max_size=3) | VALUES, max_size=4
)


@settings(max_examples=12, deadline=None, derandomize=True, phases=[Phase.generate])
@given(
    st.lists(st.tuples(DOCUMENTS, st.sets(YEARS, min_size=1)), min_size=15, max_size=25)
)
def test_merge_matches_python_reference_implementation(spark, cases):
    json_by_id = {str(index): json.dumps(body) for index, (body, _) in enumerate(cases)}
    updates_by_id = {
        str(index): dict.fromkeys(years, [{"lanes": 2}])
        for index, (_, years) in enumerate(cases)
    }
    stored_df = spark.createDataFrame(
        [(doc_id, "", text) for doc_id, text in json_by_id.items()],
        SCHEMAS["stored_docs"],
    )
    updates_df = spark.createDataFrame(
        [
            (doc_id, dict.fromkeys(years, ('[{"lanes":2}]', 1, 0)))
            for doc_id, years in updates_by_id.items()
        ],
        UPDATE_SCHEMA,
    )
    expected = [
        {"doc_id": doc_id, "status": status, "doc": body}
        for doc_id, (status, body) in naive.merge(json_by_id, updates_by_id).items()
    ]
    assert_rows_equal(
        merge_documents(stored_df, updates_df).select("doc_id", "status", "doc"),
        expected,
        ["doc"],
    )


def test_parse_requires_exactly_one_valid_json_value(spark):
    texts = [
        *INVALID_DOCUMENTS,
        None,
        " ",
        "1,2",
        "{},",
        "[1,]",
        '{"a":01}',
        '"tab\there"',
        " {} \n",
        "[]",
        "-0.5e3",
    ]
    parsed_df = spark.createDataFrame(
        [(text,) for text in texts], "text string"
    ).select("text", J.parse(F.col("text")).isNotNull())
    assert dict(parsed_df.collect()) == {
        text: parse_json(text) is not ABSENT for text in texts
    }


def test_digests_follow_json_value_equality(spark):
    long_text = json.dumps(['\\"' * 100_000, 0.0001])
    cases = [
        ('{"a": 1, "b": [2]}', '{"b":[2.0],"a":1e0}', True, True),
        ("90.628000000000000114", "90.628", True, True),
        ("-123.594493275427", "-123.5944932754270000001", True, True),
        ("-123.594493275427", "-1.23594493275427e2", True, True),
        ("-123.594493275427", "-123.5944932754271", False, False),
        ("900719925474099.2", "900719925474099.3", True, True),
        ("-0e0", "0", True, True),
        (
            "[1e15, 1e-14, 1e30]",
            f"[{10**15}, 0.00000000000001, {10**30 + 1}]",
            True,
            True,
        ),
        ("9007199254740993", "9007199254740992", True, True),
        ("0.30000000000000004", "0.3", False, False),
        ("1e-30", "0", False, False),
        ("[]", "{}", False, False),
        ('"\\u00e9"', '"é"', True, True),
        (long_text, long_text.replace("0.0001", "1E-4"), True, True),
        ('"1.0"', '"1"', False, False),
        ('["\\"1.0"]', '["\\"1"]', False, False),
        ('{"1.0": 1}', '{"1": 1}', False, False),
        ('"3"', "3", False, False),
        ('{"a": null}', "{}", False, False),
        ("null", None, False, False),
        (None, None, True, True),
        ("[1, 2]", "[2e0, 1]", False, True),
        ("[1, 1, 2]", "[1, 2, 2]", False, False),
        ("[[1, 2]]", "[[2, 1]]", False, False),
    ]
    left = F.parse_json("left")
    right = F.parse_json("right")
    comparison_df = spark.createDataFrame(
        [case[:2] for case in cases], "left string, right string"
    ).select(
        *[
            digest(left).eqNullSafe(digest(right))
            for digest in (J.digest, J.digest_in_any_order)
        ]
    )
    assert [tuple(row) for row in comparison_df.collect()] == [
        case[2:] for case in cases
    ]


def test_accessors_return_null_on_type_mismatch(spark):
    cases = {
        '"3"': ("string", "3", None, None),
        "3": ("number", None, 3.0, 3),
        "3.0": ("number", None, 3.0, 3),
        "3e2": ("number", None, 300.0, 300),
        "3.5": ("number", None, 3.5, None),
        "1e-30": ("number", None, 1e-30, None),
        "2147483648": ("number", None, 2147483648.0, None),
        "true": ("boolean", None, None, None),
        "null": ("null", None, None, None),
        "[3]": ("array", None, None, None),
        "{}": ("object", None, None, None),
        None: (None, None, None, None),
    }
    value = F.parse_json("text")
    result_df = spark.createDataFrame(
        [(text,) for text in cases], "text string"
    ).select(
        J.kind(value),
        J.as_string(value),
        J.as_number(value),
        J.as_integer(value, "int"),
    )
    assert [tuple(row) for row in result_df.collect()] == list(cases.values())
