"""Tests for suffix arrays and benchmark overlap, checked against brute-force search."""

import hashlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from loopledger.llm import decontamination
from loopledger.llm.decontamination import (
    ContaminationRule,
    benchmark_overlap,
    decontaminate,
    longest_matches,
)
from loopledger.llm.jobs import contamination_report
from loopledger.llm.suffix_array import SuffixArray, sort_suffixes
from tests.llm.corpora import alphanumeric_words, make_documents_df, generate_text
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    read_table_rows,
    collect_sorted_tuples,
)

ITEM_SCHEMA = "item_id string, text string"


def brute_force(row, ngram_index):
    words = tuple(alphanumeric_words(row["text"]))
    matched_positions = set()
    item_ids = set()
    for size in {len(ngram) for ngram in ngram_index}:
        for start in range(len(words) - size + 1):
            if words[start : start + size] in ngram_index:
                matched_positions.update(range(start, start + size))
                item_ids |= ngram_index[words[start : start + size]] - {None}
    return {
        "doc_id": row["doc_id"],
        "n_words": len(words),
        "n_hit": len(matched_positions),
        "n_items": len(item_ids),
        "items_sha256": hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest(),
        "contaminated": bool(matched_positions)
        and 20 * len(matched_positions) >= len(words),
    }


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 1, 2, 2**30]), min_size=1, max_size=30),
    st.integers(1, 5),
)
def test_sort_suffixes_matches_naive_sort(symbols, repeats):
    symbols *= repeats
    assert sort_suffixes(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2), max_size=30),
    st.lists(st.sampled_from([-1, 1, 2, 3]), max_size=10),
)
def test_search_finds_all_common_substrings(symbols, query):
    index = SuffixArray(np.array([*symbols, 0]))
    actual = {
        (matches.length, index_pos, query_pos)
        for matches in index.search(np.array([*query, -1]))
        for index_pos, query_pos in zip(*index.occurrences(matches))
    }
    assert actual == {
        (length, index_pos, query_pos)
        for query_pos in range(len(query))
        for length in range(1, len(query) - query_pos + 1)
        for index_pos in range(len(symbols))
        if symbols[index_pos : index_pos + length]
        == query[query_pos : query_pos + length]
    }


def test_report_matches_brute_force_without_shuffle(spark, corpus, documents):
    ngram_index = defaultdict(set)
    for item in read_table_rows(corpus, "benchmark"):
        words = tuple(alphanumeric_words(item["text"]))
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index[words[start : start + 13]].add(item["item_id"])
    report = contamination_report(spark, corpus).drop(
        "longest_match", "match_word", "match_item"
    )
    assert "Exchange" not in get_physical_plan(report)
    assert_rows_equal(report, [brute_force(row, ngram_index) for row in documents])


def test_matches_report_offsets_and_respect_document_and_item_boundaries(spark):
    items = spark.createDataFrame(
        [("q1", "a b c d e f"), ("q2", "g h i j"), ("q3", "nowhere")], ITEM_SCHEMA
    )
    documents = make_documents_df(
        spark, [(4, "a b c x C, d e f g h"), (2, "i j x b"), (3, "c d")]
    ).coalesce(1)
    assert collect_sorted_tuples(
        benchmark_overlap(documents, items, ContaminationRule(window=3))
    ) == [
        (2, 4, 0, False, [], [], 0, None, None, None),
        (3, 2, 0, False, [], [], 0, None, None, None),
        (4, 10, 7, True, ["q1"], [(0, 3), (4, 8)], 4, 4, "q1", 2),
    ]
    assert collect_sorted_tuples(longest_matches(documents.repartition(2), items)) == [
        ("q1", 4, 2, 4, 4),
        ("q2", 2, 0, 4, 8),
    ]


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    excerpt = generate_text(0, 13)
    rows = [
        (1, f"{excerpt} {generate_text(1, 247)}"),
        (2, f"{excerpt} {generate_text(2, 248)}"),
        (3, generate_text(0, 12)),
        (None, None),
    ]
    documents = make_documents_df(spark, rows)
    decontaminated = decontaminate(
        documents, spark.createDataFrame([("q", generate_text(0, 40))], ITEM_SCHEMA)
    )
    assert decontaminated.columns == documents.columns
    assert set(decontaminated.collect()) == set(
        documents.filter("doc_id is distinct from 1").collect()
    )


def test_sharding_benchmark_does_not_change_results(spark, monkeypatch):
    words = generate_text(0, 90).split()
    overlapping_items = [
        (f"q{start}", " ".join(words[start : start + 15 + start // 9]))
        for start in (0, 9, 25, 60)
    ]
    items = spark.createDataFrame([*overlapping_items, (None, words[-1])], ITEM_SCHEMA)
    rows = [
        (1, generate_text(0, 900)),
        (1, generate_text(0, 900)),
        (None, generate_text(0, 20)),
        (2, generate_text(0, 9000)),
        (3, None),
    ]
    documents = (
        make_documents_df(spark, rows).select("doc_id", "text", "key").coalesce(1)
    )

    def collect_results():
        return [
            collect_sorted_tuples(job(documents, items))
            for job in (benchmark_overlap, decontaminate, longest_matches)
        ]

    unsharded_results = collect_results()
    monkeypatch.setattr(decontamination, "PART_BYTES", 200)
    assert collect_results() == unsharded_results
