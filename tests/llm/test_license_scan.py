"""Tests for the suffix automaton and the license scan."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loopledger.llm.jobs import license_report
from loopledger.llm.license_scan import LicenseMatcher
from loopledger.llm.license_templates import NOTICES, PHRASES, Template
from loopledger.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import alphanumeric_words, generate_text, write_corpus
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
    collect_sorted_tuples,
)

TOKENS = st.lists(st.integers(0, 2), max_size=12)
MIT_LICENSE_TEXT = next(
    notice.text for notice in NOTICES if notice.text.startswith("Permission is hereby")
)


def brute_force(row):
    words = alphanumeric_words(row["text"])
    matches = [
        (offset, label)
        for label, text in PHRASES
        for offset in range(len(words))
        if words[offset : offset + len(text.split())] == text.split()
    ]
    return {
        "doc_id": row["doc_id"],
        "n_words": len(words),
        "n_base": len(matches),
        "first_word": min(matches, default=[None])[0],
        "last_word": max(matches, default=[None])[0],
        "base_labels": ",".join(sorted({label for _, label in matches})),
    }


@settings(deadline=None)
@given(st.lists(TOKENS, max_size=4), TOKENS)
def test_matching_statistics_and_end_positions_match_brute_force(sequences, tokens):
    def find_end_positions(pattern):
        return sorted(
            (sequence_id, end)
            for sequence_id, sequence in enumerate(sequences)
            for end in range(len(pattern), len(sequence) + 1)
            if sequence[end - len(pattern) : end] == pattern
        )

    automaton = SuffixAutomaton(sequences)
    for end, (state, length) in enumerate(
        automaton.matching_statistics(tokens), start=1
    ):
        assert length == max(
            (n for n in range(1, end + 1) if find_end_positions(tokens[end - n : end])),
            default=0,
        )
        assert not length or sorted(automaton.ends(state)) == find_end_positions(
            tokens[end - length : end]
        )


def test_report_matches_brute_force_without_a_shuffle(spark, corpus, documents):
    report_df = license_report(spark, corpus)
    assert "Exchange" not in get_physical_plan(report_df)
    rows = collect_rows(report_df)
    for row in rows:
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row.pop("labels").split(",")
        )
        assert bool(row["n_base"]) <= row.pop("score") <= 1
    assert_rows_equal(rows, list(map(brute_force, documents)))


def test_detects_edited_notices_but_not_fragments(spark, tmp_path):
    edited_notice = MIT_LICENSE_TEXT.replace(
        "this software", "the Made Up Widget Kit"
    ).replace("sublicense", "sub-license")
    texts = [
        f"{generate_text(1, 50)}\n# {edited_notice.upper()}",
        MIT_LICENSE_TEXT[:120],
        "Under the MIT License.",
        "under the MIT roof",
    ]
    rows = collect_sorted_tuples(
        license_report(spark, write_corpus(tmp_path, enumerate(texts))),
        "doc_id",
        "labels",
        "score",
    )
    assert [labels for _, labels, _ in rows] == ["mit", "", "mit", ""]
    assert [score for *_, score in rows] == pytest.approx([0.97, 0.2, 1, 0], abs=0.03)


def test_match_chaining_respects_template_order_and_max_gap():
    matcher = LicenseMatcher(
        [Template("x", "a b c d e f g h i j")], [], min_match=2, max_gap=2, min_words=4
    )
    texts = [
        "z a b c z z f g h i z",
        "f g h i a b c",
        "a b c z z z f g h",
        "a b c d c d e f g",
    ]
    assert matcher.scan(pa.array(texts))["notices"] == [
        [("x", 1, 10, 0.7, True, [(0, 3), (5, 9)])],
        [("x", 0, 4, 0.4, False, [(5, 9)])],
        [("x", 0, 3, 0.3, False, [(0, 3)])],
        [("x", 0, 9, 0.7, True, [(0, 4), (4, 7)])],
    ]


def test_rejects_templates_without_words():
    with pytest.raises(ValueError, match="needs a word"):
        LicenseMatcher([Template("x", "...")])
