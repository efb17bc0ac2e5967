"""Tests for word splitting and hashing, checked against regex-based reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from loopledger.llm.chunks import split_batches
from loopledger.llm.words import ALPHANUMERIC_TABLE, LOWERCASE_TABLE, Words
from tests.llm.corpora import alphanumeric_words, spaced_words

TEXTS = st.lists(
    st.text(st.sampled_from("aaabB9é😀_ ,\n\x00\x1c "), max_size=40), max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_word_splitting_matches_regex_on_sliced_arrays(texts):
    for translation_table, split in (
        (ALPHANUMERIC_TABLE, alphanumeric_words),
        (LOWERCASE_TABLE, spaced_words),
    ):
        words = Words.of(
            pa.array(["before", *texts, "after"]).slice(1, len(texts)),
            translation_table,
        )
        assert words.counts.tolist() == [len(split(text)) for text in texts]
        assert words.strings().to_pylist() == [
            word.encode() for text in texts for word in split(text)
        ]


@settings(deadline=None)
@given(
    st.lists(st.text(st.sampled_from("ab\x00"), min_size=1, max_size=30), max_size=30)
)
def test_hashes_are_equal_iff_words_are_equal(words):
    hashes = (
        Words.of(pa.array([" ".join(words), *words]), LOWERCASE_TABLE).hashes().tolist()
    )
    assert len(set(hashes)) == len(set(zip(words * 2, hashes))) == len(set(words))


def test_shingles_respect_document_boundaries_and_word_order():
    hashes, offsets = Words.of(
        pa.array(["a b c d", "", "b c d", "c b", "b c"])
    ).shingles(3)
    assert np.diff(offsets).tolist() == [2, 0, 1, 1, 1]
    assert hashes[1] == hashes[2] and len(set(hashes)) == 4


def test_split_batches_keeps_rows_intact_and_in_order():
    texts = ["ab", None, "c" * 50, "", "de", "fgh", "i"]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in split_batches([pa.record_batch({"text": texts})], 5)
    ]
    assert chunks == [["ab", None, "c" * 50], ["", "de", "fgh"], ["i"]]
