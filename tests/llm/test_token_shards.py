"""Exact round-trip tests for Re-Pair grammars and token shards."""

import os
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Regex, Tokenizer, normalizers, pre_tokenizers

from loopledger.llm.jobs import TOKENIZER_FILE, token_index
from loopledger.llm.repair import RePairGrammar
from loopledger.llm.token_shards import TokenShards
from loopledger.llm.tokenizing import Encoder
from loopledger.llm.word_memory import TokenSequences, WordTokenCache
from loopledger.llm.words import CASE_SENSITIVE_TABLE, Words
from tests.llm.corpora import make_documents_df, generate_text
from tests.support import assert_rows_equal, collect_rows, collect_sorted_tuples

PHRASES = st.lists(
    st.tuples(
        st.lists(st.sampled_from([0, 1, 2, 70_000]), max_size=5), st.integers(1, 40)
    ),
    max_size=8,
)
PIECES = [
    "the",
    "İS",
    "J",
    "̌",
    "ΟΣ",
    "é",
    "'s",
    "'",
    ".",
    ",",
    "!",
    "`",
    "7",
    "<|endoftext|>",
    " ",
    "\n",
    " ",
]


def tokenizer_file(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def encoder():
    return Encoder.from_file(tokenizer_file(), 2, by_word=True)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@settings(deadline=None)
@given(PHRASES, st.data())
def test_serialized_grammar_round_trips_and_extracts_any_range(phrases, data):
    ids = [
        5,
        *[
            token_id
            for phrase, repetitions in phrases
            for token_id in phrase * repetitions
        ],
    ]
    grammar = RePairGrammar.from_bytes(
        **RePairGrammar.compress(np.array(ids, np.uint32)).to_bytes()
    )
    assert grammar.expand().tolist() == ids
    start = data.draw(st.integers(0, len(ids) - 1))
    stop = data.draw(st.integers(start + 1, len(ids) + 2))
    assert grammar.extract(start, stop).tolist() == ids[start:stop]


@pytest.mark.parametrize("period", [1, 50, 40_000])
def test_nested_rules_compress_periodic_sequences(period):
    ids = np.tile(
        np.random.default_rng(0).permutation(period), max(12, 4000 // period)
    ).astype(np.uint32)
    grammar = RePairGrammar.compress(ids)
    assert np.array_equal(grammar.expand(), ids)
    assert len(grammar.sequence) < len(ids) / 100 and grammar.lengths.max() > 100


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(PIECES) | st.text(max_size=3), max_size=12).map(
            "".join
        ),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    ids, lengths = encoder.encode(pa.array(texts))
    assert ids.tolist() == [token_id for text in texts for token_id in ids_of(text)]
    assert lengths.tolist() == [len(ids_of(text)) for text in texts]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text(st.characters(max_codepoint=255, categories=["L"]), min_size=1),
        min_size=1,
    ).map(" ".join)
)
def test_latin1_word_encoding_matches_reference_tokenizer(encoder, ids_of, text):
    assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)


@pytest.mark.parametrize(
    "change",
    ["keeps case", "strips accents", "splits at capitals", "has an added word"],
)
def test_per_word_encoding_respects_tokenizer_configuration(change):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    text = "Éloge of unloopable eBooks Straße"
    if change == "keeps case":
        tokenizer.normalizer = normalizers.NFC()
    elif change == "strips accents":
        tokenizer.normalizer = normalizers.BertNormalizer()
    elif change == "splits at capitals":
        tokenizer.normalizer = normalizers.NFC()
        tokenizer.pre_tokenizer = pre_tokenizers.Split(
            Regex(r"\p{Lu}?\p{Ll}+|\S"), "removed", invert=True
        )
    else:
        tokenizer.add_tokens(["loopab"])
    ids, _ = Encoder(tokenizer.to_str(), 2, by_word=True).encode(pa.array([text]))
    assert ids.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 2]


def bytes_as_ids(words):
    """Encode each word as its reversed trailing bytes. Some words get no tokens and some overflow a cache slot."""
    encoded_words = [word[::-1][: len(word) % 14] for word in words.to_pylist()]
    return TokenSequences(
        np.array(list(b"".join(encoded_words)), np.uint32),
        np.array(list(map(len, encoded_words)), np.int64),
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.tuples(st.sampled_from([1, 7, 13, 15, 22]), st.text("ab\0", max_size=3))
        )
    )
)
def test_cache_returns_correct_tokens_despite_slot_collisions(chunks):
    cache = WordTokenCache(255, slot_bits=1)
    for chunk in chunks:
        words = Words.of(
            pa.array(
                [
                    " ".join(
                        "x" * prefix_length + suffix for prefix_length, suffix in chunk
                    )
                ]
            ),
            CASE_SENSITIVE_TABLE,
        )
        for actual, expected in zip(
            cache.spell(words, bytes_as_ids), bytes_as_ids(words.strings())
        ):
            assert actual.tolist() == expected.tolist()


def test_cached_words_are_not_reencoded():
    cache, encode_calls = WordTokenCache(255), []

    def encode(words):
        encode_calls.append(words.to_pylist())
        return bytes_as_ids(words)

    for text in ("one two one", "two three one"):
        cache.spell(Words.of(pa.array([text])), encode)
    assert encode_calls == [[b"one", b"two"], [b"three"]]


def test_whitespace_preserving_tokenizer_requires_full_text_encoding():
    path = tokenizer_file("byte_bpe_50k.json")
    text = "Two  words\n"
    with pytest.raises(ValueError, match="word by word"):
        Encoder.from_file(path, 9, by_word=True)
    ids, _ = Encoder.from_file(path, 9).encode(pa.array([text, ""]))
    assert ids.tolist() == [
        *Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids,
        9,
        9,
    ]


def test_shards_contain_every_document_in_order(spark, corpus, documents, ids_of):
    rows = collect_rows(token_index(spark, corpus).orderBy("start"))
    sort_keys = [(row["doc_id"] is None, row["doc_id"]) for row in rows]
    assert sort_keys == sorted(sort_keys)
    assert [row.pop("start") for row in rows] == list(
        accumulate((row["n_tokens"] for row in rows), initial=0)
    )[:-1]
    encoded = [
        (row["doc_id"], np.array(ids_of(row["text"]), "<u4")) for row in documents
    ]
    assert_rows_equal(
        rows,
        [
            {"doc_id": doc_id, "n_tokens": len(ids), "ids_crc32": zlib.crc32(ids)}
            for doc_id, ids in encoded
        ],
    )


def test_read_range_spans_shards_and_partitions(
    spark, as_if_large, encoder, ids_of, out_dir
):
    rows = [(doc_id, generate_text(doc_id % 9, 30 + doc_id)) for doc_id in range(60)]
    documents_df = make_documents_df(spark, reversed(rows))
    token_shards = TokenShards.write(documents_df, out_dir, encoder, shard_bytes=1500)
    all_ids = [token_id for _, text in rows for token_id in ids_of(text)]
    assert (
        token_shards.shards().count()
        > token_shards.shards().select("part").distinct().count()
        > 1
    )
    for start, stop in [(0, 1), (777, 6000), (len(all_ids) - 3, 10**9), (50, 50)]:
        assert [
            token_id
            for _, ids in collect_sorted_tuples(token_shards.read_range(start, stop))
            for token_id in ids
        ] == all_ids[start:stop]
    with pytest.raises(AnalysisException, match="already exists"):
        TokenShards.write(documents_df, out_dir, encoder)
