"""Score texts with a hidden Markov language model trained on the full corpus.

Each state emits an end-of-text symbol, a frequent word, or one of ``NUM_WORD_CLASSES`` classes to which all other
words are assigned by suffix hash. Within a class, a word's probability is proportional to its smoothed count. This
bounds the size of the HMM, while per-word counts stay in a table that is never fully collected to the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopledger.functions.common import coalesce_zero
from loopledger.llm.arrays import concat_ranges, find_row_indices, row_sums, mix64
from loopledger.llm.chunks import (
    CHUNK_BYTES,
    Columns,
    build_list_array,
    map_chunks,
    pack_buffer,
    unpack_buffer,
)
from loopledger.llm.corpus import select_id_and_text
from loopledger.llm.hmm import HiddenMarkovModel
from loopledger.llm.words import LOWERCASE_TABLE, Words
from loopledger.operators.skew import salted_join
from loopledger.workspace import materialize

SMOOTHING = 0.1
NUM_WORD_CLASSES = 1024
# Minimum count for a word to get its own symbol. Rarer words train the classes to model out-of-vocabulary words.
MIN_SYMBOL_COUNT = 5
# Symbol id order: word classes, end-of-text, then frequent words.
_END_SYMBOL = NUM_WORD_CLASSES
_SYMBOL_DTYPE = np.dtype("<u2")
_LARGE_CHUNK_BYTES = 4 * CHUNK_BYTES
_SCORED_SCHEMA = "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, score double, unlisted array<binary>"


@dataclass(frozen=True)
class Lexicon:
    """The most frequent ``words`` and their ``counts``. The first ``own`` words have dedicated symbols."""

    words: pa.Array
    counts: np.ndarray
    own: int

    def look_up(self, words: Words, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's rank (-1 if not in the lexicon) and the texts' symbols, including end-of-text."""
        ranks = pc.index_in(strings, self.words).fill_null(-1).to_numpy()
        symbols = np.where(
            (0 <= ranks) & (ranks < self.own),
            _END_SYMBOL + 1 + ranks,
            _assign_word_classes(words),
        )
        return ranks, np.insert(
            symbols.astype(_SYMBOL_DTYPE), words.bounds[1:], _END_SYMBOL
        )

    def symbols(self, words: Words) -> np.ndarray:
        """Encode the texts as symbols. Only the first ``own`` lexicon entries need to be searched."""
        return replace(self, words=self.words[: self.own]).look_up(
            words, words.strings()
        )[1]


@dataclass(frozen=True)
class LanguageModel:
    """A trained HMM with its full training ``vocabulary`` and the totals used to normalize counts to probabilities."""

    chain: HiddenMarkovModel
    vocabulary: DataFrame
    lexicon: Broadcast[Lexicon]
    class_masses: np.ndarray
    n_texts: int
    n_tokens: int
    n_distinct: int

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        states: int = 8,
        iterations: int = 8,
        window: int = 512,
        symbol_words: int = 2**14,
        listed_words: int = 2**18,
        seed: int = 0,
    ) -> LanguageModel:
        """Train the model with Baum-Welch on every token of every row, including duplicates.

        Texts are split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended; a null or
        empty text has only that token. Training uses sequences of up to ``window`` tokens to bound the memory
        of the backward pass. At most ``listed_words`` counts are broadcast and the rest are joined, which
        does not affect scores. With empty input, all symbols are equally likely.
        """
        if symbol_words > min(listed_words, np.iinfo(_SYMBOL_DTYPE).max - _END_SYMBOL):
            raise ValueError("symbol_words must fit both listed_words and 16 bits")
        texts = select_id_and_text(documents).select("text")
        vocabulary = materialize(_count_words(texts))
        n_texts = texts.count()
        lexicon_threshold, symbol_threshold = _find_count_thresholds(
            vocabulary, listed_words, symbol_words
        )
        top_words = vocabulary.filter(F.col("count") >= lexicon_threshold).toArrow()
        top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
        counts = top_words["count"].to_numpy()
        n_word_symbols = int((counts >= max(symbol_threshold, MIN_SYMBOL_COUNT)).sum())
        words = top_words["word"].combine_chunks().cast(pa.large_binary())
        lexicon = texts.sparkSession.sparkContext.broadcast(
            Lexicon(words, counts, n_word_symbols)
        )

        token_counts, class_sizes = np.zeros((2, NUM_WORD_CLASSES), np.int64)
        for word_class, *totals in (
            vocabulary.groupBy("word_class").agg(F.sum("count"), F.count("*")).collect()
        ):
            token_counts[word_class], class_sizes[word_class] = totals
        n_tokens = int(token_counts.sum()) + n_texts
        n_distinct = int(class_sizes.sum()) + bool(n_texts)
        symbol_word_classes = top_words["word_class"].to_numpy()[:n_word_symbols]
        np.subtract.at(token_counts, symbol_word_classes, counts[:n_word_symbols])
        np.subtract.at(class_sizes, symbol_word_classes, 1)

        hmm = HiddenMarkovModel.initial(
            np.concatenate([token_counts, [n_texts], counts[:n_word_symbols]]),
            states,
            seed,
        )
        sequences = materialize(_encode(texts, lexicon, window))
        for _ in range(iterations):
            hmm = _reestimate(hmm, sequences)
        return cls(
            hmm,
            vocabulary,
            lexicon,
            token_counts + SMOOTHING * (class_sizes + 1),
            n_texts,
            n_tokens,
            n_distinct,
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``unigram_score`` and ``score`` per row.

        ``score`` is the exact log10 probability of the full text under the model; ``unigram_score`` uses only
        smoothed word counts. A null or empty text counts as one token. Each input row produces one output row, even
        with a null or duplicate id, so empty input produces empty output. Other input columns are ignored.
        """
        partial_scores = materialize(
            self._score_listed(documents).withColumn(
                "row", F.monotonically_increasing_id()
            )
        )
        unlisted_words = partial_scores.select(
            "row", F.explode("unlisted").alias("word")
        )
        corrections = (
            salted_join(unlisted_words, self.vocabulary, "word", ["row"])
            .groupBy("row")
            .agg(
                F.count("*").alias("more_known"),
                F.sum(F.log10(1 + F.col("count") / SMOOTHING)).alias("gain"),
            )
        )
        mass = self.n_tokens + SMOOTHING * (self.n_distinct + 1)
        return partial_scores.join(corrections, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + coalesce_zero("more_known")).alias("n_known"),
            (
                F.col("log_counts")
                + coalesce_zero("gain")
                - F.col("n_tokens") * math.log10(mass)
            ).alias("unigram_score"),
            (F.col("score") + coalesce_zero("gain")).alias("score"),
        )

    def _score_listed(self, documents: DataFrame) -> DataFrame:
        """Score texts using only the broadcast lexicon, treating ``unlisted`` words as unseen."""
        lexicon, n_texts = self.lexicon, self.n_texts
        hmm_bc = documents.sparkSession.sparkContext.broadcast(self.chain)
        log_masses = np.log10(self.class_masses)

        def score_chunk(chunk: pa.RecordBatch) -> Columns:
            words = Words.of(chunk["text"], LOWERCASE_TABLE)
            strings = words.strings()
            ranks, symbols = lexicon.value.look_up(words, strings)
            log_counts = np.log10(np.append(lexicon.value.counts, 0) + SMOOTHING)[ranks]
            emitted = symbols[symbols != _END_SYMBOL]
            in_class_log_probs = np.where(
                emitted < NUM_WORD_CLASSES,
                log_counts - log_masses.take(emitted, mode="clip"),
                0,
            )
            unlisted = np.flatnonzero(ranks < 0)
            return {
                "doc_id": chunk["doc_id"],
                "n_tokens": words.counts + 1,
                "n_known": row_sums((ranks >= 0).astype(np.int64), words.bounds)
                + bool(n_texts),
                "log_counts": row_sums(log_counts, words.bounds)
                + math.log10(n_texts + SMOOTHING),
                "score": hmm_bc.value.log10_likelihoods(symbols, words.counts + 1)
                + row_sums(in_class_log_probs, words.bounds),
                "unlisted": build_list_array(
                    strings.take(unlisted),
                    find_row_indices(words.bounds, unlisted),
                    len(chunk),
                ),
            }

        return map_chunks(
            select_id_and_text(documents),
            score_chunk,
            _SCORED_SCHEMA,
            _LARGE_CHUNK_BYTES,
        )


def _assign_word_classes(words: Words) -> np.ndarray:
    return (mix64(words.endings(3)) % NUM_WORD_CLASSES).astype(np.int32)


def _count_words(texts: DataFrame) -> DataFrame:
    def count_chunk_words(chunk: pa.RecordBatch) -> Columns:
        distinct, counts = (
            Words.of(chunk["text"], LOWERCASE_TABLE).strings().value_counts().flatten()
        )
        return {
            "word": distinct,
            "word_class": _assign_word_classes(Words.of(distinct, LOWERCASE_TABLE)),
            "count": counts,
        }

    partial_counts = map_chunks(
        texts,
        count_chunk_words,
        "word binary, word_class int, count bigint",
        _LARGE_CHUNK_BYTES,
    )
    return partial_counts.groupBy("word", "word_class").agg(
        F.sum("count").alias("count")
    )


def _find_count_thresholds(vocabulary: DataFrame, *limits: int) -> list[int]:
    """For each limit, return a minimum count that selects at most that many words. Only a histogram is collected."""
    histogram = vocabulary.groupBy(F.floor(16 * F.log2("count"))).agg(
        F.max("count"), F.count("*")
    )
    bins = sorted((row[1:] for row in histogram.collect()), reverse=True)
    cumulative_words = np.cumsum([n_words for _, n_words in bins])
    max_counts = [count for count, _ in bins] + [0]
    return [
        max_counts[np.searchsorted(cumulative_words, limit, side="right")] + 1
        for limit in limits
    ]


def _encode(texts: DataFrame, lexicon: Broadcast[Lexicon], window: int) -> DataFrame:
    """Encode each window of a text as a row of packed ``symbols``, to avoid re-tokenizing on every iteration."""

    def encode_chunk(chunk: pa.RecordBatch) -> Columns:
        words = Words.of(chunk["text"], LOWERCASE_TABLE)
        symbols = lexicon.value.symbols(words)
        window_starts = np.flatnonzero(
            concat_ranges(np.zeros_like(words.counts), words.counts + 1) % window == 0
        )
        return {
            "symbols": pack_buffer(
                symbols, np.append(window_starts, len(symbols)) * _SYMBOL_DTYPE.itemsize
            )
        }

    return map_chunks(texts, encode_chunk, "symbols binary", _LARGE_CHUNK_BYTES)


def _reestimate(hmm: HiddenMarkovModel, sequences: DataFrame) -> HiddenMarkovModel:
    """Run one Baum-Welch iteration. The driver collects about one row per symbol, regardless of corpus size."""
    hmm_bc = sequences.sparkSession.sparkContext.broadcast(hmm)
    state_cols = [f"state_{state}" for state in range(len(hmm.start))]

    def compute_expected_counts(chunk: pa.RecordBatch) -> Columns:
        buffer, offsets = unpack_buffer(chunk["symbols"])
        counts = hmm_bc.value.expected_counts(
            np.frombuffer(buffer, _SYMBOL_DTYPE),
            np.diff(offsets) // _SYMBOL_DTYPE.itemsize,
        )
        nonzero_events = np.flatnonzero(counts.any(axis=0))
        return {
            "event": nonzero_events,
            **dict(zip(state_cols, counts[:, nonzero_events])),
        }

    schema = ", ".join(["event bigint", *[f"{name} double" for name in state_cols]])
    summed = (
        map_chunks(sequences, compute_expected_counts, schema, sized_by="symbols")
        .groupBy("event")
        .sum(*state_cols)
        .toArrow()
    )
    hmm_bc.unpersist()
    events, *totals = (column.to_numpy() for column in summed.columns)
    counts = np.zeros((len(state_cols), 1 + len(state_cols) + hmm.emissions.shape[1]))
    counts[:, events] = totals
    return HiddenMarkovModel.from_counts(counts)
