"""Tests for the hidden Markov model, checked by enumerating all state paths, and the language model built on it."""

import math
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from loopledger.llm.hmm import HEAD_SYMBOLS, PIECE_SYMBOLS, HiddenMarkovModel
from loopledger.llm.jobs import language_model_scores
from loopledger.llm.language_model import LanguageModel
from tests.llm.corpora import (
    make_documents_df,
    is_held_out,
    generate_text,
    spaced_words,
)
from tests.support import assert_rows_equal, collect_rows, collect_sorted_tuples

SEQUENCES = [[0, 1], [2, 2, 0, 3, 1], [3], [1, 0, 0, 2, 3], [2, 1, 3]]
PACKED_SEQUENCES = np.concatenate(SEQUENCES), np.array(list(map(len, SEQUENCES)))
HMM = HiddenMarkovModel.from_counts(np.random.default_rng(1).random((3, 1 + 3 + 4)))


def compute_path_probabilities(symbols):
    return {
        path: HMM.start[path[0]]
        * HMM.moves[path[:-1], path[1:]].prod()
        * HMM.emissions[path, symbols].prod()
        for path in product(range(3), repeat=len(symbols))
    }


def test_forward_algorithm_matches_sum_over_all_paths():
    expected = [
        math.log10(sum(compute_path_probabilities(symbols).values()))
        for symbols in SEQUENCES
    ]
    assert HMM.log10_likelihoods(*PACKED_SEQUENCES) == pytest.approx(
        expected, rel=1e-12
    )


def test_scaling_prevents_underflow_on_long_sequences():
    uniform_hmm = HiddenMarkovModel(HMM.start, HMM.moves, np.full((3, 10), 0.1))
    assert uniform_hmm.log10_likelihoods(
        np.arange(5000) % 10, np.array([5000])
    ) == pytest.approx([-5000])


def test_chunked_scoring_matches_single_forward_pass():
    # Use high self-transition probabilities so the state carried over between chunks affects the score.
    sticky_hmm = HiddenMarkovModel(
        HMM.start, 0.97 * np.eye(3) + 0.03 * HMM.moves, HMM.emissions
    )

    def score_single_pass(symbols):
        log_likelihood, prior = 0.0, sticky_hmm.start
        for symbol in symbols:
            alpha = prior * sticky_hmm.emissions[:, symbol]
            log_likelihood = log_likelihood + math.log10(alpha.sum())
            prior = alpha / alpha.sum() @ sticky_hmm.moves
        return log_likelihood

    lengths = HEAD_SYMBOLS + np.array(
        [1, -1, 7 * PIECE_SYMBOLS + 5, 0, PIECE_SYMBOLS, 1 - HEAD_SYMBOLS]
    )
    sequences = [
        np.random.default_rng(length).integers(4, size=length) for length in lengths
    ]
    scores = sticky_hmm.log10_likelihoods(np.concatenate(sequences), lengths)
    assert scores == pytest.approx(list(map(score_single_pass, sequences)), rel=1e-12)


def test_expected_counts_weight_each_path_by_its_posterior():
    expected = np.zeros((3, 1 + 3 + 4))
    for symbols in SEQUENCES:
        path_probabilities = compute_path_probabilities(symbols)
        for path, probability in path_probabilities.items():
            transitions = [
                (state, 1 + next_state) for state, next_state in pairwise(path)
            ]
            for cell in [
                (path[0], 0),
                *transitions,
                *[(state, 4 + symbol) for state, symbol in zip(path, symbols)],
            ]:
                expected[cell] += probability / sum(path_probabilities.values())
    assert HMM.expected_counts(*PACKED_SEQUENCES) == pytest.approx(expected, rel=1e-4)


def test_token_counts_and_unigram_scores_match_reference(spark, corpus, documents):
    def tokenize(row):
        return [*spaced_words(row["text"]), None]

    counts = Counter(
        token
        for row in documents
        if not is_held_out(row["doc_id"], 10)
        for token in tokenize(row)
    )
    total = counts.total()
    smoothed_total = total + 0.1 * (len(counts) + 1)
    expected = [
        {
            "doc_id": row["doc_id"],
            "held_out": is_held_out(row["doc_id"], 10),
            "n_tokens": len(tokenize(row)),
            "n_known": sum(token in counts for token in tokenize(row)),
            "train_tokens": total,
            "base_score": round(
                sum(
                    math.log10((counts[token] + 0.1) / smoothed_total)
                    for token in tokenize(row)
                ),
                4,
            ),
        }
        for row in documents
    ]
    rows = collect_rows(language_model_scores(spark, corpus))
    assert all(-math.inf < row.pop("score") < 0 for row in rows)
    assert_rows_equal(
        [row | {"base_score": round(row["base_score"], 4)} for row in rows], expected
    )


def test_multi_state_model_outperforms_single_state_on_holdout(spark, samples):
    documents_df = spark.read.parquet(str(samples / "sf0.01" / "documents.parquet"))
    train_df = documents_df.filter("doc_id % 10 != 0")
    test_df = documents_df.filter("doc_id % 10 = 0")
    single_state_scores, multi_state_scores = (
        LanguageModel.fit(train_df, num_states, iterations)
        .score(test_df)
        .groupBy()
        .sum("score", "unigram_score")
        .first()
        for num_states, iterations in ((1, 1), (8, 5))
    )
    assert multi_state_scores[0] > 0.95 * max(single_state_scores)


def test_join_and_broadcast_scores_match_and_unseen_words_score_lower(spark):
    train_df = make_documents_df(
        spark, [(doc_id, generate_text(doc_id % 7, 100)) for doc_id in range(40)]
    ).repartition(3)
    test_df = make_documents_df(
        spark,
        enumerate(
            [generate_text(1, 50), " ".join(f"unseen{n}" for n in range(50)), None]
        ),
    )
    join_scores, broadcast_scores = (
        np.array(
            collect_sorted_tuples(
                LanguageModel.fit(train_df, 2, 1, 16, 4, broadcast_limit).score(test_df)
            )
        )
        for broadcast_limit in (4, 10_000)
    )
    assert join_scores == pytest.approx(broadcast_scores, rel=1e-5)
    assert join_scores[0, -1] > join_scores[1, -1]
