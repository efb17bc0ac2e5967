"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from loopledger.llm.jaccard_join import JaccardJoin
from loopledger.llm.jobs import near_duplicate_classes
from loopledger.llm.minhash import LshBanding, pairwise_intersection_sizes, shingle_sets
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    shingles,
)
from tests.support import assert_rows_equal, collect_sorted_tuples


def brute_force(rows):
    sets = [shingles(text) for _, text in rows]
    neighbors = [
        [
            j
            for j, right in enumerate(sets)
            if i != j and left and 9 * len(left & right) >= 4 * (len(left) + len(right))
        ]
        for i, left in enumerate(sets)
    ]
    for i, (doc_id, _) in enumerate(rows):
        component, frontier = {i}, {i}
        while frontier := {j for node in frontier for j in neighbors[node]} - component:
            component |= frontier
        min_doc_id = min({rows[node][0] for node in component} - {None}, default=None)
        yield {
            "doc_id": doc_id,
            "class_id": min_doc_id,
            "n_links": len(neighbors[i]),
            "class_size": len(component),
        }


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_picks_most_selective_banding_that_meets_target_recall():
    assert JaccardJoin().banding == LshBanding(bands=31, rows=6)
    assert LshBanding(30, 6).recall(0.8) < 0.9999 <= LshBanding(31, 6).recall(0.8)
    with pytest.raises(ValueError, match="cannot reach"):
        LshBanding.for_recall(0.1, 0.9999, max_hashes=10)


def test_band_collision_rate_matches_expected_probability():
    texts = [
        generate_text(seed, num_words) for seed in range(400) for num_words in (104, 84)
    ]
    buckets = LshBanding(31, 6).buckets(shingle_sets(pa.array(texts), 5))
    collisions = (buckets[::2] == buckets[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(31 * 0.8**6, rel=0.05)
    assert collisions.var() == pytest.approx(31 * 0.8**6 * (1 - 0.8**6), rel=0.25)


def test_intersection_sizes_are_exact_across_multiple_chunks():
    rng = random.Random(0)
    sets = [set(rng.sample(range(5000), rng.randint(1, 2000))) for _ in range(12)]
    overlaps = pairwise_intersection_sizes(
        np.array([item for items in sets for item in items]),
        np.array(list(map(len, sets))),
    )
    assert all(
        overlaps[i, j] == len(sets[i] & sets[j])
        for i in range(12)
        for j in range(12)
        if i != j
    )


def test_classes_and_link_counts_match_brute_force(spark, corpus, documents):
    expected = brute_force([(row["doc_id"], row["text"]) for row in documents])
    assert_rows_equal(near_duplicate_classes(spark, corpus), list(expected))


def test_dense_clusters_chains_and_borderline_pairs_are_exact_with_small_blocks(
    spark, as_if_large
):
    rng = random.Random(1)
    dense_cluster = [
        apply_random_edits(generate_text(0, 150), rng.randrange(5), rng)
        for _ in range(150)
    ]
    chain = [
        " ".join(generate_text(1, 400).split()[start : start + 104])
        for start in range(0, 290, 10)
    ]
    boilerplate = [
        f"{generate_text(2, 90)} {generate_text(100 + i, 5 + i % 30)}"
        for i in range(120)
    ]
    borderline = [
        generate_text(3, 104),
        generate_text(3, 84),
        generate_text(4, 104),
        generate_text(4, 83),
    ]
    texts = dense_cluster + chain + boilerplate + borderline
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    assert_rows_equal(
        JaccardJoin(block_size=16).classes(make_documents_df(spark, rows)),
        list(brute_force(rows)),
    )


def test_large_near_duplicate_cluster_skips_pairwise_verification(spark, monkeypatch):
    candidate_counts = []
    original_verify = JaccardJoin._verify

    def verify_spy(self, candidates_df, sets):
        candidate_counts.append(candidates_df.count())
        return original_verify(self, candidates_df, sets)

    monkeypatch.setattr(JaccardJoin, "_verify", verify_spy)
    # Each copy has one unique word, so two copies differ twice as much from each other as from the original.
    words = generate_text(0, 110).split()
    copies = [
        " ".join([*words[: n % 110], f"own{n}", *words[n % 110 + 1 :]])
        for n in range(6000)
    ]
    documents_df = make_documents_df(spark, enumerate(copies + copies[:1] * 3000))
    class_counts_df = (
        JaccardJoin()
        .classes(documents_df)
        .groupBy("class_id", "n_links", "class_size")
        .count()
    )
    assert collect_sorted_tuples(class_counts_df) == [(0, 8999, 9000, 9000)]
    assert candidate_counts == [0]


def test_deduplicate_keeps_one_complete_row_per_class(spark):
    documents_df = make_documents_df(
        spark, [*EDGE_CASE_DOCUMENTS, EDGE_CASE_DOCUMENTS[-1], (13, None), (13, None)]
    )
    deduplicated_df = JaccardJoin().deduplicate(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    expected_df = make_documents_df(
        spark,
        [
            *[row for row in EDGE_CASE_DOCUMENTS if row[1] != generate_text(3, 60)],
            (13, None),
        ],
    )
    assert sorted(deduplicated_df.collect(), key=str) == sorted(
        expected_df.collect(), key=str
    )
