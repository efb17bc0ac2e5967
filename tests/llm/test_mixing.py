"""Tests for source mixing, checked against a water-filling reference that uses exact fractions."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest

from loopledger.llm.jobs import source_mix
from loopledger.llm.mixing import Mixture
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_documents_df, spaced_words
from tests.support import collect_rows, collect_sorted_tuples


def compute_expected_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    capped_targets = {}
    while weights:
        size_per_weight = Fraction(
            sum(sizes.values()) - sum(capped_targets.values()), sum(weights.values())
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source in weights
            if weights[source] * size_per_weight > 3 * sizes[source]
        }
        if not newly_capped:
            break
        capped_targets |= newly_capped
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in newly_capped
        }
    return capped_targets | {
        source: weight * size_per_weight for source, weight in weights.items()
    }


def test_each_source_is_sampled_to_within_half_a_document_of_target(
    spark, corpus, documents
):
    source_sizes = Counter()
    sampled_sizes = Counter()
    document_sizes = defaultdict(Counter)
    for row in documents:
        source_sizes[row["source"]] += len(spaced_words(row["text"]))
        document_sizes[row["source"]][row["doc_id"], row["text"]] += len(
            spaced_words(row["text"])
        )
    targets = compute_expected_targets(source_sizes)
    rows = collect_rows(source_mix(spark, corpus))
    assert Counter((row["doc_id"], row["size"]) for row in rows) == Counter(
        (row["doc_id"], len(spaced_words(row["text"]))) for row in documents
    )
    for row in rows:
        assert row["source_size"] == source_sizes[row["source"]]
        assert row["target"] == pytest.approx(float(targets[row["source"]]))
        assert row["taken"] in [repetitions * row["size"] for repetitions in range(4)]
        sampled_sizes[row["source"]] += row["taken"]
    assert all(
        abs(sampled_sizes[source] - target) <= max(document_sizes[source].values()) / 2
        for source, target in targets.items()
    )


def test_redistributed_excess_can_cap_another_source(spark):
    rows = [
        (1, "w " * 10, "tiny"),
        (2, "w " * 100, "small"),
        (3, "w " * 800, None),
        (4, "w " * 90, "unwanted"),
    ]
    documents_df = make_documents_df(spark, rows)
    weights = {"tiny": 6, "small": 2, None: 2}
    assert collect_sorted_tuples(
        Mixture.plan(documents_df, weights).repetitions(),
        "doc_id",
        "target",
        "repetitions",
    ) == [
        (1, 30, 3),
        (2, 300, 3),
        (3, 670, 1),
        (4, 0, 0),
    ]
    all_capped_df = Mixture.plan(
        documents_df, weights, budget=10, max_epochs=2
    ).repetitions()
    assert collect_sorted_tuples(all_capped_df, "doc_id", "repetitions") == [
        (1, 2),
        (2, 2),
        (3, 2),
        (4, 0),
    ]


def test_apply_repeats_complete_rows_as_planned(spark):
    documents_df = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    mixture = Mixture.plan(documents_df, [5, 2, 1])
    mixed_df = mixture.apply(documents_df)
    planned_counts = Counter()
    for row in mixture.repetitions().collect():
        planned_counts[row.doc_id, row.source] += row.repetitions
    assert mixed_df.columns == documents_df.columns
    assert set(rows := mixed_df.collect()) <= set(documents_df.collect())
    assert Counter((row.doc_id, row.source) for row in rows) == planned_counts


def test_sampling_depends_on_seed_not_partitioning_with_skewed_sources(
    spark, as_if_large
):
    def sample_repetitions(num_partitions, seed):
        documents_df = spark.range(9000, numPartitions=num_partitions).selectExpr(
            "id AS doc_id",
            "repeat('w ', 1 + id % 7) AS text",
            "if(id % 3 = 0, 'cold', 'hot') AS source",
        )
        return collect_sorted_tuples(
            Mixture.plan(documents_df, [1], seed=seed).repetitions(),
            "doc_id",
            "repetitions",
        )

    assert (
        sample_repetitions(1, seed=0)
        == sample_repetitions(5, seed=0)
        != sample_repetitions(5, seed=1)
    )


@pytest.mark.parametrize("weights", [[], {"a": -1}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weight"):
        Mixture.plan(None, weights)
