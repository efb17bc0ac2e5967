"""Tests for scaled MinHash (FracMinHash) sketches, checked against the exact shingle sets."""

import re

import pytest
from pyspark.sql import functions as F

from loopledger.llm.corpus import read_corpus
from loopledger.llm.fingerprints import (
    format_fingerprint,
    estimate_corpus_containment,
    estimate_containment,
    downscale,
    fingerprint,
    fingerprint_documents,
    merge,
    estimate_jaccard,
)
from tests.llm.corpora import make_documents_df, generate_text, shingles
from tests.support import assert_rows_equal, get_physical_plan, collect_sorted_tuples

PAGE = generate_text(0, 2000)
BOOK = generate_text(0, 40_000)


def compute_similarities(spark, pairs, scale):
    left, right = F.col("a"), F.col("b")
    texts = spark.createDataFrame(pairs, "a string, b string")
    sketches = texts.withColumns(
        {"a": fingerprint(left, scale), "b": fingerprint(right, scale)}
    )
    return [
        tuple(row)
        for row in sketches.select(
            estimate_jaccard(left, right), estimate_containment(left, right)
        ).collect()
    ]


def test_scale_one_keeps_all_shingles_without_python_udf_or_shuffle(
    spark, corpus, documents
):
    sketches = fingerprint_documents(read_corpus(spark, corpus), scale=1)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(sketches))
    expected = [
        {"doc_id": row["doc_id"], "kept": len(shingles(row["text"]))}
        for row in documents
    ]
    assert_rows_equal(
        sketches.select("doc_id", F.size("fingerprint.hashes").alias("kept")), expected
    )


def test_scale_one_estimates_are_exact(spark):
    pairs = [
        ("a b c d e f", "A, b c d e f g h"),
        ("a b", "a b"),
        ("a b", "b a"),
        (None, ""),
        ("", "a"),
    ]
    assert compute_similarities(spark, pairs, 1) == [
        (0.5, 1),
        (1, 1),
        (0, 0),
        (1, 1),
        (0, 0),
    ]


def test_containment_detects_excerpt_of_longer_document(spark):
    contained, partial, short = compute_similarities(
        spark, [(PAGE, BOOK), (f"{PAGE} {generate_text(1, 2000)}", BOOK), ("a", "b")], 8
    )
    assert contained == (pytest.approx(0.05, abs=0.01), 1)
    assert partial[1] == pytest.approx(0.5, abs=0.07)
    assert short == (0, 0)


def test_sketch_samples_expected_fraction_and_can_be_downscaled(spark):
    fine = fingerprint(F.col("text"), 8)
    coarse = fingerprint(F.col("text"), 64)
    documents = make_documents_df(spark, [(1, BOOK)])
    row = documents.select(
        F.size(fine.hashes),
        format_fingerprint(downscale(fine, 64)),
        format_fingerprint(coarse),
    ).first()
    assert row[0] == pytest.approx(40_000 / 8, rel=0.05)
    assert row[1] == row[2]


def test_merged_sketch_covers_union_of_documents(spark):
    corpus_sketch = merge(
        fingerprint_documents(
            make_documents_df(
                spark, [(1, PAGE), (2, generate_text(1, 2000)), (3, PAGE), (4, None)]
            )
        )
    )
    rows = [
        (1, f"{generate_text(0, 900)} {generate_text(1, 900)}"),
        (2, generate_text(2, 900)),
        (3, ""),
        (None, PAGE),
        (None, PAGE),
    ]
    containment_by_doc = dict(
        collect_sorted_tuples(
            estimate_corpus_containment(
                fingerprint_documents(make_documents_df(spark, rows)), corpus_sketch
            )
        )
    )
    assert containment_by_doc == {1: pytest.approx(1, abs=0.02), 2: 0, 3: None, None: 1}
