"""A toxicity classifier: sparse logistic regression on hashed word n-grams and skip-grams.

Spark counts the millions of features in the labelled texts and filters out those not associated with the
label. The reduced training set is small enough to fit sequentially with FTRL. Averaging per-shard models
instead would lose rare insults, because each shard retains different ones.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopledger.functions.common import coalesce_zero
from loopledger.llm.arrays import (
    GOLDEN_RATIO_64,
    is_run_start,
    lengths_to_row_indices,
    mix64,
    sorted_unique,
)
from loopledger.llm.chunks import Columns, filter_texts, build_list_array, map_chunks
from loopledger.llm.corpus import document_id, select_id_and_text
from loopledger.llm.ftrl import Ftrl, sigmoid
from loopledger.llm.words import Words
from loopledger.workspace import materialize

THRESHOLD = 0.5
# Maximum number of words between the two words of a skip-gram.
MAX_SKIP = 2
# Prefix lengths in bytes used as stems, so that inflected forms share features.
STEM_BYTES = (4, 6)
# Feature selection thresholds: minimum number of toxic examples and minimum G statistic (p = 0.0001).
MIN_TOXIC_EXAMPLES = 3
MIN_SIGNIFICANCE = 15
# Limits on data collected to the driver during fitting: candidate features and feature occurrences.
MAX_CANDIDATES = 2**20
MAX_OCCURRENCES = 2**25

_PREFILTER_BITS = 22


@dataclass(frozen=True)
class FeatureSet:
    """A set of feature ``hashes``, sorted in ascending order."""

    hashes: np.ndarray

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (row index, feature index) pairs found in ``texts``, ordered by row."""
        rows, features = hashed_features(texts)
        candidates = np.flatnonzero(
            self._sieve.take(features >> (32 - _PREFILTER_BITS))
        )
        rows, features = _deduplicate_features(rows[candidates], features[candidates])
        indices = np.searchsorted(self.hashes[:-1], features)
        is_match = self.hashes[indices] == features
        return rows[is_match], indices[is_match]

    @cached_property
    def _sieve(self) -> np.ndarray:
        """A bitmap of the hash prefixes in this set, used to reject most features before the binary search."""
        prefilter = np.zeros(2**_PREFILTER_BITS, bool)
        prefilter[self.hashes >> (32 - _PREFILTER_BITS)] = True
        return prefilter


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model holding the ``features`` with non-zero ``weights`` after L1 regularisation."""

    features: FeatureSet
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = 50_000,
        optimiser: Ftrl = Ftrl(),
    ) -> ToxicityModel:
        """Train on a hash-based sample of up to ``max_examples`` documents with a ``toxic`` label of 0 or 1.

        Labels containing nulls are ignored. Duplicate labels for an id are averaged, and duplicate texts become one
        example with their mean label. Null text is treated as empty. With no examples, every text scores 0.5.
        """
        examples = materialize(
            _build_training_examples(documents, labels, max_examples)
        )
        features_bc = examples.sparkSession.sparkContext.broadcast(
            _select_significant_features(examples, _find_candidate_features(examples))
        )

        def encode_chunk(chunk: pa.RecordBatch) -> Columns:
            rows, indices = features_bc.value.find(chunk["text"])
            return {
                "order": chunk["order"],
                "toxic": chunk["toxic"],
                "features": build_list_array(indices, rows, len(chunk)),
            }

        table = map_chunks(
            examples, encode_chunk, "order bigint, toxic double, features array<int>"
        ).toArrow()
        _, targets, features = (
            column.to_numpy() for column in table.sort_by("order").columns
        )
        weights, bias = optimiser.fit(features, targets, len(features_bc.value.hashes))
        return cls(
            FeatureSet(features_bc.value.hashes[weights != 0]),
            weights[weights != 0],
            bias,
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability that the full text is toxic, without a shuffle.

        Null and empty texts are scored from the bias alone. Each input row produces exactly one output row, even
        with a null or duplicate id, so empty input gives empty output. Other columns are ignored.
        """
        model_bc = documents.sparkSession.sparkContext.broadcast(self)

        def score_chunk(chunk: pa.RecordBatch) -> Columns:
            return {
                "doc_id": chunk["doc_id"],
                "score": model_bc.value.probabilities(chunk["text"]),
            }

        return map_chunks(
            select_id_and_text(documents), score_chunk, "doc_id bigint, score double"
        )

    def drop_toxic(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Keep rows scoring below ``threshold``, preserving all columns. A model with no weights keeps every row."""
        if not len(self.weights):
            return documents
        model_bc = documents.sparkSession.sparkContext.broadcast(self)
        return filter_texts(
            documents, lambda texts: model_bc.value.probabilities(texts) < threshold
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        rows, indices = self.features.find(texts)
        return sigmoid(self.bias + np.bincount(rows, self.weights[indices], len(texts)))


def hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and 32-bit hash of every word, stem, bigram and skip-gram."""
    words = Words.caseless(texts)
    hashes = words.hashes()
    word_rows = lengths_to_row_indices(words.counts).astype(np.int32)
    rows = [word_rows]
    features = [hashes.astype(np.uint32)]
    for size in STEM_BYTES:
        long_enough = words.ends - words.starts >= size
        rows.append(word_rows[long_enough])
        features.append(mix64(words.beginnings(size)[long_enough]).astype(np.uint32))
    for distance in range(1, MAX_SKIP + 2):
        same_text = word_rows[distance:] == word_rows[:-distance]
        pair_hashes = mix64(
            hashes[:-distance] * GOLDEN_RATIO_64
            + hashes[distance:]
            + np.uint64(distance > 1)
        )
        rows.append(word_rows[distance:][same_text])
        features.append(pair_hashes.astype(np.uint32)[same_text])
    return np.concatenate(rows), np.concatenate(features)


def _deduplicate_features(
    rows: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate features per row and sort by row. Features are binary, so a long text cannot dilute an insult."""
    pairs = sorted_unique(rows.astype(np.int64) << 32 | features)
    return pairs >> 32, pairs.astype(np.uint32)


def _build_training_examples(
    documents: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    mean_labels = (
        labels.select(
            document_id().alias("doc_id"), F.col("toxic").cast("double").alias("toxic")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.avg("toxic").alias("toxic"))
    )
    # Prefilter so the final top-N task receives about 2 * limit rows, regardless of the number of labels.
    sample_key = (
        F.shiftrightunsigned(F.xxhash64("doc_id"), 1) / 2.0**63 * mean_labels.count()
    )
    sample = (
        mean_labels.filter(sample_key < 2 * limit)
        .orderBy(sample_key, "doc_id")
        .limit(limit)
    )
    labelled = select_id_and_text(documents).join(F.broadcast(sample), "doc_id")
    return (
        labelled.groupBy("text")
        .agg(F.avg("toxic").alias("toxic"))
        .withColumn("order", F.xxhash64("text"))
    )


def _find_candidate_features(examples: DataFrame) -> FeatureSet:
    """Return the most frequent features that occur in at least ``MIN_TOXIC_EXAMPLES`` toxic examples."""

    def count_features(chunk: pa.RecordBatch) -> Columns:
        features = np.sort(_deduplicate_features(*hashed_features(chunk["text"]))[1])
        run_starts = np.flatnonzero(is_run_start(features))
        return {
            "feature": features[run_starts],
            "texts": np.diff(run_starts, append=len(features)),
        }

    frequent_features = (
        map_chunks(
            examples.filter("toxic > 0"), count_features, "feature bigint, texts bigint"
        )
        .groupBy("feature")
        .agg(F.sum("texts").alias("texts"))
        .filter(F.col("texts") >= MIN_TOXIC_EXAMPLES)
        .orderBy(F.desc("texts"), "feature")
        .limit(MAX_CANDIDATES)
    )
    return FeatureSet(
        np.sort(frequent_features.toArrow()["feature"].to_numpy()).astype(np.uint32)
    )


def _select_significant_features(
    examples: DataFrame, candidates: FeatureSet
) -> FeatureSet:
    """Select the candidates whose toxicity rate differs significantly from the base rate, using a G-test."""
    candidates_bc = examples.sparkSession.sparkContext.broadcast(candidates)

    def count_features(chunk: pa.RecordBatch) -> Columns:
        rows, indices = candidates_bc.value.find(chunk["text"])
        text_counts = np.bincount(indices)
        toxic_counts = np.bincount(indices, chunk["toxic"].to_numpy()[rows])
        seen = np.flatnonzero(text_counts)
        return {
            "feature": candidates_bc.value.hashes[seen],
            "texts": text_counts[seen],
            "toxic": toxic_counts[seen],
        }

    def g_test_term(observed: Column, expected_rate: float) -> Column:
        return coalesce_zero(
            2 * observed * F.log(F.try_divide(observed, F.col("texts") * expected_rate))
        )

    (base_rate,) = examples.agg(coalesce_zero(F.avg("toxic"))).first()
    significant_features = (
        map_chunks(
            examples, count_features, "feature bigint, texts bigint, toxic double"
        )
        .groupBy("feature")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
        .withColumn(
            "g",
            g_test_term(F.col("toxic"), base_rate)
            + g_test_term(F.col("texts") - F.col("toxic"), 1 - base_rate),
        )
        .filter(F.col("g") >= MIN_SIGNIFICANCE)
        .toArrow()
        .sort_by([("g", "descending"), ("feature", "ascending")])
    )
    within_limit = (
        np.cumsum(significant_features["texts"].to_numpy()) <= MAX_OCCURRENCES
    )
    return FeatureSet(
        np.sort(significant_features["feature"].to_numpy()[within_limit]).astype(
            np.uint32
        )
    )
