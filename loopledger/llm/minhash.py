"""MinHash LSH banding and tiled exact comparison of word n-gram sets."""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from loopledger.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    is_run_start,
    lengths_to_row_indices,
    mix64,
    sorted_unique,
)
from loopledger.llm.words import Words

_COLUMN_BATCH_SIZE = 1024


@dataclass(frozen=True)
class LshBanding:
    """LSH parameters. Two sets are a candidate pair if all ``rows`` MinHash values match in any of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> LshBanding:
        """Return the most selective banding that achieves ``recall`` for pairs with similarity ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def recall(self, similarity: float) -> float:
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def buckets(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return a bucket id per non-empty set and band, hashed from the band index and its MinHash values."""
        elements = np.concatenate([np.empty(0, np.uint64), *sets]).astype(np.uint32)
        offsets = lengths_to_offsets([len(shingles) for shingles in sets])[:-1]
        # Elements are already hashed, so multiplying by an odd number is a sufficient permutation.
        seeds = mix64(
            np.arange(1, self.bands * self.rows + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        ).reshape(self.rows, -1)
        buckets = np.tile(seeds[0], (len(sets), 1))
        for multipliers in seeds.astype(np.uint32) | 1:
            min_hashes = [
                np.minimum.reduceat(elements * multiplier, offsets)
                for multiplier in multipliers
            ]
            buckets = mix64(buckets + np.transpose(min_hashes))
        return buckets.view(np.int64)


def shingle_sets(texts: pa.Array, ngram_size: int) -> list[np.ndarray]:
    """Return each text's distinct n-grams as sorted 64-bit hashes."""
    shingles, bounds = Words.caseless(texts).shingles(ngram_size)
    return [
        sorted_unique(text_shingles)
        for text_shingles in np.split(shingles, bounds[1:-1])
    ]


def set_digest(shingles: np.ndarray) -> bytes:
    return hashlib.sha256(shingles).digest()[:16]


def pairwise_intersection_sizes(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the intersection size of each pair of different sets, given their concatenated elements.

    Multiplies the incidence matrix by its transpose. Elements found in only one set are skipped, and the rest
    are ordered by the first set that contains them, so that each column batch involves few sets.
    """
    order = np.argsort(elements, kind="stable")
    set_ids = lengths_to_row_indices(sizes)[order]
    is_start = is_run_start(elements[order])
    is_shared = ~(is_start & np.roll(is_start, -1))
    set_ids = set_ids[is_shared]
    is_start = is_start[is_shared]
    by_first_set = np.argsort(set_ids[is_start][np.cumsum(is_start) - 1], kind="stable")
    set_ids = set_ids[by_first_set]
    columns = np.cumsum(is_start[by_first_set]) - 1
    splits = np.flatnonzero(is_run_start(columns // _COLUMN_BATCH_SIZE))[1:]

    intersections = np.zeros((len(sizes), len(sizes)), np.int32)
    for batch_set_ids, batch_columns in zip(
        np.split(set_ids, splits), np.split(columns % _COLUMN_BATCH_SIZE, splits)
    ):
        unique_ids, rows = np.unique(batch_set_ids, return_inverse=True)
        incidence = np.zeros((len(unique_ids), _COLUMN_BATCH_SIZE), np.float32)
        incidence[rows, batch_columns] = 1
        intersections[np.ix_(unique_ids, unique_ids)] += (
            incidence @ incidence.T
        ).astype(np.int32)
    return intersections


def label_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with the smallest id in its connected component. Edges connect ``left`` and ``right``."""
    labels = np.arange(num_nodes)
    while (labels[left] != labels[right]).any():
        np.minimum.at(labels, left, labels[right])
        np.minimum.at(labels, right, labels[left])
        labels = labels[labels]
    return labels
