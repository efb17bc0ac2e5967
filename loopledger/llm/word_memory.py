"""A per-worker cache of token ids that avoids re-encoding repeated words."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from loopledger.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)
from loopledger.llm.words import Words

# Maximum bytes and token ids per cache slot. Words over either limit are re-encoded in every chunk.
MAX_BYTES, MAX_IDS = 23, 11


class TokenSequences(NamedTuple):
    """The flattened token ``ids`` of a batch of words or texts, with the token count of each in ``sizes``."""

    ids: np.ndarray
    sizes: np.ndarray

    def take(self, indices: np.ndarray) -> TokenSequences:
        sizes = self.sizes.take(indices)
        return TokenSequences(
            self.ids.take(
                concat_ranges(lengths_to_offsets(self.sizes).take(indices), sizes)
            ),
            sizes,
        )


class WordTokenCache:
    """A fixed-size, direct-mapped cache, about 50 MB by default. A new word evicts the entry in its slot.

    Each slot stores the full word rather than just its hash, so collisions never cause false hits.
    """

    def __init__(self, max_token_id: int, slot_bits: int = 20):
        self._shift = 64 - slot_bits
        self._keys = np.zeros((2**slot_bits, (MAX_BYTES + 1) // 8), np.uint64)
        self._sizes = np.zeros(2**slot_bits, np.uint8)
        self._ids = np.zeros(2**slot_bits * MAX_IDS, np.min_scalar_type(max_token_id))

    def spell(
        self, words: Words, encode: Callable[[pa.Array], TokenSequences]
    ) -> TokenSequences:
        """Return the token ids of all words. Cache misses are deduplicated and passed to ``encode``."""
        keys = words.packed(MAX_BYTES)
        slots = (
            mix64(
                (keys[:, 2] * GOLDEN_RATIO_64 + keys[:, 1]) * GOLDEN_RATIO_64
                + keys[:, 0]
            )
            >> self._shift
        ).view(np.int64)
        key_mismatch = self._keys.take(slots, axis=0) != keys
        misses = np.flatnonzero(
            key_mismatch[:, 0] | key_mismatch[:, 1] | key_mismatch[:, 2]
        )
        missed_words = words.only(misses).strings().dictionary_encode()
        dict_indices = missed_words.indices.to_numpy()
        encoded = encode(missed_words.dictionary)

        sizes = self._sizes.take(slots).astype(np.int64)
        sizes[misses] = encoded.sizes.take(dict_indices)
        ids = self._ids.take(concat_ranges(slots * MAX_IDS, sizes), mode="clip").astype(
            encoded.ids.dtype
        )
        ids[
            concat_ranges(lengths_to_offsets(sizes).take(misses), sizes.take(misses))
        ] = encoded.take(dict_indices).ids

        word_indices = np.empty(len(encoded.sizes), np.int64)
        word_indices[dict_indices] = misses
        cacheable = np.flatnonzero(
            (words.ends[word_indices] - words.starts[word_indices] <= MAX_BYTES)
            & (encoded.sizes <= MAX_IDS)
        )
        target_slots, first_indices = np.unique(
            slots[word_indices[cacheable]], return_index=True
        )
        self._store(
            target_slots,
            keys[word_indices[cacheable[first_indices]]],
            encoded.take(cacheable[first_indices]),
        )
        return TokenSequences(ids, sizes)

    def _store(
        self, slots: np.ndarray, keys: np.ndarray, sequences: TokenSequences
    ) -> None:
        self._keys[slots], self._sizes[slots] = keys, sequences.sizes
        self._ids[concat_ranges(slots * MAX_IDS, sequences.sizes)] = sequences.ids
