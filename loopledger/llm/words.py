"""Vectorised word splitting for batches of texts, with words stored as UTF-8 byte offsets."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loopledger.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    mix64,
)
from loopledger.llm.chunks import pack_buffer, unpack_buffer

_SPACE_BYTE = ord(" ")
_BYTES = [bytes([value]) for value in range(256)]
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)

# Byte translation tables that map delimiters to spaces and optionally lowercase A-Z.
# Split on ASCII whitespace, either preserving case or lowercasing:
CASE_SENSITIVE_TABLE = b"".join(b" " if byte.isspace() else byte for byte in _BYTES)
LOWERCASE_TABLE = CASE_SENSITIVE_TABLE.lower()
# Keep runs of ASCII letters, ASCII digits and non-ASCII characters, lowercasing A-Z:
ALPHANUMERIC_TABLE = b"".join(
    byte if byte.isalnum() or not byte.isascii() else b" " for byte in _BYTES
).lower()


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as offsets into a shared byte buffer.

    Word ``i`` is ``content[starts[i]:ends[i]]``, and text ``t`` contains words ``bounds[t]:bounds[t + 1]``.
    """

    content: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, translation_table: bytes = ALPHANUMERIC_TABLE
    ) -> Words:
        raw, text_bounds = unpack_buffer(texts)
        content = np.frombuffer(raw.translate(translation_table) + b" " * 8, np.uint8)
        in_word = content != _SPACE_BYTE
        prev_in_word = np.roll(in_word, 1)
        continues_word = in_word & prev_in_word
        continues_word[text_bounds] = False
        starts = np.flatnonzero(in_word ^ continues_word)
        return cls(
            content,
            starts,
            np.flatnonzero(prev_in_word ^ continues_word),
            np.searchsorted(starts, text_bounds),
        )

    @classmethod
    def caseless(cls, texts: pa.Array) -> Words:
        """Split texts into alphanumeric words after Unicode-aware lowercasing."""
        return cls.of(pc.utf8_lower(texts))

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def only(self, indices: np.ndarray) -> Words:
        """Select the words at ``indices``, which must be in ascending order."""
        return Words(
            self.content,
            self.starts[indices],
            self.ends[indices],
            np.searchsorted(indices, self.bounds),
        )

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = np.zeros(2 * len(self) + 1, np.int64)
        offsets[1::2], offsets[2::2] = self.starts, self.ends
        return pack_buffer(self.content, offsets).take(np.arange(1, len(offsets), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across processes."""
        lengths = self.ends - self.starts
        hashes = mix64(
            self._load(self.starts, lengths) + lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        long_words = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_words] - 1) // 8
        indices = np.repeat(long_words, extra_blocks)
        offsets = 8 * concat_ranges(np.ones_like(extra_blocks), extra_blocks)
        blocks = self._load(self.starts[indices] + offsets, lengths[indices] - offsets)
        hashes[long_words] += row_sums(
            mix64(mix64(blocks) + offsets.view(np.uint64)),
            lengths_to_offsets(extra_blocks),
        )
        return hashes

    def beginnings(self, length: int) -> np.ndarray:
        """Return each word's prefix of up to ``length`` bytes (at most eight) as a uint64."""
        return self._load(self.starts, np.minimum(self.ends - self.starts, length))

    def endings(self, length: int) -> np.ndarray:
        """Return each word's suffix of up to ``length`` bytes (at most eight) as a uint64."""
        starts = np.maximum(self.starts, self.ends - length)
        return self._load(starts, self.ends - starts)

    def packed(self, length: int) -> np.ndarray:
        """Pack each word's prefix and size into a row of uint64s, unique for words of up to ``length`` bytes."""
        sizes = self.ends - self.starts
        keys = np.zeros((len(self), length // 8 + 1), np.uint64)
        keys[:, 0] = self.beginnings(min(length, 8))
        for offset in range(8, length, 8):
            long_words = np.flatnonzero(sizes > offset)
            keys[long_words, offset // 8] = self._load(
                self.starts[long_words] + offset,
                sizes[long_words].clip(max=length) - offset,
            )
        keys[:, -1] |= np.minimum(sizes, length + 1).view(np.uint64) << 56
        return keys

    def digests(self) -> np.ndarray:
        """Return a 64-bit hash of each text's word sequence."""
        positions = concat_ranges(np.ones_like(self.counts), self.counts).view(
            np.uint64
        )
        return row_sums(mix64(self.hashes() + positions * GOLDEN_RATIO_64), self.bounds)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all shingles of ``size`` words, and the offsets of each text's shingles.

        A non-empty text with fewer than ``size`` words produces a single shingle.
        """
        counts = self.counts
        text_offsets = lengths_to_offsets(counts + size)
        padded = np.zeros(text_offsets[-1] + size, np.uint64)
        padded[concat_ranges(text_offsets[:-1], counts)] = self.hashes()
        combined = np.zeros(text_offsets[-1], np.uint64)
        for offset in range(size):
            combined *= GOLDEN_RATIO_64
            combined += padded[offset : offset + len(combined)]
        shingle_counts = np.maximum(counts - size + 1, np.minimum(counts, 1))
        return mix64(
            combined[concat_ranges(text_offsets[:-1], shingle_counts)]
        ), lengths_to_offsets(shingle_counts)

    def _load(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        strided_view = np.ndarray(len(self.content) - 7, "<u8", self.content, strides=1)
        return strided_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
