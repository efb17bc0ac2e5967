"""Re-Pair grammar compression of one shard's token ids (Larsson and Moffat, 1999)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from loopledger.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    find_row_indices,
)

# Storing a rule costs as much as four symbols, so it needs at least five uses to save space.
MIN_USES = 5
# Compression stops after a pass that shortens the sequence by less than this fraction.
MIN_GAIN = 0.05


@dataclass(frozen=True)
class RePairGrammar:
    """A straight-line grammar that encodes a sequence of token ids.

    A terminal symbol ``s`` represents the id ``alphabet[s]``. A nonterminal expands to the two earlier symbols
    ``rules[s - len(alphabet)]``. ``lengths`` holds the number of ids that each rule expands to.
    """

    alphabet: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def compress(cls, ids: np.ndarray) -> RePairGrammar:
        """Build a grammar by repeatedly replacing frequent pairs of adjacent symbols with new symbols.

        Each pass replaces many pairs at once. When two overlap, the more frequent takes precedence, as it would
        with sequential replacement.
        """
        present = np.bincount(ids) > 0
        alphabet = np.flatnonzero(present)
        dtype = _symbol_dtype(len(alphabet))
        sequence = (np.cumsum(present) - 1).astype(dtype).take(ids)
        rules = np.empty((0, 2), dtype)
        lengths = np.ones(len(alphabet), "<u4")
        while len(sequence) >= 2 * MIN_USES:
            previous_length = len(sequence)
            # Reserve half of the unused symbols for later passes, whose rules are longer.
            pairs = _frequent_pairs(sequence, (np.iinfo(dtype).max - len(lengths)) // 2)
            sequence, pairs = _replace(sequence, pairs, first_symbol=len(lengths))
            rules = np.concatenate([rules, pairs])
            lengths = np.concatenate(
                [lengths, lengths[pairs[:, 0]] + lengths[pairs[:, 1]]]
            )
            if len(sequence) > (1 - MIN_GAIN) * previous_length:
                break
        return cls(alphabet.astype("<u4"), rules, lengths[len(alphabet) :], sequence)

    @classmethod
    def from_bytes(
        cls, alphabet: bytes, rules: bytes, lengths: bytes, sequence: bytes
    ) -> RePairGrammar:
        ids = np.frombuffer(alphabet, "<u4")
        dtype = _symbol_dtype(len(ids))
        pairs = np.frombuffer(rules, dtype).reshape(-1, 2)
        return cls(
            ids, pairs, np.frombuffer(lengths, "<u4"), np.frombuffer(sequence, dtype)
        )

    def to_bytes(self) -> dict[str, bytes]:
        return {name: values.tobytes() for name, values in vars(self).items()}

    def expand(self) -> np.ndarray:
        """Decompress all ids. Each symbol is expanded once and then copied to every occurrence."""
        sizes = self._sizes()
        expansions = self._spell(np.arange(len(sizes)))
        symbols = self.sequence.astype(np.intp)
        return expansions.take(
            concat_ranges(lengths_to_offsets(sizes).take(symbols), sizes.take(symbols))
        )

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Decompress the ids in ``[start, stop)``, expanding only the rules that overlap this range."""
        sizes, symbols = self._sizes(), self.sequence
        while True:
            bounds = lengths_to_offsets(sizes[symbols])
            first = find_row_indices(bounds, start)
            symbols = symbols[first : np.searchsorted(bounds, stop)]
            if (symbols < len(self.alphabet)).all():
                return self.alphabet[symbols]
            symbols = self._open(symbols)
            start = start - bounds[first]
            stop = stop - bounds[first]

    def _sizes(self) -> np.ndarray:
        return np.concatenate([np.ones(len(self.alphabet), np.int64), self.lengths])

    def _spell(self, symbols: np.ndarray) -> np.ndarray:
        while (symbols >= len(self.alphabet)).any():
            symbols = self._open(symbols)
        return self.alphabet[symbols]

    def _open(self, symbols: np.ndarray) -> np.ndarray:
        """Expand one level by replacing each nonterminal with its two symbols."""
        is_rule = symbols >= len(self.alphabet)
        expanded = np.repeat(symbols, is_rule + 1)
        expanded[expanded >= len(self.alphabet)] = self.rules[
            symbols[is_rule] - len(self.alphabet)
        ].ravel()
        return expanded


def _symbol_dtype(alphabet_size: int) -> np.dtype:
    return np.dtype("<u2" if alphabet_size <= 2**15 else "<u4")


def _pair_keys(sequence: np.ndarray) -> np.ndarray:
    """Pack each pair of adjacent symbols into one double-width integer key."""
    return np.ndarray(
        len(sequence) - 1,
        f"<u{2 * sequence.itemsize}",
        sequence,
        strides=sequence.itemsize,
    ).copy()


def _frequent_pairs(sequence: np.ndarray, max_pairs: int) -> np.ndarray:
    """Return up to ``max_pairs`` pair keys that occur at least ``MIN_USES`` times, most frequent first."""
    keys = _pair_keys(sequence)
    keys.sort()
    run_starts = np.flatnonzero(is_run_start(keys))
    counts = np.diff(run_starts, append=len(keys))
    frequent = np.flatnonzero(counts >= MIN_USES)
    return keys[
        run_starts[frequent[np.argsort(-counts[frequent], kind="stable")[:max_pairs]]]
    ]


def _replace(
    sequence: np.ndarray, pairs: np.ndarray, first_symbol: int
) -> tuple[np.ndarray, np.ndarray]:
    """Replace occurrences of ``pairs``, returning the new sequence and the pairs that became rules."""
    ranks = _lookup_pair_ranks(_pair_keys(sequence), pairs)
    # All pairs in a run of identical symbols have the same rank, so break ties in favour of even positions.
    order = 2 * ranks
    order[1::2] += 1
    is_selected = ranks < len(pairs)
    is_selected[1:] &= order[1:] < order[:-1]
    is_selected[:-1] &= order[:-1] < order[1:]
    positions = np.flatnonzero(is_selected)
    selected_ranks = ranks.take(positions).astype(np.intp)
    meets_min_uses = np.bincount(selected_ranks, minlength=len(pairs)) >= MIN_USES
    accepted = np.flatnonzero(meets_min_uses.take(selected_ranks))
    positions = positions.take(accepted)
    symbols = (first_symbol - 1 + np.cumsum(meets_min_uses)).astype(sequence.dtype)

    replaced = sequence.copy()
    keep_mask = np.ones(len(sequence), bool)
    replaced[positions] = symbols.take(selected_ranks.take(accepted))
    keep_mask[1:][positions] = False
    return replaced.compress(keep_mask), pairs[meets_min_uses].view(
        sequence.dtype
    ).reshape(-1, 2)


def _lookup_pair_ranks(keys: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Return each key's index in ``pairs``, or ``len(pairs)`` if it is not found.

    The hash table holds one pair per slot. On a collision, the less frequent pair is deferred to the next pass.
    """
    bits = len(pairs).bit_length() + 3
    width = 8 * keys.itemsize
    multiplier = keys.dtype.type(int(GOLDEN_RATIO_64) >> (64 - width))

    def hash_to_slots(values: np.ndarray) -> np.ndarray:
        return ((values * multiplier) >> (width - bits)).astype(np.intp)

    occupied, best_ranks = np.unique(hash_to_slots(pairs), return_index=True)
    slot_keys = np.zeros(2**bits, keys.dtype)
    slot_ranks = np.full(2**bits, len(pairs), np.int32)
    slot_keys[occupied], slot_ranks[occupied] = pairs[best_ranks], best_ranks
    probed = hash_to_slots(keys)
    return np.maximum(
        slot_ranks.take(probed), (slot_keys.take(probed) != keys) * np.int32(len(pairs))
    )
