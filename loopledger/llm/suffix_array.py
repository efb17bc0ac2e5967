"""A suffix array over one shard's word ids, with vectorised search for many query suffixes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from loopledger.llm.arrays import is_run_start, concat_ranges


class Matches(NamedTuple):
    """Query positions ``at`` and the suffix array ranges ``low:high`` that match their next ``length`` symbols."""

    length: int
    at: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def only(self, mask: np.ndarray) -> Matches:
        return Matches(self.length, self.at[mask], self.low[mask], self.high[mask])


class SuffixArray:
    """A suffix array over positive ``symbols``. Each text ends with a 0 sentinel, which no query matches."""

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        self.order = sort_suffixes(symbols)

    def search(self, query: np.ndarray) -> Iterator[Matches]:
        """Binary-search all suffixes of ``query``, extending the matches by one symbol per step until none remain.

        The query must end with a negative sentinel. Negative symbols can also mask positions that must not match.
        """
        starts = np.flatnonzero(query > 0)
        matches = Matches(
            0, starts, np.zeros_like(starts), np.full_like(starts, len(self.order))
        )
        while True:
            targets = query[matches.at + matches.length]
            low = self._first_from(targets, matches)
            high = self._first_from(targets + 1, matches)
            matches = Matches(matches.length + 1, matches.at, low, high).only(
                low < high
            )
            if not len(matches.at):
                return
            yield matches

    def occurrences(self, matches: Matches) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position of each occurrence in the indexed symbols and in the query."""
        counts = matches.high - matches.low
        return self.order[concat_ranges(matches.low, counts)], np.repeat(
            matches.at, counts
        )

    def _first_from(self, targets: np.ndarray, matches: Matches) -> np.ndarray:
        """Return the lower bound in each range: the first suffix whose next symbol is at least the target."""
        low = matches.low.copy()
        high = matches.high.copy()
        active = np.arange(len(low))
        while len(active):
            middle = (low[active] + high[active]) // 2
            below = self.symbols[self.order[middle] + matches.length] < targets[active]
            low[active[below]] = middle[below] + 1
            high[active[~below]] = middle[~below]
            active = active[low[active] < high[active]]
        return low


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only those still tied (Larsson and Sadakane, 2007)."""
    size = len(symbols)
    bits = int(symbols.max() + 1).bit_length()
    prefix_length = 63 // bits
    padded = np.concatenate([symbols + 1, np.zeros(prefix_length, np.int64)])
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= bits
        keys |= padded[offset : offset + size]

    order = np.arange(size)
    slots = np.arange(size)
    ranks = np.zeros(size + 1, np.int64)
    while len(slots):
        by_key = np.argsort(keys)
        order[slots] = suffixes = order[slots[by_key]]
        is_start = is_run_start(keys[by_key])
        ranks[suffixes] = np.maximum.accumulate(slots * is_start) + 1
        tied = np.flatnonzero(~(is_start & np.roll(is_start, -1)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = (
            ranks[suffixes] * (size + 1)
            + ranks[np.minimum(suffixes + prefix_length, size)]
        )
        prefix_length *= 2
    return order
