"""Detect licence text in documents, tolerating reflowed lines, filled-in placeholders and minor edits."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from loopledger.llm.arrays import find_row_indices, find_true_runs
from loopledger.llm.chunks import Columns, map_chunks
from loopledger.llm.corpus import select_id_and_text
from loopledger.llm.license_templates import NOTICES, PHRASES, Template
from loopledger.llm.suffix_automaton import SuffixAutomaton
from loopledger.llm.words import Words

# Limit the size of the automaton because it is broadcast.
MAX_TEMPLATE_WORDS = 500_000

_RESULT_SCHEMA = """doc_id bigint, n_words bigint, phrases array<struct<label: string, start: bigint>>,
    notices array<struct<label: string, start: bigint, end: bigint, coverage: double, accepted: boolean,
                         covered: array<struct<start: bigint, end: bigint>>>>"""


class Match(NamedTuple):
    """A run of ``length`` words shared by a text and a template, with its end offset in each."""

    end: int
    template_end: int
    length: int


class LicenseMatcher:
    """Matches texts against licence templates using a single word-level suffix automaton.

    Matches of at least ``min_match`` words are chained if they occur in the same order in the text and a notice,
    at most ``max_gap`` words apart in the text. A notice is accepted if a chain covers at least
    ``min_coverage`` of it and at least ``min_words`` words; shorter notices require full coverage.
    """

    def __init__(
        self,
        notices: Sequence[Template] = NOTICES,
        phrases: Sequence[Template] = PHRASES,
        min_match: int = 4,
        max_gap: int = 20,
        min_coverage: float = 0.7,
        min_words: int = 12,
    ):
        self.min_match = min_match
        self.max_gap = max_gap
        self.min_coverage = min_coverage
        self.min_words = min_words
        words = Words.of(
            pa.array([template.text for template in (*notices, *phrases)], pa.string())
        )
        if not 0 < len(words) <= MAX_TEMPLATE_WORDS or not words.counts.all():
            raise ValueError(
                f"every template needs a word, and all together may have {MAX_TEMPLATE_WORDS}"
            )
        encoded = words.strings().dictionary_encode()
        sequences = [
            tokens.tolist()
            for tokens in np.split(encoded.indices.to_numpy(), words.bounds[1:-1])
        ]
        self.vocabulary = encoded.dictionary
        self.automaton = SuffixAutomaton(sequences)
        self.notices = [
            (notice.label, len(tokens)) for notice, tokens in zip(notices, sequences)
        ]
        self.shortest = min([min_match, *map(len, sequences[len(notices) :])])
        self.phrases_at: dict[int, list[tuple[str, int]]] = {}
        for phrase, tokens in zip(phrases, sequences[len(notices) :]):
            *_, (final_state, length) = self.automaton.matching_statistics(tokens)
            for state in self.automaton.extensions(final_state):
                self.phrases_at.setdefault(state, []).append((phrase.label, length))

    def scan(self, texts: pa.Array) -> Columns:
        words = Words.of(texts)
        phrases: list[list] = [[] for _ in texts]
        matches: list[dict[int, list[Match]]] = [defaultdict(list) for _ in texts]
        for row, start, tokens in self._known_stretches(words):
            statistics = list(self.automaton.matching_statistics(tokens))
            next_lengths = [length for _, length in statistics[1:]] + [0]
            for end, ((state, length), next_length) in enumerate(
                zip(statistics, next_lengths), start + 1
            ):
                phrases[row] += [
                    (label, end - n)
                    for label, n in self.phrases_at.get(state, ())
                    if n <= length
                ]
                if length >= max(self.min_match, next_length):
                    for template_index, template_end in self.automaton.ends(state):
                        if template_index < len(self.notices):
                            matches[row][template_index].append(
                                Match(end, template_end, length)
                            )
        notices = [
            [self._describe(i, row_matches[i]) for i in sorted(row_matches)]
            for row_matches in matches
        ]
        return {"n_words": words.counts, "phrases": phrases, "notices": notices}

    def _known_stretches(self, words: Words) -> Iterator[tuple[int, int, list[int]]]:
        """Yield (row, start offset, tokens) per run of in-vocabulary words. Other words only reset the automaton."""
        tokens = pc.index_in(words.strings(), self.vocabulary).fill_null(-1).to_numpy()
        tokens = np.insert(tokens, words.bounds[1:], -1)
        bounds = words.bounds + np.arange(len(words.bounds))
        starts, ends = find_true_runs(tokens >= 0)
        meets_min_length = ends - starts >= self.shortest
        starts = starts[meets_min_length]
        ends = ends[meets_min_length]
        for row, start, end in zip(
            find_row_indices(bounds, starts).tolist(), starts.tolist(), ends.tolist()
        ):
            yield row, start - int(bounds[row]), tokens[start:end].tolist()

    def _describe(self, notice_index: int, matches: list[Match]) -> tuple:
        label, n_words = self.notices[notice_index]
        chain = find_best_chain(matches, self.max_gap)
        n_covered = sum(match.length for match in chain)
        accepted = n_covered >= max(
            self.min_coverage * n_words, min(self.min_words, n_words)
        )
        covered_spans = [
            (match.template_end - match.length, match.template_end) for match in chain
        ]
        return (
            label,
            chain[0].end - chain[0].length,
            chain[-1].end,
            n_covered / n_words,
            accepted,
            covered_spans,
        )


def find_best_chain(matches: Sequence[Match], max_gap: int) -> list[Match]:
    """Return the first chain with maximum template coverage, trimming overlaps. ``matches`` must be sorted by end."""
    dp: list[tuple[int, int | None, int]] = []
    for index, match in enumerate(matches):
        best = match.length, None, match.length
        for prev_index in range(index - 1, -1, -1):
            prev_match = matches[prev_index]
            if match.end - match.length - prev_match.end > max_gap:
                break
            n_added = min(
                match.length,
                match.end - prev_match.end,
                match.template_end - prev_match.template_end,
            )
            if n_added > 0 and dp[prev_index][0] + n_added > best[0]:
                best = dp[prev_index][0] + n_added, prev_index, n_added
        dp.append(best)
    chain = []
    current_index = max(range(len(dp)), key=lambda index: dp[index][0])
    while current_index is not None:
        _, prev_index, n_added = dp[current_index]
        chain.append(matches[current_index]._replace(length=n_added))
        current_index = prev_index
    return chain[::-1]


def scan_licenses(
    documents: DataFrame, matcher: LicenseMatcher | None = None
) -> DataFrame:
    """Scan each text for licence phrases and notices using a broadcast matcher, without a shuffle.

    Returns ``doc_id``, ``n_words``, all phrase occurrences in ``phrases``, and in ``notices`` the best chain for each
    notice with a match of at least ``min_match`` words: its span in the text, the ``covered`` template spans, the
    ``coverage`` fraction, and whether it is ``accepted``. Word offsets are zero-based and end-exclusive. Ties
    resolve to the first chain. Null and empty texts have no words or findings, and long texts are not truncated.
    Each input row produces one output row, even with a null or duplicate id, so empty input produces empty output.
    Other input columns are ignored.
    """
    matcher_bc = documents.sparkSession.sparkContext.broadcast(
        matcher or LicenseMatcher()
    )
    return map_chunks(
        select_id_and_text(documents),
        lambda chunk: {
            "doc_id": chunk["doc_id"],
            **matcher_bc.value.scan(chunk["text"]),
        },
        _RESULT_SCHEMA,
    )
