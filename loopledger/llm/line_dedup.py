"""Corpus-wide deduplication of lines, paragraphs and passages.

Texts are split into units, and each unit's normalised words are hashed. A single aggregation by digest finds
each first occurrence. Map-side partial aggregation keeps a line shared by every document from becoming a hot key.
The first occurrences are then joined back to their documents, and the duplicate units are removed.

Copied passages often start and end mid-line, which line digests cannot detect. Sentences are therefore also
units, and are removed when enough duplicates are consecutive. Long sentences are split further at
content-defined boundaries, so at most ``PIECE_WORDS`` words are missed at either end of a passage.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopledger.llm.arrays import (
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    find_row_indices,
    row_sums,
    sorted_unique,
)
from loopledger.llm.chunks import (
    Columns,
    build_list_array,
    map_chunks,
    pack_buffer,
    spans,
    unpack_buffer,
)
from loopledger.llm.corpus import document_key, document_text
from loopledger.llm.words import Words

PIECE_WORDS = 15

_RESULT_SCHEMA = "doc_id bigint, text string, removed_chars bigint, removed array<struct<start: bigint, end: bigint>>"
_BLOCK, _SENTENCE = 0, 1


@dataclass(frozen=True)
class TextUnits:
    """Texts split at the byte offsets ``cuts``. ``places`` encodes each unit's kind and index within its text."""

    cuts: np.ndarray
    rows: np.ndarray
    places: np.ndarray
    words: Words

    @classmethod
    def cut(
        cls, content: bytes, bounds: np.ndarray, offsets: np.ndarray, kind: int
    ) -> TextUnits:
        offsets = sorted_unique(np.concatenate([bounds, offsets]))
        rows = find_row_indices(bounds, offsets[:-1])
        unit_idx = np.arange(len(rows)) - np.searchsorted(offsets, bounds)[rows]
        return cls(
            offsets,
            rows,
            2 * unit_idx + kind,
            Words.caseless(pack_buffer(content, offsets, pa.large_string())),
        )

    def absent_from(self, first_seen: pa.Array) -> np.ndarray:
        """Return a mask of the units that are not among their text's first occurrences."""
        rows = np.repeat(
            np.arange(len(first_seen)),
            pc.list_value_length(first_seen).fill_null(0).to_numpy(),
        )
        return ~np.isin(
            self.rows << 32 | self.places,
            rows << 32 | first_seen.flatten().to_numpy(),
            assume_unique=True,
        )


@dataclass(frozen=True)
class DedupRule:
    """Thresholds for removing a duplicate: ``min_words`` for a line (or, with ``paragraphs``, a block ending at a
    line with no words), and ``min_run_words`` in total for a run of sentences. Shorter matches occur by chance.
    """

    paragraphs: bool = False
    min_words: int = 3
    min_run_words: int = 20

    def digests(self, chunk: pa.RecordBatch) -> Columns:
        blocks, sentences = self._split(*unpack_buffer(chunk["text"]))
        eligible = np.concatenate(
            [blocks.words.counts >= self.min_words, sentences.words.counts > 0]
        )
        return {
            "key": chunk["key"].take(
                np.concatenate([blocks.rows, sentences.rows])[eligible]
            ),
            "place": np.concatenate([blocks.places, sentences.places])[eligible],
            "digest": np.concatenate(
                [blocks.words.digests(), ~sentences.words.digests()]
            )[eligible].view(np.int64),
        }

    def remove(self, chunk: pa.RecordBatch) -> Columns:
        content, bounds = unpack_buffer(chunk["text"])
        drop_mask = self._repeated_bytes(content, bounds, chunk["firsts"])
        values = np.frombuffer(content, np.uint8)
        # Split each text into fully dropped or fully retained segments, and compute their code point offsets.
        edges = sorted_unique(
            np.concatenate([np.flatnonzero(is_run_start(drop_mask)), bounds])
        )
        offsets = lengths_to_offsets(
            np.add.reduceat(values & 0xC0 != 0x80, edges[:-1], dtype=np.int64)
        )
        dropped = np.flatnonzero(drop_mask[edges[:-1]])
        rows = find_row_indices(bounds, edges[dropped])
        text_edges = np.searchsorted(edges, bounds)
        starts = offsets[dropped] - offsets[text_edges[rows]]
        ends = offsets[dropped + 1] - offsets[text_edges[rows]]
        output_bounds = lengths_to_offsets(np.diff(edges) * ~drop_mask[edges[:-1]])[
            text_edges
        ]
        return {
            "doc_id": chunk["key"].field("doc_id"),
            "text": pack_buffer(values[~drop_mask], output_bounds, pa.large_string()),
            "removed_chars": row_sums(
                ends - starts, np.searchsorted(rows, np.arange(len(bounds)))
            ),
            "removed": build_list_array(spans(starts, ends), rows, len(chunk)),
        }

    def _split(self, content: bytes, bounds: np.ndarray) -> tuple[TextUnits, TextUnits]:
        """Split texts into lines or paragraphs (including line breaks) and sentences (excluding them)."""
        values = np.frombuffer(content, np.uint8)
        newlines = np.flatnonzero(values == ord("\n"))
        blocks = TextUnits.cut(content, bounds, newlines + 1, _BLOCK)
        if self.paragraphs:
            blocks = TextUnits.cut(
                content, bounds, blocks.cuts[1:][blocks.words.counts == 0], _BLOCK
            )
        after_punct = (
            np.flatnonzero(
                np.logical_or.reduce([values[:-1] == punct for punct in b".!?"])
            )
            + 1
        )
        spaces = np.setdiff1d(after_punct[values[after_punct] == ord(" ")], bounds)
        ends = sorted_unique(
            np.concatenate([bounds, spaces + 1, newlines, newlines + 1])
        )
        return blocks, TextUnits.cut(
            content,
            bounds,
            np.append(ends, _find_winnowing_boundaries(content, ends)),
            _SENTENCE,
        )

    def _repeated_bytes(
        self, content: bytes, bounds: np.ndarray, first_seen: pa.Array
    ) -> np.ndarray:
        blocks, sentences = self._split(content, bounds)
        drop_mask = np.repeat(
            blocks.absent_from(first_seen) & (blocks.words.counts >= self.min_words),
            np.diff(blocks.cuts),
        )
        nonempty = np.flatnonzero(sentences.words.counts)
        is_duplicate = sentences.absent_from(first_seen)[nonempty]
        runs = np.append(
            np.flatnonzero(
                is_run_start(is_duplicate) | is_run_start(sentences.rows[nonempty])
            ),
            len(nonempty),
        )
        drop_run = is_duplicate[runs[:-1]] & (
            row_sums(sentences.words.counts[nonempty], runs) >= self.min_run_words
        )
        starts = sentences.cuts[nonempty[runs[:-1][drop_run]]]
        ends = sentences.cuts[nonempty[runs[1:][drop_run] - 1] + 1]
        drop_mask[concat_ranges(starts, ends - starts)] = True
        return drop_mask


def _find_winnowing_boundaries(
    content: bytes, sentence_bounds: np.ndarray
) -> np.ndarray:
    """Return the offset of the leftmost minimum-hash word in each ``PIECE_WORDS``-word window of a sentence."""
    words = Words.of(pack_buffer(content, sentence_bounds))
    windows = concat_ranges(
        words.bounds[:-1], np.maximum(words.counts - PIECE_WORDS + 1, 0)
    )
    hashes = np.pad(words.hashes().astype(np.uint16), (0, PIECE_WORDS))
    return words.starts[
        windows + sliding_window_view(hashes, PIECE_WORDS)[windows].argmin(axis=1)
    ]


def deduplicate_text_units(
    documents: DataFrame, rule: DedupRule = DedupRule(), rank: Column | None = None
) -> DataFrame:
    """Keep the first occurrence of each unit and remove its duplicates, both across and within documents.

    Units are compared by their words, ignoring case, spacing and punctuation. Occurrences are ordered by
    ``rank`` if given, then by ``doc_id`` (nulls last in both), text hash and position.

    Returns ``doc_id``, the remaining ``text``, ``removed_chars`` and ``removed`` (end-exclusive code point spans
    in the original text). Null and empty texts are returned as empty strings, and long texts are not truncated.
    There is one output row per input row, so empty input gives empty output. Rows with the same rank, id and
    text are treated as one document and get the same result. Other columns are ignored.
    """
    key = document_key()
    if rank is not None:
        ranked_key = F.struct(
            rank.isNull().alias("unranked"), rank.alias("rank"), key.alias("order")
        )
        key = ranked_key.withField("doc_id", key.doc_id)
    texts = documents.select(key.alias("key"), document_text().alias("text"))
    unit_schema = (
        f"key {texts.schema['key'].dataType.simpleString()}, place int, digest bigint"
    )
    first_seen = (
        map_chunks(texts, rule.digests, unit_schema)
        .groupBy("digest")
        .agg(F.min(F.struct("key", "place")).alias("first"))
        .select("first.*")
        .groupBy("key")
        .agg(F.collect_list("place").alias("firsts"))
    )
    return map_chunks(
        texts.join(first_seen, "key", "left"), rule.remove, _RESULT_SCHEMA
    )
