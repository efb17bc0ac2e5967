"""Finding and removing training documents that quote a benchmark.

Each shard of the corpus gets a suffix array over its words, in which every suffix of every benchmark
item is searched. Documents stay where they are read, so no text is shuffled and no key can be hot.
A benchmark too large for one broadcast is searched in parts, whose findings are then merged.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopledger.functions.common import array_sum
from loopledger.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    find_row_indices,
    row_sums,
    sorted_unique,
    find_true_runs,
)
from loopledger.llm.chunks import (
    CHUNK_BYTES,
    Columns,
    filter_texts,
    build_list_array,
    map_chunks,
    spans,
)
from loopledger.llm.corpus import (
    KEY_TYPE,
    document_key,
    document_text,
    select_id_and_text,
    select_key_and_text,
    pack_row,
)
from loopledger.llm.suffix_array import SuffixArray
from loopledger.llm.words import Words
from loopledger.operators.skew import expand_row_copies
from loopledger.operators.stacking import union_by_name
from loopledger.workspace import materialize

# About this much of a benchmark is broadcast at a time.
PART_BYTES = 8 * 2**20
SHARD_BYTES = 2 * CHUNK_BYTES

_OVERLAP_SCHEMA = f"""key {KEY_TYPE}, n_words bigint, n_hit bigint, item_ids array<string>,
    hit_spans array<struct<start: bigint, end: bigint>>,
    longest_match bigint, match_word bigint, match_item string, match_item_word bigint"""
_MATCH_COLUMNS = ["longest_match", "match_word", "match_item", "match_item_word"]


@dataclass(frozen=True)
class ContaminationRule:
    """A word is hit if it lies in an occurrence of ``window`` consecutive words of an item, or of a whole
    shorter item. A document is contaminated if at least one in ``one_in`` of its words is hit.
    """

    window: int = 13
    one_in: int = 20

    def applies(self, n_hit, n_words):
        """Whether documents with these counts, as arrays or as columns, are contaminated."""
        return (n_hit > 0) & (n_hit * self.one_in >= n_words)


@dataclass(frozen=True)
class Benchmark:
    """The items' words end to end, as places in ``vocabulary``, with -1 after each item."""

    item_ids: pa.Array
    vocabulary: pa.Array
    words: np.ndarray
    bounds: np.ndarray

    @classmethod
    def collect(cls, items: DataFrame) -> Benchmark:
        table = items.toArrow().sort_by(
            [("item_id", "ascending"), ("text", "ascending")]
        )
        words = Words.of(table["text"].combine_chunks())
        encoded = words.strings().dictionary_encode()
        closed = np.insert(encoded.indices.to_numpy(), words.bounds[1:], -1)
        return cls(
            table["item_id"].combine_chunks(),
            encoded.dictionary,
            closed,
            lengths_to_offsets(words.counts + 1),
        )

    @property
    def shard_bytes(self) -> int:
        """Every shard is searched for all these items, so the two grow together."""
        return max(SHARD_BYTES, self.words.nbytes)

    def windows(self, length: int) -> np.ndarray:
        """For each suffix, how many of its words make a window; 0 inside an item that is one window."""
        sizes = np.diff(self.bounds) - 1
        windows = np.repeat(np.where(sizes >= length, length, 0), sizes + 1)
        windows[self.bounds[:-1]] = np.minimum(sizes, length)
        return windows


class Shard:
    """Some documents, the suffix array of their words, and the benchmark in the same word ids."""

    def __init__(self, texts: pa.Array, benchmark: Benchmark):
        words = Words.of(texts)
        encoded = words.strings().dictionary_encode()
        self.benchmark = benchmark
        self.counts = words.counts
        self.bounds = lengths_to_offsets(words.counts + 1)
        self.index = SuffixArray(
            np.insert(encoded.indices.to_numpy() + 1, words.bounds[1:], 0)
        )
        known = (
            pc.index_in(benchmark.vocabulary, encoded.dictionary)
            .fill_null(-2)
            .to_numpy()
            + 1
        )
        self.query = np.append(known, -1)[benchmark.words]

    def overlap(self, rule: ContaminationRule) -> Columns:
        """What each document shares with the benchmark."""
        longest, source, (rows, items) = self._search_windows(rule.window)
        places = np.arange(len(longest))
        hit = np.maximum.accumulate(places + longest) > places
        starts, ends = find_true_runs(hit)
        span_rows = find_row_indices(self.bounds, starts)
        offsets = self.bounds[span_rows]
        n_hit = row_sums(hit.astype(np.int64), self.bounds)

        best = _row_argmax(longest, self.bounds)
        item = find_row_indices(self.benchmark.bounds, source[best])
        none = n_hit == 0
        return {
            "n_words": self.counts,
            "n_hit": n_hit,
            "item_ids": build_list_array(
                self.benchmark.item_ids.take(items), rows, len(n_hit)
            ),
            "hit_spans": build_list_array(
                spans(starts - offsets, ends - offsets), span_rows, len(n_hit)
            ),
            "longest_match": longest[best],
            "match_word": pa.array(best - self.bounds[:-1], mask=none),
            "match_item": self.benchmark.item_ids.take(pa.array(item, mask=none)),
            "match_item_word": pa.array(
                source[best] - self.benchmark.bounds[item], mask=none
            ),
        }

    def longest_per_item(self, doc_ids: pa.Array) -> Columns:
        """Each item's first longest match here, however short, at its first place."""
        lengths, low, high = np.zeros((3, len(self.query)), np.int64)
        for found in self.index.search(self.query):
            lengths[found.at], low[found.at], high[found.at] = (
                found.length,
                found.low,
                found.high,
            )
        best = _row_argmax(lengths, self.benchmark.bounds)
        items = np.flatnonzero(lengths[best])
        best = best[items]
        places = np.array(
            [self.index.order[low[at] : high[at]].min() for at in best], np.int64
        )
        rows = find_row_indices(self.bounds, places)
        return {
            "item_id": self.benchmark.item_ids.take(items),
            "length": lengths[best],
            "item_word": best - self.benchmark.bounds[items],
            "doc_id": doc_ids.take(rows),
            "doc_word": places - self.bounds[rows],
        }

    def _search_windows(
        self, window: int
    ) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray]]:
        """Per place the longest match of a window or more and its query suffix; and which rows hold which items."""
        windows = self.benchmark.windows(window)
        n_items = len(self.benchmark.bounds)
        longest, source = np.zeros((2, self.bounds[-1]), np.int64)
        holdings = [np.empty(0, np.int64)]
        for found in self.index.search(self.query):
            found = found.only(
                (0 < windows[found.at]) & (windows[found.at] <= found.length)
            )
            # Suffixes that begin with the same words have the same range, which is read once.
            places, suffixes = self.index.occurrences(
                found.only(_first_occurrence_indices(found.low))
            )
            longest[places], source[places] = found.length, suffixes

            found = found.only(windows[found.at] == found.length)
            found = found.only(
                _first_occurrence_indices(
                    found.low * n_items
                    + find_row_indices(self.benchmark.bounds, found.at)
                )
            )
            places, suffixes = self.index.occurrences(found)
            holdings.append(
                find_row_indices(self.bounds, places) * n_items
                + find_row_indices(self.benchmark.bounds, suffixes)
            )
        return (
            longest,
            source,
            np.divmod(sorted_unique(np.concatenate(holdings)), n_items),
        )


def benchmark_overlap(
    documents: DataFrame,
    items: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """What each document shares, word for word, with benchmark ``items`` (``item_id`` and ``text``).

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``contaminated``, the ``item_ids`` with an occurring window
    as sorted strings, the ``hit_spans`` in words, and the ``longest_match`` of a window or more with its
    first word in the document and in the item (the earliest of a tie; 0 and nulls without one).

    Words are alphanumeric runs with A-Z in lower case. Null and empty texts have none and match nothing.
    Every row gives one row, with a null or repeated id too; other columns are ignored. Items that share an id
    are listed once, and one without an id hits words but is not listed. An empty benchmark hits nothing, an
    empty corpus gives no rows, and a very long text is indexed whole, in a shard that is longer by as much.
    """
    return (
        _compute_overlap(documents, _split_benchmark(items), rule)
        .withColumn(
            "item_ids", F.sort_array(F.array_distinct(F.array_compact("item_ids")))
        )
        .select(
            "key.doc_id",
            "n_words",
            "n_hit",
            "contaminated",
            "item_ids",
            "hit_spans",
            *_MATCH_COLUMNS,
        )
    )


def decontaminate(
    documents: DataFrame,
    items: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """The rows that ``benchmark_overlap`` would not call contaminated, unchanged and with all their columns."""
    parts = _split_benchmark(items)
    if len(parts) > 1:
        contaminated = materialize(
            _compute_overlap(documents, parts, rule)
            .filter("contaminated")
            .select("key")
            .distinct()
        )
        rows = documents.select(document_key().alias("key"), pack_row())
        return rows.join(contaminated, "key", "left_anti").select("row.*")
    benchmark = _broadcast_benchmark(parts[0])

    def is_clean(texts: pa.Array) -> np.ndarray:
        found = Shard(texts, benchmark.value).overlap(rule)
        return ~rule.applies(found["n_hit"], found["n_words"])

    return filter_texts(documents, is_clean, benchmark.value.shard_bytes)


def longest_matches(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Per ``item_id``, the ``length`` of its longest run of words in any document, however short, and where it is.

    Ties go to the lowest ``item_word``, then ``doc_id`` (null first), then ``doc_word``. An item that shares
    no word with the corpus has no row.
    """

    def longest(chunk: pa.RecordBatch, benchmark: Benchmark) -> Columns:
        chunk = chunk.sort_by("doc_id", null_placement="at_start")
        return Shard(chunk["text"], benchmark).longest_per_item(chunk["doc_id"])

    schema = "item_id string, length bigint, item_word bigint, doc_id bigint, doc_word bigint"
    place = ["item_word", "doc_id", "doc_word"]
    return (
        _scan_by_part(
            select_id_and_text(documents), _split_benchmark(items), longest, schema
        )
        .groupBy("item_id")
        .agg(
            F.min_by(
                F.struct("length", *place), F.struct(-F.col("length"), *place)
            ).alias("best")
        )
        .select("item_id", "best.*")
    )


def _split_benchmark(items: DataFrame) -> list[DataFrame]:
    items = items.select(
        F.col("item_id").cast("string").alias("item_id"), document_text().alias("text")
    ).distinct()
    (size,) = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()
    count = max(1, math.ceil((size or 0) / PART_BYTES))
    return [
        items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == part)
        for part in range(count)
    ]


def _broadcast_benchmark(part: DataFrame) -> Broadcast[Benchmark]:
    return part.sparkSession.sparkContext.broadcast(Benchmark.collect(part))


def _scan_by_part(
    texts: DataFrame,
    parts: list[DataFrame],
    work: Callable[[pa.RecordBatch, Benchmark], Columns],
    schema: str,
) -> DataFrame:
    """One pass over the texts per part. All but the last are stored at once, so that their parts can be let go."""

    def one_pass(benchmark: Broadcast[Benchmark]) -> DataFrame:
        return map_chunks(
            texts,
            lambda chunk: work(chunk, benchmark.value),
            schema,
            benchmark.value.shard_bytes,
        )

    finished = []
    for benchmark in map(_broadcast_benchmark, parts[:-1]):
        finished.append(materialize(one_pass(benchmark)))
        benchmark.destroy()
    return union_by_name([*finished, one_pass(_broadcast_benchmark(parts[-1]))])


def _compute_overlap(
    documents: DataFrame, parts: list[DataFrame], rule: ContaminationRule
) -> DataFrame:
    def overlap(chunk: pa.RecordBatch, benchmark: Benchmark) -> Columns:
        return {"key": chunk["key"], **Shard(chunk["text"], benchmark).overlap(rule)}

    found = _scan_by_part(
        select_key_and_text(documents), parts, overlap, _OVERLAP_SCHEMA
    )
    merged = _merge_parts(found, len(parts)) if len(parts) > 1 else found
    return merged.withColumn(
        "contaminated", rule.applies(F.col("n_hit"), F.col("n_words"))
    )


def _merge_parts(found: DataFrame, parts: int) -> DataFrame:
    def add_span(merged: Column, span: Column) -> Column:
        last = F.try_element_at(merged, F.lit(-1))
        earlier = F.slice(merged, 1, F.size(merged) - 1)
        widened = F.array_append(
            earlier, last.withField("end", F.greatest(last.end, span.end))
        )
        return F.when(span.start <= last.end, widened).otherwise(
            F.array_append(merged, span)
        )

    preference = F.struct(
        -F.col("longest_match"),
        "match_word",
        F.isnull("match_item"),
        *_MATCH_COLUMNS[2:],
    )
    return expand_row_copies(
        found.groupBy("key", "n_words")
        .agg(
            (F.count("*") / parts).cast("bigint").alias("copies"),
            *[
                F.sort_array(F.flatten(F.collect_set(name))).alias(name)
                for name in ("item_ids", "hit_spans")
            ],
            F.min_by(F.struct(*_MATCH_COLUMNS), preference).alias("match"),
        )
        .withColumn(
            "hit_spans", F.aggregate("hit_spans", F.slice("hit_spans", 1, 1), add_span)
        )
        .withColumn(
            "n_hit",
            array_sum(F.transform("hit_spans", lambda span: span.end - span.start)),
        )
        .select("*", "match.*")
    )


def _first_occurrence_indices(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_index=True)[1]


def _row_argmax(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The place of each row's first largest value. No row may be empty."""
    largest = np.flatnonzero(
        values
        == np.maximum.reduceat(values, bounds[:-1])[
            lengths_to_row_indices(np.diff(bounds))
        ]
    )
    return largest[np.searchsorted(largest, bounds[:-1])]
