"""On-disk storage of token ids as grammar-compressed shards with random access.

Each directory holds two Parquet tables. ``shards`` has one row per shard, with its document ids and lengths and
the four little-endian arrays of its ``RePairGrammar``. ``parts`` has the starting token offset of each write
partition. It is written last, so a directory without it is incomplete.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loopledger.functions.common import coalesce_zero
from loopledger.llm.arrays import lengths_to_offsets
from loopledger.llm.chunks import (
    CHUNK_BYTES,
    Columns,
    split_batches,
    map_batches,
    map_chunks,
    pack_buffer,
)
from loopledger.llm.corpus import select_key_and_text
from loopledger.llm.repair import RePairGrammar
from loopledger.llm.tokenizing import TOKEN_ID_DTYPE, Encoder

SHARD_BYTES = 2 * CHUNK_BYTES

_SHARDS_SCHEMA = """part int, offset bigint, n_tokens bigint, doc_ids array<bigint>, doc_lengths array<bigint>,
    alphabet binary, rules binary, lengths binary, sequence binary"""
_PARTS_SCHEMA = "part int, part_start bigint"
# Keep row groups small, because shard rows are large and readers load a whole row group into memory.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
}


@dataclass(frozen=True)
class TokenShards:
    """A sharded token dataset stored under ``path``."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        path: str,
        encoder: Encoder,
        shard_bytes: int = SHARD_BYTES,
    ) -> TokenShards:
        """Encode all rows in ascending ``doc_id`` order and write shards of about ``shard_bytes`` of text.

        Null and empty texts encode to just the end-of-text token, and a long text produces an oversized shard.
        Duplicate rows are preserved. Null ids sort last, and rows with the same id are ordered by text hash.
        Other columns are ignored. Empty input gives no shards. Fails if ``path`` already contains shards.
        """
        spark = documents.sparkSession
        broadcast_encoder = spark.sparkContext.broadcast(encoder)

        def compress_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
            offset = 0
            for chunk in split_batches(batches, shard_bytes):
                ids, lengths = broadcast_encoder.value.encode(chunk["text"])
                shard = {
                    "part": TaskContext.get().partitionId(),
                    "offset": offset,
                    "n_tokens": len(ids),
                    "doc_ids": chunk["doc_id"].to_pylist(),
                    "doc_lengths": lengths,
                    **RePairGrammar.compress(ids).to_bytes(),
                }
                yield {name: [value] for name, value in shard.items()}
                offset += len(ids)

        keyed = select_key_and_text(documents).select("key.*", "text")
        sort_keys = [F.asc_nulls_last("doc_id"), "text_hash"]
        ordered = (
            keyed.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .select("doc_id", "text")
        )
        map_batches(ordered, compress_partition, _SHARDS_SCHEMA).write.options(
            **_SMALL_ROW_GROUP_OPTIONS
        ).parquet(f"{path}/shards")

        dataset = cls(spark, path)
        # One row per partition written above.
        parts = (
            dataset._table("shards", _SHARDS_SCHEMA)
            .groupBy("part")
            .agg(F.sum("n_tokens").alias("n_tokens"))
        )
        start = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
        parts.select("part", start.alias("part_start")).write.parquet(f"{path}/parts")
        return dataset

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids`` (little-endian uint32)."""

        def decompress_chunk(chunk: pa.RecordBatch) -> Columns:
            ids = np.concatenate(
                [grammar.expand() for grammar in _iter_grammars(chunk)]
            )
            lengths = chunk["doc_lengths"].flatten().to_numpy()
            starts = [
                start + lengths_to_offsets(doc_lengths)[:-1]
                for start, doc_lengths in zip(
                    chunk["start"].to_pylist(), chunk["doc_lengths"].to_pylist()
                )
            ]
            return {
                "doc_id": chunk["doc_ids"].flatten(),
                "start": np.concatenate(starts),
                "n_tokens": lengths,
                "ids": pack_buffer(
                    ids, lengths_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize
                ),
            }

        result_schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return map_chunks(
            self.shards(), decompress_chunk, result_schema, sized_by="sequence"
        )

    def read_range(self, start: int, stop: int) -> DataFrame:
        """Read the ``ids`` in ``[start, stop)``, returning one row per overlapping shard with its own ``start``."""

        def extract_range(chunk: pa.RecordBatch) -> Columns:
            offsets = chunk["start"].to_pylist()
            ids = [
                grammar.extract(max(start - offset, 0), stop - offset)
                for grammar, offset in zip(_iter_grammars(chunk), offsets)
            ]
            return {
                "start": np.maximum(offsets, start),
                "ids": [shard_tokens.astype(np.int64) for shard_tokens in ids],
            }

        # The range filter on ``part`` is pushed down to the scan, which skips the files of all other partitions.
        first_part, last_part = (
            self._table("parts", _PARTS_SCHEMA)
            .agg(
                *[
                    coalesce_zero(
                        F.max(F.when(F.col("part_start") <= offset, F.col("part")))
                    )
                    for offset in (start, stop)
                ]
            )
            .first()
        )
        overlaps = F.greatest("start", F.lit(start)) < F.least(
            F.col("start") + F.col("n_tokens"), F.lit(stop)
        )
        overlapping_shards = self.shards().filter(
            F.col("part").between(first_part, last_part) & overlaps
        )
        return map_chunks(
            overlapping_shards,
            extract_range,
            "start bigint, ids array<bigint>",
            sized_by="sequence",
        )

    def shards(self) -> DataFrame:
        """Return the stored shards, with the global offset of each shard's first token as ``start``."""
        joined = self._table("shards", _SHARDS_SCHEMA).join(
            F.broadcast(self._table("parts", _PARTS_SCHEMA)), "part"
        )
        return joined.withColumn("start", F.col("part_start") + F.col("offset")).drop(
            "part_start", "offset"
        )

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")


def _iter_grammars(shards: pa.RecordBatch) -> Iterator[RePairGrammar]:
    for arrays in shards.select(
        ["alphabet", "rules", "lengths", "sequence"]
    ).to_pylist():
        yield RePairGrammar.from_bytes(**arrays)
