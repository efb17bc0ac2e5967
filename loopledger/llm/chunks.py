"""Apply Python functions to text data in size-bounded Arrow chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loopledger.llm.arrays import lengths_to_offsets, is_run_start
from loopledger.workspace import distribute_package

CHUNK_BYTES = 2**20

Columns = Mapping[str, pa.Array | np.ndarray | list]
Schema = StructType | str


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: Schema,
    chunk_bytes: int = CHUNK_BYTES,
    sized_by: str = "text",
) -> DataFrame:
    """Apply ``func`` to chunks of consecutive rows with about ``chunk_bytes`` of data in the ``sized_by`` column.

    Rows are never split, so a task's working memory scales with the chunk size or the largest row,
    not the partition size. ``func`` must return the columns of ``schema``, keyed by name.
    """
    return map_batches(
        df,
        lambda batches: map(func, split_batches(batches, chunk_bytes, sized_by)),
        schema,
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[Columns]],
    schema: Schema,
) -> DataFrame:
    """Run ``func`` through ``mapInArrow``, converting the name-to-column mappings it yields to ``schema``."""
    distribute_package(df.sparkSession)
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(dict(columns), schema=arrow_schema)
        # Python workers are reused across tasks, so free pooled memory for the executor's later stages.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, schema)


def split_batches(
    batches: Iterable[pa.RecordBatch],
    chunk_bytes: int = CHUNK_BYTES,
    sized_by: str = "text",
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch[sized_by]).fill_null(0).to_numpy()
        )[:-1]
        for start, stop in pairwise(
            [*np.flatnonzero(is_run_start(byte_offsets // chunk_bytes)), batch.num_rows]
        ):
            yield batch.slice(start, stop - start)


def filter_texts(
    documents: DataFrame,
    predicate: Callable[[pa.Array], np.ndarray],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Keep rows whose text satisfies ``predicate``, with all columns unchanged. Nulls are passed as empty strings."""
    column_names = [
        name if name == "text" else f"column_{i}"
        for i, name in enumerate(documents.columns)
    ]
    renamed_df = documents.toDF(*column_names)

    def filter_chunk(chunk: pa.RecordBatch) -> Columns:
        return dict(
            zip(
                column_names,
                chunk.filter(predicate(chunk["text"].fill_null(""))).columns,
            )
        )

    return map_chunks(renamed_df, filter_chunk, renamed_df.schema, chunk_bytes).toDF(
        *documents.columns
    )


def unpack_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets of its values."""
    _, offsets_buffer, data = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def pack_buffer(
    data: bytes | np.ndarray,
    offsets: np.ndarray,
    dtype: pa.DataType = pa.large_binary(),
) -> pa.Array:
    """Build a large binary or large string array from ``data`` and ``offsets`` without copying the data."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(dtype, len(offsets) - 1, buffers)


def build_list_array(
    values: pa.Array | np.ndarray, row_indices: np.ndarray, n_rows: int
) -> pa.Array:
    """Group ``values`` into ``n_rows`` lists by ``row_indices``, which must be in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32), values
    )


def spans(starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays([starts, ends], ["start", "end"])
