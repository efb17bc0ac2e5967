"""A store backed by a live document database with concurrent writers.

Executors read and write in batches of at most 500 documents, and the merge runs in Spark.
The read, merge and write happen in the same task, so a retried task fetches the documents again
and cannot overwrite them with stale data.
"""

from __future__ import annotations

import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopledger.functions.documents import PROPERTIES, has_verbatim_properties
from loopledger.operators.merge import merge_joined_updates
from loopledger.operators.nesting import BATCH_SIZE
from loopledger.operators.stacking import union_by_name
from loopledger.sources.database import Document, DocumentDatabase, WriteFailed
from loopledger.sources.document_store import DocumentFilter
from loopledger.sources.schemas import SCHEMAS
from loopledger.workspace import materialize, distribute_package

Batches = Iterator[pa.RecordBatch]

# Most keys are decimal ids, so split key ranges on the first two digits.
DEFAULT_KEY_BOUNDARIES = tuple(map(str, range(10, 100)))


@dataclass(frozen=True)
class LiveStore:
    """A database-backed store limited to ``connections`` concurrent tasks and ``attempts`` tries per document."""

    database: DocumentDatabase
    connections: int = 30
    attempts: int = 5
    batch_size: int = BATCH_SIZE
    pause_seconds: float = 0.1

    def __post_init__(self) -> None:
        if not 1 <= self.batch_size <= BATCH_SIZE:
            raise ValueError(f"a request carries from 1 to {BATCH_SIZE} documents")
        if self.connections < 1 or self.attempts < 1:
            raise ValueError("connections and attempts must be at least 1")

    def fetch(self, df: DataFrame) -> DataFrame:
        """Add the current ``rev`` and ``doc`` for each row's ``doc_id``; both are null for a missing document."""
        distribute_package(df.sparkSession)
        schema = f"{df.schema.toDDL()}, rev string, doc string"
        return df.repartition(self.connections, "doc_id").mapInArrow(
            partial(_fetch_batches, self.database, self.batch_size), schema
        )

    def read_range(
        self,
        spark: SparkSession,
        start: str,
        end: str,
        cuts: Sequence[str] = DEFAULT_KEY_BOUNDARIES,
    ) -> DataFrame:
        """Read documents with keys from ``start`` to ``end`` in parallel, splitting the range at ``cuts``."""
        distribute_package(spark)
        boundaries = [
            start,
            *sorted({boundary for boundary in cuts if start < boundary < end}),
            end,
        ]
        num_ranges = len(boundaries) - 1
        index = F.col("id").cast("int")
        keys = F.lit(boundaries)
        ranges = spark.range(
            num_ranges, numPartitions=min(num_ranges, self.connections)
        ).select(
            keys[index].alias("start"),
            keys[index + 1].alias("end"),
            (index == num_ranges - 1).alias("is_last"),
        )
        return ranges.filter(F.col("start") <= F.col("end")).mapInArrow(
            partial(_scan, self.database, self.batch_size), SCHEMAS["stored_docs"]
        )

    def write(self, documents: DataFrame) -> DataFrame:
        """Write whole documents, one per id, if ``rev`` is still current. Each status is ``written`` or ``conflict``."""
        writes_df = documents.select("doc_id", "rev", "doc").repartition(
            self.connections, "doc_id"
        )
        return self._send(
            writes_df.withColumns({"status": F.lit("written"), "send": F.lit(True)})
        )

    def merge(self, updates: DataFrame, among: DocumentFilter = None) -> DataFrame:
        """Merge updates into the store, refetching and retrying documents that hit a revision conflict.

        A document that already has the incoming properties is not written and keeps its revision.
        Returns the outcome of each update (see ``merge_joined_updates``) with its new ``rev`` and the
        ``attempt`` that completed it. Raises WriteFailed if conflicts remain after the last attempt.
        ``among`` prunes buckets in the file-based store and is ignored here, as documents are fetched by key.
        """
        pending = updates = materialize(updates)
        completed_dfs = []
        for attempt in range(1, self.attempts + 1):
            time.sleep(self.pause_seconds * (2 ** (attempt - 1) - 1))
            outcomes = self._send(_merged(self.fetch(pending))).withColumn(
                "attempt", F.lit(attempt)
            )
            conflicts = outcomes.filter("status = 'conflict'")
            completed_dfs.append(outcomes.filter("status != 'conflict'"))
            if conflicts.isEmpty():
                return union_by_name(completed_dfs)
            pending = updates.join(conflicts, "doc_id", "left_semi")
        raise WriteFailed(
            f"{conflicts.count()} documents, such as {conflicts.first().doc_id!r}, "
            f"still conflict after {self.attempts} attempts"
        )

    def _send(self, writes_df: DataFrame) -> DataFrame:
        """Write the rows flagged ``send`` and materialize the results so later actions do not repeat the writes."""
        distribute_package(writes_df.sparkSession)
        schema = writes_df.drop("doc", "send").schema.toNullable()
        return materialize(
            writes_df.mapInArrow(
                partial(_put_batches, self.database, self.batch_size), schema
            )
        )


def _merged(fetched_df: DataFrame) -> DataFrame:
    is_up_to_date = F.forall(
        F.map_entries("years"),
        lambda year: has_verbatim_properties(
            F.col("doc"), year["key"], year["value"][PROPERTIES]
        ),
    )
    merged_df = merge_joined_updates(fetched_df.withColumn("send", ~is_up_to_date))
    return merged_df.withColumn("send", F.col("send") & (F.col("status") != "rejected"))


def _split_batches(batches: Batches, size: int) -> Batches:
    for batch in batches:
        for offset in range(0, batch.num_rows, size):
            yield batch.slice(offset, size)


def _fetch_batches(database: DocumentDatabase, size: int, batches: Batches) -> Batches:
    for batch in _split_batches(batches, size):
        doc_ids = batch["doc_id"].to_pylist()
        documents_by_id = {
            document.doc_id: document for document in database.get(doc_ids)
        }
        for name in ("rev", "doc"):
            values = [
                getattr(documents_by_id.get(doc_id), name, None) for doc_id in doc_ids
            ]
            batch = batch.append_column(name, pa.array(values, pa.string()))
        yield batch


def _put_batches(database: DocumentDatabase, size: int, batches: Batches) -> Batches:
    for batch in _split_batches(batches, size):
        rows = batch.select(["doc_id", "rev", "doc", "status", "send"]).to_pylist()
        rows_to_write = [row for row in rows if row["send"]]
        documents = [
            Document(row["doc_id"], row["rev"], row["doc"]) for row in rows_to_write
        ]
        for row, new_rev in zip(
            rows_to_write, database.put(documents) if documents else [], strict=True
        ):
            row.update({"status": "conflict"} if new_rev is None else {"rev": new_rev})
        for name in ("rev", "status"):
            values = pa.array([row[name] for row in rows], pa.string())
            batch = batch.set_column(batch.schema.get_field_index(name), name, values)
        yield batch.drop_columns(["doc", "send"])


def _scan(database: DocumentDatabase, size: int, batches: Batches) -> Batches:
    schema = pa.schema([(name, pa.string()) for name in Document._fields])
    for batch in batches:
        for key_range in batch.to_pylist():
            for page in database.scan(key_range["start"], key_range["end"], size):
                # Every range but the last is end-exclusive, so boundary keys are not duplicated.
                rows = [
                    doc._asdict()
                    for doc in page
                    if key_range["is_last"] or doc.doc_id != key_range["end"]
                ]
                yield pa.RecordBatch.from_pylist(rows, schema)
