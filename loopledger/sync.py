"""The main job: extract detector history, nest it into documents and merge them into a store."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loopledger.operators.history import enrich_detectors
from loopledger.operators.merge import merge_documents
from loopledger.operators.nesting import (
    UPDATE_SCHEMA,
    document_ids,
    extract_updates,
    build_partitioned_history,
    updates_from_history,
)
from loopledger.operators.releases import get_latest_lines, get_affected_releases
from loopledger.operators.selection import DetectorId, Selection, Years
from loopledger.sources.database import HttpDatabase
from loopledger.sources.document_store import DocumentStore
from loopledger.sources.live_store import LiveStore
from loopledger.sources.publishing import current_folder, is_published, replacing
from loopledger.sources.tables import Origin, SourceTables
from loopledger.workspace import materialize

Store = DocumentStore | LiveStore


def open_store(spark: SparkSession, store: Store | str) -> Store:
    """Open a store from a live database URL or a directory path. Store objects are returned unchanged."""
    if not isinstance(store, str):
        return store
    is_live = store.startswith(("http://", "https://"))
    return LiveStore(HttpDatabase(store)) if is_live else DocumentStore(spark, store)


def sync(
    spark: SparkSession,
    source: SourceTables | Origin | str,
    store: Store | str,
    detector_id: DetectorId = None,
    years: Years = None,
) -> DataFrame:
    """Sync detector properties from the source to the store and return the outcome for each document.

    ``source`` is a directory or JDBC URL, and ``store`` is a directory or HTTP URL; both also accept
    objects. ``years`` is a start year or a list of years. The sync is idempotent. An empty selection
    writes nothing, and a failed write raises an exception.
    """
    for arg_name, value in (("source", source), ("store", store)):
        if not value:
            raise ValueError(f"the {arg_name} is not named")
    selection = Selection.of(detector_id, years)
    tables = (
        source if isinstance(source, SourceTables) else SourceTables.read(spark, source)
    )
    return open_store(spark, store).merge(
        extract_updates(tables, selection), among=selection.doc_id
    )


def sync_feed(source: SourceTables, feed: DataFrame, store: Store) -> DataFrame:
    """Incrementally rewrite only the detector-years affected by new release lines, regardless of age."""
    latest = materialize(get_latest_lines(feed))
    history = build_partitioned_history(
        enrich_detectors(source),
        get_affected_releases(source.detector_versions, latest),
    )
    return store.merge(updates_from_history(history), among=document_ids(latest))


@dataclass(frozen=True)
class ResumableSync:
    """A batched sync that can be stopped and resumed between commits.

    The first run stages the updates alongside the store, so every run writes the same extract. Each batch
    covers a subset of the store's buckets and reads only those. Its progress is committed atomically with its
    data. Runs with the same ``name`` and settings resume the same sync; use a new name to start a new one.
    """

    source: SourceTables
    store: DocumentStore
    name: str
    selection: Selection = Selection()
    batches: int = 4

    def __post_init__(self) -> None:
        if self.batches < 1:
            raise ValueError("a sync needs at least one batch")

    def run(self, max_batches: int | None = None) -> bool:
        """Write the remaining batches, up to ``max_batches`` if given, and return whether the sync is complete."""
        table = self.store.table
        updates = self._staged_updates()
        attempts = self._attempts()
        attempt = max(attempts, default=0) + 1
        for batch_id in range(len(attempts), self.batches)[:max_batches]:
            base_version = self.store.version()
            batch_updates = updates.filter(F.col("batch") == batch_id)
            attempts = [*attempts, attempt]
            merged = merge_documents(
                table.read(base_version, table.parts_of(batch_updates)), batch_updates
            )
            table.upsert(merged, after=base_version, marks={self._job: attempts})
        return len(attempts) == self.batches

    def outcomes(self) -> DataFrame:
        """Return the stored row for each document committed so far, with the ``attempt`` (run) that committed it."""
        attempt = F.get(F.lit(self._attempts()).cast("array<int>"), F.col("batch"))
        committed = (
            self._staged_updates().select("doc_id", attempt.alias("attempt")).dropna()
        )
        return self.store.table.read().join(committed, "doc_id")

    @property
    def _job(self) -> str:
        settings_hash = hashlib.sha256(
            repr((self.selection, self.batches)).encode()
        ).hexdigest()
        return f"{self.name}-{settings_hash[:12]}"

    def _attempts(self) -> list[int]:
        """Return the attempt number of each committed batch."""
        return self.store.version().marks.get(self._job, [])

    def _batch_of_document(self) -> Column:
        return self.store.table.part().cast("int") % self.batches

    def _staged_updates(self) -> DataFrame:
        spark = self.store.table.spark
        path = f"{self.store.path}/staged/{self._job}"
        if not is_published(spark, path):
            updates = extract_updates(self.source, self.selection)
            if self.store.table.is_new():
                self.store.table.replace(updates.select("doc_id").limit(0))
            with replacing(spark, path) as folder:
                updates.withColumn("batch", self._batch_of_document()).write.parquet(
                    folder, partitionBy="batch"
                )
        return spark.read.schema(f"{UPDATE_SCHEMA}, batch int").parquet(
            current_folder(spark, path)
        )
