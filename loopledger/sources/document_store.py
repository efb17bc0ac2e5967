"""A JSON document store backed by a table of ``doc_id``, ``rev`` and ``doc`` on a shared filesystem."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopledger.filesystem import Location
from loopledger.operators.appending import append_records
from loopledger.operators.contents import lookup_documents
from loopledger.operators.merge import OUTCOME_SCHEMA, merge_documents
from loopledger.operators.puts import classify_puts, next_revision
from loopledger.sources.keyed_table import COMMIT, KeyedTable
from loopledger.sources.publishing import Commit, publish_table
from loopledger.sources.schemas import SCHEMAS

# A single document id, a DataFrame with a ``doc_id`` column, or None for all documents.
DocumentFilter = str | DataFrame | None


def with_status(df: DataFrame, since: Commit) -> DataFrame:
    """Mark rows last written at or before ``since`` as ``untouched`` and set their ``changes`` to null."""
    is_recent = F.col(COMMIT) > since.number
    return df.withColumns(
        {
            "status": F.when(is_recent, F.col("status")).otherwise("untouched"),
            "changes": F.when(is_recent, F.col("changes")),
        }
    )


class DocumentStore:
    """A hash-bucketed document store. Writes are atomic and rewrite only the affected buckets."""

    def __init__(self, spark: SparkSession, path: str, export: str | None = None):
        """Open the store at ``path``. A new store is seeded from the Parquet ``export``, if given."""
        if not path:
            raise ValueError("the store is not named")
        self.path = path
        self.table = KeyedTable(
            spark, path, f"{SCHEMAS['stored_docs']}, {OUTCOME_SCHEMA}", ["doc_id"]
        )
        if export and self.table.is_new():
            if not Location(spark, export).exists():
                raise FileNotFoundError(export)
            self.table.replace(
                spark.read.schema(SCHEMAS["stored_docs"]).parquet(export)
            )

    def version(self) -> Commit:
        """Return the latest commit, which can be used to read this snapshot later."""
        return self.table.log.latest()

    def read(
        self, version: Commit | None = None, among: DocumentFilter = None
    ) -> DataFrame:
        """Read the documents at ``version`` (default: latest), optionally filtered to the ids in ``among``."""
        return self._rows(version, among).select("doc_id", "rev", "doc")

    def read_with_status(
        self, since: Commit, version: Commit | None = None, among: DocumentFilter = None
    ) -> DataFrame:
        """Like ``read``, with the outcome of each document's last write after ``since``, or status ``untouched``."""
        return with_status(self._rows(version, among), since).drop(COMMIT)

    def merge(self, updates: DataFrame, among: DocumentFilter = None) -> DataFrame:
        """Merge updates into the store and return the outcome of each (see ``merge_joined_updates``) as read back.

        If given, ``among`` must include the id of every update. Only the buckets for those ids are read.
        """
        base_version = self.version()
        return self.table.upsert(
            merge_documents(self.read(base_version, among), updates),
            after=base_version,
            by_key=True,
        )

    def append(self, updates: DataFrame, among: DocumentFilter = None) -> DataFrame:
        """Like ``merge``, but append to the stored records instead of replacing them; see ``append_records``."""
        base_version = self.version()
        appended_df = append_records(self.read(base_version, among), updates)
        return self.table.upsert(
            appended_df, after=base_version, reported=["fates"], by_key=True
        )

    def load(self, documents: DataFrame) -> DataFrame:
        """Upsert whole documents, one per ``doc_id``, preserving their incoming revisions."""
        return self.table.upsert(
            documents.select("doc_id", "rev", "doc", F.lit("loaded").alias("status"))
        )

    def put(self, puts: DataFrame, quarantine: str) -> DataFrame:
        """Apply the puts that match the current revision and quarantine the rest with their status."""
        base_version = self.version()
        outcomes = classify_puts(self.read(base_version), puts)
        is_accepted = F.col("put_id").eqNullSafe(F.col("accepted_put"))
        publish_table(outcomes.filter(~is_accepted), quarantine)
        accepted_df = outcomes.filter(is_accepted).withColumn(
            "rev", next_revision(F.col("rev"), F.col("doc"))
        )
        self.table.upsert(accepted_df, after=base_version)
        return outcomes

    def _rows(self, version: Commit | None, among: DocumentFilter) -> DataFrame:
        if among is None:
            return self.table.read_with_commits(version)
        ids = (
            self.table.spark.range(1).select(F.lit(among).alias("doc_id"))
            if isinstance(among, str)
            else among
        )
        return lookup_documents(
            self.table.read_with_commits(version, self.table.parts_of(ids)), among
        )
