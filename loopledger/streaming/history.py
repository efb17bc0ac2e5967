"""Streaming jobs that apply release rows to the yearly history and to the document store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from loopledger.filesystem import Location
from loopledger.functions import json_values as J
from loopledger.functions.dates import expand_date_counts
from loopledger.functions.documents import (
    PROPERTIES,
    RECORD_SCHEMA,
    year_key,
    parse_year_objects,
)
from loopledger.operators.history import enrich_detectors, group_configurations
from loopledger.operators.merge import merge_joined_updates
from loopledger.operators.nesting import (
    repartition_by_document,
    document_ids,
    build_partitioned_history,
    updates_from_history,
)
from loopledger.operators.releases import CONFIGURATION
from loopledger.operators.selection import Selection
from loopledger.operators.skew import count_row_copies
from loopledger.session import estimate_partition_count
from loopledger.sources.document_store import DocumentStore, with_status
from loopledger.sources.keyed_table import COMMIT, PENDING
from loopledger.sources.publishing import Commit
from loopledger.sources.tables import SourceTables
from loopledger.streaming.base import StreamingJob
from loopledger.streaming.journal import ReleaseLedger
from loopledger.workspace import materialize, short_lived_scratch

# Compressed input bytes per task. Kept small because both inputs are many times larger in memory.
LEDGER_BYTES_PER_TASK = 4 * 2**20
STORE_BYTES_PER_TASK = 4 * 2**20


class YearlyConfigurations(StreamingJob):
    """Aggregates a stream of release rows into each registered detector's yearly configurations and their dates.

    Row counts are stored in a ledger, from which each micro-batch rebuilds the affected detector-years.
    """

    KEY = ["id", "year", *CONFIGURATION]
    SCHEMA = (
        "id bigint, year int, lanes int, segment_length decimal(9,3), "
        "name string, abs_pm double, versions array<string>"
    )

    def __init__(self, spark: SparkSession, job_dir: str, detectors: DataFrame):
        super().__init__(spark, job_dir)
        self.detectors = detectors.select("id", "name", "abs_pm")
        self.ledger = ReleaseLedger(spark, f"{job_dir}/ledger")
        self.table = self.open_table(
            "configurations", self.SCHEMA, self.KEY, section=F.col("year")
        )

    def writers(self, releases_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"configurations": releases_df.writeStream.foreachBatch(self._apply)}

    def read(self) -> DataFrame:
        return self.table.read()

    @short_lived_scratch()
    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        ledger_batch = self.ledger.enter(count_row_copies(batch_df), batch_id)
        totals_df = self.ledger.so_far(
            ledger_batch,
            lambda df: df.repartition(
                estimate_partition_count(df, LEDGER_BYTES_PER_TASK), "id"
            ),
        )
        configurations_df = group_configurations(totals_df).join(self.detectors, "id")
        self.table.upsert(
            configurations_df.withColumn(
                "versions", expand_date_counts(F.col("dates"), F.lit(1))
            )
        )


class ContinuousSync(StreamingJob):
    """Merges each micro-batch of release rows into the affected documents.

    Each batch's row counts are appended to a ledger under its batch ID, and the affected detector-years are
    rebuilt from the ledger. The final store therefore matches a single sync of all the rows. A batch shuffles and
    writes the affected buckets once, in one commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        source: SourceTables,
        store: DocumentStore,
        selection: Selection = Selection(),
    ):
        """``source`` provides the detector attributes; its release table is not read."""
        super().__init__(spark, job_dir)
        self.store, self.selection = store, selection
        self.described = materialize(enrich_detectors(selection.narrow(source)))
        self.ledger = ReleaseLedger(spark, f"{job_dir}/ledger")
        self.starting_version = self._starting_version()

    def writers(self, releases_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "store": self.selection.releases(releases_df).writeStream.foreachBatch(
                self._apply
            )
        }

    def read(self) -> DataFrame:
        """Return the documents that received an update, with their ``status`` relative to the starting version."""
        return self.store.read_with_status(self.starting_version).filter(
            "status != 'untouched'"
        )

    @short_lived_scratch()
    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        ledger_batch = self.ledger.enter(count_row_copies(batch_df), batch_id)
        if not ledger_batch.size:
            return
        table = self.store.table
        commit = self.store.version()
        docs_df = table.read_with_commits(
            commit, table.parts_of(document_ids(ledger_batch.rows()))
        )
        num_partitions = estimate_partition_count(docs_df, STORE_BYTES_PER_TASK)
        totals_df = self.ledger.so_far(
            ledger_batch, lambda df: repartition_by_document(df, num_partitions)
        )
        updates_df = updates_from_history(
            build_partitioned_history(self.described, totals_df, num_partitions)
        )
        table.upsert(
            self._updated(docs_df, updates_df),
            commit,
            by_key=True,
            whole_parts=True,
            settle=self._undo_merges,
        )

    def _updated(self, docs_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Merge updates into the affected buckets. Rows without one pass through unparsed and keep their ``commit``."""
        has_update = F.col("years").isNotNull()
        result_cols = ["doc", "status", "changes"]
        joined_df = updates_df.join(docs_df, "doc_id", "full").withColumns(
            {
                "unchanged": F.when(~has_update, F.struct(*result_cols, COMMIT)),
                **{name: F.when(has_update, F.col(name)) for name in result_cols},
            }
        )
        with_status_df = with_status(
            joined_df, self.starting_version
        ).withColumnRenamed("status", "earlier")
        unchanged = F.col("unchanged")
        return self._merged(self._with_earlier_years(with_status_df)).withColumns(
            {
                COMMIT: unchanged[COMMIT],
                **{
                    name: F.when(unchanged.isNull(), F.col(name)).otherwise(
                        unchanged[name]
                    )
                    for name in result_cols
                },
            }
        )

    @staticmethod
    def _with_earlier_years(joined_df: DataFrame) -> DataFrame:
        """Extend each update with the years written by earlier batches, as currently stored in the document.

        This preserves their JSON formatting and keeps them in ``changes`` without recomputing them.
        """

        def build_year_entry(change: Column) -> Column:
            year = year_key(change["year"])
            properties = J.serialize(F.col("held")[year][PROPERTIES]).alias(PROPERTIES)
            return F.struct(
                year,
                F.struct(
                    properties,
                    *[change[n].alias(n) for n in ("records", "release_dates")],
                ),
            )

        has_other_years = F.exists(
            "changes",
            lambda change: ~F.map_contains_key("years", year_key(change["year"])),
        )
        parsed = F.when(
            has_other_years,
            parse_year_objects(
                F.col("doc"), f"struct<{PROPERTIES}:array<{RECORD_SCHEMA}>>"
            ),
        )
        prior_years = F.map_from_entries(F.transform("changes", build_year_entry))
        all_years = F.coalesce(
            F.map_zip_with(
                "years", prior_years, lambda _, new, old: F.coalesce(new, old)
            ),
            "years",
        )
        sorted_years = F.map_from_entries(F.sort_array(F.map_entries(all_years)))
        return (
            joined_df.withColumn("held", parsed)
            .withColumn("years", sorted_years)
            .drop("held", "changes")
        )

    @staticmethod
    def _merged(joined_df: DataFrame) -> DataFrame:
        """Merge updates. Status is relative to the starting version, so an ``earlier`` insert or rejection persists."""
        prior_status = F.col("earlier")
        status = F.col("status")
        merged_df = merge_joined_updates(
            joined_df.withColumn(
                "kept", F.when(prior_status == "rejected", F.col("doc"))
            )
        )
        final_status = F.when(
            prior_status.isin("inserted", "rejected"), prior_status
        ).otherwise(status)
        needs_rollback = (final_status == "rejected") & prior_status.isin(
            "merged", "rejected"
        )
        return merged_df.withColumns(
            {
                "doc": F.coalesce("kept", "doc"),
                "status": final_status,
                PENDING: needs_rollback,
            }
        )

    def _undo_merges(self, rejected_df: DataFrame) -> DataFrame:
        """Roll back rejected documents to their text at the starting version, undoing merges by earlier batches.

        A document that another job has since written has a new revision and is left unchanged.
        """
        originals_df = self.store.read(self.starting_version, among=rejected_df).toDF(
            "doc_id", "first_rev", "first_doc"
        )
        restored_doc = F.when(
            F.col("rev").eqNullSafe(F.col("first_rev")), F.col("first_doc")
        )
        return rejected_df.join(originals_df, "doc_id", "left").withColumn(
            "doc", F.coalesce(restored_doc, "doc")
        )

    def _starting_version(self) -> Commit:
        """Return the store version from this job's first run, persisting it if it is not yet recorded."""
        version_file = Location(self.spark, f"{self.folder}/progress/starting_version")
        if not version_file.exists():
            version_file.create_text(str(self.store.version().number))
        return self.store.table.log.at(int(version_file.read_text()))
