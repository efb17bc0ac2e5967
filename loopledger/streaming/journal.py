"""Append-only logs of stream input, partitioned so that a micro-batch reads only the partitions it affects."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from loopledger.filesystem import Location
from loopledger.operators.releases import CONFIGURATION, RELEASE_KEY
from loopledger.sources.schemas import SCHEMAS
from loopledger.workspace import materialize, read_parquet

# Maximum batch size, in rows, for which it is cheap to filter the ledger with a semi join before the shuffle.
SMALL_BATCH = 100_000


@dataclass(frozen=True)
class Journal:
    """An append-only Parquet table partitioned by ``period``, an integer expression such as a year.

    A replayed batch appends its rows again, so readers must deduplicate.
    """

    spark: SparkSession
    path: str
    schema: str
    period: Column

    def append(self, df: DataFrame, gather: bool = True) -> None:
        """Append rows. ``gather`` rebalances by period, which costs a shuffle but avoids a file per task and period."""
        output_df = df.withColumn("period", self.period)
        (output_df.hint("rebalance", "period") if gather else output_df).write.parquet(
            self.path, "append", "period"
        )

    def read(self, near: DataFrame | Iterable[int]) -> DataFrame:
        """Read the periods that ``near`` lists or has rows in. Other partitions are neither listed nor opened."""
        if isinstance(near, DataFrame):
            near = [
                period for (period,) in near.select(self.period).distinct().collect()
            ]
        requested_dirs = {f"period={period}" for period in near}
        existing_dirs = requested_dirs.intersection(
            Location(self.spark, self.path).names("period=*")
        )
        return read_parquet(
            self.spark,
            self.schema,
            [f"{self.path}/{name}" for name in sorted(existing_dirs)],
        )


@dataclass(frozen=True)
class LedgerBatch:
    """A batch's ID (``number``), its ``size`` in aggregated rows, and all ledger ``entries`` for its years."""

    number: int
    size: int
    entries: DataFrame

    def rows(self) -> DataFrame:
        """Return this batch's entries with a non-null date. Other batches' files are skipped via Parquet statistics."""
        return self.entries.filter(F.col("batch") == self.number)


class ReleaseLedger:
    """Stores per-batch counts of all release rows received."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{SCHEMAS['detector_versions']}, copies bigint, batch bigint"
        self.journal = Journal(spark, path, schema, F.year("version"))

    def enter(self, counts_df: DataFrame, batch_id: int) -> LedgerBatch:
        """Append a batch's aggregated rows, observing their count and years during the write to avoid extra scans."""
        metrics = Observation()
        df = counts_df.observe(
            metrics,
            F.count("*").alias("size"),
            F.collect_set(self.journal.period).alias("years"),
        )
        self.journal.append(
            df.withColumn("batch", F.lit(batch_id).cast("bigint")), gather=False
        )
        return LedgerBatch(
            batch_id, metrics.get["size"], self.journal.read(near=metrics.get["years"])
        )

    def so_far(
        self,
        ledger_batch: LedgerBatch,
        repartition_by_id: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Return cumulative row counts for the detector-years in ``ledger_batch``, deduplicating replayed entries.

        Rows are shuffled once, by ``repartition_by_id``, and keep that partitioning for downstream steps.
        """
        year = F.year("version").alias("year")
        entries_df = ledger_batch.entries
        if ledger_batch.size <= SMALL_BATCH:
            # Materialize the keys so that the planner uses their actual size rather than the ledger's.
            batch_keys_df = materialize(
                ledger_batch.rows().select("id", year).distinct()
            )
            entries_df = (
                entries_df.select("*", year)
                .join(batch_keys_df, ["id", "year"], "left_semi")
                .drop("year")
            )
        ordered_window = Window.partitionBy("id", "year").orderBy(
            "version", *CONFIGURATION, "batch", "copies"
        )
        unbounded_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return (
            repartition_by_id(entries_df)
            .select(
                "*",
                year,
                F.struct("version", *CONFIGURATION, "batch", "copies").alias("entry"),
            )
            .select(
                "*",
                F.bool_or(F.col("batch") == ledger_batch.number)
                .over(unbounded_window)
                .alias("touched"),
                F.col("entry")
                .eqNullSafe(F.lag("entry").over(ordered_window))
                .alias("entered_before"),
            )
            .filter("touched and not entered_before")
            .groupBy(*RELEASE_KEY, *CONFIGURATION)
            .agg(F.sum("copies").alias("copies"))
        )
