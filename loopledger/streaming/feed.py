"""Streaming jobs that apply the release feed to the detector tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from loopledger.operators.releases import DETECTOR_ATTRIBUTES, split_by_key_validity
from loopledger.operators.service import district_spans, with_latest_update
from loopledger.session import (
    NARROW_BYTES_PER_TASK,
    estimate_partition_count,
    small_tasks,
)
from loopledger.sources.keyed_table import COMMIT
from loopledger.sources.schemas import SCHEMAS, column_types
from loopledger.streaming.base import StreamingJob
from loopledger.workspace import materialize, short_lived_scratch


def with_validation_errors(lines_df: DataFrame) -> DataFrame:
    """Add a ``problems`` array listing each release line's failed checks. Null measures and coordinates are valid."""
    checks = {
        "no_id": F.col("id").isNull(),
        "no_version": F.col("version").isNull(),
        "negative_lanes": F.col("lanes") < 0,
        "negative_length": F.col("segment_length") < 0,
        "bad_latitude": ~F.col("latitude").between(-90, 90),
        "bad_longitude": ~F.col("longitude").between(-180, 180),
    }
    errors = [F.when(condition, error_code) for error_code, condition in checks.items()]
    return lines_df.withColumn("problems", F.array_compact(F.array(*errors)))


class LineIngest(StreamingJob):
    """Ingests each release line exactly once, into ``accepted`` or, with its validation errors, ``quarantine``."""

    def writers(self, feed_df: DataFrame) -> dict[str, DataStreamWriter]:
        checked_df = with_validation_errors(feed_df)
        is_valid = F.array_size("problems") == 0
        tables = {
            "accepted": checked_df.filter(is_valid).drop("problems"),
            "quarantine": checked_df.filter(~is_valid),
        }
        # Redelivered lines are identical and are routed to the same table, so each table deduplicates independently.
        return {
            name: lines_df.dropDuplicates(["line_id"])
            .writeStream.format("parquet")
            .option("path", f"{self.folder}/{name}")
            for name, lines_df in tables.items()
        }

    def read(self) -> DataFrame:
        """Return the union of both tables, with ``accepted`` and ``problems`` columns."""
        schema = SCHEMAS["release_feed"]
        valid_df = self.spark.read.schema(schema).parquet(f"{self.folder}/accepted")
        invalid_df = self.spark.read.schema(
            f"{schema}, problems array<string>"
        ).parquet(f"{self.folder}/quarantine")
        return valid_df.withColumns(
            {"accepted": F.lit(True), "problems": F.array()}
        ).unionByName(invalid_df.withColumn("accepted", F.lit(False)))


class CurrentAttributes(StreamingJob):
    """Maintains a copy of the detectors with the attributes of each id's latest line, by release and then send time.

    ``action`` says how a row relates to the original: ``kept``, ``inserted``, ``unchanged`` or ``updated``.

    Each row stores the latest line seen, and updated rows also store their ``original`` attributes. A micro-batch
    therefore needs only the buckets of its own ids, shuffles and writes them once, and is idempotent.
    """

    SCHEMA = f"{SCHEMAS['detectors']}, version date, line_id bigint, action string"
    # Lines are compared by these columns, in this order.
    LINE = ["version", "sent_at", "line_id", *DETECTOR_ATTRIBUTES]

    def __init__(self, spark: SparkSession, job_dir: str, detectors: DataFrame):
        super().__init__(spark, job_dir)
        attributes_ddl = ", ".join(
            f"{name} {column_types('detectors')[name]}" for name in DETECTOR_ATTRIBUTES
        )
        schema = f"{self.SCHEMA}, sent_at timestamp, original struct<{attributes_ddl}>"
        self.table = self.open_table("detectors", schema, ["id"])
        if self.table.is_new():
            self.table.replace(detectors.withColumn("action", F.lit("kept")))

    def writers(self, feed_df: DataFrame) -> dict[str, DataStreamWriter]:
        valid_df, _ = split_by_key_validity(feed_df)
        return {
            "detectors": valid_df.select("id", *self.LINE).writeStream.foreachBatch(
                self._apply
            )
        }

    def read(self) -> DataFrame:
        return self.table.read().drop("sent_at", "original")

    def _apply(self, batch_df: DataFrame, _: int) -> None:
        parent_commit = self.table.log.latest()
        stored_df = self.table.read_with_commits(
            parent_commit, self.table.parts_of(batch_df)
        )
        with small_tasks(batch_df, stored_df):
            latest_df = batch_df.groupBy("id").agg(
                F.max(F.struct(*self.LINE)).alias("line")
            )
            # The aggregation already has this many partitions. An explicit count keeps them aligned with the buckets.
            num_partitions = estimate_partition_count(batch_df, NARROW_BYTES_PER_TASK)
            df = self._updated(
                stored_df.repartition(num_partitions, "id"),
                latest_df.repartition(num_partitions, "id"),
            )
            self.table.upsert(df, parent_commit, by_key=True, whole_parts=True)

    def _updated(self, stored_df: DataFrame, latest_df: DataFrame) -> DataFrame:
        """Return all rows of the affected buckets, applying each id's latest ``line`` if it is new or more recent."""
        line = F.col("line")
        attributes = F.struct(*DETECTOR_ATTRIBUTES)
        original = F.when(
            F.col("action").isin("kept", "unchanged"), attributes
        ).otherwise(F.col("original"))
        action = (
            F.when(F.col("original").isNull(), "inserted")
            .when(F.col("original") == attributes, "unchanged")
            .otherwise("updated")
        )
        return (
            latest_df.join(stored_df, "id", "full")
            .withColumns({"wins": line > F.struct(*self.LINE), "original": original})
            .withColumns(
                {
                    name: F.when(F.col("wins"), line[name]).otherwise(F.col(name))
                    for name in self.LINE
                }
            )
            .withColumn(
                "action", F.when(F.col("wins"), action).otherwise(F.col("action"))
            )
            .withColumn(
                "original", F.when(F.col("action") == "updated", F.col("original"))
            )
            .withColumn(COMMIT, F.when(F.col("wins"), None).otherwise(F.col(COMMIT)))
        )


class ServiceStatus(StreamingJob):
    """Tracks, per district and id, whether the detector ``was_active`` in the initial load and ``is_active`` now.

    Only the latest dates are stored, and max is idempotent, so the output table doubles as the state.
    A micro-batch reads the buckets of its own ids, and a whole district only if it has a newer release for it.
    """

    KEY = ["district", "id"]
    SCHEMA = "district bigint, id bigint, latest date, latest_update date, was_active boolean, is_active boolean"

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        versions: DataFrame,
        districts: DataFrame,
    ):
        super().__init__(spark, job_dir)
        self.table = self.open_table(
            "status", self.SCHEMA, self.KEY, section=F.col("district")
        )
        self.updates = self.open_table(
            "updates", "district bigint, latest_update date", ["district"], hashed=False
        )
        if self.updates.is_new():
            initial_df = with_latest_update(district_spans(versions, districts))
            is_active = self._is_active()
            self.table.replace(
                initial_df.withColumns(
                    {"was_active": is_active, "is_active": is_active}
                )
            )
            self.updates.replace(
                self.table.read().select("district", "latest_update").distinct()
            )

    def writers(self, feed_df: DataFrame) -> dict[str, DataStreamWriter]:
        releases_df = (
            feed_df.select("district_id", "id", "version")
            .toDF(*self.KEY, "latest")
            .dropna()
        )
        return {"status": releases_df.writeStream.foreachBatch(self._apply)}

    def read(self) -> DataFrame:
        return self.table.read()

    @short_lived_scratch()
    def _apply(self, batch_df: DataFrame, _: int) -> None:
        latest_df = materialize(
            batch_df.groupBy(*self.KEY).agg(F.max("latest").alias("arrived")),
            self.spark,
        )
        stored_date = F.col("latest_update")
        max_date = F.greatest("arrived", "latest_update")
        districts_df = materialize(
            latest_df.groupBy("district")
            .agg(F.max("arrived").alias("arrived"))
            .join(self.updates.read(), "district", "left")
            .select(
                "district",
                max_date.alias("latest_update"),
                (~max_date.eqNullSafe(stored_date)).alias("moved"),
            )
        )
        updates_df = districts_df.filter("moved")
        parts = self.table.parts_of(latest_df) | self.table.parts_in(
            row.district for row in updates_df.collect()
        )
        changed_df = (
            self.table.read(parts=parts)
            .drop("latest_update")
            .join(latest_df, self.KEY, "full")
            .join(districts_df, "district")
            .filter("moved or latest is null or arrived > latest")
            .withColumn("latest", F.greatest("latest", "arrived"))
            .fillna({"was_active": False})
        )
        self.table.upsert(changed_df.withColumn("is_active", self._is_active()))
        # Write this last, so that a replayed batch still detects which districts have a newer release.
        self.updates.upsert(updates_df)

    @staticmethod
    def _is_active() -> Column:
        return F.col("latest") == F.col("latest_update")
