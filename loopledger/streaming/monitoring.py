"""Streaming jobs that monitor the release feed: daily volume, delivery sessions and racing writes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from loopledger.functions.common import coalesce_zero
from loopledger.functions.dates import SECONDS_PER_DAY, time_bucket, to_utc_date
from loopledger.streaming.base import StreamingJob
from loopledger.streaming.journal import Journal
from loopledger.workspace import materialize, short_lived_scratch

OVERDUE_DAYS = 30
SESSION_GAP_SECONDS = 30 * 60
RACE_WINDOW_SECONDS = 60 * 60

_MICROS_PER_SECOND = 1_000_000


class DailyArrivals(StreamingJob):
    """Count distinct lines, redeliveries, distinct detectors and overdue lines per UTC day and district."""

    KEY = ["day", "district"]
    SCHEMA = (
        "day date, district bigint, lines bigint, redeliveries bigint, detectors bigint, "
        "overdue bigint, max_lag_days int"
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = self.open_table(
            "daily_arrivals", self.SCHEMA, self.KEY, section=F.year("day"), hashed=False
        )

    def writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        day = to_utc_date(F.col("sent_at"))
        lines = feed.filter(F.col("district_id").isNotNull()).withColumns(
            {
                "day": day,
                "district": F.col("district_id"),
                "lag": F.datediff(day, "version"),
            }
        )

        def tag_ids(kind: str, id_column: str) -> DataFrame:
            return lines.select(
                *self.KEY,
                "lag",
                F.lit(kind).alias("kind"),
                F.col(id_column).alias("which"),
            )

        # Count distinct values by deduplicating first, so no single state row holds a whole day's IDs.
        tagged_ids = tag_ids("line", "line_id").unionByName(
            tag_ids("detector", "id").dropna(subset="which")
        )
        distinct_ids = tagged_ids.dropDuplicates([*self.KEY, "kind", "which"])
        is_row, is_line, is_detector = (
            F.col("kind") == kind for kind in ("row", "line", "detector")
        )
        counts = (
            distinct_ids.unionByName(tag_ids("row", "line_id"))
            .groupBy(*self.KEY)
            .agg(
                F.count_if(is_line).alias("lines"),
                (F.count_if(is_row) - F.count_if(is_line)).alias("redeliveries"),
                F.count_if(is_detector).alias("detectors"),
                F.count_if(is_line & (F.col("lag") > OVERDUE_DAYS)).alias("overdue"),
                F.max("lag").alias("max_lag_days"),
            )
        )
        writer = counts.writeStream.outputMode("update").foreachBatch(
            lambda batch, _: self.table.upsert(batch)
        )
        return {"daily_arrivals": writer}

    def read(self) -> DataFrame:
        return self.table.read()


class ReleaseDeliveries(StreamingJob):
    """Sessionize each district's release into deliveries; a gap of over 30 minutes ends a session.

    Lines are pre-aggregated into 30-minute buckets, which are too short to contain such a gap. The buckets
    are then merged into sessions. The bucket count grows with the time range, not with the number of lines.
    """

    RELEASE = ["district", "version"]
    SCHEMA = (
        "district bigint, version date, started_at timestamp, ended_at timestamp, "
        "lines bigint, unidentified bigint"
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = self.open_table(
            "deliveries", self.SCHEMA, [*self.RELEASE, "started_at"], hashed=False
        )

    def writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        buckets = (
            feed.select(
                "line_id",
                F.col("district_id").alias("district"),
                "version",
                "id",
                "sent_at",
            )
            .dropna(subset=self.RELEASE)
            .dropDuplicates(["line_id"])
            .groupBy(
                *self.RELEASE,
                time_bucket(F.col("sent_at"), SESSION_GAP_SECONDS).alias("slot"),
            )
            .agg(
                F.min("sent_at").alias("started_at"),
                F.max("sent_at").alias("ended_at"),
                F.count("*").alias("lines"),
                F.count_if(F.col("id").isNull()).alias("unidentified"),
            )
        )
        return {
            "deliveries": buckets.writeStream.outputMode("complete").foreachBatch(
                self._apply
            )
        }

    def read(self) -> DataFrame:
        return self.table.read()

    def _apply(self, buckets: DataFrame, _: int) -> None:
        release_window = Window.partitionBy(*self.RELEASE).orderBy("slot")
        gap_micros = F.unix_micros("started_at") - F.unix_micros(
            F.lag("ended_at").over(release_window)
        )
        deliveries = (
            buckets.withColumn(
                "after_pause", gap_micros > SESSION_GAP_SECONDS * _MICROS_PER_SECOND
            )
            .withColumn("delivery", F.count_if("after_pause").over(release_window))
            .groupBy(*self.RELEASE, "delivery")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("lines").alias("lines"),
                F.sum("unidentified").alias("unidentified"),
            )
        )
        self.table.replace(deliveries)


class RacingPuts(StreamingJob):
    """Detect puts sent within an hour after a release line for the same detector, reading both as streams.

    A stream-stream join would pair every put for a hot detector with every one of its lines. Instead, both
    streams are journaled as events by document and hour, and each put's line count is the difference of two
    running totals. A micro-batch reads only the affected days and recomputes only the affected hours.
    """

    EVENT_SCHEMA = (
        "doc_id string, hour bigint, is_put boolean, event_id bigint, sent_at timestamp"
    )
    SCHEMA = "put_id bigint, doc_id string, sent_at timestamp, lines bigint, last_line_id bigint"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        day = F.floor(F.col("hour") * RACE_WINDOW_SECONDS / SECONDS_PER_DAY)
        self.events = Journal(spark, f"{folder}/events", self.EVENT_SCHEMA, day)
        week = time_bucket(F.col("sent_at"), 7 * SECONDS_PER_DAY)
        self.table = self.open_table(
            "racing_puts",
            self.SCHEMA,
            ["put_id", "sent_at"],
            section=week,
            hashed=False,
        )

    def writers(self, puts: DataFrame, feed: DataFrame) -> dict[str, DataStreamWriter]:
        put_events = puts.select("doc_id", F.lit(True), "put_id", "sent_at")
        line_events = feed.select(
            F.col("id").cast("string"), F.lit(False), "line_id", "sent_at"
        )
        events = (
            put_events.union(line_events)
            .toDF("doc_id", "is_put", "event_id", "sent_at")
            .dropna()
        )
        bucketed_events = events.withColumn(
            "hour", time_bucket(F.col("sent_at"), RACE_WINDOW_SECONDS)
        )
        return {"racing_puts": bucketed_events.writeStream.foreachBatch(self._apply)}

    def read(self) -> DataFrame:
        return self.table.read()

    @short_lived_scratch()
    def _apply(self, batch: DataFrame, _: int) -> None:
        new_events = materialize(batch.distinct(), self.spark)
        hour = F.col("hour")
        self.events.append(new_events)
        affected_keys = new_events.select(
            "doc_id", self._hours_affected().alias("hour")
        ).distinct()
        events = materialize(
            self.events.read(
                near=new_events.select(
                    F.explode(F.sequence(hour - 1, hour + 1)).alias("hour")
                )
            )
            .withColumn("hour", self._hours_affected())
            .join(affected_keys, ["doc_id", "hour"], "left_semi")
            .distinct()
        )
        puts = events.filter("is_put").withColumnRenamed("event_id", "put_id")
        self.table.upsert(
            puts.join(self._recent_lines(events), ["doc_id", "hour", "sent_at"])
        )

    @staticmethod
    def _hours_affected() -> Column:
        """Explode each event into the hour buckets it affects: its own, plus the next one for a line."""
        hour = F.col("hour")
        return F.explode(
            F.when(F.col("is_put"), F.array(hour)).otherwise(F.array(hour, hour + 1))
        )

    @staticmethod
    def _recent_lines(events: DataFrame) -> DataFrame:
        """For each put timestamp, return the number of ``lines`` in the trailing hour and the last line's ID."""
        line_id = F.when(~F.col("is_put"), F.col("event_id"))
        counts_by_timestamp = events.groupBy("doc_id", "hour", "sent_at").agg(
            F.count(line_id).alias("sent"),
            F.max(line_id).alias("line_id"),
            F.max("is_put").alias("has_put"),
        )
        window = Window.partitionBy("doc_id", "hour").orderBy(F.unix_micros("sent_at"))
        running_window = window.rangeBetween(Window.unboundedPreceding, 0)
        expired_window = window.rangeBetween(
            Window.unboundedPreceding, -RACE_WINDOW_SECONDS * _MICROS_PER_SECOND - 1
        )
        return counts_by_timestamp.withColumns(
            {
                "lines": F.sum("sent").over(running_window)
                - coalesce_zero(F.sum("sent").over(expired_window)),
                "last_line_id": F.last("line_id", ignorenulls=True).over(
                    running_window
                ),
            }
        ).filter("has_put and lines > 0")
