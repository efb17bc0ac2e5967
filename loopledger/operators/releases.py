"""Deduplicate release rows, upsert feed lines and derive periods of unchanged configuration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loopledger.operators.skew import expand_row_copies, count_row_copies
from loopledger.workspace import materialize

RELEASE_KEY = ["id", "version"]
CONFIGURATION = ["lanes", "segment_length"]
DETECTOR_ATTRIBUTES = ["name", "cal_pm", "abs_pm", "latitude", "longitude"]
LINE_ATTRIBUTES = [
    *DETECTOR_ATTRIBUTES,
    *CONFIGURATION,
    "freeway_id",
    "freeway_dir",
    "type_id",
    "district_id",
]


def deduplicate_releases(versions: DataFrame) -> DataFrame:
    """Keep one ``configuration`` per id and version, preferring the most lanes, then the longest segment."""
    return versions.groupBy(*RELEASE_KEY).agg(
        F.max(F.struct(*CONFIGURATION)).alias("configuration")
    )


def configuration_periods(versions: DataFrame) -> DataFrame:
    """Collapse each id's consecutive releases with the same lanes and segment length into one period.

    A period is valid from its first release (inclusive) to the start of the next period (exclusive).
    Releases are deduplicated first, so the window functions process only one row per id and release date.
    """
    release_window = Window.partitionBy("id").orderBy("version")
    has_changed = ~F.col("configuration").eqNullSafe(
        F.lag("configuration").over(release_window)
    )
    periods = (
        deduplicate_releases(versions)
        .withColumn("changed", has_changed)
        .withColumn("period", F.count_if("changed").over(release_window))
        .select("*", "configuration.*")
        .groupBy("id", "period", *CONFIGURATION)
        .agg(
            F.min("version").alias("valid_from"),
            F.max("version").alias("last_seen"),
            F.count("*").alias("releases"),
        )
    )
    period_window = Window.partitionBy("id").orderBy("period")
    return periods.select(
        "id",
        "valid_from",
        F.lead("valid_from").over(period_window).alias("valid_to"),
        "last_seen",
        *CONFIGURATION,
        "releases",
        (F.col("lanes").cast("bigint") - F.lag("lanes").over(period_window)).alias(
            "lane_change"
        ),
    )


def split_by_key_validity(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the feed into valid lines (non-null ``id`` and ``version``) and invalid lines."""
    has_key = F.col("id").isNotNull() & F.col("version").isNotNull()
    return feed.filter(has_key), feed.filter(~has_key)


def get_latest_lines(
    feed: DataFrame, attributes: Sequence[str] = tuple(CONFIGURATION)
) -> DataFrame:
    """Return the ``line_id`` and attributes of the most recently sent line for each id and version."""
    valid_lines, _ = split_by_key_validity(feed)
    return (
        valid_lines.groupBy(*RELEASE_KEY)
        .agg(F.max(F.struct("sent_at", "line_id", *attributes)).alias("line"))
        .select(*RELEASE_KEY, "line.*")
        .drop("sent_at")
    )


def fully_versioned_history(feed: DataFrame) -> DataFrame:
    """Build a yearly history using every attribute's value as of each release."""
    return (
        get_latest_lines(feed, LINE_ATTRIBUTES)
        .groupBy("id", F.year("version").alias("year"), *LINE_ATTRIBUTES)
        .agg(F.sort_array(F.collect_list("version")).alias("dates"))
        .select(
            "id",
            F.col("dates")[0].alias("first_version"),
            "year",
            *LINE_ATTRIBUTES,
            F.col("dates").cast("array<string>").alias("versions"),
        )
    )


def get_affected_releases(versions: DataFrame, latest_lines: DataFrame) -> DataFrame:
    """Return the post-upsert release rows, with duplicate counts, for the detector-years in ``latest_lines``."""
    year = F.year("version").alias("year")
    affected_years = materialize(
        latest_lines.groupBy("id", year).agg(F.collect_set("version").alias("replaced"))
    )
    columns = [*RELEASE_KEY, *CONFIGURATION]
    retained_rows = (
        count_row_copies(versions)
        .select("*", year)
        .join(affected_years, ["id", "year"])
        .filter(~F.array_contains("replaced", F.col("version")))
    )
    return retained_rows.select(*columns, "copies").unionByName(
        latest_lines.select(*columns, F.lit(1).alias("copies"))
    )


def with_winners(versions: DataFrame, latest_lines: DataFrame) -> DataFrame:
    """Return the release table with ``latest_lines`` upserted, replacing all rows with the same id and version."""
    retained_rows = expand_row_copies(
        count_row_copies(versions).join(latest_lines, RELEASE_KEY, "left_anti")
    )
    return retained_rows.unionByName(latest_lines.select(*versions.columns))


def build_upsert_report(
    before: DataFrame, after: DataFrame, latest_lines: DataFrame
) -> DataFrame:
    """Report the upsert action for each id and version: ``kept``, ``inserted``, ``unchanged`` or ``updated``."""
    is_existing = F.col("side") == "before"
    is_incoming = F.col("side") == "winner"
    combined = (
        before.withColumn("side", F.lit("before"))
        .unionByName(
            after.select(*RELEASE_KEY, F.lit("after").alias("side")),
            allowMissingColumns=True,
        )
        .unionByName(
            latest_lines.withColumn("side", F.lit("winner")), allowMissingColumns=True
        )
    )
    # Existing and incoming rows match on a column if its values are all null, or all non-null and equal.
    lanes_match, lengths_match = (
        (F.count(name) == 0)
        | (
            (F.count(name) == F.count_if(is_existing | is_incoming))
            & (F.min(name) == F.max(name))
        )
        for name in CONFIGURATION
    )
    return combined.groupBy(*RELEASE_KEY).agg(
        F.when(F.count_if(is_incoming) == 0, "kept")
        .when(F.count_if(is_existing) == 0, "inserted")
        .when(lanes_match & lengths_match, "unchanged")
        .otherwise("updated")
        .alias("action"),
        F.count_if(is_existing).alias("rows_before"),
        F.count_if(F.col("side") == "after").alias("rows_after"),
        *[
            F.max(F.when(is_incoming, F.col(name))).alias(name)
            for name in ["line_id", *CONFIGURATION]
        ],
    )
