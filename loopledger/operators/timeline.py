"""Compare each detector's releases with its district's release calendar.

Districts can be heavily skewed, so this module never sorts a district's detector-level rows.
Windows partitioned by district cover only its calendar; those partitioned by id cover one row per release date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loopledger.functions.common import coalesce_zero
from loopledger.operators.releases import deduplicate_releases
from loopledger.operators.service import district_members
from loopledger.workspace import materialize


def get_single_district_detectors(
    detectors: DataFrame, districts: DataFrame
) -> DataFrame:
    """Return the ``id`` and ``district`` of registered detectors that belong to exactly one district."""
    return (
        districts.groupBy(F.col("vds_id").alias("id"))
        .agg(
            F.min("district_id").alias("district"),
            F.max("district_id").alias("highest"),
        )
        .filter("district = highest")
        .join(detectors, "id")
        .select("id", "district")
    )


def release_dates(versions: DataFrame) -> DataFrame:
    """Collect each id's distinct release ``dates`` in ascending order. The release calendar bounds the array size."""
    return versions.groupBy("id").agg(
        F.sort_array(F.collect_set("version")).alias("dates")
    )


def district_calendar(listings: DataFrame) -> DataFrame:
    """Return each distinct (``district``, ``version``) with its sequence ``number`` and ``next_version``."""
    district_window = Window.partitionBy("district").orderBy("version")
    releases = listings.select("district", "version").distinct()
    return materialize(
        releases.withColumns(
            {
                "number": F.row_number().over(district_window),
                "next_version": F.lead("version").over(district_window),
            }
        )
    )


def service_spans(versions: DataFrame, districts: DataFrame) -> DataFrame:
    """Return the service span per id and district, with the release in which it was retired, if any."""
    detector_dates = materialize(
        release_dates(versions).join(district_members(districts), "id")
    )
    calendar = district_calendar(
        detector_dates.withColumn("version", F.explode("dates"))
    )
    spans = detector_dates.select(
        "id",
        "district",
        F.array_min("dates").alias("deployed"),
        F.array_max("dates").alias("latest"),
        F.array_size("dates").cast("bigint").alias("releases"),
    )
    return _with_calendar_steps(spans, calendar, "deployed", "latest").select(
        "id",
        "district",
        "deployed",
        "latest",
        F.datediff("latest", "deployed").alias("days_listed"),
        "releases",
        (F.col("steps") + 1 - F.col("releases")).alias("missed"),
        F.col("after_latest").alias("retired_on"),
        F.col("after_latest").isNull().alias("in_service"),
    )


def reporting_gaps(
    detectors: DataFrame, versions: DataFrame, districts: DataFrame
) -> DataFrame:
    """Find gaps where a detector was missing from its district's releases and later reappeared."""
    detector_dates = materialize(
        release_dates(versions).join(
            get_single_district_detectors(detectors, districts), "id"
        )
    )
    calendar = district_calendar(
        detector_dates.withColumn("version", F.explode("dates"))
    )
    dates = F.col("dates")
    consecutive_dates = F.transform(
        F.slice(dates, 2, F.array_size(dates)),
        lambda date, index: F.struct(
            dates[index].alias("last_before"), date.alias("first_after")
        ),
    )
    date_pairs = detector_dates.select("id", "district", F.inline(consecutive_dates))
    return (
        _with_calendar_steps(date_pairs, calendar, "last_before", "first_after")
        .filter("steps > 1")
        .select(
            "id",
            "last_before",
            "first_after",
            "district",
            F.datediff("first_after", "last_before").alias("days"),
            F.col("after_last_before").alias("first_missed"),
            (F.col("steps") - 1).alias("missed_releases"),
            F.greatest(
                F.year("first_after") - F.year("last_before") - 1, F.lit(0)
            ).alias("whole_years"),
        )
    )


def release_log(
    detectors: DataFrame, versions: DataFrame, districts: DataFrame
) -> DataFrame:
    """Count the listed, added, returned, dropped and reconfigured detectors in each district release.

    Listings are first aggregated by the date the detector was last seen. The district's previous
    release is then derived from those aggregates, which avoids a join back to the listings.
    """
    id_window = Window.partitionBy("id").orderBy("version")
    counts = (
        deduplicate_releases(versions)
        .withColumn("last_seen", F.lag("version").over(id_window))
        .withColumn(
            "changed", F.col("configuration") != F.lag("configuration").over(id_window)
        )
        .join(get_single_district_detectors(detectors, districts), "id")
        .groupBy("district", "version", "last_seen")
        .agg(F.count("*").alias("detectors"), F.count_if("changed").alias("changed"))
    )
    district_window = Window.partitionBy("district").orderBy(F.unix_date("version"))
    preceding_window = district_window.rangeBetween(Window.unboundedPreceding, -1)
    in_previous_release = F.col("last_seen") == F.col("previous_version")
    releases = (
        counts.withColumn("previous_version", F.max("version").over(preceding_window))
        .groupBy("district", "version", "previous_version")
        .agg(
            F.sum("detectors").alias("listed"),
            coalesce_zero(
                F.sum(F.when(F.col("last_seen").isNull(), F.col("detectors")))
            ).alias("added"),
            coalesce_zero(F.sum(F.when(in_previous_release, F.col("detectors")))).alias(
                "stayed"
            ),
            coalesce_zero(F.sum(F.when(in_previous_release, F.col("changed")))).alias(
                "reconfigured"
            ),
        )
    )
    return releases.select(
        "district",
        "version",
        "previous_version",
        "listed",
        "added",
        (F.col("listed") - F.col("added") - F.col("stayed")).alias("returned"),
        (F.lag("listed", 1, 0).over(district_window) - F.col("stayed")).alias(
            "dropped"
        ),
        "reconfigured",
    )


def year_end_inventory(
    detectors: DataFrame, versions: DataFrame, districts: DataFrame
) -> DataFrame:
    """Return the detectors and configurations in each district's latest release as of each year end."""
    listings = materialize(
        deduplicate_releases(versions)
        .withColumn("deployed", F.min("version").over(Window.partitionBy("id")))
        .join(get_single_district_detectors(detectors, districts), "id")
    )
    calendar = district_calendar(listings)
    max_year = calendar.agg(F.max(F.year("version"))).scalar()
    # A release is current at each year end until the next release or, if there is none, through the data's last year.
    year_ends = (
        calendar.withColumn(
            "last_year", F.coalesce(F.year("next_version") - 1, max_year)
        )
        .filter(F.col("last_year") >= F.year("version"))
        .select(
            "district",
            "version",
            F.explode(F.sequence(F.year("version"), "last_year")).alias("year"),
        )
    )
    return listings.join(year_ends, ["district", "version"]).select(
        "year",
        "id",
        "district",
        F.col("version").alias("release_date"),
        "deployed",
        "configuration.*",
    )


def _with_calendar_steps(
    df: DataFrame, calendar: DataFrame, start_column: str, end_column: str
) -> DataFrame:
    """Add ``steps``, the distance in releases between two dates, and ``after_<column>``, the release after each."""
    for date_column in (start_column, end_column):
        renames = {
            "version": date_column,
            "number": f"{date_column}_number",
            "next_version": f"after_{date_column}",
        }
        df = df.join(calendar.withColumnsRenamed(renames), ["district", date_column])
    return df.withColumn(
        "steps",
        (F.col(f"{end_column}_number") - F.col(f"{start_column}_number")).cast(
            "bigint"
        ),
    )
