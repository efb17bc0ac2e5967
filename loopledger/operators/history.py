"""The yearly history: each detector's distinct configurations per year, with their release dates.

Only lanes and length vary by release, so the large release table is grouped on its own and meets
the detector's description once per configuration. Repeated rows repeat dates in the result. They
travel as a number of ``copies`` and are spelt out last, so no join or group ever multiplies them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopledger.functions import json_values as J
from loopledger.functions.common import coalesce_zero
from loopledger.functions.dates import expand_date_counts
from loopledger.functions.geo import geojson_point, normalize_coordinates
from loopledger.operators.selection import Selection
from loopledger.operators.skew import count_row_copies
from loopledger.operators.stacking import with_placeholder_row
from loopledger.sources.tables import SourceTables

# What tells the rows of the history apart.
GROUP_KEY = (
    "id name cal_pm abs_pm latitude longitude lanes segment_length freeway_id freeway_dir type_id district_id year gid"
).split()


def join_point(rows: DataFrame, points: DataFrame, how: str = "left") -> DataFrame:
    """Add the point that ``gid`` leads to. ``gid`` becomes the point's own, so null for a dangling link."""
    linked = rows.withColumnRenamed("gid", "linked_gid")
    return linked.join(points, F.col("linked_gid") == F.col("gid"), how).drop(
        "linked_gid"
    )


def join_lookup(rows: DataFrame, lookup: DataFrame, how: str = "left") -> DataFrame:
    """Add each distinct row that a lookup has for ``vds_id``; its repeats multiply the ``copies``."""
    return (
        rows.join(count_row_copies(lookup, "repeats"), "vds_id", how)
        .withColumn("copies", F.col("copies") * F.coalesce("repeats", F.lit(1)))
        .drop("repeats")
    )


def enrich_detectors(source: SourceTables, how: str = "left") -> DataFrame:
    """One row per detector and distinct point, type, district and freeway, with its ``copies``.

    The lookups hang on the point link: a detector without a link has none of them. With
    ``how="inner"`` only detectors that have a match in every table remain.
    """
    points = source.geo_points.withColumns(
        normalize_coordinates(F.col("x"), F.col("y"))
    )
    links = count_row_copies(join_point(source.point_links, points, how))
    for lookup in (
        source.detector_types,
        source.detector_districts,
        source.detector_freeways,
    ):
        links = join_lookup(links, lookup, how)
    return source.detectors.join(
        links.withColumnRenamed("vds_id", "id"), "id", how
    ).fillna({"copies": 1})


def group_configurations(counted_releases: DataFrame) -> DataFrame:
    """Group tallied release rows by id, year, lanes and length.

    ``dates`` lists each group's (``version``, ``copies``) ascending, so it has at most 366 entries.
    """
    return counted_releases.groupBy(
        "id", F.year("version").alias("year"), "lanes", "segment_length"
    ).agg(F.sort_array(F.collect_list(F.struct("version", "copies"))).alias("dates"))


def project_history(rows: DataFrame) -> DataFrame:
    """Give described configurations the columns of the history; ``geojson`` is a struct."""
    return rows.select(
        "id",
        "name",
        "cal_pm",
        "abs_pm",
        F.col("latitude").alias("latitude_4269"),
        F.col("longitude").alias("longitude_4269"),
        "lanes",
        "segment_length",
        F.col("freeway_id").alias("freeway"),
        F.col("freeway_dir").alias("direction"),
        F.col("type_id").alias("vdstype"),
        F.col("district_id").alias("district"),
        F.coalesce(
            expand_date_counts(F.col("dates"), F.col("copies")), F.array()
        ).alias("versions"),
        "year",
        "x",
        "y",
        geojson_point(F.col("x"), F.col("y")).alias("geojson"),
    )


def build_enriched_configurations(
    source: SourceTables,
    selection: Selection = Selection(),
    complete_only: bool = False,
) -> DataFrame:
    """The rows of the history, unordered and with their dates still counted.

    A detector without releases has one row with a null year, unless years are selected.
    """
    source = selection.narrow(source)
    detectors = enrich_detectors(source, "inner" if complete_only else "left")
    configurations = group_configurations(count_row_copies(source.detector_versions))
    needs_release = complete_only or selection.limits_years
    return detectors.join(configurations, "id", "inner" if needs_release else "left")


def yearly_history(
    source: SourceTables,
    selection: Selection = Selection(),
    complete_only: bool = False,
) -> DataFrame:
    """The history ordered by id and year, null years last, with ``geojson`` as text."""
    rows = build_enriched_configurations(source, selection, complete_only)
    # The last two keys let the sort cut through a detector-year with very many configurations.
    ordered = rows.orderBy("id", F.asc_nulls_last("year"), "lanes", "segment_length")
    return project_history(ordered).withColumn("geojson", J.serialize(F.col("geojson")))


def control_totals(
    source: SourceTables, selection: Selection = Selection()
) -> DataFrame:
    """Count the detectors, years, records and release dates of an extract, per document and for ``all``.

    A detector's records are its configurations times its descriptions, so none is ever built.
    """
    source = selection.narrow(source)
    descriptions = (
        enrich_detectors(source)
        .groupBy("id")
        .agg(F.count("*").alias("descriptions"), F.sum("copies").alias("copies"))
    )
    by_year = source.detector_versions.withColumn("year", F.year("version")).drop(
        "version"
    )
    releases = (
        count_row_copies(by_year, "rows")
        .groupBy("id")
        .agg(
            F.array_size(F.collect_set("year")).alias("years"),
            F.count("*").alias("configurations"),
            F.sum("rows").alias("rows"),
        )
    )
    counts = {
        "detectors": F.lit(1),
        "detector_years": F.col("years"),
        "records": F.col("configurations") * F.col("descriptions"),
        "release_dates": F.col("rows") * F.col("copies"),
    }
    entries = releases.join(descriptions, "id").select(
        F.explode(F.array(F.col("id").cast("string"), F.lit("all"))).alias("doc_id"),
        *[count.alias(name) for name, count in counts.items()],
    )
    totals = [coalesce_zero(F.sum(name)).alias(name) for name in counts]
    return with_placeholder_row(entries, doc_id="all").groupBy("doc_id").agg(*totals)
