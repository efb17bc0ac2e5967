"""Active detectors: those listed in their district's latest release."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loopledger.functions import json_values as J
from loopledger.functions.geo import geojson_point, normalize_coordinates
from loopledger.functions.postmiles import LABEL_STRIP_PATTERN, parse_postmile_label
from loopledger.operators.history import join_point
from loopledger.operators.skew import (
    expand_row_copies,
    count_row_copies,
    with_group_totals,
)
from loopledger.sources.tables import SourceTables
from loopledger.workspace import materialize

_SPAN_ENDPOINTS = ("deployed", "latest")

# ``active_detectors`` as a SQL catalog view, with table name placeholders and no materialization.
# Both references to ``spans`` read ``last_rows``, so they need the same release columns and reuse one scan and its
# shuffles. ``last_rows`` is never empty, so the size filter drops nothing.
ACTIVE_VIEW = f"""
WITH counted AS (
    SELECT id, version, struct(lanes, segment_length, count(*) AS copies) AS release_row,
           min(version) OVER (PARTITION BY id) AS deployed, max(version) OVER (PARTITION BY id) AS latest
    FROM {{detector_versions}} GROUP BY id, version, lanes, segment_length
), ends AS (
    SELECT id, deployed, latest, collect_list(release_row) FILTER (WHERE version = deployed) AS first_rows,
           collect_list(release_row) FILTER (WHERE version = latest) AS last_rows
    FROM counted WHERE version IN (deployed, latest) GROUP BY id, deployed, latest
), spans AS (
    SELECT * FROM ends
    JOIN (SELECT DISTINCT vds_id AS id, district_id AS district FROM {{detector_districts}}) USING (id)
), updates AS (
    SELECT district, max(latest) AS latest FROM spans WHERE size(last_rows) > 0 GROUP BY district
)
SELECT id, name, cal_pm, abs_pm, latitude, longitude, freeway_id, freeway_dir, type_id AS vdstype,
       deployed, latest AS latest_update, first_row.lanes AS deployed_lanes,
       first_row.segment_length AS deployed_length, last_row.lanes AS latest_lanes,
       last_row.segment_length AS latest_length, district, points.gid, x, y,
       try_cast(regexp_replace(cal_pm, '{LABEL_STRIP_PATTERN}', '') AS decimal(18,6)) AS cal_pm_numeric
FROM spans
JOIN updates USING (district, latest)
JOIN {{detectors}} USING (id)
LEFT JOIN {{point_links}} links ON links.vds_id = id
LEFT JOIN {{detector_types}} types ON types.vds_id = links.vds_id
LEFT JOIN {{detector_freeways}} freeways ON freeways.vds_id = links.vds_id
LEFT JOIN {{geo_points}} points ON points.gid = links.gid
LATERAL VIEW inline(first_rows) first_row
LATERAL VIEW inline(last_rows) last_row
LATERAL VIEW explode(sequence(1, first_row.copies)) first_copy
LATERAL VIEW explode(sequence(1, last_row.copies)) last_copy
"""


def district_members(districts: DataFrame) -> DataFrame:
    """Return the distinct (``id``, ``district``) pairs with a non-null district."""
    pairs = districts.select(
        F.col("vds_id").alias("id"), F.col("district_id").alias("district")
    )
    return pairs.filter(F.col("district").isNotNull()).distinct()


def get_first_and_last_releases(
    versions: DataFrame, latest_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the first (``deployed``) and last (``latest``) release date for each id.

    ``latest_columns`` are taken from the last release, using the greatest row if its rows conflict.
    """
    latest_row = F.max(F.struct("version", *latest_columns))
    return versions.groupBy("id").agg(
        F.min("version").alias("deployed"),
        F.max("version").alias("latest"),
        *[latest_row[name].alias(name) for name in latest_columns],
    )


def district_spans(
    versions: DataFrame, districts: DataFrame, latest_columns: Sequence[str] = ()
) -> DataFrame:
    """Join the result of ``get_first_and_last_releases`` to each id's districts."""
    return get_first_and_last_releases(versions, latest_columns).join(
        district_members(districts), "id"
    )


def with_latest_update(spans: DataFrame) -> DataFrame:
    """Add ``latest_update``, the latest release date of each row's district."""
    return with_group_totals(
        materialize(spans), ["district"], ["id"], latest_update=F.max("latest")
    )


def get_active_spans(
    source: SourceTables, latest_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the spans that end at their district's latest release, including those of unregistered ids."""
    return filter_active_spans(
        district_spans(
            source.detector_versions, source.detector_districts, latest_columns
        )
    )


def filter_active_spans(spans: DataFrame) -> DataFrame:
    """Keep the spans whose ``latest`` release equals their district's ``latest_update``."""
    return (
        with_latest_update(spans)
        .filter(F.col("latest") == F.col("latest_update"))
        .drop("latest")
    )


def join_detector_locations(df: DataFrame, source: SourceTables) -> DataFrame:
    """Inner join to registered detectors, then left join the point, type and freeway through each point link."""
    links = (
        join_point(source.point_links, source.geo_points)
        .join(
            source.detector_types.withColumnRenamed("type_id", "vdstype"),
            "vds_id",
            "left",
        )
        .join(source.detector_freeways, "vds_id", "left")
    )
    return source.detectors.join(df, "id").join(
        links.withColumnRenamed("vds_id", "id"), "id", "left"
    )


def spans_with_endpoint_rows(versions: DataFrame, districts: DataFrame) -> DataFrame:
    """Compute ``district_spans`` plus the distinct first and last release rows and their counts in one scan."""
    id_window = Window.partitionBy("id")
    version = F.col("version")
    row = F.struct("lanes", "segment_length", "copies")
    return (
        count_row_copies(versions)
        .withColumns(
            {
                "deployed": F.min(version).over(id_window),
                "latest": F.max(version).over(id_window),
            }
        )
        .filter(version.isin(*map(F.col, _SPAN_ENDPOINTS)))
        .groupBy("id", *_SPAN_ENDPOINTS)
        .agg(
            *[
                F.collect_list(F.when(version == F.col(end), row)).alias(f"{end}_rows")
                for end in _SPAN_ENDPOINTS
            ]
        )
        .join(district_members(districts), "id")
    )


def pair_endpoint_rows(spans: DataFrame) -> DataFrame:
    """Explode spans into all pairs of first and last release rows (lanes and length), preserving duplicates."""
    for end in _SPAN_ENDPOINTS:
        aliases = [f"{end}_{name}" for name in ("lanes", "length", "copies")]
        spans = spans.select("*", F.inline(f"{end}_rows").alias(*aliases)).drop(
            f"{end}_rows"
        )
    pair_counts = spans.withColumn(
        "copies", F.col("deployed_copies") * F.col("latest_copies")
    )
    return expand_row_copies(pair_counts.drop("deployed_copies", "latest_copies"))


def active_detectors(
    source: SourceTables, latest_lanes_from: Literal["latest", "deployed"] = "latest"
) -> DataFrame:
    """Return active registered detectors with their location and first and latest configuration, ordered by id.

    Multiple release, link, type or freeway rows produce multiple rows per detector. Use
    ``latest_lanes_from="deployed"`` for consumers that expect the lanes at deployment in both lane columns.
    """
    if latest_lanes_from not in ("latest", "deployed"):
        raise ValueError(
            f"latest_lanes_from must be 'latest' or 'deployed', not {latest_lanes_from!r}"
        )
    active_spans = filter_active_spans(
        spans_with_endpoint_rows(source.detector_versions, source.detector_districts)
    )
    return pair_endpoint_rows(
        join_detector_locations(active_spans, source).orderBy("id")
    ).select(
        *source.detectors.columns,
        "freeway_id",
        "freeway_dir",
        "vdstype",
        "deployed",
        "latest_update",
        "deployed_lanes",
        "deployed_length",
        F.col(f"{latest_lanes_from}_lanes").alias("latest_lanes"),
        "latest_length",
        "district",
        "gid",
        "x",
        "y",
        parse_postmile_label(F.col("cal_pm")).alias("cal_pm_numeric"),
    )


def active_on_roads(
    source: SourceTables, types: Sequence[str], latest_columns: Sequence[str] = ()
) -> DataFrame:
    """Return active detectors of the given types, once per district, ``vdstype``, freeway and direction.

    Unlike ``active_detectors``, this deduplicates the inputs before joining so that duplicates cannot fan out.
    """
    renames = {"vds_id": "id", "type_id": "vdstype"}
    type_lookup = (
        source.detector_types.filter(F.col("type_id").isin(*types))
        .withColumnsRenamed(renames)
        .distinct()
    )
    return (
        get_active_spans(source, latest_columns)
        .join(source.detectors.select("id", "abs_pm"), "id")
        .join(source.point_links.select(F.col("vds_id").alias("id")).distinct(), "id")
        .join(type_lookup, "id")
        .join(
            source.detector_freeways.withColumnsRenamed(renames).distinct(),
            "id",
            "left",
        )
    )


def active_features(source: SourceTables) -> DataFrame:
    """Build one GeoJSON ``feature`` per ``district``, active detector and map point that has coordinates."""

    def collect_distinct_values(
        lookup: DataFrame, column: str, alias: str
    ) -> DataFrame:
        return lookup.groupBy(F.col("vds_id").alias("id")).agg(
            F.sort_array(F.collect_set(column)).alias(alias)
        )

    points = source.geo_points.withColumns(
        normalize_coordinates(F.col("x"), F.col("y"))
    ).dropna()
    links = (
        source.point_links.withColumnRenamed("vds_id", "id")
        .distinct()
        .join(points, "gid")
    )
    detector_points = (
        get_active_spans(source)
        .join(source.detectors, "id")
        .join(links, "id")
        .join(
            collect_distinct_values(source.detector_types, "type_id", "vdstypes"),
            "id",
            "left",
        )
        .join(
            collect_distinct_values(
                source.detector_freeways, "freeway_id", "freeway_ids"
            ),
            "id",
            "left",
        )
    )
    array_columns = [
        F.coalesce(name, F.array()).alias(name) for name in ("vdstypes", "freeway_ids")
    ]
    feature = F.struct(
        F.lit("Feature").alias("type"),
        geojson_point(F.col("x"), F.col("y")).alias("geometry"),
        F.struct("id", "gid", "district", "name", *array_columns).alias("properties"),
    )
    return detector_points.select("district", J.serialize(feature).alias("feature"))
