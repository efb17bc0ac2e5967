"""Data quality checks for source table issues that cause dropped rows, nulls or duplicates in the history."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopledger.functions.geo import (
    haversine_distance_m,
    is_valid_position,
    round_metres,
)
from loopledger.functions.postmiles import LABEL_STRIP_PATTERN, parse_postmile_label
from loopledger.operators.skew import count_row_copies
from loopledger.operators.stacking import union_by_name
from loopledger.session import small_tasks
from loopledger.sources.tables import SourceTables
from loopledger.workspace import materialize

MISMATCH_THRESHOLD_METRES = 500
LOOKUP_TABLES = (
    "point_links",
    "detector_types",
    "detector_districts",
    "detector_freeways",
)


def column_manifest(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row, null and distinct counts for every column of the given tables."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        column_stats = [
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.count("*").alias("row_count"),
                (F.count("*") - F.count(column)).alias("null_count"),
                F.count_distinct(column).alias("distinct_count"),
            )
            for column in df.columns
        ]
        return df.agg(F.array(*column_stats).alias("columns")).select(
            F.inline("columns")
        )

    return union_by_name(profile_table(name, df) for name, df in tables.items())


def integrity_report(source: SourceTables) -> DataFrame:
    """Return one row per table, id and problem, with the violation count in ``amount``.

    * ``missing``: a detector has no row; ``orphan``: rows whose id matches no detector.
    * ``repeated``: duplicate rows beyond the first; ``conflicting``: distinct lookup rows beyond the first, or
      releases with conflicting rows.
    * ``null_value``: lookup rows that contain a null; ``dangling``: links to a point that does not exist.
    """
    release_stats = (
        count_row_copies(source.detector_versions)
        .groupBy("id", "version")
        .agg(F.sum("copies").alias("rows"), F.count("*").alias("distinct_rows"))
        .withColumn("disputed", F.col("distinct_rows") > 1)
        .withColumn("table_name", F.lit("detector_versions"))
    )
    expected_keys = source.detectors.select(
        "id",
        F.explode(F.lit(["detector_versions", *LOOKUP_TABLES])).alias("table_name"),
        F.lit(True).alias("registered"),
    )
    row_count = F.sum("rows")
    distinct_count = F.sum("distinct_rows")
    is_registered = F.count("registered") > 0
    violation_counts = {
        "missing": F.when(row_count.isNull(), 1),
        "orphan": F.when(~is_registered, row_count),
        "repeated": row_count - distinct_count,
        "conflicting": F.when(
            F.col("table_name").isin(*LOOKUP_TABLES), distinct_count - 1
        ).otherwise(F.count_if("disputed")),
        "null_value": F.sum(F.when(F.col("has_null"), F.col("rows"))),
        "dangling": F.sum(F.when(F.col("dangles"), F.col("rows"))),
    }
    report = (
        union_by_name(
            [
                release_stats,
                expected_keys,
                *[_profile_lookup(source, name) for name in LOOKUP_TABLES],
            ]
        )
        .groupBy("table_name", "id")
        .agg(*[count.alias(problem) for problem, count in violation_counts.items()])
        .unpivot(["table_name", "id"], list(violation_counts), "problem", "amount")
        .filter("amount > 0")
    )
    with small_tasks(report):
        return materialize(report)


def hidden_lookups(source: SourceTables) -> DataFrame:
    """Find detectors whose known type, district or freeway the history omits because they have no point link."""
    linked_ids = source.point_links.select(F.col("vds_id").alias("id")).distinct()
    unlinked_ids = source.detectors.select("id").join(linked_ids, "id", "left_anti")
    years = source.detector_versions.select(
        F.col("id").alias("vds_id"), F.year("version").alias("year")
    )
    attributes = union_by_name(
        [
            source.detector_types,
            source.detector_districts,
            source.detector_freeways,
            years,
        ]
    )
    array_columns = {
        "type_ids": "type_id",
        "district_ids": "district_id",
        "freeway_ids": "freeway_id",
    }
    return (
        attributes.withColumnRenamed("vds_id", "id")
        .distinct()
        .join(unlinked_ids, "id")
        .groupBy("id")
        .agg(
            *[
                F.sort_array(F.collect_set(column)).alias(name)
                for name, column in array_columns.items()
            ],
            F.array_size(F.collect_set("year")).cast("bigint").alias("years_affected"),
        )
        .filter(sum(F.array_size(name) for name in array_columns) > 0)
    )


def clean_postmiles(detectors: DataFrame, strict: bool = False) -> DataFrame:
    """Parse postmile labels as numbers, with a ``status`` of ``missing``, ``invalid``, ``clean`` or ``stripped``.

    If ``strict``, an invalid label raises ValueError before any row is returned.
    """
    label = F.col("cal_pm")
    status = (
        F.when(label.isNull(), "missing")
        .when(F.col("cal_pm_numeric").isNull(), "invalid")
        .when(label.rlike(LABEL_STRIP_PATTERN), "stripped")
        .otherwise("clean")
    )
    cleaned = detectors.select(
        "id", "cal_pm", parse_postmile_label(label).alias("cal_pm_numeric")
    ).withColumn("status", status)
    if strict and (invalid_row := cleaned.filter("status = 'invalid'").first()):
        raise ValueError(
            f"detector {invalid_row.id} has an unreadable postmile label: {invalid_row.cal_pm}"
        )
    return cleaned


def coordinate_mismatches(
    detectors: DataFrame,
    links: DataFrame,
    points: DataFrame,
    threshold_metres: int = MISMATCH_THRESHOLD_METRES,
) -> DataFrame:
    """Compute the distance from each detector to its linked map points, flagging mismatched or invalid positions."""
    detector_xy = (F.col("longitude").cast("double"), F.col("latitude").cast("double"))
    point_xy = (F.col("x"), F.col("y"))
    detector_valid = is_valid_position(*detector_xy)
    point_valid = is_valid_position(*point_xy)
    status = (
        F.when(~detector_valid & ~point_valid, "bad_both")
        .when(~detector_valid, "bad_detector")
        .when(~point_valid, "bad_point")
        .when(F.col("meters") > threshold_metres, "far")
        .otherwise("ok")
    )
    return (
        links.withColumnRenamed("vds_id", "id")
        .distinct()
        .join(detectors, "id")
        .join(points, "gid")
        .withColumn(
            "meters",
            F.when(
                detector_valid & point_valid,
                round_metres(haversine_distance_m(*detector_xy, *point_xy)),
            ),
        )
        .select("id", "gid", "meters", status.alias("status"))
    )


def _profile_lookup(source: SourceTables, table_name: str) -> DataFrame:
    """Return the occurrence count (``rows``) and data quality flags for each distinct lookup row."""
    lookup = source.by_name()[table_name]
    row_counts = count_row_copies(lookup, "rows")
    is_dangling = F.lit(False)
    if table_name == "point_links":
        row_counts = row_counts.join(
            source.geo_points.select("gid", F.lit(True).alias("found")), "gid", "left"
        )
        is_dangling = F.col("gid").isNotNull() & F.col("found").isNull()
    return row_counts.select(
        F.lit(table_name).alias("table_name"),
        F.col("vds_id").alias("id"),
        "rows",
        F.lit(1).alias("distinct_rows"),
        F.greatest(*map(F.isnull, lookup.columns)).alias("has_null"),
        is_dangling.alias("dangles"),
    )
