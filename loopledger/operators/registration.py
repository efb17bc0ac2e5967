"""Register detectors that appear in the feed but not yet in the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopledger.operators.proximity import suggest_point_links
from loopledger.operators.releases import LINE_ATTRIBUTES, split_by_key_validity
from loopledger.operators.stacking import union_by_name
from loopledger.sources.tables import SourceTables
from loopledger.workspace import materialize

# Per lookup table, the column that must be non-null to insert a row. A point link is added even without a point.
_LOOKUP_REQUIRED_COLUMNS = {
    "detector_districts": "district_id",
    "detector_freeways": "freeway_id",
    "detector_types": "type_id",
    "point_links": "id",
}


def find_new_detectors(source: SourceTables, feed: DataFrame) -> DataFrame:
    """Return the latest feed line of the newest release for each unregistered id.

    ``gid`` is the nearest point. ``added_to`` lists the lookup tables that have no row for the id yet and
    whose required column is non-null in the line.
    """
    valid_lines, _ = split_by_key_validity(feed)
    latest_lines = materialize(
        valid_lines.groupBy("id")
        .agg(
            F.max(F.struct("version", "sent_at", "line_id", *LINE_ATTRIBUTES)).alias(
                "line"
            )
        )
        .join(source.detectors, "id", "left_anti")
        .select("id", "line.*")
    )
    tables = source.by_name()
    lookup_ids = union_by_name(
        tables[name].select(F.col("vds_id").alias("id"), F.lit(name).alias("lookup"))
        for name in _LOOKUP_REQUIRED_COLUMNS
    )
    lookup_flags = lookup_ids.groupBy("id").agg(
        *[
            F.bool_or(F.col("lookup") == name).alias(name)
            for name in _LOOKUP_REQUIRED_COLUMNS
        ]
    )
    nearest_points = suggest_point_links(
        latest_lines.select(*source.detectors.columns),
        source.point_links,
        source.geo_points,
    )
    target_lookups = [
        F.when(F.col(required_column).isNotNull() & ~F.col(name).eqNullSafe(True), name)
        for name, required_column in _LOOKUP_REQUIRED_COLUMNS.items()
    ]
    return (
        latest_lines.join(lookup_flags, "id", "left")
        .join(nearest_points, "id", "left")
        .select(
            *latest_lines.columns,
            "gid",
            F.array_compact(F.array(*target_lookups)).alias("added_to"),
        )
    )


def append_new_detectors(
    source: SourceTables, new_detectors: DataFrame
) -> dict[str, DataFrame]:
    """Return the detectors table and the four lookup tables with the rows from ``find_new_detectors`` appended."""
    tables = source.by_name()
    lookup_rows = new_detectors.withColumnRenamed("id", "vds_id")
    inserts = {"detectors": new_detectors} | {
        name: lookup_rows.filter(F.array_contains("added_to", name))
        for name in _LOOKUP_REQUIRED_COLUMNS
    }
    return {
        name: tables[name].unionByName(df.select(*tables[name].columns))
        for name, df in inserts.items()
    }


def get_registered_values(
    written_tables: SourceTables, new_detectors: DataFrame
) -> DataFrame:
    """Read back the values inserted for each new detector, with nulls where no lookup row was added."""
    report = new_detectors.select("id", "line_id", "added_to").join(
        written_tables.detectors, "id"
    )
    for name in _LOOKUP_REQUIRED_COLUMNS:
        was_added = (F.col("id") == F.col("vds_id")) & F.array_contains(
            "added_to", name
        )
        report = report.join(
            written_tables.by_name()[name].distinct(), was_added, "left"
        ).drop("vds_id")
    lookup_columns = ["type_id", "district_id", "freeway_id", "freeway_dir", "gid"]
    return report.select(
        "id",
        "line_id",
        *written_tables.detectors.columns[1:],
        *lookup_columns,
        "added_to",
    )
