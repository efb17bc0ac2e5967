"""Jobs that export files for downstream consumers. Each run overwrites the previous run's output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopledger.functions import documents as D
from loopledger.operators import nesting, service
from loopledger.operators.selection import DetectorId, Selection, Years
from loopledger.operators.skew import expand_row_copies, count_row_copies
from loopledger.plans.syncs import FIRST_YEAR
from loopledger.sources.document_files import publish_lines
from loopledger.sources.snapshot import copy_source, take_snapshot
from loopledger.sources.tables import SourceTables
from loopledger.workspace import output_folder

_FEATURE_SCHEMA = (
    "geometry struct<coordinates:array<double>>, "
    "properties struct<id:bigint,gid:bigint,name:string,vdstypes:array<string>,freeway_ids:array<bigint>>"
)


def build_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    detector_id: DetectorId = None,
    years: Years = None,
) -> DataFrame:
    """Write each detector's history as one JSON document per line, then read back and return the documents."""
    updates = nesting.extract_updates(
        SourceTables.read(spark, data_dir), Selection.of(detector_id, years)
    )
    lines = nesting.render_documents(updates).select("doc")
    return nesting.parse_rendered_documents(
        publish_lines(lines, output_folder(spark, out_dir, "documents"))
    )


def export_bulk_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    detector_id: DetectorId = None,
    years: Years = FIRST_YEAR,
) -> DataFrame:
    """Write bulk request bodies for a document database, one per line, with at most 500 documents each.

    Returns one row per document read back from the output; ``batch`` is the MD5 hash of its request body.
    """
    source = SourceTables.read(spark, data_dir)
    selection = Selection.of(detector_id, years)
    documents = nesting.render_documents(nesting.extract_updates(source, selection))
    request_bodies = nesting.build_bulk_requests(
        documents, nesting.updated_ids(source, selection).count()
    )
    published = publish_lines(
        request_bodies, output_folder(spark, out_dir, "bulk-requests")
    ).select(
        F.md5("body").alias("batch"),
        F.variant_get(F.parse_json("body"), "$.docs", "array<variant>").alias("docs"),
    )
    return (
        published.select("batch", F.array_size("docs").alias("batch_size"), "docs")
        .select("batch", "batch_size", F.explode_outer("docs").alias("doc"))
        .withColumn(
            "outline",
            D.summarize_year_members(
                D.filter_year_members(
                    F.col("doc").try_cast(f"map<string,{D.YEAR_SIZES_SCHEMA}>")
                )
            ),
        )
        .withColumn("doc_id", F.variant_get("doc", "$._id", "string"))
        .select("doc_id", "outline.years", "outline.records", "batch", "batch_size")
    )


def export_active_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the active detectors as GeoJSON features for maps, partitioned by district, and read them back."""
    features = service.active_features(SourceTables.read(spark, data_dir))
    # Rebalancing writes one file for a small district while still splitting a large one across tasks.
    published = publish_lines(
        features.hint("rebalance", "district"),
        output_folder(spark, out_dir, "features"),
        folder_per="district",
    )
    return published.withColumn(
        "opened", F.from_json("feature", _FEATURE_SCHEMA)
    ).select(
        "district",
        "opened.properties.id",
        "opened.properties.gid",
        "opened.properties.name",
        F.col("opened.geometry.coordinates")[0].alias("x"),
        F.col("opened.geometry.coordinates")[1].alias("y"),
        "opened.properties.vdstypes",
        "opened.properties.freeway_ids",
        "feature",
    )


def snapshot_source_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Copy the source tables from a directory or JDBC URL into a validated snapshot, and return its manifest."""
    return take_snapshot(spark, data_dir, output_folder(spark, out_dir, "snapshot"))


def load_source_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the source tables, casting database-native types to the declared schema without loss of precision.

    Returns each loaded release row with its detector's coordinates, as these columns' types usually differ.
    """
    source = copy_source(
        spark, data_dir, output_folder(spark, out_dir, "loaded-source")
    )
    positions = source.detectors.select("id", "latitude", "longitude")
    return expand_row_copies(
        count_row_copies(source.detector_versions).join(positions, "id", "left")
    )
