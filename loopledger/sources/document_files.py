"""Read and write JSON documents as text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopledger.filesystem import Location, UniqueDirectory
from loopledger.functions import json_values as J
from loopledger.sources.document_store import DocumentStore
from loopledger.sources.publishing import publish_table
from loopledger.workspace import materialize

# Subdirectory of the current export. It is named like a partition so Spark also discovers it from the parent path.
CURRENT_EDITION = "edition=current"


def publish_lines(df: DataFrame, path: str, folder_per: str | None = None) -> DataFrame:
    """Export one line per row to ``<path>/edition=current``, and return the rows as read back.

    ``df`` must have one text column, plus the partition column ``folder_per`` if given. Output is written to a
    staging directory and renamed once complete. The previous export is retained as ``_superseded-...``, which
    readers of ``path`` ignore because of the leading underscore.
    """
    spark = df.sparkSession
    target_path = f"{path}/{CURRENT_EDITION}"
    staging_dir = UniqueDirectory(spark, path, "_draft")
    current_dir = Location(spark, target_path)
    df.write.save(staging_dir.path, format="text", partitionBy=folder_per)
    if current_dir.exists():
        current_dir.rename(UniqueDirectory(spark, path, "_superseded").path)
    staging_dir.rename(target_path)
    if folder_per and not Location(spark, target_path).names(f"{folder_per}=*"):
        return df.filter(F.lit(False))
    return spark.read.schema(df.schema).text(target_path)


def read_document_files(
    spark: SparkSession, path: str, one_per_file: bool = False
) -> DataFrame:
    """Read JSON documents, one per line or one per file, without assuming a schema.

    ``doc`` is the raw text and ``members`` lists its top-level keys. ``status`` is ``unreadable`` if the text
    is not a JSON object, ``no_id`` if its ``_id`` is not a non-empty string, and ``loaded`` otherwise.
    """
    raw_df = spark.read.text(path, wholetext=one_per_file, recursiveFileLookup=True)
    parsed = F.col("opened")
    doc_id = J.as_string(parsed["_id"])
    status = (
        F.when(parsed.isNull(), "unreadable")
        .when(doc_id != "", "loaded")
        .otherwise("no_id")
    )
    return raw_df.withColumn("opened", J.parse(F.col("value"), J.OBJECT_TYPE)).select(
        doc_id.alias("doc_id"),
        J.as_string(parsed["_rev"]).alias("rev"),
        status.alias("status"),
        F.sort_array(F.map_keys(parsed)).alias("members"),
        F.col("value").alias("doc"),
    )


def load_document_files(
    spark: SparkSession,
    path: str,
    store: DocumentStore,
    quarantine_path: str,
    one_per_file: bool = False,
) -> DataFrame:
    """Load document files into a store, quarantine invalid documents, and return every input with its status.

    Documents are deduplicated by ``_id`` before loading, keeping the highest revision.
    """
    documents = materialize(read_document_files(spark, path, one_per_file))
    is_loaded = F.col("status") == "loaded"
    publish_table(documents.filter(~is_loaded).select("status", "doc"), quarantine_path)
    generation = F.substring_index("rev", "-", 1).try_cast("bigint")
    latest = F.max(F.struct(generation, "rev", "doc")).alias("newest")
    store.load(
        documents.filter(is_loaded)
        .groupBy("doc_id")
        .agg(latest)
        .select("doc_id", "newest.*")
    )
    return documents
