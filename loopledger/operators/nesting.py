"""Aggregate history rows into one *update* per document.

An update has a ``doc_id`` and ``years``: a map from each year, as a string, to a struct of its
``properties`` (the JSON array of its records) and its ``records`` and ``release_dates`` counts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loopledger.functions import json_values as J
from loopledger.functions.common import (
    array_sum,
    evaluate_once,
    is_finite,
    explode_non_null,
)
from loopledger.functions.documents import (
    PROPERTIES,
    RECORD_MEMBERS,
    YEAR_SIZES_SCHEMA,
    record_count,
    release_date_count,
    year_key,
    parse_year_objects,
)
from loopledger.operators.history import (
    enrich_detectors,
    group_configurations,
    project_history,
)
from loopledger.operators.selection import Selection
from loopledger.operators.skew import count_row_copies
from loopledger.session import estimate_partition_count
from loopledger.sources.tables import SourceTables

UPDATE_SCHEMA = "doc_id string, years map<string,struct<properties:string,records:bigint,release_dates:bigint>>"

# Maximum number of documents per bulk request to a document database.
BATCH_SIZE = 500
BATCHES_PER_BUCKET = 4
JSON_BYTES_PER_TASK = 160 * 2**20
# Release rows expand about 40x as JSON, so tasks that build documents need a smaller input size.
RELEASE_BYTES_PER_TASK = JSON_BYTES_PER_TASK // 40


def serialize_records(history: DataFrame) -> DataFrame:
    """Serialize each history row with a non-null year to a JSON ``record``.

    Exact decimals become strings, and nulls and non-finite numbers are written as null.
    """
    fields = {name: F.col(name) for name in RECORD_MEMBERS}
    fields["abs_pm"] = F.when(is_finite(F.col("abs_pm")), F.col("abs_pm"))
    for name in ("latitude_4269", "longitude_4269", "segment_length"):
        fields[name] = F.col(name).cast("string")
    return history.filter(F.col("year").isNotNull()).select(
        F.col("id").cast("string").alias("doc_id"),
        "year",
        F.get("versions", 0).alias("first_version"),
        J.serialize(
            F.struct(*[value.alias(name) for name, value in fields.items()])
        ).alias("record"),
        F.array_size("versions").alias("release_dates"),
    )


def nest_properties(records: DataFrame) -> DataFrame:
    """Collect the records of each detector-year into a JSON array, ordered by first release, then JSON text."""
    sorted_records = F.sort_array(F.collect_list(F.struct("first_version", "record")))[
        "record"
    ]
    return records.groupBy("doc_id", "year").agg(
        F.concat(F.lit("["), F.array_join(sorted_records, ","), F.lit("]")).alias(
            PROPERTIES
        ),
        F.count("*").alias("records"),
        F.sum("release_dates").alias("release_dates"),
    )


def nest_years(detector_years: DataFrame) -> DataFrame:
    """Aggregate each detector's years into a single update."""
    entry = F.struct(
        year_key(F.col("year")), F.struct(PROPERTIES, "records", "release_dates")
    )
    return detector_years.groupBy("doc_id").agg(
        F.map_from_entries(F.sort_array(F.collect_list(entry))).alias("years")
    )


def updates_from_history(history: DataFrame) -> DataFrame:
    """Build one update per detector id from history rows."""
    return nest_years(nest_properties(serialize_records(history)))


def updates_from_documents(documents: DataFrame) -> DataFrame:
    """Parse JSON documents, such as an export, into updates for merging or verification.

    Only years with a properties array are included, and documents with no such year are dropped. Like all
    updates, the result is partitioned by document, as the store expects.
    """

    def build_year_update(_: Column, year: Column) -> Column:
        return F.struct(
            J.restore(J.serialize(year[PROPERTIES])).alias(PROPERTIES),
            record_count(year).alias("records"),
            release_date_count(year).alias("release_dates"),
        )

    years = F.map_filter(
        parse_year_objects(F.col("doc"), f"struct<{PROPERTIES}:variant>", exact=True),
        lambda _, year: J.kind(year[PROPERTIES]) == "array",
    )
    update = evaluate_once(
        years,
        lambda year_map: F.when(
            F.size(year_map) > 0, F.transform_values(year_map, build_year_update)
        ),
    )
    updates = documents.select("doc_id", explode_non_null(update).alias("years"))
    return updates.repartition(
        estimate_partition_count(documents, JSON_BYTES_PER_TASK), "doc_id"
    )


def document_ids(df: DataFrame) -> DataFrame:
    """Return the ``doc_id`` for each row's detector ``id``."""
    return df.select(F.col("id").cast("string").alias("doc_id"))


def repartition_by_document(df: DataFrame, min_partitions: int = 1) -> DataFrame:
    """Cast ``id`` to string and repartition by it, before rows are serialized to JSON.

    Grouping, nesting and the join with the store all reuse this partitioning, so the much larger JSON is
    never shuffled. The partition count is based on the input size and allows for that expansion; Spark
    would size partitions by the narrow input rows. Input with this partitioning is not shuffled again.
    """
    num_partitions = max(
        estimate_partition_count(df, RELEASE_BYTES_PER_TASK), min_partitions
    )
    return df.withColumn("id", F.col("id").cast("string")).repartition(
        num_partitions, "id"
    )


def build_partitioned_history(
    enriched_detectors: DataFrame, release_counts: DataFrame, min_partitions: int = 1
) -> DataFrame:
    """Build history rows, partitioned by document, from enriched detectors and releases with duplicate counts."""
    configurations = group_configurations(
        repartition_by_document(release_counts, min_partitions)
    )
    detectors = enriched_detectors.withColumn("id", F.col("id").cast("string"))
    # Force a sort-merge join: broadcasting a small configurations table would lose its partitioning.
    return project_history(configurations.hint("merge").join(detectors, "id"))


def extract_updates(
    source: SourceTables, selection: Selection = Selection()
) -> DataFrame:
    """Build one update per registered detector that has a selected release."""
    source = selection.narrow(source)
    return updates_from_history(
        build_partitioned_history(
            enrich_detectors(source), count_row_copies(source.detector_versions)
        )
    )


def updated_ids(source: SourceTables, selection: Selection = Selection()) -> DataFrame:
    """Return the ``doc_id`` values that ``extract_updates`` would produce, without building the updates."""
    source = selection.narrow(source)
    return document_ids(
        source.detectors.join(
            source.detector_versions.select("id").distinct(), "id", "left_semi"
        )
    )


def new_document(doc_id: Column, years: Column) -> Column:
    """Build the JSON string for a document containing only the given update."""
    members = F.transform(
        F.map_entries(years),
        lambda entry: F.concat(
            F.lit('"'),
            entry["key"],
            F.lit(f'":{{"{PROPERTIES}":'),
            entry["value"][PROPERTIES],
            F.lit("}"),
        ),
    )
    return J.add_members(
        J.serialize(F.struct(doc_id.alias("_id"))), F.array_join(members, ",")
    )


def render_documents(updates: DataFrame) -> DataFrame:
    """Render each update as a standalone document, with its years, record count and release date count."""
    years = updates["years"]
    return updates.select(
        "doc_id",
        F.map_keys(years).alias("years"),
        array_sum(F.map_values(years)["records"]).alias("records"),
        array_sum(F.map_values(years)["release_dates"]).alias("release_dates"),
        new_document(F.col("doc_id"), years).alias("doc"),
    )


def parse_rendered_documents(documents: DataFrame) -> DataFrame:
    """Reconstruct the output columns of ``render_documents`` from its ``doc`` column alone."""
    years = F.col("years")
    with_ids = documents.withColumn(
        "doc_id", F.regexp_extract("doc", r'^\{"_id":"([^"]*)"', 1)
    )
    return with_ids.withColumn(
        "years", parse_year_objects(F.col("doc"), YEAR_SIZES_SCHEMA)
    ).select(
        "doc_id",
        F.sort_array(F.map_keys(years)).alias("years"),
        array_sum(F.transform(F.map_values(years), record_count)).alias("records"),
        array_sum(F.transform(F.map_values(years), release_date_count)).alias(
            "release_dates"
        ),
        "doc",
    )


def assign_batches(documents: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Add a ``batch`` id column, with at most ``batch_size`` documents per batch."""
    batched = _assign_batch_numbers(documents, documents.count(), batch_size)
    return batched.withColumn("batch", F.concat_ws("-", "bucket", "batch")).drop(
        "bucket"
    )


def build_bulk_requests(
    documents: DataFrame, estimated_count: int, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Build ``{"docs": [...]}`` request bodies of at most ``batch_size`` documents each, in one shuffle."""
    docs_json = F.array_join(F.sort_array(F.collect_list("doc")), ",")
    return (
        _assign_batch_numbers(
            documents.select("doc_id", "doc"), estimated_count, batch_size
        )
        .groupBy("bucket", "batch")
        .agg(F.concat(F.lit('{"docs":['), docs_json, F.lit("]}")).alias("body"))
        .select("body")
    )


def _assign_batch_numbers(
    documents: DataFrame, estimated_count: int, batch_size: int
) -> DataFrame:
    """Hash documents into buckets of a few batches each and number batches per bucket, avoiding a global sort.

    Only the last ``batch`` in each ``bucket`` can be smaller than ``batch_size``.
    """
    if batch_size < 1:
        raise ValueError("a batch must hold at least one document")
    num_buckets = max(1, math.ceil(estimated_count / (batch_size * BATCHES_PER_BUCKET)))
    row_index = F.row_number().over(Window.partitionBy("bucket").orderBy("doc_id")) - 1
    bucketed = documents.withColumn(
        "bucket", F.pmod(F.xxhash64("doc_id"), F.lit(num_buckets))
    )
    return bucketed.withColumn("batch", F.floor(row_index / batch_size))
