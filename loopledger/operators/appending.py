"""Append releases to stored documents with their as-reported values, preserving the history of earlier releases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopledger.functions import json_values as J
from loopledger.functions.common import evaluate_once
from loopledger.functions.documents import PROPERTIES
from loopledger.operators.merge import (
    join_stored_documents,
    merge_parsed_documents,
    parse_stored_documents,
)
from loopledger.operators.nesting import repartition_by_document, updates_from_history
from loopledger.operators.releases import fully_versioned_history

RECORD_OUTCOMES = ("kept", "trimmed", "dropped")

_FEED_TO_RECORD_FIELDS = {
    "latitude": "latitude_4269",
    "longitude": "longitude_4269",
    "freeway_id": "freeway",
    "freeway_dir": "direction",
    "type_id": "vdstype",
    "district_id": "district",
}


def build_feed_updates(feed: DataFrame) -> DataFrame:
    """Build one update per id in the feed. Records hold every attribute as of their release and have no geometry."""
    history = repartition_by_document(fully_versioned_history(feed)).withColumnsRenamed(
        _FEED_TO_RECORD_FIELDS
    )
    return updates_from_history(
        history.withColumn("geojson", F.lit(None).cast("string"))
    )


def append_records(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge like ``merge_documents``, but append each year's incoming records instead of replacing the stored ones.

    Incoming release dates are removed from stored records, and a record that loses its last date is dropped.
    A corrected release therefore supersedes the original, and appending is idempotent. ``fates`` holds
    per-year counts of the stored records that were ``kept``, ``trimmed`` and ``dropped``.
    """

    def trim_stored_records(year: Column, incoming: Column) -> Column:
        incoming_records = F.from_json(
            incoming[PROPERTIES], "array<struct<versions:array<string>>>"
        )
        stored_records = F.coalesce(
            F.col("stored_years")[year][PROPERTIES].try_cast(J.ARRAY_TYPE), F.array()
        )
        return evaluate_once(
            F.flatten(incoming_records["versions"]),
            lambda dates: F.transform(
                stored_records, lambda record: _remove_dates(record, dates)
            ),
        )

    def concat_records(year: Column, incoming: Column) -> Column:
        retained_records = F.array_compact(F.col("revised")[year]["text"])
        merged_json = F.concat(
            F.lit("["),
            F.concat_ws(
                ",", retained_records, F.substr(incoming[PROPERTIES], F.lit(2))
            ),
        )
        return incoming.withField(PROPERTIES, J.restore(merged_json))

    def count_outcomes(_: Column, records: Column) -> Column:
        outcomes = records["fate"]
        return F.struct(
            *[
                (F.size(outcomes) - F.size(F.array_remove(outcomes, outcome))).alias(
                    outcome
                )
                for outcome in RECORD_OUTCOMES
            ]
        )

    revised = parse_stored_documents(join_stored_documents(stored, updates)).withColumn(
        "revised", F.transform_values("years", trim_stored_records)
    )
    updated_columns = {
        "years": F.transform_values("years", concat_records),
        "fates": F.transform_values("revised", count_outcomes),
    }
    return merge_parsed_documents(revised.withColumns(updated_columns).drop("revised"))


def _remove_dates(record: Column, dates: Column) -> Column:
    """Remove ``dates`` from a stored record, returning its outcome (``fate``) and JSON ``text`` (null if dropped)."""
    versions = F.try_variant_get(record, "$.versions", J.ARRAY_TYPE)
    other_fields = J.serialize(
        F.map_filter(record.try_cast(J.OBJECT_TYPE), lambda name, _: name != "versions")
    )

    def build_result(outcome: str, text: Column) -> Column:
        return F.struct(F.lit(outcome).alias("fate"), text.alias("text"))

    def resolve_outcome(remaining: Column) -> Column:
        trimmed = J.add_members(
            other_fields, F.concat(F.lit('"versions":'), J.serialize(remaining))
        )
        return (
            F.when(
                F.array_size(remaining).eqNullSafe(F.array_size(versions)),
                build_result("kept", J.serialize(record)),
            )
            .when(F.array_size(remaining) > 0, build_result("trimmed", trimmed))
            .otherwise(build_result("dropped", F.lit(None).cast("string")))
        )

    return evaluate_once(
        F.filter(
            versions,
            lambda date: ~F.array_contains(dates, J.as_string(date)).eqNullSafe(True),
        ),
        resolve_outcome,
    )
