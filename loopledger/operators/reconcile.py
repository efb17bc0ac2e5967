"""Read-only reconciliation of the store against the source, before and after a sync."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopledger.functions import json_values as J
from loopledger.functions.dates import parse_strict_date
from loopledger.functions.digests import (
    properties_digest,
    properties_text_digest,
    year_digests,
)
from loopledger.functions.documents import (
    PROPERTIES,
    RECORD_SIZES_SCHEMA,
    parse_year_objects,
)
from loopledger.operators.contents import explode_years, build_records_schema


def preview_sync(updates: DataFrame, stored_docs: DataFrame) -> DataFrame:
    """Compare updates with the store and report the sync status of each document and year.

    ``status`` is ``missing`` (source only), ``orphan`` (store only), ``equal`` (the same records as JSON
    values, in any order) or ``stale``. A year counts as stored only if it has a properties array.
    """
    properties = F.transform_values(
        parse_year_objects(F.col("doc"), f"struct<{PROPERTIES}:variant>"),
        lambda _, year: year[PROPERTIES],
    )
    joined = updates.join(
        stored_docs.select("doc_id", "doc"), "doc_id", "full"
    ).withColumn("held", properties)
    year_comparisons = F.transform(
        _union_map_keys("years", "held"),
        lambda year: F.struct(
            year.cast("int").alias("year"),
            joined["years"][year].alias("new"),
            joined["held"][year].alias("old"),
        ),
    )
    new = F.col("new")
    old = F.col("old")
    stored_count = F.col("stored_records")
    is_equal = (new["records"] == stored_count) & (
        _incoming_properties_digest(new) == properties_digest(old)
    )
    status = (
        F.when(stored_count.isNull(), "missing")
        .when(new.isNull(), "orphan")
        .when(is_equal, "equal")
        .otherwise("stale")
    )
    return (
        joined.select("doc_id", F.inline(year_comparisons))
        .withColumn(
            "stored_records",
            F.array_size(old.try_cast(RECORD_SIZES_SCHEMA)).cast("bigint"),
        )
        .filter(new.isNotNull() | stored_count.isNotNull())
        .select(
            "doc_id",
            "year",
            status.alias("status"),
            new["records"].alias("source_records"),
            stored_count,
        )
    )


def verify_sync(updates: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Verify the store after a sync, for each year in the updates or in the pre-sync store.

    ``status`` is ``missing`` if the year is absent after the sync. Otherwise, an updated year is
    ``wrong_properties``, ``annotations_changed`` or ``synced``. Any other year is ``altered`` if it changed;
    if unchanged, it is ``preserved`` when its document had an update and ``no_source`` when it did not.

    Each input is parsed once before the join and reduced to a few digests per year, so only digests are shuffled.
    """

    def compute_digests(documents: DataFrame, alias: str) -> DataFrame:
        return documents.select("doc_id", year_digests(F.col("doc")).alias(alias))

    def build_year_comparison(year: Column) -> Column:
        digests = [F.col(side)[year].alias(side) for side in ("sent", "old", "new")]
        return F.struct(
            year.cast("int").alias("year"),
            F.col("sent").isNotNull().alias("has_update"),
            *digests,
        )

    is_updated = F.col("sent").isNotNull()
    old = F.col("old")
    new = F.col("new")
    status = (
        F.when(new.isNull(), "missing")
        .when(
            is_updated & ~new[PROPERTIES].eqNullSafe(F.col("sent")), "wrong_properties"
        )
        .when(
            is_updated & ~new["annotations"].eqNullSafe(old["annotations"]),
            "annotations_changed",
        )
        .when(is_updated, "synced")
        .when(new != old, "altered")
        .when(F.col("has_update"), "preserved")
        .otherwise("no_source")
    )
    return (
        updates.select(
            "doc_id",
            F.transform_values(
                "years", lambda _, year: _incoming_properties_digest(year)
            ).alias("sent"),
        )
        .join(compute_digests(before, "old"), "doc_id", "full")
        .join(compute_digests(after, "new"), "doc_id", "left")
        .select(
            "doc_id",
            F.inline(
                F.transform(_union_map_keys("sent", "old"), build_year_comparison)
            ),
        )
        .select("doc_id", "year", status.alias("status"))
    )


def count_stale_fields(documents: DataFrame, detectors: DataFrame) -> DataFrame:
    """Count stored records that differ from the detector's current value, per year and field.

    A sync applies the current name, postmile and position to all past years, so these would be overwritten.
    """
    field_specs = {
        "name": (J.as_string, F.col("name")),
        "cal_pm": (J.as_string, F.col("cal_pm")),
        "abs_pm": (J.as_number, F.col("abs_pm")),
        "latitude_4269": (J.as_string, F.col("latitude").cast("string")),
        "longitude_4269": (J.as_string, F.col("longitude").cast("string")),
    }

    def count_stale_records(
        field: str, parse: Callable[[Column], Column], current_value: Column
    ) -> Column:
        def is_stale(record: Column) -> Column:
            return F.when(
                current_value.isNull(), J.is_present(record[field])
            ).otherwise(~parse(record[field]).eqNullSafe(current_value))

        return F.struct(
            F.lit(field).alias("field"),
            F.array_size(F.filter("held", is_stale)).alias("stale"),
        )

    return (
        explode_years(
            _join_detectors(documents, detectors), build_records_schema(*field_specs)
        )
        .withColumn("held", F.array_compact(F.col("members")[PROPERTIES]))
        .withColumn("size", F.array_size("held"))
        .select(
            "year",
            "size",
            F.inline(
                F.array(
                    *[
                        count_stale_records(name, *spec)
                        for name, spec in field_specs.items()
                    ]
                )
            ),
        )
        .groupBy("year", "field")
        .agg(
            F.sum("size").alias("records"),
            F.sum("stale").alias("differing"),
            F.count_if(F.col("stale") > 0).alias("detectors"),
        )
        .filter("records > 0")
    )


def find_missing_releases(
    documents: DataFrame, detectors: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return releases that are referenced by stored records but missing from the release table."""
    record = F.col("record")
    stored_releases = (
        explode_years(
            _join_detectors(documents, detectors),
            build_records_schema("lanes", "segment_length", "versions"),
        )
        .select("id", F.explode(F.col("members")[PROPERTIES]).alias("record"))
        .withColumn("lanes", J.as_integer(record["lanes"], "int"))
        .withColumn("segment_length", J.as_string(record["segment_length"]))
        # Non-string JSON elements are also cast to strings, but none of them parses as a date.
        .withColumn("text", F.explode(record["versions"].try_cast("array<string>")))
        .select(
            "id",
            parse_strict_date(F.col("text")).alias("version"),
            "lanes",
            "segment_length",
        )
        .filter(F.col("version").isNotNull())
    )
    return stored_releases.distinct().join(
        versions.select("id", "version").distinct(), ["id", "version"], "left_anti"
    )


def _join_detectors(documents: DataFrame, detectors: DataFrame) -> DataFrame:
    """Inner join documents to detectors on an exact string match between ``doc_id`` and ``id``."""
    return documents.join(detectors, F.col("doc_id") == F.col("id").cast("string"))


def _union_map_keys(left: str, right: str) -> Column:
    return F.array_union(
        *[F.coalesce(F.map_keys(column), F.array()) for column in (left, right)]
    )


def _incoming_properties_digest(year_update: Column) -> Column:
    return properties_text_digest(year_update[PROPERTIES])
