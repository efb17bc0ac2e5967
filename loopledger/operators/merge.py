"""Merge updates into stored documents, preserving data written by other jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopledger.functions import json_values as J
from loopledger.functions import record_texts as R
from loopledger.functions.documents import PROPERTIES, parse_document, drop_properties
from loopledger.operators.nesting import new_document

# Schema of the merge outcome columns returned with each document.
OUTCOME_SCHEMA = "status string, changes array<struct<year:int,action:string,records:bigint,release_dates:bigint>>"


def merge_documents(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert updates into the stored documents by ``doc_id``; see ``merge_joined_updates``."""
    return merge_joined_updates(join_stored_documents(stored, updates))


def join_stored_documents(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Left join each update to its stored ``rev`` and ``doc``."""
    return updates.join(stored.select("doc_id", "rev", "doc"), "doc_id", "left")


def merge_joined_updates(joined: DataFrame) -> DataFrame:
    """Merge updates already joined to their stored ``rev`` and ``doc`` (both null for a new document).

    Each incoming year's properties replace the stored ones, and a year that is absent or null is
    created. Every other member keeps its value and JSON type. Returns one row per update, with any extra
    columns passed through:

    * ``status`` is ``inserted``, ``merged``, or ``rejected`` if merging would lose data: the stored text
      is not a JSON object, or its value for an incoming year is neither an object nor null.
    * ``doc`` is the result, or the unchanged stored text for a rejected update. ``rev`` is passed through.
    * ``changes`` gives each incoming year's counts and ``action``: ``rejected``, ``new_document``,
      ``new_year``, ``filled`` (it had no properties) or ``replaced``.
    """

    def restore(serialized: Column) -> Column:
        return R.restore_records(
            J.restore(serialized),
            lambda index: R.sort_record_members(F.col("pieces")[index]),
        )

    # Stored records are only dropped or passed through, so skip parsing those whose serialized form is known.
    split_df = joined.withColumn(
        "pieces",
        R.cut(F.col("doc"), R.written_or_sorted_records(J.SERIALIZED_SCALAR_PATTERN)),
    )
    parsed = parse_stored_documents(
        split_df.withColumns(
            {"uncut": F.col("doc"), "doc": R.insert_placeholders(F.col("pieces"))}
        )
    )
    return merge_parsed_documents(
        parsed.withColumn("doc", F.col("uncut")), restore
    ).drop("pieces", "uncut")


def parse_stored_documents(joined: DataFrame) -> DataFrame:
    """Parse ``doc`` into ``members`` and add ``stored_years``, the stored members of each incoming year."""
    return joined.withColumn(
        "members", parse_document(F.col("doc"), exact=True)
    ).withColumn(
        "stored_years",
        F.transform_values(
            "years", lambda year, _: F.col("members")[year].try_cast(J.OBJECT_TYPE)
        ),
    )


def merge_parsed_documents(
    parsed: DataFrame, restore: Callable[[Column], Column] = J.restore
) -> DataFrame:
    """Run the merge step of ``merge_joined_updates``, for callers that first adjust ``years`` using stored data.

    ``restore`` reinserts into the serialized members any values that were extracted before parsing.
    """
    years = F.col("years")
    members = F.col("members")
    status = F.col("status")
    has_non_object_year = F.exists(
        F.map_keys(years),
        lambda year: J.is_present(members[year]) & F.col("stored_years")[year].isNull(),
    )
    classified = parsed.withColumn(
        "status",
        F.when(F.col("doc").isNull(), "inserted")
        .when(members.isNull() | has_non_object_year, "rejected")
        .otherwise("merged"),
    )
    return classified.select(
        "doc_id",
        "rev",
        F.when(status == "inserted", new_document(F.col("doc_id"), years))
        .when(
            status == "merged",
            _build_merged_json(years, members, F.col("stored_years"), restore),
        )
        .otherwise(F.col("doc"))
        .alias("doc"),
        "status",
        _build_year_changes(years, F.col("stored_years"), status).alias("changes"),
        *[
            name
            for name in parsed.columns
            if name not in ("doc_id", "years", "rev", "doc", "members", "stored_years")
        ],
    )


def _build_merged_json(
    years: Column,
    members: Column,
    stored_years: Column,
    restore: Callable[[Column], Column],
) -> Column:
    """Serialize the unchanged members, then each incoming year with its stored annotations and new properties."""

    def serialize_year(year: Column) -> Column:
        annotations_json = F.coalesce(
            restore(J.serialize(drop_properties(stored_years[year["key"]]))),
            F.lit("{}"),
        )
        properties = F.concat(F.lit(f'"{PROPERTIES}":'), year["value"][PROPERTIES])
        return F.concat(
            F.lit('"'),
            year["key"],
            F.lit('":'),
            J.add_members(annotations_json, properties),
        )

    unchanged_members = F.map_filter(
        members, lambda name, _: ~F.array_contains(F.map_keys(years), name)
    )
    incoming_json = F.array_join(F.transform(F.map_entries(years), serialize_year), ",")
    return J.add_members(restore(J.serialize(unchanged_members)), incoming_json)


def _build_year_changes(years: Column, stored_years: Column, status: Column) -> Column:
    def build_change(year: Column) -> Column:
        stored_year = stored_years[year["key"]]
        action = (
            F.when(status == "rejected", "rejected")
            .when(status == "inserted", "new_document")
            .when(stored_year.isNull(), "new_year")
            .when(stored_year[PROPERTIES].isNull(), "filled")
            .otherwise("replaced")
        )
        return F.struct(
            year["key"].cast("int").alias("year"),
            action.alias("action"),
            year["value"]["records"].alias("records"),
            year["value"]["release_dates"].alias("release_dates"),
        )

    return F.transform(F.map_entries(years), build_change)
