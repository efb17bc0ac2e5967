"""Whole-document writes ("puts") that other jobs send to the store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopledger.functions import json_values as J
from loopledger.functions.common import evaluate_once, coalesce_zero, explode_non_null
from loopledger.functions.documents import (
    PROPERTIES,
    parse_document,
    parse_year_objects,
)
from loopledger.operators.contents import lookup_documents
from loopledger.operators.skew import salted_join, with_group_totals
from loopledger.workspace import materialize


def classify_puts(stored_docs: DataFrame, puts: DataFrame) -> DataFrame:
    """Deduplicate puts and add each put's ``status`` and its document's ``accepted_put``.

    A put is ``invalid`` unless its body is a JSON object whose ``_id`` matches its ``doc_id``. Among valid
    puts that match the stored revision (null for a new document), the earliest is accepted with status
    ``replaced`` or ``created``. That supersedes the revision, so every other valid put is a ``conflict``.
    """
    body_id = evaluate_once(
        parse_document(F.col("doc"), "struct<_id:variant>")["_id"], J.as_string
    )
    revisions = stored_docs.select(
        "doc_id", F.col("rev").alias("stored_rev"), F.lit(True).alias("is_stored")
    )
    validated = puts.dropDuplicates(["put_id"]).withColumn(
        "is_valid", body_id.eqNullSafe(F.col("doc_id"))
    )
    with_revisions = materialize(
        salted_join(validated, revisions, "doc_id", ["put_id"], "left")
    )
    is_eligible = F.col("is_valid") & F.col("rev").eqNullSafe(F.col("stored_rev"))
    accepted_put_id = F.min(F.when(is_eligible, F.struct("sent_at", "put_id")))[
        "put_id"
    ]
    status = (
        F.when(~F.col("is_valid"), "invalid")
        .when(~F.col("put_id").eqNullSafe(F.col("accepted_put")), "conflict")
        .when(F.col("is_stored"), "replaced")
        .otherwise("created")
    )
    return with_group_totals(
        with_revisions, ["doc_id"], ["put_id"], accepted_put=accepted_put_id
    ).select(*puts.columns, status.alias("status"), "accepted_put")


def next_revision(rev: Column, doc: Column) -> Column:
    """Build the revision after ``rev`` from the incremented generation and a digest of ``rev`` and ``doc``."""
    generation = (
        coalesce_zero(F.substring_index(rev, "-", 1).try_cast("int")).cast("bigint") + 1
    )
    return F.concat_ws("-", generation, F.md5(F.concat_ws("\n", rev, doc)))


def diff_put_members(stored_docs: DataFrame, puts: DataFrame) -> DataFrame:
    """Return the ``year.member`` paths that each put would remove from or add to its stored document.

    A put is included only if both its body and the stored document are JSON objects. Paths are extracted
    before the join, so each document is parsed once regardless of how many puts target it.
    """
    paths = explode_non_null(_extract_member_paths(F.col("doc")))
    incoming_paths = materialize(
        puts.dropDuplicates(["put_id"]).select(
            "put_id", "doc_id", "rev", paths.alias("sent")
        )
    )
    stored_paths = lookup_documents(stored_docs, incoming_paths).select(
        "doc_id", F.col("rev").alias("stored_rev"), paths.alias("held")
    )
    diff = salted_join(incoming_paths, stored_paths, "doc_id", ["put_id"]).withColumn(
        "lost", F.sort_array(F.array_except("held", "sent"))
    )
    return diff.select(
        "put_id",
        "doc_id",
        "lost",
        F.sort_array(F.array_except("sent", "held")).alias("added"),
        F.exists("lost", lambda path: path.like(f"____.{PROPERTIES}")).alias(
            "loses_properties"
        ),
        F.coalesce(F.col("rev") == F.col("stored_rev"), F.lit(False)).alias(
            "current_rev"
        ),
    )


def _extract_member_paths(doc: Column) -> Column:
    def build_year_paths(entry: Column) -> Column:
        return F.transform(
            F.map_keys(entry["value"]),
            lambda name: F.concat(entry["key"], F.lit("."), name),
        )

    return F.flatten(
        F.transform(F.map_entries(parse_year_objects(doc)), build_year_paths)
    )
