"""Flatten stored documents into record tables and report on annotations written by other jobs.

No schema is assumed. Documents and year entries that are not JSON objects produce no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loopledger.functions import json_values as J
from loopledger.functions.common import coalesce_zero
from loopledger.functions.documents import (
    PROPERTIES,
    RECORD_MEMBERS,
    parse_year_objects,
)
from loopledger.operators.service import district_members
from loopledger.operators.skew import OrderedGroups, RunningAggregate, with_group_totals
from loopledger.session import (
    NARROW_BYTES_PER_TASK,
    estimate_partition_count,
    small_tasks,
)
from loopledger.workspace import materialize

# Annotations written by the jobs that check and impute traffic counts.
RAW_CHECK_KEY = "rawdata"
IMPUTED_KEY = "vdsimputed"
PARSED_FILES_KEY = "csv_parse_2cdb"
CHAIN_LENGTH_KEYS = ("vdsraw_chain_lengths", "truckimputation_chain_lengths")


def lookup_documents(documents: DataFrame, doc_ids: str | DataFrame) -> DataFrame:
    """Return the documents matching a single id or a DataFrame of ``doc_id`` values."""
    if isinstance(doc_ids, str):
        return documents.filter(F.col("doc_id") == doc_ids)
    return documents.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_semi")


def filter_key_range(documents: DataFrame, start: str, end: str) -> DataFrame:
    """Return the documents with keys from ``start`` to ``end`` inclusive, sorted in code point order."""
    return documents.filter(F.col("doc_id").between(start, end)).orderBy("doc_id")


def explode_years(
    documents: DataFrame, year_schema: str = J.OBJECT_TYPE, exact: bool = False
) -> DataFrame:
    """Explode ``doc`` into one row per ``year`` object, parsing its ``members`` with ``year_schema``."""
    years = F.explode(parse_year_objects(F.col("doc"), year_schema, exact)).alias(
        "year", "members"
    )
    return (
        documents.select("*", years)
        .drop("doc")
        .withColumn("year", F.col("year").cast("int"))
    )


def build_records_schema(*members: str) -> str:
    """Build a ``year_schema`` that selects these members from each record. Non-object records parse as null."""
    return f"struct<{PROPERTIES}:array<{_variant_struct_schema(*members)}>>"


def flatten_records(documents: DataFrame) -> DataFrame:
    """Return one typed row per element of each year's properties. Members of the wrong JSON type become null."""
    record = F.col("record")
    converters = {name: J.as_string for name in RECORD_MEMBERS if name != "geojson"} | {
        "abs_pm": J.as_number,
        "lanes": lambda value: J.as_integer(value, "int"),
        "freeway": lambda value: J.as_integer(value, "bigint"),
        "district": lambda value: J.as_integer(value, "bigint"),
        "versions": J.as_strings,
    }
    return (
        explode_years(documents, build_records_schema(*RECORD_MEMBERS))
        .select(
            "doc_id",
            "year",
            F.posexplode(F.col("members")[PROPERTIES]).alias("pos", "record"),
        )
        .select(
            "doc_id",
            "year",
            "pos",
            *[
                convert(record[name]).alias(name)
                for name, convert in converters.items()
            ],
            J.as_number(J.at(record["geojson"], "$.coordinates[0]")).alias("x"),
            J.as_number(J.at(record["geojson"], "$.coordinates[1]")).alias("y"),
        )
    )


def annotation_census(documents: DataFrame) -> DataFrame:
    """Count documents (``docs``) by year, member and JSON type.

    ``share`` is relative to the documents that have an object for that year. A member is ``mixed`` if it
    has more than one non-null type across all years.
    """
    members = explode_years(documents).select(
        "year", F.posexplode_outer("members").alias("pos", "member", "value")
    )
    # Count each year object once: at its first member, or at the outer explode's null row if it is empty.
    counts = materialize(
        members.groupBy(
            "year", "member", J.kind(F.col("value")).alias("json_type")
        ).agg(
            F.count("*").alias("docs"),
            F.count_if(coalesce_zero("pos") == 0).alias("objects"),
        )
    )
    non_null_type = F.nullif(F.col("json_type"), F.lit("null"))
    return (
        with_group_totals(counts, ["year"], ["member"], holders=F.sum("objects"))
        .filter(F.col("member").isNotNull())
        .select(
            "year",
            "member",
            "json_type",
            "docs",
            (F.col("docs") / F.col("holders")).alias("share"),
            (
                F.array_size(
                    F.collect_set(non_null_type).over(Window.partitionBy("member"))
                )
                > 1
            ).alias("mixed"),
        )
    )


def imputation_progress(
    versions: DataFrame, districts: DataFrame, documents: DataFrame
) -> DataFrame:
    """Report raw data check and imputation progress for the listed detectors, per district and year."""
    members = F.col("members")
    annotation_flags = explode_years(
        documents, _variant_struct_schema(RAW_CHECK_KEY, IMPUTED_KEY)
    ).select(
        "doc_id",
        "year",
        J.is_present(members[RAW_CHECK_KEY]).alias("checked"),
        _is_flag_set(members[RAW_CHECK_KEY]).alias("usable"),
        _is_flag_set(members[IMPUTED_KEY]).alias("is_imputed"),
    )
    detector_years = versions.select("id", F.year("version").alias("year")).distinct()
    with small_tasks(versions, districts):
        listings = materialize(detector_years.join(district_members(districts), "id"))
    join_keys = ["doc_id", "year"]
    num_partitions = max(
        estimate_partition_count(df, NARROW_BYTES_PER_TASK // 4)
        for df in (listings, annotation_flags)
    )
    listings = listings.select(
        F.col("id").cast("string").alias("doc_id"), "year", "district"
    )
    is_checked = F.col("checked")
    is_usable = F.col("usable")
    is_imputed = F.col("is_imputed")
    return (
        listings.repartition(num_partitions, *join_keys)
        .join(
            annotation_flags.repartition(num_partitions, *join_keys).hint("merge"),
            join_keys,
            "left",
        )
        .groupBy("district", "year")
        .agg(
            F.count("*").alias("listed"),
            F.count_if(is_usable).alias("raw_ok"),
            F.count_if(is_checked & ~is_usable).alias("raw_failed"),
            (F.count("*") - F.count_if(is_checked)).alias("unchecked"),
            F.count_if(is_imputed).alias("imputed"),
            F.count_if(is_usable & ~is_imputed).alias("waiting"),
        )
    )


def parsed_files(documents: DataFrame) -> DataFrame:
    """List every data file recorded as loaded. ``loads`` counts the file's occurrences across the store."""
    year_schema = f"struct<{PARSED_FILES_KEY}:map<string,{_variant_struct_schema('file', 'records')}>>"
    entries = (
        explode_years(documents, year_schema)
        .select(
            "doc_id",
            "year",
            F.explode(F.col("members")[PARSED_FILES_KEY]).alias("digest", "entry"),
        )
        .select(
            "doc_id",
            "year",
            "digest",
            J.as_string(F.col("entry.file")).alias("file"),
            J.as_integer(F.col("entry.records"), "bigint").alias("records"),
        )
    )
    return with_group_totals(
        materialize(entries), ["file"], ["doc_id", "digest"], loads=F.count("*")
    )


def chain_length_stats(documents: DataFrame) -> DataFrame:
    """Count ``runs`` (arrays) and ``messages`` (strings) and summarize chain lengths, per year and annotation.

    The exact median is computed from a histogram of the lengths, so no task holds all of a year's chains.
    """
    value = F.col("value")
    chain_annotations = F.map_filter(
        "members", lambda name, _: name.isin(*CHAIN_LENGTH_KEYS)
    )
    lengths = (
        explode_years(documents)
        .select("year", F.explode(chain_annotations).alias("annotation", "value"))
        .withColumn("kind", J.kind(value))
        .select(
            "*",
            F.posexplode_outer(
                F.transform(value.try_cast(J.ARRAY_TYPE), J.as_number)
            ).alias("pos", "length"),
        )
    )
    length = F.col("length")
    is_first_row = coalesce_zero("pos") == 0
    histogram = lengths.groupBy("year", "annotation", "length").agg(
        F.count_if(is_first_row & (F.col("kind") == "array")).alias("runs"),
        F.count_if(is_first_row & (F.col("kind") == "string")).alias("messages"),
        F.count("length").alias("equal"),
    )
    num_shorter = F.col("shorter")
    num_equal = F.col("equal")
    num_longer = F.col("longer")
    by_length = OrderedGroups(["year", "annotation"], ["length"])
    cumulative_counts = by_length.scan(
        by_length.split(histogram),
        {"shorter": RunningAggregate.total(num_equal)},
        {"longer": RunningAggregate.total(num_equal)},
    )
    is_median_bin = F.abs(num_shorter - num_longer) <= num_equal
    return cumulative_counts.groupBy("year", "annotation").agg(
        F.sum("runs").alias("runs"),
        F.sum("messages").alias("messages"),
        F.sum(num_equal).alias("chains"),
        F.try_divide(F.sum(length * num_equal), F.sum(num_equal)).alias("mean_length"),
        F.avg(F.when(is_median_bin, length)).alias("median_length"),
        F.max(length).alias("max_length"),
    )


def _variant_struct_schema(*members: str) -> str:
    return f"struct<{','.join(f'{name}:variant' for name in members)}>"


def _is_flag_set(flag: Column) -> Column:
    """Check whether a flag equals 1. Other jobs write it as either a number or a string."""
    return J.as_string(flag).eqNullSafe("1") | J.as_number(flag).eqNullSafe(1.0)
