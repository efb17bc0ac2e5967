"""The layout of a detector's document.

    {"_id": "42", "_rev": "...", "2014": {"properties": [record, ...], "rawdata": 1}, "notes": "..."}

A *year* is a top-level member named by four digits. Its ``properties`` hold the *records* that a
sync writes; its other members are *annotations*, which belong to other jobs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loopledger.functions import json_values as J
from loopledger.functions.common import array_sum, evaluate_once, coalesce_zero

PROPERTIES = "properties"

# The members of a record, in the order in which they are written, and their types.
RECORD_MEMBERS = {
    "name": "string",
    "cal_pm": "string",
    "abs_pm": "double",
    "latitude_4269": "string",
    "longitude_4269": "string",
    "lanes": "int",
    "segment_length": "string",
    "freeway": "bigint",
    "direction": "string",
    "vdstype": "string",
    "district": "bigint",
    "versions": "array<string>",
    "geojson": "struct<type:string,crs:struct<type:string,properties:struct<name:string>>,coordinates:array<double>>",
}
RECORD_SCHEMA = (
    f"struct<{','.join(f'{name}:{kind}' for name, kind in RECORD_MEMBERS.items())}>"
)

# Types for reading properties, and a whole year, only to count: they keep the names of a year's
# members and the lengths of the record and date arrays, and copy none of the content.
RECORD_SIZES_SCHEMA = f"array<struct<versions:array<{J.PLACEHOLDER_STRUCT_TYPE}>>>"
YEAR_SIZES_SCHEMA = f"map<string,{RECORD_SIZES_SCHEMA}>"


def year_key(year: Column) -> Column:
    """The name of a year's member."""
    return F.lpad(
        year.cast("string"),
        F.greatest(F.length(year.cast("string")), F.lit(4)),
        F.lit("0"),
    )


def filter_year_members(members: Column) -> Column:
    """Those entries of a document's member map that are years."""
    return F.map_filter(
        members, lambda key, value: value.isNotNull() & key.rlike(r"\A[0-9]{4}\z")
    )


def parse_document(
    doc: Column, as_type: str = J.OBJECT_TYPE, exact: bool = False
) -> Column:
    """``json_values.parse`` for a text whose row has its ``doc_id``, by which a failure names it."""
    return J.parse(doc, as_type, F.concat(F.lit("document "), F.col("doc_id")), exact)


def parse_year_objects(
    doc: Column, year_type: str = J.OBJECT_TYPE, exact: bool = False
) -> Column:
    """A map from each year that holds an object to its members; null if ``doc`` is no JSON object.

    A struct as ``year_type`` picks out just the members it names.
    """
    return filter_year_members(parse_document(doc, f"map<string,{year_type}>", exact))


def has_verbatim_properties(doc: Column, year: Column, properties: Column) -> Column:
    """Whether a year of a valid document has these properties in this very order and spelling; never null.

    This is much cheaper than comparing JSON values, and is true of whatever a sync has written.
    """

    def text_at(suffix: str) -> Column:
        return F.call_function(
            "get_json_object",
            doc,
            F.concat(F.lit("$."), year, F.lit(f".{PROPERTIES}{suffix}")),
        )

    # A string that spells the array would read the same, but has no first element.
    return F.when(text_at("") == properties, text_at("[0]").isNotNull()).otherwise(
        False
    )


def drop_properties(members: Column) -> Column:
    """A year's members without its properties."""
    return F.map_filter(members, lambda name, _: name != PROPERTIES)


def annotation_names(members: Column) -> Column:
    """The names of a year's annotations in code point order."""
    return F.sort_array(F.array_remove(F.map_keys(members), PROPERTIES))


def annotation_count(members: Column) -> Column:
    """How many annotations a year has."""
    return F.array_size(F.array_remove(F.map_keys(members), PROPERTIES)).cast("bigint")


def record_count(members: Column) -> Column:
    """How many records a year has; 0 if its properties are absent or no array."""
    return coalesce_zero(
        F.array_size(members[PROPERTIES].try_cast(RECORD_SIZES_SCHEMA))
    ).cast("bigint")


def release_date_count(members: Column) -> Column:
    """How many release dates a year's records list, repeats included."""
    records = members[PROPERTIES].try_cast(RECORD_SIZES_SCHEMA)
    return array_sum(
        F.transform(records, lambda record: F.array_size(record["versions"]))
    )


def summarize_document(doc: Column) -> Column:
    """A struct of a document's ``years``, ``records`` and ``annotations``, all null if it is no object."""
    return summarize_year_members(parse_year_objects(doc, YEAR_SIZES_SCHEMA))


def summarize_year_members(year_members: Column) -> Column:
    """The ``outline`` of a document whose years are already opened."""
    return evaluate_once(
        year_members,
        lambda years: F.struct(
            F.sort_array(F.map_keys(years)).alias("years"),
            array_sum(F.transform(F.map_values(years), record_count)).alias("records"),
            array_sum(F.transform(F.map_values(years), annotation_count)).alias(
                "annotations"
            ),
        ),
    )
