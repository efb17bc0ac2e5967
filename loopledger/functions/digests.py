"""Per-year document digests. Equal JSON values produce equal digests.

Records make up most of a document, and parsing and reserializing them dominates the cost of a comparison. The
format written by a sync is therefore treated as canonical, and records in that format are hashed directly.
Sorted keys and non-canonical numbers are normalized with string operations. Only other formats need parsing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loopledger.functions import json_values as J
from loopledger.functions import record_texts as R
from loopledger.functions.common import evaluate_once
from loopledger.functions.documents import (
    PROPERTIES,
    annotation_count,
    filter_year_members,
    parse_document,
    drop_properties,
)

# Record arrays to extract from a document: those with canonical numbers, and those with any plain decimal numbers.
_RECORD_ARRAY_PATTERNS = tuple(
    map(
        R.written_or_sorted_records,
        (J.CANONICAL_SCALAR_PATTERN, J.PLAIN_SCALAR_PATTERN),
    )
)

# After record extraction, a document is flat if it is compact JSON, its years are objects, and every other value
# is a canonical scalar or an array of canonical scalars.
_KEY_PATTERN = r'"\w{1,100}+":'
_FLAT_MEMBER_PATTERN = rf"{_KEY_PATTERN}(?:{J.CANONICAL_SCALAR_PATTERN}|\[(?:{J.CANONICAL_SCALAR_PATTERN}(?:,{J.CANONICAL_SCALAR_PATTERN})*+)?\])"
_FLAT_YEAR_MEMBER_PATTERN = f'(?:"{PROPERTIES}":"{R.PLACEHOLDER_PREFIX}[0-9]++"|(?!"{PROPERTIES}"){_FLAT_MEMBER_PATTERN})'
_FLAT_DOCUMENT_MEMBER_PATTERN = rf'(?:"[0-9]{{4}}":\{{(?:{_FLAT_YEAR_MEMBER_PATTERN}(?:,{_FLAT_YEAR_MEMBER_PATTERN})*+)?\}}|(?!"[0-9]{{4}}"){_FLAT_MEMBER_PATTERN})'
_FLAT_DOCUMENT_PATTERN = (
    rf"\A\{{{_FLAT_DOCUMENT_MEMBER_PATTERN}(?:,{_FLAT_DOCUMENT_MEMBER_PATTERN})*+\}}\z"
)
# These patterns tokenize a document that is already known to be flat.
_YEAR_OR_KEY_PATTERN = rf'{_KEY_PATTERN}(?:\{{(?:[^"}}]++|"[^"]*+")*+\}})?+'
_YEAR_MEMBER_PATTERN = (
    rf'{_KEY_PATTERN}(?:"[^"]*+"|[-.\w]++|\[(?:[^"\]]++|"[^"]*+")*+\])'
)


def properties_digest(properties: Column) -> Column:
    """Compute the digest of parsed properties, ignoring record order."""
    return J.digest_in_any_order(properties, R.in_written_order)


def properties_text_digest(properties: Column) -> Column:
    """Compute ``properties_digest`` from a JSON string."""

    def matches_written_format(scalar_pattern: str) -> Column:
        return properties.rlike(rf"\A{R.written_records_pattern(scalar_pattern)}\z")

    return (
        F.when(
            matches_written_format(J.CANONICAL_SCALAR_PATTERN),
            _digest_canonical_records(properties),
        )
        .when(
            matches_written_format(J.PLAIN_SCALAR_PATTERN),
            _digest_canonical_records(J.canonicalize_numbers(properties)),
        )
        .otherwise(evaluate_once(F.parse_json(properties), properties_digest))
    )


def year_digests(doc: Column) -> Column:
    """Map each year to its ``properties`` and ``annotations`` digests, or a ``non_object`` digest if not an object.

    Missing parts have null digests. The map is null if ``doc`` is not a JSON object.
    """

    def canonicalize_segment(segment: Column, index: Column) -> Column:
        group = index % (len(_RECORD_ARRAY_PATTERNS) + 1)
        ordered = F.when(
            segment.startswith(f"[{R.SORTED_START}"), R.in_written_order(segment)
        ).otherwise(segment)
        return (
            F.when((group == 0) | (segment == ""), segment)
            .when(group == 1, ordered)
            .otherwise(J.canonicalize_numbers(ordered))
        )

    def digest_parts(parts: Column) -> Column:
        masked_doc = parts["rest"]
        segments = parts["pieces"]
        fallback = F.transform_values(
            filter_year_members(parse_document(masked_doc)),
            lambda _, year: _digest_year(year, segments),
        )
        return F.coalesce(
            F.when(
                masked_doc.rlike(_FLAT_DOCUMENT_PATTERN),
                _digest_flat_years(masked_doc, segments),
            ),
            fallback,
        )

    def build_parts(segments: Column) -> Column:
        return F.struct(
            R.insert_placeholders(segments, len(_RECORD_ARRAY_PATTERNS)).alias("rest"),
            F.transform(segments, canonicalize_segment).alias("pieces"),
        )

    return evaluate_once(
        evaluate_once(R.cut(doc, *_RECORD_ARRAY_PATTERNS), build_parts), digest_parts
    )


def _digest_flat_years(masked_doc: Column, segments: Column) -> Column:
    """Compute ``year_digests`` for a flat document without parsing. Return null if an object has duplicate keys."""
    null_digest = F.lit(None).cast("bigint")

    def has_unique_keys(members: Column) -> Column:
        keys = F.transform(members, lambda member: F.substring_index(member, ":", 1))
        return F.array_size(F.array_distinct(keys)) == F.array_size(members)

    def digest_flat_year(year: Column) -> Column:
        segment_index = F.substring_index(
            F.substring_index(year, R.PLACEHOLDER_PREFIX, -1), '"', 1
        ).cast("int")
        properties = F.when(
            year.contains(R.PLACEHOLDER_PREFIX),
            _digest_canonical_records(segments[segment_index]),
        )

        def build_entry(annotations: Column) -> Column:
            digests = (
                properties.alias(PROPERTIES),
                annotations.alias("annotations"),
                null_digest.alias("non_object"),
            )
            return F.struct(F.substring(year, 2, 4), F.struct(*digests))

        def digest_members(members: Column) -> Column:
            annotations_text = F.array_join(
                F.filter(
                    members, lambda member: ~member.startswith(f'"{PROPERTIES}":')
                ),
                ",",
            )
            annotations = F.when(
                F.array_size(members) > 0,
                F.xxhash64(F.concat(F.lit("{"), annotations_text, F.lit("}"))),
            )
            return F.when(has_unique_keys(members), build_entry(annotations))

        has_only_records = ~year.contains(",") & year.contains(R.PLACEHOLDER_PREFIX)
        return F.when(has_only_records, build_entry(null_digest)).otherwise(
            evaluate_once(
                F.sort_array(
                    F.regexp_extract_all(year, F.lit(_YEAR_MEMBER_PATTERN), 0)
                ),
                digest_members,
            )
        )

    def digest_document(members: Column) -> Column:
        years = F.filter(members, lambda member: member.endswith("}"))
        # A null entry makes the whole map null.
        return F.when(
            has_unique_keys(members),
            F.map_from_entries(F.transform(years, digest_flat_year)),
        )

    return evaluate_once(
        F.sort_array(F.regexp_extract_all(masked_doc, F.lit(_YEAR_OR_KEY_PATTERN), 0)),
        digest_document,
    )


def _digest_year(year: Column, segments: Column) -> Column:
    def normalize(serialized: Column) -> Column:
        """Restore records extracted from outside a year's properties, such as from an annotation."""
        return evaluate_once(
            serialized,
            lambda text: F.when(
                text.contains(R.PLACEHOLDER_PREFIX) | text.contains(R.SORTED_START),
                R.restore_records(
                    R.in_written_order(text), lambda index: segments[index]
                ),
            ).otherwise(text),
        )

    def digest_properties(properties: Column) -> Column:
        is_array = properties.try_cast(
            f"array<{J.PLACEHOLDER_STRUCT_TYPE}>"
        ).isNotNull()
        return evaluate_once(
            F.when(~is_array, properties.try_cast("string")),
            lambda text: F.when(
                text.startswith(R.PLACEHOLDER_PREFIX),
                _digest_canonical_records(
                    segments[F.substring_index(text, ":", -1).cast("int")]
                ),
            ).otherwise(J.digest_in_any_order(properties, normalize)),
        )

    def digest_members(members: Column) -> Column:
        annotations = evaluate_once(
            F.to_variant_object(drop_properties(members)),
            lambda value: J.digest(value, normalize),
        )
        return F.struct(
            digest_properties(members[PROPERTIES]).alias(PROPERTIES),
            F.when(annotation_count(members) > 0, annotations).alias("annotations"),
            F.when(members.isNull(), J.digest(year, normalize)).alias("non_object"),
        )

    return evaluate_once(year.try_cast(J.OBJECT_TYPE), digest_members)


def _digest_canonical_records(records: Column) -> Column:
    """Compute ``properties_digest`` for a JSON record array that is already in canonical form."""
    return F.xxhash64(
        F.sort_array(
            F.transform(
                R.split_record_array(records), lambda record: F.xxhash64(record)
            )
        )
    )
