"""String operations on serialized records that avoid JSON parsing.

Records make up most of a document, and parsing and serializing them dominates the cost of merges and comparisons.
Record arrays in the format produced by a sync or a merge are instead extracted from the JSON string and replaced
with placeholders while the rest is parsed. Records in any other format are left in place.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from loopledger.functions.common import evaluate_once
from loopledger.functions.documents import PROPERTIES, RECORD_MEMBERS

# Generated per process and never persisted. The prefix is followed by the index of the segment it replaces.
PLACEHOLDER_PREFIX = f"records-{uuid.uuid4().hex}:"
# This character never appears unescaped in valid JSON.
_DELIMITER = "\x01"
# Matches a scalar without escapes. Assumes the input is valid JSON.
_VALID_SCALAR_PATTERN = r'(?:"[^"\\]*+"|[-+.\w]++)'

# A sync writes record members in schema order. A merge sorts them by key in the years it does not update.
WRITTEN_START, SORTED_START = (
    f'{{"{name}":' for name in (next(iter(RECORD_MEMBERS)), min(RECORD_MEMBERS))
)
# Prefix and suffix around the coordinates of a GeoJSON point.
_WRITTEN_POINT_TEMPLATE = (
    '{"type":"Point","crs":{"type":"name","properties":{"name":"EPSG:4326"}},"coordinates":',
    "}",
)
_SORTED_POINT_TEMPLATE = (
    '{"coordinates":',
    ',"crs":{"properties":{"name":"EPSG:4326"},"type":"name"},"type":"Point"}',
)


def written_records_pattern(scalar: str) -> str:
    """Build a regex for a record array in the format written by a sync, with values matching ``scalar``."""
    return _non_empty_array_pattern(
        _record_pattern(
            RECORD_MEMBERS, _value_patterns(scalar, _WRITTEN_POINT_TEMPLATE)
        )
    )


def written_or_sorted_records(scalar: str) -> str:
    """Build a regex like ``written_records_pattern`` that also matches arrays whose records all have sorted keys."""
    return f"{written_records_pattern(scalar)}|{_non_empty_array_pattern(_record_pattern(sorted(RECORD_MEMBERS), _value_patterns(scalar, _SORTED_POINT_TEMPLATE)))}"


def cut(doc: Column, *patterns: str) -> Column:
    """Split a document into segments around each ``properties`` value that matches one of ``patterns``.

    Each match yields one segment per pattern between the surrounding text. All but the first to match are empty.
    """
    alternation = "|".join(f"({pattern})" for pattern in patterns)
    replacement = "".join(
        f"${group}{_DELIMITER}" for group in range(1, len(patterns) + 1)
    )
    segments = F.split(
        F.regexp_replace(
            doc,
            f'"{PROPERTIES}":(?:{alternation})',
            f'"{PROPERTIES}":{_DELIMITER}{replacement}',
        ),
        _DELIMITER,
    )
    return F.when(doc.contains(_DELIMITER), F.array(doc)).otherwise(segments)


def insert_placeholders(segments: Column, num_patterns: int = 1) -> Column:
    """Join the segments that ``cut`` made with ``num_patterns`` patterns, replacing record arrays with placeholders."""

    def mask_segment(segment: Column, index: Column) -> Column:
        placeholder = F.concat(
            F.lit(f'"{PLACEHOLDER_PREFIX}'), index.cast("string"), F.lit('"')
        )
        return F.when(
            (index % (num_patterns + 1) == 0) | (segment == ""), segment
        ).otherwise(placeholder)

    return F.array_join(F.transform(segments, mask_segment), "")


def restore_records(
    serialized: Column, get_records: Callable[[Column], Column]
) -> Column:
    """Replace each placeholder in serialized JSON with the records that ``get_records`` returns for its index."""
    parts = F.split(
        F.regexp_replace(
            serialized,
            f'"{PLACEHOLDER_PREFIX}([0-9]++)"',
            f"{_DELIMITER}$1{_DELIMITER}",
        ),
        _DELIMITER,
    )
    restored = F.transform(
        parts,
        lambda part, index: F.when(index % 2 == 0, part).otherwise(
            get_records(part.cast("int"))
        ),
    )
    return F.array_join(restored, "")


def split_record_array(records: Column) -> Column:
    """Split a JSON array matching ``written_records_pattern`` into one string per record."""

    def split(text: Column) -> Column:
        array_body = F.substring(
            text.cast("binary"), F.lit(2), F.octet_length(text) - 2
        ).cast("string")
        return F.when(
            text.contains("},{"), F.split(array_body, rf",(?=\Q{WRITTEN_START}\E)")
        ).otherwise(F.array(array_body))

    return evaluate_once(records, split)


def in_written_order(text: Column) -> Column:
    """Reorder record members in compact JSON from sorted key order to the schema order written by a sync."""
    return _reorder_members(
        text,
        sorted(RECORD_MEMBERS),
        _SORTED_POINT_TEMPLATE,
        list(RECORD_MEMBERS),
        _WRITTEN_POINT_TEMPLATE,
    )


def sort_record_members(text: Column) -> Column:
    """Sort record members by key. This is the inverse of ``in_written_order``."""
    return _reorder_members(
        text,
        list(RECORD_MEMBERS),
        _WRITTEN_POINT_TEMPLATE,
        sorted(RECORD_MEMBERS),
        _SORTED_POINT_TEMPLATE,
    )


def _reorder_members(
    text: Column,
    names: list[str],
    point_template: tuple[str, str],
    new_names: list[str],
    new_point_template: tuple[str, str],
) -> Column:
    pattern = _record_pattern(
        names,
        {
            name: f"({value})"
            for name, value in _value_patterns(
                _VALID_SCALAR_PATTERN, new_point_template
            ).items()
        },
    )
    replacement = ",".join(f'"{name}":${names.index(name) + 1}' for name in new_names)
    points_reordered = F.regexp_replace(
        text,
        _point_pattern(point_template, f"({_array_pattern(_VALID_SCALAR_PATTERN)})"),
        "$1".join(new_point_template),
    )
    return F.regexp_replace(points_reordered, pattern, f"{{{replacement}}}")


def _value_patterns(scalar: str, point_template: tuple[str, str]) -> dict[str, str]:
    nested_patterns = {
        "versions": _array_pattern(scalar),
        "geojson": f"(?:{_point_pattern(point_template, _array_pattern(scalar))}|null)",
    }
    return dict.fromkeys(RECORD_MEMBERS, scalar) | nested_patterns


def _record_pattern(names: Iterable[str], value_patterns: Mapping[str, str]) -> str:
    return (
        r"\{" + ",".join(f'"{name}":{value_patterns[name]}' for name in names) + r"\}"
    )


def _point_pattern(point_template: tuple[str, str], coordinates: str) -> str:
    return rf"\Q{point_template[0]}\E{coordinates}\Q{point_template[1]}\E"


def _non_empty_array_pattern(element: str) -> str:
    return rf"\[{element}(?:,{element})*+\]"


def _array_pattern(element: str) -> str:
    return rf"\[(?:{element}(?:,{element})*+)?\]"
