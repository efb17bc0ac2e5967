"""Declared schemas for all input tables. Readers never rely on schema inference."""

from __future__ import annotations

from pyspark.sql.types import StructType

SCHEMAS = {
    "detectors": (
        "id bigint, name string, cal_pm string, abs_pm double, latitude decimal(9,6), longitude decimal(9,6)"
    ),
    "detector_versions": "id bigint, version date, lanes int, segment_length decimal(9,3)",
    "point_links": "vds_id bigint, gid bigint",
    "geo_points": "gid bigint, x double, y double",
    "detector_types": "vds_id bigint, type_id string",
    "detector_districts": "vds_id bigint, district_id bigint",
    "detector_freeways": "vds_id bigint, freeway_id bigint, freeway_dir string",
    "stored_docs": "doc_id string, rev string, doc string",
    "doc_puts": "put_id bigint, doc_id string, rev string, doc string, sent_at timestamp",
    "legacy_rows": (
        "id bigint, name string, cal_pm string, abs_pm double, latitude_4269 string, longitude_4269 string, "
        "lanes int, segment_length string, freeway bigint, direction string, vdstype string, "
        "district bigint, versions string, year int, geojson string"
    ),
    "release_feed": (
        "line_id bigint, id bigint, version date, name string, cal_pm string, abs_pm double, "
        "latitude decimal(9,6), longitude decimal(9,6), lanes int, segment_length decimal(9,3), "
        "freeway_id bigint, freeway_dir string, type_id string, district_id bigint, sent_at timestamp"
    ),
}


class SchemaMismatch(ValueError):
    """A table's columns or types do not match its declared schema."""


def column_types(table: str) -> dict[str, str]:
    """Return the declared type of each column of a table, in column order."""
    return _field_types(StructType.fromDDL(SCHEMAS[table]))


def check_schema(table: str, schema: StructType) -> None:
    """Raise SchemaMismatch unless ``schema`` has exactly the declared columns and types, in any order."""
    expected = column_types(table)
    actual = _field_types(schema)
    mismatches = [
        f"{name} is {actual.get(name, 'absent')} but should be {expected.get(name, 'absent')}"
        for name in expected | actual
        if expected.get(name) != actual.get(name)
    ]
    if mismatches:
        raise SchemaMismatch(f"{table}: {'; '.join(mismatches)}")


def _field_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}
