"""Geospatial expressions for GeoJSON and great-circle distances. ``x`` is longitude and ``y`` is latitude."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loopledger.functions import json_values as J
from loopledger.functions.common import evaluate_once, is_finite

# Coordinate reference system and number of decimal places for GeoJSON points.
CRS_NAME = "EPSG:4326"
COORDINATE_DECIMALS = 12

EARTH_RADIUS_M = 6_371_000.0


def normalize_coordinates(x: Column, y: Column) -> dict[str, Column]:
    """Return ``x`` and ``y`` columns rounded for GeoJSON output. Both are null unless both are finite."""
    both_finite = is_finite(x) & is_finite(y)
    return {
        "x": F.when(both_finite, F.round(x, COORDINATE_DECIMALS)),
        "y": F.when(both_finite, F.round(y, COORDINATE_DECIMALS)),
    }


def geojson_point(x: Column, y: Column) -> Column:
    """Build a GeoJSON Point struct. Return null if either coordinate is null."""
    crs = F.struct(
        F.lit("name").alias("type"),
        F.struct(F.lit(CRS_NAME).alias("name")).alias("properties"),
    )
    point = F.struct(
        F.lit("Point").alias("type"),
        crs.alias("crs"),
        F.array(x, y).alias("coordinates"),
    )
    return F.when(x.isNotNull() & y.isNotNull(), point)


def parse_geojson(text: Column) -> Column:
    """Parse a GeoJSON string into a struct of ``geo_type``, ``crs_name``, ``x``, ``y`` and ``bad_geojson``.

    ``bad_geojson`` flags non-null input that is neither a JSON object nor JSON null.
    """
    return evaluate_once(
        J.parse(text),
        lambda value: F.struct(
            J.as_string(J.at(value, "$.type")).alias("geo_type"),
            J.as_string(J.at(value, "$.crs.properties.name")).alias("crs_name"),
            J.as_number(J.at(value, "$.coordinates[0]")).alias("x"),
            J.as_number(J.at(value, "$.coordinates[1]")).alias("y"),
            (
                text.isNotNull()
                & value.try_cast(J.OBJECT_TYPE).isNull()
                & ~F.is_variant_null(value)
            ).alias("bad_geojson"),
        ),
    )


def is_valid_position(x: Column, y: Column) -> Column:
    """Check that coordinates are in range and are not the (0, 0) placeholder. Never null."""
    return F.coalesce(
        x.between(-180, 180) & y.between(-90, 90) & ((x != 0) | (y != 0)), F.lit(False)
    )


def haversine_distance_m(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""
    sin_half_dlat = F.sin(F.radians(y2 - y1) / 2)
    sin_half_dlon = F.sin(F.radians(x2 - x1) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(y1)) * F.cos(F.radians(y2)) * sin_half_dlon * sin_half_dlon
    )
    return (
        2
        * EARTH_RADIUS_M
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def round_metres(metres: Column) -> Column:
    """Round a distance half up to the nearest metre."""
    return F.floor(metres + 0.5)


def to_cartesian(x: Column, y: Column) -> tuple[Column, Column, Column]:
    """Convert to Earth-centred Cartesian coordinates in metres, avoiding edge cases at the poles and antimeridian."""
    axis_distance = EARTH_RADIUS_M * F.cos(F.radians(y))
    return (
        axis_distance * F.cos(F.radians(x)),
        axis_distance * F.sin(F.radians(x)),
        EARTH_RADIUS_M * F.sin(F.radians(y)),
    )
