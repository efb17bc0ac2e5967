"""Parse archived history rows, which store release lists and geometry as strings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopledger.functions import json_values as J
from loopledger.functions.common import coalesce_zero
from loopledger.functions.dates import extract_date_strings
from loopledger.functions.geo import parse_geojson
from loopledger.operators.nesting import (
    repartition_by_document,
    nest_properties,
    nest_years,
    serialize_records,
)


def parse_rows(archive: DataFrame) -> DataFrame:
    """Parse each row's ``versions`` and geometry. ``skipped`` counts list items that contain no date."""
    item_count = coalesce_zero(F.array_size(F.split("versions", ",")))
    parsed = archive.withColumns(
        {
            "dates": extract_date_strings(F.col("versions")),
            "geometry": parse_geojson(F.col("geojson")),
        }
    )
    return parsed.select(
        "id",
        "year",
        "lanes",
        F.col("dates").alias("versions"),
        (item_count - F.array_size("dates")).alias("skipped"),
        "geometry.*",
    )


def split_by_year_validity(archive: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, invalid) by whether they have the four-digit year that documents require."""
    has_valid_year = F.coalesce(F.col("year").between(1000, 9999), F.lit(False))
    return archive.filter(has_valid_year), archive.filter(~has_valid_year)


def build_archive_updates(valid_rows: DataFrame) -> DataFrame:
    """Build one update per id, with one record for each archived row."""
    geojson = J.parse(
        F.col("geojson"),
        J.OBJECT_TYPE,
        F.concat(F.lit("geometry of "), F.col("id")),
        exact=True,
    )
    history = repartition_by_document(valid_rows).withColumns(
        {"versions": extract_date_strings(F.col("versions")), "geojson": geojson}
    )
    return nest_years(
        nest_properties(
            serialize_records(history).withColumn("record", J.restore(F.col("record")))
        )
    )
