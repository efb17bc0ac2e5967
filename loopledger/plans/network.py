"""Jobs that analyse the road network covered by the detectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loopledger.operators import corridors, proximity
from loopledger.sources.tables import SourceTables, read_table


def lane_miles_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monitored miles and lane-miles by district, freeway and direction, with subtotals."""
    return corridors.lane_miles(SourceTables.read(spark, data_dir))


def corridor_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active mainline detectors with their travel order and upstream and downstream neighbours."""
    return corridors.neighbors(SourceTables.read(spark, data_dir))


def corridor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the covered intervals for each freeway and direction, and the coverage gaps between them."""
    return corridors.coverage(SourceTables.read(spark, data_dir))


def ramp_to_mainline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each active ramp detector to the nearest active mainline detector on the same freeway and direction."""
    return corridors.nearest_mainlines(SourceTables.read(spark, data_dir))


def detector_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detectors grouped into physical sites: chains of positions at most 100 m apart."""
    return proximity.detector_sites(read_table(spark, data_dir, "detectors"))
