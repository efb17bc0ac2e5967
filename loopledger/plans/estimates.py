"""Jobs that use bounded-size sketches to approximate aggregates that are expensive to compute exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loopledger.operators import estimates
from loopledger.sources.publishing import publish_table
from loopledger.sources.tables import read_table
from loopledger.workspace import output_folder


def approx_detector_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a sketch of the ids per district and year, and estimate all totals from the written sketches."""
    sketches = estimates.detector_sketches(
        read_table(spark, data_dir, "detector_versions"),
        read_table(spark, data_dir, "detector_districts"),
    )
    return estimates.detector_counts(
        publish_table(sketches, output_folder(spark, out_dir, "sketches"))
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate segment length quantiles per detector type and year, for setting validation thresholds."""
    return estimates.length_quantiles(
        read_table(spark, data_dir, "detector_versions"),
        read_table(spark, data_dir, "detector_types"),
    )


def approx_feed_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent detectors, freeways and releases in the feed."""
    return estimates.heavy_hitters(read_table(spark, data_dir, "release_feed"))
