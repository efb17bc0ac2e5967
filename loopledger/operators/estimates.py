"""Approximate aggregations using mergeable sketches of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopledger.operators.service import district_members
from loopledger.operators.skew import salted_join
from loopledger.operators.stacking import with_placeholder_row

# 2^14 registers give a standard error of 0.8 %.
SKETCH_REGISTER_BITS = 14

PERCENTS = (1, 25, 50, 75, 99)
# The rank error is at most 1 / accuracy, or 0.05 percentage points.
QUANTILE_ACCURACY = 2000

HEAVY_HITTER_FIELDS = ("id", "freeway_id", "version")
# This many counters keep the count error under 0.1 % of the rows. The 0.75 % reporting threshold
# therefore includes every value with a frequency above 1 % and excludes every value below 0.5 %.
MAX_TRACKED_VALUES = 4000
HEAVY_HITTER_MIN_SHARE = 0.0075


def detector_sketches(versions: DataFrame, districts: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of the listed ids per district and year."""
    return (
        versions.select("id", F.year("version").alias("year"))
        .distinct()
        .join(district_members(districts), "id")
        .groupBy("district", "year")
        .agg(F.hll_sketch_agg("id", SKETCH_REGISTER_BITS).alias("sketch"))
    )


def detector_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ids per district and year from the sketches, with ``all`` rollups for both dimensions."""
    expanded = sketches
    for key in ("district", "year"):
        expanded = expanded.withColumn(
            key, F.explode(F.array(F.col(key).cast("string"), F.lit("all")))
        )
    return (
        with_placeholder_row(expanded, district="all", year="all")
        .groupBy("district", "year")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("detectors"))
    )


def length_quantiles(versions: DataFrame, types: DataFrame) -> DataFrame:
    """Compute approximate percentiles of the positive segment lengths, per detector type and year."""
    detector_types = types.withColumnRenamed("vds_id", "id").dropna().distinct()
    # The sketch stores doubles, so scale to integer thousandths, which they represent exactly.
    thousandths = (F.col("segment_length") * 1000).cast("bigint")
    quantiles = [percent / 100 for percent in PERCENTS]
    return (
        salted_join(
            versions.filter("segment_length > 0"),
            detector_types,
            "id",
            ["version", "segment_length"],
        )
        .groupBy("type_id", F.year("version").alias("year"))
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx(thousandths, quantiles, QUANTILE_ACCURACY).alias(
                "cuts"
            ),
        )
        .select(
            "*",
            F.explode(F.map_from_arrays(F.lit(list(PERCENTS)), "cuts")).alias(
                "percent", "cut"
            ),
        )
        .withColumn(
            "segment_length",
            (F.col("cut").cast("decimal(9,0)") / 1000).cast("decimal(9,3)"),
        )
        .select("type_id", "year", "percent", "n", "segment_length")
    )


def heavy_hitters(feed: DataFrame) -> DataFrame:
    """Find the ids, freeways and releases that account for about 1 % or more of the feed, in a single pass."""
    top_k = int(1 / HEAVY_HITTER_MIN_SHARE) * 2
    summaries = feed.agg(
        F.count("*").alias("rows"),
        *[
            F.call_function(
                "approx_top_k",
                F.col(name).cast("string"),
                F.lit(top_k),
                F.lit(MAX_TRACKED_VALUES),
            ).alias(name)
            for name in HEAVY_HITTER_FIELDS
        ],
    )
    return (
        summaries.unpivot("rows", list(HEAVY_HITTER_FIELDS), "field", "frequent")
        .select("rows", "field", F.inline("frequent").alias("value", "estimated_rows"))
        .filter(
            F.col("value").isNotNull()
            & (F.col("estimated_rows") >= F.col("rows") * HEAVY_HITTER_MIN_SHARE)
        )
        .drop("rows")
    )
