"""Rank detectors with anomalous metadata for manual review.

Each signal is a deviation normalised by its tolerance, so a value above 1 flags the detector for
review. Baselines are medians, which are robust to the outliers being detected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopledger.functions.common import ascii_upper
from loopledger.functions.geo import haversine_distance_m, is_valid_position
from loopledger.functions.postmiles import (
    MAX_SEGMENT_MILES,
    to_exact_postmile,
    parse_postmile_label,
)
from loopledger.operators.corridors import MAINLINE
from loopledger.operators.lineage import lowest_values
from loopledger.operators.releases import deduplicate_releases
from loopledger.operators.skew import OrderedGroups, RunningAggregate, with_group_totals
from loopledger.sources.tables import SourceTables
from loopledger.workspace import materialize

MAX_LANES = 12
NEIGHBOURHOOD_MILES = 2
MIN_NEIGHBOURS = 3
METRES_PER_MILE = 1609.344

# Maximum deviations allowed before a value is flagged.
LANE_CHANGE_TOLERANCE = 1.5
LANE_SPREAD_TOLERANCE = 3
LENGTH_CHANGE_TOLERANCE_FACTOR = 2.0
LENGTH_SPREAD_TOLERANCE_FACTOR = 5.0
POINT_TOLERANCE_METRES = 500

# Fixed signal strengths for an invalid current value and for a less severe issue.
INVALID_SCORE = 8.0
SUSPICIOUS_SCORE = 2.0


def score_anomalies(source: SourceTables) -> DataFrame:
    """Return each detector's anomaly ``score``, ``reasons`` (strongest first) and 1-based ``rank``.

    The score sums the log-scaled signals above 1, so several moderate anomalies outweigh one extreme value.
    """
    signals = [
        F.struct(value.alias("strength"), F.lit(name).alias("name"))
        for name, value in _build_anomaly_signals().items()
    ]
    reasons = F.sort_array(
        F.filter(F.array(*signals), lambda signal: signal["strength"] > 1), asc=False
    )
    total_score = F.aggregate(
        "reasons", F.lit(0.0), lambda acc, reason: acc + F.log2(1 + reason["strength"])
    )
    scored = materialize(
        _add_neighbour_medians(_build_profiles(source))
        .withColumn("reasons", reasons)
        .withColumn("score", F.round(total_score, 4))
        .select(
            "id",
            F.col("district_id").alias("district"),
            "score",
            F.col("reasons.name").alias("reasons"),
        )
    )
    ranking = OrderedGroups(["everyone"], ["worst_first", "id"])
    blocks = ranking.split(
        scored.withColumns({"everyone": F.lit(True), "worst_first": -F.col("score")})
    )
    return ranking.scan(
        blocks, before={"worse": RunningAggregate.total(F.lit(1))}
    ).select((F.col("worse") + 1).alias("rank"), *scored.columns)


def _aggregate_detector_history(versions: DataFrame) -> DataFrame:
    """Return each detector's latest and median lane count and length, and its first release with an invalid value."""
    lanes = F.col("configuration.lanes")
    length = F.col("configuration.segment_length").cast("double")
    is_invalid = ~_is_valid_lane_count(lanes) | ~_is_valid_length(length)
    return (
        deduplicate_releases(versions)
        .groupBy("id")
        .agg(
            F.max("version").alias("latest"),
            F.max_by(lanes, "version").cast("double").alias("lanes"),
            F.max_by(length, "version").alias("length"),
            F.median(F.when(_is_valid_lane_count(lanes), lanes)).alias("usual_lanes"),
            F.median(F.when(_is_valid_length(length), length)).alias("usual_length"),
            F.min(F.when(is_invalid, F.col("version"))).alias("first_impossible"),
        )
    )


def _build_profiles(source: SourceTables) -> DataFrame:
    """Build one row per detector with its history aggregates, lookup values, coordinates and linked map point."""
    profiles = source.detectors.drop("name").join(
        _aggregate_detector_history(source.detector_versions), "id", "left"
    )
    for lookup in (
        source.detector_types,
        source.detector_districts,
        source.detector_freeways,
        source.point_links,
    ):
        profiles = profiles.join(lowest_values(lookup), "id", "left")
    points = source.geo_points.filter(is_valid_position(F.col("x"), F.col("y"))).toDF(
        "gid", "point_x", "point_y"
    )
    has_position = is_valid_position(F.col("longitude"), F.col("latitude"))
    location_columns = {
        "x": F.when(has_position, F.col("longitude").cast("double")),
        "y": F.when(has_position, F.col("latitude").cast("double")),
        "piece": F.floor(to_exact_postmile(F.col("abs_pm")) / NEIGHBOURHOOD_MILES),
    }
    return materialize(
        profiles.join(points, "gid", "left").withColumns(location_columns)
    )


def _add_neighbour_medians(profiles: DataFrame) -> DataFrame:
    """Add medians per freeway and postmile bucket, or null where there are fewer than ``MIN_NEIGHBOURS`` values.

    Lane count and length medians are computed separately for mainline and non-mainline detectors.
    """

    def median(value: Column) -> Column:
        return F.when(F.count(value) >= MIN_NEIGHBOURS, F.percentile_approx(value, 0.5))

    is_mainline = ascii_upper(F.trim("type_id")) == MAINLINE
    medians = {f"nearby_{axis}": median(F.col(axis)) for axis in ("x", "y")}
    peer_medians = {}
    for name in ("lanes", "length"):
        medians[f"mainline_{name}"] = median(F.when(is_mainline, F.col(name)))
        medians[f"other_{name}"] = median(F.when(~is_mainline, F.col(name)))
        mainline_median = F.col(f"mainline_{name}")
        other_median = F.col(f"other_{name}")
        peer_medians[f"nearby_{name}"] = F.when(is_mainline, mainline_median).when(
            ~is_mainline, other_median
        )
    return with_group_totals(
        profiles, ["freeway_id", "piece"], ["id"], **medians
    ).withColumns(peer_medians)


def _build_anomaly_signals() -> dict[str, Column]:
    lanes, length, x, y = (F.col(name) for name in ("lanes", "length", "x", "y"))

    def lane_deviation(baseline_column: str, tolerance: float) -> Column:
        return F.when(
            _is_valid_lane_count(lanes),
            F.abs(lanes - F.col(baseline_column)) / tolerance,
        )

    def length_deviation(baseline_column: str, tolerance_factor: float) -> Column:
        ratio = F.try_divide(length, F.col(baseline_column))
        return F.when(_is_valid_length(length), F.abs(F.log(tolerance_factor, ratio)))

    neighbour_distance = haversine_distance_m(
        x, y, F.col("nearby_x"), F.col("nearby_y")
    )
    return {
        "impossible_lanes": F.when(~_is_valid_lane_count(lanes), INVALID_SCORE),
        "impossible_length": F.when(~_is_valid_length(length), INVALID_SCORE),
        "impossible_position": F.when(
            F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & x.isNull(),
            INVALID_SCORE,
        ),
        "impossible_postmile": F.when(
            (F.col("abs_pm") < 0)
            | (F.col("abs_pm").isNotNull() & F.col("piece").isNull()),
            INVALID_SCORE,
        ),
        "impossible_earlier_release": F.when(
            F.col("first_impossible") < F.col("latest"), SUSPICIOUS_SCORE
        ),
        "unreadable_postmile_label": F.when(
            F.col("cal_pm").isNotNull()
            & parse_postmile_label(F.col("cal_pm")).isNull(),
            SUSPICIOUS_SCORE,
        ),
        "lanes_unlike_own_past": lane_deviation("usual_lanes", LANE_CHANGE_TOLERANCE),
        "length_unlike_own_past": length_deviation(
            "usual_length", LENGTH_CHANGE_TOLERANCE_FACTOR
        ),
        "lanes_unlike_neighbours": lane_deviation(
            "nearby_lanes", LANE_SPREAD_TOLERANCE
        ),
        "length_unlike_neighbours": length_deviation(
            "nearby_length", LENGTH_SPREAD_TOLERANCE_FACTOR
        ),
        "far_from_map_point": haversine_distance_m(
            x, y, F.col("point_x"), F.col("point_y")
        )
        / POINT_TOLERANCE_METRES,
        "position_unlike_postmile": neighbour_distance
        / (1.5 * NEIGHBOURHOOD_MILES * METRES_PER_MILE),
    }


def _is_valid_lane_count(lanes: Column) -> Column:
    return lanes.between(1, MAX_LANES)


def _is_valid_length(length: Column) -> Column:
    return (length > 0) & (length <= MAX_SEGMENT_MILES)
