"""Cluster detectors into compact maintenance zones using k-means on longitude and latitude."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from loopledger.models.training import fit_repeatably
from loopledger.operators.proximity import select_valid_positions
from loopledger.operators.skew import count_row_copies
from loopledger.sources.publishing import publish_table
from loopledger.workspace import materialize

DEFAULT_NUM_ZONES = 24
# The centres have converged once moving them to their zone means would cut the cost by at most this fraction.
CONVERGENCE_TOLERANCE = 0.01

Centre = tuple[float, float]


def maintenance_zones(
    detectors: DataFrame, output_dir: str, num_zones: int = DEFAULT_NUM_ZONES
) -> DataFrame:
    """Assign each detector with a valid position to its nearest centre, and publish the centres to ``output_dir``.

    No zone is empty. Fewer than ``num_zones`` zones are produced only if there are too few distinct positions.
    """
    positions = select_valid_positions(detectors)
    weighted_points = materialize(
        count_row_copies(positions.select("x", "y"), "weight")
    )
    centres = _refine_centres(
        weighted_points, _init_centres(weighted_points, num_zones), num_zones
    )
    assignments = _assign_nearest_centre(positions, centres).select(
        "id", "zone", "centre_x", "centre_y"
    )
    publish_table(
        count_row_copies(assignments.drop("id"), "detectors"), f"{output_dir}/centres"
    )
    return assignments


def _init_centres(weighted_points: DataFrame, num_zones: int) -> list[Centre]:
    vectors = weighted_points.withColumn("features", array_to_vector(F.array("x", "y")))
    model = fit_repeatably(
        KMeans(k=num_zones, weightCol="weight", maxIter=15, seed=1), vectors, ["x", "y"]
    )
    # Round off floating-point noise that depends on task completion order.
    return (
        [(round(float(x), 6), round(float(y), 6)) for x, y in model.clusterCenters()]
        if model
        else []
    )


def _refine_centres(
    weighted_points: DataFrame, centres: list[Centre], num_zones: int
) -> list[Centre]:
    """Run Lloyd iterations until convergence, reseeding empty clusters with the other clusters' farthest points."""
    while True:
        centres = sorted(set(centres))
        zone_stats = _collect_zone_stats(weighted_points, centres)
        means = [(zone.mean_x, zone.mean_y) for zone in zone_stats]
        farthest_points = sorted(
            (zone.farthest for zone in zone_stats if zone.farthest.cost > 0),
            reverse=True,
        )
        new_seeds = [
            (point.x, point.y)
            for point in farthest_points[: num_zones - len(zone_stats)]
        ]
        cost_reduction = sum(zone.weight * zone.shift for zone in zone_stats)
        if (
            len(zone_stats) == len(centres)
            and not new_seeds
            and cost_reduction
            <= CONVERGENCE_TOLERANCE * sum(zone.cost for zone in zone_stats)
        ):
            return centres
        centres = means + new_seeds


def _collect_zone_stats(weighted_points: DataFrame, centres: list[Centre]) -> list[Row]:
    """Collect each non-empty zone's weight, mean, squared centre-to-mean ``shift``, ``cost`` and farthest point."""
    weight = F.col("weight")
    # Decimal sums are exact, so the means do not depend on row order.
    mean_x, mean_y = (
        (F.sum(F.col(axis).cast("decimal(9,6)") * weight) / F.sum(weight)).cast(
            "double"
        )
        for axis in ("x", "y")
    )
    return (
        _assign_nearest_centre(weighted_points, centres)
        .groupBy("centre_x", "centre_y")
        .agg(
            F.sum(weight).alias("weight"),
            mean_x.alias("mean_x"),
            mean_y.alias("mean_y"),
            (
                (mean_x - F.col("centre_x")) ** 2 + (mean_y - F.col("centre_y")) ** 2
            ).alias("shift"),
            F.sum(weight * F.col("cost")).alias("cost"),
            F.max(F.struct("cost", "x", "y")).alias("farthest"),
        )
        .collect()
    )


def _assign_nearest_centre(positions: DataFrame, centres: list[Centre]) -> DataFrame:
    """Add the ``zone`` and coordinates of the nearest centre, and the squared distance to it as ``cost``."""
    xs, ys = (
        F.lit([centre[axis] for centre in centres]).cast("array<double>")
        for axis in (0, 1)
    )
    offsets = [(positions["x"] - x, positions["y"] - y) for x, y in centres]
    costs = F.array(*[dx * dx + dy * dy for dx, dy in offsets]).cast("array<double>")
    return (
        positions.withColumn("costs", costs)
        .withColumn("cost", F.array_min("costs"))
        .withColumn("zone", (F.array_position("costs", F.col("cost")) - 1).cast("int"))
        .withColumns({"centre_x": xs[F.col("zone")], "centre_y": ys[F.col("zone")]})
    )
