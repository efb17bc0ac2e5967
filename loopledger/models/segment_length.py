"""Impute mainline segment lengths from the spacing of detectors along the road.

A segment extends about halfway to the next station on either side, unless there is a coverage gap.
A random forest learns this from neighbour distances. Segment lengths are never used as features.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loopledger.functions.common import ascii_upper
from loopledger.functions.postmiles import MAX_SEGMENT_MILES, to_exact_postmile
from loopledger.models.training import report, split_by_id, train
from loopledger.operators.corridors import CORRIDOR, MAINLINE
from loopledger.sources.tables import SourceTables
from loopledger.workspace import materialize

# Fallback prediction when there is no training data.
TYPICAL_SEGMENT_MILES = 0.5

# Distances in hundredths of a mile: the neighbour search radius, the maximum gap between mainline
# detectors of one station, and the maximum distance from a station to its ramps.
_MAX_GAP = 300
_SAME_STATION_GAP = 2
_SAME_INTERCHANGE_GAP = 12
# The target is log(length) in whole thousandths. The mean in log space approximates the median length,
# and integer values make sums independent of row order.
_LOG_SCALE = 1000


def impute_lengths(source: SourceTables, output_dir: str) -> DataFrame:
    """Return each mainline detector's ``actual`` and ``predicted`` length.

    The model and its metrics are written to ``output_dir``.
    """
    length = F.col("segment_length")
    actual_lengths = (
        source.detector_versions.filter((length > 0) & (length <= MAX_SEGMENT_MILES))
        .groupBy("id")
        .agg(F.max(F.struct("version", length))["segment_length"].alias("actual"))
    )
    examples = materialize(
        _build_spacing_features(source).join(actual_lengths, "id", "left")
    ).withColumns(
        {
            "split": split_by_id(F.col("actual")),
            "features": array_to_vector("spacing"),
            "label": F.rint(F.log("actual") * _LOG_SCALE),
        }
    )
    regressor = RandomForestRegressor(
        numTrees=12,
        maxDepth=7,
        minInstancesPerNode=5,
        featureSubsetStrategy="0.5",
        bootstrap=False,
        seed=1,
    )
    model = train(regressor, examples, ["id"], output_dir)
    if model is None:
        scored = examples.withColumn("predicted", F.lit(TYPICAL_SEGMENT_MILES))
    else:
        scored = model.transform(examples).withColumn(
            "predicted", F.exp(F.col("prediction") / _LOG_SCALE)
        )
    predictions = materialize(scored.select("id", "actual", "split", "predicted"))
    report(evaluate_predictions(predictions), output_dir)
    return predictions


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Compute the test-set mean absolute error of the model and of a baseline that predicts the training median."""
    # An exact median is cheap here: it uses per-value counts, and there are at most 10,000 distinct lengths.
    median = predictions.filter("split = 'train'").agg(F.median("actual")).scalar()
    return (
        predictions.filter("split = 'test'")
        .withColumn("median", median)
        .agg(
            F.count("*").alias("test_rows"),
            F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("error"),
            F.avg(F.abs(F.col("median") - F.col("actual"))).alias("baseline_error"),
        )
    )


def _build_spacing_features(source: SourceTables) -> DataFrame:
    """Compute each mainline detector's gaps to the nearest mainlines, detectors and same-direction mainlines."""
    mainlines = source.detector_types.filter(F.col("type_id") == MAINLINE).select(
        F.col("vds_id").alias("id"), F.lit(True).alias("is_mainline")
    )
    corridors = (
        source.detector_freeways.dropna(subset="freeway_id")
        .groupBy(F.col("vds_id").alias("id"))
        .agg(
            F.min(
                F.struct(
                    "freeway_id",
                    ascii_upper(F.trim("freeway_dir")).alias("freeway_dir"),
                )
            ).alias("road")
        )
    )
    stations = materialize(
        source.detectors.join(mainlines.distinct(), "id", "left")
        .join(corridors, "id", "left")
        .withColumn("mark", (to_exact_postmile(F.col("abs_pm")) * 100).cast("bigint"))
        .select(
            "id",
            "is_mainline",
            "road.*",
            "mark",
            F.floor(F.col("mark") / _MAX_GAP).alias("piece"),
        )
    )
    # Search each postmile bucket with its two adjacent buckets: at most 900 distinct postmiles per direction.
    bucket, postmile = F.col("piece"), F.col("mark")
    bucketed_postmiles = (
        stations.dropna(subset=[*CORRIDOR, "mark"])
        .groupBy(*CORRIDOR, "mark", "piece")
        .agg(F.max(F.when(F.col("is_mainline"), postmile)).alias("mainline_mark"))
        .withColumn("around", F.explode(F.array(bucket - 1, bucket, bucket + 1)))
    )
    freeway_keys = ["freeway_id", "around"]
    corridor_keys = ["freeway_id", "around", "freeway_dir"]
    gaps = [
        *_neighbour_gap_columns("mainline_mark", freeway_keys, _SAME_STATION_GAP),
        *_neighbour_gap_columns("mark", freeway_keys, _SAME_INTERCHANGE_GAP),
        *_neighbour_gap_columns("mainline_mark", corridor_keys, _SAME_STATION_GAP),
    ]
    spacing_features = bucketed_postmiles.withColumn("spacing", F.array(*gaps)).filter(
        "around = piece"
    )
    default_spacing = F.lit([_MAX_GAP, _MAX_GAP, 2 * _MAX_GAP] * 3)
    return (
        stations.filter("is_mainline")
        .join(spacing_features, [*CORRIDOR, "mark"], "left")
        .select(
            "id",
            F.coalesce("spacing", default_spacing)
            .cast("array<double>")
            .alias("spacing"),
        )
    )


def _neighbour_gap_columns(
    neighbour_column: str, partition_keys: list[str], exclusion_radius: int
) -> list[Column]:
    """Return the min, max and sum of the gaps to the nearest neighbour beyond ``exclusion_radius`` on each side."""

    def nearest_gap(order: Column) -> Column:
        window = (
            Window.partitionBy(*partition_keys)
            .orderBy(order)
            .rangeBetween(Window.unboundedPreceding, -exclusion_radius - 1)
        )
        return F.least(
            F.abs(
                F.last(neighbour_column, ignorenulls=True).over(window) - F.col("mark")
            ),
            F.lit(_MAX_GAP),
        )

    prev_gap = nearest_gap(F.asc("mark"))
    next_gap = nearest_gap(F.desc("mark"))
    return [
        F.least(prev_gap, next_gap),
        F.greatest(prev_gap, next_gap),
        prev_gap + next_gap,
    ]
