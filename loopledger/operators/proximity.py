"""Exact great-circle distance searches that avoid all-pairs comparisons in dense areas.

Identical positions are deduplicated into one *place*. Places are indexed in a 3D grid of cubic *boxes*,
each with its bounds and one representative place. Most candidates are accepted or pruned at the box
level. For the rest, sparse boxes are expanded and their places compared directly, while dense boxes
are subdivided to a quarter of the side length and evaluated again.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loopledger.functions.common import coalesce_zero
from loopledger.functions.geo import (
    EARTH_RADIUS_M,
    haversine_distance_m,
    to_cartesian,
    is_valid_position,
    round_metres,
)
from loopledger.operators.graph import connected_components
from loopledger.operators.skew import with_group_totals
from loopledger.operators.stacking import union_by_name
from loopledger.workspace import materialize

SITE_METRES = 100
LINK_METRES = 1000
# Boxes with at most this many places are searched by brute force instead of being subdivided.
SPARSE_BOX_THRESHOLD = 64

_AXES = ("u", "v", "w")
_SPLITS_PER_AXIS = 4
# Safety margin for bounding-box distance checks, well above any floating-point error.
_MARGIN_M = 0.001


def select_valid_positions(detectors: DataFrame) -> DataFrame:
    """Return ``id``, ``x`` and ``y`` for detectors whose own coordinates are valid."""
    positions = detectors.select(
        "id",
        F.col("longitude").cast("double").alias("x"),
        F.col("latitude").cast("double").alias("y"),
    )
    return positions.filter(is_valid_position(F.col("x"), F.col("y")))


def detector_sites(
    detectors: DataFrame,
    radius_m: float = SITE_METRES,
    thin_box: int = SPARSE_BOX_THRESHOLD,
) -> DataFrame:
    """Cluster detectors by single linkage within ``radius_m``; ``site_id`` is the cluster's lowest detector id."""
    # At this box size, all places in a box are within the radius of each other, so a box never spans two sites.
    box_size = 0.99 * radius_m / math.sqrt(3)
    positions = select_valid_positions(detectors)
    places = _aggregate_positions(positions)
    cells = materialize(_build_bounding_boxes(places, box_size))
    components = connected_components(
        _find_cell_edges(cells, places, box_size, radius_m, thin_box)
    )
    labelled_cells = cells.join(components, "id", "left").select(
        "box", "weight", F.coalesce("component", "id").alias("site_id")
    )
    sites = with_group_totals(
        materialize(labelled_cells), ["site_id"], ["box"], site_size=F.sum("weight")
    )
    site_assignments = positions.select("id", _box_key(box_size).alias("box")).join(
        sites, "box"
    )
    return detectors.join(site_assignments, "id", "left").select(
        "id",
        F.coalesce("site_id", "id").alias("site_id"),
        F.coalesce("site_size", F.lit(1)).alias("site_size"),
    )


def suggest_point_links(
    detectors: DataFrame,
    links: DataFrame,
    points: DataFrame,
    radius_m: int = LINK_METRES,
    thin_box: int = SPARSE_BOX_THRESHOLD,
) -> DataFrame:
    """Find the nearest point within ``radius_m`` for detectors with valid coordinates but no link to a valid point.

    Distances are rounded to whole ``meters`` and ties are broken by lowest ``gid``. ``candidates`` counts
    all valid points within the radius.
    """
    valid_points = points.filter(is_valid_position(F.col("x"), F.col("y")))
    linked_ids = (
        links.join(valid_points, "gid", "left_semi")
        .select(F.col("vds_id").alias("id"))
        .distinct()
    )
    unlinked = materialize(
        select_valid_positions(detectors).join(linked_ids, "id", "left_anti")
    )
    matches = _search_within_radius(
        unlinked.select("x", "y").distinct(),
        _aggregate_positions(valid_points.withColumnRenamed("gid", "id")),
        radius_m,
        thin_box,
    )
    # Hash-aggregate the numeric columns first to reduce the input to the sort aggregate that structs require.
    suggestions = (
        matches.groupBy("x", "y", "meters")
        .agg(F.min("gid").alias("gid"), F.sum("weight").alias("weight"))
        .groupBy("x", "y")
        .agg(
            F.min(F.struct("meters", "gid")).alias("nearest"),
            F.sum("weight").alias("candidates"),
        )
    )
    return unlinked.join(materialize(suggestions), ["x", "y"], "left").select(
        "id",
        "nearest.gid",
        "nearest.meters",
        coalesce_zero("candidates").alias("candidates"),
    )


def _find_cell_edges(
    cells: DataFrame, places: DataFrame, box_size: float, radius_m: float, thin_box: int
) -> DataFrame:
    """Return edges between cell ids ``a`` and ``b`` where a place in one is within ``radius_m`` of one in the other."""
    left, right = F.col("one"), F.col("other")
    is_within_radius = _metres_between(left, right) <= radius_m
    neighborhoods = cells.select(
        F.struct("*").alias("one"),
        F.explode(_neighbor_parent_keys(F.col("box"))).alias("parent"),
    )
    pairs = (
        neighborhoods.join(
            cells.select("parent", F.struct("*").alias("other")), "parent"
        )
        .select(left["id"].alias("a"), right["id"].alias("b"), left, right)
        .filter("a < b")
    )
    edges = []
    while True:
        is_sparse = (left["places"] * right["places"] <= thin_box**2) | F.lit(
            box_size < _MARGIN_M
        )
        classified = materialize(
            pairs.filter(
                _min_box_distance_m(left, right) <= radius_m + _MARGIN_M
            ).select(
                "a",
                "b",
                left["box"].alias("box_one"),
                right["box"].alias("box_other"),
                is_within_radius.alias("near"),
                is_sparse.alias("thin"),
            )
        )
        connected = classified.filter("near").select("a", "b").distinct()
        unresolved = classified.join(connected, ["a", "b"], "left_anti")
        place_pairs = _expand_box_pairs(
            unresolved.filter("thin"), places.withColumn("parent", _box_key(box_size))
        )
        edges += [connected, place_pairs.filter(is_within_radius).select("a", "b")]
        dense_pairs = unresolved.filter("not thin")
        if dense_pairs.isEmpty():
            return union_by_name(edges)
        box_size /= _SPLITS_PER_AXIS
        pairs = _expand_box_pairs(dense_pairs, _build_bounding_boxes(places, box_size))


def _expand_box_pairs(pairs: DataFrame, children: DataFrame) -> DataFrame:
    """Expand each pair of boxes into all pairs of their children (places or smaller boxes)."""
    for side in ("one", "other"):
        keyed_children = children.select(
            F.col("parent").alias(f"box_{side}"), F.struct("*").alias(side)
        )
        pairs = pairs.join(keyed_children, f"box_{side}")
    return pairs.select("a", "b", "one", "other")


def _search_within_radius(
    query_points: DataFrame, places: DataFrame, radius_m: int, thin_box: int
) -> DataFrame:
    """Return weighted matches within ``radius_m`` of each query point, including the nearest place.

    Weights sum to the number of points in range. A box entirely in range is returned as its representative
    place, with the weight of the whole box. It is expanded only if it may contain the nearest place; its
    children are then flagged as ``counted`` and given zero weight to avoid double counting.
    """
    cutoff_m = radius_m + 0.5
    box_size = (cutoff_m + _MARGIN_M) / 2
    query, target = F.col("spot"), F.col("target")
    corner = F.struct(
        *[coord.alias(axis) for axis, coord in _cartesian_coordinates().items()]
    )
    frontier = query_points.select(
        F.struct("x", "y", corner.alias("low"), corner.alias("high")).alias("spot"),
        F.explode(_neighbor_parent_keys(_box_key(box_size))).alias("parent"),
        F.lit(False).alias("counted"),
    )
    nearest_upper_bound = F.min(_metres_between(query, target)).over(
        Window.partitionBy("spot.x", "spot.y")
    )
    flag_columns = {
        "inside": _max_box_distance_m(query, target) < cutoff_m - _MARGIN_M,
        # Distances that differ by up to a metre can tie after rounding.
        "may_be_nearest": _min_box_distance_m(query, target)
        <= nearest_upper_bound + 1 + _MARGIN_M,
    }
    match_columns = [
        "spot.x",
        "spot.y",
        round_metres(_metres_between(query, target)).alias("meters"),
        target["id"].alias("gid"),
        F.when(F.col("counted"), 0).otherwise(target["weight"]).alias("weight"),
    ]
    matches = []
    while True:
        boxes = _build_bounding_boxes(places, box_size).select(
            "parent", F.struct("*").alias("target")
        )
        candidates = frontier.join(boxes, "parent").filter(
            _min_box_distance_m(query, target) <= cutoff_m + _MARGIN_M
        )
        classified = materialize(candidates.withColumns(flag_columns))
        is_sparse = (target["places"] <= thin_box) | F.lit(box_size < _MARGIN_M)
        unresolved = classified.filter("may_be_nearest or not inside").select(
            query,
            target["box"].alias("parent"),
            F.col("inside").alias("counted"),
            is_sparse.alias("thin"),
        )
        children = places.select(
            _box_key(box_size).alias("parent"), F.struct("*").alias("target")
        )
        matches += [
            classified.filter("inside").select(*match_columns),
            unresolved.filter("thin").join(children, "parent").select(*match_columns),
        ]
        frontier = unresolved.filter("not thin").drop("thin")
        if frontier.isEmpty():
            return union_by_name(matches).filter(F.col("meters") <= radius_m)
        box_size /= _SPLITS_PER_AXIS


def _aggregate_positions(positions: DataFrame) -> DataFrame:
    """Deduplicate positions, keeping the lowest ``id`` and the row count as ``weight``."""
    return materialize(
        positions.groupBy("x", "y").agg(
            F.min("id").alias("id"), F.count("*").alias("weight")
        )
    )


def _build_bounding_boxes(places: DataFrame, box_size: float) -> DataFrame:
    """Return non-empty grid boxes with ``low`` and ``high`` bounds and the lowest-id place as representative."""
    indexed_places = places.withColumns(
        {"box": _box_key(box_size), **_cartesian_coordinates()}
    )
    boxes = indexed_places.groupBy("box").agg(
        F.min("id").alias("id"),
        F.min_by("x", "id").alias("x"),
        F.min_by("y", "id").alias("y"),
        F.count("*").alias("places"),
        F.sum("weight").alias("weight"),
        F.struct(*[F.min(axis).alias(axis) for axis in _AXES]).alias("low"),
        F.struct(*[F.max(axis).alias(axis) for axis in _AXES]).alias("high"),
    )
    parent_key = F.struct(
        *[F.floor(F.col("box")[axis] / _SPLITS_PER_AXIS).alias(axis) for axis in _AXES]
    )
    return boxes.withColumn("parent", parent_key)


def _cartesian_coordinates() -> dict[str, Column]:
    return dict(zip(_AXES, to_cartesian(F.col("x"), F.col("y")), strict=True))


def _box_key(box_size: float) -> Column:
    return F.struct(
        *[
            F.floor(coord / box_size).alias(axis)
            for axis, coord in _cartesian_coordinates().items()
        ]
    )


def _neighbor_parent_keys(box: Column) -> Column:
    """Return the keys of the eight parent boxes that cover every box within two grid steps of ``box``."""
    min_index = {axis: F.floor((box[axis] - 2) / _SPLITS_PER_AXIS) for axis in _AXES}
    axis_indices = [
        (min_index[axis].alias(axis), (min_index[axis] + 1).alias(axis))
        for axis in _AXES
    ]
    return F.array(
        *[F.struct(*parent_key) for parent_key in itertools.product(*axis_indices)]
    )


def _metres_between(left: Column, right: Column) -> Column:
    return haversine_distance_m(left["x"], left["y"], right["x"], right["y"])


def _min_box_distance_m(left: Column, right: Column) -> Column:
    """Return a lower bound on the distance between any place in ``left`` and any place in ``right``."""
    return _chord_to_arc_length(
        F.greatest(
            left["low"][axis] - right["high"][axis],
            right["low"][axis] - left["high"][axis],
            F.lit(0.0),
        )
        for axis in _AXES
    )


def _max_box_distance_m(left: Column, right: Column) -> Column:
    """Return an upper bound on the distance between any place in ``left`` and any place in ``right``."""
    return _chord_to_arc_length(
        F.greatest(
            left["high"][axis] - right["low"][axis],
            right["high"][axis] - left["low"][axis],
        )
        for axis in _AXES
    )


def _chord_to_arc_length(offsets: Iterable[Column]) -> Column:
    """Convert a chord, given as per-axis offsets, to a great-circle distance."""
    chord = F.sqrt(sum(offset * offset for offset in offsets))
    return (
        2 * EARTH_RADIUS_M * F.asin(F.least(chord / (2 * EARTH_RADIUS_M), F.lit(1.0)))
    )
