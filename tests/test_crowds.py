"""Compare operators that avoid cross joins and single-task groups with brute force on dense or skewed input."""

import itertools
import math
import random
import string
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from loopledger.functions.common import coalesce_zero
from loopledger.operators import duplicates, proximity
from loopledger.operators.duplicates import duplicate_candidates
from loopledger.operators.graph import connected_components
from loopledger.operators.skew import (
    OrderedGroups,
    RunningAggregate,
    salted_join,
    expand_row_copies,
    count_row_copies,
    with_group_totals,
)
from loopledger.plans import quality_sql
from loopledger.plans.network import detector_sites
from loopledger.plans.service import replacement_lineage
from loopledger.sources.tables import SourceTables
from loopledger.workspace import materialize
from tests.support import (
    assert_rows_equal,
    collect_rows,
    run_sql,
    read_table_rows,
    collect_sorted_tuples,
)

DEGREES_PER_METRE = 1 / 111_195


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component using union-find."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in nodes}


def find_sites_brute_force(data_dir):
    rows = read_table_rows(data_dir, "detectors")
    valid_rows = [
        row for row in rows if None not in (row["latitude"], row["longitude"])
    ]
    valid_rows = [
        row
        for row in valid_rows
        if abs(row["latitude"]) <= 90 and abs(row["longitude"]) <= 180
    ]
    valid_rows = [row for row in valid_rows if row["latitude"] or row["longitude"]]
    y, x = (
        np.radians([float(row[name]) for row in valid_rows])
        for name in ("latitude", "longitude")
    )
    haversine = (
        np.sin((y[:, None] - y) / 2) ** 2
        + np.outer(np.cos(y), np.cos(y)) * np.sin((x[:, None] - x) / 2) ** 2
    )
    neighbor_pairs = np.argwhere(haversine <= math.sin(100 / (2 * 6_371_000)) ** 2)
    sites = find_connected_components(
        [row["id"] for row in rows],
        [(valid_rows[a]["id"], valid_rows[b]["id"]) for a, b in neighbor_pairs],
    )
    sizes = Counter(sites.values())
    return [
        {"id": id_, "site_id": site, "site_size": sizes[site]}
        for id_, site in sites.items()
    ]


def generate_clustered_points(seed, count, size, spread_m, area_m, center=(0.5, 180.0)):
    """Generate tight clusters of (latitude, longitude) points, by default spanning the antimeridian."""
    rng = random.Random(seed)
    positions = []
    for _ in range(count):
        cluster_center = [
            degrees + rng.uniform(-area_m, area_m) * DEGREES_PER_METRE
            for degrees in center
        ]
        for _ in range(size):
            y, x = (
                degrees + rng.gauss(0, spread_m) * DEGREES_PER_METRE
                for degrees in cluster_center
            )
            positions.append((y, (x + 180) % 360 - 180))
    rng.shuffle(positions)
    return positions


def make_detector_rows(positions):
    return [
        (id_, None, None, None, *position) for id_, position in enumerate(positions)
    ]


def test_sites_match_brute_force(spark, data_dir):
    assert_rows_equal(detector_sites(spark, data_dir), find_sites_brute_force(data_dir))


@pytest.mark.parametrize("thin_box", [2, proximity.SPARSE_BOX_THRESHOLD])
def test_sites_match_brute_force_for_clusters_near_distance_threshold(
    spark, tables, thin_box
):
    data = tables(
        detectors=make_detector_rows(
            generate_clustered_points(seed=1, count=70, size=20, spread_m=6, area_m=650)
        )
    )
    expected = find_sites_brute_force(data)
    assert 10 < len({row["site_id"] for row in expected}) < 50
    assert_rows_equal(
        proximity.detector_sites(
            SourceTables.read(spark, data).detectors, thin_box=thin_box
        ),
        expected,
    )


def test_long_detector_chain_forms_one_site(spark, tables):
    steps = random.Random(2).sample(range(1500), 1500)
    data = tables(
        detectors=make_detector_rows(
            [(40 + 99 * step * DEGREES_PER_METRE, 8) for step in steps]
        )
    )
    assert set(
        collect_sorted_tuples(detector_sites(spark, data), "site_id", "site_size")
    ) == {(0, 1500)}


@pytest.mark.parametrize("thin_box", [3, proximity.SPARSE_BOX_THRESHOLD])
def test_nearest_points_match_sql_on_dense_input(spark, tables, thin_box):
    points = generate_clustered_points(
        seed=3, count=12, size=250, spread_m=25, area_m=1200
    )
    data = tables(
        detectors=make_detector_rows(
            generate_clustered_points(
                seed=4, count=150, size=1, spread_m=0, area_m=2200
            )
        ),
        geo_points=[(gid, x, y) for gid, (y, x) in enumerate(points + points[:200])],
    )
    source = SourceTables.read(spark, data)
    actual = proximity.suggest_point_links(
        source.detectors, source.point_links, source.geo_points, thin_box=thin_box
    )
    assert_rows_equal(actual, run_sql(data, quality_sql.POINT_LINK_SUGGESTIONS))


@pytest.mark.parametrize("crowded_block", [0, 60, 10_000])
def test_duplicate_candidates_match_sql_on_dense_input(spark, tables, crowded_block):
    rng, ids = random.Random(5), range(400)
    names = ["".join(rng.choices("abc", k=rng.randint(1, 11))) for _ in ids]
    data = tables(
        detectors=[
            (id_, names[id_], None, round(rng.gauss(0, 0.07), 4)) for id_ in ids
        ],
        detector_types=[(id_, "ML") for id_ in ids],
        detector_freeways=[(id_, 7, "N") for id_ in ids],
    )
    actual = duplicate_candidates(SourceTables.read(spark, data), crowded_block)
    assert_rows_equal(actual, run_sql(data, quality_sql.DUPLICATE_CANDIDATES))


def test_blocking_limits_candidate_pairs_for_common_prefix_or_suffix(
    spark, tables, monkeypatch
):
    rng = random.Random(9)
    ids = range(6000)
    captured_pairs = []
    templates = ["{} Memorial Parkway Avenue", "North of the crossing with {}"]
    names = [
        templates[id_ % 2].format("".join(rng.choices(string.ascii_lowercase, k=10)))
        for id_ in ids
    ]
    names[2:4] = f"x{names[0][:-1]}", names[1][2:]
    data = tables(
        detectors=[(id_, names[id_], None, 1.0) for id_ in ids],
        detector_types=[(id_, "ML") for id_ in ids],
        detector_freeways=[(id_, 7, "N") for id_ in ids],
    )
    generate_pairs = duplicates.meetings
    monkeypatch.setattr(
        duplicates,
        "meetings",
        lambda *args: captured_pairs.append(generate_pairs(*args)) or captured_pairs[0],
    )
    assert collect_sorted_tuples(
        duplicate_candidates(SourceTables.read(spark, data)), "id_a", "id_b"
    ) == [(0, 2), (1, 3)]
    assert captured_pairs[0].count() < len(ids)


def test_connected_components_match_union_find_on_random_graph(spark):
    rng = random.Random(6)
    edges = [(rng.randrange(-900, 900), rng.randrange(-900, 900)) for _ in range(1100)]
    expected = find_connected_components(set(itertools.chain(*edges)), edges)
    assert (
        dict(
            connected_components(
                spark.createDataFrame(edges, "a long, b long")
            ).collect()
        )
        == expected
    )


def test_connected_components_avoid_partition_skew_on_star_graph(
    spark, as_if_large, monkeypatch
):
    max_partition_sizes = []

    def measure_and_materialize(df):
        max_partition_sizes.extend(
            df.groupBy(F.spark_partition_id())
            .count()
            .agg(coalesce_zero(F.max("count")))
            .first()
        )
        return materialize(df)

    monkeypatch.setattr(
        "loopledger.operators.graph.materialize", measure_and_materialize
    )
    labels = measure_and_materialize(
        connected_components(spark.range(1, 100_000).selectExpr("id AS a", "0L AS b"))
    )
    assert collect_sorted_tuples(labels.groupBy("component").count()) == [(0, 100_000)]
    assert max(max_partition_sizes) < 60_000


def test_replacement_lineage_resolves_many_generations(spark, tables):
    ids = random.Random(7).sample(range(300), 300)
    data = tables(
        detectors=[(id_,) for id_ in ids],
        detector_versions=[
            (id_, date(2010, 1, 1) + timedelta(days)) for days, id_ in enumerate(ids)
        ],
        point_links=[(id_, 1) for id_ in ids],
        detector_types=[(id_, "ML") for id_ in ids],
        detector_freeways=[(id_, 7, "N") for id_ in ids],
    )
    lineage = collect_sorted_tuples(
        replacement_lineage(spark, data), "generation", "id", "root_id"
    )
    assert lineage == [(generation, id_, ids[0]) for generation, id_ in enumerate(ids)]


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame with 80% of its rows in one group."""
    row_id = F.col("id")
    group = F.when(row_id % 5 > 0, 7).otherwise(row_id % 200)
    return spark.range(5000).select(
        "id", group.alias("group"), F.nullif(F.hash("id") % 50, F.lit(0)).alias("value")
    )


def test_running_aggregates_split_skewed_group_and_match_window(lopsided, as_if_large):
    groups = OrderedGroups(["group"], ["id"])
    value = F.col("value")
    blocks = groups.split(lopsided)
    assert blocks.groupBy("block").count().agg(F.max("count")).first()[0] < 1000
    actual = groups.scan(
        blocks,
        {
            "total": RunningAggregate.total(value),
            "peak": RunningAggregate.highest(value),
        },
        {"dip": RunningAggregate.lowest(value)},
    )
    window = Window.partitionBy("group").orderBy("id")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    expected = lopsided.withColumns(
        {
            "total": F.coalesce(F.sum(value).over(preceding), F.lit(0)),
            "peak": F.max(value).over(preceding),
            "dip": F.min(value).over(following),
        }
    )
    assert_rows_equal(actual.drop("block"), collect_rows(expected))


def test_group_totals_split_skewed_group_and_match_window(lopsided, as_if_large):
    totals = with_group_totals(lopsided, ["group"], ["id"], total=F.sum("value"))
    assert_rows_equal(
        totals,
        collect_rows(
            lopsided.withColumn(
                "total", F.sum("value").over(Window.partitionBy("group"))
            )
        ),
    )
    partition_sizes = Counter(
        partition_id
        for partition_id, _ in totals.select(F.spark_partition_id(), "total").collect()
    )
    assert max(partition_sizes.values()) < 1000


def test_salted_join_splits_skewed_group_and_matches_unsalted_join(
    spark, lopsided, as_if_large, monkeypatch
):
    monkeypatch.setattr("loopledger.operators.skew.ROWS_PER_SALT", 50)
    lookup = spark.createDataFrame(
        [(7, "hot"), (7, "twice"), (5, "cold"), (None, "none")],
        "group long, label string",
    )
    joined = salted_join(lopsided, lookup, "group", ["id"], "left")
    assert_rows_equal(joined, collect_rows(lopsided.join(lookup, "group", "left")))
    partition_sizes = Counter(
        partition_id
        for partition_id, _ in joined.select(F.spark_partition_id(), "label").collect()
    )
    assert max(partition_sizes.values()) < partition_sizes.total() / 3


def test_count_and_expand_row_copies_round_trip(lopsided):
    assert collect_sorted_tuples(
        expand_row_copies(count_row_copies(lopsided.select("group")))
    ) == collect_sorted_tuples(lopsided, "group")
