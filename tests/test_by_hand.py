"""Edge cases with hand-computed results: ties, nulls, duplicates, adjacent intervals and recurring values."""

from datetime import date
from decimal import Decimal

from loopledger.plans import history, network, quality, service, stages
from loopledger.sources.publishing import current_folder
from loopledger.sources.tables import SourceTables, read_table
from tests.support import collect_sorted_tuples

JAN, FEB, MAR, APR = (date(2014, month, 1) for month in (1, 2, 3, 4))
LATER = date(2017, 1, 1)


def make_line(line_id, id_, version, hour, **values):
    return {
        "line_id": line_id,
        "id": id_,
        "version": version,
        "sent_at": f"2017-02-01 {hour:02}:00",
        **values,
    }


def write_release_tables(tables):
    """Write source tables with five releases for district 4.

    Detector 1 is in every release, 2 misses three, 3 is retired, and 9 is unregistered and in two districts.
    """
    return tables(
        detectors=[(1,), (2,), (3,)],
        detector_versions=[
            *[
                (1, day, lanes)
                for day, lanes in (
                    (JAN, 2),
                    (FEB, 3),
                    (FEB, None),
                    (MAR, 2),
                    (APR, 2),
                    (LATER, 2),
                )
            ],
            *[
                (2, JAN, None),
                (2, JAN, None),
                (2, LATER, 5),
                (3, FEB, None),
                (3, MAR, None),
                (9, FEB, 1),
            ],
        ],
        detector_districts=[(1, 4), (1, 4), (2, 4), (2, None), (3, 4), (9, 4), (9, 5)],
    )


def write_freeway_tables(tables, *stations):
    """Write tables of active detectors on freeway 7 from (id, type, direction, postmile, lanes, length) tuples."""
    return tables(
        detectors=[(id_, None, None, postmile) for id_, _, _, postmile, *_ in stations],
        detector_versions=[
            (id_, JAN, *measures) for id_, _, _, _, *measures in stations
        ],
        point_links=[(id_, None) for id_, *_ in stations],
        detector_types=[station[:2] for station in stations],
        detector_districts=[(id_, 4) for id_, *_ in stations],
        detector_freeways=[(id_, 7, direction) for id_, _, direction, *_ in stations],
    )


def write_two_freeway_tables(tables):
    return tables(
        detectors=[(1,), (2,)],
        detector_versions=[(1, FEB, 2), (1, JAN, 2), (1, JAN, 2), (8, JAN, 2)],
        point_links=[(1, 5)],
        detector_freeways=[(1, 7, "N"), (1, 8, "S")],
    )


def test_duplicate_release_dates_are_preserved_in_each_freeway_group(spark, tables):
    data = write_two_freeway_tables(tables)
    groups = stages.configurations(spark, data)
    assert len(groups.columns) == 14 + 1
    assert collect_sorted_tuples(groups, "id", "freeway_id", "versions") == [
        (1, 7, [JAN, JAN, FEB]),
        (1, 8, [JAN, JAN, FEB]),
        (2, None, []),
    ]
    version_ranges = collect_sorted_tuples(
        stages.sorted_release_dates(spark, data),
        "first_version",
        "versions",
        "last_version",
    )
    assert version_ranges == [
        (None, [], None),
        (JAN, [JAN, JAN, FEB], FEB),
        (JAN, [JAN, JAN, FEB], FEB),
    ]


def test_control_totals_count_duplicates_and_skip_detectors_without_documents(
    spark, tables
):
    assert collect_sorted_tuples(
        history.audit_counts(spark, write_two_freeway_tables(tables))
    ) == [("1", 1, 1, 2, 6), ("all", 1, 1, 2, 6)]


def test_upsert_writes_full_table_independent_of_source(spark, tables, out_dir):
    feed = [
        *[
            make_line(1, 1, JAN, 9, lanes=2),
            make_line(3, 1, FEB, 9, lanes=None),
            make_line(2, 1, FEB, 9, lanes=7),
        ],
        *[
            make_line(5, 2, JAN, 8, lanes=1),
            make_line(4, 2, JAN, 9, lanes=4),
            make_line(6, None, JAN, 9),
            make_line(7, 2, None, 9),
        ],
    ]
    existing = [(1, JAN, 2), (1, JAN, 2), (1, FEB, 3), (1, MAR, 2), (1, MAR, 2)]
    report = history.upsert_releases(
        spark, tables(detector_versions=existing, release_feed=feed), out_dir
    )
    assert collect_sorted_tuples(report.drop("segment_length")) == [
        (1, JAN, "unchanged", 2, 1, 1, 2),
        (1, FEB, "updated", 1, 1, 3, None),
        (1, MAR, "kept", 2, 2, None, None),
        (2, JAN, "inserted", 0, 1, 4, 4),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(current_folder(spark, f"{out_dir}/quarantine")), "line_id"
    ) == [(6,), (7,)]
    expected = [(1, JAN, 2), (1, FEB, None), (1, MAR, 2), (1, MAR, 2), (2, JAN, 4)]
    parquet_df = spark.read.parquet(
        f"{current_folder(spark, out_dir)}/detector_versions.parquet"
    )
    assert collect_sorted_tuples(parquet_df.drop("segment_length")) == expected
    history.upsert_releases(spark, tables(release_feed=feed), out_dir)
    assert (
        collect_sorted_tuples(
            read_table(spark, out_dir, "detector_versions").drop("segment_length")
        )
        == expected
    )


def test_reverted_lane_count_starts_new_period(spark, tables):
    periods = (
        history.configuration_periods(spark, write_release_tables(tables))
        .filter("id < 3")
        .drop("segment_length")
    )
    assert collect_sorted_tuples(periods) == [
        (1, JAN, FEB, JAN, 2, 1, None),
        (1, FEB, MAR, FEB, 3, 1, 1),
        (1, MAR, None, LATER, 2, 3, -1),
        (2, JAN, LATER, JAN, None, 1, None),
        (2, LATER, None, LATER, 5, 1, None),
    ]


def test_versioned_history_groups_by_value_and_drops_superseded_lines(spark, tables):
    names = [
        (1, JAN, 9, "Elm"),
        (3, FEB, 9, "ELM"),
        (2, FEB, 9, "Oak"),
        (4, MAR, 9, "Elm"),
        (5, MAR, 8, "Ash"),
    ]
    feed = [
        make_line(line_id, 1, day, hour, name=name)
        for line_id, day, hour, name in [*names, (6, LATER, 9, "Elm")]
    ]
    assert collect_sorted_tuples(
        history.fully_versioned_history(spark, tables(release_feed=feed)),
        "year",
        "name",
        "versions",
    ) == [
        (2014, "ELM", ["2014-02-01"]),
        (2014, "Elm", ["2014-01-01", "2014-03-01"]),
        (2017, "Elm", ["2017-01-01"]),
    ]


def test_service_spans_are_computed_per_district(spark, tables):
    assert collect_sorted_tuples(
        service.service_spans(spark, write_release_tables(tables))
    ) == [
        (1, 4, JAN, LATER, 1096, 5, 0, None, True),
        (2, 4, JAN, LATER, 1096, 2, 3, None, True),
        (3, 4, FEB, MAR, 28, 2, 0, APR, False),
        (9, 4, FEB, FEB, 0, 1, 0, MAR, False),
        (9, 5, FEB, FEB, 0, 1, 0, None, True),
    ]


def test_release_log_counts_reconcile(spark, tables):
    assert collect_sorted_tuples(
        service.district_release_log(spark, write_release_tables(tables))
    ) == [
        (4, JAN, None, 2, 2, 0, 0, 0),
        (4, FEB, JAN, 2, 1, 0, 1, 1),
        (4, MAR, FEB, 2, 0, 0, 0, 1),
        (4, APR, MAR, 1, 0, 0, 1, 0),
        (4, LATER, APR, 2, 0, 1, 0, 0),
    ]


def test_reporting_gap_requires_release_before_and_after(spark, tables):
    assert collect_sorted_tuples(
        service.reporting_gaps(spark, write_release_tables(tables))
    ) == [(2, JAN, LATER, 4, 1096, FEB, 3, 2)]


def test_inventory_forward_fills_years_without_releases(spark, tables):
    assert collect_sorted_tuples(
        service.year_end_inventory(spark, write_release_tables(tables)).drop(
            "segment_length"
        )
    ) == [
        (2014, 1, 4, APR, JAN, 2),
        (2015, 1, 4, APR, JAN, 2),
        (2016, 1, 4, APR, JAN, 2),
        (2017, 1, 4, LATER, JAN, 2),
        (2017, 2, 4, LATER, JAN, 5),
    ]


def test_lane_miles_rollup_distinguishes_null_direction_from_subtotal(spark, tables):
    stations = [
        (1, "ML", "N", 1, 3, 0.5),
        (2, "ML", "N", 2, 0, 9),
        (3, "ML", None, 3, 2, 0.25),
        (4, "OR", "N", 4),
    ]
    assert collect_sorted_tuples(
        network.lane_miles_rollup(spark, write_freeway_tables(tables, *stations))
    ) == [
        (0, None, None, None, 3, 1, 0.75, 2),
        (1, 4, None, None, 3, 1, 0.75, 2),
        (2, 4, 7, None, 3, 1, 0.75, 2),
        (3, 4, 7, None, 1, 0, 0.25, 0.5),
        (3, 4, 7, "N", 2, 1, 0.5, 1.5),
    ]


def test_southbound_neighbors_sort_by_descending_postmile_then_ascending_id(
    spark, tables
):
    data = write_freeway_tables(
        tables,
        (1, "ML", "S", 1.0),
        (2, "ML", "S", 2.5),
        (3, "ML", "S", 2.5004),
        (4, "ML", "s", 9.0),
    )
    assert collect_sorted_tuples(network.corridor_neighbors(spark, data)) == [
        (7, "S", 1, 1, 3, 3, None, None),
        (7, "S", 2, 2.5, 1, None, 3, 0),
        (7, "S", 3, 2.5, 2, 2, 1, 1.5),
    ]


def test_adjacent_segments_merge_into_one_interval(spark, tables):
    segments = [(0, 1), (1, 1), (0.25, 0.1), (2.001, 1), (5, 0)]
    data = write_freeway_tables(
        tables,
        *[
            (id_, "ML", "N", center, 2, length)
            for id_, (center, length) in enumerate(segments)
        ],
    )
    assert collect_sorted_tuples(network.corridor_coverage(spark, data)) == [
        (7, "N", -0.5, 1.5, 3, Decimal("0.001")),
        (7, "N", Decimal("1.501"), Decimal("2.501"), 1, None),
    ]


def test_ramp_to_mainline_breaks_ties_by_lowest_id(spark, tables):
    mainlines = [(5, "ML", "N", 1.0), (4, "ML", "N", 3.0)]
    data = write_freeway_tables(
        tables,
        *mainlines,
        (1, "OR", "N", 2.0),
        (2, "FR", "N", 1.5),
        (3, "OR", "S", 1.0),
    )
    assert collect_sorted_tuples(
        network.ramp_to_mainline(spark, data), "ramp_id", "mainline_id", "offset_miles"
    ) == [
        (1, 4, 1),
        (2, 5, -0.5),
        (3, None, None),
    ]


def test_integrity_report_counts_every_violation_type(spark, tables):
    data = tables(
        detectors=[(1,)],
        detector_versions=[(1, JAN, 2), (1, JAN, 3), (1, JAN, None), (1, JAN, None)],
        point_links=[(1, 6), (1, 6), (1, None)],
        detector_types=[(1, "ML"), (1, "ml"), (2, None), (2, None)],
        detector_districts=[(1, 4)],
    )
    assert collect_sorted_tuples(quality.source_integrity_report(spark, data)) == [
        ("detector_freeways", 1, "missing", 1),
        ("detector_types", 1, "conflicting", 1),
        ("detector_types", 2, "null_value", 2),
        ("detector_types", 2, "orphan", 2),
        ("detector_types", 2, "repeated", 1),
        ("detector_versions", 1, "conflicting", 1),
        ("detector_versions", 1, "repeated", 1),
        ("point_links", 1, "conflicting", 1),
        ("point_links", 1, "dangling", 2),
        ("point_links", 1, "null_value", 1),
        ("point_links", 1, "repeated", 1),
    ]


def test_hidden_lookups_reports_only_detectors_without_point_links(spark, tables):
    data = tables(
        detectors=[(1,), (2,), (3,)],
        detector_versions=[(1, JAN), (1, FEB), (1, LATER)],
        point_links=[(2, None)],
        detector_types=[(1, "ml"), (1, "OR"), (1, "OR"), (2, "ML"), (3, None)],
    )
    assert collect_sorted_tuples(quality.hidden_lookups(spark, data)) == [
        (1, ["OR", "ml"], [], [], 2)
    ]


def test_coordinate_tolerance_of_500_meters_is_inclusive(spark, tables):
    # A degree of latitude is 111,195 m.
    data = tables(
        detectors=[(1, None, None, None, 10, 20), (2, None, None, None, 0, 0)],
        geo_points=[(1, 20, 10.0045), (2, 20, 10.00451), (3, None, 10)],
        point_links=[(1, 1), (1, 1), (1, 2), (1, 3), (1, 9), (2, 1), (2, 3)],
    )
    assert collect_sorted_tuples(quality.coordinate_mismatches(spark, data)) == [
        (1, 1, 500, "ok"),
        (1, 2, 501, "far"),
        (1, 3, None, "bad_point"),
        (2, 1, None, "bad_detector"),
        (2, 3, None, "bad_both"),
    ]


def test_registration_inserts_only_missing_lookups_and_is_idempotent(
    spark, tables, out_dir
):
    attributes = {
        "name": "Elm",
        "latitude": 10,
        "longitude": 20,
        "type_id": "ML",
        "district_id": 4,
        "freeway_dir": "N",
    }
    data = tables(
        detectors=[(1,)],
        detector_versions=[(2, JAN)],
        geo_points=[(5, 20, 10.001), (6, 20, 10.002)],
        detector_districts=[(2, None)],
        release_feed=[
            make_line(1, 1, JAN, 9),
            make_line(2, 2, FEB, 8, **attributes),
            make_line(3, 2, JAN, 9),
            make_line(4, 3, JAN, 9),
        ],
    )
    assert collect_sorted_tuples(
        history.register_new_detectors(spark, data, out_dir).drop("cal_pm", "abs_pm")
    ) == [
        (
            2,
            2,
            "Elm",
            10,
            20,
            "ML",
            None,
            None,
            None,
            5,
            ["detector_types", "point_links"],
        ),
        (3, 4, None, None, None, None, None, None, None, None, ["point_links"]),
    ]
    assert history.register_new_detectors(spark, data, out_dir).isEmpty()
    assert collect_sorted_tuples(SourceTables.read(spark, out_dir).point_links) == [
        (2, 5),
        (3, None),
    ]
    assert collect_sorted_tuples(
        history.yearly_history(spark, out_dir, years=2014), "id", "vdstype", "y"
    ) == [(2, "ML", 10.001)]


def test_published_view_tracks_backing_tables_until_republished(
    spark, tables, tmp_path
):
    def read_view_ids():
        return collect_sorted_tuples(spark.newSession().sql("SELECT id FROM lasting"))

    first_dir = str(tmp_path / "it's first")
    second_dir = str(tmp_path / "second")
    service.create_active_view(
        spark, write_release_tables(tables), first_dir, "lasting"
    )
    assert read_view_ids() == [(1,), (2,), (2,)]
    assert (
        spark.table("lasting").dtypes
        == service.active_detectors(spark, first_dir).dtypes
    )
    history.upsert_releases(
        spark, tables(release_feed=[make_line(1, 3, "2018-01-01", 9)]), first_dir
    )
    assert read_view_ids() == [(3,)]
    service.create_active_view(
        spark, write_freeway_tables(tables, (8, "ML", "N", 1)), second_dir, "lasting"
    )
    history.upsert_releases(spark, tables(), first_dir)
    assert read_view_ids() == [(8,)]
