"""Tests for the yearly history and active detector logic, using small hand-written datasets."""

import json
from decimal import Decimal

import pytest

from loopledger.operators import service
from loopledger.operators.selection import Selection
from loopledger.plans.history import complete_history, yearly_history
from loopledger.plans.quality import clean_postmiles
from loopledger.plans.service import active_detectors
from loopledger.plans.store import read_document_range
from loopledger.sources.tables import SourceTables
from tests.support import collect_sorted_tuples

LOOKUPS = {
    "detector_types": [(1, "ML")],
    "detector_districts": [(1, 4)],
    "detector_freeways": [(1, 7, "N")],
}


def test_lookups_require_point_link_except_active_detector_district(spark, tables):
    data_dir = tables(
        detectors=[(1,)], detector_versions=[(1, "2014-05-01")], **LOOKUPS
    )
    assert collect_sorted_tuples(
        yearly_history(spark, data_dir), "vdstype", "district", "freeway"
    ) == [(None, None, None)]
    assert collect_sorted_tuples(
        active_detectors(spark, data_dir), "vdstype", "district", "freeway_id"
    ) == [(None, 4, None)]


def test_dangling_links_keep_lookups_and_group_under_null_geometry(spark, tables):
    data_dir = tables(
        detectors=[(1,)],
        detector_versions=[(1, "2014-05-01")],
        point_links=[(1, 8), (1, 9)],
        **LOOKUPS
    )
    assert collect_sorted_tuples(
        yearly_history(spark, data_dir), "vdstype", "geojson", "versions"
    ) == [("ML", None, ["2014-05-01", "2014-05-01"])]
    assert complete_history(spark, data_dir).isEmpty()


def test_detector_without_releases_is_kept_unless_filtered_by_year(spark, tables):
    data_dir = tables(detectors=[(1,)])
    assert collect_sorted_tuples(
        yearly_history(spark, data_dir), "id", "year", "versions"
    ) == [(1, None, [])]
    assert yearly_history(spark, data_dir, years=2000).isEmpty()


def test_groups_configurations_by_value_and_year(spark, tables):
    releases = [
        (1, "2014-06-01", 2),
        (1, "2014-03-01", 3),
        (1, "2014-01-01", 2),
        (1, "2015-01-01", 2),
    ]
    history_df = yearly_history(
        spark, tables(detectors=[(1,)], detector_versions=releases)
    )
    assert collect_sorted_tuples(history_df, "year", "lanes", "versions") == [
        (2014, 2, ["2014-01-01", "2014-06-01"]),
        (2014, 3, ["2014-03-01"]),
        (2015, 2, ["2015-01-01"]),
    ]


def test_distinct_lookup_rows_add_records_and_duplicates_repeat_dates(spark, tables):
    data_dir = tables(
        detectors=[(1,)],
        detector_versions=[(1, "2014-05-01"), (1, "2014-02-01")],
        point_links=[(1, 8)],
        detector_freeways=[(1, 7, "N"), (1, 7, "N"), (1, 9, "E")],
    )
    assert collect_sorted_tuples(
        yearly_history(spark, data_dir), "freeway", "versions"
    ) == [
        (7, ["2014-02-01", "2014-02-01", "2014-05-01", "2014-05-01"]),
        (9, ["2014-02-01", "2014-05-01"]),
    ]


def test_point_and_detector_coordinates_are_independent(spark, tables):
    data_dir = tables(
        detectors=[(1, "Elm St", "1", 1.0, 33.5, -120.5)],
        point_links=[(1, 8)],
        geo_points=[(8, -120.1234567890126, 33.25)],
    )
    row = yearly_history(spark, data_dir).first()
    assert (row.latitude_4269, row.longitude_4269) == (
        Decimal("33.5"),
        Decimal("-120.5"),
    )
    assert json.loads(row.geojson) == {
        "type": "Point",
        "crs": {"type": "name", "properties": {"name": "EPSG:4326"}},
        "coordinates": [-120.123456789013, 33.25],
    }


@pytest.mark.parametrize(
    ("detector_id", "years", "expected"),
    [
        (None, 2013, [(0, 2013), (5, 2013)]),
        (0, None, [(0, 2011), (0, 2012), (0, 2013)]),
        ("5", 2012, [(5, 2012), (5, 2013)]),
        (5, [2013, 2011, 2013], [(5, 2011), (5, 2013)]),
        (None, [], []),
    ],
)
def test_filters_by_detector_id_and_years(spark, tables, detector_id, years, expected):
    releases = [
        (id_, day)
        for id_ in (0, 5)
        for day in ("2011-12-31", "2012-01-01", "2013-12-31")
    ]
    history_df = yearly_history(
        spark,
        tables(detectors=[(0,), (5,)], detector_versions=releases),
        detector_id,
        years,
    )
    assert collect_sorted_tuples(history_df, "id", "year") == expected


@pytest.mark.parametrize("detector_id", ["", "1 OR 1=1", "1.5", "１", 1.5, True, 2**63])
def test_rejects_invalid_detector_id(detector_id):
    with pytest.raises(ValueError, match="detector id"):
        Selection.of(detector_id)


@pytest.mark.parametrize(
    "years", ["2014", 2014.5, [2014, "2015"], [None], [True], 10**7]
)
def test_rejects_invalid_years(years):
    with pytest.raises(ValueError, match="year"):
        Selection.of(years=years)


@pytest.mark.parametrize("zone", ["Pacific/Kiritimati", "America/Los_Angeles"])
def test_dates_do_not_depend_on_session_time_zone(spark, tables, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    data_dir = tables(
        detectors=[(1,)], detector_versions=[(1, "2013-12-31"), (1, "2014-01-01")]
    )
    assert collect_sorted_tuples(
        yearly_history(spark, data_dir), "year", "versions"
    ) == [
        (2013, ["2013-12-31"]),
        (2014, ["2014-01-01"]),
    ]


def test_results_are_sorted(spark, awkward, as_if_large):
    for job in (yearly_history, complete_history):
        keys = [
            (row.id, row.year is None, row.year or 0)
            for row in job(spark, awkward).collect()
        ]
        assert keys == sorted(keys)
    for job in (active_detectors, read_document_range):
        keys = [row[0] for row in job(spark, awkward).collect()]
        assert keys == sorted(keys)


def test_active_detectors_use_latest_release_per_district(spark, tables):
    data_dir = tables(
        detectors=[(1,), (2,)],
        detector_versions=[(1, "2014-05-01"), (2, "2014-05-01"), (3, "2014-06-01")],
        detector_districts=[(1, 10), (2, 20), (3, 20)],
    )
    active_detectors(spark, data_dir)
    assert collect_sorted_tuples(spark.sql("SELECT id FROM active_detectors")) == [(1,)]
    active_detectors(spark, tables())
    assert spark.table("active_detectors").isEmpty()


def test_latest_lanes_use_latest_release_unless_overridden(spark, tables):
    releases = [(1, "2012-05-01", 2), (1, "2014-05-01", 4)]
    source = SourceTables.read(
        spark, tables(detectors=[(1,)], detector_versions=releases, **LOOKUPS)
    )
    assert service.active_detectors(source).first().latest_lanes == 4
    assert (
        service.active_detectors(source, latest_lanes_from="deployed")
        .first()
        .latest_lanes
        == 2
    )


def test_cleans_postmile_labels(spark, tables):
    expected = [
        ("R14.045", Decimal("14.045"), "stripped"),
        ("-3.5", Decimal("3.5"), "stripped"),
        ("8,25", Decimal(825), "stripped"),
        ("31.", Decimal(31), "clean"),
        (".0000005", Decimal("0.000001"), "clean"),
        ("R", None, "invalid"),
        ("1.2.3", None, "invalid"),
        ("1^2", None, "invalid"),
        ("1000000000000", None, "invalid"),
        (None, None, "missing"),
    ]
    data_dir = tables(
        detectors=[(id_, None, label) for id_, (label, _, _) in enumerate(expected)]
    )
    assert [
        row[1:] for row in collect_sorted_tuples(clean_postmiles(spark, data_dir))
    ] == expected


def test_strict_cleaning_rejects_invalid_label_but_allows_null(spark, tables):
    assert (
        len(
            clean_postmiles(
                spark, tables(detectors=[(1, None, "R1"), (2,)]), strict=True
            ).collect()
        )
        == 2
    )
    with pytest.raises(ValueError, match="unreadable postmile label: 1.2.3"):
        clean_postmiles(spark, tables(detectors=[(1, None, "1.2.3")]), strict=True)
