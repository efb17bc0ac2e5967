"""Check that approximate aggregates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from loopledger.plans import estimates
from tests.support import run_sql, read_table_rows


@pytest.fixture(params=["large", "awkward", "empty"])
def data(request, samples, awkward, tables):
    return {"large": str(samples / "sf0.1"), "awkward": awkward, "empty": tables()}[
        request.param
    ]


def test_detector_counts(spark, data):
    exact = run_sql(
        data,
        """
        SELECT coalesce(district_id::VARCHAR, 'all') AS district, coalesce(y::VARCHAR, 'all') AS year,
               count(DISTINCT id) AS detectors
        FROM (SELECT id, year(version) AS y FROM detector_versions) JOIN detector_districts ON vds_id = id
        WHERE district_id IS NOT NULL GROUP BY CUBE (district_id, y)
        """,
    )
    estimated = {
        (row.district, row.year): row.detectors
        for row in estimates.approx_detector_counts(spark, data).collect()
    }
    assert len(estimated) == len(exact)
    for row in exact:
        assert estimated[row["district"], row["year"]] == pytest.approx(
            row["detectors"], rel=0.05, abs=2
        )


def test_length_quantiles(spark, data):
    exact = run_sql(
        data,
        """
        SELECT type_id, year(version) AS year, list(segment_length ORDER BY segment_length) AS lengths
        FROM detector_versions JOIN (SELECT DISTINCT * FROM detector_types) ON vds_id = id
        WHERE type_id IS NOT NULL AND segment_length > 0 GROUP BY ALL
        """,
    )
    groups = {(row["type_id"], row["year"]): row["lengths"] for row in exact}
    estimated = estimates.approx_length_quantiles(spark, data).collect()
    assert sorted(row[:3] for row in estimated) == sorted(
        (*key, p) for key in groups for p in (1, 25, 50, 75, 99)
    )
    for type_id, year, percentile, n, length in estimated:
        lengths = groups[type_id, year]
        lower_rank = bisect_left(lengths, length)
        upper_rank = bisect_right(lengths, length)
        assert n == len(lengths) and lower_rank < upper_rank
        assert (
            upper_rank + 1 >= (percentile - 0.5) / 100 * n
            and lower_rank - 1 <= (percentile + 0.5) / 100 * n
        )


def test_heavy_hitters(spark, data):
    lines = read_table_rows(data, "release_feed")
    fields = ("id", "freeway_id", "version")
    exact = Counter(
        (field, str(line[field]))
        for line in lines
        for field in fields
        if line[field] is not None
    )
    estimated = {
        (field, value): count
        for field, value, count in estimates.approx_feed_heavy_hitters(
            spark, data
        ).collect()
    }
    assert {
        key for key, count in exact.items() if count >= 0.01 * len(lines)
    } <= estimated.keys()
    for key, count in estimated.items():
        assert exact[key] >= 0.005 * len(lines) >= abs(count - exact[key])
