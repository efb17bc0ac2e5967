"""DuckDB SQL reference queries for the road network jobs. Expects views named after the tables."""

from loopledger.plans.service_sql import ACTIVE_DETECTORS

POSTMILE = "CASE WHEN abs(abs_pm) < 1e9 THEN abs_pm::VARCHAR::DECIMAL(18, 3) END"

_ACTIVE_WITH_POSTMILES = f"""
SELECT *, {POSTMILE} AS postmile FROM ({ACTIVE_DETECTORS})
WHERE freeway_id IS NOT NULL AND freeway_dir IS NOT NULL AND abs(abs_pm) < 1e9
"""

LANE_MILES_ROLLUP = f"""
WITH entries AS (
    SELECT *, CASE WHEN latest_lanes > 0 AND latest_length > 0 THEN latest_length END AS length
    FROM ({ACTIVE_DETECTORS}) WHERE vdstype = 'ML'
    QUALIFY row_number() OVER (
        PARTITION BY id, district, freeway_id, freeway_dir
        ORDER BY latest_lanes DESC NULLS LAST, latest_length DESC NULLS LAST
    ) = 1
)
SELECT (3 - grouping(district) - grouping(freeway_id) - grouping(freeway_dir))::INT AS level,
       district, freeway_id, freeway_dir, count(DISTINCT id) AS detectors,
       count(*) - count(length) AS unmeasured, coalesce(sum(length), 0)::DECIMAL(28, 3) AS miles,
       coalesce(sum(length * latest_lanes), 0)::DECIMAL(28, 3) AS lane_miles
FROM entries GROUP BY ROLLUP (district, freeway_id, freeway_dir)
"""

CORRIDOR_NEIGHBORS = f"""
SELECT *, row_number() OVER travel AS position, lag(id) OVER travel AS upstream_id,
       lead(id) OVER travel AS downstream_id,
       abs(lead(postmile) OVER travel - postmile)::DECIMAL(18, 3) AS miles_to_next
FROM (
    SELECT DISTINCT freeway_id, freeway_dir, id, postmile FROM ({_ACTIVE_WITH_POSTMILES})
    WHERE vdstype = 'ML' AND freeway_dir IN ('N', 'S', 'E', 'W')
)
WINDOW travel AS (
    PARTITION BY freeway_id, freeway_dir
    ORDER BY CASE WHEN freeway_dir IN ('N', 'E') THEN postmile ELSE -postmile END, id
)
"""

CORRIDOR_COVERAGE = f"""
WITH segments AS (
    SELECT freeway_id, freeway_dir, id, postmile - max(latest_length) * 0.5 AS low,
           postmile + max(latest_length) * 0.5 AS high
    FROM ({_ACTIVE_WITH_POSTMILES}) WHERE vdstype = 'ML' AND latest_length > 0
    GROUP BY freeway_id, freeway_dir, id, postmile
), openings AS (
    SELECT DISTINCT freeway_id, freeway_dir, low FROM segments s
    WHERE NOT EXISTS (
        SELECT 1 FROM segments o
        WHERE o.freeway_id = s.freeway_id AND o.freeway_dir = s.freeway_dir
          AND o.low < s.low AND o.high >= s.low
    )
), stretches AS (
    SELECT freeway_id, freeway_dir, o.low::DECIMAL(18, 4) AS from_pm, max(high)::DECIMAL(18, 4) AS to_pm,
           count(*) AS detectors
    FROM segments s ASOF JOIN openings o USING (freeway_id, freeway_dir, low) GROUP BY ALL
)
SELECT *, (lead(from_pm) OVER along - to_pm)::DECIMAL(18, 4) AS gap_after
FROM stretches WINDOW along AS (PARTITION BY freeway_id, freeway_dir ORDER BY from_pm)
"""

RAMP_TO_MAINLINE = f"""
WITH entries AS (SELECT DISTINCT id, freeway_id, freeway_dir, vdstype, postmile FROM ({_ACTIVE_WITH_POSTMILES}))
SELECT r.id AS ramp_id, r.freeway_id, r.freeway_dir, r.vdstype, m.id AS mainline_id,
       (m.postmile - r.postmile)::DECIMAL(18, 3) AS offset_miles
FROM entries r LEFT JOIN entries m
  ON m.vdstype = 'ML' AND m.freeway_id = r.freeway_id AND m.freeway_dir = r.freeway_dir AND m.id <> r.id
WHERE r.vdstype IN ('OR', 'FR')
QUALIFY row_number() OVER (
    PARTITION BY r.id, r.freeway_id, r.freeway_dir, r.vdstype ORDER BY abs(m.postmile - r.postmile), m.id
) = 1
"""
