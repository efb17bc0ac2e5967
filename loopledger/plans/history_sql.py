"""DuckDB SQL reference queries for the history jobs. Expects views named after the tables."""

GEOJSON = """CASE WHEN x IS NOT NULL THEN to_json({
    'type': 'Point', 'crs': {'type': 'name', 'properties': {'name': 'EPSG:4326'}}, 'coordinates': [x, y]
})::VARCHAR END"""

ROUNDED_POINTS = """
SELECT gid,
       CASE WHEN isfinite(x) AND isfinite(y) THEN x::VARCHAR::DECIMAL(38, 12)::VARCHAR::DOUBLE END AS x,
       CASE WHEN isfinite(x) AND isfinite(y) THEN y::VARCHAR::DECIMAL(38, 12)::VARCHAR::DOUBLE END AS y
FROM geo_points
"""

YEARLY_HISTORY = f"""
SELECT d.id, name, cal_pm, abs_pm, latitude AS latitude_4269, longitude AS longitude_4269,
       lanes, segment_length, freeway_id AS freeway, freeway_dir AS direction,
       type_id AS vdstype, district_id AS district,
       coalesce(list(version::VARCHAR ORDER BY version) FILTER (version IS NOT NULL), []) AS versions,
       year(version)::INT AS year, x, y, {GEOJSON} AS geojson
FROM detectors d
LEFT JOIN detector_versions v ON v.id = d.id
LEFT JOIN point_links l ON l.vds_id = d.id
LEFT JOIN detector_types t ON t.vds_id = l.vds_id
LEFT JOIN detector_districts s ON s.vds_id = l.vds_id
LEFT JOIN detector_freeways f ON f.vds_id = l.vds_id
LEFT JOIN ({ROUNDED_POINTS}) p ON p.gid = l.gid
GROUP BY d.id, name, cal_pm, abs_pm, latitude, longitude, lanes, segment_length,
         freeway_id, freeway_dir, type_id, district_id, year(version), p.gid, x, y
"""

COMPLETE_HISTORY = YEARLY_HISTORY.replace("LEFT JOIN", "JOIN")

AUDIT_COUNTS = f"""
SELECT coalesce(id::VARCHAR, 'all') AS doc_id, count(DISTINCT id) AS detectors,
       count(DISTINCT (id, year)) AS detector_years, count(*) AS records,
       coalesce(sum(len(versions)), 0)::BIGINT AS release_dates
FROM ({YEARLY_HISTORY}) WHERE year IS NOT NULL
GROUP BY ROLLUP (id)
"""

LATEST_LINES = """
SELECT * FROM release_feed WHERE id IS NOT NULL AND version IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, version ORDER BY sent_at DESC, line_id DESC) = 1
"""

FULLY_VERSIONED_HISTORY = f"""
SELECT id, min(version) AS first_version, year(version)::INT AS year, name, cal_pm, abs_pm, latitude,
       longitude, lanes, segment_length, freeway_id, freeway_dir, type_id, district_id,
       list(version::VARCHAR ORDER BY version) AS versions
FROM ({LATEST_LINES}) GROUP BY ALL
"""

DEDUPLICATED_RELEASES = """
SELECT * FROM detector_versions
QUALIFY row_number() OVER (
    PARTITION BY id, version ORDER BY lanes DESC NULLS LAST, segment_length DESC NULLS LAST
) = 1
"""

CONFIGURATION_PERIODS = f"""
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY version)
              - row_number() OVER (PARTITION BY id, lanes, segment_length ORDER BY version) AS run
    FROM ({DEDUPLICATED_RELEASES})
), periods AS (
    SELECT id, lanes, segment_length, min(version) AS valid_from, max(version) AS last_seen,
           count(*) AS releases
    FROM runs GROUP BY id, lanes, segment_length, run
)
SELECT id, valid_from, lead(valid_from) OVER own AS valid_to, last_seen, lanes, segment_length, releases,
       lanes::BIGINT - lag(lanes) OVER own AS lane_change
FROM periods WINDOW own AS (PARTITION BY id ORDER BY valid_from)
"""

RELEASE_UPSERTS = f"""
SELECT id, version,
       CASE WHEN line_id IS NULL THEN 'kept'
            WHEN count(o.id) = 0 THEN 'inserted'
            WHEN bool_and(o.lanes IS NOT DISTINCT FROM w.lanes
                          AND o.segment_length IS NOT DISTINCT FROM w.segment_length) THEN 'unchanged'
            ELSE 'updated' END AS action,
       count(o.id) AS rows_before, CASE WHEN line_id IS NULL THEN count(*) ELSE 1 END AS rows_after,
       line_id, w.lanes, w.segment_length
FROM detector_versions o FULL JOIN ({LATEST_LINES}) w USING (id, version)
GROUP BY 1, 2, line_id, w.lanes, w.segment_length
"""

LOADED_RELEASES = f"""
SELECT * FROM detector_versions ANTI JOIN ({LATEST_LINES}) USING (id, version)
UNION ALL SELECT id, version, lanes, segment_length FROM ({LATEST_LINES})
"""
