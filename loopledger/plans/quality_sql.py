"""DuckDB SQL for the source data quality checks. Expects a view named after each source table."""

from loopledger.plans.network_sql import POSTMILE
from loopledger.plans.service_sql import LABEL_NUMBER

CLEAN_POSTMILES = f"""
SELECT id, cal_pm, {LABEL_NUMBER} AS cal_pm_numeric,
       CASE WHEN cal_pm IS NULL THEN 'missing' WHEN cal_pm_numeric IS NULL THEN 'invalid'
            WHEN regexp_full_match(cal_pm, '[0-9.]+') THEN 'clean' ELSE 'stripped' END AS status
FROM detectors
"""

SOURCE_INTEGRITY_REPORT = """
WITH cells AS (
    SELECT 'detector_versions' AS table_name, id,
           [version::VARCHAR, lanes::VARCHAR, segment_length::VARCHAR] AS content
    FROM detector_versions
    UNION ALL SELECT 'point_links', vds_id, [gid::VARCHAR] FROM point_links
    UNION ALL SELECT 'detector_types', vds_id, [type_id] FROM detector_types
    UNION ALL SELECT 'detector_districts', vds_id, [district_id::VARCHAR] FROM detector_districts
    UNION ALL SELECT 'detector_freeways', vds_id, [freeway_id::VARCHAR, freeway_dir] FROM detector_freeways
), lookups AS (
    SELECT * FROM cells WHERE table_name <> 'detector_versions'
), expected AS (
    SELECT id, unnest(['detector_versions', 'point_links', 'detector_types', 'detector_districts',
                       'detector_freeways']) AS table_name
    FROM detectors
), disputed AS (
    SELECT id FROM (SELECT DISTINCT * FROM detector_versions) GROUP BY id, version HAVING count(*) > 1
)
SELECT * FROM (
    SELECT table_name, id, 'missing' AS problem, 1::BIGINT AS amount
    FROM expected ANTI JOIN cells USING (table_name, id)
    UNION ALL SELECT table_name, id, 'orphan', count(*) FROM cells ANTI JOIN detectors USING (id) GROUP BY ALL
    UNION ALL SELECT table_name, id, 'repeated', count(*) - count(DISTINCT content) FROM cells GROUP BY ALL
    UNION ALL SELECT table_name, id, 'conflicting', count(DISTINCT content) - 1 FROM lookups GROUP BY ALL
    UNION ALL SELECT 'detector_versions', id, 'conflicting', count(*) FROM disputed GROUP BY ALL
    UNION ALL SELECT table_name, id, 'null_value', count(*) FROM lookups
              WHERE list_count(content) < len(content) GROUP BY ALL
    UNION ALL SELECT 'point_links', vds_id, 'dangling', count(gid)
              FROM point_links ANTI JOIN geo_points USING (gid) GROUP BY ALL
) WHERE amount > 0
"""

HIDDEN_LOOKUPS = """
SELECT id, list_sort(list_distinct(list(type_id))) AS type_ids,
       list_sort(list_distinct(list(district_id))) AS district_ids,
       list_sort(list_distinct(list(freeway_id))) AS freeway_ids,
       count(DISTINCT year(version)) AS years_affected
FROM detectors LEFT JOIN detector_versions USING (id)
LEFT JOIN detector_types t ON t.vds_id = id
LEFT JOIN detector_districts s ON s.vds_id = id
LEFT JOIN detector_freeways f ON f.vds_id = id
WHERE id NOT IN (SELECT vds_id FROM point_links)
GROUP BY id HAVING count(type_id) + count(district_id) + count(freeway_id) > 0
"""

_DETECTOR_POSITION_IS_VALID = "coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0), false)"
_POINT_POSITION_IS_VALID = (
    "coalesce(abs(y) <= 90 AND abs(x) <= 180 AND (y <> 0 OR x <> 0), false)"
)
_DISTANCE_METRES = """floor(0.5 + 2 * 6371000 * asin(sqrt(least(1,
    sin(radians(y - latitude) / 2) ^ 2
    + cos(radians(y)) * cos(radians(latitude)) * sin(radians(x - longitude) / 2) ^ 2
))))::BIGINT"""

COORDINATE_MISMATCHES = f"""
SELECT DISTINCT id, gid, CASE WHEN {_DETECTOR_POSITION_IS_VALID} AND {_POINT_POSITION_IS_VALID} THEN {_DISTANCE_METRES} END AS meters,
       CASE WHEN NOT {_DETECTOR_POSITION_IS_VALID} AND NOT {_POINT_POSITION_IS_VALID} THEN 'bad_both'
            WHEN NOT {_DETECTOR_POSITION_IS_VALID} THEN 'bad_detector' WHEN NOT {_POINT_POSITION_IS_VALID} THEN 'bad_point'
            WHEN meters > 500 THEN 'far' ELSE 'ok' END AS status
FROM detectors JOIN point_links ON vds_id = id JOIN geo_points USING (gid)
"""

POINT_LINK_SUGGESTIONS = f"""
WITH usable AS (
    SELECT * FROM geo_points WHERE {_POINT_POSITION_IS_VALID}
), unserved AS (
    SELECT * FROM detectors
    WHERE {_DETECTOR_POSITION_IS_VALID} AND id NOT IN (SELECT vds_id FROM point_links JOIN usable USING (gid))
), near AS (
    SELECT id, gid, {_DISTANCE_METRES} AS meters
    FROM unserved JOIN usable ON y BETWEEN latitude - 0.01 AND latitude + 0.01 WHERE meters <= 1000
)
SELECT id, first(gid ORDER BY meters, gid) AS gid, min(meters) AS meters, count(gid) AS candidates
FROM unserved LEFT JOIN near USING (id) GROUP BY id
"""

DUPLICATE_CANDIDATES = f"""
WITH entries AS (
    SELECT DISTINCT id, type_id, freeway_id, freeway_dir, {POSTMILE} AS postmile,
           lower(regexp_replace(name, '[^A-Za-z0-9]', '', 'g')) AS letters
    FROM detectors JOIN detector_types ON vds_id = id JOIN detector_freeways USING (vds_id)
    WHERE letters <> ''
), pairs AS (
    SELECT DISTINCT a.id AS id_a, b.id AS id_b, abs(a.postmile - b.postmile)::DECIMAL(18, 3) AS miles_apart,
           levenshtein(a.letters, b.letters)::INT AS name_edits
    FROM entries a JOIN entries b USING (type_id, freeway_id, freeway_dir)
    WHERE a.id < b.id AND abs(a.postmile - b.postmile) <= 0.05
)
SELECT *, EXISTS (
    SELECT 1 FROM detector_versions a
    WHERE a.id = id_a AND a.version IN (SELECT version FROM detector_versions WHERE id = id_b)
) AS listed_together
FROM pairs WHERE name_edits <= 2
"""

NEW_DETECTORS = f"""
WITH winners AS (
    SELECT *,
           type_id IS NOT NULL AND id NOT IN (SELECT vds_id FROM detector_types) AS typed,
           district_id IS NOT NULL AND id NOT IN (SELECT vds_id FROM detector_districts) AS placed,
           freeway_id IS NOT NULL AND id NOT IN (SELECT vds_id FROM detector_freeways) AS routed,
           id NOT IN (SELECT vds_id FROM point_links) AS linked
    FROM release_feed WHERE id IS NOT NULL AND version IS NOT NULL AND id NOT IN (SELECT id FROM detectors)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC, sent_at DESC, line_id DESC) = 1
)
SELECT id, line_id, name, cal_pm, abs_pm, latitude, longitude, if(typed, type_id, NULL) AS type_id,
       if(placed, district_id, NULL) AS district_id, if(routed, freeway_id, NULL) AS freeway_id,
       if(routed, freeway_dir, NULL) AS freeway_dir, if(linked, gid, NULL) AS gid,
       list_where(['detector_districts', 'detector_freeways', 'detector_types', 'point_links'],
                  [placed, routed, typed, linked]) AS added_to
FROM winners LEFT JOIN ({POINT_LINK_SUGGESTIONS.replace("FROM detectors", "FROM winners")}) USING (id)
"""
