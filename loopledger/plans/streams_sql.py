"""DuckDB SQL for the final results of the streaming jobs. Expects a view named after each source table."""

from loopledger.plans.service_sql import SPANS_WITH_UPDATES

YEARLY_CONFIGURATIONS = """
SELECT id, year(version)::INT AS year, lanes, segment_length, name, abs_pm,
       list(version::VARCHAR ORDER BY version) AS versions
FROM detector_versions JOIN detectors USING (id) GROUP BY ALL
"""

SERVICE_STATUS = f"""
WITH listings AS (
    SELECT district, id, latest AS version, latest = latest_update AS was_active FROM ({SPANS_WITH_UPDATES})
    UNION ALL
    SELECT district_id, id, version, false FROM release_feed
    WHERE district_id IS NOT NULL AND id IS NOT NULL AND version IS NOT NULL
)
SELECT district, id, max(version) AS latest, max(latest) OVER (PARTITION BY district) AS latest_update,
       bool_or(was_active) AS was_active, latest = latest_update AS is_active
FROM listings GROUP BY district, id
"""

INGESTED_LINES = """
SELECT line_id, id, version, sent_at, len(problems) = 0 AS accepted, problems FROM (
    SELECT DISTINCT *, list_filter([
        if(id IS NULL, 'no_id', NULL), if(version IS NULL, 'no_version', NULL),
        if(lanes < 0, 'negative_lanes', NULL), if(segment_length < 0, 'negative_length', NULL),
        if(abs(latitude) > 90, 'bad_latitude', NULL), if(abs(longitude) > 180, 'bad_longitude', NULL)
    ], lambda problem: problem IS NOT NULL) AS problems
    FROM release_feed
)
"""

CURRENT_ATTRIBUTES = """
WITH winners AS (
    SELECT id, name, cal_pm, abs_pm, latitude, longitude, version, line_id FROM release_feed
    WHERE id IS NOT NULL AND version IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC, sent_at DESC, line_id DESC) = 1
)
SELECT w.*, CASE WHEN d.id IS NULL THEN 'inserted'
                 WHEN (w.name, w.cal_pm, w.abs_pm, w.latitude, w.longitude) IS NOT DISTINCT FROM
                      (d.name, d.cal_pm, d.abs_pm, d.latitude, d.longitude) THEN 'unchanged'
                 ELSE 'updated' END AS action
FROM winners w LEFT JOIN detectors d ON d.id = w.id
UNION ALL
SELECT *, NULL, NULL, 'kept' FROM detectors ANTI JOIN winners USING (id)
"""

DAILY_ARRIVALS = """
SELECT day, district_id AS district, count(DISTINCT line_id) AS lines,
       count(*) - count(DISTINCT line_id) AS redeliveries, count(DISTINCT id) AS detectors,
       count(DISTINCT line_id) FILTER (day - version > 30) AS overdue, max(day - version)::INT AS max_lag_days
FROM (SELECT *, make_timestamp(epoch_us(sent_at))::DATE AS day FROM release_feed)
WHERE district_id IS NOT NULL GROUP BY day, district_id
"""

RELEASE_DELIVERIES = """
WITH paused AS (
    SELECT *, epoch_us(sent_at) - epoch_us(lag(sent_at) OVER sent) > 1800000000 AS after_pause
    FROM (SELECT DISTINCT * FROM release_feed WHERE district_id IS NOT NULL AND version IS NOT NULL)
    WINDOW sent AS (PARTITION BY district_id, version ORDER BY sent_at, line_id)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER sent AS delivery FROM paused
    WINDOW sent AS (PARTITION BY district_id, version ORDER BY sent_at, line_id)
)
SELECT district_id AS district, version, min(sent_at) AS started_at, max(sent_at) AS ended_at,
       count(*) AS lines, count(*) - count(id) AS unidentified
FROM numbered GROUP BY district_id, version, delivery
"""

RACING_PUTS = """
SELECT put_id, doc_id, p.sent_at, count(DISTINCT line_id) AS lines,
       first(line_id ORDER BY l.sent_at DESC, line_id DESC) AS last_line_id
FROM doc_puts p JOIN release_feed l
  ON l.id::VARCHAR = doc_id AND epoch_us(p.sent_at) - epoch_us(l.sent_at) BETWEEN 0 AND 3600000000
GROUP BY ALL
"""
