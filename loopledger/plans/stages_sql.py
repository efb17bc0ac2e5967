"""DuckDB SQL for the intermediate pipeline stages. Expects a view named after each source table."""

from loopledger.plans.history_sql import GEOJSON, ROUNDED_POINTS, YEARLY_HISTORY
from loopledger.plans.service_sql import (
    ACTIVE_DETECTORS,
    DISTRICT_MEMBERS,
    DISTRICT_SPANS,
)

RELEASES_SINCE = "SELECT * FROM detector_versions WHERE year(version) >= 2014"
RELEASES_IN_YEARS = (
    "SELECT * FROM detector_versions WHERE year(version) IN (2012, 2014)"
)
RELEASES_WITH_YEAR = "SELECT *, year(version)::INT AS year FROM detector_versions"

DETECTORS_WITH_RELEASES = (
    "SELECT * FROM detectors LEFT JOIN detector_versions USING (id)"
)
DETECTORS_WITH_LINKS = "SELECT * FROM detectors LEFT JOIN point_links ON vds_id = id"

LINKS_WITH_GEOMETRY = (
    "SELECT vds_id, p.* FROM point_links l LEFT JOIN geo_points p ON p.gid = l.gid"
)
LINKS_WITH_POINT_KEYS = f"SELECT vds_id, gid FROM ({LINKS_WITH_GEOMETRY})"

_LINKS_JOIN_TEMPLATE = "SELECT *, count(*) AS copies FROM point_links LEFT JOIN {} USING (vds_id) GROUP BY ALL"
LINKS_WITH_TYPES = _LINKS_JOIN_TEMPLATE.format("detector_types")
LINKS_WITH_DISTRICTS = _LINKS_JOIN_TEMPLATE.format("detector_districts")
LINKS_WITH_FREEWAYS = _LINKS_JOIN_TEMPLATE.format("detector_freeways")

CONFIGURATIONS = """
SELECT d.*, lanes, segment_length, freeway_id, freeway_dir, type_id, district_id, year(version)::INT AS year, p.gid,
       coalesce(list(version ORDER BY version) FILTER (version IS NOT NULL), []) AS versions
FROM detectors d
LEFT JOIN detector_versions v ON v.id = d.id
LEFT JOIN point_links l ON l.vds_id = d.id
LEFT JOIN detector_types t ON t.vds_id = l.vds_id
LEFT JOIN detector_districts s ON s.vds_id = l.vds_id
LEFT JOIN detector_freeways f ON f.vds_id = l.vds_id
LEFT JOIN geo_points p ON p.gid = l.gid
GROUP BY ALL
"""

SORTED_RELEASE_DATES = f"""
SELECT *, list_min(versions) AS first_version, list_max(versions) AS last_version FROM ({CONFIGURATIONS})
"""

CONFIGURATIONS_WITH_DATE_TEXTS = """
SELECT id, year(version)::INT AS year, lanes, segment_length,
       list(strftime(version, '%Y-%m-%d') ORDER BY version) AS versions
FROM detector_versions GROUP BY ALL
"""

POINTS_AS_GEOJSON = f"SELECT *, {GEOJSON} AS geojson FROM ({ROUNDED_POINTS})"

_BUSIEST_DETECTOR_TEMPLATE = "SELECT id FROM ({}) SEMI JOIN detectors USING (id) GROUP BY id ORDER BY count(*) DESC, id LIMIT 1"

BUSIEST_DETECTOR_HISTORY = f"""
SELECT * FROM ({YEARLY_HISTORY}) WHERE id = ({_BUSIEST_DETECTOR_TEMPLATE.format("SELECT * FROM detector_versions")})
"""

BUSIEST_DETECTOR_RECENT_HISTORY = f"""
SELECT * FROM ({YEARLY_HISTORY}) WHERE year >= 2014 AND id = ({_BUSIEST_DETECTOR_TEMPLATE.format(RELEASES_SINCE)})
"""

RELEASES_WITH_DISTRICTS = (
    f"SELECT * FROM detector_versions JOIN ({DISTRICT_MEMBERS}) USING (id)"
)

DISTRICT_UPDATES = f"""
SELECT district, max(version) AS latest_update FROM ({RELEASES_WITH_DISTRICTS}) GROUP BY district
"""

SPANS_WITH_ENDPOINTS = f"""
SELECT s.id, latest, deployed, district, f.lanes AS deployed_lanes, f.segment_length AS deployed_length,
       l.lanes AS latest_lanes, l.segment_length AS latest_length
FROM ({DISTRICT_SPANS}) s
JOIN detector_versions f ON f.id = s.id AND f.version = deployed
JOIN detector_versions l ON l.id = s.id AND l.version = latest
"""

ACTIVE_PER_DISTRICT = f"""
SELECT district, latest_update, count(DISTINCT id) AS detectors, count(*) AS "rows"
FROM ({ACTIVE_DETECTORS}) GROUP BY ALL
"""

YEARS_PER_DOCUMENT = f"""
SELECT id::VARCHAR AS doc_id, list(year::VARCHAR ORDER BY year) AS years, list(n ORDER BY year) AS records
FROM (SELECT id, year, count(*) AS n FROM ({YEARLY_HISTORY}) WHERE year IS NOT NULL GROUP BY ALL) GROUP BY id
"""

DOCUMENTS_TO_UPDATE = f"""
SELECT * FROM stored_docs
WHERE doc_id IN (SELECT id::VARCHAR FROM ({RELEASES_SINCE}) JOIN detectors USING (id))
"""

ARCHIVED_DATES = """
SELECT id, year, versions, list_sort(list_filter(
    list_transform(
        string_split(coalesce(versions, ''), ','),
        lambda piece: regexp_extract(piece, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    ),
    lambda found: found <> ''
)) AS dates
FROM legacy_rows
"""
