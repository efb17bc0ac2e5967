"""DuckDB SQL for the service status jobs. Expects a view named after each source table."""

from loopledger.plans.history_sql import LOADED_RELEASES, DEDUPLICATED_RELEASES

LABEL_NUMBER = r"""CASE
    WHEN regexp_full_match(regexp_replace(cal_pm, '[^0-9.^]', '', 'g'), '[0-9]+\.?[0-9]*|\.[0-9]+')
    THEN TRY_CAST(regexp_replace(cal_pm, '[^0-9.^]', '', 'g') AS DECIMAL(18, 6)) END"""

DISTRICT_MEMBERS = """
SELECT DISTINCT vds_id AS id, district_id AS district FROM detector_districts WHERE district_id IS NOT NULL
"""

SINGLE_DISTRICT_DETECTORS = f"""
SELECT id, min(district) AS district FROM ({DISTRICT_MEMBERS}) JOIN detectors USING (id)
GROUP BY id HAVING count(*) = 1
"""

DISTRICT_SPANS = f"""
SELECT id, min(version) AS deployed, max(version) AS latest, district
FROM detector_versions JOIN ({DISTRICT_MEMBERS}) USING (id) GROUP BY ALL
"""

SPANS_WITH_UPDATES = f"""
SELECT *, max(latest) OVER (PARTITION BY district) AS latest_update FROM ({DISTRICT_SPANS})
"""

SPANS_IN_SERVICE = f"SELECT * EXCLUDE (latest) FROM ({SPANS_WITH_UPDATES}) WHERE latest = latest_update"

LOCATED_SPANS_IN_SERVICE = f"""
SELECT d.*, deployed, district, latest_update, p.gid, x, y, type_id AS vdstype, freeway_id, freeway_dir
FROM detectors d JOIN ({SPANS_IN_SERVICE}) USING (id)
LEFT JOIN point_links l ON l.vds_id = d.id
LEFT JOIN detector_types t ON t.vds_id = l.vds_id
LEFT JOIN detector_freeways f ON f.vds_id = l.vds_id
LEFT JOIN geo_points p ON p.gid = l.gid
"""

ACTIVE_DETECTORS = f"""
SELECT a.id, name, cal_pm, abs_pm, latitude, longitude, freeway_id, freeway_dir, vdstype, deployed,
       latest_update, f.lanes AS deployed_lanes, f.segment_length AS deployed_length,
       l.lanes AS latest_lanes, l.segment_length AS latest_length, district, gid, x, y,
       {LABEL_NUMBER} AS cal_pm_numeric
FROM ({LOCATED_SPANS_IN_SERVICE}) a
JOIN detector_versions f ON f.id = a.id AND f.version = deployed
JOIN detector_versions l ON l.id = a.id AND l.version = latest_update
"""

SERVICE_SPANS = f"""
WITH listings AS (
    SELECT DISTINCT id, district, version FROM detector_versions JOIN ({DISTRICT_MEMBERS}) USING (id)
), spans AS (
    SELECT id, district, min(version) AS deployed, max(version) AS latest, count(*) AS releases
    FROM listings GROUP BY ALL
)
SELECT id, district, deployed, latest, (latest - deployed)::INT AS days_listed, releases,
       count(*) FILTER (version BETWEEN deployed AND latest) - releases AS missed,
       min(version) FILTER (version > latest) AS retired_on, max(version) = latest AS in_service
FROM spans JOIN (SELECT DISTINCT district, version FROM listings) USING (district)
GROUP BY id, district, deployed, latest, releases
"""

_LISTINGS_AND_CALENDAR = f"""
listings AS (
    SELECT *, min(version) OVER (PARTITION BY id) AS deployed
    FROM ({DEDUPLICATED_RELEASES}) JOIN ({SINGLE_DISTRICT_DETECTORS}) USING (id)
), calendar AS (
    SELECT *, lag(version) OVER (PARTITION BY district ORDER BY version) AS previous_version
    FROM (SELECT DISTINCT district, version FROM listings)
)"""

DISTRICT_RELEASE_LOG = f"""
WITH {_LISTINGS_AND_CALENDAR}, carried AS (
    SELECT l.* REPLACE (c.version AS version)
    FROM listings l JOIN calendar c ON c.district = l.district AND c.previous_version = l.version
)
SELECT district, version, previous_version, count(n.id) AS listed,
       count(*) FILTER (n.deployed = n.version) AS added,
       count(*) FILTER (n.deployed < n.version AND o.id IS NULL) AS returned,
       count(*) FILTER (n.id IS NULL) AS dropped,
       count(*) FILTER (n.id = o.id AND (n.lanes IS DISTINCT FROM o.lanes
                        OR n.segment_length IS DISTINCT FROM o.segment_length)) AS reconfigured
FROM listings n FULL JOIN carried o USING (district, version, id) JOIN calendar USING (district, version)
GROUP BY 1, 2, 3
"""

REPORTING_GAPS = f"""
WITH {_LISTINGS_AND_CALENDAR}, pairs AS (
    SELECT id, district, version AS last_before,
           lead(version) OVER (PARTITION BY id ORDER BY version) AS first_after
    FROM listings
)
SELECT id, last_before, first_after, district, (first_after - last_before)::INT AS days,
       min(version) AS first_missed, count(*) AS missed_releases,
       greatest(year(first_after) - year(last_before) - 1, 0)::INT AS whole_years
FROM pairs JOIN calendar USING (district) WHERE version > last_before AND version < first_after
GROUP BY ALL
"""

YEAR_END_INVENTORY = f"""
WITH {_LISTINGS_AND_CALENDAR}, years AS (
    SELECT unnest(generate_series(min(year(version)), max(year(version))))::INT AS year FROM calendar
), standing AS (
    SELECT year, district, max(version) AS version FROM years JOIN calendar ON year(version) <= year
    GROUP BY ALL
)
SELECT year, id, district, version AS release_date, deployed, lanes, segment_length
FROM standing JOIN listings USING (district, version)
"""

REPLACEMENT_LINEAGE = """
WITH RECURSIVE spans AS (
    SELECT id, min(version) AS deployed, max(version) AS latest,
           (SELECT min(gid) FROM point_links WHERE vds_id = id) AS gid,
           (SELECT min(type_id) FROM detector_types WHERE vds_id = id) AS type_id,
           (SELECT min(freeway_id) FROM detector_freeways WHERE vds_id = id) AS freeway_id,
           (SELECT min(freeway_dir) FROM detector_freeways WHERE vds_id = id) AS freeway_dir
    FROM detectors JOIN detector_versions USING (id) GROUP BY id
), parents AS (
    SELECT own.id, first(other.id ORDER BY other.latest DESC, other.id) AS predecessor_id
    FROM spans own JOIN spans other USING (gid, type_id, freeway_id, freeway_dir)
    WHERE other.latest < own.deployed GROUP BY own.id
), descent AS (
    SELECT id, id AS root_id, 0 AS generation FROM spans ANTI JOIN parents USING (id)
    UNION ALL
    SELECT p.id, root_id, generation + 1 FROM parents p JOIN descent d ON d.id = p.predecessor_id
)
SELECT id, deployed, latest, predecessor_id, root_id, generation
FROM spans JOIN descent USING (id) LEFT JOIN parents USING (id)
"""

_ACTIVE_PER_ID = f"""
SELECT district, id, deployed, latest_update, count(*) AS view_rows, max(latest_lanes) AS latest_lanes,
       max(latest_length) AS latest_length
FROM ({ACTIVE_DETECTORS}) GROUP BY ALL
"""

ACTIVE_BEFORE_AND_AFTER_LOAD = f"""
WITH loaded_releases AS ({LOADED_RELEASES})
SELECT 'published' AS stage, * FROM ({_ACTIVE_PER_ID})
UNION ALL SELECT 'loaded', * FROM ({_ACTIVE_PER_ID.replace("detector_versions", "loaded_releases")})
"""
