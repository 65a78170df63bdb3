"""Reference SQL for the flood and address edit jobs."""

from landlattice.plans.sql import shared as S

ADDRESSES_IN_FLOOD_ZONES = f"""
SELECT ufi, pfi, property_pfi, ezi_address, locality_name, postcode, lon, lat, feature_id, flood_obs_, incident_n,
    comments
FROM {S.FLOODED_ADDRESSES}"""

FLOOD_EXPOSURE_BY_LOCALITY = f"""
SELECT l.ufi, locality, count(a.ufi) AS addresses, count(wet.ufi) AS flooded,
    flooded / nullif(addresses, 0) AS flooded_share
FROM localities l SEMI JOIN {S.vertices("localities")} ON id = l.ufi
LEFT JOIN {S.points_inside_polygons(S.ADDRESSES, "localities")} a ON polygon_id = l.ufi
LEFT JOIN (SELECT DISTINCT ufi FROM {S.FLOODED_ADDRESSES}) wet ON wet.ufi = a.ufi
GROUP BY l.ufi, locality"""

FLOOD_EXPOSURE_ROLLUP = f"""
SELECT (2 - grouping(incident_n) - grouping(flood_obs_))::INT AS depth, incident_n, flood_obs_,
    count(DISTINCT ufi) AS addresses, count(DISTINCT property_pfi) AS properties, count(DISTINCT feature_id) AS floods
FROM {S.FLOODED_ADDRESSES} GROUP BY ROLLUP (incident_n, flood_obs_)"""

REPEATEDLY_FLOODED_PROPERTIES = f"""
SELECT property_pfi, count(DISTINCT flood_day)::INT AS flood_days, min(flood_day) AS first_day,
    max(flood_day) AS last_day,
    max(gap)::INT AS longest_gap, count(DISTINCT ufi) AS addresses
FROM (SELECT *, flood_day - lag(flood_day) OVER (PARTITION BY property_pfi ORDER BY flood_day) AS gap
    FROM {S.FLOODED_ADDRESSES} WHERE flood_day IS NOT NULL AND property_pfi IS NOT NULL)
GROUP BY property_pfi HAVING flood_days > 1"""

DRY_ADDRESSES_NEAR_FLOODS = f"""
WITH dry AS MATERIALIZED (
    SELECT * FROM {S.ADDRESSES} ANTI JOIN {S.points_inside_polygons(S.ADDRESSES, "flood_extents", "x", "y")} USING (ufi))
SELECT ufi, ezi_address, id AS feature_id, distance_m FROM dry
JOIN {S.nearest("dry", "flood_extents", 100)} USING (x, y)"""

RASTERIZE_FLOODS = f"""
SELECT grid_x, grid_y, count(*)::INT AS floods, count(DISTINCT incident_n)::INT AS incidents,
    min(feature_id) AS first_feature_id
FROM {S.points_inside_polygons(S.grid_centres("flood_extents", 50), "flood_extents", "x", "y")} JOIN flood_extents
    ON feature_id = polygon_id
GROUP BY grid_x, grid_y"""

MERGE_ADDRESS_EDITS = (
    f"SELECT * EXCLUDE (geometry, x, y) FROM {S.with_coordinates(S.EDITED_ADDRESSES)}"
)

REFRESH_FLOOD_EXPOSURE = f"""
SELECT pfi, polygon_id AS feature_id,
    CASE WHEN earlier.x IS NULL THEN 'entered' WHEN later.x IS NULL THEN 'left' ELSE 'stayed' END AS outcome
FROM {S.points_inside_polygons(S.points(S.LATEST_ADDRESSES), "flood_extents")} earlier
FULL JOIN {S.points_inside_polygons(S.points(S.EDITED_ADDRESSES), "flood_extents")} later USING (pfi, polygon_id)"""
