"""DuckDB reference queries that compute the final results of the streaming jobs from the complete tables."""

from landlattice.plans.sql import shared as S

FLOOD_ALERTS = f"""
SELECT DISTINCT edit_id, pfi, edited_at, ezi_address, feature_id, incident_n
FROM {S.points_inside_polygons(S.points("address_edits"), "flood_extents")} JOIN flood_extents ON feature_id = polygon_id
WHERE edit_kind != 'delete'"""

FLOOD_OBSERVATIONS = f"""
SELECT ufi, count(DISTINCT feature_id) AS floods, min(flood_day) AS first_day, max(flood_day) AS last_day
FROM {S.FLOODED_ADDRESSES} GROUP BY ufi"""

LATEST_SCENE = f"""
SELECT place_id, count(*) OVER (PARTITION BY place_id) AS candidates, scene_id, sensed_at, cloud_cover
FROM {S.intersecting_scenes(S.PLACE_BOXES)} WHERE cloud_cover < 10
QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY sensed_at DESC, scene_id) = 1"""

NDVI_TILES = f"""
SELECT scene_id, tile_row, tile_col, count(ndvi)::INT AS pixels, avg(ndvi) AS mean_ndvi, min(ndvi) AS min_ndvi,
    max(ndvi) AS max_ndvi
FROM (SELECT *, (nir - red) / nullif(nir + red, 0) AS ndvi FROM {S.aligned_pixels()} WHERE nir + red IS NOT NULL)
GROUP BY scene_id, tile_row, tile_col"""
