"""Reference SQL for the catalog and imagery jobs."""

from landlattice.plans.sql import shared as S

_MATCHES_SCENE_FILTER = (
    "cloud_cover < 10 AND date_trunc('month', sensed_at) = DATE '2023-01-01'"
)
_IS_LATEST_SCENE = (
    "row_number() OVER (PARTITION BY place_id ORDER BY sensed_at DESC, scene_id) = 1"
)

LOAD_SCENE_CATALOG = f"""
SELECT * EXCLUDE (assets), coalesce(array_to_string(list_sort(json_keys(assets)), ','), '') AS bands
FROM {S.CURRENT_ITEMS}"""

PLACE_BOUNDS = f"""
SELECT ucl_code11, ucl_name11, place_id, west, south, east, north
FROM cities LEFT JOIN {S.PLACE_BOXES} ON lower(trim(ucl_name11, ' ')) = lower(trim(place_name, ' '))
QUALIFY row_number() OVER (PARTITION BY ucl_code11 ORDER BY importance DESC NULLS LAST, place_id) = 1"""

SEARCH_SCENES = f"""
SELECT place_id, scene_id, sensed_at, cloud_cover FROM {S.intersecting_scenes(S.PLACE_BOXES)} WHERE {_MATCHES_SCENE_FILTER}"""


def _latest_scene_assets_sql(places: str) -> str:
    return f"""SELECT place_id, band, scene_id, sensed_at, json_extract_string(assets, '$.' || band || '.href') AS href
    FROM (SELECT *, unnest(['B04', 'B03', 'B02', 'B08']) AS band
        FROM (SELECT * FROM {S.intersecting_scenes(places)} WHERE {_MATCHES_SCENE_FILTER} QUALIFY {_IS_LATEST_SCENE}))"""


FIRST_SCENE_BAND_ASSETS = _latest_scene_assets_sql(S.PLACE_BOXES)

_SELECTED_ASSETS = _latest_scene_assets_sql(f"({PLACE_BOUNDS})")
_SELECTED_TILES = f"(SELECT * FROM {S.COMPLETE_TILES} SEMI JOIN ({_SELECTED_ASSETS}) USING (scene_id, band, href))"
PLACE_TO_PIXEL_TABLE = f"""
SELECT scene_id, pixel_row, pixel_col, x, y, red, green, blue
FROM {S.aligned_pixels(_SELECTED_TILES)} WHERE red + green + blue IS NOT NULL"""

SCENE_SEARCH_TO_BAND_PIXELS = f"""
WITH picked AS (SELECT * FROM {S.COMPLETE_TILES} SEMI JOIN ({FIRST_SCENE_BAND_ASSETS}) USING (scene_id, band, href))
SELECT scene_id, pixel_row, pixel_col, 7899 AS srid, x, y, red, green, blue, nir, (nir - red) / (nir + red) AS ndvi
FROM {S.aligned_pixels("picked")} WHERE red > 0 AND green > 0 AND blue > 0 AND nir > 0"""

SCENE_COVERAGE_BY_MONTH = f"""
SELECT place_id, date_trunc('month', sensed_at)::DATE AS month_start, count(*) AS scenes,
    count(*) FILTER (cloud_cover < 10) AS low_cloud_scenes,
    first(scene_id ORDER BY cloud_cover NULLS LAST, sensed_at DESC, scene_id) AS best_scene_id,
    min(cloud_cover) AS best_cloud_cover
FROM {S.intersecting_scenes(S.PLACE_BOXES)} GROUP BY ALL"""

BAND_ALIGNMENT_REPORT = """
SELECT scene_id, tile_row, tile_col, count(*)::INT AS bands,
    (count(*) FILTER (len(pixels) IS DISTINCT FROM width * height))::INT AS damaged,
    count(DISTINCT (width, height, x0, y0))::INT AS grids,
    CASE WHEN bands < 4 THEN 'missing_band' WHEN damaged > 0 THEN 'damaged' WHEN grids > 1 THEN 'misaligned'
        ELSE 'ok' END AS status
FROM (SELECT DISTINCT * FROM band_tiles WHERE band IN ('B02', 'B03', 'B04', 'B08'))
GROUP BY scene_id, tile_row, tile_col"""

TRUE_COLOUR_COMPOSITE = f"""
SELECT scene_id, pixel_row, pixel_col, (red - low) / spread AS red, (green - low) / spread AS green,
    (blue - low) / spread AS blue
FROM (SELECT *, min(least(red, green, blue)) OVER (PARTITION BY scene_id) AS low,
        nullif(max(greatest(red, green, blue)) OVER (PARTITION BY scene_id) - low, 0) AS spread
    FROM {S.aligned_pixels()} WHERE red + green + blue IS NOT NULL)"""

NDVI_PIXELS = f"""
SELECT scene_id, pixel_row, pixel_col, x, y, (nir - red) / nullif(nir + red, 0) AS ndvi
FROM {S.aligned_pixels()} WHERE nir + red IS NOT NULL"""

MASK_CLOUD_PIXELS = f"""
SELECT scene_id, pixel_row, pixel_col, x, y, scl, IF(red > 0 AND scl IN (4, 5, 6), red, NULL) AS red
FROM {S.aligned_pixels()} p WHERE p.red IS NOT NULL"""

ZONAL_NDVI_BY_LOCALITY = f"""
SELECT ufi, locality, scene_id, count(*) AS pixels, avg(ndvi) AS mean_ndvi, min(ndvi) AS min_ndvi, max(ndvi) AS max_ndvi
FROM {S.points_inside_polygons(S.CLEAR_PIXELS, "localities", "x", "y")} JOIN localities ON ufi = polygon_id GROUP BY ALL"""

NDVI_AT_ADDRESSES = f"""
WITH clear AS MATERIALIZED {S.CLEAR_PIXELS},
under AS (
    SELECT ufi, x0, y0, floor((x - x0) / dx) AS across, floor((y - y0) / dy) AS down
    FROM {S.ADDRESSES} JOIN (SELECT DISTINCT x0, y0, dx, dy FROM clear)
        ON x BETWEEN x0 AND x0 + 32 * dx AND y BETWEEN y0 + 32 * dy AND y0)
SELECT ufi, scene_id, sensed_at, pixel_row, pixel_col, ndvi
FROM under JOIN clear USING (x0, y0) WHERE pixel_col % 32 = across AND pixel_row % 32 = down"""

NDVI_CHANGE = f"""
SELECT x, y, count(*)::INT AS views, min(sensed_at) AS first_at, max(sensed_at) AS last_at,
    arg_min(ndvi, sensed_at) AS first_ndvi, arg_max(ndvi, sensed_at) AS last_ndvi, last_ndvi - first_ndvi AS ndvi_change
FROM (SELECT * FROM {S.CLEAR_PIXELS}
    QUALIFY row_number() OVER (PARTITION BY x, y, sensed_at ORDER BY scene_id, pixel_row, pixel_col) = 1)
GROUP BY x, y HAVING views > 1"""

CLOUD_FREE_MOSAIC = f"""
SELECT *, (nir - red) / (nir + red) AS ndvi FROM (
    SELECT x, y, count(*)::INT AS views, median(red::DOUBLE) AS red, median(nir::DOUBLE) AS nir
    FROM {S.CLEAR_PIXELS} GROUP BY x, y)"""

BAND_OVERVIEWS = f"""
SELECT scene_id, band, factor, pixel_row // factor AS block_row, pixel_col // factor AS block_col,
    count(*) AS pixels, avg(value) AS mean_value
FROM (SELECT *, unnest([4, 16, 64]) AS factor FROM {S.pixels()}
    WHERE value > 0 AND band IN ('B02', 'B03', 'B04', 'B08'))
GROUP BY ALL"""

_TILE_CENTRES = S.with_lon_lat(
    f"(SELECT DISTINCT x0, y0, x0 + 16 * dx AS x, y0 + 16 * dy AS y FROM {S.COMPLETE_TILES} WHERE band = 'B04')"
)
_CANDIDATE_MAP_PIXELS = S.with_x_y(f"""(
    SELECT *, (across + 0.5) / 2 ^ 22 * 360 - 180 AS lon,
        degrees(2 * atan(exp(pi() * (1 - (down + 0.5) / 2 ^ 21))) - pi() / 2) AS lat
    FROM (SELECT x0, y0, across, middle + unnest(range(-reach, reach + 1)) AS down
        FROM (SELECT x0, y0, ceil(26 / cos(radians(lat)))::INT AS reach,
                ((lon + 180) / 360 * 2 ^ 22)::BIGINT + unnest(range(-reach, reach + 1)) AS across,
                ((1 - asinh(tan(radians(lat))) / pi()) * 2 ^ 21)::BIGINT AS middle
            FROM {_TILE_CENTRES})))""")
WARP_SCENES_TO_MAP_TILES = f"""
SELECT scene_id, (across // 256)::INT AS tile_x, (down // 256)::INT AS tile_y, (across % 256)::INT AS px,
    (down % 256)::INT AS py, max(value) AS red
FROM {_CANDIDATE_MAP_PIXELS} m JOIN {S.pixels()} p USING (x0, y0)
WHERE band = 'B04' AND value > 0
    AND pixel_col % 32 = floor((m.x - m.x0) / 10) AND pixel_row % 32 = floor((m.y0 - m.y) / 10)
GROUP BY ALL"""
