"""Reference SQL for the address, road, map and layer quality jobs."""

from landlattice.plans.sql import shared as S

_PLACES = "(SELECT * FROM gazetteer WHERE isfinite(lat + lon) AND lat BETWEEN -85 AND 85 AND lon BETWEEN -180 AND 180)"

ADDRESS_LOCALITY_MISMATCH = f"""
WITH holders AS (
    SELECT a.ufi, polygon_id, locality FROM {S.points_inside_polygons(S.ADDRESSES, "localities")} a JOIN localities l
        ON l.ufi = polygon_id)
SELECT ufi, locality_name,
    CASE WHEN count(polygon_id) = 0 THEN 'outside' WHEN locality_name IS NULL THEN 'unnamed'
        ELSE 'other_name' END AS reason,
    min(polygon_id) AS found_ufi, first(locality ORDER BY polygon_id) AS found_locality
FROM {S.ADDRESSES} LEFT JOIN holders USING (ufi)
GROUP BY ufi, locality_name HAVING bool_or(lower(trim(locality, ' ')) = lower(trim(locality_name, ' '))) IS NOT TRUE"""

NEAREST_ROAD_TO_ADDRESS = f"""
SELECT a.ufi, id AS road_ufi, ezi_rdname, distance_m
FROM {S.ADDRESSES} a LEFT JOIN {S.nearest(S.ADDRESSES, "roads", 500)} USING (x, y) LEFT JOIN roads ON roads.ufi = id"""

NEAREST_BRIDGES = f"""
SELECT ufi, nearness::INT AS nearness, found.bridge AS bridge_ufi, found.distance AS distance_m FROM (
    SELECT ufi, unnest(three) AS found, generate_subscripts(three, 1) AS nearness FROM (
        SELECT a.ufi, min({{'distance': sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2), 'bridge': b.ufi}}, 3) AS three
        FROM {S.ADDRESSES} a JOIN {S.INFRA} b ON ftype_code = 'bridge' GROUP BY a.ufi))"""

ADDRESSES_AROUND_PLACES = f"""
WITH near AS (
    SELECT place_id, ufi, property_pfi, 2 * 6371008.8 * asin(sqrt(sin(radians(a.lat - p.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(p.lat)) * sin(radians(a.lon - p.lon) / 2) ^ 2)) AS metres
    FROM {_PLACES} p JOIN {S.ADDRESSES} a ON a.lat BETWEEN p.lat - 0.01 AND p.lat + 0.01 WHERE metres <= 1000)
SELECT place_id, place_name, count(ufi) AS addresses, count(DISTINCT property_pfi) AS properties,
    min(metres) AS nearest_m
FROM {_PLACES} LEFT JOIN near USING (place_id) GROUP BY place_id, place_name"""

ADDRESS_WINDOW_LOOKUP = f"""
WITH held AS (
    SELECT place_id, ufi FROM {S.PLACE_BOXES} JOIN {S.ADDRESSES}
        ON lon BETWEEN west AND east AND lat BETWEEN south AND north)
SELECT place_id, count(ufi) AS addresses, min(ufi) AS first_ufi, max(ufi) AS last_ufi
FROM {S.PLACE_BOXES} LEFT JOIN held USING (place_id) GROUP BY place_id"""

INFRA_IN_NAMED_LOCALITIES = f"""
SELECT p.ufi, p.pfi, ftype_code, lon, lat, l.ufi AS locality_ufi, locality
FROM {S.points_inside_polygons(S.points("road_infra"), "localities")} p JOIN localities l ON l.ufi = polygon_id
WHERE locality ILIKE '%box hill%'"""

INFRA_CONTAINING_LOCALITY = f"""
SELECT p.ufi, p.ftype_code, polygon_id AS locality_ufi, locality, coalesce(relation, 'none') AS relation
FROM {S.INFRA} p LEFT JOIN {S.relate_points_to_polygons(S.INFRA, "localities", "x", "y")} r ON r.ufi = p.ufi
LEFT JOIN localities l ON l.ufi = polygon_id"""

INFRA_WITHIN_ROAD_BUFFER = f"""
SELECT id AS road_ufi, ezi_rdname, p.ufi AS infra_ufi, p.ftype_code, min({S.DISTANCE_TO_EDGE}) AS distance_m
FROM {S.INFRA} p JOIN {S.edges("roads")} ON {S.is_near_edge(25)} JOIN roads ON roads.ufi = id GROUP BY ALL"""

REPROJECT_ROAD_VERTICES = f"""
SELECT id AS ufi, line_no, vertex_no, x, y, lon, lat, 6378137 * radians(lon) AS web_x,
    6378137 * ln(tan(pi() / 4 + radians(lat) / 2)) AS web_y
FROM {S.vertices("roads")}"""

ROAD_TOPOLOGY_CHECK = f"""
WITH lines AS (SELECT id AS ufi, list([x, y] ORDER BY line_no, vertex_no) AS xy FROM {S.vertices("roads")} GROUP BY id),
ends AS (
    SELECT ufi, 'from' AS road_end, from_ufi AS node_ufi, xy[1] AS tip FROM roads JOIN lines USING (ufi)
    UNION ALL SELECT ufi, 'to', to_ufi, xy[-1] FROM roads JOIN lines USING (ufi))
SELECT ends.ufi, road_end, node_ufi,
    CASE WHEN node_ufi IS NULL THEN 'null_id' WHEN node.ufi IS NULL THEN 'unknown_node'
        WHEN x IS NULL THEN 'bad_node' ELSE 'displaced' END AS fault,
    sqrt((tip[1] - x) ^ 2 + (tip[2] - y) ^ 2) AS gap_m
FROM ends LEFT JOIN (SELECT DISTINCT * FROM {S.with_coordinates("road_infra")}) node ON node.ufi = node_ufi
WHERE gap_m IS NULL OR gap_m > 1"""

DISTANCE_TO_MAJOR_ROADS = f"""
WITH land AS (SELECT DISTINCT grid_x, grid_y, x, y
    FROM {S.points_inside_polygons(S.grid_centres("localities", 100), "localities", "x", "y")}),
highway AS (SELECT e.* FROM {S.edges("roads")} e JOIN roads ON ufi = id WHERE ftype_code = 'highway')
SELECT grid_x, grid_y, min({S.DISTANCE_TO_EDGE}) AS distance_m FROM land LEFT JOIN highway ON true
GROUP BY grid_x, grid_y"""

LOCALITY_ADJACENCY = f"""
WITH sides AS (
    SELECT DISTINCT id, locality, least([x1, y1], [x2, y2]) AS tail, greatest([x1, y1], [x2, y2]) AS head
    FROM {S.edges("localities")} JOIN localities ON ufi = id WHERE tail != head)
SELECT a.id AS ufi_a, b.id AS ufi_b, a.locality AS locality_a, b.locality AS locality_b, count(*) AS edges,
    sum(list_distance(tail, head)) AS border_m
FROM sides a JOIN sides b USING (tail, head) WHERE a.id < b.id GROUP BY ALL"""

DROP_EMPTY_COLUMNS = " UNION ALL ".join(
    f"""SELECT '{layer}' AS layer, column_name, (SELECT count(*) FROM {layer}) AS row_count, filled,
        filled = 0 AS dropped
    FROM (SELECT count(COLUMNS(*)) FROM {layer}) UNPIVOT (filled FOR column_name IN (COLUMNS(*)))"""
    for layer in ("roads", "road_infra", "localities", "addresses", "flood_extents")
)

_ROAD_STARTS = f"(SELECT * FROM roads LEFT JOIN {S.vertices('roads')} ON id = ufi AND line_no = 1 AND vertex_no = 1)"
PREVIEW_LAYERS = " UNION ALL ".join(
    f"""SELECT '{layer}' AS layer, (row_number() OVER (ORDER BY ufi))::INT AS row_no, ufi, {label_col} AS label, lon, lat
    FROM {subquery} QUALIFY row_no <= {row_limit}"""
    for layer, subquery, label_col, row_limit in (
        ("roads", _ROAD_STARTS, "ezi_rdname", 100),
        ("road_infra", S.with_coordinates("road_infra"), "ftype_code", 100),
        ("addresses", S.with_coordinates("addresses"), "ezi_address", 10),
    )
)

BASE_MAP_TILE_REQUESTS = f"""
SELECT zoom::INT AS zoom, across::INT AS tile_x, down::INT AS tile_y, count(*) AS addresses,
    'https://maps.example/service?SERVICE=WMTS&VERSION=1.0.0&REQUEST=GetTile&LAYER=CARTO_WM_256&STYLE=default'
    || '&FORMAT=image/png&TILEMATRIXSET=EPSG:3857:256&TILEMATRIX=' || zoom
    || '&TILEROW=' || down::INT || '&TILECOL=' || across::INT AS url
FROM (SELECT zoom, floor((lon + 180) / 360 * 2 ^ zoom) AS across,
        floor((1 - asinh(tan(radians(lat))) / pi()) / 2 * 2 ^ zoom) AS down
    FROM (SELECT lon, lat, unnest(range(21)) AS zoom FROM {S.ADDRESSES}))
WHERE least(across, down) >= 0 AND greatest(across, down) < 2 ^ zoom GROUP BY zoom, across, down"""

PLACE_RADIUS_CIRCLES = f"""
SELECT place_id, place_name, lon AS centre_lon, lat AS centre_lat, vertex::INT AS vertex,
    lon + degrees(atan2(sin(arc) * sin(bearing), cos(phi) * cos(arc) - sin(phi) * sin(arc) * cos(bearing))) AS lon,
    degrees(asin(sin(phi) * cos(arc) + cos(phi) * sin(arc) * cos(bearing))) AS lat
FROM (SELECT *, radians(lat) AS phi, 1000 / 6371008.8 AS arc, vertex * pi() / 32 AS bearing
    FROM (SELECT *, unnest(range(65)) AS vertex FROM {_PLACES}))"""
