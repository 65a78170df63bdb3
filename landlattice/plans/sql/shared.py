"""Shared subqueries for geometry parsing, point-in-polygon tests, catalog items and pixels."""

from __future__ import annotations

_NUMBER_PATTERN = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?"

# EPSG:7899 parameters: eccentricity, cone constant, scale a * F and radius at the latitude of origin.
_E = "0.08181919104281579e0"
_N = "-0.60184610505263e0"
_AF = "-12849334.583618212e0"
_RHO0 = "-8472630.518464573e0"


def with_lon_lat(table: str) -> str:
    """Return SQL that adds lon and lat by inverse-projecting x and y with fixed-point iteration."""
    return f"""(SELECT * EXCLUDE (t), 145 + degrees(atan2(2500000 - x, y - 2500000 - ({_RHO0})) / ({_N})) AS lon,
        degrees(list_reduce([0e0, 0, 0, 0, 0, 0, 0, 0, 0], lambda phi, step:
            pi() / 2 - 2 * atan(t * pow((1 - {_E} * sin(phi)) / (1 + {_E} * sin(phi)), {_E} / 2)))) AS lat
    FROM (SELECT *, pow(-sqrt((x - 2500000) ^ 2 + (y - 2500000 - ({_RHO0})) ^ 2) / ({_AF}), 1 / ({_N})) AS t
        FROM {table}))"""


def with_x_y(table: str) -> str:
    """Return SQL that adds x and y by projecting lon and lat."""
    return f"""(SELECT * EXCLUDE (s, rho), 2500000 + rho * sin(({_N}) * radians(lon - 145)) AS x,
        2500000 + ({_RHO0}) - rho * cos(({_N}) * radians(lon - 145)) AS y
    FROM (SELECT *, {_E} * sin(radians(lat)) AS s,
        ({_AF}) * pow(tan(pi() / 4 - radians(lat) / 2) / pow((1 - s) / (1 + s), {_E} / 2), {_N}) AS rho FROM {table}))"""


def with_coordinates(table: str) -> str:
    """Return SQL that adds x, y, lon and lat to every row of a point layer, with nulls for invalid geometry."""
    pattern = (
        rf"(?i)^\s*POINT\s*\(\s*({_NUMBER_PATTERN})\s+({_NUMBER_PATTERN})\s*\)\s*$"
    )
    return with_lon_lat(
        f"""(SELECT * EXCLUDE (a, b), IF(isfinite(a + b), a, NULL) AS x,
        IF(isfinite(a + b), b, NULL) AS y
        FROM (SELECT *, try_cast(regexp_extract(geometry, '{pattern}', 1) AS DOUBLE) AS a,
            try_cast(regexp_extract(geometry, '{pattern}', 2) AS DOUBLE) AS b FROM {table}))"""
    )


def points(table: str) -> str:
    return f"(SELECT * FROM {with_coordinates(table)} WHERE x IS NOT NULL)"


def vertices(table: str) -> str:
    """Return SQL for the vertices of the valid geometries in roads, localities or flood_extents.

    The output columns are id, line_no, vertex_no, x, y, lon and lat.
    """
    id_col = "feature_id" if table == "flood_extents" else "ufi"
    line_pattern = r"\(p(?:,p)*\)"
    multiline_pattern = rf"\({line_pattern}(?:,{line_pattern})*\)"
    if table == "roads":
        wkt_pattern = f"LINESTRING{line_pattern}|MULTILINESTRING{multiline_pattern}"
        is_valid = "len(line) >= 2"
    else:
        wkt_pattern = rf"POLYGON{multiline_pattern}|MULTIPOLYGON\({multiline_pattern}(?:,{multiline_pattern})*\)"
        is_valid = "len(line) >= 4 AND line[1] = line[-1]"
    return with_lon_lat(
        rf"""(SELECT id, line_no::INT AS line_no, vertex_no::INT AS vertex_no, xy[1] AS x, xy[2] AS y
        FROM (
        SELECT id, line_no, unnest(line) AS xy, generate_subscripts(line, 1) AS vertex_no FROM (
            SELECT id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM (
                SELECT {id_col} AS id, [[regexp_extract_all(pair, '{_NUMBER_PATTERN}')::DOUBLE[] FOR pair IN string_split(body,
                    ',')]
                    FOR body IN regexp_extract_all(geometry, '\(([^()]*)\)', 1)] AS lines
                FROM {table}
                WHERE regexp_full_match(regexp_replace(
                    regexp_replace(upper(geometry), '{_NUMBER_PATTERN}\s+{_NUMBER_PATTERN}', 'p', 'g'), '\s', '', 'g'), '{wkt_pattern}'))
            WHERE list_bool_and([{is_valid} AND isfinite(list_sum(flatten(line))) FOR line IN lines]))))"""
    )


def edges(table: str, x: str = "x", y: str = "y") -> str:
    return f"""(SELECT id, line_no, vertex_no, {x} AS x1, {y} AS y1, lead({x}) OVER along AS x2,
        lead({y}) OVER along AS y2
        FROM {vertices(table)} WINDOW along AS (PARTITION BY id, line_no ORDER BY vertex_no) QUALIFY x2 IS NOT NULL)"""


def relate_points_to_polygons(
    point_table: str, polygon_table: str, x: str = "lon", y: str = "lat"
) -> str:
    """Return SQL that joins points to intersecting polygons, adding ``polygon_id`` and ``relation``.

    The relation is 'inside' for a point in the interior and 'border' for a point on the boundary.
    """
    return f"""(WITH probe AS MATERIALIZED (SELECT * FROM {point_table}), ring AS MATERIALIZED {edges(polygon_table, x, y)},
        box AS (SELECT id, min(x1) AS w, min(y1) AS s, max(x1) AS e, max(y1) AS n FROM ring GROUP BY id),
        near AS MATERIALIZED (SELECT id, px, py FROM (SELECT DISTINCT {x} AS px, {y} AS py FROM probe)
            JOIN box ON px BETWEEN w AND e AND py BETWEEN s AND n),
        tested AS (
            SELECT id AS polygon_id, px, py, CASE
                WHEN bool_or(side = 0 AND px BETWEEN least(x1, x2) AND greatest(x1, x2)) THEN 'border'
                WHEN count_if((y1 > py) != (y2 > py) AND (side > 0) = (y2 > y1)) % 2 = 1 THEN 'inside' END AS relation
            FROM (SELECT *, (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1) AS side FROM near JOIN ring USING (id)
                WHERE py BETWEEN least(y1, y2) AND greatest(y1, y2))
            GROUP BY id, px, py)
        SELECT probe.*, polygon_id, relation FROM probe JOIN tested ON {x} = px AND {y} = py
        WHERE relation IS NOT NULL)"""


def points_inside_polygons(
    point_table: str, polygon_table: str, x: str = "lon", y: str = "lat"
) -> str:
    return f"(SELECT * EXCLUDE (relation) FROM {relate_points_to_polygons(point_table, polygon_table, x, y)} WHERE relation = 'inside')"


def grid_centres(polygon_table: str, cell_size: int) -> str:
    """Return SQL for the centres of the square grid cells that intersect any polygon's bounding box."""
    return f"""(SELECT DISTINCT grid_x, grid_y, (grid_x + 0.5e0) * {cell_size} AS x, (grid_y + 0.5e0) * {cell_size} AS y FROM (
        SELECT grid_x, unnest(ys) AS grid_y FROM (
            SELECT unnest(generate_series(floor(min(x) / {cell_size})::BIGINT, floor(max(x) / {cell_size})::BIGINT)) AS grid_x,
                generate_series(floor(min(y) / {cell_size})::BIGINT, floor(max(y) / {cell_size})::BIGINT) AS ys
            FROM {vertices(polygon_table)} GROUP BY id)))"""


_EDGE_FRACTION = "((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1)) / nullif((x2 - x1) ^ 2 + (y2 - y1) ^ 2, 0)"
_CLAMPED_EDGE_FRACTION = f"least(greatest({_EDGE_FRACTION}, 0), 1)"
DISTANCE_TO_EDGE = f"sqrt((x - x1 - {_CLAMPED_EDGE_FRACTION} * (x2 - x1)) ^ 2 + (y - y1 - {_CLAMPED_EDGE_FRACTION} * (y2 - y1)) ^ 2)"


def is_near_edge(radius_m: int) -> str:
    return f"""x BETWEEN least(x1, x2) - {radius_m} AND greatest(x1, x2) + {radius_m}
        AND y BETWEEN least(y1, y2) - {radius_m} AND greatest(y1, y2) + {radius_m} AND {DISTANCE_TO_EDGE} <= {radius_m}"""


def nearest(point_table: str, feature_table: str, radius_m: int) -> str:
    """Return SQL for x, y, and the ``id`` and ``distance_m`` of the nearest line or ring within ``radius_m``."""
    return f"""(SELECT x, y, min(id) AS id, min(distance) AS distance_m FROM (
        SELECT x, y, id, {DISTANCE_TO_EDGE} AS distance
        FROM (SELECT DISTINCT x, y FROM {point_table}) JOIN {edges(feature_table)} ON {is_near_edge(radius_m)}
        QUALIFY distance <= min(distance) OVER (PARTITION BY x, y) + 1e-6) GROUP BY x, y)"""


ADDRESSES = f"(SELECT DISTINCT * FROM {points('addresses')})"
INFRA = f"(SELECT DISTINCT * FROM {points('road_infra')})"
FLOODED_ADDRESSES = f"""(SELECT a.*, feature_id, incident_n, flood_obs_, comments,
        IF(regexp_full_match(flood_obs_, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'), try_cast(flood_obs_ AS DATE),
            NULL) AS flood_day
    FROM {points_inside_polygons(points('addresses'), 'flood_extents')} a JOIN flood_extents ON feature_id = polygon_id)"""

PLACE_BOXES = """(SELECT * FROM (
    SELECT place_id, place_name, importance, try_cast(boundingbox[3] AS DOUBLE) AS west,
        try_cast(boundingbox[1] AS DOUBLE) AS south, try_cast(boundingbox[4] AS DOUBLE) AS east,
        try_cast(boundingbox[2] AS DOUBLE) AS north
    FROM gazetteer WHERE len(boundingbox) = 4)
    WHERE west <= east AND south <= north AND isfinite(west + south + east + north))"""

CURRENT_ITEMS = r"""(SELECT * FROM (
    SELECT item ->> 'id' AS scene_id, harvest_id, item ->> 'collection' AS collection,
        try_cast(upper(item ->> '$.properties.datetime') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS sensed_at,
        try_cast(item ->> '$.properties."eo:cloud_cover"' AS DOUBLE) AS cloud_cover,
        try_cast(item ->> '$.bbox[0]' AS DOUBLE) AS west, try_cast(item ->> '$.bbox[1]' AS DOUBLE) AS south,
        try_cast(item ->> '$.bbox[2]' AS DOUBLE) AS east, try_cast(item ->> '$.bbox[3]' AS DOUBLE) AS north,
        json_extract(item, '$.assets') AS assets
    FROM (SELECT harvest_id, IF(json_valid(item_json), item_json, NULL)::JSON AS item FROM scene_items)
    WHERE json_type(item, '$.id') = 'VARCHAR' AND json_array_length(item, '$.bbox') = 4
        AND regexp_matches(item ->> '$.properties.datetime', '(?i)\d:\d\d:\d\d(\.\d+)?(Z|[-+]\d\d:\d\d)$'))
    WHERE sensed_at IS NOT NULL AND west <= east AND south <= north
    QUALIFY row_number() OVER (PARTITION BY scene_id ORDER BY harvest_id DESC) = 1)"""


def intersecting_scenes(places: str) -> str:
    return f"""(SELECT place_id, s.* FROM {places} p JOIN {CURRENT_ITEMS} s
        ON p.west <= s.east AND s.west <= p.east AND p.south <= s.north AND s.south <= p.north
        WHERE collection = 'sentinel-2-l2a')"""


COMPLETE_TILES = (
    "(SELECT DISTINCT * FROM band_tiles WHERE len(pixels) = width * height)"
)


def pixels(tiles: str = COMPLETE_TILES) -> str:
    return f"""(SELECT * EXCLUDE (place), 32 * tile_row + place // width AS pixel_row,
        32 * tile_col + place % width AS pixel_col,
        x0 + (place % width + 0.5e0) * dx AS x, y0 + (place // width + 0.5e0) * dy AS y
    FROM (SELECT * EXCLUDE (pixels, href), unnest(pixels) AS value, generate_subscripts(pixels, 1)::INT - 1 AS place
        FROM {tiles}))"""


def aligned_pixels(tiles: str = COMPLETE_TILES) -> str:
    """Return SQL that pivots bands into columns, with one row per pixel of each tile grid. Missing bands are null."""
    return f"""(SELECT * EXCLUDE (band, value), max(value) FILTER (band = 'B04') AS red,
        max(value) FILTER (band = 'B03') AS green, max(value) FILTER (band = 'B02') AS blue,
        max(value) FILTER (band = 'B08') AS nir, max(value) FILTER (band = 'SCL') AS scl FROM {pixels(tiles)}
        GROUP BY ALL)"""


CLEAR_PIXELS = f"""(SELECT *, (nir - red) / (nir + red) AS ndvi FROM {aligned_pixels()}
    WHERE red > 0 AND nir > 0 AND scl IN (4, 5, 6))"""

LATEST_ADDRESSES = "(SELECT * FROM addresses QUALIFY row_number() OVER (PARTITION BY pfi ORDER BY ufi DESC) = 1)"
EDITED_ADDRESSES = f"""(
    SELECT pfi, NULL::BIGINT AS edit_id, property_pfi, ezi_address, locality_name, postcode, geometry
    FROM {LATEST_ADDRESSES} ANTI JOIN address_edits USING (pfi)
    UNION ALL
    SELECT pfi, edit_id, property_pfi, ezi_address, locality_name, postcode, geometry FROM address_edits
    QUALIFY row_number() OVER (PARTITION BY pfi ORDER BY edited_at DESC, edit_id DESC) = 1 AND edit_kind != 'delete')"""
