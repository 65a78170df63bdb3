"""Parse harvested STAC items, the JSON entries of a satellite catalog, into a typed DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame

from landlattice.execution import with_columns, with_columns_once
from landlattice.functions.geometry import BOX, polygons_from_parts, rectangle, vertex
from landlattice.functions.json import from_json_object
from landlattice.functions.projection import LON_LAT
from landlattice.functions.sql import is_finite
from landlattice.operators.features import first_per_group

# Parse the id as a variant, because a string field would also accept numbers and objects. Assets are variants too,
# so that one malformed asset does not invalidate the others.
ITEM_SCHEMA = """struct<id: variant, collection: string, bbox: array<double>,
    properties: struct<datetime: string, `eo:cloud_cover`: double>, assets: map<string, variant>>"""
SCENE_COLUMNS = (
    "scene_id",
    "harvest_id",
    "collection",
    "sensed_at",
    "cloud_cover",
    *BOX,
    "assets",
)

_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_RFC_3339_PATTERN = rf"^\d{{4}}-\d\d-\d\d[Tt ]{_HOUR_MINUTE_PATTERN}:(?:[0-5]\d|60)(?:\.\d+)?(?:[Zz]|[-+]{_HOUR_MINUTE_PATTERN})\z"


def _utc_timestamp_expr(column: str) -> str:
    """Build a SQL expression that parses an RFC 3339 timestamp to UTC, or null if it is invalid.

    Spark's built-in parser supports neither leap seconds nor offsets beyond 18 hours.
    """
    minute = f"try_cast(concat(left({column}, 10), ' ', substr({column}, 12, 5)) AS TIMESTAMP_NTZ)"
    micros = rf"bigint(concat(substr({column}, 18, 2), rpad(regexp_extract({column}, r'\.(\d+)'), 6, '0')))"
    offset_minutes = f"int(substr({column}, -6, 3)) * 60 + int(concat(substr({column}, -6, 1), right({column}, 2)))"
    delta_micros = f"{micros} - IF(right({column}, 1) IN ('Z', 'z'), 0, {offset_minutes}) * 60000000L"
    return f"IF({column} RLIKE r'{_RFC_3339_PATTERN}', timestampadd(MICROSECOND, {delta_micros}, {minute}), NULL)"


def parse_scene_items(harvests: DataFrame, column: str = "item_json") -> DataFrame:
    """Add the scene columns, with ``sensed_at`` in UTC, and a ``problem`` column that is null for valid items."""
    parsed_df = with_columns_once(
        with_columns_once(harvests, _json=from_json_object(column, ITEM_SCHEMA)),
        scene_id="IF(schema_of_variant(_json.value.id) = 'STRING', string(_json.value.id), NULL)",
        collection="_json.value.collection",
        sensed_at=_utc_timestamp_expr("_json.value.properties.datetime"),
        cloud_cover="_json.value.properties.`eo:cloud_cover`",
        **{bound: f"get(_json.value.bbox, {i})" for i, bound in enumerate(BOX)},
    )
    has_box = " AND ".join(
        [
            "array_size(_json.value.bbox) = 4",
            "west <= east",
            "south <= north",
            *map(is_finite, BOX),
        ]
    )
    error_expr = f"""CASE WHEN {column} IS NULL THEN 'no text'
        WHEN _json.is_object IS NULL THEN 'not a JSON object'
        WHEN scene_id IS NULL THEN 'no string id'
        WHEN ({has_box}) IS NOT TRUE THEN 'no usable bbox'
        WHEN sensed_at IS NULL THEN 'no RFC 3339 datetime' END"""
    parse_asset = "(band, asset) -> named_struct('href', try_variant_get(asset, '$.href', 'string'))"
    return with_columns(
        parsed_df,
        assets=f"transform_values(_json.value.assets, {parse_asset})",
        problem=error_expr,
    ).drop("_json")


def with_footprints(items: DataFrame, column: str = "item_json") -> DataFrame:
    """Add each parsed item's lon/lat ``footprint``: its geometry if a valid GeoJSON (multi)polygon, else its bbox.

    A valid polygon has at least one ring. Each ring must be closed and have at least four finite positions.
    """
    geom_type, coords = (
        f"get_json_object({column}, '$.geometry.{field}')"
        for field in ("type", "coordinates")
    )
    polygons = f"CASE {geom_type} WHEN 'Polygon' THEN concat('[', {coords}, ']') WHEN 'MultiPolygon' THEN {coords} END"
    is_position = (
        f"array_size(_at) >= 2 AND forall(_at, _number -> {is_finite('_number')})"
    )
    is_closed = "get(_ring, 0) = try_element_at(_ring, -1)"
    is_ring = f"array_size(_ring) >= 4 AND {is_closed} AND forall(_ring, _at -> {is_position})"
    is_polygon = f"array_size(_part) > 0 AND forall(_part, _ring -> {is_ring})"
    is_valid = f"array_size(footprint) > 0 AND forall(footprint, _part -> {is_polygon})"
    ring = f"transform(_ring, _at -> {vertex('_at[0]', '_at[1]')})"
    geom_expr = polygons_from_parts(
        f"transform(footprint, _part -> transform(_part, _ring -> {ring}))", LON_LAT
    )
    parsed_df = with_columns_once(
        items, footprint=f"from_json({polygons}, 'array<array<array<array<double>>>>')"
    )
    return with_columns_once(
        parsed_df, footprint=f"IF({is_valid}, {geom_expr}, {rectangle(*BOX, LON_LAT)})"
    )


def current_scenes(items: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the most recently harvested valid item for each scene ID, including any ``extra_columns``."""
    valid_df = items.where("problem IS NULL").select(*SCENE_COLUMNS, *extra_columns)
    return first_per_group(valid_df, ["scene_id"], "harvest_id DESC")


def get_rejected_items(items: DataFrame) -> DataFrame:
    return items.where("problem IS NOT NULL").select(
        "harvest_id", "harvested_at", "item_json", "problem"
    )
