"""Jobs that prepare web maps: styled feature layers, vector tiles, and base map and overlay requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from landlattice.execution import (
    with_columns,
    with_columns_once,
    materialize,
    aggregate_by,
)
from landlattice.functions import geometry as G
from landlattice.functions.projection import LON_LAT, STATE_GRID, WEB_MERCATOR
from landlattice.functions.wkt import geojson_type, point_wkt, to_wkt
from landlattice.operators.features import filter_equals, union_tables_with_source
from landlattice.operators.geometry import (
    bounds_to_polygons,
    explode_vertices,
    geometry_to_wkt,
    points_from_lonlat,
    buffer_points,
    reproject,
)
from landlattice.operators.hexgrid import with_cell_polygons, index_points, label_cells
from landlattice.operators.joins import join_contains, join_points_along_lines
from landlattice.operators.layers import (
    find_covering_tiles,
    to_geojson_features,
    build_wms_requests,
    build_tile_requests,
    overlay_layers,
)
from landlattice.operators.places import located_places
from landlattice.operators.tessellation import tessellate_lines
from landlattice.operators.vector_tiles import clip_to_tiles
from landlattice.plans.grids import compute_footprints
from landlattice.plans.indexing import find_polar_rejects, reject_table_name
from landlattice.plans.inputs import (
    DEFAULT_LOCALITY_PATTERN,
    DEFAULT_ROAD_NAME,
    FINE_RESOLUTION,
    ROAD_COLUMNS,
    read_infra_points,
    read_matching_localities,
    read_valid_points,
    read_valid_geometries,
    with_coordinates,
    with_geometry,
)
from landlattice.sources.datasets import DATASETS, read_dataset
from landlattice.sources.folders import Folder
from landlattice.sources.geojson import write_layers, write_tiles
from landlattice.sources.tables import DEFAULT_NAMESPACE, Namespace, register_view

# Path style options in the format web map libraries expect.
CELL_STYLE = {"color": "orange", "fillColor": "orange", "weight": 1, "fillOpacity": 0.5}
POLYGON_STYLE = {"color": "blue", "fillColor": "blue", "weight": 1, "fillOpacity": 0.3}
LINE_STYLE = {"color": "green", "weight": 2}
POINT_STYLE = {
    "color": "red",
    "fillColor": "red",
    "fill": True,
    "radius": 0.5,
    "fillOpacity": 0.6,
}

# Default map services. Layers are listed from bottom to top.
TILE_URL = (
    "https://maps.example/service?SERVICE=WMTS&VERSION=1.0.0&REQUEST=GetTile&LAYER=CARTO_WM_256&STYLE=default"
    "&FORMAT=image/png&TILEMATRIXSET=EPSG:3857:256&TILEMATRIX={z}&TILEROW={y}&TILECOL={x}"
)
IMAGE_SERVICE = "https://maps.example/wms"
IMAGE_LAYERS = ("CARTO_WM_256", "overlay:flood_history")

# SRIDs supported for rendering raster footprints. Files on the national grid are reported instead.
_SUPPORTED_SRIDS = (LON_LAT, WEB_MERCATOR, STATE_GRID)


def _map_folder(spark: SparkSession, name: str, output_dir: str | None) -> str:
    return f"{output_dir}/{name}" if output_dir else Namespace(spark).folder(name)


def _save_map(
    layers: dict[str, DataFrame], name: str, output_dir: str | None
) -> DataFrame:
    """Write GeoJSON per layer, overwriting the folder ``name`` in ``output_dir`` or the default namespace."""
    features = overlay_layers(layers)
    return write_layers(features, _map_folder(features.sparkSession, name, output_dir))


def _point_layer(pairs: DataFrame, tooltip: str) -> DataFrame:
    points = pairs.selectExpr(
        "ufi AS source_id", f"{tooltip} AS tooltip", "lon", "lat"
    ).distinct()
    return to_geojson_features(
        points_from_lonlat(points).drop("lon", "lat"), POINT_STYLE
    )


def _containment_layers(
    points: DataFrame, polygons: DataFrame, point_tooltip: str, cell_tooltip: str
):
    """Build point-in-polygon map layers. ``polygons`` must have ``polygon_id``, ``polygon_tooltip`` and ``geom``."""
    polygons = materialize(polygons)
    pairs = materialize(index_points(join_contains(points, polygons), FINE_RESOLUTION))
    cells = pairs.selectExpr("h3 AS source_id", f"{cell_tooltip} AS tooltip").distinct()
    matched_polygons = polygons.join(
        pairs.select("polygon_id").distinct().hint("merge"), "polygon_id", "left_semi"
    )
    distinct_polygons = aggregate_by(
        matched_polygons.selectExpr(
            "polygon_id", "polygon_tooltip AS tooltip", "geom.parts AS parts"
        ),
        ["tooltip", "parts"],
        source_id="min(polygon_id)",
    )
    geom_expr = G.polygons_from_parts("parts", LON_LAT)
    return {
        "cells": to_geojson_features(
            with_cell_polygons(cells, "source_id"), CELL_STYLE
        ),
        "polygons": to_geojson_features(
            distinct_polygons.selectExpr(
                "source_id", "tooltip", f"{geom_expr} AS geom"
            ),
            POLYGON_STYLE,
        ),
        "points": _point_layer(pairs, point_tooltip),
    }


def locality_infra_map(
    spark: SparkSession,
    data_dir: str,
    pattern: str = DEFAULT_LOCALITY_PATTERN,
    output_dir: str | None = None,
) -> DataFrame:
    """Write H3 cell, locality and point layers for the infrastructure in localities matching ``pattern``."""
    localities = read_matching_localities(spark, data_dir, pattern).toDF(
        "polygon_id", "polygon_tooltip", "geom"
    )
    layers = _containment_layers(
        read_infra_points(spark, data_dir),
        localities,
        "ftype_code",
        cell_tooltip="ftype_code",
    )
    return _save_map(layers, "locality_infra_map", output_dir)


def flood_map(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write H3 cell, flood extent and point layers for the flooded addresses."""
    floods = read_valid_geometries(spark, data_dir, "flood_extents")
    floods = floods.selectExpr(
        "feature_id AS polygon_id", "flood_obs_ AS polygon_tooltip", "geom"
    )
    addresses = read_valid_points(spark, data_dir, "addresses").select(
        "ufi", "ezi_address", "lon", "lat"
    )
    layers = _containment_layers(
        addresses, floods, "ezi_address", cell_tooltip="polygon_tooltip"
    )
    return _save_map(layers, "flood_map", output_dir)


def named_road_map(
    spark: SparkSession,
    data_dir: str,
    road_name: str = DEFAULT_ROAD_NAME,
    output_dir: str | None = None,
) -> DataFrame:
    """Write map layers for the named road's segments and the infrastructure points that share an H3 cell.

    Segments too close to a pole to index are written to the sibling Parquet folder ``named_road_map_rejects``.
    """
    roads = filter_equals(
        read_valid_geometries(spark, data_dir, "roads"), "ezi_rdname", road_name
    )
    roads = roads.selectExpr("ufi AS source_id", "left_loc AS tooltip", "geom")
    chips = tessellate_lines(roads.drop("tooltip"), FINE_RESOLUTION).select(
        "source_id", "cellid"
    )
    pairs = materialize(
        join_points_along_lines(
            index_points(read_infra_points(spark, data_dir), FINE_RESOLUTION), chips
        )
    )
    matched_roads = roads.join(
        pairs.select("source_id").distinct().hint("merge"), "source_id", "left_semi"
    )
    layers = {
        "lines": to_geojson_features(matched_roads, LINE_STYLE),
        "points": _point_layer(pairs, "ftype_code"),
    }
    with Folder(
        spark, _map_folder(spark, reject_table_name("named_road_map"), output_dir)
    ).replacement() as folder:
        find_polar_rejects(roads, FINE_RESOLUTION).write.parquet(folder, "append")
    return _save_map(layers, "named_road_map", output_dir)


def road_and_infra_map_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid roads and infrastructure points as labelled GeoJSON features.

    Also registers both layers, with lon/lat WKT, as the views ``bronze_road_4326`` and ``bronze_road_infra_4326``.
    """
    roads = with_geometry(read_dataset(spark, data_dir, "roads"), "roads")
    points = with_coordinates(read_dataset(spark, data_dir, "road_infra"))
    register_view(
        roads.selectExpr(*ROAD_COLUMNS, f"{to_wkt('geom')} AS geom_4326"),
        "bronze_road_4326",
    )
    wkt_expr = f"{point_wkt('lon', 'lat')} AS geom_4326"
    register_view(
        points.selectExpr("ufi", "pfi", "ftype_code", wkt_expr),
        "bronze_road_infra_4326",
    )

    points = points_from_lonlat(
        points.where("lon IS NOT NULL")
        .select("ufi", "ftype_code", "lon", "lat")
        .distinct()
    )
    layers = {
        "roads": roads.where("geom IS NOT NULL").selectExpr(
            "ufi AS source_id", "ezi_rdname AS tooltip", "geom"
        ),
        "road_infra": points.selectExpr(
            "ufi AS source_id", "ftype_code AS tooltip", "geom"
        ),
    }
    return to_geojson_features(
        with_columns(
            union_tables_with_source(layers), geometry_type=geojson_type("geom")
        )
    )


def publish_vector_map_tiles(
    spark: SparkSession,
    data_dir: str,
    min_zoom: int = 10,
    max_zoom: int = 13,
    output_dir: str | None = None,
) -> DataFrame:
    """Clip roads, localities and flood extents to map tiles, as GeoJSON features with each clipped part's centroid.

    Overwrites the folder ``vector_tiles`` in ``output_dir`` or the default namespace. Use ``geojson.read_tile``
    to read a single tile.
    """
    layers = {
        layer: read_valid_geometries(spark, data_dir, layer, WEB_MERCATOR).selectExpr(
            f"{DATASETS[layer].key} AS source_id", f"{tooltip} AS tooltip", "geom"
        )
        for layer, tooltip in {
            "roads": "ezi_rdname",
            "localities": "locality",
            "flood_extents": "flood_obs_",
        }.items()
    }
    clipped_df = clip_to_tiles(union_tables_with_source(layers), min_zoom, max_zoom)
    features = to_geojson_features(
        reproject(clipped_df, LON_LAT, from_srid=WEB_MERCATOR)
    ).select(
        "zoom",
        "tile_x",
        "tile_y",
        "layer",
        "source_id",
        "tooltip",
        "part_x",
        "part_y",
        "feature",
    )
    return write_tiles(features, _map_folder(spark, "vector_tiles", output_dir))


def cities_and_footprints_map(
    spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Write the ``cities`` and ``raster_footprints`` tables and return both as overlaid map layers.

    Raster files that cannot be rendered are recorded in ``undrawn_rasters``, with the reason.
    """
    tables = Namespace(spark, namespace)
    raster_files = read_dataset(spark, data_dir, "raster_files").selectExpr(
        "file_path AS name", "content"
    )
    stored_dfs = tables.overwrite_tables(
        {
            "cities": read_dataset(spark, data_dir, "cities"),
            "raster_footprints": compute_footprints(raster_files),
        }
    )
    has_supported_srid = f"(srid IN {_SUPPORTED_SRIDS}) IS TRUE"
    tables.materialize_query(
        "undrawn_rasters",
        f"""SELECT file_path, srid, coalesce(problem, 'the coordinate system is absent or unknown') AS problem
        FROM {tables.identifier('raster_footprints')} WHERE NOT {has_supported_srid}""",
    )

    footprints = reproject(
        bounds_to_polygons(
            stored_dfs["raster_footprints"].where(has_supported_srid),
            G.PLANE_BOX,
            "srid",
        ),
        LON_LAT,
    )
    cities = with_geometry(stored_dfs["cities"], "cities").where("geom IS NOT NULL")
    layers = {
        "cities": cities.selectExpr(
            "string(ucl_code11) AS source", "ucl_name11 AS tooltip", "geom"
        ),
        "footprints": footprints.selectExpr(
            "file_path AS source", "string(NULL) AS tooltip", "geom"
        ),
    }
    return to_geojson_features(overlay_layers(layers))


def occupied_cell_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label, boundary and point count of each fine-resolution H3 cell containing road infrastructure."""
    cells = aggregate_by(
        index_points(read_infra_points(spark, data_dir), FINE_RESOLUTION),
        ["h3"],
        points="count(DISTINCT ufi)",
    )
    cell_polygons = geometry_to_wkt(with_cell_polygons(label_cells(cells)), "outline")
    return with_columns(cell_polygons, **G.bounds("geom")).select(
        "label", "points", "outline", *G.BOX
    )


def base_map_tile_requests(
    spark: SparkSession,
    data_dir: str,
    template: str = TILE_URL,
    min_zoom: int = 0,
    max_zoom: int = 20,
) -> DataFrame:
    """Build requests for base map tiles containing addresses at each zoom, with address counts. Nothing is fetched."""
    addresses = (
        read_valid_points(spark, data_dir, "addresses")
        .select("ufi", "lon", "lat")
        .distinct()
    )
    return build_tile_requests(
        addresses, template, min_zoom, max_zoom
    ).withColumnRenamed("points", "addresses")


def overlay_image_requests(
    spark: SparkSession,
    data_dir: str,
    zoom: int = 13,
    service: str = IMAGE_SERVICE,
    layers: Sequence[str] = IMAGE_LAYERS,
) -> DataFrame:
    """Build WMS requests for base map and overlay images covering each flood's bounding box. Nothing is fetched."""
    flood_bounds = with_columns_once(
        read_valid_geometries(spark, data_dir, "flood_extents"), **G.bounds("geom")
    )
    return build_wms_requests(
        find_covering_tiles(flood_bounds, zoom), zoom, service, layers
    )


def place_radius_circles(
    spark: SparkSession, data_dir: str, metres: float = 1000.0, segments: int = 64
) -> DataFrame:
    """Return the vertices of a circular buffer around each gazetteer place.

    Also registers the view ``place_circles``, with each place's ``point`` geometry and ``circle`` polygon.
    """
    places = located_places(read_dataset(spark, data_dir, "gazetteer"))
    places = places.selectExpr(
        "place_id", "place_name", "lon AS centre_lon", "lat AS centre_lat"
    )
    points = points_from_lonlat(places, "centre_lon", "centre_lat", output="point")
    circles = register_view(
        buffer_points(points, metres, segments, point="point"), "place_circles"
    )
    vertices = explode_vertices(circles.drop("point"), "circle")
    return vertices.selectExpr(
        *places.columns, "vertex_no - 1 AS vertex", "x AS lon", "y AS lat"
    )
