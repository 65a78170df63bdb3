"""Data quality and exploration jobs for raw layers: previews, samples, search, geometry validation and profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landlattice.execution import with_columns, materialize, aggregate_by
from landlattice.functions import geometry as G
from landlattice.functions.projection import LON_LAT, STATE_GRID, convert_xy
from landlattice.functions.wkt import to_wkt
from landlattice.operators.features import (
    filter_name_like,
    preview,
    profile_columns,
    sample_features,
    union_tables_with_source,
)
from landlattice.operators.geometry import (
    explode_edges,
    geometry_from_wkb,
    with_point_coordinates,
    validate_wkt,
)
from landlattice.plans.inputs import (
    DEFAULT_LOCALITY_PATTERN,
    XY,
    read_valid_points,
    read_valid_geometries,
    with_geometry,
)
from landlattice.sources.datasets import DATASETS, read_dataset
from landlattice.sources.tables import DEFAULT_NAMESPACE, Namespace, register_view

RAW_LAYERS = ("roads", "road_infra", "localities", "addresses", "flood_extents")

# Label column and preview row limit for each large layer.
_PREVIEWS = {
    "roads": ("ezi_rdname", 100),
    "road_infra": ("ftype_code", 100),
    "addresses": ("ezi_address", 10),
}


def _reproject_to_lon_lat(df: DataFrame) -> DataFrame:
    lon, lat = convert_xy(*XY, STATE_GRID, LON_LAT)
    return with_columns(df, lon=lon, lat=lat).drop(*XY)


def preview_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows with the lowest IDs in each large layer, with their first vertex in lon/lat."""

    def preview_layer(layer: str, label_column: str, limit: int) -> DataFrame:
        preview_df = preview(
            read_dataset(spark, data_dir, layer).selectExpr(
                "ufi", f"{label_column} AS label", "geometry"
            ),
            limit,
            ["ufi"],
        )
        return with_point_coordinates(
            with_geometry(preview_df, layer, STATE_GRID), names=XY
        ).drop("geom")

    return _reproject_to_lon_lat(
        union_tables_with_source(
            {
                layer: preview_layer(layer, *settings)
                for layer, settings in _PREVIEWS.items()
            }
        )
    )


def sample_features_for_map(
    spark: SparkSession, data_dir: str, rows: int = 5000, seed: int = 0
) -> DataFrame:
    """Return a uniform, reproducible sample of each large layer, small enough for an interactive map."""
    layers = {
        "roads": with_point_coordinates(
            read_valid_geometries(spark, data_dir, "roads", STATE_GRID), names=XY
        ).select("ufi", *XY),
        "road_infra": read_valid_points(spark, data_dir, "road_infra", STATE_GRID)
        .select("ufi", *XY)
        .distinct(),
        "addresses": read_valid_points(spark, data_dir, "addresses", STATE_GRID)
        .select("ufi", *XY)
        .distinct(),
    }
    return _reproject_to_lon_lat(
        union_tables_with_source(
            {
                name: sample_features(df, rows, "ufi", seed)
                for name, df in layers.items()
            }
        )
    )


def search_localities_by_name(
    spark: SparkSession,
    data_dir: str,
    pattern: str = DEFAULT_LOCALITY_PATTERN,
    view: str = "matching_localities",
) -> DataFrame:
    """Return localities whose name matches a LIKE pattern, with lon/lat WKT and bounds, registered as ``view``."""
    localities = filter_name_like(
        read_dataset(spark, data_dir, "localities"), "locality", pattern
    )
    enriched_df = with_columns(
        with_geometry(localities, "localities"),
        geom_4326=to_wkt("geom"),
        vertices=G.vertex_count("geom"),
        **G.bounds("geom"),
    )
    return register_view(enriched_df.drop("geom"), view)


def drop_empty_columns(
    spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Write each raw layer to ``trimmed_<layer>`` without its all-null columns and return every column's profile."""
    layers = {
        layer: spark.read.parquet(f"{data_dir}/{layer}.parquet") for layer in RAW_LAYERS
    }
    profiles = union_tables_with_source(
        {layer: profile_columns(df) for layer, df in layers.items()}
    )
    report = materialize(with_columns(profiles, dropped="filled = 0"))
    empty_columns = report.where("dropped").collect()
    trimmed_dfs = {
        f"trimmed_{layer}": df.drop(
            *(column.column_name for column in empty_columns if column.layer == layer)
        )
        for layer, df in layers.items()
    }

    # An empty layer would lose every column. A table needs at least one, so keep the original schema.
    output_dfs = {
        name: df if df.columns else layers[layer]
        for layer, (name, df) in zip(layers, trimmed_dfs.items())
    }
    Namespace(spark, namespace).overwrite_tables(output_dfs)
    return report


def validate_layer_geometry(
    spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Return a validation status per distinct vector layer row and write invalid rows to ``geometry_quarantine``."""

    def validate_layer(layer: str) -> DataFrame:
        dataset = DATASETS[layer]
        return validate_wkt(
            read_dataset(spark, data_dir, layer), "geometry", dataset.kinds
        ).selectExpr(
            f"{dataset.key} AS feature_id",
            "status",
            "geom.kind AS kind",
            f"{G.piece_count('geom')} AS pieces",
            f"{G.hole_count('geom')} AS holes",
            f"{G.vertex_count('geom')} AS vertices",
            "IF(geom IS NULL, geometry, NULL) AS rejected_text",
        )

    report = materialize(
        union_tables_with_source(
            {
                layer: validate_layer(layer).distinct()
                for layer in (*RAW_LAYERS, "cities")
            }
        )
    )
    rejects = report.where("status != 'ok'").selectExpr(
        "layer", "feature_id", "status", "rejected_text AS geometry"
    )
    Namespace(spark, namespace).overwrite_table("geometry_quarantine", rejects)
    return report.drop("rejected_text")


def wkb_outlines_to_wkt(
    spark: SparkSession, data_dir: str, digits: int = 6
) -> DataFrame:
    """Convert the gazetteer's WKB outlines to WKT. Invalid WKB yields nulls."""
    decoded_df = geometry_from_wkb(
        read_dataset(spark, data_dir, "gazetteer"), "outline", LON_LAT
    )
    output_exprs = (
        "geom.kind AS kind",
        f"{G.vertex_count('geom')} AS vertices",
        f"{to_wkt('geom', digits)} AS wkt",
    )
    return decoded_df.selectExpr("place_id", *output_exprs)


def locality_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of localities that share edges, with the length of the shared boundary."""
    localities = read_valid_geometries(
        spark, data_dir, "localities", STATE_GRID
    ).select("ufi", "locality", "geom")
    is_canonical_order = "x1 < x2 OR x1 = x2 AND y1 < y2"
    endpoint_swaps = {"x1": "x2", "y1": "y2", "x2": "x1", "y2": "y1"}
    endpoint_exprs = [
        f"IF({is_canonical_order}, {name}, {other}) AS {name}"
        for name, other in endpoint_swaps.items()
    ]
    edges = (
        explode_edges(localities)
        .where("x1 != x2 OR y1 != y2")
        .selectExpr("ufi", "locality", *endpoint_exprs)
        .distinct()
    )
    join_sides = (
        edges.withColumnsRenamed({"ufi": f"ufi_{side}", "locality": f"locality_{side}"})
        for side in "ab"
    )
    shared_edges = (
        next(join_sides)
        .join(next(join_sides).hint("merge"), list(endpoint_swaps))
        .where("ufi_a < ufi_b")
    )
    group_columns = ["ufi_a", "ufi_b", "locality_a", "locality_b"]
    return aggregate_by(
        shared_edges,
        group_columns,
        edges="count(1)",
        border_m="sum(hypot(x2 - x1, y2 - y1))",
    )
