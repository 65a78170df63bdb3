"""Jobs that reproject the raw layers, index them on the H3 grid and write them to silver tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landlattice.execution import run_concurrently, with_columns
from landlattice.functions.geometry import POINT
from landlattice.functions.wkt import point_wkt
from landlattice.operators.features import filter_name_like, union_tables_with_source
from landlattice.operators.geometry import geometry_to_wkt
from landlattice.operators.hexgrid import index_points
from landlattice.operators.tessellation import (
    is_polar_sql,
    tessellate_lines,
    tessellate_polygons,
)
from landlattice.plans.inputs import (
    COARSE_RESOLUTION,
    DEFAULT_LOCALITY_PATTERN,
    FINE_RESOLUTION,
    read_valid_geometries,
    with_coordinates,
    with_geometry,
)
from landlattice.sources.datasets import DATASETS, read_dataset
from landlattice.sources.tables import DEFAULT_NAMESPACE, Namespace

CHIP_COLUMNS = ("cellid", "core", "chip", "chip_lon", "chip_lat")

# Lineage columns: the source archive and the record, line or object number in it. Both are null for input table rows.
SOURCE_COLUMNS = ("archive_path", "record_no")

SILVER_TABLES = {
    "road_infra": "silver_road_infra",
    "roads": "silver_road",
    "localities": "silver_locality",
    "addresses": "silver_address",
    "flood_extents": "silver_flooding",
}

# Source columns that are never populated.
_UNUSED_COLUMNS = ("rd_suf6", "rd_suf7", "rdnameuse7", "cons_mat", "urban")


def store_indexed_points(
    tables: Namespace, table: str, raw_points: DataFrame
) -> DataFrame:
    """Write a raw point layer with ``lon``, ``lat``, its fine-resolution ``h3`` cell and WKT in ``geom_4326``.

    Rows without a valid point are retained, with nulls in those columns.
    """
    indexed_points = index_points(with_coordinates(raw_points), FINE_RESOLUTION)
    return tables.overwrite_table(
        table, with_columns(indexed_points, geom_4326=point_wkt("lon", "lat"))
    )


def store_road_chips(tables: Namespace, table: str, roads: DataFrame) -> DataFrame:
    """Write lon/lat roads as one row per fine-resolution cell. Segments are short, so each row has the full WKT too."""
    tessellate = partial(tessellate_lines, outline="geom_4326")
    return _store_chips(
        tables, table, roads.drop(*_UNUSED_COLUMNS), FINE_RESOLUTION, tessellate
    )


def store_polygon_chips(
    tables: Namespace, table: str, polygons: DataFrame, resolution: int
) -> DataFrame:
    """Write lon/lat polygons as one row per cell. One row per polygon holds the full WKT in ``geom_4326``."""
    return _store_chips(
        tables,
        table,
        polygons,
        resolution,
        partial(tessellate_polygons, outline="geom_4326"),
    )


def reject_table_name(table: str) -> str:
    """Return the table name for geometries that could not be indexed. It may not exist until there are rejects."""
    return f"{table}_rejects"


def find_polar_rejects(geometries: DataFrame, resolution: int) -> DataFrame:
    """Return lon/lat geometries too close to a pole to tessellate, with WKT in ``geom_4326`` and a ``problem``."""
    rejects = geometry_to_wkt(
        geometries.where(is_polar_sql("geom", resolution)), "geom_4326"
    ).drop("geom")
    return with_columns(rejects, problem="'too close to a pole'")


def read_stored_polygons(tables: Namespace, table: str) -> DataFrame:
    """Read one row per polygon passed to ``store_polygon_chips``, including rejects, with WKT in ``geom_4326``."""
    polygons = (
        tables.scan_table(table).where("geom_4326 IS NOT NULL").drop(*CHIP_COLUMNS)
    )
    if not tables.has_table(reject_table_name(table)):
        return polygons
    return polygons.unionByName(
        tables.scan_table(reject_table_name(table)).drop("problem")
    )


def _store_chips(
    tables: Namespace,
    table: str,
    geometries: DataFrame,
    resolution: int,
    tessellate: Callable[[DataFrame, int], DataFrame],
) -> DataFrame:
    is_rejected = is_polar_sql("geom", resolution)
    observation = Observation()
    observed_df = geometries.observe(
        observation, F.expr(f"count_if({is_rejected}) AS rejected")
    )
    chips = tables.overwrite_table(table, tessellate(observed_df, resolution))
    if (
        chips.isEmpty()
        or observation.get["rejected"]
        or tables.has_table(reject_table_name(table))
    ):
        tables.overwrite_table(
            reject_table_name(table), find_polar_rejects(geometries, resolution)
        )
    return chips


def _conform_to_layer_schema(raw: DataFrame, layer: str) -> DataFrame:
    """Cast to the layer's input schema plus ``SOURCE_COLUMNS``, which are hashed if ``feature_id`` is absent."""
    column_exprs = {name.lower(): name for name in raw.columns}
    column_exprs.setdefault(
        "feature_id", f"shiftrightunsigned(xxhash64({', '.join(SOURCE_COLUMNS)}), 1)"
    )
    record_no_exprs = (
        column_exprs.get(name, "NULL") for name in ("record_no", "line_no", "object_id")
    )
    column_exprs["record_no"] = f"coalesce({', '.join(record_no_exprs)})"
    schema = StructType.fromDDL(
        f"{DATASETS[layer].schema}, archive_path string, record_no int"
    )
    cast_columns = (
        F.expr(column_exprs.get(field.name, "NULL"))
        .try_cast(field.dataType)
        .alias(field.name)
        for field in schema
    )
    return raw.select(*cast_columns).drop(*_UNUSED_COLUMNS)


def index_layer(tables: Namespace, layer: str, raw: DataFrame) -> DataFrame:
    """Overwrite a layer's silver table. The schema is the same for rows from input tables and delivered archives."""
    table = SILVER_TABLES[layer]
    conformed_df = _conform_to_layer_schema(raw, layer)
    if DATASETS[layer].kinds == POINT:
        return store_indexed_points(tables, table, conformed_df)
    geometries = with_geometry(conformed_df, layer).where("geom IS NOT NULL")
    if layer == "roads":
        return store_road_chips(tables, table, geometries)
    return store_polygon_chips(
        tables,
        table,
        geometries,
        FINE_RESOLUTION if layer == "localities" else COARSE_RESOLUTION,
    )


def feature_key_expr(chips: DataFrame) -> str:
    """Return SQL for a surrogate feature key in a chip table. Source IDs may be duplicated or missing."""
    key_columns = (
        name for name in chips.columns if name in (chips.columns[0], *SOURCE_COLUMNS)
    )
    return f"xxhash64({', '.join(key_columns)})"


def create_outlined_chips_view(tables: Namespace, table: str) -> DataFrame:
    """Create the view ``<table>_outlined``, which adds the full polygon WKT to every chip for ad hoc joins."""
    source_table = tables.identifier(table)
    view = tables.identifier(f"{table}_outlined")
    join_key = feature_key_expr(tables.scan_table(table))
    tables.spark.sql(f"""CREATE OR REPLACE VIEW {view} AS
        SELECT chips.* EXCEPT (geom_4326), _outline AS geom_4326 FROM {source_table} chips
        JOIN (SELECT {join_key} AS _feature, geom_4326 AS _outline FROM {source_table} WHERE geom_4326 IS NOT NULL)
        ON {join_key} = _feature""")
    return tables.spark.table(view)


def _build_layer_index(
    spark: SparkSession, data_dir: str, namespace: str, layer: str
) -> DataFrame:
    return index_layer(
        Namespace(spark, namespace), layer, read_dataset(spark, data_dir, layer)
    )


def build_silver_road_infra(
    spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Write every road infrastructure row with its lon/lat coordinates and H3 cell."""
    return _build_layer_index(spark, data_dir, namespace, "road_infra").drop(
        "geom_4326", *SOURCE_COLUMNS
    )


def build_silver_address(
    spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Write every address row with its lon/lat coordinates and H3 cell."""
    return _build_layer_index(spark, data_dir, namespace, "addresses").drop(
        "geom_4326", *SOURCE_COLUMNS
    )


def build_silver_road(
    spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Tessellate valid roads into H3 cells and write the chips."""
    return _build_layer_index(spark, data_dir, namespace, "roads").select(
        "ufi", "ezi_rdname", *CHIP_COLUMNS
    )


def build_named_locality_chips(
    spark: SparkSession,
    data_dir: str,
    pattern: str = DEFAULT_LOCALITY_PATTERN,
    table: str = "box_hill_polygons",
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Tessellate the localities whose name matches a LIKE pattern into H3 cells and write the chips."""
    localities = filter_name_like(
        read_valid_geometries(spark, data_dir, "localities"), "locality", pattern
    )
    chips = store_polygon_chips(
        Namespace(spark, namespace), table, localities, FINE_RESOLUTION
    )
    return chips.select("ufi", "locality", *CHIP_COLUMNS)


def build_silver_flooding(
    spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Tessellate valid flood extents into coarse-resolution H3 cells and write the chips."""
    chips = _build_layer_index(spark, data_dir, namespace, "flood_extents")
    return chips.select("feature_id", "incident_n", "flood_obs_", *CHIP_COLUMNS)


def build_missing_indexes(tables: Namespace, data_dir: str, *names: str) -> None:
    """Build any of the named silver tables that do not yet exist in the namespace."""
    if missing_layers := [
        layer
        for layer, table in SILVER_TABLES.items()
        if table in names and not tables.has_table(table)
    ]:
        run_concurrently(
            tables.spark,
            *(
                partial(_build_layer_index, tables.spark, data_dir, tables.name, layer)
                for layer in missing_layers
            ),
        )


def index_all_layers(
    tables: Namespace, raw: Callable[[str], DataFrame]
) -> list[DataFrame]:
    """Overwrite all five silver tables from the raw layers and create ``<table>_outlined`` for the polygon layers."""
    silver_dfs = run_concurrently(
        tables.spark,
        *(partial(index_layer, tables, layer, raw(layer)) for layer in SILVER_TABLES),
    )
    for layer in ("localities", "flood_extents"):
        create_outlined_chips_view(tables, SILVER_TABLES[layer])
    return silver_dfs


def build_stored_indexes(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Reindex all five vector layers and return the row count and distinct cell count of each silver table."""
    silver_dfs = index_all_layers(
        Namespace.named_or_new(spark, namespace), partial(read_dataset, spark, data_dir)
    )

    def summarize_table(df: DataFrame) -> DataFrame:
        cell_column = "h3" if "h3" in df.columns else "cellid"
        return df.selectExpr(
            "count(1) AS row_count", f"count(DISTINCT {cell_column}) AS cells"
        )

    return union_tables_with_source(
        dict(zip(SILVER_TABLES.values(), map(summarize_table, silver_dfs))),
        "table_name",
    )
