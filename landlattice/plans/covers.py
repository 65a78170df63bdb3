"""Jobs that index polygons of any size as compact H3 covers and query the stored covers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landlattice.execution import limit_geometry_batches, materialize, aggregate_by
from landlattice.functions.geometry import POLYGONS
from landlattice.functions.sql import is_in
from landlattice.operators.compaction import (
    cover_polygons,
    join_points_in_cover,
    with_cover_cells,
)
from landlattice.operators.hexgrid import index_points
from landlattice.plans.indexing import find_polar_rejects, reject_table_name
from landlattice.plans.inputs import (
    FINE_RESOLUTION,
    read_valid_points,
    read_valid_geometries,
)
from landlattice.sources.datasets import DATASETS
from landlattice.sources.tables import DEFAULT_NAMESPACE, Namespace


def cover_table_name(layer: str) -> str:
    return f"{layer}_cover"


def write_polygon_cover(
    tables: Namespace,
    layer: str,
    polygons: DataFrame,
    resolution: int = FINE_RESOLUTION,
) -> DataFrame:
    """Overwrite a layer's cover table with the ``cover_polygons`` output for lon/lat polygons, keyed by ``feature_id``.

    Polygons too close to a pole are listed in the reject table.
    """
    table_name = cover_table_name(layer)
    polygons = materialize(polygons.select("feature_id", "geom"))
    tables.overwrite_table(
        reject_table_name(table_name), find_polar_rejects(polygons, resolution)
    )
    cover = cover_polygons(polygons, "feature_id", resolution)
    return tables.overwrite_table(
        table_name, cover, properties={"resolution": resolution}
    )


def join_points_to_stored_cover(
    tables: Namespace, layer: str, points: DataFrame
) -> DataFrame:
    """Return one row per lon/lat point and containing polygon in a stored cover, adding ``h3`` and ``feature_id``."""
    limit_geometry_batches(tables.spark)
    resolution = tables.properties(cover_table_name(layer))["resolution"]
    cover = tables.scan_table(cover_table_name(layer))
    return join_points_in_cover(
        index_points(points, resolution), cover, "feature_id", resolution
    )


def compact_flood_cover(
    spark: SparkSession,
    data_dir: str,
    layer: str = "flood_extents",
    resolution: int = FINE_RESOLUTION,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Store each polygon as coarse interior cells and fine border cells, and count its addresses per cell.

    The cover is written to ``<layer>_cover``. Use ``join_points_to_stored_cover`` to get the point-polygon pairs.
    """
    tables = Namespace(spark, namespace)
    geometries = read_valid_geometries(spark, data_dir, layer)
    polygons = geometries.where(is_in("geom.kind", POLYGONS)).selectExpr(
        f"{DATASETS[layer].key} AS feature_id", "geom"
    )
    cover = write_polygon_cover(tables, layer, polygons, resolution).select(
        "feature_id", "cellid", "resolution", "core"
    )

    addresses = read_valid_points(spark, data_dir, "addresses").select(
        "ufi", "lon", "lat"
    )
    matched_addresses = join_points_to_stored_cover(tables, layer, addresses)
    fine_cell_counts = aggregate_by(
        matched_addresses, ["feature_id", "h3"], addresses="count(DISTINCT ufi)"
    )
    cover_cell_counts = aggregate_by(
        with_cover_cells(fine_cell_counts, cover),
        ["feature_id", "cellid"],
        addresses="sum(addresses)",
    )
    return cover.join(
        cover_cell_counts.hint("merge"), ["feature_id", "cellid"], "left"
    ).fillna(0, ["addresses"])
