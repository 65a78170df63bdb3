"""Map layer storage as newline-delimited GeoJSON, which GIS tools open directly, and as tiled features in Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landlattice.execution import with_columns, with_columns_once
from landlattice.functions.geometry import BOX
from landlattice.sources.folders import Folder

_FEATURE_SCHEMA = "id string, layer string, draw_order int, bbox array<double>, properties struct<tooltip: string>"

# Each partition directory holds a block of 32 x 32 tiles at one zoom level.
_TILES_PER_BLOCK = 32
_BLOCK = ("zoom", "block_x", "block_y")


def write_layers(features_df: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``folder`` with GeoJSON features partitioned by layer, and return the rows as read back.

    ``source_id`` becomes the feature ID. It is written as a string because browsers lose precision on 64-bit
    integers. A failed write leaves the existing map unchanged.
    """
    metadata_expr = f"to_json(struct(string(source_id) AS id, layer, draw_order, array({', '.join(BOX)}) AS bbox))"
    feature_expr = f"concat(left(feature, length(feature) - 1), ',', substring({metadata_expr}, 2)) AS feature"
    with Folder(features_df.sparkSession, folder).replacement() as staging_path:
        features_df.selectExpr("layer", feature_expr).write.mode("append").partitionBy(
            "layer"
        ).text(staging_path)
    stored_df = features_df.sparkSession.read.text(
        folder, recursiveFileLookup=True
    ).toDF("feature")
    return with_columns_once(
        stored_df, parsed=f"from_json(feature, '{_FEATURE_SCHEMA}')"
    ).selectExpr(
        "parsed.layer",
        "parsed.draw_order",
        "bigint(parsed.id) AS source_id",
        "parsed.properties.tooltip",
        *(f"parsed.bbox[{i}] AS {bbox_col}" for i, bbox_col in enumerate(BOX)),
        "feature",
    )


def write_tiles(features_df: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``folder`` with Parquet partitioned by zoom and tile block, and return the features as read back."""
    blocks_df = with_columns(
        features_df,
        **{
            f"block_{axis}": f"int(tile_{axis} div {_TILES_PER_BLOCK})" for axis in "xy"
        },
    )
    sorted_df = blocks_df.hint("rebalance", *_BLOCK).sortWithinPartitions(
        *_BLOCK, "tile_x", "tile_y"
    )
    with Folder(features_df.sparkSession, folder).replacement() as staging_path:
        sorted_df.write.parquet(staging_path, "append", list(_BLOCK))
    return (
        features_df.sparkSession.read.schema(blocks_df.schema)
        .parquet(folder)
        .select(*features_df.columns)
    )


def read_tile(
    spark: SparkSession, folder: str, zoom: int, tile_x: int, tile_y: int
) -> DataFrame:
    """Read the ``layer`` and ``feature`` columns for one tile. Only its block's partition is listed and scanned."""
    partition_dir = f"zoom={zoom}/block_x={tile_x // _TILES_PER_BLOCK}/block_y={tile_y // _TILES_PER_BLOCK}"
    paths = (
        [f"{folder}/{partition_dir}"]
        if Folder(spark, folder).has(partition_dir)
        else []
    )
    block_df = spark.read.schema(
        "tile_x int, tile_y int, layer string, feature string"
    ).parquet(*paths)
    return block_df.where(f"tile_x = {tile_x} AND tile_y = {tile_y}").select(
        "layer", "feature"
    )
