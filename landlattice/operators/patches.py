"""Connected-component labelling of a raster mask across tile borders."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landlattice.execution import with_columns, materialize, aggregate_by
from landlattice.kernels.batches import expand_batches
from landlattice.kernels.components import lowest_linked
from landlattice.operators.graph import connected_components
from landlattice.operators.raster import TILE_KEY, TILE_SIZE

_PIECE_SCHEMA = (
    "first_row int, first_col int, pixels bigint, last_row int, min_col int, max_col int, "
    "north bigint, south bigint, west bigint, east bigint"
)


def connected_patches(tiles: DataFrame, members: str) -> DataFrame:
    """Return one row per scene and 4-connected patch, with its first pixel, size and extent.

    ``members`` is an array column of foreground pixel positions within the tile, in ascending order.
    Each tile is labelled independently, and only patches on a tile border enter the graph used to
    merge them across tiles.
    """
    tile_patches = expand_batches(
        tiles.select(*TILE_KEY, "width", members),
        [members, "width"],
        _find_tile_patches,
        _PIECE_SCHEMA,
    )
    tile_patches = materialize(
        with_columns(tile_patches, piece="monotonically_increasing_id()")
    )

    def explode_borders(offset: int, sides: tuple[str, str], alias: str) -> DataFrame:
        return tile_patches.selectExpr(
            "scene_id",
            f"piece AS {alias}",
            f"""inline(array(struct(0 AS axis, tile_row + {offset} AS row, tile_col AS col, {sides[0]} AS {alias}_bits),
                struct(1 AS axis, tile_row AS row, tile_col + {offset} AS col, {sides[1]} AS {alias}_bits)))""",
        ).where(f"{alias}_bits != 0")

    border_pairs = explode_borders(1, ("south", "east"), "a").join(
        explode_borders(0, ("north", "west"), "b").hint("merge"),
        ["scene_id", "axis", "row", "col"],
    )
    labels = connected_components(border_pairs.where("a_bits & b_bits != 0"))
    labelled = tile_patches.join(labels.for_join(), F.expr("piece = node"), "left")
    top = f"{TILE_SIZE} * tile_row"
    left = f"{TILE_SIZE} * tile_col"
    patches = aggregate_by(
        with_columns(labelled, patch="coalesce(component, piece)"),
        ["scene_id", "patch"],
        first_row=f"min({top} + first_row)",
        first_col=f"min_by({left} + first_col, shiftleft(bigint({top} + first_row), 32) + {left} + first_col)",
        pixels="sum(pixels)",
        last_row=f"max({top} + last_row)",
        min_col=f"min({left} + min_col)",
        max_col=f"max({left} + max_col)",
    )
    return patches.drop("patch")


def _find_tile_patches(members: pa.Array, widths: pa.Array):
    """Yield the patches within each tile. ``north`` to ``east`` are bitmasks of a patch's pixels on each border."""
    tile_idx = np.repeat(np.arange(len(members)), members.value_lengths().fill_null(0))
    if not len(tile_idx):
        return
    row, col = np.divmod(
        members.flatten().to_numpy().astype(np.int64), widths.to_numpy()[tile_idx]
    )

    # Pad by one row and column so neighbour lookups do not wrap into the next row or tile.
    stride = TILE_SIZE + 1
    positions = (tile_idx * stride + row) * stride + col
    neighbours = np.concatenate([positions + 1, positions + stride])
    neighbour_idx = np.minimum(
        np.searchsorted(positions, neighbours), len(positions) - 1
    )
    edges = np.flatnonzero(positions[neighbour_idx] == neighbours)
    first_pixel, patch_idx, sizes = np.unique(
        lowest_linked(len(positions), edges % len(positions), neighbour_idx[edges]),
        return_inverse=True,
        return_counts=True,
    )

    def reduce_by_patch(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        result = values[first_pixel]
        ufunc.at(result, patch_idx, values)
        return result

    extent = (
        reduce_by_patch(np.maximum, row),
        reduce_by_patch(np.minimum, col),
        reduce_by_patch(np.maximum, col),
    )
    border_bits = (
        (coord == border) << bit
        for coord, bit in ((row, col), (col, row))
        for border in (0, TILE_SIZE - 1)
    )
    yield tile_idx[first_pixel], row[first_pixel], col[first_pixel], sizes, *extent, *(
        reduce_by_patch(np.bitwise_or, bits) for bits in border_bits
    )
