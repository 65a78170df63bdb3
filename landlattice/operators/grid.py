"""A spatial index that uses square grid cells as join keys, turning proximity and overlap joins into equi-joins.

A cell is keyed by ``cell_size``, ``cell_x`` and ``cell_y``. Large geometries use larger cells to limit the
rows per geometry, and the other side of a join is replicated for each cell size in use.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landlattice.execution import (
    MaterializedFrame,
    run_concurrently,
    with_columns,
    materialize_with_stats,
    aggregate_by,
)
from landlattice.functions.geometry import BOX
from landlattice.functions.planar import (
    fit_cell_size,
    grid_index,
    grid_range,
    edge_x_at_y,
)
from landlattice.functions.sql import double, quoted

# Cells of about 200 m. Powers of two divide coordinates without rounding.
CELL_SIZE_DEGREES = 1 / 512
CELL_SIZE_METRES = 256.0

CELL_KEY = ["cell_x", "cell_y", "cell_size"]


class GridIndex(NamedTuple):
    """Rows keyed by grid cell and ready to join, with their distinct cell sizes.

    For an index that is too large to broadcast, ``occupied`` lists the non-empty blocks of
    2^``block_bits`` cells per side. Blocks are coarsened until that list can be broadcast, so points with
    no nearby rows are filtered out before the shuffle. For a small index, ``occupied`` is ``cells`` itself.
    """

    cells: DataFrame
    cell_sizes: list[float]
    occupied: DataFrame | None = None
    block_bits: int = 0

    @classmethod
    def store(cls, cells: DataFrame) -> GridIndex:
        """Materialize index rows. Joins broadcast them only if they turn out to be small."""
        materialized = materialize_with_stats(cells, sizes="collect_set(cell_size)")
        index = cls(materialized.for_join(), sorted(materialized.figures["sizes"]))
        if materialized.is_small:
            return index._replace(occupied=index.cells)
        blocks, bits = materialized, 0
        for shift in (0, 4, 4):
            block_exprs = (
                f"shiftright({axis}, {shift}) AS {axis}"
                for axis in ("cell_x", "cell_y")
            )
            blocks = materialize_with_stats(
                blocks.df.selectExpr("cell_size", *block_exprs).distinct()
            )
            bits = bits + shift
            if blocks.is_small:
                return index._replace(occupied=blocks.for_join(), block_bits=bits)
        return index

    @classmethod
    def unmeasured(cls, cells: DataFrame, cell_size: float) -> GridIndex:
        """Build an index with one cell size. It may be as large as the other join side, so it is never broadcast."""
        return cls(cells.hint("merge"), [cell_size])

    def where(self, condition: str) -> GridIndex:
        """Return the index filtered to the rows that satisfy ``condition``."""
        cells = self.cells.where(condition)
        return self._replace(
            cells=cells,
            occupied=cells if self.occupied is self.cells else self.occupied,
        )

    def at_cell_sizes(self, df: DataFrame) -> DataFrame:
        """Replicate each row for every ``cell_size`` of the index. Usually there is just one."""
        return df.selectExpr(
            "*", f"explode({_size_array_sql(self.cell_sizes or [1.0])}) AS cell_size"
        )

    def join_points(
        self,
        points: DataFrame,
        xy: Sequence[str],
        predicate: str = "true",
        how: str = "inner",
    ) -> DataFrame:
        """Join points to the index rows in the same cell that satisfy ``predicate``."""
        x, y = (grid_index(axis, "cell_size") for axis in xy)
        return self.join_cells(
            with_columns(self.at_cell_sizes(points), cell_x=x, cell_y=y), predicate, how
        ).drop(*CELL_KEY)

    def near_points(self, points: DataFrame, xy: Sequence[str]) -> DataFrame:
        """Filter out points far from all index rows, without a shuffle. A point may appear once per cell size."""
        if self.occupied is None:
            return points
        x, y = (
            f"shiftright({grid_index(axis, '_size')}, {self.block_bits})" for axis in xy
        )
        replicated = self.at_cell_sizes(points).withColumnRenamed("cell_size", "_size")
        return replicated.join(
            self.occupied, F.expr(_cell_join_condition(x, y)), "left_semi"
        ).drop("_size")

    def join_cells(
        self, df: DataFrame, predicate: str = "true", how: str = "inner"
    ) -> DataFrame:
        """Join rows that already have a cell key to the index rows in that cell that satisfy ``predicate``."""
        probe = df.withColumnsRenamed(
            {"cell_size": "_size", "cell_x": "_x", "cell_y": "_y"}
        )
        if self.occupied is not None and self.occupied is not self.cells:
            in_block = F.expr(
                _cell_join_condition(
                    *(f"shiftright({axis}, {self.block_bits})" for axis in ("_x", "_y"))
                )
            )
            if how == "inner":
                probe = probe.join(self.occupied, in_block, "left_semi")
            elif len(self.cell_sizes) > 1:
                # A left join must preserve unmatched rows, but only at one cell size.
                is_needed = (
                    f"cell_size IS NOT NULL OR _size = {double(self.cell_sizes[0])}"
                )
                probe = (
                    probe.join(self.occupied, in_block, "left")
                    .where(is_needed)
                    .drop(*CELL_KEY)
                )
        condition = F.expr(f"{_cell_join_condition('_x', '_y')} AND ({predicate})")
        return probe.join(self.cells, condition, how).drop("_size", "_x", "_y")


def _cell_join_condition(x: str, y: str) -> str:
    """Build a cell equality condition on a single 64-bit join key, which Spark sorts and hashes fastest.

    The other terms rule out hash collisions, and are written so that Spark does not treat them as join keys too.
    """
    same_hash = f"xxhash64(cell_size, cell_x, cell_y) = xxhash64(_size, {x}, {y})"
    return f"{same_hash} AND (cell_x ^ {x}) = 0 AND (cell_y ^ {y}) = 0 AND NOT (cell_size < _size OR cell_size > _size)"


def _size_array_sql(sizes: Sequence[float]) -> str:
    return f"CAST(array({', '.join(map(double, sizes))}) AS ARRAY<DOUBLE>)"


def explode_box_cells(df: DataFrame, box: Sequence[str] = BOX) -> DataFrame:
    """Explode each row into the cells of its ``cell_size`` that its bounding box intersects."""
    west, south, east, north = box
    grid_rows = df.selectExpr(
        "*", f"explode({grid_range(south, north, 'cell_size')}) AS cell_y"
    )
    return grid_rows.selectExpr(
        "*", f"explode({grid_range(west, east, 'cell_size')}) AS cell_x"
    )


def explode_edge_cells(edges: DataFrame, margin: float = 0.0) -> DataFrame:
    """Explode each edge into the cells within ``margin`` of it.

    The cells follow the edge, so a long diagonal one does not fill its bounding box.
    """
    y_min = "least(y1, y2)"
    y_max = "greatest(y1, y2)"
    pad = double(margin)
    grid_rows = edges.selectExpr(
        "*",
        f"explode({grid_range(f'{y_min} - {pad}', f'{y_max} + {pad}', 'cell_size')}) AS cell_y",
    )
    clipped = with_columns(
        grid_rows,
        _xa=f"IF(y1 = y2, x1, {edge_x_at_y(f'greatest({y_min}, cell_y * cell_size - {pad})')})",
        _xb=f"IF(y1 = y2, x2, {edge_x_at_y(f'least({y_max}, (cell_y + 1D) * cell_size + {pad})')})",
    )
    tolerance = f"({pad} + IF(x1 = x2, 0D, cell_size * 1e-6D))"
    x_range = grid_range(
        f"least(_xa, _xb) - {tolerance}",
        f"greatest(_xa, _xb) + {tolerance}",
        "cell_size",
    )
    return clipped.selectExpr("*", f"explode({x_range}) AS cell_x").drop("_xa", "_xb")


def _with_cell_size(
    boxes: DataFrame, min_cell_size: float, cells_across: int
) -> DataFrame:
    return with_columns(
        boxes,
        cell_size=fit_cell_size(
            "greatest(east - west, north - south)", min_cell_size, cells_across
        ),
    )


def join_points_in_boxes(
    points: DataFrame, boxes: DataFrame, min_cell_size: float = 4 * CELL_SIZE_DEGREES
) -> DataFrame:
    """Join each lon/lat point to every box that contains it, boundary included."""
    index = GridIndex.store(
        explode_box_cells(_with_cell_size(boxes, min_cell_size, cells_across=32))
    )
    return index.join_points(
        points,
        ("lon", "lat"),
        "lon BETWEEN west AND east AND lat BETWEEN south AND north",
    )


def aggregate_points_in_boxes(
    points: DataFrame, boxes: DataFrame, /, **aggregations: str
) -> DataFrame:
    """Aggregate point columns for each distinct box that contains any lon/lat point, boundary included.

    ``aggregations`` maps each column to "sum", "min" or "max". A cell entirely inside a box is pre-aggregated to one
    row, however many points it has, so only the points in a box's boundary cells are joined to it individually.
    """
    agg_exprs = {
        name: f"{function}({quoted(name)})" for name, function in aggregations.items()
    }
    cells = explode_box_cells(
        _with_cell_size(
            boxes.select(*BOX).distinct(), CELL_SIZE_DEGREES, cells_across=32
        )
    )
    west, south, east, north = (grid_index(bound, "cell_size") for bound in BOX)
    is_inner = (
        f"cell_x > {west} AND cell_x < {east} AND cell_y > {south} AND cell_y < {north}"
    )
    index = GridIndex.store(with_columns(cells, _is_inner=is_inner))

    x, y = (grid_index(axis, "cell_size") for axis in ("lon", "lat"))
    keyed_points = with_columns(
        index.at_cell_sizes(points.select("lon", "lat", *map(quoted, aggregations))),
        cell_x=x,
        cell_y=y,
    )
    in_box = "lon BETWEEN west AND east AND lat BETWEEN south AND north"
    parts = (
        index.where("_is_inner").join_cells(
            aggregate_by(keyed_points, CELL_KEY, **agg_exprs)
        ),
        index.where("NOT _is_inner").join_cells(keyed_points, in_box),
    )
    interior_cells, boundary_points = (
        part.select(*BOX, *map(quoted, aggregations)) for part in parts
    )
    return aggregate_by(interior_cells.union(boundary_points), list(BOX), **agg_exprs)


def materialize_boxes(boxes: DataFrame) -> MaterializedFrame:
    """Materialize lon/lat boxes with a suitable cell size for each, for reuse in ``join_materialized_boxes``."""
    return materialize_with_stats(
        _with_cell_size(boxes, 8 * CELL_SIZE_DEGREES, cells_across=8),
        sizes="collect_set(cell_size)",
    )


def join_overlapping_boxes(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join boxes of any size that overlap or touch, returning one row per pair with the other columns of both."""
    return join_materialized_boxes(
        *run_concurrently(
            left.sparkSession,
            lambda: materialize_boxes(left),
            lambda: materialize_boxes(right),
        )
    )


def join_materialized_boxes(
    left: MaterializedFrame, right: MaterializedFrame
) -> DataFrame:
    """Join two results of ``materialize_boxes`` as in ``join_overlapping_boxes``.

    Each pair is joined on the grid of its larger box (the ``_host`` side), and only in the cell that contains the
    south-west corner of the intersection. This reference point method avoids duplicates without a ``distinct``.
    """
    sides = (left, right)

    def explode_side(side: int) -> DataFrame:
        other_sizes = _size_array_sql(sides[1 - side].figures["sizes"])
        coarser_sizes = (
            f"filter({other_sizes}, _size -> _size {'>=' if side else '>'} cell_size)"
        )
        other_grids = f"transform({coarser_sizes}, _size -> named_struct('size', _size, 'host', {1 - side}))"
        grids = f"inline(array_append({other_grids}, named_struct('size', cell_size, 'host', {side}))) AS (_size, _host)"
        replicated = with_columns(
            sides[side].df.selectExpr("*", grids), cell_size="_size"
        ).drop("_size")
        return explode_box_cells(replicated)

    right_renames = {bound: f"_{bound}" for bound in BOX}
    pairs = explode_side(0).join(
        explode_side(1).withColumnsRenamed(right_renames).hint("merge"),
        [*CELL_KEY, "_host"],
    )
    return pairs.where(
        f"""west <= _east AND _west <= east AND south <= _north AND _south <= north
        AND cell_x = {grid_index('greatest(west, _west)', 'cell_size')}
        AND cell_y = {grid_index('greatest(south, _south)', 'cell_size')}"""
    ).drop(*CELL_KEY, "_host", *BOX, *right_renames.values())
