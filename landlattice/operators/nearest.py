"""Exact planar nearest-neighbour joins with an optional distance limit.

Both sides are aggregated into square blocks. Using only counts and bounding boxes, Spark finds the
candidate target blocks for each block of points. Only those are cogrouped, in shards of bounded
size, so neither a skewed block nor a distant outlier overloads a task.
Points with no target in range are kept, with null target columns.
"""

from __future__ import annotations

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.types import StructType

from landlattice.execution import (
    run_concurrently,
    with_columns,
    repartition_for_compute,
    materialize,
    materialize_with_stats,
    aggregate_by,
)
from landlattice.functions.geometry import BOX
from landlattice.functions.planar import (
    EDGE,
    min_box_distance_squared,
    max_box_distance_squared,
    grid_index,
)
from landlattice.functions.sql import double, quoted
from landlattice.kernels.batches import rank_in_runs, run_starts
from landlattice.kernels.neighbours import find_nearest_edges
from landlattice.operators.geometry import explode_edges
from landlattice.operators.grid import explode_edge_cells

_BLOCK_KEY = ["block_x", "block_y"]
_COARSE_CELL_KEY = ["level", "coarse_x", "coarse_y"]
_TASK_KEY = ["_task_x", "_task_y", "_point_shard", "_target_shard"]
_TARGET_BOX = [f"target_{edge}" for edge in BOX]
_MAX_TARGET_DISTANCE_SQL = f"sqrt({max_box_distance_squared(BOX, _TARGET_BOX)})"

# Block indices are clamped to this limit so that a single top-level cell covers all blocks.
_MAX_BLOCK_INDEX = 1 << 30
_MAX_LEVEL = 32


class SearchConfig(NamedTuple):
    """Nearest-neighbour search settings. Distances within ``tie`` of the minimum are ties, broken by lowest ``key``."""

    key: str
    count: int = 1
    max_distance: float = math.inf
    tie: float = 0.0
    block_size: float = 2048.0
    rows_per_shard: int = 50_000


def join_nearest_line(
    points: DataFrame, lines: DataFrame, config: SearchConfig, geom: str = "geom"
) -> DataFrame:
    """Join each distinct ``x, y`` point row to its nearest line or polygon ring, adding ``distance_m``."""
    edges = explode_edges(lines, geom).drop("line_no", "edge_no")
    return _join_nearest(points, edges, config._replace(count=1)).drop("nearness")


def join_nearest_points(
    points: DataFrame, targets: DataFrame, config: SearchConfig
) -> DataFrame:
    """Join each distinct ``x, y`` point row to its nearest targets, adding a 1-based ``nearness`` and ``distance_m``."""
    return _join_nearest(
        points,
        with_columns(targets, x1="x", y1="y", x2="x", y2="y").drop("x", "y"),
        config,
    )


def _join_nearest(
    points: DataFrame, targets: DataFrame, config: SearchConfig
) -> DataFrame:
    def clamp_index(index: str) -> str:
        return f"greatest(least({index}, {_MAX_BLOCK_INDEX}L), -{_MAX_BLOCK_INDEX}L)"

    size = double(config.block_size)
    indexed_points = with_columns(
        points,
        block_x=clamp_index(grid_index("x", size)),
        block_y=clamp_index(grid_index("y", size)),
    )
    edge_cells = explode_edge_cells(with_columns(targets, cell_size=size)).drop(
        "cell_size"
    )
    edge_cells = with_columns(
        edge_cells, cell_x=clamp_index("cell_x"), cell_y=clamp_index("cell_y")
    )
    indexed_points, edge_cells = run_concurrently(
        points.sparkSession,
        partial(materialize, indexed_points),
        partial(materialize, edge_cells),
    )
    block_pairs = materialize_with_stats(
        _pair_blocks(indexed_points, edge_cells, config),
        has_target_shards="max(target_shards) > 1",
    )

    shard_counts = (
        block_pairs.for_join()
        .where("is_first")
        .select(*_BLOCK_KEY, "point_shards", "target_shards")
    )
    edge_box = [
        "least(x1, x2)",
        "least(y1, y2)",
        "greatest(x1, x2)",
        "greatest(y1, y2)",
    ]
    candidates = edge_cells.join(block_pairs.for_join(), ["cell_x", "cell_y"]).where(
        _is_in_search_radius_sql(edge_box)
    )
    point_groups = _group_by_task(
        indexed_points.join(shard_counts, _BLOCK_KEY), points.columns, "point", "target"
    )
    target_groups = _group_by_task(candidates, targets.columns, "target", "point")

    attribute_schema = targets.drop(*EDGE).schema
    schema = (
        StructType(points.schema.fields + attribute_schema.fields)
        .add("distance_m", "double")
        .add("nearness", "integer")
    )
    needs_merge = bool(block_pairs.figures["has_target_shards"])

    def match_cogroup(point_shard: pa.Table, target_shard: pa.Table) -> pa.Table:
        return _match_shard(
            point_shard.drop_columns(_TASK_KEY),
            target_shard.drop_columns(_TASK_KEY),
            config,
            keep_ties=needs_merge,
        )

    matches = point_groups.cogroup(target_groups).applyInArrow(
        match_cogroup, schema.toNullable()
    )
    return _merge_shards(matches, points.columns, config) if needs_merge else matches


def _group_by_task(
    df: DataFrame, columns: list[str], side: str, other_side: str
) -> GroupedData:
    """Hash each row to one shard on its own side, and replicate it for every shard on the other side."""
    quoted_columns = list(map(quoted, columns))
    shard_sql = f"int(pmod(xxhash64({', '.join(quoted_columns)}), {side}_shards)) AS _{side}_shard"
    other_shards_sql = (
        f"explode(sequence(0, {other_side}_shards - 1)) AS _{other_side}_shard"
    )
    sharded = df.selectExpr(
        *quoted_columns,
        "block_x AS _task_x",
        "block_y AS _task_y",
        shard_sql,
        other_shards_sql,
    )
    return repartition_for_compute(sharded, *_TASK_KEY).groupBy(*_TASK_KEY)


def _is_in_search_radius_sql(box: list[str]) -> str:
    return f"sqrt({min_box_distance_squared(BOX, box)}) <= reach"


def _add_tolerance_sql(distance: str, config: SearchConfig) -> str:
    return f"{distance} + {double(config.tie + config.block_size * 1e-5)}"


def _coarse_cell_sql(block: str) -> str:
    """Return SQL for the enclosing cell, 2^``level`` blocks wide. A one-third offset staggers borders between levels."""
    return f"shiftright({block} + shiftleft(1L, level) DIV 3, level)"


def _explode_levels(blocks: DataFrame, prefix: str) -> DataFrame:
    levels = blocks.selectExpr("*", f"explode(sequence(0, {_MAX_LEVEL})) AS level")
    return with_columns(
        levels,
        coarse_x=_coarse_cell_sql(f"{prefix}_x"),
        coarse_y=_coarse_cell_sql(f"{prefix}_y"),
    )


def _pair_blocks(
    points: DataFrame, edge_cells: DataFrame, config: SearchConfig
) -> DataFrame:
    """Pair each point block with the target blocks in its search radius (``reach``), adding shard counts per side."""
    size = double(config.block_size)
    point_blocks = aggregate_by(
        points,
        _BLOCK_KEY,
        points="count(1)",
        west="min(x)",
        south="min(y)",
        east="max(x)",
        north="max(y)",
    )
    lower_bounds = [
        f"min(IF({a}1 = {a}2, {a}1, greatest(least({a}1, {a}2), cell_{a} * {size})))"
        for a in "xy"
    ]
    upper_bounds = [
        f"max(IF({a}1 = {a}2, {a}1, least(greatest({a}1, {a}2), (cell_{a} + 1) * {size})))"
        for a in "xy"
    ]
    target_blocks = aggregate_by(
        edge_cells,
        ["cell_x", "cell_y"],
        targets="count(1)",
        **dict(zip(_TARGET_BOX, lower_bounds + upper_bounds)),
    )
    pairs = _join_blocks_in_radius(
        _with_search_radius(point_blocks, target_blocks, config), target_blocks, config
    )

    # Tighten the search radius to the nearest blocks that together contain enough targets.
    block_window = f"PARTITION BY {', '.join(_BLOCK_KEY)}"
    pairs = with_columns(
        pairs, farthest=_add_tolerance_sql(_MAX_TARGET_DISTANCE_SQL, config)
    )
    pairs = with_columns(
        pairs,
        is_enough=f"sum(targets) OVER ({block_window} ORDER BY farthest) >= {config.count}",
    )
    pairs = with_columns(
        pairs,
        reach=f"least(reach, min(IF(is_enough, farthest, NULL)) OVER ({block_window}))",
    )
    return pairs.where(
        f"targets IS NULL OR {_is_in_search_radius_sql(_TARGET_BOX)}"
    ).selectExpr(
        *_BLOCK_KEY,
        "cell_x",
        "cell_y",
        *BOX,
        "reach",
        f"int(ceil(points / {config.rows_per_shard})) AS point_shards",
        f"int(ceil(coalesce(sum(targets) OVER ({block_window}), 1) / {config.rows_per_shard})) AS target_shards",
        f"row_number() OVER ({block_window} ORDER BY farthest) = 1 AS is_first",
    )


def _with_search_radius(
    point_blocks: DataFrame, target_blocks: DataFrame, config: SearchConfig
) -> DataFrame:
    """Add each block's search radius. Without a distance limit, any enclosing cell with enough targets bounds it."""
    if math.isfinite(config.max_distance):
        return with_columns(
            point_blocks, reach=_add_tolerance_sql(double(config.max_distance), config)
        )
    bounds_aggs = {
        name: f"{agg}({name})"
        for name, agg in zip(_TARGET_BOX, ("min", "min", "max", "max"))
    }
    coarse_cells = aggregate_by(
        _explode_levels(target_blocks, "cell"),
        _COARSE_CELL_KEY,
        targets="sum(targets)",
        **bounds_aggs,
    )
    coarse_cells = coarse_cells.where(f"targets >= {config.count}").hint("merge")
    enclosing_cells = _explode_levels(point_blocks, "block").join(
        coarse_cells, _COARSE_CELL_KEY, "left"
    )
    radius_sql = f"coalesce(min({_add_tolerance_sql(_MAX_TARGET_DISTANCE_SQL, config)}), {double(math.inf)})"
    return aggregate_by(enclosing_cells, point_blocks.columns, reach=radius_sql)


def _join_blocks_in_radius(
    point_blocks: DataFrame, target_blocks: DataFrame, config: SearchConfig
) -> DataFrame:
    """Join blocks at the level whose cell size is about the search radius. Each point block also gets a null-target row."""
    probes = with_columns(
        point_blocks,
        blocks=f"ceil(least(reach / {double(config.block_size)}, {2 * _MAX_BLOCK_INDEX}D))",
    )
    probes = with_columns(probes, level="int(log2(blocks))")
    for axis in "xy":
        cells = f"sequence({_coarse_cell_sql(f'block_{axis} - blocks')}, {_coarse_cell_sql(f'block_{axis} + blocks')})"
        probes = probes.selectExpr("*", f"explode({cells}) AS coarse_{axis}")
    is_enclosing_cell = f"coarse_x = {_coarse_cell_sql('block_x')} AND coarse_y = {_coarse_cell_sql('block_y')}"
    probes = with_columns(
        probes,
        level=f"explode(IF({is_enclosing_cell}, array(level, -1), array(level)))",
    )
    joined = probes.join(
        _explode_levels(target_blocks, "cell").hint("merge"), _COARSE_CELL_KEY, "left"
    )
    return joined.where(
        f"level = -1 OR targets IS NOT NULL AND {_is_in_search_radius_sql(_TARGET_BOX)}"
    )


def _merge_shards(
    candidates: DataFrame, point_columns: list[str], config: SearchConfig
) -> DataFrame:
    """Rank the candidates from all target shards and keep the nearest ones for each point."""
    point_window = f"PARTITION BY {', '.join(map(quoted, point_columns))}"
    order_by = f"distance_m IS NULL, greatest(distance_m, _least + {double(config.tie)}), {quoted(config.key)}"
    with_min_distance = with_columns(
        candidates, _least=f"min(distance_m) OVER ({point_window})"
    )
    ranked = with_columns(
        with_min_distance,
        nearness=f"row_number() OVER ({point_window} ORDER BY {order_by})",
    )
    top_k = ranked.where(f"nearness <= IF(distance_m IS NULL, 1, {config.count})")
    return with_columns(top_k, distance_m="IF(nearness = 1, _least, distance_m)").drop(
        "_least"
    )


def _match_shard(
    points: pa.Table, targets: pa.Table, config: SearchConfig, keep_ties: bool
) -> pa.Table:
    xy, edges = (
        np.array([table[name].to_numpy() for name in names])
        for table, names in ((points, "xy"), (targets, EDGE))
    )
    keys = targets[config.key].to_numpy()

    # Among targets with identical geometry, only the ``count`` lowest keys can appear in the result.
    geometry_order = np.lexsort((keys, *edges))
    candidates = geometry_order[
        rank_in_runs(run_starts(*edges[:, geometry_order])) < config.count
    ]
    point_idx, candidate_idx, distance = find_nearest_edges(
        xy, edges[:, candidates], config.count, config.max_distance, config.tie
    )
    target_idx = candidates[candidate_idx]

    min_distance = np.full(len(points), np.inf)
    np.minimum.at(min_distance, point_idx, distance)
    order = np.lexsort(
        (
            keys[target_idx],
            np.maximum(distance, min_distance[point_idx] + config.tie),
            point_idx,
        )
    )
    rank = rank_in_runs(run_starts(point_idx[order])).astype(np.int32) + 1
    if not keep_ties:
        distance[order[rank == 1]] = min_distance[point_idx[order[rank == 1]]]
        order = order[rank <= config.count]
        rank = rank[rank <= config.count]

    unmatched_idx = np.flatnonzero(np.bincount(point_idx, minlength=len(points)) == 0)

    def pad_with_nulls(values: np.ndarray) -> pa.Array:
        matched_values = pa.array(values)
        return pa.concat_arrays(
            [matched_values, pa.nulls(len(unmatched_idx), matched_values.type)]
        )

    point_rows = points.take(np.append(point_idx[order], unmatched_idx))
    target_rows = targets.drop_columns(list(EDGE)).take(
        pad_with_nulls(target_idx[order])
    )
    columns = [
        *point_rows.columns,
        *target_rows.columns,
        pad_with_nulls(distance[order]),
        pad_with_nulls(rank),
    ]
    return pa.table(
        columns,
        names=[
            *point_rows.column_names,
            *target_rows.column_names,
            "distance_m",
            "nearness",
        ],
    )
