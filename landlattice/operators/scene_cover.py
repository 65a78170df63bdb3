"""Select a small set of scenes covering each of many areas, using greedy set cover over exact scene footprints.

Marginal gains are computed in parallel across all (area, scene) pairs. A shortlist of each area's top scenes is then
collected into one task, which selects from it until an excluded scene could do better. Gains never increase, so the
best previous gain of the excluded scenes is an upper bound. Most areas finish in one pass, and no area needs all of
its scenes in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landlattice.execution import (
    with_columns,
    repartition_for_compute,
    broadcast_if_small,
    materialize,
    materialize_with_stats,
    aggregate_by,
    with_column_once,
)
from landlattice.functions.geometry import BOX, PARTS_TYPE, bounds
from landlattice.functions.sql import double
from landlattice.kernels.batches import (
    FlatParts,
    Part,
    expand_batches,
    counts_to_offsets,
)
from landlattice.kernels.coverage import MAX_FOOTPRINTS, compute_coverage_fractions
from landlattice.operators.features import first_per_group, union_tables
from landlattice.operators.grid import join_overlapping_boxes
from landlattice.operators.scenes import NEWEST_FIRST

# A scene must add more than LEAST_GAIN, as a fraction of the area. Gains within _TIE of each other are tied.
LEAST_GAIN, _TIE = 1e-6, 1e-9

_SCENE_TYPE = f"struct<age: bigint, scene_id: string, sensed_at: timestamp_ntz, parts: {PARTS_TYPE}>"
_SELECTION_SCHEMA = (
    f"scene {_SCENE_TYPE}, pick_no int, gain double, uncovered double, is_open boolean"
)


def _boxes_from_arrow(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, 4)


def _polygons_from_arrow(column: pa.Array) -> list[list[Part]]:
    return FlatParts.from_arrow(column).to_lists()


def _compute_coverage_gains(
    boxes: pa.Array, footprints: pa.Array, covered: pa.Array
) -> pa.Array:
    pairs = zip(
        _boxes_from_arrow(boxes),
        _polygons_from_arrow(footprints),
        _polygons_from_arrow(covered),
    )
    return pa.array(
        [
            np.matmul(*compute_coverage_fractions(box, [footprint], covered_parts))[0]
            for box, footprint, covered_parts in pairs
        ],
        pa.float64(),
    )


def _greedy_set_cover(
    fractions: np.ndarray, coverage_mask: np.ndarray, max_excluded_gain: float
) -> Iterator[tuple[int, float]]:
    """Select footprints until the best gain no longer clearly exceeds ``max_excluded_gain``. Ties go to the first."""
    gains = fractions @ coverage_mask
    threshold = LEAST_GAIN
    while gains.max() > threshold:
        best = np.flatnonzero((gains >= gains.max() - _TIE) & (gains > LEAST_GAIN))[0]
        yield best, gains[best]
        fractions = fractions * ~coverage_mask[:, best]
        threshold = max(LEAST_GAIN, max_excluded_gain + 2 * _TIE)
        gains = fractions @ coverage_mask


def _select_scenes(
    states: pa.Array, shortlists: pa.Array, covered: pa.Array, rivals: pa.Array
) -> Iterator[tuple]:
    scenes = shortlists.flatten()
    offsets = counts_to_offsets(shortlists.value_lengths().to_numpy())
    selections = []
    footprints = _polygons_from_arrow(scenes.field("parts"))
    for row, (state, covered_parts, max_excluded_gain) in enumerate(
        zip(states.to_pylist(), _polygons_from_arrow(covered), rivals.to_pylist())
    ):
        box, num_selected, uncovered = state.values()
        fractions, coverage_mask = compute_coverage_fractions(
            np.array(box), footprints[offsets[row] : offsets[row + 1]], covered_parts
        )
        for pick_no, (index, gain) in enumerate(
            _greedy_set_cover(fractions, coverage_mask, max_excluded_gain),
            num_selected + 1,
        ):
            uncovered -= gain
            selections.append(
                (
                    row,
                    offsets[row] + index,
                    pick_no,
                    gain,
                    uncovered,
                    max_excluded_gain > 0,
                )
            )
    if selections:
        rows, scene_indices, *other_columns = zip(*selections)
        yield rows, scenes.take(list(scene_indices)), *other_columns


def _build_shortlists(scored: DataFrame, shortlist_size: int) -> DataFrame:
    """Collect each area's top ``scenes`` (newest first), nearby ``covered`` parts and best excluded gain (``rival``)."""
    ranked = with_columns(
        scored.join(
            broadcast_if_small(aggregate_by(scored, ["place_id"], most="max(gain)")),
            "place_id",
        ),
        gain=f"IF(gain >= most - {double(_TIE)}, most, gain)",
        age="timestampdiff(MICROSECOND, sensed_at, TIMESTAMP_NTZ '1970-01-01')",
    )
    ranked = with_columns(
        ranked,
        rank=f"row_number() OVER (PARTITION BY place_id ORDER BY gain DESC, {NEWEST_FIRST})",
    )
    return aggregate_by(
        repartition_for_compute(
            ranked.where(f"rank <= {shortlist_size + 1}"), "place_id", "state"
        ),
        ["place_id", "state"],
        scenes=f"sort_array(collect_list(IF(rank <= {shortlist_size}, struct(age, scene_id, sensed_at, parts), NULL)))",
        covered="array_distinct(flatten(collect_list(covered)))",
        rival=f"max(IF(rank > {shortlist_size}, gain, 0D))",
    )


def _is_near_sql(part: str, parts: str) -> str:
    vertex_arrays = f"flatten({part})", f"flatten(flatten({parts}))"
    conditions = (
        f"array_min({a}.{axis}) < array_max({b}.{axis})"
        for a, b in (vertex_arrays, vertex_arrays[::-1])
        for axis in "xy"
    )
    return " AND ".join(conditions)


def cover_with_scenes(
    places: DataFrame, scenes: DataFrame, shortlist_size: int = 32
) -> DataFrame:
    """Select scenes by their ``footprint`` geometry to cover each ``place_id`` whose lon/lat box has a positive area.

    A scene's ``gain`` is the fraction of the box, in the lon/lat plane, that it adds to the scenes already selected.
    The scene with the highest gain is selected until no gain exceeds ``LEAST_GAIN``, with ties broken by newest scene
    and then lowest id. Each selection has a 1-based ``pick_no`` and the remaining ``uncovered_share``. A place with no
    selections gets a single row with ``pick_no`` 0.

    ``shortlist_size`` affects the number of passes but not the result.
    """
    if not 0 < shortlist_size <= MAX_FOOTPRINTS:
        raise ValueError(f"the shortlist must hold 1 to {MAX_FOOTPRINTS} scenes")
    areas = places.where("west < east AND south < north").select("place_id", *BOX)
    # Deduplicate by footprint: satellites revisit the same one, and only its newest scene can be selected.
    footprints = with_columns(scenes, **bounds("footprint")).select(
        "scene_id", "sensed_at", "footprint.parts", *BOX
    )
    candidates = join_overlapping_boxes(
        with_columns(
            areas,
            state=f"struct(array({', '.join(BOX)}) AS box, 0 AS picked, 1D AS uncovered)",
        ),
        first_per_group(footprints, ["parts"], NEWEST_FIRST),
    )
    candidates = with_columns(candidates, covered=f"CAST(array() AS {PARTS_TYPE})")
    passes = []
    while True:
        gain = F.arrow_udf(_compute_coverage_gains, "double")(
            "state.box", "parts", "covered"
        )
        scored = materialize(
            with_column_once(repartition_for_compute(candidates), "gain", gain).where(
                f"gain > {double(LEAST_GAIN)}"
            )
        )
        selections = expand_batches(
            _build_shortlists(scored, shortlist_size),
            ["state", "scenes", "covered", "rival"],
            _select_scenes,
            _SELECTION_SCHEMA,
        )
        passes.append(materialize_with_stats(selections, is_open="max(is_open)"))
        if not passes[-1].figures["is_open"]:
            break
        progress = dict(
            picked="max(pick_no)",
            uncovered="min(uncovered)",
            added="flatten(collect_list(scene.parts))",
        )
        unfinished = aggregate_by(
            passes[-1].df.where("is_open"), ["place_id"], **progress
        )
        candidates = with_columns(
            scored.join(
                broadcast_if_small(
                    unfinished.where(f"uncovered > {double(LEAST_GAIN)}")
                ),
                "place_id",
            ),
            state="struct(state.box AS box, picked, uncovered)",
            covered=f"concat(covered, filter(added, part -> {_is_near_sql('part', 'parts')}))",
        ).drop("gain", *progress)

    selections = union_tables(result.df for result in passes)
    return areas.join(selections.hint("merge"), "place_id", "left").selectExpr(
        "place_id",
        "coalesce(pick_no, 0) AS pick_no",
        "scene.scene_id",
        "scene.sensed_at",
        "gain",
        f"IF(uncovered < {double(LEAST_GAIN)}, 0D, coalesce(uncovered, 1D)) AS uncovered_share",
    )
