"""Search a scene catalog for many places at once."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame

from landlattice.execution import MaterializedFrame, with_columns, aggregate_by
from landlattice.functions.geometry import BOX
from landlattice.functions.sql import double, is_in, text
from landlattice.operators.features import first_per_group
from landlattice.operators.grid import (
    join_overlapping_boxes,
    join_materialized_boxes,
    materialize_boxes,
)

NEWEST_FIRST = "sensed_at DESC, scene_id"


@dataclass(frozen=True)
class SceneFilter:
    """Scene search criteria. The date range is inclusive and in UTC; cloud cover must be strictly below the limit."""

    collections: Sequence[str] = ("sentinel-2-l2a",)
    first_day: date | None = None
    last_day: date | None = None
    max_cloud: float | None = None

    def apply(self, scenes: DataFrame) -> DataFrame:
        conditions = [is_in("collection", self.collections)]
        if self.first_day:
            conditions.append(f"sensed_at >= TIMESTAMP_NTZ '{self.first_day}'")
        if self.last_day:
            conditions.append(
                f"sensed_at < TIMESTAMP_NTZ '{self.last_day + timedelta(days=1)}'"
            )
        if self.max_cloud is not None:
            conditions.append(f"cloud_cover < {double(self.max_cloud)}")
        return scenes.where(" AND ".join(conditions))


def join_scenes_to_places(places: DataFrame, scenes: DataFrame) -> DataFrame:
    """Return every (place, scene) pair whose bounding boxes overlap or touch."""
    return join_overlapping_boxes(places, scenes)


def get_latest_scenes(
    places: DataFrame, scenes: DataFrame, count: int = 1
) -> DataFrame:
    """Return the latest ``count`` scenes for each place, breaking ties by lowest scene id.

    Satellites revisit the same footprint, so only the latest scenes of each footprint are joined.
    """
    candidates = first_per_group(scenes, BOX, NEWEST_FIRST, count)
    return first_per_group(
        join_scenes_to_places(places, candidates), ["place_id"], NEWEST_FIRST, count
    )


def get_latest_scene_with_counts(
    places: MaterializedFrame, scenes: DataFrame
) -> DataFrame:
    """Return the latest scene and the number of ``candidates`` for each matched place from ``materialize_boxes``."""
    age = "timestampdiff(MICROSECOND, sensed_at, TIMESTAMP_NTZ '1970-01-01')"
    latest_expr = f"min(struct({age} AS age, scene_id, sensed_at, cloud_cover))"
    footprints = aggregate_by(
        scenes, list(BOX), candidates="count(1)", newest=latest_expr
    )
    pairs = join_materialized_boxes(places, materialize_boxes(footprints))
    latest_per_place = aggregate_by(
        pairs, ["place_id"], candidates="sum(candidates)", newest="min(newest)"
    )
    return latest_per_place.select(
        "place_id",
        "candidates",
        "newest.scene_id",
        "newest.sensed_at",
        "newest.cloud_cover",
    )


def get_scene_band_assets(scenes: DataFrame, bands: Sequence[str]) -> DataFrame:
    """Return one row per input row and band code, with the ``href`` of the band's asset, or null if it is missing."""
    scene_bands = scenes.selectExpr(
        "*", f"explode(array({', '.join(map(text, bands))})) AS band"
    )
    return with_columns(scene_bands, href="try_element_at(assets, band).href").drop(
        "assets"
    )
