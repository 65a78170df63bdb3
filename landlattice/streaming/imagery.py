"""Streaming imagery jobs: the latest low-cloud scene per place, and NDVI tiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from landlattice.execution import (
    MaterializedFrame,
    run_concurrently,
    with_columns,
    materialize,
    materialize_with_stats,
)
from landlattice.functions.geometry import BOX
from landlattice.operators.features import first_per_group, union_tables
from landlattice.operators.grid import join_materialized_boxes, materialize_boxes
from landlattice.operators.places import place_boxes
from landlattice.operators.raster import (
    BAND_CODES,
    TILE_FRAME_COLUMNS,
    TILE_KEY,
    join_bands,
    select_bands,
    filter_complete_tiles,
)
from landlattice.operators.scenes import SceneFilter, get_latest_scene_with_counts
from landlattice.plans.scenes import LOW_CLOUD_PERCENT
from landlattice.sources.datasets import read_dataset
from landlattice.sources.folders import Folder
from landlattice.sources.partitioned import (
    PartitionedTable,
    hash_bucket_expr,
    overwrite_partitions,
    read_partitions,
)
from landlattice.sources.stac import parse_scene_items, get_rejected_items
from landlattice.sources.tables import Namespace
from landlattice.streaming.feeds import (
    checkpointed_writer,
    read_batches,
    replay_table,
    run_available_now,
    write_batch,
)

_SCENE_SCHEMA = "scene_id string, sensed_at timestamp_ntz, cloud_cover double, west double, south double, east double, north double"
_SELECTED_SCENE_SCHEMA = "place_id bigint, candidates bigint, scene_id string, sensed_at timestamp_ntz, cloud_cover double"
_NDVI_SCHEMA = "scene_id string, tile_row int, tile_col int, width int, height int, x0 double, y0 double, ndvi array<double>"

# Items are partitioned by a hash of their id. Those that pass the scene filter are also stored by the grid cell of
# their south-west corner. Scenes larger than a cell share one sentinel cell id.
_CELL_SIZE_DEGREES = 4
_LARGE_SCENE_CELL = -1


def _cell_index_expr(degrees: str) -> str:
    return f"int((least(greatest({degrees}, -180), 180) + 180) / {_CELL_SIZE_DEGREES})"


class SceneCatalog:
    """The current version of every STAC item, partitioned so that a micro-batch reads only the partitions it needs."""

    def __init__(self, tables: Namespace):
        item_schema = f"harvest_id bigint, collection string, {_SCENE_SCHEMA}"
        self.items = PartitionedTable(
            tables, "current_items", ["scene_id"], item_schema, ["harvest_id DESC"]
        )
        filtered_schema = f"cell int, is_current boolean, {_SCENE_SCHEMA}"
        self.wanted = PartitionedTable(
            tables, "wanted_items", ["cell", "scene_id"], filtered_schema, bucket="cell"
        )

    def place(self, versions: DataFrame, wanted: SceneFilter) -> None:
        """Upsert item versions that pass the filter into their grid cells, marking superseded ones as not current."""
        flagged = with_columns(
            versions,
            is_current="harvest_id = max(harvest_id) OVER (PARTITION BY scene_id)",
        )
        is_large = f"greatest(east - west, north - south) >= {_CELL_SIZE_DEGREES}"
        cell_expr = f"IF({is_large}, {_LARGE_SCENE_CELL}, {_cell_index_expr('south')} * 1000 + {_cell_index_expr('west')})"
        latest_per_cell = first_per_group(
            with_columns(wanted.apply(flagged), cell=cell_expr),
            ["scene_id", "cell"],
            "harvest_id DESC",
        )
        self.wanted.upsert(latest_per_cell)

    def wanted_near(self, places: DataFrame) -> DataFrame:
        """Return the current filtered items from the cells whose scenes could intersect any of the places."""
        row_expr, column_expr = (
            f"explode(sequence({_cell_index_expr(f'{low} - {_CELL_SIZE_DEGREES}')}, {_cell_index_expr(high)}))"
            for low, high in (("south", "north"), ("west", "east"))
        )
        place_cells = with_columns(
            with_columns(places, row=row_expr), column=column_expr
        )
        cell_ids = place_cells.selectExpr("collect_set(row * 1000 + column)").first()[0]
        return self.wanted.read([_LARGE_SCENE_CELL, *cell_ids]).where("is_current")


def latest_scenes(tables: Namespace) -> PartitionedTable:
    """Return the table of selected scenes per place. A place with no candidates left remains, with a count of 0."""
    return PartitionedTable(
        tables, "latest_scenes", ["place_id"], _SELECTED_SCENE_SCHEMA
    )


def latest_scene_writer(
    harvests: DataFrame, places: DataFrame, wanted: SceneFilter, tables: Namespace
) -> DataStreamWriter:
    """Incrementally update the current catalog items and ``latest_scenes``.

    A later harvest can retract a scene, so the selection cannot be a running maximum. It is recomputed
    for the places that intersect the old or the new version of any item in the micro-batch.
    """
    catalog = SceneCatalog(tables)
    selected_scenes = latest_scenes(tables)
    all_places = materialize_boxes(with_columns(places, place="struct(*)"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = with_columns(
            parse_scene_items(batch_df).drop("assets"),
            item_json="IF(problem IS NULL, NULL, item_json)",
            bucket=f"IF(problem IS NULL, {catalog.items.bucket}, NULL)",
        )
        items = materialize_with_stats(parsed, buckets="collect_set(bucket)")
        valid_items = items.for_join().where("problem IS NULL")
        existing = catalog.items.read(items.figures["buckets"]).join(
            valid_items, "scene_id", "left_semi"
        )
        latest = first_per_group(
            items.df.where("problem IS NULL"), ["scene_id"], "harvest_id DESC"
        )
        versions = materialize(
            union_tables([existing, latest.select(*existing.columns)])
        )

        def find_affected_places() -> MaterializedFrame:
            changed_boxes = materialize_boxes(
                wanted.apply(versions).select(*BOX).distinct()
            )
            return materialize_boxes(
                join_materialized_boxes(all_places, changed_boxes)
                .select("place.*")
                .distinct()
            )

        affected, *_ = run_concurrently(
            batch_df.sparkSession,
            find_affected_places,
            lambda: catalog.place(versions, wanted),
            lambda: write_batch(
                get_rejected_items(items.df), tables, "rejected_items", batch_id
            ),
        )
        if affected.rows:
            latest_per_place = get_latest_scene_with_counts(
                affected, catalog.wanted_near(affected.df)
            )
            updates = affected.df.select("place_id").join(
                latest_per_place.hint("merge"), "place_id", "left"
            )
            selected_scenes.upsert(updates.fillna(0, ["candidates"]))
        # Upsert the items last, so that a retried batch still finds the versions it has to retract.
        catalog.items.upsert(latest)

    return checkpointed_writer(harvests, tables, "latest_scenes").foreachBatch(
        process_batch
    )


def stream_latest_scene(
    spark: SparkSession,
    data_dir: str,
    wanted: SceneFilter = SceneFilter(max_cloud=LOW_CLOUD_PERCENT),
    namespace: str | None = None,
) -> DataFrame:
    """Replay the catalog feed, and return the latest scene that passes the filter for every place that has one."""
    tables = Namespace.named_or_new(spark, namespace)
    places = place_boxes(read_dataset(spark, data_dir, "gazetteer"))
    harvests = replay_table(
        tables, data_dir, "scene_items", "harvested_at", "harvest_id"
    )
    run_available_now(spark, latest_scene_writer(harvests, places, wanted, tables))
    return latest_scenes(tables).read().where("candidates > 0")


def pair_bands(tiles: DataFrame) -> DataFrame:
    """Return one row per tile frame: ``ndvi`` if both bands exist, otherwise the available ``band`` and ``pixels``."""
    paired = join_bands(tiles, [], optional=["red", "nir"])
    return with_columns(
        paired,
        ndvi="zip_with(nir, red, (n, r) -> try_divide(n - r, n + r))",
        band=f"IF(red IS NULL, '{BAND_CODES['nir']}', '{BAND_CODES['red']}')",
        pixels="IF(red IS NULL OR nir IS NULL, coalesce(red, nir), NULL)",
    ).drop("red", "nir")


def ndvi_tile_writer(tiles: DataFrame, tables: Namespace) -> DataStreamWriter:
    """Append each tile's ``ndvi`` array to ``ndvi_tiles`` once its red and near-infrared bands have both arrived.

    Streaming state holds only tile keys, for deduplication. An unpaired tile is written once to ``waiting_tiles``,
    partitioned by band and scene. Each micro-batch reads only the partitions that could hold the other band of its
    tiles, so a backlog of its own band adds no cost. All processing stays in the JVM.
    """
    valid_tiles = filter_complete_tiles(select_bands(tiles, ["red", "nir"])).drop(
        "href"
    )
    pending_store = Folder(tables.spark, tables.folder("waiting_tiles"))
    scene_bucket = hash_bucket_expr(pending_store, "scene_id")
    is_red = f"band = '{BAND_CODES['red']}'"
    band_bucket = f"2 * {scene_bucket} + int({is_red})"
    other_band_bucket = f"2 * {scene_bucket} + int(NOT {is_red})"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming = materialize_with_stats(
            batch_df,
            buckets=f"collect_set({other_band_bucket})",
            scenes="array(min(scene_id), max(scene_id))",
        )
        pending = read_partitions(
            pending_store,
            f"{batch_df.schema.toDDL()}, batch bigint",
            incoming.figures["buckets"],
        )
        pending = pending.where(f"batch < {batch_id}").where(
            pending.scene_id.between(*incoming.figures["scenes"])
        )
        matched = pending.join(
            incoming.for_join(),
            [*TILE_KEY, *TILE_FRAME_COLUMNS, "dx", "dy"],
            "left_semi",
        )
        paired = materialize(
            pair_bands(union_tables([matched.select(*batch_df.columns), incoming.df]))
        )
        ndvi_tiles = paired.where("ndvi IS NOT NULL").select(
            *TILE_KEY, *TILE_FRAME_COLUMNS, "ndvi"
        )
        unpaired = with_columns(
            paired.where("ndvi IS NULL").select(*batch_df.columns),
            bucket=band_bucket,
            batch=str(batch_id),
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: write_batch(ndvi_tiles, tables, "ndvi_tiles", batch_id),
            lambda: overwrite_partitions(
                unpaired, pending_store, ["bucket", "batch"], TILE_KEY
            ),
        )

    deduplicated = valid_tiles.dropDuplicates([*TILE_KEY, *TILE_FRAME_COLUMNS, "band"])
    return checkpointed_writer(deduplicated, tables, "ndvi_tiles").foreachBatch(
        process_batch
    )


def stream_ndvi_tiles(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Replay the band tiles in band order, and return summary statistics for each completed NDVI tile."""
    tables = Namespace.named_or_new(spark, namespace)
    run_available_now(
        spark,
        ndvi_tile_writer(
            replay_table(tables, data_dir, "band_tiles", "band", *TILE_KEY), tables
        ),
    )
    return with_columns(
        read_batches(tables, "ndvi_tiles", _NDVI_SCHEMA), known="array_compact(ndvi)"
    ).selectExpr(
        *TILE_KEY,
        "size(known) AS pixels",
        "try_divide(aggregate(known, 0D, (total, value) -> total + value), size(known)) AS mean_ndvi",
        "array_min(known) AS min_ndvi",
        "array_max(known) AS max_ndvi",
    )
