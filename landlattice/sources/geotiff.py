"""Read GeoTIFF headers or tiles into DataFrames, and write band tiles as GeoTIFF files.

The readers accept a file table, or a DataFrame with ``name`` and ``content`` columns. Other columns are passed through.
"""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Iterator, Sequence
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from landlattice.execution import with_columns, aggregate_by
from landlattice.functions.projection import LON_LAT
from landlattice.kernels import tiff
from landlattice.kernels.batches import expand_batches, counts_to_offsets
from landlattice.operators.raster import TILE_FRAME_COLUMNS, TILE_SIZE, select_bands
from landlattice.sources.files import (
    to_file_table,
    list_files,
    open_file_row,
    unescape_name_expr,
    qualify_path,
    escape_name,
    get_split_range,
    split_files,
    write_file,
)
from landlattice.sources.folders import Folder, ScratchFolder

GRID_SCHEMA = (
    "srid int, width int, height int, x0 double, y0 double, dx double, dy double"
)
_TILE_SCHEMA = f"tile_row int, tile_col int, {GRID_SCHEMA}, file_width int, file_height int, problem string, cells array<double>"
_SOURCE_COLUMNS = ("path", "content", "length", "split", "splits")

_SPLIT_BYTES = 16 << 20
_CELLS_PER_BATCH = 1 << 22
# Maximum number of tiles along each axis of an exported file.
_FILE_TILES = 16
# Captures the scene and band from a file name, plus the first tile row and column if the file holds part of a band.
_BAND_FILE_PATTERN = r"^(.+?)/([^/]+)(?:/r(-?\d+)_c(-?\d+)_\w+)?\.(?i:tiff?)$"


class RasterLoadResult(NamedTuple):
    """The decoded ``tiles``, and the ``unreadable`` files with their error message in ``problem``."""

    tiles: DataFrame
    unreadable: DataFrame


def _expand_files(files: DataFrame, expand_fn, schema: str) -> DataFrame:
    source_columns = [name for name in _SOURCE_COLUMNS if name in files.columns]
    return expand_batches(
        with_columns(files, _file=f"struct({', '.join(source_columns)})").drop(
            *source_columns
        ),
        ["_file"],
        expand_fn,
        schema,
    )


def read_headers(files: DataFrame) -> DataFrame:
    """Return one row per file with its grid, or a ``problem`` if it cannot be georeferenced. Reads no cell data."""

    def read_header(file: dict) -> tuple:
        with open_file_row(file) as stream:
            try:
                return *tiff.Image(stream).grid, None
            except tiff.CORRUPT_FILE_ERRORS as error:
                return *[None] * len(tiff.Grid._fields), str(error)

    def read_header_batch(batch: pa.Array):
        yield range(len(batch)), *zip(*(read_header(file.as_py()) for file in batch))

    return _expand_files(files, read_header_batch, f"{GRID_SCHEMA}, problem string")


def decode_tiles(
    files: DataFrame,
    tile_size: int = TILE_SIZE,
    split_bytes: int = _SPLIT_BYTES,
    srids: Collection[int] = (),
    integers: bool = False,
) -> DataFrame:
    """Lazily decode files into tiles, with nulls in ``cells`` for no-data. A corrupt file yields a ``problem`` row.

    A ``problem`` is also reported if ``srids`` is given and excludes the SRID in the file's header, or if ``integers``
    is set and a value is not a 32-bit integer. Large files read by path are split across tasks by row range.
    """
    if tile_size < 1:
        raise ValueError(f"tile size must be positive, not {tile_size}")
    splits = split_files(files, split_bytes) if "path" in files.columns else files
    return _expand_files(
        splits, partial(_decode_tile_batches, tile_size, srids, integers), _TILE_SCHEMA
    )


def ingest_rasters(
    files: DataFrame,
    tile_size: int = TILE_SIZE,
    split_bytes: int = _SPLIT_BYTES,
    srids: Collection[int] = (),
    integers: bool = False,
) -> RasterLoadResult:
    """Decode files once, adding each tile's ``low`` and ``high`` value. Even a partially corrupt file yields no tiles.

    The tiles are staged as Parquet, so queries on only their georeferencing or value ranges skip the cell data.
    """
    min_max_exprs = {"low": "array_min(cells)", "high": "array_max(cells)"}
    decoded = with_columns(
        decode_tiles(files, tile_size, split_bytes, srids, integers), **min_max_exprs
    )
    observation = Observation()
    partial_read_expr = (
        "max(problem IS NOT NULL AND tile_row IS NOT NULL) AS is_partly_read"
    )
    staged = ScratchFolder(files.sparkSession, "tiles").store(
        decoded.observe(observation, F.expr(partial_read_expr))
    )
    passthrough_columns = [
        name for name in files.columns if name not in _SOURCE_COLUMNS
    ]
    unreadable = staged.where("problem IS NOT NULL").select(
        *passthrough_columns, "problem"
    )
    tiles = staged.where("problem IS NULL").drop("problem")
    if observation.get["is_partly_read"]:
        unreadable = aggregate_by(
            unreadable, passthrough_columns, problem="min(problem)"
        )
        tiles = tiles.join(unreadable.select("name").hint("merge"), "name", "left_anti")
    return RasterLoadResult(tiles, unreadable)


def ingest_bands(
    assets: DataFrame, manifest: DataFrame | None = None
) -> RasterLoadResult:
    """Decode the band files of ``scene_id, band, href, sensed_at`` rows into ``band_tiles`` rows with their ``srid``.

    Each href is the path of a single band file, unless a ``manifest`` from ``export_rasters`` maps it to its
    files. Bands are not reprojected, so include ``srid`` in the key when combining them. Pixels are integers, so a
    file with fractional values is reported as unreadable rather than rounded; use ``ingest_rasters`` to keep them.
    """
    requested = (
        assets.select("scene_id", "band", "href", "sensed_at")
        .where("href IS NOT NULL")
        .distinct()
    )
    if manifest is None:
        band_files = with_columns(requested, path="href", first_row="0", first_col="0")
    else:
        manifest_entries = manifest.select(
            "scene_id", "band", "href", "path", "first_row", "first_col"
        )
        band_files = requested.join(
            manifest_entries.hint("merge"), ["scene_id", "band", "href"], "left"
        )
    return _ingest_band_tiles(to_file_table(band_files, "path"))


def ingest_band_folder(
    spark: SparkSession, folder: str, bands: Sequence[str], srids: Collection[int] = ()
) -> RasterLoadResult:
    """Like ``ingest_bands``, but read the given bands from a folder without a catalog. Other files are not opened.

    A band is either one file, ``<scene>/<band>.tif``, or several in ``<scene>/<band>/`` named as by ``export_rasters``.
    If ``srids`` is given, files with any other SRID are reported as unreadable.
    """
    scene, band, row, col = (
        f"regexp_extract(name, r'{_BAND_FILE_PATTERN}', {group})"
        for group in range(1, 5)
    )
    files = with_columns(
        list_files(spark, folder),
        scene_id=unescape_name_expr(scene),
        band=band,
        href="name",
        sensed_at="CAST(NULL AS TIMESTAMP_NTZ)",
        first_row=f"coalesce(try_cast({row} AS INT), 0)",
        first_col=f"coalesce(try_cast({col} AS INT), 0)",
    )
    return _ingest_band_tiles(select_bands(files, bands), srids)


def _ingest_band_tiles(
    files: DataFrame, srids: Collection[int] = ()
) -> RasterLoadResult:
    tiles, unreadable = ingest_rasters(files, srids=srids, integers=True)
    offset_tiles = with_columns(
        tiles, tile_row="first_row + tile_row", tile_col="first_col + tile_col"
    )
    metadata_columns = (
        "scene_id",
        "band",
        "tile_row",
        "tile_col",
        "href",
        "sensed_at",
        *TILE_FRAME_COLUMNS,
        "dx",
        "dy",
    )
    pixels_expr = "transform(cells, value -> int(coalesce(value, 0))) AS pixels"
    # Drop tiles that are entirely no-data: a file may span gaps that another file of the same band covers.
    non_empty_tiles = offset_tiles.where("high IS NOT NULL").selectExpr(
        *metadata_columns, pixels_expr, "srid"
    )
    return RasterLoadResult(non_empty_tiles, unreadable.drop("first_row", "first_col"))


def _make_error_row(problem: str, may_have_tiles: bool) -> tuple:
    return 0 if may_have_tiles else None, *[None] * 10, problem, np.empty(0)


def _decode_split_tiles(
    file: dict, size: int, srids: Collection[int], integers: bool
) -> Iterator[tuple]:
    """Yield one split's tiles. On failure, yield an error row, with ``tile_row`` set if the file may be partly read."""
    may_have_tiles = file.get("splits", 1) > 1
    if file.get("length", 0) is None:
        yield _make_error_row("the file does not exist", may_have_tiles)
        return
    with open_file_row(file) as stream:
        try:
            image = tiff.Image(stream)
            srid, width, height, x0, y0, dx, dy = image.grid
            if srids:
                image.require_system(srids)
            tile_rows = get_split_range(-(-height // size), file)
            step = max(_CELLS_PER_BATCH // (size * width), 1)
            for start_row in tile_rows[::step]:
                cells = image.read_rows(
                    start_row * size,
                    min(min(start_row + step, tile_rows.stop) * size, height),
                )
                if integers and not np.array_equal(
                    cells, np.rint(cells).clip(-(2**31), 2**31 - 1), equal_nan=True
                ):
                    raise ValueError("the cells are not all integers")
                may_have_tiles = True
                for row, col in np.ndindex(-(-len(cells) // size), -(-width // size)):
                    tile = cells[
                        row * size : (row + 1) * size, col * size : (col + 1) * size
                    ]
                    origin = x0 + col * size * dx, y0 + (start_row + row) * size * dy
                    yield start_row + row, col, srid, *tile.shape[
                        ::-1
                    ], *origin, dx, dy, width, height, None, tile.ravel()
        except tiff.CORRUPT_FILE_ERRORS as error:
            yield _make_error_row(str(error), may_have_tiles)


def _decode_tile_batches(
    size: int, srids: Collection[int], integers: bool, files: pa.Array
):
    tiles = (
        (file_index, *tile)
        for file_index, file in enumerate(files)
        for tile in _decode_split_tiles(file.as_py(), size, srids, integers)
    )
    while batch := list(islice(tiles, min(max(_CELLS_PER_BATCH // size**2, 1), 1024))):
        *columns, cells = zip(*batch)
        values = pa.array(np.concatenate(cells), from_pandas=True)
        yield *columns, pa.ListArray.from_arrays(
            counts_to_offsets(list(map(len, cells))), values
        )


def export_rasters(tiles: DataFrame, folder: str, srid: int | str) -> DataFrame:
    """Write band tiles as uint16 GeoTIFFs with no-data 0. Files are written when the returned manifest is evaluated.

    Adjacent tiles with the same size and grid share a file of bounded size, which round-trips through
    ``ingest_bands``. File names are derived from location and writes are atomic, so retries and reruns are
    idempotent. ``srid`` is either a constant or the name of a column holding each tile's SRID.
    """
    row, col = (
        f"tile_{axis} - IF({dimension} = {TILE_SIZE}, tile_{axis} % {_FILE_TILES}, 0)"
        for axis, dimension in (("row", "height"), ("col", "width"))
    )
    keyed_tiles = with_columns(
        tiles,
        _block=f"""struct({row} AS row, {col} AS col, width, height, dx, dy, scene_id, band, href,
            x0 - {TILE_SIZE} * tile_col * dx AS grid_x, y0 - {TILE_SIZE} * tile_row * dy AS grid_y, {srid} AS srid)""",
    )
    blocks = aggregate_by(
        keyed_tiles,
        ["scene_id", "band", "href", "_block"],
        first_row="min(tile_row)",
        first_col="min(tile_col)",
        _tiles="collect_set(struct(tile_row, tile_col, width, height, x0, y0, pixels))",
    )
    manifest_schema = "name string, path string, length bigint, min_x double, min_y double, max_x double, max_y double"
    output_path = (
        Folder(tiles.sparkSession, qualify_path(tiles.sparkSession, folder)).make().path
    )
    return expand_batches(
        blocks,
        ["_block", "_tiles"],
        partial(_write_blocks, output_path),
        manifest_schema,
    )


def _write_blocks(folder: str, blocks: pa.Array, members: pa.Array):
    def write_block(block: dict, tiles: pa.StructArray) -> tuple:
        *frame_fields, pixels = tiles.flatten()
        row, col, width, height, x0, y0 = (field.to_numpy() for field in frame_fields)
        top = TILE_SIZE * (row - row.min())
        left = TILE_SIZE * (col - col.min())
        cells = np.zeros(((top + height).max(), (left + width).max()), np.uint16)
        for y, x, h, w, values in zip(top, left, height, width, pixels):
            cells[y : y + h, x : x + w] = values.values.to_numpy().reshape(h, w)
        grid = tiff.Grid(
            block["srid"],
            *cells.shape[::-1],
            x0.min(),
            y0.max(),
            block["dx"],
            block["dy"],
        )
        data = tiff.encode(cells, grid, no_data=0, is_geographic=grid.srid == LON_LAT)
        block_hash = hashlib.sha256(repr(block).encode()).hexdigest()[:16]
        band_folder = f"{escape_name(block['scene_id'])}/{escape_name(block['band'])}"
        name = f"{band_folder}/r{row.min()}_c{col.min()}_{block_hash}.tif"
        write_file(f"{folder}/{name}", [data])
        south = grid.y0 + grid.height * grid.dy
        east = grid.x0 + grid.width * grid.dx
        return name, f"{folder}/{name}", len(data), grid.x0, south, east, grid.y0

    yield range(len(blocks)), *zip(
        *(
            write_block(block.as_py(), tiles.values)
            for block, tiles in zip(blocks, members)
        )
    )
