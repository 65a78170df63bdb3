"""Read shapefile header bounds and decode batches of geometry records into flat vertex arrays."""

from __future__ import annotations

import io
import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from landlattice.kernels.batches import FlatParts, expand_ranges, counts_to_offsets
from landlattice.kernels.columns import read_values_at
from landlattice.kernels.rings import nest_rings
from landlattice.sources.files import read_range

# Shapefile file code, header length and shape types. The Z and M variants add 10 and 20 to the type code.
_FILE_CODE = struct.pack(">i", 9994)
_HEADER_BYTES = 100
_POINT = 1
_POLYLINE = 3
_POLYGON = 5
_MULTIPOINT = 8

# Byte offsets within a record of the counts (after the shape type and bounds) and of the ring start indices.
_COUNTS_AT, _RINGS_AT = 36, 44


def stated_bounds(stream: BinaryIO) -> tuple[float, ...] | None:
    """Return (min_x, min_y, max_x, max_y) from a .shp or .shx header, or None if the bounds are unset or invalid."""
    header = read_range(stream, 0, _HEADER_BYTES)
    if not header.startswith(_FILE_CODE):
        raise ValueError("not a shapefile")
    min_x, min_y, max_x, max_y = bounds = struct.unpack_from("<4d", header, 36)
    return bounds if any(bounds) and min_x <= max_x and min_y <= max_y else None


def _spans(shx: BinaryIO, indices: range) -> np.ndarray:
    entries = np.frombuffer(
        read_range(shx, _HEADER_BYTES + 8 * indices.start, 8 * len(indices)), ">u4"
    ).astype(np.int64)
    return 2 * entries.reshape(-1, 2).cumsum(axis=1) + 8


def require_records(shp: BinaryIO, shx: BinaryIO, num_records: int) -> None:
    """Raise ValueError if the last of ``num_records`` records extends past the end of the file."""
    if (_spans(shx, range(num_records)[-1:]) > shp.seek(0, io.SEEK_END)).any():
        raise ValueError("the shapes are cut off")


def read_records(
    shp: BinaryIO, shx: BinaryIO, indices: range
) -> tuple[bytes, np.ndarray]:
    """Fetch consecutive records in a single read, returning the buffer and each record's (start, end) offsets in it.

    Records that extend past the end of the file get an empty span.
    """
    spans = _spans(shx, indices)
    is_valid = spans[:, 1] <= shp.seek(0, io.SEEK_END)
    if not is_valid.any():
        return b"", 0 * spans
    start = int(spans[is_valid].min())
    end = int(spans[is_valid].max())
    return read_range(shp, start, end - start), (spans - start) * is_valid[:, None]


def decode(content: bytes, spans: np.ndarray) -> tuple[pa.Array, FlatParts]:
    """Decode each record's kind and parts, dropping Z and M. Null, unknown and corrupt shapes get a null kind."""
    data, (starts, ends) = (
        np.frombuffer(content + bytes(_RINGS_AT + 4), np.uint8),
        spans.T,
    )
    code, count1, count2 = (
        read_values_at(data, starts[:, None] + [0, _COUNTS_AT, _COUNTS_AT + 4], "<u4")
        .astype(np.int64)
        .T
    )
    shape = np.where(code < 30, code % 10, 0)
    layouts = [
        shape == _POINT,
        shape == _MULTIPOINT,
        has_rings := (shape == _POLYLINE) | (shape == _POLYGON),
    ]
    num_points = np.select(layouts, [1, count1, count2])
    xy_offsets = starts + np.select(
        layouts, [4, _COUNTS_AT + 4, _RINGS_AT + 4 * count1]
    )
    is_valid = np.any(layouts, axis=0) & (xy_offsets + 16 * num_points <= ends)

    num_rings = np.where(has_rings, count1, num_points) * is_valid
    record, begin = expand_ranges(np.zeros_like(num_rings), num_rings)
    is_last = begin + 1 == num_rings[record]
    has_start_index = has_rings[record]
    begin[has_start_index] = read_values_at(
        data, (starts[record] + _RINGS_AT + 4 * begin)[has_start_index], "<u4"
    )
    counts = (
        np.where(
            is_last,
            num_points[record],
            np.minimum(np.roll(begin, -1), num_points[record]),
        )
        - begin
    )
    record, offsets, counts = (
        column[counts > 0]
        for column in (record, xy_offsets[record] + 16 * begin, counts)
    )

    order, is_part_start = _order_rings(
        data,
        offsets,
        counts,
        np.bincount(record, minlength=len(starts)),
        shape == _POLYGON,
    )
    ring_idx, vertex_idx = expand_ranges(np.zeros_like(counts), counts[order])
    xy = read_values_at(
        data, (offsets[order][ring_idx] + 16 * vertex_idx)[:, None] + [0, 8], "<f8"
    )
    num_parts = np.bincount(record[is_part_start], minlength=len(starts))
    part_offsets = np.append(np.flatnonzero(is_part_start), len(order))
    flat_parts = FlatParts(
        xy, counts_to_offsets(counts[order]), part_offsets, counts_to_offsets(num_parts)
    )

    kinds = pa.array(
        [
            "POINT",
            "MULTIPOINT",
            "LINESTRING",
            "MULTILINESTRING",
            "POLYGON",
            "MULTIPOLYGON",
        ]
    )
    return (
        kinds.take(
            pa.array(
                np.select(layouts, [0, 1, shape - (num_parts == 1)]), mask=~is_valid
            )
        ),
        flat_parts,
    )


def _order_rings(
    data: np.ndarray,
    offsets: np.ndarray,
    counts: np.ndarray,
    num_rings: np.ndarray,
    is_polygon: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a ring order in which holes follow their shell, and a mask of the reordered rings that start a part."""
    order = np.arange(len(counts))
    is_part_start = np.ones(len(counts), bool)
    record_starts = counts_to_offsets(num_rings)
    for record in np.flatnonzero(is_polygon & (num_rings > 1)):
        ring_idx = range(record_starts[record], record_starts[record + 1])
        rings = [
            np.frombuffer(data, "<f8", 2 * counts[i], offsets[i]).reshape(-1, 2)
            for i in ring_idx
        ]
        index_by_id = dict(zip(map(id, rings), ring_idx))
        polygons = nest_rings(rings, shell_turn=-1)
        ordered_rings = [
            (index_by_id[id(ring)], ring is part[0])
            for part in polygons
            for ring in part
        ]
        order[ring_idx], is_part_start[ring_idx] = zip(*ordered_rings)
    return order, is_part_start
