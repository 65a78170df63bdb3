"""Encode and decode 2D well-known binary (WKB) for points, linestrings, polygons and their multipart types."""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa

from landlattice.kernels.batches import Part, counts_to_offsets

# WKB geometry type codes. A multipart type's code is its member type's code plus 3.
_KINDS = {
    1: "POINT",
    2: "LINESTRING",
    3: "POLYGON",
    4: "MULTIPOINT",
    5: "MULTILINESTRING",
    6: "MULTIPOLYGON",
}
_CODES = {kind: code for code, kind in _KINDS.items()}


def encode(kind: str, parts: list[Part]) -> bytes:
    code = _CODES[kind]
    if code > 3:
        return struct.pack("<BII", 1, code, len(parts)) + b"".join(
            encode(_KINDS[code - 3], [part]) for part in parts
        )
    rings = [ring.astype("<f8", copy=False) for part in parts for ring in part]
    if code == 1:
        return struct.pack(
            "<BI2d", 1, code, *(rings[0][0] if rings else (np.nan, np.nan))
        )
    header = (
        struct.pack("<BI", 1, code)
        if code == 2 and rings
        else struct.pack("<BII", 1, code, len(rings))
    )
    return header + b"".join(
        struct.pack("<I", len(ring)) + ring.tobytes() for ring in rings
    )


def encode_fixed_size_rings(rings: np.ndarray) -> np.ndarray:
    """Encode each ring as a WKB polygon. All rings must have the same number of vertices."""
    header = np.frombuffer(
        struct.pack("<BIII", 1, _CODES["POLYGON"], 1, rings.shape[1]), np.uint8
    )
    data = np.hstack(
        [
            np.tile(header, (len(rings), 1)),
            rings.astype("<f8").reshape(len(rings), -1).view(np.uint8),
        ]
    )
    return data.view(f"V{data.shape[1]}").ravel().astype(object)


def encode_lines(
    xy: np.ndarray, line_offsets: np.ndarray, row_offsets: np.ndarray
) -> pa.Array:
    """Encode each row as a LINESTRING, or a MULTILINESTRING if it has several lines. Rows must not be empty."""
    n_vertices = np.diff(line_offsets)
    n_lines = np.diff(row_offsets)
    # Build a row header and a line header per line. The row header is written only for a multipart row's first line.
    headers = np.ones(
        (len(n_vertices), 2), [("order", "u1"), ("code", "<u4"), ("count", "<u4")]
    )
    headers["code"] = _CODES["MULTILINESTRING"], _CODES["LINESTRING"]
    headers["count"] = np.column_stack([np.repeat(n_lines, n_lines), n_vertices])
    header_mask = np.tile([False, True], (len(n_vertices), 1))
    header_mask[row_offsets[:-1], 0] = n_lines > 1
    header_bytes = headers.itemsize * header_mask.sum(axis=1)
    body = np.ascontiguousarray(xy, "<f8").view(np.uint8).ravel()
    data = np.insert(
        body,
        np.repeat(16 * line_offsets[:-1], header_bytes),
        headers[header_mask].view(np.uint8),
    )
    offsets = counts_to_offsets(header_bytes + 16 * n_vertices)[row_offsets]
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(n_lines),
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def kind_for(single_kind: str, parts: list[Part]) -> str:
    """Return ``single_kind`` if there is exactly one part, otherwise its multipart type."""
    return single_kind if len(parts) == 1 else "MULTI" + single_kind


def decode(data: bytes | None) -> tuple[str | None, list[Part]]:
    """Decode WKB into its geometry type and parts. Return ``(None, [])`` for null, truncated or invalid input."""
    try:
        code, parts, end = _read_geometry(data or b"", 0, _KINDS)
    except (ValueError, LookupError, struct.error):
        return None, []
    if end != len(data) or not all(
        np.isfinite(ring).all() for part in parts for ring in part
    ):
        return None, []
    return _KINDS[code], parts


def _read_geometry(
    data: bytes, offset: int, allowed_codes
) -> tuple[int, list[Part], int]:
    byte_order = "><"[data[offset]]
    offset += 1

    def read_uint32() -> int:
        nonlocal offset
        offset += 4
        return struct.unpack_from(byte_order + "I", data, offset - 4)[0]

    def read_coords(count: int) -> np.ndarray:
        nonlocal offset
        offset += 16 * count
        return np.frombuffer(
            data, byte_order + "f8", 2 * count, offset - 16 * count
        ).reshape(-1, 2)

    code = read_uint32()
    if code not in allowed_codes:
        raise ValueError(f"unexpected geometry type {code}")
    if code == 1:
        point = read_coords(1)
        return code, [] if np.isnan(point).all() else [[point]], offset
    if code <= 3:
        rings = [
            read_coords(read_uint32()) for _ in range(read_uint32() if code == 3 else 1)
        ]
        return code, [rings] if any(map(len, rings)) else [], offset
    parts = []
    for _ in range(read_uint32()):
        _, member_parts, offset = _read_geometry(data, offset, [code - 3])
        parts += member_parts
    return code, parts, offset
