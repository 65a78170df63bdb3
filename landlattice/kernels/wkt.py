"""Vectorized parsing and serialization of 2D well-known text (WKT) over Arrow batches."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from landlattice.functions.geometry import LINES, POLYGONS
from landlattice.functions.wkt import NUMBER
from landlattice.kernels.batches import FlatParts, counts_to_offsets


def _list_pattern(item: str) -> str:
    return rf"\s*\({item}(?:,{item})*\)\s*"


_PAIR = rf"\s*{NUMBER}\s+{NUMBER}\s*"
_POINT = rf"\s*\({_PAIR}\)\s*"
_BODIES = {
    "POINT": _POINT,
    "LINESTRING": _list_pattern(_PAIR),
    "POLYGON": _list_pattern(_list_pattern(_PAIR)),
    "MULTIPOINT": _list_pattern(f"(?:{_POINT}|{_PAIR})"),
    "MULTILINESTRING": _list_pattern(_list_pattern(_PAIR)),
    "MULTIPOLYGON": _list_pattern(_list_pattern(_list_pattern(_PAIR))),
}
_SHAPE = r"\s*(?:" + "|".join(kind + body for kind, body in _BODIES.items()) + ")"
_EMPTY = rf"\s*(?:{'|'.join(_BODIES)}|GEOMETRYCOLLECTION)\s+EMPTY\s*"
_COLLECTION = r"\s*GEOMETRYCOLLECTION" + _list_pattern(f"(?:{_SHAPE}|{_EMPTY})")


def _mask(flags: pa.Array) -> np.ndarray:
    return flags.fill_null(False).to_numpy(zero_copy_only=False)


def _matches(texts: pa.Array, pattern: str) -> np.ndarray:
    return _mask(pc.match_substring_regex(texts, f"^{pattern}$"))


def read(
    texts: pa.Array, allowed_kinds: Sequence[str], srid: int | None
) -> tuple[pa.Array, pa.Array]:
    """Parse WKT strings into geometry and status arrays. A geometry is null unless its status is 'ok'."""
    texts = pc.ascii_upper(texts)
    is_well_formed = _matches(texts, _SHAPE)
    kind = pc.extract_regex(texts, r"^\s*(?P<kind>[A-Z]+)").field("kind")

    def has_kind(kinds: Sequence[str]) -> np.ndarray:
        return _mask(pc.is_in(kind, pa.array(kinds, kind.type)))

    # In well-formed WKT, commas separate vertices, and opening parentheses mark the start of a ring or part.
    tokens_by_row = pc.split_pattern(pc.if_else(is_well_formed, texts, None), ",")
    tokens = tokens_by_row.flatten()
    row = pc.list_parent_indices(tokens_by_row).to_numpy()
    coord_pairs = pc.ascii_trim(
        tokens, string.ascii_uppercase + string.whitespace + "()"
    )
    xy = (
        pc.ascii_split_whitespace(coord_pairs)
        .flatten()
        .cast(pa.float64())
        .to_numpy()
        .reshape(-1, 2)
    )
    open_parens = (
        pc.count_substring(tokens, "(").to_numpy() + has_kind(["MULTIPOINT"])[row]
    )
    is_polygon = has_kind(POLYGONS)
    ring_offsets, part_offsets = (
        np.append(np.flatnonzero(open_parens > n), len(xy))
        for n in (0, is_polygon[row])
    )
    row_offsets = np.searchsorted(
        part_offsets, counts_to_offsets(np.bincount(row, minlength=len(texts)))
    )
    flat = FlatParts(
        xy, ring_offsets, np.searchsorted(ring_offsets, part_offsets), row_offsets
    )

    ring_row = row[ring_offsets[:-1]]
    sizes = np.diff(ring_offsets)
    is_open = (xy[ring_offsets[:-1]] != xy[ring_offsets[1:] - 1]).any(axis=1)
    is_degenerate = np.where(
        is_polygon[ring_row],
        is_open | (sizes < 4),
        has_kind(LINES)[ring_row] & (sizes < 2),
    )
    is_collection = (
        _matches(texts, _COLLECTION)
        if has_kind(["GEOMETRYCOLLECTION"]).any()
        else False
    )
    error_masks = {
        "missing": _mask(texts.is_null()),
        "empty": _matches(texts, _EMPTY),
        "malformed": ~(is_well_formed | is_collection)
        | np.isin(np.arange(len(texts)), row[~np.isfinite(xy).all(axis=1)]),
        "wrong_kind": ~has_kind(allowed_kinds),
        "degenerate": np.isin(np.arange(len(texts)), ring_row[is_degenerate]),
    }
    first_error = np.select(list(error_masks.values()), range(1, len(error_masks) + 1))
    fields = [
        kind.cast(pa.string()),
        pa.repeat(pa.scalar(srid, pa.int32()), len(texts)),
        flat.to_arrow(),
    ]
    geometry = pa.StructArray.from_arrays(
        fields, ["kind", "srid", "parts"], mask=pa.array(first_error > 0)
    )
    return geometry, pa.array(["ok", *error_masks]).take(first_error)


def write(geom: pa.Array) -> pa.Array:
    """Serialize geometries to WKT with coordinates that round-trip exactly."""
    kind, _, parts = geom.flatten()
    return write_parts(kind, parts)


def write_parts(kind: pa.Array, parts: pa.Array) -> pa.Array:
    """Serialize to WKT like ``write``, given only the ``kind`` and ``parts`` fields."""

    def comma_join(items: pa.Array, offsets: np.ndarray) -> pa.Array:
        return pc.binary_join(pa.ListArray.from_arrays(offsets, items), ", ")

    def add_parens(items: pa.Array) -> pa.Array:
        return pc.binary_join_element_wise("(", items, ")", "")

    flat = FlatParts.from_arrow(parts)
    x, y = (
        pc.replace_substring_regex(
            pa.array(axis).cast(pa.string()), r"^-?\d+$", r"\0.0"
        )
        for axis in flat.xy.T
    )
    rings = comma_join(
        add_parens(
            comma_join(pc.binary_join_element_wise(x, y, " "), flat.ring_offsets)
        ),
        flat.part_offsets,
    )
    nested, unnested = (
        comma_join(items, flat.row_offsets) for items in (add_parens(rings), rings)
    )
    wrapped = add_parens(pc.if_else(pc.equal(kind, "MULTIPOLYGON"), nested, unnested))
    body = pc.if_else(
        pc.is_in(kind, pa.array(["POINT", "LINESTRING"])), unnested, wrapped
    )
    body = pc.if_else(np.diff(flat.row_offsets) == 0, "EMPTY", body)
    return pc.binary_join_element_wise(kind.cast(pa.string()), body, " ")
