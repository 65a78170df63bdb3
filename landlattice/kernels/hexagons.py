"""Vectorized H3 operations: point indexing, and cell centres, boundaries and neighbours."""

from __future__ import annotations

import numpy as np

from landlattice.kernels import icosahedron as ico

_DIGIT_DIRECTIONS = np.array(
    [ico.DIGITS.index(digit) if digit in ico.DIGITS else -1 for digit in range(8)]
)
_UNITS = np.append(ico.SIXTH_TURN ** np.arange(6), 0)
_CORNERS = (1 - ico.OMEGA) / 3 * _UNITS[:6]


def side_length_range(resolution: int) -> tuple[float, float]:
    """Return lower and upper bounds on the cell edge length at a resolution, in degrees of arc."""
    return 7.5 / 7 ** (resolution / 2), 13.0 / 7 ** (resolution / 2)


def cells_at(positions: np.ndarray, resolution: int) -> np.ndarray:
    """Return the H3 cell containing each (lon, lat) position."""
    return _vectors_to_cells(ico.unit_vectors(*np.radians(positions).T), resolution)


def _digit_tables():
    """Build lookup tables for encoding four H3 digits (12 bits) at a time.

    Four resolutions scale the lattice by exactly 49, so i and j modulo 49 determine four digits.
    The first three tables, indexed by ``49 * i + j``, hold the packed digits and their i and j offsets. The last two,
    indexed by the packed digits, hold the digits after each rotation and the direction of the leading nonzero digit.
    """
    bits = np.arange(1 << 12)
    digits = bits[:, None] >> np.array([9, 6, 3, 0]) & 7
    directions = _DIGIT_DIRECTIONS[digits]
    rotated = [
        np.where(directions < 0, 0, np.take(ico.DIGITS, (directions + rotation) % 6))
        for rotation in range(6)
    ]
    leading = directions[bits, (directions >= 0).argmax(axis=1)]

    valid = (digits < 7).all(axis=1)
    offsets = (_UNITS[directions[valid]] * 49 / ico.lattice_scale(np.arange(1, 5))).sum(
        axis=1
    )
    i, j = (np.rint(axis).astype(np.int8) for axis in ico.lattice_coordinates(offsets))
    order = np.lexsort((j % 49, i % 49))
    rotated_bits = (np.stack(rotated) @ [512, 64, 8, 1]).astype(np.int16)
    return (
        bits[valid][order].astype(np.int16),
        i[order],
        j[order],
        rotated_bits,
        leading.astype(np.int8),
    )


_BITS, _OFFSET_I, _OFFSET_J, _TURNED_BITS, _LEADING_DIRECTION = _digit_tables()


def _vectors_to_cells(vectors: np.ndarray, resolution: int) -> np.ndarray:
    face = ico.nearest_face(vectors)
    a, b = ico.lattice_coordinates(
        ico.to_plane(face, vectors) * ico.lattice_scale(resolution)
    )
    i, j = (
        np.rint((np.floor(2 * p - q) + np.floor(p + q) + 1) / 3)
        for p, q in ((a, b), (b, a))
    )

    # Descend to the centre child whose resolution is a multiple of four, then ascend four resolutions at a time.
    depth = -(-resolution // 4) * 4
    descendant = (i + j * ico.OMEGA) * (
        ico.lattice_scale(depth) / ico.lattice_scale(resolution)
    )
    i, j = (
        np.rint(axis).astype(np.int32) for axis in ico.lattice_coordinates(descendant)
    )
    digit_groups, leading = [], -1
    for _ in range(depth // 4):
        key = i % 49 * 49 + j % 49
        digit_groups.insert(0, _BITS[key])
        leading = np.where(
            digit_groups[0] == 0, leading, _LEADING_DIRECTION[digit_groups[0]]
        )
        i = (i - _OFFSET_I[key]) // 49
        j = (j - _OFFSET_J[key]) // 49

    slot = 25 * face + 5 * i + j + 12
    rotation = ico.SLOT_TURN[slot]
    rotation = (
        rotation
        + ico.SLOT_GAP_TURN[slot] * ((leading + rotation) % 6 == ico.MISSING_DIRECTION)
    ) % 6
    index_bits = ico.SLOT_BASE_CELL[slot]
    for bits in digit_groups:
        index_bits = index_bits << 12 | _TURNED_BITS[rotation, bits]
    num_unused_bits = ico.digit_shift(resolution)
    index_bits = index_bits >> 3 * (depth - resolution) << num_unused_bits
    return (
        index_bits
        | ico.CELL_MODE
        | resolution << ico.RESOLUTION_SHIFT
        | (1 << num_unused_bits) - 1
    )


def _decode(cells: np.ndarray):
    """Return each cell's resolution, base cell and pentagon flag, and the face and planar position of its centre."""
    resolution = cells >> ico.RESOLUTION_SHIFT & 15
    base = cells >> ico.BASE_CELL_SHIFT & 127
    offset = np.zeros(len(cells), complex)
    leading = np.full(len(cells), -1)
    for level in range(resolution.max(initial=0), 0, -1):
        direction = _DIGIT_DIRECTIONS[cells >> ico.digit_shift(level) & 7]
        offset += _UNITS[direction] / ico.lattice_scale(level)
        leading = np.where(direction < 0, leading, direction)
    centre = (
        ico.SECTOR_CENTRE[base, leading]
        + offset * _UNITS[ico.SECTOR_TURN[base, leading]]
    )
    return (
        resolution,
        base,
        ico.IS_PENTAGON[base] & (leading < 0),
        *ico.fold(ico.SECTOR_FACE[base, leading], centre),
    )


def _degrees(vectors: np.ndarray) -> np.ndarray:
    x, y, z = np.moveaxis(vectors, -1, 0)
    return np.degrees(
        np.stack([np.arctan2(y, x), np.arctan2(z, np.hypot(x, y))], axis=-1)
    )


def centres(cells: np.ndarray) -> np.ndarray:
    """Return the (lon, lat) of each cell's centre."""
    return _degrees(ico.to_sphere(*_decode(cells)[3:]))


def outlines(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated counter-clockwise (lon, lat) boundary vertices and the vertex count of each cell.

    An edge that crosses between icosahedron faces gets an extra distortion vertex. Longitudes stay
    within 180 degrees of the cell centre, so a cell on the antimeridian remains a single small ring.
    """
    resolution, base, is_pentagon, face, centre = _decode(cells)
    scale = ico.lattice_scale(resolution)[:, None]
    face = np.repeat(face[:, None], 6, axis=1)
    centre = np.repeat(centre[:, None], 6, axis=1)
    offsets = _CORNERS / scale

    # A pentagon has one corner on each of its faces: the one pointing closest to the face centre.
    face[is_pentagon], centre[is_pentagon] = (
        ico.SECTOR_FACE[base[is_pentagon]],
        ico.SECTOR_CENTRE[base[is_pentagon]],
    )
    offsets[is_pentagon] *= _UNITS[ico.SECTOR_TURN[base[is_pentagon]]]
    exists = ~(is_pentagon[:, None] & (np.arange(6) == ico.MISSING_DIRECTION))

    # Corners lie on thirds of the lattice. Snapping to these gives adjacent cells identical shared corners.
    corner_face, corner = ico.fold(face, centre + offsets)
    i, j = (np.rint(3 * axis) for axis in ico.lattice_coordinates(corner * scale))
    corners = ico.to_sphere(corner_face, (i + j * ico.OMEGA) / (3 * scale))

    start = centre + offsets
    end = centre + offsets * ico.SIXTH_TURN
    d_start, d_end = (
        (z[..., None] * ico.SIDE_MIDDLES.conj()).real - 1 for z in (start, end)
    )
    crosses = (
        exists[..., None]
        & (np.minimum(d_start, d_end) < -1e-12)
        & (np.maximum(d_start, d_end) > 1e-12)
    )
    cell, edge, _ = np.nonzero(crosses)
    fraction = d_start[crosses] / (d_start[crosses] - d_end[crosses])
    crossings = ico.to_sphere(
        face[cell, edge], start[cell, edge] + fraction * (end - start)[cell, edge]
    )

    counts = exists.sum(axis=1) + np.bincount(cell, minlength=len(cells))
    positions = _degrees(
        np.insert(
            corners[exists], np.cumsum(exists)[6 * cell + edge], crossings, axis=0
        )
    )
    centre_lon = np.repeat(
        _degrees(ico.to_sphere(face[:, 0], centre[:, 0]))[:, 0], counts
    )
    positions[:, 0] += 360 * np.rint((centre_lon - positions[:, 0]) / 360)
    return positions, counts


def neighbours(cells: np.ndarray) -> np.ndarray:
    """Return the six edge-adjacent cells of each cell. For a pentagon, one of its five neighbours is duplicated."""
    resolution, base, is_pentagon, face, centre = _decode(cells)
    face = np.repeat(face[:, None], 6, axis=1)
    centre = np.repeat(centre[:, None], 6, axis=1)
    offsets = _UNITS[:6] / ico.lattice_scale(resolution)[:, None]
    face[is_pentagon], centre[is_pentagon] = (
        ico.SECTOR_FACE[base[is_pentagon]],
        ico.SECTOR_CENTRE[base[is_pentagon]],
    )
    offsets[is_pentagon] *= _UNITS[ico.SECTOR_TURN[base[is_pentagon]]]
    vectors = ico.to_sphere(*ico.fold(face, centre + offsets))
    adjacent_cells = np.empty((len(cells), 6), np.int64)
    for level in np.unique(resolution):
        adjacent_cells[resolution == level] = _vectors_to_cells(
            vectors[resolution == level], int(level)
        )
    return adjacent_cells
