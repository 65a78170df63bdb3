"""Bitwise operations on 64-bit H3 cell ids."""

from __future__ import annotations

from landlattice.kernels import icosahedron as ico

_ALL_DIGITS = (1 << ico.BASE_CELL_SHIFT) - 1

# SQL array of all resolution 0 cells.
BASE_CELLS = (
    f"transform(sequence(0L, {len(ico.IS_PENTAGON) - 1}L), "
    f"_base -> shiftleft(_base, {ico.BASE_CELL_SHIFT}) | {ico.CELL_MODE | _ALL_DIGITS}L)"
)


def cell_resolution(cell: str) -> str:
    return f"int(shiftright({cell}, {ico.RESOLUTION_SHIFT}) & 15)"


def cell_parent(cell: str, resolution: int | str) -> str:
    """Return the ancestor at ``resolution``. Hexagons do not nest exactly, so it may not cover the whole cell."""
    unused_digits = f"(shiftleft(1L, 3 * ({ico.MAX_RESOLUTION} - {resolution})) - 1)"
    shift = ico.RESOLUTION_SHIFT
    with_new_res = f"({cell} & ~shiftleft(15L, {shift})) | shiftleft(bigint({resolution}), {shift})"
    is_invalid = f"{resolution} < 0 OR {resolution} > {cell_resolution(cell)}"
    return f"IF({is_invalid}, raise_error('a parent cannot be finer than its cell'), {with_new_res} | {unused_digits})"


def is_pentagon(cell: str) -> str:
    """Check whether a cell is a pentagon: one of the twelve pentagonal base cells or a centre descendant of one."""
    pentagon_bases = ", ".join(
        str(base) for base, is_pentagonal in enumerate(ico.IS_PENTAGON) if is_pentagonal
    )
    digits = f"shiftright({cell} & {_ALL_DIGITS}L, 3 * ({ico.MAX_RESOLUTION} - {cell_resolution(cell)}))"
    return f"((shiftright({cell}, {ico.BASE_CELL_SHIFT}) & 127) IN ({pentagon_bases}) AND {digits} = 0)"


def cell_children(cell: str) -> str:
    """Return an array of the cell's children: seven for a hexagon, six for a pentagon."""
    child = f"{cell} + {1 << ico.RESOLUTION_SHIFT}L"
    shift = f"3 * ({ico.MAX_RESOLUTION - 1} - {cell_resolution(cell)})"
    digits = f"array_remove(sequence(0L, 6L), IF({is_pentagon(cell)}, {ico.DIGITS[ico.MISSING_DIRECTION]}, 7))"
    return f"transform({digits}, _digit -> {child} - shiftleft(7 - _digit, {shift}))"


def cell_label(cell: str) -> str:
    """Format the cell id as lowercase hexadecimal."""
    return f"translate(hex({cell}), 'ABCDEF', 'abcdef')"
