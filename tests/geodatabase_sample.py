"""Synthetic file geodatabases with one point layer, built from the public description of the format."""

from __future__ import annotations

import struct

TEXT = 4
LONG = 13
INT = 1
DOUBLE = 3
DATE_TIME = 5
OFFSET_BYTES = 5

_STRUCT_FORMATS = {LONG: "<q", INT: "<i", DOUBLE: "<d", DATE_TIME: "<d"}
_ORIGIN, _SCALE = -1e8, 1e7


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def _add_length_prefix(data: bytes) -> bytes:
    return struct.pack("<i", len(data)) + data


def _encode_field(name: str, field_type: int, details: bytes) -> bytes:
    return (
        bytes([len(name)]) + name.encode("utf-16-le") + bytes([0, field_type]) + details
    )


def build_table_header(
    fields: dict[str, int], num_rows: int, has_points: bool = True
) -> bytes:
    """Build a .gdbtable header with an object id, nullable attributes and an optional trailing point field."""
    descriptors = [_encode_field("OBJECTID", 6, b"\4\2")]
    for name, field_type in fields.items():
        width = (
            struct.pack("<i", 1 << 20)
            if field_type == TEXT
            else bytes([struct.calcsize(_STRUCT_FORMATS[field_type])])
        )
        descriptors.append(_encode_field(name, field_type, width + b"\5\0"))
    if has_points:
        spatial_metadata = struct.pack(
            "<HB14dBId", 0, 7, _ORIGIN, _ORIGIN, _SCALE, *[1.0] * 11, 0, 1, 1000.0
        )
        descriptors.append(_encode_field("SHAPE", 7, b"\0\7" + spatial_metadata))
    field_section = struct.pack(
        "<iIH", 4, 0x100 | has_points, len(descriptors)
    ) + b"".join(descriptors)
    return struct.pack("<6i2q", 3, num_rows, 0, 5, 0, 0, 0, 40) + _add_length_prefix(
        field_section
    )


def encode_row(field_types, values, has_points: bool = True) -> bytes:
    """Encode one row. If ``has_points`` is set, the last value is None or an (x, y) pair."""
    field_types = [*field_types, *[None] * has_points]
    null_bitmap = sum((value is None) << i for i, value in enumerate(values))
    record = null_bitmap.to_bytes((len(field_types) + 7) // 8, "little")
    for field_type, value in zip(field_types, values):
        if value is not None and field_type in _STRUCT_FORMATS:
            record += struct.pack(_STRUCT_FORMATS[field_type], value)
        elif value is not None:
            data = (
                value.encode()
                if field_type
                else b"\1"
                + b"".join(
                    _encode_varint(round((coord - _ORIGIN) * _SCALE) + 1)
                    for coord in value
                )
            )
            record += _encode_varint(len(data)) + data
    return _add_length_prefix(record)


def build_index_header_and_trailer(num_slots: int) -> tuple[bytes, bytes]:
    """Build the header and trailer that surround the row offsets in a .gdbtablx file."""
    num_blocks = -(-num_slots // 1024)
    return struct.pack("<4i", 3, num_blocks, num_slots, OFFSET_BYTES), bytes(
        -num_slots % 1024 * OFFSET_BYTES
    ) + struct.pack("<4i", 0, num_blocks, num_blocks, 0)


def build_table_files(
    table_id: int, fields: dict[str, int], rows: list, has_points: bool = True
) -> dict[str, bytes]:
    """Build a table's .gdbtable and .gdbtablx files. None in ``rows`` marks a deleted row."""
    content = build_table_header(fields, len(rows), has_points)
    offsets = b""
    for row in rows:
        offsets += (len(content) if row else 0).to_bytes(OFFSET_BYTES, "little")
        content += encode_row(fields.values(), row, has_points) if row else b""
    content = content[:24] + struct.pack("<q", len(content)) + content[32:]
    return {
        f"a{table_id:08x}.gdbtable": content,
        f"a{table_id:08x}.gdbtablx": offsets.join(
            build_index_header_and_trailer(len(rows))
        ),
    }


def build_catalog_files(*layers: str) -> dict[str, bytes]:
    """Build the system catalog (table 1), which assigns the layers table ids starting at 2."""
    return build_table_files(
        1,
        {"Name": TEXT, "FileFormat": INT},
        [(name, 0) for name in ("GDB_SystemCatalog", *layers)],
        False,
    )
