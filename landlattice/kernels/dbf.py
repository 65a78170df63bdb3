"""Parse the header of a shapefile attribute table (.dbf) and decode its fixed-width fields into typed columns."""

from __future__ import annotations

import struct
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from landlattice.kernels.columns import decode_strings, cast_or_null, null_unless
from landlattice.sources.files import read_range


class Field(NamedTuple):
    name: str
    type: str
    start: int
    end: int


class Header(NamedTuple):
    records: int
    header_bytes: int
    record_bytes: int
    fields: tuple[Field, ...]

    @classmethod
    def read(cls, dbf: BinaryIO) -> Header:
        num_records, header_bytes, record_bytes = struct.unpack(
            "<IHH", read_range(dbf, 4, 8)
        )
        descriptors = read_range(dbf, 32, (header_bytes // 32 - 1) * 32)
        fields = []
        offset = 1
        for name, type_code, width, decimals in struct.iter_unpack(
            "<11sc4xBB14x", descriptors
        ):
            if name.startswith(b"\r"):
                break
            numeric_type = "bigint" if not decimals and width <= 18 else "double"
            dtype = {
                b"N": numeric_type,
                b"F": "double",
                b"D": "date",
                b"L": "boolean",
            }.get(type_code, "string")
            fields.append(
                Field(
                    name.split(b"\0")[0].decode("latin-1").strip().upper(),
                    dtype,
                    offset,
                    offset + width,
                )
            )
            offset += width
        if num_records and not record_bytes:
            raise ValueError("the records have no length")
        return cls(num_records, header_bytes, record_bytes, tuple(fields))

    def read_rows(self, dbf: BinaryIO, indices: range) -> np.ndarray:
        """Read consecutive records as rows of bytes. Deleted records start with an asterisk."""
        data = read_range(
            dbf,
            self.header_bytes + indices.start * self.record_bytes,
            len(indices) * self.record_bytes,
        )
        return np.frombuffer(data, np.uint8).reshape(len(indices), self.record_bytes)


def _parse_dates(values: pa.Array) -> pa.Array:
    ymd = (
        cast_or_null(
            null_unless(pc.equal(pc.binary_length(values), 8), values), pa.int64()
        )
        .fill_null(0)
        .to_numpy()
    )
    year = ymd // 10_000
    month = ymd // 100 % 100
    day = ymd % 100
    months = (12 * (year - 1970) + month - 1).astype("datetime64[M]")
    dates = months.astype("datetime64[D]") + (day - 1)
    return pa.array(
        dates,
        mask=(year < 1)
        | (month < 1)
        | (month > 12)
        | (dates.astype(months.dtype) != months),
    )


def decode_column(field_bytes: np.ndarray, encoding: str, dtype: str) -> pa.Array:
    """Decode a fixed-width field (one row of bytes per record) to a Spark type. Blank or invalid values become null."""
    is_nonblank = (field_bytes != ord(" ")) & (field_bytes != 0)
    ltrim_mask, rtrim_mask = (
        np.logical_or.accumulate(is_nonblank[:, ::step], axis=1) for step in (1, -1)
    )
    in_value = ltrim_mask & rtrim_mask[:, ::-1]
    values = null_unless(
        is_nonblank.any(axis=1),
        decode_strings(field_bytes[in_value], in_value.sum(axis=1), encoding),
    )
    if dtype == "date":
        return _parse_dates(values)
    if dtype == "boolean":
        return pc.less(
            pc.index_in(pc.ascii_upper(values), pa.array(["T", "Y", "F", "N"])), 2
        )
    return cast_or_null(
        values,
        {"string": pa.string(), "bigint": pa.int64(), "double": pa.float64()}[dtype],
    )
