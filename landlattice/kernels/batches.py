"""Convert ragged geometry arrays and plain rows between Arrow batches and NumPy or Python objects."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A part is a list holding polygon rings or a single line, each an array of (x, y) rows.
Part = list[np.ndarray]


def counts_to_offsets(counts) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges, returning the range index and the value of every element."""
    range_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        range_idx,
        np.arange(len(range_idx))
        + (starts - counts_to_offsets(counts)[:-1])[range_idx],
    )


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row where any key differs from the previous row."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return is_start


def rank_in_runs(is_start: np.ndarray) -> np.ndarray:
    """Return each row's zero-based position within its run, given a mask from ``run_starts``."""
    positions = np.arange(len(is_start))
    return positions - np.maximum.accumulate(positions * is_start)


def split_by_cost(costs: np.ndarray, at_once: int = 20_000) -> list[slice]:
    """Split rows into slices costing about ``at_once`` each, to bound memory use and keep arrays in cache."""
    starts = np.flatnonzero(run_starts((np.cumsum(costs) - costs) // at_once)).tolist()
    return [
        slice(start, stop)
        for start, stop in pairwise([*starts, len(costs)])
        if costs[start:stop].any()
    ]


def map_slices(
    func: Callable[[pa.Array], pa.Array], values: pa.Array, at_once: int = 1 << 18
) -> pa.Array:
    """Apply a row-wise function to string or binary slices of about ``at_once`` bytes and concatenate the results."""
    slices = split_by_cost(
        pc.binary_length(values).fill_null(0).to_numpy() + 1, at_once
    )
    return (
        pa.concat_arrays([func(values[rows]) for rows in slices])
        if len(slices) > 1
        else func(values)
    )


class FlatParts(NamedTuple):
    """The ``parts`` of multiple geometries, stored as a flat vertex array with offsets for each nesting level."""

    xy: np.ndarray
    ring_offsets: np.ndarray
    part_offsets: np.ndarray
    row_offsets: np.ndarray

    @classmethod
    def from_arrow(cls, nested: pa.Array) -> FlatParts:
        offsets = []
        for _ in range(3):
            offsets.insert(
                0,
                counts_to_offsets(pc.list_value_length(nested).fill_null(0).to_numpy()),
            )
            nested = nested.flatten()
        return cls(
            np.column_stack(
                [axis.to_numpy(zero_copy_only=False) for axis in nested.flatten()]
            ),
            *offsets,
        )

    @classmethod
    def from_lists(cls, rows: Sequence[list[Part]]) -> FlatParts:
        parts = [part for row in rows for part in row]
        rings = [ring for part in parts for ring in part]
        xy = np.concatenate(rings, dtype=float) if rings else np.empty((0, 2))
        return cls(
            xy,
            *(
                counts_to_offsets([len(item) for item in level])
                for level in (rings, parts, rows)
            ),
        )

    def to_arrow(self) -> pa.Array:
        nested = pa.StructArray.from_arrays(
            [pa.array(self.xy[:, 0]), pa.array(self.xy[:, 1])], ["x", "y"]
        )
        for offsets in self[1:]:
            nested = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), nested)
        return nested

    def to_lists(self) -> list[list[Part]]:
        nested = self.xy
        for offsets in self[1:]:
            nested = [nested[start:end] for start, end in pairwise(offsets.tolist())]
        return nested

    def vertex_offsets(self) -> np.ndarray:
        return self.ring_offsets[self.part_offsets[self.row_offsets]]

    def row_of(self, vertex_idx: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.vertex_offsets(), vertex_idx, side="right") - 1

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the geometry index and start vertex index of each edge. An edge ends at the next vertex."""
        _, start_idx = expand_ranges(
            self.ring_offsets[:-1], np.maximum(np.diff(self.ring_offsets) - 1, 0)
        )
        return self.row_of(start_idx), start_idx


def geometry_array(
    kinds: Sequence[str | None], rows: Sequence[list[Part]], srid: int | None
) -> pa.Array:
    """Build an Arrow geometry column. Rows whose kind is None are null."""
    kind = pa.array(kinds, pa.string())
    fields = [
        kind,
        pa.array([srid] * len(rows), pa.int32()),
        FlatParts.from_lists(rows).to_arrow(),
    ]
    return pa.StructArray.from_arrays(
        fields, ["kind", "srid", "parts"], mask=kind.is_null()
    )


def expand_batches(
    df: DataFrame, inputs: Sequence[str], expand: Callable, added: str
) -> DataFrame:
    """Expand each row into zero or more rows, one Arrow batch at a time.

    ``expand`` receives the ``inputs`` columns as Arrow arrays and yields tuples of source row indices and
    the ``added`` columns. All other columns of ``df`` are copied from the source row to each output row.
    """
    passthrough_fields = [field for field in df.schema if field.name not in inputs]
    schema = StructType(
        passthrough_fields + StructType.fromDDL(added).fields
    ).toNullable()
    passthrough_names = [field.name for field in passthrough_fields]
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches):
        for batch in batches:
            for row_idx, *columns in expand(*(batch.column(name) for name in inputs)):
                repeated_cols = [
                    batch.column(name).take(pa.array(row_idx, pa.int64()))
                    for name in passthrough_names
                ]
                types = arrow_schema.types[len(repeated_cols) :]
                added_cols = [
                    c.cast(t) if isinstance(c, pa.Array) else pa.array(c, t)
                    for c, t in zip(columns, types)
                ]
                yield pa.RecordBatch.from_arrays(
                    repeated_cols + added_cols, arrow_schema.names
                )

    return df.mapInArrow(process_batches, schema)


def flat_map_rows(
    df: DataFrame,
    func: Callable[[dict], Iterable[dict]],
    schema: str,
    batch_size: int = 4096,
) -> DataFrame:
    """Apply ``func`` to each row (e.g. one describing a file to read) and stream the rows it yields."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches):
        output_rows = (
            out for batch in batches for row in batch.to_pylist() for out in func(row)
        )
        while rows := list(islice(output_rows, batch_size)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return df.mapInArrow(process_batches, spark_schema)
