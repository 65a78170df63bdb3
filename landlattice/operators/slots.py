"""Salted join keys that mitigate cell skew in bucketed tables.

A join reads each bucket in one task, which adaptive query execution cannot split. Tables are therefore bucketed on
``slot``: the cell itself, or one of several salted keys for a skewed cell. The other side of the join is replicated
for each salted key.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landlattice.execution import with_columns, materialize_with_stats, aggregate_by
from landlattice.functions.sql import quoted


def _salted_key_sql(cell: str, salt: str) -> str:
    return f"IF(_shares IS NULL, {cell}, xxhash64({cell}, int({salt})))"


class CellSalting(NamedTuple):
    """A salting plan. ``crowded`` holds each skewed cell and its salt count, with at most four such cells per bucket."""

    crowded: list[tuple[int | None, int]]

    @classmethod
    def plan(cls, points: DataFrame, cell: str, num_buckets: int) -> CellSalting:
        """Choose salt counts so that no slot exceeds a quarter of the average bucket size. Null is treated as a cell."""
        counts = materialize_with_stats(
            aggregate_by(
                with_columns(points, _cell=cell), ["_cell"], points="count(1)"
            ),
            total="sum(points)",
        )
        max_per_slot = math.ceil((counts.figures["total"] or 1) / (4 * num_buckets))
        return cls(
            [
                (cell_id, math.ceil(count / max_per_slot))
                for cell_id, count in counts.df.where(
                    f"points > {max_per_slot}"
                ).collect()
            ]
        )

    def assign(self, points: DataFrame, cell: str, key: str) -> DataFrame:
        """Add the salted join key, ``slot``. Points with the same cell and ``key`` get the same slot."""
        salted_key = _salted_key_sql(cell, f"pmod(xxhash64({quoted(key)}), _shares)")
        return with_columns(self._with_shares(points, cell), slot=salted_key).drop(
            "_shares"
        )

    def spread(self, cells: DataFrame, cell: str, output: str) -> DataFrame:
        """Replicate each row once per salted key of its cell."""
        salted_keys = f"explode(transform(sequence(0, nvl(_shares, 1) - 1), _share -> {_salted_key_sql(cell, '_share')}))"
        return with_columns(
            self._with_shares(cells, cell), **{output: salted_keys}
        ).drop("_shares")

    def _with_shares(self, df: DataFrame, cell: str) -> DataFrame:
        columns = [
            pa.array([entry[i] for entry in self.crowded], pa.int64()) for i in (0, 1)
        ]
        skewed_cells = df.sparkSession.createDataFrame(
            pa.table(columns, ["_crowded", "_shares"])
        )
        return df.join(
            skewed_cells.hint("broadcast"), F.expr(f"{cell} <=> _crowded"), "left"
        ).drop("_crowded")
