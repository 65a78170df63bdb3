"""Tests that peak Python worker memory stays bounded regardless of batch or table size."""

import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from landlattice.execution import BATCH_BYTES_SETTING
from landlattice.kernels import wkb, wkt
from landlattice.kernels.batches import FlatParts
from landlattice.kernels.rings import points_in_rings
from landlattice.operators import joins, polygon_index, tessellation
from landlattice.operators.geometry import make_wkt_reader
from landlattice.plans.inputs import with_geometry
from tests import samples


def make_ring(num_vertices: int, radius: float = 0.004) -> np.ndarray:
    angles = (
        2 * np.pi * (np.arange(num_vertices + 1) % num_vertices + 0.3) / num_vertices
    )
    return np.array([145.5, -37.5]) + radius * np.column_stack(
        [np.cos(angles), np.sin(angles)]
    )


def measure_peak_memory(func) -> tuple:
    """Call `func` and return its result and the peak memory allocated by Python and NumPy, in MB."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_chip_decomposition_uses_bounded_memory():
    chips = pa.array([wkb.encode("POLYGON", [[make_ring(200)]]), None] * 1000)
    actual, peak_mb = measure_peak_memory(lambda: joins.chip_trapezoids(chips))
    assert peak_mb < actual.nbytes / 1e6 + 15
    assert actual == pa.concat_arrays([joins.chip_trapezoids(chips[:2])] * 1000)
    large_chip = wkb.encode("POLYGON", [[make_ring(5000)]])
    assert joins.chip_trapezoids(pa.array([large_chip, None, None]))[
        1:
    ].to_pylist() == [[], []]


def test_jagged_chip_decomposition_uses_bounded_memory(monkeypatch):
    radii = np.random.default_rng(0).uniform(0.002, 0.004, (4000, 1))
    jagged_ring = make_ring(4000, np.vstack([radii, radii[:1]]))
    chips = pa.array(
        [
            wkb.encode("POLYGON", [[jagged_ring, make_ring(50, 0.001)]]),
            None,
            wkb.encode("POLYGON", [[make_ring(9)]]),
        ]
    )
    actual, peak_mb = measure_peak_memory(lambda: joins.chip_trapezoids(chips))
    assert peak_mb < 30
    for chunk_size in (1000, 10**9):
        monkeypatch.setattr(polygon_index, "_CROSSINGS_AT_ONCE", chunk_size)
        assert actual == joins.chip_trapezoids(chips)


def test_point_in_polygon_uses_bounded_memory():
    points = np.vstack([make_ring(99, radius) for radius in (0.02, 0.1, 0.2)])
    rings = [make_ring(100_000, 0.15), make_ring(100, 0.05)]
    actual, peak_mb = measure_peak_memory(lambda: points_in_rings(points, rings))
    assert peak_mb < 10
    assert actual.tolist() == [False] * 100 + [True] * 100 + [False] * 100


def test_null_outlines_do_not_overallocate_arrow_buffers():
    def measure_arrow_allocation(batches) -> tuple:
        baseline_bytes = pa.default_memory_pool().total_bytes_allocated()
        return (
            list(batches),
            pa.default_memory_pool().total_bytes_allocated() - baseline_bytes,
        )

    parts = FlatParts.from_lists(
        [[[make_ring(10_000, np.array([2, 0.0005]))]]]
    ).to_arrow()
    geom_types = pa.array(["POLYGON"])
    outline_wkt = wkt.write_parts(geom_types, parts)
    ((_, pieces, bboxes, outlines),), allocated = measure_arrow_allocation(
        tessellation._blocks_with_outlines(9, parts, geom_types)
    )
    assert (
        len(outlines) > 60
        and outlines.drop_null() == outline_wkt
        and allocated < 50 * outline_wkt.nbytes
    )
    first_block = pieces[:1], pa.array(bboxes[:1]), outline_wkt
    ((*_, outlines),), allocated = measure_arrow_allocation(
        tessellation._chips_with_outlines(9, *first_block)
    )
    assert (
        len(outlines) > 5
        and outlines.drop_null() == outline_wkt
        and allocated < 4 * outline_wkt.nbytes
    )


def get_max_batch_bytes(df, column: str) -> int:
    @F.arrow_udf("bigint")
    def batch_bytes(values: pa.Array) -> pa.Array:
        return pa.repeat(values.nbytes, len(values))

    return df.select(F.max(batch_bytes(column))).first()[0]


def test_geometry_arrow_batches_are_small_unless_overridden(spark):
    def make_geometry_df(session):
        vertices = make_ring(500)
        df = session.range(600, numPartitions=1).withColumn(
            "geometry", F.lit(samples.to_multipolygon_wkt([vertices]))
        )
        return with_geometry(df, "cities")

    assert (
        500_000
        < get_max_batch_bytes(make_geometry_df(spark.newSession()), "geom")
        < 1_200_000
    )
    configured_session = spark.newSession()
    configured_session.conf.set(BATCH_BYTES_SETTING, 32 << 20)
    assert get_max_batch_bytes(make_geometry_df(configured_session), "geom") > 4_000_000


def test_wkt_parsing_uses_bounded_memory(spark):
    parse_wkt = make_wkt_reader(4326).func
    wkt_strings = [samples.to_multipolygon_wkt([make_ring(200)]), None, "POLYGON ((1 1"]
    batch = pa.array(wkt_strings * 2000)
    actual, peak_mb = measure_peak_memory(lambda: parse_wkt(batch))
    assert peak_mb < 3
    assert (
        actual == pa.concat_arrays([parse_wkt(pa.array(wkt_strings))] * 2000)
        and actual.null_count == 4000
    )


def test_outlines_are_serialized_in_bounded_batches(spark, monkeypatch):
    calls = []
    expand_batches = tessellation.expand_batches
    monkeypatch.setattr(
        tessellation,
        "expand_batches",
        lambda *args: calls.append(args) or expand_batches(*args),
    )
    tessellation.tessellate_polygons(
        samples.shapes(spark, ["POLYGON EMPTY"]), 7, outline="outline"
    )
    split_into_blocks = calls[0][2]

    parts = FlatParts.from_lists(
        [[[make_ring(500 + i)]] for i in range(400)]
    ).to_arrow()
    geom_types = pa.array(["POLYGON"] * len(parts))
    blocks = list(split_into_blocks(parts, geom_types))
    assert max(outlines.nbytes for *_, outlines in blocks) < 1_000_000
    actual = sorted(
        pair
        for row_indices, *_, outlines in blocks
        for pair in zip(row_indices, outlines.to_pylist())
    )
    assert actual == list(enumerate(wkt.write_parts(geom_types, parts).to_pylist()))


def test_polygon_indexing_uses_bounded_memory(monkeypatch):
    def collect_cells(batches):
        cell_arrays = [
            np.column_stack([x, y, np.diff(entries.offsets)])
            for _, _, x, y, entries in batches
        ]
        return np.concatenate(cell_arrays)

    def build_index():
        return collect_cells(polygon_index._build_adaptive_index_rows(1 / 512, parts))

    parts = FlatParts.from_lists(
        [[[make_ring(150_000, 0.05), make_ring(1000, 0.02)]]]
    ).to_arrow()
    actual, peak_mb = measure_peak_memory(build_index)
    assert peak_mb < 45
    monkeypatch.setattr(polygon_index, "_EDGES_AT_ONCE", 10**9)
    assert np.array_equal(actual, build_index())


def test_line_tessellation_uses_bounded_memory():
    def compute_length(line):
        return np.hypot(*np.diff(line, axis=0).T).sum()

    parts = FlatParts.from_lists([[[outline := make_ring(150_000, 0.3)]]]).to_arrow()
    ((_, cells, _, chips, _, _),), peak_mb = measure_peak_memory(
        lambda: list(tessellation.line_chips(9, parts))
    )
    assert peak_mb < 50 and len(set(cells)) == len(cells)
    lines = (line for chip in chips.to_pylist() for (line,) in wkb.decode(chip)[1])
    assert np.isclose(
        sum(map(compute_length, lines)), compute_length(outline), rtol=1e-9
    )
