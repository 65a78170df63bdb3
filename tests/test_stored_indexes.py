"""Tests for stored indexes: exact chip joins, rejected geometries, failed rebuilds and reuse across processes."""

import subprocess
import sys
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest

from landlattice.functions.projection import convert_array
from landlattice.kernels import hexagons
from landlattice.plans import edits, indexing, roads, scenes, stored
from landlattice.sources.files import resolve_filesystem
from landlattice.sources.folders import Folder, ScratchFolder
from landlattice.streaming.floods import stream_flood_alerts
from tests import brute
from tests.compare import assert_same_rows, collect_rows
from tests.samples import line_text, to_multipolygon_wkt, make_square, write_datasets
from tests.test_grid_jobs import join_points_to_polygons, load_with_h3_index


def summarize_matches(query_type, matches):
    point_ids_by_feature = defaultdict(list)
    for feature, label, ufi in matches:
        point_ids_by_feature[feature, label].append(ufi)
    return [
        (query_type, *feature, len(ids), len(set(ids)), min(ids), max(ids))
        for feature, ids in point_ids_by_feature.items()
    ]


def test_queries_read_only_from_stored_indexes(spark, data_dir, tables):
    indexing.build_stored_indexes(spark, data_dir, tables.name)
    points = load_with_h3_index(data_dir, "road_infra")
    point_ids_by_cell = defaultdict(list)
    for point in points:
        point_ids_by_cell[point["h3"]].append(point["ufi"])
    locality_matches = join_points_to_polygons(
        points, brute.usable(data_dir, "localities", lon_lat=True)
    )
    road_cells = collect_rows(
        tables.scan_table("silver_road").select("ufi", "ezi_rdname", "cellid")
    )
    expected = [
        *summarize_matches(
            "locality",
            (
                (locality["ufi"], locality["locality"], point["ufi"])
                for point, locality in locality_matches
            ),
        ),
        *summarize_matches(
            "road",
            (
                (road, name, ufi)
                for road, name, cell in road_cells
                for ufi in point_ids_by_cell[cell]
            ),
        ),
        *summarize_matches(
            "flood",
            collect_rows(
                stored.stored_addresses_in_floods(tables).select(
                    "feature_id", "incident_n", "ufi"
                )
            ),
        ),
    ]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        indexing.build_stored_indexes(spark, f"{data_dir}/absent", tables.name)
    assert_same_rows(
        stored.answer_from_stored_indexes(spark, "no such folder", tables.name),
        expected,
    )

    expected_road_rows = [
        row for row in expected if (row[0], row[2]) == ("road", "ELGAR ROAD")
    ]
    assert_same_rows(
        stored.answer_from_stored_indexes(
            spark, "", tables.name, "road", road_name="ELGAR ROAD"
        ),
        expected_road_rows,
    )
    assert (
        stored.stored_infra_along_roads(tables, "ELGAR ROAD").count()
        == sum(row[3] for row in expected_road_rows)
        > 0
    )


def test_chip_join_matches_points_on_cell_edges_in_single_scan(spark, tmp_path, capsys):
    cells = np.unique(
        hexagons.cells_at(
            np.random.default_rng(0).normal((145, -37), 0.003, (40, 2)), 9
        )
    )
    rings = [brute.get_cell_boundary(cell) for cell in cells]
    edge_points = np.vstack(
        [
            ring[:-1] + fraction * np.diff(ring, axis=0)
            for ring in rings
            for fraction in (0, 0.3, 0.5)
        ]
    )
    positions = convert_array(
        np.vstack([edge_points + offset for offset in (0, 2e-9, -2e-9)]), 4326, 7899
    )
    boundaries = [
        make_square(2_490_000, 2_490_000, 20_000),
        *(convert_array(ring, 4326, 7899) for ring in rings[:3]),
    ]
    input_dir = write_datasets(
        tmp_path,
        road_infra=[
            {"ufi": n, "geometry": f"POINT ({x!r} {y!r})"}
            for n, (x, y) in enumerate(positions.tolist())
        ],
        localities=[
            {"ufi": n, "locality": "Box Hill", "geometry": to_multipolygon_wkt([r])}
            for n, r in enumerate(boundaries)
        ],
    )
    result_df = roads.infra_in_locality_chips(spark, input_dir).select(
        "ufi", "locality_ufi"
    )
    result_df.explain()
    assert capsys.readouterr().out.count("FileScan") == 1
    assert_same_rows(
        result_df,
        roads.infra_in_named_localities(spark, input_dir).select("ufi", "locality_ufi"),
    )
    assert result_df.where("locality_ufi = 0").count() == len(positions)


@pytest.mark.parametrize(
    "job, layer, key, table",
    [
        (indexing.build_silver_road, "roads", "ufi", "silver_road"),
        (
            indexing.build_silver_flooding,
            "flood_extents",
            "feature_id",
            "silver_flooding",
        ),
    ],
)
def test_polar_geometry_is_rejected_and_valid_rows_are_stored(
    spark, tables, tmp_path, job, layer, key, table
):
    rings = [
        make_square(2_500_000, northing, 100) for northing in (2_500_000, -5_960_000)
    ]
    wkts = [
        line_text(ring[:2]) if layer == "roads" else to_multipolygon_wkt([ring])
        for ring in rings
    ]
    rows = [{key: feature_id, "geometry": wkt} for feature_id, wkt in enumerate(wkts)]
    for input_rows, expected_rejects in (
        (rows, [(1, "too close to a pole")]),
        (rows[:1], []),
    ):
        chips_df = job(
            spark, write_datasets(tmp_path, **{layer: input_rows}), tables.name
        )
        assert collect_rows(chips_df.select(key).distinct()) == [(0,)]
        assert (
            collect_rows(
                tables.scan_table(indexing.reject_table_name(table)).select(
                    key, "problem"
                )
            )
            == expected_rejects
        )


def test_failed_overwrite_preserves_rows_and_leaves_no_orphaned_files(spark, tables):
    def count_table_versions():
        return len(
            list(Path(resolve_filesystem(tables.folder("numbers.table"))[1]).iterdir())
        )

    tables.overwrite_table("numbers", spark.range(3))
    with pytest.raises(Exception, match="made-up failure"):
        failing_df = spark.range(9, numPartitions=1).where(
            "assert_true(id < 7, 'made-up failure') IS NULL"
        )
        tables.overwrite_table("numbers", failing_df)
    assert (tables.scan_table("numbers").count(), count_table_versions()) == (3, 1)
    assert (
        tables.overwrite_table("numbers", spark.range(5)).count(),
        count_table_versions(),
    ) == (5, 1)


def test_cleanup_removes_only_owned_folders(spark, tmp_path):
    Folder(spark, str(tmp_path)).make().remove_if_own()
    with ScratchFolder(spark, "test") as scratch:
        assert scratch.store(spark.range(3)).count() == 3
    assert tmp_path.exists() and not Path(resolve_filesystem(scratch.path)[1]).exists()


_SUBPROCESS_SCRIPT = """
import sys

import pytest

from landlattice.plans import edits, scenes
from landlattice.session import build_session
from landlattice.sources.tables import Namespace
from landlattice.streaming.floods import stream_flood_alerts

shared, empty, namespace = sys.argv[1:]
spark = build_session("local[2]", {"spark.checkpoint.dir": shared, "spark.sql.warehouse.dir": f"{empty}/warehouse"})
with pytest.raises(FileExistsError):
    scenes.place_to_pixel_table(spark, empty, namespace=namespace)
print(Namespace(spark, namespace).scan_table("raster_data").count())
for job in (stream_flood_alerts, edits.merge_address_edits):
    print(job(spark, empty, namespace=namespace).count())
"""


def test_new_process_resumes_from_persisted_state(spark, data_dir, tables, tmp_path):
    jobs = (scenes.place_to_pixel_table, stream_flood_alerts, edits.merge_address_edits)
    counts = [job(spark, data_dir, namespace=tables.name).count() for job in jobs]
    args = [
        spark.conf.get("spark.checkpoint.dir"),
        write_datasets(tmp_path),
        tables.name,
    ]
    stdout = subprocess.check_output(
        [sys.executable, "-c", _SUBPROCESS_SCRIPT, *args],
        cwd=Path(__file__).parents[1],
        timeout=300,
    )
    assert list(map(int, stdout.split()[-3:])) == counts and all(counts)
