"""Edge-case tests for file readers and table writers. All input files, including the corrupt ones, are synthetic."""

import json
import re
import struct
import zipfile
from datetime import date, datetime
from itertools import product
from pathlib import Path

import numpy as np
import pytest

from landlattice.operators.features import drop_empty_columns
from landlattice.operators.geometry import geometry_to_wkt
from landlattice.operators.raster import join_bands, raster_to_pixels
from landlattice.plans.deliveries import load_address_register
from landlattice.sources.archives import ingest_archives
from landlattice.sources.datasets import DATASETS
from landlattice.sources.files import list_files, resolve_filesystem, save_as_files
from landlattice.sources.geodatabase import read_feature_classes
from landlattice.sources.geotiff import ingest_bands, ingest_rasters, read_headers
from landlattice.sources.layers import (
    BadRecord,
    ingest_geojson_points,
    ingest_layers,
    read_geojson_points,
)
from landlattice.sources.partitioned import PartitionedTable
from landlattice.sources.point_store import (
    read_points_near_boxes,
    read_window,
    write_point_store,
)
from landlattice.sources.shapefile import Shapefiles
from landlattice.sources.stac import current_scenes, parse_scene_items
from tests import brute, geodatabase_sample, samples
from tests.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.samples import make_df, make_square


def write_and_list_files(spark, path, files: dict[str, bytes]):
    for name, content in files.items():
        (path / name).parent.mkdir(parents=True, exist_ok=True)
        (path / name).write_bytes(content)
    return list_files(spark, str(path))


def test_special_file_names_round_trip_without_path_traversal(spark, tmp_path):
    names = [
        "a/b c.zip",
        "../up",
        "/root",
        "_hidden",
        "a/.b",
        "100%25",
        "é#?*",
        "x" * 300,
        "escaped-names/00/content",
        "",
    ]
    df = make_df(
        spark,
        [(name, name.encode() or None) for name in names],
        "name string, content binary",
    )
    output_dir = save_as_files(df, "name", "content", str(tmp_path / "some files"))
    assert_same_rows(
        list_files(spark, output_dir).select("name", "length"),
        [(name, len(name.encode())) for name in names],
    )
    assert collect_rows(list_files(spark, output_dir, "*.zip").select("name")) == [
        (names[0],)
    ]
    assert [path.name for path in tmp_path.iterdir()] == ["some files"]


@pytest.mark.parametrize("split_bytes", [1 << 20, 150])
def test_ingest_archives_extracts_members_and_reports_corrupt_files(
    spark, tmp_path, split_bytes
):
    members = {
        "notes/": b"",
        "notes/empty": b"",
        "../../escape": b"x" * 200,
        "last": b"payload" * 30,
    }
    valid_zip = samples.build_zip(members, zipfile.ZIP_STORED)
    files = {
        "good.zip": valid_zip,
        "flipped.zip": valid_zip.replace(b"payload", b"PAYLOAD", 1),
        "cut.zip": valid_zip[:-30],
        "empty.zip": b"",
    }
    result = ingest_archives(
        write_and_list_files(spark, tmp_path / "in", files),
        str(tmp_path / "out"),
        split_bytes,
    )
    extracted = [
        (
            row.archive_path,
            row.member,
            open(resolve_filesystem(row.path)[1], "rb").read(),
        )
        for row in result.members.collect()
    ]
    assert_same_rows(
        extracted, [("good.zip", *member) for member in list(members.items())[1:]]
    )
    assert {row.name for row in result.unreadable.collect()} == set(files) - {
        "good.zip"
    }
    assert (
        sum(path.is_file() for path in (tmp_path / "out" / "good.zip").rglob("*")) == 3
    )


@pytest.mark.parametrize("split_bytes", [1 << 20, 300])
def test_shapefile_reader_parses_features_and_reports_incomplete_layers(
    spark, tmp_path, split_bytes
):
    lake = make_square(2, 2, 16)
    island = make_square(4, 4, 12)[::-1]
    pond = make_square(4, 4, 3)
    fields = [
        ("NAME", "C", 12, 0),
        ("SIZE", "N", 8, 0),
        ("SEEN", "D", 8, 0),
        ("OPEN", "L", 1, 0),
    ]
    records = [
        (
            False,
            samples.encode_ring_record(
                5, [pond, lake, make_square(0, 0, 20)[::-1], island]
            ),
            "Café",
            "12",
            "20221014",
            "T",
        ),
        (True, struct.pack("<i2d", 1, 0, 0), "deleted", "", "", ""),
        (False, struct.pack("<i4d", 11, 1, 2, 3, 4), "", "****", "20221131", "?"),
        (False, struct.pack("<i", 0), "null", "-1", "", "n"),
        (
            False,
            samples.encode_ring_record(13, [[(0, 0), (1, 1)], [(2, 2), (3, 3)]]),
            "lines",
            "",
            "",
            "",
        ),
    ]
    files = samples.build_shapefile(
        "a/things", fields, records, "ISO-8859-1"
    ) | samples.build_shapefile("a/nothing", fields, [])
    files |= samples.build_shapefile(
        "b/things", [("size", "N", 8, 2)], [(False, struct.pack("<i", 5), "1.50")]
    )
    files |= (
        {"c/things.shp": files["a/things.shp"]}
        | samples.build_shapefile("d/things", fields, records)
        | {"d/things.shp": files["a/things.shp"][:-8]}
    )
    shapefiles = Shapefiles(write_and_list_files(spark, tmp_path, files))
    features_df = geometry_to_wkt(
        shapefiles.read("things", 7899, split_bytes), "text", digits=0
    ).drop("geom")
    nested_wkt = (
        "MULTIPOLYGON (((0 0, 0 20, 20 20, 20 0, 0 0), (2 2, 18 2, 18 18, 2 18, 2 2)), "
    )
    nested_wkt += "((4 4, 4 16, 16 16, 16 4, 4 4), (4 4, 7 4, 7 7, 4 7, 4 4)))"
    expected = [
        (1, "Café", 12.0, date(2022, 10, 14), True, nested_wkt),
        (3, None, None, None, None, "POINT (1 2)"),
        (4, "null", -1.0, None, False, None),
        (5, "lines", None, None, None, "MULTILINESTRING ((0 0, 1 1), (2 2, 3 3))"),
        (1, None, 1.5, None, None, None),
    ]
    assert_same_rows(features_df, expected)
    assert (
        shapefiles.read("nothing", 7899).isEmpty()
        and shapefiles.read("absent", 7899).isEmpty()
    )
    assert_same_rows(
        shapefiles.incomplete.select("name"), [("c/things",), ("d/things",)]
    )


def test_ingest_layers_accepts_custom_reader(spark, tmp_path):
    def read_numbers(stream):
        return (
            (
                {"n": int(line)}
                if line.strip().isdigit()
                else BadRecord(line.decode(), "no number")
            )
            for line in stream
        )

    result = ingest_layers(
        write_and_list_files(spark, tmp_path, {"a.txt": b"1\nx\n3"}),
        read_numbers,
        "n int",
    )
    assert_same_rows(result.records, [("a.txt", 1, 1), ("a.txt", 3, 3)])
    assert_same_rows(result.rejects, [("a.txt", 2, "x\n", "no number")])


@pytest.mark.parametrize("split_bytes", [None, 1, 50])
@pytest.mark.parametrize("in_the_jvm", [False, True])
def test_malformed_geojson_lines_do_not_affect_valid_records(
    spark, tmp_path, split_bytes, in_the_jvm
):
    valid_line = json.dumps(
        {
            "properties": {"ID": 1, "NAME": "Zoë "},
            "geometry": {"coordinates": [1, 2.5]},
        },
        ensure_ascii=False,
    )
    lines = [
        valid_line,
        "",
        valid_line[:30],
        "[1]",
        '{"properties": {"ID": "x"}, "geometry": null}\r',
        "{}",
    ]
    files_df = write_and_list_files(
        spark, tmp_path, {"a": "\n".join(lines).encode() + b"\n\xff"}
    )
    if in_the_jvm:
        result = ingest_geojson_points(
            files_df, "id bigint, name string", (), split_bytes or 1 << 20
        )
    else:
        schema = "id bigint, name string, x double, y double"
        result = ingest_layers(files_df, read_geojson_points, schema, (), split_bytes)
    assert_same_rows(
        result.records, [(1, 1, "Zoë ", 1.0, 2.5), (5, *[None] * 4), (6, *[None] * 4)]
    )
    assert_same_rows(result.rejects.select("line_no"), [(3,), (4,), (7,)])


@pytest.mark.parametrize("split_bytes", [1 << 20, 2000])
def test_all_tiff_layouts_decode_to_same_pixels(spark, tmp_path, split_bytes):
    values = np.random.default_rng(0).integers(0, 120, (70, 35))
    layouts = product(
        ["u1", "u2", "i2", "f4"],
        "<>",
        [(9, None), (99, None), (16, 16)],
        [(False, 1), (True, 2)],
    )
    valid_files = {
        f"{i}.tif": samples.build_geotiff(
            values.astype(dtype),
            byte_order,
            block,
            *compression,
            no_data="7",
            big=i % 5 == 0,
        )
        for i, (dtype, byte_order, block, compression) in enumerate(
            [*layouts, ("f4", "<", (16, 16), (True, 3))]
        )
    }
    intact_tiff = samples.build_geotiff(
        values.astype("u2"), srid=None, corner=(100, 900)
    )
    invalid_files = {
        "cut.tif": intact_tiff[:-10],
        "header.tif": intact_tiff[:60],
        "text.tif": b"no image, just words",
        "loose.tif": samples.build_geotiff(values, corner=None),
    }
    files_df = write_and_list_files(spark, tmp_path, valid_files | invalid_files)

    tiles_df, unreadable_df = ingest_rasters(files_df, split_bytes=split_bytes)
    expected = [
        (
            row,
            col,
            10.0 * col + 5,
            -10.0 * row - 5,
            None if v == 7 else float(v),
            len(valid_files),
        )
        for (row, col), v in np.ndenumerate(values)
    ]
    assert_same_rows(
        raster_to_pixels(tiles_df, ["cells"])
        .groupBy("pixel_row", "pixel_col", "x", "y", "cells")
        .count(),
        expected,
    )
    assert_same_rows(unreadable_df.select("name"), zip(invalid_files))
    valid_headers_df = read_headers(
        files_df.where(files_df["name"].isin(*invalid_files))
    ).where("problem IS NULL")
    assert_same_rows(
        valid_headers_df, [("cut.tif", None, 35, 70, 100.0, 900.0, 10.0, -10.0, None)]
    )


def test_readers_tolerate_random_corruption(spark, tmp_path):
    rng = np.random.default_rng(2)

    def corrupt_bytes(content: bytes) -> bytes:
        data = np.frombuffer(content, "u1").copy()
        data[rng.integers(min(len(data), 400), size=3)] = rng.choice(
            [0, 12, 128, 255], 3
        )
        return data.tobytes()

    records = 2 * [(False, samples.encode_ring_record(5, [make_square(0, 0, 1)]), "1")]
    layer = samples.build_shapefile("things", [("SIZE", "N", 4, 0)], records)
    originals = {
        "a.zip": samples.build_zip({"member": b"text" * 50}),
        "b.zip": samples.build_zip({"member": b"text" * 50}, zipfile.ZIP_BZIP2),
        "c.tif": samples.build_geotiff(np.ones((5, 5), "u2"), deflate=True),
        **{name: layer[name] for name in ("things.shp", "things.shx")},
    }
    variants = [originals] + [
        {name: corrupt_bytes(content) for name, content in originals.items()}
        for _ in range(150)
    ]
    files_df = write_and_list_files(
        spark,
        tmp_path / "in",
        {
            f"{n}/{name}": data
            for n, variant in enumerate(variants)
            for name, data in (layer | variant).items()
        },
    )

    archives = ingest_archives(
        files_df.where("name LIKE '%.zip'"), str(tmp_path / "out")
    )
    assert (
        archives.members.where("archive_path LIKE '0/%'").count() == 2
        and not archives.unreadable.isEmpty()
    )
    images_df = files_df.where("name LIKE '%.tif'")
    assert sum(
        df.select("name").distinct().count() for df in ingest_rasters(images_df)
    ) == len(variants)
    assert len(collect_rows(read_headers(images_df))) == len(variants)
    shapefiles = Shapefiles(files_df)
    assert len(collect_rows(shapefiles.read("things", 7899))) == len(records) * (
        len(variants) - shapefiles.incomplete.count()
    )


def test_ingest_bands_converts_files_to_tiles(spark, tmp_path):
    red, nir = np.random.default_rng(1).integers(0, 65536, (2, 40, 33), "u2")
    red[0, 0] = 0
    write_and_list_files(
        spark,
        tmp_path,
        {
            "B04": samples.build_geotiff(red, no_data="0"),
            "B08": samples.build_geotiff(nir),
        },
    )
    rows = [
        ("scene", band, str(tmp_path / band), datetime(2023, 1, 1))
        for band in ("B04", "B08", "B08", "B02")
    ]
    tiles_df, unreadable_df = ingest_bands(
        make_df(
            spark,
            rows,
            "scene_id string, band string, href string, sensed_at timestamp_ntz",
        )
    )
    assert (
        ", ".join(map(" ".join, tiles_df.dtypes))
        == DATASETS["band_tiles"].schema + ", srid int"
    )
    pixels_df = raster_to_pixels(
        join_bands(tiles_df, ["red", "nir"]), ["red", "nir"]
    ).select("pixel_row", "pixel_col", "red", "nir")
    assert_same_rows(
        pixels_df,
        [(*idx, int(red[idx]), int(nir[idx])) for idx in np.ndindex(red.shape)],
    )
    assert_same_rows(unreadable_df.select("band"), [("B02",)])


def test_reads_geodatabase_feature_classes(spark, tmp_path, tables):
    field_types = {
        "UFI": geodatabase_sample.LONG,
        "LABEL": geodatabase_sample.TEXT,
        "MADE": geodatabase_sample.DATE_TIME,
    }
    rows = [
        (10**10 + n, "é" * (n % 99), 44848.5, (2.5e6 + n / 8, -3.0)) if n % 7 else None
        for n in range(1500)
    ] + [(None,) * 4]
    write_and_list_files(
        spark,
        tmp_path,
        geodatabase_sample.build_catalog_files("ADDRESS")
        | geodatabase_sample.build_table_files(2, field_types, rows),
    )
    expected = [
        (n + 1, *row[:2], datetime(2022, 10, 14, 12), *row[3])
        for n, row in enumerate(rows[:-1])
        if row
    ] + [(1501, *[None] * 5)]
    assert_same_rows(read_feature_classes(spark, str(tmp_path)), expected)
    addresses_df = load_address_register(spark, str(tmp_path), "ADDRESS", tables.name)
    assert addresses_df.columns == [
        "ufi",
        "label",
        "made",
        "geometry",
    ] and addresses_df.count() == len(expected)
    with pytest.raises(ValueError, match="no layer ROADS"):
        read_feature_classes(spark, str(tmp_path), "ROADS")


def test_scene_items_are_validated_and_deduplicated(spark):
    def make_item_json(timestamp="2023-01-01T09:30:00.1234567+10:00", **overrides):
        return json.dumps(
            {"id": "a", "bbox": [1, 2, 3.5, 4], "properties": {"datetime": timestamp}}
            | overrides,
            indent=1,
        )

    payloads_by_error = {
        None: [
            make_item_json(assets=[], geometry=7),
            make_item_json("2022-12-31t23:30:00.123456z"),
            make_item_json(),
        ],
        "no text": [None],
        "not a JSON object": [
            "",
            "busy",
            "[]",
            "null",
            make_item_json()[:-1],
            make_item_json() + " x",
            f"[{make_item_json()}]",
            make_item_json().replace('"', "'"),
        ],
        "no string id": [make_item_json(id=5), make_item_json(id=None)],
        "no usable bbox": [
            make_item_json(bbox=[3, 2, 1, 4]),
            make_item_json(bbox=[1, 2, 3]),
            make_item_json(bbox=[1, 2, 3, 4, 5]),
            make_item_json(bbox=[1, "2", 3, 4]),
        ],
        "no RFC 3339 datetime": [
            make_item_json("2023-01-01"),
            make_item_json("2023-02-30T00:00:00Z"),
            make_item_json("2023-01-01T00:00:00"),
            make_item_json(properties=3),
        ],
    }
    cases = [
        (error, payload)
        for error in payloads_by_error
        for payload in payloads_by_error[error]
    ]
    items_df = parse_scene_items(
        make_df(
            spark,
            [(n, *row) for n, row in enumerate(cases)],
            "harvest_id bigint, wanted string, item_json string",
        )
    )
    assert (
        collect_rows(
            items_df.where("NOT problem <=> wanted").select("item_json", "problem")
        )
        == []
    )
    assert collect_rows(current_scenes(items_df).select("harvest_id", "sensed_at")) == [
        (2, datetime(2022, 12, 31, 23, 30, 0, 123456))
    ]


def test_parse_scene_items_handles_edge_cases(spark):
    def make_item_json(timestamp, **overrides):
        return json.dumps(
            {"id": "a", "bbox": [1, 2, 3, 4], "properties": {"datetime": timestamp}}
            | overrides
        )

    valid_json = make_item_json("2023-01-01T00:00:00Z")
    assets = {"note": "text", "B04": {"href": "red.tif"}, "B08": [1]}
    payloads = [valid_json + suffix for suffix in (',"x":1', "]", ',"is_object":true}')]
    payloads += [
        make_item_json("2016-12-31T23:59:60Z"),
        make_item_json("2023-01-02T00:00:00+20:00"),
        make_item_json("2023-01-01T00:00:00.5-00:30"),
    ]
    payloads += [
        make_item_json("2023-01-01T00:00:00Z", assets=assets),
        make_item_json("2023-01-01T24:00:00Z"),
    ]
    items_df = parse_scene_items(
        make_df(spark, enumerate(payloads), "harvest_id bigint, item_json string")
    )
    assert collect_rows(
        items_df.orderBy("harvest_id").selectExpr(
            "problem", "sensed_at", "assets.B04.href"
        )
    ) == [
        *[("not a JSON object", None, None)] * 3,
        (None, datetime(2017, 1, 1), None),
        (None, datetime(2023, 1, 1, 4), None),
        (None, datetime(2023, 1, 1, 0, 30, 0, 500_000), None),
        (None, datetime(2023, 1, 1), "red.tif"),
        ("no RFC 3339 datetime", None, None),
    ]


def test_create_materialize_and_overwrite_table(spark, tables):
    tables.create_table("numbers", spark.range(3))
    with pytest.raises(FileExistsError):
        tables.create_table("numbers", spark.range(3))
    doubled_df = tables.materialize_query(
        "numbers",
        "SELECT 2 * id AS twice FROM IDENTIFIER(:old)",
        {"old": tables.identifier("numbers")},
    )
    assert doubled_df.columns == ["twice"]
    assert_same_rows(doubled_df, [(0,), (2,), (4,)])

    # Simulate an interrupted run, which leaves orphaned files with no catalog entry.
    spark.sql(f"DROP TABLE {tables.identifier('numbers')}")
    assert tables.overwrite_table("numbers", spark.range(2)).count() == 2


def test_drops_only_all_null_columns(spark):
    df = make_df(
        spark,
        [(None, "", None), (None, None, 0)],
        "unused string, blank string, `a.b` int",
    )
    assert drop_empty_columns(df).columns == ["blank", "a.b"]


def make_pairs_table(tables):
    return PartitionedTable(
        tables,
        "pairs",
        ["id"],
        "id bigint, value int",
        ["value DESC"],
        bucket="id div 2",
    )


def test_upsert_rewrites_only_affected_partitions(spark, tables):
    table, expected = make_pairs_table(tables), {}
    assert table.read().isEmpty()
    for version in range(4):
        updates_df = spark.range(version, version + 3).selectExpr(
            "id", f"{version} AS value"
        )
        unaffected_buckets = range(version // 2)
        files_before = sorted(table.read(unaffected_buckets).inputFiles())
        with pytest.raises(Exception, match="made-up failure"):
            table.upsert(
                updates_df.selectExpr(
                    "id", "IF(id % 3 = 0, raise_error('made-up failure'), 9) AS value"
                )
            )
        assert_same_rows(table.read(), expected.items())
        table.upsert(updates_df)
        table.upsert(updates_df.selectExpr("id", "-1 AS value"))
        expected |= dict.fromkeys(range(version, version + 3), version)
        assert sorted(
            table.read(unaffected_buckets).inputFiles()
        ) == files_before and len(files_before) == len(unaffected_buckets)
    assert_same_rows(
        spark.read.parquet(tables.folder("pairs")).drop("bucket"), expected.items()
    )


def test_upsert_into_large_table_merges_only_incoming_keys(spark, tables, either_join):
    table = PartitionedTable(
        tables,
        "notes",
        ["id"],
        "id bigint, value int, note string",
        ["value DESC"],
        bucket="0",
    )
    note_expr = "array_join(transform(sequence(1, 100), n -> sha2(n || '/' || id, 512)), '') AS note"
    table.upsert(
        spark.range(600).selectExpr("nullif(id, 0) AS id", "1 AS value", note_expr)
    )
    updates = [
        (None, 2, "new"),
        (1, 1, "tied"),
        (2, 0, "older"),
        (600, 0, "added"),
        (600, 0, "added"),
    ]
    table.upsert(make_df(spark, updates, "id bigint, value int, note string"))
    expected = [
        (None, 2, 3),
        (1, 1, 4),
        (600, 0, 5),
        *((key, 1, 12_800) for key in range(2, 600)),
    ]
    assert_same_rows(table.read().selectExpr("id", "value", "length(note)"), expected)
    assert (
        min(spark.read.parquet(file).count() for file in table.read().inputFiles()) == 4
    )


def test_interrupted_partition_commit_loses_no_rows(spark, tables):
    make_pairs_table(tables).upsert(df := spark.range(6).selectExpr("id", "1 AS value"))
    # Simulate an interrupted commit: the old partition is deleted and its replacement is still staged.
    table_dir = Path(resolve_filesystem(tables.folder("pairs"))[1])
    samples.write_files(table_dir, {".spark-staging-0/_SUCCESS": b""})
    (table_dir / "bucket=1").rename(table_dir / ".spark-staging-0/bucket=1")
    assert_same_rows(make_pairs_table(tables).read(), df)


def test_point_store_prunes_data_between_distant_boxes(spark, tables):
    points_df = spark.range(4000).selectExpr(
        "id", "141 + id / 500 AS lon", "-38 + id / 1000 AS lat"
    )
    boxes = [(141.1, -38, 141.2, -37.8), (148.5, -34.3, 148.6, -34.1)]
    nearby_df = read_points_near_boxes(
        write_point_store(tables, "store", points_df),
        make_df(spark, boxes, "west double, south double, east double, north double"),
    )
    assert {*range(50, 101), *range(3750, 3801)} <= {
        row.id for row in nearby_df.collect()
    } and nearby_df.count() < 500
    assert re.search(
        r"PartitionFilters: \[[^]]*lat_degree.*PushedFilters: \[In\(strip",
        get_physical_plan(nearby_df),
    )


def test_read_window_uses_partition_pruning_and_predicate_pushdown(
    spark, tables, capsys
):
    xy = np.random.default_rng(0).uniform((143, -39), (147, -36), (3000, 2))
    store = write_point_store(
        tables,
        "store",
        make_df(
            spark,
            [(n, *coords) for n, coords in enumerate(xy.tolist())],
            "id int, lon double, lat double",
        ),
    )
    window_df = read_window(store, 144.9, -37.5, 145.2, -37.2)
    assert_same_rows(
        window_df.select("id"),
        zip(brute.find_points_in_bounds(xy, [make_square(144.9, -37.5, 0.3)]).tolist()),
    )
    window_df.explain("formatted")
    plan_lines = {
        line.split(":")[0]: line for line in capsys.readouterr().out.splitlines()
    }
    assert (
        "lon_degree" in plan_lines["PartitionFilters"]
        and "GreaterThanOrEqual(lat,-37.5)" in plan_lines["PushedFilters"]
    )
