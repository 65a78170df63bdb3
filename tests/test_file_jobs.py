"""Test the jobs that read archives, shapefiles and GeoTIFFs against in-memory reference readers."""

import hashlib
import io
import json
import struct
import zipfile
import zlib
from collections import defaultdict
from datetime import date, datetime
from functools import cache
from itertools import pairwise

import numpy as np

from landlattice.kernels import hexagons
from landlattice.plans import deliveries, grids, maps, scenes
from tests import brute, geodatabase_sample, samples
from tests.compare import assert_same_rows, collect_rows
from tests.test_grid_jobs import validate_and_strip_geojson

LABEL_FIELDS = {
    "road_infra": "FTYPE_CODE",
    "roads": "EZI_RDNAME",
    "localities": "LOCALITY",
    "flood_extents": "INCIDENT_N",
}


@cache
def archives(data_dir):
    members_by_archive = {}
    for row in brute.table(data_dir, "layer_archives"):
        try:
            archive = zipfile.ZipFile(io.BytesIO(row["content"]))
            members_by_archive[row["archive_path"]] = {
                name: archive.read(name)
                for name in archive.namelist()
                if name[-1] != "/"
            }
        except zipfile.BadZipFile:
            pass
    return members_by_archive


def read_active_records(data_dir, layer):
    """Yield (archive path, record number, attributes, rings) for each non-deleted shapefile record."""
    for path, members in archives(data_dir).items():
        shp, shx, dbf, cpg = (
            members.get(f"layers/{layer}.{ext}") for ext in ("shp", "shx", "dbf", "cpg")
        )
        if not (shp and shx and dbf):
            continue
        num_records, header_size = struct.unpack_from("<IH", dbf, 4)
        fields = [
            (dbf[offset : offset + 11].rstrip(b"\0").decode(), dbf[offset + 16])
            for offset in range(32, header_size - 1, 32)
        ]
        dbf_stream, shp_stream = io.BytesIO(dbf[header_size:]), io.BytesIO(shp[100:])
        for record_number in range(1, num_records + 1):
            is_active = dbf_stream.read(1) != b"*"
            values = {
                name: dbf_stream.read(width).decode(cpg.decode()).strip(" ") or None
                for name, width in fields
            }
            shape, rings = (
                shp_stream.read(2 * struct.unpack(">2i", shp_stream.read(8))[1]),
                [],
            )
            if shape[0] in (1, 11):
                rings = [np.array([struct.unpack_from("<2d", shape, 4)])]
            elif shape[0]:
                num_parts, num_points = struct.unpack_from("<2i", shape, 36)
                xy = np.reshape(
                    struct.unpack_from(
                        f"<{2 * num_points}d", shape, 44 + 4 * num_parts
                    ),
                    (-1, 2),
                )
                rings = [
                    xy[start:end]
                    for start, end in pairwise(
                        [*struct.unpack_from(f"<{num_parts}i", shape, 44), num_points]
                    )
                ]
            if is_active:
                flood_date = values.get("FLOOD_OBS_")
                yield path, record_number, values | {
                    "FLOOD_OBS_": flood_date and date.fromisoformat(flood_date)
                }, rings


def read_address_lines(data_dir):
    for path, members in archives(data_dir).items():
        for line_number, line in enumerate(
            members.get("layers/addresses.geojsonl", b"").split(b"\n"), 1
        ):
            try:
                feature = json.loads(line)
            except ValueError:
                continue
            property_names = (
                "UFI",
                "PFI",
                "PROPERTY_PFI",
                "EZI_ADDRESS",
                "LOCALITY_NAME",
                "POSTCODE",
            )
            coords = (
                map(float, feature["geometry"]["coordinates"])
                if feature["geometry"]
                else (None, None)
            )
            yield path, line_number, *map(
                feature["properties"].get, property_names
            ), *coords


def test_unpack_archives(spark, data_dir, tables):
    expected = [
        (path, name, len(content), hashlib.sha256(content).hexdigest())
        for path, members in archives(data_dir).items()
        for name, content in members.items()
    ]
    assert_same_rows(deliveries.unpack_archives(spark, data_dir, tables.name), expected)
    unreadable_paths = {
        row["archive_path"] for row in brute.table(data_dir, "layer_archives")
    } - set(archives(data_dir))
    assert {
        row.name for row in tables.scan_table("delivery_problems").collect()
    } == unreadable_paths


def test_read_shapefile_features(spark, data_dir):
    expected = []
    for layer, label_field in LABEL_FIELDS.items():
        for path, record_number, values, rings in read_active_records(data_dir, layer):
            shoelace_sums = [
                ((ring[1:, 0] - ring[:-1, 0]) * (ring[1:, 1] + ring[:-1, 1])).sum()
                for ring in rings
            ]
            num_holes = (
                sum(bool(total < 0) for total in shoelace_sums)
                if layer in ("localities", "flood_extents")
                else 0
            )
            attributes = (
                values.get("UFI") and int(values["UFI"]),
                values[label_field],
                values["FLOOD_OBS_"],
            )
            geometry_stats = (
                len(rings) - num_holes,
                num_holes,
                sum(map(len, rings)),
                *(brute.bounds(rings) if rings else [None] * 4),
            )
            expected.append((path, layer, record_number, *attributes, *geometry_stats))
    result = collect_rows(deliveries.read_shapefile_features(spark, data_dir))
    assert_same_rows([row[:-1] for row in result], expected)
    for row in result:
        parts = brute.parse_wkt(row[-1])[2] or []
        assert (len(parts), sum(map(len, sum(parts, [])))) == (row[6], row[8])
        assert all(
            len(brute.find_points_in_polygon(hole, [shell]))
            for shell, *holes in parts
            for hole in holes
        )


def test_read_address_layers(spark, data_dir):
    assert_same_rows(
        deliveries.read_address_layers(spark, data_dir), read_address_lines(data_dir), 0
    )


def test_load_bronze_layers_overwrites_tables(spark, data_dir, tables):
    attributes = {
        "road_infra": "ftype_code,pfi,ufi",
        "roads": "ezi_rdname,from_ufi,ftype_code,left_loc,pfi,right_loc,to_ufi,ufi",
        "localities": "locality,pfi,ufi",
        "flood_extents": "comments,flood_obs_,incident_n,source,subtype",
        "addresses": "ezi_address,locality_name,pfi,postcode,property_pfi,ufi",
    }
    vertex_counts = {
        layer: [
            sum(map(len, record[3])) for record in read_active_records(data_dir, layer)
        ]
        for layer in LABEL_FIELDS
    }
    vertex_counts["addresses"] = [
        int(address[-1] is not None) for address in read_address_lines(data_dir)
    ]
    expected = [
        (
            deliveries.BRONZE_TABLES[layer][0],
            len(counts),
            counts.count(0),
            sum(counts),
            attributes[layer],
        )
        for layer, counts in vertex_counts.items()
    ]
    tables.overwrite_table("bronze_road", spark.range(3))
    for _ in range(2):
        assert_same_rows(
            deliveries.load_bronze_layers(spark, data_dir, tables.name), expected
        )


def test_delivery_to_flood_exposure(spark, data_dir):
    addresses = [
        address for address in read_address_lines(data_dir) if address[-1] is not None
    ]
    coords = brute.to_lon_lat(np.array([address[-2:] for address in addresses]))
    expected = [
        (
            *addresses[i][:3],
            addresses[i][5],
            *coords[i].tolist(),
            path,
            record_number,
            values["FLOOD_OBS_"],
        )
        for path, record_number, values, rings in read_active_records(
            data_dir, "flood_extents"
        )
        if rings
        for i in brute.find_points_in_polygon(
            coords, [brute.to_lon_lat(ring) for ring in rings]
        )
    ]
    assert_same_rows(deliveries.delivery_to_flood_exposure(spark, data_dir), expected)


def read_tiff(content):
    """Parse as much of a GeoTIFF as possible.

    Return an empty dict, the georeferencing metadata alone, or the metadata plus ``cells``.
    """
    metadata = {}
    try:
        byte_order = {b"II*\0": "<", b"MM\0*": ">"}[content[:4]]
        (ifd_offset,) = struct.unpack_from(byte_order + "I", content, 4)
        tags = {}
        for entry_offset in range(
            ifd_offset + 2,
            ifd_offset
            + 2
            + 12 * struct.unpack_from(byte_order + "H", content, ifd_offset)[0],
            12,
        ):
            tag, field_type, count, offset = struct.unpack_from(
                byte_order + "HHII", content, entry_offset
            )
            value_struct = struct.Struct(
                f"{byte_order}{count}{ {1: 'B', 2: 's', 3: 'H', 4: 'I', 12: 'd'}[field_type] }"
            )
            tags[tag] = value_struct.unpack_from(
                content, offset if value_struct.size > 4 else entry_offset + 8
            )
        (width,), (height,), (dx, dy, _), (*_, x0, y0, _) = (
            tags[256],
            tags[257],
            tags[33550],
            tags[33922],
        )
        geo_keys = dict(zip(tags.get(34735, ())[4::4], tags.get(34735, ())[7::4]))
        metadata = {
            "srid": geo_keys.get(3072, geo_keys.get(2048)),
            "size": (width, height),
            "frame": (x0, y0, dx, -dy),
        }
        metadata["box"] = (x0, y0 - height * dy, x0 + width * dx, y0)

        dtype = np.dtype(
            f"{byte_order}{' uif'[tags.get(339, [1])[0]]}{tags[258][0] // 8}"
        )
        (block_width,), (block_height,) = tags.get(322, [width]), tags.get(
            323, tags.get(278, [height])
        )
        block_origins = [
            (top, left)
            for top in range(0, height, block_height)
            for left in range(0, width, block_width)
        ]
        cells = np.zeros((height, width), dtype)
        for (top, left), offset, byte_count in zip(
            block_origins,
            tags.get(324) or tags[273],
            tags.get(325) or tags[279],
            strict=True,
        ):
            (data,) = struct.unpack_from(f"{byte_count}s", content, offset)
            block = np.frombuffer(
                data if tags[259] == (1,) else zlib.decompress(data), dtype
            ).reshape(-1, block_width)
            block = (
                block.cumsum(axis=1).astype(dtype) if tags.get(317) == (2,) else block
            )
            cells[top : top + block_height, left : left + block_width] = block[
                : height - top, : width - left
            ]
        no_data = float(tags.get(42113, [b"nan"])[0].rstrip(b"\0"))
        return metadata | {
            "cells": np.where(
                cells.astype(float) == no_data, np.nan, cells.astype(float)
            )
        }
    except (KeyError, TypeError, struct.error):
        return metadata


@cache
def rasters(data_dir, having=None):
    files = [
        row | read_tiff(row["content"]) for row in brute.table(data_dir, "raster_files")
    ]
    return [file for file in files if not having or having in file]


def test_read_geotiff_tiles(spark, data_dir, tables):
    expected = []
    for file in rasters(data_dir, "cells"):
        (width, height), (x0, y0, dx, dy) = file["size"], file["frame"]
        for row, col in np.ndindex(-(-height // 32), -(-width // 32)):
            tile = file["cells"][32 * row :, 32 * col :][:32, :32]
            georeference = (
                *tile.shape[::-1],
                x0 + 32 * col * dx,
                y0 + 32 * row * dy,
                dx,
                dy,
            )
            expected.append(
                (
                    file["file_path"],
                    row,
                    col,
                    file["srid"],
                    *georeference,
                    np.where(np.isnan(tile), None, tile).ravel().tolist(),
                )
            )
    assert_same_rows(
        grids.read_geotiff_tiles(spark, data_dir, namespace=tables.name), expected
    )
    reported_paths = {
        row.file_path
        for row in tables.scan_table("unreadable_rasters").collect()
        if row.problem
    }
    assert reported_paths == {
        file["file_path"] for file in rasters(data_dir) if "cells" not in file
    }


def test_raster_footprints(spark, data_dir):
    expected = [
        (
            file["file_path"],
            *(
                (True, file["srid"], *file["size"], *file["box"])
                if "box" in file
                else (False, *[None] * 7)
            ),
        )
        for file in rasters(data_dir)
    ]
    result = collect_rows(grids.raster_footprints(spark, data_dir))
    assert_same_rows([row[:-1] for row in result], expected)
    assert all(
        (
            brute.bounds(brute.parse_wkt(row[-1])[2][0]) == row[5:9]
            if row[1]
            else row[-1] is None
        )
        for row in result
    )


def test_cities_and_footprints_map(spark, data_dir, tables):
    to_lon_lat_by_srid = {
        4326: lambda xy: xy,
        7899: brute.to_lon_lat,
        3857: brute.from_mercator,
    }
    supported_files = [
        file for file in rasters(data_dir, "box") if file["srid"] in to_lon_lat_by_srid
    ]
    expected = [
        (
            "cities",
            1,
            str(city["ucl_code11"]),
            city["ucl_name11"],
            *brute.bounds(city["rings"]),
        )
        for city in brute.usable(data_dir, "cities")
    ]
    for file in supported_files:
        corners = np.array(
            [(x, y) for x in file["box"][::2] for y in file["box"][1::2]]
        )
        expected.append(
            (
                "footprints",
                2,
                file["file_path"],
                None,
                *brute.bounds([to_lon_lat_by_srid[file["srid"]](corners)]),
            )
        )
    assert_same_rows(
        validate_and_strip_geojson(
            maps.cities_and_footprints_map(spark, data_dir, tables.name)
        ),
        expected,
    )
    assert tables.scan_table("undrawn_rasters").count() == len(rasters(data_dir)) - len(
        supported_files
    )


def test_zonal_grid_stats(spark, data_dir, tables):
    cells_by_key = defaultdict(list)
    supported_files = [
        file for file in rasters(data_dir, "cells") if file["srid"] == 7899
    ]
    for file in supported_files:
        (x0, y0, dx, dy), (row, col) = file["frame"], np.nonzero(
            ~np.isnan(file["cells"])
        )
        centres = np.column_stack([x0 + (col + 0.5) * dx, y0 + (row + 0.5) * dy])
        values = file["cells"][row, col]
        for zone in brute.usable(data_dir, "localities"):
            for value in values[
                brute.find_points_in_polygon(centres, zone["rings"])
            ].tolist():
                cells_by_key[zone["ufi"], zone["locality"], file["theme"]].append(
                    (value, -dx * dy)
                )
    expected = []
    for key, cells in cells_by_key.items():
        values, areas = zip(*cells)
        expected.append(
            (
                *key,
                len(values),
                min(values),
                max(values),
                float(np.average(values, weights=areas)),
            )
        )
    assert_same_rows(grids.zonal_grid_stats(spark, data_dir, tables.name), expected)
    assert tables.scan_table("rasters_left_out").count() == len(
        rasters(data_dir)
    ) - len(supported_files)


def test_combine_grid_layers(spark, data_dir, tables):
    files_by_sheet = defaultdict(dict)
    values_by_theme = defaultdict(list)
    weights = {"elevation": 1, "rainfall": 2, "soil_depth": 5}
    for file in rasters(data_dir, "cells"):
        files_by_sheet[file["sheet"]][file["theme"]] = file
        values_by_theme[file["theme"]] += file["cells"].ravel().tolist()
    ranges, expected = {
        theme: (np.nanmin(values), np.nanmax(values))
        for theme, values in values_by_theme.items()
    }, []
    for sheet, files in files_by_sheet.items():
        if (
            len(files) == 3
            and len(
                {(file["srid"], file["size"], file["frame"]) for file in files.values()}
            )
            == 1
        ):
            scaled = [
                np.interp(files[theme]["cells"], ranges[theme], (0, 1))
                for theme in weights
            ]
            layers = np.dstack(
                [*scaled, np.average(scaled, axis=0, weights=list(weights.values()))]
            )
            layers = np.where(np.isnan(layers), None, layers)
            expected += [
                (sheet, *cell, *layers[cell]) for cell in np.ndindex(layers.shape[:2])
            ]
    assert_same_rows(
        grids.combine_grid_layers(spark, data_dir, weights, tables.name), expected
    )
    unmatched_sheets = {file["sheet"] for file in rasters(data_dir)} - {
        row[0] for row in expected
    }
    assert {
        row.sheet for row in tables.scan_table("unmatched_sheets").collect()
    } == unmatched_sheets


def test_data_pack_to_hex_grid(spark, data_dir, tables):
    to_lon_lat_by_srid = {
        4326: np.asarray,
        7899: brute.to_lon_lat,
        3857: brute.from_mercator,
        3577: brute.from_national_grid,
    }
    pixels_by_key = defaultdict(list)
    supported_files = [
        file
        for file in rasters(data_dir, "cells")
        if file["srid"] in to_lon_lat_by_srid
    ]
    for file in supported_files:
        (x0, y0, dx, dy), (row, col) = file["frame"], np.nonzero(
            ~np.isnan(file["cells"])
        )
        centres = to_lon_lat_by_srid[file["srid"]](
            np.column_stack([x0 + (col + 0.5) * dx, y0 + (row + 0.5) * dy])
        )
        for cell, value in zip(
            hexagons.cells_at(centres, 9).tolist(), file["cells"][row, col].tolist()
        ):
            pixels_by_key[cell, file["theme"]].append((file["file_path"], value))
    columns = {key: list(zip(*pixels)) for key, pixels in pixels_by_key.items()}
    expected = [
        (*key, len(set(paths)), len(v), min(v), max(v), sum(v) / len(v))
        for key, (paths, v) in columns.items()
    ]
    assert_same_rows(
        grids.data_pack_to_hex_grid(spark, data_dir, namespace=tables.name), expected
    )
    assert tables.scan_table("rasters_off_the_grid").count() == len(
        rasters(data_dir)
    ) - len(supported_files)


def test_publish_band_pixels_preserves_srid_and_reports_errors(spark, tables, tmp_path):
    def write_band_file(name, **options):
        (tmp_path / name).write_bytes(
            samples.build_geotiff(np.array([[0, 7]], "u2"), **options)
        )
        return str(tmp_path / name)

    utm_path = write_band_file("utm.tif", srid=32755)
    b08_path_by_scene = {
        "utm": utm_path,
        "two systems": write_band_file("state.tif"),
        "two grids": write_band_file("moved.tif", srid=32755, corner=(5, 0)),
        "unreadable": write_band_file("loose.tif", corner=None),
        "no file": str(tmp_path / "absent.tif"),
        "no asset": None,
    }
    rows = [
        (scene_id, band, b08_path if band == "B08" else utm_path, datetime(2023, 1, 1))
        for scene_id, b08_path in b08_path_by_scene.items()
        for band in ("B02", "B03", "B04", "B08")
    ]
    assets_df = samples.make_df(
        spark,
        rows,
        "scene_id string, band string, href string, sensed_at timestamp_ntz",
    )
    assert collect_rows(scenes.publish_band_pixels(tables, assets_df)) == [
        ("utm", 0, 1, 32755, 15, -5, 7, 7, 7, 7, 0)
    ]
    assert_same_rows(
        tables.scan_table("scene_band_problems").select("scene_id"),
        zip(list(b08_path_by_scene)[1:]),
    )


def test_read_file_geodatabase_loads_valid_archives_and_reports_errors(
    spark, tables, tmp_path
):
    def build_geodatabase_zip(layer, fields, rows, truncate_at=None):
        files = geodatabase_sample.build_catalog_files(
            "ROADS", layer
        ) | geodatabase_sample.build_table_files(3, fields, rows)
        files["a00000003.gdbtable"] = files["a00000003.gdbtable"][:truncate_at]
        return samples.build_zip(
            {f"register.gdb/{name}": content for name, content in files.items()}
        )

    # All geodatabases in this test, including the corrupt ones, are synthetic.
    fields = {
        "PFI": geodatabase_sample.TEXT,
        "OTHER": geodatabase_sample.INT,
        "UFI": geodatabase_sample.LONG,
    }
    rows = [("12", 0, 10**10, (2.5, 3.0)), None, ("n/a", 0, 2, None)]
    content_by_path = {
        "sound": build_geodatabase_zip("ADDRESS", fields, rows),
        "empty": build_geodatabase_zip("ADDRESS", fields, []),
        "other layer": build_geodatabase_zip("ADDRESS_OLD", fields, rows),
        "short table": build_geodatabase_zip("ADDRESS", fields, rows, truncate_at=-3),
        "no register": samples.build_zip({"notes": b""}),
        "null": None,
    }
    archive_rows = [
        {"archive_path": path, "content": content}
        for path, content in content_by_path.items()
    ]
    input_dir = samples.write_datasets(tmp_path, register_archives=archive_rows)
    result_df = deliveries.read_file_geodatabase(spark, input_dir, tables.name)
    assert_same_rows(
        result_df,
        [
            ("sound", 1, 10**10, 12, *[None] * 4, "POINT (2.5 3.0)"),
            ("sound", 3, 2, *[None] * 6),
        ],
    )
    assert_same_rows(
        tables.scan_table("register_problems").select("archive_path"),
        zip(list(content_by_path)[2:]),
    )


def test_geodatabase_row_counts_match_table_headers(spark, data_dir, tables):
    result_df = deliveries.read_file_geodatabase(spark, data_dir, tables.name)
    counts = dict(
        collect_rows(
            result_df.where("ufi > 0 AND pfi > 0").groupBy("archive_path").count()
        )
    )
    assert sum(counts.values()) == result_df.count() > 0
    for row in brute.table(data_dir, "register_archives"):
        if row["archive_path"] in counts:
            archive = zipfile.ZipFile(io.BytesIO(row["content"]))
            header_counts = (
                archive.read(name)[4:8]
                for name in archive.namelist()
                if name.endswith(".gdbtable")
            )
            assert struct.pack("<i", counts[row["archive_path"]]) in header_counts
