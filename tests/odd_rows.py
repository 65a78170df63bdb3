"""Synthetic edge-case rows that the job tests add to the input tables, located in and around one fictional suburb."""

from __future__ import annotations

import json
import struct
from datetime import datetime, timedelta

import numpy as np

from landlattice.sources.datasets import DATASETS
from tests import samples
from tests.samples import line_text, to_multipolygon_wkt, make_square

WEST, SOUTH = 2_490_000.0, 2_420_000.0
FIRST_ID = 90_000_000_000

# Vertices and edges fall exactly on pixel and grid cell centres.
SUBURB = [
    make_square(WEST + 50, SOUTH + 50, 800),
    make_square(WEST + 205, SOUTH + 205, 100),
]
LAKE = [
    [
        make_square(WEST + 25, SOUTH + 25, 500),
        make_square(WEST + 125, SOUTH + 125, 300),
    ],
    [make_square(WEST + 175, SOUTH + 175, 150)],
]


def _make_point_wkt(x_offset: float, y_offset: float) -> str:
    return f"POINT ({WEST + x_offset} {SOUTH + y_offset})"


def _make_line(*offsets) -> np.ndarray:
    return np.add(offsets, (WEST, SOUTH))


def _assign_ids(table: str, rows: list[dict]) -> list[dict]:
    return [
        {DATASETS[table].key: FIRST_ID + i, "pfi": FIRST_ID + i} | row
        for i, row in enumerate(rows)
    ]


def _points(table: str, **attributes) -> list[dict]:
    wkts = [
        _make_point_wkt(25, 25),
        _make_point_wkt(50, 50),
        _make_point_wkt(150, 151),
        _make_point_wkt(250, 251),
        _make_point_wkt(-70, 31),
        "POINT (0 0)",
    ]
    wkts += 12 * [_make_point_wkt(81, 93)] + [
        f"point(\t{WEST + 61:e}\n{SOUTH + 71:+} )",
        "POINT (3100000 2900000)",
    ]
    wkts += [
        None,
        "",
        "POINT EMPTY",
        "POINT (1 2 3)",
        "POINT (NaN 1)",
        line_text(_make_line((0, 0), (1, 1))),
    ]
    rows = _assign_ids(
        table,
        [
            {"geometry": wkt} | (attributes if i % 4 else {})
            for i, wkt in enumerate(wkts)
        ],
    )
    return rows + rows[:8]


def _make_roads() -> list[dict]:
    wkts = [
        line_text(_make_line((-300, 77), (900, 83))),
        line_text(
            _make_line((81, 93), (81, 93), (260, 255)),
            _make_line((700, 10), (700, 900)),
        ),
        line_text(_make_line((600, 600), (700, 610), (650, 700), (600, 600))),
        line_text(_make_line((900, 900), (900, 900))),
        "LINESTRING (1 2)",
        to_multipolygon_wkt(SUBURB),
    ]
    endpoints = [
        (FIRST_ID, FIRST_ID + 6),
        (FIRST_ID + 6, FIRST_ID + 20),
        (-1, -1),
        (None, -1),
        (-1, FIRST_ID),
        (-2, -3),
    ]
    road_types = ["highway", "road", "HIGHWAY", None, "highway", "road"]
    rows = zip(wkts, endpoints, road_types)
    return _assign_ids(
        "roads",
        [
            {
                "geometry": wkt,
                "from_ufi": from_ufi,
                "to_ufi": to_ufi,
                "ftype_code": road_type,
                "ezi_rdname": "ELGAR ROAD",
            }
            for wkt, (from_ufi, to_ufi), road_type in rows
        ],
    )


def _make_edits() -> list[dict]:
    base_time = datetime(2023, 1, 31, 23, 59, 59)
    changes = [
        (6, "delete", 0, None),
        (6, "update", -1, _make_point_wkt(81, 93)),
        (7, "update", 0, _make_point_wkt(900, 900)),
    ]
    changes += [
        (7, "update", 0, "None"),
        (4, "update", 0, _make_point_wkt(250, 251)),
        (99, "insert", 0, _make_point_wkt(25, 25)),
    ]
    rows = [
        {
            "pfi": FIRST_ID + id_offset,
            "edit_kind": edit_kind,
            "edited_at": base_time + timedelta(seconds=offset_seconds),
            "received_at": base_time + timedelta(days=1),
            "geometry": wkt,
        }
        for id_offset, edit_kind, offset_seconds, wkt in changes
    ]
    return 2 * _assign_ids("address_edits", rows)


def _make_places() -> list[dict]:
    bboxes = [
        ["-38", "-37", "144", "144.9"],
        ["-90", "90", "-180", "180"],
        ["-37.7", "-37.7", "145", "145"],
    ]
    bboxes += [
        ["-37", "-38", "144", "145"],
        ["NaN", "1", "2", "3"],
        [None, "1", "2", "3"],
        [],
    ]
    rows = [
        {"place_name": " ODDVILLE", "boundingbox": bbox, "lat": -37.719, "lon": 144.888}
        for bbox in bboxes
    ]
    rows += [
        {"lat": 85.0, "lon": 180.0, "outline": struct.pack(">BII", 0, 2, 0)},
        {"lat": float("nan"), "lon": 1.0},
    ]
    return _assign_ids("gazetteer", rows)


def _make_scene_items() -> list[dict]:
    def make_item_json(scene_id: str, timestamp: str, cloud_cover: float | None) -> str:
        assets = {
            band: {"href": f"{scene_id}/{band}"} for band in ("B02", "B03", "B04")
        }
        properties = {"datetime": timestamp, "eo:cloud_cover": cloud_cover}
        metadata = {
            "id": scene_id,
            "collection": "sentinel-2-l2a",
            "bbox": [143, -37, 144, -36],
        }
        return json.dumps(metadata | {"properties": properties, "assets": assets})

    items = [
        make_item_json("odd/one", "2023-01-31T23:59:59.999999Z", 50),
        make_item_json("odd/one", "2023-02-01T10:59:59+11:00", 9.99),
        make_item_json("odd/one", "soon", 0),
        make_item_json("odd=two", "2023-01-31T23:59:59Z", 10),
        make_item_json("odd three", "2023-02-01T00:00:00Z", None),
        "[]",
    ]
    return _assign_ids(
        "scene_items",
        [
            {"harvested_at": datetime(2023, 2, 9 - i), "item_json": item}
            for i, item in enumerate(items)
        ],
    )


def _make_band_tiles() -> list[dict]:
    rng, tiles = np.random.default_rng(0), []
    for scene_id, day in (("odd/one", 1), ("odd=two", 1), ("odd three", 2)):
        for band in ("B02", "B03", "B04", "B08", "SCL"):
            for col, (width, height) in enumerate([(32, 32), (5, 31), (1, 1)]):
                values = (
                    [0, 4, 5, 6, 6, 9]
                    if band == "SCL"
                    else [0, 1, 700, 700, 2500, 3000]
                )
                pixels = (
                    rng.choice(values, width * height).tolist()
                    if col < 2 or band == "SCL"
                    else [65535]
                )
                georeference = {
                    "width": width,
                    "height": height,
                    "x0": WEST + 320 * col,
                    "y0": SOUTH + 320,
                    "dx": 10.0,
                    "dy": -10.0,
                }
                metadata = {
                    "scene_id": scene_id,
                    "band": band,
                    "tile_row": 0,
                    "tile_col": col,
                    "href": f"{scene_id}/{band}",
                }
                tiles.append(
                    metadata
                    | georeference
                    | {"sensed_at": datetime(2023, 1, day), "pixels": pixels}
                )
    tiles[22] |= {"x0": WEST + 305}
    tiles[26] |= {"pixels": None}
    tiles[31] |= {"pixels": [1, 2]}
    return tiles + tiles[:9]


def _make_raster_files() -> list[dict]:
    cells = np.arange(40 * 35, dtype="f4").reshape(40, 35) % 97
    origin = (WEST, SOUTH + 400)
    files_by_sheet = {
        "odd": [
            samples.build_geotiff(cells, corner=origin, no_data=value)
            for value in ("0", None, "5")
        ],
        "odd, no system": 3 * [samples.build_geotiff(cells, ">", (16, 16), srid=None)],
        "_odd shifted": [
            samples.build_geotiff(cells, corner=origin),
            samples.build_geotiff(cells),
            b"",
        ],
    }
    return [
        {
            "file_path": f"{theme}/{sheet}.tif",
            "theme": theme,
            "sheet": sheet,
            "content": content,
        }
        for sheet, files in files_by_sheet.items()
        for theme, content in zip(("elevation", "rainfall", "soil_depth"), files)
    ]


def _make_archives() -> list[dict]:
    lake = samples.encode_ring_record(
        5, [LAKE[1][0][::-1], LAKE[0][1], LAKE[0][0][::-1]]
    )
    fields = [("INCIDENT_N", "C", 9, 0), ("FLOOD_OBS_", "D", 8, 0)]
    members = samples.build_shapefile(
        "layers/flood_extents",
        fields,
        [(True, lake, "", ""), (False, lake, "Crue née", "")],
    )
    lines = [
        json.dumps(
            {
                "properties": {"UFI": offset},
                "geometry": {
                    "type": "Point",
                    "coordinates": [WEST + offset, SOUTH + offset],
                },
            }
        )
        for offset in (25, 81, 150, 250)
    ]
    members["layers/addresses.geojsonl"] = "\n\n".join([lines[0][:20], *lines]).encode()
    content_by_path = {
        "odd/a.zip": samples.build_zip(members),
        "../odd é.zip": samples.build_zip(members),
        "odd/bare.zip": samples.build_zip({}),
    }
    return [
        {"archive_path": path, "content": content}
        for path, content in content_by_path.items()
    ]


def make_edge_case_rows() -> dict[str, list[dict]]:
    locality_wkts = [
        to_multipolygon_wkt(SUBURB),
        to_multipolygon_wkt(SUBURB),
        to_multipolygon_wkt([SUBURB[1].repeat(2, axis=0)]),
        to_multipolygon_wkt([SUBURB[0][:-1]]),
    ]
    flood_dates = ["2022-10-14", "2022-10-14", "2022-12-01", "2022-02-30", None]
    return {
        "addresses": _points(
            "addresses",
            property_pfi=FIRST_ID,
            locality_name=" box hill ODD",
            ezi_address='1 "Ö" ST\\',
        ),
        "address_edits": _make_edits(),
        "roads": _make_roads(),
        "road_infra": _points("road_infra", ftype_code="bridge"),
        "localities": _assign_ids(
            "localities",
            [{"locality": "Box Hill Odd", "geometry": wkt} for wkt in locality_wkts],
        ),
        "flood_extents": _assign_ids(
            "flood_extents",
            [
                {"flood_obs_": flood_date, "geometry": to_multipolygon_wkt(*LAKE)}
                for flood_date in flood_dates
            ],
        ),
        "cities": _assign_ids(
            "cities",
            [
                {"ucl_name11": "oddville ", "geometry": "MULTIPOINT ((1 2))"},
                {"geometry": "POINT (0 1e-7)"},
            ],
        ),
        "gazetteer": _make_places(),
        "scene_items": _make_scene_items(),
        "band_tiles": _make_band_tiles(),
        "raster_files": _make_raster_files(),
        "layer_archives": _make_archives(),
        "register_archives": [
            {
                "archive_path": "odd/notes.zip",
                "content": samples.build_zip({"notes.txt": b"none"}),
            }
        ],
    }
