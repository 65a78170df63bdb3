"""Input dataset definitions. Each dataset is a Parquet table, ``<name>.parquet``, in the data directory."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from landlattice.functions.geometry import LINES, POINT, POLYGONS
from landlattice.functions.projection import LON_LAT, STATE_GRID


class Dataset(NamedTuple):
    """A table's schema and, for a vector layer, the geometry types and SRID of its WKT ``geometry`` column."""

    schema: str
    kinds: tuple[str, ...] = ()
    srid: int = STATE_GRID

    @property
    def key(self) -> str:
        return self.schema.split()[0]


_ADDRESS_FIELDS = "property_pfi bigint, ezi_address string, locality_name string, postcode string, geometry string"

DATASETS = {
    "addresses": Dataset(f"ufi bigint, pfi bigint, {_ADDRESS_FIELDS}", POINT),
    "address_edits": Dataset(
        "edit_id bigint, pfi bigint, edit_kind string, edited_at timestamp_ntz, received_at timestamp_ntz, "
        + _ADDRESS_FIELDS,
        POINT,
    ),
    "roads": Dataset(
        "ufi bigint, pfi bigint, ftype_code string, ezi_rdname string, left_loc string, right_loc string, "
        "from_ufi bigint, to_ufi bigint, rd_suf6 string, rd_suf7 string, rdnameuse7 string, cons_mat string, "
        "geometry string",
        LINES,
    ),
    "road_infra": Dataset(
        "ufi bigint, pfi bigint, ftype_code string, cons_mat string, urban string, geometry string",
        POINT,
    ),
    "localities": Dataset(
        "ufi bigint, pfi bigint, locality string, geometry string", POLYGONS
    ),
    "flood_extents": Dataset(
        "feature_id bigint, subtype string, incident_n string, flood_obs_ string, source string, comments string, "
        "geometry string",
        POLYGONS,
    ),
    "cities": Dataset(
        "ucl_code11 bigint, ucl_name11 string, geometry string",
        POINT + POLYGONS,
        LON_LAT,
    ),
    "gazetteer": Dataset(
        "place_id bigint, place_name string, importance double, lat double, lon double, "
        "boundingbox array<string>, outline binary"
    ),
    "scene_items": Dataset(
        "harvest_id bigint, harvested_at timestamp_ntz, item_json string"
    ),
    "band_tiles": Dataset(
        "scene_id string, band string, tile_row int, tile_col int, href string, sensed_at timestamp_ntz, "
        "width int, height int, x0 double, y0 double, dx double, dy double, pixels array<int>"
    ),
    "raster_files": Dataset(
        "file_path string, theme string, sheet string, content binary"
    ),
    "layer_archives": Dataset("archive_path string, content binary"),
    "register_archives": Dataset("archive_path string, content binary"),
}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input dataset with its declared schema."""
    return spark.read.schema(DATASETS[name].schema).parquet(
        f"{data_dir}/{name}.parquet"
    )
