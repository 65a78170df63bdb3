"""Register the spatial functions under their conventional SQL names, for notebooks and ad hoc queries.

    register_functions(spark)
    spark.sql('''
        SELECT ufi, inline(h3_tessellateaswkb(
            st_astext(st_transform(st_setsrid(st_geomfromwkt(geometry), 7899), 4326)), 9))
        FROM roads''')

These are scalar functions. For joins and very large polygons, the operators scale better. Spark does not allow SQL
UDFs inside a generator, so all spatial functions in the query above are Arrow UDFs.
``st_reproject(geom, from, to)`` and ``st_aswkt(geom)`` run in the JVM instead. Call them in a subquery, and apply
the generator in the outer query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from landlattice.functions import cells
from landlattice.functions import geometry as G
from landlattice.functions.planar import contains_point
from landlattice.functions.projection import (
    LON_LAT,
    convert_array,
    convert_parts,
    utm_srid,
)
from landlattice.functions.sql import is_in
from landlattice.functions.wkt import point_ordinates, to_geojson, to_wkt
from landlattice.kernels import wkt
from landlattice.kernels.batches import FlatParts, counts_to_offsets
from landlattice.kernels.icosahedron import check_resolution
from landlattice.operators.geometry import (
    make_wkb_reader,
    make_wkb_writer,
    make_wkt_reader,
)
from landlattice.operators.hexgrid import lonlat_to_cells, outlines_of_cells
from landlattice.operators.tessellation import (
    line_chips,
    polar_latitude,
    polygon_blocks,
    polygon_chips,
)

_GEOM_PARAM = f"geom {G.GEOMETRY_TYPE}"
_CHIP_TYPE = pa.struct(
    [("cellid", pa.int64()), ("core", pa.bool_()), ("chip", pa.binary())]
)

# Only point-in-polygon containment is supported. Other geometry types return null.
_POINT_IN_POLYGON_EXPR = contains_point(
    "geom", *(f"{G.first_vertex('point')}.{axis}" for axis in "xy")
)
_CONTAINS_EXPR = f"IF({is_in('geom.kind', G.POLYGONS)} AND point.kind = 'POINT', {_POINT_IN_POLYGON_EXPR}, NULL)"

# Maps each SQL UDF signature to its body. Spark inlines the body into the calling query.
_SQL_UDFS = {
    "st_point(x double, y double)": G.point("x", "y", None),
    "st_makeenvelope(west double, south double, east double, north double)": G.rectangle(
        *G.BOX, None
    ),
    f"st_reproject({_GEOM_PARAM}, source int, target int)": G.geometry(
        "geom.kind",
        "target",
        convert_parts("geom.parts", "source", "target"),
        "geom IS NOT NULL",
    ),
    "st_utmsrid(lon double, lat double)": utm_srid("lon", "lat"),
    f"st_aswkt({_GEOM_PARAM})": to_wkt("geom"),
    f"st_asgeojson({_GEOM_PARAM})": to_geojson("geom"),
    f"st_x({_GEOM_PARAM})": f"{G.first_vertex('geom')}.x",
    f"st_y({_GEOM_PARAM})": f"{G.first_vertex('geom')}.y",
    f"st_npoints({_GEOM_PARAM})": G.vertex_count("geom"),
    f"st_length({_GEOM_PARAM})": G.length("geom"),
    f"st_lengthsphere({_GEOM_PARAM})": G.spherical_length("geom"),
    f"st_area({_GEOM_PARAM})": G.area("geom"),
    f"st_contains({_GEOM_PARAM}, point {G.GEOMETRY_TYPE})": _CONTAINS_EXPR,
    "h3_pointash3(point string, resolution int)": "h3_longlatash3({}, {}, resolution)".format(
        *point_ordinates("point")
    ),
    "h3_toparent(cell bigint, resolution int)": cells.cell_parent("cell", "resolution"),
    "h3_resolution(cell bigint)": cells.cell_resolution("cell"),
    "h3_h3tostring(cell bigint)": cells.cell_label("cell"),
}


def register_functions(spark: SparkSession) -> None:
    """Register the ``st_`` and ``h3_`` functions in this session, overriding Spark built-ins with the same names."""
    arrow_udfs = {
        "st_geomfromwkt": make_wkt_reader(),
        "st_geomfromtext": make_wkt_reader(),
        "st_geomfromwkb": make_wkb_reader(),
        "st_asbinary": make_wkb_writer(),
        "st_astext": F.arrow_udf(wkt.write, "string"),
        "st_transform": F.arrow_udf(_transform_geometry, G.GEOMETRY_TYPE),
        "st_setsrid": F.arrow_udf(_set_srid, G.GEOMETRY_TYPE),
        "st_srid": F.arrow_udf(_get_srid, "int"),
        "h3_longlatash3": F.arrow_udf(_lon_lat_to_h3, "bigint"),
        "h3_boundary": F.arrow_udf(outlines_of_cells, G.GEOMETRY_TYPE),
        "h3_tessellateaswkb": F.arrow_udf(
            _tessellate_wkt,
            "array<struct<cellid: bigint, core: boolean, chip: binary>>",
        ),
    }
    for name, udf in arrow_udfs.items():
        spark.udf.register(name, udf)
    for signature, body in _SQL_UDFS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")


def _set_srid(geom: pa.Array, srid: pa.Array) -> pa.Array:
    """Set the SRID without reprojecting. Not a SQL UDF, because Spark lets only Python UDFs override a built-in."""
    fields = [geom.field("kind"), srid.cast(pa.int32()), geom.field("parts")]
    return pa.StructArray.from_arrays(
        fields, ["kind", "srid", "parts"], mask=geom.is_null()
    )


def _transform_geometry(geom: pa.Array, target: pa.Array) -> pa.Array:
    (geom_types, source, parts), target = geom.flatten(), target.cast(pa.int32())
    flat = FlatParts.from_arrow(parts)
    is_null = pc.or_(geom.is_null(), target.is_null())
    srid_pairs = np.column_stack(
        [srids.fill_null(0).to_numpy() for srids in (source, target)]
    )
    for pair in np.unique(srid_pairs[~is_null.to_numpy(zero_copy_only=False)], axis=0):
        vertex_mask = np.repeat(
            (srid_pairs == pair).all(axis=1), np.diff(flat.vertex_offsets())
        )
        flat.xy[vertex_mask] = convert_array(flat.xy[vertex_mask], *pair.tolist())
    return pa.StructArray.from_arrays(
        [geom_types, target, flat.to_arrow()], ["kind", "srid", "parts"], mask=is_null
    )


def _get_srid(geom: pa.Array) -> pa.Array:
    return pc.struct_field(geom, "srid")


def _get_constant_resolution(column: pa.Array) -> int:
    resolution, *others = column.unique().to_pylist()
    if others or resolution is None:
        raise ValueError("the resolution must be one constant")
    check_resolution(resolution)
    return resolution


def _lon_lat_to_h3(lon: pa.Array, lat: pa.Array, resolution: pa.Array) -> pa.Array:
    return lonlat_to_cells(
        lon.cast(pa.float64()),
        lat.cast(pa.float64()),
        _get_constant_resolution(resolution),
    )


def _tessellate_wkt(texts: pa.Array, resolutions: pa.Array) -> pa.Array:
    resolution = _get_constant_resolution(resolutions)
    geom_types, _, parts = wkt.read(texts, G.LINES + G.POLYGONS, LON_LAT)[0].flatten()
    flat = FlatParts.from_arrow(parts)
    polar_rows = flat.row_of(
        np.flatnonzero(np.abs(flat.xy[:, 1]) > polar_latitude(resolution))
    )
    line_rows, polygon_rows = (
        np.setdiff1d(
            pc.indices_nonzero(pc.is_in(geom_types, pa.array(group))), polar_rows
        )
        for group in (G.LINES, G.POLYGONS)
    )
    chips = []
    for rows, cell_ids, is_core, wkb, *_ in line_chips(
        resolution, parts.take(line_rows)
    ):
        chips += zip(line_rows[rows], cell_ids, is_core, wkb.to_pylist())
    for source_rows, block_parts, boxes in polygon_blocks(
        resolution, parts.take(polygon_rows)
    ):
        for rows, *columns in polygon_chips(resolution, block_parts, pa.array(boxes)):
            chips += zip(polygon_rows[np.take(source_rows, rows)], *columns)
    chips.sort()
    offsets = counts_to_offsets(
        np.bincount([int(chip[0]) for chip in chips], minlength=len(texts))
    )
    return pa.ListArray.from_arrays(
        offsets,
        pa.array([chip[1:4] for chip in chips], _CHIP_TYPE),
        mask=geom_types.is_null(),
    )
