"""Tests for the views, tables and reports that jobs create as side outputs."""

import pytest

from landlattice.functions.geometry import vertex_count
from landlattice.operators.geometry import points_from_lonlat
from landlattice.operators.layers import to_geojson_features, overlay_layers
from landlattice.plans import imagery, maps, quality, roads, scenes
from landlattice.sources.geojson import write_layers
from tests import brute
from tests.compare import assert_same_rows, collect_rows
from tests.samples import line_text, write_datasets, write_files


def assert_points_in_polygons(rows):
    assert rows
    for wkt, positions in rows:
        xy = brute.get_coordinates([{"at": position} for position in positions])
        assert len(
            brute.find_points_in_polygon(xy, sum(brute.parse_wkt(wkt)[2], []))
        ) == len(xy)


def test_locality_view_includes_polygons(spark, data_dir):
    pairs_df = roads.infra_in_named_localities(
        spark, data_dir, "%ODD", view="odd_pairs"
    )
    assert_same_rows(spark.table("odd_pairs").select(*pairs_df.columns), pairs_df)
    grouped_df = spark.sql(
        "SELECT geom_polygon, collect_list(array(lon, lat)) FROM odd_pairs GROUP BY 1"
    )
    assert_points_in_polygons(collect_rows(grouped_df))


def test_circle_view_includes_points_and_polygons(spark, data_dir):
    maps.place_radius_circles(spark, data_dir, segments=12)
    circles_df = spark.table("place_circles").selectExpr(
        "point.kind AS centre", "circle.kind", vertex_count("circle")
    )
    assert collect_rows(circles_df.distinct()) == [("POINT", "POLYGON", 13)]


def test_composite_view_stacks_bands_in_rgb_order(spark, data_dir):
    pixels_df = imagery.true_colour_composite(spark, data_dir, view="stacked")
    assert_same_rows(
        spark.table("stacked"),
        pixels_df.selectExpr(*imagery.PIXEL_KEY, "array(red, green, blue)"),
    )


def test_pixel_table_is_created_once_and_errors_are_reported(spark, data_dir, tables):
    pixels_df = scenes.place_to_pixel_table(spark, data_dir, namespace=tables.name)
    with pytest.raises(FileExistsError):
        scenes.place_to_pixel_table(spark, data_dir, namespace=tables.name)
    assert pixels_df.where("scene_id = 'odd/one'").count() == 32 * 32 + 5 * 31 + 1
    assert all("/scene_id=" in path for path in pixels_df.inputFiles())
    assert (None, "unknown_place") in collect_rows(
        tables.scan_table("imagery_problems")
    )


def test_scene_catalog_stores_assets_and_rejection_reasons(spark, data_dir, tables):
    scenes.load_scene_catalog(spark, data_dir, tables.name)
    scene = tables.scan_table("scenes").where("scene_id = 'odd/one'").first()
    assert scene.assets["B04"].href == "odd/one/B04"
    assert brute.bounds(brute.parse_wkt(scene.footprint)[2][0]) == (143, -37, 144, -36)
    rejection_reasons = dict(
        collect_rows(
            tables.scan_table("rejected_scene_items").select("item_json", "problem")
        )
    )
    assert (
        rejection_reasons["[]"] == "not a JSON object"
        and "no RFC 3339 datetime" in rejection_reasons.values()
    )


def test_trimmed_layers_preserve_rows_and_populated_columns(spark, data_dir, tables):
    quality.drop_empty_columns(spark, data_dir, tables.name)
    for layer in quality.RAW_LAYERS:
        rows, trimmed_df = brute.table(data_dir, layer), tables.scan_table(
            f"trimmed_{layer}"
        )
        assert trimmed_df.columns == [
            name for name in rows[0] if any(row[name] is not None for row in rows)
        ]
        assert_same_rows(trimmed_df, [map(row.get, trimmed_df.columns) for row in rows])


def test_reprojection_rejects_unknown_srid(spark, data_dir):
    with pytest.raises(ValueError, match="EPSG:1234"):
        roads.reproject_road_vertices(spark, data_dir, source_srid=1234)


def test_failed_write_preserves_existing_map(spark, tmp_path):
    def write_map(num_points: int, condition: str = "true"):
        df = spark.range(num_points).where(
            f"assert_true({condition}, 'made-up failure') IS NULL"
        )
        points_df = points_from_lonlat(
            df.selectExpr("id AS source_id", "'x' AS tooltip"), "source_id", "0"
        )
        return write_layers(
            overlay_layers(
                {"points": to_geojson_features(points_df, maps.POINT_STYLE)}
            ),
            f"{tmp_path}/map",
        )

    write_files(tmp_path, {"map/notes.txt": b"left by someone else"})
    write_map(3)
    with pytest.raises(Exception, match="made-up failure"):
        write_map(9, "id < 7")
    assert spark.read.text(f"{tmp_path}/map").count() == 3 and write_map(5).count() == 5
    (backup_dir,) = (path for path in tmp_path.iterdir() if path.name != "map")
    assert [path.name for path in backup_dir.iterdir()] == ["notes.txt"]


def test_sql_and_map_jobs_report_polar_roads_as_rejects(spark, tables, tmp_path):
    lines = [
        line_text([(2_500_000, northing), (2_500_100, northing)])
        for northing in (2_500_000, -5_960_000)
    ]
    input_dir = write_datasets(
        tmp_path,
        roads=[
            {"ufi": ufi, "ezi_rdname": "A", "geometry": wkt}
            for ufi, wkt in enumerate(lines)
        ],
    )
    assert not roads.road_density_in_sql(
        spark.newSession(), input_dir, tables.name
    ).isEmpty()
    maps.named_road_map(spark, input_dir, "A", f"{input_dir}/maps")
    for rejects_df in (
        tables.scan_table("road_chips_rejects"),
        spark.read.parquet(f"{input_dir}/maps/named_road_map_rejects"),
    ):
        assert [(row[0], row.problem) for row in rejects_df.collect()] == [
            (1, "too close to a pole")
        ]
