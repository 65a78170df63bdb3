"""Spatial join and network analysis jobs for roads and road infrastructure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landlattice.execution import (
    run_concurrently,
    with_columns,
    broadcast_if_small,
    materialize,
    aggregate_by,
)
from landlattice.functions import geometry as G
from landlattice.functions.planar import grid_index
from landlattice.functions.projection import (
    LON_LAT,
    STATE_GRID,
    WEB_MERCATOR,
    convert_xy,
)
from landlattice.functions.sql import double
from landlattice.functions.wkt import to_wkt
from landlattice.operators.features import filter_equals, union_tables
from landlattice.operators.geometry import explode_vertices
from landlattice.operators.graph import connected_components, distances_to_sources
from landlattice.operators.grid import CELL_SIZE_METRES
from landlattice.operators.hexgrid import index_points
from landlattice.operators.joins import (
    join_contains,
    join_points_along_lines,
    join_points_on_rings,
    left_join_points_in_polygons,
)
from landlattice.operators.nearest import SearchConfig, join_nearest_line
from landlattice.operators.overlay import stretches_inside
from landlattice.operators.proximity import join_points_near_lines
from landlattice.operators.zonal import rasterize
from landlattice.plans.indexing import (
    SOURCE_COLUMNS,
    build_missing_indexes,
    build_named_locality_chips,
    find_polar_rejects,
    reject_table_name,
    store_road_chips,
)
from landlattice.plans.inputs import (
    DEFAULT_LOCALITY_PATTERN,
    DEFAULT_ROAD_NAME,
    FINE_RESOLUTION,
    MIN_FLOODED_LENGTH_M,
    XY,
    build_distinct_flood_index,
    build_grid_index,
    read_infra_points,
    read_matching_localities,
    read_valid_points,
    read_valid_geometries,
    with_coordinates,
)
from landlattice.plans.stored import stored_infra_in_localities
from landlattice.sources.datasets import read_dataset
from landlattice.sources.tables import DEFAULT_NAMESPACE, Namespace, register_view
from landlattice.sql_functions import register_functions

_IS_LINK = "from_ufi IS NOT NULL AND to_ufi IS NOT NULL"
_IS_HIGHWAY = "ftype_code <=> 'highway'"

ROAD_CHIPS_STATEMENT = f"""
    SELECT ufi, ezi_rdname, ftype_code, inline(chips)
    FROM (
        SELECT *, h3_tessellateaswkb(
            st_aswkt(st_reproject(st_geomfromwkt(geometry), {STATE_GRID}, {LON_LAT})), {FINE_RESOLUTION}) AS chips
        FROM IDENTIFIER(:roads) WHERE geometry ILIKE '%LINESTRING%')"""

ROAD_DENSITY_STATEMENT = """
    SELECT cellid, h3_h3tostring(cellid) AS label, ftype_code, roads, length_m
    FROM (
        SELECT cellid, ftype_code, count(*) AS roads, sum(metres) AS length_m
        FROM (SELECT *, st_lengthsphere(st_geomfromwkb(chip)) AS metres FROM IDENTIFIER(:chips))
        GROUP BY cellid, ftype_code)
    WHERE length_m >= 1"""


def infra_in_named_localities(
    spark: SparkSession,
    data_dir: str,
    pattern: str = DEFAULT_LOCALITY_PATTERN,
    view: str = "infra_in_named_localities",
) -> DataFrame:
    """Return the infrastructure points strictly inside each locality whose name matches a LIKE pattern.

    Also registers the pairs as ``view``, with the locality's lon/lat WKT in ``geom_polygon``.
    """
    localities = read_matching_localities(spark, data_dir, pattern)
    pairs = join_contains(read_infra_points(spark, data_dir), localities)
    register_view(
        pairs.join(
            localities.selectExpr("locality_ufi", f"{to_wkt('geom')} AS geom_polygon"),
            "locality_ufi",
        ),
        view,
    )
    return pairs


def infra_in_locality_chips(
    spark: SparkSession,
    data_dir: str,
    pattern: str = DEFAULT_LOCALITY_PATTERN,
    namespace: str | None = None,
) -> DataFrame:
    """Compute ``infra_in_named_localities`` from stored H3 indexes, adding each pair's cell and ``core`` flag.

    Existing ``silver_road_infra`` and ``silver_locality`` tables are reused without a refresh. If they are missing,
    as in the new namespace created by default, the points and only the matching localities are indexed first.
    """
    tables = Namespace.named_or_new(spark, namespace)

    def get_or_build_locality_table() -> str:
        if tables.has_table("silver_locality"):
            return "silver_locality"
        build_named_locality_chips(
            spark, data_dir, pattern, "named_locality_chips", tables.name
        )
        return "named_locality_chips"

    table, _ = run_concurrently(
        spark,
        get_or_build_locality_table,
        lambda: build_missing_indexes(tables, data_dir, "silver_road_infra"),
    )
    return stored_infra_in_localities(tables, pattern, table).drop(
        "feature", *SOURCE_COLUMNS
    )


def infra_along_named_road(
    spark: SparkSession,
    data_dir: str,
    road_name: str = DEFAULT_ROAD_NAME,
    table: str = "elgar_road_linestring",
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Write the named road's chips and join its segments to infrastructure points on H3 cell.

    For a distance-based join, see ``infra_within_road_buffer``.
    """
    road = filter_equals(
        read_valid_geometries(spark, data_dir, "roads"), "ezi_rdname", road_name
    )
    chips = store_road_chips(Namespace(spark, namespace), table, road)
    chips = chips.selectExpr(
        "ufi AS road_ufi", "ftype_code AS road_ftype_code", "left_loc", "cellid"
    )
    pairs = join_points_along_lines(
        index_points(read_infra_points(spark, data_dir), FINE_RESOLUTION), chips
    )
    point_exprs = ("ufi AS infra_ufi", "ftype_code AS infra_ftype_code", "lon", "lat")
    return pairs.selectExpr(
        "road_ufi", "road_ftype_code", "left_loc", *point_exprs, "cellid"
    )


def infra_containing_locality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join infrastructure points to localities, with a ``relation`` of 'inside', 'border' or 'none'."""
    localities = read_valid_geometries(
        spark, data_dir, "localities", STATE_GRID
    ).selectExpr("ufi AS locality_ufi", "locality", "geom")
    points = read_valid_points(spark, data_dir, "road_infra", STATE_GRID).select(
        "ufi", "ftype_code", *XY
    )
    containment_pairs = with_columns(
        left_join_points_in_polygons(
            points, build_grid_index(localities, STATE_GRID), XY
        ),
        relation="IF(locality_ufi IS NULL, 'none', 'inside')",
    )
    boundary_pairs = with_columns(
        join_points_on_rings(points, localities, CELL_SIZE_METRES, XY),
        relation="'border'",
    )
    pairs = with_columns(
        union_tables([containment_pairs, boundary_pairs]).drop(*XY).distinct(),
        found="count(locality_ufi) OVER (PARTITION BY ufi)",
    )
    return pairs.where("relation != 'none' OR found = 0").drop("found")


def infra_within_road_buffer(
    spark: SparkSession, data_dir: str, metres: float = 25.0
) -> DataFrame:
    """Join each road to the infrastructure points within ``metres`` of its geometry."""
    roads = read_valid_geometries(spark, data_dir, "roads", STATE_GRID).selectExpr(
        "ufi AS road_ufi", "ezi_rdname", "geom"
    )
    points = read_valid_points(spark, data_dir, "road_infra", STATE_GRID).selectExpr(
        "ufi AS infra_ufi", "ftype_code", *XY
    )
    return join_points_near_lines(points.distinct(), roads, metres)


def reproject_road_vertices(
    spark: SparkSession,
    data_dir: str,
    source_srid: int = STATE_GRID,
    target_srid: int = WEB_MERCATOR,
) -> DataFrame:
    """Return every road vertex in source coordinates, in lon/lat, and in ``target_srid`` as ``web_x`` and ``web_y``."""
    lon, lat = convert_xy("x", "y", source_srid, LON_LAT)
    web_x, web_y = convert_xy("lon", "lat", LON_LAT, target_srid)
    vertices = explode_vertices(
        read_valid_geometries(spark, data_dir, "roads", STATE_GRID).select(
            "ufi", "geom"
        )
    )
    return with_columns(
        with_columns(vertices, lon=lon, lat=lat), web_x=web_x, web_y=web_y
    )


def road_topology_check(
    spark: SparkSession, data_dir: str, tolerance_m: float = 1.0
) -> DataFrame:
    """Return road endpoints that do not coincide with their referenced infrastructure node, with the ``fault`` type."""
    roads = read_valid_geometries(spark, data_dir, "roads", STATE_GRID)
    endpoints = roads.selectExpr(
        "ufi",
        f"""inline(array(struct('from' AS road_end, from_ufi AS node_ufi, {G.first_vertex('geom')} AS vertex),
            struct('to' AS road_end, to_ufi AS node_ufi, {G.last_vertex('geom')} AS vertex)))""",
    )
    nodes = with_coordinates(read_dataset(spark, data_dir, "road_infra"), STATE_GRID)
    nodes = nodes.selectExpr("ufi AS known_ufi", *XY).distinct()

    # Null node IDs would all hash to one partition, so fall back to the road ID as the join key to avoid skew.
    joined_df = endpoints.join(
        broadcast_if_small(nodes), F.expr("coalesce(node_ufi, ufi) = known_ufi"), "left"
    )
    fault_expr = f"""CASE WHEN node_ufi IS NULL THEN 'null_id' WHEN known_ufi IS NULL THEN 'unknown_node'
        WHEN x IS NULL THEN 'bad_node' WHEN gap_m > {double(tolerance_m)} THEN 'displaced' END"""
    invalid_endpoints = with_columns(
        with_columns(joined_df, gap_m="hypot(vertex.x - x, vertex.y - y)"),
        fault=fault_expr,
    ).where("fault IS NOT NULL")
    return invalid_endpoints.selectExpr(
        "ufi",
        "road_end",
        "node_ufi",
        "fault",
        "IF(fault = 'displaced', gap_m, NULL) AS gap_m",
    )


def distance_to_major_roads(
    spark: SparkSession, data_dir: str, cell_metres: float = 100.0
) -> DataFrame:
    """Rasterize all localities and return the Euclidean distance from each cell centre to the nearest highway."""
    localities = read_valid_geometries(
        spark, data_dir, "localities", STATE_GRID
    ).select("ufi", "geom")
    cells = rasterize(localities, cell_metres).select("grid_x", "grid_y").distinct()
    highways = filter_equals(
        read_valid_geometries(spark, data_dir, "roads", STATE_GRID),
        "ftype_code",
        "highway",
    )
    centres = with_columns(
        cells, **{axis: f"(grid_{axis} + 0.5D) * {double(cell_metres)}" for axis in XY}
    )
    nearest_highways = join_nearest_line(
        centres, highways.select("ufi", "geom"), SearchConfig("ufi")
    )
    return nearest_highways.select("grid_x", "grid_y", "distance_m")


def road_density_in_sql(
    spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Compute road length in metres per H3 cell and road type, using two plain SQL statements.

    The first builds the ``road_chips`` table from the ``raw_roads`` view, and the second aggregates it. Roads too close
    to a pole to tessellate are written to ``road_chips_rejects``.
    """
    register_functions(spark)
    register_view(read_dataset(spark, data_dir, "roads"), "raw_roads")
    tables = Namespace(spark, namespace)
    rejects = find_polar_rejects(
        read_valid_geometries(spark, data_dir, "roads").select("ufi", "geom"),
        FINE_RESOLUTION,
    )
    run_concurrently(
        spark,
        lambda: tables.materialize_query(
            "road_chips", ROAD_CHIPS_STATEMENT, {"roads": "raw_roads"}
        ),
        lambda: tables.overwrite_table(reject_table_name("road_chips"), rejects),
    )
    return spark.sql(ROAD_DENSITY_STATEMENT, {"chips": tables.identifier("road_chips")})


def road_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each road node with its connected component and that component's node and road counts."""
    edges = (
        read_dataset(spark, data_dir, "roads")
        .where(_IS_LINK)
        .selectExpr("from_ufi AS a", "to_ufi AS b")
    )
    components = connected_components(edges)
    roads = (
        edges.selectExpr("a AS node")
        .join(components.for_join(), "node")
        .selectExpr("component", "true AS is_road")
    )
    members = union_tables(
        [roads, components.df.selectExpr("component", "false AS is_road")]
    )
    sizes = aggregate_by(
        members, ["component"], nodes="count_if(NOT is_road)", roads="count_if(is_road)"
    )
    return components.df.join(broadcast_if_small(sizes), "component").selectExpr(
        "node AS node_ufi", "component", "nodes", "roads"
    )


def road_distance_to_highway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest-path distance from each road node to a highway, or null if none is reachable."""
    start_vertex = G.first_vertex("geom")
    grid_level_exprs = (
        grid_index(f"{start_vertex}.{axis}", f"{1024 * 4**level}D")
        for level in range(5, -1, -1)
        for axis in XY
    )
    edges = (
        read_valid_geometries(spark, data_dir, "roads", STATE_GRID)
        .where(_IS_LINK)
        .selectExpr(
            "from_ufi AS a",
            "to_ufi AS b",
            f"{G.length('geom')} AS cost",
            f"{_IS_HIGHWAY} AS is_source",
            f"array({', '.join(grid_level_exprs)}) AS place",
        )
    )
    return distances_to_sources(edges).toDF("node_ufi", "distance_m")


def nodes_cut_off_by_floods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each road node's ``island`` and whether it can still reach an open highway when flooded roads close.

    Islands are the connected components of the open road network. A much smaller graph, with islands as
    nodes and closed roads as edges, determines which of them could reach a highway before the closures.
    """
    roads = read_valid_geometries(spark, data_dir, "roads", STATE_GRID).where(_IS_LINK)
    roads = roads.selectExpr(
        "ufi", "from_ufi AS a", "to_ufi AS b", f"{_IS_HIGHWAY} AS is_highway", "geom"
    )
    roads, flood_index = run_concurrently(
        spark,
        lambda: materialize(roads),
        lambda: build_distinct_flood_index(spark, data_dir, STATE_GRID),
    )
    key_columns = ["ufi", "a", "b"]
    flooded_intervals = stretches_inside(
        roads.select(*key_columns, "geom"), flood_index
    )
    flooded_lengths = aggregate_by(
        flooded_intervals, [*key_columns, "outline"], wet_m="sum(to_m - from_m)"
    )
    closed_roads = broadcast_if_small(
        flooded_lengths.where(f"wet_m > {double(MIN_FLOODED_LENGTH_M)}")
        .select(*key_columns)
        .distinct()
    )

    # Replace each closed road with two self-loops so its endpoints remain in the graph.
    flagged_roads = roads.join(
        closed_roads.selectExpr("ufi", "true AS is_closed"), "ufi", "left"
    )
    edges_expr = "inline(IF(is_closed, array(struct(a, a AS b), struct(b AS a, b)), array(struct(a, b))))"
    islands = connected_components(flagged_roads.selectExpr(edges_expr))

    def map_to_island(df: DataFrame, node_column: str) -> DataFrame:
        return with_columns(
            df.join(islands.for_join().toDF(node_column, "island"), node_column),
            **{node_column: "island"},
        ).drop("island")

    highways = map_to_island(flagged_roads.where("is_highway"), "a").selectExpr(
        "a AS island", "is_closed IS NULL AS is_open"
    )
    statuses = _classify_islands(
        map_to_island(map_to_island(closed_roads, "a"), "b").select("a", "b"), highways
    )
    nodes = islands.df.toDF("node_ufi", "island").join(
        broadcast_if_small(statuses), "island", "left"
    )
    return nodes.selectExpr(
        "node_ufi", "coalesce(status, 'never_connected') AS status", "island"
    )


def _classify_islands(closed_edges: DataFrame, highways: DataFrame) -> DataFrame:
    """Label islands as 'connected' to an open highway or 'cut_off' by closures, omitting those never connected."""
    highway_islands = materialize(
        aggregate_by(highways, ["island"], is_open="max(is_open)")
    )
    pre_flood_components = connected_components(
        union_tables(
            [closed_edges, highway_islands.selectExpr("island AS a", "island AS b")]
        ).distinct()
    )
    island_regions = pre_flood_components.df.toDF("island", "region").join(
        highway_islands.hint("merge"), "island", "left"
    )
    highway_regions = (
        island_regions.where("is_open IS NOT NULL").select("region").distinct()
    )
    reachable_islands = island_regions.join(
        broadcast_if_small(highway_regions), "region", "left_semi"
    )
    return reachable_islands.selectExpr(
        "island", "IF(is_open, 'connected', 'cut_off') AS status"
    )
