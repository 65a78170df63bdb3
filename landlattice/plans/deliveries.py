"""Jobs that ingest zipped data deliveries into bronze tables, then index and spatially join them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from landlattice.execution import (
    run_concurrently,
    with_columns,
    broadcast_if_small,
    materialize,
    aggregate_by,
)
from landlattice.functions import geometry as G
from landlattice.functions.projection import LON_LAT, STATE_GRID
from landlattice.functions.sql import text
from landlattice.functions.wkt import point_wkt, to_wkt
from landlattice.operators.features import union_tables, union_tables_with_source
from landlattice.operators.geometry import geometry_from_wkt, geometry_to_wkt, reproject
from landlattice.operators.joins import join_points_in_polygons, join_shapes_in_boxes
from landlattice.operators.places import place_boxes
from landlattice.plans.indexing import (
    index_all_layers,
    index_layer,
    read_stored_polygons,
)
from landlattice.plans.inputs import XY, build_grid_index
from landlattice.plans.stored import join_stored_indexes
from landlattice.sources.archives import ingest_archives
from landlattice.sources.datasets import read_dataset
from landlattice.sources.files import (
    list_files,
    unescape_name_expr,
    qualify_path,
    save_as_files,
)
from landlattice.sources.folders import Folder, ScratchFolder
from landlattice.sources.geodatabase import ingest_geodatabases, read_feature_classes
from landlattice.sources.layers import (
    LoadResult,
    Reader,
    ingest_geojson_points,
    ingest_layers,
    read_geojson_points,
)
from landlattice.sources.shapefile import Shapefiles
from landlattice.sources.shapefile_format import (
    register_shapefile_format,
    store_headers,
)
from landlattice.sources.tables import DEFAULT_NAMESPACE, Namespace

# Maps each delivery layer to its bronze table and the attributes to drop because they are never populated.
BRONZE_TABLES = {
    "road_infra": ("bronze_road_infra", ("CONS_MAT", "URBAN")),
    "roads": ("bronze_road", ("RD_SUF6", "RD_SUF7", "RDNAMEUSE7", "CONS_MAT")),
    "localities": ("bronze_locality", ()),
    "flood_extents": ("bronze_flooding", ()),
    "addresses": ("bronze_address", ()),
}
_LABEL_COLUMNS = {
    "road_infra": "FTYPE_CODE",
    "roads": "EZI_RDNAME",
    "localities": "LOCALITY",
    "flood_extents": "INCIDENT_N",
}
_ADDRESS_MEMBER = "layers/addresses.geojsonl"
_ADDRESS_SCHEMA = "ufi bigint, pfi bigint, property_pfi bigint, ezi_address string, locality_name string, postcode string"
_LINE_SPLIT_BYTES = 16 << 20
_NON_ATTRIBUTE_COLUMNS = ("archive_path", "record_no", "line_no", "geometry")


class DeliveryArchives:
    """A folder of zip archives, extracted into the namespace's ``unpacked`` folder on construction."""

    def __init__(self, tables: Namespace, archive_dir: str):
        self.tables = tables
        self.unpacked = ingest_archives(
            list_files(tables.spark, archive_dir), tables.folder("unpacked")
        )
        self._problems = [
            self.unpacked.unreadable.selectExpr(
                "*", "int(NULL) AS line_no", "string(NULL) AS text"
            )
        ]

    @classmethod
    def from_table(
        cls, spark: SparkSession, data_dir: str, namespace: str
    ) -> DeliveryArchives:
        with _archive_folder(spark, data_dir) as folder:
            return cls(Namespace(spark, namespace), folder)

    @cached_property
    def shapefiles(self) -> Shapefiles:
        layer_files = Shapefiles(
            self.unpacked.members.where("member RLIKE '^layers/[^/]+$'"),
            keep=("archive_path",),
        )
        self._problems.append(
            layer_files.incomplete.selectExpr(
                "*", "int(NULL) AS line_no", "string(NULL) AS text"
            )
        )
        return layer_files

    def addresses(self, reader: Reader | None = None) -> DataFrame:
        """Read address records with ``x`` and ``y`` columns, parsing in the JVM unless ``reader`` is provided."""
        files = self.unpacked.members.where(f"member = {text(_ADDRESS_MEMBER)}")
        file_columns = ("archive_path", "name")
        if reader:
            result = ingest_layers(
                files,
                reader,
                f"{_ADDRESS_SCHEMA}, x double, y double",
                file_columns,
                _LINE_SPLIT_BYTES,
            )
        else:
            result = ingest_geojson_points(
                files, _ADDRESS_SCHEMA, file_columns, _LINE_SPLIT_BYTES
            )
        self._problems.append(result.rejects.drop("archive_path"))
        return result.records.drop("name")

    def features(self, layer: str) -> DataFrame:
        """Read a shapefile layer reprojected to the state grid, which is also the CRS assumed without a .prj file."""
        records = self.shapefiles.read(layer, STATE_GRID)
        return (
            reproject(records, STATE_GRID)
            if self.shapefiles.srids - {STATE_GRID}
            else records
        )

    def raw_layer(self, layer: str) -> DataFrame:
        """Return a layer's records with lineage columns, attributes and a WKT ``geometry`` column."""
        if layer == "addresses":
            return with_columns(self.addresses(), geometry=point_wkt(*XY)).drop(*XY)
        return geometry_to_wkt(self.features(layer), "geometry").drop(
            "geom", *BRONZE_TABLES[layer][1]
        )

    def store(
        self, *layers: str, registers: LoadResult | None = None
    ) -> dict[str, DataFrame]:
        """Overwrite the bronze tables for ``layers``, and ``delivery_problems`` with the read errors collected so far.

        Records from the address ``registers`` are unioned with the delivered addresses, and their rejects are
        written to ``register_problems``.
        """
        bronze_dfs = {
            BRONZE_TABLES[layer][0]: self.raw_layer(layer) for layer in layers
        }
        error_dfs = {"delivery_problems": union_tables(self._problems)}
        if registers:
            bronze_dfs["bronze_address"] = bronze_dfs["bronze_address"].unionByName(
                registers.records, allowMissingColumns=True
            )
            error_dfs["register_problems"] = registers.rejects
        stored_dfs = self.tables.overwrite_tables(bronze_dfs | error_dfs)
        return {table_name: stored_dfs[table_name] for table_name in bronze_dfs}


@contextmanager
def _archive_folder(
    spark: SparkSession, data_dir: str, dataset: str = "layer_archives"
) -> Iterator[str]:
    """Stage a dataset's archives in a temporary folder and yield its path."""
    with ScratchFolder(spark, "archives") as staging_dir:
        yield save_as_files(
            read_dataset(spark, data_dir, dataset),
            "archive_path",
            "content",
            staging_dir.path,
        )


def load_bronze_tables(
    spark: SparkSession, archive_dir: str, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Overwrite the five bronze tables from a folder of deliveries, then read back and summarise each table."""

    def summarise_table(df: DataFrame) -> DataFrame:
        attributes = sorted(
            name.lower() for name in df.columns if name not in _NON_ATTRIBUTE_COLUMNS
        )
        vertex_count_expr = "IF(endswith(geometry, 'EMPTY'), 0, length(geometry) - length(replace(geometry, ',')) + 1)"
        return df.selectExpr(
            "count(1) AS row_count",
            "count_if(geometry IS NULL) AS null_geometries",
            f"coalesce(sum({vertex_count_expr}), 0) AS vertices",
            f"{text(','.join(attributes))} AS attributes",
        )

    bronze_dfs = DeliveryArchives(Namespace(spark, namespace), archive_dir).store(
        *BRONZE_TABLES
    )
    return union_tables_with_source(
        {name: summarise_table(df) for name, df in bronze_dfs.items()}, "table_name"
    )


def find_flooded_addresses(
    spark: SparkSession, archive_dir: str, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Ingest, index and join delivered addresses and flood extents into ``delivered_address_in_flood_zone``.

    Every step fully overwrites its output, so an interrupted job is safe to rerun.
    """
    tables = Namespace(spark, namespace)
    bronze_dfs = DeliveryArchives(tables, archive_dir).store(
        "addresses", "flood_extents"
    )
    addresses, _ = run_concurrently(
        spark,
        lambda: index_layer(tables, "addresses", bronze_dfs["bronze_address"]),
        lambda: index_layer(tables, "flood_extents", bronze_dfs["bronze_flooding"]),
    )

    flood_polygons = geometry_from_wkt(
        read_stored_polygons(tables, "silver_flooding"),
        "geom_4326",
        LON_LAT,
        G.POLYGONS,
    )
    observed_on_expr = "try_cast(flood_obs_ AS DATE) AS observed_on"
    flooded_addresses = join_points_in_polygons(
        addresses.selectExpr(
            "archive_path AS address_archive",
            "record_no AS line_no",
            "ufi",
            "ezi_address",
            "lon",
            "lat",
        ),
        build_grid_index(
            flood_polygons.selectExpr(
                "archive_path AS flood_archive", "record_no", observed_on_expr, "geom"
            )
        ),
    )
    return tables.overwrite_table("delivered_address_in_flood_zone", flooded_addresses)


def run_vector_pipeline(
    spark: SparkSession,
    archive_dir: str,
    register_dir: str,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Run the vector pipeline end to end, from zipped deliveries and address registers to ``delivery_answers``.

    Overwrites and indexes the five bronze tables, then spatially joins localities and roads to infrastructure and
    floods to addresses. Each match includes its feature's full geometry. Rows are not deduplicated, and read errors are
    recorded in ``delivery_problems`` and ``register_problems``. Downstream jobs can query the indexes through
    ``join_stored_indexes``, ``answer_from_stored_indexes`` or SQL on the view from ``create_outlined_chips_view``.
    """
    tables = Namespace(spark, namespace)
    with ScratchFolder(spark, "registers") as staging_dir:
        deliveries, registers = run_concurrently(
            spark,
            lambda: DeliveryArchives(tables, archive_dir),
            lambda: _read_zipped_registers(spark, register_dir, staging_dir.path),
        )
        bronze_dfs = deliveries.store(*BRONZE_TABLES, registers=registers)
    index_all_layers(tables, lambda layer: bronze_dfs[BRONZE_TABLES[layer][0]])
    return tables.overwrite_table("delivery_answers", join_stored_indexes(tables))


def extract_by_area(
    spark: SparkSession,
    archive_dir: str,
    areas: DataFrame,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Return one row per intersecting lon/lat bounding box and delivered feature, reading the shapefiles directly.

    Each row has the area's other columns, the record's lineage, its ``ufi``, a ``contained`` flag and its lon/lat WKT.
    Files whose declared bounds intersect no box are skipped. Read errors are recorded in ``delivery_problems``.
    """
    deliveries, areas = DeliveryArchives(
        Namespace(spark, namespace), archive_dir
    ), materialize(areas)
    candidate_files = deliveries.shapefiles.meeting(areas, STATE_GRID)

    def read_features(layer: str) -> DataFrame:
        records = candidate_files.read(layer, STATE_GRID)
        return records.selectExpr(
            "archive_path",
            "record_no",
            f"{_optional_attribute_expr(records, 'UFI', 'bigint')} AS ufi",
            "geom",
        )

    features = reproject(
        union_tables_with_source(
            {layer: read_features(layer) for layer in _LABEL_COLUMNS}
        ),
        LON_LAT,
    )
    matches, _ = run_concurrently(
        spark, lambda: join_shapes_in_boxes(features, areas), deliveries.store
    )
    feature_columns = (
        "archive_path",
        "layer",
        "record_no",
        "ufi",
        "contained",
        "geometry",
    )
    return geometry_to_wkt(matches, "geometry").select(
        *areas.drop(*G.BOX).columns, *feature_columns
    )


def load_address_register(
    spark: SparkSession,
    geodatabase: str,
    layers: str = "*",
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Overwrite ``bronze_address`` with the matching point layers of a file geodatabase and return the stored table."""
    addresses = with_columns(
        read_feature_classes(spark, geodatabase, layers), geometry=point_wkt(*XY)
    ).drop("object_id", *XY)
    return Namespace(spark, namespace).overwrite_table(
        "bronze_address", addresses.toDF(*map(str.lower, addresses.columns))
    )


def load_zipped_registers(
    spark: SparkSession, archive_dir: str, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Overwrite ``bronze_address`` with the ADDRESS layers of zipped file geodatabases and return the stored table.

    Each record includes its ``archive_path`` and ``object_id``. Archives that cannot be extracted or lack a complete
    ADDRESS layer are recorded in ``register_problems``.
    """
    with ScratchFolder(spark, "registers") as staging_dir:
        records, rejects = _read_zipped_registers(spark, archive_dir, staging_dir.path)
        output_dfs = {"bronze_address": records, "register_problems": rejects}
        return Namespace(spark, namespace).overwrite_tables(output_dfs)[
            "bronze_address"
        ]


def _read_zipped_registers(
    spark: SparkSession, archive_dir: str, folder: str
) -> LoadResult:
    members, unreadable = ingest_archives(list_files(spark, archive_dir), folder)
    members_with_folder = with_columns(
        members, folder=r"nullif(regexp_extract(path, r'^(.*[.]gdb)/[^/]+$'), '')"
    )
    gdb_folders = aggregate_by(
        members_with_folder, ["archive_path"], folders="collect_set(folder)"
    ).selectExpr("archive_path", "explode_outer(folders) AS folder")
    records, rejects = ingest_geodatabases(
        gdb_folders.where("folder IS NOT NULL"), "ADDRESS", _ADDRESS_SCHEMA
    )
    archives_without_gdb = gdb_folders.where("folder IS NULL").selectExpr(
        "archive_path", "'no geodatabase' AS problem"
    )
    errors = union_tables(
        [unreadable.toDF(*rejects.columns), rejects, archives_without_gdb]
    )
    return LoadResult(with_columns(records, geometry=point_wkt(*XY)).drop(*XY), errors)


def _optional_attribute_expr(features: DataFrame, name: str, sql_type: str) -> str:
    """Build a SQL expression that casts an attribute, or yields NULL if the delivery's header does not declare it."""
    return f"try_cast({name if name in features.columns else 'NULL'} AS {sql_type})"


def unpack_archives(
    spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Extract the deliveries in ``layer_archives`` and list their members with size and SHA-256 checksum."""
    deliveries = DeliveryArchives.from_table(spark, data_dir, namespace)
    deliveries.store()
    return deliveries.unpacked.members.selectExpr(
        "archive_path", "member", "length AS size_bytes", "sha256"
    )


def read_shapefile_features(
    spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Read the non-deleted records of the four shapefile layers with their label, geometry counts, bounds and WKT."""
    deliveries = DeliveryArchives.from_table(spark, data_dir, namespace)

    def read_labelled_features(layer: str) -> DataFrame:
        features = deliveries.features(layer)
        return features.selectExpr(
            "archive_path",
            f"{text(layer)} AS layer",
            "record_no",
            f"{_optional_attribute_expr(features, 'UFI', 'bigint')} AS ufi",
            f"{_optional_attribute_expr(features, _LABEL_COLUMNS[layer], 'string')} AS label",
            f"{_optional_attribute_expr(features, 'FLOOD_OBS_', 'date')} AS observed_on",
            "geom",
        )

    features = union_tables(map(read_labelled_features, _LABEL_COLUMNS))
    deliveries.store()
    count_fns = {
        "pieces": G.piece_count,
        "holes": G.hole_count,
        "vertices": G.vertex_count,
    }
    return with_columns(
        features,
        **{
            name: f"coalesce({count_fn('geom')}, 0)"
            for name, count_fn in count_fns.items()
        },
        **G.bounds("geom", G.PLANE_BOX),
        geometry=to_wkt("geom"),
    ).drop("geom")


def scan_delivered_shapefiles(
    spark: SparkSession,
    data_dir: str,
    layer: str = "*",
    bbox: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Extract the deliveries and read the matching layers (all by default) with the "shapefile" data source.

    Each record has its bounds and WKT in its file's ``srid``. With a lon/lat ``bbox`` ("west,south,east,north"), only
    records whose bounds intersect it are returned, and files whose declared bounds fall outside it are skipped.
    """
    tables = Namespace.named_or_new(spark, namespace)
    deliveries = DeliveryArchives.from_table(spark, data_dir, tables.name)
    folder = Folder(spark, tables.folder("unpacked")).make().path
    relative_path_expr = f"substring(path, {len(qualify_path(spark, folder)) + 2})"
    headers = store_headers(
        with_columns(deliveries.unpacked.members, name=relative_path_expr), layer
    )
    register_shapefile_format(spark)

    def load(**options) -> DataFrame:
        return spark.read.load(folder, "shapefile", headers=headers, **options)

    deliveries.store()
    tables.overwrite_table("unreadable_shapefiles", load(problems=True))
    records = load(bbox=bbox) if bbox else load()
    archive_expr, layer_expr = (
        f"regexp_extract(file, '^(.+)/layers/([^/]+)$', {group})" for group in (1, 2)
    )
    enriched_records = with_columns(
        records,
        archive_path=unescape_name_expr(archive_expr),
        layer=layer_expr,
        geometry=to_wkt("geom"),
    )
    current_records = enriched_records.join(
        broadcast_if_small(
            deliveries.unpacked.members.select("archive_path").distinct()
        ),
        "archive_path",
    )
    ufi_expr = f"{_optional_attribute_expr(records, 'UFI', 'bigint')} AS ufi"
    return current_records.selectExpr(
        "archive_path",
        "layer",
        "record_no",
        ufi_expr,
        "geom.srid",
        *G.PLANE_BOX,
        "geometry",
    )


def read_address_layers(
    spark: SparkSession,
    data_dir: str,
    namespace: str = DEFAULT_NAMESPACE,
    reader: Reader = read_geojson_points,
) -> DataFrame:
    """Read all delivered addresses. Invalid lines are recorded in ``delivery_problems`` with file and line number."""
    deliveries = DeliveryArchives.from_table(spark, data_dir, namespace)
    addresses = deliveries.addresses(reader)
    deliveries.store()
    return addresses


def read_file_geodatabase(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Run ``load_zipped_registers`` on ``register_archives``, in a new namespace by default."""
    with _archive_folder(spark, data_dir, "register_archives") as folder:
        return load_zipped_registers(
            spark, folder, Namespace.named_or_new(spark, namespace).name
        )


def load_bronze_layers(
    spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Run ``load_bronze_tables`` on ``layer_archives``."""
    with _archive_folder(spark, data_dir) as folder:
        return load_bronze_tables(spark, folder, namespace)


def delivery_to_flood_exposure(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Run ``find_flooded_addresses`` on ``layer_archives``, in a new namespace by default."""
    with _archive_folder(spark, data_dir) as folder:
        return find_flooded_addresses(
            spark, folder, Namespace.named_or_new(spark, namespace).name
        )


def deliveries_to_answers(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Run ``run_vector_pipeline`` on ``layer_archives`` and ``register_archives``, in a new namespace by default."""
    with _archive_folder(spark, data_dir) as archive_dir, _archive_folder(
        spark, data_dir, "register_archives"
    ) as register_dir:
        return run_vector_pipeline(
            spark,
            archive_dir,
            register_dir,
            Namespace.named_or_new(spark, namespace).name,
        )


def extract_deliveries_by_area(
    spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Run ``extract_by_area`` on ``layer_archives`` using the gazetteer's bounding boxes."""
    with _archive_folder(spark, data_dir) as folder:
        return extract_by_area(
            spark,
            folder,
            place_boxes(read_dataset(spark, data_dir, "gazetteer")),
            namespace,
        )
