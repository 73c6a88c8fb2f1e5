"""Import landed KML files of CCG boundaries, retaining the shapes of every edition."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, expr

from rxspark.operators.newest import get_latest_records
from rxspark.plans.ingest.dimension_files import PROVENANCE_SCHEMA
from rxspark.plans.ingest.ledger import adopt_log
from rxspark.plans.ingest.manifest import ImportRun
from rxspark.runtime import checkpoint
from rxspark.sources import kml
from rxspark.sources.importers import IMPORTERS
from rxspark.sources.landing import get_source_tree
from rxspark.sources.storage import ParquetTable, Warehouse

BOUNDARY_SOURCE = "ccg_boundaries"

_RINGS_SCHEMA = "ccg string, polygon_no int, ring_no int, points array<struct<lon: double, lat: double>>"

# The shoelace formula, computed relative to the first point to avoid precision loss with large coordinates.
_RING_AREA_SQL = """abs(aggregate(
    transform(points, (point, at) -> (point.lon - points[0].lon) * (get(points, at + 1).lat - points[0].lat)
                                   - (point.lat - points[0].lat) * (get(points, at + 1).lon - points[0].lon)),
    0D, (total, cross) -> total + coalesce(cross, 0))) / 2"""


def boundary_table(warehouse: Warehouse) -> ParquetTable:
    """Return the table of rings from all imported files. Ring 0 is a polygon's exterior, and the others are holes."""
    return warehouse.table(
        "boundary_editions", f"{_RINGS_SCHEMA}, {PROVENANCE_SCHEMA}", ["folder"]
    )


def get_current_rings(rings: DataFrame) -> DataFrame:
    """Return each CCG's rings from its latest file by path, in the format `match_practices_to_boundaries` expects."""
    return rings.join(_get_latest_ccg_files(rings), ["ccg", "path"], "left_semi")


def summarize_shapes(rings: DataFrame) -> DataFrame:
    """Return polygon, hole and point counts, planar `area` and an `in_use` flag for each CCG in each file."""
    shape_stats = rings.groupBy("path", "ccg", "run").agg(
        count_distinct("polygon_no").alias("polygons"),
        expr("count_if(ring_no > 0) AS holes"),
        expr("sum(size(points)) AS points"),
        expr(f"sum(if(ring_no = 0, 1, -1) * {_RING_AREA_SQL}) AS area"),
    )
    latest_files = _get_latest_ccg_files(rings).withColumnRenamed("path", "latest")
    return shape_stats.join(latest_files, "ccg").selectExpr(
        *shape_stats.columns, "path = latest AS in_use"
    )


def store_boundaries(run: ImportRun) -> DataFrame:
    """Overwrite the pending folder partitions of the boundary table. A file's `row_count` is its number of CCGs."""
    source_tree = get_source_tree(
        run.spark, run.landing, IMPORTERS[BOUNDARY_SOURCE].source_id
    )
    documents, rings = kml.read_kml_files(source_tree, run.is_pending(BOUNDARY_SOURCE))
    rings = checkpoint(rings.withColumnRenamed("name", "ccg"))
    parsed_rings = run.with_origin(
        rings.withColumn("points", kml.points("coordinates"))
    )
    boundary_table(run.warehouse).replace_partitions(
        parsed_rings, run.folders[BOUNDARY_SOURCE]
    )
    ccg_counts = rings.groupBy("path").agg(count_distinct("ccg").alias("ccgs"))
    return documents.join(ccg_counts, "path", "left").selectExpr(
        "path",
        "coalesce(ccgs, 0) AS row_count",
        "0L AS bad_lines",
        "if(well_formed, NULL, 'malformed') AS problem",
    )


def _get_latest_ccg_files(rings: DataFrame) -> DataFrame:
    return get_latest_records(rings.select("ccg", "path"), ["ccg"], ["path"])


def boundary_files_import(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    log_dir: str | None = None,
    before: date | None = None,
) -> DataFrame:
    """Import the pending KML files under `<data_dir>/landing`, and summarise all stored shapes.

    A CCG missing from newer files keeps its older shape in use. The import log is stored in `log_dir`, which
    defaults to the warehouse, and `before` defers folders from that month onwards to a later run. A file with
    malformed XML produces no shapes, is not logged, and is listed in the `refused_files` report.
    """
    warehouse = Warehouse(spark, output_dir)
    import_log = adopt_log(data_dir, Warehouse(spark, log_dir or warehouse.root))
    run = ImportRun(
        f"{data_dir}/landing", warehouse, import_log, [BOUNDARY_SOURCE], before
    )
    run.execute({BOUNDARY_SOURCE: lambda: store_boundaries(run)})
    return summarize_shapes(boundary_table(warehouse).read())
