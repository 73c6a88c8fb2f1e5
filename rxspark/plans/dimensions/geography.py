"""Geocode practices and match them to CCG boundaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, isnull, when

from rxspark.functions import text
from rxspark.operators.newest import ARRIVAL_ORDER, get_latest_records
from rxspark.operators.polygons import points_in_polygons
from rxspark.plans.dimensions.practices import get_current_practices, import_practices
from rxspark.runtime import checkpoint, run_concurrently
from rxspark.sources import kml
from rxspark.sources.downloads import (
    FETCH_ORDER,
    content_if_successful,
    filter_by_kind,
    is_fetch_successful,
)
from rxspark.sources.storage import Warehouse
from rxspark.sources.tables import load


def get_latest_postcode_locations(postcodes_df: DataFrame) -> DataFrame:
    """Return the latest non-null `lon` and `lat` for each `postcode_key` across all editions."""
    locations_df = postcodes_df.select(
        text.postcode_key("postcode").alias("postcode_key"),
        "lon",
        "lat",
        *ARRIVAL_ORDER
    )
    valid_df = locations_df.filter(
        "postcode_key IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL"
    )
    return get_latest_records(valid_df, ["postcode_key"]).drop(*ARRIVAL_ORDER)


def locate(practices_df: DataFrame, postcodes_df: DataFrame) -> DataFrame:
    """Set `postcode_key`, `lon` and `lat` from each practice's `postcode`; unmatched postcodes get null coordinates."""
    keyed_df = practices_df.drop("lon", "lat").withColumn(
        "postcode_key", text.postcode_key("postcode")
    )
    return keyed_df.join(
        get_latest_postcode_locations(postcodes_df), "postcode_key", "left"
    )


def parse_boundary_documents(downloads_df: DataFrame) -> DataFrame:
    """Parse each boundary download once into `rings`, setting `problem` for failed or malformed downloads."""
    documents_df = filter_by_kind(downloads_df, "boundary_kml").withColumn(
        "rings", kml.rings(content_if_successful("body"))
    )
    failure_reason = when(~is_fetch_successful(), "failed").when(
        isnull("rings"), "malformed"
    )
    return checkpoint(
        documents_df.select(
            *FETCH_ORDER, "url", "rings", failure_reason.alias("problem")
        )
    )


def get_latest_boundaries(documents_df: DataFrame) -> DataFrame:
    """Return each CCG's polygon rings from the latest document that contains that CCG."""
    rings_df = documents_df.select(*FETCH_ORDER, inline("rings")).withColumnRenamed(
        "name", "ccg"
    )
    latest_df = get_latest_records(
        rings_df.select("ccg", *FETCH_ORDER), ["ccg"], FETCH_ORDER
    )
    return rings_df.join(latest_df, ["ccg", "download_id"], "left_semi").select(
        "ccg",
        "polygon_no",
        "ring_no",
        "download_id",
        kml.points("coordinates").alias("points"),
    )


def match_practices_to_boundaries(
    geocoded_df: DataFrame, boundaries_df: DataFrame
) -> DataFrame:
    """Compare each geocoded practice's `ccg` with the CCG containing it; overlaps resolve to the smallest code."""
    points_df = geocoded_df.filter("lon IS NOT NULL").selectExpr(
        "practice", "ccg AS registered_ccg", "lon AS x", "lat AS y"
    )
    points_df = checkpoint(points_df)
    rings_df = boundaries_df.selectExpr(
        "struct(ccg, polygon_no) AS polygon",
        "ring_no",
        "points.lon AS xs",
        "points.lat AS ys",
    )
    containing_ccg_df = (
        points_in_polygons(points_df, rings_df)
        .groupBy("x", "y")
        .agg(F.min("polygon.ccg").alias("located_ccg"))
    )
    return points_df.join(checkpoint(containing_ccg_df), ["x", "y"], "left").selectExpr(
        "practice",
        "located_ccg",
        "registered_ccg",
        "located_ccg = registered_ccg AS agrees",
    )


def geocode_practices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each practice's longitude and latitude to the practice table, and report those without coordinates."""
    warehouse = Warehouse(spark, output_dir)
    table = import_practices(load(spark, data_dir, "org_records"), warehouse)
    table.update(
        lambda existing_df: locate(existing_df, load(spark, data_dir, "postcodes"))
    )
    practices_df = table.read()
    warehouse.report(
        "unlocated_practices",
        practices_df.filter("lon IS NULL").select("practice", "name", "postcode"),
    )
    return practices_df.select("practice", "postcode_key", "lon", "lat")


def ccg_boundaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load CCG boundaries, including holes and multipolygons, from KML downloads, and report skipped documents."""
    warehouse = Warehouse(spark, output_dir)
    documents_df = parse_boundary_documents(load(spark, data_dir, "downloads"))
    skipped_df = documents_df.filter("problem IS NOT NULL").select(
        "download_id", "url", "problem"
    )
    boundaries_df, _ = run_concurrently(
        spark,
        lambda: warehouse.publish(
            "ccg_boundaries", get_latest_boundaries(documents_df)
        ),
        lambda: warehouse.report("skipped_boundary_documents", skipped_df),
    )
    return boundaries_df


def practices_in_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each geocoded practice lies inside the boundary of its registered CCG."""
    geocoded_df = locate(
        get_current_practices(load(spark, data_dir, "org_records")),
        load(spark, data_dir, "postcodes"),
    )
    return match_practices_to_boundaries(
        geocoded_df,
        get_latest_boundaries(
            parse_boundary_documents(load(spark, data_dir, "downloads"))
        ),
    )
