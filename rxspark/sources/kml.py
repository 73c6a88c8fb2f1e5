"""Extraction of polygons from KML documents.

Landing files are read with Spark's XML source, one Placemark per row. Documents stored in a column are parsed
with a pandas UDF, because their Placemarks can nest to any depth, which a fixed `from_xml` schema cannot express.
"""

from collections import Counter
from xml.etree import ElementTree
from xml.parsers import expat

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    every,
    get,
    isnull,
    lit,
    monotonically_increasing_id,
    pandas_udf,
    posexplode,
    regexp_extract_all,
    row_number,
    split_part,
    struct,
    transform,
    trim,
)

from rxspark.functions import ColumnOrName
from rxspark.runtime import broadcast_if_small, checkpoint, collect_bounded
from rxspark.sources import files
from rxspark.sources.trees import FileTree

MAX_MALFORMED_FILES = 100_000

# Elements read as strings keep their inner XML, normalised and without comments.
_PLACEMARK_SCHEMA = "name array<string>, Polygon array<string>, MultiGeometry array<string>, _corrupt_record string"
_XML_OPTIONS = {
    "rowTag": "Placemark",
    "ignoreNamespace": True,
    "excludeAttribute": True,
    "ignoreSurroundingSpaces": False,
    "recursiveFileLookup": True,
}


def read_kml_files(tree: FileTree, path_filter: Column) -> tuple[DataFrame, DataFrame]:
    """Read the KML files whose `path` matches `path_filter`, without loading a whole file into memory.

    Returns two DataFrames: a `well_formed` flag per `path`, and the `rings` of the well-formed files by `path`.
    """
    validation_df = checkpoint(_validate_xml_files(tree, path_filter))
    malformed_files = collect_bounded(
        validation_df.where("NOT well_formed"),
        MAX_MALFORMED_FILES,
        "malformed KML files",
    )
    path_filter &= ~col("path").isin([row.path for row in malformed_files])
    tree.reveal(path_filter)
    raw_df = tree.scan(
        tree.spark.read.schema(_PLACEMARK_SCHEMA).options(**_XML_OPTIONS).xml,
        path_filter,
    )
    nested_polygons = _extract_elements(concat_ws("", "MultiGeometry"), "Polygon")
    placemarks = checkpoint(
        raw_df.select(
            tree.path_of_uri().alias("path"),
            monotonically_increasing_id().alias("placemark"),
            trim(get("name", 0)).alias("name"),
            concat(coalesce("Polygon", array()), nested_polygons).alias("polygons"),
            isnull("_corrupt_record").alias("well_formed"),
        )
    )
    checks = validation_df.union(placemarks.select("path", "well_formed"))
    documents = checkpoint(
        checks.groupBy("path").agg(every("well_formed").alias("well_formed"))
    )

    outer_rings, inner_rings = (
        _extract_elements(
            concat_ws("", _extract_elements("polygon", boundary_tag)), "coordinates"
        )
        for boundary_tag in ("outerBoundaryIs", "innerBoundaryIs")
    )
    polygon_window = Window.partitionBy("path", "name").orderBy("placemark", "place")
    return documents, (
        placemarks.where("name != ''")
        .join(
            broadcast_if_small(documents.where("NOT well_formed")), "path", "left_anti"
        )
        .select(
            "path",
            "name",
            "placemark",
            posexplode("polygons").alias("place", "polygon"),
        )
        .withColumns(
            {
                "polygon_no": row_number().over(polygon_window),
                "rings": array_prepend(inner_rings, get(outer_rings, 0)),
            }
        )
        .select(
            "path",
            "name",
            "polygon_no",
            posexplode("rings").alias("ring_no", "coordinates"),
        )
        .dropna(subset="coordinates")
    )


def rings(document: ColumnOrName) -> Column:
    """Return an array of the rings in a document's named Placemarks, or null if the XML is malformed.

    Each ring has the Placemark's `name`, a 1-based `polygon_no` within that name, a `ring_no` (0 for
    the outer boundary), and its raw `coordinates` text.
    """

    @pandas_udf(
        "array<struct<name:string,polygon_no:int,ring_no:int,coordinates:string>>"
    )
    def find_rings(documents: pd.Series) -> pd.Series:
        return pd.Series([_find_rings(text) for text in documents], dtype=object)

    return find_rings(document)


def points(coordinates: ColumnOrName) -> Column:
    """Parse whitespace-separated `lon,lat[,altitude]` tuples into an array of (`lon`, `lat`) structs."""

    def parse_point(text: Column) -> Column:
        lon, lat = (
            split_part(text, lit(","), lit(position)).try_cast("double")
            for position in (1, 2)
        )
        return struct(lon.alias("lon"), lat.alias("lat"))

    return transform(regexp_extract_all(coordinates, lit(r"\S+"), 0), parse_point)


def _extract_elements(markup: ColumnOrName, tag: str) -> Column:
    """Return the inner XML of each `tag` element. Elements with this tag must not be nested in each other."""
    return regexp_extract_all(
        markup, lit(rf"(?s)<(?:\w+:)?{tag}(?:\s[^>]*)?>(.*?)</(?:\w+:)?{tag}>"), 1
    )


def _validate_xml_files(tree: FileTree, path_filter: Column) -> DataFrame:
    """Check that each file is well-formed XML by streaming it through a strict parser.

    Spark's XML parser accepts files truncated between two Placemarks, and fails on bytes it cannot decode.
    """
    root_uri = tree.address_for_tasks()

    def can_parse(file_path: str) -> bool:
        file_system, root = files.resolve_arrow_path(root_uri)
        with file_system.open_input_stream(
            f"{root}/{file_path}", compression=None, buffer_size=1 << 20
        ) as stream:
            try:
                expat.ParserCreate(namespace_separator=" ").ParseFile(stream)
            except (expat.ExpatError, LookupError, ValueError):
                return False
        return True

    @pandas_udf("boolean")
    def is_well_formed(file_paths: pd.Series) -> pd.Series:
        return file_paths.map(can_parse)

    files_df = (
        tree.listing()
        .where(path_filter)
        .repartition(tree.spark.sparkContext.defaultParallelism)
    )
    return files_df.select("path", is_well_formed("file").alias("well_formed"))


def _find_rings(document: str | None) -> list[dict] | None:
    try:
        root = ElementTree.fromstring(document or "")
    except ElementTree.ParseError:
        return None
    ring_records, polygon_counts = [], Counter()
    for placemark in root.iterfind(".//{*}Placemark"):
        name = placemark.findtext("{*}name", "").strip(" ")
        for polygon in placemark.iterfind(".//{*}Polygon") if name else ():
            polygon_counts[name] += 1
            outer_rings = polygon.findall("{*}outerBoundaryIs//{*}coordinates")[:1]
            inner_rings = polygon.findall("{*}innerBoundaryIs//{*}coordinates")
            ring_records += [
                {
                    "name": name,
                    "polygon_no": polygon_counts[name],
                    "ring_no": ring_no,
                    "coordinates": ring.text or "",
                }
                for ring_no, ring in [
                    *enumerate(outer_rings),
                    *enumerate(inner_rings, start=1),
                ]
            ]
    return ring_records
