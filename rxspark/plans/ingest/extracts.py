"""Scan, validate, load and convert raw extract files."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from rxspark.functions import months, paths
from rxspark.operators.ranking import with_position
from rxspark.runtime import temporary_folder
from rxspark.sources import files
from rxspark.sources.extracts import (
    EXTRACT_SCHEMA,
    PUBLISHED_PATTERN,
    ROW_COLUMNS,
    parse_extracts,
)
from rxspark.sources.importers import ADDRESS_FILES, IMPORTERS, PRESCRIBING
from rxspark.sources.landing import is_data_line, resolve_landing_path, read_lines
from rxspark.sources.literals import empty
from rxspark.sources.schema import Schema, find_schema_violations
from rxspark.sources.storage import ParquetTable, Warehouse, clustered_writer

# Path patterns of the monthly data files, by source.
MONTHLY_FILE_PATTERNS = {
    PRESCRIBING: f"{PUBLISHED_PATTERN}|Detailed",
    ADDRESS_FILES: IMPORTERS["chemicals"].pattern,
}

DETAILED_EXTRACT = "Detailed_Prescribing_Information.csv"


class InvalidLinesError(ValueError):
    """Raised when a strict load finds lines that violate the declared schema."""


def scan_folders(
    spark: SparkSession,
    landing_path: str,
    patterns: Mapping[str, str] = MONTHLY_FILE_PATTERNS,
) -> DataFrame:
    """List each source's files that match its pattern, numbered in path order, with months parsed from the path."""
    path_filters = (
        col("path").startswith(f"{paths.LANDING_ROOT}{source}/")
        & col("path").rlike(pattern)
        for source, pattern in patterns.items()
    )
    matched_files = (
        read_lines(
            spark,
            landing_path,
            where=reduce(operator.or_, path_filters),
            numbered=False,
        )
        .groupBy("path")
        .agg(count_if(is_data_line()).alias("data_lines"))
        .withColumn("source_id", paths.landed_source("path"))
        .dropna(subset="source_id")
    )
    return with_position(matched_files, ["source_id"], ["path"]).select(
        "source_id",
        "path",
        months.from_folder(paths.folder("path")).alias("folder_month"),
        months.from_extract_name("path").alias("name_month"),
        "data_lines",
        "position",
    )


def load_extracts(
    lines: DataFrame, warehouse: Warehouse, strict: bool = False
) -> DataFrame:
    """Overwrite the `extract_rows` table with the valid extract lines and quarantine the invalid ones.

    Both tables are written in a single pass and so share a schema: every row has `line_no`, and
    quarantined rows also have the raw `line`. In `strict` mode any invalid line raises `InvalidLinesError`
    before `extract_rows` is modified.
    """
    spark = warehouse.spark
    parsed_df = parse_extracts(lines).selectExpr(
        "path", *ROW_COLUMNS, "line_no", "if(valid, NULL, line) AS line", "valid"
    )
    table, quarantine = (
        warehouse.table(name, parsed_df.drop("valid").schema)
        for name in ("extract_rows", "quarantine/extract_rows")
    )
    with temporary_folder(spark, warehouse.root) as staging_dir:
        parsed_df.write.partitionBy("valid").parquet(f"{staging_dir}/lines")

        def publish_partition(partition_value: str, target: ParquetTable) -> None:
            if files.exists(
                spark, staging_path := f"{staging_dir}/lines/valid={partition_value}"
            ):
                files.replace_table(spark, staging_path, target.path)
            else:
                target.replace(empty(spark, target.schema))

        publish_partition("false", quarantine)
        if strict and (invalid_count := quarantine.read().count()):
            raise InvalidLinesError(
                f"{invalid_count} invalid lines; see {quarantine.path}"
            )
        publish_partition("true", table)
    return table.read().select("path", *ROW_COLUMNS)


def convert_extracts(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write a cleaned CSV copy of each extract and return the rows read back from the output.

    The output is partitioned by `formatted_path`. A file with any invalid line is rejected entirely
    and reported, since a partially converted month would look complete. Files are therefore validated
    in one pass and converted in a second, which avoids materialising all their rows in between.
    """
    parsed_df = parse_extracts(lines)
    error_aggs = [
        count("*").alias("invalid_lines"),
        F.min("line_no").alias("first_invalid_line"),
    ]
    rejected_df = warehouse.report(
        "refused_extracts",
        parsed_df.filter("NOT valid").groupBy("path").agg(*error_aggs),
    )
    formatted_df = parsed_df.join(rejected_df, "path", "left_anti").select(
        paths.formatted_file_name("path").alias("formatted_path"), *ROW_COLUMNS
    )
    target_path = warehouse.path("formatted_extracts")
    with files.replacing(warehouse.spark, target_path) as staging_path:
        clustered_writer(formatted_df, ["formatted_path"]).csv(
            staging_path, **files.CSV_OPTIONS
        )
    return files.read_csv(warehouse.spark, target_path, formatted_df.schema).select(
        *formatted_df.columns
    )


def monthly_folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed extracts and chemical files with their month and data line count."""
    return scan_folders(spark, resolve_landing_path(spark, data_dir))


def csv_typed_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load all landed extracts into a typed table, quarantining invalid lines or, if `strict`, failing on them."""
    lines = read_lines(spark, resolve_landing_path(spark, data_dir), PRESCRIBING)
    return load_extracts(lines, Warehouse(spark, output_dir), strict)


def schema_violations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schema: Schema = EXTRACT_SCHEMA,
) -> DataFrame:
    """Report all type and required-column violations in the landed extracts."""
    lines = read_lines(spark, resolve_landing_path(spark, data_dir), PRESCRIBING)
    return Warehouse(spark, output_dir).report(
        "schema_violations", find_schema_violations(lines, schema)
    )


def extract_convert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert each raw detailed extract into a formatted CSV file."""
    lines = read_lines(
        spark,
        resolve_landing_path(spark, data_dir),
        PRESCRIBING,
        col("path").endswith(DETAILED_EXTRACT),
    )
    return convert_extracts(lines, Warehouse(spark, output_dir))
