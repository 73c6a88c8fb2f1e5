"""Schema, file name pattern and parsing for monthly prescribing extracts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from rxspark.functions import months, paths
from rxspark.sources.landing import read_lines
from rxspark.sources.schema import Field, parse_lines

# The eleven fields of an extract. Each line has a trailing comma, so the last field is empty.
EXTRACT_SCHEMA = (
    Field("sha", "string", "required"),
    Field("pct", "string", "required"),
    Field("practice", "string", "required"),
    Field("bnf_code", "string", "required"),
    Field("bnf_name", "string", "required"),
    Field("items", "integer", "required"),
    Field("net_cost", "decimal", "required"),
    Field("actual_cost", "decimal", "required"),
    Field("quantity", "integer", "required"),
    Field("period", "month", "required"),
    Field("dummy", "string", "nullable"),
)

# Extract columns that are loaded into the prescribing table.
ROW_COLUMNS = (*(field.name for field in EXTRACT_SCHEMA[:9]), "month")

# Matches the padded public extracts, as opposed to the detailed extracts that are loaded.
PUBLISHED_PATTERN = r"T\d{6}PDPI"


def parse_extracts(lines: DataFrame, all_lines: bool = False) -> DataFrame:
    """Parse extract data lines into typed columns, keeping `path`, `line_no` and `line` and adding a `valid` flag."""
    return (
        parse_lines(lines, EXTRACT_SCHEMA, all_lines)
        .withColumnRenamed("period", "month")
        .drop("dummy")
    )


def is_valid_for_folder_month() -> Column:
    """Return whether a parsed line is valid and its month matches its folder's; null for non-data lines."""
    matches_folder_month = col("month").eqNullSafe(
        months.from_folder(paths.folder("path"))
    )
    return when(col("valid"), matches_folder_month).otherwise(col("valid"))


def format_rejected_lines(rejected_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each rejected line's location, text and reason, plus `extra_cols`, so the file can be corrected."""
    reason = when(col("valid"), "wrong_period").otherwise("invalid")
    return rejected_df.select(
        paths.folder("path").alias("folder"),
        "path",
        "line_no",
        "line",
        reason.alias("reason"),
        *extra_cols
    )


def read_published_lines(spark: SparkSession, landing_path: str) -> DataFrame:
    """Read the lines of the published extracts, which are used to reconcile the loaded table."""
    return read_lines(
        spark, landing_path, where=col("path").rlike(PUBLISHED_PATTERN), numbered=False
    )
