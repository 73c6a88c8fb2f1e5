"""Smoke tests that check the spending series served to users against the warehouse.

After each import, the ten check series are saved as expectations. The serving layer's CSV
responses are then compared with them by row count and element-wise by value.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from rxspark.functions import months
from rxspark.functions.amounts import SPENDING_COLUMNS, fixed
from rxspark.functions.text import csv_fields
from rxspark.plans.ingest.ledger import get_last_loaded_month
from rxspark.plans.spending.series import CHECK_SERIES, compute_named_series
from rxspark.sources import files
from rxspark.sources.literals import empty, create_literal_df
from rxspark.sources.storage import Warehouse, clustered_writer
from rxspark.sources.tables import load

EXPECTATION_SCHEMA = "test_name string, anchor date, cost array<string>, items array<string>, quantity array<string>"


def expectations(
    series: DataFrame, anchor: date, names: Iterable[str] = CHECK_SERIES
) -> DataFrame:
    """Collect each series from `compute_named_series` into three parallel string arrays in month order, empty if it has no rows."""
    test_names_df = create_literal_df(
        series.sparkSession, [(name,) for name in names], "series string"
    )
    return _collect_sorted_points(
        test_names_df.unionByName(series, allowMissingColumns=True), "series"
    ).select(
        col("series").alias("test_name"),
        lit(anchor).alias("anchor"),
        col("points.actual_cost").alias("cost"),
        *(
            col(f"points.{name}").cast("array<string>").alias(name)
            for name in ("items", "quantity")
        ),
    )


def write_expectations(series: DataFrame, anchor: date, path: str) -> None:
    """Overwrite the expectation files, partitioned by test name with one JSON document per test."""
    with files.replacing(series.sparkSession, path) as staging_path:
        clustered_writer(
            expectations(series, anchor), ["test_name"], rebalance=False
        ).json(staging_path)


def read_expectations(spark: SparkSession, path: str) -> DataFrame:
    """Read the expectation files."""
    expected_df = spark.read.json(
        files.literal_path(path), EXPECTATION_SCHEMA, mode="FAILFAST"
    )
    return expected_df.select("test_name", "anchor", "cost", "items", "quantity")


def read_served_series(spark: SparkSession, path: str) -> DataFrame:
    """Read served series as strings from CSV files under `<path>/test_name=<name>/`, with cost to two decimal places.

    `date`, `items`, `actual_cost` and `quantity` are looked up in each file's header, because column
    order varies between endpoints. Each file holds a single series, so it is read whole.
    """
    responses_df = spark.read.schema("value string, test_name string").text(
        files.literal_path(path), wholetext=True
    )
    records = transform(regexp_extract_all("value", lit(r"[^\r\n]+"), 0), csv_fields)
    rows_df = responses_df.withColumn("records", records).selectExpr(
        "test_name",
        "get(records, 0) AS header",
        "explode(slice(records, 2, size(records))) AS fields",
    )

    def get_field(name: str) -> Column:
        return get("fields", array_position("header", name).cast("int") - 1)

    return rows_df.select(
        "test_name",
        coalesce(get_field("date"), lit("")).alias("month"),
        get_field("items").alias("items"),
        fixed(get_field("actual_cost").try_cast("decimal(38,15)")).alias("actual_cost"),
        get_field("quantity").alias("quantity"),
    )


def to_served_format(series: DataFrame) -> DataFrame:
    """Convert the output of `compute_named_series` to the schema returned by `read_served_series`."""
    return series.selectExpr(
        "series AS test_name",
        *(f"string({name}) AS {name}" for name in ("month", *SPENDING_COLUMNS)),
    )


def compare_with_expectations(served: DataFrame, expected: DataFrame) -> DataFrame:
    """Add `served_rows` and `differs`, the 1-based positions of mismatched served values, to each expectation."""
    mismatch_positions_sql = """filter(
        transform(points, (point, at) -> if(
            point.actual_cost = get(cost, at) AND point.items = get(items, at) AND point.quantity = get(quantity, at),
            NULL, at + 1L)),
        position -> position IS NOT NULL)"""
    return (
        expected.join(_collect_sorted_points(served, "test_name"), "test_name", "left")
        .withColumn("points", coalesce("points", array()))
        .selectExpr(
            *expected.columns,
            "bigint(size(points)) AS served_rows",
            f"{mismatch_positions_sql} AS differs",
        )
    )


def evaluate_smoke_tests(served: DataFrame, expected: DataFrame) -> DataFrame:
    """Evaluate each test. A test passes if it has no mismatches and one row per month expected for its organisation."""
    ccg_tests = [name for name, selection in CHECK_SERIES.items() if selection.ccgs]
    ccg_month_count = (
        months.index("anchor") - months.index(lit(months.FIRST_CCG_MONTH)) + 1
    )
    required_rows = least(
        lit(months.WINDOW_MONTHS),
        when(col("test_name").isin(ccg_tests), greatest(ccg_month_count, lit(0))),
    )
    return (
        compare_with_expectations(served, expected)
        .select(
            "test_name",
            "served_rows",
            required_rows.cast("bigint").alias("required_rows"),
            size("differs").cast("bigint").alias("mismatches"),
            get("differs", 0).alias("first_mismatch"),
        )
        .withColumn("passed", expr("served_rows = required_rows AND mismatches = 0"))
    )


def _collect_sorted_points(series: DataFrame, key_col: str) -> DataFrame:
    """Collect each series, which has one row per month, into a `points` array sorted by month."""
    point = when(isnotnull("month"), struct("month", *SPENDING_COLUMNS))
    return series.groupBy(key_col).agg(sort_array(collect_list(point)).alias("points"))


def update_smoke_expectations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    anchor: date | None = None,
) -> DataFrame:
    """Save the ten check series as expectations up to `anchor`, which defaults to the last loaded month.

    If that month cannot be determined from the import log, write nothing and return an empty DataFrame.
    """
    anchor = anchor or get_last_loaded_month(load(spark, data_dir, "import_log"))
    if anchor is None:
        return empty(spark, EXPECTATION_SCHEMA)
    path = Warehouse(spark, output_dir).path("expectations")
    write_expectations(
        compute_named_series(
            load(spark, data_dir, "prescribing"), CHECK_SERIES, anchor
        ),
        anchor,
        path,
    )
    return read_expectations(spark, path)


def run_smoke_tests(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Validate the responses saved under `<data_dir>/served` against the expectation files in the warehouse."""
    expected_df = read_expectations(
        spark, Warehouse(spark, output_dir).path("expectations")
    )
    return evaluate_smoke_tests(
        read_served_series(spark, f"{data_dir}/served"), expected_df
    )
