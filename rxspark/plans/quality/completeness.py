"""Completeness checks for missing files, missing months, stale measures and orphan codes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    regexp_extract,
    transform,
    translate,
    when,
)

from rxspark.functions import months, paths
from rxspark.functions.amounts import row_count, sum_columns
from rxspark.functions.months import DEFAULT_ANCHOR, WINDOW_MONTHS
from rxspark.functions.rows import explode_rows
from rxspark.plans.measures.values import load_fractions
from rxspark.runtime import checkpoint
from rxspark.sources.extracts import PUBLISHED_PATTERN
from rxspark.sources.importers import (
    ADDRESS_FILES,
    CCG_REGISTER,
    PRACTICE_REGISTER,
    PRESCRIBING,
)
from rxspark.sources.literals import create_literal_df
from rxspark.sources.tables import load, load_or_empty

# The three file types in a monthly delivery: prescribing extract, addresses and chemicals.
DELIVERY_KINDS = ("PDPI+BNFT", "ADDR+BNFT", "CHEM+SUBS")


def count_delivered_files_by_kind(
    stored_files: DataFrame, start_month: date, end_month: date
) -> DataFrame:
    """Count the landing zone files of each kind for every month from `start_month` to `end_month`.

    A file is counted only if the month in its name matches its folder. A space is accepted in place of the plus sign.
    """
    kind_pattern = "|".join(kind.replace("+", "[+ ]") for kind in DELIVERY_KINDS)
    folder_pattern = (
        rf"^{paths.LANDING_ROOT}(?:{PRESCRIBING}|{ADDRESS_FILES})/(\d{{4}})_(\d\d)/"
    )
    path_pattern = rf"{folder_pattern}[^/]*T\1\2({kind_pattern})\.(?:CSV|csv)\z"
    file_counts_df = (
        stored_files.filter(
            (col("store") == "landing") & col("path").rlike(path_pattern)
        )
        .groupBy(
            months.from_path("path").alias("month"),
            translate(regexp_extract("path", path_pattern, 3), " ", "+").alias("kind"),
        )
        .agg(count("*").alias("files"))
    )
    expected_df = create_literal_df(
        stored_files.sparkSession, [(kind,) for kind in DELIVERY_KINDS], "kind string"
    )
    expected_df = expected_df.withColumn(
        "month", explode(months.between(lit(start_month), lit(end_month)))
    )
    return (
        expected_df.join(file_counts_df, ["month", "kind"], "left")
        .fillna(0, "files")
        .selectExpr("*", "files = 0 AS missing")
    )


def count_loaded_rows_per_extract(
    stored_files: DataFrame, prescribing: DataFrame
) -> DataFrame:
    """For each published extract in the landing zone, count the loaded rows for the month in its file name."""
    extracts_df = stored_files.filter(
        (col("store") == "landing") & col("path").rlike(PUBLISHED_PATTERN)
    )
    extract_months_df = extracts_df.select(
        "path", months.from_extract_name("path", last=True).alias("month")
    )
    # Safe to broadcast: there is only one row per month.
    row_counts_df = broadcast(
        prescribing.groupBy("month").agg(count("*").alias("loaded_rows"))
    )
    return (
        extract_months_df.join(row_counts_df, "month", "left")
        .select("path", "month", "loaded_rows")
        .fillna(0, "loaded_rows")
    )


def find_series_gaps(prescribing: DataFrame, anchor: date) -> DataFrame:
    """List the months missing from the national, CCG and practice series in the window ending at `anchor`.

    CCG series are only expected from the month CCGs were introduced. The 60-month window fits in a
    64-bit bitmask, so the aggregation state is eight bytes per organisation regardless of its size.
    """
    months_ago = (months.index(lit(anchor)) - months.index("month")).alias("months_ago")
    bitmasks_df = (
        prescribing.filter(months.in_window(anchor) & (col("month") <= anchor))
        .select("pct", "practice", months_ago)
        .groupBy("pct", "practice")
        .agg(expr("bit_or(shiftleft(1L, months_ago))").alias("seen"))
    )
    org_levels = [
        {"org_type": "all", "org": "all", "expected": WINDOW_MONTHS},
        {
            "org_type": "ccg",
            "org": col("pct"),
            "expected": months.count_ccg_window_months(anchor),
        },
        {"org_type": "practice", "org": col("practice"), "expected": WINDOW_MONTHS},
    ]
    missing_offsets = expr(
        "filter(sequence(expected - 1, 0), months_ago -> bit_get(seen, months_ago) = 0)"
    )
    return (
        bitmasks_df.select("seen", explode_rows(org_levels))
        .groupBy("org_type", "org", "expected")
        .agg(expr("bit_or(seen) & (shiftleft(1L, expected) - 1)").alias("seen"))
        .filter("seen != 0")
        .select(
            "org_type",
            "org",
            col("expected").cast("bigint").alias("expected_months"),
            bit_count("seen").cast("bigint").alias("present_months"),
            transform(
                missing_offsets, lambda offset: add_months(lit(anchor), -offset)
            ).alias("missing"),
            expr("bit_count(seen) = expected").alias("complete"),
        )
    )


def freshness(values: DataFrame, measure_defs: DataFrame, anchor: date) -> DataFrame:
    """Compute how many months each defined measure's latest value lags behind `anchor`."""
    latest_months_df = values.groupBy("measure_id").agg(
        F.max("month").alias("last_month")
    )
    return (
        measure_defs.select("measure_id")
        .join(latest_months_df, "measure_id", "left")
        .withColumn(
            "months_behind", months.index(lit(anchor)) - months.index("last_month")
        )
        .withColumn("fresh", col("last_month").eqNullSafe(anchor))
    )


def find_unknown_codes(
    prescribing: DataFrame, org_records: DataFrame, bnf_codes: DataFrame
) -> DataFrame:
    """Aggregate prescribing for each practice, CCG and drug code not found in any version of its register.

    Before CCGs were introduced, `pct` holds their predecessors' codes, which are not checked.
    """
    code_cols = {
        "practice": col("practice"),
        "pct": when(col("month") >= months.FIRST_CCG_MONTH, col("pct")),
        "bnf_code": col("bnf_code"),
    }
    used_codes_df = (
        prescribing.select(
            "month",
            "actual_cost",
            explode_rows(
                {"field": name, "code": code} for name, code in code_cols.items()
            ),
        )
        .filter("code IS NOT NULL")
        .groupBy("field", "code")
        .agg(
            row_count(),
            *sum_columns("actual_cost"),
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
        )
    )
    source_id = col("source_id")
    field_name = when(
        source_id.isin(PRACTICE_REGISTER, ADDRESS_FILES), "practice"
    ).when(source_id == CCG_REGISTER, "pct")
    drug_codes_df = bnf_codes.selectExpr(
        "'bnf_code' AS field", "presentation_code AS code"
    )
    known_codes_df = org_records.select(field_name.alias("field"), "code").unionByName(
        drug_codes_df
    )
    return used_codes_df.join(
        checkpoint(known_codes_df.distinct()), ["field", "code"], "left_anti"
    )


def delivery_completeness(
    spark: SparkSession, data_dir: str, anchor: date = DEFAULT_ANCHOR
) -> DataFrame:
    """Check whether every month up to `anchor` has its extract, address and chemical files."""
    return count_delivered_files_by_kind(
        load(spark, data_dir, "stored_files"), months.FIRST_MONTH, anchor
    )


def month_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loaded row count for each landed extract's month, or 0 if the table does not exist yet."""
    return count_loaded_rows_per_extract(
        load(spark, data_dir, "stored_files"),
        load_or_empty(spark, data_dir, "prescribing"),
    )


def series_completeness(
    spark: SparkSession, data_dir: str, anchor: date = DEFAULT_ANCHOR
) -> DataFrame:
    """Return the months missing from the national, CCG and practice spending series."""
    return find_series_gaps(load(spark, data_dir, "prescribing"), anchor)


def measure_freshness(
    spark: SparkSession, data_dir: str, anchor: date = DEFAULT_ANCHOR
) -> DataFrame:
    """Check whether each measure's series ends exactly at `anchor`."""
    return freshness(
        load_fractions(spark, data_dir), load(spark, data_dir, "measure_defs"), anchor
    )


def orphan_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return codes in the prescribing table that have no match in the registers, with their total cost."""
    return find_unknown_codes(
        load(spark, data_dir, "prescribing"),
        load(spark, data_dir, "org_records"),
        load(spark, data_dir, "bnf_codes"),
    )
