"""Spending trends over time and rankings of chemicals by cost."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit, row_number

from rxspark.functions import drug_codes, months
from rxspark.functions.amounts import MONEY_TOTAL_TYPE, percent, sum_columns
from rxspark.operators.newest import ARRIVAL_ORDER, get_latest_records
from rxspark.sources.tables import load


def compute_trailing_costs(prescribing: DataFrame) -> DataFrame:
    """Compute monthly cost by practice and chapter, with trailing 12- and 60-month totals and year-over-year change.

    Windows are ranges of calendar months, so missing months do not extend them. Each trailing total is the
    difference of two cumulative sums, so the work does not depend on the window size.
    """
    chapter = drug_codes.truncate_to_level("chapter").alias("chapter")
    monthly_totals = prescribing.groupBy("practice", chapter, "month").agg(
        *sum_columns("actual_cost")
    )
    series_window = Window.partitionBy("practice", "chapter").orderBy("month_index")

    def cumulative_sum(months_ago: int) -> Column:
        return F.sum("actual_cost").over(
            series_window.rangeBetween(Window.unboundedPreceding, -months_ago)
        )

    def trailing_sum(window_months: int) -> Column:
        return (
            cumulative_sum(0) - coalesce(cumulative_sum(window_months), lit(0))
        ).cast(MONEY_TOTAL_TYPE)

    return (
        monthly_totals.withColumn("month_index", months.index("month"))
        .select(
            *monthly_totals.columns,
            trailing_sum(12).alias("cost_12m"),
            trailing_sum(months.WINDOW_MONTHS).alias("cost_60m"),
            F.max("actual_cost")
            .over(series_window.rangeBetween(-12, -12))
            .alias("year_ago_cost"),
        )
        .withColumn(
            "change_percent",
            percent(expr("actual_cost - year_ago_cost"), "year_ago_cost"),
        )
    )


def rank_chemicals_by_cost(
    prescribing: DataFrame, bnf_codes: DataFrame, top: int = 10
) -> DataFrame:
    """Return the `top` chemicals by cost for each CCG and financial year, with their names.

    Ranking runs on aggregated totals, so each window partition has at most one row per chemical.
    """
    totals = prescribing.groupBy(
        "pct",
        months.financial_year("month").alias("financial_year"),
        drug_codes.truncate_to_level("chemical").alias("chemical_code"),
    ).agg(*sum_columns("items", "actual_cost"))
    ccg_year_window = Window.partitionBy("pct", "financial_year")
    ranked = totals.select(
        "*",
        row_number()
        .over(ccg_year_window.orderBy(desc("actual_cost"), "chemical_code"))
        .alias("position"),
        percent("actual_cost", F.sum("actual_cost").over(ccg_year_window)).alias(
            "cost_percent"
        ),
    )
    chemical_names = get_latest_records(
        bnf_codes.select("chemical_code", "chemical", *ARRIVAL_ORDER), ["chemical_code"]
    )
    top_chemicals = ranked.filter(col("position") <= top).join(
        chemical_names, "chemical_code", "left"
    )
    return top_chemicals.select(
        "pct",
        "financial_year",
        "position",
        "chemical_code",
        "chemical",
        "items",
        "actual_cost",
        "cost_percent",
    )


def rolling_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each practice's monthly cost per drug chapter, with trailing totals and year-over-year change."""
    return compute_trailing_costs(load(spark, data_dir, "prescribing"))


def top_chemicals_by_ccg(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Report the highest-cost chemicals for each CCG and financial year."""
    return rank_chemicals_by_cost(
        load(spark, data_dir, "prescribing"), load(spark, data_dir, "bnf_codes"), top
    )
