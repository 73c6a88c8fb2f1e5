"""Forecast next year's spending per CCG and drug chapter using a linear trend and monthly seasonality."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, count, expr, lit, posexplode

from rxspark.functions import drug_codes, months
from rxspark.functions.amounts import sum_columns
from rxspark.sources.tables import load

TRAINING_MONTHS = 36
MIN_MONTHS_OBSERVED = 24

# Forecasts below half a penny are set to zero.
MIN_FORECAST = "0.005"


def forecast_costs(prescribing: DataFrame, anchor: date) -> DataFrame:
    """Forecast the twelve months after `anchor`, training on the three years ending at `anchor`.

    The model has one slope and an intercept per calendar month, fitted by least squares, with missing
    months treated as 0. Every calendar month occurs exactly three times, so there is a closed-form
    solution: the monthly slope is (third-year total - first-year total) / 288, and each forecast is
    its calendar month's mean plus 24 times the slope. Two aggregations therefore fit all series at
    once, in exact decimal arithmetic.
    """
    start_month = months.shift_month(anchor, 1 - TRAINING_MONTHS)
    months_elapsed = (months.index("month") - months.index(lit(start_month))).alias(
        "elapsed"
    )
    monthly_df = (
        prescribing.filter(col("month").between(start_month, anchor))
        .groupBy(
            "pct",
            drug_codes.truncate_to_level("chapter").alias("chapter"),
            months_elapsed,
        )
        .agg(*sum_columns("actual_cost"))
    )
    season_totals_sql = ", ".join(
        f"sum(if(elapsed % 12 = {season}, actual_cost, 0))" for season in range(12)
    )
    fitted_df = monthly_df.groupBy("pct", "chapter").agg(
        count("*").alias("months_observed"),
        expr(
            "sum(CASE elapsed div 12 WHEN 0 THEN -actual_cost WHEN 2 THEN actual_cost ELSE 0 END)"
        ).alias("growth"),
        expr(f"array({season_totals_sql})").alias("season_totals"),
    )
    forecast_x12_sql = "4 * season_total + growth"
    return (
        fitted_df.filter(col("months_observed") >= MIN_MONTHS_OBSERVED)
        .select("*", posexplode("season_totals").alias("season", "season_total"))
        .select(
            "pct",
            "chapter",
            add_months(lit(anchor), col("season") + 1).alias("month"),
            "months_observed",
            expr(
                f"if({forecast_x12_sql} < 12 * {MIN_FORECAST}, 0, double({forecast_x12_sql}) / 12)"
            ).alias("forecast_cost"),
        )
    )


def spending_forecast(
    spark: SparkSession, data_dir: str, anchor: date = months.DEFAULT_ANCHOR
) -> DataFrame:
    """Return the forecast cost per CCG and drug chapter for the twelve months after `anchor`."""
    return forecast_costs(load(spark, data_dir, "prescribing"), anchor)
