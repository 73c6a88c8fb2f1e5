"""Percentiles, deciles and national comparisons of practices on each measure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    percentile_approx,
    posexplode,
    when,
)

from rxspark.functions.amounts import percent
from rxspark.operators.ranking import with_rank
from rxspark.plans.measures.values import load_fractions, with_calc_value

# Round to this many decimal places before ranking, so that equal ratios tie despite floating-point error.
COMPARISON_SCALE = 9

# Accuracy for `percentile_approx`: the rank error is at most 1 / DECILE_ACCURACY of the month's practices.
DECILE_ACCURACY = 1000


def compute_percentiles(values: DataFrame) -> DataFrame:
    """Compute each practice's exact percentile rank: the percentage of its peers with a strictly lower value."""
    non_null = values.select("measure_id", "month", "practice", "calc_value").dropna(
        subset="calc_value"
    )
    rounded = non_null.withColumn("compared", F.round("calc_value", COMPARISON_SCALE))
    ranked = with_rank(
        rounded, ["measure_id", "month"], "compared", tie_breaker="practice"
    )
    percentile = coalesce(percent(col("rank") - 1, col("group_size") - 1), lit(0.0))
    return ranked.select(
        *non_null.columns,
        col("group_size").alias("peers"),
        percentile.alias("percentile"),
    )


def deciles(values: DataFrame) -> DataFrame:
    """Estimate the nine deciles of the practices' values for each measure and month."""
    approx_deciles = percentile_approx(
        "calc_value", [decile / 10 for decile in range(1, 10)], DECILE_ACCURACY
    )
    return (
        values.dropna(subset="calc_value")
        .groupBy("measure_id", "month")
        .agg(count("*").alias("practices"), approx_deciles.alias("deciles"))
        .select("*", posexplode("deciles").alias("offset", "value"))
        .selectExpr("measure_id", "month", "offset + 1 AS decile", "practices", "value")
    )


def compare_with_national(by_practice: DataFrame, practice: str) -> DataFrame:
    """Return one practice's values with the `national_value` for each measure and month, using a single aggregation."""
    is_target_practice = col("practice") == practice
    aggregated = by_practice.groupBy(
        "measure_id", lit(practice).alias("practice"), "month"
    ).agg(
        *(
            F.sum(when(is_target_practice, col(column))).alias(column)
            for column in ("numerator", "denominator")
        ),
        percent(F.sum("numerator"), F.sum("denominator")).alias("national_value"),
    )
    return with_calc_value(aggregated.filter("numerator IS NOT NULL")).select(
        *by_practice.columns, "calc_value", "national_value"
    )


def measure_by_practice(
    spark: SparkSession, data_dir: str, practice: str = "A81015"
) -> DataFrame:
    """Return one practice's monthly series for every measure, alongside the national value."""
    return compare_with_national(load_fractions(spark, data_dir), practice)


def measure_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every practice's percentile for each measure and month."""
    return compute_percentiles(with_calc_value(load_fractions(spark, data_dir)))


def approx_measure_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate national deciles for each measure and month, used as benchmarks in practice charts."""
    return deciles(with_calc_value(load_fractions(spark, data_dir)))
