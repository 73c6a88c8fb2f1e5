"""Approximate aggregations that use fixed-size sketches where an exact result would shuffle every row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    explode,
    format_string,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
    year,
)

from rxspark.functions import drug_codes
from rxspark.functions.amounts import safe_divide, row_count, sum_columns
from rxspark.sources.tables import load

# 2 ** 13 registers give a standard error of about 1.2%, and exact counts for a few hundred practices.
HLL_PRECISION = 13

# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of its group's row count.
QUANTILE_ACCURACY = 1000


def estimate_prescriber_counts(prescribing: DataFrame) -> DataFrame:
    """Estimate the number of distinct practices prescribing each chemical, per year and for the period 'all'.

    The all-time count merges the yearly HyperLogLog sketches, so the table is scanned only once.
    """
    yearly_sketches = prescribing.groupBy(
        drug_codes.truncate_to_level("chemical").alias("chemical"),
        year("month").alias("year"),
    ).agg(
        *sum_columns("items"),
        # Hash the practice code first, because the sketch ignores empty strings.
        hll_sketch_agg(xxhash64("practice"), HLL_PRECISION).alias("sketch"),
    )
    return (
        yearly_sketches.withColumn(
            "period", explode(array(format_string("%04d", "year"), lit("all")))
        )
        .groupBy("chemical", "period")
        .agg(
            *sum_columns("items"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("practices"),
        )
    )


def estimate_unit_price_quantiles(prescribing: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of the net unit price, by presentation and year."""
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    approx_prices = percentile_approx(
        safe_divide("net_cost", "quantity"), list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        prescribing.filter("quantity > 0 AND net_cost > 0")
        .groupBy("bnf_code", year("month").alias("year"))
        .agg(row_count(), approx_prices.alias("prices"))
        .select(
            "bnf_code",
            "year",
            "row_count",
            *(get("prices", i).alias(name) for i, name in enumerate(quantiles)),
        )
    )


def approx_prescriber_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct practices prescribing each chemical, per year and over all time."""
    return estimate_prescriber_counts(load(spark, data_dir, "prescribing"))


def approx_unit_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the unit price distribution of each presentation, to identify overpriced prescribing."""
    return estimate_unit_price_quantiles(load(spark, data_dir, "prescribing"))
