"""Comparisons of generic and branded prescribing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from rxspark.functions import drug_codes
from rxspark.functions.amounts import percent, safe_divide, sum_where, sum_columns
from rxspark.runtime import broadcast_if_small
from rxspark.sources.tables import load


def compute_generic_shares(prescribing: DataFrame) -> DataFrame:
    """Aggregate total and generic prescribing by practice and month, with the generic percentage of items."""
    is_generic = col("generic")
    return (
        prescribing.withColumn("generic", drug_codes.is_generic())
        .groupBy("practice", "month")
        .agg(
            *sum_columns("items", "actual_cost"),
            sum_where(is_generic, "items").alias("generic_items"),
            sum_where(is_generic, "actual_cost").alias("generic_cost"),
        )
        .withColumn("generic_percent", percent("generic_items", "items"))
    )


def reprice_brands_as_generics(prescribing: DataFrame) -> DataFrame:
    """Reprice each practice's branded drugs at the monthly national unit price of their generic equivalents.

    The repriced cost is capped at the actual cost, so the saving (`brand_cost` minus `cost_as_generic`)
    is never negative. Brands whose generic was not prescribed that month have no reference price and are excluded.
    """
    priced_rows = prescribing.filter("quantity > 0 AND actual_cost > 0")
    generic_prices = (
        priced_rows.filter(drug_codes.is_generic())
        .groupBy(col("bnf_code").alias("generic"), "month")
        .agg(safe_divide(F.sum("actual_cost"), F.sum("quantity")).alias("unit_price"))
    )
    branded_rows = priced_rows.filter(
        ~drug_codes.is_generic() & drug_codes.is_well_formed()
    )
    return (
        branded_rows.withColumn("generic", drug_codes.generic_equivalent())
        .join(broadcast_if_small(generic_prices), ["generic", "month"])
        .groupBy("practice", "month")
        .agg(
            count("*").alias("brand_rows"),
            F.sum("actual_cost").alias("brand_cost"),
            F.sum(expr("least(double(actual_cost), quantity * unit_price)")).alias(
                "cost_as_generic"
            ),
        )
    )


def generic_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the generic share of each practice's monthly prescribing."""
    return compute_generic_shares(load(spark, data_dir, "prescribing"))


def generic_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each practice's branded drugs would have cost each month at generic prices."""
    return reprice_brands_as_generics(load(spark, data_dir, "prescribing"))
