"""Estimate age and sex weights from observed cost, as a check on the published weighting schemes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from rxspark.functions.amounts import sum_columns
from rxspark.operators.regression import fit_non_negative
from rxspark.plans.measures.population import select_monthly_lists
from rxspark.runtime import checkpoint
from rxspark.sources.storage import Warehouse
from rxspark.sources.tables import AGE_SEX_BANDS, load


def estimate_band_weights(prescribing: DataFrame, list_sizes: DataFrame) -> DataFrame:
    """Estimate the monthly cost per patient for each sex and age band, using every practice-month with a list size.

    Each of the 18 output rows also includes the number of `observations` and the `rmse` of the fit.
    """
    costs_df = prescribing.groupBy("practice", "month").agg(*sum_columns("actual_cost"))
    training_df = costs_df.join(
        select_monthly_lists(list_sizes), ["practice", "month"]
    ).select(*AGE_SEX_BANDS, "actual_cost")
    training_df = checkpoint(training_df)
    weights = dict(
        zip(
            AGE_SEX_BANDS,
            fit_non_negative(training_df, list(AGE_SEX_BANDS), "actual_cost").tolist(),
        )
    )
    prediction_sql = " + ".join(
        f"coalesce({band}, 0) * {weight!r}D" for band, weight in weights.items()
    )
    rmse = expr(f"sqrt(avg(pow(actual_cost - ({prediction_sql}), 2)))")
    metrics_df = training_df.agg(
        count("*").alias("observations"), rmse.alias("rmse")
    ).filter("observations > 0")
    stack_args = ", ".join(
        f"'{sex}', {age}, {weights[band]!r}D"
        for band, (sex, age) in AGE_SEX_BANDS.items()
    )
    return metrics_df.selectExpr(
        f"stack({len(weights)}, {stack_args}) AS (sex, age_from, weight)",
        "observations",
        "rmse",
    )


def fit_list_weights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Re-estimate the age and sex band weights and publish them to the warehouse."""
    weights_df = estimate_band_weights(
        load(spark, data_dir, "prescribing"), load(spark, data_dir, "list_sizes")
    )
    return Warehouse(spark, output_dir).publish("fitted_list_weights", weights_df)
