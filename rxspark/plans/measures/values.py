"""Compute measures at practice, CCG and national level.

Numerators and denominators are kept as exact decimal pairs (*fractions*) and only cast to double in
`with_calc_value`, so their sums do not depend on row order and a zero denominator is exactly zero.
"""

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    inline_outer,
    lit,
    struct,
    trunc,
    when,
    xxhash64,
)

from rxspark.functions import drug_codes
from rxspark.functions.amounts import (
    MONEY_TOTAL_TYPE,
    SPENDING_COLUMNS,
    percent,
    sum_columns,
)
from rxspark.plans.measures.definitions import Measure, load_measures
from rxspark.plans.measures.population import load_weighted_sizes
from rxspark.sources.storage import MonthlyTable, Warehouse
from rxspark.sources.tables import load

VALUES_SCHEMA = "measure_id string, practice string, month date, numerator double, denominator double, calc_value double"


def compute_fractions(
    prescribing: DataFrame,
    measures: Sequence[Measure],
    weighted_sizes: DataFrame | None = None,
    org: str = "practice",
) -> DataFrame:
    """Compute `numerator` and `denominator` by `measure_id`, `org` (`practice` or `pct`) and `month`.

    All measures are conditional sums in a single aggregation, with `weighted_sizes` unioned in as
    extra rows: one scan, one shuffle and no join. Without sizes, streaming input is also supported.

    A drug ratio has a row wherever its numerator or denominator has prescribing; a population rate
    has one wherever the population is known. A missing numerator or denominator defaults to 0.
    """
    prefixes = {
        prefix
        for m in measures
        for prefix in (*m.numerator_prefixes, *m.denominator_prefixes)
    }
    input_df = prescribing.filter(drug_codes.starts_with_any(prefixes)).select(
        org, "month", "bnf_code", *SPENDING_COLUMNS
    )
    if any(measure.scheme is not None for measure in measures):
        if weighted_sizes is None:
            raise ValueError("measures with a weighting scheme need list sizes")
        population_df = weighted_sizes.select(
            org, "month", "scheme", "weighted_size"
        ).dropna(subset=org)
        input_df = input_df.unionByName(population_df, allowMissingColumns=True)
    struct_type = f"struct<measure_id:string,is_rate:boolean,numerator:{MONEY_TOTAL_TYPE},denominator:{MONEY_TOTAL_TYPE}>"
    totals_df = input_df.groupBy(org, "month").agg(
        array(*map(_aggregate_measure, measures))
        .cast(f"array<{struct_type}>")
        .alias("all")
    )
    return (
        totals_df.select(org, "month", inline_outer("all"))
        .filter("denominator IS NOT NULL OR (numerator IS NOT NULL AND NOT is_rate)")
        .selectExpr(
            "measure_id",
            org,
            "month",
            "coalesce(numerator, 0) AS numerator",
            "coalesce(denominator, 0) AS denominator",
        )
    )


def load_fractions(
    spark: SparkSession, data_dir: str, org: str = "practice"
) -> DataFrame:
    """Compute fractions for every measure defined in `data_dir`."""
    measures = load_measures(load(spark, data_dir, "measure_defs"))
    return compute_fractions(
        load(spark, data_dir, "prescribing"),
        measures,
        load_weighted_sizes(spark, data_dir),
        org,
    )


def with_calc_value(fractions: DataFrame) -> DataFrame:
    """Cast the numerator and denominator to double for publishing, and add their ratio as a percentage in `calc_value`."""
    double_cols = {
        name: F.col(name).cast("double") for name in ("numerator", "denominator")
    }
    return fractions.withColumns(
        {**double_cols, "calc_value": percent("numerator", "denominator")}
    )


def aggregate_national(practice_fractions: DataFrame) -> DataFrame:
    """Sum practice-level fractions by measure and month, so the national value is a ratio of sums."""
    return practice_fractions.groupBy("measure_id", "month").agg(
        count("*").alias("practices"), *sum_columns("numerator", "denominator")
    )


def roll_up_by_period(
    monthly_fractions: DataFrame, period: Column, org: str = "practice"
) -> DataFrame:
    """Sum monthly fractions over a longer `period`. Populations are summed too, matching official figures."""
    return monthly_fractions.groupBy("measure_id", org, period).agg(
        count("*").alias("months"), *sum_columns("numerator", "denominator")
    )


def roll_up_by_quarter(monthly_fractions: DataFrame) -> DataFrame:
    """Roll up practice-level fractions to calendar quarters."""
    return roll_up_by_period(
        monthly_fractions, trunc("month", "quarter").alias("quarter")
    )


def values_table(warehouse: Warehouse) -> MonthlyTable:
    """Return the measure values table. Each month is sorted by `measure_id` for efficient single-measure reads."""
    return warehouse.monthly_table(
        "measure_values", VALUES_SCHEMA, sort_by=["measure_id"]
    )


def refresh_values(
    prescribing: MonthlyTable,
    measures: Sequence[Measure],
    weighted_sizes: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Recompute the stored months whose prescribing, `weighted_sizes` or `measures` changed, and return all fractions."""
    checksum = F.sum(
        xxhash64("practice", "scheme", "weighted_size").cast("decimal(38,0)")
    ).cast("string")
    # Safe to collect: there is only one row per month.
    size_versions = dict(weighted_sizes.groupBy("month").agg(checksum).collect())
    definitions_hash = hashlib.sha256(repr(list(measures)).encode()).hexdigest()
    table = values_table(warehouse)
    table.refresh(
        prescribing,
        lambda df: with_calc_value(compute_fractions(df, measures, weighted_sizes)),
        size_versions,
        definitions_hash,
    )
    # Monthly totals for a single practice have few enough digits to round-trip through a double exactly.
    decimal_cols = {
        name: F.col(name).cast(MONEY_TOTAL_TYPE)
        for name in ("numerator", "denominator")
    }
    return table.read().withColumns(decimal_cols).drop("calc_value")


def _sum_for_prefixes(metric: str, prefixes: Sequence[str]) -> Column:
    return F.sum(when(drug_codes.starts_with_any(prefixes), F.col(metric)))


def _aggregate_measure(measure: Measure) -> Column:
    """Build the aggregate expression for one measure. The numerator or denominator is null if no rows match it."""
    is_rate = measure.scheme is not None
    if is_rate:
        denominator = F.sum(
            when(F.col("scheme") == measure.scheme, F.col("weighted_size"))
        )
    else:
        denominator = _sum_for_prefixes(measure.metric, measure.denominator_prefixes)
    numerator = _sum_for_prefixes(measure.metric, measure.numerator_prefixes)
    # Cast explicitly, or type coercion would reduce the array of all measures to the smallest scale among them.
    decimal_cols = (col.cast(MONEY_TOTAL_TYPE) for col in (numerator, denominator))
    return struct(lit(measure.measure_id), lit(is_rate), *decimal_cols)


def measure_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the measure values table with the numerator, denominator and value per measure, practice and month."""
    table = values_table(Warehouse(spark, output_dir))
    table.replace(with_calc_value(load_fractions(spark, data_dir)))
    return table.read()


def measure_national(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national monthly series for every measure."""
    return with_calc_value(aggregate_national(load_fractions(spark, data_dir)))


def measure_by_ccg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return measure values per CCG and month, using point-in-time CCG membership."""
    return with_calc_value(load_fractions(spark, data_dir, org="pct"))


def measure_quarter_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return measure values per practice and calendar quarter."""
    return with_calc_value(roll_up_by_quarter(load_fractions(spark, data_dir)))
