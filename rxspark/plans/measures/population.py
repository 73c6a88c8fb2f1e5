"""Monthly registered patient counts, unweighted and weighted by age and sex.

List sizes arrive in quarterly files with no date column. A file's folder is named after the last of
the three months it covers, so each list is backfilled within that period and gaps are left unfilled.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import add_months, array, col, expr, inline, lag, lit, struct

from rxspark.functions import months
from rxspark.functions.amounts import safe_divide, sum_columns
from rxspark.operators.newest import ARRIVAL_ORDER, get_latest_records
from rxspark.runtime import collect_bounded
from rxspark.sources.literals import empty
from rxspark.sources.storage import Warehouse
from rxspark.sources.tables import AGE_SEX_BANDS, load

# The weighting scheme used to adjust overall cost for age and sex.
COST_SCHEME = "astro_pu"

MAX_WEIGHT_ROWS = 100_000

WEIGHTED_SIZE_SCHEMA = "practice string, month date, scheme string, pct string, patients bigint, weighted_size decimal(28,2)"


@dataclass(frozen=True)
class WeightingScheme:
    """A scheme's weights, to two decimal places, keyed by the count columns of a list-size file."""

    scheme: str
    weights: dict[str, Decimal]

    def hundredths(self) -> str:
        """Return SQL for the weighted list size in integer hundredths, which is exact and faster than decimals."""
        return " + ".join(
            f"coalesce({band}, 0) * {int(weight * 100)}L"
            for band, weight in self.weights.items()
        )


def load_weighting_schemes(list_weights: DataFrame) -> list[WeightingScheme]:
    """Load the latest version of the weights (a few dozen rows) and map its age ranges to the count columns.

    Each band uses the last weight whose age range contains the band's lower bound, defaulting to 0.
    """
    rows = collect_bounded(list_weights, MAX_WEIGHT_ROWS, "list weights")
    latest_folder = max((row.folder for row in rows), default=None)
    schemes: dict[str, dict[str, Decimal]] = {}
    for row in sorted(
        (row for row in rows if row.folder == latest_folder), key=lambda row: row.row_id
    ):
        weights = schemes.setdefault(
            row.scheme, dict.fromkeys(AGE_SEX_BANDS, Decimal(0))
        )
        for band, (sex, age) in AGE_SEX_BANDS.items():
            if (
                sex == row.sex
                and row.age_from <= age
                and (row.age_to is None or age <= row.age_to)
            ):
                weights[band] = row.weight or Decimal(0)
    return [WeightingScheme(scheme, weights) for scheme, weights in schemes.items()]


def total_patients() -> Column:
    """Sum the patient counts across all age and sex bands, treating nulls as 0."""
    return expr(" + ".join(f"coalesce({band}, 0L)" for band in AGE_SEX_BANDS))


def select_monthly_lists(list_sizes: DataFrame, folder_shift: int = 0) -> DataFrame:
    """Select one list per practice and `month`: the latest record in the earliest folder covering that month.

    Use `folder_shift=2` for sources whose folders are named after the first of their three months.
    """
    dated_df = list_sizes.withColumn(
        "last_month", add_months(months.from_folder("folder"), folder_shift)
    )
    latest_df = get_latest_records(
        dated_df.filter("practice IS NOT NULL"), ["last_month", "practice"], ["row_id"]
    )
    covered_until = lag("last_month").over(
        Window.partitionBy("practice").orderBy("last_month")
    )
    return (
        latest_df.withColumn("covered_until", covered_until)
        .selectExpr(
            "*",
            "explode(array(add_months(last_month, -2), add_months(last_month, -1), last_month)) AS month",
        )
        .filter(
            "month IS NOT NULL AND (covered_until IS NULL OR month > covered_until)"
        )
        .drop("last_month", "covered_until")
    )


def unpivot_list_sizes(list_sizes: DataFrame, folder_shift: int = 0) -> DataFrame:
    """Unpivot wide quarterly lists to one row per practice, month, sex and age band."""
    stack_args = ", ".join(
        f"'{sex}', {age}, bigint({band})" for band, (sex, age) in AGE_SEX_BANDS.items()
    )
    return select_monthly_lists(list_sizes, folder_shift).selectExpr(
        "practice",
        "month",
        f"stack({len(AGE_SEX_BANDS)}, {stack_args}) AS (sex, age_from, patients)",
        "folder",
        "pct",
    )


def apply_list_weights(
    list_sizes: DataFrame, schemes: Sequence[WeightingScheme]
) -> DataFrame:
    """Replace the band counts with total `patients` and a `sizes` array holding a `weighted_size` per `scheme`."""
    sizes = (
        struct(lit(scheme.scheme), expr(f"({scheme.hundredths()}) * 0.01"))
        for scheme in schemes
    )
    sizes = array(*sizes).cast(
        "array<struct<scheme:string,weighted_size:decimal(28,2)>>"
    )
    return list_sizes.select(
        "practice",
        "pct",
        *ARRIVAL_ORDER,
        total_patients().alias("patients"),
        sizes.alias("sizes"),
    )


def compute_weighted_sizes(
    list_sizes: DataFrame, schemes: Sequence[WeightingScheme], folder_shift: int = 0
) -> DataFrame:
    """Compute `patients` and `weighted_size` per practice, month and scheme."""
    if not schemes:
        return empty(list_sizes.sparkSession, WEIGHTED_SIZE_SCHEMA)
    return expand_to_monthly_sizes(
        apply_list_weights(list_sizes, schemes), folder_shift
    )


def expand_to_monthly_sizes(
    weighted_lists: DataFrame, folder_shift: int = 0
) -> DataFrame:
    """Explode the output of `apply_list_weights` to one row per practice, covered month and scheme."""
    monthly_df = select_monthly_lists(weighted_lists, folder_shift).select(
        "*", inline("sizes")
    )
    return monthly_df.select(
        "practice", "month", "scheme", "pct", "patients", "weighted_size"
    )


def load_weighted_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the list sizes and latest weights from `data_dir` and compute the weighted sizes."""
    return compute_weighted_sizes(
        load(spark, data_dir, "list_sizes"),
        load_weighting_schemes(load(spark, data_dir, "list_weights")),
    )


def compute_costs_per_patient(
    prescribing: DataFrame, weighted_sizes: DataFrame
) -> DataFrame:
    """Compute each practice's monthly cost per patient and per weighted patient.

    Practices with no matching list size keep their cost and have null rates.
    """
    population_df = weighted_sizes.filter(col("scheme") == COST_SCHEME).selectExpr(
        "practice", "month", "patients", "weighted_size AS astro_pu"
    )
    return (
        prescribing.groupBy("practice", "month")
        .agg(*sum_columns("actual_cost"))
        .join(population_df, ["practice", "month"], "left")
        .withColumn("cost_per_patient", safe_divide("actual_cost", "patients"))
        .withColumn("cost_per_astro_pu", safe_divide("actual_cost", "astro_pu"))
    )


def list_sizes_monthly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the table of monthly patient counts by sex and age band from all list-size files."""
    counts_df = unpivot_list_sizes(load(spark, data_dir, "list_sizes"))
    return Warehouse(spark, output_dir).publish("list_sizes_monthly", counts_df)


def weighted_list_size(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the practice statistics table: weighted population per practice, month and scheme."""
    return Warehouse(spark, output_dir).publish(
        "practice_statistics", load_weighted_sizes(spark, data_dir)
    )


def cost_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each practice's monthly cost per patient, unadjusted and adjusted for age and sex."""
    return compute_costs_per_patient(
        load(spark, data_dir, "prescribing"), load_weighted_sizes(spark, data_dir)
    )
