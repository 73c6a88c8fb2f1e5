"""Monthly spending series over the last five years, for any selection of drugs and organisations.

Cost is summed exactly and rounded once, when formatted for output. Months with no prescribing are omitted.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from rxspark.functions import drug_codes, months
from rxspark.functions.amounts import SPENDING_COLUMNS, fixed, sum_columns
from rxspark.functions.months import DEFAULT_ANCHOR
from rxspark.functions.rows import explode_labels, explode_rows
from rxspark.sources import files
from rxspark.sources.storage import Warehouse, clustered_writer
from rxspark.sources.tables import load


@dataclass(frozen=True)
class Selection:
    """Filter criteria for prescribing rows. Empty fields are ignored.

    A row's drug matches if it is in `presentations` or starts with one of `prefixes`. `ccgs` is matched
    against the CCG recorded on the row, not the practice's current CCG.
    """

    presentations: Sequence[str] = ()
    prefixes: Sequence[str] = ()
    practices: Sequence[str] = ()
    ccgs: Sequence[str] = ()

    def condition(self) -> Column:
        """Return the criteria as a predicate that Spark pushes down to the scan."""
        drug_filters = (
            [col("bnf_code").isin(*self.presentations)] if self.presentations else []
        )
        drug_filters += (
            [drug_codes.starts_with_any(self.prefixes)] if self.prefixes else []
        )
        filters = [reduce(operator.or_, drug_filters)] if drug_filters else []
        filters += [col("practice").isin(*self.practices)] if self.practices else []
        filters += [col("pct").isin(*self.ccgs)] if self.ccgs else []
        return reduce(operator.and_, filters) if filters else lit(True)


STATINS = ("0212000B0", "0212000C0", "0212000M0", "0212000X0", "0212000Y0")

# The ten series that are recomputed after each import and reconciled with the served data.
CHECK_SERIES = {
    "presentation_by_all": Selection(presentations=["0501013B0AAAAAA"]),
    "chemical_by_all": Selection(prefixes=["0407010F0"]),
    "bnf_section_by_all": Selection(prefixes=["0702"]),
    "presentation_by_one_practice": Selection(
        presentations=["0703021Q0BBAAAA"], practices=["A81015"]
    ),
    "chemical_by_one_practice": Selection(prefixes=["0212000AA"], practices=["A81015"]),
    "multiple_chemicals_by_one_practice": Selection(
        prefixes=STATINS, practices=["C85020"]
    ),
    "bnf_section_by_one_practice": Selection(prefixes=["0304"], practices=["L84077"]),
    "presentation_by_one_ccg": Selection(
        presentations=["0403030E0AAAAAA"], ccgs=["10Q"]
    ),
    "chemical_by_one_ccg": Selection(prefixes=["0212000AA"], ccgs=["10Q"]),
    "bnf_section_by_one_ccg": Selection(prefixes=["0801"], ccgs=["10Q"]),
}

# The two dimensions of the spending matrix. Each has unfiltered, single-value and multi-value scopes.
ORG_SCOPES = {
    "all": Selection(),
    "practice": Selection(practices=["A81015"]),
    "practices": Selection(practices=["A81015", "C85020", "L84077"]),
    "ccg": Selection(ccgs=["10Q"]),
    "ccgs": Selection(ccgs=["10Q", "00U", "00Z"]),
}
CODE_SCOPES = {
    "all": Selection(),
    "presentation": Selection(presentations=["0501013B0AAAAAA"]),
    "presentations": Selection(presentations=["0501013B0AAAAAA", "0703021Q0BBAAAA"]),
    "chemical": Selection(prefixes=["0407010F0"]),
    "chemicals": Selection(prefixes=STATINS),
    "section": Selection(prefixes=["0702"]),
    "sections": Selection(prefixes=["0702", "0304", "0801"]),
}

# Drug codes included in the standard CSV export.
EXPORT_CODES = ("0212", "0212000B0", "0407010F0", "0501", "0501013B0AAAAAA")


def spending(
    prescribing: DataFrame,
    selection: Selection = Selection(),
    anchor: date = DEFAULT_ANCHOR,
    by: Sequence[str] = (),
    until: date | None = None,
) -> DataFrame:
    """Aggregate the selected rows by month and, optionally, by the columns in `by` (`practice` or `pct`).

    The series starts after `anchor` minus five years. It has no upper bound unless `until` (inclusive) is given.
    """
    filtered = prescribing.filter(selection.condition() & months.in_window(anchor))
    if until is not None:
        filtered = filtered.filter(col("month") <= until)
    return _aggregate_and_format(filtered, *by, "month").orderBy(*by, "month")


def compute_named_series(
    prescribing: DataFrame, selections: Mapping[str, Selection], anchor: date
) -> DataFrame:
    """Compute several series in one scan, each labelled with its name in `series`."""
    conditions = {name: selection.condition() for name, selection in selections.items()}
    filtered = prescribing.filter(
        reduce(operator.or_, conditions.values()) & months.in_window(anchor)
    )
    return _aggregate_and_format(
        filtered.withColumn("series", explode_labels(conditions)), "series", "month"
    )


def compute_scope_matrix(
    prescribing: DataFrame,
    org_scopes: Mapping[str, Selection] = ORG_SCOPES,
    code_scopes: Mapping[str, Selection] = CODE_SCOPES,
    anchor: date = DEFAULT_ANCHOR,
) -> DataFrame:
    """Compute a series for every combination of organisation scope and drug scope.

    Each organisation in a scope gets its own series, while a scope's drugs are summed. Rows are
    pre-aggregated by the scopes they match, so only those few totals are exploded across the combinations.
    """
    org_columns = {
        f"_org{i}": _org_in_scope(scope) for i, scope in enumerate(org_scopes.values())
    }
    drug_flags = {
        f"_drugs{i}": scope.condition() for i, scope in enumerate(code_scopes.values())
    }
    totals = (
        prescribing.filter(months.in_window(anchor))
        .withColumns(org_columns | drug_flags)
        .groupBy("month", *org_columns, *drug_flags)
        .agg(*sum_columns(*SPENDING_COLUMNS))
    )
    exploded = (
        totals.select(
            "*",
            explode_rows(
                {"org_scope": name, "org": col(org)}
                for name, org in zip(org_scopes, org_columns)
            ),
        )
        .filter("org IS NOT NULL")
        .withColumn(
            "code_scope",
            explode_labels(
                {name: col(flag) for name, flag in zip(code_scopes, drug_flags)}
            ),
        )
    )
    return _aggregate_and_format(exploded, "org_scope", "code_scope", "org", "month")


def export_series(
    prescribing: DataFrame,
    codes: Sequence[str],
    path: str,
    anchor: date = DEFAULT_ANCHOR,
) -> None:
    """Write the series of every CCG and practice for the drug `codes` as CSV, overwriting any previous export.

    The output is partitioned by `org_type`. Each series is contained in a single file, sorted by month.
    """
    filtered = prescribing.filter(
        drug_codes.starts_with_any(codes) & months.in_window(anchor)
    )
    organisations = [
        {"org_type": "ccg", "org": col("pct")},
        {"org_type": "practice", "org": col("practice")},
    ]
    series = _aggregate_and_format(
        filtered.select("month", *SPENDING_COLUMNS, explode_rows(organisations)),
        "org_type",
        "org",
        "month",
    )
    repartitioned = series.withColumnRenamed("month", "date").repartition(
        "org_type", "org"
    )
    with files.replacing(prescribing.sparkSession, path) as staging_path:
        clustered_writer(
            repartitioned, ["org_type"], ["org", "date"], rebalance=False
        ).csv(staging_path, **files.CSV_OPTIONS)


def read_exported_series(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV output of `export_series`, with every column as a string."""
    columns = ("org_type", "org", "date", *SPENDING_COLUMNS)
    exported = files.read_csv(
        spark, path, ", ".join(f"{name} string" for name in columns), multi_line=True
    )
    return exported.select(*columns).fillna("", "org")


def _org_in_scope(scope: Selection) -> Column:
    """Return a row's organisation key for a scope, or null if the row is out of scope."""
    org = (
        col("practice") if scope.practices else col("pct") if scope.ccgs else lit("all")
    )
    return when(scope.condition(), org)


def _aggregate_and_format(df: DataFrame, *keys: str) -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg(*sum_columns(*SPENDING_COLUMNS))
        .withColumn("actual_cost", fixed("actual_cost"))
    )


def _compute_check_series(
    spark: SparkSession, data_dir: str, name: str, anchor: date
) -> DataFrame:
    return spending(load(spark, data_dir, "prescribing"), CHECK_SERIES[name], anchor)


def presentation_by_all(
    spark: SparkSession, data_dir: str, anchor: date = DEFAULT_ANCHOR
) -> DataFrame:
    """Report national monthly spending on one presentation."""
    return _compute_check_series(spark, data_dir, "presentation_by_all", anchor)


def chemical_by_all(
    spark: SparkSession, data_dir: str, anchor: date = DEFAULT_ANCHOR
) -> DataFrame:
    """Report national monthly spending on one chemical."""
    return _compute_check_series(spark, data_dir, "chemical_by_all", anchor)


def bnf_section_by_all(
    spark: SparkSession, data_dir: str, anchor: date = DEFAULT_ANCHOR
) -> DataFrame:
    """Report national monthly spending on one drug section."""
    return _compute_check_series(spark, data_dir, "bnf_section_by_all", anchor)


def presentation_by_one_practice(
    spark: SparkSession, data_dir: str, anchor: date = DEFAULT_ANCHOR
) -> DataFrame:
    """Report one practice's monthly spending on one presentation."""
    return _compute_check_series(
        spark, data_dir, "presentation_by_one_practice", anchor
    )


def chemical_by_one_practice(
    spark: SparkSession, data_dir: str, anchor: date = DEFAULT_ANCHOR
) -> DataFrame:
    """Report one practice's monthly spending on one chemical."""
    return _compute_check_series(spark, data_dir, "chemical_by_one_practice", anchor)


def multiple_chemicals_by_one_practice(
    spark: SparkSession, data_dir: str, anchor: date = DEFAULT_ANCHOR
) -> DataFrame:
    """Report one practice's combined monthly spending on five chemicals."""
    return _compute_check_series(
        spark, data_dir, "multiple_chemicals_by_one_practice", anchor
    )


def bnf_section_by_one_practice(
    spark: SparkSession, data_dir: str, anchor: date = DEFAULT_ANCHOR
) -> DataFrame:
    """Report one practice's monthly spending on one drug section."""
    return _compute_check_series(spark, data_dir, "bnf_section_by_one_practice", anchor)


def presentation_by_one_ccg(
    spark: SparkSession, data_dir: str, anchor: date = DEFAULT_ANCHOR
) -> DataFrame:
    """Report one CCG's monthly spending on one presentation."""
    return _compute_check_series(spark, data_dir, "presentation_by_one_ccg", anchor)


def chemical_by_one_ccg(
    spark: SparkSession, data_dir: str, anchor: date = DEFAULT_ANCHOR
) -> DataFrame:
    """Report one CCG's monthly spending on one chemical."""
    return _compute_check_series(spark, data_dir, "chemical_by_one_ccg", anchor)


def bnf_section_by_one_ccg(
    spark: SparkSession, data_dir: str, anchor: date = DEFAULT_ANCHOR
) -> DataFrame:
    """Report one CCG's monthly spending on one drug section."""
    return _compute_check_series(spark, data_dir, "bnf_section_by_one_ccg", anchor)


def spending_matrix(
    spark: SparkSession, data_dir: str, anchor: date = DEFAULT_ANCHOR
) -> DataFrame:
    """Report spending series for all 35 combinations of five organisation scopes and seven drug scopes."""
    return compute_scope_matrix(load(spark, data_dir, "prescribing"), anchor=anchor)


def spending_csv_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    codes: Sequence[str] = EXPORT_CODES,
    anchor: date = DEFAULT_ANCHOR,
) -> DataFrame:
    """Export every CCG's and practice's series for a list of drug codes as CSV."""
    path = Warehouse(spark, output_dir).path("exports/spending")
    export_series(load(spark, data_dir, "prescribing"), codes, path, anchor)
    return read_exported_series(spark, path)
