"""Import list-size files using the age bands declared in their headers, and weight those bands.

Publishers have used both five-year and ten-year bands, and neither necessarily aligns with the weighting age ranges.
A band's weight is therefore the mean over its ages, so each range contributes in proportion to its overlap with the band.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    coalesce,
    col,
    collect_list,
    exists,
    expr,
    get,
    inline,
    isnull,
    lit,
    lower,
    nullif,
    rtrim,
    size,
    struct,
    transform,
    trim,
    when,
)

from rxspark.functions import paths, text
from rxspark.operators.newest import get_latest_records
from rxspark.plans.ingest.dimension_files import (
    PROVENANCE_SCHEMA,
    QUARANTINE_SCHEMA,
    count_records,
)
from rxspark.plans.ingest.ledger import adopt_log
from rxspark.plans.ingest.manifest import ImportRun
from rxspark.plans.measures.population import (
    MAX_WEIGHT_ROWS,
    load_weighting_schemes,
    expand_to_monthly_sizes,
    apply_list_weights,
)
from rxspark.runtime import (
    broadcast_if_small,
    checkpoint,
    collect_bounded,
    run_concurrently,
)
from rxspark.sources.importers import LIST_SIZES, MAX_FOLDERS
from rxspark.sources.landing import is_data_line, read_lines
from rxspark.sources.literals import create_literal_df
from rxspark.sources.records import parse_csv_records, strip_bom
from rxspark.sources.storage import ParquetTable, Warehouse
from rxspark.sources.tables import load, load_or_empty

# Accepted header names for the practice and CCG columns. Band columns look like male_5_9, MALE_5-9, male_5 or male_95+.
PRACTICE_HEADERS = ("practice", "practice_code", "gp_practice_code")
CCG_HEADERS = ("pct", "ccg", "ccg_code")
_BAND_PATTERN = r"^(male|female)_(\d{1,3})(?:[_-](\d{1,3})|(_plus|\+))?\z"

MAX_BANDS = 10_000

LIST_SIZES_IMPORTER = "list_sizes"

_AGE_RANGE_SCHEMA = "sex string, age_from int, age_to int"
_WEIGHT_SCALE = 9


def band_counts_table(warehouse: Warehouse) -> ParquetTable:
    """Return the table of patient counts by practice, folder, sex and age range. `age_to` is inclusive, or null if open-ended."""
    return warehouse.table(
        "list_size_bands",
        f"practice string, pct string, {_AGE_RANGE_SCHEMA}, patients bigint, {PROVENANCE_SCHEMA}",
    )


def band_sizes_table(warehouse: Warehouse) -> ParquetTable:
    """Return the table of `bands` per sex, total `patients` and `weighted_size` by practice, folder and scheme."""
    metrics_schema = "bands int, patients bigint, weighted_size decimal(28,3)"
    return warehouse.table(
        "weighted_band_sizes",
        f"practice string, folder string, scheme string, {metrics_schema}",
    )


def parse_headers(lines: DataFrame) -> DataFrame:
    """Parse each file's first line into its `width`, practice and CCG column indexes, `bands` and any `problem`.

    The problem is 'no_header' if the line lacks a practice column or has no band columns. It is 'bad_bands' if two
    bands for the same sex overlap, an age range is reversed, or a column name has a band prefix but cannot be parsed.
    """
    sex, age_from, age_to, open_ended_suffix = (
        f"regexp_extract(title, r'{_BAND_PATTERN}', {group})" for group in range(1, 5)
    )
    upper_bound = f"if({open_ended_suffix} = '', coalesce(try_cast({age_to} AS int), try_cast({age_from} AS int)), NULL)"
    band = f"named_struct('at', at, 'sex', {sex}, 'age_from', try_cast({age_from} AS int), 'age_to', {upper_bound})"
    overlaps = "b.at != a.at AND b.sex = a.sex AND b.age_from BETWEEN a.age_from AND coalesce(a.age_to, b.age_from)"
    has_invalid_bands = f"exists(bands, a -> a.sex = '' OR a.age_to < a.age_from OR exists(bands, b -> {overlaps}))"
    column_names = text.csv_fields(lower(rtrim(strip_bom(), lit("\r"))))
    return (
        lines.filter("line_no = 1")
        .select(
            "path", transform(column_names, lambda name: trim(name)).alias("titles")
        )
        .select(
            "path",
            size("titles").alias("width"),
            _find_column_index(PRACTICE_HEADERS).alias("practice_at"),
            _find_column_index(CCG_HEADERS).alias("pct_at"),
            expr(
                rf"transform(titles, (title, at) -> if(title RLIKE r'^(fe)?male_\d', {band}, NULL)) AS bands"
            ),
        )
        .withColumn("bands", array_compact("bands"))
        .withColumn(
            "problem", when(expr("practice_at IS NULL OR size(bands) = 0"), "no_header")
        )
        .withColumn(
            "problem", coalesce("problem", when(expr(has_invalid_bands), "bad_bands"))
        )
    )


def compute_band_weights(bands: DataFrame, list_weights: DataFrame) -> DataFrame:
    """Compute the `weight` of each distinct band for every `scheme` in the latest edition of the weights.

    Each age uses the weight of the last range that contains it, or 0 if there is none. A band's weight is
    the mean over its ages; an open-ended band uses the weight of its lowest age.
    """
    weight_rows = collect_bounded(list_weights, MAX_WEIGHT_ROWS, "list weights")
    latest_edition = max((row.folder for row in weight_rows), default=None)
    ranges_by_scheme = {}
    for row in sorted(
        (row for row in weight_rows if row.folder == latest_edition),
        key=lambda row: -row.row_id,
    ):
        ranges_by_scheme.setdefault(row.scheme, []).append(row)
    distinct_bands = collect_bounded(
        bands.select("sex", "age_from", "age_to").distinct(), MAX_BANDS, "age bands"
    )
    weights = [
        (*band, scheme, _compute_mean_weight(band, ranges))
        for band in distinct_bands
        for scheme, ranges in ranges_by_scheme.items()
    ]
    return create_literal_df(
        bands.sparkSession,
        weights,
        f"{_AGE_RANGE_SCHEMA}, scheme string, weight decimal(17,{_WEIGHT_SCALE})",
    )


def aggregate_band_counts(counts: DataFrame, weights: DataFrame) -> DataFrame:
    """Sum raw and weighted patient counts by practice, folder and scheme, using weights from `compute_band_weights`."""
    band = struct("sex", "age_from", "age_to").alias("band")
    return (
        counts.select("practice", "folder", "patients", band)
        .join(broadcast_if_small(weights.select(band, "scheme", "weight")), "band")
        .groupBy("practice", "folder", "scheme")
        .agg(
            expr(
                "int(greatest(count_if(band.sex = 'male'), count_if(band.sex = 'female'))) AS bands"
            ),
            expr("sum(patients) AS patients"),
            expr(
                "CAST(sum(CAST(patients AS decimal(19,0)) * weight) AS decimal(28,3)) AS weighted_size"
            ),
        )
    )


def compute_monthly_band_sizes(
    warehouse: Warehouse, list_sizes: DataFrame, list_weights: DataFrame
) -> DataFrame:
    """Compute each practice's `patients` and `weighted_size` by month and scheme, regardless of the source age bands.

    Imported bands are reweighted on every call, so they pick up new editions of the weights. Their folders override
    the matching folders in `list_sizes`, and all lists are then mapped to months as in `select_monthly_lists`.
    """
    counts = band_counts_table(warehouse).read()
    list_keys = ["practice", "folder"]
    list_attributes = counts.groupBy(*list_keys).agg(
        F.max("pct").alias("pct"), lit(0).alias("row_id")
    )
    banded_sizes = (
        aggregate_band_counts(counts, compute_band_weights(counts, list_weights))
        .groupBy(*list_keys, "patients")
        .agg(collect_list(struct("scheme", "weighted_size")).alias("sizes"))
        .join(list_attributes, list_keys)
    )
    fallback_sizes = list_sizes.join(
        broadcast_if_small(counts.select("folder").distinct()), "folder", "left_anti"
    )
    monthly_sizes = expand_to_monthly_sizes(
        apply_list_weights(
            fallback_sizes, load_weighting_schemes(list_weights)
        ).unionByName(banded_sizes)
    )
    return monthly_sizes.withColumn(
        "weighted_size", col("weighted_size").cast("decimal(28,3)")
    )


def _find_column_index(candidate_names: Sequence[str]) -> Column:
    positions = (
        nullif(array_position("titles", name), lit(0)) for name in candidate_names
    )
    return (coalesce(*positions) - 1).cast("int")


def _compute_mean_weight(band: Row, ranges_latest_first: Sequence[Row]) -> Decimal:
    """Return the mean weight over a band's ages, using the latest range that covers each age."""
    ages = range(
        band.age_from, (band.age_from if band.age_to is None else band.age_to) + 1
    )
    uncovered_ages, total = set(ages), Decimal(0)
    for row in (row for row in ranges_latest_first if row.sex == band.sex):
        overlap = {
            age
            for age in uncovered_ages
            if row.age_from <= age and (row.age_to is None or age <= row.age_to)
        }
        uncovered_ages, total = uncovered_ages - overlap, total + len(overlap) * (
            row.weight or 0
        )
    return round(total / len(ages), _WEIGHT_SCALE)


def store_bands(run: ImportRun, list_weights: DataFrame) -> DataFrame:
    """Parse and write a run's list-size files using their header bands. A folder is marked refused if any of its files is."""
    lines = checkpoint(
        read_lines(
            run.spark,
            run.landing,
            LIST_SIZES,
            run.is_pending(LIST_SIZES_IMPORTER),
            keep_returns=True,
        )
    )
    headers = broadcast_if_small(parse_headers(lines))
    valid_headers = headers.filter("problem IS NULL")
    records = parse_csv_records(
        lines.join(
            valid_headers.selectExpr("path", "width", "true AS multi_line"), "path"
        )
    )
    patients_expr = (
        "try_cast(coalesce(nullif(trim(get(fields, band.at)), ''), '0') AS bigint)"
    )
    parsed_columns = {
        "practice": get("fields", "practice_at"),
        "pct": text.trim_to_null(get("fields", "pct_at")),
        "counts": expr(
            f"transform(bands, band -> struct(band, {patients_expr} AS patients))"
        ),
        "is_data": is_data_line(),
    }
    error_reason = when(trim("practice") == "", "missing").when(
        exists("counts.patients", isnull), "bad_type"
    )
    typed_df = records.join(valid_headers.drop("width"), "path").withColumns(
        parsed_columns
    )
    typed_df = typed_df.withColumn(
        "reason", when(col("is_data"), coalesce("reason", error_reason))
    )
    typed_df = checkpoint(
        run.with_origin(
            typed_df.select("path", "line_no", "line", "reason", *parsed_columns)
        )
    )

    latest_df = get_latest_records(
        typed_df.filter("is_data AND reason IS NULL").drop("line"),
        ["practice", "folder"],
        ["path", "line_no"],
    )
    counts_table = band_counts_table(run.warehouse)
    quarantine_table = run.warehouse.table(
        "quarantine/list_size_bands", QUARANTINE_SCHEMA
    )
    weights, *_ = run_concurrently(
        run.spark,
        lambda: compute_band_weights(
            valid_headers.select(inline("bands")), list_weights
        ),
        lambda: counts_table.replace(
            latest_df.select("*", inline("counts")).select("*", "band.*")
        ),
        lambda: quarantine_table.replace(typed_df.dropna(subset="reason")),
    )
    band_sizes_table(run.warehouse).replace(
        aggregate_band_counts(counts_table.read(), weights)
    )
    rejected_files = headers.dropna(subset="problem").selectExpr(
        "path", "0L AS row_count", "0L AS bad_lines", "problem"
    )
    for row in collect_bounded(
        rejected_files.select(paths.folder("path")).distinct(), MAX_FOLDERS, "folders"
    ):
        run.hold_back(LIST_SIZES_IMPORTER, row[0])
    return count_records(typed_df).unionByName(rejected_files)


def list_size_bands_import(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    log_dir: str | None = None,
    weights_dir: str | None = None,
) -> DataFrame:
    """Import all list-size files under `<data_dir>/landing` using their header bands, and return the weighted sizes.

    These files are corrected in place, so every run reloads all folders. Files are dated only by their folder.
    Rows are deduplicated by practice and folder, keeping the last line, and blank counts are treated as 0.
    Invalid lines go to `quarantine/list_size_bands`, and files with a missing header or overlapping bands are
    listed in the `refused_files` report. The `list_weights` table is read from `weights_dir` (default: the data
    directory), and the import log is stored in `log_dir` (default: the warehouse).
    """
    warehouse = Warehouse(spark, output_dir)
    list_weights = load(spark, weights_dir or data_dir, "list_weights")
    log = adopt_log(data_dir, Warehouse(spark, log_dir or warehouse.root))
    run = ImportRun(f"{data_dir}/landing", warehouse, log, [LIST_SIZES_IMPORTER])
    run.execute({LIST_SIZES_IMPORTER: lambda: store_bands(run, list_weights)})
    return band_sizes_table(warehouse).read()


def banded_practice_statistics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    weights_dir: str | None = None,
) -> DataFrame:
    """Rebuild each practice's weighted population by month and scheme from landed list-size files with any age bands.

    Files are imported with `list_size_bands_import`. Other folders fall back to the data directory's `list_sizes`, if present.
    """
    warehouse = Warehouse(spark, output_dir)
    list_weights = load(spark, weights_dir or data_dir, "list_weights")
    list_size_bands_import(spark, data_dir, warehouse.root, weights_dir=weights_dir)
    sizes = compute_monthly_band_sizes(
        warehouse, load_or_empty(spark, data_dir, "list_sizes"), list_weights
    )
    return warehouse.publish("practice_statistics", sizes)
