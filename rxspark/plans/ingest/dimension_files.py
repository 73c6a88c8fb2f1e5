"""Import landed organisation, postcode, list-size, daily-quantity and drug files into typed tables.

The output tables use the names and columns of the input tables, so the warehouse can
then serve as the data directory for any job that reads them.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    expr,
    get,
    isnotnull,
    lit,
    lower,
    nullif,
    size,
    trim,
    when,
)
from pyspark.sql.types import DataType, StringType, StructField, StructType

from rxspark.functions import paths, text
from rxspark.functions.rows import explode_labels, explode_rows, map_lookup
from rxspark.operators.ranking import with_position
from rxspark.plans.ingest.ledger import adopt_log
from rxspark.plans.ingest.manifest import ImportRun, WriteStep
from rxspark.runtime import checkpoint, collect_bounded, run_concurrently
from rxspark.sources.importers import IMPORTERS, MAX_FOLDERS, Importer
from rxspark.sources.landing import read_lines
from rxspark.sources.literals import to_struct_type
from rxspark.sources.records import parse_csv_records
from rxspark.sources.storage import ParquetTable, Warehouse
from rxspark.sources.tables import SCHEMAS

PROVENANCE_SCHEMA = "folder string, path string, run int"
QUARANTINE_SCHEMA = f"line_no bigint, line string, reason string, {PROVENANCE_SCHEMA}"

_NUMERIC_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


@dataclass(frozen=True)
class FileLayout:
    """Describes how an importer's files map to an input `table`.

    `fields` gives the target column for each field of a record, or None to skip the field.
    It defaults to the table's columns in schema order. The `required` columns must not be blank.

    `header` is either a flag for whether the first line holds the column names, or the publisher's own header names.
    In a `plain` file each line is one record, fields may be space-padded, and numbers must be numeric literals.
    """

    table: str
    required: Sequence[str]
    fields: Sequence[str | None] | None = None
    header: bool | Sequence[str] = True
    plain: bool = False

    def columns(self) -> list[StructField]:
        """Return the table's columns, excluding those derived from the file path."""
        return [
            column
            for column in to_struct_type(SCHEMAS[self.table])
            if column.name not in ("folder", "source_id")
        ]

    def order(self) -> Sequence[str | None]:
        """Validate the field mapping and return the target column of each field, in file order."""
        column_names = [column.name for column in self.columns()]
        mapped_names = [name for name in self.fields or column_names if name]
        if len(set(mapped_names)) < len(mapped_names) or not set(self.required) <= set(
            mapped_names
        ) <= set(column_names):
            raise ValueError(
                f"{mapped_names} must be different columns of {self.table}, among them {list(self.required)}"
            )
        return self.fields or column_names

    def is_header(self) -> Column:
        """Return whether a record's `fields` match the expected header, ignoring case and padding."""
        header_names = self.order() if self.header is True else self.header
        checks = (
            lower(trim(get("fields", i))) == name.lower()
            for i, name in enumerate(header_names)
            if name
        )
        return reduce(operator.and_, checks, size("fields") == len(header_names))


# File layouts by importer name.
LAYOUTS = {
    "bnf_codes": FileLayout("bnf_codes", ["chapter", "chapter_code", "section"]),
    "adqs": FileLayout("adqs", ["bnf_code"]),
    "ccgs": FileLayout("org_records", ["code"]),
    "practices": FileLayout("org_records", ["code"]),
    "postcodes": FileLayout("postcodes", ["postcode"]),
    "addresses": FileLayout("org_records", ["code"]),
    "dispensing": FileLayout("org_records", ["name"]),
    "list_sizes": FileLayout("list_sizes", ["practice"]),
}


def override_layouts(
    layouts: Mapping[str, FileLayout],
    fields: Mapping[str, str] | None,
    headers: Mapping[str, str] | None,
) -> dict[str, FileLayout]:
    """Return a copy of `layouts` with command-line style string overrides applied.

    `fields` maps an importer to its columns in file order, e.g. 'code,,name' to skip the second field.
    `headers` maps it to 'none' (no header), 'names' (the column names) or comma-separated header names.
    """
    updated_layouts = dict(layouts)
    for name, field_spec in (fields or {}).items():
        updated_layouts[name] = replace(
            updated_layouts[name],
            fields=[column or None for column in field_spec.split(",")],
        )
    for name, header in (headers or {}).items():
        updated_layouts[name] = replace(
            updated_layouts[name],
            header={"none": False, "names": True}.get(header, header.split(",")),
        )
    return updated_layouts


def typed_table(
    importer: Importer, layout: FileLayout, warehouse: Warehouse
) -> ParquetTable:
    """Return an importer's typed table. Each row also records its source file `path` and import `run`."""
    name = f"{layout.table}.parquet" + (
        f"/source_id={importer.source_id}" if layout.table == "org_records" else ""
    )
    return warehouse.table(
        name,
        StructType([*layout.columns(), *to_struct_type(PROVENANCE_SCHEMA)]),
        ["folder"],
    )


def quarantine_table(importer: Importer, warehouse: Warehouse) -> ParquetTable:
    """Return an importer's table of invalid lines. `reason` is 'field_count', 'stray_quote', 'missing' or 'bad_type'."""
    return warehouse.table(f"quarantine/{importer.name}", QUARANTINE_SCHEMA, ["folder"])


def read_records(
    spark: SparkSession,
    landing_path: str,
    path_filters: Mapping[str, Column],
    layouts: Mapping[str, FileLayout],
) -> DataFrame:
    """Parse several importers' files in one scan. `path_filters` maps each `importer` to a condition on `path`."""
    lines = read_lines(
        spark,
        landing_path,
        where=reduce(operator.or_, path_filters.values()),
        keep_returns=True,
    )
    format_columns = {
        "width": map_lookup(
            "importer", {name: len(layouts[name].order()) for name in path_filters}
        ),
        "multi_line": map_lookup(
            "importer", {name: not layouts[name].plain for name in path_filters}
        ),
    }
    return parse_csv_records(
        lines.withColumn("importer", explode_labels(path_filters)).withColumns(
            format_columns
        )
    )


def cast_and_validate_records(
    records: DataFrame, layout: FileLayout, warehouse: Warehouse, *extra_columns: str
) -> DataFrame:
    """Cast records to a layout's columns, with `path` and `line_no`. Invalid ones also get `line` and `reason`.

    Headers and empty lines are kept with `is_data` false, so that every file appears in the output. A first
    line that does not match the expected header is a 'bad_header'. Strings are trimmed only for plain layouts,
    and empty fields become null. If the files have no `row_id`, IDs are assigned in path and line order,
    starting after the maximum in the warehouse's table. `extra_columns` are passed through.
    """
    columns = layout.columns()
    field_indexes = {name: i for i, name in enumerate(layout.order()) if name}
    fields = {
        column.name: get("fields", field_indexes.get(column.name, -1))
        for column in columns
    }
    if layout.plain:
        fields = {name: trim(field) for name, field in fields.items()}
    reason = when(isnotnull("reason"), col("reason"))
    values = {}
    for name in layout.required:
        reason = reason.when(text.trim_to_null(fields[name]).isNull(), "missing")
    for column in columns:
        values[column.name] = _cast_field(
            fields[column.name], column.dataType, layout.plain
        )
    for data_type in dict.fromkeys(
        column.dataType for column in columns if column.dataType != StringType()
    ):
        fields_of_type = [
            fields[column.name] for column in columns if column.dataType == data_type
        ]
        reason = reason.when(
            _any_cast_fails(fields_of_type, data_type, layout.plain), "bad_type"
        )
    if "row_id" not in field_indexes:
        records = with_position(records, [], ["path", "line_no"])
        existing_ids = warehouse.table(
            f"{layout.table}.parquet", "row_id bigint"
        ).read()
        values["row_id"] = col("position") + (
            existing_ids.agg(F.max("row_id")).first()[0] or 0
        )
    is_data = col("line") != ""
    if layout.header:
        reason = when(col("line_no") > 1, reason).when(
            ~layout.is_header(), "bad_header"
        )
        is_data &= col("line_no") > 1
    validation_columns = {"reason": when(col("line") != "", reason), "is_data": is_data}
    # In a plain projection, each value referenced by `reason` would double the constraints the optimiser infers.
    typed_df = records.select(
        explode_rows([values | validation_columns]),
        "path",
        "line_no",
        "line",
        *extra_columns,
    )
    return typed_df.withColumn("line", when(isnotnull("reason"), col("line")))


def _cast_field(field: Column, data_type: DataType, plain: bool) -> Column:
    """Cast a field, or return null. Blank fields are nulled first, as each failed cast throws a costly exception."""
    if data_type == StringType():
        return nullif(field, lit(""))
    return when(
        field.rlike(_NUMERIC_PATTERN) if plain else trim(field) != "", field
    ).try_cast(data_type)


def _any_cast_fails(
    fields: Sequence[Column], data_type: DataType, plain: bool
) -> Column:
    """Return whether any non-blank field fails to cast.

    Uses `exists` because unrolling the checks for a wide layout exceeds the JVM's method size limit.
    """
    return exists(
        array(*fields),
        lambda field: (trim(field) != "")
        & _cast_field(field, data_type, plain).isNull(),
    )


def count_records(typed_df: DataFrame) -> DataFrame:
    """Aggregate typed records by `path` into `row_count`, `bad_lines` and any header `problem`."""
    return typed_df.groupBy("path").agg(
        expr("count_if(is_data AND reason IS NULL) AS row_count"),
        expr("count_if(is_data AND reason IS NOT NULL) AS bad_lines"),
        expr("max(reason) FILTER (WHERE NOT is_data) AS problem"),
    )


def build_dimension_writers(
    run: ImportRun, layouts: Mapping[str, FileLayout]
) -> dict[str, WriteStep]:
    """Read the pending files of the importers in `layouts` and return a write step for each importer."""
    if not (
        path_filters := {
            name: run.is_pending(name) for name in layouts if name in run.folders
        }
    ):
        return {}
    records = read_records(run.spark, run.landing, path_filters, layouts)
    return {
        name: partial(
            _write_pending_folders, run, IMPORTERS[name], layouts[name], records
        )
        for name in path_filters
    }


def _write_pending_folders(
    run: ImportRun, importer: Importer, layout: FileLayout, records: DataFrame
) -> DataFrame:
    """Overwrite an importer's pending typed and quarantine partitions, skipping folders with an invalid header."""
    typed_df = cast_and_validate_records(
        records.filter(col("importer") == importer.name), layout, run.warehouse
    )
    typed_df = checkpoint(run.with_origin(typed_df))
    bad_header_df = typed_df.filter("reason = 'bad_header'").select("folder").distinct()
    rejected_folders = (
        [row.folder for row in collect_bounded(bad_header_df, MAX_FOLDERS, "folders")]
        if layout.header
        else []
    )
    for folder in rejected_folders:
        run.hold_back(importer.name, folder)
    folders = [
        folder
        for folder in run.folders[importer.name]
        if folder not in rejected_folders
    ]
    rows = typed_df.filter(col("is_data") & ~col("folder").isin(rejected_folders))
    table = typed_table(importer, layout, run.warehouse)
    quarantine = quarantine_table(importer, run.warehouse)
    run_concurrently(
        run.spark,
        lambda: table.replace_partitions(rows.filter("reason IS NULL"), folders),
        lambda: quarantine.replace_partitions(
            rows.filter("reason IS NOT NULL"), folders
        ),
    )
    folder_problem = when(paths.folder("path").isin(rejected_folders), "folder_refused")
    return count_records(typed_df).withColumn(
        "problem", coalesce("problem", folder_problem)
    )


def dimension_files_import(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    log_dir: str | None = None,
    before: date | None = None,
    layouts: Mapping[str, FileLayout] = LAYOUTS,
    fields: Mapping[str, str] | None = None,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Import the pending dimension files under `<data_dir>/landing` and return them with the run number.

    The import log is stored in `log_dir`, which defaults to the warehouse. `before` defers folders from
    that month onwards to a later run. `fields` and `headers` override the file layouts, e.g.
    practices=code,name,,postcode and practices=none.

    Invalid lines go to `quarantine/<importer>`. A folder containing a file without the expected header stays
    pending and is listed in the `refused_files` report. Sources with a faulty log are listed in `faulty_logs`.
    """
    warehouse = Warehouse(spark, output_dir)
    layouts = override_layouts(layouts, fields, headers)
    log = adopt_log(data_dir, Warehouse(spark, log_dir or warehouse.root))
    run = ImportRun(f"{data_dir}/landing", warehouse, log, layouts, before)
    run.execute(build_dimension_writers(run, layouts))
    return run.pending_files()
