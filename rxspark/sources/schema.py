"""File schema definitions, with typed parsing and validation of CSV lines.

Spark's CSV reader does not enforce required columns or report which field of a line is invalid,
so lines are cast and validated here. Types are never inferred: a code such as `0702` stays a string.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, nullif, size, when

from rxspark.functions import months
from rxspark.functions.amounts import MONEY_TYPE
from rxspark.functions.rows import explode_rows
from rxspark.functions.text import csv_fields
from rxspark.sources.landing import is_data_line


def _parse_string(text: Column) -> Column:
    return nullif(text, lit(""))


def _parse_integer(text: Column) -> Column:
    return when(text.rlike(r"^[+-]?\d+\z"), text).try_cast("bigint")


def _parse_decimal(text: Column) -> Column:
    return when(text.rlike(r"^[+-]?\d+(\.\d+)?\z"), text).try_cast(MONEY_TYPE)


# Each parser takes trimmed text and returns null if it is empty or malformed. Columns declared as
# floats hold monetary values, so they are also parsed as decimals.
_TYPE_PARSERS = {
    "string": _parse_string,
    "integer": _parse_integer,
    "decimal": _parse_decimal,
    "float": _parse_decimal,
    "month": months.from_period,
}
_MODES = ("required", "nullable")


@dataclass(frozen=True)
class Field:
    """A column definition, matched to the file's columns by its position in the schema."""

    name: str
    type: str = "string"
    mode: str = "nullable"

    def __post_init__(self) -> None:
        if self.type not in _TYPE_PARSERS:
            raise ValueError(
                f"field {self.name}: type {self.type!r} is not one of {', '.join(_TYPE_PARSERS)}"
            )
        if self.mode not in _MODES:
            raise ValueError(
                f"field {self.name}: mode {self.mode!r} is not one of {', '.join(_MODES)}"
            )


Schema = Sequence[Field]


def build_schema(columns: Iterable[Mapping[str, str]]) -> Schema:
    """Build a schema from mappings of `name`, `type` and optional `mode`, as stored in a JSON schema file."""
    return tuple(
        Field(c["name"], c["type"].lower(), c.get("mode", "nullable").lower())
        for c in columns
    )


def parse_lines(lines: DataFrame, schema: Schema, all_lines: bool = False) -> DataFrame:
    """Parse data lines into one trimmed, typed column per field, plus a `valid` flag.

    With `all_lines`, headers and empty lines are kept with a null `valid`, so files without data still appear.
    """
    split_df = (lines if all_lines else lines.filter(is_data_line())).withColumn(
        "_fields", csv_fields("line")
    )
    typed_cols = {
        field.name: _TYPE_PARSERS[field.type](_get_field_text(i))
        for i, field in enumerate(schema)
    }
    is_well_formed = size("_fields") == len(schema)
    for i, field in enumerate(schema):
        if field.mode == "nullable" and field.type != "string":
            is_well_formed &= _validate_field(field, _get_field_text(i)).isNull()
    # Predicates are not pushed down through a generator, so downstream filters do not parse the line again.
    typed_df = split_df.select(
        *lines.columns, explode_rows([{**typed_cols, "valid": is_well_formed}])
    )
    not_null_checks = [
        f"`{field.name}` IS NOT NULL" for field in schema if field.mode == "required"
    ]
    return typed_df.withColumn(
        "valid", when(is_data_line(), expr(" AND ".join(["valid", *not_null_checks])))
    )


def find_schema_violations(lines: DataFrame, schema: Schema) -> DataFrame:
    """Return one row per schema violation in the data lines: `path`, `line_no`, `field` and `problem`.

    A line with the wrong number of fields has a single 'field_count' violation, reported for field 'line'.
    Otherwise, empty required fields are reported as 'missing' and unparseable values as 'bad_type'.
    """
    invalid_df = parse_lines(lines, schema).filter("NOT valid")
    split_df = invalid_df.select("path", "line_no", csv_fields("line").alias("_fields"))
    field_count_matches = size("_fields") == len(schema)
    checks = [{"field": "line", "problem": when(~field_count_matches, "field_count")}]
    checks += [
        {
            "field": f.name,
            "problem": when(
                field_count_matches, _validate_field(f, _get_field_text(i))
            ),
        }
        for i, f in enumerate(schema)
    ]
    return split_df.select("path", "line_no", explode_rows(checks)).filter(
        "problem IS NOT NULL"
    )


def _get_field_text(position: int) -> Column:
    return expr(f"trim(get(_fields, {position}))")


def _validate_field(field: Field, text: Column) -> Column:
    error_if_empty = "missing" if field.mode == "required" else None
    return when(text == "", error_if_empty).when(
        _TYPE_PARSERS[field.type](text).isNull(), "bad_type"
    )
