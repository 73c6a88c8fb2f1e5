"""Column expressions for normalizing names and postcodes and parsing CSV lines."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
    upper,
    when,
)

from rxspark.functions import ColumnOrName, column

# Matches a comma and the following field. Commas inside a quoted section are not delimiters.
_CSV_FIELD_PATTERN = r',((?:"(?:[^"]++|"")*+)?[^,]*+)'

# When quotes only enclose whole fields, the values can be extracted without unescaping.
_SIMPLY_QUOTED = r'^(?:"[^"]*+"|[^",]*+)(?:,(?:"[^"]*+"|[^",]*+))*+\z'
_SIMPLE_FIELD_PATTERN = r',"?+((?<=")[^"]*+|[^,]*+)"?+'


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces; null if the result is empty."""
    return nullif(trim(text), lit(""))


def name_key(name: ColumnOrName) -> Column:
    """Normalize a name for matching: lowercase, trim and collapse repeated spaces."""
    return trim_to_null(regexp_replace(lower(name), " +", " "))


def postcode_key(postcode: ColumnOrName) -> Column:
    """Normalize a postcode for matching: uppercase and remove spaces."""
    return nullif(upper(replace(postcode, lit(" "), lit(""))), lit(""))


def csv_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into an array of unquoted fields.

    `from_csv` pads or truncates a line to fit its schema, but validation needs the actual field
    count. Most lines have no quotes and use a plain split; only lines with embedded or unbalanced
    quotes are unquoted field by field.
    """
    line = column(line)
    prefixed_line = concat(lit(","), line)
    simple_fields, raw_fields = (
        regexp_extract_all(prefixed_line, lit(pattern))
        for pattern in (_SIMPLE_FIELD_PATTERN, _CSV_FIELD_PATTERN)
    )
    return (
        when(~line.contains('"'), split(line, ","))
        .when(line.rlike(_SIMPLY_QUOTED), simple_fields)
        .otherwise(transform(raw_fields, _unquote))
    )


def _unquote(field: Column) -> Column:
    return when(
        field.startswith('"'), regexp_replace(field, '^"|"("?)', "$1")
    ).otherwise(field)
