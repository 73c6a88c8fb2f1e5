"""Column expressions for months, paths, drug codes, text and amounts. All of them run in the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert `value` to a Column, treating a string as a column name."""
    return col(value) if isinstance(value, str) else value
