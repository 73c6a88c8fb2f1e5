"""Dimension table of Clinical Commissioning Groups (CCGs), the organisations that practices belong to."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, struct, when

from rxspark.functions import months, text
from rxspark.operators.newest import ARRIVAL_ORDER, get_latest_records
from rxspark.sources.importers import CCG_REGISTER
from rxspark.sources.storage import KeyedTable, Warehouse
from rxspark.sources.tables import load

_TEXT_COLUMNS = ("name", "address", "postcode")
_DATE_COLUMNS = ("open_date", "close_date")
_SCHEMA = (
    "ccg string, name string, address string, postcode string, open_date date, close_date date, outcome string, "
    "folder string, row_id bigint"
)


def get_ccg_table(warehouse: Warehouse) -> KeyedTable:
    """Return the CCG table, including source row references. `outcome` is each row's result in the last merge."""
    return warehouse.keyed_table("ccgs", _SCHEMA, ["ccg"])


def merge_ccgs(records_df: DataFrame, table: KeyedTable) -> None:
    """Upsert CCG register records into the table by code.

    An incoming row replaces the entire existing row and is marked 'inserted', 'updated' or 'unchanged'.
    A CCG missing from the input is marked 'kept', because historical prescribing still references it.
    A CCG whose existing row is newer than the incoming one is also 'kept'.
    """
    latest_df = get_latest_records(
        records_df.select(
            "code", *_TEXT_COLUMNS, *_DATE_COLUMNS, *ARRIVAL_ORDER
        ).dropna(subset="code"),
        ["code"],
    )
    cleaned_cols = [text.trim_to_null(name).alias(name) for name in _TEXT_COLUMNS]
    cleaned_cols += [months.compact_date(name).alias(name) for name in _DATE_COLUMNS]
    incoming_df = latest_df.select(
        col("code").alias("ccg"), struct(*cleaned_cols, *ARRIVAL_ORDER).alias("new")
    )

    def select_fields(struct_col: str, field_names: Sequence[str]) -> Column:
        return struct(*(f"{struct_col}.{name}" for name in field_names))

    outcome = (
        when(isnull("old"), "inserted")
        .when(
            isnull("new")
            | (
                select_fields("new", ARRIVAL_ORDER)
                < select_fields("old", ARRIVAL_ORDER)
            ),
            "kept",
        )
        .when(
            select_fields("old", _TEXT_COLUMNS + _DATE_COLUMNS)
            == select_fields("new", _TEXT_COLUMNS + _DATE_COLUMNS),
            "unchanged",
        )
        .otherwise("updated")
    )

    def upsert(existing_df: DataFrame) -> DataFrame:
        joined_df = existing_df.select(
            "ccg", struct(*_TEXT_COLUMNS, *_DATE_COLUMNS, *ARRIVAL_ORDER).alias("old")
        ).join(incoming_df, "ccg", "full")
        resolved_df = joined_df.withColumn("outcome", outcome).withColumn(
            "row", expr("if(outcome = 'kept', old, new)")
        )
        return resolved_df.select("ccg", "row.*", "outcome")

    table.update(upsert)


def ccg_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the CCG table from earlier register files, then upsert the latest file."""
    register_df = (
        load(spark, data_dir, "org_records")
        .filter(col("source_id") == CCG_REGISTER)
        .dropna(subset="code")
    )
    is_latest = col("folder") == register_df.agg(F.max("folder")).first()[0]
    table = get_ccg_table(Warehouse(spark, output_dir))
    merge_ccgs(register_df.filter(~is_latest), table)
    merge_ccgs(register_df.filter(is_latest), table)
    return table.read().drop(*ARRIVAL_ORDER)
