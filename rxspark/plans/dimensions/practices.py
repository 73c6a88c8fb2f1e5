"""Build the practice dimension and each practice's name and address history.

The register is authoritative but lists only recent practices. The monthly address files cover the
full history and supply the remaining practices.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lag, lead, struct, when

from rxspark.functions import months, text
from rxspark.operators.newest import ARRIVAL_ORDER, get_latest_records
from rxspark.sources.importers import ADDRESS_FILES, PRACTICE_REGISTER
from rxspark.sources.literals import empty
from rxspark.sources.storage import AccruingTable, Warehouse
from rxspark.sources.tables import load

DETAIL_COLUMNS = (
    "name",
    "address",
    "postcode",
    "ccg",
    "setting",
    "open_date",
    "close_date",
)
LOCATION_COLUMNS = ("postcode_key", "lon", "lat")
DISPENSING_COLUMNS = ("dispensing", "gp_count", "ambiguous")

# Practice details, provenance columns, and enrichment columns filled later by the geocoding and dispensing jobs.
_PRACTICE_SCHEMA = (
    "practice string, name string, address string, postcode string, ccg string, setting int, open_date date, "
    "close_date date, source_id string, folder string, row_id bigint, first_folder string, last_folder string, "
    "postcode_key string, lon double, lat double, dispensing boolean, gp_count int, ambiguous boolean"
)


def practice_table(warehouse: Warehouse) -> AccruingTable:
    """Return the stored table with one row per practice code ever seen."""
    return AccruingTable(
        warehouse.keyed_table("practices", _PRACTICE_SCHEMA, ["practice"]),
        _merge_practice_records,
    )


def filter_practice_records(org_records: DataFrame) -> DataFrame:
    """Keep register and address file rows with a non-null `code`, and rename that column to `practice`."""
    is_practice_record = (
        col("source_id").isin(PRACTICE_REGISTER, ADDRESS_FILES)
        & col("code").isNotNull()
    )
    return (
        org_records.filter(is_practice_record)
        .withColumnRenamed("code", "practice")
        .drop("gp_count")
    )


def get_current_practices(org_records: DataFrame) -> DataFrame:
    """Return each practice's cleaned current details and the first and last folders that list it."""
    records = filter_practice_records(org_records).selectExpr(
        "*", "folder AS first_folder", "folder AS last_folder"
    )
    cleaned_columns = {
        name: text.trim_to_null(name) for name in ("name", "address", "postcode", "ccg")
    }
    cleaned_columns |= {
        name: months.compact_date(name) for name in ("open_date", "close_date")
    }
    return _select_preferred_records(records).withColumns(cleaned_columns)


def import_practices(org_records: DataFrame, warehouse: Warehouse) -> AccruingTable:
    """Upsert register and address rows into the practice table.

    The same precedence rule applies to stored and incoming rows, so imports are idempotent and order-independent,
    and an address file never overwrites the register. Only the incoming practices are written.
    """
    table = practice_table(warehouse)
    empty_df = empty(org_records.sparkSession, _PRACTICE_SCHEMA)
    table.add(
        empty_df.unionByName(
            get_current_practices(org_records), allowMissingColumns=True
        )
    )
    return table


def build_address_history(org_records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 address history per practice, from `valid_from` (inclusive) to `valid_to` (exclusive).

    A new version starts when the name, address or postcode changes; a missing month does not start one.
    Each window partition has at most one row per month.
    """
    tracked_columns = ["name", "address", "postcode_key"]
    addresses = org_records.filter(col("source_id") == ADDRESS_FILES).select(
        col("code").alias("practice"),
        months.from_folder("folder").alias("month"),
        "row_id",
        text.trim_to_null("name").alias("name"),
        text.trim_to_null("address").alias("address"),
        text.postcode_key("postcode").alias("postcode_key"),
    )
    monthly_addresses = get_latest_records(
        addresses.dropna(subset=["practice", "month"]),
        ["practice", "month"],
        ["row_id"],
    )
    practice_window = Window.partitionBy("practice").orderBy("month")
    version_starts = monthly_addresses.select(
        "*",
        lag(struct(*tracked_columns))
        .over(practice_window)
        .eqNullSafe(struct(*tracked_columns))
        .alias("unchanged"),
        lag("month").over(practice_window).alias("seen_before"),
        F.max("month").over(Window.partitionBy("practice")).alias("seen_last"),
    ).filter("NOT unchanged")
    return version_starts.select(
        "practice",
        col("month").alias("valid_from"),
        lead("month").over(practice_window).alias("valid_to"),
        coalesce(lead("seen_before").over(practice_window), "seen_last").alias(
            "last_seen"
        ),
        *tracked_columns,
    )


def _select_preferred_records(rows: DataFrame, **aggregates: Column) -> DataFrame:
    """Keep one row per practice, preferring the register regardless of age, then the latest row."""
    return get_latest_records(
        rows,
        ["practice"],
        [col("source_id") == PRACTICE_REGISTER, *ARRIVAL_ORDER],
        first_folder=F.min("first_folder"),
        last_folder=F.max("last_folder"),
        **aggregates,
    )


def _merge_practice_records(rows: DataFrame) -> DataFrame:
    """Merge stored and incoming rows into one row per practice.

    Location columns are preserved if the postcode is unchanged, and dispensing columns if the name is also
    unchanged. Otherwise they are null until their jobs run again.
    """
    postcode_key = text.postcode_key("postcode")
    name_key = text.name_key("name")
    enrichment = struct(
        postcode_key.alias("place"),
        name_key.alias("name"),
        *LOCATION_COLUMNS,
        *DISPENSING_COLUMNS,
    )
    merged = _select_preferred_records(
        rows,
        was=F.max(
            when(expr("postcode_key IS NOT NULL OR dispensing IS NOT NULL"), enrichment)
        ),
    )
    same_postcode = postcode_key.eqNullSafe(col("was.place"))
    same_postcode_and_name = same_postcode & name_key.eqNullSafe(col("was.name"))
    preserve_conditions = dict.fromkeys(
        LOCATION_COLUMNS, same_postcode
    ) | dict.fromkeys(DISPENSING_COLUMNS, same_postcode_and_name)
    preserved_columns = {
        column: when(condition, col(f"was.{column}"))
        for column, condition in preserve_conditions.items()
    }
    return merged.withColumns(preserved_columns).drop("was")


def practice_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the practice table from the register, falling back on the monthly address files."""
    table = import_practices(
        load(spark, data_dir, "org_records"), Warehouse(spark, output_dir)
    )
    return table.read().select("practice", *DETAIL_COLUMNS, "source_id", "folder")


def practice_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each practice's historical names and addresses with their validity periods."""
    history = build_address_history(load(spark, data_dir, "org_records"))
    return Warehouse(spark, output_dir).publish("practice_history", history)
