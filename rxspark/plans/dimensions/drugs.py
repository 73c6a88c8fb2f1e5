"""Drug dimensions: the BNF classification, chemical names and average daily quantities (ADQs)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, get, lit

from rxspark.functions import drug_codes, paths, text
from rxspark.functions.amounts import sum_where, sum_columns
from rxspark.functions.drug_codes import LEVEL_PREFIX_LENGTHS
from rxspark.functions.rows import explode_rows
from rxspark.operators.newest import ARRIVAL_ORDER, get_latest_records
from rxspark.runtime import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    checkpoint,
    estimate_size_bytes,
)
from rxspark.sources.importers import IMPORTERS
from rxspark.sources.landing import is_data_line, resolve_landing_path, read_lines
from rxspark.sources.storage import Warehouse
from rxspark.sources.tables import load

_CODES_SCHEMA = (
    "level string, code string, name string, parent_code string, folder string, row_id bigint, first_folder string, "
    "edition string"
)
_CHEMICALS_SCHEMA = "code string, name string, folder string, path string, line_no bigint, first_folder string"
_RATES_SCHEMA = (
    "bnf_code string, adq_per_quantity decimal(12,5), folder string, row_id bigint"
)


def explode_code_levels(bnf_codes_df: DataFrame) -> DataFrame:
    """Explode each classification row into one row per `level`, with its `code` and `name`.

    The hierarchy may be ragged, so `parent_code` is the nearest non-blank ancestor code.
    """
    level_rows = []
    parent_code = lit(None).cast("string")
    for level in LEVEL_PREFIX_LENGTHS:
        level_rows.append(
            {
                "level": level,
                "code": col(f"{level}_code"),
                "name": col(level),
                "parent_code": parent_code,
            }
        )
        parent_code = coalesce(
            expr(f"if(trim({level}_code) = '', NULL, {level}_code)"), parent_code
        )
    return bnf_codes_df.select(explode_rows(level_rows), *ARRIVAL_ORDER).dropna(
        subset="code"
    )


def import_bnf_codes(editions_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert editions of the classification, in any order, and return the table.

    Codes missing from the latest edition are kept and flagged `withdrawn`, as historical prescribing still uses them.
    """
    table = warehouse.keyed_table("drug_codes", _CODES_SCHEMA, ["level", "code"])
    folders_df = editions_df.select("folder").union(table.read().select("edition"))
    latest_edition = lit(folders_df.agg(F.max("folder")).first()[0]).cast("string")
    incoming_df = (
        explode_code_levels(editions_df)
        .filter("trim(code) != ''")
        .withColumn("first_folder", col("folder"))
    )

    def upsert(existing_df: DataFrame) -> DataFrame:
        combined_df = existing_df.drop("edition").unionByName(incoming_df)
        return get_latest_records(
            combined_df, table.key, first_folder=F.min("first_folder")
        ).withColumn("edition", latest_edition)

    table.update(upsert)
    return table.read().selectExpr(
        "level",
        "code",
        "name",
        "parent_code",
        "first_folder",
        "folder < edition AS withdrawn",
    )


def decode(
    prescribing_df: DataFrame,
    bnf_codes_df: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Enrich rows with the latest name at each of the seven levels of their `bnf_code`.

    Each level is looked up separately, so an unlisted presentation still gets its higher levels. If
    the lookup table is too large to broadcast, the distinct codes are decoded and joined back instead,
    which shuffles the prescribing rows once rather than seven times.
    """
    names_df = checkpoint(
        get_latest_records(explode_code_levels(bnf_codes_df), ["level", "code"]).select(
            "level", "code", "name"
        )
    )
    can_broadcast = estimate_size_bytes(names_df) <= max_broadcast_bytes
    decoded_df = (
        prescribing_df
        if can_broadcast
        else prescribing_df.select("bnf_code").distinct()
    )
    for level in reversed(LEVEL_PREFIX_LENGTHS):
        lookup_df = names_df.filter(col("level") == level).selectExpr(
            "code AS _code", f"name AS {level}"
        )
        lookup_df = broadcast(lookup_df) if can_broadcast else lookup_df
        decoded_df = decoded_df.join(
            lookup_df, drug_codes.truncate_to_level(level) == col("_code"), "left"
        ).drop("_code")
    if not can_broadcast:
        decoded_df = prescribing_df.join(decoded_df, "bnf_code", "left")
    return decoded_df.select(*prescribing_df.columns, *LEVEL_PREFIX_LENGTHS)


def import_chemicals(lines_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Parse and upsert lines from the monthly chemical files, and return each code with its latest name."""
    table = warehouse.keyed_table("chemicals", _CHEMICALS_SCHEMA, ["code"])
    parsed_df = lines_df.filter(is_data_line()).withColumn(
        "fields", text.csv_fields("line")
    )
    chemicals_df = parsed_df.select(
        text.trim_to_null(get("fields", 0)).alias("code"),
        text.trim_to_null(get("fields", 1)).alias("name"),
        paths.folder("path").alias("folder"),
        "path",
        "line_no",
        paths.folder("path").alias("first_folder"),
    ).dropna(subset=["code", "name"])

    def deduplicate(df: DataFrame) -> DataFrame:
        return get_latest_records(
            df,
            ["code"],
            ["folder", "path", "line_no"],
            first_folder=F.min("first_folder"),
        )

    table.merge(
        chemicals_df,
        lambda existing_df, incoming_df: deduplicate(
            existing_df.unionByName(incoming_df)
        ),
    )
    return table.read().selectExpr(
        "code", "name", "first_folder", "folder AS last_folder"
    )


def import_adqs(adqs_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert average daily quantities by drug code and return the table. The latest rate is kept, even if null."""
    table = warehouse.keyed_table("adq_rates", _RATES_SCHEMA, ["bnf_code"])
    rates_df = adqs_df.select(*table.columns).dropna(subset="bnf_code")
    table.merge(
        rates_df,
        lambda existing_df, incoming_df: get_latest_records(
            existing_df.unionByName(incoming_df), table.key
        ),
    )
    return table.read().select("bnf_code", "adq_per_quantity")


def daily_doses(prescribing_df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Convert quantities to daily doses by month, CCG and section, summing quantities with no rate separately."""
    rate = col("adq_per_quantity")
    return (
        prescribing_df.join(broadcast_if_small(rates_df), "bnf_code", "left")
        .groupBy(
            "month", "pct", drug_codes.truncate_to_level("section").alias("section")
        )
        .agg(
            *sum_columns("quantity"),
            sum_where(rate.isNotNull(), col("quantity") * rate)
            .cast("decimal(38,5)")
            .alias("daily_doses"),
            sum_where(rate.isNull(), "quantity").alias("unmatched_quantity"),
        )
    )


def bnf_codes_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all editions of the drug classification into one table of codes and names."""
    return import_bnf_codes(
        load(spark, data_dir, "bnf_codes"), Warehouse(spark, output_dir)
    )


def bnf_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each prescribing row's drug code into names at all seven levels."""
    return decode(
        load(spark, data_dir, "prescribing").select("id", "bnf_code"),
        load(spark, data_dir, "bnf_codes"),
    )


def chemical_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import the monthly chemical files into the chemical dimension table."""
    importer = IMPORTERS["chemicals"]
    lines_df = read_lines(
        spark,
        resolve_landing_path(spark, data_dir),
        importer.source_id,
        importer.matches("path"),
    )
    return import_chemicals(lines_df, Warehouse(spark, output_dir))


def adq_usage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import average daily quantities and convert prescribed quantities to daily doses."""
    rates_df = import_adqs(load(spark, data_dir, "adqs"), Warehouse(spark, output_dir))
    return daily_doses(load(spark, data_dir, "prescribing"), rates_df)
