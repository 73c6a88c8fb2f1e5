"""Input table schemas and loaders. Each table is a file or directory named `<table>.parquet` in the data directory."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rxspark.functions.drug_codes import LEVEL_PREFIX_LENGTHS
from rxspark.runtime import enable_skew_join_optimization
from rxspark.sources import files
from rxspark.sources.literals import empty
from rxspark.sources.trees import STORE_ROOTS, list_store

# Patient count columns in a list-size file: column name -> (sex, lower bound of the age band).
AGE_SEX_BANDS = {
    f"{sex}_{band}": (sex, int(band.split("_")[0]))
    for sex in ("male", "female")
    for band in (
        "0_4",
        "5_14",
        "15_24",
        "25_34",
        "35_44",
        "45_54",
        "55_64",
        "65_74",
        "75_plus",
    )
}

# Columns in the BNF drug classification file: a name and a code for each level.
BNF_COLUMNS = tuple(
    name for level in LEVEL_PREFIX_LENGTHS for name in (level, f"{level}_code")
)

# Rows loaded from landed files are ordered in time by their month folder and arrival order.
_LANDED_ROW_SCHEMA = "row_id bigint, folder string"

SCHEMAS = {
    "prescribing": (
        "id bigint, sha string, pct string, practice string, bnf_code string, bnf_name string, items bigint, "
        "net_cost decimal(18,5), actual_cost decimal(18,5), quantity bigint, month date"
    ),
    "landed_lines": "path string, line_no bigint, line string",
    "org_records": (
        f"{_LANDED_ROW_SCHEMA}, source_id string, code string, name string, address string, postcode string, ccg string, "
        "setting int, open_date string, close_date string, gp_count int"
    ),
    "postcodes": f"{_LANDED_ROW_SCHEMA}, postcode string, lon double, lat double",
    "list_sizes": f"{_LANDED_ROW_SCHEMA}, practice string, pct string, "
    + ", ".join(f"{band} int" for band in AGE_SEX_BANDS),
    "list_weights": f"{_LANDED_ROW_SCHEMA}, scheme string, sex string, age_from int, age_to int, weight decimal(10,2)",
    "bnf_codes": f"{_LANDED_ROW_SCHEMA}, "
    + ", ".join(f"{name} string" for name in BNF_COLUMNS),
    "adqs": f"{_LANDED_ROW_SCHEMA}, bnf_code string, adq_per_quantity decimal(12,5)",
    "measure_defs": (
        "measure_id string, metric string, numerator_prefixes array<string>, denominator_prefixes array<string>, "
        "scheme string, places int"
    ),
    "stored_files": "path string, store string, size_bytes bigint, created_at timestamp",
    "import_log": "log_id bigint, source_id string, imported_file string, imported_at timestamp",
    "downloads": (
        "download_id bigint, kind string, url string, fetched_at timestamp, status int, body string, payload binary"
    ),
}


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema.

    For `stored_files`, if the data directory has a `landing` or `archive` subdirectory, its file listing
    replaces that store's rows, and the Parquet table itself is optional.
    """
    enable_skew_join_optimization(spark)
    reader = spark.read.schema(SCHEMAS[table])
    path = get_table_path(data_dir, table)
    existing_stores = [
        store
        for store in STORE_ROOTS
        if table == "stored_files" and files.exists(spark, f"{data_dir}/{store}")
    ]
    if not existing_stores:
        return reader.parquet(path)
    listings = [
        list_store(spark, f"{data_dir}/{store}", store) for store in existing_stores
    ]
    if files.exists(spark, path):
        listings.append(
            reader.parquet(path).filter(~col("store").isin(existing_stores))
        )
    return reduce(DataFrame.unionByName, listings)


def load_or_empty(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table, or return an empty DataFrame if it is missing, as on a new installation."""
    table_exists = files.exists(spark, get_table_path(data_dir, table))
    return (
        load(spark, data_dir, table) if table_exists else empty(spark, SCHEMAS[table])
    )
