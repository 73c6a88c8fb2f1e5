"""Migrate a JSON import log into the warehouse.

A JSON log is an object mapping each source to a list of `imported_file` and `imported_at` records. A large
log may be a directory of such documents, whose lists are concatenated in file name order. JSON documents
are not splittable, so each is read by a single task.
"""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    inline,
    json_object_keys,
    lit,
    ltrim,
    when,
)

from rxspark.operators.ranking import with_position
from rxspark.plans.ingest.ledger import check_log_integrity, get_last_log_id, log_table
from rxspark.runtime import checkpoint
from rxspark.sources import files
from rxspark.sources.literals import to_struct_type, empty
from rxspark.sources.storage import ParquetTable, Warehouse
from rxspark.sources.tables import SCHEMAS
from rxspark.sources.trees import FileTree, read_file

logger = logging.getLogger(__name__)

_JSON_LOG_SCHEMA = "log map<string, array<struct<imported_file: string, imported_at: string>>>, _unread string"
_LOCAL_TIME_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?\z"


class MalformedLogError(ValueError):
    """Raised when a JSON log cannot be parsed."""


def read_json_log(spark: SparkSession, path: str, time_zone: str = "UTC") -> DataFrame:
    """Read a JSON log with timestamps in `time_zone`, adding each record's `position` in its source's list.

    A missing or blank file is treated as an empty log. Any other document that does not match the log
    format, or has a record without a valid timestamp, raises `MalformedLogError`.
    """
    # The parser stops after the first value, so append a sentinel key to detect trailing content.
    sentinel = uuid.uuid4().hex
    wrapped_json = concat(
        lit('{"log":'), ltrim("value", lit("\N{BOM}")), lit(f',"{sentinel}":0}}')
    )
    ends_with_sentinel = (
        json_object_keys(wrapped_json) == lit(["log", sentinel])
    ).alias("ends")
    parsed = from_json(
        wrapped_json,
        _JSON_LOG_SCHEMA,
        {"columnNameOfCorruptRecord": "_unread", "allowSingleQuotes": "false"},
    )
    local_time = when(
        col("record.imported_at").rlike(_LOCAL_TIME_PATTERN), col("record.imported_at")
    )
    records = checkpoint(
        _documents(spark, path)
        .filter(col("value").rlike(r"\S"))
        .select("document", ends_with_sentinel, inline(array(parsed)))
        .selectExpr(
            "document",
            "log IS NOT NULL AND ends AND _unread IS NULL AS is_sound",
            "explode_outer(log)",
        )
        .selectExpr(
            "document",
            "is_sound",
            "key AS source_id",
            "posexplode_outer(value) AS (place, record)",
        )
        .withColumn(
            "imported_at",
            concat(local_time, lit(f" {time_zone}")).try_cast("timestamp"),
        )
    )
    if invalid_row := records.filter(
        "is_sound IS NOT TRUE OR (place IS NOT NULL AND imported_at IS NULL)"
    ).first():
        problem = (
            f"has a time that cannot be read in {time_zone}"
            if invalid_row.is_sound
            else "is not a JSON import log"
        )
        raise MalformedLogError(f"{invalid_row.document} {problem}")
    entries_df = records.filter("place IS NOT NULL")
    entries_df = entries_df.select(
        "source_id", "document", "place", "record.imported_file", "imported_at"
    )
    numbered_df = with_position(entries_df, ["source_id"], ["document", "place"])
    return numbered_df.select("source_id", "position", "imported_file", "imported_at")


def migrate_log_records(
    records: DataFrame, log_name: str, warehouse: Warehouse
) -> DataFrame:
    """Append the JSON log records that have not been migrated yet to the warehouse's log, and return that log.

    Records are keyed by source and `position`. The log gains a `position` column and an `adopted_from`
    column holding `log_name`; the import jobs do not read these columns and leave them null.
    """
    schema = to_struct_type(
        f"{SCHEMAS['import_log']}, position bigint, adopted_from string"
    )
    log = ParquetTable(warehouse.spark, log_table(warehouse).path, schema)
    new_df = records.join(
        log.read(), ["source_id", "position"], "left_anti"
    ).withColumnRenamed("position", "place")
    numbered_df = with_position(new_df, [], ["source_id", "place"]).withColumn(
        "log_id", col("position") + get_last_log_id(log)
    )
    if not numbered_df.isEmpty():
        log.append(
            numbered_df.withColumns(
                {"position": col("place"), "adopted_from": lit(log_name)}
            )
        )
    if not warehouse.report(
        "faulty_logs", check_log_integrity(log.read()).filter("NOT ok")
    ).isEmpty():
        logger.warning(
            "Some sources have records without a file name; see the report faulty_logs"
        )
    return log.read().select(
        "source_id", "position", "imported_file", "imported_at", "adopted_from"
    )


def _documents(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per file, with its path as `document` and its contents as `value`."""

    def read_whole_text(location: str) -> DataFrame:
        return spark.read.text(location, wholetext=True, recursiveFileLookup=True)

    if not files.exists(spark, path):
        return empty(spark, "document string, value string")
    if not files.is_directory(spark, path):
        return read_file(spark, path, read_whole_text).withColumn("document", lit(path))
    tree = FileTree(spark, path, f"{path}/", levels=0)
    tree.reveal(lit(True))
    return tree.scan(read_whole_text, lit(True)).withColumn(
        "document", tree.path_of_uri()
    )


def json_log_adoption(
    spark: SparkSession,
    json_log: str,
    output_dir: str | None = None,
    time_zone: str = "UTC",
    name: str | None = None,
) -> DataFrame:
    """Migrate a JSON import log into the warehouse's log, so that the files it lists are not imported again.

    The migration is idempotent: rerunning it on the same log, or an earlier or later version, adds only new
    records. `name` defaults to the file name and is stored with each record. A malformed log changes nothing.
    """
    records = read_json_log(spark, json_log, time_zone)
    return migrate_log_records(
        records,
        name or json_log.rstrip("/").rpartition("/")[2],
        Warehouse(spark, output_dir),
    )
