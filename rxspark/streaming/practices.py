"""Streaming upserts of register and address rows into the practice table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rxspark.plans.dimensions.practices import import_practices, practice_table
from rxspark.sources.storage import Warehouse
from rxspark.streaming.arrivals import start, stream_table


def track_practices(
    org_records: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert each micro-batch of organisation rows into the practice table.

    The table records the source row of each practice's details, so a late-arriving older file or a
    replayed batch cannot overwrite them, and the stream can be stateless.
    """
    return start(
        org_records,
        lambda batch, _: import_practices(batch, warehouse),
        warehouse,
        "practices",
        every,
    )


def stream_practice_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert newly arrived register and address rows into the practice table."""
    warehouse = Warehouse(spark, output_dir)
    track_practices(
        stream_table(spark, "org_records", data_dir, files_per_batch), warehouse, every
    ).awaitTermination()
    practices = practice_table(warehouse).read()
    return practices.select(
        "practice",
        "name",
        "postcode",
        "ccg",
        "source_id",
        "folder",
        "first_folder",
        "last_folder",
    )
