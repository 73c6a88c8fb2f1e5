"""Running totals of prescribing rows.

Spark's state store holds the sums. Each micro-batch upserts the full totals of the groups it
changed instead of increments, so replaying a batch after a restart is idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from rxspark.plans.measures.definitions import Measure, load_measures
from rxspark.plans.measures.values import (
    VALUES_SCHEMA,
    compute_fractions,
    with_calc_value,
)
from rxspark.plans.spending.summaries import SECTION_TOTALS_SCHEMA, section_totals
from rxspark.sources.storage import KeyedTable, Warehouse
from rxspark.sources.tables import load
from rxspark.streaming.arrivals import start_upsert_stream, stream_table


def live_spending_table(
    warehouse: Warehouse, keep_versions: int | None = None
) -> KeyedTable:
    """Return the streaming spending totals table. A micro-batch rewrites only the month partitions it affects."""
    key_columns = ["month", "pct", "section"]
    return warehouse.live_table(
        "spending", SECTION_TOTALS_SCHEMA, key_columns, col("month"), keep_versions
    )


def live_measures_table(
    warehouse: Warehouse, keep_versions: int | None = None
) -> KeyedTable:
    """Return the streaming measure values table, partitioned by month."""
    key_columns = ["measure_id", "month", "practice"]
    return warehouse.live_table(
        "measures", VALUES_SCHEMA, key_columns, col("month"), keep_versions
    )


def track_spending(
    prescribing: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    keep_versions: int | None = None,
) -> StreamingQuery:
    """Start a stream that upserts monthly spending by CCG and drug section from prescribing rows."""
    table = live_spending_table(warehouse, keep_versions)
    return start_upsert_stream(
        table, section_totals(prescribing), warehouse, "spending", every
    )


def track_measures(
    prescribing: DataFrame,
    measures: Sequence[Measure],
    warehouse: Warehouse,
    every: str | None = None,
    keep_versions: int | None = None,
) -> StreamingQuery:
    """Start a stream that upserts each practice's drug-ratio measures from prescribing rows.

    Population rates depend on list sizes, so they are computed by the monthly update. The measure
    definitions are part of the stream's state, so changing them requires a new warehouse directory.
    """
    values = with_calc_value(
        compute_fractions(
            prescribing, [measure for measure in measures if measure.scheme is None]
        )
    )
    return start_upsert_stream(
        live_measures_table(warehouse, keep_versions),
        values,
        warehouse,
        "measures",
        every,
    )


def stream_spending_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    keep_versions: int | None = None,
) -> DataFrame:
    """Add newly arrived prescribing rows to the running totals by month, CCG and drug section."""
    warehouse = Warehouse(spark, output_dir)
    prescribing_stream = stream_table(spark, "prescribing", data_dir, files_per_batch)
    track_spending(
        prescribing_stream, warehouse, every, keep_versions
    ).awaitTermination()
    return live_spending_table(warehouse).read()


def stream_measure_values(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    keep_versions: int | None = None,
) -> DataFrame:
    """Update each practice's drug-ratio measures with newly arrived prescribing rows."""
    warehouse = Warehouse(spark, output_dir)
    prescribing_stream = stream_table(spark, "prescribing", data_dir, files_per_batch)
    measures = load_measures(load(spark, data_dir, "measure_defs"))
    track_measures(
        prescribing_stream, measures, warehouse, every, keep_versions
    ).awaitTermination()
    return live_measures_table(warehouse).read()
