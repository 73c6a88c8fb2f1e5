"""Map-side partial aggregation that leaves the choice of shuffle to the caller."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# Approximate number of rows that a task buffers at a time.
CHUNK_ROWS = 500_000


def compute_subtotals(
    df: DataFrame,
    grouping_sets: Sequence[Sequence[str]],
    amount_cols: Sequence[str],
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Compute partial sums of integer or decimal `amount_cols` for each grouping set, in chunks and without a shuffle.

    `grouping` is the row's index into `grouping_sets`, and key columns outside that set are null. A key yields
    one row per chunk that contains it, so the caller must do the final aggregation. Amounts keep their types,
    and overflow raises an error.

    `groupBy` would shuffle on the full key, and would buffer or spill all of a task's keys regardless of cardinality.
    """
    key_cols = list(
        dict.fromkeys(key for grouping_set in grouping_sets for key in grouping_set)
    )
    df = df.select(*key_cols, *amount_cols)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, chunk_rows):
            widened = pa.table(
                {key: chunk[key] for key in key_cols}
                | {name: _widen_for_sum(chunk[name]) for name in amount_cols}
            )
            for grouping_index, grouping_set in enumerate(grouping_sets):
                sums = widened.group_by(
                    list(grouping_set), use_threads=False
                ).aggregate([(name, "sum") for name in amount_cols])
                columns = {
                    key: pa.nulls(len(sums), chunk[key].type) for key in key_cols
                }
                columns |= {key: sums[key] for key in grouping_set}
                columns |= {
                    name: sums[f"{name}_sum"].cast(chunk[name].type)
                    for name in amount_cols
                }
                columns["grouping"] = pa.repeat(
                    pa.scalar(grouping_index, pa.int32()), len(sums)
                )
                yield from pa.table(columns).to_batches()

    return df.mapInArrow(
        aggregate_partition, df.withColumn("grouping", lit(0)).schema.toNullable()
    )


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_rows: int
) -> Iterator[pa.Table]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= chunk_rows:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _widen_for_sum(values: pa.ChunkedArray) -> pa.ChunkedArray:
    """Cast to a 38-digit decimal, because Arrow sums silently wrap around on overflow."""
    return values.cast(
        pa.decimal128(38, values.type.scale if pa.types.is_decimal(values.type) else 0)
    )
