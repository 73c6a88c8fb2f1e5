"""Helpers for passing documents to Python tasks in size-bounded Arrow batches."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

SLICE_BYTES = 1 << 20

Batches = Iterator[pa.RecordBatch]
ExtendedBatches = Iterator[tuple[pa.RecordBatch, Sequence]]
ComputeFn = Callable[[pa.Array], Sequence]


def get_arrow_schema(schema: str | StructType) -> pa.Schema:
    """Convert a Spark schema to the Arrow schema that a task must produce. Call this on the driver."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def compute_slice_bounds(
    values: pa.Array, target_size: int = SLICE_BYTES
) -> list[slice]:
    """Return slices of a string or list array of about `target_size` bytes or items each. Values are never split."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    weights = lengths.fill_null(0).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        np.diff((np.cumsum(weights) - weights) // target_size, prepend=-1)
    ).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(values)])]


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str | int, target_size: int = SLICE_BYTES
) -> Batches:
    """Split batches by the size of one column, so that task memory does not depend on Spark's batch size."""
    for batch in batches:
        for row_slice in compute_slice_bounds(batch.column(column), target_size):
            yield batch[row_slice]


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return texts as UTF-8 bytes, with nulls mapped to empty byte strings."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def well_formed(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 bytes, which Spark strings may contain, with U+FFFD."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        sanitized = [text.decode(errors="replace") for text in to_utf8_bytes(texts)]
        return pa.array(
            sanitized, texts.type, mask=texts.is_null().to_numpy(zero_copy_only=False)
        )
    return texts


def batches_to_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow record batches as tuples of Python values."""
    for batch in batches:
        for start in range(0, batch.num_rows, 1024):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, 1024).columns)
            )


def tuples_to_batches(rows: Iterable[tuple], schema: pa.Schema) -> Batches:
    """Convert row tuples to Arrow record batches."""
    rows = iter(rows)
    while chunk := list(islice(rows, 1024)):
        yield pa.record_batch([list(column) for column in zip(*chunk)], schema=schema)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size using cloudpickle, so that executors need not have its classes installed.

    Workers reuse the value across tasks, including any state that it has cached.
    """
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


class PassthroughColumns:
    """Passes a DataFrame's columns through a Python transform that adds new columns.

    Input columns are renamed by position to avoid collisions with internal columns. An added column
    replaces the input column of the same name in place. `drop_column` is omitted from the output.
    """

    def __init__(
        self, rows: DataFrame, added_schema: str, drop_column: str | None = None
    ) -> None:
        self.rows = rows.toDF(*(f"c{i}" for i in range(len(rows.columns))))
        self._names = [name.lower() for name in rows.columns]
        fields = [*rows.schema.toNullable(), *StructType.fromDDL(added_schema)]
        added_indices = {
            field.name.lower(): i
            for i, field in enumerate(fields)
            if i >= len(self._names)
        }
        input_indices = [
            added_indices.get(name, i)
            for i, name in enumerate(self._names)
            if name != drop_column
        ]
        self._picks = list(dict.fromkeys([*input_indices, *added_indices.values()]))
        self._result_names = [fields[i].name for i in self._picks]
        self._schema = StructType(
            [StructField(f"c{i}", fields[i].dataType) for i in self._picks]
        )

    def position(self, name: str) -> int:
        """Return the index of an input column."""
        if name not in self._names:
            raise ValueError(f"the table has no column {name}")
        return self._names.index(name)

    def finish(
        self, source_df: DataFrame, transform: Callable[[Batches], ExtendedBatches]
    ) -> DataFrame:
        """Apply `transform` to `source_df`. It must yield (passthrough batch, added column values) pairs."""
        output_indices = self._picks
        schema = get_arrow_schema(self._schema)

        def process_partition(batches: Batches) -> Batches:
            for batch, added_columns in transform(batches):
                columns = [*batch.columns, *added_columns]
                yield pa.record_batch(
                    [columns[i] for i in output_indices], schema=schema
                )

        return source_df.mapInArrow(process_partition, self._schema).toDF(
            *self._result_names
        )


def add_computed_columns(
    rows: DataFrame,
    column: str,
    added_schema: str,
    make_compute_fn: Callable[[], ComputeFn],
    consume: bool = False,
) -> DataFrame:
    """Compute the `added_schema` columns from `column` in one pass without a shuffle. `consume` drops `column`.

    `make_compute_fn` is called once per task and returns a function that maps a slice of `column` to the new columns.
    """
    passthrough = PassthroughColumns(rows, added_schema, column if consume else None)
    column_index = passthrough.position(column)

    def transform(batches: Batches) -> ExtendedBatches:
        compute_fn = None
        for batch in slice_batches(batches, column_index):
            compute_fn = compute_fn or make_compute_fn()
            yield batch, compute_fn(batch.column(column_index))

    return passthrough.finish(passthrough.rows, transform)


def map_groups(
    rows: DataFrame,
    order_by: Sequence[str],
    schema: str,
    func: Callable[[object, Iterator[tuple]], Iterable[tuple]],
) -> DataFrame:
    """Group by the first column and map each group to output rows with `func(key, rows of the other columns)`.

    Each group's rows are streamed in `order_by` order. Per-group overhead is much lower than with `applyInArrow`.
    """
    key_column = rows.columns[0]
    output_schema = get_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        groups = groupby(batches_to_tuples(batches), itemgetter(0))
        results = (func(key, (row[1:] for row in group)) for key, group in groups)
        return tuples_to_batches(chain.from_iterable(results), output_schema)

    return (
        rows.repartition(key_column)
        .sortWithinPartitions(key_column, *order_by)
        .mapInArrow(process_partition, schema)
    )
