"""Parquet table abstractions and the warehouse directory that contains them.

Every write except `append` is idempotent, so an interrupted job can simply be rerun, and no write modifies
existing data until all of its tasks have succeeded. Plain Parquet has no locking, so each table must have
a single writer at a time.
"""

import json
import logging
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, year
from pyspark.sql.types import StructType

from rxspark.functions import ColumnOrName
from rxspark.runtime import checkpoint, new_scratch_dir
from rxspark.sources import files
from rxspark.sources.literals import to_struct_type, empty
from rxspark.sources.versions import VersionedTable

logger = logging.getLogger(__name__)

# Bucket count for keyed tables that are not partitioned by month. Changing it requires rebuilding those tables.
HASH_BUCKETS = 16

# Pending changes are compacted once they exceed this fraction of the table's size, or this many files.
MAX_PENDING_SHARE = 0.25
MAX_PENDING_FILES = 1000

_PENDING_BUCKET = -1

Transform = Callable[[DataFrame], DataFrame]


def clustered_writer(
    rows: DataFrame,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[ColumnOrName] = (),
    rebalance: bool = True,
) -> DataFrameWriter:
    """Return a writer that produces a small number of sorted files per partition.

    Rebalancing shuffles rows by the partition columns while splitting large partitions across tasks.
    Disable it if the input is already clustered.
    """
    if partition_by and rebalance:
        rows = rows.hint("rebalance", *partition_by)
    if sort_by:
        rows = rows.sortWithinPartitions(*partition_by, *sort_by)
    return rows.write.partitionBy(*partition_by) if partition_by else rows.write


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet table with a declared schema and layout. Replaced partitions are kept under `home`, the warehouse root."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()
    sort_by: Sequence[ColumnOrName] = ()
    rebalance: bool = True
    home: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def exists(self) -> bool:
        """Return whether the table has ever been written, first completing any interrupted overwrite."""
        return files.recover(self.spark, self.path)

    def recover(self) -> None:
        """Complete any interrupted write. Writers call this before reading or modifying the table."""
        if self.exists():
            files.resume_partition_swap(self.spark, self.path, self.home)

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        if not self.exists():
            return empty(self.spark, self.schema)
        if files.is_swap_in_progress(self.spark, self.path):
            logger.warning(
                "%s may lack a partition until the job that writes it has finished",
                self.path,
            )
        return (
            self.spark.read.schema(self.schema)
            .parquet(files.literal_path(self.path))
            .to(self.schema)
        )

    def create(self, rows: DataFrame) -> None:
        """Create the table from `rows` if it does not exist. It becomes visible only once fully written."""
        if not self.exists():
            self.replace(rows)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the whole table with `rows`, which may be derived from the table itself."""
        with files.replacing(self.spark, self.path) as temp_path:
            self._writer(rows).parquet(temp_path)

    def append(self, rows: DataFrame) -> None:
        """Append rows without deduplicating."""
        self.recover()
        self._writer(rows).mode("append").parquet(self.path)

    def append_once(
        self,
        rows: Callable[[], DataFrame],
        staging_dir: str,
        replacing: Collection = (),
    ) -> None:
        """Append rows exactly once, even if the call is interrupted or retried with the same `staging_dir`.

        The rows are fully staged and then moved into the table. The empty staging directory remains as a
        commit marker. Partitions whose values are in `replacing` are overwritten instead of appended to.
        """
        self.recover()
        partition_paths = self.partitions() if self.partition_by else {}
        if not files.exists(self.spark, staging_dir):
            with files.replacing(self.spark, staging_dir) as temp_path:
                self._writer(rows()).parquet(temp_path)
        retained_paths = {
            path
            for value, path in partition_paths.items()
            if value not in set(map(str, replacing))
        }
        for name in list(files.list_children(self.spark, staging_dir)):
            if (target := f"{self.path}/{name}") not in retained_paths:
                files.promote_staged(
                    self.spark, f"{staging_dir}/{name}", self.path, name
                )
                continue
            for file in list(files.list_children(self.spark, f"{staging_dir}/{name}")):
                files.rename(
                    self.spark, f"{staging_dir}/{name}/{file}", f"{target}/{file}"
                )

    def replace_partitions(self, rows: DataFrame, values: Collection = ()) -> None:
        """Overwrite the partitions present in `rows`, and clear any others listed in `values`.

        Partitions are identified by the first partition column. Files in all other partitions are
        untouched, and `rows` may be derived from the table itself.
        """
        self.recover()
        partition_paths = self.partitions()
        dirs_to_clear = [
            partition_paths[value].rpartition("/")[2]
            for value in map(str, values)
            if value in partition_paths
        ]
        with files.replacing_parts(
            self.spark, self.path, dirs_to_clear, self.home
        ) as temp_path:
            self._writer(rows).parquet(temp_path)

    def partitions(self) -> dict[str, str]:
        """Map each value of the first partition column, as a string, to its directory."""
        files.recover(self.spark, self.path)
        prefix = f"{self.partition_by[0]}="
        names = list(files.list_children(self.spark, self.path))
        if not all(name.startswith(prefix) for name in names):
            raise ValueError(
                f"{self.path} is not partitioned by {self.partition_by[0]}; start a new warehouse from it"
            )
        return {
            unquote(name.removeprefix(prefix)): f"{self.path}/{name}" for name in names
        }

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        writer = clustered_writer(
            rows.to(self.schema), self.partition_by, self.sort_by, self.rebalance
        )
        return writer.options(**self.options)


class MonthlyTable(ParquetTable):
    """A table partitioned by `month`, so that months can be overwritten and recomputed incrementally.

    Each month has a *version* that changes on every write, and a derived table records the source
    versions it was built from. This metadata lives in the table directory, so it is copied with the
    table and dropped on a full overwrite. Entries are invalidated before each write, so an interruption
    can only make a month appear stale.
    """

    def months(self) -> list[date]:
        """Return the stored months in ascending order."""
        return sorted(map(date.fromisoformat, self.partitions()))

    def read_months(self, months: Collection[date]) -> DataFrame:
        """Read only the given months."""
        return self.read().filter(col("month").isin(list(months)))

    def replace_months(self, rows: DataFrame, months: Collection[date]) -> None:
        """Overwrite the given months with `rows`, clearing any of them that has no new rows."""
        self._withdraw(months)
        super().replace_partitions(rows, months)

    def add_to_months(
        self,
        rows: Callable[[], DataFrame],
        staging_dir: str,
        months: Collection[date],
        replacing: Collection[date],
    ) -> None:
        """Invalidate `months` and append rows that belong to them, using `append_once`."""
        self._withdraw(months)
        self.append_once(rows, staging_dir, replacing)

    def append(self, rows: DataFrame) -> None:
        """Append rows to any months, invalidating the version of every month."""
        self._withdraw(self.months())
        super().append(rows)

    def replace_partitions(self, rows: DataFrame, values: Collection = ()) -> None:
        """Overwrite any month partitions, invalidating the version of every month."""
        self._withdraw(self.months())
        super().replace_partitions(rows, values)

    def versions(self) -> dict[str, str]:
        """Return each stored month's version, keyed by ISO date, assigning and saving any that are missing."""
        saved_versions = self._notes().get("versions", {})
        versions = {
            month: saved_versions.get(month) or uuid.uuid4().hex
            for month in self.partitions()
        }
        if versions != saved_versions:
            self._note(versions=versions)
        return versions

    def build(self, source: "MonthlyTable", transform: Transform) -> None:
        """Populate the table by applying `transform` to `source`, unless it was already built or refreshed."""
        if "built_from" not in self._notes():
            input_versions = source.versions()
            self.replace(transform(source.read()))
            self._note(built_from=input_versions)

    def refresh(
        self,
        source: "MonthlyTable",
        transform: Transform,
        dependency_versions: Mapping[date, str] | None = None,
        global_version: str = "",
    ) -> list[date]:
        """Recompute and return the months whose input versions have changed, by applying `transform` to `source`.

        `dependency_versions` holds per-month versions of any other inputs that `transform` reads, and
        `global_version` applies to all months. Staleness is determined from stored metadata rather than
        by the caller, so the next refresh catches up on one that was interrupted or skipped.
        """
        source_versions = source.versions()
        extra_versions = {
            str(month): version
            for month, version in (dependency_versions or {}).items()
        }
        input_versions = {
            month: source_versions.get(month, "")
            + extra_versions.get(month, "")
            + global_version
            for month in source_versions | extra_versions
        }
        built_from = self._notes().get("built_from")
        if built_from is None:
            stale_months = sorted(input_versions)
            self.replace(transform(source.read()))
        else:
            stale_months = sorted(
                m
                for m in input_versions | built_from | self.partitions()
                if m not in built_from or built_from[m] != input_versions.get(m)
            )
            if not (months := list(map(date.fromisoformat, stale_months))):
                return []
            self.replace_months(
                transform(source.read_months(months)).filter(col("month").isin(months)),
                months,
            )
        self._note(built_from=input_versions, refreshed=stale_months)
        return list(map(date.fromisoformat, stale_months))

    def current_months(self, source: "MonthlyTable") -> list[date]:
        """Return the months built solely from the current version of `source`, without writing anything."""
        built_from = self._notes().get("built_from", {})
        source_versions = source._notes().get("versions", {}) if built_from else {}
        return sorted(
            date.fromisoformat(month)
            for month, _ in built_from.items() & source_versions.items()
        )

    def last_refreshed(self) -> list[date]:
        """Return the months recomputed by the most recent refresh that was not a no-op."""
        return list(map(date.fromisoformat, self._notes().get("refreshed", [])))

    def _withdraw(self, months: Collection[date]) -> None:
        if metadata := self._notes():
            invalidated = set(map(str, months))
            version_keys = metadata.keys() & {"versions", "built_from"}
            self._note(
                **{
                    key: {
                        m: v for m, v in metadata[key].items() if m not in invalidated
                    }
                    for key in version_keys
                }
            )

    def _notes(self) -> dict:
        try:
            return json.loads(
                files.read_text_file(self.spark, f"{self.path}/_months.json")
            )
        except json.JSONDecodeError:
            return {}

    def _note(self, **updates: object) -> None:
        files.write_note(
            self.spark,
            f"{self.path}/_months.json",
            json.dumps(self._notes() | updates, sort_keys=True),
        )


@dataclass(frozen=True)
class KeyedTable:
    """A bucketed table with one row per key, where each write rewrites only the affected buckets."""

    stored: ParquetTable | VersionedTable
    key: Sequence[str]
    bucket: Column

    @property
    def columns(self) -> list[str]:
        """The table's column names, excluding the partition column."""
        return [
            name
            for name in self.stored.schema.names
            if name not in self.stored.partition_by
        ]

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self.stored.read().select(self.columns)

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the affected buckets with `merge_fn(existing_df, updates_df)`."""
        self.stored.recover()
        existing_df = self.stored.read()
        if self.stored.exists():
            updates_df = checkpoint(updates_df)
            affected_buckets = [
                row[0] for row in updates_df.select(self.bucket).distinct().collect()
            ]
            existing_df = existing_df.filter(
                col(self.stored.partition_by[0]).isin(affected_buckets)
            )
        self.stored.replace_partitions(
            self._in_buckets(merge_fn(existing_df.select(self.columns), updates_df))
        )

    def upsert(self, updates_df: DataFrame) -> None:
        """Insert rows with new keys and fully replace existing ones. `updates_df` must have one row per key."""
        self.merge(
            updates_df,
            lambda old, new: old.join(new, list(self.key), "left_anti").unionByName(
                new
            ),
        )

    def update(self, transform: Transform) -> None:
        """Rewrite the whole table by applying `transform`, which must preserve all keys."""
        self.stored.recover()
        self.stored.replace_partitions(
            self._in_buckets(transform(self.read())), [_PENDING_BUCKET]
        )

    def _in_buckets(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(self.stored.partition_by[0], self.bucket)


@dataclass(frozen=True)
class AccruingTable:
    """A merge-on-read keyed table for small updates that are spread across all buckets.

    Changes are appended and then applied at read time. `settle` reduces each key's rows to one, and
    its result must not depend on row order or on duplicate rows.
    """

    table: KeyedTable
    settle: Transform

    def read(self) -> DataFrame:
        """Read the table with all pending changes applied."""
        return self._settled(self.table.read())

    def add(self, rows: DataFrame) -> None:
        """Append changes, one row per key, and compact the table if pending changes exceed a threshold."""
        base_table = self.table.stored
        if not base_table.exists():
            self.table.upsert(rows)
            return
        base_table.append(rows.withColumn("bucket", lit(_PENDING_BUCKET)))
        if pending_dir := self._pending_folder():
            n_files, size_bytes = files.measure(base_table.spark, pending_dir)
            if (
                n_files > MAX_PENDING_FILES
                or size_bytes
                > MAX_PENDING_SHARE
                * files.measure(base_table.spark, base_table.path)[1]
            ):
                self.table.update(self.settle)

    def update(self, transform: Transform) -> None:
        """Apply pending changes and rewrite the whole table with `transform`, which must preserve all keys."""
        self.table.update(lambda rows: transform(self._settled(rows)))

    def _settled(self, rows: DataFrame) -> DataFrame:
        return (
            self.settle(rows).select(rows.columns) if self._pending_folder() else rows
        )

    def _pending_folder(self) -> str | None:
        return self.table.stored.partitions().get(str(_PENDING_BUCKET))


class Warehouse:
    """The root directory for the tables, exports and reports that jobs write.

    Defaults to a new directory under `spark.checkpoint.dir`, which is useful for trial runs.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (root or new_scratch_dir(spark)).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of `name` within the warehouse."""
        return f"{self.root}/{name}"

    def table(
        self,
        name: str,
        schema: str | StructType,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> ParquetTable:
        """Return a handle to a warehouse table, which may not exist yet."""
        nullable_schema = to_struct_type(schema).toNullable()
        return ParquetTable(
            self.spark,
            self.path(name),
            nullable_schema,
            partition_by,
            sort_by,
            home=self.root,
        )

    def monthly_table(
        self,
        name: str,
        schema: str,
        sort_by: Sequence[ColumnOrName] = (),
        rebalance: bool = True,
        options: Mapping[str, str] | None = None,
    ) -> MonthlyTable:
        """Return a table partitioned by `month`. `options` are passed to the Parquet writer."""
        layout = ["month"], sort_by, rebalance
        return MonthlyTable(
            self.spark,
            self.path(name),
            to_struct_type(schema),
            *layout,
            self.root,
            options or {},
        )

    def keyed_table(self, name: str, schema: str, key: Sequence[str]) -> KeyedTable:
        """Return a table that supports upserts, bucketed by a hash of the key."""
        bucket = pmod(F.hash(*key), lit(HASH_BUCKETS))
        return KeyedTable(
            self.table(name, f"{schema}, bucket int", ["bucket"], key), key, bucket
        )

    def versioned_table(
        self,
        name: str,
        schema: str,
        partition_by: Sequence[str] = (),
        keep: int | None = None,
    ) -> VersionedTable:
        """Return a table that can be read during writes. It retains the last `keep` versions, or all by default."""
        return VersionedTable(
            self.spark, self.path(name), to_struct_type(schema), partition_by, keep
        )

    def live_table(
        self,
        name: str,
        schema: str,
        key: Sequence[str],
        month: Column,
        keep: int | None = None,
    ) -> KeyedTable:
        """Return a versioned table for streaming upserts, bucketed by each key's `month`."""
        bucket = coalesce(year(month) * 100 + F.month(month), lit(0))
        return KeyedTable(
            self.versioned_table(
                f"live/{name}", f"{schema}, period int", ["period"], keep
            ),
            key,
            bucket,
        )

    def publish(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite a table with `rows` and read it back."""
        table = self.table(name, rows.schema, partition_by, sort_by)
        table.replace(rows)
        return table.read()

    def report(self, name: str, report_df: DataFrame) -> DataFrame:
        """Write a report for manual review under `reports/`, overwriting the previous one."""
        return self.publish(f"reports/{name}", report_df)

    def read_report(self, name: str) -> DataFrame:
        """Read the latest report with the given name."""
        return self.spark.read.parquet(files.literal_path(self.path(f"reports/{name}")))
