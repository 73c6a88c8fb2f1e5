"""A versioned Parquet table that gives readers a consistent snapshot while a stream writes to it.

Each write goes to a new `version=<id>` directory and is committed through a pointer file that maps each
partition to its version. Directories are never renamed, and readers always see one complete version.
Commits alternate between two pointer files, so the older stays valid while the newer is being written.
"""

import json
import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rxspark.runtime import get_hadoop_path
from rxspark.sources import files
from rxspark.sources.literals import empty


class VersionedTable:
    """A versioned table with at most one numeric partition column. It supports a single writer at a time.

    All versions are retained unless `keep` sets how many to leave for slow readers. Even then, a writer
    deletes only the directories it wrote itself; `superseded` lists those left by earlier writers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        keep: int | None = None,
    ) -> None:
        if keep is not None and keep < 2:
            raise ValueError(
                "at least two versions must be kept, one for each pointer file"
            )
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self._keep = keep
        self._recent = []
        self._written = set()

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._current()[0] > 0

    def recover(self) -> None:
        """Check before a write that the path does not hold an unversioned table. Interrupted writes need no recovery."""
        if not self.exists() and not all(
            name.startswith("version=")
            for name in files.list_children(self.spark, self.path)
        ):
            raise ValueError(
                f"{self.path} holds a table without versions; start a new warehouse"
            )

    def read(self) -> DataFrame:
        """Read the current snapshot, which later writes do not affect. It is empty if the table does not exist yet."""
        if not (partition_paths := sorted(self._folders(self._current()[1].items()))):
            return empty(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*map(files.literal_path, partition_paths)).to(self.schema)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the whole table with `rows`, which may be derived from the table itself."""
        self._publish(rows, {})

    def replace_partitions(self, rows: DataFrame, values: Collection = ()) -> None:
        """Atomically overwrite the partitions present in `rows` and clear any others listed in `values`."""
        cleared_partitions = {f"{self.partition_by[0]}={value}" for value in values}
        self._publish(
            rows,
            {
                partition: version
                for partition, version in self._current()[1].items()
                if partition not in cleared_partitions
            },
        )

    def superseded(self) -> list[str]:
        """List directories that neither pointer references. A retention policy may delete them while no writer is active."""
        versions = list(files.list_children(self.spark, self.path))
        stored_partitions = {
            (partition, version)
            for version in versions
            for partition in self._parts(version)
        }
        return sorted(
            self._folders(
                stored_partitions.difference(
                    *(partitions.items() for _, partitions in self._pointers())
                )
            )
        )

    def _publish(self, rows: DataFrame, retained_partitions: dict[str, str]) -> None:
        self.recover()
        version_number = self._current()[0] + 1
        version = f"version={version_number}-{uuid.uuid4().hex[:12]}"
        rebalanced_df = rows.to(self.schema).hint("rebalance", *self.partition_by)
        rebalanced_df.write.parquet(
            f"{self.path}/{version}", partitionBy=self.partition_by
        )
        new_partitions = dict.fromkeys(self._parts(version), version)
        files.write_note(
            self.spark,
            self._pointer_file(version_number),
            json.dumps([version_number, retained_partitions | new_partitions]),
        )
        if self._keep:
            self._written |= new_partitions.items() or {("", version)}
            self._recent = [
                *self._recent,
                (retained_partitions | new_partitions).items(),
            ][-self._keep :]
            self._expire()

    def _expire(self) -> None:
        """Delete the partitions written by this writer that none of its retained versions references."""
        expired = self._written.difference(*self._recent)
        self._written -= expired
        active_versions = {version for _, version in self._written}
        for directory in self._folders(
            {
                (partition if version in active_versions else "", version)
                for partition, version in expired
            }
        ):
            file_system, hadoop_path = get_hadoop_path(self.spark, directory)
            file_system.delete(hadoop_path, True)

    def _parts(self, version: str) -> list[str]:
        return (
            list(files.list_children(self.spark, f"{self.path}/{version}"))
            if self.partition_by
            else [""]
        )

    def _folders(self, partition_versions: Collection[tuple[str, str]]) -> list[str]:
        return [
            f"{self.path}/{version}/{partition}"
            for partition, version in partition_versions
        ]

    def _current(self) -> tuple[int, dict[str, str]]:
        return max(self._pointers(), key=lambda pointer: pointer[0], default=(0, {}))

    def _pointers(self) -> list[tuple[int, dict[str, str]]]:
        contents = (
            files.read_text_file(self.spark, self._pointer_file(index))
            for index in range(2)
        )
        return [
            tuple(json.loads(content)) for content in contents if content.endswith("}]")
        ]

    def _pointer_file(self, version_number: int) -> str:
        return f"{self.path}/_pointer_{version_number % 2}.json"
