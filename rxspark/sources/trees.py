"""List and read directory trees, including the files that Spark normally skips.

Spark's readers ignore empty files and names that start with a dot or an underscore, but a delivered
file can have any name. Directories are therefore listed on the executors through the file system API,
and the few hidden files are read from copies with names that Spark accepts.
"""

import re
import shutil
from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_replace,
    timestamp_millis,
)

from rxspark.functions.paths import ARCHIVE_ROOT, LANDING_ROOT
from rxspark.runtime import checkpoint, new_scratch_dir
from rxspark.sources import files
from rxspark.sources.literals import empty, create_literal_df

STORE_ROOTS = {"landing": LANDING_ROOT, "archive": ARCHIVE_ROOT}

_LISTING_SCHEMA = "file string, size_bytes bigint, millis bigint"

# Non-data files left by Hadoop writers: success markers, checksums and temporary files.
_NON_DATA_PATTERN = r"(^|/)(_SUCCESS|\.[^/]*\.crc)\z|(^|/)_temporary/|\._COPYING_\z"
_HIDDEN_PATH_PATTERN = r"(^|/)(\.|_(?![^/]*=)(?!(common_)?metadata[^/]*/))"

# Prepended to every path segment when a hidden file is copied.
_UNHIDE_PREFIX = "x"


class FileTree:
    """The files under `root`, each identified by a logical `path`: `prefix` followed by its relative path.

    A large file may be a directory of `part-*` files, which all share the directory's path. The top
    `levels` of the tree are listed on the driver, so they must have few entries, such as sources or months.
    Hidden files are copied to the `copies` directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "",
        levels: int = 1,
        copies: str | None = None,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.copies = copies or new_scratch_dir(spark)
        self._prefix, self._levels = prefix, levels

    def exists(self) -> bool:
        """Return whether the root path exists."""
        return files.exists(self.spark, self.root)

    def listing(self) -> DataFrame:
        """List every physical `file` with its `path`, `size_bytes` and `created_at`, without opening any."""
        return (
            self._physical_files()
            .filter(~col("file").rlike(_NON_DATA_PATTERN))
            .withColumns(
                {
                    "path": self._path(col("file")),
                    "created_at": timestamp_millis("millis"),
                }
            )
            .drop("millis")
        )

    def reveal(self, path_filter: Column) -> DataFrame:
        """Copy hidden files matching `path_filter` if not yet copied, and return the paths of matching empty files."""
        is_empty = col("size_bytes") == 0
        skipped_df = checkpoint(
            self.listing().filter(
                path_filter & (is_empty | col("file").rlike(_HIDDEN_PATH_PATTERN))
            )
        )
        if not (hidden_df := skipped_df.filter(~is_empty)).isEmpty():
            self._copy(hidden_df.select("file"))
        return skipped_df.filter(is_empty & col("path").endswith(col("file"))).select(
            "path"
        )

    def scan(
        self, read_fn: Callable[[str], DataFrame], path_filter: Column
    ) -> DataFrame:
        """Read the tree, which must exist, and any copies made by `reveal`, adding `uri` and `split_start` columns.

        `read_fn` reads a directory recursively. Files whose `path` does not match `path_filter` are not opened.
        """
        directories = [
            self.root,
            *([self.copies] if files.exists(self.spark, self.copies) else []),
        ]
        scans = (
            with_split_metadata(read_fn(files.literal_path(directory)))
            for directory in directories
        )
        return (
            reduce(DataFrame.union, scans)
            .withColumn("path", self.path_of_uri())
            .filter(path_filter)
            .drop("path")
        )

    def locations(self, path_filter: Column) -> dict[str, int]:
        """Map the readable location of each non-empty file matching `path_filter` to its size in bytes.

        Hidden files resolve to their copies, so call `reveal` before reading them. Reading these locations
        evaluates the filter once per file, whereas `scan` re-evaluates it on every row.
        """
        matched_df = self.listing().filter(path_filter & (col("size_bytes") > 0))
        file_rows = matched_df.select(
            "file", col("file").rlike(_HIDDEN_PATH_PATTERN), "size_bytes"
        ).collect()
        return {
            files.literal_path(
                self.copies + _unhide_path(file) if is_hidden else f"{self.root}/{file}"
            ): size
            for file, is_hidden, size in sorted(file_rows)
        }

    def address_for_tasks(self) -> str:
        """Return the root URI that tasks pass to `files.resolve_arrow_path` for random-access reads or writes."""
        if not files.tasks_can_open(
            root_uri := files.qualify_path(self.spark, self.root)
        ):
            raise OSError(
                f"tasks cannot open files under {root_uri}; use a file system that Arrow supports"
            )
        return root_uri

    def path_of_uri(self) -> Column:
        """Return the logical path of the original or copied file in the `uri` column."""
        original_path = regexp_replace(
            files.relative_path(self.spark, self.copies), f"(^|/){_UNHIDE_PREFIX}", "$1"
        )
        return self._path(
            coalesce(original_path, files.relative_path(self.spark, self.root))
        )

    def _path(self, file: Column) -> Column:
        return concat(
            lit(self._prefix), regexp_replace(file, r"(\.csv|\.CSV)/part-[^/]*\z", "$1")
        )

    def _physical_files(self) -> DataFrame:
        if not self.exists():
            return empty(self.spark, _LISTING_SCHEMA)
        root_uri = files.qualify_path(self.spark, self.root)
        if not files.tasks_can_open(root_uri):
            return create_literal_df(
                self.spark, files.walk_files(self.spark, root_uri), _LISTING_SCHEMA
            )
        file_system, base_path = files.resolve_arrow_path(root_uri)
        top_entries = [file_system.get_file_info(base_path)]
        for _ in range(self._levels):
            child_listings = (
                (
                    [parent]
                    if parent.is_file
                    else file_system.get_file_info(FileSelector(parent.path))
                )
                for parent in top_entries
            )
            top_entries = [
                entry
                for entries in child_listings
                for entry in entries
                if entry.type != FileType.NotFound
            ]

        def list_files_recursively(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            task_fs, _ = files.resolve_arrow_path(root_uri)
            for entry in (
                info
                for batch in batches
                for info in task_fs.get_file_info(batch["top"].to_pylist())
            ):
                file_infos = (
                    [entry]
                    if entry.is_file
                    else task_fs.get_file_info(FileSelector(entry.path, recursive=True))
                )
                records = [
                    (info.path[len(base_path) + 1 :], info.size, info.mtime_ns // 10**6)
                    for info in file_infos
                    if info.is_file
                ]
                if records:
                    yield pa.record_batch(
                        list(map(list, zip(*records))), ["file", "size_bytes", "millis"]
                    )

        return create_literal_df(
            self.spark, [(entry.path,) for entry in top_entries], "top string"
        ).mapInArrow(list_files_recursively, _LISTING_SCHEMA)

    def _copy(self, hidden_df: DataFrame) -> None:
        source_uri = files.qualify_path(self.spark, self.root)
        target_uri = files.qualify_path(self.spark, self.copies)
        if not files.tasks_can_open(source_uri) or not files.tasks_can_open(target_uri):
            raise OSError(
                f"Spark cannot read {source_uri}/{hidden_df.first().file} on this file system; rename it"
            )

        def copy_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            (source_fs, source_root), (target_fs, target_root) = (
                files.resolve_arrow_path(source_uri),
                files.resolve_arrow_path(target_uri),
            )
            for batch in batches:
                for file in batch["file"].to_pylist():
                    target_path = target_root + _unhide_path(file)
                    if not target_fs.get_file_info(target_path).is_file:
                        with source_fs.open_input_file(
                            f"{source_root}/{file}"
                        ) as src, files.new_file(target_fs, target_path) as dst:
                            shutil.copyfileobj(src, dst)
                yield batch

        hidden_df.repartition(
            self.spark.sparkContext.defaultParallelism, "file"
        ).mapInArrow(copy_files, "file string").count()


def _unhide_path(file: str) -> str:
    return f"/{file}".replace("/", f"/{_UNHIDE_PREFIX}")


def with_split_metadata(df: DataFrame) -> DataFrame:
    """Add each row's source file `uri` and `split_start`, the byte offset of its input split."""
    metadata_columns = {
        "uri": col("_metadata.file_path"),
        "split_start": col("_metadata.file_block_start"),
    }
    return df.withColumns(metadata_columns)


def read_file(
    spark: SparkSession, location: str, read_fn: Callable[[str], DataFrame]
) -> DataFrame:
    """Read one file or directory of part files, even if hidden. `read_fn` reads a file, or a directory recursively."""
    parent_dir, _, name = files.qualify_path(spark, location).rpartition("/")
    if not re.search(_HIDDEN_PATH_PATTERN, name) or not files.exists(spark, location):
        return read_fn(files.literal_path(location))
    tree = FileTree(spark, parent_dir)
    files.ensure_directory(spark, tree.copies)
    tree.reveal(col("path") == name)
    return read_fn(files.literal_path(tree.copies))


def list_store(spark: SparkSession, root: str, store: str) -> DataFrame:
    """List the 'landing' or 'archive' store at `root`, using the `stored_files` schema."""
    listing_df = FileTree(spark, root, STORE_ROOTS[store], levels=2).listing()
    aggregations = F.sum("size_bytes").alias("size_bytes"), F.max("created_at").alias(
        "created_at"
    )
    return checkpoint(
        listing_df.groupBy("path", lit(store).alias("store")).agg(*aggregations)
    )
