"""File system utilities for local disks, HDFS and object stores.

Functions that take a session use Hadoop and work on any storage Spark can read. Executor tasks use Arrow.
"""

import re
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, locate, replace, substr, url_decode, when
from pyspark.sql.types import StructType

from rxspark.runtime import get_hadoop_path, temporary_folder

# For compatibility with other CSV tools, escape quotes by doubling them and preserve whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Backup directory for replaced data, next to the table or in its warehouse. Spark's readers ignore it.
REPLACED_DIR = ".replaced"

# Exists inside a table during a partition swap. Holds the staged partitions (`_new`), a manifest of
# the outgoing partitions (`_leaving`), and the partitions already moved out.
_SWAP_DIR = ".exchange"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = get_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a directory. The path must exist."""
    file_system, hadoop_path = get_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including the file system scheme."""
    file_system, hadoop_path = get_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_children(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the entry names in a directory, if it exists, skipping those that start with a dot or an underscore."""
    file_system, hadoop_path = get_hadoop_path(spark, folder)
    for status in (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else ()
    ):
        if not (name := status.getPath().getName()).startswith((".", "_")):
            yield name


def walk_files(
    spark: SparkSession, folder: str, below: str = ""
) -> Iterator[tuple[str, int, int]]:
    """Recursively yield each file's relative path, size and modification time (ms). Runs serially on the driver."""
    file_system, hadoop_path = get_hadoop_path(spark, f"{folder}/{below}")
    for status in file_system.listStatus(hadoop_path):
        name = below + status.getPath().getName()
        if status.isDirectory():
            yield from walk_files(spark, folder, f"{name}/")
        else:
            yield name, status.getLen(), status.getModificationTime()


def measure(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return the file count and total size in bytes of a directory tree."""
    file_system, hadoop_path = get_hadoop_path(spark, folder)
    summary = file_system.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def ensure_directory(spark: SparkSession, folder: str) -> None:
    """Create a directory if it does not exist."""
    file_system, hadoop_path = get_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, raising `FileExistsError` if the target exists."""
    file_system, target_path = get_hadoop_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(get_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


def set_aside(spark: SparkSession, table: str, part: str = "") -> str:
    """Move a table, or its partition `part`, to a restorable backup in `REPLACED_DIR` and return the backup path."""
    rename(
        spark,
        f"{table}/{part}",
        backup_path := f"{_new_backup_path(spark, table)}/{part}",
    )
    return backup_path


def _new_backup_path(spark: SparkSession, table: str, home: str | None = None) -> str:
    parent, _, name = qualify_path(spark, table).rpartition("/")
    return f"{home or parent}/{REPLACED_DIR}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}-{name}"


def promote_staged(spark: SparkSession, draft: str, table: str, part: str = "") -> None:
    """Promote the staged data at `draft` to a table, or its partition `part`, backing up any existing data."""
    path = f"{table}/{part}"
    backup_path = set_aside(spark, table, part) if exists(spark, path) else None
    try:
        rename(spark, draft, path)
    except Exception:
        if backup_path:
            rename(spark, backup_path, path)
        raise


def replace_table(spark: SparkSession, draft: str, table: str) -> None:
    """Replace a table with the staged data at `draft`. A marker file lets `recover` finish an interrupted swap."""
    if not exists(spark, table):
        rename(spark, draft, table)
        return
    write_note(
        spark,
        marker_path := _staging_marker_path(spark, table),
        qualify_path(spark, draft),
    )
    promote_staged(spark, draft, table)
    file_system, hadoop_path = get_hadoop_path(spark, marker_path)
    file_system.delete(hadoop_path, False)


def recover(spark: SparkSession, table: str) -> bool:
    """Complete any replacement interrupted between its two renames, then return whether the table exists."""
    if exists(spark, table):
        return True
    staging_path = read_text_file(spark, _staging_marker_path(spark, table))
    if has_staged_data := bool(staging_path) and exists(spark, staging_path):
        rename(spark, staging_path, table)
    return has_staged_data


def _staging_marker_path(spark: SparkSession, table: str) -> str:
    parent, _, name = qualify_path(spark, table).rpartition("/")
    return f"{parent}/.{name}.next"


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path to write to, which replaces `path` only if the block succeeds."""
    with temporary_folder(
        spark, qualify_path(spark, path).rpartition("/")[0]
    ) as temp_dir:
        yield f"{temp_dir}/draft"
        replace_table(spark, f"{temp_dir}/draft", path)


@contextmanager
def replacing_parts(
    spark: SparkSession,
    table: str,
    emptied: Collection[str] = (),
    home: str | None = None,
) -> Iterator[str]:
    """Yield a staging path whose partitions overwrite the table's matching partitions if the block succeeds.

    Partitions in `emptied` are removed even if no replacement is staged; all others are unchanged. A single
    rename commits the staged data, after which `resume_partition_swap` can complete an interrupted swap.
    Old partitions are backed up in `REPLACED_DIR` under `home`, which defaults to the table's parent directory.
    """
    with temporary_folder(
        spark, qualify_path(spark, table).rpartition("/")[0]
    ) as temp_dir:
        swap_dir = f"{temp_dir}/{_SWAP_DIR}"
        yield (staging_path := f"{swap_dir}/_new")
        if not recover(spark, table):
            rename(spark, staging_path, table)
            return
        resume_partition_swap(spark, table, home)
        incoming = set(list_children(spark, staging_path))
        if outgoing := incoming.union(emptied).intersection(
            list_children(spark, table)
        ):
            write_note(spark, f"{swap_dir}/_leaving", "/".join(outgoing))
            rename(spark, swap_dir, f"{table}/{_SWAP_DIR}")
            _swap_partitions(spark, table, outgoing, incoming, home)
        else:
            for part in incoming:
                rename(spark, f"{staging_path}/{part}", f"{table}/{part}")


def is_swap_in_progress(spark: SparkSession, table: str) -> bool:
    """Return whether the table has an unfinished partition swap from `replacing_parts`."""
    return exists(spark, f"{table}/{_SWAP_DIR}")


def resume_partition_swap(
    spark: SparkSession, table: str, home: str | None = None
) -> None:
    """Complete any interrupted partition swap. Only the table's single writer can know it is no longer running."""
    if is_swap_in_progress(spark, table):
        swap_dir = f"{table}/{_SWAP_DIR}"
        outgoing = set(read_text_file(spark, f"{swap_dir}/_leaving").split("/")) - {
            "",
            *list_children(spark, swap_dir),
        }
        _swap_partitions(
            spark, table, outgoing, set(list_children(spark, f"{swap_dir}/_new")), home
        )


def _swap_partitions(
    spark: SparkSession,
    table: str,
    leaving: set[str],
    arriving: set[str],
    home: str | None,
) -> None:
    file_system, root = get_hadoop_path(spark, qualify_path(spark, table))
    for source, target in _moves(leaving, arriving):
        if not file_system.rename(root.suffix(f"/{source}"), root.suffix(f"/{target}")):
            raise OSError(f"could not rename {source} to {target} in {table}")
    rename(spark, f"{table}/{_SWAP_DIR}", _new_backup_path(spark, table, home))


def _moves(leaving: set[str], arriving: set[str]) -> Iterator[tuple[str, str]]:
    """Yield the renames for a partition swap, ordered so that at most one partition is missing at a time."""
    for part in sorted(
        leaving | arriving, key=lambda part: (part not in arriving, part)
    ):
        if part in leaving:
            yield part, f"{_SWAP_DIR}/{part}"
        if part in arriving:
            yield f"{_SWAP_DIR}/_new/{part}", part


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    file_system, hadoop_path = get_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    file_system, hadoop_path = get_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def read_csv(
    spark: SparkSession, path: str, schema: str | StructType, multi_line: bool = False
) -> DataFrame:
    """Read a CSV file or directory with a header row, using an explicit schema. Empty fields are null.

    `multi_line` allows newlines in quoted fields, but prevents a file from being split across tasks.
    """
    line_options = {"multiLine": True} if multi_line else {"lineSep": "\n"}
    return spark.read.csv(
        literal_path(path), schema, mode="FAILFAST", **line_options, **CSV_OPTIONS
    )


def relative_path(spark: SparkSession, root: str) -> Column:
    """Convert the percent-encoded `uri` column to a path relative to `root`, or null if it is outside `root`.

    Spaces and plus signs are returned as they appear on disk.
    """
    file_system, hadoop_path = get_hadoop_path(spark, root)
    root_uri = file_system.makeQualified(hadoop_path).toUri()
    prefix = root_uri.getRawPath().rstrip("/") + "/"
    host = (
        f"{root_uri.getScheme()}://{root_uri.getRawAuthority()}"
        if root_uri.getRawAuthority()
        else ""
    )
    start = locate(prefix, "uri", len(host) + 1)
    encoded = substr("uri", when(start > 0, start + len(prefix)))
    decoded = url_decode(replace(encoded, lit("+"), lit("%2B")))
    return when(col("uri").contains("%"), decoded).otherwise(encoded)


def resolve_arrow_path(address: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a URI from `qualify_path`."""
    if address.startswith(("file:", "/")):
        return LocalFileSystem(), address.removeprefix("file:")
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", address))


def tasks_can_open(address: str) -> bool:
    """Return whether Arrow supports the file system of a URI from `qualify_path`."""
    try:
        resolve_arrow_path(address)
    except (pa.ArrowException, OSError):
        return False
    return True


@contextmanager
def new_file(file_system: FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Write a temporary file from a task and rename it on completion, so task failures and retries are safe."""
    parent = path.rpartition("/")[0]
    temp_path = f"{parent}/{uuid.uuid4().hex}._COPYING_"
    file_system.create_dir(parent)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)
