"""Read zip archives from a binary column or from landed files.

Members are streamed, so a task holds at most one block of decompressed lines in memory. For archives
stored as files, tasks seek directly to the member, so the archive is not loaded into memory either.
"""

import hashlib
import io
import lzma
import shutil
import zipfile
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from typing import IO

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, lit, pandas_udf, posexplode, split

from rxspark.functions import ColumnOrName
from rxspark.sources import files
from rxspark.sources.trees import FileTree

BLOCK_BYTES = 4 * 1024 * 1024
_READ_AHEAD_BYTES = 1024 * 1024

# Exceptions that `zipfile` raises for truncated, corrupt or encrypted archives, or unsupported compression.
_ZIP_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)


def members(
    payload: ColumnOrName, member_name: Column | None = None, digests: bool = True
) -> Column:
    """Return the `name`, `size_bytes` and optional `sha256` of each archive member, or only of `member_name`.

    The result is null if the archive or any selected member cannot be read in full.
    """

    @pandas_udf("array<struct<name:string,size_bytes:bigint,sha256:string>>")
    def describe_members(payloads: pd.Series, names: pd.Series) -> pd.Series:
        return pd.Series(
            [_describe(*args, digests) for args in zip(payloads, names)], dtype=object
        )

    # Mark the UDF nondeterministic so the optimiser does not decompress each archive again for a downstream filter.
    return describe_members.asNondeterministic()(
        payload, lit(None).cast("string") if member_name is None else member_name
    )


def unpack_lines(archives_df: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Decompress text members into rows of `member`, `line_no` and `line`.

    `archives_df` must have a readable `payload` and a `members` array of names to extract. Any other
    columns must be non-null and are repeated on each line. Text is UTF-8 with LF or CRLF line endings.
    """
    return _unpack_members(archives_df, "payload", io.BytesIO, block_bytes)


def list_members(
    tree: FileTree, archives_df: DataFrame, verify: bool = False
) -> DataFrame:
    """Add a `members` column with the member names of each `file` in the tree, or null if it is not a valid zip.

    If `verify` is set, every member is read in full to validate its checksum.
    """
    address = tree.address_for_tasks()

    @pandas_udf("array<string>")
    def member_names(archive_files: pd.Series) -> pd.Series:
        return pd.Series(
            [_names(_open_archive(address, file), verify) for file in archive_files],
            dtype=object,
        )

    return _repartition_across_cores(archives_df).withColumn(
        "members", member_names.asNondeterministic()("file")
    )


def read_members(
    tree: FileTree, members_df: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Like `unpack_lines`, but each input row names an archive `file` in the tree and one `member` to read."""
    archives_df = (
        _repartition_across_cores(members_df)
        .withColumn("members", array("member"))
        .drop("member")
    )
    return _unpack_members(
        archives_df,
        "file",
        partial(_open_archive, tree.address_for_tasks()),
        block_bytes,
    )


def extract_members(archives_df: DataFrame, tree: FileTree) -> int:
    """Atomically extract one `member` of each `payload` to a `file` in the tree, and return the file count."""
    address = tree.address_for_tasks()

    def write_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        file_system, root = files.resolve_arrow_path(address)
        for batch in batches:
            for payload, member, file in batch.itertuples(index=False):
                with zipfile.ZipFile(io.BytesIO(payload)) as archive:
                    with archive.open(member) as src, files.new_file(
                        file_system, f"{root}/{file}"
                    ) as dst:
                        shutil.copyfileobj(src, dst)
            yield batch[["file"]]

    return (
        archives_df.select("payload", "member", "file")
        .mapInPandas(write_members, "file string")
        .count()
    )


def _repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism, since the rows are small but expensive to process."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def _open_archive(address: str, file: str) -> IO[bytes]:
    file_system, root = files.resolve_arrow_path(address)
    return io.BufferedReader(
        file_system.open_input_file(f"{root}/{file}"), _READ_AHEAD_BYTES
    )


def _names(source: IO[bytes], verify: bool) -> list[str] | None:
    try:
        with source, zipfile.ZipFile(source) as archive:
            return (
                None if verify and archive.testzip() is not None else archive.namelist()
            )
    except _ZIP_READ_ERRORS:
        return None


def _unpack_members(
    archives_df: DataFrame,
    source_col: str,
    open_fn: Callable[..., IO[bytes]],
    block_bytes: int,
) -> DataFrame:
    """Open each value of `source_col` as an archive with `open_fn`, and decompress its `members` into lines."""
    passthrough_schema = archives_df.drop(source_col, "members").schema
    block_columns = [*passthrough_schema.names, "member", "first_line", "text"]

    def split_into_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            for archive, member_names, *passthrough_values in batch.itertuples(
                index=False
            ):
                for member, first_line, text in _iter_line_blocks(
                    open_fn(archive), member_names, block_bytes
                ):
                    buffer.append((*passthrough_values, member, first_line, text))
                    buffered_bytes += len(text)
                    if buffered_bytes >= block_bytes:
                        yield pd.DataFrame(buffer, columns=block_columns)
                        buffer, buffered_bytes = [], 0
        if buffer:
            yield pd.DataFrame(buffer, columns=block_columns)

    blocks_df = archives_df.select(
        source_col, "members", *passthrough_schema.names
    ).mapInPandas(
        split_into_blocks,
        f"{passthrough_schema.toNullable().toDDL()}, member string, first_line bigint, text string",
    )
    lines_df = blocks_df.select(
        *block_columns[:-1], posexplode(split("text", "\n")).alias("offset", "line")
    )
    return lines_df.select(
        *passthrough_schema.names,
        "member",
        expr("first_line + offset").alias("line_no"),
        "line",
    )


def _describe(
    payload: bytes | None, member_name: str | None, digests: bool
) -> list[dict] | None:
    try:
        with zipfile.ZipFile(io.BytesIO(payload or b"")) as archive:
            member_infos = []
            for name in archive.namelist():
                if member_name in (None, name):
                    with archive.open(name) as member:
                        digest = (
                            hashlib.file_digest(member, "sha256").hexdigest()
                            if digests
                            else None
                        )
                        while member.read(BLOCK_BYTES):
                            pass
                        member_infos.append(
                            {
                                "name": name,
                                "size_bytes": member.tell(),
                                "sha256": digest,
                            }
                        )
            return member_infos
    except _ZIP_READ_ERRORS:
        return None


def _iter_line_blocks(
    source: IO[bytes], member_names: list[str], block_bytes: int
) -> Iterator[tuple[str, int, str]]:
    """Yield `(member name, first line number, text)` for each block of complete, LF-separated lines."""
    with source, zipfile.ZipFile(source) as archive:
        for name in dict.fromkeys(member_names):
            with io.BufferedReader(archive.open(name)) as member:
                first_line = 1
                while lines := member.readlines(block_bytes):
                    text = b"".join(lines).replace(b"\r\n", b"\n").removesuffix(b"\n")
                    yield name, first_line, text.decode("utf-8", errors="replace")
                    first_line += len(lines)
