"""Readers that load the landing zone as numbered lines of text: `path`, `line_no` and `line`.

A landing zone is either a `<source>/<YYYY_MM>/<file>` directory tree or a Parquet table of those files'
lines, with a name ending in `.parquet`. In a tree, a large file may be a directory of Spark-style
`part-*` files, each with its own header. Files must not change while a job is reading them.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
)

from rxspark.functions.paths import LANDING_ROOT
from rxspark.runtime import broadcast_if_small, spread
from rxspark.sources import files, tables
from rxspark.sources.literals import empty
from rxspark.sources.trees import FileTree, with_split_metadata

# Split on line feeds only, so that a stray carriage return cannot split a record.
_TEXT_OPTIONS = {"recursiveFileLookup": True, "lineSep": "\n"}
_LINE_EXPR = (
    "if(endswith(value, chr(13)), left(value, length(value) - 1), value) AS line"
)

# Number of low bits in which `monotonically_increasing_id` stores the row number within a partition.
_ROW_BITS = 33

# Above this file count and below this mean size, a line-counting pass is cheaper than one task per file.
_SMALL_FILE_COUNT = 100
_SMALL_FILE_BYTES = 1024 * 1024


def resolve_landing_path(spark: SparkSession, data_dir: str) -> str:
    """Return the path of the `landing` tree in `data_dir`, falling back to its `landed_lines` table."""
    tree_path = f"{data_dir.rstrip('/')}/landing"
    return (
        tree_path
        if files.exists(spark, tree_path)
        else tables.get_table_path(data_dir, "landed_lines")
    )


def is_file_tree(landing_path: str) -> bool:
    """Return whether a landing zone is a directory tree rather than a Parquet table of lines."""
    return not landing_path.rstrip("/").endswith(".parquet")


def get_source_tree(
    spark: SparkSession,
    landing_path: str,
    source_id: str | None,
    copies: str | None = None,
) -> FileTree:
    """Return the landing subtree for one source, or the whole tree if `source_id` is None."""
    if source_id is None:
        return FileTree(spark, landing_path, LANDING_ROOT, levels=2, copies=copies)
    return FileTree(
        spark,
        f"{landing_path}/{source_id}",
        f"{LANDING_ROOT}{source_id}/",
        copies=copies,
    )


def read_lines(
    spark: SparkSession,
    landing_path: str,
    source_id: str | None = None,
    where: Column | None = None,
    numbered: bool = True,
    keep_returns: bool = False,
) -> DataFrame:
    """Recursively read the lines of files from one source or all sources. An empty file yields one empty line.

    `where` is a predicate on `path`. Files in a tree that do not match are never opened, and no text is persisted.
    Line numbering requires an extra counting pass; if `numbered` is false, `line_no` only distinguishes
    headers (1) from other lines. With `keep_returns`, numbered lines keep any trailing carriage return.
    """
    path_filter = (
        col("path").startswith(f"{LANDING_ROOT}{source_id}/")
        if source_id
        else lit(True)
    )
    if where is not None:
        path_filter &= where
    if not is_file_tree(landing_path):
        lines = spark.read.schema(tables.SCHEMAS["landed_lines"]).parquet(landing_path)
        return spread(lines.select("path", "line_no", "line").filter(path_filter))
    tree = get_source_tree(spark, landing_path, source_id)
    if not tree.exists():
        return empty(spark, tables.SCHEMAS["landed_lines"])
    empty_files = tree.reveal(path_filter).selectExpr(
        "path", "1L AS line_no", "'' AS line"
    )
    if not (sizes := tree.locations(path_filter)):
        return empty_files
    numbered = numbered or (
        len(sizes) > _SMALL_FILE_COUNT
        and sum(sizes.values()) < len(sizes) * _SMALL_FILE_BYTES
    )
    reader = _with_fixed_splits(spark, share_tasks=numbered).read.options(
        **_TEXT_OPTIONS
    )
    raw_df = with_split_metadata(reader.text(list(sizes)))
    # A union uses the session of its left input, so the reader session's settings apply only to the scan.
    raw_df = empty(spark, "value string, uri string, split_start bigint").union(raw_df)
    if numbered:
        return number_lines(raw_df, tree, keep_returns).union(empty_files)
    line_no_expr = f"monotonically_increasing_id() % {1 << _ROW_BITS} + if(split_start = 0, 1, 2) AS line_no"
    return (
        raw_df.withColumn("path", tree.path_of_uri())
        .selectExpr("path", line_no_expr, _LINE_EXPR)
        .union(empty_files)
    )


def stream_lines(
    tree: FileTree, where: Column, files_per_batch: int | None = None
) -> DataFrame:
    """Stream text from files that land in a tree or are exposed by `reveal`. Pass each batch to `number_lines`."""
    for directory in (tree.root, tree.copies):
        files.ensure_directory(tree.spark, directory)
    return tree.scan(
        tree.spark.readStream.options(
            **_TEXT_OPTIONS, **stream_options(files_per_batch)
        ).text,
        where,
    )


def stream_options(files_per_batch: int | None) -> dict[str, str]:
    """Return file stream options that accept files regardless of their modification time."""
    return {
        "maxFileAge": "36500d",
        **({"maxFilesPerTrigger": str(files_per_batch)} if files_per_batch else {}),
    }


def number_lines(
    raw_df: DataFrame, tree: FileTree, keep_returns: bool = False
) -> DataFrame:
    """Assign 1-based line numbers within each file, even when its splits are read by different tasks.

    A first pass counts the lines in each split, and only those counts are kept. `raw_df` must therefore assign
    splits to tasks deterministically, as streaming micro-batches and the scan in `read_lines` do.
    """
    raw_df = raw_df.withColumn("row", monotonically_increasing_id())
    file_window = Window.partitionBy("path").orderBy("uri", "split_start")
    has_duplicate_header = (col("split_start") == 0) & (
        row_number().over(file_window) > 1
    )
    splits = (
        raw_df.groupBy("uri", "split_start")
        .agg(F.min("row").alias("first_row"), F.max("row").alias("last_row"))
        .withColumn("path", tree.path_of_uri())
        .withColumn("first_row", col("first_row") + has_duplicate_header.cast("int"))
        .withColumn(
            "last_line", F.sum(expr("last_row - first_row + 1")).over(file_window)
        )
    )
    return (
        raw_df.join(broadcast_if_small(splits), ["uri", "split_start"])
        .filter("row >= first_row")
        .selectExpr(
            "path",
            "last_line - (last_row - row) AS line_no",
            "value AS line" if keep_returns else _LINE_EXPR,
        )
    )


def is_data_line() -> Column:
    """Return whether a line is neither the header nor empty."""
    return expr("line_no > 1 AND line != ''")


def _with_fixed_splits(spark: SparkSession, share_tasks: bool) -> SparkSession:
    """Return a copy of the session whose file splits stay the same when executors are added or removed.

    If `share_tasks` is false, each task reads at most one split.
    """
    reader_session = spark.newSession()
    parallelism = spark.sparkContext.defaultParallelism
    for key, value in spark.conf.getAll.items() - reader_session.conf.getAll.items():
        reader_session.conf.set(key, value)
    reader_session.conf.set("spark.sql.files.minPartitionNum", parallelism)
    # Spark would otherwise launch one file listing task per input path.
    reader_session.conf.set(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism", parallelism
    )
    if not share_tasks:
        reader_session.conf.set(
            "spark.sql.files.openCostInBytes",
            spark.conf.get("spark.sql.files.maxPartitionBytes"),
        )
        reader_session.conf.unset("spark.sql.files.maxPartitionNum")
    return reader_session
