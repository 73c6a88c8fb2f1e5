"""Helpers for running jobs safely on a cluster: shared scratch space, checkpoints and broadcasts."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import Any, Self

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct, to_json

CHECKPOINT_SETTING = "spark.checkpoint.dir"
FORCE_SKEW_JOIN_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"
MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# Settings for materialized steps: split skewed join partitions and delete shuffle files as soon as the step ends.
_STEP_SETTINGS = {
    FORCE_SKEW_JOIN_SETTING: "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="rxspark-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique path under the shared directory, without creating it."""
    return f"{get_shared_dir(spark)}/rxspark-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary directory under `parent`, hidden from Spark's readers, and delete it on exit."""
    temp_dir = f"{parent}/.rxspark-{uuid.uuid4().hex}"
    file_system, hadoop_path = get_hadoop_path(spark, temp_dir)
    file_system.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        file_system.delete(hadoop_path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


class ScratchSpace:
    """Context manager that stores a multi-step job's intermediate tables in a temporary directory, deleted on exit.

    Prefer tables to checkpoints when a job joins its own results. A checkpoint inherits its plan's size
    estimate, and joins multiply those estimates until planning stalls; a table reports its actual size.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark, self._cleanup = spark, ExitStack()

    def __enter__(self) -> Self:
        self._folder = self._cleanup.enter_context(
            temporary_folder(self._spark, get_shared_dir(self._spark))
        )
        return self

    def __exit__(self, *_: object) -> None:
        self._cleanup.close()

    def table(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` as a Parquet table that is readable until the context exits."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        with session_settings(self._spark, _STEP_SETTINGS):
            rows.write.parquet(path, compression="zstd")
        return self._spark.read.schema(rows.schema).parquet(path)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` as a checkpoint that remains readable after the context exits."""
        with session_settings(self._spark, _STEP_SETTINGS):
            # The shuffle cleanup mode is fixed when a DataFrame is created, so create a new one under these settings.
            return checkpoint(rows.select("*"))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            spark.conf.set(key, value)


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force AQE skew join optimization even if it adds a shuffle, unless the setting is already configured."""
    if spark.conf.get(FORCE_SKEW_JOIN_SETTING, None) is None:
        spark.conf.set(FORCE_SKEW_JOIN_SETTING, "true")


def get_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` via the JVM gateway, since PySpark has no API for them."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the size of `rows` serialized as JSON, which approximates their broadcast size."""
    return rows.select(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0


def broadcast_if_small(
    lookup: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Checkpoint a lookup table and add a broadcast hint if its estimated size is at most `max_bytes`.

    Measuring the lookup first ensures that the large side of the join is never shuffled for a
    small lookup. A larger lookup falls back to a shuffle join, where adaptive query execution (AQE)
    handles skewed keys.
    """
    lookup = checkpoint(lookup)
    return broadcast(lookup) if estimate_size_bytes(lookup) <= max_bytes else lookup


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect small data, such as configuration or a calendar, raising `ValueError` if it exceeds `limit` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return collected


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan with few input splits so that expensive per-row work uses every core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() < parallelism // 2
        else df
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
