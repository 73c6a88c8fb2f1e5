"""SparkSession factory with default configuration for the rxspark jobs."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

from rxspark.runtime import FORCE_SKEW_JOIN_SETTING

# Results do not depend on any of these settings.
DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if that requires an extra shuffle.
    FORCE_SKEW_JOIN_SETTING: "true",
    # Iterative jobs write one checkpoint per iteration; clean each up once it is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression slows down planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    app_name: str = "rxspark", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured with `DEFAULT_SPARK_CONF` and any `overrides`.

    The master, memory, shuffle partitions and `spark.checkpoint.dir` are left to `spark-submit`.
    """
    conf = SparkConf().setAll(list({**DEFAULT_SPARK_CONF, **(overrides or {})}.items()))
    return SparkSession.builder.appName(app_name).config(conf=conf).getOrCreate()
