"""As-of join: look up the version of a record that was in effect at a given time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, last, struct


def asof_join(events: DataFrame, versions: DataFrame, key: str, time: str) -> DataFrame:
    """Join each event to the latest version with the same `key` at or before its `time`.

    Events before the first version get nulls. Both sides are unioned into one timeline per key and
    forward-filled, so no event matches more than one version. Aggregate the inputs to one row per
    key and time first, so that the number of time periods bounds each window partition's size.
    """
    value_columns = [name for name in versions.columns if name not in (key, time)]
    timeline = events.unionByName(
        versions.select(key, time, struct(*value_columns).alias("_version")),
        allowMissingColumns=True,
    ).withColumn("_is_event", col("_version").isNull())
    fill_window = (
        Window.partitionBy(key)
        .orderBy(time, "_is_event")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.withColumn(
            "_version", last("_version", ignorenulls=True).over(fill_window)
        )
        .filter("_is_event")
        .select(*events.columns, "_version.*")
    )
