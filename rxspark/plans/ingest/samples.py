"""Small samples of the prescribing table for development."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from rxspark.functions import months
from rxspark.sources.literals import create_literal_df
from rxspark.sources.storage import Warehouse
from rxspark.sources.tables import load

# Limits the size of the broadcast of sampled ids, which take about 50 bytes each.
MAX_DRAWS = 1_000_000


def sample_by_id(
    df: DataFrame, seed: int, size: int = 10_000, draws: int = 10_100
) -> DataFrame:
    """Sample ids uniformly from the table's id range and return at most `size` matching rows.

    Oversamples slightly to compensate for duplicate draws and id gaps. Each id is derived from a hash of
    the seed and the draw index, so the sample does not depend on row order or partitioning.
    """
    if draws > MAX_DRAWS:
        raise ValueError(
            f"at most {MAX_DRAWS} ids can be drawn; use DataFrame.sample for more"
        )
    min_id, max_id = df.agg(F.min("id"), F.max("id")).first()
    if min_id is None:
        return df
    random_id = pmod(xxhash64(lit(seed), "draw"), lit(max_id - min_id + 1)) + min_id
    sampled_ids = (
        df.sparkSession.range(draws)
        .toDF("draw")
        .groupBy(random_id.alias("id"))
        .agg(F.min("draw").alias("draw"))
    )
    return (
        df.join(broadcast(sampled_ids), "id")
        .orderBy("draw")
        .limit(size)
        .select(*df.columns)
    )


def sample_months(prescribing: DataFrame, latest: date) -> DataFrame:
    """Filter to three full months: `latest`, the same month a year earlier and the same month of 2011."""
    # Collect the months as literals so that the filter prunes partitions and row groups.
    target_months = create_literal_df(
        prescribing.sparkSession, [(latest,)], "latest date"
    ).select(months.sample("latest"))
    return prescribing.filter(col("month").isin(target_months.first()[0]))


def random_id_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Write a random sample of at most 10,000 prescribing rows."""
    sample = sample_by_id(load(spark, data_dir, "prescribing"), seed)
    return Warehouse(spark, output_dir).publish("samples/random_rows", sample)


def sample_months_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    anchor: date = months.DEFAULT_ANCHOR,
) -> DataFrame:
    """Write three representative months, partitioned by month, with `anchor` as the latest."""
    sample = sample_months(load(spark, data_dir, "prescribing"), anchor)
    return Warehouse(spark, output_dir).publish(
        "samples/months", sample, partition_by=["month"]
    )
