"""Export each practice's measures as one nested JSON document."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct

from rxspark.plans.measures.values import load_fractions, with_calc_value
from rxspark.sources import files
from rxspark.sources.storage import Warehouse

DOCUMENT_SCHEMA = (
    "practice string, "
    "measures array<struct<id:string,data:array<struct<date:string,numerator:double,denominator:double>>>>"
)


def build_practice_documents(values: DataFrame) -> DataFrame:
    """Build one nested document per practice, sorted by measure and month, with at most one entry for each pair."""
    data_point = struct(
        col("month").cast("string").alias("date"), "numerator", "denominator"
    )
    # Repartition by practice so that both aggregations share a single shuffle.
    return (
        values.repartition("practice")
        .groupBy("practice", "measure_id")
        .agg(sort_array(collect_list(data_point)).alias("data"))
        .groupBy("practice")
        .agg(
            sort_array(
                collect_list(struct(col("measure_id").alias("id"), "data"))
            ).alias("measures")
        )
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read exported documents as one row per practice and measure, with the measure's `position` in its document."""
    documents = spark.read.json(
        files.literal_path(path), DOCUMENT_SCHEMA, mode="FAILFAST"
    )
    entries = documents.select(
        "practice", posexplode("measures").alias("offset", "measure")
    )
    return entries.selectExpr(
        "practice", "measure.id", "offset + 1 AS position", "measure.data"
    )


def measure_json_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export measures as JSON Lines, with one line per practice."""
    path = Warehouse(spark, output_dir).path("exports/measures")
    with files.replacing(spark, path) as staging_path:
        build_practice_documents(
            with_calc_value(load_fractions(spark, data_dir))
        ).write.json(staging_path)
    return read_documents(spark, path)
