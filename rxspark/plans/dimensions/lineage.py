"""Entity resolution for practices and drugs, so that their history can be aggregated across code changes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lower, max_by, struct

from rxspark.functions import text
from rxspark.functions.amounts import MONEY_TOTAL_TYPE, sum_columns
from rxspark.operators.components import link_by_shared_key
from rxspark.operators.newest import ARRIVAL_ORDER
from rxspark.plans.dimensions.practices import filter_practice_records
from rxspark.runtime import checkpoint
from rxspark.sources.tables import load


def link_practices(org_records_df: DataFrame) -> DataFrame:
    """Group practice codes that have ever shared both a name and a postcode into lineages.

    A lineage is identified by its smallest code; `current_code` is the code on its latest record.
    """
    match_keys = [
        text.name_key("name").alias("name"),
        text.postcode_key("postcode").alias("postcode"),
    ]
    grouped_records = filter_practice_records(org_records_df).groupBy(
        "practice", "name", "postcode"
    )
    normalized_df = checkpoint(
        grouped_records.agg(F.max(struct(*ARRIVAL_ORDER)).alias("last_seen")).select(
            "practice", *match_keys, "last_seen"
        )
    )
    codes_df = normalized_df.groupBy("practice").agg(
        F.max("last_seen").alias("last_seen")
    )
    components_df = link_by_shared_key(normalized_df, "practice", ["name", "postcode"])
    lineages_df = _summarize_lineages(
        codes_df,
        components_df,
        "practice",
        max_by("practice", "last_seen").alias("current_code"),
    )
    return lineages_df.select("practice", "lineage", "codes", "current_code")


def link_presentations(prescribing_df: DataFrame) -> DataFrame:
    """Group drug codes that were ever prescribed under the same name into lineages, and sum each lineage's cost."""
    name_variants_df = prescribing_df.groupBy("bnf_code", "bnf_name").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        *sum_columns("actual_cost")
    )
    normalized_df = checkpoint(
        name_variants_df.withColumn("bnf_name", text.trim_to_null(lower("bnf_name")))
    )
    codes_df = normalized_df.groupBy("bnf_code").agg(
        F.min("first_month").alias("first_month"),
        F.max("last_month").alias("last_month"),
        *sum_columns("actual_cost")
    )
    components_df = link_by_shared_key(normalized_df, "bnf_code", ["bnf_name"])
    lineage_cost = F.sum("actual_cost").cast(MONEY_TOTAL_TYPE).alias("lineage_cost")
    lineages_df = _summarize_lineages(codes_df, components_df, "bnf_code", lineage_cost)
    return lineages_df.select(
        "bnf_code", "lineage", "codes", "first_month", "last_month", "lineage_cost"
    )


def _summarize_lineages(
    codes_df: DataFrame, components_df: DataFrame, code_col: str, agg_expr: Column
) -> DataFrame:
    """Add each code's `lineage`, the number of `codes` in that lineage and `agg_expr` computed over it.

    Uses an aggregation and a join instead of a window, which would process an entire lineage in one task.
    """
    members_df = codes_df.join(components_df, code_col, "left").withColumn(
        "lineage", coalesce("component", code_col)
    )
    lineages_df = checkpoint(
        members_df.groupBy("lineage").agg(count("*").alias("codes"), agg_expr)
    )
    return members_df.join(lineages_df, "lineage")


def practice_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the successive codes of each practice."""
    return link_practices(load(spark, data_dir, "org_records"))


def presentation_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the successive codes of each drug and compute its all-time spending."""
    return link_presentations(load(spark, data_dir, "prescribing"))
