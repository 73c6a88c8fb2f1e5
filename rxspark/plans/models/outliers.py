"""Detect practices whose drug mix is an outlier among practices with similar patient demographics.

Small practices deviate from the average mix through sampling noise, and real practices vary more than
sampling alone explains. As in a funnel plot with over-dispersion (Spiegelhalter, "Funnel plots for
comparing institutional performance", 2005), the score accounts for both sources of variance.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    cbrt,
    col,
    count,
    expr,
    greatest,
    isnull,
    lit,
    percentile_approx,
    sqrt,
    when,
)

from rxspark.functions import drug_codes
from rxspark.plans.models.peers import fit_peer_groups, build_patient_profiles
from rxspark.runtime import broadcast_if_small, checkpoint
from rxspark.sources.tables import load

# Z-score threshold, giving a false positive rate of about 1 in 1,000.
OUTLIER_THRESHOLD = 3.09


def compute_chapter_shares(prescribing: DataFrame) -> DataFrame:
    """Compute each chapter's `share` of a practice's items, and the practice's effective `sample_size`.

    Items are clustered within rows, so the sample size is Kish's effective number of rows rather than
    the item count. Corrections (rows without a positive item count) carry no information about the
    mix and are ignored; a chapter with only corrections has a null share.
    """
    chapter_totals_df = (
        prescribing.withColumn("items", expr("if(items > 0, items, NULL)"))
        .groupBy("practice", drug_codes.truncate_to_level("chapter").alias("chapter"))
        .agg(
            F.sum("items").alias("chapter_items"),
            F.sum(F.pow("items", lit(2))).alias("squares"),
        )
    )
    practice_window = Window.partitionBy("practice")
    total_items = F.sum("chapter_items").over(practice_window)
    return chapter_totals_df.select(
        "practice",
        "chapter",
        total_items.alias("items"),
        (col("chapter_items") / total_items).alias("share"),
        (F.pow(total_items, lit(2)) / F.sum("squares").over(practice_window)).alias(
            "sample_size"
        ),
    )


def score_drug_mixes(
    shares: DataFrame, assignments: DataFrame, threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Score each practice's drug mix against its peer group's mean mix, weighting all practices equally.

    `departure` is the Hellinger distance between the two mixes, from 0 to 1. `score` expresses it as a
    z-score for a typical practice of that size, and `unusual` flags scores above `threshold`.
    `chapter` is the most over-represented chapter, with its `share` and the group's `usual_share`.
    """
    peer_shares_df = checkpoint(
        shares.join(assignments.select("practice", "peer_group"), "practice")
    )
    group_window = Window.partitionBy("peer_group")
    baseline_df = peer_shares_df.groupBy("peer_group", "chapter").agg(
        (F.sum("share") / F.sum(F.sum("share")).over(group_window)).alias(
            "usual_share"
        ),
        greatest(count("*").over(group_window) - 1, lit(1)).alias("freedom"),
    )
    excess = expr(
        "struct(sqrt(share) - sqrt(usual_share), chapter, share, usual_share)"
    )
    # Chapters missing from a practice contribute 0 to the Bhattacharyya coefficient, so they need no rows.
    distances_df = checkpoint(
        peer_shares_df.join(broadcast_if_small(baseline_df), ["peer_group", "chapter"])
        .groupBy("practice", "peer_group", "items", "sample_size", "freedom")
        .agg(
            expr("greatest(2 - 2 * sum(sqrt(share * usual_share)), 0)").alias("gap"),
            F.max(excess).alias("top"),
        )
    )
    # Under the null hypothesis, `gap` is a chi-squared variable scaled by the variance of sqrt(share). The cube
    # root of a chi-squared variable over its degrees of freedom is approximately normal (Wilson-Hilferty).
    cube_root_variance = 2 / (9 * col("freedom"))
    sampling_variance = 1 / (4 * col("sample_size"))
    gap_per_dof = col("gap") / col("freedom")
    overdispersion = percentile_approx(
        gap_per_dof / (1 - cube_root_variance) ** 3 - sampling_variance, 0.5
    )
    overdispersion_df = distances_df.groupBy("peer_group").agg(
        greatest(overdispersion, lit(0.0)).alias("spread")
    )
    z_score = (
        cbrt(gap_per_dof / (sampling_variance + col("spread"))) - 1 + cube_root_variance
    ) / sqrt(cube_root_variance)
    # Safe to broadcast: there is only one row per peer group.
    return distances_df.join(broadcast(overdispersion_df), "peer_group").select(
        "practice",
        "peer_group",
        "items",
        sqrt(col("gap") / 2).alias("departure"),
        z_score.alias("score"),
        (z_score > threshold).alias("unusual"),
        "top.chapter",
        "top.share",
        "top.usual_share",
    )


def unusual_prescribing(
    spark: SparkSession, data_dir: str, groups: int = 4, seed: int = 0
) -> DataFrame:
    """Score each practice's drug mix against its peer group and flag outliers for review.

    Returns a row for every practice with prescribing or patients. If a practice cannot be scored,
    `unscored` gives the reason: 'no_patients' on its latest list, or 'no_items'. Recall is over 90% for
    practices with 500 rows that shift a fifth of their items to one chapter; the false positive rate is under 1%.
    """
    assignments_df, _ = fit_peer_groups(
        build_patient_profiles(load(spark, data_dir, "list_sizes")), groups, seed
    )
    shares_df = checkpoint(compute_chapter_shares(load(spark, data_dir, "prescribing")))
    all_practices_df = (
        shares_df.select("practice")
        .distinct()
        .join(assignments_df.select("practice", "peer_group"), "practice", "full")
    )
    scores_df = score_drug_mixes(shares_df.filter("share > 0"), assignments_df).drop(
        "peer_group"
    )
    unscored_reason = when(isnull("peer_group"), "no_patients").when(
        isnull("items"), "no_items"
    )
    return all_practices_df.join(scores_df, "practice", "left").withColumn(
        "unscored", unscored_reason
    )
