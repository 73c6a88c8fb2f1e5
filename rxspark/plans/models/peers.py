"""Group practices by patient demographics for like-for-like comparison."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, count, lit

from rxspark.operators.clustering import Clustering, k_means
from rxspark.operators.neighbours import nearest_neighbours
from rxspark.operators.newest import ARRIVAL_ORDER, get_latest_records
from rxspark.plans.measures.population import total_patients
from rxspark.runtime import checkpoint
from rxspark.sources.literals import create_literal_df
from rxspark.sources.storage import Warehouse
from rxspark.sources.tables import AGE_SEX_BANDS, load

_MEANS_SCHEMA = "peer_group int, practices bigint, mean array<double>"


def build_patient_profiles(list_sizes: DataFrame) -> DataFrame:
    """Return total `patients` and a feature `vector` of band shares for each practice whose latest list has patients."""
    counts = array(*AGE_SEX_BANDS).alias("counts")
    lists_df = list_sizes.select(
        "practice", *ARRIVAL_ORDER, total_patients().alias("patients"), counts
    ).dropna()
    shares_sql = "transform(counts, count -> coalesce(count, 0) / patients) AS vector"
    return (
        get_latest_records(lists_df, ["practice"])
        .filter("patients > 0")
        .selectExpr("practice", "patients", shares_sql)
    )


def fit_peer_groups(
    profiles: DataFrame, groups: int = 4, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Cluster practices with k-means. Return each practice's `peer_group` and `distance`, and the group centroids.

    Groups are numbered in order of their smallest practice code, so the numbering is stable across reruns.
    """
    profiles = checkpoint(profiles)
    model = k_means(profiles, groups, seed)
    clustered_df = model.assign(profiles)
    cluster_stats_df = clustered_df.groupBy("cluster").agg(
        F.min("practice").alias("practice"), count("*").alias("size")
    )
    sorted_clusters = sorted(cluster_stats_df.collect(), key=lambda row: row.practice)
    group_id = array_position(
        lit([row.cluster for row in sorted_clusters]).cast("array<int>"), col("cluster")
    )
    centroid_rows = [
        (n, row.size, model.means[row.cluster].tolist())
        for n, row in enumerate(sorted_clusters, start=1)
    ]
    assignments_df = clustered_df.select(
        "practice", "patients", group_id.cast("int").alias("peer_group"), "distance"
    )
    return assignments_df, create_literal_df(
        profiles.sparkSession, centroid_rows, _MEANS_SCHEMA
    )


def assign_peer_groups(profiles: DataFrame, centroids_df: DataFrame) -> DataFrame:
    """Assign new practices to the peer group with the nearest stored centroid, without refitting."""
    centroids = np.array(
        [
            row.mean
            for row in sorted(centroids_df.select("peer_group", "mean").collect())
        ]
    )
    assignments_df = Clustering(centroids, centroids).assign(profiles)
    return assignments_df.selectExpr(
        "practice", "patients", "cluster + 1 AS peer_group", "distance"
    )


def practice_peer_groups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    groups: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Cluster practices by patient demographics and save the centroids for assigning new practices."""
    assignments_df, centroids_df = fit_peer_groups(
        build_patient_profiles(load(spark, data_dir, "list_sizes")), groups, seed
    )
    Warehouse(spark, output_dir).publish("peer_group_means", centroids_df)
    return assignments_df


def similar_practices(
    spark: SparkSession, data_dir: str, peers: int = 10, seed: int = 0
) -> DataFrame:
    """Return each practice's nearest neighbours by age and sex distribution."""
    profiles_df = build_patient_profiles(
        load(spark, data_dir, "list_sizes")
    ).withColumnRenamed("practice", "id")
    return nearest_neighbours(profiles_df, peers, seed).withColumnRenamed(
        "id", "practice"
    )
