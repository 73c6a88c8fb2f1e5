"""Compare operators with brute-force results on skewed inputs split across many partitions."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, when

from rxspark.operators.asof import asof_join
from rxspark.operators.clustering import k_means
from rxspark.operators.components import link_by_shared_key
from rxspark.operators.neighbours import RecallError, nearest_neighbours
from rxspark.operators.newest import get_latest_records
from rxspark.operators.polygons import points_in_polygons
from rxspark.operators.ranking import (
    with_position,
    with_previous,
    with_rank,
    with_total_before,
)
from rxspark.operators.regression import fit_non_negative
from rxspark.operators.skew import salted_join
from rxspark.sources.literals import create_literal_df
from tests.support import contains, rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")

_rng = random.Random(0)
SKEWED_ROWS = [
    (_rng.choice("hhhhabc"), _rng.choice([0, 0, _rng.randrange(50)]), n)
    for n in range(900)
]


@pytest.fixture
def skewed(spark):
    return create_literal_df(spark, SKEWED_ROWS, "group string, value int, id int")


def make_points_df(spark, vectors):
    points = [(f"{index:05}", list(vector)) for index, vector in enumerate(vectors)]
    return create_literal_df(spark, points, "id string, vector array<double>")


def test_get_latest_records_keeps_all_columns_of_latest_row(spark):
    versions = [
        ("a", "2017_01", 1, None),
        ("a", "2016_12", 9, "w"),
        ("b", "2017_01", 2, "x"),
        ("b", "2017_01", 3, "y"),
    ]
    versions_df = create_literal_df(
        spark, versions, "key string, folder string, row_id int, value string"
    )
    latest_df = get_latest_records(versions_df, ["key"], first=F.min("folder"))
    assert rows(latest_df, "key", "value", "first") == [
        ("a", None, "2016_12"),
        ("b", "y", "2017_01"),
    ]


def test_positions_are_consecutive_across_partitions(skewed):
    expected = []
    for _, group_rows in itertools.groupby(sorted(SKEWED_ROWS), key=lambda row: row[0]):
        group_rows = list(group_rows)
        expected += [
            (*row, position, len(group_rows))
            for position, row in enumerate(group_rows, start=1)
        ]
    assert rows(with_position(skewed, ["group"], ["value", "id"])) == expected


def test_positions_with_no_group_key_or_null_group_key(skewed):
    expected = [(n, n + 1) for n in range(len(SKEWED_ROWS))]
    assert rows(with_position(skewed, [], ["id"]), "id", "position") == expected
    null_group_df = skewed.withColumn("group", when(col("id") < 0, "x"))
    assert (
        rows(with_position(null_group_df, ["group"], ["id"]), "id", "position")
        == expected
    )


def test_running_totals_accumulate_across_partitions(skewed):
    totals = itertools.accumulate(
        (value for _, value, _ in SKEWED_ROWS[:-1]), initial=0
    )
    assert rows(
        with_total_before(skewed, ["id"], "value"), "id", "total_before"
    ) == list(enumerate(totals))


def test_ties_share_rank_across_partitions(skewed):
    expected = [
        (n, 1 + sum(g == group and v < value for g, v, _ in SKEWED_ROWS))
        for group, value, n in SKEWED_ROWS
    ]
    assert rows(with_rank(skewed, ["group"], "value", "id"), "id", "rank") == expected


def test_previous_value_crosses_partitions_but_not_groups(skewed):
    previous_by_group, expected = {}, []
    for group, value, n in SKEWED_ROWS:
        expected.append((n, previous_by_group.get(group)))
        previous_by_group[group] = value
    assert (
        rows(with_previous(skewed, ["group"], ["id"], "value"), "id", "previous")
        == expected
    )


def test_asof_join_uses_latest_version_even_if_null(spark):
    events_df = create_literal_df(
        spark, [("a", t) for t in range(5)] + [("b", 9)], "key string, time int"
    )
    changes = [("a", 1, "x"), ("a", 3, None), ("a", 4, "y")]
    versions_df = create_literal_df(
        spark, changes, "key string, time int, value string"
    )
    actual = rows(asof_join(events_df, versions_df, "key", "time"))
    assert [value for *_, value in actual] == [None, "x", "x", None, "y", None]


def test_connected_components_of_chain_hub_and_random_edges(spark):
    rng = random.Random(1)
    chain = rng.sample(range(200), 200)
    edges = [
        (node, f"chain {n + step}") for n, node in enumerate(chain) for step in (0, 1)
    ]
    edges += [(node, "hub") for node in range(1000, 1500)]
    edges += [
        (rng.randrange(2000, 2300), f"random {rng.randrange(250)}") for _ in range(400)
    ]
    edges += [(5000, None), (5001, None)]
    components = []
    for key in {key for _, key in edges if key}:
        nodes = {node for node, edge_key in edges if edge_key == key}
        components = [c for c in components if not c & nodes] + [
            nodes.union(*(c for c in components if c & nodes))
        ]
    result_df = link_by_shared_key(
        create_literal_df(spark, edges, "node int, key string"), "node", ["key"]
    )
    assert rows(result_df) == sorted(
        (node, min(c)) for c in components for node in c if node != min(c)
    )


def test_connected_components_of_long_chain_do_not_stall_query_planning(spark):
    chain_df = spark.range(30_000).selectExpr(
        "id AS node", "explode(array(id, id + 1)) AS key"
    )
    assert rows(
        link_by_shared_key(chain_df, "node", ["key"]).groupBy("component").count()
    ) == [(0, 29_999)]


def test_points_in_polygons_handles_holes_spikes_and_edges(spark):
    rng = random.Random(2)

    def make_star_ring(x, y, max_radius):
        polar_coords = (
            (rng.uniform(max_radius / 2, max_radius), n * math.pi / 7)
            for n in range(14)
        )
        return [
            (x + int(radius * math.cos(angle)), y + int(radius * math.sin(angle)))
            for radius, angle in polar_coords
        ]

    polygons = {
        "holed": [make_star_ring(0, 0, 19), make_star_ring(1, 0, 7)],
        "overlapping": [make_star_ring(12, -9, 6)],
        "square": [[(-20, 15), (-16, 15), (-16, 20), (-20, 20), (-20, 15)]],
        "flat": [[(15, 18), (19, 18)]],
        "empty": [[]],
    }
    grid = list(itertools.product(range(-21, 22), repeat=2))
    rings = [
        (name, n, [x / 10 for x, _ in ring], [y / 10 for _, y in ring])
        for name, polygon in polygons.items()
        for n, ring in enumerate(polygon)
    ]
    result_df = points_in_polygons(
        create_literal_df(
            spark,
            [*((x / 10, y / 10) for x, y in grid), (None, 1), (math.nan, 0)],
            "x double, y double",
        ),
        create_literal_df(
            spark,
            rings,
            "polygon string, ring_no int, xs array<double>, ys array<double>",
        ),
    )
    assert rows(result_df) == sorted(
        (point[0] / 10, point[1] / 10, name)
        for point in grid
        for name, polygon in polygons.items()
        if contains(polygon, point)
    )


def test_nearest_neighbours_meets_recall_with_clusters_and_duplicates(spark):
    rng = np.random.default_rng(3)
    noise_scales = rng.choice([0.001, 0.05, 0.2], size=(2000, 1))
    vectors = (
        rng.normal(size=(4, 18))[rng.integers(4, size=2000)]
        + rng.normal(size=(2000, 18)) * noise_scales
    )
    vectors = np.vstack([vectors, np.tile(vectors[0], (1000, 1))])
    result_pdf = nearest_neighbours(
        make_points_df(spark, vectors), k=10, block_size=128
    ).toPandas()
    result_pdf = result_pdf.sort_values(["id", "position"])
    ids = result_pdf.id.astype(int).to_numpy()
    peers = result_pdf.peer.astype(int).to_numpy()
    kth_distances = np.array(
        [
            np.partition(np.linalg.norm(vectors - vector, axis=1), 10)[10]
            for vector in vectors
        ]
    )
    assert result_pdf.position.tolist() == list(range(1, 11)) * len(vectors)
    assert (ids != peers).all() and not result_pdf.duplicated(["id", "peer"]).any()
    assert result_pdf.equals(result_pdf.sort_values(["id", "distance", "peer"]))
    np.testing.assert_allclose(
        result_pdf.distance, np.linalg.norm(vectors[ids] - vectors[peers], axis=1)
    )
    assert np.mean(result_pdf.distance <= kth_distances[ids] + 1e-12) >= 0.93


def test_nearest_neighbours_raises_on_unreachable_recall(spark, monkeypatch):
    monkeypatch.setattr("rxspark.operators.neighbours.MAX_FRUITLESS_PASSES", 1)
    with pytest.raises(RecallError):
        nearest_neighbours(make_points_df(spark, [[0.0], [1.0]]), k=1, recall=1.5)


def test_salted_join_distributes_hot_key_across_partitions(spark, like_a_cluster):
    facts_df = spark.range(9000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    joined_df = salted_join(
        facts_df,
        facts_df.where("key != 1").groupBy("key").count(),
        "key",
        "count",
        "left",
    )
    pdf = joined_df.withColumn("task", spark_partition_id()).toPandas()
    assert sorted(pdf.id) == list(range(9000)) and pdf["count"].isna().sum() == 1
    assert (pdf[pdf.key == 0]["count"] == 3000).all() and pdf[
        pdf.key == 0
    ].task.nunique() > 1


@pytest.mark.parametrize("size", [0, 1, 3])
def test_nearest_neighbours_returns_all_pairs_for_fewer_than_k_points(spark, size):
    result_df = nearest_neighbours(
        make_points_df(spark, [[float(n), 0.0] for n in range(size)]), k=10
    )
    assert rows(result_df, "id", "peer") == list(
        itertools.permutations([f"{n:05}" for n in range(size)], 2)
    )


def test_k_means_converges_and_ignores_input_order(spark):
    rng = np.random.default_rng(4)
    vectors = (
        np.eye(4)[rng.choice(4, size=900, p=[0.6, 0.2, 0.15, 0.05])]
        + rng.normal(size=(900, 4)) * 0.2
    )
    points_df = make_points_df(spark, vectors)
    _, clusters, distances = map(
        np.array, zip(*rows(k_means(points_df, 4, 7).assign(points_df).drop("vector")))
    )
    centroid_distances = np.linalg.norm(
        vectors[:, None] - [vectors[clusters == c].mean(axis=0) for c in range(4)],
        axis=2,
    )
    assert (centroid_distances.argmin(axis=1) == clusters).all()
    np.testing.assert_allclose(distances, centroid_distances.min(axis=1))
    rerun_df = k_means(points_df.orderBy(desc("id")).repartition(3), 4, 7).assign(
        points_df
    )
    assert [
        cluster for _, cluster in rows(rerun_df, "id", "cluster")
    ] == clusters.tolist()


def test_k_means_reinitialises_empty_clusters(spark, monkeypatch):
    monkeypatch.setattr(
        "rxspark.operators.clustering._best_start",
        lambda *_: np.array([[0.0], [99.0], [-99.0]]),
    )
    points_df = make_points_df(spark, [[0.0], [0.1], [5.0], [9.0]])
    assert len(set(rows(k_means(points_df, 3, 0).assign(points_df), "cluster"))) == 3


def test_k_means_caps_cluster_count_at_distinct_points(spark):
    points_df = make_points_df(spark, [[0.0], [1.0]] * 5)
    assert set(
        rows(k_means(points_df, 4, 0).assign(points_df), "cluster", "distance")
    ) == {(0, 0.0), (1, 0.0)}


@pytest.mark.parametrize("size", [3, 500])
def test_non_negative_fit_matches_best_feature_subset(spark, size):
    rng = np.random.default_rng(size)
    features = rng.uniform(0, 100, size=(size, 1)) + rng.uniform(0, 20, size=(size, 5))
    features = np.column_stack([features, features[:, 0], np.zeros(size)])
    target = features @ [3, -2, 1, 0, -0.5, 0, 0] + rng.normal(size=size)
    schema = ", ".join(f"{name} double" for name in "abcdefgy")
    training_df = create_literal_df(
        spark, np.column_stack([features, target]).tolist(), schema
    )
    weights = fit_non_negative(training_df, list("abcdefg"), "y")
    errors = []
    for mask in itertools.product([False, True], repeat=7):
        coefficients = np.linalg.lstsq(features[:, mask], target)[0]
        errors += [np.square(features[:, mask] @ coefficients - target).sum()] * bool(
            (coefficients >= 0).all()
        )
    assert (weights >= 0).all()
    assert np.square(features @ weights - target).sum() == pytest.approx(
        min(errors), rel=1e-6, abs=1e-9
    )
