from datetime import date

import numpy as np
import pytest

from rxspark.functions import months
from rxspark.plans.models import forecast, outliers, peers, weights
from rxspark.sources.tables import AGE_SEX_BANDS, load
from rxspark.sql import load_sql
from tests.support import get_test_data_dir, rows, run_sql, table, write_tables


def reference_profiles(data_dir):
    latest_sql = """SELECT DISTINCT ON (practice) practice, COLUMNS('male_') FROM list_sizes WHERE practice IS NOT NULL
                ORDER BY practice, folder DESC, row_id DESC"""
    counts = run_sql(latest_sql, data_dir).to_pandas().set_index("practice").fillna(0)
    counts = counts[counts.sum(axis=1) > 0]
    return counts.div(counts.sum(axis=1), axis=0)


@pytest.mark.parametrize("made_up", [0, 1500])
def test_similar_practices_have_high_recall_against_exact_nearest_neighbors(
    spark, tmp_path, made_up
):
    counts = (
        np.random.default_rng(2)
        .integers(20, 400, size=(made_up, len(AGE_SEX_BANDS)))
        .tolist()
    )
    list_sizes = [
        {"practice": f"P{n:04}", **dict(zip(AGE_SEX_BANDS, band_counts))}
        for n, band_counts in enumerate(counts)
    ]
    data_dir = (
        write_tables(tmp_path, list_sizes=list_sizes)
        if made_up
        else get_test_data_dir("sf0.1")
    )
    profiles = reference_profiles(data_dir)
    result_pdf = (
        peers.similar_practices(spark, data_dir)
        .toPandas()
        .sort_values(["practice", "position"])
    )
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - profiles.to_numpy(), axis=2
    )
    practice_idx, peer_idx = (
        profiles.index.get_indexer(result_pdf[column])
        for column in ("practice", "peer")
    )
    assert (
        result_pdf.practice.tolist() == profiles.index.repeat(10).tolist()
        and (practice_idx != peer_idx).all()
    )
    np.testing.assert_allclose(result_pdf.distance, distances[practice_idx, peer_idx])
    assert (
        np.mean(
            result_pdf.distance <= np.sort(distances, axis=1)[practice_idx, 10] + 1e-12
        )
        >= 0.95
    )


def test_peer_groups_converge_and_stored_centroids_reproduce_assignments(
    spark, warehouse
):
    data_dir = get_test_data_dir("sf0.1")
    profiles = reference_profiles(data_dir)
    result_pdf = (
        peers.practice_peer_groups(spark, data_dir, warehouse.root)
        .toPandas()
        .set_index("practice")
        .sort_index()
    )
    centroids = profiles.groupby(result_pdf.peer_group).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert result_pdf.peer_group.unique().tolist() == [1, 2, 3, 4]
    assert (distances.argmin(axis=1) + 1 == result_pdf.peer_group).all()
    np.testing.assert_allclose(result_pdf.distance, distances.min(axis=1))
    centroids_df = spark.read.parquet(warehouse.path("peer_group_means"))
    assigned_df = peers.assign_peer_groups(
        peers.build_patient_profiles(load(spark, data_dir, "list_sizes")), centroids_df
    )
    assert rows(assigned_df, "practice", "peer_group") == list(
        result_pdf.peer_group.items()
    )


def test_fitted_weights_are_nonnegative_least_squares_optimum(spark):
    data_dir = get_test_data_dir("sf0.01")
    observed = run_sql(
        f"""SELECT list(coalesce(patients, 0) ORDER BY sex, age_from) AS counts, any_value(cost) AS cost
            FROM ({load_sql('list_sizes_monthly')})
            JOIN (SELECT practice, month, sum(actual_cost)::DOUBLE AS cost FROM prescribing GROUP BY ALL)
            USING (practice, month) GROUP BY practice, month""",
        data_dir,
    )
    counts = np.array(observed["counts"].to_pylist(), float)
    costs = observed["cost"].to_numpy()
    _, _, fitted_weights, observation_counts, rmse = map(
        np.array, zip(*rows(weights.fit_list_weights(spark, data_dir)))
    )
    residuals = costs - counts @ fitted_weights
    # KKT conditions: at the optimum, neither raising any weight nor lowering a positive one reduces the error.
    neg_gradient = counts.T @ residuals / (counts.T @ costs)
    assert (
        (fitted_weights >= 0).all()
        and (neg_gradient < 1e-9).all()
        and (abs(neg_gradient[fitted_weights > 0]) < 1e-9).all()
    )
    assert (observation_counts == len(costs)).all()
    np.testing.assert_allclose(rmse, np.sqrt(np.mean(residuals**2)))


def test_band_weights_are_empty_without_observations(spark):
    assert weights.estimate_band_weights(
        table(spark, "prescribing", {}), table(spark, "list_sizes")
    ).isEmpty()


def test_forecast_extrapolates_trend_and_seasonality_to_held_out_months(spark):
    anchor = date(2016, 7, 1)
    true_costs = {
        months.shift_month(anchor, t - 35): 400 - 10 * t + (t % 12) ** 2 // 3
        for t in range(48)
    }
    records = [
        {"month": month, "actual_cost": cost} for month, cost in true_costs.items()
    ]
    records += [
        {"pct": "SPARSE", "month": months.shift_month(anchor, -lag)}
        for lag in range(23)
    ]
    actual = rows(
        forecast.forecast_costs(table(spark, "prescribing", *records), anchor),
        "month",
        "forecast_cost",
    )
    assert actual == [
        (month, pytest.approx(max(cost, 0)))
        for month, cost in true_costs.items()
        if month > anchor
    ]


def test_outliers_require_significant_deviation_from_peer_group_mix(spark, tmp_path):
    rng = np.random.default_rng(0)
    mixes = {
        "young": [0.6, 0.1, 0.2, 0.1],
        "old": [0.1, 0.6, 0.2, 0.1],
        "neither": [0.1, 0.1, 0.2, 0.6],
    }
    practice_specs = {
        f"{age} {n}": (age, age, int(rng.integers(20, 500)))
        for age in ("young", "old")
        for n in range(40)
    }
    practice_specs |= {
        "planted 1": ("young", "old", 300),
        "planted 2": ("old", "neither", 300),
        "tiny": ("old", "young", 1),
    }
    list_sizes, prescribing = [], []
    for practice, (age, mix, size) in practice_specs.items():
        mean_counts = [
            300 if (age_from < 40) == (age == "young") else 60
            for _, age_from in AGE_SEX_BANDS.values()
        ]
        counts = dict(zip(AGE_SEX_BANDS, rng.poisson(mean_counts).tolist()))
        list_sizes.append({"practice": practice, **counts})
        prescribing += [
            {"practice": practice, "bnf_code": f"0{n}"}
            for n in rng.choice(4, size, p=mixes[mix])
        ]
    data_dir = write_tables(tmp_path, list_sizes=list_sizes, prescribing=prescribing)
    result_df = outliers.unusual_prescribing(spark, data_dir, groups=2)
    assert result_df.count() == len(practice_specs)
    assert rows(result_df.where("unusual"), "practice", "chapter") == [
        ("planted 1", "01"),
        ("planted 2", "03"),
    ]


def test_outlier_detection_has_high_recall_and_low_false_positive_rate(spark, tmp_path):
    rng = np.random.default_rng(1)
    list_sizes = []
    prescribing = []
    baseline_mixes = rng.dirichlet([5] * 10, size=2)
    for i in range(1100):
        group, is_shifted = i % 2, i >= 1040
        mean_counts = [
            300 if (age_from < 40) == group else 60
            for _, age_from in AGE_SEX_BANDS.values()
        ]
        practice = f"{'shifted' if is_shifted else 'ordinary'} {i}"
        list_sizes.append(
            {
                "practice": practice,
                **dict(zip(AGE_SEX_BANDS, rng.poisson(mean_counts).tolist())),
            }
        )
        mix = rng.dirichlet(baseline_mixes[group] * 1000)
        mix = 0.8 * mix + 0.2 * np.eye(10)[rng.integers(10)] if is_shifted else mix
        rows_per_chapter = rng.multinomial(
            500 if is_shifted else rng.integers(150, 1500), mix
        )
        prescribing += [
            {"practice": practice, "bnf_code": f"0{n}", "quantity": r}
            for n, r in enumerate(rows_per_chapter)
        ]
    table(spark, "list_sizes", *list_sizes).write.parquet(
        str(tmp_path / "list_sizes.parquet")
    )
    exploded_df = table(spark, "prescribing", *prescribing).selectExpr(
        "*", "explode(array_repeat(0, int(quantity)))"
    )
    exploded_df.write.parquet(str(tmp_path / "prescribing.parquet"))
    result_pdf = outliers.unusual_prescribing(spark, str(tmp_path), groups=2).toPandas()
    flag_rates = result_pdf.unusual.groupby(
        result_pdf.practice.str.split().str[0]
    ).mean()
    assert flag_rates["shifted"] > 0.9 and flag_rates["ordinary"] < 0.01


def test_unscored_practices_report_reason(spark, tmp_path):
    patients = {"scored": 1, "idle": 1, "empty": 0, "refunds": 1}
    items = {"scored": 1, "empty": 1, "unlisted": 1, "refunds": -1}
    list_sizes = [
        {"practice": code, "male_0_4": count} for code, count in patients.items()
    ]
    prescribing = [{"practice": code, "items": count} for code, count in items.items()]
    result_df = outliers.unusual_prescribing(
        spark, write_tables(tmp_path, list_sizes=list_sizes, prescribing=prescribing)
    )
    assert dict(rows(result_df, "practice", "unscored")) == {
        "scored": None,
        "idle": "no_items",
        "refunds": "no_items",
        "empty": "no_patients",
        "unlisted": "no_patients",
    }
