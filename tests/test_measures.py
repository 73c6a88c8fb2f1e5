import json
import math
from datetime import date
from decimal import Decimal

import pytest

from rxspark.plans.measures import comparisons, export, population, values
from rxspark.plans.measures.definitions import Measure, load_measures
from rxspark.sources.literals import create_literal_df
from rxspark.sql import load_sql
from tests.support import get_test_data_dir, rows, run_sql, table, write_tables

SHARE_MEASURE = Measure("share", "items", ["0101", "010101"], ["01"])


def test_list_size_applies_to_folder_month_and_two_preceding_months(spark):
    list_sizes_df = table(
        spark,
        "list_sizes",
        {"practice": "A", "folder": "2016_04", "male_0_4": 3},
        {"practice": "A", "folder": "2016_03", "male_0_4": 1},
        {"practice": "A", "folder": "2016_03", "male_0_4": 2},
        {"practice": "A", "folder": "2016_09", "male_0_4": 4},
        {"practice": "A", "folder": "2016_13", "male_0_4": 5},
        {"folder": "2016_06"},
    )

    def get_counts_by_month(**options):
        return {
            month.month: n
            for month, n in rows(
                population.select_monthly_lists(list_sizes_df, **options),
                "month",
                "male_0_4",
            )
        }

    assert get_counts_by_month() == {1: 2, 2: 2, 3: 2, 4: 3, 7: 4, 8: 4, 9: 4}
    assert get_counts_by_month(folder_shift=2) == {
        3: 2,
        4: 2,
        5: 2,
        6: 3,
        9: 4,
        10: 4,
        11: 4,
    }


def test_quarterly_value_is_ratio_of_sums(spark):
    prescribing_df = table(
        spark,
        "prescribing",
        *({"month": date(2017, month, 1)} for month in (1, 2)),
        {"bnf_code": "0199", "month": date(2017, 1, 1)},
        {"bnf_code": "0199", "month": date(2017, 2, 1), "items": 97},
    )
    quarterly_df = values.with_calc_value(
        values.roll_up_by_quarter(
            values.compute_fractions(prescribing_df, [SHARE_MEASURE])
        )
    )
    assert rows(quarterly_df) == [("share", "A1", date(2017, 1, 1), 2, 2.0, 100.0, 2.0)]


# Published quarterly figures for one practice across five measures.
@pytest.mark.parametrize(
    "numerator, denominator, published",
    [
        ("34", "1265", "2.688"),
        ("577", "7581.92", "7.61"),
        ("30", "577", "5.199"),
        ("44", "64", "68.750"),
        ("57", "413", "13.801"),
    ],
)
def test_values_match_published_figures(spark, numerator, denominator, published):
    schema = "numerator decimal(28,5), denominator decimal(28,5)"
    fractions_df = create_literal_df(
        spark, [(Decimal(numerator), Decimal(denominator))], schema
    )
    (value,) = rows(values.with_calc_value(fractions_df), "calc_value")
    assert f"{value:.{len(published.split('.')[1])}f}" == published


def test_rate_is_computed_for_exactly_the_practice_months_with_list_sizes(spark):
    schemes = population.load_weighting_schemes(
        table(spark, "list_weights", {"weight": "0.5"})
    )
    weighted_sizes_df = population.compute_weighted_sizes(
        table(spark, "list_sizes", {"practice": "A1", "male_5_14": 9}), schemes
    )
    rate_measure = Measure("rate", "actual_cost", ["01"], scheme="astro_pu")
    prescribing_df = table(
        spark, "prescribing", {"actual_cost": "0.12345"}, {"practice": "NO LIST"}
    )
    actual = rows(
        values.compute_fractions(prescribing_df, [rate_measure], weighted_sizes_df),
        "practice",
        "numerator",
        "denominator",
    )
    assert actual == [("A1", 0, Decimal("4.5"))] * 2 + [
        ("A1", Decimal("0.12345"), Decimal("4.5"))
    ]
    with pytest.raises(ValueError, match="list sizes"):
        values.compute_fractions(prescribing_df, [rate_measure])


@pytest.mark.parametrize(
    "definitions",
    [
        [{"measure_id": "m", "metric": "net_cost"}],
        [{"measure_id": "m", "places": -1}],
        [{"measure_id": "m"}] * 2,
    ],
)
def test_invalid_measure_definitions_are_rejected(spark, definitions):
    with pytest.raises(ValueError):
        load_measures(table(spark, "measure_defs", *definitions))


def test_rerun_overwrites_measure_values_and_json_export(spark, tmp_path):
    for name in ("old", "new"):
        definition = {
            "measure_id": name,
            "numerator_prefixes": ["02"],
            "denominator_prefixes": ["01"],
        }
        data_dir = write_tables(
            tmp_path / name, prescribing=[{}], measure_defs=[definition]
        )
        assert rows(
            values.measure_values(spark, data_dir, str(tmp_path)), "measure_id"
        ) == [name]
        export.measure_json_export(spark, data_dir, str(tmp_path))
    (line,) = (
        line
        for file in tmp_path.glob("exports/measures/*.json")
        for line in file.read_text().splitlines()
    )
    expected_data = [{"date": "2017-01-01", "numerator": 0, "denominator": 1}]
    assert json.loads(line) == {
        "practice": "A1",
        "measures": [{"id": "new", "data": expected_data}],
    }


def test_approx_deciles_are_within_one_percent_rank_error(spark):
    reference_rows = run_sql(
        f"""SELECT measure_id, month, list(calc_value ORDER BY calc_value) AS ordered
            FROM ({load_sql('measure_values')}) WHERE calc_value IS NOT NULL GROUP BY ALL""",
        get_test_data_dir("sf0.01"),
    ).to_pylist()
    values_by_group = {
        (row["measure_id"], row["month"]): row["ordered"] for row in reference_rows
    }
    actual = rows(
        comparisons.approx_measure_deciles(spark, get_test_data_dir("sf0.01"))
    )
    assert [row[:4] for row in actual] == [
        (*key, decile, len(values_by_group[key]))
        for key in sorted(values_by_group)
        for decile in range(1, 10)
    ]
    for measure_id, month, decile, n, value in actual:
        low = max(math.floor((decile / 10 - 0.01) * n) - 1, 0)
        high = min(math.ceil((decile / 10 + 0.01) * n), n - 1)
        assert (
            values_by_group[measure_id, month][low] - 1e-9
            <= value
            <= values_by_group[measure_id, month][high] + 1e-9
        )
