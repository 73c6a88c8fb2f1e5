import math
import random
from collections import defaultdict
from datetime import date
from pathlib import Path

import pytest

from rxspark.plans.ingest.prescribing import prescribing_table
from rxspark.plans.spending import (
    estimates,
    generics,
    requests,
    series,
    summaries,
    trends,
)
from rxspark.plans.spending.series import Selection, spending
from rxspark.sources.literals import create_literal_df
from tests.support import (
    DETAILED_FILENAME,
    FORMATTED_FILENAME,
    list_data_files,
    get_test_data_dir,
    make_extract_line,
    land,
    rows,
    run_sql,
    stopped_at,
    table,
    write_tables,
)

JANUARY = date(2017, 1, 1)


def test_date_window_has_exclusive_start_and_no_default_end(spark):
    boundary_months = [
        date(2012, 2, 1),
        date(2012, 3, 1),
        date(2017, 2, 1),
        date(2017, 3, 1),
    ]
    prescribing_df = table(
        spark, "prescribing", *({"month": month} for month in reversed(boundary_months))
    )
    assert [row.month for row in spending(prescribing_df).collect()] == boundary_months[
        1:
    ]
    assert (
        rows(spending(prescribing_df, until=date(2017, 2, 1)), "month")
        == boundary_months[1:3]
    )


def test_overlapping_codes_count_rows_once_and_cost_is_summed_before_rounding(spark):
    prescribing_df = table(
        spark, "prescribing", *[{"actual_cost": "0.004"}] * 2, {"bnf_code": "02"}
    )
    selection = Selection(
        presentations=["0101010A0AAAAAA"], prefixes=["01", "0101", "01"]
    )
    assert rows(spending(prescribing_df, selection)) == [(JANUARY, 2, "0.01", 2)]


def test_spending_is_attributed_to_originally_recorded_ccg(spark):
    prescribing_df = table(
        spark,
        "prescribing",
        {"pct": "OLD", "items": 5},
        {"pct": "NEW"},
        {"pct": "OTHER"},
    )
    by_ccg_df = spending(prescribing_df, Selection(ccgs=["OLD", "NEW"]), by=["pct"])
    assert rows(by_ccg_df, "pct", "items") == [("NEW", 1), ("OLD", 5)]


def test_csv_export_writes_header_sorts_by_month_and_overwrites(spark, tmp_path):
    series.export_series(
        table(spark, "prescribing", {"practice": "GONE"}), ["01"], str(tmp_path)
    )
    updated_df = table(
        spark,
        "prescribing",
        *({"practice": "007", "month": date(2016, m, 1)} for m in (10, 2)),
    )
    series.export_series(updated_df, ["01"], str(tmp_path))
    (file,) = (tmp_path / "org_type=practice").glob("*.csv")
    assert file.read_text().split() == [
        "org,date,items,actual_cost,quantity",
        "007,2016-02-01,1,1.00,1",
        "007,2016-10-01,1,1.00,1",
    ]


def test_trailing_totals_use_calendar_month_windows(spark):
    costs = {
        date(2011, 1, 1): "1",
        date(2015, 1, 1): "10",
        date(2015, 2, 1): "100",
        date(2016, 1, 1): "15",
    }
    records = ({"month": month, "actual_cost": cost} for month, cost in costs.items())
    result_df = trends.compute_trailing_costs(
        table(spark, "prescribing", *records)
    ).filter("month = '2016-01-01'")
    assert rows(
        result_df, "cost_12m", "cost_60m", "year_ago_cost", "change_percent"
    ) == [(115, 125, 10, 50.0)]


def test_brand_cheaper_than_generic_yields_no_savings(spark):
    prescribing_df = table(
        spark,
        "prescribing",
        {"bnf_code": "0101010A0AAACAC", "quantity": 10, "actual_cost": "20"},
        {"bnf_code": "0101010A0BBABAC", "quantity": 2, "actual_cost": "9"},
        {"bnf_code": "0101010A0BCABAC", "quantity": 2, "actual_cost": "3"},
        {"bnf_code": "0101010A0BCABAD"},
    )
    assert rows(generics.reprice_brands_as_generics(prescribing_df)) == [
        ("A1", JANUARY, 2, 12, 7.0)
    ]


def test_summary_refresh_rewrites_only_loaded_months_even_after_interruption(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "in", prescribing=[{"month": date(2016, 12, 1)}, {"pct": "GONE"}]
    )
    land(
        Path(data_dir),
        f"landing/prescribing/2017_01/{DETAILED_FILENAME}",
        make_extract_line("201701", items=7),
    )
    output_dir = str(tmp_path / "out")
    with stopped_at("rxspark.sources.storage.MonthlyTable.refresh"):
        summaries.summary_refresh(spark, data_dir, output_dir)
    december_files = list_data_files(f"{output_dir}/section_summary/month=2016-12-01")
    for _ in range(2):
        summary_df = summaries.summary_refresh(spark, data_dir, output_dir)
        assert rows(summary_df, "pct", "items", "refreshed") == [
            ("10Q", 1, False),
            ("10Q", 7, True),
        ]
    land(
        Path(data_dir),
        f"landing/prescribing/2017_02/{DETAILED_FILENAME}",
        make_extract_line("201702", items=8),
    )
    summary_df = summaries.summary_refresh(spark, data_dir, output_dir)
    assert rows(summary_df, "items", "refreshed") == [(1, False), (7, False), (8, True)]
    assert (
        list_data_files(f"{output_dir}/section_summary/month=2016-12-01")
        == december_files
    )


def test_bnf_section_series_accepts_anchor_date(spark, tmp_path):
    records = [
        {"bnf_code": "0702", "month": month}
        for month in (date(2011, 1, 1), date(2011, 2, 1))
    ]
    result_df = series.bnf_section_by_all(
        spark, write_tables(tmp_path, prescribing=records), anchor=date(2016, 1, 1)
    )
    assert rows(result_df, "month") == [date(2011, 2, 1)]


def test_each_request_applies_its_own_drug_org_and_date_filters(
    spark, tmp_path, warehouse
):
    records = [
        {"bnf_code": "0101", "practice": "A", "actual_cost": "0.004"},
        {"bnf_code": "0102", "practice": "A", "actual_cost": "0.001"},
        {"bnf_code": "0", "practice": "B", "pct": "00U"},
        {"bnf_code": "0101", "practice": "A", "month": date(2012, 1, 1), "items": 9},
    ]
    data_dir = write_tables(tmp_path / "in", prescribing=records)
    early_anchor = date(2016, 12, 1)
    request_rows = [
        (
            "overlap",
            ["01", "0101", "01", None],
            "practice",
            ["A", "A", None, "a"],
            JANUARY,
        ),
        ("two rows", [""], "ccg", ["10Q"], JANUARY),
        ("two rows", ["0"], "ccg", ["00U", "10Q"], JANUARY),
        ("early", ["0101"], "all", None, early_anchor),
        ("no codes", None, "all", None, JANUARY),
        ("no anchor", [""], "all", None, None),
        ("odd type", [""], "region", ["Q1"], JANUARY),
    ]
    create_literal_df(
        spark, request_rows, f"label string, {requests.REQUEST_SCHEMA}"
    ).write.parquet(str(tmp_path / "asked"))
    result_df = requests.spending_requests(
        spark, data_dir, warehouse.root, str(tmp_path / "asked")
    )
    assert rows(result_df, "label", "org", "items", "actual_cost") == [
        ("early", "all", 1, "0.00"),
        ("early", "all", 9, "1.00"),
        ("overlap", "A", 2, "0.01"),
        ("two rows", "00U", 1, "1.00"),
        ("two rows", "10Q", 2, "0.01"),
    ]
    invalid_requests = rows(
        warehouse.read_report("unanswered_requests"), "label", "problem"
    )
    assert invalid_requests == [
        ("no anchor", "no_anchor"),
        ("odd type", "unknown_org_type"),
    ]


@pytest.mark.parametrize(
    "length, org_level, level",
    [
        (0, "all", "all"),
        (1, "ccg", "chapter"),
        (4, "practice", "section"),
        (6, "all", "chemical"),
    ]
    + [
        (9, "practice", "chemical"),
        (10, "practice", None),
        (20, "ccg", "presentation"),
    ],
)
def test_selects_coarsest_summary_level_covering_prefix(length, org_level, level):
    assert summaries.find_covering_level(length, org_level) == level


def test_summaries_match_fact_table_and_scan_it_only_as_fallback(
    spark, tmp_path, warehouse
):
    def write_requests(name, *request_rows):
        create_literal_df(
            spark, request_rows, f"label string, {requests.REQUEST_SCHEMA}"
        ).write.parquet(str(tmp_path / name))
        return str(tmp_path / name)

    def count_scanned_partitions(requests_path):
        result_df = requests.spending_requests(
            spark, warehouse.root, requests=requests_path
        )
        assert (
            rows(result_df)
            == rows(
                requests.compute_requested_series(
                    fact_table.read(), spark.read.parquet(requests_path)
                )
            )
            != []
        )
        leaves = result_df._jdf.queryExecution().sparkPlan().collectLeaves()
        scans = (leaves.apply(i) for i in range(leaves.size()))
        return sum(
            scan.selectedPartitions().partitionCount()
            for scan in scans
            if "bnf_code" in scan.toString()
        )

    rng = random.Random(0)
    december = date(2016, 12, 1)
    orgs = ["A", "B", "10Q", ""]
    codes = [
        "",
        "0",
        "01",
        "010",
        "0101",
        "0102A",
        "0101010A0",
        "0101010A0AA",
        "0101010A0AAAAAA",
        "0101010A0BBAAAAX",
    ]
    records = [
        {
            "bnf_code": code,
            "practice": practice,
            "pct": rng.choice(orgs),
            "month": month,
            "items": rng.randrange(999),
        }
        for code in codes
        for practice in "ABC"
        for month in (december, JANUARY)
    ]
    all_requests = [
        (code, [code], org_type, orgs, JANUARY)
        for code in codes
        for org_type in requests.ORG_COLUMNS
    ]
    covered_path = write_requests(
        "covered",
        *(row for row in all_requests if row[2] != "practice" or len(row[0]) <= 9),
    )
    requests.spending_from_summaries(
        spark,
        write_tables(tmp_path / "in", prescribing=records),
        covered_path,
        warehouse.root,
    )
    fact_table = prescribing_table(warehouse)
    assert count_scanned_partitions(covered_path) == 0

    fact_table.replace_months(
        table(spark, "prescribing", {"practice": "A", "items": 5}), [JANUARY]
    )
    assert (
        count_scanned_partitions(covered_path) == 1
        and count_scanned_partitions(write_requests("everything", *all_requests)) == 2
    )
    fact_table.replace_months(table(spark, "prescribing"), [JANUARY])
    assert count_scanned_partitions(covered_path) == 0


def test_single_request_defaults_to_all_drugs_and_last_loaded_month(spark, tmp_path):
    log_records = [{"imported_file": f"/data/prescribing/2017_01/{FORMATTED_FILENAME}"}]
    data_dir = write_tables(
        tmp_path,
        prescribing=[{}, {"bnf_code": "x"}, {"pct": "00U"}],
        import_log=log_records,
    )
    result_df = requests.spending_requests(
        spark, data_dir, org_type="ccg", orgs=["10Q"]
    )
    assert rows(result_df) == [("ccg", JANUARY, "10Q", JANUARY, 2, "2.00", 2)]


def test_approx_prescriber_counts_are_within_tolerance_on_test_data(spark):
    expected = run_sql(
        """SELECT left(bnf_code, 9) AS chemical, period, sum(items)::BIGINT AS items, count(DISTINCT practice) AS n
           FROM (SELECT *, unnest([year(month)::VARCHAR, 'all']) AS period FROM prescribing)
           GROUP BY ALL ORDER BY ALL""",
        get_test_data_dir("sf0.01"),
    ).to_pylist()
    actual = rows(
        estimates.approx_prescriber_counts(spark, get_test_data_dir("sf0.01"))
    )
    assert [row[:3] for row in actual] == [
        (row["chemical"], row["period"], row["items"]) for row in expected
    ]
    assert [row[3] for row in actual] == pytest.approx(
        [row["n"] for row in expected], rel=0.05
    )


def test_approx_prescriber_counts_are_within_tolerance_at_high_cardinality(spark):
    prescribing_df = spark.range(150_000).selectExpr(
        "string(id % 100000) AS practice",
        "'01' AS bnf_code",
        "1L AS items",
        "make_date(2015 + int(id / 75000), 1, 1) AS month",
    )
    actual = dict(
        rows(
            estimates.estimate_prescriber_counts(prescribing_df), "period", "practices"
        )
    )
    assert actual == pytest.approx(
        {"2015": 75_000, "2016": 75_000, "all": 100_000}, rel=0.05
    )


def test_unit_price_quantiles_are_within_one_percent_rank_error(spark):
    rng = random.Random(0)
    prices_by_code = defaultdict(list)
    records = [{"quantity": 0}, {"net_cost": "-1"}]
    for code, size in {"one": 1, "few": 7, "many": 20_000}.items():
        for _ in range(size):
            cost = int(rng.paretovariate(1))
            quantity = rng.randint(1, 50)
            records.append({"bnf_code": code, "net_cost": cost, "quantity": quantity})
            prices_by_code[code].append(cost / quantity)
    actual = rows(
        estimates.estimate_unit_price_quantiles(table(spark, "prescribing", *records))
    )
    assert {code: count for code, _, count, *_ in actual} == {
        code: len(prices) for code, prices in prices_by_code.items()
    }
    for code, _, n, *quantiles in actual:
        sorted_prices = sorted(prices_by_code[code])
        for q, estimate in zip((0.1, 0.5, 0.9), quantiles):
            low = max(math.floor((q - 0.01) * n) - 1, 0)
            high = min(math.ceil((q + 0.01) * n), n - 1)
            assert sorted_prices[low] <= estimate <= sorted_prices[high]
