"""Verify that each data quality check passes clean data and detects an injected error."""

import json
from datetime import date
from decimal import Decimal

from rxspark.functions import months
from rxspark.plans.measures.definitions import Measure
from rxspark.plans.quality import completeness, reconcile, smoke, volumes
from rxspark.sources.literals import create_literal_df
from tests.support import (
    FORMATTED_FILENAME,
    make_extract_line,
    land,
    time_after,
    rows,
    table,
    write_tables,
)

MAY_2013 = date(2013, 5, 1)


def test_expectations_anchor_on_backfilled_month_and_overwrite_previous_files(
    spark, tmp_path
):
    import_log = [
        {
            "imported_file": f"/d/2013_05/{FORMATTED_FILENAME}",
            "imported_at": time_after(1),
        },
        {"imported_file": f"/d/2017_01/{FORMATTED_FILENAME}"},
    ]
    prescribing = [
        {"bnf_code": "0702", "month": date(2010, 1, 1), "actual_cost": "144.8"}
    ]
    data_dir = write_tables(
        tmp_path / "in", import_log=import_log, prescribing=prescribing
    )
    explicit_anchor_df = smoke.update_smoke_expectations(
        spark, data_dir, str(tmp_path), anchor=date(2017, 1, 1)
    )
    assert rows(explicit_anchor_df, "cost") == [[]] * 10
    smoke.update_smoke_expectations(spark, data_dir, str(tmp_path))
    (file,) = tmp_path.glob("expectations/test_name=bnf_section_by_all/*.json")
    document = json.loads(file.read_text())
    assert document == {
        "anchor": "2013-05-01",
        "cost": ["144.80"],
        "items": ["1"],
        "quantity": ["1"],
    }


def test_served_series_are_read_by_column_name_and_compared_by_position(
    spark, tmp_path
):
    codes = ("0801", "0212000AA", "0403030E0AAAAAA")
    prescribing = [
        {"bnf_code": code, "month": date(2013, m, 1), "items": m}
        for code in codes
        for m in (4, 5)
    ]
    data_dir = write_tables(tmp_path / "in", prescribing=prescribing)
    smoke.update_smoke_expectations(spark, data_dir, str(tmp_path), MAY_2013)
    responses = {
        "bnf_section_by_one_ccg": [
            "quantity,name,actual_cost,items,date",
            '1,"a,b",0.996,5,2013-05-01',
            "1,,1,4,2013-04-01",
        ],
        "chemical_by_one_ccg": [
            "date,items,actual_cost,quantity",
            "2013-04-01,4,1.0,1",
            "2013-05-01,5,1.01,1",
        ],
        "presentation_by_one_ccg": [
            "date,items,actual_cost,quantity",
            "2013-04-01,4,1.0,1",
        ],
        "chemical_by_all": ["date,items", "2013-04-01,4"],
    }
    for name, (header, *lines) in responses.items():
        land(tmp_path, f"served/test_name={name}/response.csv", *lines, header=header)
    result_df = smoke.run_smoke_tests(spark, str(tmp_path), str(tmp_path))
    results_by_test = {name: tuple(result) for name, *result in rows(result_df)}
    assert [results_by_test.pop(name) for name in responses] == [
        (2, 2, 0, None, True),
        (2, 2, 1, 2, False),
        (1, 2, 0, None, False),
        (1, 60, 1, 1, False),
    ]
    assert list(results_by_test.values()) == [(0, 60, 0, None, False)] * 6


def test_raw_extracts_are_reconciled_by_folder_month(spark, tmp_path):
    loaded_rows = [
        {"practice": code, "quantity": 10} for code in ("SAME", "OFF", "EXTRA")
    ] + [{"month": MAY_2013}]
    lines = [
        make_extract_line("201612", "SAME"),
        make_extract_line("201701", "OFF", cost="1.00001"),
        "short",
    ]
    land(tmp_path, "landing/prescribing/2017_01/T201701PDPI+BNFT.CSV", *lines)
    result_df = reconcile.raw_vs_loaded(
        spark, write_tables(tmp_path, prescribing=loaded_rows)
    )
    assert rows(result_df, "practice", "raw_rows", "cost_diff", "agrees") == [
        ("EXTRA", 0, 1, False),
        ("OFF", 1, Decimal("-0.00001"), False),
        ("SAME", 1, 0, True),
    ]


def test_measures_are_compared_at_published_precision(spark):
    cases = {
        "same when printed": (("577", "7581.92"), ("577", "7582.4"), "match"),
        "denominator": (("577", "7581.49"), ("577", "7581.5"), "mismatch"),
        "numerator": (("577", "7582"), ("577.00001", "7582"), "mismatch"),
        "value on an exact half": (("2.01", "200"), ("2.01", "199.99"), "match"),
        "value": (("2.01", "200"), ("2.01", "200.01"), "mismatch"),
        "no value": (("1", "0"), ("1", "0"), "match"),
        "one value": (("1", "0"), ("1", "0.1"), "mismatch"),
        "unpublished": (("1", "1"), None, "missing"),
    }
    schema = "measure_id string, practice string, numerator decimal(28,5), denominator decimal(28,5)"
    loaded_df, published_df = (
        create_literal_df(
            spark,
            [
                ("m", name, *map(Decimal, c[side]))
                for name, c in cases.items()
                if c[side]
            ],
            schema,
        )
        for side in (0, 1)
    )
    result_df = reconcile.compare_measures(
        loaded_df, published_df, [Measure("m", "items", [], places=2)]
    )
    assert dict(rows(result_df, "practice", "status")) == {
        name: case[2] for name, case in cases.items()
    }


def test_row_counts_are_zero_when_table_is_missing(spark, tmp_path):
    stored_files_df = table(spark, "stored_files", {"path": "/data/x/T201701PDPI.CSV"})
    stored_files_df.write.parquet(str(tmp_path / "stored_files.parquet"))
    assert rows(
        completeness.month_row_count(spark, str(tmp_path)), "month", "loaded_rows"
    ) == [(date(2017, 1, 1), 0)]


def test_ccg_series_ignores_gaps_before_ccgs_existed(spark):
    missing_month = date(2012, 6, 1)
    loaded_months = [
        month
        for offset in range(-2, 62)
        if (month := months.shift_month(MAY_2013, -offset)) != missing_month
    ]
    gaps_df = completeness.find_series_gaps(
        table(spark, "prescribing", *({"month": month} for month in loaded_months)),
        MAY_2013,
    )
    assert rows(gaps_df) == [
        ("all", "all", 60, 59, [missing_month], False),
        ("ccg", "10Q", 2, 2, [], True),
        ("practice", "A1", 60, 59, [missing_month], False),
    ]


def test_volume_check_flags_missing_duplicated_and_truncated_months(spark):
    counts = [10, 10, 0, 10, 20, 11, 10, 10, 3]
    records = (
        {"month": date(2016, month, 1)}
        for month, count in enumerate(counts, 1)
        for _ in range(count)
    )
    prescribing_df = table(spark, "prescribing", *records)
    actual = rows(volumes.check_monthly_volumes(prescribing_df), "month", "status")
    assert [
        status for _, status in actual
    ] == "ok ok missing ok high ok ok ok low".split()
