"""End-to-end tests for consecutive monthly runs against the same warehouse."""

from datetime import date
from pathlib import Path

import pytest

from rxspark import cli
from rxspark.functions import months
from rxspark.plans.dimensions.ccgs import get_ccg_table
from rxspark.plans.dimensions.practices import practice_table
from rxspark.plans.ingest.ledger import get_last_loaded_month, log_table
from rxspark.plans.ingest.monthly import monthly_update
from rxspark.plans.ingest.prescribing import prescribing_import
from rxspark.plans.ingest.release import monthly_release
from rxspark.plans.ingest.sandbox import sandbox_setup
from rxspark.plans.measures.values import values_table
from rxspark.plans.spending.series import CHECK_SERIES
from rxspark.plans.spending.summaries import summary_tables
from rxspark.sources.literals import create_literal_df
from rxspark.sources.storage import Warehouse
from tests.support import (
    ADQ_HEADER,
    DETAILED_FILENAME,
    FORMATTED_FILENAME,
    list_data_files,
    make_extract_line,
    land,
    write_landing_file,
    time_after,
    monthly_zip,
    rows,
    write_tables,
)

DECEMBER = date(2016, 12, 1)
JANUARY = date(2017, 1, 1)
FEBRUARY = date(2017, 2, 1)
SHARE_MEASURE_DEF = {
    "measure_id": "share",
    "numerator_prefixes": ["07"],
    "denominator_prefixes": [""],
}


def write_monthly_extract(data_dir, period, *lines):
    land(
        Path(data_dir),
        f"landing/prescribing/{period[:4]}_{period[4:]}/{DETAILED_FILENAME}",
        *lines,
    )


def test_update_publishes_loaded_data_when_summaries_are_stale(
    spark, tmp_path, warehouse
):
    prescribing = [
        {"month": DECEMBER, "bnf_code": "0702", "actual_cost": "2.005"},
        {"month": DECEMBER, "items": 3},
        {},
    ]
    data_dir = write_tables(
        tmp_path / "in", prescribing=prescribing, measure_defs=[SHARE_MEASURE_DEF]
    )
    write_monthly_extract(data_dir, "201701", make_extract_line("201701", cost="500"))
    prescribing_import(spark, data_dir, warehouse.root)
    summary_tables(spark, data_dir, warehouse.root)
    assert rows(monthly_update(spark, data_dir, warehouse.root)) == [
        ("measure", "share", DECEMBER, 25),
        ("measure", "share", JANUARY, 0),
        ("series", "bnf_section_by_all", DECEMBER, 2.01),
        ("summary", "all", DECEMBER, 3.005),
        ("summary", "all", JANUARY, 500),
    ]


def test_incremental_updates_match_full_rebuild(spark, tmp_path):
    def write_inputs_through(last_month):
        folders = {month: f"2017_0{month}" for month in range(1, last_month + 1)}
        data_dir = write_tables(
            tmp_path / f"in {last_month}",
            prescribing=[
                {"month": date(2016, 6, 1), "bnf_code": "0702"},
                {"month": DECEMBER},
            ],
            org_records=[
                {
                    "source_id": source,
                    "folder": folder,
                    "code": code,
                    "name": folder,
                    "postcode": f"P{month}",
                }
                for month, folder in folders.items()
                for source in ("practice_details", "ccg_details")
                for code in ("A1", f"N{month}")
            ],
            postcodes=[
                {"folder": folder, "postcode": f"P{n}", "lon": n, "lat": n}
                for n, folder in folders.items()
            ],
            list_sizes=[
                {"folder": folder, "practice": f"A{n}", "male_0_4": n}
                for n, folder in folders.items()
            ],
            list_weights=[{"weight": "2"}],
            measure_defs=[
                SHARE_MEASURE_DEF,
                {
                    "measure_id": "rate",
                    "numerator_prefixes": ["01"],
                    "scheme": "astro_pu",
                },
            ],
        )
        for month in folders:
            write_monthly_extract(
                data_dir,
                f"20170{month}",
                make_extract_line(f"20170{month}", items=month),
            )
        return data_dir

    def collect_state(warehouse, published_df):
        return (
            rows(published_df),
            rows(practice_table(warehouse).read()),
            rows(get_ccg_table(warehouse).read()),
        )

    def list_june_files():
        return [
            list_data_files(incremental.path(f"{name}/month=2016-06-01"))
            for name in ("summaries", "measure_values")
        ]

    incremental, rebuilt = (
        Warehouse(spark, str(tmp_path / name)) for name in ("stepwise", "fresh")
    )
    monthly_update(spark, write_inputs_through(1), incremental.root, dimensions=True)
    initial_june_files = list_june_files()
    monthly_update(spark, write_inputs_through(2), incremental.root)
    final_dir = write_inputs_through(3)
    states = [
        collect_state(wh, monthly_update(spark, final_dir, wh.root, dimensions=True))
        for wh in (incremental, rebuilt)
    ]
    assert states[0] == states[1]
    assert ("measure", "rate", DECEMBER, pytest.approx(100 / 6)) in states[0][0]
    assert all(initial_june_files) and list_june_files() == initial_june_files


def test_release_reports_every_stage_after_failure(spark, tmp_path, warehouse):
    data_dir = write_tables(
        tmp_path / "in",
        prescribing=[{"month": DECEMBER, "bnf_code": "0702"}],
        adqs=[{}],
        import_log=[{"source_id": "adqs"}],
        measure_defs=[
            SHARE_MEASURE_DEF,
            {"measure_id": "stale", "numerator_prefixes": ["07"]},
        ],
    )
    write_monthly_extract(data_dir, "201701", *[make_extract_line("201701")] * 2)
    write_monthly_extract(data_dir, "201702", "short")
    write_monthly_extract(data_dir, "201703", make_extract_line("201703"))
    response_path = "served/test_name=bnf_section_by_all/response.csv"
    land(
        Path(data_dir),
        response_path,
        "2016-12-01,1,9.99,1",
        header="date,items,actual_cost,quantity",
    )
    report_df = monthly_release(
        spark, data_dir, warehouse.root, jdbc_url="jdbc:nowhere:"
    )
    assert rows(report_df.filter("stage != 'smoke' OR figure > 0").drop("anchor")) == [
        ("copy", "warehouse", "failed", None),
        ("freshness", "share", "passed", 0),
        ("freshness", "stale", "failed", 1),
        ("import", "adqs", "failed", None),
        ("import", "prescribing", "passed", None),
        ("load", "2017_01", "passed", 2),
        ("load", "2017_02", "failed", None),
        ("load", "2017_03", "skipped", None),
        ("release", "all", "failed", 4 + len(CHECK_SERIES)),
        ("smoke", "bnf_section_by_all", "failed", 1),
    ]
    assert set(rows(warehouse.read_report("release"), "anchor")) == {JANUARY}


def test_release_uses_landed_dimension_files_and_logs_source_paths(
    spark, tmp_path, warehouse
):
    data_dir = write_tables(
        tmp_path / "in",
        prescribing=[{"month": date(2016, 6, 1)}],
        list_sizes=[
            {"folder": folder, "practice": "A1", "male_0_4": 1}
            for folder in ("2016_06", "2017_01")
        ],
        list_weights=[{"weight": "2"}],
        measure_defs=[
            {"measure_id": "rate", "numerator_prefixes": ["01"], "scheme": "astro_pu"}
        ],
    )
    sizes_path = "patient_list_size/2017_01/new_patient_list_size_new.csv"
    practices_path = "practice_details/2017_01/epraccur.csv"
    land(Path(data_dir, "landing"), sizes_path, "A1,25", header="GP,BOYS")
    land(Path(data_dir, "landing"), practices_path, header="A1,Oak Surgery")
    land(Path(data_dir, "landing"), "adqs/2017_01/adqs_1.csv", header="1,01,0.5")
    write_monthly_extract(data_dir, "201701", make_extract_line("201701"))
    cli_args = [
        "--data-dir",
        data_dir,
        "--output-dir",
        warehouse.root,
        "--no-checks",
        "--dimensions",
    ]
    cli_args += ["--fields", "list_sizes=practice,male_0_4", "practices=code,name"]
    assert (
        cli.main(
            [
                "monthly_release",
                *cli_args,
                "--headers",
                "list_sizes=gp,boys",
                "practices=none",
            ]
        )
        == 1
    )

    assert rows(
        warehouse.read_report("release").filter("status = 'failed'"), "name"
    ) == ["adqs", "all"]
    assert rows(
        values_table(warehouse).read().filter("numerator > 0"), "month", "denominator"
    ) == [
        (date(2016, 6, 1), 2),
        (JANUARY, 50),
    ]
    assert rows(practice_table(warehouse).read(), "practice", "name") == [
        ("A1", "Oak Surgery")
    ]
    assert rows(log_table(warehouse).read(), "imported_file") == [
        f"/data/{sizes_path}",
        f"/data/{practices_path}",
        f"/data/prescribing/2017_01/{DETAILED_FILENAME}",
        f"/data/prescribing/2017_01/{FORMATTED_FILENAME}",
        "list_sizes.parquet/2016_06/list_sizes",
        "list_sizes.parquet/2017_01/list_sizes",
        "list_weights.parquet/2017_01/list_weights",
    ]


def test_release_publishes_complete_zipped_months_with_arbitrary_age_bands(
    spark, tmp_path, warehouse
):
    def run_release(**options):
        report_df = monthly_release(
            spark, data_dir, warehouse.root, checks=False, **options
        )
        return rows(
            report_df.filter("stage = 'load' OR status = 'failed'"),
            "name",
            "status",
            "figure",
            "anchor",
        )

    data_dir = write_tables(
        tmp_path / "in",
        prescribing=[{"month": date(2016, 6, 1)}],
        list_sizes=[
            {"folder": folder, "practice": "A1", "male_0_4": 1}
            for folder in ("2016_06", "2017_02")
        ],
        list_weights=[{"age_to": 6, "weight": "2"}],
        measure_defs=[
            {"measure_id": "rate", "numerator_prefixes": ["01"], "scheme": "astro_pu"}
        ],
    )
    landing_dir = Path(data_dir, "landing")
    february_zip = monthly_zip(make_extract_line("201702"))
    format_sizes_path = "patient_list_size/{}/patient_list_size_new.csv".format
    write_monthly_extract(data_dir, "201701", make_extract_line("201701"))
    write_landing_file(
        landing_dir,
        "prescribing/2016_12/1.zip",
        monthly_zip(make_extract_line("201612")),
    )
    write_landing_file(
        landing_dir,
        "prescribing/2017_01/1.zip",
        monthly_zip(make_extract_line("201701", items=99)),
    )
    write_landing_file(landing_dir, "prescribing/2017_02/1.zip", february_zip)
    write_landing_file(landing_dir, "prescribing/2017_03/1.zip", monthly_zip())
    land(
        landing_dir,
        format_sizes_path("2017_02"),
        "A1,00U,10,10",
        header="PRACTICE_CODE,CCG_CODE,MALE_0-4,MALE_5-9",
    )
    # The truncated archive and the overlapping age bands are synthetic test cases.
    write_landing_file(landing_dir, "prescribing/2017_02/2.zip", february_zip[:-30])
    land(
        landing_dir,
        format_sizes_path("2016_12"),
        "A1,5,5",
        header="practice,male_0_9,male_9_19",
    )
    assert run_release(age_bands=True) == [
        ("2016_12", "passed", 1, JANUARY),
        ("2017_01", "passed", 1, JANUARY),
        ("2017_02", "failed", None, JANUARY),
        ("2017_03", "skipped", None, JANUARY),
        ("all", "failed", 2, JANUARY),
        ("patient_list_size", "failed", None, JANUARY),
    ]

    write_landing_file(landing_dir, "prescribing/2017_02/2.zip", february_zip)
    land(
        landing_dir,
        format_sizes_path("2016_12"),
        "A1,5,5",
        header="practice,male_0_9,male_10_19",
    )
    assert run_release() == [
        ("2017_02", "passed", 2, FEBRUARY),
        ("2017_03", "passed", 0, FEBRUARY),
    ]
    assert rows(
        values_table(warehouse).read().filter("numerator > 0"),
        "month",
        "numerator",
        "denominator",
    ) == [
        (date(2016, 6, 1), 1, 2),
        (DECEMBER, 1, 5 * 2 * 7 / 10),
        (JANUARY, 1, 10 * 2 + 10 * 2 * 2 / 5),
        (FEBRUARY, 2, 10 * 2 + 10 * 2 * 2 / 5),
    ]
    statistics_df = spark.read.parquet(warehouse.path("practice_statistics"))
    assert rows(
        statistics_df.filter(statistics_df.month == FEBRUARY), "pct", "patients"
    ) == [("00U", 20)]


def test_successful_release_copies_database_and_exits_zero(spark, tmp_path, warehouse):
    prescribing = [
        {
            "month": months.shift_month(FEBRUARY, -months_back),
            "bnf_code": (*selection.presentations, *selection.prefixes)[0],
            "practice": (*selection.practices, "A1")[0],
            "pct": (*selection.ccgs, "00U")[0],
        }
        for selection in CHECK_SERIES.values()
        for months_back in range(47 if selection.ccgs else 60)
    ]
    import_log = [{"imported_file": f"/data/prescribing/2017_02/{FORMATTED_FILENAME}"}]
    data_dir = write_tables(
        tmp_path / "in",
        prescribing=prescribing,
        import_log=import_log,
        measure_defs=[SHARE_MEASURE_DEF],
    )
    # Use an in-memory Derby database embedded in the Spark JVM, so no server is needed.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    jdbc_url = "jdbc:derby:memory:release_test;create=true"
    create_literal_df(spark, [(1, "A1")], "id int, code string").write.jdbc(
        jdbc_url, "surgeries"
    )

    cli_args = [
        "--data-dir",
        data_dir,
        "--output-dir",
        warehouse.root,
        "--jdbc-url",
        jdbc_url,
    ]
    assert (
        cli.main(
            [
                "monthly_release",
                *cli_args,
                "--schemas",
                "surgeries=id bigint, code string",
            ]
        )
        == 0
    )
    assert rows(warehouse.read_report("release"), "status") == ["passed"] * (
        3 + len(CHECK_SERIES)
    )
    assert rows(spark.read.parquet(warehouse.path("application/surgeries"))) == [
        (1, "A1")
    ]


def test_release_without_loaded_months_fails_even_with_checks_disabled(
    spark, tmp_path, warehouse
):
    cli_args = [
        "--data-dir",
        write_tables(tmp_path / "in"),
        "--output-dir",
        warehouse.root,
        "--jdbc-url",
        "jdbc:x",
    ]
    assert cli.main(["monthly_release", *cli_args, "--no-copy", "--no-checks"]) == 1
    report = rows(warehouse.read_report("release"))
    assert report == [
        ("copy", "warehouse", "skipped", None, None),
        ("release", "all", "failed", 0, None),
    ]


def test_sandbox_loads_only_most_recently_archived_deliveries(
    spark, tmp_path, warehouse
):
    archived_files = [
        {"store": "archive", "path": f"raw/prescribing/2017_02/{DETAILED_FILENAME}"},
        {
            "store": "archive",
            "path": f"raw/prescribing/2017_01/{DETAILED_FILENAME}",
            "created_at": time_after(1),
        },
        {"store": "archive", "path": "raw/adqs/2017_01/adqs_1.csv"},
        {"store": "archive", "path": "raw/bnf_codes/2017_02/bnf_codes.csv"},
    ]
    dimension_rows = [{}, {}, {"folder": "2016_01"}]
    data_dir = write_tables(
        tmp_path / "in",
        stored_files=archived_files,
        adqs=dimension_rows,
        bnf_codes=dimension_rows,
        prescribing=[{}],
    )
    write_monthly_extract(
        data_dir,
        "201701",
        make_extract_line("201701", cost="1.5"),
        make_extract_line("201612", cost="2"),
        "short",
    )
    write_monthly_extract(data_dir, "201702", make_extract_line("201702"))

    first_run, second_run = (
        rows(sandbox_setup(spark, data_dir, warehouse.root)) for _ in range(2)
    )
    assert first_run == second_run and len(first_run) == 11 + 2 + 14
    assert [row[1:] for row in first_run if row[0] == "fact" or row[2]] == [
        (f".*{DETAILED_FILENAME}", "2017_01", 3, None),
        ("adqs_.*csv", "2017_01", 2, None),
        ("bnf_codes.csv", "2017_02", 0, None),
        ("invalid", None, 1, None),
        ("loaded", None, 2, 3.5),
    ]
    assert {row[2:] for row in first_run if row[0] == "summary"} == {(None, 2, 3.5)}
    assert (
        rows(warehouse.read_report("sandbox_gaps"), "problem")
        == ["empty_delivery"] + ["not_archived"] * 8
    )
    log_df = log_table(warehouse).read()
    assert log_df.count() == 3 and get_last_loaded_month(log_df) == JANUARY
    with pytest.raises(FileExistsError):
        sandbox_setup(spark, data_dir, data_dir)


def test_sandbox_requires_only_archive_directory(spark, tmp_path, warehouse):
    land(
        tmp_path,
        f"in/archive/prescribing/2017_01/{DETAILED_FILENAME}",
        make_extract_line("201701"),
    )
    land(
        tmp_path,
        "in/archive/adqs/2016_01/adqs_1.csv",
        "1,01,0.5",
        "2,02,1",
        header=ADQ_HEADER,
    )
    result_df = sandbox_setup(spark, str(tmp_path / "in"), warehouse.root).filter(
        "kind != 'summary' AND row_count > 0"
    )
    assert rows(result_df, "name", "row_count") == [
        (f".*{DETAILED_FILENAME}", 1),
        ("adqs_.*csv", 2),
        ("loaded", 1),
    ]
    assert "/data/adqs/2016_01/adqs_1.csv" in rows(
        log_table(warehouse).read(), "imported_file"
    )
