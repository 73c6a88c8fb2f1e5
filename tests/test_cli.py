from datetime import date

import pytest

from rxspark import cli
from tests.support import DETAILED_FILENAME, land, rows, write_tables


def test_job_parameters_are_exposed_as_cli_options(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        prescribing=[{"month": date(2015, 3, 1)}, {"month": date(2017, 2, 1)}],
    )
    cli_args = [
        "--data-dir",
        data_dir,
        "--output-dir",
        str(tmp_path / "out"),
        "--anchor",
        "2016-03",
    ]
    cli.main(["sample_months_extract", *cli_args, "--save", str(tmp_path / "result")])
    assert rows(spark.read.parquet(str(tmp_path / "result")), "month") == [
        date(2015, 3, 1)
    ]
    assert (tmp_path / "out/samples/months/month=2015-03-01").is_dir()


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert "monthly_update" in help_text and all(
        name in help_text for name in cli.discover_jobs()
    )


def test_parser_supports_custom_jobs_and_percent_signs_in_docstrings():
    def half(spark, data_dir: str, seed: int = 0):
        """Keep 50% of the rows."""

    parser = cli.build_parser({"half": half}, "Thin out tables.")
    assert (
        "Keep 50% of the rows." in parser.format_help()
        and "monthly_update" not in parser.format_help()
    )
    parsed_args = parser.parse_args(["half", "--data-dir", "data", "--seed", "3"])
    assert vars(parsed_args) == {
        "job": half,
        "save": None,
        "data_dir": "data",
        "seed": 3,
    }


def test_job_requires_data_dir():
    with pytest.raises(SystemExit):
        cli.main(["pending_files"])


def test_failed_check_or_rejected_month_returns_nonzero_exit_code(spark, tmp_path):
    for filename, exit_code in (("named", 0), ("", 1)):
        data_dir = write_tables(
            tmp_path / f"log {exit_code}", import_log=[{"imported_file": filename}]
        )
        assert cli.main(["ledger_integrity", "--data-dir", data_dir]) == exit_code
    land(tmp_path, f"landing/prescribing/2017_01/{DETAILED_FILENAME}", "short")
    assert cli.main(["prescribing_import", "--data-dir", str(tmp_path)]) == 1
