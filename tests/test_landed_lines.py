"""Tests for the per-line and per-file overhead of reading landing files. All malformed lines are synthetic."""

from itertools import product

import pytest
from pyspark.sql.functions import col

from rxspark.functions import text
from rxspark.plans.ingest.dimension_files import FileLayout, cast_and_validate_records
from rxspark.sources.landing import read_lines
from rxspark.sources.literals import create_literal_df
from rxspark.sources.records import parse_single_line_records
from tests.support import EXTRACT_HEADER, land, rows


def test_path_filter_prunes_files_before_scan(spark, tmp_path):
    land(tmp_path, "s/2017_01/wanted.csv", "a")
    land(tmp_path, "s/2017_01/other.csv", "b")
    lines_df = read_lines(spark, str(tmp_path), "s", col("path").rlike("want.d"))
    assert "want.d" not in lines_df._jdf.queryExecution().executedPlan().toString()
    assert rows(lines_df, "line_no", "line") == [(1, EXTRACT_HEADER), (2, "a")]
    assert (
        rows(read_lines(spark, str(tmp_path), "s", col("path").rlike("absent"))) == []
    )


def test_simple_quoting_fast_path_matches_field_by_field_parsing(spark, monkeypatch):
    all_lines = [
        ("".join(chars),)
        for length in range(8)
        for chars in product('a",\n', repeat=length)
    ]
    lines_df = create_literal_df(spark, all_lines, "line string")
    fast_path_fields = text.csv_fields("line")
    monkeypatch.setattr(text, "_SIMPLY_QUOTED", "(?!)")
    assert (
        rows(lines_df.filter(~fast_path_fields.eqNullSafe(text.csv_fields("line"))))
        == []
    )


@pytest.mark.parametrize("plain", [False, True])
def test_blank_numbers_cast_to_null_and_unparseable_numbers_are_flagged(
    spark, warehouse, plain
):
    input_rows = [
        ("f", line_no, line, 4)
        for line_no, line in enumerate(["1,A,, ", "2,B, 4,", "3,C,,x", "y,D,1,2"], 1)
    ]
    records_df = parse_single_line_records(
        create_literal_df(
            spark, input_rows, "path string, line_no bigint, line string, width int"
        )
    )
    layout = FileLayout(
        "org_records", ["code"], ["row_id", "code", "setting", "gp_count"], False, plain
    )
    assert rows(
        cast_and_validate_records(records_df, layout, warehouse),
        "code",
        "setting",
        "gp_count",
        "reason",
    ) == [
        ("A", None, None, None),
        ("B", 4, None, None),
        ("C", None, None, "bad_type"),
        ("D", 1, 2, "bad_type"),
    ]


@pytest.mark.parametrize("numbered", [True, False])
def test_small_files_share_partitions_and_keep_per_file_line_numbers(
    spark, tmp_path, numbered
):
    lines_by_file = {
        f"s/2017_01/{n}.csv": [f"{n} {k}" for k in range(n % 4)] for n in range(320)
    }
    for name, lines in lines_by_file.items():
        land(tmp_path, name, *lines)
    lines_df = read_lines(spark, str(tmp_path), numbered=numbered)
    assert (
        lines_df.rdd.getNumPartitions()
        <= 20 + 2 * spark.sparkContext.defaultParallelism
    )
    expected = [
        (f"/data/{name}", *line)
        for name, lines in lines_by_file.items()
        for line in enumerate([EXTRACT_HEADER, *lines], 1)
    ]
    assert rows(lines_df) == sorted(expected)
