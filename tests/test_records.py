"""Tests for parsing CSV records from lines. All malformed input in these tests is synthetic."""

import csv
import io
import random

import pytest
from pyspark.sql.functions import lit

from rxspark.plans.ingest.dimension_files import (
    LAYOUTS,
    override_layouts,
    dimension_files_import,
    quarantine_table,
)
from rxspark.plans.ingest.ledger import log_table
from rxspark.sources.importers import IMPORTERS
from rxspark.sources.landing import read_lines
from rxspark.sources.records import parse_csv_records
from rxspark.sources.tables import load
from tests.support import ADQ_HEADER, land, write_landing_file, rows


def read_records(spark, landing_dir, field_count, **options):
    lines_df = read_lines(spark, str(landing_dir), keep_returns=True)
    return parse_csv_records(
        lines_df.withColumns({"width": lit(field_count), "multi_line": lit(True)}),
        **options,
    )


def test_partitioned_read_matches_sequential_read(spark, tmp_path, set_conf):
    def make_random_field():
        return "".join(
            rng.choices(
                ["a", "é", " ", '"', "\n", "\r\n", "\r", ","],
                [9, 1, 1, 2, 2, 1, 1, 1],
                k=4,
            )
        )

    def has_embedded_record(record):
        return any(line.count(",") >= 3 for line in ",".join(record).split("\n")[1:-1])

    rng, buffer = random.Random(0), io.StringIO()
    records = [
        record
        for _ in range(1500)
        if not has_embedded_record(record := [make_random_field() for _ in range(4)])
    ]
    csv.writer(buffer).writerows(records)
    write_landing_file(
        tmp_path, "s/2017_01/a.csv", ("\N{BOM}" + buffer.getvalue()).encode()
    )
    set_conf("spark.sql.files.maxPartitionBytes", "4000")
    parsed_df = read_records(spark, tmp_path, 4, max_lines=20)
    assert read_lines(spark, str(tmp_path)).rdd.getNumPartitions() > 5
    assert [row[1:] for row in rows(parsed_df, "line_no", "fields", "reason")] == [
        (record, None) for record in records
    ]


def test_unbalanced_quotes_invalidate_only_their_own_lines(spark, tmp_path):
    land(
        tmp_path,
        "s/2017_01/a.csv",
        '1,"a',
        "2,b",
        '3,c"',
        '"4,d',
        '5,"e',
        "",
        'f"',
        '6,"g',
        header="n,text",
    )
    land(tmp_path, "s/2017_01/chain.csv", '",x"', header='x,"')
    land(tmp_path, "s/2017_01/long.csv", *"abc", '"', header='7,"')
    parsed_df = read_records(spark, tmp_path, 2, max_lines=4)
    assert [
        row[2:] for row in rows(parsed_df, "path", "line_no", "fields", "reason")
    ] == [
        (["n", "text"], None),
        (["1", "a"], "stray_quote"),
        (["2", "b"], None),
        (["3", 'c"'], None),
        (["4,d"], "field_count"),
        (["5", "e\r\n\r\nf"], None),
        (["6", "g"], "stray_quote"),
        (["x", ""], "stray_quote"),
        ([",x"], "field_count"),
        (["7", ""], "stray_quote"),
        *(([text], "field_count") for text in (*"abc", "")),
    ]


def test_ambiguous_quote_closes_open_record_before_starting_new_one(spark, tmp_path):
    write_landing_file(tmp_path, "s/2017_01/a.csv", b'"\n' * 14)
    parsed_df = read_records(spark, tmp_path, 1, max_lines=3)
    assert rows(parsed_df, "line_no", "fields") == [
        (n, ["\n"]) for n in range(1, 14, 2)
    ]


def test_dimension_import_quarantines_only_malformed_line(spark, tmp_path, warehouse):
    lines = [f"{n},C{n},1.5" if n != 10 else '10,"C10,1.5' for n in range(1, 101)]
    land(tmp_path, "landing/adqs/2017_01/adqs_1.csv", *lines, header=ADQ_HEADER)
    dimension_files_import(spark, str(tmp_path), warehouse.root)
    assert rows(load(spark, warehouse.root, "adqs"), "row_id") == [
        n for n in range(1, 101) if n != 10
    ]
    assert rows(
        quarantine_table(IMPORTERS["adqs"], warehouse).read(), "line_no", "line"
    ) == [(11, '10,"C10,1.5')]


def test_headerless_files_keep_all_rows_with_unique_ids_across_runs(
    spark, tmp_path, warehouse
):
    def run_import(**headers):
        fields = {"practices": "code,,name", "ccgs": "code,name"}
        dimension_files_import(
            spark,
            str(tmp_path),
            warehouse.root,
            fields=fields,
            headers={"ccgs": "none", **headers},
        )
        return rows(load(spark, warehouse.root, "org_records"), "row_id", "code")

    land(
        tmp_path, "landing/ccg_details/2017_01/eccg.csv", "00U,Vale", header="10Q,Hills"
    )
    land(
        tmp_path,
        "landing/practice_details/2017_01/epraccur.csv",
        "A2,x,Elm",
        header="A1,x,Oak",
    )
    write_landing_file(
        tmp_path, "landing/practice_details/2017_01/more_epraccur.csv", b""
    )
    assert (
        run_import() == [(1, "10Q"), (2, "00U")]
        and log_table(warehouse).read().count() == 1
    )
    assert rows(warehouse.read_report("refused_files"), "problem") == [
        "bad_header",
        "folder_refused",
    ]
    assert run_import(practices="none") == [
        (1, "10Q"),
        (2, "00U"),
        (3, "A1"),
        (4, "A2"),
    ]
    assert (
        warehouse.read_report("refused_files").isEmpty()
        and log_table(warehouse).read().count() == 3
    )


@pytest.mark.parametrize("order", ["name", "code,code", "code,colour"])
def test_layout_rejects_missing_duplicate_or_unknown_columns(order):
    with pytest.raises(ValueError, match="org_records"):
        override_layouts(LAYOUTS, {"practices": order}, None)["practices"].order()
