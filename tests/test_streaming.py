"""Test that streaming results match the batch jobs regardless of arrival order or interruptions."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rxspark.plans.dimensions.practices import DETAIL_COLUMNS, practice_table
from rxspark.plans.ingest.ledger import log_table
from rxspark.plans.ingest.prescribing import prescribing_table
from rxspark.plans.measures.definitions import load_measures
from rxspark.plans.spending.summaries import section_totals
from rxspark.sources.tables import load
from rxspark.sql import load_sql
from rxspark.streaming import ingest, lag, practices, totals
from rxspark.streaming.arrivals import stream_table
from tests.support import (
    DETAILED_FILENAME,
    FORMATTED_FILENAME,
    assert_same_rows,
    list_data_files,
    get_test_data_dir,
    make_extract_line,
    land,
    time_after,
    rows,
    run_sql,
    stopped_at,
    table,
)

MERGE_PATCH_TARGET = "rxspark.sources.storage.KeyedTable.merge"
ADD_PATCH_TARGET = "rxspark.sources.storage.AccruingTable.add"


@pytest.fixture
def replay(spark, tmp_path):
    """Stream a table in two hash-split batches. The second is written, interrupted before commit, and replayed."""

    def run(name, start_query, store=MERGE_PATCH_TARGET):
        source_df = load(spark, get_test_data_dir("sf0.001"), name)
        input_dir = str(tmp_path / f"{name}.parquet")
        in_first_batch = F.hash(source_df.columns[0]) > 0
        source_df.filter(in_first_batch).write.parquet(input_dir)
        start_query(stream_table(spark, name, str(tmp_path))).awaitTermination()
        source_df.filter(~in_first_batch).write.mode("append").parquet(input_dir)
        with stopped_at(store, after=True):
            start_query(stream_table(spark, name, str(tmp_path))).awaitTermination()
        start_query(stream_table(spark, name, str(tmp_path))).awaitTermination()
        return source_df

    return run


def test_spending_totals_count_replayed_batch_once(replay, warehouse):
    source_df = replay(
        "prescribing", lambda stream: totals.track_spending(stream, warehouse)
    )
    assert_same_rows(
        totals.live_spending_table(warehouse).read(),
        section_totals(source_df).toArrow(),
    )


def test_streamed_measures_match_batch_ratios(spark, replay, warehouse):
    data_dir = get_test_data_dir("sf0.001")
    measures = load_measures(load(spark, data_dir, "measure_defs"))
    replay(
        "prescribing", lambda stream: totals.track_measures(stream, measures, warehouse)
    )
    ratios_sql = f"""SELECT v.* FROM ({load_sql('measure_values')}) v JOIN measure_defs USING (measure_id)
                 WHERE scheme IS NULL"""
    assert_same_rows(
        totals.live_measures_table(warehouse).read(), run_sql(ratios_sql, data_dir)
    )


def test_streamed_practices_match_batch_table(replay, warehouse):
    replay(
        "org_records",
        lambda stream: practices.track_practices(stream, warehouse),
        store=ADD_PATCH_TARGET,
    )
    result_df = (
        practice_table(warehouse)
        .read()
        .select("practice", *DETAIL_COLUMNS, "source_id", "folder")
    )
    assert_same_rows(
        result_df, run_sql(load_sql("practice_dimension"), get_test_data_dir("sf0.001"))
    )


@pytest.mark.parametrize(
    "job, stored",
    [
        (totals.stream_spending_totals, "spending"),
        (totals.stream_measure_values, "measures"),
        (lag.stream_import_lag, "import_status"),
    ],
)
def test_single_month_batch_does_not_rewrite_other_partitions(
    spark, tmp_path, warehouse, job, stored
):
    for name, record in (
        ("measure_defs", {"measure_id": "m", "numerator_prefixes": ["01"]}),
        ("import_log", {}),
    ):
        table(spark, name, record).write.parquet(str(tmp_path / f"{name}.parquet"))

    def run_batch(*months):
        records = [
            {"month": date(2017, month, 1), "path": f"/data/s/2017_0{month}/{months}"}
            for month in months
        ]
        for name in ("prescribing", "stored_files"):
            table(spark, name, *records).write.mode("append").parquet(
                str(tmp_path / f"{name}.parquet")
            )
        job(spark, str(tmp_path), warehouse.root)
        return list_data_files(warehouse.path(f"live/{stored}"))

    assert {Path(file).parent.name for file in run_batch(1, 2, 3) ^ run_batch(2)} == {
        "period=201702"
    }


def test_small_batch_does_not_rewrite_practice_table(spark, tmp_path, warehouse):
    def run_batch(count, folder):
        records = (
            {"code": f"P{n}", "name": f"{hash((n, count))}", "folder": folder}
            for n in range(count)
        )
        table(spark, "org_records", *records).write.mode("append").parquet(
            str(tmp_path / "org_records.parquet")
        )
        current_df = practices.stream_practice_upsert(
            spark, str(tmp_path), warehouse.root
        )
        assert (
            current_df.count(),
            current_df.filter(current_df.folder == folder).count(),
        ) == (5000, count)
        return list_data_files(warehouse.path("practices"))

    initial_files = run_batch(5000, "2017_01")
    assert initial_files < run_batch(100, "2017_02")
    compacted_files = run_batch(4000, "2017_03")
    assert (
        len(compacted_files) == len(initial_files)
        and not compacted_files & initial_files
    )


def test_import_record_can_arrive_before_its_file(spark, tmp_path, warehouse):
    def run_batch(**records_by_table):
        for name, records in records_by_table.items():
            table(spark, name, *records).write.mode("append").parquet(
                str(tmp_path / f"{name}.parquet")
            )
        return rows(
            lag.stream_import_lag(spark, str(tmp_path), warehouse.root),
            "path",
            "imports",
            "wait_seconds",
        )

    early_imports = [{"imported_file": "b"}, {"imported_file": "archived"}, {}]
    assert run_batch(stored_files=[{"path": "a"}], import_log=early_imports) == [
        ("a", 0, None)
    ]
    file_records = [
        {"path": "b", "created_at": time_after(1.9)},
        {"path": "archived", "store": "archive"},
    ]
    import_records = [
        {"imported_file": name, "imported_at": time_after(60)} for name in "ab"
    ]
    assert run_batch(stored_files=file_records, import_log=import_records) == [
        ("a", 1, 60),
        ("b", 2, -1),
    ]


def test_month_split_across_batches_is_complete_after_restarts(
    spark, tmp_path, warehouse
):
    landing_dir = tmp_path / "landing"
    fact_table = prescribing_table(warehouse)
    import_log = log_table(warehouse)
    fact_table.create(
        table(
            spark,
            "prescribing",
            *({"practice": "OLD", "month": date(2017, m, 1)} for m in (1, 2, 3)),
        )
    )
    import_log.create(
        table(
            spark,
            "import_log",
            {"imported_file": f"/d/2017_01/{FORMATTED_FILENAME}"},
            {},
        )
    )
    land(
        landing_dir,
        f"prescribing/2017_01/{DETAILED_FILENAME}",
        make_extract_line("201701", "IGNORED"),
    )
    land(
        landing_dir,
        f"prescribing/2017_02/a_{DETAILED_FILENAME}",
        make_extract_line("201702", "A"),
        make_extract_line("201701", "STRAY"),
    )
    land(landing_dir, f"prescribing/2017_03/{DETAILED_FILENAME}", "short")
    ingest.ingest_extracts(str(landing_dir), warehouse).awaitTermination()
    january_files = list_data_files(
        Path(ingest.ccg_summary_table(warehouse).path, "month=2017-01-01")
    )

    land(
        landing_dir,
        f"prescribing/2017_02/_b_{DETAILED_FILENAME}",
        *[make_extract_line("201702", "B", pct="00U")] * 2,
    )
    first_batch_files = list_data_files(fact_table.path)
    for after, expected_count in ((False, 4), (True, 6)):
        with stopped_at("rxspark.streaming.ingest._log_once", after):
            ingest.ingest_extracts(str(landing_dir), warehouse).awaitTermination()
        assert import_log.read().count() == expected_count
    ingest.ingest_extracts(str(landing_dir), warehouse).awaitTermination()
    assert first_batch_files < list_data_files(fact_table.path)

    assert [
        practice for _, practice in rows(fact_table.read(), "month", "practice")
    ] == ["OLD", "A", "B", "B", "OLD"]
    assert (
        len(set(rows(fact_table.read(), "id"))) == 5 and import_log.read().count() == 6
    )
    summary_rows = rows(
        ingest.ccg_summary_table(warehouse).read(), "month", "pct", "row_count"
    )
    by_month_number = [(month.month, pct, count) for month, pct, count in summary_rows]
    assert by_month_number == [
        (1, "10Q", 1),
        (2, "00U", 2),
        (2, "10Q", 1),
        (3, "10Q", 1),
    ]
    assert (
        list_data_files(
            Path(ingest.ccg_summary_table(warehouse).path, "month=2017-01-01")
        )
        == january_files
    )
    quarantine_df = spark.read.parquet(warehouse.path("quarantine/streamed_lines"))
    assert rows(quarantine_df, "folder", "reason") == [
        ("2017_02", "wrong_period"),
        ("2017_03", "invalid"),
    ]


def test_parts_of_one_file_can_arrive_in_different_batches(spark, tmp_path, warehouse):
    for part, practice in enumerate("AB"):
        land(
            tmp_path,
            f"landing/prescribing/2017_01/{DETAILED_FILENAME}/part-{part}",
            make_extract_line("201701", practice),
        )
    summary_df = ingest.stream_monthly_ingest(
        spark, str(tmp_path), warehouse.root, files_per_batch=1
    )
    assert rows(summary_df, "row_count") == [2]
    assert rows(prescribing_table(warehouse).read(), "id") == [1, 2]
