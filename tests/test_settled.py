"""Tests for delivery waves (session windows of landed files) and the versioned tables that streams publish."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from rxspark.plans.ingest.prescribing import prescribing_import, prescribing_table
from rxspark.plans.spending.summaries import (
    LEVEL_PAIRS,
    hierarchy_totals,
    summaries_table,
)
from rxspark.sources import files
from rxspark.sources.literals import create_literal_df
from rxspark.sources.storage import Warehouse
from rxspark.sources.tables import load
from rxspark.sql import load_sql
from rxspark.streaming.settled import stream_settled_deliveries
from tests.support import (
    DETAILED_FILENAME,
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


def append_stored_files(spark, data_dir, arrival_times):
    records = (
        {"path": f"/data/{path}", "created_at": time_after(seconds)}
        for path, seconds in arrival_times.items()
    )
    table(spark, "stored_files", *records).coalesce(1).write.mode("append").parquet(
        f"{data_dir}/stored_files.parquet"
    )


def test_waves_are_independent_of_arrival_order(spark, tmp_path, warehouse):
    stored_files_df = load(spark, get_test_data_dir("sf0.01"), "stored_files")
    stored_files_df.repartition(4, F.hash("path")).write.parquet(
        str(tmp_path / "stored_files.parquet")
    )
    waves_df = stream_settled_deliveries(
        spark, str(tmp_path), warehouse.root, files_per_batch=1, keep_versions=2
    )
    assert_same_rows(
        waves_df, run_sql(load_sql("delivery_waves"), get_test_data_dir("sf0.01"))
    )
    assert len(list(Path(warehouse.path("live/waves")).glob("version=*"))) == 2


def test_wave_is_refreshed_when_settled_and_again_only_on_change(
    spark, tmp_path, warehouse
):
    def process_arrivals(arrival_times, fail=False):
        def refresh(pending_df):
            if fail:
                raise RuntimeError("stopped by the test")
            refreshed.extend(rows(pending_df, "folder", "files"))

        refreshed = []
        append_stored_files(spark, tmp_path, arrival_times)
        waves_df = stream_settled_deliveries(
            spark, str(tmp_path), warehouse.root, quiet_seconds=10, refresh=refresh
        )
        return refreshed, rows(
            waves_df.filter("folder = 'a'"), "reopened", "files", "settled"
        )

    assert process_arrivals(
        {"s/a/1": 0, "s/a/2": 10, "s/b/1": 20, "s/too/deep/1": 99}
    ) == ([], [(False, 2, False)])
    with pytest.raises(Exception, match="stopped by the test"):
        process_arrivals({"s/a/3": 20.000001}, fail=True)
    assert process_arrivals({"s/c/1": 40}) == (
        [("a", 2), ("a", 1), ("b", 1)],
        [(False, 2, True), (True, 1, True)],
    )
    assert process_arrivals({"s/a/late": 15}) == ([("a", 4)], [(False, 4, True)])


def test_summaries_match_batch_after_split_deliveries_and_restart(
    spark, tmp_path, warehouse
):
    def ingest_extract(period, practice, seconds):
        path = f"prescribing/{period[:4]}_{period[4:]}/{practice}_{DETAILED_FILENAME}"
        land(tmp_path / "landing", path, make_extract_line(period, practice))
        append_stored_files(spark, tmp_path, {path: seconds})
        stream_settled_deliveries(spark, str(tmp_path), warehouse.root, summaries=True)

    ingest_extract("201701", "A", 0)
    assert not summaries_table(warehouse).exists()
    with stopped_at("rxspark.streaming.settled.hierarchy_totals"):
        ingest_extract("201702", "B", 9000)
    append_stored_files(spark, tmp_path, {"adqs/2017_03/adqs_1.csv": 99_000})
    ingest_extract("201701", "C", 20_000)

    batch_warehouse = Warehouse(spark, str(tmp_path / "batch"))
    summaries = summaries_table(warehouse)
    prescribing_import(spark, str(tmp_path), batch_warehouse.root)
    assert_same_rows(
        summaries.read(),
        hierarchy_totals(prescribing_table(batch_warehouse).read()).toArrow(),
    )
    assert set(rows(summaries.read(), "code_level", "org_level")) == set(LEVEL_PAIRS)
    assert summaries.last_refreshed() == [date(2017, 1, 1), date(2017, 2, 1)]


@pytest.fixture
def publish(spark, warehouse):
    def make_writer(keep_versions=None):
        target = warehouse.versioned_table(
            "t", "value int, part int", ["part"], keep_versions
        )
        return target, lambda *records: target.replace_partitions(
            create_literal_df(spark, records, target.schema)
        )

    return make_writer


def test_readers_see_consistent_snapshot_without_directory_renames(
    spark, publish, monkeypatch
):
    monkeypatch.delattr(files, "rename")
    target, write = publish()
    write((1, 1), (1, 2), (1, 3))
    snapshot_df = target.read()
    write((2, 1), (2, 2))
    with stopped_at("rxspark.sources.files.write_note"):
        write((3, 1), (3, 3))
    # Simulate a pointer file truncated by an interrupted write.
    Path(target.path, "_pointer_1.json").write_text('[3, {"part=1": "vers')
    assert rows(target.read(), "value") == [1, 2, 2] and rows(snapshot_df, "value") == [
        1,
        1,
        1,
    ]
    target.replace_partitions(
        target.read().filter("part = 1").withColumn("value", lit(4)), values=[2]
    )
    assert rows(target.read()) == [(1, 3), (4, 1)]


def test_version_retention_bounds_storage_and_preserves_other_writers_files(publish):
    publish()[1]((0, 1), (0, 2))
    target, write = publish(keep_versions=3)
    existing_files = list_data_files(target.path)
    write((0, 1), (0, 3))
    for value in range(1, 51):
        write((value, 1))
    assert rows(target.read()) == [(0, 2), (0, 3), (50, 1)]
    assert len(
        list_data_files(target.path) - existing_files
    ) == 4 and existing_files < list_data_files(target.path)
    assert len(list(Path(target.path).iterdir())) == 5 + 2
    unreferenced = [
        (folder.parent.name.partition("-")[0], folder.name)
        for folder in map(Path, target.superseded())
    ]
    assert unreferenced == [("version=1", "part=1"), ("version=50", "part=1")]


def test_unversioned_table_is_not_overwritten(spark, warehouse, publish):
    target, write = publish()
    warehouse.table("t", target.schema, ["part"]).create(
        create_literal_df(spark, [(1, 1)], target.schema)
    )
    with pytest.raises(ValueError, match="without versions"):
        write((2, 2))
