"""Tests for ingesting CSV directory trees on disk, including interrupted and resumed runs."""

import math
from datetime import date
from pathlib import Path

import pytest

from rxspark.plans.dimensions.practices import practice_table
from rxspark.plans.ingest import archive, deliveries, extracts, ledger, monthly, samples
from rxspark.plans.ingest.deliveries import ImportHooks
from rxspark.plans.ingest.prescribing import (
    ImportOutcome,
    import_prescribing,
    prescribing_import,
    prescribing_table,
)
from rxspark.sources.landing import read_lines
from rxspark.sources.tables import load
from rxspark.sql import load_sql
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
    write_tables,
)

JANUARY = date(2017, 1, 1)
FEBRUARY = date(2017, 2, 1)


def get_logged_files(warehouse):
    return [
        file
        for _, file in rows(
            ledger.log_table(warehouse).read(), "log_id", "imported_file"
        )
    ]


def test_months_load_in_order_until_first_invalid_folder(spark, tmp_path, warehouse):
    fact_table = prescribing_table(warehouse)
    import_log = ledger.log_table(warehouse)
    fact_table.create(
        table(
            spark,
            "prescribing",
            {"practice": "KEPT"},
            {"practice": "PARTIAL", "month": FEBRUARY},
        )
    )
    old_paths = [
        f"/old/root/2017_01/{FORMATTED_FILENAME}",
        f"/data/prescribing/2017_02/{DETAILED_FILENAME}",
    ]
    import_log.create(
        table(
            spark,
            "import_log",
            *(
                {"imported_file": file, "imported_at": time_after(4e9)}
                for file in old_paths
            ),
        )
    )
    january_files = list_data_files(f"{fact_table.path}/month={JANUARY}")
    land(
        tmp_path,
        f"prescribing/2017_01/corrected_{DETAILED_FILENAME}",
        make_extract_line("201701", "IGNORED"),
    )
    land(
        tmp_path,
        f"prescribing/2017_02/a_{DETAILED_FILENAME}",
        make_extract_line("201702", " A "),
        "",
        make_extract_line("201702", "A"),
    )
    land(
        tmp_path,
        f"prescribing/2016_05/{DETAILED_FILENAME}",
        make_extract_line("201605", "LATE"),
    )
    land(
        tmp_path,
        f"prescribing/2017_03/{DETAILED_FILENAME}",
        make_extract_line("201703"),
        make_extract_line("201704"),
        "short",
    )
    land(
        tmp_path,
        f"prescribing/2017_04/{DETAILED_FILENAME}",
        make_extract_line("201704"),
    )

    assert import_prescribing(str(tmp_path), warehouse) == ImportOutcome(
        (date(2016, 5, 1), FEBRUARY), "2017_03"
    )
    # IDs are derived from line numbers, so the empty line leaves ID 4 unused.
    assert rows(fact_table.read(), "id", "practice") == [
        (1, "KEPT"),
        (2, "LATE"),
        (3, "A"),
        (5, "A"),
    ]
    assert list_data_files(f"{fact_table.path}/month={JANUARY}") == january_files
    prefixes = ("/data/prescribing/2016_05/", "/data/prescribing/2017_02/a_")
    new_paths = [
        prefix + name
        for prefix in prefixes
        for name in (DETAILED_FILENAME, FORMATTED_FILENAME)
    ]
    assert get_logged_files(warehouse) == old_paths + new_paths
    assert ledger.get_last_loaded_month(import_log.read()) == FEBRUARY
    assert rows(warehouse.read_report("refused_lines"), "line_no", "reason") == [
        (3, "wrong_period"),
        (4, "invalid"),
    ]


def test_retry_after_failure_before_log_append_creates_no_duplicates(
    spark, tmp_path, warehouse
):
    land(
        tmp_path,
        f"prescribing/2017_01/{DETAILED_FILENAME}",
        make_extract_line("201701", "A"),
        make_extract_line("201701", "B"),
    )
    with stopped_at("rxspark.plans.ingest.prescribing.append_to_log"):
        import_prescribing(str(tmp_path), warehouse)
    rows_after_failure = rows(prescribing_table(warehouse).read())
    assert len(rows_after_failure) == 2 and get_logged_files(warehouse) == []
    assert import_prescribing(str(tmp_path), warehouse).loaded == (JANUARY,)
    assert import_prescribing(str(tmp_path), warehouse).loaded == ()
    assert (
        rows(prescribing_table(warehouse).read()) == rows_after_failure
        and len(get_logged_files(warehouse)) == 2
    )


def test_data_dir_can_also_be_warehouse_root(spark, tmp_path):
    root_dir = str(tmp_path)
    for period in ("201701", "201702"):
        path = f"prescribing/{period[:4]}_{period[4:]}/{DETAILED_FILENAME}"
        land(tmp_path / "landing", path, make_extract_line(period))
        assert rows(ledger.pending_files(spark, root_dir), "path") == [f"/data/{path}"]
        prescribing_import(spark, root_dir, root_dir)
    assert rows(load(spark, root_dir, "prescribing"), "id", "month") == [
        (1, JANUARY),
        (2, FEBRUARY),
    ]


def test_import_rejects_unpartitioned_target_table(spark, tmp_path):
    table(spark, "prescribing", {}).write.parquet(str(tmp_path / "prescribing.parquet"))
    land(
        tmp_path,
        f"landing/prescribing/2017_01/{DETAILED_FILENAME}",
        make_extract_line("201701"),
    )
    with pytest.raises(ValueError, match="not partitioned by month"):
        prescribing_import(spark, str(tmp_path), str(tmp_path))
    assert load(spark, str(tmp_path), "import_log").isEmpty()


def test_invalid_import_log_blocks_prescribing_import(spark, tmp_path, warehouse):
    land(
        tmp_path,
        f"prescribing/2017_01/{DETAILED_FILENAME}",
        make_extract_line("201701"),
    )
    ledger.log_table(warehouse).create(
        table(spark, "import_log", {"imported_file": ""})
    )
    assert import_prescribing(str(tmp_path), warehouse) == ImportOutcome(
        faulty_log=True
    )
    assert not prescribing_table(warehouse).exists()


def test_importers_run_in_layer_order_with_hooks_and_resume_after_failure(
    spark, tmp_path, warehouse
):
    data_dir = write_tables(
        tmp_path / "in",
        list_sizes=[{"practice": "A"}],
        adqs=[{"folder": "2016_01"}, {"folder": "2017_01"}],
        bnf_codes=[{}],
        postcodes=[{}],
        import_log=[
            {"source_id": "adqs", "imported_file": "/old/2017_01/adqs_x.csv"},
            {"source_id": "nhs_postcode_file"},
        ],
    )
    with stopped_at("rxspark.plans.ingest.deliveries.append_to_log"):
        deliveries.run_importers(spark, data_dir, warehouse.root, steps={})
    hook_calls = []

    def make_hook(label):
        return lambda: hook_calls.append((label, len(get_logged_files(warehouse))))

    sources = ("patient_list_size", "nhs_postcode_file", "adqs", "bnf_codes")
    hooks = {
        source: ImportHooks(
            [make_hook(f"before {source}")], [make_hook(f"after {source}")]
        )
        for source in sources
    }
    assert rows(
        deliveries.run_importers(spark, data_dir, warehouse.root, hooks),
        "source_id",
        "folder",
        "status",
    ) == [
        ("adqs", "2016_01", "imported"),
        ("adqs", "2017_01", "skipped"),
        ("bnf_codes", "2017_01", "imported"),
        ("nhs_postcode_file", "2017_01", "log_error"),
        ("patient_list_size", "2017_01", "imported"),
    ]
    assert hook_calls == [
        (f"{phase} {source}", log_count + (phase == "after"))
        for log_count, source in enumerate(
            ("bnf_codes", "adqs", "patient_list_size"), start=2
        )
        for phase in ("before", "after")
    ]
    assert rows(warehouse.read_report("faulty_logs"), "source_id") == [
        "nhs_postcode_file"
    ]
    rerun_df = deliveries.run_importers(spark, data_dir, warehouse.root, steps={})
    assert rows(rerun_df.filter("status = 'imported'"), "source_id") == [
        "patient_list_size"
    ]
    raw_counts = {
        folder.name: spark.read.parquet(str(folder)).count()
        for folder in Path(warehouse.path("raw")).iterdir()
    }
    assert raw_counts == {"bnf_codes": 1, "adqs": 1, "list_sizes": 1}


def test_monthly_update_resumes_after_failure(spark, warehouse):
    data_dir = get_test_data_dir("sf0.001")
    with stopped_at("rxspark.plans.ingest.prescribing.append_to_log"):
        monthly.monthly_update(spark, data_dir, warehouse.root, dimensions=True)
    published_df = monthly.monthly_update(spark, data_dir, warehouse.root)
    assert_same_rows(published_df, run_sql(load_sql("monthly_update"), data_dir))
    output_dirs = {folder.name for folder in Path(warehouse.root).iterdir()}
    assert output_dirs >= {
        "upload_list",
        "raw",
        "summaries",
        "measure_values",
        "expectations",
        "drug_codes",
        "ccgs",
    }
    assert not practice_table(warehouse).read().filter("lon IS NOT NULL").isEmpty()


def test_mark_imported_without_existing_log_leaves_only_list_sizes_pending(
    spark, tmp_path, warehouse
):
    paths = [
        "/data/adqs/2017_01/adqs_1.csv",
        "/data/patient_list_size/2017_01/patient_list_size_new.csv",
    ]
    stored_files_df = table(spark, "stored_files", *({"path": path} for path in paths))
    stored_files_df.write.parquet(str(tmp_path / "stored_files.parquet"))
    log_df = ledger.mark_imported(spark, str(tmp_path), warehouse.root, run_time=None)
    assert rows(log_df, "old_log_id", "imported_file") == [
        (None, path) for path in paths
    ]
    assert (
        rows(
            ledger.find_pending_files(
                stored_files_df, ledger.log_table(warehouse).read()
            ),
            "path",
        )
        == paths[1:]
    )
    assert [folder.name for folder in Path(warehouse.root).iterdir()] == [
        "import_log.parquet"
    ]


def test_archive_sync_is_idempotent(spark, warehouse):
    assert not archive.archive_sync(
        spark, get_test_data_dir("sf0.001"), warehouse.root
    ).isEmpty()
    file_count = load(spark, warehouse.root, "stored_files").count()
    assert archive.archive_sync(spark, warehouse.root, warehouse.root).isEmpty()
    assert load(spark, warehouse.root, "stored_files").count() == file_count


def test_archive_sync_detects_files_landed_after_stored_listing(spark, tmp_path):
    for name in ("adqs_1.csv", "_adqs_2.csv"):
        land(tmp_path, f"landing/adqs/2017_01/{name}")
        assert rows(
            archive.archive_sync(spark, str(tmp_path), str(tmp_path)), "path"
        ) == [f"/data/adqs/2017_01/{name}"]


def test_delivery_load_includes_underscore_and_dot_prefixed_files(spark, tmp_path):
    for prefix in ("a_", "_b_", ".c_"):
        land(
            tmp_path,
            f"landing/prescribing/2017_01/{prefix}{DETAILED_FILENAME}",
            make_extract_line("201701", prefix),
        )
    for job in (extracts.csv_typed_load, prescribing_import):
        assert rows(job(spark, str(tmp_path)), "practice") == [".c_", "_b_", "a_"]


def test_archive_restore_does_not_fall_back_to_older_object(spark, tmp_path, warehouse):
    stored_files = [
        {"store": "archive", "path": "raw/adqs/2017_01/adqs_1.csv"},
        {
            "store": "archive",
            "path": "raw/adqs/2011_01/adqs_1.csv",
            "created_at": time_after(1),
        },
        {"path": "/data/adqs/2011_01/adqs_1.csv"},
        {"store": "archive", "path": "raw/ccg_details/eccg.csv"},
    ]
    archive.archive_restore(
        spark, write_tables(tmp_path / "in", stored_files=stored_files), warehouse.root
    )
    assert rows(spark.read.parquet(warehouse.path("download_list")), "local_path") == [
        "/data/ccg_details/eccg.csv"
    ]
    assert warehouse.read_report("importers_without_archive").count() == 11


def test_invalid_lines_are_quarantined_by_default_and_raise_in_strict_mode(
    spark, tmp_path, warehouse
):
    land(
        tmp_path,
        "prescribing/2017_01/a.csv",
        make_extract_line("201701", "FIRST"),
        make_extract_line("201701", items="x"),
    )
    loaded_df = extracts.load_extracts(
        read_lines(spark, str(tmp_path), "prescribing"), warehouse
    )
    assert rows(loaded_df, "practice") == ["FIRST"]
    quarantine_df = spark.read.parquet(warehouse.path("quarantine/extract_rows"))
    assert rows(quarantine_df, "path", "line_no") == [
        ("/data/prescribing/2017_01/a.csv", 3)
    ]

    land(tmp_path, "prescribing/2017_01/b.csv", make_extract_line("201701", "SECOND"))
    lines_df = read_lines(spark, str(tmp_path), "prescribing")
    with pytest.raises(extracts.InvalidLinesError):
        extracts.load_extracts(lines_df, warehouse, strict=True)
    assert rows(spark.read.parquet(warehouse.path("extract_rows")), "practice") == [
        "FIRST"
    ]
    loaded_df = extracts.load_extracts(
        lines_df.filter("path LIKE '%b.csv'"), warehouse, strict=True
    )
    assert rows(loaded_df, "practice") == ["SECOND"]


def test_conversion_rejects_entire_file_with_invalid_line(spark, tmp_path, warehouse):
    land(
        tmp_path,
        f"landing/prescribing/2017_01/{DETAILED_FILENAME}",
        make_extract_line("201701", '" 0,""7 "', items="007"),
    )
    land(
        tmp_path,
        f"landing/prescribing/2017_02/{DETAILED_FILENAME}",
        make_extract_line("201702"),
        "short",
    )
    extracts.extract_convert(spark, str(tmp_path), warehouse.root)
    (file,) = Path(warehouse.path("formatted_extracts")).glob(
        f"*2017_01*{FORMATTED_FILENAME}/*.csv"
    )
    assert file.read_text().splitlines() == [
        "sha,pct,practice,bnf_code,bnf_name,items,net_cost,actual_cost,quantity,month",
        'Q1,10Q,"0,""7",0101010A0AAAAAA,Drug,7,1.00000,1.00000,10,2017-01-01',
    ]
    assert len(list_data_files(warehouse.path("formatted_extracts"))) == 1
    assert rows(warehouse.read_report("refused_extracts")) == [
        (f"/data/prescribing/2017_02/{DETAILED_FILENAME}", 1, 3)
    ]


def test_random_sample_is_uniform_reproducible_and_preserves_rows(spark):
    data_dir = get_test_data_dir("sf0.01")
    prescribing_df = load(spark, data_dir, "prescribing")
    sample_df = samples.random_id_sample(spark, data_dir, seed=1)
    sample_ids = rows(sample_df, "id")
    all_ids = rows(prescribing_df, "id")
    expected_size = len(all_ids) * (
        1 - (1 - 1 / (all_ids[-1] - all_ids[0] + 1)) ** 10_100
    )
    assert (
        len(set(sample_ids))
        == len(sample_ids)
        == pytest.approx(expected_size, abs=3 * math.sqrt(expected_size))
    )
    for quartile in range(4):
        quartile_ids = all_ids[
            quartile * len(all_ids) // 4 : (quartile + 1) * len(all_ids) // 4
        ]
        assert len(set(sample_ids) & set(quartile_ids)) == pytest.approx(
            len(sample_ids) / 4, abs=3 * math.sqrt(expected_size)
        )
    assert (
        sample_df.schema == prescribing_df.schema
        and sample_df.exceptAll(prescribing_df).isEmpty()
    )
    assert (
        rows(samples.sample_by_id(prescribing_df.repartition(5), seed=1), "id")
        == sample_ids
    )
    assert rows(samples.sample_by_id(prescribing_df, seed=2), "id") != sample_ids
    capped_ids = rows(samples.sample_by_id(prescribing_df, seed=1, size=100), "id")
    assert (
        len(capped_ids) == 100
        and capped_ids[-1] > all_ids[len(all_ids) // 2] > capped_ids[0]
    )
