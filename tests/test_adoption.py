"""Test importing dimension files and migrating a legacy JSON log into the warehouse."""

import json
from datetime import date
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql.functions import col

from rxspark.plans.dimensions.practices import practice_dimension
from rxspark.plans.ingest import ledger
from rxspark.plans.ingest.dimension_files import (
    LAYOUTS,
    FileLayout,
    dimension_files_import,
    quarantine_table,
)
from rxspark.plans.ingest.json_log import (
    MalformedLogError,
    json_log_adoption,
    read_json_log,
)
from rxspark.sources.importers import IMPORTERS
from rxspark.sources.tables import load
from tests.support import (
    ADQ_HEADER,
    FORMATTED_FILENAME,
    BASE_TIME,
    land,
    rows,
    stopped_at,
    table,
)


def make_list_size_line(row_id, practice, count):
    return f"{row_id},{practice},10Q,{count}" + "," * 17


def test_imports_dimension_files_and_quarantines_invalid_lines(
    spark, tmp_path, warehouse
):
    def run_import(**options):
        return rows(
            dimension_files_import(spark, str(tmp_path), warehouse.root, **options),
            "path",
        )

    def read_quarantine(importer_name):
        return rows(
            quarantine_table(IMPORTERS[importer_name], warehouse).read(),
            "line",
            "reason",
        )

    landing_dir = tmp_path / "landing"
    list_sizes_path = "patient_list_size/2016_03/patient_list_size_new.csv"
    write_adqs = partial(land, landing_dir, header=ADQ_HEADER)
    write_list_sizes = partial(
        land,
        landing_dir,
        list_sizes_path,
        header=",".join(LAYOUTS["list_sizes"].order()),
    )
    write_adqs(
        "adqs/2016_01/a_adqs_1.csv",
        '1," 01, ""x"" ",0.5',
        "",
        "2,02,",
        "3, ,1",
        "4,04,many",
        "5,05",
    )
    write_adqs("adqs/2016_01/_b_adqs_1.csv", "6,06,2")
    write_adqs("adqs/2016_01/old/adqs_1.csv", "7,too deep,2")
    write_adqs("adqs/2017_01/adqs_2.csv", "8,08,3")
    land(landing_dir, "nhs_postcode_file/2016_01/gridall.csv", "1,AA1,1.5,2.5")
    write_list_sizes(make_list_size_line(1, "", 5))
    table(spark, "import_log", {"source_id": "nhs_postcode_file"}).write.parquet(
        str(tmp_path / "import_log.parquet")
    )

    with stopped_at("rxspark.plans.ingest.manifest.append_to_log"):
        run_import(before=date(2017, 1, 1))
    first_run_paths = [
        "/data/adqs/2016_01/_b_adqs_1.csv",
        "/data/adqs/2016_01/a_adqs_1.csv",
        f"/data/{list_sizes_path}",
    ]
    assert run_import(before=date(2017, 1, 1)) == first_run_paths
    assert read_quarantine("adqs") == [
        ("3, ,1", "missing"),
        ("4,04,many", "bad_type"),
        ("5,05", "field_count"),
    ]
    assert len(read_quarantine("list_sizes")) == 1
    assert rows(warehouse.read_report("faulty_logs"), "source_id") == [
        "nhs_postcode_file"
    ]

    write_list_sizes(make_list_size_line(1, "A1", 5))
    second_run_paths = ["/data/adqs/2017_01/adqs_2.csv", f"/data/{list_sizes_path}"]
    assert run_import() == second_run_paths
    assert rows(
        load(spark, warehouse.root, "adqs"),
        "row_id",
        "folder",
        "bnf_code",
        "adq_per_quantity",
    ) == [
        (1, "2016_01", ' 01, "x" ', Decimal("0.5")),
        (2, "2016_01", "02", None),
        (6, "2016_01", "06", 2),
        (8, "2017_01", "08", 3),
    ]
    assert (
        rows(load(spark, warehouse.root, "list_sizes"), "male_0_4") == [5]
        and read_quarantine("list_sizes") == []
    )
    log_rows = rows(ledger.log_table(warehouse).read(), "log_id", "imported_file")
    assert log_rows == list(
        enumerate([None, *first_run_paths, *second_run_paths], start=1)
    )


def test_custom_file_layout_populates_practice_dimension(spark, tmp_path):
    root_dir = str(tmp_path)
    lines = "Old,x,A1,4", '"New\nWing",x,A1,4'
    land(
        tmp_path,
        "landing/practice_details/2017_01/epraccur.csv",
        *lines,
        header="Name,Region, CODE ,setting",
    )
    layouts = {
        "practices": FileLayout(
            "org_records", ["code"], ["name", None, "code", "setting"]
        )
    }
    dimension_files_import(spark, root_dir, root_dir, layouts=layouts)
    (practice,) = practice_dimension(spark, root_dir).collect()
    assert (practice.practice, practice.name.split(), practice.setting) == (
        "A1",
        ["New", "Wing"],
        4,
    )


def records(*filenames):
    return [
        {"imported_file": filename, "imported_at": "2017-05-01T13:00:00"}
        for filename in filenames
    ]


def test_json_log_migration_preserves_order_and_is_idempotent(
    spark, tmp_path, warehouse
):
    imported_files = [
        f"/d/2017_03/{FORMATTED_FILENAME}",
        f"/d/2017_02/{FORMATTED_FILENAME}",
        f"/d/2017_01/{FORMATTED_FILENAME}",
    ]
    (tmp_path / "_early.json").write_text(
        json.dumps({"prescribing": records(imported_files[0]), "adqs": []}, indent=2)
    )
    (tmp_path / "late").mkdir()
    (tmp_path / "late/_a.json").write_text(
        json.dumps({"prescribing": records(*imported_files[:2]), " Tŷ": records(None)})
    )
    (tmp_path / "late/b.json").write_text(
        json.dumps({"prescribing": records(imported_files[2]), " Tŷ": records("", "")})
    )
    (tmp_path / "late/c.json").write_text("\n")
    log_table = ledger.log_table(warehouse)
    log_table.create(
        table(spark, "import_log", {"source_id": "adqs", "imported_file": "own"})
    )

    for log_name in ("missing", "_early.json", "late", "_early.json"):
        migrated_df = json_log_adoption(
            spark, str(tmp_path / log_name), warehouse.root, "Europe/London"
        )
    assert rows(migrated_df.drop("imported_at")) == [
        (" Tŷ", 1, None, "late"),
        (" Tŷ", 2, "", "late"),
        (" Tŷ", 3, "", "late"),
        ("adqs", None, "own", None),
        ("prescribing", 1, imported_files[0], "_early.json"),
        ("prescribing", 2, imported_files[1], "late"),
        ("prescribing", 3, imported_files[2], "late"),
    ]
    assert migrated_df.filter(col("imported_at") != BASE_TIME).isEmpty()
    assert rows(log_table.read(), "log_id") == list(
        range(1, 8)
    ) and ledger.get_last_loaded_month(log_table.read()) == date(2017, 1, 1)
    assert rows(warehouse.read_report("faulty_logs"), "source_id") == [" Tŷ"]


# These malformed inputs are synthetic.
@pytest.mark.parametrize(
    "text",
    [
        *(
            '{"a": [',
            "[]",
            "null",
            "{} {}",
            "{}}",
            '{"a": 1}',
            '{"a": [{"imported_at": "2017-02-30T00:00:00"}]}',
        ),
        *(
            '{"a": []}, "b": []',
            '{"a": []}, "log": {}',
            '{"a": []}, "ends": true} and more',
        ),
    ],
)
def test_rejects_malformed_json_log(spark, tmp_path, warehouse, text):
    (tmp_path / "log.json").write_text(text)
    with pytest.raises(MalformedLogError):
        json_log_adoption(spark, str(tmp_path / "log.json"), warehouse.root)
    assert not ledger.log_table(warehouse).exists()


@pytest.mark.parametrize("text", ["", "{}"])
def test_empty_json_log_has_no_records(spark, tmp_path, text):
    (tmp_path / "log.json").write_text(text)
    assert read_json_log(spark, str(tmp_path / "log.json")).isEmpty()
