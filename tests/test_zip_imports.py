"""Test ingestion of zip archives into tables. All defects in these archives are synthetic."""

import csv
import io
import random
import tracemalloc
import zipfile
from contextlib import suppress
from datetime import date

import pyarrow.parquet as pq

from rxspark.plans.ingest import monthly_zips
from rxspark.plans.ingest.dimension_files import quarantine_table
from rxspark.plans.ingest.ledger import log_table
from rxspark.plans.ingest.org_zips import org_zip_import
from rxspark.plans.ingest.prescribing import prescribing_table
from rxspark.sources import zips
from rxspark.sources.importers import IMPORTERS
from rxspark.sources.tables import load
from tests.support import (
    list_data_files,
    get_test_data_dir,
    make_extract_line,
    write_landing_file,
    time_after,
    monthly_zip,
    rows,
    stopped_at,
    write_tables,
    make_zip,
)


def test_monthly_zip_import_appends_valid_archives_and_rejects_invalid(
    spark, tmp_path, warehouse
):
    def run_import():
        result_df = monthly_zips.monthly_zip_import(
            spark, str(tmp_path), warehouse.root
        )
        return rows(result_df, "month", "practice_name", "chemical_name", "row_count")

    landing_dir = tmp_path / "landing/prescribing"
    line = make_extract_line("201701")
    chemical_line = '0101010A0,"Salt, plain ",\n'
    malformed_members = {
        "addresses": '201701,A1,Oak,P1\n201701,"A2,Elm,P2',
        "chemicals": f"{chemical_line}lonely\n",
    }
    write_landing_file(
        landing_dir,
        "2017_01/9.zip",
        monthly_zip(
            line, line, "short", make_extract_line("201612"), **malformed_members
        ),
    )
    write_landing_file(landing_dir, "2017_01/cut.zip", monthly_zip(line)[:-30])
    write_landing_file(
        landing_dir,
        "2017_01/flipped.zip",
        monthly_zip(line, chemicals=chemical_line).replace(b"Salt", b"Silt"),
    )
    write_landing_file(landing_dir, "2017_01/four.zip", monthly_zip(line, README=""))
    write_landing_file(
        landing_dir,
        "2017_01/twice.zip",
        make_zip({"PDPI_ADDR": b"", "CHEM": b"", "other": b""}),
    )
    write_landing_file(
        landing_dir, "2017_02/_1.ZIP", monthly_zip(make_extract_line("201702"))
    )
    with stopped_at("rxspark.plans.ingest.monthly_zips.append_to_log"):
        run_import()
    february_row = (date(2017, 2, 1), None, None, 1)
    assert run_import() == [(date(2017, 1, 1), "Oak", "Salt, plain", 2), february_row]
    assert (
        rows(warehouse.read_report("refused_zips"), "problem")
        == ["unreadable"] * 2 + ["wrong_members"] * 2
    )
    assert rows(
        monthly_zips.zip_quarantine_table(warehouse).read(),
        "member",
        "line_no",
        "reason",
    ) == [
        ("ADDR.CSV", 2, "field_count"),
        ("CHEM.CSV", 3, "field_count"),
        ("PDPI.csv", 4, "invalid"),
        ("PDPI.csv", 5, "wrong_period"),
    ]

    february_files_before = list_data_files(
        warehouse.path("prescribing.parquet/month=2017-02-01")
    )
    write_landing_file(
        landing_dir,
        "2017_01/10.zip",
        monthly_zip(line, addresses="201701,A1,Ash,P1\n201701,A1, ,P1"),
    )
    assert run_import() == [(date(2017, 1, 1), "Ash", "Salt, plain", 3), february_row]
    assert (
        monthly_zips.import_monthly_zips(
            str(tmp_path / "landing"), warehouse, log_table(warehouse)
        )
        == []
    )
    assert (
        list_data_files(warehouse.path("prescribing.parquet/month=2017-02-01"))
        == february_files_before
    )
    assert len(set(rows(prescribing_table(warehouse).read(), "id"))) == 4
    assert (
        load(spark, warehouse.root, "org_records").count()
        == log_table(warehouse).read().count()
        == 3
    )


def test_archive_is_streamed_with_bounded_memory(tmp_path):
    content = random.Random(0).randbytes(16 << 20).hex("\n", 500).encode()
    write_landing_file(tmp_path, "big.zip", make_zip({"PDPI": content}))
    tracemalloc.start()
    try:
        member_names = zips._names(
            zips._open_archive(str(tmp_path), "big.zip"), verify=True
        )
        blocks = zips._iter_line_blocks(
            zips._open_archive(str(tmp_path), "big.zip"), member_names, 1 << 18
        )
        assert sum(len(text) + 1 for *_, text in blocks) == len(content) + 1
        assert tracemalloc.get_traced_memory()[1] < len(content) / 5
    finally:
        tracemalloc.stop()


def test_org_zip_import_lands_and_upserts_changed_snapshots_once(
    spark, tmp_path, warehouse
):
    def make_download(name, text, offset_seconds):
        url = f"https://x.example/{name}.zip"
        payload = make_zip({f"{name}.csv": text.encode()})
        return {
            "kind": "org_zip",
            "url": url,
            "payload": payload,
            "fetched_at": time_after(offset_seconds),
        }

    def run_import():
        result_df = org_zip_import(
            spark, write_tables(tmp_path / "in", downloads=downloads), warehouse.root
        )
        return rows(result_df, "code", "name", "lon", "download_id", "snapshots")

    downloads = [
        make_download("eccg", '10Q, Hills ,x\r\n00U,"Vale,x\r\n00Z,Dale,x"\r\n', 0),
        make_download("eccg", '10Q, Hills ,x\r\n00U,"Vale,x\r\n00Z,Dale,x"\r\n', 1),
        make_download("gridall", "q1 1a,1,2\nQ11A,-.5,\nQ2,NaN,1\n ,1,1", 2),
        make_download("other", "1,2,3", 3),
        {"kind": "org_zip", "status": 503},
    ]
    with stopped_at("rxspark.plans.ingest.manifest.append_to_log"):
        run_import()
    unchanged_rows = ("00Z", "Dale", None, 1, 1), ("Q11A", None, -0.5, 3, 1)
    assert run_import() == [
        unchanged_rows[0],
        ("10Q", "Hills", None, 1, 1),
        unchanged_rows[1],
    ]
    assert rows(
        quarantine_table(IMPORTERS["postcodes"], warehouse).read(), "reason"
    ) == ["bad_type", "missing"]
    assert rows(warehouse.read_report("unusable_org_downloads"), "download_id") == [5]

    downloads.append(make_download("eccg", "10Q,Old,x\n10Q,,x", 4))
    assert run_import() == [
        unchanged_rows[0],
        ("10Q", None, None, 6, 2),
        unchanged_rows[1],
    ]
    files_before_rerun = list_data_files(warehouse.path("current"))
    run_import()
    assert list_data_files(warehouse.path("current")) == files_before_rerun
    landing_paths = sorted(
        f"/data/{file.relative_to(warehouse.path('landing'))}"
        for file in tmp_path.rglob("*.csv")
    )
    assert (
        len(landing_paths) == 3
        and rows(log_table(warehouse).read(), "imported_file") == landing_paths
    )


def test_org_zip_import_matches_python_reference_implementation(spark):
    layouts = {
        "epraccur": ("practice_details", "code name address postcode ccg"),
        "eccg": ("ccg_details", "code name address"),
        "gridall": ("nhs_postcode_file", "postcode lon lat"),
    }
    filters = [("kind", "=", "org_zip"), ("status", "=", 200)]
    downloads = pq.read_table(
        f"{get_test_data_dir('sf0.01')}/downloads.parquet", filters=filters
    )
    last_text_by_url = {}
    expected_by_key = {}
    download_ids_by_key = {}
    for download in downloads.sort_by(
        [("fetched_at", "ascending"), ("download_id", "ascending")]
    ).to_pylist():
        name = download["url"].rpartition("/")[2].removesuffix(".zip")
        with suppress(zipfile.BadZipFile, KeyError):
            text = (
                zipfile.ZipFile(io.BytesIO(download["payload"] or b""))
                .read(f"{name}.csv")
                .decode()
            )
            lines = (
                text.splitlines()
                if text != last_text_by_url.get(download["url"])
                else []
            )
            (source_id, columns), last_text_by_url[download["url"]] = (
                layouts[name],
                text,
            )
            for fields in (
                fields
                for fields in csv.reader(lines)
                if len(fields) == len(columns.split())
            ):
                row = {
                    column: field.strip(" ") or None
                    for column, field in zip(columns.split(), fields)
                }
                row |= {
                    axis: float(row[axis]) for axis in ("lon", "lat") if row.get(axis)
                }
                if code := row.get("code", fields[0].upper().replace(" ", "")):
                    download_ids_by_key.setdefault((source_id, code), set()).add(
                        download["download_id"]
                    )
                    row |= {
                        "source_id": source_id,
                        "code": code,
                        "snapshots": len(download_ids_by_key[source_id, code]),
                    }
                    expected_by_key[source_id, code] = (
                        download | row | {"folder": f"{download['fetched_at']:%Y_%m}"}
                    )
    result_df = org_zip_import(spark, get_test_data_dir("sf0.01"))
    assert expected_by_key and rows(result_df) == [
        tuple(map(expected_by_key[key].get, result_df.columns))
        for key in sorted(expected_by_key)
    ]
