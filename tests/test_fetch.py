"""Tests for page parsing and archive extraction. The contact details and pages built here are synthetic."""

import hashlib
import html
import io
import json
import re
import zipfile
from datetime import date

from rxspark.plans.fetch import archives, catalogue, contacts
from tests.support import (
    get_test_data_dir,
    time_after,
    rows,
    run_sql,
    table,
    write_tables,
    make_zip,
)

CONTENT_COLUMN_ID = "ctl00_ctl00_ctl00_PlaceHolderMain_contentColumn1"
MONTH_SECONDS = 31 * 86400


def make_contact_page(details, title="", **overrides):
    body = f"{title}<DIV ID={CONTENT_COLUMN_ID}><p>Intro<div><div><div><div>{details}</div></div></div></div></DIV>"
    return {"kind": "contact_page", "body": body, **overrides}


def search(query, body, **overrides):
    return {
        "kind": "search_page",
        "url": f"https://catalogue.example/search?q={query}",
        "body": body,
        **overrides,
    }


def result(title, href="/", classes="item HSCICProducts first"):
    news_item = "<li class=News><a href=/news>News - May 2012</a>"
    return f"<ol>{news_item}<LI class='{classes}'><h3><A href='{href}'>{title}</A></ol>"


def test_profiles_are_classified_by_html_structure(spark):
    cases = [
        (make_contact_page(""), "ok"),
        (make_contact_page("", status=None), "failed"),
        (make_contact_page("", status=404), "failed"),
        (
            {"body": "<div id='aliasbox'><H1>Profile<!-- x --> Hidden</H1></div>"},
            "hidden",
        ),
        (
            {
                "body": "<div id='aliasbox'><h1>Profile hidden</h1></div><h1>Profile Hidden</h1>"
            },
            "error",
        ),
        (
            {"body": f"<div id={CONTENT_COLUMN_ID}><div></div><div><div><div><div>"},
            "error",
        ),
        ({"body": f"<div id={CONTENT_COLUMN_ID}><div><div><span><div><div>"}, "error"),
        ({"body": f"<!-- {make_contact_page('')['body']} -->"}, "error"),
        ({"body": f"<![bogus[ <a <!x </ > &#{'9' * 5000}; <"}, "error"),
        ({"body": None}, "error"),
    ]
    downloads = table(
        spark, "downloads", *({"kind": "contact_page", **page} for page, _ in cases)
    )
    assert [row[2] for row in rows(contacts.classify(downloads))] == [
        status for _, status in cases
    ]


def test_contact_details_are_extracted_by_label(spark):
    full_page = make_contact_page(
        "<!-- <strong>Tel</strong> 0 --><p><STRONG>Telephone:</STRONG>&nbsp;01632<!-- --> 960000 <br>more"
        "<p><a>before</a><strong>Email</strong> <i>at</i><a href=x> a&amp;b@site.example </a>",
        title="<h1 id=org-title><b>New</b> Tŷ&#x27;s <i>x</i></h1>",
        url="https://site.example/?pid=1&id=42",
    )
    sparse_page = make_contact_page(
        "<p><strong>Email</strong> on request<p><a>not it</a><strong>Fax</strong><b>1</b> 2",
        url="/?id=4x",
    )
    assert rows(
        contacts.extract_contact_details(
            table(
                spark,
                "downloads",
                full_page,
                sparse_page,
                make_contact_page("", status=500),
            )
        )
    ) == [
        (1, "2017_05", 42, " Tŷ's ", "01632 960000", "", "", "a&b@site.example", ""),
        (2, "2017_05", None, None, "", "", "", "", ""),
    ]


def test_contact_export_overwrites_only_input_month_partitions(spark, tmp_path):
    for pages in (
        [
            make_contact_page(""),
            make_contact_page("", fetched_at=time_after(MONTH_SECONDS)),
        ],
        [make_contact_page("<strong>Tel</strong>1")],
    ):
        exported = contacts.export_contacts(
            contacts.extract_contact_details(table(spark, "downloads", *pages)),
            str(tmp_path),
        )
    assert rows(exported, "folder", "tel") == [("2017_05", "1"), ("2017_06", "")]
    (json_file,) = tmp_path.glob("folder=2017_06/*.json")
    assert json.loads(json_file.read_text())["tel"] == ""


def test_contact_export_matches_regex_reference(spark):
    pages = run_sql(
        "FROM downloads WHERE kind = 'contact_page' AND status = 200 ORDER BY 1",
        get_test_data_dir("sf0.01"),
    )

    def extract_labelled_value(body, label):
        skip_pattern = "(?s:(?!</p>).)*?<a[^>]*>" if label == "Email" else ""
        match = re.search(
            f"(?i:<strong)[^>]*>{label}[^<]*<[^>]*>{skip_pattern}([^<]*)",
            re.sub("<!--.*?-->", "", body),
        )
        return html.unescape(match[1]).strip() if match else ""

    expected = [
        (
            page["download_id"],
            *(
                extract_labelled_value(page["body"], label)
                for label in contacts.CONTACT_LABELS.values()
            ),
        )
        for page in pages.to_pylist()
        if 'class="panel"' in page["body"]
    ]
    exported = contacts.contact_details_export(spark, get_test_data_dir("sf0.01"))
    assert rows(exported, "download_id", *contacts.CONTACT_LABELS) == expected


def test_search_result_resolves_to_latest_product_page_download(spark):
    def make_product_page(file_path, **overrides):
        body = f"<a href=other.csv></a><a href='{file_path}?a=1&amp;b=2'></a><a href=gp-reg-pat-prac-quin-age.txt></a>"
        return {
            "kind": "product_page",
            "url": "/search?productid=7",
            "body": body,
            **overrides,
        }

    downloads = table(
        spark,
        "downloads",
        search(
            "patients",
            result(
                "Counts - <b>JAN</b> 2017", "/s?q=x&amp;productid=7", "HSCICProducts"
            ),
        ),
        search("patients", result("Counts - Revised - May 2016", "/s?productid=70")),
        search("patients", None),
        search("patients", result("Counts - May 2016"), status=503),
        search("extracts", result("Extract - May 2016")),
        make_product_page("new/gp-reg-pat-prac-quin-age.csv", fetched_at=time_after(1)),
        make_product_page("old/gp-reg-pat-prac-quin-age.csv"),
        make_product_page(
            "failed/gp-reg-pat-prac-quin-age.csv", fetched_at=time_after(2), status=500
        ),
    )
    link = "https://catalogue.example/new/gp-reg-pat-prac-quin-age.csv?a=1&b=2"
    target_path = "/data/patient_list_size/2017_01/patient_list_size_new.csv"
    assert rows(catalogue.extract_list_size_links(downloads)) == [
        (1, "Counts - JAN 2017", date(2017, 1, 1), "7", link, target_path),
        (2, "Counts - Revised - May 2016", None, "70", None, None),
        (3, None, None, None, None, None),
    ]


def test_fetch_plan_covers_all_modes_and_flags_landed_months(spark):
    downloads = table(
        spark,
        "downloads",
        search("extracts", result("Extract - September 2010")),
        search("extracts", result("Extract - Jul 2010")),
        search("extracts", result("Extract, September 2010")),
        search(
            "extracts", result("Extract - September 2010", classes="item HSCICProducts")
        ),
    )
    landed_paths = [
        "/data/prescribing/2010_08/old/a_T201008PDPI BNFT.csv",
        "/data/prescribing/2010_09/T201008PDPI+BNFT.CSV",
    ]
    plan = catalogue.plan_months_to_fetch(
        downloads,
        table(spark, "stored_files", *({"path": path} for path in landed_paths)),
    )
    assert rows(plan, "download_id", "mode", "folder", "landed") == [
        (1, "all", "2010_08", True),
        (1, "all", "2010_09", False),
        (1, "latest", "2010_09", False),
        *((1, "sample", f"{year}_09", False) for year in (2009, 2010, 2011)),
        (2, "latest", "2010_07", False),
        *((2, "sample", f"{year}_07", False) for year in (2009, 2010, 2011)),
    ]


def test_only_changed_organisation_files_are_unpacked(spark, tmp_path, warehouse):
    payloads = [
        make_zip({"eccg.csv": b"A"}),
        b"not a zip",
        make_zip({"eccg.csv": b"A", "notes.txt": b"new"}),
        make_zip({"eccg.csv": b"B"}),
        make_zip({"ECCG.csv": b"A"}),
        make_zip({"eccg.csv": b"A"}),
    ]
    downloads = [
        {
            "kind": "org_zip",
            "url": "/a/eccg.zip",
            "payload": payload,
            "fetched_at": time_after(n * MONTH_SECONDS),
        }
        for n, payload in enumerate(payloads)
    ]
    data_dir = write_tables(
        tmp_path / "in", downloads=[*downloads, {**downloads[0], "status": 404}]
    )
    outcomes = rows(
        archives.org_snapshot_fetch(spark, data_dir, warehouse.root),
        "download_id",
        "outcome",
    )
    assert [
        outcome for _, outcome in outcomes
    ] == "changed corrupt unchanged changed missing changed failed".split()
    snapshots_df = spark.read.parquet(warehouse.path("org_snapshots"))
    assert rows(snapshots_df, "folder", "line") == [
        ("2017_05", "A"),
        ("2017_08", "B"),
        ("2017_10", "A"),
    ]
    assert rows(warehouse.read_report("unusable_org_downloads"), "download_id") == [
        2,
        5,
        7,
    ]


def test_monthly_archives_require_exactly_three_members(spark, tmp_path, warehouse):
    valid_members = {"a b.csv": b"1\r\n", "c+d.CSV": b"2", "e.csv.txt": b"3\n"}
    payloads = [
        make_zip(valid_members),
        make_zip(valid_members | {"f": b""}),
        make_zip({"a": b"", "b": b""}),
        None,
    ]
    downloads = [
        {"kind": "monthly_zip", "url": "/m/2016_01/x.zip", "payload": payload}
        for payload in payloads
    ]
    data_dir = write_tables(tmp_path / "in", downloads=downloads)
    for _ in range(2):
        lines = archives.monthly_archive_unpack(spark, data_dir, warehouse.root)
    file_names = ["a b.CSV", "c+d.CSV", "e.csv.txt"]
    assert rows(lines) == [
        (1, f"/data/prescribing/2016_01/{name}", 1, line)
        for name, line in zip(file_names, "123")
    ]
    rejected = rows(warehouse.read_report("refused_archives"), "download_id", "problem")
    assert rejected == [(2, "member_count"), (3, "member_count"), (4, "unreadable")]


def test_archive_extraction_matches_zipfile_reference(spark):
    data_dir = get_test_data_dir("sf0.01")
    expected_lines = []
    expected_digests = []
    last_content_by_url = {}
    for row in run_sql(
        "FROM downloads WHERE status = 200 ORDER BY fetched_at, download_id", data_dir
    ).to_pylist():
        if not zipfile.is_zipfile(io.BytesIO(row["payload"] or b"")):
            continue
        archive, (*_, folder, name) = zipfile.ZipFile(io.BytesIO(row["payload"])), row[
            "url"
        ].split("/")
        if (
            row["kind"] == "org_zip"
            and (member := name[:-4] + ".csv") in archive.namelist()
        ):
            content = archive.read(member)
            outcome = (
                "unchanged"
                if last_content_by_url.get(row["url"]) == content
                else "changed"
            )
            expected_digests.append(
                (
                    row["download_id"],
                    outcome,
                    len(content),
                    hashlib.sha256(content).hexdigest(),
                )
            )
            last_content_by_url[row["url"]] = content
        elif row["kind"] == "monthly_zip" and len(archive.namelist()) == 3:
            expected_lines += [
                (
                    row["download_id"],
                    f"/data/prescribing/{folder}/{member[:-4]}.CSV",
                    line_number,
                    line.decode(),
                )
                for member in archive.namelist()
                for line_number, line in enumerate(
                    archive.read(member).splitlines(), start=1
                )
            ]
    assert rows(archives.monthly_archive_unpack(spark, data_dir)) == sorted(
        expected_lines
    )
    valid_df = archives.org_snapshot_fetch(spark, data_dir).dropna()
    assert rows(valid_df, "download_id", "outcome", "size_bytes", "sha256") == sorted(
        expected_digests
    )
