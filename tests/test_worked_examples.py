"""Test jobs on small inputs against hand-calculated expected results."""

from datetime import date
from decimal import Decimal

import pytest

from rxspark.cli import discover_jobs
from tests.support import (
    DETAILED_FILENAME,
    FORMATTED_FILENAME,
    EXTRACT_HEADER,
    make_extract_line,
    land,
    time_after,
    rows,
    write_tables,
)

JANUARY = date(2017, 1, 1)
FEBRUARY = date(2017, 2, 1)
GENERIC = "0101010A0AAAAAA"
BRAND = "0101010A0BBAAAA"
ADDRESS_SOURCE = {"source_id": "prescribing_metadata"}
ARCHIVE_STORE = {"store": "archive"}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes the given rows as input tables and runs the named job."""
    return lambda job_name, **tables: discover_jobs()[job_name](
        spark, write_tables(tmp_path, **tables)
    )


def make_spending_row(practice, cost, **overrides):
    return {"practice": practice, "actual_cost": cost, **overrides}


def test_generic_spending(run):
    items_by_code = {GENERIC: 3, BRAND: 4, GENERIC.lower(): 2, f"{GENERIC} ": 3}
    prescribing = [
        {"bnf_code": code, "items": items} for code, items in items_by_code.items()
    ]
    result_df = run(
        "generic_spending",
        prescribing=[
            *prescribing,
            make_spending_row("B", "-2", bnf_code=BRAND, items=0),
        ],
    )
    assert rows(result_df) == [
        ("A1", JANUARY, 12, 4, 3, 1, 25),
        ("B", JANUARY, 0, -2, 0, 0, None),
    ]


def test_spending_by_current_ccg(run):
    org_records = [
        {"code": "A", "ccg": " 00U "},
        {"code": "A", "ccg": "10Q", "folder": "2016_01"},
        {"code": "B", "ccg": " "},
        {**ADDRESS_SOURCE, "code": "C", "ccg": "10Q"},
    ]
    prescribing = [
        make_spending_row("A", "1"),
        make_spending_row("A", "2", pct="00U"),
        make_spending_row("B", "4"),
        make_spending_row("C", "8"),
    ]
    result_df = run(
        "spending_by_current_ccg", org_records=org_records, prescribing=prescribing
    )
    assert rows(result_df) == [
        ("00U", JANUARY, 1, 2, 3, 1),
        ("unassigned", JANUARY, 2, 2, 12, 12),
    ]


def test_spending_by_historic_postcode(run):
    postcode_by_folder = {"2016_11": "aa1 1aa", "2017_01": "BB2", "2017_02": None}
    cost_by_month = {
        date(2016, 10, 1): "1",
        date(2016, 12, 1): "2",
        JANUARY: "4",
        FEBRUARY: "8",
    }
    result_df = run(
        "spending_by_historic_postcode",
        org_records=[
            {**ADDRESS_SOURCE, "code": "A", "folder": folder, "postcode": postcode}
            for folder, postcode in postcode_by_folder.items()
        ],
        prescribing=[
            make_spending_row("A", cost, month=month)
            for month, cost in cost_by_month.items()
        ],
        postcodes=[
            {"postcode": "AA1 1AA", "lon": 1.0, "lat": 2.0},
            {"postcode": "AA11AA", "lon": 9.0},
        ],
    )
    assert rows(result_df, "year", "postcode_key", "actual_cost", "lon") == [
        (2016, "", 1, None),
        (2016, "AA11AA", 2, 1.0),
        (2017, "", 8, None),
        (2017, "BB2", 4, None),
    ]


def test_spending_matrix(run):
    prescribing = [
        make_spending_row("C85020", "0.004", pct="X", bnf_code="0702"),
        make_spending_row("C85020", "0.001", pct="X", bnf_code="0304"),
        make_spending_row("C85020", "9", month=date(2012, 2, 1)),
    ]
    assert rows(
        run("spending_matrix", prescribing=prescribing),
        "org_scope",
        "org",
        "code_scope",
        "actual_cost",
    ) == [
        (*org, *scope_cost)
        for org in (("all", "all"), ("practices", "C85020"))
        for scope_cost in (("all", "0.01"), ("section", "0.00"), ("sections", "0.01"))
    ]


def test_summary_tables(run):
    result_df = run(
        "summary_tables",
        prescribing=[
            {},
            make_spending_row("A1", "2", bnf_code=BRAND),
            make_spending_row("B", "-4", bnf_code="019"),
        ],
    )
    assert (
        rows(
            result_df.groupBy("code_level", "org_level").sum("actual_cost"),
            "sum(actual_cost)",
        )
        == [-1] * 14
    )
    assert rows(
        result_df.filter("org_level = 'ccg'"),
        "code_level",
        "code",
        "row_count",
        "actual_cost",
    ) == [
        ("all", "", 3, -1),
        ("chapter", "01", 3, -1),
        ("chemical", "0101010A0", 2, 3),
        ("chemical", "019", 1, -4),
        ("presentation", GENERIC, 1, 1),
        ("presentation", BRAND, 1, 2),
        ("presentation", "019", 1, -4),
        ("section", "0101", 2, 3),
        ("section", "019", 1, -4),
    ]
    costs_by_org = rows(
        result_df.filter("code_level = 'all'"), "org_level", "org", "actual_cost"
    )
    assert costs_by_org == [
        ("all", "", -1),
        ("ccg", "10Q", -1),
        ("practice", "A1", 3),
        ("practice", "B", -4),
    ]


def test_top_chemicals_by_ccg(run):
    prescribing = [{"bnf_code": code} for code in "JIHGFEDCBA"] + [
        make_spending_row("A1", "10", bnf_code="Z")
    ]
    prescribing.append(
        make_spending_row("A1", "0", bnf_code="A", month=date(2017, 4, 1))
    )
    bnf_codes = [
        {"chemical_code": "Z", "chemical": "New"},
        {"chemical_code": "Z", "chemical": "Old", "folder": "2016_01"},
    ]
    result_df = run(
        "top_chemicals_by_ccg", prescribing=prescribing, bnf_codes=bnf_codes
    )
    assert rows(
        result_df,
        "financial_year",
        "position",
        "chemical_code",
        "chemical",
        "cost_percent",
    ) == [
        (2016, 1, "Z", "New", 50),
        *(
            (2016, position, code, None, 5)
            for position, code in enumerate("ABCDEFGHI", start=2)
        ),
        (2017, 1, "A", None, None),
    ]


# For the 'share' measure, numerator/denominator is 1/4 for A81015 and B, and 6/8 for C.
# D has a numerator of 2 and no denominator.
MEASURE_TABLES = {
    "measure_defs": [
        {
            "measure_id": "share",
            "numerator_prefixes": ["011", "0111", "9"],
            "denominator_prefixes": ["01"],
        },
        {"measure_id": "rate", "numerator_prefixes": ["012"], "scheme": "astro_pu"},
    ],
    "prescribing": [
        {"practice": practice, "pct": pct, "bnf_code": code, "items": items}
        for practice, pct, items_by_code in (
            ("A81015", "10Q", {"0111": 1, "012": 3}),
            ("B", "10Q", {"0111": 1, "012": 3}),
            ("C", "00U", {"0111": 6, "012": 2}),
            ("D", "00U", {"9": 2}),
        )
        for code, items in items_by_code.items()
    ],
    "list_sizes": [{"practice": "A81015", "pct": "10Q", "male_0_4": 5}],
    "list_weights": [{"weight": "2"}],
}


def test_measure_national(run):
    result_df = run("measure_national", **MEASURE_TABLES)
    assert rows(result_df) == [
        ("rate", date(2016, 11, 1), 1, 0, 10, 0),
        ("rate", date(2016, 12, 1), 1, 0, 10, 0),
        ("rate", JANUARY, 1, 3, 10, 30),
        ("share", JANUARY, 4, 10, 16, 62.5),
    ]


def test_measure_by_practice(run):
    result_df = run("measure_by_practice", **MEASURE_TABLES).filter(
        "month = '2017-01-01'"
    )
    assert rows(result_df, "measure_id", "calc_value", "national_value") == [
        ("rate", 30, 30),
        ("share", 25, 62.5),
    ]


def test_measure_by_ccg(run):
    result_df = (
        run("measure_by_ccg", **MEASURE_TABLES)
        .filter("month = '2017-01-01'")
        .drop("month")
    )
    assert rows(result_df) == [
        ("rate", "10Q", 6, 10, 60),
        ("share", "00U", 8, 8, 100),
        ("share", "10Q", 2, 8, 25),
    ]


def test_measure_percentiles(run):
    result_df = run("measure_percentiles", **MEASURE_TABLES).filter(
        "month = '2017-01-01'"
    )
    assert rows(result_df, "measure_id", "practice", "peers", "percentile") == [
        ("rate", "A81015", 1, 0),
        ("share", "A81015", 3, 0),
        ("share", "B", 3, 0),
        ("share", "C", 3, 100),
    ]


def test_measure_freshness(run):
    last_month_by_measure = {
        "behind": JANUARY,
        "fresh": FEBRUARY,
        "past": date(2017, 4, 1),
    }
    result_df = run(
        "measure_freshness",
        measure_defs=[
            {"measure_id": measure_id, "numerator_prefixes": [measure_id]}
            for measure_id in (*last_month_by_measure, "unused")
        ],
        prescribing=[
            {"bnf_code": measure_id, "month": month}
            for measure_id, month in last_month_by_measure.items()
        ],
    )
    assert rows(result_df.drop("last_month")) == [
        ("behind", 1, False),
        ("fresh", 0, True),
        ("past", -2, False),
        ("unused", None, False),
    ]


def test_cost_per_patient(run):
    result_df = run(
        "cost_per_patient",
        prescribing=[
            make_spending_row("A", "30"),
            make_spending_row("A", "-6"),
            make_spending_row("B", "1"),
            make_spending_row("C", "2"),
        ],
        list_sizes=[
            {"practice": "A", "male_0_4": 4, "female_0_4": 8},
            {"practice": "B", "male_0_4": 0},
        ],
        list_weights=[{"weight": "1.5"}],
    )
    assert rows(result_df.drop("month")) == [
        ("A", 24, 12, 6, 2, 4),
        ("B", 1, 0, 0, None, None),
        ("C", 2, None, None, None, None),
    ]


def test_dispensing_comparison(run):
    practices = {"A": (1, "2"), "B": (3, "30"), "C": (2, "14"), "no patients": (0, "5")}
    org_records = [
        {"code": code, "name": code, "postcode": "AA1"} for code in practices
    ]
    result_df = run(
        "dispensing_comparison",
        org_records=org_records
        + [row | {"source_id": "dispensing_practices"} for row in org_records[:2]],
        prescribing=[
            make_spending_row(code, cost) for code, (_, cost) in practices.items()
        ],
        list_sizes=[
            {"practice": code, "male_0_4": patients}
            for code, (patients, _) in practices.items()
        ],
        list_weights=[{"weight": "1"}],
    )
    assert rows(result_df) == [
        (JANUARY, False, 1, 14, 2, 7, 7),
        (JANUARY, True, 2, 32, 4, 8, 6),
    ]


def test_bnf_decode(run):
    bnf_codes = [
        {"chapter_code": "01", "chapter": "New", "section_code": "0101"},
        {
            "folder": "2016_01",
            "chapter_code": "01",
            "chapter": "Old",
            "section_code": "0101",
            "section": "Old",
        },
        {
            "folder": "2016_01",
            "presentation_code": GENERIC,
            "presentation": "Withdrawn",
        },
    ]
    result_df = run(
        "bnf_decode",
        bnf_codes=bnf_codes,
        prescribing=[{}, {"bnf_code": BRAND}, {"bnf_code": " 01"}],
    )
    assert rows(result_df, "id", "chapter", "section", "presentation") == [
        (1, "New", None, "Withdrawn"),
        (2, "New", None, None),
        (3, None, None, None),
    ]


def test_practice_lineage(run):
    org_records = [
        {
            "code": "B",
            "name": "Oak  Surgery",
            "postcode": "aa1 1aa",
            "folder": "2017_02",
        },
        {"code": "C", "name": " oak surgery", "postcode": "AA11AA"},
        *({"code": code, "name": "Elm", "postcode": "BB2"} for code in "CA"),
        *({"code": code, "name": "No postcode", "postcode": " "} for code in "DE"),
    ]
    result_df = run("practice_lineage", org_records=org_records)
    assert rows(result_df) == [
        *((code, "A", 3, "B") for code in "ABC"),
        ("D", "D", 1, "D"),
        ("E", "E", 1, "E"),
    ]


def test_presentation_lineage(run):
    presentations = [
        ("B", "Éx ", JANUARY),
        ("C", "éX", JANUARY),
        ("C", "y", FEBRUARY),
        ("A", "Y", FEBRUARY),
    ]
    presentations += [("D", " ", JANUARY), ("E", " ", JANUARY)]
    prescribing = [
        {"bnf_code": code, "bnf_name": name, "month": month}
        for code, name, month in presentations
    ]
    result_df = run("presentation_lineage", prescribing=prescribing)
    assert rows(result_df) == [
        ("A", "A", 3, FEBRUARY, FEBRUARY, 4),
        ("B", "A", 3, JANUARY, JANUARY, 4),
        ("C", "A", 3, JANUARY, FEBRUARY, 4),
        ("D", "D", 1, JANUARY, JANUARY, 1),
        ("E", "E", 1, JANUARY, JANUARY, 1),
    ]


def test_monthly_folder_scan(run, tmp_path):
    landing_dir = tmp_path / "landing"
    land(landing_dir, "prescribing/2017_01/_T201702PDPI BNFT.CSV", "a", "", "a")
    land(landing_dir, f"prescribing/2016_13/{DETAILED_FILENAME}")
    land(landing_dir, f"prescribing/2017_01/deeper/{DETAILED_FILENAME}", "a")
    land(landing_dir, "prescribing_metadata/2017_01/T1CHEM+SUBS.csv", "a")
    (landing_dir / "prescribing_metadata/2017_01/T1CHEM+SUBS.CSV").touch()
    assert rows(run("monthly_folder_scan").drop("source_id")) == [
        (f"/data/prescribing/2016_13/{DETAILED_FILENAME}", None, None, 0, 1),
        ("/data/prescribing/2017_01/_T201702PDPI BNFT.CSV", JANUARY, FEBRUARY, 2, 2),
        ("/data/prescribing_metadata/2017_01/T1CHEM+SUBS.CSV", JANUARY, None, 0, 1),
    ]


def test_file_inventory(run):
    stored_files = [
        {**ARCHIVE_STORE, "path": "raw/prescribing/a.CSV", "created_at": time_after(1)},
        {**ARCHIVE_STORE, "path": "raw/prescribing_metadata/b.CSV", "size_bytes": 0},
        {**ARCHIVE_STORE, "path": "raw/prescribing/deep/er/c.CSV"},
        {**ARCHIVE_STORE, "path": "raw/prescribing/d.csv"},
        {"path": "/data/prescribing/e.CSV"},
    ]
    result_rows = rows(
        run("file_inventory", stored_files=stored_files), "position", "path"
    )
    assert [(position, path[-5]) for position, path in result_rows] == [
        (1, "c"),
        (2, "b"),
        (3, "a"),
    ]


def test_file_inventory_includes_empty_files_when_scanning_directory(run, tmp_path):
    (tmp_path / "archive/prescribing").mkdir(parents=True)
    (tmp_path / "archive/prescribing/.empty.CSV").touch()
    assert rows(run("file_inventory"), "path", "size_bytes") == [
        ("raw/prescribing/.empty.CSV", 0)
    ]


def test_latest_file(run):
    stored_files = [
        {"path": "/data/s/2017_01/a", "created_at": time_after(9)},
        {"path": "/data/s/2017_02/a"},
        {"path": "/data/s/2017_03/deeper/a"},
        {
            **ARCHIVE_STORE,
            "path": "raw/s/2011_01/deeper/a",
            "created_at": time_after(9),
        },
        {**ARCHIVE_STORE, "path": "raw/s/2017_02/a"},
    ]
    result_rows = rows(
        run("latest_file", stored_files=stored_files), "store", "source_id", "path"
    )
    assert result_rows == [
        ("archive", "s", "raw/s/2011_01/deeper/a"),
        ("landing", "s", "/data/s/2017_02/a"),
    ]


IMPORT_LOG_ROWS = [
    {"imported_file": f"/d/2017_02/{FORMATTED_FILENAME}", "imported_at": time_after(5)},
    {"imported_file": f"/d/2017_01/{FORMATTED_FILENAME}", "imported_at": time_after(5)},
    {"imported_file": f"/d/2017_03/{FORMATTED_FILENAME}"},
    {"imported_file": " "},
    *(
        {"source_id": "adqs", "imported_file": path}
        for path in ("/d/2016_01/adqs_1.csv", "", None)
    ),
]


def test_import_history(run):
    assert rows(
        run("import_history", import_log=IMPORT_LOG_ROWS), "position", "log_id"
    ) == [(1, 3), (2, 1), (3, 2)]


def test_last_import(run):
    assert rows(run("last_import", import_log=IMPORT_LOG_ROWS), "pattern", "month") == [
        (f".*{FORMATTED_FILENAME}", JANUARY)
    ]


def test_ledger_integrity(run):
    result_df = run("ledger_integrity", import_log=IMPORT_LOG_ROWS)
    assert rows(result_df) == [
        ("adqs", 3, 2, 6, False),
        ("prescribing", 4, 0, None, True),
    ]


def test_source_checklist(run):
    landing_paths = [
        "adqs/2017_01/adqs_1.csv",
        *(
            f"prescribing/{folder}/{FORMATTED_FILENAME}"
            for folder in ("2016_12", "2017_01")
        ),
    ]
    result_df = run(
        "source_checklist",
        import_log=IMPORT_LOG_ROWS,
        stored_files=[{"path": f"/data/{path}"} for path in landing_paths],
    )
    columns = ("source_id", "imported_month", "pending_files", "due", "log_error")
    assert rows(result_df.filter("landed_month = '2017-01-01'"), *columns) == [
        ("adqs", None, None, False, True),
        ("prescribing", JANUARY, 1, True, False),
    ]
    assert (
        rows(result_df.filter("landed_month IS NULL"), "pending_files", "due")
        == [(0, True)] * 11
    )


def test_misnamed_files(run):
    filenames = ("T1CHEM.csv", "T2ADDR.csv", "T2ADDR.CSV", "other.csv")
    result_df = run(
        "misnamed_files",
        stored_files=[
            {"path": f"/data/prescribing_metadata/f/{filename}"}
            for filename in filenames
        ],
    )
    renames = [
        (path[-10:], has_conflict)
        for path, has_conflict in rows(result_df, "proper_path", "clashes")
    ]
    assert renames == [("T1CHEM.CSV", False), ("T2ADDR.CSV", True)]


def test_delivery_completeness(run):
    filenames = (
        "T201701PDPI+BNFT.CSV",
        "b_T201701PDPI BNFT.csv",
        "T201702ADDR+BNFT.CSV",
        "T201701chem+subs.CSV",
    )
    stored_files = [
        {"path": f"/data/prescribing/2017_01/{filename}", "size_bytes": 0}
        for filename in filenames
    ]
    result_df = run("delivery_completeness", stored_files=stored_files)
    assert result_df.count() == 79 * 3 and rows(result_df.filter("NOT missing")) == [
        (JANUARY, "PDPI+BNFT", 2, False)
    ]


def test_orphan_codes(run):
    early_month = date(2013, 3, 1)
    result_df = run(
        "orphan_codes",
        prescribing=[
            make_spending_row("A1", "1", pct="5X1", month=early_month),
            make_spending_row("a1", "2", month=early_month),
            make_spending_row("a1", "4"),
        ],
        org_records=[
            {**ADDRESS_SOURCE, "code": "A1"},
            {"code": "10Q"},
            {"source_id": "ccg_details"},
        ],
        bnf_codes=[{"presentation_code": GENERIC}],
    )
    assert rows(result_df) == [
        ("pct", "10Q", 1, 4, JANUARY, JANUARY),
        ("practice", "a1", 2, 6, early_month, JANUARY),
    ]


def test_raw_file_totals(run):
    selected_line = make_extract_line(
        "201612", " A81015 ", items=2, cost="0.25"
    ).replace(GENERIC, "0304X")
    other_drug_line = make_extract_line("201701", "A81015")
    lines_by_path = {
        "T201701PDPI": [
            EXTRACT_HEADER,
            selected_line,
            selected_line,
            other_drug_line,
            "short",
        ],
        "T201702PDPI": [selected_line],
    }
    landed_lines = [
        {"path": path, "line_no": line_no, "line": line}
        for path, lines in lines_by_path.items()
        for line_no, line in enumerate(lines, 1)
    ]
    assert rows(run("raw_file_totals", landed_lines=landed_lines)) == [
        ("T201701PDPI", "all", 3, Decimal("1.5"), 5, 30),
        ("T201701PDPI", "selected", 2, Decimal("0.5"), 4, 20),
        ("T201702PDPI", "all", 0, 0, 0, 0),
        ("T201702PDPI", "selected", 0, 0, 0, 0),
    ]


def test_repeated_rows(run):
    result_df = run(
        "repeated_rows",
        prescribing=[make_spending_row("A", "2", items=5)] * 3
        + [make_spending_row("A", "3"), make_spending_row("B", "2")],
    )
    assert rows(result_df) == [(JANUARY, "A", 2, 10, 4)]
