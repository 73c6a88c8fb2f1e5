"""A copy of the smallest test dataset, extended with edge-case rows. All added rows are synthetic."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rxspark.sources.tables import SCHEMAS
from tests.support import (
    DETAILED_FILENAME,
    FORMATTED_FILENAME,
    EXTRACT_HEADER,
    make_arrow_table,
    get_test_data_dir,
    make_extract_line,
    time_after,
)

EDGE_CASE_TEXTS = [
    "",
    " ",
    " A81015 ",
    "007",
    'a,"b"',
    "Tŷ 😀",
    "￮",
    "NULL",
    "back\\slash",
    "#x",
    "a%2Fb",
]
EDGE_CASE_FOLDERS = ["2016_13", "2016_1", "old copies", "2015_08", "1999_12"]

EDGE_CASE_LINES = [
    make_extract_line("201508", items="+0007", cost="-0.000005"),
    make_extract_line("201508", items='" 3 "', cost="2.123455"),
    make_extract_line("201508", practice='"A81015"').replace(
        "0101010A0AAAAAA", "0304000A0AAAAAA"
    ),
    make_extract_line("201508", items=2**63),
    make_extract_line("201508", cost="9999999999999.999995"),
    make_extract_line("201508", cost="1."),
    make_extract_line("201508", cost=".5"),
    make_extract_line("201508", cost="1e2"),
    make_extract_line("201508", items="\t1"),
    make_extract_line("201508", items="٣"),
    make_extract_line("201513"),
    make_extract_line("20158"),
    make_extract_line("201508", practice='""'),
    make_extract_line("201508") + "anything",
    make_extract_line("201508") + ",",
    ",,,,,,,,,,",
    "   ",
    "",
]

EDGE_CASE_FILES = {
    "/data/prescribing/2015_08/é 100%+T201508PDPI+BNFT.CSV": EDGE_CASE_LINES,
    "/data/prescribing/2015_08/old/T201507PDPI+BNFT.CSV": [make_extract_line("201507")],
    "/data/prescribing/2016_13/T201613PDPI_T201601PDPI[1].csv": [
        make_extract_line("201601")
    ],
    "/data/prescribing/2014_01/T201401PDPI+BNFT.CSV": [],
    "/data/elsewhere/2014_02/T201402PDPI+BNFT.CSV": [make_extract_line("201509")],
    f"/data/prescribing/2009_01/{DETAILED_FILENAME}": [],
    f"/data/prescribing/2009_02/a b+é_{DETAILED_FILENAME}": [
        make_extract_line("200902", '" Tŷ, ""x"" \\ "', cost="0.00001")
    ]
    * 2,
    f"/data/prescribing/2009_02/{DETAILED_FILENAME}.bak": [
        make_extract_line("200902", "#1")
    ],
    f"/data/prescribing/2017_02/old/{DETAILED_FILENAME}": [make_extract_line("201702")],
    "/data/prescribing_metadata/2017_03/T201703CHEM+SUBS.CSV": [
        '" 01 ","a, ""b""",x,y',
        "02",
        ",name,",
        "01,later",
    ],
}


def _rows() -> dict[str, list[dict]]:
    chained_code_rows = [
        {"bnf_code": f"Z{(link + offset) * 7 % 41:02}", "bnf_name": f"Link {link}"}
        for link in range(40)
        for offset in (0, 1)
    ]
    return {
        "prescribing": [
            *(
                {"practice": text, "pct": text, "bnf_code": "0501", "bnf_name": text}
                for text in EDGE_CASE_TEXTS
            ),
            *(
                {
                    "bnf_code": text,
                    "bnf_name": text.upper(),
                    "actual_cost": "-0.005",
                    "items": 0,
                }
                for text in EDGE_CASE_TEXTS
            ),
            {"bnf_code": "0702", "month": date(2030, 1, 1), "actual_cost": "-0.004"},
            {"bnf_code": "0101010A0AAAAAA\n"},
            {"bnf_code": "0501013B0AAAAAA0", "month": date(2009, 1, 1)},
            {"practice": "Z", "bnf_code": "04", "actual_cost": "-0.3"},
            {"practice": "Z", "bnf_code": "0407", "actual_cost": "0.1"},
            {"practice": "Z", "bnf_code": "0407", "actual_cost": "0.2"},
            *chained_code_rows,
        ],
        "landed_lines": [
            {"path": path, "line_no": line_no, "line": line}
            for path, lines in EDGE_CASE_FILES.items()
            for line_no, line in enumerate([EXTRACT_HEADER, *lines], start=1)
        ],
        "org_records": [
            *(
                {
                    "source_id": source,
                    "folder": "2016_12",
                    "code": text,
                    "name": text,
                    "postcode": text,
                    "ccg": text,
                }
                for source in (
                    "practice_details",
                    "prescribing_metadata",
                    "ccg_details",
                    "dispensing_practices",
                )
                for text in EDGE_CASE_TEXTS
            ),
            *(
                {
                    "source_id": "prescribing_metadata",
                    "code": "A81015",
                    "folder": folder,
                }
                for folder in EDGE_CASE_FOLDERS
            ),
            *(
                {"code": date_str, "open_date": date_str}
                for date_str in (
                    "20160229",
                    "20170229",
                    " 20160101",
                    "2016011",
                    "00010101",
                )
            ),
            {"source_id": "unknown", "code": "A1"},
        ],
        "postcodes": [
            *({"postcode": text, "lon": 1.0, "lat": 2.0} for text in EDGE_CASE_TEXTS),
            {"postcode": "0 07", "folder": "2030_01", "lon": 5.0},
        ],
        "list_sizes": [
            *(
                {
                    "practice": text,
                    "pct": text,
                    "male_0_4": 3,
                    "female_75_plus": 2**31 - 1,
                }
                for text in EDGE_CASE_TEXTS
            ),
            *(
                {"practice": "A81015", "folder": folder, "male_0_4": 5}
                for folder in EDGE_CASE_FOLDERS
            ),
            {"practice": "Z", "male_0_4": -5},
        ],
        "list_weights": [
            {"folder": "2030_01", "weight": "1.25"},
            {"folder": "2030_01", "age_from": 3, "age_to": 15},
            {"folder": "2030_01", "sex": "female", "age_from": 25, "weight": "-0.07"},
            {"folder": "2030_01", "scheme": "star_pu", "age_to": 0, "weight": "2"},
            {"folder": "2030_01", "scheme": "it's", "sex": "other", "weight": "2"},
        ],
        "bnf_codes": [
            *(
                {
                    "folder": "2017_01",
                    "chapter_code": text,
                    "para_code": text,
                    "para": text,
                }
                for text in EDGE_CASE_TEXTS
            ),
            *(
                {
                    "folder": "2016_07",
                    "chapter": "c",
                    "chapter_code": "0",
                    "section": " ",
                    "product": t,
                }
                for t in EDGE_CASE_TEXTS
            ),
            {
                "folder": "2016_07",
                "chapter": "two\nlines",
                "chapter_code": "98",
                "section": "a\r\nb\rc",
            },
        ],
        "adqs": [
            {"bnf_code": text, "adq_per_quantity": "0.33333"}
            for text in EDGE_CASE_TEXTS
        ],
        "measure_defs": [
            {
                "measure_id": "",
                "numerator_prefixes": [None, "0501"],
                "denominator_prefixes": [None],
                "places": 0,
            },
            {
                "measure_id": "it's {all}",
                "metric": "quantity",
                "denominator_prefixes": ["", "01"],
            },
            {"measure_id": "nothing"},
            {
                "measure_id": "odd scheme",
                "numerator_prefixes": ["%", "_"],
                "scheme": "it's",
            },
            {
                "measure_id": "no scheme",
                "numerator_prefixes": ["0"],
                "denominator_prefixes": ["0"],
                "scheme": "",
            },
        ],
        "stored_files": [
            *({"path": path} for path in EDGE_CASE_FILES),
            *(
                {
                    "path": "raw/" + path[6:],
                    "store": "archive",
                    "created_at": time_after(1e7),
                }
                for path in list(EDGE_CASE_FILES)[::2]
            ),
            {"path": "/data/prescribing_metadata/any name/T1CHEM_T1ADDR.CSV"},
            {"path": "/data/bnf_codes/bnf_codes.csv/x", "created_at": time_after(0.5)},
            {"path": "/data/adqs"},
            {"path": "raw/adqs_x.csv", "store": "archive"},
        ],
        "import_log": [
            {"imported_file": " "},
            {"imported_file": FORMATTED_FILENAME, "imported_at": time_after(-1e8)},
            {
                "source_id": "bnf_codes",
                "imported_file": "/data/bnf_codes/bnf_codes.csv/x",
                "imported_at": time_after(-1),
            },
            {
                "source_id": "adqs",
                "imported_file": "/x/2016_13/2016_01/adqs_.csv",
                "imported_at": time_after(1e9),
            },
            {"source_id": "", "imported_file": ""},
        ],
    }


def write_edge_case_tables(folder: Path) -> str:
    """Write the test tables, including the edge-case rows, to `folder` as Parquet and return its path."""
    rows_by_table = _rows()
    for name in SCHEMAS:
        edge_case_table = make_arrow_table(
            name, rows_by_table.get(name, []), first_id=10_000
        )
        base_table = pq.read_table(
            f"{get_test_data_dir('sf0.001')}/{name}.parquet"
        ).select(edge_case_table.column_names)
        pq.write_table(
            pa.concat_tables(
                [edge_case_table, base_table.cast(edge_case_table.schema)]
            ),
            folder / f"{name}.parquet",
        )
    return str(folder)
