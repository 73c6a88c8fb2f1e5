import csv
import io
import random
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from rxspark.functions import amounts, drug_codes, months, paths, text
from rxspark.sources.literals import create_literal_df

JANUARY = date(2017, 1, 1)


def apply(spark, function, values, data_type="string"):
    input_df = create_literal_df(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return dict(
        zip(
            values,
            (row[0] for row in input_df.select(function(col("value"))).collect()),
        )
    )


@pytest.mark.parametrize(
    "function, expected",
    [
        (
            months.from_folder,
            {"2017_01": JANUARY}
            | dict.fromkeys(["2017_13", "2017_1", "2017_01\n", "0000_01", None]),
        ),
        (
            months.from_period,
            {"201701": JANUARY}
            | dict.fromkeys(["201700", "20171", "2017011", "", None]),
        ),
        (
            months.from_path,
            {
                "/a/2017_01/2016_02/x": JANUARY,
                "/a/2017_13/2017_01/x": None,
                "/a/2017_01": None,
            },
        ),
        (
            months.from_extract_name,
            {"T201701PDPI_T201602PDPI": JANUARY, "t201701pdpi": None},
        ),
        (
            lambda path: months.from_extract_name(path, last=True),
            {"T201602PDPI_T201701PDPI": JANUARY},
        ),
        (
            months.from_title,
            dict.fromkeys(
                ["Data - January 2017", "A-level data - JAN 2017", " - jAnUaRy 2017"],
                JANUARY,
            )
            | {"Data - may 2016": date(2016, 5, 1)}
            | dict.fromkeys(
                [
                    "A - Revised - Jan 2017",
                    "A, Jan 2017",
                    "A - Janu 2017",
                    "A - Jan 17",
                    "A - Sept 2017",
                ]
            )
            | {None: None},
        ),
        (
            months.compact_date,
            {"20160229": date(2016, 2, 29)}
            | dict.fromkeys(["20170229", " 20170101", "2017011", ""]),
        ),
        (paths.folder, {"/data/s/2017_01/f": "2017_01", "a/b": "a", "b": None}),
        (
            paths.landed_source,
            {
                "/data/s/any/f": "s",
                "/data/s/f": None,
                "/data/s/a/b/f": None,
                "raw/s/a/f": None,
            },
        ),
        (paths.archived_source, {"raw/s/f": "s", "raw/s/a/b/f": "s", "raw/s": None}),
        (paths.to_archive, {"/data/s/data/f": "raw/s/data/f"}),
        (paths.to_landing, {"raw/s/raw/f": "/data/s/raw/f"}),
        (paths.with_upper_suffix, {"a.csv.csv": "a.csv.CSV", "a.csv.bak": "a.csv.bak"}),
        (
            lambda url: paths.query_parameter(url, "id"),
            {
                "/p?id=1&id=2": "1",
                "/a b?x=%&pid=9&id=a%20b#id=3": "a b",
                "/p?id=": None,
                "/p#?id=1": None,
            },
        ),
        (text.name_key, {"  TŶ   Surgery ": "tŷ surgery", "  ": None, "\ta": "\ta"}),
        (text.postcode_key, {" qa1  0ae": "QA10AE", " ": None}),
        (
            drug_codes.is_generic,
            {
                "0212000B0AAABAB": True,
                "0212000AABBAAAA": False,
                "0212000b0AAABAB": False,
            },
        ),
        (drug_codes.generic_equivalent, {"0703021Q0BBABAC": "0703021Q0AAACAC"}),
    ],
)
def test_string_functions_return_expected_values(spark, function, expected):
    assert apply(spark, function, list(expected)) == expected


def test_month_range_is_inclusive_and_empty_when_end_precedes_start(spark):
    expected = {
        date(2016, 12, 1): [],
        JANUARY: [JANUARY],
        date(2017, 2, 1): [JANUARY, date(2017, 2, 1)],
    }
    assert (
        apply(
            spark,
            lambda end_month: months.between(lit(JANUARY), end_month),
            list(expected),
            "date",
        )
        == expected
    )


def test_sample_months_are_deduplicated(spark):
    latest = date(2012, 3, 1)
    assert apply(spark, months.sample, [latest], "date") == {
        latest: [date(2011, 3, 1), latest]
    }


def test_ccg_month_count_is_capped_at_window_length():
    anchors = [date(2013, 3, 1), date(2013, 4, 1), date(2017, 2, 1), date(2020, 1, 1)]
    assert [months.count_ccg_window_months(anchor) for anchor in anchors] == [
        0,
        1,
        47,
        60,
    ]


def test_utc_folder_ignores_session_time_zone(spark, set_conf):
    set_conf("spark.sql.session.timeZone", "Pacific/Auckland")
    month_end = datetime(2017, 1, 31, 23, 30, tzinfo=UTC)
    assert apply(spark, months.utc_folder, [month_end], "timestamp") == {
        month_end: "2017_01"
    }


def test_amounts_format_to_two_decimals_rounding_half_away_from_zero(spark):
    cases = {
        "144.8": "144.80",
        "2.675": "2.68",
        "-0.745": "-0.75",
        "-0.004": "0.00",
        "1234567": "1234567.00",
    }
    expected = {Decimal(amount): formatted for amount, formatted in cases.items()}
    assert apply(spark, amounts.fixed, list(expected), "decimal(28,5)") == expected


def test_rounded_divide_rounds_exact_halves_away_from_zero(spark):
    expected = {
        Decimal("0.15"): 2,
        Decimal("-0.15"): -2,
        Decimal("0.14999"): 1,
        Decimal("0"): 0,
    }
    divisor = lit(Decimal("0.1"))
    actual = apply(
        spark,
        lambda value: amounts.rounded_divide(value, divisor),
        list(expected),
        "decimal(9,5)",
    )
    assert actual == expected


@pytest.mark.parametrize("count", [0, 5, 200])
def test_starts_with_any_matches_python_startswith(spark, count):
    rng = random.Random(count)
    codes = ["".join(rng.choices("012AB", k=rng.randint(0, 6))) for _ in range(400)]
    prefixes = tuple(rng.choices([code for code in codes if len(code) > 2], k=count))
    actual = apply(
        spark, lambda code: drug_codes.starts_with_any(prefixes, code), codes
    )
    assert actual == {code: code.startswith(prefixes) for code in codes}


@settings(max_examples=15, deadline=None, database=None)
@given(
    records=st.lists(
        st.lists(st.text('a ,"\\é#'), min_size=2, max_size=13), min_size=20, max_size=40
    ),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_fields_round_trips_csv_writer_output(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    lines = buffer.getvalue().splitlines()
    assert apply(spark, text.csv_fields, lines) == dict(zip(lines, records))


def test_csv_fields_handles_malformed_quotes_and_long_lines(spark):
    lines = [
        'a,"open,b,c',
        'a,5" pad,"x"y',
        '"' + 'ab""' * 25_000 + '",z',
        '"",' * 30_000,
    ]
    assert apply(spark, text.csv_fields, lines) == {
        line: next(csv.reader([line])) for line in lines
    }
