"""Parsing, formatting and arithmetic for months, represented as dates on the first of the month."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_distinct,
    concat,
    date_format,
    date_from_unix_date,
    expr,
    floor,
    lit,
    make_date,
    overlay,
    regexp_extract,
    regexp_replace,
    sequence,
    substring,
    translate,
    try_to_date,
    unix_seconds,
    when,
)

from rxspark.functions import ColumnOrName, column

# The first month of published data, the month in which CCGs were introduced, and the
# default end month for reports.
FIRST_MONTH = date(2010, 8, 1)
FIRST_CCG_MONTH = date(2013, 4, 1)
DEFAULT_ANCHOR = date(2017, 2, 1)

# Spending series use a five-year lookback window.
WINDOW_MONTHS = 60

# Development samples include one month from this early year.
SAMPLE_YEAR = 2011

MONTH_NAMES = "january february march april may june july august september october november december".split()

_YEAR_PATTERN = r"(?!0000)\d{4}"
_MONTH_PATTERN = r"(0[1-9]|1[0-2])"


def shift_month(month: date, offset: int) -> date:
    """Add `offset` months to `month`."""
    year, month_of_year = divmod(month.year * 12 + month.month - 1 + offset, 12)
    return date(year, month_of_year + 1, 1)


def count_ccg_window_months(anchor: date) -> int:
    """Count the months in the lookback window ending at `anchor` during which CCGs existed."""
    elapsed_months = (
        (anchor.year - FIRST_CCG_MONTH.year) * 12 + anchor.month - FIRST_CCG_MONTH.month
    )
    return max(0, min(WINDOW_MONTHS, elapsed_months + 1))


def from_folder(folder: ColumnOrName) -> Column:
    """Parse a `YYYY_MM` folder name; null if invalid."""
    folder = column(folder)
    return when(
        folder.rlike(rf"^{_YEAR_PATTERN}_{_MONTH_PATTERN}\z"),
        translate(folder, "_", "-"),
    ).cast("date")


def from_period(period: ColumnOrName) -> Column:
    """Parse a `YYYYMM` period; null if invalid."""
    period = column(period)
    return when(
        period.rlike(rf"^{_YEAR_PATTERN}{_MONTH_PATTERN}\z"),
        overlay(period, lit("-"), 5, 0),
    ).cast("date")


def from_path(path: ColumnOrName) -> Column:
    """Parse the month from the first `/YYYY_MM/` segment of a path."""
    return from_folder(regexp_extract(path, r"/(\d{4}_\d{2})/", 1))


def from_extract_name(path: ColumnOrName, last: bool = False) -> Column:
    """Parse the month from the first (or last) `T<YYYYMM>PDPI` in a path."""
    prefix_pattern = "(?s)^.*" if last else ""
    return from_period(regexp_extract(path, prefix_pattern + r"T(\d{6})PDPI", 1))


def from_title(title: ColumnOrName) -> Column:
    """Parse the month after the first ' - ' in a title, such as 'January 2017' or 'JAN 2017'."""
    suffix = regexp_extract(title, r"(?s) - (.*)", 1)
    name_pattern = "|".join(f"{name[:3]}(?:{name[3:]})?" for name in MONTH_NAMES)
    is_valid = suffix.rlike(rf"(?i)^(?:{name_pattern}) {_YEAR_PATTERN}\z")
    return try_to_date(
        when(is_valid, concat(substring(suffix, 1, 3), substring(suffix, -5, 5))),
        "MMM yyyy",
    )


def compact_date(text: ColumnOrName) -> Column:
    """Parse a date of exactly eight digits, `YYYYMMDD`; null if invalid."""
    text = column(text)
    iso_date = regexp_replace(text, r"(\d{4})(\d\d)(\d\d)", "$1-$2-$3")
    return when(text.rlike(rf"^{_YEAR_PATTERN}\d{{4}}\z"), iso_date).try_cast("date")


def format_month_folder(date_col: ColumnOrName) -> Column:
    """Format a date as `YYYY_MM`."""
    return date_format(date_col, "yyyy_MM")


def utc_folder(instant: ColumnOrName) -> Column:
    """Format a timestamp as `YYYY_MM` in UTC, regardless of the session time zone."""
    return format_month_folder(
        date_from_unix_date(floor(unix_seconds(instant) / 86400).cast("int"))
    )


def index(month: ColumnOrName) -> Column:
    """Return a sequential month index for use in differences and window frames."""
    return F.year(month) * 12 + F.month(month)


def financial_year(month: ColumnOrName) -> Column:
    """Return the starting calendar year of a month's April-to-March financial year."""
    return F.year(add_months(month, -3))


def between(first: Column, last: Column) -> Column:
    """Return an array of the months from `first` to `last` inclusive; empty if `first` is after `last`."""
    return when(
        first <= last, sequence(first, last, expr("INTERVAL 1 MONTH"))
    ).otherwise(array())


def sample(latest: ColumnOrName) -> Column:
    """Return the distinct sample months: `latest`, a year earlier, and the same month of 2011."""
    sample_year_month = make_date(lit(SAMPLE_YEAR), F.month(latest), lit(1))
    return array_distinct(array(sample_year_month, add_months(latest, -12), latest))


def in_window(anchor: date, month: ColumnOrName = "month") -> Column:
    """Check whether a month is later than five years before `anchor`. Months after the anchor also match."""
    return column(month) > shift_month(anchor, -WINDOW_MONTHS)
