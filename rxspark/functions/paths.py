"""Column expressions for landing and archive paths.

Regardless of physical location, landed files have the logical path `/data/<source>/<YYYY_MM>/<file>`
and their archived copies have `raw/<source>/<YYYY_MM>/<file>`.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    try_url_decode,
    when,
)

from rxspark.functions import ColumnOrName, column

LANDING_ROOT = "/data/"
ARCHIVE_ROOT = "raw/"


def folder(path: ColumnOrName) -> Column:
    """Return the parent folder name of a path or URL, or null if it has only one segment."""
    path = column(path)
    return when(
        path.contains("/"), substring_index(substring_index(path, "/", -2), "/", 1)
    )


def file_name(path: ColumnOrName) -> Column:
    """Return the last segment of a path or URL."""
    return substring_index(path, "/", -1)


def landed_source(path: ColumnOrName) -> Column:
    """Extract the source from a path that exactly matches `/data/<source>/<folder>/<file>`; otherwise null."""
    return nullif(
        regexp_extract(path, rf"^{LANDING_ROOT}([^/]+)/[^/]+/[^/]+\z", 1), lit("")
    )


def archived_source(path: ColumnOrName) -> Column:
    """Extract the source from an object key at any depth under `raw/<source>/`; otherwise null."""
    return nullif(regexp_extract(path, f"^{ARCHIVE_ROOT}([^/]+)/", 1), lit(""))


def to_archive(path: ColumnOrName) -> Column:
    """Convert a landing path to its archive object key."""
    return regexp_replace(path, f"^{LANDING_ROOT}", ARCHIVE_ROOT)


def to_landing(path: ColumnOrName) -> Column:
    """Convert an archive object key to the landing path it is restored to."""
    return regexp_replace(path, f"^{ARCHIVE_ROOT}", LANDING_ROOT)


def with_upper_suffix(path: ColumnOrName) -> Column:
    """Change a `.csv` extension to `.CSV`, which the monthly importers expect."""
    return regexp_replace(path, r"\.csv\z", ".CSV")


def formatted_file_name(path: ColumnOrName) -> Column:
    """Return the file name of a raw extract's cleaned copy."""
    return concat(regexp_replace(path, r"\.csv\z", ""), lit("_formatted.CSV"))


def query_parameter(url: ColumnOrName, name: str) -> Column:
    """Return the first value of a URL's query parameter, decoded; null if missing or empty.

    Unlike `parse_url`, this tolerates the spaces and other invalid characters found in real URLs.
    """
    raw_value = regexp_extract(url, rf"^[^?#]*\?(?:[^#]*?&)??\Q{name}\E=([^&#]+)", 1)
    return nullif(coalesce(try_url_decode(raw_value), raw_value), lit(""))
