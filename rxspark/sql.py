"""Reference SQL that defines the expected result of each query.

Each query has a `sql/<query>.sql` file next to its code, written in DuckDB's dialect against views named
after the input tables. The statements favour readability over performance, and the tests compare the Spark
jobs against them. A `${name}` placeholder expands to the statement of that name as a subquery.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_sql(name: str, *extra_dirs: Path) -> str:
    """Load the statement `name` from the package or `extra_dirs`, expanding its subquery placeholders."""
    paths = [
        path
        for directory in (_PACKAGE_DIR, *extra_dirs)
        for path in directory.glob(f"**/sql/{name}.sql")
    ]
    if len(paths) != 1:
        raise LookupError(f"expected one statement named {name}, found {len(paths)}")
    statement = paths[0].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"(\n{load_sql(match[1], *extra_dirs)})",
        statement,
    )
