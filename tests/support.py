"""Helpers for comparing Spark results with reference SQL and for building small test inputs."""

import io
import math
import os
import pkgutil
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from rxspark.sources.literals import to_struct_type
from rxspark.sources.tables import SCHEMAS

BASE_TIME = datetime(2017, 5, 1, 12, tzinfo=UTC)
EXTRACT_HEADER = (
    "SHA,PCT,PRACTICE,BNF_CODE,BNF_NAME,ITEMS,NET_COST,ACTUAL_COST,QUANTITY,PERIOD,"
)
ADQ_HEADER = "row_id,bnf_code,adq_per_quantity"
DETAILED_FILENAME = "Detailed_Prescribing_Information.csv"
FORMATTED_FILENAME = "Detailed_Prescribing_Information_formatted.CSV"

# Defaults for non-nullable columns, so that each test only has to specify the columns it cares about.
_DEFAULTS = {
    "prescribing": {
        "sha": "Q1",
        "pct": "10Q",
        "practice": "A1",
        "bnf_code": "0101010A0AAAAAA",
        "bnf_name": "Drug",
        "items": 1,
        "net_cost": "1",
        "actual_cost": "1",
        "quantity": 1,
        "month": date(2017, 1, 1),
    },
    "org_records": {"source_id": "practice_details"},
    "list_weights": {"scheme": "astro_pu", "sex": "male", "age_from": 0},
    "measure_defs": {"metric": "items", "numerator_prefixes": [], "places": 2},
    "stored_files": {"store": "landing", "size_bytes": 1, "created_at": BASE_TIME},
    "import_log": {"source_id": "prescribing", "imported_at": BASE_TIME},
    "downloads": {
        "url": "https://site.example/",
        "fetched_at": BASE_TIME,
        "status": 200,
    },
}


def time_after(seconds: float) -> datetime:
    """Return `BASE_TIME` plus the given number of seconds."""
    return BASE_TIME + timedelta(seconds=seconds)


def make_arrow_table(
    table_name: str, records: list[dict], first_id: int = 1
) -> pa.Table:
    """Build an Arrow input table from partial rows. IDs are generated, and decimals may be given as strings."""
    schema = to_arrow_schema(to_struct_type(SCHEMAS[table_name]))
    decimal_columns = [
        field.name for field in schema if pa.types.is_decimal(field.type)
    ]
    full_rows = []
    for row_id, record in enumerate(records, start=first_id):
        row = {
            schema.names[0]: row_id,
            "folder": "2017_01",
            **_DEFAULTS.get(table_name, {}),
            **record,
        }
        full_rows.append(
            row
            | {
                column: Decimal(row[column])
                for column in decimal_columns
                if row.get(column) is not None
            }
        )
    return pa.Table.from_pylist(full_rows, schema)


def table(spark: SparkSession, table_name: str, *records: dict) -> DataFrame:
    """Build an input DataFrame from partial rows."""
    return spark.createDataFrame(make_arrow_table(table_name, list(records)))


def write_tables(folder: Path, **records: list[dict]) -> str:
    """Write every input table to a data directory as Parquet. Tables with no given records are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, records.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def make_extract_line(
    period: str,
    practice: str = "A1",
    items: object = 1,
    cost: str = "1.00",
    pct: str = "10Q",
) -> str:
    """Return one CSV data line for a prescribing extract."""
    return (
        f"Q1,{pct},{practice},0101010A0AAAAAA,Drug,{items},{cost},{cost},10,{period},"
    )


def land(root: Path, path: str, *lines: str, header: str = EXTRACT_HEADER) -> None:
    """Write a CSV file with a header to the landing directory."""
    write_landing_file(
        root, path, "".join(f"{line}\r\n" for line in (header, *lines)).encode()
    )


def write_landing_file(root: Path, path: str, content: bytes) -> None:
    """Write raw bytes to a file in the landing directory."""
    (root / path).parent.mkdir(parents=True, exist_ok=True)
    (root / path).write_bytes(content)


def make_zip(members: dict[str, bytes]) -> bytes:
    """Return the bytes of a zip archive containing the given members."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def rows(df: DataFrame, *columns: str) -> list:
    """Collect rows as sorted tuples, or as sorted values if a single column is given. Nulls sort first."""
    collected = map(tuple, df.select(*columns or "*").collect())
    sorted_rows = sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def count_scanned_rows(df: DataFrame) -> int:
    """Execute a query and return the number of rows its file scan read. The query must not shuffle."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def list_data_files(folder: str | Path) -> set[str]:
    """Return the relative paths of the data files under a directory. Rewritten files get new names."""
    return {str(file.relative_to(folder)) for file in Path(folder).rglob("part-*")}


@contextmanager
def stopped_at(target: str, after: bool = False) -> Iterator[None]:
    """Inject a failure when `target` is called, or just after it runs if `after` is set, and expect the block to raise."""
    original = pkgutil.resolve_name(target)

    def inject_failure(*args: object) -> None:
        if after:
            original(*args)
        raise RuntimeError("stopped by the test")

    with mock.patch(target, inject_failure), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def contains(polygon: list, point: tuple[int, int]) -> bool:
    """Return whether a polygon (an outer ring minus its holes) contains a point. All coordinates are integers."""
    outer, *holes = polygon
    return _classify_point_in_ring(point, outer) != "out" and all(
        _classify_point_in_ring(point, hole) != "in" for hole in holes
    )


def _classify_point_in_ring(point: tuple[int, int], ring: list) -> str:
    """Classify a point as 'on', 'in' or 'out' of a ring, using ray casting with exact arithmetic."""
    (x, y), inside = point, False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
        if (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1) and (x - x1) * (x - x2) + (
            y - y1
        ) * (y - y2) <= 0:
            return "on"
        if (y1 > y) != (y2 > y) and x < x1 + Fraction((y - y1) * (x2 - x1), y2 - y1):
            inside = not inside
    return "in" if inside else "out"


def get_test_data_dir(scale_factor: str) -> str:
    """Return the test data directory for a scale factor, such as 'sf0.01'."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB SQL statement against the tables in a data directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            if (path := Path(data_dir) / f"{table_name}.parquet").exists():
                connection.read_parquet(str(path)).create_view(table_name)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order. Floats are compared with a small tolerance."""
    actual = actual_df.toArrow()
    assert actual.column_names == expected.column_names
    assert [_type_name(dtype) for dtype in actual.schema.types] == [
        _type_name(dtype) for dtype in expected.schema.types
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or _close(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def _type_name(dtype: pa.DataType) -> str:
    if pa.types.is_list(dtype):
        return f"list<{_type_name(dtype.value_type)}>"
    if pa.types.is_struct(dtype):
        return str({field.name: _type_name(field.type) for field in dtype})
    return "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)


def _sorted_rows(table: pa.Table) -> list[dict]:
    sort_columns = [
        f.name
        for f in table.schema
        if not pa.types.is_nested(f.type) and not pa.types.is_floating(f.type)
    ]
    return table.sort_by([(name, "ascending") for name in sort_columns]).to_pylist()


def _close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(found, dict) and isinstance(wanted, dict):
        return _close(list(found.values()), list(wanted.values()))
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_close, found, wanted))
    return found == wanted


def monthly_zip(*lines, addresses="", chemicals="", **extra_members):
    """Return a monthly zip archive whose prescribing extract contains the given lines."""
    members = {
        "PDPI.csv": "\r\n".join([EXTRACT_HEADER, *lines]),
        "ADDR.CSV": addresses,
        "CHEM.CSV": f"CODE,NAME,\n{chemicals}",
    }
    return make_zip(
        {name: text.encode() for name, text in (members | extra_members).items()}
    )
