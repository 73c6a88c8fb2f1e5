"""Test that every job with a reference SQL statement returns the same rows as that statement."""

from pathlib import Path

import pytest

import rxspark
from rxspark.cli import discover_jobs
from rxspark.sql import load_sql
from tests.awkward import write_edge_case_tables
from tests.support import assert_same_rows, get_test_data_dir, run_sql

SQL_NAMES = {path.stem for path in Path(rxspark.__file__).parent.rglob("*.sql")}
JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if name in SQL_NAMES
}


@pytest.fixture(scope="module", params=["usual", "awkward"])
def data_dir(request, tmp_path_factory):
    if request.param == "usual":
        return get_test_data_dir("sf0.01")
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, data_dir, name):
    expected = run_sql(load_sql(name), data_dir)
    assert expected.num_rows > 0
    assert_same_rows(JOBS_WITH_SQL[name](spark, data_dir), expected)


def test_load_sql_raises_for_unknown_statement():
    with pytest.raises(LookupError):
        load_sql("no_such_statement")
