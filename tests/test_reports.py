"""Test that each report with a reference SQL query matches that query's result in DuckDB."""

import pytest

from ledgerflow.cli import REPORTS
from ledgerflow.reports import SQL_FOLDER, load_sql
from tests.support.compare import assert_matches_sql

SQL_QUERY_NAMES = sorted(path.stem for path in SQL_FOLDER.glob("*.sql"))


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_report_matches_reference_sql(spark, snapshot, name):
    assert_matches_sql(REPORTS[name](spark, snapshot), load_sql(name), snapshot)
