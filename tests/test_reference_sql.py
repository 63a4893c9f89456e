"""Every job that has a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from pitchlab.operators.reference_sql import statements
from pitchlab.plans import jobs
from tests.compare import assert_same_rows, duckdb_frame

NAMES = sorted(statements())


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_statement(spark, data_root, name):
    table_dir = f"{data_root}/sf0.01"
    expected = duckdb_frame(table_dir, statements()[name])
    assert_same_rows(getattr(jobs, name)(spark, table_dir), expected)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_statement_on_odd_rows(spark, data_root, name):
    """The small store with nulls, repeated rows and repeated keys."""
    table_dir = f"{data_root}/odd"
    expected = duckdb_frame(table_dir, statements()[name])
    assert_same_rows(getattr(jobs, name)(spark, table_dir), expected)
