"""Every job with an SQL statement returns exactly what the statement returns.

The SQL (DuckDB) is an independent statement of each query's result; both
engines read the same Parquet tables.  The odd folder carries NULLs,
repeated rows, repeated keys and malformed text in every table.
"""

from __future__ import annotations

import os

import pytest

from sessionlens import jobs
from sessionlens.sql import sql_statements

from compare import diff, duck_connection, duck_rows, rows_of

TABLES = (
    "user_visit_action",
    "user_info",
    "product_info",
    "analysis_task",
    "user_profile_changes",
    "packed_session_records",
)

STATEMENTS = sql_statements()


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_its_sql(spark, data_dir, folder_name, name):
    folder = os.path.join(data_dir, folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is missing")
    got = rows_of(getattr(jobs, name)(spark, folder))
    want = duck_rows(duck_connection(folder, TABLES), STATEMENTS[name])
    assert got == want, diff(got, want)
