"""Every job with reference SQL returns the same rows as that SQL on DuckDB."""

from __future__ import annotations

import os

import pytest

from compare import diff, duck, rows_of_spark, rows_of_sql
from stockwise import jobs, reference_sql

NAMES = sorted(
    n[: -len("_SQL")].lower() for n in dir(reference_sql) if n.endswith("_SQL") and not n.startswith("_")
)
FOLDERS = ("odd", "sf0.01")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_root, name, folder):
    tables = os.path.join(data_root, folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables under the test data folder")
    if not hasattr(jobs, name):
        pytest.skip(f"{name} is a streaming job with no batch entry point")
    df = getattr(jobs, name)(spark, tables)
    con = duck(tables)
    a = rows_of_spark(df, 6)
    b = rows_of_sql(con, getattr(reference_sql, name.upper() + "_SQL"), df.columns, 6)
    assert a == b, diff(a, b)
