"""Every job whose result can be written as SQL must agree with that SQL, on clean and odd tables."""

from __future__ import annotations

from pathlib import Path

import pytest

from conftest import duck_rows, rows_of
from stallscope.plans.registry import QUERIES

SQL_DIR = Path(__file__).resolve().parents[1] / "stallscope" / "plans" / "sql"
WITH_SQL = sorted(n for n in QUERIES if (SQL_DIR / f"{n}.sql").exists())


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("tables", ["tiny", "odd"])
def test_job_matches_sql(spark, request, tables, name):
    root = request.getfixturevalue(tables)
    df = QUERIES[name](spark, root)
    cols, expected = duck_rows(root, (SQL_DIR / f"{name}.sql").read_text())
    assert df.columns == cols
    got = rows_of(df)
    assert len(got) == len(expected)
    assert got == expected
