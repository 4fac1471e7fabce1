"""Each job whose result plain SQL can state agrees with that SQL run in DuckDB."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest

from helpers import assert_same_rows, rows
from telemetron.plans import jobs

SQL = Path(jobs.__file__).parent / "sql"
TABLES = ("messages", "readings", "edge_configs", "rollups", "fetch_requests")
NAMES = sorted(p.stem for p in SQL.glob("*.sql"))


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_job_matches_sql(spark, request, tables, name):
    folder = request.getfixturevalue(tables)
    expected = duck(folder, (SQL / f"{name}.sql").read_text())
    got = rows(getattr(jobs, name)(spark, folder))
    assert_same_rows(got, expected)
