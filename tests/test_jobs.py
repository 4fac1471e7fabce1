"""Every runnable job completes on the smallest tables and on the dirty ones."""

from __future__ import annotations

import inspect

import pytest

from telemetron.plans import jobs

NAMES = sorted(
    name
    for name, fn in vars(jobs).items()
    if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "rollup_unit"
)


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_runs(spark, request, tables, name):
    folder = request.getfixturevalue(tables)
    df = getattr(jobs, name)(spark, folder)
    assert df.count() >= 0
    assert len(df.columns) == len(set(df.columns))


def test_unknown_granularity_fails_before_any_work(spark, sf001):
    with pytest.raises(ValueError):
        jobs.rollup_run(spark, sf001, units=["hour", "fortnight"])


def test_command_line_writes_a_job_result(spark, sf001, scratch):
    from telemetron.__main__ import job_names, main

    assert "rollup_run" in job_names() and "rollup_unit" not in job_names()
    assert main(["rollup_day", sf001, "--output", f"{scratch}/day"]) == 0
    assert spark.read.parquet(f"{scratch}/day").count() == jobs.rollup_day(spark, sf001).count()
