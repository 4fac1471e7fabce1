"""Run one job from the command line.

    python -m telemetron JOB TABLES_FOLDER [--output PATH] [--show N]
    spark-submit --py-files telemetron.zip telemetron/__main__.py JOB TABLES_FOLDER --output PATH

JOB is a function of ``telemetron.plans.jobs`` (``rollup_run``,
``decode_readings``, ...).  With ``--output`` the result is written as
Parquet to a new folder; otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys


def _runnable(fn) -> bool:
    """A job takes (spark, folder) and has defaults for everything else."""
    params = list(inspect.signature(fn).parameters.values())
    return [p.name for p in params[:2]] == ["spark", "folder"] and all(
        p.default is not inspect.Parameter.empty for p in params[2:]
    )


def job_names() -> list[str]:
    from telemetron.plans import jobs

    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_") and _runnable(fn)
    )


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="telemetron", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables", help="folder holding messages, readings, edge_configs, rollups, fetch_requests")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from telemetron.plans import jobs
    from telemetron.plans.preview import preview

    spark = SparkSession.builder.appName(f"telemetron-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        preview(result, args.show)
    return 0


if __name__ == "__main__":
    sys.exit(main())
