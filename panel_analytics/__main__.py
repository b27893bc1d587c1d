"""Command line: run one job over the tables in a folder and write its result.

    python -m panel_analytics list
    python -m panel_analytics run correlation_study --tables <folder> --out <path> --master local[8]
    spark-submit --py-files panel_analytics.zip panel_analytics/__main__.py \
        run correlation_study --tables <folder> --out <path>

``--tables`` holds ``<name>.parquet`` for each table. The result is written
as Parquet (or ``--format csv|json``) in one committed job. Jobs that write tables
or keep a stream's state themselves (such as ``write_clean_panel``) do so at ``--out``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql.streaming import StreamingQuery

from panel_analytics.plans import (audit_jobs, catalog_jobs, correlation_jobs, export_jobs,
                                   ingest_jobs, post_jobs, quality_jobs, regression_jobs,
                                   report_jobs, series_jobs)
from panel_analytics.session import build_session
from panel_analytics.streaming import observations, screening, studies, traffic
from panel_analytics.streaming.changelog import run_to_end

JOB_MODULES = (audit_jobs, correlation_jobs, regression_jobs, report_jobs, catalog_jobs, ingest_jobs,
               export_jobs, post_jobs, quality_jobs, series_jobs, observations, screening, traffic, studies)


def jobs(writers: bool = False) -> dict:
    """Every public ``(spark, base)`` job of the plan and streaming modules, by name.

    With ``writers``, those that also take ``out`` and write there themselves.
    """
    found = {}
    given = ("spark", "base", "out") if writers else ("spark", "base")
    for module in JOB_MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            code = getattr(fn, "__code__", None)
            required = (code.co_argcount - len(getattr(fn, "__defaults__", None) or ())
                        if code is not None else -1)
            if (callable(fn) and not name.startswith("_") and required == len(given)
                    and getattr(fn, "__module__", "") == module.__name__
                    and code.co_varnames[:required] == given):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="panel_analytics")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", required=True, help="where to write the result")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--master", default=None)
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                     help="a lookup's argument, such as code=PRT, case=case2 or year=2008")
    run.add_argument("--conf", action="append", default=[], help="key=value Spark setting")
    args = parser.parse_args(argv)

    writers = jobs(writers=True)
    table = jobs() | writers
    if args.command == "list":
        for name in sorted(table):
            doc = (table[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in table:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    conf = dict(item.split("=", 1) for item in args.conf)
    settings = {name: int(value) if name == "year" and value.lstrip("-").isdigit() else value
                for name, value in (item.split("=", 1) for item in args.set)}
    spark = build_session(args.master, f"panel-analytics-{args.job}", conf)
    if args.job in writers:
        started = writers[args.job](spark, args.tables, args.out, **settings)
        if isinstance(started, StreamingQuery):
            run_to_end(started)
        return 0
    result = table[args.job](spark, args.tables, **settings)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", True).csv(args.out)
    elif args.format == "json":
        writer.option("ignoreNullFields", False).json(args.out)
    else:
        writer.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
