"""Run one job from the command line.

    python -m pageflow --list
    python -m pageflow top_pages /data/shop --show 20
    python -m pageflow page_traffic_summary /data/shop --output /reports/traffic

Jobs are the functions ``(spark, tables_dir)`` of ``pageflow.jobs`` and
``pageflow.streaming.jobs``; their other parameters keep their defaults.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
from collections.abc import Callable

JOB_MODULES = [
    "pageflow.jobs.pageviews", "pageflow.jobs.rawlog", "pageflow.jobs.approx",
    "pageflow.jobs.integrity", "pageflow.jobs.normalize", "pageflow.jobs.loads",
    "pageflow.jobs.orders", "pageflow.streaming.jobs",
]


def available_jobs() -> dict[str, Callable]:
    """Every public job function, by name."""
    jobs: dict[str, Callable] = {}
    for module_name in JOB_MODULES:
        module = importlib.import_module(module_name)
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module_name:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pageflow", description="Run one pageflow job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet tables")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0: none)")
    parser.add_argument("--output", help="also write the result as Parquet to this folder")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from the environment")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").split("\n")[0]
            print(f"{name:40s} {doc}")
        return 0
    if not args.job or not args.tables_dir:
        parser.error("give a job name and a tables folder, or --list")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")
    from pageflow.session import build_session
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    return 0
