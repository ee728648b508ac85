"""Run one job from the command line and write its result as Parquet.

    python -m wellpath annual_award /data/wellness /data/out/annual_award
    python -m wellpath daily_feed /data/wellness /data/out/feed --as-of 2026-02-15
    python -m wellpath --list

The job names are those of :mod:`wellpath.plans.jobs` plus ``daily_run``. The
session comes from ``spark-submit`` or, when run directly, is a local one.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from wellpath.plans import daily_run, jobs
from wellpath.session import build_session


# Functions of the jobs module that return something other than one table.
NOT_TABLES = {"build_layers"}


def available_jobs() -> dict:
    """Jobs returning one table from (spark, data_dir), other parameters defaulted."""
    found = {"daily_run": daily_run.daily_run}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters.values())
        if (name.startswith("_") or name in NOT_TABLES or fn.__module__ != jobs.__name__
                or [p.name for p in params[:2]] != ["spark", "data_dir"]):
            continue
        if all(p.default is not inspect.Parameter.empty for p in params[2:]):
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job and write its result; returns the exit code."""
    parser = argparse.ArgumentParser(prog="wellpath", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder of the raw tables")
    parser.add_argument("output", nargs="?", help="Parquet folder for the result")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default=None, help="Spark master when run directly")
    parser.add_argument("--as-of", default=None,
                        help="reporting day YYYY-MM-DD, for jobs that depend on it")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.list:
        for name in sorted(found):
            doc = (inspect.getdoc(found[name]) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if not (args.job and args.data_dir and args.output):
        parser.error("job, data_dir and output are required")
    if args.job not in found:
        parser.error(f"unknown job {args.job}; see --list")
    job = found[args.job]
    kwargs = {}
    if args.as_of:
        if "as_of" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} does not depend on a reporting day")
        kwargs["as_of"] = dt.date.fromisoformat(args.as_of)
    spark = build_session(args.master)
    job(spark, args.data_dir, **kwargs).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
