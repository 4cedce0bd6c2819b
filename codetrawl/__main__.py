"""Run an audit job from the command line.

    python -m codetrawl --list
    python -m codetrawl priority_matrix /data/audit-inputs
    python -m codetrawl extract_inventory /data/audit-inputs --output /data/out/inventory
    python -m codetrawl audit_end_to_end /data/audit-inputs --set include=_etl

Without ``--output`` the first rows are shown; with it the whole result is
written as Parquet (replacing what is there).
"""

from __future__ import annotations

import argparse
import inspect
import sys
from datetime import datetime

from codetrawl.jobs import catalog


def available_jobs() -> dict:
    """Job name -> function of (spark, folder)."""
    jobs = {}
    for name, fn in inspect.getmembers(catalog, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != catalog.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "folder"]:
            jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="codetrawl", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding the input tables")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --output")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", dest="settings",
                        help="a parameter of the job, such as include=_etl or run_ts=2026-07-01T00:00:00+00:00")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in jobs or not args.folder:
        parser.error("give a job name from --list and the input folder")

    from codetrawl.session import build_session

    spark = build_session(app_name=f"codetrawl-{args.job}")
    settings = dict(s.split("=", 1) for s in args.settings)
    if "run_ts" in settings:
        settings["run_ts"] = datetime.fromisoformat(settings["run_ts"])
    result = jobs[args.job](spark, args.folder, **settings)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
