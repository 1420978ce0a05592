"""Run one job from the command line.

    python -m plateflow <job> <folder> [--output PATH] [--master local[*]] [--show N]

``<job>`` is a job name from ``plateflow.plans`` or ``plateflow.streaming`` (for example
``funnel_report``, ``load_events_job`` or ``stream_funnel_job``); ``<folder>`` holds the raw
exports. With ``--output`` the result is written as Parquet to a folder that must not exist yet;
otherwise the first rows are printed. ``--list`` prints every job name.
"""

from __future__ import annotations

import argparse
import sys

from plateflow.plans import dashboard, jobs, loads, views
from plateflow.session import build_session
from plateflow.streaming import ingest, live

MODULES = (jobs, loads, views, dashboard, ingest, live)


def available() -> dict:
    found = {}
    for module in MODULES:
        for name in dir(module):
            if name.endswith(("_report", "_job")) and callable(getattr(module, name)):
                found[name] = getattr(module, name)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m plateflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--master", help="only without spark-submit, which sets it")
    parser.add_argument("--show", type=int, default=50)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = available()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; use --list")
    spark = build_session(args.master)
    result = registry[args.job](spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
