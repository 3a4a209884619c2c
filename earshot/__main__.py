"""Run one job from the command line.

    spark-submit --py-files earshot.zip -m earshot <job> <data_dir> [--output PATH] [--show N]
    python -m earshot <job> <data_dir> --show 20
    python -m earshot --list

``<job>`` is the name of a job function in ``earshot.plans`` (for example
``historical_stats``, ``build_catalog``, ``live_window_counts``,
``recommend_tracks``).  With ``--output`` the result is written as Parquet,
replacing the folder; otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from earshot.plans import catalog, charts, cohort, listeners, live, log, playlists, recommend, refresh

_MODULES = (log, cohort, catalog, charts, recommend, playlists, live, refresh, listeners)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Public functions of the plan modules that take ``(spark, data_dir)``, or a folder of raw files."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] in (["spark", "data_dir"], ["spark", "folder"]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="earshot", description="Run one listening-data job.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("data_dir", nargs="?", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--target", help="store that the job refreshes in place, for jobs that keep one")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            print(name)
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data folder; see --list")
    spark = SparkSession.builder.appName(f"earshot-{args.job}").getOrCreate()
    result = available[args.job](spark, args.data_dir, **({"target": args.target} if args.target else {}))
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
