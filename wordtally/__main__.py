"""Run one job from the command line.

    python -m wordtally JOB DATA_DIR [--out PATH] [--show N] [--master URL]

``JOB`` is a function of ``wordtally.plans.topic_jobs``, ``line_jobs``, ``spout_jobs``,
``stream_jobs`` or ``trend_jobs`` taking ``(spark, data_dir)``; ``--list`` prints them. The result is
written as Parquet to ``--out``, or its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from wordtally.plans import line_jobs, spout_jobs, stream_jobs, topic_jobs, trend_jobs
from wordtally.session import build_session

MODULES = (topic_jobs, line_jobs, spout_jobs, stream_jobs, trend_jobs)


def jobs() -> dict[str, object]:
    """Public functions of the plan modules whose first two parameters are spark, data_dir."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m wordtally", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?", help="folder holding the stored tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; see --list")
    spark = build_session(f"wordtally {args.job}", master=args.master)
    result = available[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
