"""Command line: run one job over a folder of tables and print or store its rows.

    python -m tallyframe list
    python -m tallyframe run trust_by_role /data/survey/2026
    python -m tallyframe run survey_build /data/survey/2026 --output /data/out/report

Spark settings come from the usual places (spark-submit, spark-defaults.conf);
jobs that store outputs need ``spark.checkpoint.dir`` to name a shared folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tallyframe.plans import jobs

HIDDEN = {"staged", "run_folder", "stage_responses"}


def job_names() -> list[str]:
    """Public jobs of :mod:`tallyframe.plans.jobs` taking (spark, folder)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_") or name in HIDDEN:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "folder"] and len(params) == 2:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tallyframe", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("folder", help="folder holding survey_responses.parquet, response_events.parquet, ...")
    run.add_argument("--output", help="write the rows as Parquet here instead of printing them")
    run.add_argument("--rows", type=int, default=50, help="rows to print (the job itself reads everything)")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0

    if args.job not in job_names():
        print(f"unknown job {args.job!r}; see `python -m tallyframe list`", file=sys.stderr)
        return 2
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tallyframe {args.job}").getOrCreate()
    df = getattr(jobs, args.job)(spark, args.folder)
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    else:
        df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
