"""Run one job by name: python -m tabloom JOB TABLES_FOLDER [--output PATH] [--work PATH] [--show N].

The session comes from `SparkSession.builder.getOrCreate()`, so `spark-submit` settings
(master, spark.checkpoint.dir, shuffle partitions) apply. With --output the result is
written as Parquet; otherwise its first rows are shown. --work names the folder for what the job
itself writes; a stream started again with the same folder resumes where it stopped.
"""

from __future__ import annotations

import argparse
import inspect
import sys


def main(argv: list[str] | None = None) -> int:
    from tabloom.jobs import available

    jobs = available()
    parser = argparse.ArgumentParser(prog="tabloom", description="Run a tabloom job over a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name; omit with --list to see them")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--work", help="folder for the job's own tables, models and checkpoints")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, fn in jobs.items():
            summary = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
            print(f"{name:40s} {summary}")
        return 0
    if args.job not in jobs or not args.tables:
        parser.error(f"unknown job {args.job!r} or missing tables folder; use --list")
    if args.work and "output" not in inspect.signature(jobs[args.job]).parameters:
        parser.error(f"{args.job} writes nothing that --work could name")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tabloom-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables, **({"output": args.work} if args.work else {}))
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
