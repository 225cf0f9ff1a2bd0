"""Runs one job by name and stores its result.

    python -m cairn <job> <data_dir> --out <folder> [--show N] [--list]

The result DataFrame is written as Parquet to ``<folder>/result`` (the job's own
outputs go below ``<folder>`` as well); ``--show`` prints a few rows instead of
only their count.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    from cairn.jobs import JOBS

    parser = argparse.ArgumentParser(prog="python -m cairn", description="Run a cairn job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("--out", help="output folder for the job's outputs and its result")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir")
    spark = SparkSession.builder.appName(f"cairn-{args.job}").getOrCreate()
    fn = JOBS[args.job]
    kwargs = {"out_dir": args.out} if args.out and "out_dir" in fn.__code__.co_varnames else {}
    result = fn(spark, args.data_dir, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(f"{args.out.rstrip('/')}/result")
    if args.show:
        result.show(args.show, truncate=False)
    else:
        print(f"{args.job}: {spark.read.parquet(args.out.rstrip('/') + '/result').count() if args.out else result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
