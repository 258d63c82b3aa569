"""Run a job from the command line.

    python -m rentscope list
    python -m rentscope compare_markets /path/to/tables [--out /path/to/result] [--show 20]
        [--conf spark.checkpoint.dir=/shared/checkpoints ...]

The session comes from the usual Spark configuration (spark-submit options,
spark-defaults.conf); set ``spark.checkpoint.dir`` to a shared folder.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from rentscope.jobs import catalogue


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rentscope")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("source_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result as Parquet to this path (replacing it)")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE",
                        help="Spark setting for the session (repeatable)")
    args = parser.parse_args(argv)
    jobs = catalogue()
    if args.job == "list":
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs or not args.source_dir:
        parser.error(f"unknown job {args.job!r} or missing source_dir; try 'list'")
    builder = SparkSession.builder.appName(f"rentscope-{args.job}")
    for item in args.conf:
        key, _, value = item.partition("=")
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = jobs[args.job](spark, args.source_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
