"""Run one job from the command line and write its result.

    python -m wellscope JOB DATA_DIR OUTPUT [--format parquet|csv|json] [--master URL]
    python -m wellscope --list
"""

from __future__ import annotations

import argparse
import sys

from wellscope.plans.catalog import jobs
from wellscope.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="wellscope", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    catalog = jobs()
    if args.list:
        print("\n".join(sorted(catalog)))
        return 0
    if not (args.job and args.data_dir and args.output):
        parser.error("JOB, DATA_DIR and OUTPUT are required")
    if args.job not in catalog:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = build_session(args.master)
    result = catalog[args.job](spark, args.data_dir)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", True).csv(args.output)
    else:
        getattr(writer, args.format)(args.output)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
