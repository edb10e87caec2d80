"""Run one job over a folder of source tables.

    python -m opinio <job> --data-dir <folder> [--output <folder>] [--show N] [--master local[8]]
    PYTHONPATH=. spark-submit opinio/__main__.py <job> --data-dir <folder> --output <folder>
    python -m opinio --list

With ``--output`` the result is written there as Parquet (replacing an
earlier result); otherwise ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from opinio.jobs import catalogue
from opinio.session import build_session


def main(argv: list[str] | None = None) -> int:
    jobs = catalogue()
    parser = argparse.ArgumentParser(prog="opinio", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", choices=sorted(jobs))
    parser.add_argument("--data-dir", help="folder holding the source Parquet tables")
    parser.add_argument("--output", help="folder to write the result to as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; omit under spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if not args.data_dir:
        parser.error("--data-dir is required")
    spark = build_session(master=args.master)
    result = jobs[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
