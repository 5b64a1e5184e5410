"""Run a job over a folder of tables, or the whole market run over a range of bars.

    python -m barforge job all_indicators /data/tables --rows 5
    python -m barforge run /data/tables /shared/run --start 2020-01-01 --end 2024-12-31 --interval 1wk

The exit status is 1 if anything fails.
"""

from __future__ import annotations

import argparse
import sys

from barforge.operators.bars import DAILY_UNITS
from barforge.plans.catalog import JOBS
from barforge.plans.pipeline import run_range
from barforge.session import build_session


def parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser(prog="barforge", description="Price-bar analytics on Spark.")
    commands = top.add_subparsers(dest="command", required=True)
    job = commands.add_parser("job", help="run one job and print its first rows")
    job.add_argument("name", choices=sorted(JOBS), metavar="name", help=", ".join(sorted(JOBS)))
    job.add_argument("tables", help="folder that holds the tables")
    job.add_argument("--rows", type=int, default=20)
    run = commands.add_parser("run", help="clean, add indicators, analyse and report bars of a range")
    run.add_argument("tables", help="folder that holds the tables")
    run.add_argument("root", help="folder for all layers; every worker must reach it")
    run.add_argument("--start", help="first day, like 2020-01-31; 3,650 days before the end unless given")
    run.add_argument("--end", help="day after the last one; today unless given")
    run.add_argument("--interval", choices=list(DAILY_UNITS), default="1d")
    run.add_argument("--restart", action="store_true", help="begin with the raw layer stored by an earlier run")
    return top


def main(argv: list[str]) -> int:
    args = parser().parse_args(argv)
    spark = build_session()
    try:
        if args.command == "job":
            JOBS[args.name](spark, args.tables).show(args.rows, truncate=False)
        else:
            run_range(spark, args.tables, args.root, args.start, args.end, args.interval, args.restart)
            print(f"stored below {args.root}: raw, clean, features, analysis, dashboard, reports")
    except Exception as exc:
        print(f"{args.command} failed: {exc}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
