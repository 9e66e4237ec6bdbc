"""Run one fundlens job from the command line and store its result.

    python -m fundlens list
    python -m fundlens run portfolio_actuals --tables /data/ops --out /data/reports/actuals
    python -m fundlens run fee_payments --tables /data/ops --out /data/out/fee.jsonl --format json

The result is written as Parquet (default) or JSON Lines to ``--out``, which must
not exist yet.  The session's shuffle partitions are sized from the input folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from fundlens import jobs
from fundlens.plans.output import json_export
from fundlens.session import build_session, folder_bytes, shuffle_partitions_for


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m fundlens", description="Run a fundlens job.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and store its result")
    run.add_argument("job", choices=job_names())
    run.add_argument("--tables", required=True, help="folder holding {table}.parquet")
    run.add_argument("--out", required=True, help="output path (must not exist)")
    run.add_argument("--format", choices=("parquet", "json"), default="parquet")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    spark = build_session(f"fundlens-{args.job}")
    spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions_for(folder_bytes(spark, args.tables))))
    result = getattr(jobs, args.job)(spark, args.tables)
    if args.format == "json":
        json_export(result, args.out)
    else:
        result.write.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
