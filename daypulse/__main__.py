"""Run one batch job from the command line.

    python -m daypulse list
    python -m daypulse dau_by_day /data/landed
    python -m daypulse order_amount_by_hour /data/landed --out /data/reports/revenue_by_hour

Without ``--out`` the first rows are printed; with it the full result is
written as Parquet (replacing what is there).
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

JOB_MODULES = ["activity", "actions", "intake", "orders", "dashboard", "chain", "relations"]


def jobs() -> dict:
    """Every batch job: public functions of the plan modules taking ``(spark, tables_dir)``."""
    found = {}
    for name in JOB_MODULES:
        module = importlib.import_module(f"daypulse.plans.{name}")
        for fname, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not fname.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                found[fname] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="daypulse", description="Run a daypulse batch job.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the landed <table>.parquet files")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to print (default 20)")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error("unknown job or missing tables_dir (see 'python -m daypulse list')")
    from pyspark.sql import SparkSession

    from daypulse.session import RECOMMENDED_CONF

    builder = SparkSession.builder.appName(f"daypulse-{args.job}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = available[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
