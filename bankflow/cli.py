"""Run a named bankflow job from the command line.

    python -m bankflow list
    python -m bankflow run JOB DATA_DIR [--output PATH] [--role ROLE]

``run`` reads the bank tables from DATA_DIR, runs the job and writes its
result as Parquet to PATH (a new folder); without ``--output`` it prints the
schema and row count.  The session comes from ``SparkSession.builder``, so
``spark-submit`` settings (master, ``spark.checkpoint.dir``) apply.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from bankflow.plans import (activity, customers, feeds, governance, groups, layout, profiles, promotions, quality, scoring,
                            staging, synthetic)

PLAN_MODULES = (scoring, activity, customers, groups, staging, profiles, promotions, quality, governance, layout, feeds,
                synthetic)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every job of the plan modules: public functions taking ``(spark, data_dir, ...)``."""
    found = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            extra_required = [p for p in params[2:] if p.default is inspect.Parameter.empty]
            if [p.name for p in params[:2]] == ["spark", "data_dir"] and not extra_required:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> None:
    """List the jobs, or run one and print or write its result."""
    parser = argparse.ArgumentParser(prog="bankflow", description="Run a bankflow job.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--output", help="write the result as Parquet to this new folder")
    run.add_argument("--role", help="role for masking and row-filter jobs")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name, fn in available.items():
            summary = (fn.__doc__ or "").strip().splitlines()
            print(f"{name}: {summary[0] if summary else ''}")
        return
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'bankflow list'")
    fn = available[args.job]
    kwargs = {}
    if args.role is not None:
        if "role" not in inspect.signature(fn).parameters:
            parser.error(f"job {args.job!r} takes no role")
        kwargs["role"] = args.role
    spark = SparkSession.builder.appName(f"bankflow-{args.job}").getOrCreate()
    result = fn(spark, args.data_dir, **kwargs)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
        print(f"wrote {args.job} to {args.output}")
    else:
        result.printSchema()
        print(f"{result.count()} rows")
