"""Run a catalog job from the command line.

    python -m tradeloom list
    python -m tradeloom run clean_products /data/catalog --out /data/out/products [--format parquet]
    python -m tradeloom run top_subcategories /data/catalog --show 10

A job's result is written to ``--out`` (any Spark file format, overwriting) or printed with ``--show``. The Spark
session comes from the environment (``spark-submit`` or a local default).
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

PLAN_MODULES = ("products", "listing_stats", "fetch_analysis", "taxonomy", "publishing", "crawl", "estimates",
                "matching", "page_history")


def jobs() -> dict:
    """Every ``(spark, data_dir)`` job of the plans package, by name."""
    found = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"tradeloom.plans.{name}")
        for fname, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or fname.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] == ["spark", "data_dir"] and all(
                    p.default is not inspect.Parameter.empty for p in params[2:]):
                found[fname] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tradeloom", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out")
    run.add_argument("--format", default="parquet")
    run.add_argument("--show", type=int, default=0)
    args = parser.parse_args(argv)
    available = jobs()
    if args.command == "list":
        for name, fn in sorted(available.items()):
            print(f"{name}: {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tradeloom-{args.job}").getOrCreate()
    result = available[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
