"""Run one job from the command line, for example with spark-submit.

    spark-submit --master yarn -m plazalytics state_insights /data/tolls --out /warehouse/tolls/report
    python -m plazalytics list

Jobs that write take ``--out``; the result of every job is written as
Parquet to ``--save`` when given, else a sample is shown.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from plazalytics.plans import listing, loads, models, pages, reports, stored, streams

MODULES = (listing, pages, stored, reports, loads, streams, models)


def jobs() -> dict:
    """Public jobs of the plan modules: functions whose first two parameters are (spark, root)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] in (["spark", "root"], ["spark", "store"]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="plazalytics", description="Run a toll-plaza data job.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("root", nargs="?", help="folder holding the input tables as <name>.parquet (the store, for store jobs)")
    parser.add_argument("--out", help="output folder for jobs that write tables")
    parser.add_argument("--store", help="folder of stored tables for jobs that append to or rewrite them")
    parser.add_argument("--save", help="write the job's result as Parquet here")
    args = parser.parse_args(argv)
    if args.job == "list":
        for name, fn in sorted(available.items()):
            summary = (fn.__doc__ or "").strip().splitlines()
            print(f"{name}: {summary[0] if summary else ''}")
        return
    if args.job not in available or not args.root:
        parser.error(f"unknown job or missing root; run 'list' to see the {len(available)} jobs")
    fn = available[args.job]
    spark = SparkSession.builder.appName(f"plazalytics-{args.job}").getOrCreate()
    params = inspect.signature(fn).parameters
    kwargs = {}
    if args.out and "out" in params:
        kwargs["out"] = args.out
    if args.store and "store" in params and list(params)[1] != "store":
        kwargs["store"] = args.store
    result = fn(spark, args.root, **kwargs)
    if args.save:
        result.write.mode("overwrite").parquet(args.save)
    else:
        result.show(20, truncate=60)


if __name__ == "__main__":
    main()
