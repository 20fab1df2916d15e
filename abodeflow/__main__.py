"""Run one job: ``python -m abodeflow JOB DATA [--set NAME=VALUE ...] [--settings FILE] [--out PATH]``.

Settings are named as in ``abodeflow/settings.py``, or are parameters of the job.  Works under ``spark-submit`` too; the session takes its settings from there.  Without
``--out`` the job's row count is printed.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from abodeflow.plans.catalog import jobs
from abodeflow.session import apply_recommended
from abodeflow.settings import job_arguments


def named_value(text: str) -> tuple[str, object]:
    """``name=value``; the value is read as JSON if it is JSON, else as text."""
    name, sign, value = text.partition("=")
    if not sign:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def main(argv: list[str] | None = None) -> int:
    catalog = jobs()
    parser = argparse.ArgumentParser(prog="abodeflow", description=__doc__)
    parser.add_argument("job", choices=sorted(catalog), metavar="JOB", help="one of: " + ", ".join(sorted(catalog)))
    parser.add_argument("data", help="folder holding the input tables, or the file that the job reads")
    parser.add_argument("--set", type=named_value, action="append", default=[], metavar="NAME=VALUE", help="a setting of the job")
    parser.add_argument("--settings", type=argparse.FileType(encoding="utf-8"), help="JSON file with settings by name")
    parser.add_argument("--out", help="write the result here")
    parser.add_argument("--format", default="parquet", help="output format (parquet, csv, json)")
    parser.add_argument("--show", type=int, default=0, help="print the first N rows")
    args = parser.parse_args(argv)
    values = (json.load(args.settings) if args.settings else {}) | dict(args.set)
    try:
        arguments = job_arguments(catalog[args.job], values)
    except ValueError as error:
        parser.error(str(error))

    spark = apply_recommended(SparkSession.builder.appName(f"abodeflow-{args.job}").getOrCreate())
    result = catalog[args.job](spark, args.data, **arguments)
    if args.out:
        writer = result.write.mode("errorifexists").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", "true").option("escape", '"')
        writer.save(args.out)
    else:
        print(f"{args.job}: {result.count()} rows")
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
