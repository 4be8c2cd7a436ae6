"""Command line: build the lake, or print a report from a built lake.

    python -m movielake build --input s3a://raw --output s3a://lake --year 2021 --region US
    python -m movielake report --lake s3a://lake --report top_voted

On a cluster, ship the package (for example as a zip with ``--py-files``) and
submit ``movielake/__main__.py`` with the same arguments.

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings (master, memory, ``spark.checkpoint.dir``) are whatever spark-submit
or the environment provides.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from movielake.config import Scope
from movielake.plans import lake, reports
from movielake.session import apply_recommended_conf
from movielake.sinks.tables import read_table
from movielake.sources.inputs import Inputs


def _scope(args: argparse.Namespace) -> Scope:
    return Scope(
        year=None if args.year in (None, "any") else int(args.year),
        region=None if args.region in (None, "any") else args.region,
        language=args.language,
        keep_unknown_language=args.keep_unknown_language,
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="movielake")
    sub = parser.add_subparsers(dest="command", required=True)

    build = sub.add_parser("build", help="build and write the seven lake tables")
    build.add_argument("--input", required=True, help="folder holding the raw inputs")
    build.add_argument("--output", required=True, help="lake root to write")
    build.add_argument("--layout", default="landed", choices=["landed", "tsv"])
    build.add_argument("--documents-folder", default=None, help="read documents from JSON files here")
    build.add_argument("--year", default="2021", help="scope year, or 'any'")
    build.add_argument("--region", default="US", help="scope region, or 'any'")
    build.add_argument("--language", default="en")
    build.add_argument("--keep-unknown-language", action="store_true")
    build.add_argument("--replace-partitions-only", action="store_true")

    report = sub.add_parser("report", help="print a report from a built lake")
    report.add_argument("--lake", required=True)
    report.add_argument("--report", default="top_voted", choices=["top_voted", "top_grossing"])
    report.add_argument("--year", default=None, help="narrow an unscoped lake to a year")
    report.add_argument("--region", default=None, help="narrow an unscoped lake to a region")
    report.add_argument("--top", type=int, default=10)

    args = parser.parse_args(argv)
    spark = apply_recommended_conf(SparkSession.builder.appName(f"movielake-{args.command}").getOrCreate())

    if args.command == "build":
        inputs = Inputs(spark, args.input, layout=args.layout, documents_folder=args.documents_folder)
        result = lake.build_lake(inputs, args.output, _scope(args), args.replace_partitions_only)
        for row in result.table_rows.collect():
            print(f"{row.table_name}\t{row.rows}")
        print(json.dumps(result.metrics, default=str), file=sys.stderr)
        return 0

    narrow = None
    if args.year or args.region:
        narrow = Scope(year=int(args.year) if args.year else None, region=args.region)
    if args.report == "top_voted":
        df = reports.top_voted(read_table(spark, args.lake, "movies_ratings"), args.top, narrow)
    else:
        df = reports.top_grossing(read_table(spark, args.lake, "movies_finances"), args.top, narrow)
    df.show(args.top, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
