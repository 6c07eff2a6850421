"""Command line: ``python -m orderstar <command> ...``.

Commands:

``run JOB FOLDER [--out PATH]``
    Run one job of ``orderstar.jobs`` over a folder of landed tables and
    show its result, or write it as Parquet to ``--out``. ``quality_report``
    exits with status 1 when any check fails.

``publish FOLDER TARGET``
    Merge and stage the landings of FOLDER once. Reports run over TARGET then
    read the staged lines instead of merging all landings again.

``refresh EXTRACT_TABLE RULES_TABLE LANDING_ROOT WAREHOUSE_ROOT``
    The daily refresh: land the extract, load, stage, build the star and run
    the declared checks. Exits with status 1 when any check fails, after the
    report and the tables are written.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from orderstar import jobs
from orderstar.plans import quality, refresh
from orderstar.plans.warehouse import Warehouse


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orderstar")
    commands = parser.add_subparsers(dest="command", required=True)
    run = commands.add_parser("run")
    run.add_argument("job")
    run.add_argument("folder")
    run.add_argument("--out")
    publish = commands.add_parser("publish")
    publish.add_argument("folder")
    publish.add_argument("target")
    daily = commands.add_parser("refresh")
    daily.add_argument("extract_table")
    daily.add_argument("rules_table")
    daily.add_argument("landing_root")
    daily.add_argument("warehouse_root")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"orderstar-{args.command}").getOrCreate()
    if args.command == "run":
        result = getattr(jobs, args.job)(spark, args.folder)
        if args.out:
            result.write.mode("errorifexists").parquet(args.out)
        else:
            result.show(50, truncate=False)
        failed = args.job == "quality_report" and not result.where("NOT passed").isEmpty()
        return int(failed)
    if args.command == "publish":
        jobs.publish_staged_lines(spark, args.folder, args.target)
        return 0
    extract = spark.read.parquet(args.extract_table)
    rules = spark.read.parquet(args.rules_table)
    try:
        outcome = refresh.warehouse_refresh(extract, rules, args.landing_root, Warehouse(args.warehouse_root))
    except quality.QualityCheckFailed as failure:
        print(failure, file=sys.stderr)
        return 1
    outcome.summary.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
