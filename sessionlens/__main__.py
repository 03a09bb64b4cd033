"""Command line: run report tasks against a folder of tables or the catalog.

    python -m sessionlens run-task 7 --tables /data/clickstream --report /data/session_aggr_stat
    python -m sessionlens run-all --catalog --report /data/session_aggr_stat --invalid /data/invalid_tasks

The report table is a Parquet folder that rows are appended to, or, with
``--jdbc-url``, a database table (credentials from ``--jdbc-user`` and the
``SESSIONLENS_JDBC_PASSWORD`` environment variable).
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession

from sessionlens.plans import job
from sessionlens.sources.sinks import JdbcTarget, ParquetTarget
from sessionlens.sources.tables import ClickstreamTables


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="sessionlens", description="Run session report tasks.")
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("run-task", "run-all"):
        s = sub.add_parser(name)
        if name == "run-task":
            s.add_argument("task_id", type=int, help="id of the task in analysis_task")
        else:
            s.add_argument("--invalid", required=True, help="Parquet folder for the invalid tasks and reasons")
        source = s.add_mutually_exclusive_group(required=True)
        source.add_argument("--tables", help="folder holding <table>.parquet for each table")
        source.add_argument("--catalog", action="store_true", help="resolve tables in the session catalog")
        s.add_argument("--report", help="Parquet folder of the report table")
        s.add_argument("--jdbc-url", help="database URL of the report table instead of --report")
        s.add_argument("--jdbc-table", default="session_aggr_stat")
        s.add_argument("--jdbc-user")
    return p


def _target(args):
    if args.jdbc_url:
        props = {"user": args.jdbc_user or "", "password": os.environ.get("SESSIONLENS_JDBC_PASSWORD", "")}
        return JdbcTarget(args.jdbc_url, args.jdbc_table, props)
    if not args.report:
        raise SystemExit("give --report or --jdbc-url")
    return ParquetTarget(args.report)


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    builder = SparkSession.builder.appName("sessionlens").config("spark.sql.session.timeZone", "UTC")
    if args.catalog:
        builder = builder.enableHiveSupport()
    spark = builder.getOrCreate()
    tables = (
        ClickstreamTables.from_catalog(spark) if args.catalog else ClickstreamTables.from_folder(spark, args.tables)
    )
    target = _target(args)
    if args.command == "run-task":
        row = job.run_task(tables, args.task_id, target).collect()[0]
        print(row.asDict())
    else:
        out = job.run_all_tasks(tables, target, args.invalid)
        print(f"report table holds {out.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
