"""Command line: run the jobs under spark-submit or python -m tidemark.

    python -m tidemark refresh --history H --areas A --silver S --gold G
    python -m tidemark ingest --landing L --changes C --checkpoint K [--format parquet]
    python -m tidemark refresh-with-changes --history H --changes C --areas A --silver S --gold G
    python -m tidemark query NAME --tables FOLDER --out PATH

``--history`` is a folder of yearly ``pp-YYYY.csv`` files, or a Parquet table of
landed yearly rows when it ends in ``.parquet``; ``--areas`` is the JSON area
document, or its landed Parquet table. ``--landing`` holds downloaded monthly CSV
files in ``YYYY-MM/`` folders, or landed Parquet files with ``--format parquet``. The session comes from the environment
(spark-submit), so cluster settings, including ``spark.checkpoint.dir``, apply.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import jobs, queries
from tidemark.sources import areas as area_io
from tidemark.sources import drops
from tidemark.streaming import drops as streams


def _history(spark: SparkSession, path: str) -> DataFrame:
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return drops.read_yearly_drop_files(spark, path)


def _areas(spark: SparkSession, path: str) -> DataFrame:
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return area_io.read_area_document_json(spark, path)


def _print_counts(df: DataFrame) -> None:
    print(json.dumps({r[0]: r[1] for r in df.collect()}))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidemark", description="Property-sale analytics jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)

    refresh = sub.add_parser("refresh", help="yearly drops to silver, then silver to the four gold tables")
    refresh.add_argument("--history", required=True)
    refresh.add_argument("--areas", required=True)
    refresh.add_argument("--silver", required=True)
    refresh.add_argument("--gold", required=True)

    ingest = sub.add_parser("ingest", help="append each newly landed monthly drop once to the change table")
    ingest.add_argument("--landing", required=True)
    ingest.add_argument("--format", choices=["csv", "parquet"], default="csv")
    ingest.add_argument("--changes", required=True)
    ingest.add_argument("--checkpoint", required=True)

    updated = sub.add_parser("refresh-with-changes", help="silver from yearly drops plus the change table, then gold")
    updated.add_argument("--history", required=True)
    updated.add_argument("--changes", required=True)
    updated.add_argument("--areas", required=True)
    updated.add_argument("--silver", required=True)
    updated.add_argument("--gold", required=True)

    query = sub.add_parser("query", help="run one query over a folder of landed tables and write it as Parquet")
    query.add_argument("name")
    query.add_argument("--tables", required=True)
    query.add_argument("--out", required=True)

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tidemark-{args.command}").getOrCreate()
    if args.command == "refresh":
        _print_counts(
            jobs.monthly_refresh(spark, _history(spark, args.history), _areas(spark, args.areas), args.silver, args.gold)
        )
    elif args.command == "ingest":
        take = streams.ingest_csv_drops if args.format == "csv" else streams.ingest_new_drops
        print(json.dumps({"ingested": take(spark, args.landing, args.changes, args.checkpoint)}))
    elif args.command == "refresh-with-changes":
        changes = streams.read_change_table(spark, args.changes)
        _print_counts(
            jobs.refresh_with_changes(
                spark, _history(spark, args.history), changes, _areas(spark, args.areas), args.silver, args.gold
            )
        )
    else:
        fn = getattr(queries, args.name, None)
        if fn is None or not callable(fn):
            parser.error(f"unknown query {args.name!r}")
        fn(spark, args.tables).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
