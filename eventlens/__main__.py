"""Command line: the two batch jobs.

    python -m eventlens ingest -i <json-lines path> -o <root> [-b 200] [-w]
    python -m eventlens retention -t <root> [-p week|month|year] [--label-keys]

``ingest`` parses raw JSON-lines files and writes ``<root>/registered`` and
``<root>/app_loaded`` partitioned by date (refusing existing tables unless
``-w``). ``retention`` reads those tables and prints the retention line.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _partitions(text: str) -> int:
    from eventlens.sources.tables import check_partitions

    try:
        return check_partitions(int(text))
    except ValueError as err:
        raise argparse.ArgumentTypeError(str(err)) from err


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="eventlens", description="Event-log ingest and retention jobs on Spark.")
    sub = p.add_subparsers(dest="job", required=True)
    ing = sub.add_parser("ingest", help="parse raw JSON lines into date-partitioned event tables")
    ing.add_argument("-i", "--input-path", required=True, help="raw JSON-lines file or folder")
    ing.add_argument("-o", "--output-path", required=True, help="root folder of the tables")
    ing.add_argument("-b", "--partition-size", type=_partitions, default=200, help="write partitions, 1 to 1000 (default 200)")
    ing.add_argument("-w", "--overwrite", action="store_true", help="replace existing tables whole")
    ing.add_argument("--database", default="default", help="catalog database for the tables")
    ret = sub.add_parser("retention", help="print next-period retention from stored tables")
    ret.add_argument("-t", "--table-path", required=True, help="root folder of the tables")
    ret.add_argument("-p", "--period", choices=["week", "month", "year"], default="week")
    ret.add_argument("--label-keys", action="store_true", help="use the legacy year-and-ISO-week keys (week only)")
    return p


def run(args: argparse.Namespace, spark: SparkSession) -> str | None:
    from eventlens.functions.metrics import retention_summary_text
    from eventlens.operators.retention import retention
    from eventlens.plans.ingest import ingest_event_log
    from eventlens.sources.tables import read_event_table, read_raw_lines, table_path

    if args.job == "ingest":
        ingest_event_log(
            spark,
            read_raw_lines(spark, args.input_path),
            args.output_path,
            database=args.database,
            overwrite=args.overwrite,
            num_partitions=args.partition_size,
        )
        return None
    regs = read_event_table(spark, table_path(args.table_path, "registered"), "registered")
    loads = read_event_table(spark, table_path(args.table_path, "app_loaded"), "app_loaded")
    counts = retention(regs, loads, args.period, "label" if args.label_keys else "calendar")
    return counts.select(retention_summary_text("target", "total")).first()[0]


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    from eventlens.session import build_session

    spark = build_session(app_name=f"eventlens-{args.job}")
    line = run(args, spark)
    if line is not None:
        print(line)
    return 0


if __name__ == "__main__":
    sys.exit(main())
