"""Load one table from the command line; the exit status tells whether the load worked."""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from lakeload.operators.ingest import run_table_job
from lakeload.operators.tables import Warehouse


def main(arguments: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lakeload", description=__doc__)
    parser.add_argument("table")
    parser.add_argument("landing_path")
    parser.add_argument("ingested_date")
    parser.add_argument("source_format")
    parser.add_argument("--warehouse", required=True, help="folder that holds the raw tables")
    parser.add_argument("--namespace", default="raw")
    given = parser.parse_args(arguments)
    spark = SparkSession.builder.getOrCreate()
    try:
        report = run_table_job(spark, Warehouse(given.warehouse, given.namespace), given.table, given.landing_path, given.ingested_date, given.source_format)
    except Exception as error:
        print(f"load of {given.table} failed: {error}", file=sys.stderr)
        return 1
    print(f"{report['action']} {report['table_name']} {report['ingested_date']}: {report['row_count']} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
