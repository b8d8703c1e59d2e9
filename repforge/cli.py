"""Command-line entry point for the daily ad-row load.

    python -m repforge.cli --data-dir /data/marketing --target /warehouse/ad_rows \\
        project=1001 date=2024-06-15 truncate=TRUE max_size=9

Arguments after the options are ``key=value`` tokens: split at the first
'=', the first occurrence of a key wins, and tokens without '=' are ignored.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from repforge.plans.loads import daily_run_entry


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="repforge.cli", description="Load one project's ad rows for its reporting periods.")
    p.add_argument("--data-dir", required=True, help="folder holding <table>.parquet")
    p.add_argument("--target", required=True, help="warehouse table location to load")
    p.add_argument("tokens", nargs="*", help="key=value arguments: project, date, truncate, max_size")
    a = p.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(message)s")
    spark = SparkSession.builder.appName("repforge-daily-run").getOrCreate()
    try:
        n = daily_run_entry(spark, a.data_dir, a.tokens, target=a.target).count()
        logging.info("target %s holds %d rows", a.target, n)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
