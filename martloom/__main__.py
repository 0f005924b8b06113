"""Run the monthly report job from the command line.

    python -m martloom FEED_DIR WORK_DIR [--load-ts 2025-01-01T00:00:00] [--category-scope month]

Loads the eight feed tables in FEED_DIR as the next batch of the warehouse under
WORK_DIR, refreshes the customer report mart, and prints the run's status and counts.
"""

from __future__ import annotations

import argparse
import datetime as dt

from martloom.plans.jobs import run_monthly_report
from martloom.plans.report import SCOPE_CUSTOMER, SCOPE_MONTH
from martloom.session import configure
from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="martloom", description=__doc__.splitlines()[0])
    parser.add_argument("feed_dir")
    parser.add_argument("work_dir")
    parser.add_argument("--load-ts", type=dt.datetime.fromisoformat, default=None)
    parser.add_argument("--category-scope", choices=[SCOPE_CUSTOMER, SCOPE_MONTH], default=SCOPE_CUSTOMER)
    args = parser.parse_args(argv)
    spark = configure(SparkSession.builder.appName("martloom").getOrCreate())
    run = run_monthly_report(spark, args.feed_dir, args.work_dir, args.load_ts, args.category_scope)
    print(f"status: {run.status}")
    print(f"watermark: {run.refresh.watermark}")
    print(f"customers refreshed: {run.refresh.touched.count()}")
    print(f"mart rows: {run.mart.count()}")
    print(f"rejected records: {run.rejects.count()}")


if __name__ == "__main__":
    main()
