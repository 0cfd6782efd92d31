"""Command line: run the report jobs.

    python -m contrail reports --legs PATH --passengers PATH --out DIR [--csv]
    python -m contrail landing-reports --lines PATH --out DIR

With ``--csv`` the inputs are headered CSV files (legs ordered as stored in
the files); otherwise they are parquet tables with a ``seq`` column giving
the landed order. Run it with ``spark-submit -m`` style launchers or plain
``python``; the session comes from the environment (master, resources and
``spark.checkpoint.dir``).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from contrail.operators.cotravel import MIN_SHARED
from contrail.operators.flyers import TOP_N
from contrail.plans import reports


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="contrail", description="Passenger travel reports on Spark")
    jobs = parser.add_subparsers(dest="job", required=True)
    batch = jobs.add_parser("reports", help="the four reports from legs and passengers")
    batch.add_argument("--legs", required=True)
    batch.add_argument("--passengers", required=True)
    batch.add_argument("--out", required=True)
    batch.add_argument("--csv", action="store_true", help="inputs are headered CSV files")
    landed = jobs.add_parser("landing-reports", help="the four reports from landed CSV lines")
    landed.add_argument("--lines", required=True, help="parquet table of landed lines")
    landed.add_argument("--out", required=True)
    for sub in (batch, landed):
        sub.add_argument("--top-n", type=int, default=TOP_N)
        sub.add_argument("--min-shared", type=int, default=MIN_SHARED)
        sub.add_argument("--parallel", action="store_true", help="write each report as several files at once")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"contrail-{args.job}").getOrCreate()
    if args.job == "reports" and args.csv:
        written = reports.run_csv_reports(
            spark, args.legs, args.passengers, args.out, args.top_n, args.min_shared, not args.parallel
        )
    elif args.job == "reports":
        written = reports.run_reports(
            spark.read.parquet(args.legs), spark.read.parquet(args.passengers),
            args.out, args.top_n, args.min_shared, not args.parallel,
        )
    else:
        written = reports.run_landing_reports(
            spark.read.parquet(args.lines), args.out, args.top_n, args.min_shared, not args.parallel
        )
    for row in written.collect():
        print(f"{row['report']}\t{row['rows']}")


if __name__ == "__main__":
    main()
