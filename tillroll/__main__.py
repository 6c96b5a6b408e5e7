"""Run one job from the command line and print or save its result.

    python -m tillroll monthly_revenue /data/tables
    python -m tillroll churn_forward /data/tables --output /data/reports/churn --format parquet

or load the new files of a landing folder into both fact tables under a target folder:

    python -m tillroll ingest_landing_folder /data/landing /data/facts
"""

from __future__ import annotations

import argparse

from tillroll import jobs
from tillroll.session import build_session
from tillroll.streaming.files import ingest_landing_folder

INGEST = "ingest_landing_folder"


def job_names() -> list[str]:
    return sorted(
        name for name, value in vars(jobs).items()
        if callable(value) and not name.startswith("_") and getattr(value, "__module__", "") == jobs.__name__
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillroll", description="Run a tillroll job over a folder of Parquet tables.")
    parser.add_argument("job", choices=[*job_names(), INGEST])
    parser.add_argument("tables", help=f"folder holding <table>.parquet files; for {INGEST}, the landing folder")
    parser.add_argument("target", nargs="?", help=f"for {INGEST}: folder of both fact tables")
    parser.add_argument("--output", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--rows", type=int, default=50, help="rows to print when not writing")
    args = parser.parse_args(argv)
    if (args.job == INGEST) != bool(args.target):
        parser.error(f"{INGEST} needs a target folder, and only it takes one")

    spark = build_session()
    if args.job == INGEST:
        result = ingest_landing_folder(spark, args.tables, args.target)
    else:
        result = getattr(jobs, args.job)(spark, args.tables)
    if args.output:
        result.write.mode("overwrite").format(args.format).option("header", "true").save(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
