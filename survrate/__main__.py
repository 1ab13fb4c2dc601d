"""Run one job from the command line.

    python -m survrate --list
    python -m survrate salary_stats /data/tables --output /data/out/salary_stats
    python -m survrate salary_stats --survey-csv /data/exports/2018.csv
    python -m survrate als_prediction --rating-text /data/train.csv /data/test.csv
    python -m survrate salary_stats /data/tables --report /data/out/report
    spark-submit --py-files survrate.zip survrate/__main__.py salary_stats /data/tables

The job reads the tables in the folder, the survey from CSV exports or the ratings from text
lines; with ``--output`` its result is written as Parquet, otherwise the first rows are printed.
Some jobs also publish files: text reports, models, stored tables.  ``--report`` says where.
A job that keeps a checkpoint goes on from there when it is given the same path again.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from survrate.plans.catalog import jobs
from survrate.sources.files import store_rating_text, store_survey_csv
from survrate.storage import run_dir


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="survrate", description="Run a survrate job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet files")
    source = parser.add_mutually_exclusive_group()
    source.add_argument("--survey-csv", help="survey exports to read in place of a folder")
    source.add_argument("--rating-text", nargs=2, metavar=("TRAIN", "TEST"),
                        help="lines of user,item,stars to read in place of a folder")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--report", help="folder for the files that the job itself publishes")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    catalog = jobs()
    if args.list:
        for name, fn in catalog.items():
            summary = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
            print(f"{name:34s} {summary}")
        return 0
    if args.job not in catalog or not (args.folder or args.survey_csv or args.rating_text):
        parser.error(f"give a job name and a folder; known jobs: {', '.join(catalog)}")
    publishes = "output" in inspect.signature(catalog[args.job]).parameters
    if args.report and not publishes:
        parser.error(f"{args.job} publishes no files; --output writes its result")
    spark = SparkSession.builder.appName(f"survrate-{args.job}").getOrCreate()
    folder = args.folder
    if args.survey_csv:
        folder = store_survey_csv(spark, args.survey_csv)
    elif args.rating_text:
        folder = store_rating_text(spark, *args.rating_text)
    if publishes:
        report = args.report or run_dir(spark, args.job)
        result = catalog[args.job](spark, folder, output=report)
        print(f"published files of {args.job} in {report}")
    else:
        result = catalog[args.job](spark, folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
        print(f"wrote {args.job} to {args.output}")
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
