"""Readers for survey and rating exports stored as files.

``read_survey_csv`` reads CSV exports with a header line; every column stays
text (no type inference), so the salary rules see exactly what was typed.
Fields holding a comma or quote are wrapped in double quotes with inner
quotes doubled, so the reader's escape character is the quote itself.

``read_rating_text`` reads unquoted rating lines (``user,item,stars``).  Text
files carry no line numbers, so the header is given as a parameter and every
line equal to it is dropped; other lines are judged as in
``csv_lines.judge_rating_line``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from survrate.sources.csv_lines import judge_rating_line
from survrate.sources.tables import RATING_TEST, RATING_TRAIN, SURVEY_RESPONSES, table_path
from survrate.storage import run_dir

# Reader options for survey exports; callers may override any of them.
SURVEY_CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "inferSchema": "false",
                      "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


# Export header names and the column names the survey operators use.
EXPORT_COLUMNS = {"Respondent": "respondent", "Country": "country", "Salary": "salary",
                  "SalaryType": "salary_type", "Employment": "employment"}


def read_survey_csv(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Survey exports with a header; every column is text, kept exactly
    (no trimming), and an empty field reads as NULL."""
    opts = {**SURVEY_CSV_OPTIONS, **options}
    return spark.read.options(**opts).csv(path)


def survey_from_export(export: DataFrame) -> DataFrame:
    """Rename export header columns to the names the survey operators use;
    other columns keep their names."""
    return export.select(*[F.col(f"`{c}`").alias(EXPORT_COLUMNS.get(c, c)) for c in export.columns])


def store_survey_csv(spark: SparkSession, path: str) -> str:
    """Write survey exports as the survey table of a new folder, for jobs that read tables."""
    folder = run_dir(spark, "survey-csv")
    survey_from_export(read_survey_csv(spark, path)).write.parquet(table_path(folder, SURVEY_RESPONSES))
    return folder


def read_rating_text(spark: SparkSession, path: str, header: str | None = None) -> DataFrame:
    """Rating lines from text files: ``source, line, user_id, item_id, rating,
    status``; lines equal to ``header`` are dropped."""
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("source"), F.col("value").alias("line"))
    if header is not None:
        lines = lines.filter(F.col("line") != F.lit(header))
    return lines.select("source", "line", *judge_rating_line(F.col("line")))


def store_rating_text(spark: SparkSession, train: str, test: str) -> str:
    """Write rating lines as the rating tables of a new folder, for jobs that read tables.

    The lines carry no time, so ``rated_at`` is NULL.  Lines that are no ratings,
    headers among them, are kept in the table ``rejected_lines``.
    """
    folder = run_dir(spark, "rating-text")
    for name, path in ((RATING_TRAIN, train), (RATING_TEST, test)):
        lines = read_rating_text(spark, path)
        lines.filter("status = 'ok'").select(
            "user_id", "item_id", "rating", F.lit(None).cast("timestamp").alias("rated_at"),
        ).write.parquet(table_path(folder, name))
        lines.filter("status = 'rejected'").select("source", "line").write.mode("append").parquet(
            table_path(folder, "rejected_lines"))
    return folder
