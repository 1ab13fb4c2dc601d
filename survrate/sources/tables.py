"""Read the project's Parquet tables from a folder.

Each table is stored as ``<folder>/<name>.parquet``.  Readers return lazy
DataFrames, so column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SURVEY_RESPONSES = "survey_responses"
SURVEY_CSV_LINES = "survey_csv_lines"
RATING_TRAIN = "rating_train"
RATING_TEST = "rating_test"
RATING_LINES = "rating_lines"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def survey_as_text(df: DataFrame) -> DataFrame:
    """The survey with every answer column as text, as a CSV export reads.

    The respondent id and submission time keep their types; they are keys and
    event times, not answers.
    """
    cols = []
    for field in df.schema.fields:
        if field.name in ("respondent", "submitted_at") or field.dataType.simpleString() == "string":
            cols.append(F.col(field.name))
        else:
            cols.append(F.col(field.name).cast("string").alias(field.name))
    return df.select(*cols)


def read_survey(spark: SparkSession, folder: str) -> DataFrame:
    return survey_as_text(read_table(spark, folder, SURVEY_RESPONSES))


def read_ratings(spark: SparkSession, folder: str, name: str = RATING_TRAIN) -> DataFrame:
    """Ratings as ``user_id, item_id, rating, rated_at``."""
    return read_table(spark, folder, name).select("user_id", "item_id", "rating", "rated_at")


def read_train(spark: SparkSession, folder: str) -> DataFrame:
    return read_ratings(spark, folder, RATING_TRAIN)


def read_test(spark: SparkSession, folder: str) -> DataFrame:
    return read_ratings(spark, folder, RATING_TEST)
