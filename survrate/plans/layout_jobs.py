"""Layout jobs over the valid survey rows (raw country, raw salary test)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from survrate.functions.salary import is_usable_salary
from survrate.operators import layout as L
from survrate.sources import reports
from survrate.sources.tables import read_survey
from survrate.storage import run_dir


def layout_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Survey rows with a usable raw salary; the country is not cleaned."""
    survey = read_survey(spark, folder)
    return survey.filter(is_usable_salary(F.col("salary"))).select("respondent", "country", "salary", "salary_type")


def partition_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per physical partition of the survey as read."""
    return L.partition_profile(read_survey(spark, folder))


def range_layout_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid row's country range (0 or 1)."""
    return L.range_layout(layout_rows(spark, folder)).select("respondent", "country", "range_id")


def count_under_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-country counts as laid out and after the two-range layout."""
    return L.count_under_layouts(layout_rows(spark, folder))


def layout_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Partition and range sizes with keyed-count timings under both layouts."""
    return L.layout_comparison(layout_rows(spark, folder))


def layout_report_lines(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """One text line per layout with its partition sizes, also written."""
    profiles = L.layout_comparison(layout_rows(spark, folder))
    lines = reports.layout_report_lines(profiles)
    reports.write_text_report(lines, output or run_dir(spark, "layout_report"))
    return lines
