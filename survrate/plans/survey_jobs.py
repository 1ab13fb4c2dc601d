"""Survey jobs: read ``survey_responses`` (or the export lines) and report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from survrate.operators import survey as ops
from survrate.sources import reports
from survrate.sources.csv_lines import judge_survey_lines, parse_survey_lines, read_survey_csv_lines
from survrate.sources.tables import read_survey
from survrate.storage import materialize, run_dir


def valid_salary_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned survey rows with a usable salary: the shared first step."""
    return ops.valid_salary_rows(read_survey(spark, folder))


def annualized_salaries(spark: SparkSession, folder: str) -> DataFrame:
    """Each usable salary as a 32-bit annual amount by pay period."""
    return ops.annualized_salaries(read_survey(spark, folder))


def salary_counts(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Usable salaries per country with a grand total, also written as a text report."""
    counts = materialize(ops.salary_counts(read_survey(spark, folder)))
    reports.write_text_report(reports.count_report_lines(counts), output or run_dir(spark, "count_report"))
    return counts


def salary_stats(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Annual salary count, min, max and mean per country, also written as a text report."""
    stats = materialize(ops.salary_stats(read_survey(spark, folder)))
    reports.write_text_report(reports.stats_report_lines(stats), output or run_dir(spark, "stats_report"))
    return stats


def salary_stats_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Annual salary statistics per country and pay period."""
    return ops.salary_stats_by_period(read_survey(spark, folder))


def count_report_lines(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The count report as numbered lines, also written as a text report."""
    lines = reports.count_report_lines(ops.salary_counts(read_survey(spark, folder)))
    reports.write_text_report(lines, output or run_dir(spark, "count_report"))
    return lines


def stats_report_lines(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The statistics report as numbered lines, also written as a text report."""
    lines = reports.stats_report_lines(ops.salary_stats(read_survey(spark, folder)))
    reports.write_text_report(lines, output or run_dir(spark, "stats_report"))
    return lines


def salary_quarantine(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Usable salaries with no annual amount, written to their own table."""
    held = ops.salary_quarantine(read_survey(spark, folder))
    path = output or run_dir(spark, "salary_quarantine")
    held.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def survey_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Missing markers and unusable values per column, zero counts included."""
    return ops.survey_quality_report(read_survey(spark, folder))


def top_countries_by_respondents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten countries with the most usable salaries."""
    return ops.top_countries_by_respondents(read_survey(spark, folder))


def salary_quantiles_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate annual-salary quartiles per country."""
    return ops.salary_quantiles_by_country(read_survey(spark, folder))


def salary_outliers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Annual salaries outside their country's Tukey fences."""
    return ops.salary_outliers_by_country(read_survey(spark, folder))


def survey_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Survey export lines parsed into text columns, one row per record."""
    return parse_survey_lines(read_survey_csv_lines(spark, folder))


def survey_resubmissions(spark: SparkSession, folder: str) -> DataFrame:
    """Respondents whose record appears on more than one export line."""
    return ops.survey_resubmissions(survey_csv_scan(spark, folder))


def salary_by_experience(spark: SparkSession, folder: str) -> DataFrame:
    """Annual salary by country and years of coding, with totals."""
    return ops.salary_by_experience(read_survey(spark, folder))


def survey_public_release(spark: SparkSession, folder: str) -> DataFrame:
    """Annual salaries person by person, in groups too large to single anyone out."""
    return ops.public_release(read_survey(spark, folder))


def salary_report_from_export(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Salary statistics per country straight from the export lines, also written as a text report."""
    records = judge_survey_lines(read_survey_csv_lines(spark, folder))
    stats = materialize(ops.salary_stats(records))
    reports.write_text_report(reports.stats_report_lines(stats), output or run_dir(spark, "export_report"))
    return stats


def survey_current_records(spark: SparkSession, folder: str, output: str | None = None,
                           known: str | None = None) -> DataFrame:
    """One current record per respondent from the export lines, written as a table.

    ``known`` is the ``output`` of an earlier run, which the new lines bring up to
    date.  Records that lack fields or a respondent go to a table of their own.
    """
    path = output or run_dir(spark, "survey_current_records")
    records = judge_survey_lines(read_survey_csv_lines(spark, folder))
    records.filter("not complete").select("file_id", "line_no", "line").write.parquet(f"{path}/quarantine")
    before = None if known is None else spark.read.parquet(f"{known}/records")
    ops.current_records(records, before).repartition("respondent").write.parquet(f"{path}/records")
    return spark.read.parquet(f"{path}/records")
