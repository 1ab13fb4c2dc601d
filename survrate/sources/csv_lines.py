"""Parse CSV records that arrive as text lines.

Two line formats are handled, both with built-in expressions only so that
parsing stays in whole-stage code generation:

* Survey export lines: RFC-4180 style, a field holding a comma or quote is
  wrapped in double quotes and inner quotes are doubled.
* Rating lines: plain comma separation with no quoting.

Each input is a DataFrame of ``(file_id, line_no, line)``.  Line 0 of every
file is its header; lines equal to their file's header are dropped.  The header
is joined back by ``file_id`` -- one row per file, so the join is a small
aggregate, not a per-line lookup on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Field names of the survey export, in file order.
SURVEY_EXPORT_FIELDS = ["respondent", "country", "salary", "salary_type", "employment"]

# A decimal number: optional sign, digits with at most one dot before, among or
# after them, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def file_headers(lines: DataFrame) -> DataFrame:
    """``(file_id, header)`` from line 0 of each file, one row per file even
    if line 0 was delivered twice."""
    line0 = lines.filter(F.col("line_no") == 0)
    return line0.groupBy("file_id").agg(F.min("line").alias("header"))


def data_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Lines other than their file's header, with ``(file_id, line_no, line)``.

    ``headers`` (``file_id, header``) defaults to line 0 of each file in
    ``lines``; a streaming job passes the headers it has seen so far.
    """
    headers = file_headers(lines) if headers is None else headers
    joined = lines.join(headers, "file_id", "left")
    keep = F.col("header").isNull() | (F.col("line") != F.col("header"))
    return joined.filter(keep).select("file_id", "line_no", "line")


def split_quoted(line: Column) -> Column:
    """The raw fields of a line, split at commas outside double quotes.

    Every second piece between quotes lies inside them.  The commas of the
    others become line breaks, which a line never holds.
    """
    outside = F.transform(
        F.split(line, '"'),
        lambda piece, i: F.when(i % 2 == 0, F.replace(piece, F.lit(","), F.lit("\n"))).otherwise(piece))
    return F.split(F.array_join(outside, '"'), "\n")


def _clean_field(field: Column) -> Column:
    quoted = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    inner = F.regexp_replace(F.substring(field, 2, 1 << 30), '"$', "")
    unquoted = F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)
    return F.when(field == "", F.lit(None).cast("string")).otherwise(unquoted)


def parse_survey_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Survey export records, one row per non-blank data line.

    Fields missing from a short record are NULL and fields past the fifth are
    dropped; the respondent stays text.
    """
    records = data_lines(lines, headers).filter(F.col("line") != "")
    fields = split_quoted(F.col("line"))
    cols = [
        _clean_field(F.get(fields, i)).alias(name) for i, name in enumerate(SURVEY_EXPORT_FIELDS)
    ]
    return records.select("file_id", "line_no", *cols)


def judge_survey_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Survey export records with their ``line`` and whether they are ``complete``.

    Here every empty field is NULL, quoted or not.  A complete record has all five
    fields, empty ones included, and names its respondent.
    """
    records = data_lines(lines, headers).filter(F.col("line") != "")
    fields = split_quoted(F.col("line"))
    values = [F.nullif(_clean_field(F.get(fields, i)), F.lit("")).alias(name)
              for i, name in enumerate(SURVEY_EXPORT_FIELDS)]
    complete = (F.size(fields) >= len(SURVEY_EXPORT_FIELDS)) & values[0].isNotNull()
    return records.select("file_id", "line_no", "line", *values, complete.alias("complete"))


def judge_rating_line(line: Column) -> list[Column]:
    """``user_id, item_id, rating, status`` of one rating line.

    A line is ``ok`` when it has at least three comma-separated fields and the
    third, stripped of surrounding spaces and tabs, is a decimal number; the
    first two fields are kept verbatim and later fields are ignored.  Any other
    line, blank ones included, is ``rejected`` with NULL values.
    """
    parts = F.split(line, ",", -1)
    stars = F.regexp_replace(F.get(parts, 2), r"^[ \t]+|[ \t]+\z", "")
    ok = F.coalesce((F.size(parts) >= 3) & stars.rlike(DECIMAL_PATTERN), F.lit(False))
    return [
        F.when(ok, F.get(parts, 0)).alias("user_id"),
        F.when(ok, F.get(parts, 1)).alias("item_id"),
        F.when(ok, stars.try_cast("double")).alias("rating"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
    ]


def judge_rating_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Rating records, one row per non-header line, with their ``line`` and a
    ``status`` (see ``judge_rating_line``)."""
    body = data_lines(lines, headers)
    return body.select("file_id", "line_no", "line", *judge_rating_line(F.col("line")))


def parse_rating_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """``judge_rating_lines`` without the text of the lines."""
    return judge_rating_lines(lines, headers).drop("line")


def read_survey_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    from survrate.sources.tables import SURVEY_CSV_LINES, read_table
    return read_table(spark, folder, SURVEY_CSV_LINES).select("file_id", "line_no", "line")


def read_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    from survrate.sources.tables import RATING_LINES, read_table
    return read_table(spark, folder, RATING_LINES).select("file_id", "line_no", "line")
