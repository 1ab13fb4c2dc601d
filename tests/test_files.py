"""File readers: survey CSV exports and rating text lines."""

from pyspark.sql import functions as F

from conftest import data_dir
from survrate.sources.csv_lines import parse_rating_lines
from survrate.operators import survey as ops
from survrate.sources.files import read_rating_text, read_survey_csv, survey_from_export
from survrate.sources.tables import read_survey


def test_survey_csv_round_trip(spark, tmp_path):
    survey = read_survey(spark, data_dir("odd")).select(
        F.col("respondent").cast("string").alias("Respondent"), F.col("country").alias("Country"),
        F.col("salary").alias("Salary"), F.col("salary_type").alias("SalaryType"),
        F.col("employment").alias("Employment"))
    path = str(tmp_path / "survey")
    survey.write.options(header="true", quote='"', escape='"', ignoreLeadingWhiteSpace="false",
                         ignoreTrailingWhiteSpace="false").csv(path)
    back = read_survey_csv(spark, path)
    assert back.columns == survey.columns
    assert all(t == "string" for _, t in back.dtypes)
    norm = lambda df: sorted(tuple("" if v is None else v for v in r) for r in df.collect())
    # Empty text and NULL both come back as NULL from CSV; compare them as equal.
    assert norm(back) == norm(survey)
    stats = lambda df: sorted((tuple(r) for r in ops.salary_stats(df).collect()), key=repr)
    assert stats(survey_from_export(back)) == stats(read_survey(spark, data_dir("odd")))


def test_rating_text_matches_line_parser(spark, tmp_path):
    lines = spark.read.parquet(f"{data_dir('odd')}/rating_lines.parquet")
    header = lines.filter("line_no = 0").first().line
    path = str(tmp_path / "ratings")
    lines.orderBy("file_id", "line_no").select(F.col("line").alias("value")).coalesce(1).write.text(path)
    got = read_rating_text(spark, path, header=header)
    expected = parse_rating_lines(lines)
    key = lambda r: tuple("" if v is None else str(v) for v in r)
    assert sorted(map(key, got.select("user_id", "item_id", "rating", "status").collect())) == sorted(
        map(key, expected.select("user_id", "item_id", "rating", "status").collect()))


def test_decimal_numbers_of_rating_lines(spark):
    # Made-up lines.
    stars = [".5", "-.5e1", "4.", "+3.25", " \t2 ", ".", "-.", "e1", "1.2.3", "", "٤"]
    lines = spark.createDataFrame([(1, i + 1, f"u,i,{star}") for i, star in enumerate(stars)],
                                  "file_id long, line_no int, line string")
    ratings = [row.rating for row in parse_rating_lines(lines).orderBy("line_no").collect()]
    assert ratings == [0.5, -5.0, 4.0, 3.25, 2.0] + [None] * 6
