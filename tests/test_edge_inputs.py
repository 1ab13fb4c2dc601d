"""Inputs that small tables seldom hold: long fields, ties, tables in many files."""

from pyspark.sql import functions as F
from survrate.operators.pairing import heavy_groups, in_parts
from survrate.plans import survey_jobs
from survrate.sources.csv_lines import parse_survey_lines
from survrate.sources.tables import RATING_TRAIN, SURVEY_RESPONSES, read_table
from survrate.streaming import jobs


def test_quoted_fields_of_any_length(spark):
    long = "x,y" * 400_000
    lines = ["header", f'1,"{long}",5,Yearly,a', '2,"abc"x,6,Yearly,b', '3,a"b,c"d,7,Yearly,c',
             '4,"say ""hi"", all",,Yearly,"a,b"', "5,"]
    table = spark.createDataFrame([(0, i, line) for i, line in enumerate(lines)], "file_id long, line_no int, line string")
    rows = {r.respondent: r for r in parse_survey_lines(table).collect()}
    assert rows["1"].country == long and rows["1"].salary == "5"
    assert rows["2"].country == '"abc"x' and rows["2"].salary == "6"
    assert rows["3"].country == 'a"b,c"d' and rows["3"].employment == "c"
    assert (rows["4"].country, rows["4"].salary, rows["4"].employment) == ('say "hi", all', None, "a,b")
    assert rows["5"].country is None and rows["5"].salary is None


def test_streams_read_tables_of_many_files(spark, sf001, tmp_path):
    for name in (RATING_TRAIN, SURVEY_RESPONSES):
        read_table(spark, sf001, name).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (jobs.item_mean_ratings_stream, jobs.survey_counts_stream):
        one, many = job(spark, sf001), job(spark, str(tmp_path))
        assert many.count() == one.count() > 0
        assert many.select(F.sum("n")).first() == one.select(F.sum("n")).first()


def test_parts_do_not_depend_on_row_order(spark):
    rows = spark.range(5000).selectExpr("0 as g", "id", "rand() as score")
    heavy = heavy_groups(rows, "g", block=100)
    parts = [{r.id: r.part for r in in_parts(rows.repartition(n), heavy, "g", "part").collect()} for n in (2, 7)]
    assert parts[0] == parts[1] and len(set(parts[0].values())) == 50


def test_jobs_write_their_reports(spark, sf001, tmp_path):
    counts = survey_jobs.salary_counts(spark, sf001, str(tmp_path / "counts"))
    lines = [r.value for r in spark.read.text(str(tmp_path / "counts")).collect()]
    total = counts.where("is_total").first().n
    assert len(lines) == counts.count() and f"Total,{total}" in lines
    stats = survey_jobs.salary_stats(spark, sf001, str(tmp_path / "stats"))
    assert spark.read.text(str(tmp_path / "stats")).count() == stats.count()
