"""The command-line runner."""

import pytest

from conftest import data_dir
from survrate.__main__ import main
from survrate.plans.catalog import jobs
from survrate.sources.files import store_rating_text
from survrate.sources.tables import read_test


def test_catalog_lists_jobs():
    names = jobs()
    for name in ("salary_stats", "item_cf_prediction_train", "als_prediction", "survey_counts_stream"):
        assert name in names
    assert "layout_rows" not in names


def test_runs_a_job_to_parquet(spark, tmp_path, capsys):
    out = str(tmp_path / "stats")
    assert main(["salary_stats", data_dir("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(out).select("country").distinct().count()
    assert main(["--list"]) == 0
    assert "salary_stats" in capsys.readouterr().out


def test_prints_rows_and_rejects_unknown_jobs(spark, capsys):
    assert main(["top_countries_by_respondents", data_dir("sf0.001"), "--rows", "3"]) == 0
    assert "rank" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["no_such_job", data_dir("sf0.001")])


def test_runs_a_survey_job_on_a_csv_export(spark, tmp_path):
    # A made-up export.
    export = tmp_path / "export.csv"
    export.write_text('Respondent,Country,Salary,SalaryType,Employment\n'
                      '1,Aland,"1,000",Monthly,full\n2,Aland,8000,Yearly,part\n3,"Bora, North",NA,Yearly,full\n')
    assert main(["salary_stats", "--survey-csv", str(export), "--output", str(tmp_path / "stats")]) == 0
    rows = spark.read.parquet(str(tmp_path / "stats")).collect()
    assert [tuple(r) for r in rows] == [("Aland", 2, 8000, 12000, 10000.0)]


def test_runs_a_rating_job_on_text_lines(spark, tmp_path):
    # Made-up ratings.
    train, test = tmp_path / "train.csv", tmp_path / "test.csv"
    train.write_text("user_id,business_id,stars\na,x,4\na,y,2.0\nb,x,3\n")
    test.write_text("user_id,business_id,stars\na,x,5\nnot a rating\n")
    out = str(tmp_path / "means")
    assert main(["user_mean_ratings", "--rating-text", str(train), str(test), "--output", out]) == 0
    means = {row.user_id: row.mean_rating for row in spark.read.parquet(out).collect()}
    assert means == {"a": 3.0, "b": 3.0}
    folder = store_rating_text(spark, str(train), str(test))
    assert spark.read.parquet(f"{folder}/rejected_lines.parquet").count() == 3
    assert [tuple(row) for row in read_test(spark, folder).collect()] == [("a", "x", 5.0, None)]


def test_text_reports_go_to_a_chosen_folder(spark, tmp_path, capsys):
    # A made-up export.
    export = tmp_path / "export.csv"
    export.write_text('Respondent,Country,Salary,SalaryType,Employment\n'
                      '1,Bora,1000,Monthly,full\n2,Aland,8000,Yearly,part\n3,Aland,9000,Yearly,full\n')
    for job, lines in (("salary_counts", ["Total,3", "Aland,2", "Bora,1"]),
                       ("salary_stats", ["Aland,2,8000,9000,8500.0", "Bora,1,12000,12000,12000.0"])):
        report = tmp_path / job
        assert main([job, "--survey-csv", str(export), "--report", str(report)]) == 0
        assert str(report) in capsys.readouterr().out
        assert [line for part in sorted(report.glob("part-*")) for line in part.read_text().splitlines()] == lines
    with pytest.raises(SystemExit):
        main(["survey_quality_report", "--survey-csv", str(export), "--report", str(tmp_path / "none")])
