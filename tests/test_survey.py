import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from oracle_check import assert_same_rows
from survrate.operators import survey as ops
from survrate.plans import survey_jobs as jobs
from survrate.plans import survey_sql as sql
from survrate.sources import reports

CASES = [
    (jobs.valid_salary_rows, sql.VALID_SALARY_ROWS_SQL),
    (jobs.annualized_salaries, sql.ANNUALIZED_SALARIES_SELECT_SQL),
    (jobs.salary_counts, sql.SALARY_COUNTS_SQL),
    (jobs.salary_stats, sql.SALARY_STATS_SQL),
    (jobs.salary_stats_by_period, sql.SALARY_STATS_BY_PERIOD_SQL),
    (jobs.count_report_lines, sql.COUNT_REPORT_LINES_SQL),
    (jobs.stats_report_lines, sql.STATS_REPORT_LINES_SQL),
    (jobs.salary_quarantine, sql.SALARY_QUARANTINE_SQL),
    (jobs.survey_quality_report, sql.SURVEY_QUALITY_REPORT_SQL),
    (jobs.top_countries_by_respondents, sql.TOP_COUNTRIES_BY_RESPONDENTS_SQL),
    (jobs.survey_csv_scan, sql.SURVEY_CSV_SCAN_SQL),
    (jobs.survey_resubmissions, sql.SURVEY_RESUBMISSIONS_SQL),
    (jobs.salary_report_from_export, sql.SALARY_REPORT_FROM_EXPORT_SQL),
    (jobs.survey_current_records, sql.SURVEY_CURRENT_RECORDS_SQL),
    (jobs.salary_by_experience, sql.SALARY_BY_EXPERIENCE_SQL),
    (jobs.survey_public_release, sql.SURVEY_PUBLIC_RELEASE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, query):
    assert_same_rows(job(spark, data_dir(folder)), data_dir(folder), query)


SURVEY_SCHEMA = "respondent long, country string, salary string, salary_type string"

# Small made-up survey exercising the cast and filter rules.
SMALL_SURVEY = [
    (1, "Aland", "50000", "Yearly"),
    (2, "Aland", "1,000", "Monthly"),
    (3, "Aland", "100.75", "Weekly"),
    (4, "Aland", "1234.56", "NA"),
    (5, "Aland", "NA", "Yearly"),
    (6, "Aland", "0", "Monthly"),
    (7, "Aland", None, "Yearly"),
    (8, "Bora, Republic of...", "3000000000", "Yearly"),
    (9, "Bora, Republic of...", "200000000", "Monthly"),
    (10, "Bora, Republic of...", "00", None),
    (11, "Czar", "0,", "Yearly"),
    (12, "Czar", "700", "Daily"),
    (13, "Côte", "abc", "Yearly"),
]


def small(spark):
    return spark.createDataFrame(SMALL_SURVEY, SURVEY_SCHEMA)


def test_small_count_report(spark):
    lines = reports.count_report_lines(ops.salary_counts(small(spark)))
    got = [r.line for r in lines.orderBy("line_no").collect()]
    assert got == ["Total,10", "Aland,4", "Bora Republic of...,3", "Czar,2", "Côte,1"]


def test_small_stats_report(spark):
    lines = reports.stats_report_lines(ops.salary_stats(small(spark)))
    got = [r.line for r in lines.orderBy("line_no").collect()]
    assert got == [
        "Aland,4,1234,50000,17118.25",
        "Bora Republic of...,2,0,2147483647,1.0737418235E9",
        "Czar,1,700,700,700.0",
        "Côte,0,null,null,null",
    ]


@pytest.mark.parametrize(
    "text,period,expected",
    [
        ("1234.56", "Yearly", 1234),
        ("1234.56", "Monthly", 14814),
        ("3000000000", "Yearly", None),
        ("3000000000", "Monthly", 2147483647),
        ("-3000000000", "Weekly", -2147483648),
        ("1e5", "Yearly", None),
        ("1e5", "Monthly", 1200000),
        ("abc", "Monthly", None),
        ("abc", None, None),
        (".", "Yearly", 0),
        ("-.5", None, 0),
        ("-", None, None),
        ("+12.", "yearly", 12),
        (" 5", "Yearly", None),
        (" 5 ", "Weekly", 260),
        ("1e400", "Monthly", 2147483647),
        ("0" * 300 + "7", "Yearly", 7),
        ("9" * 300, "Yearly", None),
        ("٣٤", "Yearly", None),
    ],
)
def test_annualize_rules(spark, text, period, expected):
    from survrate.functions.salary import annualize_salary

    df = spark.createDataFrame([(text, period)], "t string, p string")
    got = df.select(annualize_salary(F.col("t"), F.col("p")).alias("a")).first().a
    assert got == expected


def test_empty_survey_still_has_total(spark):
    counts = ops.salary_counts(spark.createDataFrame([], SURVEY_SCHEMA)).collect()
    assert [(r.country, r.n, r.is_total) for r in counts] == [(None, 0, True)]


def test_quantiles_within_rank_error(spark):
    folder = data_dir("sf0.01")
    got = {r.country: r for r in jobs.salary_quantiles_by_country(spark, folder).collect()}
    amounts = (
        jobs.annualized_salaries(spark, folder)
        .filter("annual_salary is not null")
        .groupBy("country")
        .agg(F.sort_array(F.collect_list("annual_salary")).alias("v"))
        .collect()
    )
    assert len(amounts) == len(got)
    import math

    for row in amounts:
        v = row.v
        n = len(v)
        q = got[row.country]
        assert q.n == n and q.p25 <= q.p50 <= q.p75
        for p, est in ((0.25, q.p25), (0.5, q.p50), (0.75, q.p75)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == est]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_resubmission_nulls_compare_equal(spark):
    # Made-up export lines: respondent 7 sent twice with the same empty fields.
    lines = spark.createDataFrame(
        [
            (1, 0, "Respondent,Country,Salary,SalaryType,Employment"),
            (1, 1, "7,,10,Yearly,"),
            (1, 2, ""),
            (2, 0, "Respondent,Country,Salary,SalaryType,Employment"),
            (2, 1, "7,,10,Yearly,"),
            (2, 2, '8,"A, ""B""",5'),
            (2, 3, "Respondent,Country,Salary,SalaryType,Employment"),
        ],
        "file_id long, line_no int, line string",
    )
    from survrate.sources.csv_lines import parse_survey_lines

    records = parse_survey_lines(lines)
    parsed = {(r.file_id, r.line_no): r for r in records.collect()}
    assert set(parsed) == {(1, 1), (2, 1), (2, 2)}
    assert parsed[(2, 2)].country == 'A, "B"' and parsed[(2, 2)].salary_type is None
    assert parsed[(1, 1)].country is None
    res = ops.survey_resubmissions(records).collect()
    assert [(r.respondent, r.copies, r.distinct_records, r.first_file_id, r.first_line_no) for r in res] == [
        ("7", 2, 1, 1, 1)
    ]


def test_outliers_against_exact_quartiles(spark):
    folder = data_dir("sf0.01")
    got = {r.respondent: r for r in jobs.salary_outliers_by_country(spark, folder).collect()}
    rows = jobs.annualized_salaries(spark, folder).filter("annual_salary is not null").collect()
    by_country = {}
    for r in rows:
        by_country.setdefault(r.country, []).append(r)
    import math

    expected = {}
    for country, members in by_country.items():
        v = sorted(m.annual_salary for m in members)
        n = len(v)
        # Fewer amounts than the sketch size: the quartiles are exact ranks.
        p25, p75 = v[max(math.ceil(0.25 * n), 1) - 1], v[max(math.ceil(0.75 * n), 1) - 1]
        lo, hi = p25 - 1.5 * (p75 - p25), p75 + 1.5 * (p75 - p25)
        for m in members:
            if m.annual_salary < lo or m.annual_salary > hi:
                expected[m.respondent] = "low" if m.annual_salary < lo else "high"
    assert {k: r.side for k, r in got.items()} == expected


def test_reports_on_empty_survey(spark):
    empty = spark.createDataFrame([], SURVEY_SCHEMA)
    counts = [r.line for r in reports.count_report_lines(ops.salary_counts(empty)).orderBy("line_no").collect()]
    assert counts == ["Total,0"]
    assert reports.stats_report_lines(ops.salary_stats(empty)).count() == 0


def test_current_records_do_not_depend_on_load_order(spark, tmp_path):
    # Made-up export files: a record sent again, a broken one and an emptied one.
    header = "Respondent,Country,Salary,SalaryType,Employment"
    files = {
        1: [header, "7,Aland,100,Yearly,full", "8,Bora,5,Weekly,part"],
        2: [header, "7,,200,Yearly,full", "8,Bora", '"",Czar,1,Yearly,full'],
    }
    for name, own in (("first", [1]), ("second", [2]), ("both", [1, 2])):
        spark.createDataFrame(
            [(f, i, line) for f in own for i, line in enumerate(files[f])], "file_id long, line_no int, line string",
        ).write.parquet(str(tmp_path / name / "survey_csv_lines.parquet"))

    def load(name, out, known=None):
        rows = jobs.survey_current_records(
            spark, str(tmp_path / name), str(tmp_path / out), known and str(tmp_path / known))
        return sorted(map(tuple, rows.collect()))

    whole = load("both", "a")
    assert whole == [("7", None, "200", "Yearly", "full", 2, 1), ("8", "Bora", "5", "Weekly", "part", 1, 2)]
    load("second", "b")
    assert load("first", "c", "b") == whole
    assert load("second", "d", "c") == whole
    broken = spark.read.parquet(str(tmp_path / "a" / "quarantine")).orderBy("line_no").collect()
    assert [r.line for r in broken] == ["8,Bora", '"",Czar,1,Yearly,full']
