"""DuckDB SQL stating what each survey job returns, over tables registered as
views under their own names.  The test suite runs these beside the Spark jobs
and compares the rows."""

# Usable salaries with commas removed from country and salary.
VALID_SALARY_ROWS_SQL = """
SELECT respondent,
       replace(country, ',', '') AS country,
       replace(salary, ',', '') AS salary,
       salary_type
FROM survey_responses
WHERE replace(salary, ',', '') IS NOT NULL
  AND replace(salary, ',', '') NOT IN ('NA', '0')
"""

# Annual 32-bit amount per usable respondent under the two conversion rules.
ANNUALIZED_SALARIES_SQL = f"""
WITH valid AS ({VALID_SALARY_ROWS_SQL}),
periods AS (
  SELECT respondent, country, salary, salary_type,
         CASE WHEN salary_type = 'NA' THEN 'Yearly' ELSE salary_type END AS period
  FROM valid
),
parts AS (
  SELECT respondent, country, salary, salary_type, period,
    CASE WHEN period IN ('Monthly', 'Weekly')
          AND regexp_matches(salary, '^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *$')
         THEN TRY_CAST(trim(salary, ' ') AS DOUBLE) * CASE period WHEN 'Monthly' THEN 12 ELSE 52 END
    END AS scaled,
    CASE WHEN regexp_matches(salary, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]*)$')
         THEN CASE WHEN regexp_replace(salary, '[.][0-9]*$', '') IN ('', '+', '-') THEN 0
                   ELSE TRY_CAST(regexp_replace(salary, '[.][0-9]*$', '') AS INTEGER) END
    END AS whole
  FROM periods
),
annual AS (
  SELECT respondent, country, salary, salary_type, period,
    CASE WHEN period IN ('Monthly', 'Weekly') THEN
      CASE WHEN scaled IS NULL THEN NULL
           WHEN isnan(scaled) THEN 0
           WHEN scaled >= 2147483647 THEN 2147483647
           WHEN scaled <= -2147483648 THEN -2147483648
           ELSE CAST(trunc(scaled) AS INTEGER) END
    ELSE whole END AS annual_salary
  FROM parts
)
"""

ANNUALIZED_SALARIES_SELECT_SQL = ANNUALIZED_SALARIES_SQL + """
SELECT respondent, country, period, annual_salary FROM annual
"""

# Usable salaries that yield no annual amount, with the reason.
SALARY_QUARANTINE_SQL = ANNUALIZED_SALARIES_SQL + """
SELECT respondent, country, salary, salary_type,
       CASE WHEN (period IS NULL OR period NOT IN ('Monthly', 'Weekly'))
                 AND regexp_matches(salary, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]*)$')
            THEN 'out_of_range' ELSE 'not_a_number' END AS reason
FROM annual
WHERE annual_salary IS NULL
"""

# Count, min, max and half-up mean of annual salary per cleaned country.
SALARY_STATS_BODY_SQL = ANNUALIZED_SALARIES_SQL + """,
stats AS (
  SELECT country,
         CAST(count(annual_salary) AS BIGINT) AS n,
         min(annual_salary) AS min_salary,
         max(annual_salary) AS max_salary,
         CAST(sum(annual_salary) AS HUGEINT) AS s
  FROM annual
  GROUP BY country
)
"""

SALARY_STATS_SQL = SALARY_STATS_BODY_SQL + """
SELECT country, n, min_salary, max_salary,
       CASE WHEN n = 0 THEN NULL
            ELSE sign(s) * ((abs(s) * 200 + n) // (2 * n)) / 100.0 END AS mean_salary
FROM stats
"""

# Usable raw salaries per cleaned country, plus a total row.
SALARY_COUNTS_SQL = """
WITH counted AS (
  SELECT replace(country, ',', '') AS country
  FROM survey_responses
  WHERE salary IS NOT NULL AND salary NOT IN ('NA', '0')
)
SELECT country, CAST(count(*) AS BIGINT) AS n, false AS is_total FROM counted GROUP BY country
UNION ALL
SELECT NULL AS country, CAST(count(*) AS BIGINT) AS n, true AS is_total FROM counted
"""

# The count report as numbered lines.
COUNT_REPORT_LINES_SQL = f"""
WITH counts AS ({SALARY_COUNTS_SQL})
SELECT CAST(row_number() OVER (ORDER BY is_total DESC, country ASC NULLS FIRST) AS INTEGER) AS line_no,
       CASE WHEN is_total THEN 'Total,' || CAST(n AS VARCHAR)
            ELSE coalesce(country, 'null') || ',' || CAST(n AS VARCHAR) END AS line
FROM counts
"""

# The statistics report as numbered lines; means use JVM double text.
STATS_REPORT_LINES_SQL = f"""
WITH s AS ({SALARY_STATS_SQL}),
t AS (SELECT *, CAST(abs(mean_salary) AS VARCHAR) AS mtext FROM s)
SELECT CAST(row_number() OVER (ORDER BY country ASC NULLS FIRST) AS INTEGER) AS line_no,
       coalesce(country, 'null') || ',' || CAST(n AS VARCHAR) || ','
       || coalesce(CAST(min_salary AS VARCHAR), 'null') || ','
       || coalesce(CAST(max_salary AS VARCHAR), 'null') || ','
       || CASE WHEN mean_salary IS NULL THEN 'null'
               WHEN abs(mean_salary) >= 1e7 THEN
                 CASE WHEN mean_salary < 0 THEN '-' ELSE '' END
                 || substr(split_part(mtext, '.', 1), 1, 1) || '.'
                 || coalesce(nullif(rtrim(substr(split_part(mtext, '.', 1), 2) || split_part(mtext, '.', 2), '0'), ''), '0')
                 || 'E' || CAST(length(split_part(mtext, '.', 1)) - 1 AS VARCHAR)
               ELSE CAST(mean_salary AS VARCHAR) END AS line
FROM t
"""

# Missing markers and unusable values, one row per issue.
SURVEY_QUALITY_REPORT_SQL = ANNUALIZED_SALARIES_SQL + """
SELECT 'salary_null' AS issue, CAST(count(*) FILTER (WHERE salary IS NULL) AS BIGINT) AS n FROM survey_responses
UNION ALL SELECT 'salary_na', CAST(count(*) FILTER (WHERE salary = 'NA') AS BIGINT) FROM survey_responses
UNION ALL SELECT 'salary_zero', CAST(count(*) FILTER (WHERE salary = '0') AS BIGINT) FROM survey_responses
UNION ALL SELECT 'salary_unparsed', CAST(count(*) FILTER (WHERE annual_salary IS NULL) AS BIGINT) FROM annual
UNION ALL SELECT 'period_unknown', CAST(count(*) FILTER (WHERE salary_type IS NOT NULL
          AND salary_type NOT IN ('Yearly', 'Monthly', 'Weekly', 'NA')) AS BIGINT) FROM survey_responses
UNION ALL SELECT 'country_null', CAST(count(*) FILTER (WHERE country IS NULL) AS BIGINT) FROM survey_responses
UNION ALL SELECT 'country_na', CAST(count(*) FILTER (WHERE country = 'NA') AS BIGINT) FROM survey_responses
"""

# Ten countries with most usable salaries.
TOP_COUNTRIES_BY_RESPONDENTS_SQL = """
WITH c AS (
  SELECT replace(country, ',', '') AS country, CAST(count(*) AS BIGINT) AS n
  FROM survey_responses
  WHERE salary IS NOT NULL AND salary NOT IN ('NA', '0') AND country IS NOT NULL
  GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, country ASC) AS INTEGER) AS rank, country, n
FROM c
ORDER BY n DESC, country ASC
LIMIT 10
"""

# Survey export lines parsed into records.
SURVEY_CSV_SCAN_SQL = """
WITH headers AS (SELECT file_id, line AS header FROM survey_csv_lines WHERE line_no = 0),
records AS (
  SELECT l.file_id, l.line_no,
         regexp_extract_all(',' || l.line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS f
  FROM survey_csv_lines l LEFT JOIN headers h USING (file_id)
  WHERE l.line <> '' AND (h.header IS NULL OR l.line <> h.header)
),
fields AS (
  SELECT file_id, line_no, f[1] AS f1, f[2] AS f2, f[3] AS f3, f[4] AS f4, f[5] AS f5 FROM records
)
SELECT file_id, line_no,
""" + ",\n".join(
    f"""  CASE WHEN {c} = '' THEN NULL
       WHEN length({c}) >= 2 AND starts_with({c}, '"') AND ends_with({c}, '"')
         THEN replace(substr({c}, 2, length({c}) - 2), '""', '"')
       ELSE {c} END AS {name}"""
    for c, name in [("f1", "respondent"), ("f2", "country"), ("f3", "salary"),
                    ("f4", "salary_type"), ("f5", "employment")]
) + "\nFROM fields\n"

# Respondents whose record appears on two or more export lines.
SURVEY_RESUBMISSIONS_SQL = f"""
WITH r AS ({SURVEY_CSV_SCAN_SQL})
SELECT respondent,
       CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT (country, salary, salary_type, employment)) AS BIGINT) AS distinct_records,
       arg_min(file_id, (file_id, line_no)) AS first_file_id,
       arg_min(line_no, (file_id, line_no)) AS first_line_no
FROM r
WHERE respondent IS NOT NULL
GROUP BY respondent
HAVING count(*) >= 2
"""


# Statistics per cleaned country and pay period.
SALARY_STATS_BY_PERIOD_SQL = ANNUALIZED_SALARIES_SQL + """
SELECT country, period,
       CAST(count(annual_salary) AS BIGINT) AS n,
       min(annual_salary) AS min_salary,
       max(annual_salary) AS max_salary,
       CASE WHEN count(annual_salary) = 0 THEN NULL
            ELSE sign(sum(annual_salary)) * ((abs(CAST(sum(annual_salary) AS HUGEINT)) * 200 + count(annual_salary))
                 // (2 * count(annual_salary))) / 100.0 END AS mean_salary
FROM annual
GROUP BY country, period
"""


# Salary statistics per country of the records in the export lines.
SALARY_REPORT_FROM_EXPORT_SQL = f"""
WITH survey_responses AS (
  SELECT respondent, nullif(country, '') AS country, nullif(salary, '') AS salary,
         nullif(salary_type, '') AS salary_type
  FROM ({SURVEY_CSV_SCAN_SQL}) AS scanned
)
SELECT * FROM ({SALARY_STATS_SQL}) AS stats
"""

# The last complete record of each respondent.
SURVEY_CURRENT_RECORDS_SQL = f"""
WITH scanned AS ({SURVEY_CSV_SCAN_SQL}),
complete AS (
  SELECT s.* FROM scanned s JOIN (SELECT DISTINCT file_id, line_no, line FROM survey_csv_lines) l USING (file_id, line_no)
  WHERE nullif(respondent, '') IS NOT NULL
    AND len(regexp_extract_all(',' || l.line, ',("(?:[^"]|"")*"|[^,]*)', 1)) >= 5
)
SELECT DISTINCT respondent, nullif(country, '') AS country, nullif(salary, '') AS salary,
       nullif(salary_type, '') AS salary_type, nullif(employment, '') AS employment, file_id, line_no
FROM complete
QUALIFY rank() OVER (PARTITION BY respondent ORDER BY file_id DESC, line_no DESC) = 1
"""

# Annual salary by country and years of coding, with totals.
SALARY_BY_EXPERIENCE_SQL = ANNUALIZED_SALARIES_SQL + """,
known AS (
  SELECT a.country, s.years_coding AS experience, a.annual_salary
  FROM annual a JOIN (SELECT DISTINCT respondent, years_coding FROM survey_responses) s USING (respondent)
  WHERE a.annual_salary IS NOT NULL
)
SELECT CASE grouping(country) * 2 + grouping(experience)
         WHEN 0 THEN 'country_experience' WHEN 1 THEN 'country' WHEN 2 THEN 'experience' ELSE 'all' END AS level,
       country, experience, count(*) AS n,
       sign(sum(annual_salary)) * ((abs(CAST(sum(annual_salary) AS HUGEINT)) * 200 + count(*))
         // (2 * count(*))) / 100.0 AS mean_salary,
       quantile_disc(annual_salary, 0.5) AS median_salary
FROM known
GROUP BY GROUPING SETS ((country, experience), (country), (experience), ())
HAVING count(*) > 0
"""

# Annual salaries by the finest group of at least ten respondents.
SURVEY_PUBLIC_RELEASE_SQL = ANNUALIZED_SALARIES_SQL + """,
people AS (
  SELECT a.country, s.employment, s.years_coding, a.annual_salary
  FROM annual a JOIN survey_responses s ON a.respondent = s.respondent WHERE a.annual_salary IS NOT NULL
),
first AS (SELECT *, count(*) OVER (PARTITION BY country, employment, years_coding) >= 10 AS ok FROM people),
second AS (SELECT *, count(*) OVER (PARTITION BY country, employment) >= 10 AS ok2 FROM first WHERE NOT ok),
third AS (SELECT *, count(*) OVER (PARTITION BY country) >= 10 AS ok3 FROM second WHERE NOT ok2),
fourth AS (SELECT *, count(*) OVER () >= 10 AS ok4 FROM third WHERE NOT ok3)
SELECT country, employment, years_coding, annual_salary, 0 AS withheld FROM first WHERE ok
UNION ALL SELECT country, employment, NULL, annual_salary, 1 FROM second WHERE ok2
UNION ALL SELECT country, NULL, NULL, annual_salary, 2 FROM third WHERE ok3
UNION ALL SELECT NULL, NULL, NULL, annual_salary, 3 FROM fourth WHERE ok4
"""
