"""Survey analytics: usable salaries, annual amounts and per-country reports.

All functions take the survey with its answers as text (see
``survrate.sources.tables.survey_as_text``) and return lazy DataFrames.
Per-country aggregates are partial-then-final hash aggregates, so the country
that holds a quarter of all rows is combined map-side before any shuffle.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from survrate.functions.numeric import round_half_up
from survrate.functions.salary import (
    DEFAULT_PERIOD,
    PERIODS_PER_YEAR,
    annualize_salary,
    is_usable_salary,
    pay_period,
    quarantine_reason,
    strip_commas,
)
from survrate.storage import materialize, stored

# Pay periods the form offers; anything else is an unknown period.
KNOWN_PERIODS = [DEFAULT_PERIOD, *PERIODS_PER_YEAR.keys(), "NA"]


def valid_salary_rows(survey: DataFrame, *more: str) -> DataFrame:
    """Respondents with a usable salary, commas removed from country and salary.

    The usability test runs on the cleaned salary, so ``0,`` is dropped while
    ``00``, ``0.00`` and words are kept.  ``more`` names columns to carry along.
    """
    cleaned = survey.select(
        "respondent",
        strip_commas(F.col("country")).alias("country"),
        strip_commas(F.col("salary")).alias("salary"),
        "salary_type",
        *more,
    )
    return cleaned.filter(is_usable_salary(F.col("salary")))


def annualized_salaries(survey: DataFrame, *more: str) -> DataFrame:
    """One row per usable respondent with the 32-bit annual amount (or NULL)."""
    valid = valid_salary_rows(survey, *more)
    period = pay_period(F.col("salary_type"))
    return valid.select(
        "respondent",
        "country",
        period.alias("period"),
        annualize_salary(F.col("salary"), period).alias("annual_salary"),
        *more,
    )


def salary_quarantine(survey: DataFrame) -> DataFrame:
    """Usable salaries that yield no annual amount, with the reason."""
    valid = valid_salary_rows(survey)
    period = pay_period(F.col("salary_type"))
    annual = annualize_salary(F.col("salary"), period)
    return valid.filter(annual.isNull()).select(
        "respondent",
        "country",
        "salary",
        "salary_type",
        quarantine_reason(F.col("salary"), period).alias("reason"),
    )


def counted_rows(survey: DataFrame) -> DataFrame:
    """Rows counted by the count report: raw salary usable, country cleaned."""
    return survey.filter(is_usable_salary(F.col("salary"))).select(
        strip_commas(F.col("country")).alias("country")
    )


def count_by_key(df: DataFrame, key: str = "country") -> DataFrame:
    """Rows per key as ``(key, n)``; a NULL key is its own group."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def salary_counts(survey: DataFrame) -> DataFrame:
    """Usable salaries per cleaned country, plus one total row.

    The total is summed from the per-country counts (one row per country), so
    the input is scanned and shuffled once; an empty input still reports a
    total of 0.
    """
    counts = count_by_key(counted_rows(survey))
    per_country = counts.select("country", F.col("n").cast("long").alias("n"), F.lit(False).alias("is_total"))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n")).select(
        F.lit(None).cast("string").alias("country"), "n", F.lit(True).alias("is_total")
    )
    return per_country.unionByName(total)


def salary_stats(survey: DataFrame) -> DataFrame:
    """Count, min, max and mean (half up, 2 decimals) of annual salary per
    cleaned country; a country with no amount has n = 0 and NULL statistics."""
    annual = annualized_salaries(survey)
    v = F.col("annual_salary")
    return annual.groupBy("country").agg(
        F.count(v).alias("n"),
        F.min(v).alias("min_salary"),
        F.max(v).alias("max_salary"),
        round_half_up(F.avg(v), 2).alias("mean_salary"),
    )


def salary_stats_by_period(survey: DataFrame) -> DataFrame:
    """Annual salary statistics per cleaned country and pay period, to check
    the monthly and weekly conversions against yearly answers."""
    annual = annualized_salaries(survey)
    v = F.col("annual_salary")
    return annual.groupBy("country", "period").agg(
        F.count(v).alias("n"),
        F.min(v).alias("min_salary"),
        F.max(v).alias("max_salary"),
        round_half_up(F.avg(v), 2).alias("mean_salary"),
    )


def top_countries_by_respondents(survey: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` countries with most usable salaries, ties by country name.

    The per-country counts are already one row per country, and ``limit``
    after ``orderBy`` is planned as a top-k that keeps ``k`` rows per task.
    """
    counts = count_by_key(counted_rows(survey).filter(F.col("country").isNotNull()))
    top = counts.orderBy(F.desc("n"), F.asc("country")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("n"), F.asc("country")))
    return top.select(rank.cast("int").alias("rank"), "country", F.col("n").cast("long").alias("n"))


def salary_quantiles_by_country(survey: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of annual salary per country.

    ``percentile_approx`` merges mergeable quantile summaries map-side, so the
    hot country costs no single-task sort; its rank error is ``1/accuracy``.
    """
    annual = annualized_salaries(survey).filter(F.col("annual_salary").isNotNull())
    q = F.percentile_approx("annual_salary", [0.25, 0.5, 0.75], accuracy)
    agg = annual.groupBy("country").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(
        "country",
        "n",
        F.col("q")[0].cast("int").alias("p25"),
        F.col("q")[1].cast("int").alias("p50"),
        F.col("q")[2].cast("int").alias("p75"),
    )


def salary_outliers_by_country(survey: DataFrame, fence: float = 1.5, accuracy: int = 10000) -> DataFrame:
    """Annual salaries outside their country's Tukey fences, for review.

    The fences are ``p25 - fence * IQR`` and ``p75 + fence * IQR`` from the
    approximate quartiles of ``salary_quantiles_by_country`` (exact for
    countries with fewer than ``accuracy`` amounts).  The quartile table has
    one row per country; joining it back keeps every amount where it is.
    """
    quartiles = salary_quantiles_by_country(survey, accuracy).select(
        "country", "p25", "p75",
        (F.col("p25") - F.lit(fence) * (F.col("p75") - F.col("p25"))).alias("low_fence"),
        (F.col("p75") + F.lit(fence) * (F.col("p75") - F.col("p25"))).alias("high_fence"))
    annual = annualized_salaries(survey).filter(F.col("annual_salary").isNotNull())
    joined = annual.join(quartiles, annual["country"].eqNullSafe(quartiles["country"])).drop(quartiles["country"])
    v = F.col("annual_salary")
    side = F.when(v < F.col("low_fence"), F.lit("low")).when(v > F.col("high_fence"), F.lit("high"))
    return joined.select("respondent", "country", "annual_salary", "p25", "p75", "low_fence", "high_fence",
                         side.alias("side")).filter(F.col("side").isNotNull())


def survey_quality_report(survey: DataFrame) -> DataFrame:
    """Counts of missing markers and unusable values, one row per issue.

    All issues are counted in a single scan with conditional counts, then
    unpivoted, so every issue appears even when its count is zero.
    """
    salary = F.col("salary")
    period = F.col("salary_type")
    country = F.col("country")
    cleaned = strip_commas(salary)
    annual = annualize_salary(cleaned, pay_period(period))
    issues = {
        "salary_null": salary.isNull(),
        "salary_na": salary == "NA",
        "salary_zero": salary == "0",
        "salary_unparsed": is_usable_salary(cleaned) & annual.isNull(),
        "period_unknown": period.isNotNull() & ~period.isin(*KNOWN_PERIODS),
        "country_null": country.isNull(),
        "country_na": country == "NA",
    }
    counts = survey.agg(*[
        F.count(F.when(cond, F.lit(1))).alias(name) for name, cond in issues.items()
    ])
    stacked = ", ".join(f"'{name}', `{name}`" for name in issues)
    return counts.selectExpr(f"stack({len(issues)}, {stacked}) as (issue, n)").select(
        "issue", F.col("n").cast("long").alias("n")
    )


def survey_resubmissions(records: DataFrame) -> DataFrame:
    """Respondents whose record sits on more than one export line.

    ``records`` are parsed export records with ``file_id, line_no``.  Distinct
    answer tuples are counted on a struct, where NULLs compare equal.
    """
    answers = F.struct("country", "salary", "salary_type", "employment")
    first = F.min(F.struct("file_id", "line_no"))
    agg = records.filter(F.col("respondent").isNotNull()).groupBy("respondent").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(answers).alias("distinct_records"),
        first.alias("first"),
    )
    return agg.filter(F.col("copies") >= 2).select(
        "respondent",
        "copies",
        F.col("distinct_records").cast("long").alias("distinct_records"),
        F.col("first.file_id").alias("first_file_id"),
        F.col("first.line_no").alias("first_line_no"),
    )


def current_records(records: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """The last complete record of each respondent, by file and line.

    ``records`` come from ``judge_survey_lines``; ``known`` is an earlier result to
    bring up to date.  Which files were loaded first, or twice, makes no difference.
    """
    columns = ["respondent", "country", "salary", "salary_type", "employment", "file_id", "line_no"]
    rows = records.filter("complete").select(columns)
    if known is not None:
        rows = rows.unionByName(known.select(columns))
    last = F.max(F.struct("file_id", "line_no", *columns[1:5])).alias("last")
    return rows.groupBy("respondent").agg(last).select("respondent", "last.*").select(columns)


# Totals of ``salary_by_experience``: the level and the columns that it groups by.
EXPERIENCE_LEVELS = {
    "country_experience": ["country", "experience"], "country": ["country"], "experience": ["experience"], "all": []}


def salary_by_experience(survey: DataFrame) -> DataFrame:
    """Annual salary per country and years of coding, with totals of both and overall.

    The median is the lower one of an even number.  It is found from counts per
    amount: first the run of 65,536 amounts that holds it, then its place in that
    run, so that no task orders all amounts of a group.
    """
    group = ["level", "country", "experience"]
    known = annualized_salaries(survey, "years_coding").filter(F.col("annual_salary").isNotNull())
    counts = known.groupBy("country", F.col("years_coding").alias("experience"), "annual_salary").agg(
        F.count(F.lit(1)).alias("rows"))
    levels = F.explode(F.array(*[
        F.struct(F.lit(level).alias("level"),
                 *[(F.col(c) if c in kept else F.lit(None).cast("string")).alias(c) for c in group[1:]])
        for level, kept in EXPERIENCE_LEVELS.items()])).alias("group")
    amounts = materialize(
        counts.select(levels, "annual_salary", "rows").select("group.*", "annual_salary", "rows")
        .groupBy(*group, "annual_salary").agg(F.sum("rows").alias("rows"))
        .withColumn("run", F.shiftright("annual_salary", 16)))
    runs = amounts.groupBy(*group, "run").agg(
        F.sum("rows").alias("rows"),
        F.sum(F.col("annual_salary").cast("decimal(38,0)") * F.col("rows")).alias("amount"))
    whole = Window.partitionBy(*group)
    upto = F.sum("rows").over(whole.orderBy("run").rowsBetween(Window.unboundedPreceding, 0))
    placed = runs.select(
        *group, "run", "rows", upto.alias("upto"), F.sum("rows").over(whole).alias("n"),
        F.sum("amount").over(whole).alias("amount"))
    middle = placed.withColumn("place", F.expr("(n + 1) div 2 - (upto - rows)")).filter("place between 1 and rows").select(
        *[F.col(c).alias(f"_{c}") for c in [*group, "run"]], "n", "place",
        round_half_up(F.col("amount").cast("double") / F.col("n"), 2).alias("mean_salary"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*group, "run"]]
    inside = Window.partitionBy(*group).orderBy("annual_salary").rowsBetween(Window.unboundedPreceding, 0)
    return (amounts.join(middle, same).withColumn("upto", F.sum("rows").over(inside))
            .filter("place > upto - rows and place <= upto")
            .select(*group, "n", "mean_salary", F.col("annual_salary").alias("median_salary")))


#: The smallest group of like respondents that is published.
RELEASE_GROUP = 10


def public_release(survey: DataFrame, smallest: int = RELEASE_GROUP) -> DataFrame:
    """Annual salaries in groups of at least ``smallest`` respondents who look alike.

    Groups by country, employment and experience are published if large enough.  The
    respondents left over are grouped without experience, then by country alone, then
    all together; what a group leaves out is NULL and counted in ``withheld``.  Fewer
    than ``smallest`` respondents at the end are not published.  NULL is a value of its
    own in each column.

    Groups are told apart on their counts, a table with one row per combination.
    """
    keys = ["country", "employment", "years_coding"]
    people = annualized_salaries(survey, "employment", "years_coding").filter("annual_salary IS NOT NULL").select(
        *keys, "annual_salary")
    groups = people.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).withColumn(
        "withheld", F.when(F.col("n") >= smallest, F.lit(0)))
    for left_out in (1, 2):
        alike = Window.partitionBy(*keys[:-left_out])
        rest = F.sum(F.when(F.col("withheld").isNull(), F.col("n"))).over(alike)
        groups = groups.withColumn("withheld", F.coalesce("withheld", F.when(rest >= smallest, F.lit(left_out))))
    groups = stored(groups, "release-groups")
    rest = groups.filter("withheld IS NULL").agg(F.sum("n")).first()[0] or 0
    if rest >= smallest:
        groups = groups.fillna(len(keys), ["withheld"])
    published = groups.filter("withheld IS NOT NULL").select(*[F.col(key).alias(f"_{key}") for key in keys], "withheld")
    same = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys]
    shown = [F.when(F.col("withheld") < len(keys) - i, F.col(key)).alias(key) for i, key in enumerate(keys)]
    return people.join(published, reduce(and_, same)).select(*shown, "annual_salary", "withheld")
