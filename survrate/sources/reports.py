"""Text reports: render result rows as numbered lines and write them.

Reports are written as text with no header.  Lines are numbered in report
order by ``survrate.operators.ordering.number_rows`` (range partitions plus
offsets), and the writer range-partitions on the line number, so the part
files of the output folder hold the report in order and no single task has to
hold the whole report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from survrate.functions.numeric import java_double_text
from survrate.operators.ordering import number_rows, sorted_ranges

NULL_TEXT = "null"


def text_or_null(c: Column) -> Column:
    """A value as report text: JVM number formatting, NULL written ``null``."""
    return F.coalesce(c.cast("string"), F.lit(NULL_TEXT))


def count_report_lines(counts: DataFrame) -> DataFrame:
    """``Total,<n>`` first, then ``<country>,<n>`` in binary country order
    with a NULL country first (written ``null``)."""
    line = F.when(
        F.col("is_total"), F.concat(F.lit("Total,"), F.col("n").cast("string"))
    ).otherwise(F.concat(text_or_null(F.col("country")), F.lit(","), F.col("n").cast("string")))
    rows = counts.select("is_total", "country", line.alias("line"))
    numbered = number_rows(rows, [F.desc("is_total"), F.asc_nulls_first("country")], "line_no", start=1)
    return numbered.select(F.col("line_no").cast("int").alias("line_no"), "line")


def stats_report_lines(stats: DataFrame) -> DataFrame:
    """``<country>,<n>,<min>,<max>,<mean>`` per country in binary order, a
    NULL country first; NULLs are written ``null`` and the mean in JVM double
    text."""
    line = F.concat_ws(
        ",",
        text_or_null(F.col("country")),
        text_or_null(F.col("n")),
        text_or_null(F.col("min_salary")),
        text_or_null(F.col("max_salary")),
        F.coalesce(java_double_text(F.col("mean_salary")), F.lit(NULL_TEXT)),
    )
    rows = stats.select("country", line.alias("line"))
    numbered = number_rows(rows, [F.asc_nulls_first("country")], "line_no", start=1)
    return numbered.select(F.col("line_no").cast("int").alias("line_no"), "line")


PREDICTION_ORDER = ["user_id", "item_id", "prediction"]


def prediction_line() -> Column:
    return F.concat_ws(", ", F.col("user_id"), F.col("item_id"), java_double_text(F.col("prediction"))).alias("line")


def prediction_report_lines(scored: DataFrame) -> DataFrame:
    """``<user>, <item>, <prediction>`` per scored row, sorted by user then
    item; the true rating is not written."""
    order = [F.asc(c) for c in PREDICTION_ORDER]
    numbered = number_rows(scored.select(*PREDICTION_ORDER), order, "line_no", start=1, repeats=True)
    return numbered.select(F.col("line_no").cast("int").alias("line_no"), *PREDICTION_ORDER, prediction_line())


def write_predictions(scored: DataFrame, path: str) -> str:
    """Write the lines of ``prediction_report_lines`` as a headerless text report, in order.

    Sorted ranges become part files as they are, so lines need no numbers.
    """
    ranges = sorted_ranges(scored.select(*PREDICTION_ORDER), [F.asc(c) for c in PREDICTION_ORDER], repeats=True)
    ranges.select(prediction_line()).write.mode("errorifexists").text(path)
    return path


def layout_report_lines(profiles: DataFrame) -> DataFrame:
    """One line per layout: its label then the size of each partition in
    partition order, comma separated."""
    sizes = F.sort_array(F.collect_list(F.struct("partition_id", "n_rows")))
    agg = profiles.groupBy("layout").agg(sizes.alias("sizes"))
    line = F.concat_ws(",", F.col("layout"), F.array_join(F.transform("sizes", lambda s: s["n_rows"].cast("string")), ","))
    order = F.when(F.col("layout") == "standard", F.lit(0)).otherwise(F.lit(1))
    rows = agg.select("layout", order.alias("o"), line.alias("line"))
    numbered = number_rows(rows, [F.col("o"), F.col("layout")], "line_no", start=1)
    return numbered.select(F.col("line_no").cast("int").alias("line_no"), "layout", "line")


def write_text_report(lines: DataFrame, path: str) -> str:
    """Write numbered lines as a headerless text report, in order."""
    ordered = lines.repartitionByRange("line_no").sortWithinPartitions("line_no")
    ordered.select("line").write.mode("errorifexists").text(path)
    return path
