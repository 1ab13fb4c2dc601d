"""Row numbers follow from what rows hold, not from where they are."""

import pytest
from pyspark.sql import functions as F

from survrate.operators import ordering
from survrate.operators.ordering import number_rows, sorted_ranges
from survrate.sources import reports


def mixed(spark, seed):
    """Made-up rows with ties and many equal rows, in an order that depends on the seed."""
    rows = spark.range(3000).select(
        F.when(F.col("id") < 1000, 7).otherwise(F.col("id") % 50).alias("key"), (F.col("id") % 4).alias("value"))
    return rows.orderBy(F.rand(seed)).repartition(3 + seed)


def test_ranges_do_not_depend_on_the_input_order(spark):
    def ranges(df):
        parts = sorted_ranges(df, [F.col("key")], repeats=True, num_partitions=6)
        return sorted(tuple(row) for row in parts.select("key", "value", F.spark_partition_id()).collect())

    # Few enough rows to be sampled whole, so that the bounds agree.
    first = ranges(mixed(spark, 1).dropDuplicates())
    assert first == ranges(mixed(spark, 2).dropDuplicates())
    assert len({part for *_, part in first}) > 3


@pytest.mark.parametrize("repeats", [False, True])
def test_numbers_are_dense_and_sorted(spark, repeats):
    df = mixed(spark, 1)
    rows = number_rows(df, [F.desc("key"), F.asc("value")], "n", start=1, repeats=repeats).orderBy("n").collect()
    assert [row.n for row in rows] == list(range(1, 3001))
    assert [(row.key, row.value) for row in rows] == sorted(
        [(row.key, row.value) for row in df.collect()], key=lambda row: (-row[0], row[1]))


def test_equal_rows_are_split_between_ranges(spark):
    rows = sorted_ranges(spark.range(4000).select(F.lit(1).alias("key")), [F.col("key")], True, 4)
    assert rows.select(F.spark_partition_id()).distinct().count() > 1 and rows.count() == 4000


def test_written_predictions_are_the_numbered_lines(spark, tmp_path, monkeypatch):
    # Made-up predictions, one of them repeated more often than a task writes out at once.
    monkeypatch.setattr(ordering, "COPIES", 100)
    scored = spark.range(900).select(
        F.when(F.col("id") < 450, "u").otherwise(F.concat(F.lit("u"), F.col("id") % 90)).alias("user_id"),
        F.lit("i").alias("item_id"), F.lit(2.5).alias("prediction"))
    reports.write_predictions(scored, str(tmp_path / "lines"))
    written = [line for part in sorted((tmp_path / "lines").glob("part-*")) for line in part.read_text().splitlines()]
    assert written == [row.line for row in reports.prediction_report_lines(scored).orderBy("line_no").collect()]
    assert len(written) == 900
