"""Streaming jobs: results equal the batch answer, and a restart from the
checkpoint (or a replayed batch) neither loses nor duplicates rows."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from oracle_check import assert_same_rows
from survrate.sources.csv_lines import parse_rating_lines, parse_survey_lines
from survrate.streaming import aggregates as AG
from survrate.streaming import ingest as I
from survrate.streaming import jobs, stream_sql
from survrate.streaming.tables import BatchTable


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("job,query", [
    (jobs.survey_counts_stream, stream_sql.SURVEY_COUNTS_STREAM_SQL),
    (jobs.item_mean_ratings_stream, stream_sql.ITEM_MEAN_RATINGS_STREAM_SQL),
    (jobs.daily_item_rating_counts_stream, stream_sql.DAILY_ITEM_RATING_COUNTS_STREAM_SQL),
    (jobs.survey_lines_ingest_stream, stream_sql.SURVEY_LINES_INGEST_STREAM_SQL),
    (jobs.rating_lines_ingest_stream, stream_sql.RATING_LINES_INGEST_STREAM_SQL),
    (jobs.review_burst_sessions_stream, stream_sql.REVIEW_BURST_SESSIONS_STREAM_SQL),
])
def test_stream_equals_batch(spark, job, query, tmp_path):
    folder = data_dir("odd")
    assert_same_rows(job(spark, folder, output=str(tmp_path / "out")), folder, query)


def split_into_files(spark, df, folder, parts):
    """Write ``df`` as ``parts`` Parquet files, one per row range."""
    numbered = df.withColumn("__k", F.monotonically_increasing_id())
    bounds = numbered.agg(F.min("__k"), F.max("__k")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    paths = []
    for p in range(parts):
        chunk = numbered.filter((F.col("__k") >= lo + p * step) & (F.col("__k") < lo + (p + 1) * step)).drop("__k")
        path = os.path.join(folder, f"part{p}")
        chunk.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def move_parquet(src_dir, dst_dir, name):
    for f in os.listdir(src_dir):
        if f.endswith(".parquet"):
            os.replace(os.path.join(src_dir, f), os.path.join(dst_dir, name))


def test_item_means_resume_and_replay(spark, sf001, tmp_path):
    train = spark.read.parquet(f"{sf001}/rating_train.parquet")
    staged = split_into_files(spark, train, str(tmp_path / "staged"), 3)
    source = tmp_path / "source"
    source.mkdir()
    table = BatchTable(str(tmp_path / "table"), jobs.ITEM_MEANS_SCHEMA)
    checkpoint = str(tmp_path / "ck")

    def run():
        stream = AG.file_stream(spark, str(source), "*.parquet", train.schema)
        AG.run_to_end(AG.item_means(stream), table, checkpoint)

    move_parquet(staged[0], str(source), "a.parquet")
    run()
    move_parquet(staged[1], str(source), "b.parquet")
    run()
    # Forget that the last batch committed: the restart replays it.
    commits = os.path.join(checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    run()
    move_parquet(staged[2], str(source), "c.parquet")
    run()
    expected = train.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"))
    got = table.read_latest(spark, ["item_id"])
    assert got.count() == expected.count()
    joined = got.join(expected.withColumnRenamed("n", "n2").withColumnRenamed("mean_rating", "m2"), "item_id")
    bad = joined.filter((F.col("n") != F.col("n2")) | (F.abs(F.col("mean_rating") - F.col("m2")) > 1e-9))
    assert bad.count() == 0


def stage_by_file(spark, lines, folder):
    paths = []
    for fid in sorted(r.file_id for r in lines.select("file_id").distinct().collect()):
        path = os.path.join(folder, f"f{fid}")
        lines.filter(F.col("file_id") == fid).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_survey_ingest_resume(spark, tmp_path):
    folder = data_dir("sf0.1")
    lines = spark.read.parquet(f"{folder}/survey_csv_lines.parquet")
    staged = stage_by_file(spark, lines, str(tmp_path / "staged"))
    assert len(staged) >= 2
    landing = tmp_path / "landing"
    landing.mkdir()
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    half = len(staged) // 2
    for i, path in enumerate(staged[:half]):
        move_parquet(path, str(landing), f"{i:04d}.parquet")
    I.await_done(I.start_survey_ingest(spark, str(landing), out, ck))
    for i, path in enumerate(staged[half:], start=half):
        move_parquet(path, str(landing), f"{i:04d}.parquet")
    I.await_done(I.start_survey_ingest(spark, str(landing), out, ck))
    got = I.survey_records(spark, out)
    assert rows(got) == rows(parse_survey_lines(lines))


def test_rating_ingest_quarantine(spark, tmp_path):
    folder = data_dir("odd")
    lines = spark.read.parquet(f"{folder}/rating_lines.parquet")
    staged = stage_by_file(spark, lines, str(tmp_path / "staged"))
    landing = tmp_path / "landing"
    landing.mkdir()
    for i, path in enumerate(staged):
        move_parquet(path, str(landing), f"{i:04d}.parquet")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    I.await_done(I.start_rating_ingest(spark, str(landing), out, ck))
    parsed = parse_rating_lines(lines)
    ok = parsed.filter("status = 'ok'").select("file_id", "line_no", "user_id", "item_id", "rating")
    assert rows(I.ingested_ratings(spark, out)) == rows(ok)
    bad = parsed.filter("status = 'rejected'").select("file_id", "line_no")
    assert rows(I.quarantined_lines(spark, out)) == rows(lines.join(bad, ["file_id", "line_no"]).select("file_id", "line_no", "line"))


def test_ingest_replays_a_batch_and_headers_sent_twice(spark, tmp_path):
    # Made-up export lines: one file's header comes twice, and its last line alone.
    header, landing = "user,item,stars", tmp_path / "landing"
    landing.mkdir()
    batches = [[(1, 0, header), (1, 1, "a,x,1")], [(1, 0, header), (1, 2, "b,x,2"), (1, 3, "bad")],
               [(1, 4, "c,x,3"), (1, 5, header)]]
    for i, lines in enumerate(batches):
        path = tmp_path / f"staged-{i}"
        spark.createDataFrame(lines, I.LINES_SCHEMA).coalesce(1).write.parquet(str(path))
        move_parquet(str(path), str(landing), f"{i}.parquet")
    out, checkpoint = str(tmp_path / "out"), tmp_path / "checkpoint"

    def ingest():
        I.await_done(I.start_rating_ingest(spark, str(landing), out, str(checkpoint), files_per_trigger=1))
        return rows(I.ingested_ratings(spark, out)), rows(I.quarantined_lines(spark, out))

    expected = [(1, 1, "a", "x", 1.0), (1, 2, "b", "x", 2.0), (1, 4, "c", "x", 3.0)], [(1, 3, "bad")]
    assert ingest() == expected
    # Without its commit, the last batch counts as cut off after its rows were written.
    for name in ("2", ".2.crc"):
        (checkpoint / "commits" / name).unlink()
    assert ingest() == expected
    assert len(list((tmp_path / "out" / "ratings" / "batch_id=2").glob("attempt=*"))) == 2


def test_compaction_keeps_latest_values(spark, sf001, tmp_path):
    train = spark.read.parquet(f"{sf001}/rating_train.parquet")
    staged = split_into_files(spark, train, str(tmp_path / "staged"), 5)
    source = tmp_path / "source"
    source.mkdir()
    for i, path in enumerate(staged):
        move_parquet(path, str(source), f"{i}.parquet")
    table = BatchTable(str(tmp_path / "table"), jobs.ITEM_MEANS_SCHEMA)
    stream = AG.file_stream(spark, str(source), "*.parquet", train.schema, files_per_trigger=1)
    AG.run_to_end(AG.item_means(stream), table, str(tmp_path / "ck"), keys=["item_id"], compact_every=2)
    assert table._latest_snapshot(spark, None)[0] == 3
    expected = train.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"))
    got = table.read_latest(spark, ["item_id"])
    diff = got.join(expected.withColumnRenamed("n", "n2").withColumnRenamed("mean_rating", "m2"), "item_id", "full")
    assert diff.filter((F.col("n") != F.col("n2")) | F.col("n").isNull() | F.col("n2").isNull()
                       | (F.abs(F.col("mean_rating") - F.col("m2")) > 1e-9)).count() == 0


def test_survey_counts_resume(spark, tmp_path):
    survey = spark.read.parquet(f"{data_dir('odd')}/survey_responses.parquet")
    staged = split_into_files(spark, survey, str(tmp_path / "staged"), 2)
    source = tmp_path / "source"
    source.mkdir()
    table = BatchTable(str(tmp_path / "table"), jobs.SURVEY_COUNTS_SCHEMA)
    checkpoint = str(tmp_path / "ck")
    for i, path in enumerate(staged):
        move_parquet(path, str(source), f"{i}.parquet")
        stream = AG.file_stream(spark, str(source), "*.parquet", survey.schema)
        AG.run_to_end(AG.survey_counts(stream), table, checkpoint, keys=["country"], compact_every=1)
    assert_same_rows(table.read_latest(spark, ["country"]), data_dir("odd"), stream_sql.SURVEY_COUNTS_STREAM_SQL)


def test_ingest_jobs_go_on_where_they_stopped(spark, tmp_path):
    lines = spark.read.parquet(f"{data_dir('odd')}/rating_lines.parquet")
    staged = stage_by_file(spark, lines, str(tmp_path / "staged"))
    table, out = tmp_path / "rating_lines.parquet", str(tmp_path / "out")
    table.mkdir()
    half = len(staged) // 2
    for part in (staged[:half], staged[half:], []):
        for path in part:
            move_parquet(path, str(table), f"{os.path.basename(path)}.parquet")
        got = jobs.rating_lines_ingest_stream(spark, str(tmp_path), output=out)
        here = spark.read.parquet(str(table))
        assert rows(got) == rows(parse_rating_lines(here).filter("status = 'ok'").drop("status"))
    assert got.count() > 0


def test_late_ratings_join_bursts(spark, sf001, tmp_path):
    # Three files whose rows are in no order of time.
    train = spark.read.parquet(f"{sf001}/rating_train.parquet").orderBy(F.xxhash64("user_id", "rated_at"))
    table, out = tmp_path / "rating_train.parquet", str(tmp_path / "out")
    table.mkdir()
    for i, path in enumerate(split_into_files(spark, train, str(tmp_path / "staged"), 3)):
        move_parquet(path, str(table), f"{i}.parquet")
        got = jobs.review_burst_sessions_stream(spark, str(tmp_path), output=out)
    assert_same_rows(got, sf001, stream_sql.REVIEW_BURST_SESSIONS_STREAM_SQL)
