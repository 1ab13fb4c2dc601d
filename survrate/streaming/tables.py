"""Tables maintained by streaming queries, one folder per micro-batch.

``BatchTable`` stores each micro-batch's rows under
``batch_id=<id>/attempt=<a>`` and then records the attempt in a small commit
marker under ``_commits``.  Readers see, for every batch, exactly one
committed attempt:

* A write cut short by a stop or a lost executor has no marker and is never
  read.
* A batch replayed after a restart is written again as a new attempt with the
  same rows (it covers the same source offsets); either committed copy may be
  read, and readers always pick the smallest attempt, so the table stays the
  same.

Nothing is overwritten or deleted, so the table never loses a row that a
reader may already have seen.  Two read views:

* ``read_all`` -- every row (append-only tables such as ingested records).
* ``read_latest`` -- per key, the row from the latest batch: the table of
  running aggregates written in update mode, where each batch carries the new
  value of every key it changed.  The view is a partial aggregate
  (``max_by``), so it needs no sort and no single-task step.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.types import StructType

BATCH = "batch_id"
ATTEMPT = "attempt"
UPTO = "upto"

_TYPES = {
    "STRING": T.StringType(), "BIGINT": T.LongType(), "INT": T.IntegerType(),
    "DOUBLE": T.DoubleType(), "DATE": T.DateType(), "TIMESTAMP": T.TimestampType(),
}


def schema_of(spec: str) -> StructType:
    """A flat schema from ``"name TYPE, ..."`` (no session needed)."""
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(T.StructField(name, _TYPES[kind.upper()], True))
    return StructType(fields)


def _new_attempt() -> str:
    # A letter first, so the folder value is never read as a number.
    return "a" + uuid.uuid4().hex


def _missing(err: Exception) -> bool:
    text = str(err)
    return "PATH_NOT_FOUND" in text


class BatchTable:
    def __init__(self, path: str, schema: StructType):
        self.path = path.rstrip("/")
        self.schema = schema

    # ----------------------------------------------------------------- write

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Write the rows of one micro-batch as a new attempt, then commit it."""
        spark = rows.sparkSession
        attempt = _new_attempt()
        rows.select(*self.schema.fieldNames()).write.mode("errorifexists").parquet(
            f"{self.path}/{BATCH}={batch_id}/{ATTEMPT}={attempt}")
        self._commit(spark, "_commits", BATCH, batch_id, attempt)

    def _commit(self, spark: SparkSession, folder: str, key: str, value: int, attempt: str) -> None:
        marker = spark.range(1).select(F.lit(value).cast("long").alias(key), F.lit(attempt).alias(ATTEMPT))
        marker.write.mode("errorifexists").parquet(f"{self.path}/{folder}/{key}_{value}_{attempt}")

    # ------------------------------------------------------------------ read

    def _chosen(self, spark: SparkSession, folder: str, key: str) -> DataFrame:
        """``(key, attempt)``: the smallest committed attempt per value."""
        schema = StructType([T.StructField(key, T.LongType()), T.StructField(ATTEMPT, T.StringType())])
        try:
            marks = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(
                f"{self.path}/{folder}")
        except Exception as err:
            if _missing(err):
                return spark.createDataFrame([], schema)
            raise
        return marks.groupBy(key).agg(F.min(ATTEMPT).alias(ATTEMPT))

    def _read(self, spark: SparkSession, after: int = -1) -> DataFrame:
        """The committed rows of the batches after ``after``."""
        full = StructType(list(self.schema.fields)).add(BATCH, "long").add(ATTEMPT, "string")
        try:
            rows = spark.read.schema(full).parquet(self.path)
        except Exception as err:
            if _missing(err):
                return spark.createDataFrame([], full).drop(ATTEMPT)
            raise
        chosen = self._chosen(spark, "_commits", BATCH).filter(F.col(BATCH) > after)
        return rows.filter(F.col(BATCH) > after).join(chosen, [BATCH, ATTEMPT], "left_semi").drop(ATTEMPT)

    def read_all(self, spark: SparkSession) -> DataFrame:
        return self._read(spark).drop(BATCH)

    def read_all_before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Rows of earlier batches only: what a replay of ``batch_id`` saw."""
        return self._read(spark).filter(F.col(BATCH) < batch_id).drop(BATCH)

    def read_latest(self, spark: SparkSession, keys: list[str]) -> DataFrame:
        """Per key, the row of the latest batch (snapshot rows count as the
        batch they were taken at)."""
        return self._latest(spark, keys, None)

    def read_latest_before(self, spark: SparkSession, keys: list[str], batch_id: int) -> DataFrame:
        """The latest rows as they were before ``batch_id``: what a replay of it sees."""
        return self._latest(spark, keys, batch_id - 1)

    # ------------------------------------------------------------ compaction
    #
    # Without compaction a reader of the latest values scans every batch ever
    # written.  ``compact`` writes the latest row per key as of a batch into
    # ``_snapshot/upto=<id>/attempt=<a>`` and commits it under
    # ``_snapshot_done``; readers start from the newest committed snapshot and
    # add only later batches.  Folders starting with ``_`` are invisible to
    # the batch reader.  Old batch folders can be removed by the table's owner
    # once a snapshot covers them.

    def _latest_snapshot(self, spark: SparkSession, upto: int | None) -> tuple[int, str] | None:
        done = self._chosen(spark, "_snapshot_done", UPTO)
        if upto is not None:
            done = done.filter(F.col(UPTO) <= upto)
        row = done.orderBy(F.desc(UPTO)).limit(1).collect()
        return (row[0][UPTO], row[0][ATTEMPT]) if row else None

    def _latest(self, spark: SparkSession, keys: list[str], upto: int | None) -> DataFrame:
        values = [c for c in self.schema.fieldNames() if c not in keys]
        snap = self._latest_snapshot(spark, upto)
        rows = self._read(spark, -1 if snap is None else snap[0])
        if upto is not None:
            rows = rows.filter(F.col(BATCH) <= upto)
        if snap is not None:
            snap_upto, attempt = snap
            base = spark.read.schema(self.schema).parquet(f"{self.path}/_snapshot/{UPTO}={snap_upto}/{ATTEMPT}={attempt}")
            rows = rows.unionByName(
                base.withColumn(BATCH, F.lit(snap_upto).cast("long")))
        latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("__v"))
        return latest.select(*keys, *[F.col(f"__v.{v}").alias(v) for v in values])

    def compact(self, spark: SparkSession, keys: list[str], upto: int) -> None:
        """Write the latest row per key as of batch ``upto`` as a snapshot."""
        attempt = _new_attempt()
        self._latest(spark, keys, upto).write.mode("errorifexists").parquet(
            f"{self.path}/_snapshot/{UPTO}={upto}/{ATTEMPT}={attempt}")
        self._commit(spark, "_snapshot_done", UPTO, upto, attempt)
