"""How text filters overlap, and what each removes in every order of applying them.

A document is reduced to the set of filters that it fails.  Counts of these sets add up
to the result of any order, so that no filter ever runs again.

The filter for repeated texts needs the whole table.  A counting Bloom filter, whose
sketches of all partitions are merged, first clears the texts that occur once.  Only
those that may be repeated are grouped by their full text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from survrate.llm.tables import stored

#: A: too few words.  B: too many repeated words.  C: too many capitals.  D: signs.  E: a repeated text.
FILTERS = "ABCDE"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
SIGNS = b"#$%&*|"

_CAPITALS = bytes(range(65, 91))
#: Bytes that continue a code point in UTF-8.
_CONTINUED = bytes(range(0x80, 0xC0))
_REPEATED = 1 << FILTERS.index("E")

#: Counters per document, up to the largest sketch; beyond it, fewer texts are cleared early.
COUNTERS_PER_ROW = 16
MAX_COUNTERS = 1 << 26
SEGMENT = 1 << 16


def failed_filters(body: bytes) -> int:
    """The filters A to D that a text fails, as bits."""
    words = body.split()
    capitals = len(body) - len(body.translate(None, _CAPITALS))
    letters = len(body.translate(None, _CONTINUED))
    failed = (
        len(words) < MIN_WORDS,
        100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
        100 * capitals > MAX_CAPITALS_PERCENT * letters,
        len(body.translate(None, SIGNS)) < len(body))
    return sum(1 << i for i, fails in enumerate(failed) if fails)


def _judged(docs: DataFrame, part: str, text: str) -> DataFrame:
    """``doc_id``, ``part``, ``mask`` of the filters A to D and ``hash`` of the text."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masks = [failed_filters(body.as_py()) for body in batch.column("body")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), pa.array(masks, pa.int32()), batch.column("hash")],
                ["doc_id", "part", "mask", "hash"])

    body = F.coalesce(text, F.lit(""))
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(part, F.lit("")).alias("part"),
        F.xxhash64(body).alias("hash"), body.cast("binary").alias("body"),
    ).mapInArrow(judge, "doc_id long, part string, mask int, hash long")


def _places(hashes: np.ndarray, counters: int) -> np.ndarray:
    """The two counters of each hash."""
    halves = hashes.astype(np.int64, copy=False).view(np.uint64)
    return np.stack([halves & np.uint64(counters - 1), (halves >> np.uint64(32)) & np.uint64(counters - 1)])


def _sketch(hashes: DataFrame, rows: int) -> np.ndarray:
    """A counting Bloom filter of ``hash``: 0, 1 or 2 (twice or more) in each counter.

    Each task sketches its own rows and lists the counters it has raised.  Segments of
    the sketch are then merged apart from each other.
    """
    counters = SEGMENT
    while counters < min(rows * COUNTERS_PER_ROW, MAX_COUNTERS):
        counters *= 2

    def sketch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            first, second = _places(frame["hash"].to_numpy(), counters)
            # A text whose two counters are one raises it once.
            raised = np.concatenate([first, second[second != first]])
            at, count = np.unique(raised, return_counts=True)
            bounds = np.flatnonzero(np.diff(at // SEGMENT, prepend=np.uint64(counters)))
            for start, end in zip(bounds, [*bounds[1:], len(at)]):
                own = at[start:end]
                yield pd.DataFrame({
                    "segment": [int(own[0]) // SEGMENT], "once": [(own[count[start:end] == 1] % SEGMENT).astype("u2").tobytes()],
                    "more": [(own[count[start:end] > 1] % SEGMENT).astype("u2").tobytes()]})

    def merge(frame: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(SEGMENT, np.uint8)
        for once, more in zip(frame["once"], frame["more"]):
            at = np.frombuffer(once, "u2")
            total[at] = np.minimum(total[at] + 1, 2)
            total[np.frombuffer(more, "u2")] = 2
        return pd.DataFrame({"segment": [frame["segment"].iloc[0]], "counters": [total.tobytes()]})

    merged = hashes.mapInPandas(sketch, "segment int, once binary, more binary").groupBy("segment").applyInPandas(
        merge, "segment int, counters binary")
    whole = np.zeros(counters, np.uint8)
    # At most MAX_COUNTERS bytes.
    for row in merged.collect():
        whole[row.segment * SEGMENT:(row.segment + 1) * SEGMENT] = np.frombuffer(row.counters, np.uint8)
    return whole


def _later_copies(docs: DataFrame, judged: DataFrame, text: str) -> DataFrame:
    """``doc_id`` of the documents whose text a smaller doc_id has as well."""
    sketch = docs.sparkSession.sparkContext.broadcast(_sketch(judged.select("hash"), judged.count()))

    @F.pandas_udf("boolean")
    def may_repeat(hashes: pd.Series) -> pd.Series:
        first, second = _places(hashes.to_numpy(), len(sketch.value))
        return pd.Series((sketch.value[first] > 1) & (sketch.value[second] > 1))

    body = F.coalesce(text, F.lit(""))
    possible = docs.select(F.col("doc_id").cast("long").alias("doc_id"), body.alias("body")).where(
        may_repeat(F.xxhash64("body")))
    lowest = stored(
        possible.groupBy("body").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
        .where("low < high").select(F.sha2("body", 256).alias("digest"), "low"), "repeated-texts")
    return possible.select("doc_id", F.sha2("body", 256).alias("digest")).join(lowest, "digest").where(
        "doc_id > low").select("doc_id").distinct()


def _steps(spark) -> DataFrame:
    """One row per order of the filters and step: its filter and the ones before it, as bits."""
    rows = []
    for order in permutations(FILTERS):
        bits = [1 << FILTERS.index(name) for name in order]
        rows += [("".join(order), i + 1, bits[i], sum(bits[:i])) for i in range(len(bits))]
    return spark.createDataFrame(rows, "filter_order string, step int, own int, earlier int")


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source", text: str = "text") -> DataFrame:
    """Count what each filter removes in every order of applying all five.

    Returns one row per ``part`` (a value of that column; null is the empty string),
    ``filter_order`` and ``step``, from 1, zeros included.  ``kept`` documents are left
    after the step and ``removed`` ones go in it; ``redundant`` ones fail its filter but
    went earlier, and ``unique_fails`` fail no other.  ``good_lost`` and ``toxic_lost``
    count those of the removed whose label ``quality`` or ``toxic`` is 1.  ``shapley`` sums
    what the filter removes over all orders.

    A null text counts as an empty one.  Repeated rows are counted each, but are no
    repeated texts to each other if they share their doc_id; a row without a doc_id
    isn't one either.  Of several labels of a doc_id, a 1 counts.  An empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    judged = stored(_judged(docs, part, text), "judged-texts")
    copies = stored(_later_copies(docs, judged, text), "later-copies").withColumn("repeated", F.lit(_REPEATED))
    labelled = stored(labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"),
        F.max((F.col("toxic") == 1).cast("int")).alias("toxic")), "labels")
    mask = F.col("mask").bitwiseOR(F.coalesce("repeated", F.lit(0)))
    counts = judged.join(copies, "doc_id", "left").join(labelled, "doc_id", "left").groupBy(
        "part", mask.alias("mask")).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
        F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))

    own, earlier = F.col("mask").bitwiseAND(F.col("own")), F.col("mask").bitwiseAND(F.col("earlier"))
    here = (own != 0) & (earlier == 0)
    # A set of k filters is met first by each of them in a k-th of all orders.
    first = F.lit(factorial(len(FILTERS))) / F.greatest(F.bit_count("mask"), F.lit(1))

    def total(condition, value="n"):
        return F.sum(F.when(condition, F.col(value) if isinstance(value, str) else value).otherwise(0)).cast("long")

    # The steps are a fixed table of 600 rows, and no part has more than 32 sets of filters.
    return counts.crossJoin(F.broadcast(_steps(spark))).groupBy("part", "filter_order", "step").agg(
        total((own == 0) & (earlier == 0)).alias("kept"), total(here).alias("removed"),
        total((own != 0) & (earlier != 0)).alias("redundant"), total(F.col("mask") == F.col("own")).alias("unique_fails"),
        total(here, "good").alias("good_lost"), total(here, "toxic").alias("toxic_lost"),
        total(own != 0, F.col("n") * first).alias("shapley"))
