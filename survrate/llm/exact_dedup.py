"""Exact duplicates by merging runs of digests in a tree.

Each partition of the documents becomes a run: one row per different text, with the
identifier that stays and how many rows it stands for.  In every round, eight runs at a
time are merged into one.  A text never meets more than eight rows of itself in a merge,
however many copies it has.  Only digests are moved, never texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from survrate.llm.tables import stored

#: Runs that are merged into one.
FAN_IN = 8

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Texts count as equal if all of these agree.
_SAME = ["digest", "check", "length"]


def _merged_runs(runs: DataFrame, keep: str) -> DataFrame:
    """Merge ``runs`` until one is left: ``_SAME``, ``keep_id`` and ``group_size``."""
    stays = F.max("keep_id") if keep == "largest" else F.min("keep_id")
    best = stays.alias("keep_id"), F.sum("group_size").alias("group_size")
    last = runs.agg(F.max("run")).first()[0] or 0
    while last >= FAN_IN:
        merged = runs.groupBy(F.expr(f"run div {FAN_IN}").alias("run"), *_SAME).agg(*best)
        runs = stored(merged.sortWithinPartitions("run", *_SAME), "digest-runs")
        last //= FAN_IN
    return stored(runs.groupBy(*_SAME).agg(*best).sortWithinPartitions(*_SAME), "digest-runs")


def exact_duplicates(docs: DataFrame, keep: str = "smallest", text: str = "text") -> DataFrame:
    """Find the rows with equal texts and the one of each group that stays.

    Texts are equal when they are identical with A-Z in lower case; a null text counts
    as an empty one.  The row with the ``smallest`` or the ``largest`` doc_id stays.
    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``
    and ``text_sha256`` (of the text in lower case).

    Repeated rows are copies of each other; all that carry the doc_id that stays are
    ``kept``.  A row without a doc_id stays only where no row of its group has one.
    An empty table gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    body = F.translate(F.coalesce(text, F.lit("")), _CAPITALS, _SMALL)
    digests = stored(
        docs.select("doc_id", body.alias("_body")).select(
            "doc_id", F.unhex(F.sha2("_body", 256)).alias("digest"), F.xxhash64("_body").alias("check"),
            F.octet_length("_body").alias("length")), "digests")
    runs = digests.select(
        F.spark_partition_id().alias("run"), *_SAME, F.col("doc_id").alias("keep_id"), F.lit(1).alias("group_size"))
    groups = _merged_runs(runs, keep)
    return digests.join(groups, _SAME).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
