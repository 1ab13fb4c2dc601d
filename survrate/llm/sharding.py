"""Shards that all match the mixture of sources.

Rows are shuffled by a seeded hash and ranked within their source.  A row's
fractional rank is its rank over the size of its source, so any stretch of the
order by fractional rank holds the sources in their overall proportions.  The
order is cut into shards of equal row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from survrate.llm.ranking import hashed_place, with_positions


def interleave(docs: DataFrame, shards: int = 16, seed: int = 1, key: str = "doc_id",
               source: str = "source") -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (the row's place in its shard, from 0).

    Shard sizes differ by one row at most.  Reruns agree.  Rows without a source
    form a source of their own; repeated rows are dealt like others, and which of
    two equal rows comes first does not matter.  An empty table stays empty.
    Input columns named ``shard`` or ``slot`` are replaced; names that start with
    ``_`` are reserved.
    """
    rows = docs.count()
    columns = [name for name in docs.columns if name not in ("shard", "slot")]
    # Equal keys fall in one slice of the order: the other columns spread them.
    spread = [F.col(name) for name, kind in docs.select(columns).dtypes
              if kind in ("string", "bigint", "int") and name != "text"]
    shuffled = (
        docs.select(columns)
        .withColumn("_source", F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")))
        .withColumn("_place", hashed_place(seed, *spread))
    )
    ranked = with_positions(shuffled, "_source", "_place", [key], rows, "_rank", "_source_rows")
    # The phase keeps the only rows of small sources from all meeting at one place.
    phased = ranked.withColumn(
        "_place", (F.col("_rank") + hashed_place(seed, "_source")) / F.col("_source_rows"),
    ).withColumn("_all", F.lit(0))
    placed = with_positions(phased, "_all", "_place", ["_source", key], rows, "_at", "_rows")
    return placed.withColumn("shard", F.expr(f"int(_at * {shards} div _rows)")).withColumn(
        "slot", F.expr(f"_at - (shard * _rows + {shards - 1}) div {shards}"),
    ).select(*columns, "shard", "slot")
