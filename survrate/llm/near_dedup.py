"""Near-duplicate documents by circulant MinHash.

A document is the set of its word shingles.  Two permutations make all
coordinates of its signature: the first scatters the shingles, the second is
shifted by one more place for each coordinate.  Documents whose signatures
agree in a whole band are candidates, and a link needs the exact Jaccard
similarity of the full sets.

Only links that join something are looked for.  Documents with equal sets are
one node.  Each node is first compared with the smallest node of each of its
buckets.  Where that leaves a bucket in several parts, the nodes outside its
largest part are compared with all others there that are of a like size, in blocks,
so that no bucket is too large for a task and no linked pair in a bucket is passed over.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from survrate.llm.components import smallest_reachable
from survrate.llm.tables import stored
from survrate.llm.words import overlap, shingles

#: With these, a pair at a similarity of 0.8 misses every band once in 300,000 times.
BANDS = 32
BAND_ROWS = 5
#: Nodes of one bucket that a task compares with as many others, and their shingles, at most.
BLOCK_NODES = 1_000
BLOCK_SHINGLES = 2_000_000


def _permuted(values: np.ndarray, *keys: int) -> np.ndarray:
    """A permutation of the 32-bit numbers, in place."""
    for key, shift in zip(keys, (16, 15, 16)):
        values ^= values >> np.uint32(shift)
        values *= np.uint32(key)
    values ^= values >> np.uint32(16)
    return values


def band_hashes(members: np.ndarray) -> np.ndarray:
    """One 64-bit hash per band for a set of 64-bit shingle hashes."""
    scattered = _permuted(members.astype(np.uint32), 0x21F0AAAD, 0x735A2D97)
    shifts = np.arange(BANDS * BAND_ROWS, dtype=np.uint32)[:, None]
    lowest = np.full(len(shifts), 0xFFFFFFFF, np.uint32)
    for start in range(0, len(members), 512):
        shifted = scattered[None, start:start + 512] + shifts
        np.minimum(lowest, _permuted(shifted, 0x7FEB352D, 0x846CA68B).min(axis=1), out=lowest)
    rows = lowest.reshape(BANDS, BAND_ROWS).astype(np.uint64)
    total = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in rows.T:
        total = (total ^ row) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total.view(np.int64)


def _members(body: bytes, size: int) -> np.ndarray:
    # On bytes, only A-Z change.
    return shingles(body.lower(), size)


def _profiles(docs: DataFrame, text: str, size: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` (equal for equal sets) and ``bands``."""
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, bands = [], [], []
            for value in batch.column("_body"):
                members = _members(value.as_py(), size)
                counts.append(len(members))
                keys.append(_set_key(members) if len(members) else None)
                bands.append(band_hashes(members) if len(members) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "bands"])

    body = docs.select("doc_id", F.coalesce(text, F.lit("")).cast("binary").alias("_body"))
    return body.mapInArrow(
        profile, "doc_id long, n_shingles long, set_key binary, bands array<long>")


def _set_key(members: np.ndarray) -> bytes:
    """128 bits that depend on the set only."""
    scrambled = members * np.uint64(0xD6E8FEB86659FD93)
    scrambled ^= scrambled >> np.uint64(32)
    return np.array([members.sum(dtype=np.uint64), (scrambled * scrambled).sum(dtype=np.uint64)]).tobytes()


def _similar(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    if 100 * min(len(left), len(right)) < percent * max(len(left), len(right)):
        return False
    both = overlap(left, right)
    return 100 * both >= percent * (len(left) + len(right) - both)


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (``node``, ``hub``) whose full sets are similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, hub_set = None, None
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                if right.as_py() != hub:
                    hub = right.as_py()
                    hub_set = _members(hub, size)
                keep.append(_similar(_members(left.as_py(), size), hub_set, percent))
            yield batch.select(["node", "hub"]).filter(pa.array(keep, pa.bool_()))

    left = texts.withColumnRenamed("body", "left")
    right = texts.select(F.col("node").alias("hub"), F.col("body").alias("right"))
    return pairs.join(left, "node").join(right, "hub").select(
        "node", "hub", "left", "right").mapInArrow(compare, "node long, hub long")


def _links_inside(block: pd.DataFrame, size: int, percent: int) -> pd.DataFrame:
    """Links between parts of one block of a bucket, as few as join the same nodes.

    A pair that shares an earlier band is left to the bucket of that band.
    """
    block = block.sort_values(["node", "inner"], ascending=[True, False]).drop_duplicates("node")
    nodes, inner = block["node"].to_numpy(), block["inner"].to_numpy()
    parts = block["part"].to_numpy().copy()
    sets = [_members(body, size) for body in block["body"]]
    sizes = np.array([len(own) for own in sets])
    bands = np.stack(block["bands"].to_numpy())
    band = int(block["band"].iloc[0])
    links = []
    for i in np.flatnonzero(inner):
        near = (parts != parts[i]) & (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i]))
        near &= ~(bands[:, :band] == bands[i, :band]).any(axis=1)
        for j in np.flatnonzero(near):
            if parts[i] != parts[j] and _similar(sets[i], sets[j], percent):
                links.append((nodes[i], nodes[j]))
                parts[parts == parts[j]] = parts[i]
    return pd.DataFrame(links, columns=["node", "hub"], dtype="int64")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80,
                    text: str = "text") -> DataFrame:
    """Find groups of documents linked by similar texts.

    Texts are compared as sets of ``size``-word shingles with A-Z in lower case;
    documents are linked if the intersection has ``percent`` per cent of the
    union or more.  Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest doc_id reachable over links, itself included)
    and ``kept`` (whether the row is that document).

    A shorter text has its whole sequence of words as its one shingle.  A null
    text or one without words has no shingles and is linked with nothing.
    Repeated rows get equal results.  A row without a doc_id takes part in its
    group, but never names one; alone, it has no ``component_id`` and is kept.
    Rows that share a doc_id but not their text are compared by one of the texts.
    An empty table gives an empty result.
    """
    profiles = stored(_profiles(docs, text, size), "near-profiles")
    nodes = stored(
        profiles.where("set_key is not null and doc_id is not null").groupBy("set_key").agg(
            F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"),
            F.first("bands").alias("bands")),
        "near-nodes")
    placed = nodes.select("node", "n_shingles", F.posexplode("bands").alias("band", "bucket"))

    # Written out before the join, which can then split a bucket that very many share.
    buckets = stored(
        placed.groupBy("bucket").agg(
            F.min("node").alias("hub"), F.min_by("n_shingles", "node").alias("hub_size"),
            F.count(F.lit(1)).alias("nodes")).where("nodes > 1"), "near-hubs")
    members = stored(placed.join(buckets, "bucket"), "near-buckets")
    close = 100 * F.least("n_shingles", "hub_size") >= percent * F.greatest("n_shingles", "hub_size")
    pairs = members.where(close & (F.col("node") != F.col("hub"))).select("node", "hub").distinct()
    wanted = members.select("node").distinct()
    texts = stored(
        docs.select(F.col("doc_id").alias("node"), F.col(text).alias("_text")).join(wanted, "node")
        .groupBy("node").agg(F.min("_text").alias("_text"))
        .select("node", F.col("_text").cast("binary").alias("body")),
        "near-texts")
    links = stored(_confirmed(pairs, texts, size, percent), "near-links")
    parts = smallest_reachable(links, "node", "hub")

    more = _links_between_parts(members, parts, nodes, texts, size, percent)
    groups = smallest_reachable(links.unionByName(stored(more, "near-links")), "node", "hub")
    of_set = stored(
        nodes.select("set_key", "node").join(groups, "node", "left").select(
            "set_key", F.coalesce("component", "node").alias("_group")), "near-sets")
    component = F.coalesce("_group", "doc_id")
    return profiles.drop("bands").join(of_set, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"))


def _links_between_parts(members: DataFrame, parts: DataFrame, nodes: DataFrame, texts: DataFrame,
                         size: int, percent: int) -> DataFrame:
    """Links that join parts of a bucket which its smallest node did not join."""
    named = members.where("nodes > 2").join(parts, "node", "left").select(
        "node", "n_shingles", "band", "bucket", F.coalesce("component", "node").alias("part"))
    main = stored(
        named.groupBy("bucket", "part").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("bucket").agg(
            F.max_by("part", F.struct("n", "part")).alias("main"), F.sum("n").alias("n_all"),
            F.max("n").alias("n_main"))
        .where("n_main < n_all"), "near-parts")
    split = named.join(main, "bucket")
    # The sizes of linked sets are in the same range or in neighbouring ones.
    width = max(math.log(100 / percent) * 1.0001, 0.01)
    sized = split.withColumn("range", F.floor(F.log("n_shingles") / width))
    row = ["node", "n_shingles", "band", "bucket", "part"]
    both = stored(
        sized.where("part != main").select(*row, "range", F.lit(True).alias("inner")).unionByName(
            sized.select(*row, F.explode(F.expr("sequence(range - 1, range + 1)")).alias("range"),
                         F.lit(False).alias("inner"))), "near-ranges")

    def blocks(side: str) -> Column:
        size = F.when(F.col("inner") if side == "inner" else ~F.col("inner"), F.col("n_shingles"))
        return F.greatest(F.count(size) / BLOCK_NODES, F.sum(size) / BLOCK_SHINGLES)

    counts = stored(
        both.groupBy("bucket", "range").agg(
            F.ceil(blocks("inner")).cast("int").alias("inner_blocks"),
            F.ceil(blocks("other")).cast("int").alias("other_blocks")).where("inner_blocks > 0"), "near-blocks")
    placed, own = both.join(counts, ["bucket", "range"]), F.abs(F.hash("node").cast("long"))
    columns = ["node", "band", "bucket", "range", "part", "inner"]
    roles = placed.where("inner").select(
        *columns, (own % F.col("inner_blocks")).alias("i"),
        F.explode(F.expr("sequence(0L, other_blocks - 1L)")).alias("j"),
    ).unionByName(placed.where("not inner").select(
        *columns, F.explode(F.expr("sequence(0L, inner_blocks - 1L)")).alias("i"),
        (own % F.col("other_blocks")).alias("j"),
    ))
    filled = roles.join(nodes.select("node", "bands"), "node").join(texts, "node")
    return filled.groupBy("bucket", "range", "i", "j").applyInPandas(
        lambda block: _links_inside(block, size, percent), "node long, hub long")


def without_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80,
                            text: str = "text") -> DataFrame:
    """One document of each group of near-duplicates, with all its columns.

    The one with the smallest doc_id stays, once if the row is repeated.  Different
    texts are judged apart even if they share a doc_id or have none.
    """
    # The row goes along in one column, so that no name of its own can clash.
    keyed = docs.select(
        F.xxhash64("doc_id", text).alias("_row"), "doc_id", F.col(text).alias("_text"), F.struct(*docs.columns).alias("_all"))
    rows = keyed.select("_row", "doc_id").distinct()
    groups = near_duplicates(keyed.select(F.col("_row").alias("doc_id"), "_text"), size, percent, "_text").select(
        F.col("doc_id").alias("_row"), "component_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    kept = groups.join(rows, "_row").groupBy("component_id").agg(first.alias("first")).select("first._row")
    return keyed.join(kept, "_row", "left_semi").dropDuplicates(["doc_id", "_text"]).select("_all.*")
