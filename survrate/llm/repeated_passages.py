"""Passages that repeat across documents, by a sparse suffix array.

A suffix array of all word positions would be many times the size of the text.
Here only the suffixes at minimisers are kept: of every few consecutive
positions, the one whose next ``SEED_WORDS`` words have the lowest hash.  The
choice depends on the words alone, so a passage has its suffixes at the same
words wherever it occurs.  Suffixes whose seed is in one document only drop out.

The others are sorted by the words that follow, then by those before.  Each is
compared with its neighbours from other documents, and a match is extended to the
right and to the left.  That settles all suffixes with a neighbour that is alike on
both sides.  For the rest, such as a passage next to a common footer, the windows
around the seed are looked up among those of all suffixes with that seed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from survrate.llm.tables import stored
from survrate.llm.words import mixed, window_hashes, word_hashes

MIN_WORDS = 50
SEED_WORDS = 30


def minimisers(seeds: np.ndarray, span: int) -> np.ndarray:
    """Position of the lowest value in each run of ``span`` values, the first if several."""
    if len(seeds) < span:
        return np.empty(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(seeds, span)
    return np.argmin(windows, axis=1) + np.arange(len(windows))


def _seeds(docs: DataFrame, min_words: int, seed_words: int) -> DataFrame:
    """``doc_id``, ``at`` and ``seed`` of each minimiser."""
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, places, hashes = [], [], []
            for doc_id, body in zip(batch.column("doc_id").to_pylist(), batch.column("body")):
                seeds = window_hashes(word_hashes(body.as_py()), seed_words)
                at = np.unique(minimisers(seeds, min_words - seed_words + 1))
                ids.append(np.full(len(at), doc_id, np.int64))
                places.append(at)
                hashes.append(seeds[at].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(part) if part else [], kind) for part, kind in
                 ((ids, pa.int64()), (places, pa.int32()), (hashes, pa.int64()))],
                ["doc_id", "at", "seed"])

    return docs.mapInArrow(pick, "doc_id long, at int, seed long")


def _as_binary(words: np.ndarray) -> pa.Array:
    """One binary value per row of a table of 32-bit words."""
    ends = np.arange(len(words) + 1, dtype=np.int32) * words.shape[1] * 4
    return pa.Array.from_buffers(
        pa.binary(), len(words), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(words))])


def _words_of(rows: pa.Table | pa.RecordBatch, side: str) -> np.ndarray:
    """The reverse of ``_as_binary``."""
    return np.frombuffer(b"".join(rows.column(side).to_pylist()), np.uint32).reshape(len(rows), -1)


def _suffixes(texts: DataFrame, min_words: int, seed_words: int) -> DataFrame:
    """The suffixes of ``texts`` (``doc_id``, ``body``, ``places``) with the words around their seeds.

    ``right`` has the words after the seed and ``left`` those before it, the nearest
    first, as many as the shortest passage can need.
    """
    reach = min_words - seed_words

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for doc_id, body, places in zip(batch.column("doc_id").to_pylist(), batch.column("body"),
                                            batch.column("places")):
                hashes, at = word_hashes(body.as_py()), places.values.to_numpy()
                # 32 bits of each word, 0 where the text has none.
                words = np.pad(hashes.astype(np.uint32) | np.uint32(1), reach)
                after = words[at[:, None] + (reach + seed_words + np.arange(reach))]
                before = words[at[:, None] + (reach - 1 - np.arange(reach))]
                parts.append((np.full(len(at), doc_id), at, window_hashes(hashes, seed_words)[at], after, before))
            if parts:
                ids, at, seeds, after, before = map(np.concatenate, zip(*parts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(at, pa.int32()), pa.array(seeds.view(np.int64)),
                     _as_binary(after), _as_binary(before)],
                    ["doc_id", "at", "seed", "right", "left"])

    return texts.mapInArrow(around, "doc_id long, at int, seed long, right binary, left binary")


def _judge(rows: pa.Table, min_words: int, seed_words: int) -> pa.Table:
    """Compare each of the sorted suffixes with its neighbours from other documents.

    A match is extended to the right and to the left.  A suffix is ``open`` unless a
    neighbour has all the words around it as well: another document, further away in the
    order, may then share a part that the neighbours do not.  Open suffixes and the first
    of those that are alike keep their words for that.
    """
    ids, at, seed = (rows.column(name).to_numpy() for name in ("doc_id", "at", "seed"))
    right, left = _words_of(rows, "right"), _words_of(rows, "left")
    place = np.arange(len(ids))
    first = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
    run = np.searchsorted(first, place, side="right")
    start, end = at.astype(np.int64) + seed_words, at.astype(np.int64)
    partner = np.zeros(len(ids), np.int64)
    matched, settled, unseen = (np.zeros(len(ids), bool) for _ in range(3))
    for other in (first[run - 1] - 1, np.r_[first, len(ids)][run]):
        missing = (other < 0) | (other == len(ids))
        unseen |= missing
        other = np.where(missing, place, other)
        same = ~missing & (seed == seed[other])
        equal_right, equal_left = right == right[other], left == left[other]
        settled |= same & equal_right.all(axis=1) & equal_left.all(axis=1)
        after = np.logical_and.accumulate(equal_right & (right > 0), axis=1).sum(axis=1)
        before = np.logical_and.accumulate(equal_left & (left > 0), axis=1).sum(axis=1)
        long = same & (after + before + seed_words >= min_words)
        start = np.where(long, np.minimum(start, at - before), start)
        end = np.where(long, np.maximum(end, at + seed_words + after), end)
        partner = np.where(long, ids[other], partner)
        matched |= long
    opened = ~settled | unseen
    alike = (seed[1:] == seed[:-1]) & (right[1:] == right[:-1]).all(axis=1) & (left[1:] == left[:-1]).all(axis=1)
    bare, unmatched = ~(opened | np.r_[True, ~alike]), ~matched
    side = {name: pa.array(rows.column(name).to_pylist(), pa.binary(), mask=bare) for name in ("right", "left")}
    return pa.table({
        "doc_id": ids, "start_word": pa.array(start, mask=unmatched), "end_word": pa.array(end, mask=unmatched),
        "other_doc_id": pa.array(partner, mask=unmatched), "at": at, "seed": seed, "open": opened, **side})


def _compare_sorted(suffixes: DataFrame, min_words: int, seed_words: int) -> DataFrame:
    """``_judge`` for all suffixes of each sorted partition; those at its two ends stay open."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, begun = None, 0
        for batch in batches:
            if not len(batch):
                continue
            rows = pa.Table.from_batches([batch] if rows is None else [*rows.to_batches(), batch]).combine_chunks()
            ids = rows.column("doc_id").to_numpy()
            first = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
            # The suffixes of the last document wait for their next neighbour.
            if len(first) > 2:
                yield from _judge(rows, min_words, seed_words).slice(begun, first[-1] - begun).combine_chunks().to_batches()
                rows, begun = rows.slice(first[-2]), first[-1] - first[-2]
        if rows is not None:
            yield from _judge(rows, min_words, seed_words).slice(begun).combine_chunks().to_batches()

    return suffixes.mapInArrow(compare, (
        "doc_id long, start_word long, end_word long, other_doc_id long, at int, seed long, open boolean, "
        "right binary, left binary"))


def _windows(suffixes: DataFrame, min_words: int, seed_words: int) -> DataFrame:
    """Every window of ``min_words`` words around the seed of each suffix, as a hash."""
    reach = min_words - seed_words

    def rolled(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the first 0, 1, ... words, and whether the text has that many."""
        total, there = [np.zeros(len(words), np.uint64)], [np.ones(len(words), bool)]
        for word in words.T:
            total.append(mixed(total[-1] + word.astype(np.uint64)) + np.uint64(1))
            there.append(there[-1] & (word > 0))
        return np.stack(total), np.stack(there)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            (before, has_left), (after, has_right) = (rolled(_words_of(batch, side)) for side in ("left", "right"))
            # With k words before the seed, there are as many fewer after it.
            whole = has_left & has_right[::-1]
            hashes = mixed(before * np.uint64(3) + after[::-1]).view(np.int64)
            k, row = np.nonzero(whole)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(batch.column("at").to_numpy()[row] - k, pa.int64()),
                 batch.column("seed").take(pa.array(row)), batch.column("open").take(pa.array(row)), pa.array(hashes[k, row])],
                ["doc_id", "start_word", "seed", "open", "window"])

    return suffixes.select("doc_id", "at", "seed", "open", "right", "left").mapInArrow(
        cut, "doc_id long, start_word long, seed long, open boolean, window long")


def _open_matches(compared: DataFrame, min_words: int, seed_words: int) -> DataFrame:
    """Windows that open suffixes share with any other document."""
    seeds = stored(compared.where("open").select("seed").distinct(), "open-seeds")
    windows = stored(
        _windows(compared.where("right is not null").join(seeds, "seed", "left_semi"), min_words, seed_words),
        "passage-windows")
    # Written out before the join, which can then split the rows of a very common passage.
    shared = stored(
        windows.groupBy("seed", "window").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
        .where("low < high"), "shared-windows")
    other = F.when(F.col("doc_id") == F.col("low"), F.col("high")).otherwise(F.col("low"))
    return windows.where("open").join(shared, ["seed", "window"]).select(
        "doc_id", "start_word", (F.col("start_word") + min_words).alias("end_word"), other.alias("other_doc_id"))


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, seed_words: int = SEED_WORDS,
                      text: str = "text") -> DataFrame:
    """Runs of ``min_words`` words or more that another document has as well.

    Returns ``doc_id``, ``start_word`` (from 0), ``end_word`` (excluded) and
    ``other_doc_id``, one of the documents that share words of the run; runs of a
    document that touch are one.  Words must agree exactly, white space need not.
    A passage that only its own document repeats is not listed, nor are repeated
    rows with the same doc_id against each other.  Null and short texts, and rows
    without a doc_id, have no passages.  An empty table gives an empty result.
    """
    bodies = docs.where(F.col("doc_id").isNotNull() & F.col(text).isNotNull()).select(
        "doc_id", F.col(text).cast("binary").alias("body"))
    seeds = _seeds(bodies, min_words, seed_words)
    repeated = stored(
        seeds.groupBy("seed").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
        .where("low < high").select("seed"),
        "passage-seeds")
    places = seeds.join(repeated, "seed", "left_semi").groupBy("doc_id").agg(
        F.collect_set("at").alias("places"))
    suffixes = _suffixes(bodies.join(places, "doc_id"), min_words, seed_words)
    order = ["seed", "right", "left", "doc_id", "at"]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = suffixes.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    compared = stored(_compare_sorted(ranged, min_words, seed_words), "passage-neighbours")
    matches = compared.where("other_doc_id is not null").select(
        "doc_id", "start_word", "end_word", "other_doc_id",
    ).unionByName(_open_matches(compared, min_words, seed_words))

    in_text = Window.partitionBy("doc_id").orderBy("start_word", "end_word")
    earlier = in_text.rowsBetween(Window.unboundedPreceding, -1)
    opens = F.coalesce(F.col("start_word") > F.max("end_word").over(earlier), F.lit(True))
    return (
        matches.withColumn("_opens", opens.cast("int"))
        .withColumn("_run", F.sum("_opens").over(in_text))
        .groupBy("doc_id", "_run")
        .agg(F.min("start_word").alias("start_word"), F.max("end_word").alias("end_word"),
             F.min("other_doc_id").alias("other_doc_id"))
        .drop("_run")
    )
