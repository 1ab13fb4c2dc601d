"""Mixing sources to target token counts by entropy balancing.

Each document gets a rate, the expected number of its copies in the mix.  Of
all rates that give a source its target, those closest to one copy each in
relative entropy have the form ``exp(multiplier * length)``, cut off at the
highest rate allowed.  The multipliers, one per source, solve the convex dual.  It
needs only how many documents of each length a source has, and each Newton step is an
aggregation over those counts.  Rates then become whole copies, document length by
document length from the longest down, so that what rounding takes from one length the
next ones give back.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from survrate.llm.ranking import hashed_place, with_positions
from survrate.llm.tables import stored
from survrate.llm.words import SPACE_PATTERN, SPACES


def word_count(text: str):
    """Number of words of a whole text; 0 for a null text."""
    trimmed = F.btrim(F.col(text), F.lit(SPACES))
    return F.when(F.coalesce(trimmed, F.lit("")) == "", 0).otherwise(
        F.size(F.split(trimmed, SPACE_PATTERN))).cast("long")


def source_targets(totals: DataFrame, weights: list[float], budget: float,
                   max_rate: float) -> DataFrame:
    """Targets for ``totals`` (``source``, ``source_size``).

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``budget`` times all sizes in proportion.  No target exceeds ``max_rate``
    times its source's size; the excess is shared again in the same way.
    The level at which the shares add up is found by passes over the sources, of
    which each settles at least one more source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = stored(totals.select(
        "*",
        F.get(cycle, (F.row_number().over(order) - 1) % len(weights)).alias("_weight"),
        (F.col("source_size") * float(max_rate)).alias("_most"),
    ), "mix-sources")
    level, full = 0.0, F.lit(False)
    whole = float(ranked.agg(F.sum("source_size")).first()[0] or 0) * min(budget, max_rate)
    capped = -1
    while True:
        row = ranked.agg(
            F.count_if(full).alias("n"),
            F.coalesce(F.sum(F.when(full, F.col("_most"))), F.lit(0.0)).alias("taken"),
            F.coalesce(F.sum(F.when(~full, F.col("_weight"))), F.lit(0.0)).alias("weight"),
        ).first()
        if row.n == capped or not row.weight:
            break
        capped, level = row.n, (whole - row.taken) / row.weight
        full = F.col("_weight") * level >= F.col("_most")
    target = F.least(F.col("_most"), F.col("_weight") * level)
    return ranked.select("source", "source_size", target.alias("target"))


def solve_multipliers(cells: DataFrame, max_rate: float, steps: int = 100) -> DataFrame:
    """``source`` and the ``multiplier`` at which its rates give its target.

    ``cells`` has ``source``, ``length`` (relative to the source's mean), ``docs`` and
    ``goal`` (the target in mean lengths).  Every Newton step is one aggregation over the
    cells of all sources, which gives the dual's gradient and slope.  A step that leaves
    the bracket which earlier ones have proved is replaced by halving or doubling.
    """
    nothing = F.lit(None).cast("double")
    state = stored(cells.select("source").distinct().select(
        "source", F.lit(0.0).alias("at"), nothing.alias("low"), nothing.alias("high"), F.lit(False).alias("done")),
        "mix-steps")
    at, low, high = F.col("at"), F.col("low"), F.col("high")
    log_rate = F.least(at * F.col("length"), F.lit(math.log(max_rate)))
    words = F.col("docs") * F.col("length") * F.exp(log_rate)
    for _ in range(steps):
        if state.where("not done").isEmpty():
            break
        sums = cells.alias("c").join(state.alias("s"), F.col("c.source").eqNullSafe(F.col("s.source"))).groupBy(
            "s.source", "at", "low", "high", "done").agg(
            F.first("goal").alias("goal"), F.sum(words).alias("got"),
            F.sum(F.when(log_rate < math.log(max_rate), words * F.col("length"))).alias("slope"))
        short = F.col("got") < F.col("goal")
        near = (F.abs(F.col("got") - F.col("goal")) <= 1e-9 * F.col("goal")) | F.coalesce(high - low < 1e-12, F.lit(False))
        bracketed = sums.withColumn("done", F.col("done") | near).withColumns(
            {"low": F.when(short, at).otherwise(low), "high": F.when(short, high).otherwise(at)})
        step = at + F.try_divide(F.col("goal") - F.col("got"), F.col("slope"))
        inside = F.coalesce(step > low, low.isNull()) & F.coalesce(step < high, high.isNull()) & step.isNotNull()
        other = F.when(high.isNull(), F.greatest(at * 2, F.lit(1.0))).when(
            low.isNull(), F.least(at * 2, F.lit(-1.0))).otherwise((low + high) / 2)
        state = stored(bracketed.select(
            "source", F.when(F.col("done"), at).when(inside, step).otherwise(other).alias("at"), "low", "high", "done"),
            "mix-steps")
    return state.select("source", F.col("at").alias("multiplier"))


def plan_copies(cells: pd.DataFrame, max_rate: float) -> pd.DataFrame:
    """Copies for each length of one source.

    ``cells`` has ``size``, ``docs`` (documents of that size), and the source's
    ``target`` and ``multiplier``.  Each of them gets ``copies``, and ``extra`` of them one more.
    """
    cells = cells.sort_values("size", ascending=False)
    size, docs = cells["size"].to_numpy(float), cells["docs"].to_numpy(float)
    words, target = float((size * docs).sum()), float(cells["target"].iloc[0])
    if not words:
        rate = np.zeros(len(size))
    elif target >= max_rate * words:
        rate = np.full(len(size), max_rate)
    else:
        length = size / (words / docs.sum())
        rate = np.minimum(np.exp(np.minimum(cells["multiplier"].iloc[0] * length, 700)), max_rate)
    copies = np.zeros(len(size))
    owed = 0.0  # words
    for i, (own, n, r) in enumerate(zip(size, docs, rate)):
        if own:
            owed += own * n * r
            copies[i] = min(max(np.rint(owed / own), 0), n * np.floor(max_rate))
            owed -= own * copies[i]
    each = np.floor(copies / docs)
    return cells.assign(copies=each.astype("int64"), extra=(copies - each * docs).astype("int64"))


def mix_sources(docs: DataFrame, weights: Iterable[float] = (3, 1, 2), budget: float = 1.5,
                max_rate: float = 2.0, seed: int = 1, text: str = "text") -> DataFrame:
    """Add to each document how often it goes into the mix.

    The new columns are ``size`` (words), ``source_size``, ``target`` and
    ``copies``; input columns of these names are replaced.  A source's words in
    the mix come as near its target as whole copies allow: within half its longest
    document, and mostly within half its shortest.  Which documents of one length get an extra
    copy is a matter of a seeded hash, so reruns agree.  Texts without words, null
    ones included, are not taken.  Rows without a source form one source, the
    last.  Repeated rows count as documents of their own.  An empty table gives an
    empty mix.
    """
    added = ["size", "source_size", "target", "copies"]
    docs = docs.drop(*[name for name in added if name != text])
    columns = docs.columns
    sized = docs.withColumn("size", word_count(text))
    lengths = stored(sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("docs")), "mix-lengths")
    totals = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size"))
    targets = source_targets(totals, list(weights), budget, max_rate)
    same_source = F.col("l.source").eqNullSafe(F.col("t.source"))
    counts = lengths.groupBy("source").agg(F.sum("docs").alias("source_docs"))
    cells = stored(
        lengths.alias("l").join(
            targets.alias("t").join(counts.alias("n"), F.col("t.source").eqNullSafe(F.col("n.source"))), same_source,
        ).select("l.source", "size", "docs", "source_size", "target", "source_docs"), "mix-cells")
    mean = F.col("source_size") / F.col("source_docs")
    # A source that is taken as often as allowed, or has no words, needs no multiplier.
    open_cells = cells.where((F.col("source_size") > 0) & (F.col("target") < max_rate * F.col("source_size"))).select(
        "source", "docs", (F.col("size") / mean).alias("length"), (F.col("target") / mean).alias("goal"))
    multipliers = solve_multipliers(open_cells, max_rate)
    cells = cells.alias("c").join(multipliers.alias("m"), F.col("c.source").eqNullSafe(F.col("m.source")), "left").select(
        "c.source", "size", "docs", "source_size", "target", "multiplier")
    planned = stored(
        cells.groupBy("source").applyInPandas(
            lambda own: plan_copies(own, max_rate),
            "source string, size long, docs long, source_size long, target double, "
            "multiplier double, copies long, extra long",
        ).select(_cell("source", "size").alias("_cell"), "source_size", "target",
                 F.col("copies").alias("_each"), F.col("extra").alias("_extra")),
        "mix-copies")
    rows = lengths.agg(F.sum("docs")).first()[0] or 0
    ranked = with_positions(
        sized.withColumn("_cell", _cell("source", "size")).withColumn("_place", hashed_place(seed, "doc_id")),
        "_cell", "_place", ["doc_id"], rows, "_rank", "_docs")
    copies = F.col("_each") + (F.col("_rank") < F.col("_extra")).cast("long")
    return ranked.join(planned, "_cell").select(
        *columns, "size", "source_size", "target", copies.alias("copies"))


def _cell(source: str, size: str):
    """One text for a source and a length, different for a null source."""
    return F.concat_ws(" ", F.col(size), F.concat(F.lit("="), F.col(source)))
