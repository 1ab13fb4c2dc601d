"""Text quality by how well each of two compression dictionaries fits.

One dictionary is trained on good texts, the other on bad ones.  A whole text is
compressed with both, in short blocks, so that a block finds its matches in the
dictionary and not in the rest of the text.  The difference of the two total
sizes, relative to their sum, says which kind the text resembles.  A logistic
curve, fitted on labelled texts that the dictionaries have not seen, turns the
difference into a score.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from survrate.llm.quality_rules import labelled_sample
from survrate.llm.tables import stored

#: Labelled documents to learn from, at most (give or take chance).
SAMPLE_ROWS = 6_000
DICTIONARY_BYTES = 1 << 16
#: Blocks of text that a dictionary is trained on, at most (give or take chance).
DICTIONARY_BLOCKS = 40_000
BLOCK_BYTES = 150
LEVEL = 3


def fit_curve(values: np.ndarray, labels: np.ndarray, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression, by Newton steps with a slight ridge."""
    design = np.column_stack([np.ones(len(values)), values])
    weights = np.zeros(design.shape[1])
    ridge = np.eye(design.shape[1]) * 1e-3
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (chance - labels) + ridge @ weights
        bend = (design * (chance * (1 - chance))[:, None]).T @ design + ridge
        step = np.linalg.solve(bend, slope)
        weights -= step
        if abs(step).max() < 1e-8:
            break
    return weights


class CompressionScorer:
    """Scores texts with two dictionaries and a fitted curve."""

    def __init__(self, good: bytes, bad: bytes):
        self.good, self.bad = good, bad
        self.weights = np.zeros(2)
        self.compressors = None

    def __getstate__(self):
        return self.__dict__ | {"compressors": None}

    def difference(self, text: str | None) -> float:
        """How much smaller the good dictionary makes a text, relative to both sizes."""
        if self.compressors is None:
            self.compressors = [
                zstandard.ZstdCompressor(
                    level=LEVEL, write_content_size=False, dict_data=zstandard.ZstdCompressionDict(own))
                for own in (self.good, self.bad)]
        blocks = _blocks(text)
        good, bad = (sum(map(len, map(own.compress, blocks))) for own in self.compressors)
        return (bad - good) / (bad + good) if blocks else 0.0

    def scores(self, texts) -> np.ndarray:
        values = np.array([self.difference(text) for text in texts], float)
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + self.weights[1] * values, -30, 30)))


def _blocks(text: str | None) -> list[bytes]:
    body = (text or "").encode()
    return [body[start:start + BLOCK_BYTES] for start in range(0, len(body), BLOCK_BYTES)]


def _dictionary(blocks: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        # Too few or too uniform to train on: the different blocks are the dictionary.
        return b"".join(dict.fromkeys(blocks))


def learn_dictionaries(texts: DataFrame, label: str) -> CompressionScorer:
    """Train a dictionary on blocks of good texts and one on blocks of bad ones.

    ``texts`` has ``_text`` and ``label``.  The driver gets about ``DICTIONARY_BLOCKS``
    blocks of each kind at most, picked evenly from whole texts of any length.
    """
    size = F.ceil(F.octet_length("_text") / BLOCK_BYTES)
    totals = {row[label]: row.blocks for row in texts.groupBy(label).agg(F.sum(size).alias("blocks")).collect()}
    shares = {kind: min(1.0, DICTIONARY_BLOCKS / max(1, totals.get(kind) or 0)) for kind in (1, 0)}

    def pick(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for text, kind in zip(frame["_text"], frame["label"]):
                blocks = _blocks(text)
                # The text alone decides which of its blocks are picked, and where they stand.
                place = zlib.crc32((text or "").encode())
                picked = np.flatnonzero(np.random.default_rng(place).random(len(blocks)) < shares[kind])
                yield pd.DataFrame({
                    "label": kind, "place": place, "number": picked, "block": [blocks[k] for k in picked]})

    rows = texts.where(F.col(label).isin(0, 1)).select("_text", F.col(label).alias("label")).mapInPandas(
        pick, "label int, place long, number long, block binary").collect()
    # Texts in random order, each with its blocks side by side.
    rows.sort(key=lambda row: (row.place, row.number, row.block))
    return CompressionScorer(*[_dictionary([bytes(row.block) for row in rows if row.label == kind]) for kind in (1, 0)])


def score_quality(docs: DataFrame, labels: DataFrame, label: str = "quality",
                  text: str = "text") -> DataFrame:
    """Add ``score``, from 0 to 1, to documents: higher where label 1 is likelier.

    Learns from about 6,000 labelled documents at most, one half for the
    dictionaries and one for the curve, and scores every whole text.  A null text
    scores as an empty one, repeated texts score alike, and without labels every
    score is one half.  An input column named ``score`` is replaced.
    """
    sample = stored(
        labelled_sample(docs.select("doc_id", F.col(text).alias("_text")), labels, label, SAMPLE_ROWS)
        .withColumn(label, F.col(label).cast("int")), "quality-sample")
    for_curve = F.pmod(F.xxhash64(F.lit("curve"), "doc_id"), F.lit(2)) == 0
    scorer = learn_dictionaries(sample.where(~for_curve), label)
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    @F.pandas_udf("double")
    def difference(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([shared.value.difference(text) for text in batch], dtype=float)

    rows = sample.where(for_curve).select(
        difference("_text").alias("x"), F.col(label).alias("y")).orderBy("x", "y").toPandas()
    if len(rows):
        scorer.weights = fit_curve(rows["x"].to_numpy(), rows["y"].to_numpy(float))
    fitted = docs.sparkSession.sparkContext.broadcast(scorer)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(fitted.value.scores(batch))

    return docs.drop(*({"score"} - {text})).withColumn("score", score(F.col(text)))
