"""Toxicity of texts from a weighted lexicon.

Texts are folded first: lower case, look-alike letters of other scripts and
digits or signs that stand for letters become plain ones, and one space stands for
whatever separates two words.  An Aho-Corasick automaton then finds all terms and all
exception phrases, in which a term is harmless, in one pass.  The weights of the other
terms are set against the text's length, and a fitted curve turns that into a score.

Terms, weights and exceptions come from labelled documents, the curve from others that
the lexicon has not seen.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from survrate.llm.compression_quality import fit_curve
from survrate.llm.quality_rules import labelled_sample
from survrate.llm.tables import stored

#: Labelled documents to learn from, at most (give or take chance).
SAMPLE_ROWS = 12_000
#: Every so many of them are kept for the curve.
CURVE_SHARE = 4
#: A term must be this many times as frequent among toxic documents.
MIN_RATIO = 6.0
MIN_DOCS = 4

# Cyrillic and Greek letters that look like Latin ones, then digits read as letters.
_LOOKALIKES = "авеіјкмнорсѕтухԁαβεικνορτυχ"
_LATIN = "abeijkmhopcstyxdabeiknoptux"
_DIGITS = "0134578"
_LETTERS = "oieastb"
_FOLD = str.maketrans(_LOOKALIKES + _DIGITS, _LATIN + _LETTERS)
_INNER_SIGN = re.compile(r"(?<=[^\W\d_])[@$](?=[^\W\d_])")
_WORD = re.compile(r"[^\W_]+")


def fold(text: str) -> str:
    """A text in lower case without disguises of its letters."""
    text = text.lower().translate(_FOLD)
    if "@" in text or "$" in text:
        text = _INNER_SIGN.sub(lambda sign: "a" if sign[0] == "@" else "s", text)
    return text


class Lexicon:
    """Weighted terms, and pairs of words in which one of them is harmless."""

    def __init__(self, terms: dict[str, float], exceptions: Iterable[str] = ()):
        self.automaton = ahocorasick.Automaton()
        # Spaces at both ends make whole words of them.  Each value is the distance from
        # the phrase's end to the term's start, and the weight, which exceptions lack.
        for term, weight in terms.items():
            self.automaton.add_word(f" {term} ", (len(term), weight))
        for phrase in exceptions:
            first, second = phrase.split()
            self.automaton.add_word(f" {phrase} ", (len(phrase) if first in terms else len(second), None))
        if len(self.automaton):
            self.automaton.make_automaton()
        self.curve = np.zeros(2)

    def density(self, text: str | None) -> float:
        """Logarithm of the weight found per thousand characters, plus one."""
        if not text or not len(self.automaton):
            return 0.0
        found, harmless = {}, set()
        for end, (back, weight) in self.automaton.iter(f" {' '.join(_words(text))} "):
            if weight is None:
                harmless.add(end - back)
            else:
                found[end - back] = weight
        total = sum(weight for start, weight in found.items() if start not in harmless)
        return math.log1p(total * 1000 / len(text))

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        values = np.array([self.density(text) for text in texts], float)
        return 1 / (1 + np.exp(-np.clip(self.curve[0] + self.curve[1] * values, -30, 30)))


def _words(text: str | None) -> list[str]:
    return _WORD.findall(fold(text or ""))


def _phrases(text: str | None, terms: dict[str, float] | None) -> set[str]:
    """The words of a text, or with ``terms`` the word pairs that hold one."""
    words = _words(text)
    if terms is None:
        return set(words)
    return {f"{a} {b}" for a, b in zip(words, words[1:]) if (a in terms) != (b in terms)}


def _phrase_counts(sample: DataFrame, label: str, terms: dict[str, float] | None) -> DataFrame:
    """In how many toxic and in how many other documents each phrase occurs."""
    def list_phrases(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [(phrase, label) for text, label in zip(frame["_text"], frame["label"])
                     for phrase in _phrases(text, terms)]
            yield pd.DataFrame(found, columns=["phrase", "label"])

    return sample.select("_text", F.col(label).alias("label")).mapInPandas(list_phrases, "phrase string, label int").groupBy(
        "phrase").agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("other"))


def learn_lexicon(sample: DataFrame, label: str) -> Lexicon:
    """Learn from ``sample``, a bounded number of rows with ``_text`` and ``label``.

    A term or exception needs several documents of the sample, which bounds the lexicon.
    """
    sizes = {row[0]: row[1] for row in sample.groupBy(label).count().collect()}
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not other:
        return Lexicon({})
    ratio = (F.col("toxic") + 0.5) / (toxic + 1) / ((F.col("other") + 0.5) / (other + 1))
    counted = _phrase_counts(sample, label, None).where(F.col("toxic") >= MIN_DOCS)
    terms = {row.phrase: math.log(row.ratio) for row in counted.withColumn("ratio", ratio)
             .where(F.col("ratio") >= MIN_RATIO).collect()}
    harmless = _phrase_counts(sample, label, terms).where(
        (F.col("other") >= MIN_DOCS) & (F.col("toxic") * 10 <= F.col("other")))
    return Lexicon(terms, [row.phrase for row in harmless.collect()])


def score_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic",
                   text: str = "text") -> DataFrame:
    """Add ``score``, from 0 to 1, to documents: higher where label 1 is likelier.

    Learns from about 12,000 labelled documents at most and scores every whole
    text.  A null text scores as an empty one, repeated texts score alike, and
    without labels of both kinds every score is one half.  An input column named
    ``score`` is replaced.
    """
    sample = stored(
        labelled_sample(docs.select("doc_id", F.col(text).alias("_text")), labels, label, SAMPLE_ROWS)
        .withColumn(label, F.col(label).cast("int")), "toxicity-sample")
    for_curve = F.pmod(F.xxhash64(F.lit("curve"), "doc_id"), F.lit(CURVE_SHARE)) == 0
    lexicon = learn_lexicon(sample.where(~for_curve), label)
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.pandas_udf("double")
    def density(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.density(text) for text in texts], dtype=float)

    rows = sample.where(for_curve).select(density("_text").alias("x"), F.col(label).alias("y")).toPandas()
    if len(lexicon.automaton):
        lexicon.curve = fit_curve(rows["x"].to_numpy(), rows["y"].to_numpy(float))
    fitted = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(fitted.value.scores(texts))

    return docs.drop(*({"score"} - {text})).withColumn("score", score(F.col(text)))
