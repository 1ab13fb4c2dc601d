"""Groups of spelling variants among the words of a corpus.

Two words are near if one edit, a letter inserted, deleted or replaced, turns one
into the other.  One edit leaves the first or the second half of a word as it is,
moved by one place at most.  So a word contributes its two halves as chunks, and every
other word the grams that such a chunk could have become in it.  Words that share one
are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from survrate.llm.tables import stored
from survrate.operators.pairing import pair_within_groups

#: Maximal runs of Latin letters, accents included.
LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 6
MIN_COUNT = 5
#: How much more frequent the usual form of a word must be.
FORM_RATIO = 5

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id`` and ``word`` for each run of letters in a text, with A-Z in lower case.

    Null texts and texts without letters have none.
    """
    runs = F.regexp_extract_all(F.translate(text, _CAPITALS, _SMALL), F.lit(LETTERS), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def _chunk(part: int, length: Column, letters: Column) -> Column:
    """A chunk's name: which half it is, of a word of which length, and its letters."""
    return F.concat(F.lit(f"{part}:"), length.cast("string"), F.lit(":"), letters)


def _chunks(words: DataFrame) -> DataFrame:
    """The two halves of each word."""
    half = F.floor(F.length("word") / 2).cast("int")
    names = F.array(
        _chunk(0, F.length("word"), F.substring("word", F.lit(1), half)),
        _chunk(1, F.length("word"), F.substring("word", half + 1, F.length("word"))))
    return words.select("word", F.posexplode(names).alias("part", "chunk"))


def _grams(words: DataFrame, min_length: int) -> DataFrame:
    """What the halves of words up to one letter longer or shorter could have become in each word."""
    own = F.length("word")
    lengths = F.filter(F.sequence(own - 1, own + 1), lambda length: length >= min_length)
    grams = F.flatten(F.transform(lengths, lambda length: F.array(
        _chunk(0, length, F.substring("word", F.lit(1), F.floor(length / 2).cast("int"))),
        # The second half keeps its distance to the end of the word.
        _chunk(1, length, F.substring("word", own - length + F.floor(length / 2).cast("int") + 1, own)))))
    return words.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.explode(grams).alias("chunk"))


def near_words(words: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``word, other, other_n`` for all pairs of ``words`` (``word``, ``n``) one edit apart.

    ``words`` must be distinct and have ``min_length`` letters or more.
    """
    first_half = F.substring("word", F.lit(1), F.floor(F.length("word") / 2).cast("int"))
    # A pair that shares both halves is found by the first.
    once = (F.col("part") == 0) | ~F.startswith(F.col("other"), first_half)
    near = F.levenshtein("word", "other", 1) == 1
    return pair_within_groups(_chunks(words), _grams(words, min_length), "chunk", once & near).select(
        "word", "other", "other_n")


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where the chain of ``forms`` (``word``, ``form``) ends.

    Every round doubles the steps taken.  Chains are short, as each form is several
    times as frequent as the one before.
    """
    roots = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "spelling-roots")
    while not roots.where("moved").isEmpty():
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
            "spelling-roots")
    return roots.select("word", "root")


def spelling_variants(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                      form_ratio: int = FORM_RATIO) -> DataFrame:
    """Find the usual form of each word in ``words``, one row per occurrence in column ``word``.

    Returns one row per distinct word of at least ``min_length`` letters and
    ``min_count`` occurrences: ``word``, its usual ``form``, the ``root`` that forms lead
    to, its count ``n``, the number of near words ``n_near`` and the form's count
    ``form_n``.  The form is the most frequent near word (the first in code-point order
    of several), if it is ``form_ratio`` times as frequent or more; otherwise form and
    form_n are null and the word is its own root.  Nulls are no words, other columns are
    ignored, and an empty table gives an empty result.
    """
    counted = stored(
        words.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_count), "spelling-words")
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), "other"))
    near = near_words(counted, min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    usual = -F.col("best.rank") >= form_ratio * F.col("n")
    formed = stored(
        counted.join(stored(near, "spelling-near"), "word", "left").select(
            "word", F.when(usual, F.col("best.other")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, -F.col("best.rank")).alias("form_n")), "spelling-forms")
    roots = _last_forms(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
