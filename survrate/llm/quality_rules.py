"""Quality rules learned as an ordered list of threshold conjunctions.

A document's measures are built-in Spark expressions over its whole text.
From labelled documents, sequential covering learns rules such as
``symbol_share >= 0.08 and upper_share >= 0.3``: each rule is grown one
condition at a time for its gain on one part of the labelled documents, pruned
on the other part, and kept if it is precise there; what it covers is then set
aside for the next rule.  The list is emitted as one conditional expression,
so that applying it is a single pass without a shuffle.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from survrate.llm.ranking import hashed_place
from survrate.llm.tables import stored
from survrate.llm.words import SPACE_PATTERN, SPACES

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Labelled documents that rules are learned from, at most (give or take chance).
SAMPLE_ROWS = 20_000

Condition = tuple[str, str, float]
Rule = list[Condition]


#: What the conditions of a rule may test: one count over another.
MEASURES = {
    "symbol_share": ("n_symbols", "word_chars"),
    "upper_share": ("n_upper", "word_chars"),
    "exclaim_share": ("n_exclaims", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "mean_word_chars": ("word_chars", "n_words"),
}


def _measure(name: str) -> Column:
    part, whole = MEASURES[name]
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def with_text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts of each whole text; a null text counts as empty.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``
    (``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier
    line) and ``n_repeat_words`` (words in three-word windows that occur twice
    or more in the text), besides ``n_upper``, ``n_exclaims`` and ``n_lines``.  Columns whose names start with ``_`` are reserved.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(body, F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, SPACE_PATTERN))

    def count_of(kept: str) -> Column:
        return F.length(F.regexp_replace(body, kept, "")).cast("long")

    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.select(
        "*",
        words.alias("_words"),
        lines.alias("_lines"),
        count_of(r"[^#*$%&|<>]+").alias("n_symbols"),
        count_of(r"\P{Lu}+").alias("n_upper"),
        count_of(r"[^!?]+").alias("n_exclaims"),
    ).select(
        "*",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
    )
    return _with_repeat_words(counted).drop("_words", "_lines")


def _with_repeat_words(df: DataFrame) -> DataFrame:
    """Count the words that repeated three-word windows cover.

    Most texts repeat no window, which a set of the window hashes shows at once.
    For the others, the low bits of each hash give way to its position, so one
    sort of plain numbers puts equal windows side by side and keeps their
    positions.  The windows found so are sorted again by their whole hashes, as
    some may agree in the high bits only.  A repeated window then covers three
    words, less those that the next one covers as well.
    """
    hashes, windows, span = F.col("_hashes"), F.col("_windows"), F.col("_span")
    keys, exact, repeats = F.col("_keys"), F.col("_exact"), F.col("_repeats")
    hashed = F.transform(
        hashes, lambda word, i: F.xxhash64(word, F.get(hashes, i + 1), F.get(hashes, i + 2)))
    numbered = F.transform(
        windows, lambda window, i: F.shiftrightunsigned(window, 1).bitwiseAND(-span) + i)
    alike = F.filter(
        keys,
        lambda key, i: (key.bitwiseXOR(F.get(keys, i + 1)) < span)
        | (key.bitwiseXOR(F.get(keys, i - 1)) < span),
    )
    whole = F.transform(alike, lambda key: F.struct(
        F.get(windows, key.bitwiseAND(span - 1).cast("int")).alias("window"),
        key.bitwiseAND(span - 1).alias("at")))
    repeated = F.filter(
        exact,
        lambda key, i: (key["window"] == F.get(exact, i + 1)["window"])
        | (key["window"] == F.get(exact, i - 1)["window"]),
    )
    covered = F.transform(
        repeats, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(repeats, i + 1) - at, F.lit(3))))
    return (
        df.withColumn("_hashes", F.transform("_words", lambda word: F.xxhash64(word)))
        .withColumn("_span", F.expr("shiftleft(1L, length(bin(n_words)))"))
        .withColumn("_windows", F.slice(hashed, 1, F.greatest(F.size("_words") - 2, F.lit(0))))
        .withColumn("_keys", F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"), F.sort_array(numbered)))
        .withColumn("_exact", F.sort_array(whole))
        .withColumn("_repeats", F.sort_array(F.transform(repeated, lambda key: key["at"])))
        .withColumn("n_repeat_words", F.coalesce(F.aggregate(
            covered, F.lit(0).cast("long"), lambda total, words: total + words), F.lit(0)))
        .drop("_hashes", "_span", "_windows", "_keys", "_exact", "_repeats")
    )


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS,
                    seed: int = 1) -> DataFrame:
    """The documents of about ``rows`` labelled ids, with ``label``.

    Which ids are taken depends only on the ids.  An id labelled more than once
    has its lowest label.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    share = rows / max(1, known.count())
    picked = known.where(hashed_place(seed, "doc_id") < share).groupBy("doc_id").agg(
        F.min(label).alias(label))
    # About ``rows`` pairs of numbers, whatever the size of the corpus.
    return docs.drop(label).join(F.broadcast(picked), "doc_id")


def learn_rules(labelled: DataFrame, label: str, min_precision: float = 0.9,
                max_conditions: int = 3, max_rules: int = 12) -> list[Rule]:
    """Rules that find the documents whose ``label`` is 0.

    ``labelled`` has the text counts, ``doc_id`` and ``label``.  The documents
    are summed up as counts per cell of binned measures; rules are grown and
    pruned on those counts.
    """
    shares = labelled.select("doc_id", (F.col(label) == 0).alias("bad"),
                             *[_measure(name).alias(name) for name in MEASURES])
    points = [F.percentile_approx(name, [k / 20 for k in range(1, 20)]).alias(name)
              for name in MEASURES]
    cuts: dict[str, list[float]] = {name: [] for name in MEASURES}
    for row in shares.groupBy("bad").agg(*points).collect():
        for name in MEASURES:
            cuts[name] = sorted({*cuts[name], *row[name]})
    bins = [sum(((F.col(name) >= cut).cast("int") for cut in cuts[name]), F.lit(0)).alias(name)
            for name in MEASURES]
    cells = (
        shares.select(*bins, "bad", (hashed_place(2, "doc_id") < 1 / 3).alias("held"))
        .groupBy(*MEASURES)
        .agg(*[F.count_if(bad & held).alias(f"{kind}_{part}")
               for kind, bad in (("bad", F.col("bad")), ("good", ~F.col("bad")))
               for part, held in (("grow", ~F.col("held")), ("prune", F.col("held")))])
        .collect()
    )
    rules: list[Rule] = []
    while len(rules) < max_rules:
        rule = _prune(_grow(cells, cuts, max_conditions), cells, cuts)
        covered = [cell for cell in cells if _covers(rule, cell, cuts)]
        for part in ("grow", "prune"):
            bad = sum(cell[f"bad_{part}"] for cell in covered)
            good = sum(cell[f"good_{part}"] for cell in covered)
            if not rule or not bad or bad < min_precision * (bad + good):
                return rules
        rules.append(rule)
        cells = [cell for cell in cells if not _covers(rule, cell, cuts)]
    return rules


def _covers(rule: Rule, cell, cuts: dict[str, list[float]]) -> bool:
    return all((cell[name] > cuts[name].index(cut)) == (sign == ">=") for name, sign, cut in rule)


def _grow(cells: list, cuts: dict[str, list[float]], max_conditions: int) -> Rule:
    """Add the condition with the highest information gain, again and again."""
    rule: Rule = []
    while len(rule) < max_conditions:
        bad = sum(cell["bad_grow"] for cell in cells)
        total = bad + sum(cell["good_grow"] for cell in cells)
        if bad in (0, total):
            break
        best, condition = 0.0, None
        for name, at in cuts.items():
            sums = [[0, 0] for _ in range(len(at) + 1)]
            for cell in cells:
                sums[cell[name]][0] += cell["bad_grow"]
                sums[cell[name]][1] += cell["bad_grow"] + cell["good_grow"]
            below = accumulate(sums, lambda a, b: [a[0] + b[0], a[1] + b[1]])
            for cut, (bad_below, all_below) in zip(at, below):
                for sign, b, n in (("<", bad_below, all_below),
                                   (">=", bad - bad_below, total - all_below)):
                    gain = b * (math.log(b / n) - math.log(bad / total)) if b else 0.0
                    if gain > best:
                        best, condition = gain, (name, sign, cut)
        if condition is None:
            break
        rule.append(condition)
        cells = [cell for cell in cells if _covers([condition], cell, cuts)]
    return rule


def _prune(rule: Rule, cells: list, cuts: dict[str, list[float]]) -> Rule:
    """The shortest start of the rule that does best on the documents held back."""
    def worth(length: int) -> float:
        covered = [cell for cell in cells if _covers(rule[:length], cell, cuts)]
        bad = sum(cell["bad_prune"] for cell in covered)
        good = sum(cell["good_prune"] for cell in covered)
        return (bad - good) / (bad + good) if bad + good else -1.0

    return rule[:max(range(1, len(rule) + 1), key=worth, default=0)]


def first_rule(rules: list[Rule]) -> Column:
    """The text of the first rule that holds for a row with text counts, or null."""
    chosen = F.lit(None).cast("string")
    for rule in reversed(rules):
        holds = F.lit(True)
        for name, sign, cut in rule:
            holds = holds & (_measure(name) >= cut if sign == ">=" else _measure(name) < cut)
        text = " and ".join(f"{name} {sign} {cut:.4g}" for name, sign, cut in rule)
        chosen = F.when(holds, F.lit(text)).otherwise(chosen)
    return chosen


def judge_quality(docs: DataFrame, labels: DataFrame, label: str = "quality",
                  text: str = "text") -> DataFrame:
    """Add the text counts, ``base_failed``, ``rule`` and ``kept`` to documents.

    ``base_failed`` marks texts of fewer than 50 words and texts in which more
    than half of the words repeat; ``rule`` is the learned rule that rejects the
    document, if any.  A null or empty text has no words and fails.  Without
    labels there are no learned rules.  Input columns of the same names as the
    added ones are replaced; repeated rows are judged alike.
    """
    added = {"n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper",
             "n_exclaims", "n_lines", "base_failed", "rule", "kept"}
    docs = docs.drop(*(added - {text}))
    sample = labelled_sample(docs.select("doc_id", text), labels, label)
    counted = stored(with_text_counts(sample, text).drop(text), "quality-sample")
    rules = learn_rules(counted, label)
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (
        with_text_counts(docs, text)
        .withColumn("base_failed", failed)
        .withColumn("rule", first_rule(rules))
        .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
    )


def passing(docs: DataFrame, labels: DataFrame, label: str = "quality",
            text: str = "text") -> DataFrame:
    """The documents that ``judge_quality`` keeps, with their own columns only."""
    # Apart in one column, the input's own columns clash with none of the counts.
    apart = docs.select("doc_id", text, F.struct(*docs.columns).alias("row"))
    judged = judge_quality(apart, labels, label, text)
    # Spark does not push a filter below a column that depends on row numbers.
    # Pushed down, the verdict would count the text anew for each mention of a count.
    here = F.when(F.monotonically_increasing_id() >= 0, F.col("kept"))
    return judged.withColumn("_kept", here).where("_kept").select("row.*")
