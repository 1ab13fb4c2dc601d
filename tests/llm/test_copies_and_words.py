"""Exact duplicates, spelling variants and the overlap of filters against plain versions of them."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from survrate.llm import exact_dedup, filter_audit, spelling

DOCS = "doc_id long, source string, text string"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def some_texts(seed, rows):
    """Made-up documents with copies, nulls, empty and long texts."""
    rng = random.Random(seed)
    words = ["alpha", "Beta", "gamma", "DELTA", "é", "x#y", "EPSILON", "7"]
    texts = [None, "", " ", "Über ALL", "über all", "ÜBER all"]
    texts += [" ".join(rng.choices(words, k=rng.choice([1, 5, 60, 80]))) for _ in range(rows // 3)]
    texts.append("word " * 60_000)
    return [(i, rng.choice(["a", "b", None, ""]), rng.choice(texts)) for i in rng.sample(range(rows * 3), rows)]


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_duplicates(spark, keep):
    rows = some_texts(1, 300)
    groups = defaultdict(list)
    for doc_id, _, text in rows:
        groups[lower(text)].append(doc_id)
    pick = min if keep == "smallest" else max
    expected = {(doc_id, pick(own), len(own), doc_id == pick(own), sha256(text.encode()).hexdigest())
                for text, own in groups.items() for doc_id in own}
    docs = spark.createDataFrame(rows, DOCS).repartition(70).withColumns(
        {"digest": F.lit(1), "run": F.lit(2), "keep_id": F.lit(3)})
    found = exact_dedup.exact_duplicates(docs, keep).collect()
    assert len(found) == len(rows) and {tuple(row) for row in found} == expected


def test_exact_duplicates_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (1, "a", "X"), (None, "a", "x"), (None, "a", "y")], DOCS)
    rows = sorted((tuple(row)[:4] for row in exact_dedup.exact_duplicates(docs).collect()), key=str)
    assert rows == [(1, 1, 3, True), (1, 1, 3, True), (None, 1, 3, False), (None, None, 1, True)]
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        exact_dedup.exact_duplicates(docs, "first")


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_variants(counts, min_length=6, min_count=5):
    n = {word: count for word, count in counts.items() if len(word) >= min_length and count >= min_count}
    near = {word: [other for other in n if one_edit(word, other)] for word in n}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-n[other], other), default=None)
        forms[word] = best if best is not None and n[best] >= 5 * n[word] else None
    rows = set()
    for word, form in forms.items():
        root = word
        while forms[root] is not None:
            root = forms[root]
        rows.add((word, form, root, n[word], len(near[word]), n[form] if form else None))
    return rows


def test_spelling_variants(spark):
    rng = random.Random(2)
    counts = Counter()
    # Made-up words of few letters, so that many are one edit apart.
    for _ in range(400):
        word = "".join(rng.choices("abé", k=rng.choice([5, 6, 7, 8])))
        counts[word] += rng.choice([1, 4, 5, 6, 30, 200, 1100])
    words = spark.createDataFrame(list(counts.items()) + [(None, 9)], "word string, times int").select(
        "word", F.explode(F.sequence(F.lit(1), "times")).alias("n"))
    found = {tuple(row) for row in spelling.spelling_variants(words).collect()}
    expected = plain_variants(counts)
    assert found == expected
    assert any(row[1] != row[2] for row in expected if row[1]) and any(row[1] is None and row[4] for row in expected)
    assert spelling.spelling_variants(words.limit(0)).count() == 0


def test_letter_runs(spark):
    docs = spark.createDataFrame([(1, "a", "Don't ÉCRIRE l'été, x1y"), (2, "a", None), (3, "a", "12 _")], DOCS)
    assert [tuple(row) for row in spelling.letter_runs(docs).collect()] == [
        (1, word) for word in ("don", "t", "Écrire", "l", "été", "x", "y")]


def plain_audit(rows, labels):
    first = {}
    for doc_id, _, text in rows:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    counts = defaultdict(Counter)
    for doc_id, source, text in rows:
        text = text or ""
        words = re.findall("[^\\x20\\x09-\\x0D]+", text)
        failed = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                  "D": bool(re.search("[#$%&*|]", text)), "E": first[text] < doc_id}
        failed = {name for name, fails in failed.items() if fails}
        quality, toxic = labels.get(doc_id, (0, 0))
        for order in permutations("ABCDE"):
            gone = next((i for i, name in enumerate(order) if name in failed), 5)
            for i, name in enumerate(order):
                own = counts[source or "", "".join(order), i + 1]
                own["kept"] += gone > i
                own["removed"] += gone == i
                own["redundant"] += name in failed and gone < i
                own["unique_fails"] += failed == {name}
                own["good_lost"] += gone == i and quality == 1
                own["toxic_lost"] += gone == i and toxic == 1
    shapley = Counter()
    for (part, order, step), own in counts.items():
        shapley[part, order[step - 1]] += own["removed"]
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
    return {(*key, *[own[name] for name in names], shapley[key[0], key[1][key[2] - 1]]) for key, own in counts.items()}


def test_filter_audit(spark):
    rows = some_texts(3, 200)
    labels = {doc_id: (doc_id % 2, doc_id % 3 == 0) for doc_id, *_ in rows[::2]}
    labelled = spark.createDataFrame([(key, q, int(t)) for key, (q, t) in labels.items()],
                                     "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame(rows, DOCS).repartition(5).withColumns({"mask": F.lit(1), "n": F.lit(2)})
    found = filter_audit.audit_filters(docs, labelled).collect()
    assert len(found) == 600 * 3 and {tuple(row) for row in found} == plain_audit(rows, labels)
    assert filter_audit.audit_filters(docs.limit(0), labelled).count() == 0


def test_sketch_clears_only_unique_texts(spark):
    hashes = spark.range(20_000).select(F.xxhash64(F.col("id") % 15_000).alias("hash"))
    sketch = filter_audit._sketch(hashes, 20_000)
    rows = [row.hash for row in hashes.collect()]
    first, second = filter_audit._places(filter_audit.np.array(rows), len(sketch))
    maybe = (sketch[first] > 1) & (sketch[second] > 1)
    repeated = Counter(rows)
    assert all(maybe[i] for i, value in enumerate(rows) if repeated[value] > 1)
    assert sum(maybe) < 11_000
