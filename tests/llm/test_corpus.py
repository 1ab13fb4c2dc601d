"""Corpus operations against brute force, on small made-up documents."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from survrate.llm import (
    components, compression_quality, decontamination, mixing, near_dedup, quality_rules,
    repeated_passages, sharding, token_counts, toxicity, web_archive,
)
from survrate.storage import run_dir


COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def words():
    rng = random.Random(5)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(400)]


@pytest.fixture(scope="session")
def docs(spark, words):
    """Made-up documents: plain, equal, nearly equal, empty, null, short and long ones."""
    rng = random.Random(7)

    def text(n):
        return " ".join(rng.choices(words, k=n))

    base, passage = text(120), text(60)
    near = base.split()
    near[60] = "changed"
    texts = [text(rng.randint(60, 200)) for _ in range(60)]
    texts += [base, base, " ".join(near), base.replace(" ", "\n"), None, "", "  \n\t", "one", "One two"]
    texts += [f"{text(30)} {passage} {text(20)}", f"{text(70)}\n{passage} {text(5)}", text(30_000)]
    texts += ["word " * 300, "!!! ### " * 80]
    rows = [(i, t, "en", f"s{i % 5}" if i % 7 else None, len(t or "")) for i, t in enumerate(texts)]
    rows += [rows[0], (None, texts[1], None, None, None), (None, "x y z", None, "s1", 5)]
    return spark.createDataFrame(rows, COLUMNS).repartition(4)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def labels_for(spark, docs, name, is_one):
    rows = [(r.doc_id, int(is_one(r.text or ""))) for r in docs.where("doc_id is not null").collect()]
    return spark.createDataFrame([*rows, (None, 1), (10**9, 0)], f"doc_id long, {name} int")


def test_text_counts(docs):
    for row in quality_rules.with_text_counts(docs).collect():
        words = split(row.text)
        triples = list(zip(words, words[1:], words[2:]))
        seen = Counter(triples)
        covered = {i + k for i, t in enumerate(triples) if seen[t] > 1 for k in range(3)}
        lines = [line for line in (row.text or "").split("\n") if split(line)]
        assert row.n_words == len(words)
        assert row.word_chars == sum(map(len, words))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", row.text or ""))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(covered)


def test_windows_whose_hashes_agree_in_high_bits(spark):
    # Made-up text: the hashes of "k843951 b c" and "k9350672 b c" differ in their low 19 bits only.
    text = "k843951 b c k9350672 b c" + " x" * 140_000
    docs = spark.createDataFrame([(text,)], "text string")
    assert quality_rules.with_text_counts(docs).first().n_repeat_words == 140_000


def test_quality_rules_learn_a_threshold(spark, words):
    rows = [(i, " ".join(words[(i + k) % 400] + ("#%" if i % 4 == 0 else "") for k in range(80)))
            for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("kept", F.lit("clash"))
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(300)], "doc_id long, quality int")
    judged = quality_rules.judge_quality(docs, labels).collect()
    assert len(judged) == 400
    assert all(row.kept == (row.doc_id % 4 > 0) for row in judged)
    passed = quality_rules.passing(docs, labels)
    assert passed.columns == ["doc_id", "text", "kept"]
    assert {row.kept for row in passed.collect()} == {"clash"}


def test_quality_rules_without_labels(spark, docs, no_docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    judged = quality_rules.judge_quality(docs, none).collect()
    assert all(row.kept != row.base_failed for row in judged)
    assert quality_rules.judge_quality(no_docs, none).count() == 0


def test_mix_meets_targets(docs, no_docs):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count()
    by_source = defaultdict(list)
    for row in rows:
        assert 0 <= row.copies <= 2 and row.size == len(split(row.text))
        by_source[row.source].append(row)
    order = sorted(by_source, key=lambda s: (s is None, s))
    sizes = [sum(r.size for r in by_source[s]) for s in order]
    weights, targets = [(3, 1, 2)[i % 3] for i in range(len(order))], [0.0] * len(order)
    full: set = set()
    while True:
        left = 1.5 * sum(sizes) - sum(2 * sizes[i] for i in full)
        level = left / sum(w for i, w in enumerate(weights) if i not in full)
        targets = [2 * sizes[i] if i in full else level * w for i, w in enumerate(weights)]
        more = {i for i, t in enumerate(targets) if t > 2 * sizes[i]}
        if not more:
            break
        full |= more
    for source, size, target in zip(order, sizes, targets):
        own = by_source[source]
        assert own[0].source_size == size
        assert own[0].target == pytest.approx(target)
        # Whole copies can miss by half the longest document.
        near = 1 + max(r.size for r in own) / 2
        assert sum(r.size * r.copies for r in own) == pytest.approx(target, abs=near)
    again = mixing.mix_sources(docs.repartition(7)).collect()
    assert Counter((r.doc_id, r.copies) for r in rows) == Counter((r.doc_id, r.copies) for r in again)
    assert mixing.mix_sources(no_docs).count() == 0


def test_multipliers_solve_the_dual(spark):
    length, count = np.array([0.1, 1.0, 5.0]), np.array([10.0, 5.0, 1.0])
    goals = {"a": 0.5, "b": 5.0, "c": 11.0, None: 20.0}
    cells = spark.createDataFrame(
        [(name, float(x), int(n), goal) for name, goal in goals.items() for x, n in zip(length, count)],
        "source string, length double, docs long, goal double")
    found = {row.source: row.multiplier for row in mixing.solve_multipliers(cells, 2.0).collect()}
    for name, goal in goals.items():
        rate = np.minimum(np.exp(np.minimum(found[name] * length, 50)), 2.0)
        assert (count * length * rate).sum() == pytest.approx(goal, rel=1e-6)


def test_token_counts_equal_whole_texts(spark, docs, no_docs, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    odd = ["a  b", " lead", "trail  \n", "x   y", "a\x1c\x1d b", "it's <|endoftext|> here  <|endoftext|>", "\n\n\n",
           "日本語 テスト 🙂", "12 34abc!?"]
    more = spark.createDataFrame([(i, t, None, None, 0) for i, t in enumerate(odd)], docs.schema)
    tokenizer = Tokenizer.from_file(path)
    whole = {t: len(tokenizer.encode(t, add_special_tokens=False)) for t in odd}
    for row in token_counts.count_tokens(more, path).collect():
        assert (row.n_tokens, row.n_bytes) == (whole[odd[row.doc_id]], len(odd[row.doc_id].encode()))
    assert token_counts.count_tokens(no_docs, path).count() == 0

    with open(path, encoding="utf-8") as file:
        counter = token_counts.PieceCounter(file.read())
    monkeypatch.setattr(token_counts, "BLOCK_CHARS", 500)
    for row in docs.collect():
        sections = list(token_counts._sections(row.text or ""))
        assert "".join(sections) == (row.text or "")
        assert sum(counter.count(sections)) == len(tokenizer.encode(row.text or "", add_special_tokens=False))


def test_archive_round_trip(spark):
    pages = [(i, f"http://{'abc'[i % 3]}.example.com/p{i % 40}", f"<p>{i % 30}é\r\n\r\n</p>") for i in range(120)]
    pages += [(500, None, None), (501, "HTTPS://B.example.com", ""), (None, "http://x.org/", "<p>1é\r\n\r\n</p>"), pages[3]]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    archives = web_archive.write_archives(table, run_dir(spark, "test-archive"))
    found = web_archive.find_captures(spark, archives, table).collect()
    assert Counter(r.page_id for r in found) == Counter(p[0] for p in pages)
    first = {}
    for page_id, _, html in pages:
        if page_id is not None:
            first[html or ""] = min(page_id, first.get(html or "", page_id))
    html_of = {page_id: html or "" for page_id, _, html in pages}
    for row in found:
        own = first[html_of[row.page_id]]
        assert row.payload_bytes == len(html_of[row.page_id].encode())
        assert (row.record_type, row.refers_to) == (("response", None) if own == row.page_id else ("revisit", own))
    elsewhere = spark.createDataFrame([("http://nowhere.org/", 1)], "url string, page_id long")
    assert web_archive.find_captures(spark, archives, elsewhere).count() == 0


def test_archive_keeps_different_captures_of_one_url(spark):
    pages = [(1, "http://a.org/", "<p>same</p>"), (None, "http://b.org/", "<p>same</p>"),
             (None, "http://b.org/", "<p>other</p>")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    archives = web_archive.write_archives(table, run_dir(spark, "test-archive"))
    found = web_archive.find_captures(spark, archives, table).collect()
    assert Counter((r.payload_bytes, r.record_type, r.refers_to) for r in found) == Counter(
        [(11, "response", None), (11, "revisit", 1), (12, "response", None)])


def test_url_key(spark):
    urls = spark.createDataFrame([("http://www.Example.com:80/A?b#c",), (None,)], "url string")
    assert [r[0] for r in urls.select(web_archive.url_key("url")).collect()] == ["com:80,example,www)/A?b#c", ")"]


def shingle_set(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_contained_items(spark, docs, no_docs):
    rows = docs.where("doc_id is not null").collect()
    texts = [" ".join(split(r.text)[5:30]) for r in rows[:20]] + ["One two", "", None, "absent words only here now"]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    expected = set()
    for item_id, text in enumerate(texts):
        own = shingle_set(text, 5)
        width = min(5, len(split(text)))
        for row in rows:
            if own and len(split(row.text)) >= width:
                shared = len(own & shingle_set(row.text, width))
                if 100 * shared >= 80 * len(own):
                    expected.add((row.doc_id, item_id))
    found = decontamination.contained_items(docs, items).where("doc_id is not null").collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected
    clean = decontamination.without_items(docs, items)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} - {None} == {r.doc_id for r in rows} - {d for d, _ in expected}
    assert decontamination.contained_items(no_docs, items).count() == 0
    assert decontamination.without_items(docs, items.where("false")).count() == docs.count()


def test_shards_match_the_mixture(docs, no_docs):
    rows = sharding.interleave(docs, shards=4).collect()
    assert len(rows) == docs.count()
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) == {0, 1, 2, 3} and max(sizes.values()) - min(sizes.values()) <= 1
    for shard in range(4):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sizes[shard]))
    whole = Counter(r.source for r in rows)
    for (shard, source), n in Counter((r.shard, r.source) for r in rows).items():
        assert abs(n - whole[source] / 4) <= 2
    assert sharding.interleave(no_docs).count() == 0


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicates_equal_all_pairs(docs, no_docs, size):
    rows = docs.where("doc_id is not null").dropDuplicates(["doc_id"]).collect()
    sets = {r.doc_id: shingle_set(r.text, size) for r in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    found = near_dedup.near_duplicates(docs, size).collect()
    assert len(found) == docs.count()
    for row in found:
        if row.doc_id is not None:
            assert (row.component_id, row.n_shingles) == (group[row.doc_id], len(sets[row.doc_id]))
            assert row.kept == (row.doc_id == row.component_id)
    assert near_dedup.near_duplicates(no_docs).count() == 0


def test_chained_group_is_joined(spark, words):
    """Each text differs from the next by a few words, and the ends by many."""
    text = [words[i % 400] + str(i) for i in range(300)]
    rows = []
    for i in range(60):
        rows.append((i, " ".join(text)))
        text[i * 5] = f"new{i}"
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert {r.component_id for r in near_dedup.near_duplicates(docs).collect()} == {0}
    assert near_dedup.without_near_duplicates(docs).collect()[0].doc_id == 0


def test_different_texts_with_one_id_are_judged_apart(spark, words):
    one, two, three = (" ".join(words[i:i + 100]) for i in (0, 100, 200))
    rows = [(1, one), (2, one), (2, two), (3, three), (None, three), (None, two + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = near_dedup.without_near_duplicates(docs).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(1, one), (2, two), (3, three)]


def test_components_of_a_long_path(spark):
    edges = spark.range(200).selectExpr("id as a", "id + 1 as b").where("a != 99")
    found = {r.node: r.component for r in components.smallest_reachable(edges, "a", "b").collect()}
    assert found == {i: 0 if i < 100 else 100 for i in range(201) if i not in (0, 100)}


def test_toxicity_finds_disguised_terms(spark, words):
    # Invented insults stand in for real ones.
    rows = [(i, " ".join(words[(i * 7 + k) % 400] for k in range(60)) + (" zorgle" if i % 3 == 0 else "")
             + (" mild blarg" if i % 3 == 1 else " blarg" if i % 3 == 0 else "")) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(500)], "doc_id long, toxic int")
    new = [(1000, "such a z0rgl3 here"), (1001, "zоrgle"), (1002, "zorglement"), (1003, None), (1004, "")]
    docs = spark.createDataFrame(rows + new, "doc_id long, text string")
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labels).collect()}
    assert all((score[i] >= 0.5) == (i % 3 == 0) for i in range(600))
    assert score[1000] > 0.5 and score[1001] > 0.5
    assert max(score[1002], score[1003], score[1004]) < 0.5
    none = toxicity.score_toxicity(docs, labels.where("false")).select("score").distinct().collect()
    assert [r.score for r in none] == [0.5]


def test_each_term_is_excused_once():
    # Invented insults stand in for real ones.
    lexicon = toxicity.Lexicon({"blarg": 2.0, "zorgle": 3.0}, ["mild blarg", "blarg pie"])

    def weight(text):
        return round(np.expm1(lexicon.density(text)) * len(text) / 1000, 6)

    assert weight("mild blarg pie zorgle") == 3
    assert weight("mild blarg pie") == weight("Mild  bl4rg") == weight("mild\nblarg") == weight("mild, blarg") == 0
    assert weight("blarg blarg mild") == 4 and weight("mild blarg, blarg") == 2
    assert weight("zorgle-zorgle") == 6 and weight("zorglement") == 0 and weight("") == 0


def test_compression_tells_kinds_apart(spark, words):
    rows = [(i, " ".join(words[(i * 13 + k * k) % 400].upper() + "!!" if i % 3 == 0 else words[(i * 13 + k * k) % 400]
                         for k in range(80))) for i in range(900)] + [(5000, None), (5001, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)], "doc_id long, quality int")
    score = {r.doc_id: r.score for r in compression_quality.score_quality(docs, labels).collect()}
    held = [(score[i] >= 0.5) == (i % 3 > 0) for i in range(600, 900)]
    assert sum(held) >= 0.95 * len(held)
    assert score[5000] == score[5001] and 0 <= score[5000] <= 1


def test_quality_without_labels_or_documents(spark, no_docs):
    # Made-up texts, one of them very long, and columns that the scorer uses for itself.
    docs = spark.createDataFrame(
        [(1, "plain words " * 200_000, 7, 8), (2, "a few other words", 7, 8), (2, "a few other words", 7, 8),
         (3, None, 7, 8), (4, "", 7, 8)], "doc_id long, text string, score int, quality int")
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id long, quality int")
    found = compression_quality.score_quality(docs, labels.where("false"))
    assert sorted(found.columns) == sorted(docs.columns)
    assert [(r.score, r.quality) for r in found.collect()] == [(0.5, 8)] * 5
    one_kind = compression_quality.score_quality(docs, labels).collect()
    assert len(one_kind) == 5 and all(0 <= r.score <= 1 for r in one_kind)
    assert compression_quality.score_quality(no_docs, labels).count() == 0


def test_dictionaries_learn_from_a_bounded_number_of_blocks(spark, monkeypatch):
    # Made-up texts of very different lengths.
    rows = [(f"{i} " + " ".join(str(i * k) for k in range(20 if i % 50 else 20_000)), i % 2) for i in range(1, 400)]
    texts = spark.createDataFrame(rows, "_text string, quality int")
    trained = []
    monkeypatch.setattr(compression_quality, "DICTIONARY_BLOCKS", 2_000)
    monkeypatch.setattr(compression_quality, "_dictionary", lambda blocks: trained.append(blocks) or b"")
    for order in (texts, texts.repartition(5)):
        compression_quality.learn_dictionaries(order, "quality")
    good, bad, good_again, bad_again = trained
    assert good == good_again and bad == bad_again
    assert 0 < len(good) < 2_300 and 1_700 < len(bad) < 2_300


def shared_words(docs, size=50):
    """``(doc_id, position)`` of each word in a window of ``size`` words that another document has."""
    rows = docs.where("doc_id is not null").dropDuplicates(["doc_id"]).collect()
    owners = defaultdict(set)
    for row in rows:
        words = split(row.text)
        for i in range(len(words) - size + 1):
            owners[tuple(words[i:i + size])].add(row.doc_id)
    return {(row.doc_id, i + k) for row in rows for words in [split(row.text)]
            for i in range(len(words) - size + 1) if len(owners[tuple(words[i:i + size])]) > 1
            for k in range(size)}


def test_passages_equal_brute_force(docs, no_docs):
    found = repeated_passages.repeated_passages(docs).collect()
    assert {(r.doc_id, i) for r in found for i in range(r.start_word, r.end_word)} == shared_words(docs)
    assert all(r.other_doc_id != r.doc_id for r in found)
    assert repeated_passages.repeated_passages(no_docs).count() == 0


def test_passages_beside_a_common_footer(spark, words):
    rng = random.Random(3)

    def text(n):
        return " ".join(rng.choices(words, k=n))

    # Made-up documents: all have the footer, and pairs of them also the words before it.
    footer, before = text(45), [text(5 + i % 11) for i in range(40)]
    rows = [(i, f"{text(60)} {before[i % 40] if i < 80 else text(10)} {footer} {text(30)}") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeated_passages.repeated_passages(docs).collect()
    assert {(r.doc_id, i) for r in found for i in range(r.start_word, r.end_word)} == shared_words(docs)
    assert all(r.other_doc_id == (r.doc_id + 40) % 80 for r in found if r.end_word - r.start_word > 51)
