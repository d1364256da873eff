"""The n-gram join against comparing every pair, on small texts made up for the test."""

import re

import numpy as np

from standings.llm import ngram_join


def brute_force(docs, width, percent):
    def shingles(text):
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {tuple(words[i: i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()

    sets = [shingles(t) for _, t in docs]
    parent = list(range(len(docs)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                parent[root(i)] = root(j)
    lowest = {}
    for i, (doc_id, _) in enumerate(docs):
        lowest[root(i)] = min(doc_id, lowest.get(root(i), doc_id))
    return sorted((doc_id, len(sets[i]), lowest[root(i)]) for i, (doc_id, _) in enumerate(docs))


def made_up_texts():
    rng = np.random.default_rng(8)
    words = ["w%d" % i for i in range(400)] + ["The", "É", "THE"]

    def edited(text, rate):
        return " ".join(w if rng.random() > rate else str(rng.choice(words)) for w in text.split())

    def prose(n):
        return " ".join(rng.choice(words, n))

    common = prose(30)
    texts = [prose(int(rng.integers(1, 150))) for _ in range(40)]
    for base in (prose(120), prose(300), prose(12)):
        texts += [edited(base, rate) for rate in (0, 0, 0.005, 0.01, 0.02, 0.03, 0.05) for _ in range(6)]
    texts += [prose(20) + " " + common for _ in range(20)] + [common] * 5
    texts += ["", None, "  \n", "one", "One", "one two", "one two three", "one\ttwo  THREE", "x" * 5000]
    return [(int(i), texts[k]) for i, k in enumerate(rng.permutation(len(texts)))]


def check(spark, docs, width, percent):
    rows = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    got = sorted(map(tuple, ngram_join.near_duplicate_groups(rows, width, percent).collect()))
    assert got == brute_force(docs, width, percent)


def test_equals_comparing_every_pair(spark):
    check(spark, made_up_texts(), 4, 85)


def test_equals_comparing_every_pair_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "GROUP_SHINGLES", 4000)
    check(spark, made_up_texts(), 5, 80)


def test_empty_table_and_repeated_ids(spark):
    schema = "doc_id long, text string, mark string"
    assert ngram_join.near_duplicate_groups(spark.createDataFrame([], schema)).count() == 0
    rows = spark.createDataFrame([(4, "a b c d e f", "x"), (4, "a b c d e f", "x"), (2, "A b c d e f", None), (9, None, None)], schema)
    got = sorted(map(tuple, ngram_join.near_duplicate_groups(rows).collect()))
    assert got == [(2, 2, 2), (4, 2, 2), (4, 2, 2), (9, 0, 9)]
