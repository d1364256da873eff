"""Ranked search and importance resampling against plain versions of their formulas; tokens against tiktoken."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from standings.llm import byte_pairs, importance, search
from standings.llm.terms import word_lists

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def made_up_texts(count, seed):
    """Texts of random words, some of them frequent, with copies, odd characters, empty texts and NULL."""
    rng = random.Random(seed)
    listed = ["été", "Ωmega", "x1", "THE", "the", "漢字"] + ["".join(rng.choices("abcde", k=3)) for _ in range(300)]
    texts = [" ".join(rng.choices(listed[: rng.choice((8, 80, 300))], k=rng.randint(1, 90))) for _ in range(count)]
    return texts + texts[:20] + [None, "", " -_- ", "the" * 3000, "the " * 3000]


@pytest.fixture()
def docs(spark):
    texts = made_up_texts(900, 1)
    return spark.createDataFrame([(k, t, "x", k) for k, t in enumerate(texts)], "doc_id long, text string, score string, rank long").repartition(3)


def test_words_do_not_depend_on_blocks():
    for text in made_up_texts(40, 2):
        data = (text or "").encode()
        for block in (1, 7, 1 << 20):
            assert [w.decode() for part in word_lists(data, block) for w in part] == words(text)


def plain_search(docs, queries, most):
    counted = [(i, Counter(words(t))) for i, t in docs]
    documents, total = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    held = Counter(w for _, c in counted for w in c)
    for item, text in queries:
        scores = []
        for i, c in counted:
            size = 50 + 50 * c.total() * documents // total
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * held[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * size)) for w in set(words(text)) if w in c)
            scores += [(-score, i)] if score else []
        yield from ((item, k + 1, i, -score) for k, (score, i) in enumerate(sorted(scores)[:most]))


def test_search_equals_scoring_every_document(spark, docs, monkeypatch):
    monkeypatch.setattr(search, "AT_ONCE", 7)  # several passes over the documents
    queries = [*enumerate(made_up_texts(15, 3)), (99, "nowhere_else"), (None, "the x1")]
    out = search.ranked_documents(docs, spark.createDataFrame(queries, "item_id long, text string"), 10)
    rows = docs.select("doc_id", "text").collect()
    assert Counter(map(tuple, out.collect())) == Counter(plain_search(rows, queries, 10))
    assert search.ranked_documents(docs.limit(0), spark.createDataFrame(queries, "item_id long, text string")).count() == 0
    assert search.ranked_documents(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_balls_are_skipped_without_losing_a_document():
    rng = np.random.default_rng(5)
    size = rng.integers(0, 9, 3000)
    column = np.concatenate([np.sort(rng.choice(40, k, replace=False)) + 40 * (r % 5) for r, k in enumerate(size)]).astype(int)
    vectors = search.Vectors(column, rng.integers(1, 10**6, size.sum()), np.append(0, np.cumsum(size)), 200)
    tree = search.BallTree(vectors, leaf=16)
    opened = []
    for _ in range(30):
        weights = np.zeros(200, dtype=np.int64)
        weights[rng.choice(40, 8, replace=False) + 40 * rng.integers(5)] = rng.integers(1, 20_000, 8)
        bounds = (np.array(tree.centres) @ weights + np.array(tree.reach) * np.sqrt((weights.astype(float) ** 2).sum())) * (1 + 1e-9) + 1
        scores = vectors.products(weights)
        for (start, end, _), bound in zip(tree.balls, bounds):
            assert scores[tree.rows[start:end]].max() <= bound
        best = sorted(((int(s), -k) for k, s in enumerate(scores) if s > 0), reverse=True)[:5]
        assert tree.search(weights, bounds, np.arange(3000), 5, 1) == best
        opened.append(sum(b >= best[-1][0] for b, (_, _, halves) in zip(bounds, tree.balls) if not halves))
    assert np.mean(opened) < 0.8 * sum(not halves for _, _, halves in tree.balls)


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_its_formula(spark, docs, longest):
    def grams(text):
        own = words(text)
        return [" ".join(own[a: a + k]) for k in range(1, longest + 1) for a in range(len(own) - k + 1)]

    def counts(texts):
        return Counter(zlib.crc32(g.encode()) % 500 for t in texts for g in grams(t))

    rows, target = docs.select("doc_id", "text").collect(), made_up_texts(30, 4)
    corpus, wanted = counts(r.text for r in rows), counts(target)
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (corpus.total() + 500) / ((corpus[b] + 1) * (wanted.total() + 500)))) for b in range(500)]
    expected, able = {}, []
    for doc_id, text in rows:
        own = grams(text)
        weight = sum(gain[zlib.crc32(g.encode()) % 500] for g in own) // len(own) if own else 0
        drawn = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))
        expected[doc_id] = [len(own), weight, score, None]
        able += [(-score, doc_id)] if len(words(text)) >= 20 else []
    for k, (_, doc_id) in enumerate(sorted(able)[: 30 * len(able) // 100]):
        expected[doc_id][3] = k + 1
    target = spark.createDataFrame([(t,) for t in target], "text string")
    out = importance.resampled(docs, target, percent=30, buckets=500, longest=longest, seed=7).collect()
    assert len(out) == len(rows) and {r.doc_id: list(r[1:]) for r in out} == expected
    assert importance.resampled(docs.limit(0), target).count() == 0
    repeated = importance.resampled(docs.unionByName(docs).withColumn("doc_id", F.lit(None).cast("long")), target.limit(0)).collect()
    ranks = sorted(r.rank for r in repeated if r.rank)
    assert len(repeated) == 2 * len(rows) and ranks == list(range(1, len(ranks) + 1))


def tokenizer():
    import tiktoken

    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    return tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=byte_pairs.BytePairs.from_file(RANKS).ranks, special_tokens={})


def test_tokens_equal_the_library(spark):
    rng = random.Random(6)
    alphabet = "abe TH'st 12,.-\n\t  \u0085\x1cé漢🙂ß"
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 60))) for _ in range(400)]
    texts += [None, "", "it's  we'll", "<|endoftext|>", " " * 300, "a" * 70_000, "word " * 20_000, "  x  "]
    docs = spark.createDataFrame([(k, t, "kept") for k, t in enumerate(texts)], "doc_id long, text string, ids string")
    known = tokenizer()
    rows = byte_pairs.encoded(docs.withColumn("a.b", F.lit(1)), RANKS, decode=True).collect()
    assert len(rows) == len(texts) and rows[0].asDict().keys() == {"doc_id", "a.b", "ids", "decoded"}
    for r in rows:
        assert r.ids == known.encode_ordinary(texts[r.doc_id] or ""), r.doc_id
        assert r.decoded == (texts[r.doc_id] or "").encode()
    assert byte_pairs.encoded(docs.limit(0), RANKS).count() == 0


def test_long_words_are_joined_from_parts():
    pairs, known, rng = byte_pairs.BytePairs.from_file(RANKS), tokenizer(), random.Random(7)
    listed = ["a" * 9001, "-" * 20_000] + ["".join(rng.choices("etaoinshrdlu", k=n)) for n in (4095, 4096, 4097, 30_000)]
    ids, counts = pairs.encode(pa.array(listed))
    for word, own in zip(listed, np.split(ids, np.cumsum(counts)[:-1])):
        assert own.tolist() == known.encode_ordinary(word)
