"""Repeated-string removal against a brute-force version on small texts made up for the test."""

import hashlib

import numpy as np

from standings.llm import substrings
from standings.llm.suffixes import suffix_order


def brute_force(docs, length):
    seen, out = set(), {}
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 2, dtype=int)
        for at in range(len(data) - length + 1):
            string = data[at: at + length]
            if string in seen:
                gone[at + 1: at + length + 1] = 1
            seen.add(string)
        kept = bytes(b for b, g in zip(data, gone[1:]) if not g)
        spans = int((np.diff(gone) == 1).sum())
        out[doc_id] = (len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
    return out


def made_up_texts():
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("abcdeé"), rng.integers(1, 9))) for _ in range(300)]
    def prose(n): return " ".join(rng.choice(words, n))
    passage, doc = prose(60), prose(200)
    texts = [prose(int(rng.integers(0, 120))) for _ in range(30)]
    texts += [prose(20) + passage + prose(20) for _ in range(15)]
    texts += [doc, doc, doc[:300] + "x" + doc[301:], doc[57:] + doc[:400], doc + doc]
    texts += ["", None, "a" * 500, "a" * 99, "a" * 100, "ab" * 200, passage[:100], passage[1:101] + "!"]
    order = rng.permutation(len(texts))
    return [(int(i) * 3, texts[k]) for i, k in enumerate(order)]


def check(spark, docs):
    rows = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    out = substrings.without_repeats(rows)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(bytes(r.kept)).hexdigest()) for r in out.collect()}
    assert got == brute_force(docs, 100)


def test_equals_brute_force(spark):
    check(spark, made_up_texts())


def test_equals_brute_force_when_names_are_split(spark, monkeypatch):
    monkeypatch.setattr(substrings, "PART_BYTES", 900)
    check(spark, made_up_texts())


def test_empty_table_extra_columns_and_repeated_rows(spark):
    schema = "doc_id long, text string, kept int, variant string, others int"
    assert substrings.without_repeats(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "x y " * 50, 7, "v", 3)] * 2 + [(2, "x y " * 50, 8, None, None)]
    out = substrings.without_repeats(spark.createDataFrame(rows, schema), as_text=True)
    assert out.columns == ["doc_id", "variant", "others", "kept", "n_bytes", "n_removed", "n_spans"]
    got = sorted((r.doc_id, r.variant, r.n_removed, r.kept) for r in out.collect())
    assert got == [(1, "v", 196, "x y ")] * 2 + [(2, None, 200, "")]


def test_suffix_order_equals_sorting():
    rng = np.random.default_rng(3)
    for _ in range(100):
        data = rng.integers(97, 97 + int(rng.integers(1, 5)), int(rng.integers(1, 120))).astype(np.uint8)
        raw = bytes(data)
        assert suffix_order(data, 1000).tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])
