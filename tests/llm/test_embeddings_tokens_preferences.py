"""Vector links against all cosines, token files against the lists they hold, and made-up conversations."""

import os

import numpy as np

from standings.llm import embeddings, preferences, token_scan


def all_pairs(rows, cosine):
    ok = {k: np.array(v, dtype=np.float64) for k, (_, v) in enumerate(rows) if v is not None and len(v) and None not in v and np.isfinite(v).all() and np.any(v)}
    head, links = list(range(len(rows))), [0] * len(rows)

    def root(i):
        while head[i] != i:
            i = head[i]
        return i

    for i, a in ok.items():
        for j, b in ok.items():
            if i != j and len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= cosine:
                links[i] += 1
                head[root(i)] = root(j)
    low = {}
    for i, (key, _) in enumerate(rows):
        low[root(i)] = min(key, low.get(root(i), key))
    return sorted((key, links[i], low[root(i)], key == low[root(i)]) for i, (key, _) in enumerate(rows))


def test_vector_links_equal_all_cosines(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 20)
    rng = np.random.default_rng(2)
    vectors = list(rng.normal(size=(150, 16)))
    base = rng.normal(size=16)
    vectors += [base + rng.normal(size=16) * 0.15 for _ in range(80)] + [base] * 10 + [2 * base]
    rows = [v.astype(np.float32).tolist() for v in vectors] + [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0], [2.0, 4.0]]
    rows = [(int(k), rows[i]) for k, i in enumerate(rng.permutation(len(rows)))]
    got = embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, vector array<float>")).collect()
    assert sorted(map(tuple, got)) == all_pairs(rows, 0.95)
    assert embeddings.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, vector array<float>")).count() == 0


def test_token_files(spark, scratch):
    rng = np.random.default_rng(6)
    files = {"a": [50, 0, 0, 3, 700, 1], "b": [0], "c": [], "d": [9]}
    for name, sizes in files.items():
        parts = [np.append(rng.integers(10, 60000, n), 7) for n in sizes]
        data = np.concatenate([np.zeros(0), *parts]).astype("<u2")
        (data[:-1] if name == "d" else data).tofile(os.path.join(scratch, name))
    rows = token_scan.document_lengths(spark, scratch, 7, block=16).collect()
    for name, sizes in files.items():
        own = sorted((r.document, r.start, r.n_tokens) for r in rows if r.path.endswith("/" + name))
        starts = np.cumsum([0] + [n + 1 for n in sizes])[:-1].tolist()
        assert own == list(zip(range(len(sizes)), starts, sizes))


def test_preference_examples(spark):
    turn = "array<struct<role:string,text:string>>"
    ask, good, bad = ("user", "Hi <|end|>"), ("assistant", "Hello"), ("assistant", None)
    rows = [(1, [ask, good], [ask, bad], "x"), (2, [ask, good], [ask, good], "x"), (3, [ask], [ask, good, ask], None), (4, None, [None, bad], None), (5, [], [], None)]
    out = {r.id: r for r in preferences.preference_examples(spark.createDataFrame(rows, f"id int, chosen {turn}, rejected {turn}, prompt string")).collect()}
    assert out[1].prompt == "<|user|>\nHi < |end|><|end|>\n" and out[1].shared_turns == 1
    assert out[1].chosen == "<|assistant|>\nHello<|end|>\n" and out[1].rejected == "<|assistant|>\n<|end|>\n"
    for r in out.values():
        for text, spans in ((r.chosen, r.chosen_trained), (r.rejected, r.rejected_trained)):
            assert [text[s.start: s.end] for s in spans] == [p.split("|>\n", 1)[1] + "<|end|>\n" for p in text.split("<|end|>\n") if p.startswith("<|assistant")]
    assert (out[2].chosen, out[2].rejected, out[2].shared_turns) == ("", "", 2)
    assert out[3].chosen == "" and out[3].shared_turns == 1 and len(out[3].rejected_trained) == 1
    assert out[4].prompt == "" and out[5].shared_turns == 0
