"""Language identification: segmentations summed by hand, held-out accuracy, and odd rows."""

import os

import numpy as np
import pyarrow as pa

from standings.llm import language


def all_cuts(word, chance):
    if not word:
        return 1.0
    return sum(chance.get(word[:k], 0) * all_cuts(word[k:], chance) for k in range(1, len(word) + 1))


def test_forward_pass_sums_all_segmentations():
    members = [b" a", b"ab", b"b", b"aba", b" ab", b"c"]
    pieces = language.Pieces(members)
    chances = np.random.default_rng(1).dirichlet(np.ones(len(pieces)), 2).T
    by_hash = dict(zip(pieces.hashes.tolist(), chances))
    words = language.words_of(pa.array(["Abab c", None, "b,ab", "abab"]))
    own = {}
    for member in {*members, *(bytes([b]) for b in range(256))}:
        data = np.frombuffer(member, dtype=np.uint8)
        own[member] = by_hash[int(language.span_hashes(language.prefix_sums(data), np.array([0]), np.array([len(data)]))[0])]
    got = language.log_likelihoods(pieces, chances, words)
    for k, (a, b) in enumerate(zip(words.start, words.end)):
        for lang in (0, 1):
            expected = all_cuts(words.data[a:b].tobytes(), {m: c[lang] for m, c in own.items()})
            assert np.isclose(np.exp(got[k, lang]), expected)
    assert np.diff(words.first).tolist() == [2, 0, 2, 1]


def test_long_pieces_count():
    words = language.words_of(pa.array(["investigation", "ноября"]))
    for members in ([b" investigation"], [" ноября".encode()]):
        without, pieces = language.Pieces([]), language.Pieces(members)
        chances = [np.full((len(p), 1), 0.001) for p in (without, pieces)]
        gain = np.exp(language.log_likelihoods(pieces, chances[1], words)) - np.exp(language.log_likelihoods(without, chances[0], words))
        assert np.isclose(gain.max(), 0.001) and len(pieces) == len(without) + 1


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = language.document_languages(spark, folder).toPandas()
    docs = spark.read.parquet(f"{folder}/documents.parquet").toPandas()
    rows = rows.merge(docs, on="doc_id")
    assert len(rows) == len(docs)
    assert rows.score.between(0, 1).all()
    out = rows[rows.held_out]
    assert len(out) > 100 and (out.lang == out.lang_pred).mean() > 0.98


def test_odd_rows(spark):
    schema = "doc_id long, text string, lang string, score string, others int"
    rows = [(1, "the cat and the dog", "en", "x", 1), (3, "le chat et le chien", "fr", None, 2), (3, "le chat et le chien", "fr", None, 2)]
    rows += [(4, None, None, None, None), (5, "123 ... \n", "en", None, None), (6, "", None, None, None), (None, "the dog " * 9000, None, None, None), (7, "x" * 9999, None, None, None)]
    out = language.predicted_languages(spark.createDataFrame(rows, schema), language.vocabulary_path())
    got = {(r.doc_id, r.lang_pred) for r in out.collect()}
    assert out.count() == len(rows) and {(1, "en"), (3, "fr"), (4, "und"), (5, "und"), (6, "und"), (None, "en")} < got
    assert language.predicted_languages(spark.createDataFrame([], schema), language.vocabulary_path()).count() == 0


def test_every_language_is_learned_within_the_word_limit(spark):
    rows = [(k, "the cat and the dog and the bird", "en") for k in range(60)] + [(k, "le chat et le chien", "fr") for k in range(60, 66)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), language.Pieces([b" the", b" le"]), most_words=3)
    assert model.languages == ["en", "fr"]
    assert model.posteriors(pa.array(["le chien", "the dog"])).argmax(axis=1).tolist() == [1, 0]


def test_rare_scripts_leave_other_texts_alone(spark):
    rows = [(k, "the cat and the dog and the bird", "en") for k in range(60)] + [(k, "le chat et le chien", "fr") for k in range(60, 120)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), language.vocabulary(language.vocabulary_path()))
    plain = ["the dog", "le chien", "", "the bird and le chat"]
    rare = ["ພາສາລາວເປັນພາສາທາງການຂອງສາທາລະນະລັດ" * 9, "ᏣᎳᎩᎦᏬᏂᎯᏍᏗ" * 40, "ꆈꌠꁱꂷꀉꀊꀋꀌꀍꀎ" * 40]
    alone, mixed = model.posteriors(pa.array(plain)), model.posteriors(pa.array(rare + plain))
    assert np.isfinite(mixed).all() and np.allclose(mixed.sum(axis=1), 1)
    assert np.array_equal(mixed[len(rare):], alone)
