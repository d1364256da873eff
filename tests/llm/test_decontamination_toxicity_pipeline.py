"""Leaked questions and odd rows made up for the test; held-out toxicity; the whole pipeline."""

import os

import corpus_pipeline
from standings.llm import decontamination, toxicity

QUESTION = "A train leaves Paris with 120 people. At the next stop 35 people leave the train and 12 people board it. How many people are on the train when it reaches Lyon with 120 seats?"


def test_leaks(spark):
    other = QUESTION.replace("120", "240").replace("35", "17").replace("Lyon", "Nice")
    clash = QUESTION.replace("120 people", "240 people").replace("120 seats", "77 seats")
    docs = [(1, "Some words first. " + QUESTION + " And some after."), (2, other), (3, "Nothing of the kind is in this text, which has words."), (4, None), (5, ""), (6, QUESTION[:70]), (7, "short one"), (7, "short one"), (8, clash), (9, "a short one")]
    items = [(10, QUESTION), (11, "Short one!"), (12, None), (13, " ")]
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.same_values for r in decontamination.contaminated_documents(*frames).collect()}
    assert got == {(1, 10): True, (2, 10): False, (7, 11): True, (9, 11): True}
    assert decontamination.contaminated_documents(frames[0].limit(0), frames[1]).count() == 0
    assert decontamination.contaminated_documents(frames[0], frames[1].limit(0)).count() == 0


def test_leaks_in_any_case(spark):
    named = "Yesterday Élodie Straßer and Œdipe Müller met Anna Øster in Évry, where Élodie gave Anna 12 pears and Œdipe took 5 of them back to Paris."
    docs = [(1, "BEFORE IT. " + named.upper() + " AND AFTER."), (2, named.lower()), (3, named.title()), (4, named.upper().replace("12", "31")), (5, named.replace("Anna", "Ines")), (6, "NOTHING OF THE KIND IS IN THIS TEXT, WHICH HAS 12 WORDS.")]
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(10, named)], "item_id long, text string")
    got = {r.doc_id: (r.same_values, r.matched == r.windows) for r in decontamination.contaminated_documents(*frames).collect()}
    assert got == {1: (True, True), 2: (True, True), 3: (True, True), 4: (False, True), 5: (False, True)}


def test_leaks_with_other_names_and_short_items(spark):
    question = "Anna has 12 apples and buys 5 more at the market. Anna gives 4 of them to her friend. How many apples does she have now?"
    renamed = question.replace("Anna", "Nora")
    short, capitals = "Who painted the ceiling?", "DORA WENT HOME WITH BEN AND CARL TODAY"
    docs = [
        (1, "Some words. " + renamed + " More words."),
        (2, renamed.replace("12", "31")),
        (3, question.replace("Anna gives", "Nora gives").replace("Anna has", "Emma has")),
        (4, "In the guide's notes stands: who painted the ceiling, and when? " + "Other words follow here. " * 50),
        (5, "Who painted the wall? The ceiling is white."),
        (6, "NOTHING OF THE KIND IS IN THIS TEXT WHICH IS ALL IN CAPITALS"),
        (7, capitals.lower()),
    ]
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(10, question), (11, short), (12, capitals)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.same_values for r in decontamination.contaminated_documents(*frames).collect()}
    assert got == {(1, 10): False, (2, 10): False, (4, 11): True, (7, 12): True}


def test_held_out_toxicity(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    rows = toxicity.document_toxicity(spark, folder).toPandas()
    assert rows.score.between(0, 1).all() and len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    rows = rows[rows.held_out].merge(spark.read.parquet(f"{folder}/labels.parquet").toPandas(), on="doc_id")
    toxic = rows.toxic == 1
    assert toxic.sum() > 50
    assert rows.predicted[toxic].mean() > 0.9 and rows.predicted[~toxic].mean() < 0.03


def test_toxicity_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, ""), (3, "plain words")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (3, None), (9, 0)], "doc_id long, toxic int")
    assert [r.score for r in toxicity.toxicity_scores(docs, labels).collect()] == [0.0] * 4
    assert toxicity.toxicity_scores(docs.limit(0), labels).count() == 0


def test_missing_and_repeated_ids(spark, scratch):
    texts = [" ".join(f"{word}{k}" for k in "abcdefgh") for word in ("red", "blue", "green", "grey", "pink")]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (1, texts[2]), (1, texts[3]), (1, texts[3]), (2, texts[3]), (None, texts[3]), (3, texts[4]), (4, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, scratch)
    expected = [(None, texts[0]), (None, texts[1]), (1, texts[2]), (1, texts[3]), (3, texts[4]), (4, None), (None, None)]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(expected, key=str)
    spark.createDataFrame([(1, texts[0]), (2, texts[2])], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    clean = corpus_pipeline.drop_benchmark_leaks(spark, kept, scratch)
    assert sorted(map(tuple, clean.collect()), key=str) == sorted((r for r in expected if r[1] not in (texts[0], texts[2])), key=str)


def test_stages_keep_columns_named_like_their_own(spark, scratch):
    texts = ["the small house stands by the old river", "das kleine Haus steht am alten Fluss"] * 4
    rows = [(k, f"{text} {k} {'abcdefgh'[k] * 9}", text[:3], 7.5, "mine", k) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, kept string, n_bytes int")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, scratch)
        assert out.columns == docs.columns, name
        left = out.collect()
        assert left and all((r.score, r.kept, r.n_bytes) == (7.5, "mine", r.doc_id) for r in left), name


def test_pipeline(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, folder)
    kept = {r.doc_id for r in out.select("doc_id").distinct().collect()}
    assert 0.6 * docs.count() < len(kept) <= docs.select("doc_id").distinct().count()
    sizes = [r[0] for r in out.groupBy("sequence_id").sum("length").select("sum(length)").collect()]
    assert max(sizes) <= 4096 and len(sizes) <= 1.01 * sum(sizes) / 4096 + 1
