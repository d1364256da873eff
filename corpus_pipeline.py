"""Cleaning a text corpus and packing it into training sequences, stage by stage.

Each stage takes (spark, docs, folder), where ``folder`` holds the tables ``documents`` and
``benchmark``, and returns what it keeps. Results are stored between stages, so a run that
loses executors repeats one stage at most. Different texts under one id, and texts without an
id, are documents of their own: each is kept or dropped for what it holds itself.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standings.llm.decontamination import contaminated_documents
from standings.llm.language import UNKNOWN, predicted_languages, vocabulary_path
from standings.llm.ngram_join import near_duplicate_groups
from standings.llm.packing import packed, token_pieces
from standings.llm.storage import stored
from standings.llm.substrings import without_repeats


def _with_row_key(docs: DataFrame) -> DataFrame:
    """Add _row, which tells documents apart where ids repeat or are missing."""
    return docs.withColumn("_row", F.xxhash64("doc_id", "text"))


def _packed(docs: DataFrame, *used: str) -> DataFrame:
    """All columns but ``used`` in one, so that an operator's own columns replace none of them."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*[c for c in used if c in docs.columns], F.struct(F.lit(0).alias("_none"), *others).alias("_others"))


def _unpacked(rows: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    """``rows`` with the columns of ``docs`` again, in their order."""
    return rows.select(*[F.col(c if c in used else f"_others.`{c}`") for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter and those whose language is no likelier than all others."""
    used = ("doc_id", "text", "lang")
    found = predicted_languages(_packed(docs, *used), vocabulary_path())
    return _unpacked(found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= 0.5)), docs, *used)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that share 80 % of their five-word shingles, keep the one with the smallest id.

    One without an id is kept only if no similar one has an id. Of rows that repeat both id and
    text one stays.
    """
    rows = _with_row_key(docs)
    groups = near_duplicate_groups(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    kept = rows.select("_row", "doc_id").distinct().join(groups, "_row").groupBy("component_id").agg(first.alias("first")).select("first._row")
    return rows.join(kept, "_row", "left_semi").dropDuplicates(["_row", "doc_id"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut every 100-byte string that an earlier document has; documents of nothing else go."""
    cut = without_repeats(_packed(docs, "doc_id", "text"), as_text=True).where("trim(kept) <> ''")
    out = _unpacked(cut.withColumn("text", F.col("kept")), docs, "doc_id", "text")
    return out.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item, verbatim or with other values."""
    rows = _with_row_key(docs)
    leaks = contaminated_documents(rows.select(F.col("_row").alias("doc_id"), "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return rows.join(leaks.select(F.col("doc_id").alias("_row")), "_row", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document's tokens in sequences of 4,096."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed(stored(token_pieces(docs, tokenizer, end_id=1, capacity=4096), "token-pieces"), 4096)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed sequences."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline/{name.replace(' ', '-')}")
    return docs
