"""Drawing the documents that look most like a target, by importance resampling of hashed n-grams.

Words and word n-grams fall into a fixed number of buckets. A bucket's gain compares how common
it is in the target with how common it is in the corpus. A document's score is its mean gain
plus random noise (of the Gumbel distribution), so the highest scores are a draw without
replacement in which likely documents of the target have the better chances.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from standings.llm.storage import limit_batches, stored
from standings.llm.terms import word_lists
from standings.llm.textscan import slices


def features(text: bytes, longest: int) -> Iterator[Counter]:
    """How often a text has each n-gram of 1 to ``longest`` words, by its checksum, in several counts.

    The checksum of a longer n-gram goes on from that of the shorter one before its last word.
    """
    held: list[bytes] = []  # words of the block before, with which n-grams of this one begin
    for words in word_lists(text):
        counted = Counter(words)
        found = Counter()
        for word, times in counted.items():
            found[zlib.crc32(word)] += times
        if longest > 1:
            words = held + words
            sums = [zlib.crc32(w) for w in words]
            for size in range(2, longest + 1):
                sums = [zlib.crc32(b" " + w, s) for s, w in zip(sums, words[size - 1:])]
                found.update(sums[max(0, len(held) - size + 1):])
            held = words[-(longest - 1):]
        yield found


def _counted(buckets: int, longest: int):
    """One partition's count of features in each bucket."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for piece in slices(batch):
                texts = piece.column("text").cast(pa.binary()).to_pylist()
                # n-grams don't cross texts; of single words all texts can be counted at once
                for found in chain.from_iterable(features(t, longest) for t in ([b" ".join(filter(None, texts))] if longest == 1 else filter(None, texts))):
                    sums = np.fromiter(found.keys(), dtype=np.int64, count=len(found)) % buckets
                    counts += np.bincount(sums, np.fromiter(found.values(), dtype=np.float64, count=len(found)), buckets).astype(np.int64)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled])], names=["bucket", "n"])

    return of


def bucket_counts(texts: DataFrame, buckets: int, longest: int) -> list[int]:
    """Number of features of all texts in each bucket; one number a bucket reaches Spark's driver."""
    parts = texts.select("text").mapInArrow(_counted(buckets, longest), "bucket long, n long")
    counts = [0] * buckets
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def gains(target: list[int], corpus: list[int]) -> list[int]:
    """A thousand times the log of each bucket's share in the target over that in the corpus, each count one higher."""
    more = sum(corpus) + len(corpus), sum(target) + len(target)
    return [math.floor(1000 * math.log((t + 1) * more[0] / ((s + 1) * more[1]))) for t, s in zip(target, corpus)]


def _weighed(gain: list[int], longest: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}  # gains of single words, which texts share
        for batch in batches:
            rows = []
            for text in batch.column("text").cast(pa.binary()):
                words = number = total = 0
                for block in ([] if not text.is_valid else [text.as_py()]):
                    if longest == 1:
                        for listed in word_lists(block):
                            for word in set(listed):
                                if word not in known:
                                    known[word] = gain[zlib.crc32(word) % len(gain)]
                            number += len(listed)
                            total += sum(map(known.__getitem__, listed))
                            if len(known) > 500_000:
                                known.clear()
                        words = number
                    else:
                        words = sum(map(len, word_lists(block)))
                        for found in features(block, longest):
                            number += found.total()
                            total += sum(times * gain[key % len(gain)] for key, times in found.items())
                rows.append((words, number, total // number if number else 0))
            columns = np.array(rows, dtype=np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], names=["doc_id", "n_words", "n_features", "weight"])

    return of


def noise(seed: int, doc_id: str = "doc_id") -> Column:
    """A thousand times a Gumbel-distributed number that depends on the seed and the id alone."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))).cast("binary"), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / 4294967296)))


def resampled(docs: DataFrame, target: DataFrame, percent: int = 10, buckets: int = 10_000, longest: int = 1, fewest_words: int = 20, seed: int = 2024) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for every document; rank is NULL for those not drawn.

    Drawn are the highest scores, ``percent`` of the documents with ``fewest_words`` words at
    least, rounded down; equal scores go by the smaller doc_id. Features are the n-grams of 1 to
    ``longest`` words, repeats counted, and weight is their mean gain. NULL texts and texts without words have
    weight 0 and are never drawn. Rows that repeat an id have the same noise and are ranked
    each on its own, one without an id last among equals. An empty target makes rare words likely.
    """
    limit_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    gain = gains(bucket_counts(target, buckets, longest), bucket_counts(texts, buckets, longest))
    weighed = texts.mapInArrow(_weighed(gain, longest), "doc_id long, n_words long, n_features long, weight long")
    scored = stored(weighed.withColumn("score", F.col("weight") + noise(seed)), "importance")
    able = F.col("n_words") >= fewest_words
    # Scores are whole numbers of a narrow range, so there are few different ones whatever the corpus.
    counts = scored.where(able).groupBy("score").agg(F.count("*").alias("n")).orderBy(F.desc("score")).collect()
    drawn, above, places = sum(r.n for r in counts) * percent // 100, 0, []
    for row in counts:
        if above >= drawn:
            break
        places.append((row.score, above))
        above += row.n
    columns = ["doc_id", "n_features", "weight", "score"]
    high = able & (F.col("score") >= places[-1][0]) if places else F.lit(False)
    ranked = scored.where(high).join(F.broadcast(docs.sparkSession.createDataFrame(places, "score long, above long")), "score")
    place = F.col("above") + F.row_number().over(Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last()))
    ranked = ranked.select(*columns, place.alias("rank")).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(scored.where(~high).select(*columns, F.lit(None).cast("long").alias("rank")))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of ``documents`` by how much they look like ``benchmark``."""
    return resampled(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
