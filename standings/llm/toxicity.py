"""Toxicity scores from averaged subword vectors under a linear softmax, trained together in NumPy.

A text is the average of the vectors of its words and of their character n-grams, so a
misspelt insult still falls near the spelling that was learned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standings.llm.samples import held_out, training_sample
from standings.llm.textscan import prefix_sums, slices, span_hashes
from standings.llm.words import Words, words_of

BUCKETS = 1 << 18  # of subwords, by hash
SIZES = (3, 4, 5, 6)  # bytes of the n-grams, the spaces around a word included
DIMENSION = 8
NEUTRAL = 30  # weight of an empty vector in every average, so that one chance n-gram doesn't decide a short text
SURE = 4.5  # standard errors by which the classes must differ in a bucket's share of texts; hardly any passes by chance


def subwords(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(word, bucket) of every word itself and of its n-grams."""
    sums, start, end = prefix_sums(words.data), words.start, words.end + 1
    owner, bucket = [np.arange(len(start))], [span_hashes(sums, start, end)]
    for size in SIZES:
        count = np.maximum(end - start - size + (end - start > size), 0)  # the word itself is there already
        word = np.repeat(np.arange(len(start)), count)
        at = start[word] + np.arange(len(word)) - np.repeat(np.cumsum(count) - count, count)
        owner.append(word)
        bucket.append(span_hashes(sums, at, at + size))
    return np.concatenate(owner), (np.concatenate(bucket) & np.uint64(BUCKETS - 1)).astype(np.int64)


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's buckets and how often it has them."""
    for batch in batches:
        for piece in slices(batch, limit=1 << 20):
            words = words_of(piece.column("text"))
            owner, bucket = subwords(words)
            order = np.argsort(owner, kind="stable")
            bucket, cuts = bucket[order], np.searchsorted(owner[order], np.arange(len(words.start) + 1))
            rows = []
            for a, b in zip(words.first[:-1], words.first[1:]):
                code, times = np.unique(words.code[a:b], return_counts=True)
                size = cuts[code + 1] - cuts[code]
                at = np.repeat(cuts[code] - np.cumsum(size) + size, size) + np.arange(size.sum())
                own, index = np.unique(bucket[at], return_inverse=True)
                rows.append((own.astype(np.int32).tobytes(), np.bincount(index, np.repeat(times, size), len(own)).astype(np.float32).tobytes()))
            yield pa.RecordBatch.from_arrays([piece.column("toxic"), pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.binary())], names=["toxic", "buckets", "times"])


@dataclass
class ToxicityModel:
    weight: np.ndarray  # of each bucket in the average: its rarity; 0 if both classes have it alike
    vectors: np.ndarray
    classes: np.ndarray  # DIMENSION x 2
    bias: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of the toxic class; an average without known subwords leaves the bias."""
        words = words_of(texts)
        owner, bucket = subwords(words)
        margin = self.vectors @ (self.classes[:, 1] - self.classes[:, 0])
        sums = np.zeros((2, len(words.code) + 1))
        for k, value in enumerate((self.weight * margin, self.weight)):
            np.cumsum(np.bincount(owner, value[bucket], len(words.start))[words.code], out=sums[k, 1:])
        top, below = sums[:, words.first[1:]] - sums[:, words.first[:-1]]
        return 1 / (1 + np.exp(-(top / (below + NEUTRAL) + self.bias[1] - self.bias[0])))


def fit(toxic: np.ndarray, buckets: list[np.ndarray], times: list[np.ndarray], prior: float, rounds: int = 100) -> ToxicityModel:
    """Train vectors and softmax together by Adam on all texts of the sample."""
    rng = np.random.default_rng(0)
    row = np.repeat(np.arange(len(toxic)), [len(b) for b in buckets])
    bucket, value = np.concatenate(buckets), np.concatenate(times).astype(np.float32)
    seen = np.stack([np.bincount(bucket[toxic[row] == k], minlength=BUCKETS) for k in (0, 1)])
    texts = np.bincount(toxic, minlength=2)[:, None]
    share = seen.sum(axis=0) / len(toxic)
    error = np.sqrt(share * (1 - share) * (1 / texts).sum())
    telling = np.abs(seen[0] / texts[0] - seen[1] / texts[1]) > SURE * error
    weight = np.where(telling, np.log(1 / np.maximum(share, 1e-9)), 0).astype(np.float32)
    value *= weight[bucket]
    row, bucket, value = row[value > 0], bucket[value > 0], value[value > 0]
    value /= (np.bincount(row, value, len(toxic)) + NEUTRAL)[row].astype(np.float32)
    active, column = np.unique(bucket, return_inverse=True)
    by_column = np.argsort(column, kind="stable")
    starts = np.searchsorted(column[by_column], np.arange(len(active)))
    row_starts = np.searchsorted(row, np.arange(len(toxic)))
    filled = np.bincount(row, minlength=len(toxic)) > 0
    parameters = [rng.normal(0, 0.1, (len(active), DIMENSION)).astype(np.float32), rng.normal(0, 0.5, (DIMENSION, 2)).astype(np.float32), np.zeros(2, dtype=np.float32)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    target = np.eye(2, dtype=np.float32)[toxic]
    for step in range(1, rounds + 1):
        vectors, classes, bias = parameters
        text = np.zeros((len(toxic), DIMENSION), dtype=np.float32)
        if len(row):
            text[filled] = np.add.reduceat(vectors[column] * value[:, None], row_starts[filled])
        logits = text @ classes + bias
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = (chance / chance.sum(axis=1, keepdims=True) - target) / len(toxic)
        back = error @ classes.T
        own = np.add.reduceat((back[row] * value[:, None])[by_column], starts) if len(row) else vectors
        for p, (first, second), slope in zip(parameters, moments, (own, text.T @ error, error.sum(axis=0))):
            first += 0.1 * (slope - first)
            second += 0.01 * (slope**2 - second)
            p -= 0.1 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    vectors = np.zeros((BUCKETS, DIMENSION), dtype=np.float32)
    vectors[active] = parameters[0]
    share = toxic.mean()
    shift = np.log(prior / (1 - prior)) - np.log(share / (1 - share))  # the sample has more toxic texts than the labels
    return ToxicityModel(weight, vectors, parameters[1], parameters[2] + np.array([0, shift], dtype=np.float32))


def train(docs: DataFrame, labels: DataFrame, per_label: int = 1000) -> ToxicityModel | None:
    """Fit on about ``per_label`` labelled texts of each class outside the held-out fifth.

    None if either class has no text.
    """
    labels = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {r.toxic: r["count"] for r in labels.where(~held_out()).groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return None
    sample = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(training_sample(labels, "toxic", per_label)), "doc_id")  # ids of about 2 * per_label texts
    rows = sample.select("toxic", "text").mapInArrow(_bags, "toxic int, buckets binary, times binary").collect()  # of the sample
    toxic = np.array([r.toxic for r in rows], dtype=np.int64)
    if len(set(toxic.tolist())) < 2:
        return None
    bags = [np.frombuffer(r.buckets, dtype=np.int32) for r in rows], [np.frombuffer(r.times, dtype=np.float32) for r in rows]
    return fit(toxic, *bags, prior=counts[1] / sum(counts.values()))


def _scored(model):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(model.value.scores(piece.column("text")))], names=["doc_id", "score"])

    return of


def toxicity_scores(docs: DataFrame, labels: DataFrame, per_label: int = 1000) -> DataFrame:
    """(doc_id, score) for every row of ``docs``: the probability that its text is toxic.

    ``labels`` has doc_id and toxic (0 or 1; other values are ignored, and 1 wins over 0 if an
    id repeats). NULL and empty texts get the score of a text without known words. Without
    labels of both classes every score is 0.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    model = train(texts, labels, per_label)
    if model is None:
        return texts.select("doc_id", F.lit(0.0).alias("score"))
    return texts.mapInArrow(_scored(docs.sparkSession.sparkContext.broadcast(model)), "doc_id long, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every text in ``documents``, as ``labels`` marks it."""
    scores = toxicity_scores(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
