"""Language identification with unigram pieces, summed over all segmentations of each word.

Each language gives every piece of a fixed public vocabulary a probability. A word's
probability is the sum over all ways to cut it into pieces, which a forward pass computes
for all different words of a batch at once; a text's is the product over its words.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standings.llm.samples import held_out, training_sample
from standings.llm.storage import limit_batches, stored
from standings.llm.textscan import prefix_sums, slices, span_hashes
from standings.llm.words import LONGEST_WORD, Words, words_of

UNKNOWN = "und"
SCALE = 1e4  # by which each byte raises a word's probability while it is summed, so that unlikely ones don't become 0


class Pieces:
    """A vocabulary of byte strings that finds all its members in many words at once."""

    def __init__(self, members: list[bytes]):
        members = sorted({m for m in members if m} | {bytes([b]) for b in range(256)})
        self.longest = min(max(map(len, members)), LONGEST_WORD + 1)  # bytes; no word has room for more
        data = np.frombuffer(b"".join(members), dtype=np.uint8)
        ends = np.cumsum([len(m) for m in members])
        hashes = span_hashes(prefix_sums(data), np.concatenate(([0], ends[:-1])), ends)
        self.hashes = np.sort(hashes)
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[(self.hashes & np.uint64((1 << 20) - 1)).astype(np.int64)] = True

    def __len__(self) -> int:
        return len(self.hashes)

    def steps(self, start: np.ndarray, end: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
        """Each word's first node, and the pieces between nodes as (from, to, piece), in the order of their ends.

        Words are byte spans of the data that ``sums`` are the prefix sums of. A word of n bytes
        has n + 1 nodes. Within one entry no two pieces end in the same node.
        """
        size = end - start
        node = np.concatenate(([0], np.cumsum(size + 1)))
        word = np.repeat(np.arange(len(size)), size)
        place = np.arange(len(word)) - np.repeat(np.cumsum(size) - size, size)
        at, found = start[word] + place, {}
        for length in range(1, self.longest + 1):
            fits = np.flatnonzero(place + length <= size[word])
            hashes = span_hashes(sums, at[fits], at[fits] + length)
            likely = self.maybe[(hashes & np.uint64((1 << 20) - 1)).astype(np.int64)]
            fits, hashes = fits[likely], hashes[likely]
            piece = np.minimum(np.searchsorted(self.hashes, hashes), len(self) - 1)
            known = self.hashes[piece] == hashes
            fits, piece = fits[known], piece[known]
            order = np.argsort(place[fits], kind="stable")
            fits, piece = fits[order], piece[order]
            cuts = np.searchsorted(place[fits], np.arange(LONGEST_WORD + 2))
            source = node[word[fits]] + place[fits]
            for p in range(LONGEST_WORD + 1):
                a, b = cuts[p], cuts[p + 1]
                if b > a:
                    found[p + length, length] = (source[a:b], source[a:b] + length, piece[a:b])
        return node, [found[k] for k in sorted(found)]


def log_likelihoods(pieces: Pieces, chances: np.ndarray, words: Words, at_once: int = 20_000) -> np.ndarray:
    """Log-probability of every different word in every language, over all segmentations.

    ``at_once`` words are taken apart at a time, which bounds the memory, not the result.
    """
    sums = prefix_sums(words.data)
    found = np.empty((len(words.start), chances.shape[1]))
    for a in range(0, len(found), at_once):
        some = slice(a, a + at_once)
        node, steps = pieces.steps(words.start[some], words.end[some], sums)
        forward = np.zeros((node[-1], chances.shape[1]))
        forward[node[:-1]] = 1
        for source, target, piece in steps:
            forward[target] += forward[source] * (chances[piece] * SCALE ** int(target[0] - source[0]))
        found[some] = np.log(forward[node[1:] - 1]) - np.log(SCALE) * np.diff(node)[:, None] + np.log(SCALE)
    return found


def _uses(chances: np.ndarray, node: np.ndarray, steps: list[tuple[np.ndarray, np.ndarray, np.ndarray]], counts: np.ndarray) -> np.ndarray:
    """How often each language is expected to use every piece in some words, by their counts."""
    forward, backward, used = np.zeros((node[-1], counts.shape[1])), np.zeros((node[-1], counts.shape[1])), np.zeros_like(chances)
    forward[node[:-1]] = 1
    for source, target, piece in steps:
        forward[target] += forward[source] * (chances[piece] * SCALE ** int(target[0] - source[0]))
    backward[node[1:] - 1] = counts / forward[node[1:] - 1]
    place = [int(source[0] - node[np.searchsorted(node, source[0], "right") - 1]) for source, _, _ in steps]
    for k in sorted(range(len(steps)), key=lambda k: -place[k]):
        source, target, piece = steps[k]
        share = chances[piece] * SCALE ** int(target[0] - source[0]) * backward[target]
        backward[source] += share
        for lang in range(counts.shape[1]):
            used[:, lang] += np.bincount(piece, forward[source, lang] * share[:, lang], len(chances))
    return used


def fit(pieces: Pieces, words: Words, counts: np.ndarray, rounds: int = 4, at_once: int = 5_000) -> np.ndarray:
    """Piece probabilities by language from word counts (words x languages), by expectation maximisation.

    ``at_once`` words are taken apart at a time, which bounds the memory, not the result.
    """
    sums = prefix_sums(words.data)
    chances = np.full((len(pieces), counts.shape[1]), 1 / len(pieces))
    for _ in range(rounds):
        used = np.full_like(chances, 0.01)  # so that no language rules a piece out
        for a in range(0, len(counts), at_once):
            some = slice(a, a + at_once)
            used += _uses(chances, *pieces.steps(words.start[some], words.end[some], sums), counts[some])
        chances = used / used.sum(axis=0)
    return chances


def vocabulary(path: str) -> Pieces:
    """The pieces of a sentencepiece model file, lower-cased; a leading space marks the start of a word."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    texts = (model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i)))
    return Pieces([t.lower().replace("▁", " ").encode() for t in texts])


@dataclass
class LanguageModel:
    languages: list[str]
    pieces: Pieces
    chances: np.ndarray

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        """Each text's probability of every language; equal ones if it has no words."""
        words = words_of(texts)
        total = np.zeros((len(texts), len(self.languages)))
        filled = words.first[1:] > words.first[:-1]
        if filled.any():
            own = log_likelihoods(self.pieces, self.chances, words)[words.code]
            total[filled] = np.add.reduceat(own, words.first[:-1][filled])  # each text on its own
        total = np.exp(total - total.max(axis=1, keepdims=True))
        return total / total.sum(axis=1, keepdims=True)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in slices(batch):
            words = words_of(piece.column("text"))
            row = np.repeat(np.arange(piece.num_rows), np.diff(words.first))
            langs = piece.column("lang").dictionary_encode()
            pair, count = np.unique(langs.indices.to_numpy()[row].astype(np.int64) * len(words.start) + words.code, return_counts=True)
            lang, code = np.divmod(pair, max(1, len(words.start)))
            text = [words.data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(words.start[code].tolist(), words.end[code].tolist())]
            yield pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(lang)), pa.array(text, pa.string()), pa.array(count)], names=["lang", "word", "n"])


def train(docs: DataFrame, pieces: Pieces, per_language: int = 2000, most_words: int = 200_000) -> LanguageModel | None:
    """Fit on about ``per_language`` documents of each language, by its ``most_words`` most frequent words.

    Only rows with a language and outside the held-out fifth count. None if there are none.
    """
    sample = training_sample(docs.select("doc_id", "lang", "text").where("text is not null"), "lang", per_language)
    counts = sample.select("lang", "text").mapInArrow(_word_counts, "lang string, word string, n long")
    counts = stored(counts.groupBy("lang", "word").agg(F.sum("n").alias("n")), "word-counts")
    languages = sorted(r.lang for r in counts.select("lang").distinct().collect())
    if not languages:
        return None
    chances = []
    for lang in languages:  # one at a time, which bounds the memory
        own = counts.where(F.col("lang") == lang).orderBy(F.desc("n"), "word").limit(most_words).toPandas()
        raw = [w.encode()[: LONGEST_WORD + 1] for w in own.word]
        ends = np.cumsum([len(w) for w in raw])
        listed = Words(np.frombuffer(b"".join(raw), dtype=np.uint8), np.concatenate(([0], ends[:-1])), ends, np.arange(len(raw)), np.arange(2))
        chances.append(fit(pieces, listed, own.n.to_numpy(dtype=float)[:, None]))
    return LanguageModel(languages, pieces, np.hstack(chances))


def _predicted(model):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model.value
        names = pa.array(known.languages)
        for batch in batches:
            others = batch.column("others")
            texts = batch.column("text") if "text" in batch.schema.names else others.field("text")
            for piece in slices(pa.RecordBatch.from_arrays([texts, others], names=["text", "others"])):
                chance = known.posteriors(piece.column("text"))
                yield pa.RecordBatch.from_arrays([piece.column("others"), names.take(pa.array(chance.argmax(axis=1))), pa.array(chance.max(axis=1))], names=["others", "lang_pred", "score"])

    return of


def predicted_languages(docs: DataFrame, vocabulary_file: str, per_language: int = 2000, with_text: bool = True) -> DataFrame:
    """Add lang_pred and score, the probability of that language, to every document.

    Learns from the documents' own ``lang`` where it is known, outside the held-out fifth.
    Texts that are NULL or have no letter get the language ``und`` and score 0, and so does
    every text if no language is known. Earlier columns of the added names are replaced.
    Without ``with_text`` the texts are left out.
    """
    limit_batches(docs.sparkSession)
    docs = docs.drop("lang_pred", "score")
    model = train(docs, vocabulary(vocabulary_file))
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    columns = [c for c in docs.columns if with_text or c != "text"]
    if model is None:
        return docs.select(*[F.col(f"`{c}`") for c in columns], F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    others = F.struct(lettered.alias("_lettered"), *[F.col(f"`{c}`") for c in columns])
    rows = docs.select(*([] if with_text else ["text"]), others.alias("others"))  # each text is sent once
    schema = rows.select("others").schema.add("lang_pred", "string").add("score", "double")
    out = rows.mapInArrow(_predicted(docs.sparkSession.sparkContext.broadcast(model)), schema)
    sure = F.col("others._lettered")
    return out.select(
        *[F.col(f"others.`{c}`") for c in columns],
        F.when(sure, F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(sure, F.col("score")).otherwise(0.0).alias("score"),
    )


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every text in ``documents``, and whether the document was kept out of training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    return predicted_languages(docs, vocabulary_path(), with_text=False).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
