"""Token sequences of fixed length, packed from documents by best-fit decreasing."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standings.llm.ranks import SLOTS, numbered
from standings.llm.storage import limit_batches, stored
from standings.llm.textscan import slices

CACHED_WORDS = 1 << 20
PIECES = "doc_id long, piece int, start long, length long, ids binary"


def _parts(word: str) -> int:
    """How many pieces of text the tokenizer takes a word apart into before it looks for tokens; 0 if not plain."""
    if word.lower().isalpha() and word.isalpha():
        return 1
    return 2 if word.endswith((".", ",", ";", ":", "!", "?")) and word[:-1].lower().isalpha() and word[:-1].isalpha() else 0


class WordTokenizer:
    """Token ids of texts, for a tokenizer that drops white space and marks the ends of words by ``</w>``.

    Each different word is tokenized once; a batch's ids are then put together from arrays.
    """

    def __init__(self, path: str, end_id: int):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.model = Tokenizer.from_file(path)
        self.end_id = end_id
        tokens = map(self.model.id_to_token, range(self.model.get_vocab_size()))
        self.ends_part = np.array([t is not None and t.endswith("</w>") for t in tokens])
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.ids = [np.array([self.end_id], dtype=np.uint32)]
        self.sizes = [np.ones(1, dtype=np.int64)]

    def learn(self, words: list[str]) -> None:
        """Tokenize new words: those of letters, also with one sign after them, many in a line."""
        parts = [_parts(w) for w in words]
        for count in (1, 2):
            listed = [w for w, n in zip(words, parts) if n == count]
            lines = [listed[at: at + 500] for at in range(0, len(listed), 500)]
            for line, found in zip(lines, self.encoded(" ".join(line) for line in lines)):
                ends = np.flatnonzero(self.ends_part[found.ids])[count - 1:: count] + 1
                self.keep(line, found.ids, np.diff(ends, prepend=0))
        rest = [w for w, n in zip(words, parts) if not n]
        for word, found in zip(rest, self.encoded(rest)):
            self.keep([word], found.ids, np.array([len(found.ids)]))

    def encoded(self, lines: Iterable[str]) -> Iterator:
        lines = iter(lines)
        while some := list(islice(lines, 40)):
            yield from self.model.encode_batch_fast(some, add_special_tokens=False)

    def keep(self, words: list[str], ids: list[int], sizes: np.ndarray) -> None:
        self.places.update(zip(words, range(len(self.places) + 1, len(self.places) + 1 + len(words))))
        self.ids.append(np.array(ids, dtype=np.uint32))
        self.sizes.append(sizes)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids, each text closed by the end id, and the texts' offsets in them."""
        texts = pc.fill_null(texts, "")
        if not pc.any(pc.match_substring(texts, "<|")).as_py():  # the names of special tokens depend on case
            texts = pc.ascii_lower(texts)
        # A sign after a word is taken apart from it anyway; doing so here leaves fewer different words.
        words = pc.ascii_split_whitespace(pc.replace_substring_regex(texts, r"([a-z])([.,;:!?])(\s)", r"\1 \2\3"))
        coded = pc.dictionary_encode(words.flatten())
        distinct = coded.dictionary.to_pylist()
        if len(self.places) > CACHED_WORDS:
            self.forget()
        self.learn([w for w in distinct if w not in self.places])
        self.ids, self.sizes = [np.concatenate(self.ids)], [np.concatenate(self.sizes)]
        ids, sizes = self.ids[0], self.sizes[0]
        place = np.fromiter((self.places[w] for w in distinct), dtype=np.int64, count=len(distinct))[coded.indices.to_numpy()]
        ends = words.offsets.to_numpy().astype(np.int64)
        place = np.insert(place, ends[1:] - ends[0], 0)  # the end id's own place
        size = sizes[place]
        after = np.cumsum(size)
        begins = (np.cumsum(sizes) - sizes)[place]
        stream = ids[np.arange(after[-1]) + np.repeat(begins - after + size, size)]
        return stream, np.concatenate(([0], after[ends[1:] - ends[0] + np.arange(len(texts))]))


@lru_cache(maxsize=1)
def word_tokenizer(path: str, end_id: int) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker, with the words it has met."""
    return WordTokenizer(path, end_id)


def _token_pieces(path: str, end_id: int, capacity: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize = word_tokenizer(path, end_id)
        for batch in batches:
            for piece in slices(batch):
                ids, offsets = tokenize(piece.column("text"))
                size = np.diff(offsets)
                count = -(-size // capacity)
                row = np.repeat(np.arange(len(size)), count)
                number = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                start = number * capacity
                length = np.minimum(size[row] - start, capacity)
                begins = np.append(offsets[row] + start, len(ids)) * 4
                held = pa.Array.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(begins), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id").take(pa.array(row)), pa.array(number.astype(np.int32)), pa.array(start), pa.array(length), held.cast(pa.binary())],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )

    return of


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """(doc_id, piece, start, length, ids) of every document's tokens, closed by ``end_id``.

    Documents over ``capacity`` tokens are cut into pieces of that length, the last one
    shorter. ids holds little-endian unsigned 32-bit numbers. NULL counts as the empty text,
    whose one piece is the end id. ``tokenizer`` is a file of the tokenizers library that
    every executor can read, of the kind that ``WordTokenizer`` takes.
    """
    limit_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_token_pieces(tokenizer, end_id, capacity), PIECES)


class OpenBins:
    """Open bins by the room they have left, under a segment tree that finds the tightest fit."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = bytearray(2 * self.leaves)
        self.bins: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _mark(self, room: int) -> None:
        at = room + self.leaves
        self.filled[at] = bool(self.bins[room])
        while at > 1:
            at //= 2
            self.filled[at] = self.filled[2 * at] | self.filled[2 * at + 1]

    def put(self, room: int, first: int, count: int) -> None:
        if room and count:
            self.bins[room].append((first, count))
            self._mark(room)

    def take(self, size: int) -> tuple[int, int, int] | None:
        """Room, first number and count of equal bins with the least room for ``size``."""
        at = size + self.leaves
        while not self.filled[at]:
            while at & 1:  # up, until there is a right neighbour
                at //= 2
            if at == 0:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.filled[2 * at] else 2 * at + 1
        room = at - self.leaves
        first, count = self.bins[room].pop()
        self._mark(room)
        return room, first, count


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over lengths and how many pieces have them.

    Pieces of one length are alike, and so are bins with the same content, so whole runs are
    placed at once, with the same result as one by one. Each row places the pieces from
    number ``first`` on of one length: (length, first, pieces, each, sequence, offset), where
    every sequence from ``sequence`` on takes ``each`` of them from ``offset`` on.
    """
    bins, plan, opened = OpenBins(capacity), [], 0
    for length in sorted(counts, reverse=True):
        done, total = 0, counts[length]
        while done < total:
            fit = bins.take(length)
            if fit is None:
                fit = (capacity, opened, -(-(total - done) // (capacity // length)))
                opened += fit[2]
            room, first, count = fit
            each = room // length
            full = min(count, (total - done) // each)
            if full:
                plan.append((length, done, full * each, each, first, capacity - room))
                bins.put(room - each * length, first, full)
                done += full * each
            if full < count and done < total:
                left = total - done
                plan.append((length, done, left, left, first + full, capacity - room))
                bins.put(room - left * length, first + full, 1)
                done, full = total, full + 1
            bins.put(room, first + full, count - full)
    return plan


def packed(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset: where each piece lies, in as few sequences as best fit finds.

    ``pieces`` has doc_id, piece and length (1 to ``capacity``). Only the number of pieces of
    each length reaches Spark's driver, ``capacity`` numbers at most.
    """
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    schema = "of long, first long, pieces long, each long, sequence long, begin long"
    plan = F.broadcast(pieces.sparkSession.createDataFrame(packing_plan(counts, capacity), schema))  # bounded by capacity
    rows = numbered(pieces, ["length"], F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SLOTS)), ["doc_id", "piece"], "_number", "_total")
    rows = rows.join(plan, (F.col("length") == F.col("of")) & (F.col("_number") >= F.col("first")) & (F.col("_number") < F.col("first") + F.col("pieces")))
    rows = rows.withColumns({"sequence_id": F.expr("sequence + (_number - first) div each"), "offset": F.expr("begin + (_number - first) % each * length")})
    return rows.drop("_number", "_total", "of", "first", "pieces", "each", "sequence", "begin")


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None, capacity: int = 4096) -> DataFrame:
    """All ``documents`` in training sequences of 4,096 tokens, with a checksum of each piece's ids."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer, end_id=1, capacity=capacity)
    pieces = stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")
    return packed(pieces, capacity)
