"""Byte-level byte-pair encoding of whole texts, and the way back.

A text is split into words by the tokenizer's pattern. A word starts as single bytes, and the
neighbours whose union has the lowest rank merge until none has one. Each different word of a
batch is encoded once, all of them together; decoding puts the tokens' bytes side by side.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from standings.llm.storage import limit_batches

# The split pattern of the public rank files, with white space as Unicode has it.
PATTERN = r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PART = 4096  # bytes; longer words are encoded in parts that overlap by half
NONE = np.int64(1 << 40)  # no rank


def _places(sizes: np.ndarray) -> np.ndarray:
    """0, 1, 2 ... within each of several runs of the given sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


class BytePairs:
    """A byte-level vocabulary, whose ids are the ranks of its merges."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        pieces = [b""] * (max(ranks.values()) + 1)
        for piece, rank in ranks.items():
            pieces[rank] = piece
        self.size = np.array([len(p) for p in pieces])
        self.start = np.cumsum(self.size) - self.size
        self.data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        halves = (
            (ranks[p[:k]] << 32 | ranks[p[k:]], rank)
            for p, rank in ranks.items() for k in range(1, len(p)) if p[:k] in ranks and p[k:] in ranks
        )
        pairs = np.array(sorted(halves), dtype=np.int64).reshape(-1, 2)
        self.pairs, self.unions = np.append(pairs[:, 0], NONE << 20), np.append(pairs[:, 1], NONE)

    @classmethod
    def from_file(cls, path: str) -> BytePairs:
        """Read a file of lines with a token in base64 and its rank."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)})

    def _union(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that two neighbours make, or NONE."""
        pair = left << 32 | right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.unions[at], NONE)

    def _merged(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of the words that lie in ``data`` one after another, and how many each has."""
        ids, word = self.byte_ids[data], np.repeat(np.arange(len(sizes)), sizes)
        done_ids, done_word = [], []
        union = np.append(np.where(word[1:] == word[:-1], self._union(ids[:-1], ids[1:]), NONE), NONE)[: len(ids)]
        while len(ids):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            count = np.diff(np.append(first, len(ids)))
            lowest = np.minimum.reduceat(union, first)
            open_ = np.repeat(lowest < NONE, count)
            done_ids.append(ids[~open_])
            done_word.append(word[~open_])
            ids, word, union, lowest = ids[open_], word[open_], union[open_], np.repeat(lowest, count)[open_]
            hit = union == lowest  # every place of the word's lowest rank; of a run like aaa, each second one
            run = np.flatnonzero(hit & ~np.append(False, hit[:-1])[: len(hit)])
            hits = np.flatnonzero(hit)
            hits = hits[(hits - run[np.searchsorted(run, hits, "right") - 1]) % 2 == 0]
            ids[hits] = union[hits]
            keep = np.ones(len(ids), dtype=bool)
            keep[hits + 1] = False
            changed = np.zeros(len(ids), dtype=bool)
            changed[hits] = True
            ids, word, union, changed = ids[keep], word[keep], union[keep], changed[keep]
            at = np.flatnonzero(changed | np.append(changed[1:], False)[: len(ids)])
            after = np.minimum(at + 1, len(ids) - 1)
            union[at] = np.where((word[after] == word[at]) & (after > at), self._union(ids[at], ids[after]), NONE)
        word = np.concatenate(done_word) if done_word else np.zeros(0, dtype=np.int64)
        order = np.argsort(word, kind="stable")
        ids = np.concatenate(done_ids)[order] if done_ids else word
        return ids, np.bincount(word, minlength=len(sizes))

    def _joined(self, word: bytes) -> np.ndarray:
        """Tokens of a long word from those of overlapping parts.

        Tokens in a row are a word's encoding if every two neighbours are that of their own
        bytes. So parts may be joined at a token that both have in the same place. Parts
        without one are encoded as a whole.
        """
        ids, end = np.zeros(0, dtype=np.int64), 0
        for start in range(0, max(1, len(word) - PART // 2), PART // 2):
            part = word[start: start + PART]
            own, _ = self._merged(np.frombuffer(part, dtype=np.uint8), np.array([len(part)]))
            if start:
                ends, own_ends = np.cumsum(self.size[ids]), start + np.cumsum(self.size[own])
                known = set(zip(ends[-PART:].tolist(), ids[-PART:].tolist()))
                # not the first token of a part nor the last one before it, which the cut may have changed
                shared = [k for k, pair in enumerate(zip(own_ends.tolist(), own.tolist())) if k and pair in known and pair[0] < end]
                if not shared:
                    return self._merged(np.frombuffer(word, dtype=np.uint8), np.array([len(word)]))[0]
                middle = shared[len(shared) // 2]
                ids, own = ids[: np.searchsorted(ends, own_ends[middle], "right")], own[middle + 1:]
            ids, end = np.concatenate((ids, own)), start + len(part)
        return ids

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all words, one word after another, and each word's number of tokens."""
        listed = words.dictionary_encode()
        different = listed.dictionary.cast(pa.large_binary())
        sizes = pc.binary_length(different).to_numpy(zero_copy_only=False).astype(np.int64)
        long = np.flatnonzero(sizes > PART)
        apart = {k: self._joined(different[k].as_py()) for k in long.tolist()}
        short = different.filter(pa.array(sizes <= PART))
        offsets = np.frombuffer(short.buffers()[1], dtype=np.int64)[short.offset: short.offset + len(short) + 1] if len(short) else np.zeros(1, dtype=np.int64)
        data = np.frombuffer(short.buffers()[2] or b"", dtype=np.uint8)[offsets[0]: offsets[-1]] if len(short) else np.zeros(0, dtype=np.uint8)
        ids, count = self._merged(data, np.diff(offsets))
        start, counts = np.zeros(len(sizes), dtype=np.int64), np.zeros(len(sizes), dtype=np.int64)
        start[sizes <= PART], counts[sizes <= PART] = np.cumsum(count) - count, count
        for k, own in apart.items():
            start[k], counts[k] = len(ids), len(own)
            ids = np.concatenate((ids, own))
        code = listed.indices.to_numpy()
        return ids[np.repeat(start[code], counts[code]) + _places(counts[code])], counts[code]

    def decode(self, ids: np.ndarray, cuts: np.ndarray) -> pa.Array:
        """The bytes of several texts: their tokens' pieces, one after another.

        ``cuts`` are the places in ``ids`` where texts begin, and the end.
        """
        size = self.size[ids]
        data = self.data[np.repeat(self.start[ids], size) + _places(size)]
        offsets = np.append(0, np.cumsum(size))[cuts].astype(np.int64)
        return pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _encoder(path: str, decode: bool):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs.from_file(path)
        for batch in batches:
            words = batch.column("words")
            ids, counts = pairs.encode(words.flatten())
            lengths = pc.list_value_length(words).to_numpy(zero_copy_only=False)
            cuts = np.append(0, np.cumsum(counts))[np.append(0, np.cumsum(lengths))]
            tokens = pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(ids.astype(np.int32)))
            columns = {"others": batch.column("others"), "ids": tokens}
            if decode:
                columns["decoded"] = pairs.decode(ids, cuts).cast(pa.binary())
            yield pa.RecordBatch.from_pydict(columns)
            pa.default_memory_pool().release_unused()

    return of


def encoded(docs: DataFrame, rank_file: str, decode: bool = False) -> DataFrame:
    """Replace ``text`` by ``ids``, the text's tokens; with ``decode`` add ``decoded``, the bytes they stand for.

    NULL and empty texts have no tokens. The strings of special tokens are ordinary text. All
    other columns stay, but for earlier ones of the added names. ``rank_file`` must lie in the
    same place on every machine.
    """
    limit_batches(docs.sparkSession)
    added = StructType([StructField("ids", ArrayType(IntegerType()))] + ([StructField("decoded", BinaryType())] if decode else []))
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", *added.names)]
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(PATTERN), F.lit(0))
    rows = docs.select(F.struct(*others, F.lit(0).alias("_")).alias("others"), words.alias("words"))
    out = rows.mapInArrow(_encoder(rank_file, decode), StructType(rows.select("others").schema.fields + added.fields))
    return out.select(*[F.col(f"others.`{c}`") for c in docs.columns if c not in ("text", *added.names)], *added.names)


def rank_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number and checksum of every document's tokens, and the checksum of the text decoded from them."""
    tokens = encoded(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), rank_path(), decode=True)
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
