"""Benchmark questions found in training documents, also with other numbers, names and units.

Texts are reduced to templates, in which such words become typed slots. Documents that share
most template windows with a question hold it, provided that each value of the question is
replaced by the same value wherever it occurs. Names are told by their capitals, so windows
are also compared with the names as they stand: a copy in capitals or in lower case is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standings.llm.storage import limit_batches, stored
from standings.llm.textscan import mix, prefix_sums, slices, span_hashes, text_bytes, window_hashes, word_spans

UNITS = "mm cm m km g kg mg t l ml s ms h min hour hours minute minutes second seconds day days week weeks month months year years inch inches foot feet yard yards mile miles pound pounds ounce ounces euro euros dollar dollars cent cents percent degrees"
CELLS = 1 << 23  # of the filter that keeps windows no question has from leaving their task
NUMBER, UNIT, NAME = (np.uint64(k) for k in (11, 12, 13))

_PLAIN = np.zeros(256, dtype=bool)  # bytes that aren't punctuation
_PLAIN[128:] = True
for _range in ((48, 58), (65, 91), (97, 123)):
    _PLAIN[slice(*_range)] = True


def _hash_of(words: list[str]) -> np.ndarray:
    data = np.frombuffer("".join(words).encode(), dtype=np.uint8)
    ends = np.cumsum([len(w.encode()) for w in words])
    return span_hashes(prefix_sums(data), np.concatenate(([0], ends[:-1])), ends)


_UNITS = np.sort(_hash_of(UNITS.split()))


def _one_case(texts: pa.Array) -> pa.Array:
    """Texts without differences of case, in any alphabet; capitals write ß as SS."""
    return pc.replace_substring(pc.utf8_lower(pc.utf8_upper(texts)), "ß", "ss")


def _words(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """All bytes, the texts' offsets, and each word's start, end and end with punctuation.

    Punctuation around words doesn't count; a word of nothing else has its end at its start.
    """
    data, offsets = text_bytes(texts)
    start, close, _ = word_spans(data, offsets)
    plain = np.flatnonzero(_PLAIN[data])
    a, b = np.searchsorted(plain, start), np.searchsorted(plain, close)
    some = b > a
    first, end = start.copy(), start.copy()
    first[some], end[some] = plain[a[some]], plain[b[some] - 1] + 1
    return data, offsets, first, end, close


def _capitals(texts: pa.Array, data: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Whether each word of ``texts`` begins with a capital; ``data`` and ``start`` are of the same words in one case."""
    written, _, at, _, _ = _words(texts)
    head = written[at]
    size = 1 + (head >= 0xC0).astype(np.int8) + (head >= 0xE0) + (head >= 0xF0)  # bytes of the first letter
    capital = np.zeros(len(at), dtype=bool)
    for k in range(4):
        more = np.flatnonzero(size > k)
        capital[more] |= written[at[more] + k] != data[np.minimum(start[more] + k, len(data) - 1)]
    return capital


def templates(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Each word's template hash, the same without name slots, its own hash, whether it opens a sentence, and each text's first word.

    A word with a digit is a number, a unit's name after a number is a unit, and any other
    capitalised word is a name, also where a sentence begins. Words of nothing but punctuation
    are left out.
    """
    data, offsets, start, end, close = _words(_one_case(texts))
    capital = _capitals(texts, data, start)
    some = end > start
    closes = np.isin(data[close - 1], np.frombuffer(b".!?:", dtype=np.uint8))
    lines = np.searchsorted(np.flatnonzero(data == 10), start)
    opens = np.concatenate(([True], closes[:-1] | (lines[1:] != lines[:-1])))[: len(start)]
    start, end, opens, capital = start[some], end[some], opens[some], capital[some]
    word = span_hashes(prefix_sums(data), start, end)
    digits = np.flatnonzero((data >= 48) & (data < 58))
    number = np.searchsorted(digits, end) > np.searchsorted(digits, start)
    unit = np.concatenate(([False], number[:-1]))[: len(word)] & ~number
    unit[unit] = np.isin(word[unit], _UNITS)
    spelt = np.select([number, unit], [NUMBER, UNIT], word)
    return np.where(capital & ~number & ~unit, NAME, spelt), spelt, word, opens, np.searchsorted(start, offsets)


def _windows(id_column: str, width: int, wanted=None):
    """Template windows with their places and values.

    A window with names comes twice, with ``gram`` as its template and with the names as they
    stand. One of nothing but slots keeps its names: a text in capitals would match every other.
    Without ``wanted`` the texts are questions: values are 0 outside slots and negative for names
    that open a sentence, and a text of fewer words than a window is one window, word for word.
    ``wanted`` has the windows to look for and the lengths of such short ones.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, shorter = (None, range(1, width)) if wanted is None else wanted.value
        for batch in batches:
            for piece in slices(batch):
                words, spelt, word, opens, first = templates(piece.column("text"))
                slot = np.isin(words, (NUMBER, UNIT, NAME))
                values = (word >> np.uint64(1) | np.uint64(1)).view(np.int64)
                if cells is None:
                    values = np.where(slot, np.where(opens & (words == NAME), -values, values), 0)
                size = np.diff(first)
                text = np.repeat(np.arange(len(size)), size)
                left = first[1:][text] - np.arange(len(words))  # words from each one to its text's end
                pad = np.zeros(width, dtype=np.uint64)

                at = np.flatnonzero(left >= width)
                plain = np.concatenate(([0], np.cumsum(~slot)))
                template, gram = (window_hashes(np.concatenate((kind, pad)), width)[at] for kind in (words, spelt))
                template = np.where(plain[at + width] > plain[at], template, gram)
                named = np.flatnonzero(template != gram)
                found = [(at, template, template, width), (at[named], template[named], gram[named], width)]
                for k in shorter:
                    at = np.flatnonzero((left >= k) if cells is not None else (left == k) & (size[text] == k))
                    gram = mix(window_hashes(np.concatenate((word, pad)), k)[at] + np.uint64(k))
                    found.append((at, gram, gram, k))
                if cells is not None:
                    hits = [cells[(gram & np.uint64(CELLS - 1)).astype(np.int64)] for _, _, gram, _ in found]
                    found = [(at[hit], window[hit], gram[hit], k) for (at, window, gram, k), hit in zip(found, hits)]
                at, window, gram = (np.concatenate([part[c] for part in found]) for c in range(3))
                length = np.repeat([part[3] for part in found], [len(part[0]) for part in found])
                held = np.concatenate((values, pad.view(np.int64)))[at[:, None] + np.arange(width)]
                held[np.arange(width) >= length[:, None]] = 0
                slots = pa.ListArray.from_arrays(np.arange(0, len(at) * width + 1, width, dtype=np.int32), pa.array(held.reshape(-1)))
                yield pa.RecordBatch.from_arrays(
                    [piece.column(id_column).take(pa.array(text[at])), *(pa.array(v.view(np.int64)) for v in (window, gram)), pa.array(at - first[text[at]]), pa.array(length.astype(np.int64)), slots],
                    names=[id_column, "window", "gram", "at", "length", "slots"],
                )

    return of


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, width: int = 5, share: float = 0.8) -> DataFrame:
    """(doc_id, item_id, matched, windows, same_values) for each document that holds a benchmark item.

    A document holds an item if it has ``share`` of the item's different template windows of
    ``width`` words, with consistent slots: where both run in parallel, each number, name and
    unit of the item stands for one value of the document. A capitalised word that opens a
    sentence may be a name or not, so it may also stay as it is. Case doesn't count, except that
    only capitals tell a name that was replaced. same_values tells verbatim copies from items
    with other parameters. An item of fewer words than a window is found word for word, anywhere
    in a document. NULL and blank texts hold nothing and are held by nothing.
    """
    limit_batches(docs.sparkSession)
    schema = "{} long, window long, gram long, at long, length long, slots array<long>"
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").mapInArrow(_windows("item_id", width), schema.format("item_id"))
    items = items.groupBy("item_id", "window", "gram", "length").agg(F.min(F.struct("at", "slots")).alias("place"))
    items = items.select("item_id", "window", "gram", "length", F.col("place.at").alias("item_at"), F.col("place.slots").alias("item_slots"))
    cells, lengths = np.zeros(CELLS, dtype=bool), set()
    for r in items.select(F.col("gram").bitwiseAND(F.lit(CELLS - 1)).alias("cell"), "length").distinct().toLocalIterator():  # CELLS * width numbers at most
        cells[r.cell] = True
        lengths.add(r.length)
    wanted = docs.sparkSession.sparkContext.broadcast((cells, sorted(lengths - {width})))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    found = texts.mapInArrow(_windows("doc_id", width, wanted), schema.format("doc_id")).drop("window").join(items, ["gram", "length"])
    pairs = F.filter(F.arrays_zip("item_slots", "slots"), lambda p: p["item_slots"] != 0)
    found = stored(found.select("doc_id", "item_id", "window", (F.col("at") - F.col("item_at")).alias("line"), pairs.alias("pairs")), "benchmark-windows")
    run = ["doc_id", "item_id", "line"]
    replaced = F.filter("pairs", lambda p: p["item_slots"] != -p["slots"])
    values = found.select(*run, F.explode(replaced).alias("pair")).groupBy(*run, F.abs("pair.item_slots"))
    clashes = values.agg(F.min("pair.slots").alias("low"), F.max("pair.slots").alias("high")).where("low <> high").select(*run).distinct()
    counts = items.groupBy("item_id").agg(F.count_distinct("window").alias("windows"))
    same = F.forall("pairs", lambda p: F.abs(p["item_slots"]) == p["slots"])
    held = found.join(clashes, run, "left_anti").groupBy("doc_id", "item_id", "window").agg(F.max(same).alias("same"))
    held = held.groupBy("doc_id", "item_id").agg(F.count("*").alias("matched"), F.min("same").alias("same_values"))
    return held.join(counts, "item_id").where(F.col("matched") >= share * F.col("windows")).select("doc_id", "item_id", "matched", "windows", "same_values")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``documents`` that holds an item of ``benchmark``, and which."""
    return contaminated_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
