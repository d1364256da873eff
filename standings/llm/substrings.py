"""Removal of byte strings that occur earlier in the corpus, found with suffix arrays.

Every string of ``length`` bytes that also starts earlier (in a document with a smaller id,
or before it in the same document) is removed; overlapping strings are removed together.

A suffix array over the whole corpus would not fit a task, so the corpus is first cut into
*segments* by its own content: of the short byte grams in a string, the one with the lowest
hash names the string's segment, and equal strings anywhere get the same name. Segments
whose name occurs once hold nothing repeated. Equal segments are settled by their
fingerprints. The rest, where repeats begin, end or were edited, go by name to tasks that
sort their suffixes and compare neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from standings.llm.storage import limit_batches, stored
from standings.llm.suffixes import equal_neighbours, suffix_order
from standings.llm.textscan import mix, prefix_sums, runs, slices, span_hashes, text_bytes

GRAM = 24  # bytes of a gram: rarely shared by chance, and several grams fit into a string
PART_BYTES = 3 << 20  # bytes of segments that one suffix array takes

SEGMENT = "name long, print long, doc_id long, variant long, start int, starts int, known boolean, inner boolean"


def _slide(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The lowest or highest of every ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    return pick(values[: span - width], values[width - span:]) if width > span else values


def _segments(text: pa.Array, length: int) -> tuple[np.ndarray, ...]:
    """Name, fingerprint, text, start and number of string starts of every segment.

    Last, whether a segment may repeat a string within itself: its naming gram occurs again.
    """
    data, offsets = text_bytes(text)
    if len(data) < length:
        none = np.zeros(0, dtype=np.int64)
        return none.view(np.uint64), none.view(np.uint64), none, none, none, none.astype(bool)
    sums, width = prefix_sums(data), length - GRAM + 1
    at = np.arange(len(data) - GRAM + 1)
    grams = span_hashes(sums, at, at + GRAM)
    low = _slide(np.minimum, grams, width)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(low)]
    inside = np.arange(len(low)) + length < offsets[doc + 1]
    changes = np.concatenate(([True], (low[1:] != low[:-1]) | (doc[1:] != doc[:-1]), [True]))
    first = np.flatnonzero(inside & (changes[:-1] | ~np.concatenate(([False], inside[:-1]))))
    last = np.flatnonzero(inside & (changes[1:] | ~np.concatenate((inside[1:], [False]))))
    # A gram names a string around it if it equals the highest of their lowest grams.
    edge = np.zeros(width - 1, dtype=np.uint64)
    naming = np.flatnonzero(grams == _slide(np.maximum, np.concatenate((edge, low, edge)), width))
    again = naming[:-1][(grams[naming[1:]] == grams[naming[:-1]]) & (np.diff(naming) < width)]
    again = np.append(again, len(data))
    inner = (last - first >= width) | (again[np.searchsorted(again, first)] <= last + width)
    return low[first], span_hashes(sums, first, last + length), doc[first], first - offsets[doc[first]], last - first + 1, inner


def _arrow(schema: str, *columns) -> pa.RecordBatch:
    """A batch with the column names of a Spark schema text."""
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[c.split()[0] for c in schema.split(", ")])


def _segment_rows(length: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for piece in slices(batch):
                name, mark, row, start, starts, inner = _segments(piece.column("text"), length)
                doc, variant = (piece.column(c).to_numpy(zero_copy_only=False)[row] for c in ("doc_id", "variant"))
                parts.append((name, mark, doc, variant, start.astype(np.int32), starts.astype(np.int32), inner))
            if not parts:
                continue
            name, mark, doc, variant, start, starts, inner = map(np.concatenate, zip(*parts))
            # Of equal segments in one batch only the first has to travel; the others are known repeats.
            order = np.lexsort((start, variant, doc, mark, name))
            new = np.concatenate(([True], (name[order][1:] != name[order][:-1]) | (mark[order][1:] != mark[order][:-1])))
            head = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))] if len(order) else order
            known = np.zeros(len(order), dtype=bool)
            known[order] = (doc[order] != doc[head]) | (variant[order] != variant[head]) | (start[order] != start[head])
            name = np.where(known, mix(name + np.arange(len(name), dtype=np.uint64)), name)  # spread them evenly
            yield _arrow(SEGMENT, name.view(np.int64), mark.view(np.int64), doc, variant, start, starts, known, inner)

    return of


def _cut_segments(length: int):
    """The bytes of the listed segments of each text."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                data, offsets = text_bytes(piece.column("text"))
                lists = piece.column("segments")
                rows = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
                part, start, starts, salted = (c.to_numpy(zero_copy_only=False) for c in lists.flatten().flatten())
                first = offsets[rows] + start
                size = starts.astype(np.int64) + length - 1
                ends = np.cumsum(size)
                at = np.arange(ends[-1]) + np.repeat(first - ends + size, size)
                held = pa.Array.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(np.concatenate(([0], ends))), pa.py_buffer(data[at])])
                doc, variant = (piece.column(c).to_numpy(zero_copy_only=False)[rows] for c in ("doc_id", "variant"))
                yield _arrow(CUT, part, doc, variant, start, starts, salted, held.cast(pa.binary()))

    return of


CUT = "part long, doc_id long, variant long, start int, starts int, salted boolean, bytes binary"
FOUND = "doc_id long, variant long, start int, starts int, window long"


def _repeats_in_parts(length: int):
    """Runs of string starts that repeat an earlier string of their part (``window`` NULL).

    Of segments whose name was split over parts, also the first place of every string, with
    the string's hash, to be compared with those of the other parts.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in runs(batches, "part"):
            part = part.combine_chunks()
            doc, variant, start, starts, salted = (part.column(c).to_numpy() for c in ("doc_id", "variant", "start", "starts", "salted"))
            size = starts.astype(np.int64) + length - 1
            data = np.frombuffer(b"".join(part.column("bytes").to_pylist()), dtype=np.uint8)
            begin = np.cumsum(size) - size
            segment = np.repeat(np.arange(len(size), dtype=np.int32), size)
            is_start = np.arange(len(data)) - begin[segment] < starts[segment]
            order = suffix_order(data, length)
            order = order[is_start[order]]
            equal = np.concatenate(([False], equal_neighbours(data, order, length)))
            heads = np.flatnonzero(~equal)
            first = np.minimum.reduceat(order, heads)  # rows come in corpus order, so the lowest place is the first
            repeat = np.ones(len(data), dtype=bool)
            repeat[first] = False
            repeat &= is_start
            edge = np.flatnonzero(np.diff(np.concatenate(([False], repeat, [False])).astype(np.int8)))
            a, b = edge[0::2], edge[1::2]  # a run ends with its segment, whose last bytes start no string
            own = segment[a]
            yield _arrow(FOUND, doc[own], variant[own], (start[own] + a - begin[own]).astype(np.int32), (b - a).astype(np.int32), pa.nulls(len(a), pa.int64()))
            first = first[salted[segment[first]]]
            if len(first):
                own = segment[first]
                window = span_hashes(prefix_sums(data), first, first + length).view(np.int64)
                yield _arrow(FOUND, doc[own], variant[own], (start[own] + first - begin[own]).astype(np.int32), np.ones(len(first), dtype=np.int32), window)

    return of


def repeated_spans(texts: DataFrame, length: int = 100) -> DataFrame:
    """(doc_id, variant, start, starts): runs of places where a string of ``length`` bytes repeats an earlier one.

    ``texts`` has doc_id, variant (tells apart different texts of one id) and text.
    """
    spark = texts.sparkSession
    parallel = int(spark.conf.get("spark.sql.shuffle.partitions"))
    segments = texts.mapInArrow(_segment_rows(length), SEGMENT)
    same_name, same_bytes = Window.partitionBy("name"), Window.partitionBy("name", "print")
    place = F.struct("doc_id", "variant")
    rows = (
        segments.withColumn("edge", F.col("inner") | (F.min("print").over(same_name) != F.max("print").over(same_name)))
        .withColumn("members", F.count("*").over(same_name))
        .withColumn("first", F.min(place).over(same_bytes) == place)
        .where("known or not first or edge")
        .select("doc_id", "variant", "start", "starts", F.expr("known or not first").alias("repeat"), F.expr("if(known or not first, null, name)").alias("name"), F.expr("if(known or not first, null, members)").alias("members"))
    )
    rows = stored(rows, "segments")
    edges = rows.where("not repeat").distinct()
    total = edges.agg(F.sum(F.col("starts") + (length - 1))).first()[0] or 0
    parts = total // PART_BYTES + 1
    # A name with more segments than a part holds is split; ``members`` bounds their number.
    salts = F.ceil(F.col("members") * (2 * length) / PART_BYTES)
    salt = F.pmod(F.xxhash64("doc_id", "start"), salts)
    listed = edges.groupBy("doc_id", "variant").agg(
        F.collect_list(F.struct(F.pmod(F.xxhash64("name", salt), F.lit(parts)).alias("part"), "start", "starts", (salts > 1).alias("salted"))).alias("segments")
    )
    found = (
        texts.join(listed, ["doc_id", "variant"])
        .dropDuplicates(["doc_id", "variant"])
        .mapInArrow(_cut_segments(length), CUT)
        .repartition(max(parallel, 1), "part")
        .sortWithinPartitions("part", "doc_id", "variant", "start")
        .mapInArrow(_repeats_in_parts(length), FOUND)
    )
    found = stored(found, "repeats")
    place = F.struct("doc_id", "variant", "start")
    across = found.where("window is not null").withColumn("first", F.min(place).over(Window.partitionBy("window"))).where(F.col("first") != place)
    spans = ["doc_id", "variant", "start", "starts"]
    return rows.where("repeat").select(spans).unionByName(found.where("window is null").select(spans)).unionByName(across.select(spans))


def _without_spans(length: int, as_text: bool):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            kept, sizes, removed, counts = [], [], [], []
            for text, spans in zip(texts, batch.column("spans")):
                data = text.as_py() or b""
                gone = 0
                pieces, end, count = [], -1, 0
                if spans.is_valid:
                    start, starts = (c.to_numpy() for c in spans.values.flatten())
                    order = np.argsort(start)
                    a = start[order].astype(np.int64)
                    b = np.maximum.accumulate(a + starts[order] + length - 1)
                    new = np.concatenate(([True], a[1:] > b[:-1]))
                    a, b = a[new], b[np.concatenate((new[1:], [True]))]
                    count, gone = len(a), int((b - a).sum())
                    at = 0
                    for x, y in zip(a.tolist(), b.tolist()):
                        pieces.append(data[at:x])
                        at = y
                    pieces.append(data[at:])
                    kept.append(b"".join(pieces))
                else:
                    kept.append(data)
                sizes.append(len(data))
                removed.append(gone)
                counts.append(count)
            out = pa.array([k.decode("utf-8", "ignore") for k in kept]) if as_text else pa.array(kept, pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("others"), out, pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(counts, pa.int64())],
                names=["doc_id", "others", "kept", "n_bytes", "n_removed", "n_spans"],
            )

    return of


def without_repeats(docs: DataFrame, length: int = 100, as_text: bool = False) -> DataFrame:
    """Every document with its repeated strings cut out, and what was cut.

    ``docs`` has doc_id and text; its other columns stay. Adds kept (the remaining bytes; with
    ``as_text`` as text, without characters that lost a part), n_bytes, n_removed and n_spans
    (maximal removed runs), which replace columns of those names. NULL counts as empty. Rows
    that repeat an id with the same text are one document and all keep what it keeps; other
    texts under the same id are documents of their own, in the order of their checksums.
    """
    limit_batches(docs.sparkSession)
    added = ("kept", "n_bytes", "n_removed", "n_spans")
    others = [c for c in docs.columns if c not in ("doc_id", "text", *added)]
    variant = F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).alias("variant")
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    texts = docs.where("text is not null and doc_id is not null").select(doc_id, variant, "text")
    spans = repeated_spans(texts, length).groupBy("doc_id", "variant").agg(F.collect_list(F.struct("start", "starts")).alias("spans"))
    held = F.struct(*[F.col(f"`{c}`") for c in others]) if others else F.struct(F.lit(0).alias("none"))
    rows = docs.select(doc_id, variant, "text", held.alias("others")).join(spans, ["doc_id", "variant"], "left").drop("variant")
    schema = rows.select("doc_id", "others").schema.add("kept", "string" if as_text else "binary")
    for name in added[1:]:
        schema = schema.add(name, "long")
    out = rows.mapInArrow(_without_spans(length, as_text), schema)
    return out.select("doc_id", *[F.col(f"others.`{c}`") for c in others], *added)


def repeated_text_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every 100-byte string of ``documents`` that occurs earlier; sizes and a digest of what is left."""
    out = without_repeats(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
