"""Similarity join of texts on their word n-grams, with rare-first prefix filtering.

Two sets can only reach a Jaccard similarity if they share an n-gram among the first few of
each, in any order that holds for all sets. Ordering by rarity keeps widespread passages out
of those prefixes, so few texts meet that do not belong together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standings.llm.components import components, star_links
from standings.llm.storage import limit_batches, stored
from standings.llm.textscan import mix, runs, shingle_sets, slices

CELLS = 1 << 21  # cells of the frequency table, whatever the corpus; they share counts, which only coarsens the order
BLOCK_CELLS = 1 << 16
GROUP_SHINGLES = 500_000  # shingles that are compared at once; larger groups are compared block by block
ROW_WEIGHT = 500  # of a set besides its shingles, which bounds the sets in a block


def _mark(shingles: np.ndarray) -> int:
    """A fingerprint of a set: equal sets, and only they, share it."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))]))[0].astype(np.int64))


def _profiles(width: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), _mark(s)) for piece in slices(batch) for s in shingle_sets(piece.column("text"), width)]
            size, mark = np.array(sets, dtype=np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(size), pa.array(mark)], names=["doc_id", "n_shingles", "mark"])

    return of


def _counted(width: int):
    """How many texts hold a shingle of each cell, for one partition."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CELLS, dtype=np.uint32)
        for batch in batches:
            for piece in slices(batch):
                found = np.concatenate([np.zeros(0, dtype=np.uint64), *shingle_sets(piece.column("text"), width)])
                counts += np.bincount((found & np.uint64(CELLS - 1)).astype(np.int64), minlength=CELLS).astype(np.uint32)
        yield from _blocks(dict(enumerate(counts.reshape(-1, BLOCK_CELLS))))

    return of


def _blocks(counts: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    filled = [k for k, c in counts.items() if c.any()]
    yield pa.RecordBatch.from_arrays([pa.array(filled, pa.int64()), pa.array([counts[k].tobytes() for k in filled], pa.binary())], names=["block", "counts"])


def _added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts")):
            counts = np.frombuffer(counts.as_buffer(), dtype=np.uint32)
            total[block] = total[block] + counts if block in total else counts
    yield from _blocks(total)


def shingle_frequencies(texts: DataFrame, width: int) -> np.ndarray:
    """The number of texts that hold a shingle of each of ``CELLS`` hash cells, over all texts."""
    schema = "block long, counts binary"
    blocks = texts.mapInArrow(_counted(width), schema).repartition(CELLS // BLOCK_CELLS, "block").mapInArrow(_added_up, schema)
    counts = np.zeros((CELLS // BLOCK_CELLS, BLOCK_CELLS), dtype=np.uint32)
    for row in blocks.collect():  # CELLS numbers, however large the corpus
        counts[row.block] = np.frombuffer(row.counts, dtype=np.uint32)
    return counts.reshape(-1)


def _prefixes(width: int, percent: int, frequencies):
    """The rarest shingles of each different set: as many as a similar set must share one of."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = frequencies.value
        for batch in batches:
            seen: set[int] = set()
            grams, marks, rests = [], [], []
            for piece in slices(batch):
                for shingles in shingle_sets(piece.column("text"), width):
                    size = len(shingles)
                    if not size or (mark := _mark(shingles)) in seen:
                        continue
                    seen.add(mark)
                    keep = size + (-percent * size // 100) + 1
                    rarity = counts[(shingles & np.uint64(CELLS - 1)).astype(np.int64)]
                    if keep < size:
                        close = np.flatnonzero(rarity <= np.partition(rarity, keep - 1)[keep - 1])
                        shingles, rarity = shingles[close], rarity[close]
                    grams.append(shingles[np.argsort(rarity, kind="stable")[:keep]])  # equally rare: by hash
                    marks.append(np.full(keep, mark, dtype=np.int64))
                    rests.append(np.arange(size, size - keep, -1, dtype=np.int32))
            if grams:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(grams).view(np.int64)), pa.array(np.concatenate(marks)), pa.array(np.concatenate(rests))], names=["gram", "mark", "rest"])

    return of


def _sets(width: int):
    """The shingles of the texts whose fingerprint is asked for."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                found = [(m, s.tobytes()) for m, s in zip(piece.column("mark").to_pylist(), shingle_sets(piece.column("text"), width)) if _mark(s) == m]
                yield pa.RecordBatch.from_arrays([pa.array([m for m, _ in found], pa.int64()), pa.array([s for _, s in found], pa.binary())], names=["mark", "shingles"])

    return of


def _shared_counts(owner: np.ndarray, column: np.ndarray, sets: int) -> np.ndarray:
    """How many columns every two of ``sets`` sets have in common."""
    both = np.zeros((sets, sets), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for at in range(0, int(column.max(initial=-1)) + 1, 4096):
        a, b = np.searchsorted(column, (at, at + 4096))
        holds = np.zeros((sets, 4096), dtype=np.float32)
        holds[owner[a:b], column[a:b] - at] = 1
        both += holds @ holds.T
    return both


def _held_by_several(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Set and column of each value that more than one of the sets hold."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    return owner[shared], (np.cumsum(count > 1) - 1)[column[shared]]


def _needed(size: np.ndarray, percent: int) -> np.ndarray:
    """Shingles that every two sets of these sizes must share."""
    return -(-percent * (size[:, None] + size[None, :]) // (100 + percent))


def _possible(percent: int):
    """The members of each meeting that length, positions and shared prefix n-grams still allow a partner."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, "meeting"):
            size, rest, others = (group.column(c).to_numpy().astype(np.int64) for c in ("size", "rest", "others"))
            need = _needed(size, percent)
            may = 100 * np.minimum(size[:, None], size[None, :]) >= percent * np.maximum(size[:, None], size[None, :])
            may &= np.minimum(rest[:, None], rest[None, :]) >= need
            np.fill_diagonal(may, False)
            if may.any():
                grams = [g.values.to_numpy() for g in group.column("grams")]
                both = _shared_counts(*_held_by_several(grams), len(grams))
                # Beyond the n-grams shared in the prefixes, here or in another meeting, no more
                # can be shared than follow the prefix that ends first.
                after = -(-percent * size // 100) - 1
                may &= both + np.minimum(others[:, None], others[None, :]) + np.maximum(after[:, None], after[None, :]) >= need
            keep = pa.array(may.any(axis=1))
            group = group.select(["meeting", "mark"]).filter(keep)
            yield from group.to_batches()

    return of


def _linked(sets: list[np.ndarray], percent: int) -> np.ndarray | None:
    """Which sets of a group reach the similarity, as a matrix; None if no pair can."""
    need = _needed(np.array([len(s) for s in sets], dtype=np.int64), percent)
    owner, column = _held_by_several(sets)
    left = np.bincount(owner, minlength=len(sets))
    may = np.minimum(left[:, None], left[None, :]) >= need  # suffix filter: what others of the group hold at all
    np.fill_diagonal(may, False)
    return may & (_shared_counts(owner, column, len(sets)) >= need) if may.any() else None


def _links(percent: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, "meeting"):
            if group.num_rows < 2:
                continue
            linked = _linked([np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in group.column("shingles")], percent)
            if linked is not None:
                mark = group.column("mark").to_numpy()
                a, b = star_links(linked)
                yield pa.RecordBatch.from_arrays([pa.array(mark[a]), pa.array(mark[b])], names=["a", "b"])

    return of


def similar_sets(texts: DataFrame, profiles: DataFrame, width: int, percent: int) -> DataFrame:
    """(a, b): links between fingerprints of sets that connect all sets which reach the similarity.

    All holders of a prefix n-gram meet under the n-gram's first holder, so that sets which
    share many n-grams meet once or twice, not once for each. Large meetings are split into
    blocks, every two of which are compared, and give one link a set, not all pairs.
    """
    frequencies = texts.sparkSession.sparkContext.broadcast(shingle_frequencies(texts, width))
    prefixes = texts.mapInArrow(_prefixes(width, percent, frequencies), "gram long, mark long, rest int")
    shared = prefixes.groupBy("gram").agg(F.min("mark").alias("head"), F.max("mark").alias("other")).where("head <> other").drop("other")
    members = stored(prefixes.join(shared, "gram").groupBy("head", "mark").agg(F.max("rest").alias("rest"), F.collect_list("gram").alias("grams")), "members")
    holders = profiles.groupBy("mark").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"))
    totals = members.groupBy("mark").agg(F.sum(F.size("grams")).alias("total"))
    weighed = members.join(totals, "mark").join(holders.drop("doc_id"), "mark")
    blocks = weighed.groupBy("head").agg(F.ceil(F.sum(F.col("size") + ROW_WEIGHT) / GROUP_SHINGLES).alias("blocks"))
    block = F.pmod(F.xxhash64("mark"), F.col("blocks"))
    meetings = (
        weighed.join(blocks, "head")
        .withColumns({"block": block, "with": F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))})
        .select(F.xxhash64("head", F.least("block", "with"), F.greatest("block", "with")).alias("meeting"), "mark", "size", "rest", (F.col("total") - F.size("grams")).alias("others"), "grams")
        .repartition("meeting")
        .sortWithinPartitions("meeting")
        .mapInArrow(_possible(percent), "meeting long, mark long")
    )
    meetings = stored(meetings, "meetings")
    wanted = meetings.select("mark").distinct().join(holders, "mark")
    sets = texts.join(wanted, "doc_id").select("mark", "text").mapInArrow(_sets(width), "mark long, shingles binary")
    return meetings.join(sets, "mark").repartition("meeting").sortWithinPartitions("meeting").mapInArrow(_links(percent), "a long, b long")


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    Documents link when their sets of distinct ``width``-word shingles (A-Z lower-cased, split at
    ASCII white space; a shorter text is one shingle) have a Jaccard similarity of ``percent``
    or more. component_id is the smallest id that links reach, the document's own included.
    NULL and blank texts have no shingles and link with nothing. Rows that repeat an id each
    give a row.
    """
    limit_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profiles = stored(texts.mapInArrow(_profiles(width), "doc_id long, n_shingles long, mark long"), "profiles")
    known = profiles.where("n_shingles > 0 and doc_id is not null")
    groups = components(similar_sets(texts, known, width, percent)).withColumnsRenamed({"node": "mark", "component": "head"})
    rows = profiles.withColumn("mark", F.expr("if(n_shingles > 0, mark, null)")).join(groups, "mark", "left").withColumn("head", F.coalesce("head", "mark"))
    first = rows.where("head is not null").groupBy("head").agg(F.min("doc_id").alias("first"))
    return rows.join(first, "head", "left").select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of ``documents`` that share 85 % of their four-word shingles, directly or through others."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"), width=4, percent=85)
