"""Vectorised scans of whole texts: words and hashes over an Arrow column's bytes.

The functions run inside Spark tasks, on the Arrow batches of ``mapInArrow``. They work on
the UTF-8 bytes of many texts at once, so a pass over a corpus costs a few array operations
per byte and no Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd multipliers: of the polynomial hash (3 mod 8, so that swapped bytes change high bits),
# of word sequences, and of the finaliser.
_BASE = np.uint64(0x9E3779B97F4A7C1B)
_SEQUENCE = np.uint64(0xC2B2AE3D27D4EB4F)
_MIX = np.uint64(0xFF51AFD7ED558CCD)

_BYTE = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WHITE = np.zeros(256, dtype=bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"): ord("Z") + 1] += 32

_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash base's first ``n`` powers modulo 2**64, and their inverses."""
    if len(_powers[0]) < n:
        size = max(n, 1 << 20)
        for k, base in enumerate((int(_BASE), pow(int(_BASE), -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over the whole word."""
    h = h ^ (h >> np.uint64(33))
    h = h * _MIX
    return h ^ (h >> np.uint64(29))


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text; a longer text stands alone.

    After each run, memory that Arrow holds but no longer uses goes back to the machine, which
    a worker's JVM needs.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(start, stop - start)
        pa.default_memory_pool().release_unused()
        start = stop


def text_bytes(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes in one array, each text closed by a newline, and the texts' offsets in it.

    NULL counts as the empty text.
    """
    kind = pa.large_string()
    joined = pc.binary_join_element_wise(pc.fill_null(text.cast(kind), ""), pa.scalar("", kind), pa.scalar("\n", kind))
    offsets = np.frombuffer(joined.buffers()[1], dtype=np.int64)[joined.offset: joined.offset + len(joined) + 1]
    data = np.frombuffer(joined.buffers()[2] or b"", dtype=np.uint8)[offsets[0]: offsets[-1]]
    return data, offsets - offsets[0]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums, from which ``span_hashes`` takes the hash of any span."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    inner = sums[1:]
    np.take(_BYTE, data, out=inner, mode="clip")
    inner *= powers(len(data))[0]
    np.cumsum(inner, out=inner)
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans [start, end); equal bytes give equal hashes."""
    inverse = powers(len(sums))[1]
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs without white space, and each text's first word (one more at the end)."""
    inside = ~_WHITE[data]
    turn = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(inside) and inside[0]:
        turn = np.concatenate(([0], turn))
    starts, ends = turn[0::2], turn[1::2]  # every text ends in a newline, so each run is closed
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z lower-cased, and each text's first word (one more at the end)."""
    data, offsets = text_bytes(text)
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets)
    return span_hashes(prefix_sums(data), starts, ends), first


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every ``width`` consecutive words, across texts too: the caller keeps those inside one."""
    count = max(0, len(words) - width + 1)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(width):
        total = total * _SEQUENCE + words[k: k + count]
    return mix(total)


def shingle_sets(text: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct ``width``-word shingles as sorted hashes.

    A text of fewer words has one shingle, its whole sequence; one without words has none.
    """
    words, first = word_hashes(text)
    windows = window_hashes(words, width)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= width:
            found = np.sort(windows[a: b - width + 1])
            keep = np.ones(len(found), dtype=bool)
            np.not_equal(found[1:], found[:-1], out=keep[1:])
            yield found[keep]
        elif b > a:
            yield window_hashes(np.append(words[a:b], np.uint64(b - a)), b - a + 1)
        else:
            yield np.zeros(0, dtype=np.uint64)


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each value of ``key``, from batches that are sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = np.concatenate(([0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]))
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            if held and held[0].column(key)[0].as_py() != values[a]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)
