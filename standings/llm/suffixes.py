"""Suffix order of a byte array by two-stage sorting, in NumPy.

Only the suffixes smaller than their successor are sorted directly. Every other suffix
starts with a byte no smaller than the next one, so a scan of the buckets of first bytes in
ascending order meets its successor before its own place and fills that place in.
"""

from __future__ import annotations

import numpy as np


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on as one big-endian number (zeros after the end)."""
    padded = np.concatenate((data, np.zeros(8, dtype=np.uint8)))
    return np.ndarray((len(data) + 1,), dtype=">u8", buffer=padded, strides=(1,))


def _word_at(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    return words[np.minimum(at, len(words) - 1)].astype(np.uint64)


def _sorted_directly(words: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """``suffixes`` by their first ``depth`` bytes at least.

    Each round sorts what is still tied by the number of its tie and as many further bytes as
    fit beside it in 64 bits.
    """
    key = _word_at(words, suffixes)
    order = np.argsort(key)
    suffixes, key = suffixes[order], key[order]
    place, at = np.arange(len(suffixes), dtype=np.int32), 8
    while at < depth and len(place):
        same = key[1:] == key[:-1]
        tied = np.concatenate((same, [False])) | np.concatenate(([False], same))
        group = np.cumsum(np.concatenate(([True], ~same))[tied], dtype=np.uint64)
        place = place[tied]
        if not len(place):
            break
        free = (64 - int(group[-1]).bit_length()) // 8 * 8
        left = suffixes[place]
        key = (group << np.uint64(free)) | (_word_at(words, left + at) >> np.uint64(64 - free))
        order = np.argsort(key)
        suffixes[place], key = left[order], key[order]
        at += free // 8
    return suffixes


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """All positions of ``data``, sorted by the ``depth`` bytes from there on at least."""
    n = len(data)
    if n == 0:
        return np.zeros(0, dtype=np.int32)
    # A suffix compares with its successor as its first byte does with the next other byte;
    # the last run of bytes meets the end, which is smaller than any byte.
    turns = np.flatnonzero(data[1:] != data[:-1])
    rises = np.concatenate((data[turns] < data[turns + 1], [False]))
    smaller = np.repeat(rises, np.diff(np.concatenate(([-1], turns, [n - 1]))))
    direct = _sorted_directly(_words(data), np.flatnonzero(smaller).astype(np.int32), depth)
    ends = np.searchsorted(data[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[data[-1]].append(np.array([n - 1], dtype=np.int32))
    done = []
    for byte in range(256):
        step = np.concatenate(waiting[byte]) if waiting[byte] else np.zeros(0, dtype=np.int32)
        bucket = []
        while len(step):  # runs of the same byte follow each other, one step a byte
            bucket.append(step)
            step = step[step > 0] - 1
            step = step[data[step] == byte]
        bucket.append(direct[ends[byte]: ends[byte + 1]])
        bucket = np.concatenate(bucket)
        done.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[data[before] > byte]
        heads = data[before]
        order = np.argsort(heads, kind="stable")
        heads, before = heads[order], before[order]
        for part in np.split(before, np.flatnonzero(heads[1:] != heads[:-1]) + 1) if len(before) else []:
            waiting[data[part[0]]].append(part)
    return np.concatenate(done)


def equal_neighbours(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each suffix but the first in ``order``: does it share ``length`` bytes with the one before?"""
    words = _words(data)
    equal = np.zeros(max(0, len(order) - 1), dtype=bool)
    left = np.arange(1, len(order))
    for at in [*range(0, length - 7, 8), length - 8]:
        left = left[_word_at(words, order[left] + at) == _word_at(words, order[left - 1] + at)]
    equal[left - 1] = True
    return equal
