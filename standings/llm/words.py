"""The different words of many texts at once, reduced to letters and lower case."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from standings.llm.textscan import prefix_sums, span_hashes, text_bytes, word_spans

LONGEST_WORD = 48  # bytes; longer words are taken in parts of this length

# ASCII letters and all bytes of other characters stay; everything else separates words.
_LETTERS = np.full(256, 32, dtype=np.uint8)
_LETTERS[128:] = np.arange(128, 256)
_LETTERS[97:123] = np.arange(97, 123)


@dataclass
class Words:
    """The different words of some texts, and where each text has which."""

    data: np.ndarray
    start: np.ndarray  # includes the space before the word, if it isn't a later part of a long one
    end: np.ndarray
    code: np.ndarray
    first: np.ndarray  # each text's first entry of ``code``, and the end


def words_of(texts: pa.Array) -> Words:
    """Words are runs of letters; only ASCII tells letters from other characters."""
    data, offsets = text_bytes(pc.utf8_lower(pc.fill_null(texts, "")))
    data = np.concatenate((np.array([32], dtype=np.uint8), _LETTERS[data]))
    start, end, _ = word_spans(data, offsets)
    parts = -(-(end - start) // LONGEST_WORD)
    word = np.repeat(np.arange(len(start)), parts)
    part = np.arange(len(word)) - np.repeat(np.cumsum(parts) - parts, parts)
    start, end = start[word] + part * LONGEST_WORD, np.minimum(end[word], start[word] + (part + 1) * LONGEST_WORD)
    first = np.searchsorted(start, offsets + 1)
    start = start - (part == 0)
    _, index, code = np.unique(span_hashes(prefix_sums(data), start, end), return_index=True, return_inverse=True)
    return Words(data, start[index], end[index], code, first)
