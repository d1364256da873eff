"""Words of letters and digits, cut from a text's bytes with a translation table and ``split``."""

from __future__ import annotations

from collections.abc import Iterator

# A-Z becomes a-z; other ASCII characters but digits and letters become blanks, which ``split``
# drops. All bytes of other characters stay, since UTF-8 uses none of ASCII's for them.
TABLE = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def word_lists(text: bytes, block: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a text in order, in lists from about ``block`` bytes each."""
    text, start = text.translate(TABLE), 0
    while start < len(text):
        end = text.find(b" ", start + block)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end
