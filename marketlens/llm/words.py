"""Splitting texts into words a megabyte at a time, and counting them per task.

Texts are handled as bytes: one table lower-cases A-Z and blanks whatever no word
may hold, so that a plain split gives the words.
"""

from __future__ import annotations

from collections.abc import Iterator

PIECE_BYTES = 1 << 20
LOWER = b"abcdefghijklmnopqrstuvwxyz"
DIGITS = b"0123456789"
HELD_WORDS = 400_000


def word_table(kept: bytes) -> bytes:
    """A translation that keeps the bytes ``kept``, lower-cases A-Z and blanks the rest."""
    return bytes(low if low in kept else 32 for low in bytes(range(256)).lower())


def word_lists(text: bytes, table: bytes) -> Iterator[list[bytes]]:
    """The words of a text in order, in lists from about ``PIECE_BYTES`` each, so that long texts stay small."""
    spaced, start = text.translate(table), 0
    while start < len(spaced):
        end = spaced.find(b" ", start + PIECE_BYTES)
        end = len(spaced) if end < 0 else end
        yield spaced[start:end].split()
        start = end
