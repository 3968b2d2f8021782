"""Code points of a batch of texts with their classes, for vectorised character statistics."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np

LETTER, UPPER, DIGIT, SPACE, PLAIN = 1, 2, 4, 8, 16
#: Small enough for the arrays of a piece to stay in a processor's cache.
PIECE_CHARS = 1 << 17
_PLAIN_MARKS = frozenset(".,;:'\"?-()’“”«»¿¡")


@cache
def classes() -> np.ndarray:
    """Class bits of every code point."""
    out = np.zeros(0x110000, dtype=np.uint8)
    for code in range(0x110000):
        c = chr(code)
        out[code] = LETTER * c.isalpha() | UPPER * c.isupper() | DIGIT * c.isdigit() | SPACE * c.isspace() | PLAIN * (c in _PLAIN_MARKS)
    return out


def pieces(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(owner, code points)`` of about PIECE_CHARS characters at a time.

    Every character of every text is in one piece, followed by a space; longer texts are cut.
    """
    owner, part, size = [], [], 0
    for i, text in enumerate(texts):
        for at in range(0, len(text or ""), PIECE_CHARS):
            chunk = text[at:at + PIECE_CHARS]
            owner.append((i, len(chunk) + 1))
            part.append(chunk)
            size += len(chunk) + 1
            if size >= PIECE_CHARS:
                yield _join(owner, part)
                owner, part, size = [], [], 0
    if part:
        yield _join(owner, part)


def _join(owner: list[tuple[int, int]], part: list[str]) -> tuple[np.ndarray, np.ndarray]:
    codes = np.frombuffer((" ".join(part) + " ").encode("utf-32-le", "replace"), dtype=np.uint32)
    return np.repeat([i for i, _ in owner], [n for _, n in owner]), codes
