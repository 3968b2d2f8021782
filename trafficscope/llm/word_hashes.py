"""Vectorised word and shingle hashes of a batch of texts.

Words are runs of characters other than space, tab, line feed, vertical tab, form feed and
carriage return, with A-Z lower-cased. All work is on UTF-8 bytes in numpy; memory follows the
piece size, so a text of any length is handled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

#: Small enough for the arrays of a piece to stay in a processor's cache.
PIECE_BYTES = 1 << 17
SPACES = b" \t\n\v\f\r"

_rng = np.random.default_rng(20240229)
_BYTE_CODE = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_CODE[65:91] = _BYTE_CODE[97:123]
_IS_SPACE = np.isin(np.arange(256), list(SPACES))
#: For plain terms, ASCII punctuation separates too.
_IS_BREAK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_PLACE = _rng.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=4)
def _powers(base: int, length: int) -> np.ndarray:
    out = np.full(length, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out)


def _pieces(texts: list[str | None]) -> Iterator[tuple[int, bytes]]:
    """Each text as UTF-8, cut at white space into pieces of about PIECE_BYTES."""
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "replace")
        while len(data) > PIECE_BYTES:
            cut = max(data.rfind(bytes([c]), 0, PIECE_BYTES) for c in SPACES)
            if cut < 0:
                cut = min((p for c in SPACES if (p := data.find(bytes([c]))) >= 0), default=len(data))
            yield i, data[:cut]
            data = data[cut + 1:]
        yield i, data


def _hash_pieces(group: list[tuple[int, bytes]], breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b" ".join(p for _, p in group) + b" ", dtype=np.uint8)
    space = breaks[data]
    edge = np.flatnonzero(np.diff(space, prepend=True))
    start, end = edge[::2], edge[1::2]
    room = 1 << max(18, len(data).bit_length())
    powers, inverses = _powers(_BASE, room), _powers(_INVERSE, room)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODE[data] * powers[:len(data)], out=total[1:])
    words = mix((total[end] - total[start]) * inverses[start])
    bounds = np.cumsum([len(p) + 1 for _, p in group])
    owner = np.array([i for i, _ in group], dtype=np.int64)
    return words, owner[np.searchsorted(bounds, start, side="right")]


def word_hashes(texts: list[str | None], plain_terms: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and ``offsets``: text i has words offsets[i]:offsets[i + 1].

    With ``plain_terms``, ASCII punctuation separates words as well.
    """
    breaks = _IS_BREAK if plain_terms else _IS_SPACE
    found, group, size = [], [], 0
    for piece in _pieces(texts):
        group.append(piece)
        size += len(piece[1])
        if size >= PIECE_BYTES:
            found.append(_hash_pieces(group, breaks))
            group, size = [], 0
    if group:
        found.append(_hash_pieces(group, breaks))
    words = np.concatenate([w for w, _ in found]) if found else np.zeros(0, np.uint64)
    owner = np.concatenate([o for _, o in found]) if found else np.zeros(0, np.int64)
    return words, np.searchsorted(owner, np.arange(len(texts) + 1))


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` consecutive word hashes."""
    shingles = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
    for k in range(width if len(shingles) else 0):
        shingles += words[k:k + len(shingles)] * _PLACE[k]
    return mix(shingles)


def run_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each run ``words[start:end]`` of word hashes, wherever it stands."""
    room = 1 << max(18, len(words).bit_length())
    total = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * _powers(_BASE, room)[:len(words)], out=total[1:])
    return mix((total[ends] - total[starts]) * _powers(_INVERSE, room)[starts] + (ends - starts).astype(np.uint64))


def shingle_sets(texts: list[str | None], width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the ``width``-word shingles of each text.

    A text with fewer words has its whole word sequence as the only shingle; a text without
    words has an empty set.
    """
    words, offsets = word_hashes(texts)
    shingles = shingle_hashes(words, width)
    sets = []
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if b - a >= width:
            sets.append(np.unique(shingles[a:b - width + 1]))
        elif b > a:
            own = (words[a:b] * _PLACE[:b - a]).sum(dtype=np.uint64, keepdims=True)
            sets.append(mix(own + np.uint64(b - a)))
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets
