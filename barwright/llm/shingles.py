"""Word shingles of whole texts as sorted arrays of 64-bit hashes.

Words are runs of characters other than space and the control characters 9 to
13; A-Z count as a-z.  A set holds every five-word shingle once; a text of one
to four words gives a single shingle of all its words, an empty or null text
none.  Two different shingles share a hash with probability 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORDS = 5
#: Bytes of text hashed at once; longer single texts are hashed alone.
PIECE = 1 << 21

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_GAP = np.zeros(256, bool)
_GAP[[32, 9, 10, 11, 12, 13]] = True
_BASE = 0x9E3779B97F4A7C15
_MIX = [np.uint64(x) for x in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]
_PLACE = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


_UP, _DOWN = _powers(_BASE, PIECE + 2), _powers(pow(_BASE, -1, 1 << 64), PIECE + 2)


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word in UTF-8 bytes, and the number of the text it is in.

    ``starts`` holds where each text begins; words never cross such a border.
    """
    global _UP, _DOWN
    if len(data) + 2 > len(_UP):
        _UP, _DOWN = _powers(_BASE, len(data) + 2), _powers(pow(_BASE, -1, 1 << 64), len(data) + 2)
    word = ~_GAP[data]
    border = np.zeros(len(data) + 1, bool)
    border[starts[starts < len(data)]] = True
    first = np.flatnonzero(word & (border[:-1] | np.concatenate(([True], ~word[:-1]))))
    last = np.flatnonzero(word & (border[1:] | np.concatenate((~word[1:], [True])))) + 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LOWER[data] * _UP[: len(data)], out=total[1:])
    return _mixed((total[last] - total[first]) * _DOWN[first]), np.searchsorted(starts, first, "right") - 1


def sets(data: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
    """The sorted shingle hashes of each text."""
    words, text = word_hashes(data, starts)
    bounds = np.searchsorted(text, np.arange(len(starts) + 1))
    full = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
    for k, place in enumerate(_PLACE):
        full += words[k : k + len(full)] * place
    full = _mixed(full).view(np.int64)
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= WORDS:
            yield np.unique(full[a : b - WORDS + 1])
        elif b > a:
            with np.errstate(over="ignore"):
                yield _mixed((words[a:b] * _PLACE[: b - a]).sum(keepdims=True) + np.uint64(b - a)).view(np.int64)
        else:
            yield np.empty(0, np.int64)


def pieces(texts: pa.Array, most: int = PIECE) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into runs of whole texts of about ``most`` bytes.

    Yields the index of the first text, the UTF-8 bytes of the run and where
    each text starts in them.  Null texts are empty.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    at = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(at, at[i] + most, "right")) - 1)
        yield i, data[at[i] : at[j]], at[i:j] - at[i]
        i = j


def text_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The shingle set of each text of a column, in order."""
    for _, data, starts in pieces(texts):
        yield from sets(data, starts)
