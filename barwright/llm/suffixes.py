"""Suffix arrays of byte strings by two-stage sorting.

Only suffixes smaller than their successor are sorted directly.  All others follow
from them in one scan over the buckets of equal first bytes: the suffix before each
sorted one takes the next free place in its own bucket.
"""

from __future__ import annotations

import numpy as np


def _words(data: np.ndarray, depth: int) -> np.ndarray:
    """The eight bytes at each position as a number that sorts like them; zeros follow the end."""
    padded = np.concatenate((data, np.zeros(depth + 16, np.uint8)))
    out = padded[: len(data) + depth + 8].astype(np.uint64)
    for shift in (1, 2, 4):
        out = (out[:-shift] << np.uint64(8 * shift)) | out[shift:]
    return out


def _sorted_directly(at: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """Positions ``at`` in the order of the ``depth`` bytes that follow them."""
    at = at[np.argsort(words[at], kind="stable")]
    keys, group = words[at], np.zeros(len(at), np.int64)
    open_ = np.arange(len(at))
    for k in range(8, depth + 8, 8):
        # only runs of equal bytes so far are sorted on
        new = np.concatenate(([True], (keys[1:] != keys[:-1]) | (group[1:] != group[:-1]))) if len(open_) else np.empty(0, bool)
        group = np.cumsum(new)
        alone = new & np.append(new[1:], True)
        open_, group = open_[~alone], group[~alone]
        if not len(open_):
            break
        rows = at[open_]
        keys = words[rows + k]
        order = np.lexsort((keys, group))
        at[open_], keys = rows[order], keys[order]
    return at


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes of ``data``, sorted by their first ``depth`` bytes at least."""
    n = len(data)
    if not n:
        return np.empty(0, np.int64)
    # a run of equal bytes ends with a rise or a fall, which decides for all of the run
    turn = np.append(data[1:] != data[:-1], True)
    ends = np.flatnonzero(turn)
    end = ends[np.cumsum(turn) - turn]
    smaller = np.append(data, 0)[end] < np.append(data, 0)[end + 1]
    smaller[end == n - 1] = False
    direct = _sorted_directly(np.flatnonzero(smaller), _words(data, depth), depth)
    direct = np.split(direct, np.searchsorted(data[direct], np.arange(1, 256)))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[data[-1]].append(np.array([n - 1]))
    out = []
    for first in range(256):
        wave = np.concatenate(waiting[first]) if waiting[first] else np.empty(0, np.int64)
        bucket = []
        while len(wave):
            bucket.append(wave)
            before = wave[wave > 0] - 1
            wave = before[data[before] == first]
        bucket = np.concatenate([*bucket, direct[first]])
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        letter = data[before]
        before, letter = before[letter > first], letter[letter > first]
        order = np.argsort(letter, kind="stable")
        before, letter = before[order], letter[order]
        borders = np.flatnonzero(np.diff(letter)) + 1
        for part in np.split(before, borders) if len(before) else []:
            waiting[data[part[0]]].append(part)
    return np.concatenate(out)


def repeats_previous(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether the common prefix of each position of ``order`` with the one before has ``length`` bytes or more."""
    words = _words(data, length)
    same = np.ones(max(0, len(order) - 1), bool)
    for k in [*range(0, length - 7, 8), length - 8]:
        same &= words[order[1:] + k] == words[order[:-1] + k]
    return np.concatenate(([False], same))[: len(order)]
