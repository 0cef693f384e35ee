"""Distinct word n-grams of many texts at once, as 64-bit hashes, in a few vector operations.

Words are runs of bytes other than ASCII white space, with A-Z in lower case.
Texts with fewer words than an n-gram have one n-gram: all their words. Two
n-grams share a hash with a chance of one in 2**64.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)
_SPACES = (9, 10, 11, 12, 13, 32)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; distinct values stay distinct."""
    h = (h ^ (h >> _U(33))) * _U(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> _U(33))) * _U(0xC4CEB9FE1A85EC53)
    return h ^ (h >> _U(33))


_BYTE = mix(np.arange(1, 257, dtype=_U))
_BYTE[ord("A"): ord("Z") + 1] = _BYTE[ord("a"): ord("z") + 1]
_IS_SPACE = np.isin(np.arange(256), _SPACES)


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each word's hash, and the number of words before each text and after the last."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[ends[0]: ends[-1]] if data else np.zeros(0, np.uint8)
    ends = ends - ends[0]
    in_word = ~_IS_SPACE[data]
    first = in_word.copy()
    first[1:] &= ~in_word[:-1]
    starts = ends[:-1][ends[:-1] < len(data)]
    first[starts] = in_word[starts]
    places = np.flatnonzero(first)
    before = np.searchsorted(places, ends)
    if not len(places):
        return np.zeros(0, _U), before
    at = np.arange(len(data)) - places[np.maximum(np.cumsum(first) - 1, 0)]
    powers = np.cumprod(np.full(max(int(at.max()), 0) + 1, _BASE))
    values = _BYTE[data] * powers[np.maximum(at, 0)]
    values[~in_word] = 0
    return mix(np.add.reduceat(values, places)), before


def distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct n-gram hashes of each text, end to end, and the bounds between texts."""
    words, before = _word_hashes(texts)
    grams = np.zeros(len(words), _U)
    for i in range(min(width, len(words))):
        grams[: len(words) - i] = mix(grams[: len(words) - i] + words[i:] + _U(i + 1))
    parts = []
    for start, end in zip(before[:-1].tolist(), before[1:].tolist(), strict=True):
        if end - start >= width:
            own = grams[start: end - width + 1]
            own.sort()
            parts.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        elif end > start:
            whole = np.array([end - start], _U)
            for at in range(start, end):
                whole = mix(whole * _BASE + words[at: at + 1])
            parts.append(whole)
        else:
            parts.append(np.zeros(0, _U))
    bounds = np.cumsum([0, *map(len, parts)])
    return np.concatenate(parts) if parts else np.zeros(0, _U), bounds


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between neighbouring bounds, modulo 2**64; 0 where there are none."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)])
    return total[bounds[1:]] - total[bounds[:-1]]
