"""Sets of word shingles of many texts at once, as 64-bit hashes."""

from __future__ import annotations

import numpy as np

from lakestrata.llm.common import MIX, by_size, scramble

_LETTERS = scramble(np.arange(1, 257, dtype=np.uint64))
_LETTERS[65:91] = _LETTERS[97:123]  # A-Z count as a-z
_BREAK = np.zeros(256, bool)
_BREAK[[32, *range(9, 14)]] = True
STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(int(STEP), -1, 1 << 64))
_powers = np.ones((2, 1), np.uint64)


def powers_of(n: int) -> np.ndarray:
    """Powers of ``STEP`` and of its inverse, from 0 to ``n``."""
    global _powers
    if _powers.shape[1] <= n:
        bases = np.ones((2, n + 1), np.uint64)
        bases[0, 1:], bases[1, 1:] = STEP, _BACK
        _powers = np.multiply.accumulate(bases, axis=1)
    return _powers


def _group_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    gap = _BREAK[data]
    edge = np.flatnonzero(np.diff(np.r_[True, gap]))
    starts, ends = edge[::2], edge[1::2]
    power, inverse = powers_of(len(data))
    sums = np.r_[np.uint64(0), np.cumsum(_LETTERS[data] * power[:len(data)], dtype=np.uint64)]
    hashes = scramble((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    lengths = np.array([len(t) + 1 for t in texts])
    first = np.searchsorted(starts, np.r_[0, np.cumsum(lengths)])
    if len(hashes) >= words:
        count = len(hashes) - words + 1
        joined = np.zeros(count, np.uint64)
        for k in range(words):
            joined = joined * MIX + hashes[k:k + count]
            joined ^= joined >> np.uint64(29)
        joined = scramble(joined)
    out = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= words:
            out.append(np.unique(joined[a:b - words + 1]))
        else:  # fewer words: their whole sequence is the only shingle
            whole = np.uint64(b - a)
            for h in hashes[a:b]:
                whole = scramble(np.array([whole ^ h]))[0]
            out.append(np.array([whole] if b > a else [], np.uint64))
    return out


def shingle_sets(texts: list[str], words: int = 5) -> list[np.ndarray]:
    """Sorted distinct hashes of the runs of ``words`` words of each text; words end at ASCII white space."""
    data = [t.encode() for t in texts]
    return [s for a, b in by_size([len(d) for d in data], 1 << 20) for s in _group_sets(data[a:b], words)]


def set_ids(sets: list[np.ndarray]) -> np.ndarray:
    """One signed 64-bit id for each set, equal for equal sets."""
    total = np.array([scramble(s).sum(dtype=np.uint64) ^ np.uint64(len(s)) for s in sets], np.uint64)
    return scramble(total).view(np.int64)
