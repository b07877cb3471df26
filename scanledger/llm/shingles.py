"""Word shingles of a text as 64-bit fingerprints, computed with numpy inside a task.

Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return, with A-Z lower-cased.  A text's shingle set holds one fingerprint per distinct run of
``width`` consecutive words; a text with fewer words has one fingerprint for its whole word
sequence, and a text without words has none.
"""

from __future__ import annotations

import numpy as np

CHUNK = 1 << 18
_RNG = np.random.default_rng(20240601)
#: A random odd value per byte, upper-case letters taking that of their lower-case form.
_BYTE = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_LOWER = np.arange(256, dtype=np.uint16)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.multiply.accumulate(np.full(CHUNK + 1, _STEP, dtype=np.uint64))
_INVERSE = np.multiply.accumulate(np.full(CHUNK + 1, pow(int(_STEP), -1, 1 << 64), dtype=np.uint64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of MurmurHash3)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _chunk_words(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edge = np.flatnonzero(np.diff(np.concatenate(([True], _SPACE[raw], [True]))))
    start, end = edge[::2], edge[1::2]
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE[raw] * _POWERS[: raw.size], dtype=np.uint64)))
    tails = _LOWER[raw[end - 1]] * np.uint16(256) + _LOWER[raw[np.maximum(end - 2, start)]]
    return mix((total[end] - total[start]) * _INVERSE[start] + (end - start).astype(np.uint64)), tails


def _long_word(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    h = np.zeros(1, np.uint64)
    for at in range(0, raw.size, CHUNK):
        piece = raw[at : at + CHUNK]
        h = mix(h + np.sum(_BYTE[piece] * _POWERS[: piece.size], dtype=np.uint64) + np.uint64(piece.size))
    return h, _LOWER[raw[-1:]] * np.uint16(256) + _LOWER[raw[-2:-1]]


def words(text: str | bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash and the last two bytes, lower-cased, of each word, in order.

    Long texts are read in chunks that end between words, so that memory stays near that of the
    words; a word longer than a chunk is hashed piece by piece.
    """
    data = text.encode() if isinstance(text, str) else text or b""
    raw, parts, at = np.frombuffer(data, dtype=np.uint8), [], 0
    while at < raw.size:
        stop = min(at + CHUNK, raw.size)
        if stop < raw.size:
            spaces = np.flatnonzero(_SPACE[raw[at:stop]])
            if spaces.size == 0:
                after = np.flatnonzero(_SPACE[raw[stop:]])
                stop += int(after[0]) if after.size else raw.size - stop
                parts.append(_long_word(raw[at:stop]))
                at = stop
                continue
            stop = at + int(spaces[-1]) + 1
        parts.append(_chunk_words(raw[at:stop]))
        at = stop
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint16)
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def shingle_set(text: str | bytes | None, width: int = 5) -> np.ndarray:
    """The sorted distinct shingle fingerprints of a text."""
    hashes, _ = words(text)
    if hashes.size == 0:
        return hashes
    n = min(width, hashes.size)
    h = np.zeros(hashes.size - n + 1, np.uint64)
    for i in range(n):
        h = h * _STEP + hashes[i : hashes.size - n + 1 + i]
    return np.unique(mix(h + np.uint64(n)))
