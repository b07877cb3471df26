"""Packing number sequences of a block of documents into small binary columns."""

from __future__ import annotations

import numpy as np
import zstandard

PIECES = 1 << 16


def pack(values: np.ndarray) -> bytes:
    """Compress an array, its bytes grouped by significance (high bytes of small numbers are all 0)."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.dtype.itemsize).T
    return zstandard.ZstdCompressor(level=3).compress(planes.tobytes())


def unpack(data: bytes, dtype: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), dtype=np.uint8)
    width = np.dtype(dtype).itemsize
    return np.ascontiguousarray(planes.reshape(width, -1).T).view(dtype).reshape(-1)


def pack_ranks(values: np.ndarray) -> bytes:
    """Compress 32-bit numbers that are mostly small: one byte each, with those from 255 kept apart."""
    small = zstandard.ZstdCompressor(level=3).compress(np.minimum(values, 255).astype(np.uint8).tobytes())
    return len(small).to_bytes(4, "little") + small + pack(values[values >= 255])


def unpack_ranks(data: bytes) -> np.ndarray:
    end = 4 + int.from_bytes(data[:4], "little")
    values = np.frombuffer(zstandard.ZstdDecompressor().decompress(data[4:end]), np.uint8).astype(np.uint32)
    values[values == 255] = unpack(data[end:], np.uint32)
    return values


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The pieces ``values[start : start + length]`` one after the other.

    Positions are worked out for some pieces at a time, as they take far more memory than the result.
    """
    out = [values[:0]]
    for at in range(0, starts.size, PIECES):
        size = lengths[at : at + PIECES]
        ends = np.cumsum(size)
        out.append(values[np.repeat(starts[at : at + PIECES] - (ends - size), size) + np.arange(int(ends[-1]))])
    return np.concatenate(out)


def starts_of(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths) - lengths
