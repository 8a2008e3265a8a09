"""Words of many texts at once, as numpy arrays over one byte buffer.

A word is a maximal run of bytes outside ``\\x20\\x09-\\x0D``; UTF-8 keeps those
bytes out of longer characters, so words are the same as on the decoded text. Hashes
are polynomials modulo 2**64 over random byte values, finished with a mixing step.
They depend on the word alone, not on process, platform or position.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACES = b"\t\n\x0b\x0c\r "
#: Bytes of text worked on at once; a longer text makes a block of its own.
BLOCK_BYTES = 1 << 20
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(SPACES)] = False
_BYTE_VALUES = np.random.default_rng(20_177).integers(1, 1 << 63, 256).astype(np.uint64)
_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    def grow(step: int) -> np.ndarray:
        out = np.full(size, step, dtype=np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return grow(base), grow(pow(base, -1, 1 << 64))


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``base**i`` and ``base**-i`` modulo 2**64 for i below n."""
    up, down = _powers(base, 1 << max(20, int(n - 1).bit_length()))
    return up[:n], down[:n]


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_sums(values: np.ndarray, base: int) -> np.ndarray:
    out = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(base, len(values))[0], out=out[1:])
    return out


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """Hashes of ``values[start:end]`` from their prefix sums; equal spans of values
    hash alike wherever they lie."""
    span = (sums[end] - sums[start]) * powers(base, len(sums))[1][start]
    return mix(span + (end - start).astype(np.uint64))


@dataclass
class Block:
    """The words of some consecutive texts of a column."""

    rows: slice
    data: np.ndarray
    text_at: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    #: Word number at which each text begins, with the total at the end.
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        sums = prefix_sums(_BYTE_VALUES[self.data], _BASES[0])
        return span_hashes(sums, self.starts, self.ends, _BASES[0])

    def text(self, i: int) -> bytes:
        return self.data[self.text_at[i]:self.text_at[i + 1]].tobytes()


def windows(values: np.ndarray, length: int, which: int = 0) -> np.ndarray:
    """Hash of every ``length`` consecutive values."""
    if len(values) < length:
        return np.zeros(0, dtype=np.uint64)
    start = np.arange(len(values) - length + 1)
    return span_hashes(prefix_sums(values, _BASES[which]), start, start + length, _BASES[which])


def blocks(texts: pa.Array) -> Iterator[Block]:
    """The texts of an Arrow string column in blocks; null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    n = len(texts)
    if not n:
        return
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=kind)[texts.offset:texts.offset + n + 1].astype(np.int64)
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    lo = 0
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(at, at[lo] + BLOCK_BYTES, side="right")) - 1)
        part = whole[at[lo]:at[hi]]
        text_at = at[lo:hi + 1] - at[lo]
        inside = np.zeros(len(part) + 2, dtype=bool)
        inside[1:-1] = _IS_WORD[part]
        opens = inside[1:] & ~inside[:-1]
        closes = inside[:-1] & ~inside[1:]
        joints = text_at[1:-1]
        joints = joints[inside[joints] & inside[joints + 1]]
        opens[joints] = True
        closes[joints] = True
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
        yield Block(slice(lo, hi), part, text_at, starts, ends, np.searchsorted(starts, text_at))
        lo = hi
