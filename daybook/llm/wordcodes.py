"""Word codes: texts of an Arrow array as flat numpy arrays of 64-bit word hashes.

A word is a run of ASCII letters, digits and non-ASCII characters; ASCII
letters count in lower case. Word codes depend only on the word's bytes, so
codes made by different tasks can be compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed in pieces of about this many bytes, which bounds the working memory.
PIECE = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIER = 0xD1342543DE82EF95
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


def _lower_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    keep = np.zeros(256, bool)
    keep[48:58] = keep[97:123] = keep[128:] = keep[65:91] = True
    table[~keep] = 0
    return table


#: Byte to lower-case byte, or 0 where the byte belongs to no word.
LOWER = _lower_table()
_CODE = mix(np.arange(256, dtype=np.uint64) * _ODD + _ODD)
_CODE[0] = 0


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offsets of each text (null: empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    flat = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    return flat, offsets.astype(np.int64) - int(offsets[0])


def slices(texts: pa.Array, size: int = 4 * PIECE) -> Iterator[pa.Array]:
    """``texts`` in runs of about ``size`` bytes, one text at least."""
    _, offsets = utf8(texts)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1)
        yield texts.slice(start, end - start)
        start = end


def word_bounds(lowered: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and per text the number of its first word (one more at the end)."""
    inside = lowered != 0
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(lowered)]
    before[firsts] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1:] = False
    after[:-1] = inside[1:]
    lasts = offsets[1:][offsets[1:] > 0] - 1
    after[lasts] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_codes(flat: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A code of the bytes from each start to its end; spans don't overlap."""
    codes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):  # whole words, about PIECE bytes at a time
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + PIECE, side="right")))
        low, high = int(starts[at]), int(ends[to - 1])
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_CODE[flat[low:high]] * _power(high - low), out=sums[1:])
        codes[at:to] = (sums[ends[at:to] - low] - sums[starts[at:to] - low]) * _unpower(high - low)[starts[at:to] - low]
        at = to
    return mix(codes)


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words in a row, and per text the number of its first word (one more at the end)."""
    flat, offsets = utf8(texts)
    lowered = LOWER[flat]
    starts, ends, words = word_bounds(lowered, offsets)
    return span_codes(lowered, starts, ends), words


_KEPT: dict[int, np.ndarray] = {}


def _held(base: int, n: int) -> np.ndarray:
    if n > PIECE:  # a single word longer than a piece
        return _powers(base, n)
    if base not in _KEPT:
        _KEPT[base] = _powers(base, PIECE)
    return _KEPT[base][:n]


def _power(n: int) -> np.ndarray:
    return _held(_MULTIPLIER, n)


def _unpower(n: int) -> np.ndarray:
    return _held(_INVERSE, n)


def shingle_codes(codes: np.ndarray, k: int) -> np.ndarray:
    """Code of the ``k`` words from each position on; shorter by k - 1 than ``codes``."""
    n = max(0, len(codes) - k + 1)
    out = np.full(n, k, np.uint64)
    for j in range(k):
        out *= np.uint64(_MULTIPLIER)
        out += codes[j : j + n]
    return mix(out)


def lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """An Arrow list per pair of neighbouring offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))
