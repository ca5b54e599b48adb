"""Lines of texts as flat numpy arrays: their words' codes, and what near copies are found by.

A word is a run of characters between white space. Punctuation that follows a word's last letter
doesn't count, and in scripts written without spaces each letter is a word. Texts come
in lower case, with a line feed after each.
"""

from __future__ import annotations

from dataclasses import dataclass
from unicodedata import category

import numpy as np
import pyarrow as pa

from daybook.llm.wordcodes import mix, span_codes, utf8

#: Lines with fewer words, such as headings or closing brackets, have no near copies.
LEAST_WORDS = 5
#: Those that are shorter than this too are left alone altogether.
LEAST_LENGTH = 20
#: Sets of least hashes. More of them find more of the near copies that are just similar enough.
KEYS = 12
#: Numbers of 64 bits that hold a line's marks: one bit for each word, by its hash.
MARKS = 4
#: Letters of scripts that put no spaces between words: Thai to Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF))

_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\f\r"))
_STOPS = np.isin(np.arange(256), list(b".,;:!?"))
_SEEDS = mix(np.arange(1, 65, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
#: How much likelier a word is to be picked, as a power of two by its bytes: short words are mostly common ones.
_LIKELIER = np.array([0, 0, 0, 1, 2, 3], np.uint64)


def _code_points(flat: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The characters of two bytes or more that start ``at`` these places."""
    b = [flat[np.minimum(at + i, len(flat) - 1)].astype(np.int32) & 63 for i in range(4)]
    two = (b[0] & 31) << 6 | b[1]
    three = (b[0] & 15) << 12 | b[1] << 6 | b[2]
    four = (b[0] & 7) << 18 | b[1] << 12 | b[2] << 6 | b[3]
    return np.where(flat[at] < 0xE0, two, np.where(flat[at] < 0xF0, three, four))


def _letter_before(flat: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether a letter ends before each place."""
    last = at - 1
    byte = flat[np.maximum(last, 0)]
    found = (last >= 0) & (byte >= 97) & (byte <= 122)
    wide = np.flatnonzero((last >= 0) & (byte >= 128))
    if len(wide):
        start = last[wide]
        for _ in range(3):
            start = start - ((flat[start] & 0xC0) == 0x80)
        points, which = np.unique(_code_points(flat, start), return_inverse=True)
        found[wide] = np.array([category(chr(p))[0] == "L" for p in points.tolist()])[which]
    return found


def _word_spans(flat: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whether each byte belongs to a word, and where words start and end."""
    inside = ~_SPACE[flat]
    stops = _STOPS[flat]
    edges = np.flatnonzero(np.diff(stops, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    last = _SPACE[flat[np.minimum(ends, len(flat) - 1)]]
    starts, ends = starts[last], ends[last]
    after = _letter_before(flat, starts)
    starts, sizes = starts[after], (ends - starts)[after]
    inside[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())] = False
    edge = np.diff(inside, prepend=False, append=False)
    first, last = edge[:-1] & inside, edge[1:] & inside
    wide = np.flatnonzero((flat >= 0xE0) & (flat < 0xF0))
    if len(wide):
        points = _code_points(flat, wide)
        alone = wide[np.any([(points >= low) & (points <= high) for low, high in UNSPACED], axis=0)]
        first[alone] = last[alone + 2] = True
        last[alone[alone > 0] - 1] |= inside[alone[alone > 0] - 1]
        first[alone + 3] |= inside[alone + 3]
    return inside, np.flatnonzero(first), np.flatnonzero(last) + 1


#: Lines of fewer words than the second number have keys of any words, those of the first or more have keys of long words.
#: Near copies differ in length by a fifth at most, so they always have one kind in common.
BOTH_KINDS = (16, 20)


@dataclass(frozen=True)
class Lines:
    """The lines that are long enough to be compared: text and place in it, words, and the codes of all words in a row."""

    text: np.ndarray
    pos: np.ndarray
    n: np.ndarray
    codes: np.ndarray
    sizes: np.ndarray

    @property
    def firsts(self) -> np.ndarray:
        return np.cumsum(self.n) - self.n


def lines_of(texts: pa.Array, every: bool = False) -> Lines:
    """The lines of ``texts`` that are long enough, or those with any word."""
    flat, offsets = utf8(texts)
    breaks = np.flatnonzero(flat == 10)
    none = np.zeros(0, np.int64)
    if not len(breaks):
        return Lines(none, none, none, np.zeros(0, np.uint64), none)
    begins = np.concatenate([[0], breaks[:-1] + 1])
    before = np.searchsorted(breaks, offsets)
    text = np.repeat(np.arange(len(texts)), np.diff(before))
    inside, starts, ends = _word_spans(flat)
    n = np.diff(np.searchsorted(starts, np.concatenate([begins, [len(flat)]])))
    length = np.add.reduceat(inside & ((flat & 0xC0) != 0x80), begins, dtype=np.int64) + n - 1
    keep = n > 0 if every else (n >= LEAST_WORDS) | (length >= LEAST_LENGTH)
    held = np.repeat(keep, n)
    starts, ends = starts[held], ends[held]
    sizes = ends - starts
    codes = mix(span_codes(flat, starts, ends) + sizes.astype(np.uint64))
    return Lines(text[keep], (np.arange(len(begins)) - before[text])[keep], n[keep], codes, sizes)


def line_codes(lines: Lines) -> tuple[np.ndarray, np.ndarray]:
    """Two numbers per line that tell its words, in order, from other lines' words."""
    place = np.arange(len(lines.codes)) - np.repeat(lines.firsts, lines.n)
    out = []
    for seed in _SEEDS[60:62]:
        steps = np.full(int(lines.n.max(initial=1)), seed, np.uint64)
        sums = np.add.reduceat(mix(lines.codes ^ seed) * np.cumprod(steps)[place], lines.firsts)
        out.append(mix(sums + lines.n.astype(np.uint64)))
    return out[0], out[1]


def line_marks(lines: Lines) -> list[np.ndarray]:
    """Per line a bit map of its words; a bit tells whether the words of its cell are odd in number."""
    bits = np.uint64(1) << (lines.codes & np.uint64(63))
    cells = (lines.codes >> np.uint64(6)) % np.uint64(MARKS)
    return [np.bitwise_xor.reduceat(np.where(cells == i, bits, np.uint64(0)), lines.firsts) for i in range(MARKS)]


def line_keys(lines: Lines, long_first: bool = True) -> np.ndarray:
    """Per line ``KEYS`` codes, each of three words that a seeded order puts first; long words can tend to come first."""
    likelier = _LIKELIER[np.minimum(lines.sizes, len(_LIKELIER) - 1)] if long_first else np.uint64(0)
    least = [np.minimum.reduceat((lines.codes * seed ^ (lines.codes >> np.uint64(31))) >> likelier, lines.firsts) for seed in _SEEDS[: 2 * KEYS]]
    keys = [mix(mix(mix(least[i]) + least[KEYS + i]) + least[(i + 5) % KEYS]) for i in range(KEYS)]
    return np.stack(keys, axis=1)


def word_strings(texts: pa.Array) -> list[str]:
    """One character for each word of a one-line text, so that an edit distance counts words.

    There are a million characters; two different words share one about once in a million pairs.
    """
    lines = lines_of(texts, every=True)
    letters = ((lines.codes >> np.uint64(40)) % np.uint64(1 << 20)).astype("<u4") + np.uint32(1 << 16)
    out = [""] * len(texts)
    for text, first, n in zip(lines.text.tolist(), lines.firsts.tolist(), lines.n.tolist()):
        out[text] = letters[first : first + n].tobytes().decode("utf-32-le")
    return out
