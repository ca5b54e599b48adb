"""Byte-level BPE encoding and decoding with the vocabulary of a public tokenizer file.

A piece of text starts as a doubly linked list of byte symbols. A priority
queue holds the merges that neighbours allow, lowest rank first. Taking one
joins the two symbols and queues the merges of the new neighbours; entries
whose symbols have changed meanwhile are stale and skipped. Decoding
concatenates the vocabulary's strings.

The vocabulary file is read once on the driver and broadcast (its size is
fixed by the tokenizer). Each Python worker keeps the ids of pieces it has
met, up to a fixed number.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from array import array

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: How the tokenizer splits text before merging: contractions, letters, numbers, other signs, white space.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A single space between two visible characters always starts a new piece.
SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
SPACE_RUN = re.compile(r"\s\s")
#: Pieces whose ids a worker keeps before it starts afresh; about 150 MB for pieces, and as much for words.
KEPT_PIECES = 800_000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class ByteBpe:
    """Encoder and decoder for one vocabulary file's content."""

    def __init__(self, content: str):
        spec = json.loads(content)
        letters = byte_letters()
        byte_of = {c: b for b, c in enumerate(letters)}
        vocab = spec["model"]["vocab"]
        self.strings: dict[int, bytes] = {i: bytes(byte_of[c] for c in s) for s, i in vocab.items()}
        self.first = [vocab.get(c, -1) for c in letters]
        self.ranks: dict[tuple[int, int], int] = {}
        self.made: list[int] = []
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            self.ranks[vocab[left], vocab[right]] = rank
            self.made.append(vocab[left + right])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for content_, i in self.special.items():
            self.strings[i] = content_.encode()
        longest_first = sorted(map(re.escape, self.special), key=len, reverse=True)
        self.special_re = re.compile("(" + "|".join(longest_first) + ")") if self.special else None
        self.kept: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def merge(self, data: bytes) -> list[int]:
        """Ids of one piece.

        A queue entry holds a merge's rank and the place of its left symbol. It
        is stale if that symbol and its present neighbour have another rank.
        """
        ids = [self.first[b] for b in data]
        n = len(ids)
        rank_of = self.ranks.get
        queue = [(rank << 32) + i for i, pair in enumerate(zip(ids, ids[1:])) if (rank := rank_of(pair)) is not None]
        if not queue:
            return ids
        heapq.heapify(queue)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while queue:
            rank, i = divmod(heapq.heappop(queue), 1 << 32)
            j = after[i]
            if j >= n or rank_of((ids[i], ids[j])) != rank:
                continue
            new = ids[i] = self.made[rank]
            ids[j] = -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (found := rank_of((new, ids[k]))) is not None:
                    heapq.heappush(queue, (found << 32) + i)
            h = before[i]
            if h >= 0 and (found := rank_of((ids[h], new))) is not None:
                heapq.heappush(queue, (found << 32) + h)
        return [x for x in ids if x >= 0]

    def _learn(self, chunk: str) -> bytes:
        out, pieces = [], self.pieces
        for piece in PIECES.findall(chunk):
            ids = pieces.get(piece)
            if ids is None:
                ids = array("i", self.merge(piece.encode())).tobytes()
                if len(pieces) >= KEPT_PIECES:
                    pieces.clear()
                if len(piece) < 64:
                    pieces[piece] = ids
            out.append(ids)
        return b"".join(out)

    def _plain(self, text: str) -> list[bytes]:
        """Ids, as bytes of 32-bit numbers, of the text between single spaces."""
        if not text:
            return []
        chunks = SINGLE_SPACE.split(text) if SPACE_RUN.search(text) else text.split(" ")
        out = [self._learn(chunks[0])]
        kept = self.kept
        for chunk in chunks[1:]:
            ids = kept.get(chunk)
            if ids is None:
                if len(kept) >= KEPT_PIECES:
                    kept.clear()
                ids = self._learn(" " + chunk)
                if len(chunk) < 64:
                    kept[chunk] = ids
            out.append(ids)
        return out

    def encode(self, text: str) -> bytes:
        """Ids of a text as bytes of 32-bit numbers; special tokens in the text become their ids."""
        if self.special_re is None or not any(s in text for s in self.special):
            return b"".join(self._plain(text))
        out = []
        for part in self.special_re.split(text):
            if part in self.special:
                out.append(np.int32(self.special[part]).tobytes())
            else:
                out += self._plain(part)
        return b"".join(out)

    def decode(self, ids: list[int]) -> str:
        """The text of ids; bytes that form no character become U+FFFD, unknown ids nothing."""
        strings = self.strings
        try:
            return b"".join([strings[i] for i in ids]).decode("utf-8", "replace")
        except KeyError:
            return b"".join([strings.get(i, b"") for i in ids]).decode("utf-8", "replace")


_CODECS: dict[str, ByteBpe] = {}


def codec(content: str) -> ByteBpe:
    """The worker's one codec for this vocabulary, so what it keeps outlives a task."""
    name = hashlib.sha256(content.encode()).hexdigest()
    if name not in _CODECS:
        _CODECS[name] = ByteBpe(content)
    return _CODECS[name]


def vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The tokenizer file's content for all executors; by default the 50k file in $TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encode(text: Column, vocab: Broadcast) -> Column:
    """Token ids of each whole text as an array; null and empty texts have none."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        bpe = codec(vocab.value)
        coded = [bpe.encode(t) if (t := s.as_py()) else b"" for s in texts]
        ends = np.cumsum([0, *map(len, coded)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.frombuffer(b"".join(coded), np.int32)))

    return ids(text)


def decode(ids: Column, vocab: Broadcast) -> Column:
    """The text of each array of token ids, special tokens included; null and empty arrays give empty text."""

    @F.arrow_udf("string")
    def texts(arrays: pa.Array) -> pa.Array:
        bpe = codec(vocab.value)
        return pa.array([bpe.decode(a.values.to_numpy(zero_copy_only=False).tolist() if a.is_valid else []) for a in arrays], pa.string())

    return texts(ids)
