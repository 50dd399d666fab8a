"""Byte-level BPE over rank files: texts to token ids and back.

A word's neighbouring tokens are merged from the lowest rank up, the leftmost
first. A segment tree over the word's byte positions holds the lowest rank of
each range, so the next merge is read off its root, and a merge changes only the
leaves of the tokens next to it and what stands above them. Words of similar
length are merged in step, one numpy operation for all of them.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from quayside.llm.tokens import joined_ids, runs

#: Split pattern of the rank files: contractions, letters, numbers, other marks, white space.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
           r"|\s+(?!\S)|\s+")
#: Words remembered by one process, the longest of them, and texts decoded together.
REMEMBERED = 250_000
LONGEST = 48
TOGETHER = 256
#: Bytes of text that are encoded at once, at about.
AT_ONCE = 1 << 21
#: Most words merged in step; their trees then stay in the processor's cache.
IN_STEP = 2048

_NONE = np.int64(1) << 62


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file, a vocabulary of bounded size, with their ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Merger:
    """Encodes words by a vocabulary of byte strings and ranks; a token's id is its rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.single = np.zeros(256, dtype=np.int64)
        for byte in range(256):
            self.single[byte] = ranks[bytes([byte])]
        pairs = {(ranks[t[:i]] << 32 | ranks[t[i:]]): rank for t, rank in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self.pairs = np.array(sorted(pairs), dtype=np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], dtype=np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair makes, or none; a right side of -1 is the end."""
        pair = left << 32 | np.maximum(right, 0)
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (right >= 0), self.merged[at], _NONE)

    def _merge(self, words: list[bytes], width: int) -> list[bytes]:
        """Ids of words of at most `width` bytes, a power of two, as little-endian 32-bit integers."""
        n, every = len(words), np.arange(len(words))
        size = np.array([len(w) for w in words])
        ids = np.full((n, width + 1), -1, dtype=np.int64)
        inside = np.arange(width + 1) < size[:, None]
        ids[inside] = self.single[np.frombuffer(b"".join(words), dtype=np.uint8)]
        after = np.tile(np.minimum(np.arange(1, width + 2), width), (n, 1))
        before = np.tile(np.arange(-1, width), (n, 1))

        def leaf(rank: np.ndarray, at: np.ndarray) -> np.ndarray:
            return np.where(rank == _NONE, _NONE, rank << 24 | at)

        tree = np.full((n, 2 * width), _NONE, dtype=np.int64)
        tree[:, width:] = leaf(self._rank(ids[:, :-1], ids[:, 1:]), np.arange(width))
        step = width
        while step > 1:
            step //= 2
            tree[:, step:2 * step] = tree[:, 2 * step:4 * step].reshape(n, step, 2).min(axis=2)

        def put(rows: np.ndarray, at: np.ndarray, value: np.ndarray | np.int64) -> None:
            node = at + width
            tree[rows, node] = value
            while node[0] > 1:
                node = node >> 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

        rows = every[tree[:, 1] != _NONE] if width > 1 else every[:0]
        while len(rows):
            lowest = tree[rows, 1]
            at = lowest & 0xFFFFFF
            gone = after[rows, at]
            follows = after[rows, gone]
            ids[rows, at], ids[rows, gone] = lowest >> 24, -1
            after[rows, at], before[rows, follows] = follows, at
            put(rows, gone, _NONE)
            put(rows, at, leaf(self._rank(ids[rows, at], ids[rows, follows]), at))
            ahead = before[rows, at]
            some = ahead >= 0
            if some.any():
                r, p, a = rows[some], ahead[some], at[some]
                put(r, p, leaf(self._rank(ids[r, p], ids[r, a]), p))
            rows = rows[tree[rows, 1] != _NONE]
        left = ids >= 0
        flat, ends = ids[left].astype("<u4").tobytes(), np.cumsum([0, *left.sum(axis=1) * 4]).tolist()
        return [flat[a:b] for a, b in pairwise(ends)]

    def encode(self, words: Iterable[bytes]) -> dict[bytes, bytes]:
        """The ids of each word as little-endian 32-bit integers."""
        found, by_width = {}, {}
        for word in words:
            if word in self.ranks:
                found[word] = self.ranks[word].to_bytes(4, "little")
            else:
                by_width.setdefault(1 << (len(word) - 1).bit_length(), []).append(word)
        for width, some in by_width.items():
            together = max(1, min(IN_STEP, (1 << 20) // width))
            for at in range(0, len(some), together):
                part = some[at:at + together]
                found |= zip(part, self._merge(part, width))
        return found


class Encoder:
    """Encodes texts, and remembers the ids of their words."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self.merger, self.pattern = Merger(ranks), regex.compile(pattern)
        self.known: dict[str, bytes] = {}

    def all_ids(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """The ids of the texts, for as many of them at a time as are encoded together; null is empty."""
        for run in runs(texts, AT_ONCE):
            flat, ends = joined_ids(run, self._pieces, lambda some: self._pieces(" " + some))
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.view("<i4")))

    def _pieces(self, some: Iterable[str]) -> list[bytes]:
        """The ids of each piece of text as little-endian 32-bit integers."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        cut = [*map(self.pattern.findall, some)]
        new = set(chain.from_iterable(cut)).difference(self.known)
        found = self.merger.encode(map(str.encode, new))
        self.known |= {w: found[w.encode()] for w in new}
        ids = [b"".join(map(self.known.__getitem__, words)) for words in cut]
        for word in new:
            if len(word) > LONGEST:
                del self.known[word]
        return ids


@lru_cache(maxsize=1)
def _encoder(ranks: tuple, pattern: str) -> Encoder:
    return Encoder(dict(ranks), pattern)


def encode(docs: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN) -> DataFrame:
    """Rows (doc_id, ids) with the token ids of every whole text, special tokens as plain text.

    Null and empty texts have no ids. Rows that repeat a doc_id each give a row.
    Words of any length are merged whole.
    """
    table = docs.sparkSession.sparkContext.broadcast(tuple(ranks.items()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(table.value, pattern)
        for batch in batches:
            at = 0
            for ids in encoder.all_ids(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(ids)), ids], ["doc_id", "ids"])
                at += len(ids)
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """`encoded` (doc_id, ids) with `decoded`, the bytes that the ids stand for."""
    table = encoded.sparkSession.sparkContext.broadcast({rank: t for t, rank in ranks.items()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(map(table.value.get, range(max(table.value) + 1)), pa.binary())
        for batch in batches:
            for at in range(0, len(batch), TOGETHER):
                part = batch.slice(at, TOGETHER)
                ids = part.column(1)
                found = tokens.take(ids.flatten())
                if found.null_count:
                    raise KeyError("an id stands for no token")
                ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_numpy()])
                texts = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(ends), found), b"")
                texts = pc.if_else(ids.is_valid(), texts, None)
                yield pa.RecordBatch.from_arrays([*part.columns, texts],
                                                 ["doc_id", "ids", "decoded"])
    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")
