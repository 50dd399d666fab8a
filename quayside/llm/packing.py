"""Packing token pieces into sequences of one length, with as few sequences as possible.

Only the number of pieces of each length matters for the packing, and that is a
table of at most `capacity` rows however large the corpus is. From it a plan of
repeated layouts is made: each starts with the longest piece left, fills the gap
exactly with one, two or three pieces where their lengths allow, and otherwise
takes the longest piece that fits. Spark then deals the pieces out to the plan.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.storage import stored
from quayside.llm.tokens import encoder

CAPACITY = 4096
END = 1
#: Pieces of one length that are numbered together.
NUMBERED = 250_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY,
                 end: int = END) -> DataFrame:
    """Every text's ids with the end id, cut into pieces of `capacity` where longer."""
    tail = np.array([end], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids = encode.ids(text) + tail
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])
    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


class Slots(NamedTuple):
    """Places in the plan: pieces `low` and on of a length go to sequences `sequence` and on."""

    length: np.ndarray
    low: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


class _Sums:
    """Available lengths, indexed by the gaps that one, two or three of them fill exactly."""

    def __init__(self, counts: np.ndarray):
        self.left = counts
        self.pair_with = np.zeros(len(counts), dtype=np.int64)
        self.index()

    def index(self) -> None:
        """For each sum of two lengths, the longer one of the most uneven such pair."""
        self.pair_with[:] = 0
        lengths = np.flatnonzero(self.left)
        for a in lengths:
            mates = lengths[:np.searchsorted(lengths, min(a, len(self.left) - 1 - a), "right")]
            if self.left[a] < 2:
                mates = mates[mates != a]
            self.pair_with[a + mates] = a

    def pair(self, gap: int) -> list[int]:
        a = int(self.pair_with[gap])
        if a and self.fits([a, gap - a]):
            return [a, gap - a]
        lengths = np.flatnonzero(self.left[:gap])
        both = lengths[(self.left[gap - lengths] > 0)
                       & ((2 * lengths != gap) | (self.left[lengths] > 1))]
        return [int(both[-1]), gap - int(both[-1])] if len(both) else []

    def triple(self, gap: int) -> list[int]:
        lengths = np.flatnonzero(self.left[:gap])
        for a in lengths[self.pair_with[gap - lengths] > 0][::-1]:
            found = [int(a), *self.pair(gap - int(a))]
            if len(found) == 3 and self.fits(found):
                return found
        return []

    def fits(self, lengths: list[int]) -> bool:
        return all(self.left[x] >= n for x, n in Counter(lengths).items())

    def exact(self, gap: int) -> list[int]:
        return [gap] if self.left[gap] else self.pair(gap) or self.triple(gap)


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> Slots:
    """Where the pieces go, from the number of pieces of each length.

    Each layout is repeated as often as its scarcest length allows, so the plan
    grows with the capacity and not with the number of pieces.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    sums, used = _Sums(left), np.zeros(capacity + 1, dtype=np.int64)
    slots, sequence = [], 0
    while left.any():
        layout = [int(np.flatnonzero(left)[-1])]
        left[layout[0]] -= 1
        taken, gap = [layout[0]], capacity - layout[0]
        while gap:
            more = sums.exact(gap)
            if not more:
                fitting = np.flatnonzero(left[:gap])
                if not len(fitting):
                    break
                more = [int(fitting[-1])]
            for x in more:
                left[x] -= 1
            taken += more
            gap -= sum(more)
        need = Counter(taken)
        times = 1 + min(int(left[x]) // n for x, n in need.items())
        for x, n in need.items():
            left[x] -= n * (times - 1)
        offset = 0
        for x in taken:
            slots.append((x, used[x], sequence, offset))
            used[x] += times
            offset += x
        sequence += times
        if any(not left[x] for x in need) and len(slots) % 64 < len(taken):
            sums.index()
    slots.sort()
    return Slots(*(np.array(c, dtype=np.int64) for c in (zip(*slots) if slots else [()] * 4)))


def numbered(pieces: DataFrame) -> DataFrame:
    """The pieces with `rank`, which numbers those of each length from 0.

    A length can hold a third of all pieces, so each length is dealt into parts
    that are numbered by themselves and then moved up by the parts before.
    """
    parts = max(64, pieces.count() // NUMBERED)
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    moved = dealt.groupBy("length", "part").count().select(
        "length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("moved"))
    order = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "start", "ids_crc32")
    return (dealt.withColumn("place", F.row_number().over(order) - 1)
            .join(moved, ["length", "part"])
            .withColumn("rank", F.col("moved") + F.col("place"))
            .select(*pieces.columns, "rank"))


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The pieces with `sequence_id` and `offset`, gapless from 0 in each sequence.

    `pieces` has the columns of `token_pieces`, with lengths from 1 to
    `capacity`; read it from storage, as it is read several times. Equal rows
    each get a place of their own, an empty table gives an empty result.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = plan(counts, capacity)
    keys = slots.length << 40 | slots.low

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = np.searchsorted(keys, length << 40 | rank, side="right") - 1
            sequence = slots.sequence[at] + rank - slots.low[at]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence), pa.array(slots.offset[at])],
                [*batch.schema.names[:-1], "sequence_id", "offset"])
    return numbered(pieces).mapInArrow(run, f"{PIECES}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY,
                   end: int = END) -> DataFrame:
    """One row for each piece of each text, with its place in a sequence.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset.
    Null and empty texts are the end id alone. Texts over `capacity` ids are cut
    into pieces, and the last may be shorter. Rows that repeat a doc_id, or have
    none, are packed like any other.
    """
    return pack(stored(token_pieces(docs, tokenizer, capacity, end), "pieces"), capacity)
