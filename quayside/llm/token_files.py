"""Token files: the ids of a corpus in document order, near their entropy in size.

Ids are coded by a range asymmetric numeral system with one static table, the
counts of all ids in the corpus. A file is a Parquet table of blocks, so Spark
commits, splits and reads it wherever its tables live. Each block holds whole
documents and is read by itself; inside, the ids are dealt to interleaved lanes,
and checkpoints with the lanes' states let a reader start in its middle. Each
block carries a checksum of its ids.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.storage import stored
from quayside.llm.tokens import encoder

MAGIC = b"RANS"
#: Interleaved lanes, rows of lanes between two checkpoints, and ids after which a block ends.
LANES = 512
CHECKPOINT_ROWS = 1024
BLOCK_IDS = 1 << 20
#: Pieces of text whose ids each process remembers.
REMEMBERED = 700_000
#: Documents that one task writes, at about.
TASK_DOCUMENTS = 10_000

_LEAST = np.uint64(1 << 31)
_WORD = np.uint64(32)

TOKENS = "doc_id long, ids binary, counts binary"
BLOCKS = "part int, block int, doc_ids array<long>, lengths array<long>, n_ids long, data binary"


class Table(NamedTuple):
    """Share of each id in units of 2 ** -bits, and the sum of the shares before it."""

    bits: int
    share: np.ndarray
    before: np.ndarray


def table(counts: np.ndarray) -> Table:
    """The coding table of a vocabulary's counts; each id that occurs gets a share."""
    present = np.flatnonzero(counts)
    bits = max(16, int(4 * len(present)).bit_length())
    share = np.zeros(len(counts), dtype=np.int64)
    if len(present):
        spare = (1 << bits) - len(present)
        exact = counts[present] / counts[present].sum() * spare
        share[present] = 1 + np.floor(exact).astype(np.int64)
        rest = (1 << bits) - int(share.sum())
        share[present[np.argsort(np.floor(exact) - exact, kind="stable")[:rest]]] += 1
    return Table(bits, share.astype(np.uint64), (np.cumsum(share) - share).astype(np.uint64))


def encode(ids: np.ndarray, by: Table) -> bytes:
    """A block's bytes: header, checkpoints from the last to the first, words, checksum."""
    state = np.full(LANES, _LEAST, dtype=np.uint64)
    bits, most = np.uint64(by.bits), np.uint64(63 - by.bits)
    words, checkpoints, written = [], [], 0
    for row in range(-(-len(ids) // LANES) - 1, -1, -1):
        part = ids[row * LANES:(row + 1) * LANES]
        share, before, x = by.share[part], by.before[part], state[:len(part)]
        full = x >= share << most
        out = x[full].astype("<u4")
        words.append(out)
        written += len(out)
        x[full] >>= _WORD
        whole = x // share
        x[:] = (whole << bits) + x - whole * share + before
        if row % CHECKPOINT_ROWS == 0:
            checkpoints.append(struct.pack("<I", written) + state.astype("<u8").tobytes())
    body = b"".join(x.tobytes() for x in reversed(words))
    head = MAGIC + struct.pack("<III", len(ids), written, len(checkpoints))
    return b"".join([head, *checkpoints, body, struct.pack("<I", zlib.crc32(ids.astype("<u4")))])


def decode(data: bytes, by: Table, first: int = 0, last: int | None = None) -> np.ndarray:
    """A block's ids from one checkpoint up to another; all of them by default, then checked."""
    if data[:4] != MAGIC:
        raise ValueError("not a block of token ids")
    n, written, marks = struct.unpack_from("<III", data, 4)
    size = 4 + 8 * LANES
    body = np.frombuffer(data, "<u4", written, 16 + size * marks)
    last = marks if last is None else last
    rows = range(first * CHECKPOINT_ROWS, min(last * CHECKPOINT_ROWS, -(-n // LANES)))
    ids = np.empty(max(0, min(n, rows.stop * LANES) - rows.start * LANES), dtype=np.uint32)
    symbol = np.repeat(np.arange(len(by.share), dtype=np.uint32), by.share.astype(np.int64))
    bits, mask = np.uint64(by.bits), np.uint64((1 << by.bits) - 1)
    if rows:
        at = 16 + size * (marks - 1 - first)
        word = written - struct.unpack_from("<I", data, at)[0]
        state = np.frombuffer(data, "<u8", LANES, at + 4).astype(np.uint64)
    for i, row in enumerate(rows):
        x = state[:min(LANES, n - row * LANES)]
        slot = x & mask
        found = symbol[slot]
        ids[i * LANES:i * LANES + len(x)] = found
        x[:] = by.share[found] * (x >> bits) + slot - by.before[found]
        low = np.flatnonzero(x < _LEAST)
        x[low] = x[low] << _WORD | body[word:word + len(low)]
        word += len(low)
    if first == 0 and last == marks and zlib.crc32(ids) != struct.unpack("<I", data[-4:])[0]:
        raise ValueError("the ids of a block don't match their checksum")
    return ids


def tokenize(docs: DataFrame, tokenizer: str, end: int, kind: str, vocabulary: int) -> DataFrame:
    """Rows (doc_id, ids, counts): every text's ids and the end id, as integers of the numpy type `kind`.

    Now and then a row has `counts`: how often each id of the vocabulary occurs in it and the rows after it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, REMEMBERED)
        tail = np.array([end], dtype=kind).tobytes()
        for batch in batches:
            found = [ids.astype(kind).tobytes() + tail for ids in encode.all_ids(batch.column(1))]
            counts = np.bincount(np.frombuffer(b"".join(found), dtype=kind), minlength=vocabulary).astype("<i8")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.binary()),
                 pa.array([counts.tobytes(), *[None] * (len(found) - 1)][:len(found)], pa.binary())],
                ["doc_id", "ids", "counts"])
    return docs.select("doc_id", "text").mapInArrow(run, TOKENS)


def count_ids(tokens: DataFrame, vocabulary: int) -> np.ndarray:
    """How often each id of the vocabulary occurs in all of `tokens`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary, dtype=np.int64)
        for batch in batches:
            for part in batch.column(0):
                counts += np.frombuffer(part.as_py(), dtype="<i8")
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(vocabulary)), pa.array(counts)], ["id", "n"])
    rows = tokens.filter("counts is not null").select("counts").mapInArrow(
        run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    counts = np.zeros(vocabulary, dtype=np.int64)
    for row in rows.filter("n > 0").collect():
        counts[row["id"]] = row["n"]
    return counts


def _blocks(tokens: DataFrame, by: Table, kind: str) -> DataFrame:
    """The blocks of ordered `tokens`; a block ends with the document that fills it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block = TaskContext.get().partitionId(), 0
        doc_ids, found, held = [], [], 0

        def close() -> pa.RecordBatch:
            ids = np.concatenate(found)
            row = {"part": part, "block": block, "doc_ids": doc_ids, "lengths": [len(x) for x in found],
                   "n_ids": len(ids), "data": encode(ids, by)}
            kinds = (pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds)], list(row))

        for batch in batches:
            for doc_id, ids in zip(*batch.columns):
                doc_ids.append(doc_id.as_py())
                found.append(np.frombuffer(ids.as_py(), dtype=kind))
                held += len(found[-1])
                if held >= BLOCK_IDS:
                    yield close()
                    doc_ids, found, held, block = [], [], 0, block + 1
        if found:
            yield close()
    return tokens.mapInArrow(run, BLOCKS)


def write(docs: DataFrame, tokenizer: str, path: str, vocabulary: int, end: int) -> None:
    """Writes the ids of every text of `docs` to `path`, in ascending order of doc_id.

    Each document ends with the id `end`. Null and empty texts are that id alone.
    Rows without a doc_id come first, rows that repeat one follow each other. The
    folder gets the tables `blocks` and `counts`.
    """
    spark, kind = docs.sparkSession, "<u2" if vocabulary <= 1 << 16 else "<u4"
    tokens = stored(tokenize(docs, tokenizer, end, kind, vocabulary), "tokens", compression="zstd")
    counts = count_ids(tokens, vocabulary)
    spark.createDataFrame([(counts.tolist(),)], "n array<long>").write.parquet(f"{path}/counts")
    parts = -(-tokens.count() // TASK_DOCUMENTS) or 1
    ordered = tokens.drop("counts").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", F.xxhash64("ids"))
    _blocks(ordered, table(counts), kind).write.option("compression", "none").parquet(f"{path}/blocks")


def _ids(ids: np.ndarray, ends: np.ndarray) -> list[pa.Array]:
    return [pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids.view(np.int32)))]


def _checksums(ids: np.ndarray, ends: np.ndarray) -> list[pa.Array]:
    return [pa.array(np.diff(ends)),
            pa.array([zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())]


def _read(spark: SparkSession, path: str, schema: str,
          of_block: Callable[[np.ndarray, np.ndarray], list[pa.Array]]) -> DataFrame:
    """Rows (doc_id, start) and what `of_block` makes of a block's ids and its documents' ends."""
    by = table(np.array(spark.read.parquet(f"{path}/counts").first()["n"], dtype=np.int64))
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    earlier = lambda w: F.coalesce(F.sum("n_ids").over(
        w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n_ids")).select(
        "part", earlier(Window.orderBy("part")).alias("part_start"))
    starts = blocks.select("part", "block", "n_ids").withColumn(
        "start", earlier(Window.partitionBy("part").orderBy("block"))).join(parts, "part").select(
        "part", "block", (F.col("start") + F.col("part_start")).alias("start"))
    names = ["doc_id", "start", *(c.split()[0] for c in schema.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, lengths, data in zip(*batch.columns):
                ends = np.concatenate([[0], np.cumsum(lengths.values.to_numpy())])
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(start.as_py() + ends[:-1]),
                     *of_block(decode(data.as_py(), by), ends)], names)
    return blocks.join(starts, ["part", "block"]).select("start", "doc_ids", "lengths", "data").mapInArrow(
        run, f"doc_id long, start long, {schema}")


def read(spark: SparkSession, path: str) -> DataFrame:
    """Rows (doc_id, start, ids) of a token file; `start` counts the ids of all documents before."""
    return _read(spark, path, "ids array<int>", _ids)


def checksums(spark: SparkSession, path: str) -> DataFrame:
    """Rows (doc_id, start, n_tokens, ids_crc32) of a token file, decoded but not passed on."""
    return _read(spark, path, "n_tokens long, ids_crc32 long", _checksums)
