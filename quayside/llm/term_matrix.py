"""Sparse document-term matrix: how often each word stands in each document.

Documents are gathered into shards in compressed sparse rows. A shard first numbers
its words by itself. Its vocabulary, never its text, is then dealt out by hashes of the
words to the parts of the corpus's dictionary, which give each word its column. So
even the most frequent word is sent once for each shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.storage import ROW, stored

#: Words and rows together from which a shard is full (one long document may go beyond), and shards in a file.
SHARD_SIZE = 3_000_000
SHARDS_IN_FILE = 4
#: Parts of the dictionary, each of which one task holds at a time.
PARTS = 1024


class _Codes(dict):
    """Numbers words 0, 1, 2 and so on as they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = len(self)
        return self[word]


class _Shard:
    """The documents gathered so far, each as the codes of its words."""

    def __init__(self):
        self.codes, self.about, self.texts, self.size = _Codes(), [], [], 0

    def add(self, text: bytes, about: pa.Array) -> None:
        self.texts.append(np.array(list(map(self.codes.__getitem__, text.split())), dtype=np.int64))
        self.about.append(about)
        self.size += len(self.texts[-1]) + 1

    def batch(self) -> pa.RecordBatch:
        """The shard as a table of one row, its words in the order of the dictionary's parts."""
        words = list(self.codes)
        parts = np.array(list(map(crc32, words)), dtype=np.int64) % PARTS
        order = np.argsort(parts, kind="stable")
        place = np.empty(len(words), dtype=np.int64)
        place[order] = np.arange(len(words))
        row = np.repeat(np.arange(len(self.texts)), [len(t) for t in self.texts])
        entries, counts = np.unique(row * max(len(words), 1) + place[np.concatenate(self.texts)], return_counts=True)
        rows, places = np.divmod(entries, max(len(words), 1))
        first = np.searchsorted(rows, np.arange(len(self.texts) + 1))
        held, starts = np.unique(parts[order], return_index=True)
        dealt = [{"part": part, "words": b" ".join(words[i] for i in some)}
                 for part, some in zip(held.tolist(), np.split(order, starts[1:]))]
        one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        whole = lambda values: one(pa.array(values.astype(np.int32)))
        return pa.RecordBatch.from_arrays(
            [one(pa.concat_arrays(self.about)), whole(first), whole(places), whole(counts),
             one(pa.array(dealt, pa.struct([("part", pa.int32()), ("words", pa.binary())])))],
            ["about", "first", "places", "counts", "dealt"])


def shards(docs: DataFrame, about: Column) -> DataFrame:
    """All documents in numbered shards: arrays about, first, places, counts and dealt.

    `about` is a struct that each document's row carries along. Words are the runs of
    characters other than ASCII white space.
    """
    rows = docs.select(F.coalesce("text", F.lit("")).cast("binary").alias("text"), about.alias("about"))
    kind = rows.schema["about"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = _Shard()
        for batch in batches:
            texts, carried = batch.columns
            for i, text in enumerate(texts):
                shard.add(text.as_py(), carried.slice(i, 1))
                if shard.size >= SHARD_SIZE:
                    yield shard.batch()
                    shard = _Shard()
        if shard.size:
            yield shard.batch()
    found = rows.mapInArrow(run, f"about array<{kind}>, first array<int>, places array<int>, counts array<int>, "
                                 "dealt array<struct<part: int, words: binary>>")
    return stored(found.withColumn(ROW, F.monotonically_increasing_id()), "term-shards", "zstd", SHARDS_IN_FILE)


def _columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The columns of each list of words, and the words that have not been seen before; parts come one by one."""
    now, codes = None, _Codes()
    for batch in batches:
        columns, new = [], []
        for part, words in zip(batch["part"].to_pylist(), batch["words"].to_pylist()):
            if part != now:
                now, codes = part, _Codes()
            words, known = words.split(b" "), len(codes)
            found = np.array(list(map(codes.__getitem__, words)), dtype=np.int64)
            columns.append(found * PARTS + part)
            new.append([{"word": w, "column": int(c) * PARTS + part} for w, c in zip(words, found) if c >= known])
        yield pa.RecordBatch.from_arrays(
            [batch[ROW], batch["part"], pa.array(columns, pa.list_(pa.int64())),
             pa.array(new, pa.list_(pa.struct([("word", pa.binary()), ("column", pa.int64())])))],
            [ROW, "part", "columns", "new"])


def build(docs: DataFrame, about: Column) -> tuple[DataFrame, DataFrame]:
    """The matrix of all documents, and its dictionary: rows (word, column), one for each word.

    Each row of the matrix is a shard: about, first, places, counts and columns. Row i
    of the shard has the entries from `first[i]` up to `first[i + 1]`. An entry says
    that the word of column `columns[places[e]]` stands `counts[e]` times in the
    document. Null and empty texts, and those of white space, have no entries.
    """
    found = shards(docs, about)
    dealt = found.select(ROW, F.inline("dealt")).repartition("part").sortWithinPartitions("part", ROW)
    numbered = stored(dealt.mapInArrow(
        _columns, f"{ROW} long, part int, columns array<long>, new array<struct<word: binary, column: long>>"),
        "term-dictionary", "zstd")
    columns = numbered.groupBy(ROW).agg(F.flatten(F.transform(
        F.array_sort(F.collect_list(F.struct("part", "columns"))), lambda x: x["columns"])).alias("columns"))
    matrix = stored(found.drop("dealt").join(columns, ROW, "left").drop(ROW), "term-matrix", "zstd", SHARDS_IN_FILE)
    return matrix, numbered.select(F.inline("new")).withColumn("word", F.col("word").cast("string"))


def row_sums(matrix: DataFrame) -> DataFrame:
    """For each document its `about` fields, n_words (the row's sum) and n_distinct (its entries)."""
    def row(about: Column, i: Column) -> Column:
        first, size = F.get("first", i), F.get("first", i + 1) - F.get("first", i)
        total = F.aggregate(F.slice("counts", first + 1, size), F.lit(0).cast("long"), lambda a, b: a + b)
        return F.struct(about.alias("about"), total.alias("n_words"), size.cast("long").alias("n_distinct"))
    return matrix.select(F.inline(F.transform("about", row))).select("about.*", "n_words", "n_distinct")
