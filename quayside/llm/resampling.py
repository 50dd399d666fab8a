"""Importance resampling: draw the documents that look most like a target corpus.

Every run of one or two words falls into a hash bucket. How much more frequent a
bucket is in the target than in the documents is its gain, and a document's weight
is the mean gain of its runs. Weights with Gumbel noise give scores, of which the
highest are drawn: a sample without replacement in which a document is as likely as
its weight says.

The lowest score drawn is found by counting. Each job counts the rows below some
evenly spaced values, until one value is left; rows that share it are told apart by
their ids in the same way. So the rows are never sorted as a whole, and only the
drawn ones are, by ranges, for their ranks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.storage import ROW, in_order, numbered, stored

BUCKETS = 10_000
#: Words of the longest runs, and words that a document needs to be drawn.
LONGEST = 2
LEAST_WORDS = 20
#: Values whose rows one job counts: each job leaves a sixteenth of the range.
COUNTED = 15

#: Lower-cases A-Z and turns every other ASCII character but letters and digits into a blank.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()

SCORED = ["n_features", "weight", "score", "rank"]


def run_buckets(text: bytes | None, buckets: int = BUCKETS, longest: int = LONGEST) -> tuple[int, np.ndarray]:
    """How many words the UTF-8 text has, and the bucket of every run of up to `longest` of them."""
    words = (text or b"").translate(_WORD_BYTES).split()
    runs = list(map(crc32, words))
    found = [np.array(runs, dtype=np.uint32)]
    spaced = [b" " + w for w in words]
    for n in range(1, min(longest, len(words))):
        runs = list(map(crc32, spaced[n:], runs))
        found.append(np.array(runs, dtype=np.uint32))
    return len(words), np.concatenate(found) % buckets


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, longest: int = LONGEST) -> np.ndarray:
    """How many runs of all `texts` fall into each bucket: one number a bucket, whatever their size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                counts += np.bincount(run_buckets(text.as_py(), buckets, longest)[1], minlength=buckets)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["bucket", "n"])
    found = texts.select(F.col("text").cast("binary")).mapInArrow(run, "bucket long, n long")
    counts = np.zeros(buckets, dtype=np.int64)
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much more frequent each bucket is in the target, floored."""
    n = len(target)
    in_target, in_corpus = float(target.sum() + n), float(corpus.sum() + n)
    return np.array([math.floor(1000 * math.log((t + 1.0) * in_corpus / ((s + 1.0) * in_target)))
                     for t, s in zip(target.tolist(), corpus.tolist())], dtype=np.int64)


def noise(seed: int) -> Column:
    """Gumbel noise times a thousand, floored, that depends on the doc_id and `seed` alone."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.ln(-F.ln((drawn + 0.5) / 4294967296.0))).cast("long")


def weigh(docs: DataFrame, gains: np.ndarray, longest: int = LONGEST) -> DataFrame:
    """Rows (doc_id, ROW, n_words, n_features, weight) for `docs` with those ids and a text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(2):
                words, found = run_buckets(text.as_py(), len(gains), longest)
                rows.append((words, len(found), int(gains[found].sum()) // max(len(found), 1)))
            columns = np.array(rows, dtype=np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *map(pa.array, columns)], names)
    names = ["doc_id", ROW, "n_words", "n_features", "weight"]
    return docs.select("doc_id", ROW, F.col("text").cast("binary")).mapInArrow(
        run, ", ".join(f"{name} long" for name in names))


def cutoff(rows: DataFrame, key: Column, wanted: int) -> tuple[int, int, int]:
    """The value of the whole-numbered `key` at place `wanted` of its ascending order.

    Also how many rows have a smaller value, and how many that one.
    """
    low, high = rows.agg(F.min(key), F.max(key)).first()
    while low < high:
        tried = sorted({low + (high - low) * i // (COUNTED + 1) for i in range(1, COUNTED + 1)})
        counts = rows.agg(*(F.count_if(key <= value) for value in tried)).first()
        for value, count in zip(tried, counts):
            if count >= wanted:
                high = value
                break
            low = value + 1
    return low, *rows.agg(F.count_if(key < low), F.count_if(key == low)).first()


def first_rows(rows: DataFrame, order: list[Column], wanted: int) -> Column:
    """The condition that exactly the first `wanted` rows meet, by whole-numbered keys that tell all rows apart."""
    chosen, tied = F.lit(False), F.lit(True)
    for key in order:
        if not wanted:
            return chosen
        value, before, equal = cutoff(rows.filter(tied), key, wanted)
        chosen, tied, wanted = chosen | (tied & (key < value)), tied & (key == value), wanted - before
        if equal == wanted:
            break
    return chosen | tied if wanted else chosen


def rank(docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7,
         buckets: int = BUCKETS, longest: int = LONGEST, least_words: int = LEAST_WORDS) -> DataFrame:
    """One row for each row of `docs` (doc_id, text): how it fares in a draw towards `target` (text).

    Returns doc_id, n_features, weight, score and rank. Of the documents with
    `least_words` words or more `percent` per cent, rounded down, are drawn and
    ranked from 1; the others have no rank. Equal scores go by doc_id, rows without
    one last, and rows that repeat an id in any order.

    Null and empty texts have no runs, the weight 0 and no rank. Without a target all
    weights are nearly equal, and the draw is an even one. Runs repeat as they do in
    the text, however long it is.
    """
    rows = docs if ROW in docs.columns else docs.withColumn(ROW, F.monotonically_increasing_id())
    gains = bucket_gains(bucket_counts(target, buckets, longest), bucket_counts(docs, buckets, longest))
    scored = stored(weigh(rows, gains, longest).withColumn("score", F.col("weight") + noise(seed)), "sample-scores")
    able = scored.filter(F.col("n_words") >= least_words)
    order = [-F.col("score"), F.col("doc_id").isNull().cast("int"), F.coalesce("doc_id", F.lit(0)), F.col(ROW)]
    drawn = (F.col("n_words") >= least_words) & first_rows(able, order, able.count() * percent // 100)
    ranked = in_order(scored.filter(drawn).repartitionByRange(*order).sortWithinPartitions(*order),
                      "sample-ranks", "rank")
    rest = scored.filter(~drawn).withColumn("rank", F.lit(None).cast("long"))
    carried = [ROW] if ROW in docs.columns else []
    return ranked.unionByName(rest).select("doc_id", *SCORED, *carried)


def draw(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The drawn rows of `docs` with all their columns; `options` are those of `rank`."""
    known = numbered(docs, "sample-rows")
    drawn = rank(known.select("doc_id", ROW, "text"), target, **options).filter("rank is not null")
    return known.join(drawn.select(ROW), ROW, "left_semi").select(*docs.columns)
