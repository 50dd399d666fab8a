"""Toxicity scores from the character n-grams of a text.

A linear classifier over the presence of n-grams, each scaled by its naive Bayes
log-count ratio: how much likelier a toxic text is to hold it than another one.
The ratios come from a bounded sample of the labelled rows, and on the same rows the
weights are fitted by logistic regression.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.storage import stored

#: Characters of an n-gram, short ones for word stems and long ones for whole words, and
#: hash buckets (a power of two) that n-grams fall into.
LENGTHS = (5, 7)
BUCKETS = 1 << 22
#: N-grams with the most telling ratios that the classifier uses, and texts each must be in.
FEATURES = 4096
LEAST_TEXTS = 5
#: Labelled rows at most from which the classifier learns, up to half of them toxic, drawn by a hash of their ids.
FIT_ROWS = 20_000
#: Score from which a text counts as toxic.
THRESHOLD = 0.7

_SPREAD = np.uint32(0x9E3779B1)
_STEP = np.uint32(0x01000193)


class Model(NamedTuple):
    """Buckets in ascending order, the weight of each (ratio included), and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float


def grams(text: str | None, lengths: tuple[int, ...] = LENGTHS) -> np.ndarray:
    """The bucket of every n-gram of the lower-cased text, one length after the other.

    White space counts as one blank character by character, and the text stands
    between two blanks, so that n-grams tell where words begin and end.
    """
    codes = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le"), dtype="<u4").copy()
    codes[codes <= 32] = 32
    found = []
    for length in lengths:
        n = max(len(codes) - length + 1, 0)
        part = codes[:n].copy()
        for k in range(1, length):
            part *= _STEP
            part ^= codes[k:n + k]
        part *= _SPREAD
        found.append(part >> np.uint32(33 - BUCKETS.bit_length()))
    return np.concatenate(found)


def _class_counts(rows: DataFrame) -> DataFrame:
    """Rows (bucket, clean, toxic): the texts of each class that hold an n-gram of the bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), dtype=np.int32)
        for batch in batches:
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
                counts[toxic][np.unique(grams(text))] += 1
        held = np.flatnonzero(counts.any(axis=0))
        for at in range(0, len(held), 100_000):
            part = held[at:at + 100_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part), *(pa.array(c[part].astype(np.int64)) for c in counts)],
                ["bucket", "clean", "toxic"])
    found = rows.select("text", "toxic").mapInArrow(run, "bucket long, clean long, toxic long")
    return found.groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def _held(rows: DataFrame, buckets: np.ndarray) -> DataFrame:
    """Rows (toxic, at): the places in `buckets` of the n-grams that each text holds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.full(BUCKETS, -1, dtype=np.int16)
        known[buckets] = np.arange(len(buckets))
        for batch in batches:
            at = [np.unique(known[grams(x)]) for x in batch.column(0).to_pylist()]
            at = [x[x >= 0].astype(np.int32) for x in at]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(at, pa.list_(pa.int32()))], ["toxic", "at"])
    return rows.select("text", "toxic").mapInArrow(run, "toxic int, at array<int>")


def _fit(at: list[np.ndarray], toxic: np.ndarray, ratios: np.ndarray, steps: int = 300,
         decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression, by gradient steps with momentum.

    Both classes weigh the same, so that few toxic texts are enough to learn from.
    """
    column = np.concatenate([*at, np.zeros(0, dtype=np.int32)]).astype(np.int64)
    row = np.repeat(np.arange(len(at)), [len(x) for x in at])
    value, n = ratios[column], max(len(at), 1)
    share = n / 2 / np.maximum(np.bincount(toxic, minlength=2), 1)[toxic]
    size = np.sqrt(np.maximum(np.bincount(row, value ** 2, minlength=len(at)), 1))
    rate = 4 / (1 + np.mean(size ** 2))
    weights, speed = np.zeros(len(ratios) + 1), np.zeros(len(ratios) + 1)
    for _ in range(steps):
        ahead = weights + 0.95 * speed
        score = np.bincount(row, value * ahead[column], minlength=len(at)) + ahead[-1]
        off = 1 / (1 + np.exp(-np.clip(score, -40, 40))) - toxic
        off *= share
        slope = np.append(np.bincount(column, value * off[row], minlength=len(ratios)), off.sum()) / n
        slope[:-1] += decay * ahead[:-1]
        speed = 0.95 * speed - rate * slope
        weights += speed
    return weights[:-1], float(weights[-1])


def sample(known: DataFrame) -> DataFrame:
    """At most `FIT_ROWS` of the rows (doc_id, toxic): up to half of them toxic, the rest clean."""
    first = lambda rows, n: rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    toxic = stored(first(known.filter("toxic = 1"), FIT_ROWS // 2), "toxic-labels")
    return toxic.union(first(known.filter("toxic = 0"), FIT_ROWS - toxic.count()))


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """A model from the texts of `docs` (doc_id, text) that `labels` (doc_id, toxic) marks 0 or 1.

    Labels that are null, or without a text row, are left out; a null text is
    empty. Without any label of either class all scores are 0.5.
    """
    known = labels.filter("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int")).join(
        docs.select("doc_id"), "doc_id", "left_semi")
    marks = stored(sample(known), "labels")
    rows = docs.select("doc_id", "text").join(F.broadcast(marks), "doc_id")  # FIT_ROWS at most
    sizes = {r["toxic"]: r["count"] for r in marks.groupBy("toxic").count().collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not clean or not toxic:
        return Model(np.zeros(0, dtype=np.int64), np.zeros(0), 0.0)
    in_toxic, in_clean = (F.col("toxic") + 1) / (toxic + 2), (F.col("clean") + 1) / (clean + 2)
    ratio = F.log(in_toxic / in_clean)
    best = (_class_counts(rows).filter(F.col("clean") + F.col("toxic") >= LEAST_TEXTS)
            .select("bucket", ratio.alias("ratio"), ((in_toxic - in_clean) * ratio).alias("telling"))
            .orderBy(F.desc("telling"), "bucket").limit(FEATURES).toPandas().sort_values("bucket"))
    buckets, ratios = best["bucket"].to_numpy(), best["ratio"].to_numpy()
    held = _held(rows, buckets).toPandas()
    weights, intercept = _fit(list(held["at"]), held["toxic"].to_numpy(), ratios)
    return Model(buckets, weights * ratios, intercept)


def scores(text: Column, model: Model) -> Column:
    """From 0 to 1, higher where the text is likelier to be toxic.

    Null and empty texts get the score of a text without any telling n-gram.
    Every character of long texts counts.
    """
    @F.pandas_udf("double")
    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights = np.zeros(BUCKETS, dtype=np.float32)
        weights[model.buckets] = model.weights
        for part in texts:
            total = []
            for text in part:
                found = grams(text)
                found = np.unique(found[weights[found] != 0])
                total.append(weights[found].sum(dtype=np.float64) + model.intercept)
            yield 1 / (1 + np.exp(-np.clip(pd.Series(total, dtype="float64"), -40, 40)))
    return scored(text)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """`docs` with the `scores` of their texts as `score`. A column of that name is replaced."""
    return docs.drop("score").withColumn("score", scores(F.col("text"), model))


def drop_toxic(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of `docs` that score below `THRESHOLD`, with all their columns as they are."""
    return docs.filter(scores(F.col("text"), model) < THRESHOLD)
