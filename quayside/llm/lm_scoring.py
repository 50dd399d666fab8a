"""Language-model scores: how well does a small network guess each word of a text?

Tokens are words, pieces of long words, marks, and single characters in scripts
written without blanks; their hashes choose the embeddings. The network sees the
tokens on both sides of a gap and says how much likelier than usual a token is
there. With the token's share of the corpus this gives the log-probability of the
token in its place, summed over a text: its masked pseudo-likelihood. The network
learns by noise contrast, which needs no sum over the vocabulary.

Every text is trained on once. The texts are dealt to a few rounds; in each round
the partitions are trained side by side and their embeddings averaged.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Hash buckets of tokens; one more embedding stands for what lies beyond a text's ends.
BITS = 16
EDGE = 1 << BITS
#: Characters of a word after which its next token begins.
PIECE = 16
#: Tokens seen on each side, and numbers in an embedding.
SIDE, WIDTH = 5, 16
AROUND = [k for k in range(2 * SIDE + 1) if k != SIDE]
#: Rounds after which weights are averaged, tokens in a step, and noise tokens they share.
ROUNDS, BATCH, NOISE = 3, 1024, 32
RATE = 0.1
#: Texts that are cut into tokens together.
TOGETHER = 64

_MIX = np.random.default_rng(1).integers(1 << 62, 1 << 63, PIECE, dtype=np.uint64) | np.uint64(1)
#: Scripts without blanks between words: South-East Asian ones, kana and ideographs.
_UNSPACED = [(0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x9FFF),
             (0xF900, 0xFAFF), (0x20000, 0x2FFFF)]
BLANK, INNER, ALONE = 0, 1, 2


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """For each character: blank, part of a word, or a token of its own."""
    kinds = np.array([BLANK if chr(c).isspace() or c < 32 else INNER if unicodedata.category(chr(c))[0] in "LMN"
                      else ALONE for c in range(0x30000)], dtype=np.uint8)
    for first, last in _UNSPACED:
        kinds[first:last + 1] = ALONE
    return kinds


def tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every token of all texts in order, and how many each text has."""
    texts = [x or "" for x in texts]
    codes = np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le"), dtype="<u4")
    kinds = _kinds()[np.minimum(codes, 0x2FFFF)]
    inner, at = kinds == INNER, np.arange(len(codes), dtype=np.int32)
    place = at - np.maximum.accumulate(np.where(inner, 0, at + 1))
    place = np.where(inner, place, 0) % PIECE
    begins = np.flatnonzero((place == 0) & (kinds != BLANK))
    ends = np.cumsum([len(x) + 1 for x in texts])
    sizes = np.diff(np.searchsorted(begins, ends), prepend=0)
    if not len(begins):
        return np.zeros(0, dtype=np.int32), sizes
    mixed = np.add.reduceat((codes + np.uint64(1)) * _MIX[place] * (kinds != BLANK), begins)
    mixed = (mixed ^ mixed >> np.uint64(32)) * _MIX[0]
    return (mixed >> np.uint64(64 - BITS)).astype(np.int32), sizes


def _spaced(found: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tokens with edges before, between and after the texts, and each token's place there."""
    at = np.arange(len(found)) + SIDE * np.repeat(np.arange(1, len(sizes) + 1), sizes)
    row = np.full(len(found) + SIDE * (len(sizes) + 1), EDGE, dtype=np.int32)
    row[at] = found
    return row, at


def count_tokens(docs: DataFrame) -> np.ndarray:
    """How often each bucket's tokens occur in all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(EDGE, dtype=np.int64)
        for batch in batches:
            for at in range(0, len(batch), TOGETHER):
                counts += np.bincount(tokens(batch.column(0).slice(at, TOGETHER).to_pylist())[0], minlength=EDGE)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["bucket", "n"])
    found = docs.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(
        F.sum("n").alias("n")).toArrow()
    counts = np.zeros(EDGE, dtype=np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


class Network:
    """Embeddings of tokens as they are seen and as they are guessed, and weights of the places.

    `table` has both embeddings of each bucket side by side. `places` has a row for
    each place around the gap; the row of the gap itself is added whatever is seen.
    """

    def __init__(self, counts: np.ndarray) -> None:
        draw = np.random.default_rng(0)
        self.counts = counts
        self.table = draw.normal(0, 0.1, (EDGE + 1, 2 * WIDTH)).astype(np.float32)
        self.places = np.full((2 * SIDE + 1, WIDTH), 0.3, dtype=np.float32)

    def ahead(self, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The embeddings of the row's tokens, and what is expected at all but the outer ones.

        Both have one column for each token.
        """
        seen = np.ascontiguousarray(self.table[row].T)
        n = len(row) - 2 * SIDE
        hidden = np.repeat(self.places[SIDE][:, None], n, axis=1)
        for k in AROUND:
            hidden += seen[:WIDTH, k:k + n] * self.places[k][:, None]
        return seen, hidden

    def usual(self) -> np.ndarray:
        """The logarithm of each bucket's share of all tokens; unseen ones count as half a token."""
        return np.log((self.counts + 0.5) / (self.counts.sum() + 0.5 * EDGE))


class Trainer:
    """One partition's training of its own copy of a network."""

    def __init__(self, network: Network, seed: tuple[int, int]) -> None:
        self.table, self.places = network.table.copy(), network.places.copy()
        self.net = Network.__new__(Network)
        self.net.table, self.net.places = self.table, self.places
        self.sums, self.draw = np.cumsum(network.counts), np.random.default_rng(seed)
        self.squares = np.full_like(self.table, 1e-3)
        self.place_squares = np.full_like(self.places, 1e-3)
        self.touched = np.zeros(EDGE + 1, dtype=np.int64)

    def step(self, row: np.ndarray) -> None:
        """Moves the weights by one stretch of tokens, which has `SIDE` more at each end."""
        n = len(row) - 2 * SIDE
        real = (row[SIDE:SIDE + n] != EDGE).astype(np.float32)
        noise = np.searchsorted(self.sums, self.draw.integers(0, self.sums[-1], NOISE), side="right")
        seen, hidden = self.net.ahead(row)
        guess, other = seen[WIDTH:, SIDE:SIDE + n], self.table[noise, WIDTH:]
        bias = np.float32(np.log(NOISE))
        own = (1 / (1 + np.exp(bias - (hidden * guess).sum(axis=0))) - 1) * real
        off = other @ hidden
        np.exp(np.subtract(bias, off, out=off), out=off)
        off += 1
        np.divide(real, off, out=off)
        back = own * guess + other.T @ off
        slope = np.zeros((2 * WIDTH, len(row) + NOISE), dtype=np.float32)
        slope[WIDTH:, SIDE:SIDE + n] = own * hidden
        slope[WIDTH:, len(row):] = hidden @ off.T
        place_slope = np.empty_like(self.places)
        place_slope[SIDE] = back.sum(axis=1)
        for k in AROUND:
            place_slope[k] = (back * seen[:WIDTH, k:k + n]).sum(axis=1)
            slope[:WIDTH, k:k + n] += back * self.places[k][:, None]
        slope = np.ascontiguousarray(slope.T)
        every = np.concatenate([row, noise])
        order = np.argsort(every, kind="stable")
        ordered = every[order]
        first = np.flatnonzero(np.diff(ordered, prepend=-1))
        held, total = ordered[first], np.add.reduceat(slope[order], first, axis=0)
        self.touched[held] += np.diff(first, append=len(every))
        squares = self.squares[held] + total ** 2
        self.squares[held] = squares
        self.table[held] -= RATE * total / np.sqrt(squares)
        self.place_squares += place_slope ** 2
        self.places -= RATE / 4 * place_slope / np.sqrt(self.place_squares)

    def learn(self, texts: list[str | None]) -> None:
        found, sizes = tokens(texts)
        if len(found):
            row = _spaced(found, sizes)[0]
            for at in range(0, len(row) - 2 * SIDE, BATCH):
                self.step(row[at:at + BATCH + 2 * SIDE])


def of_round(docs: DataFrame, turn: int) -> DataFrame:
    """The texts that are trained on in a round; each row of `docs` is in one round."""
    return docs.filter(F.pmod(F.xxhash64("doc_id", "text"), F.lit(ROUNDS)) == turn).select("text")


def _train_round(docs: DataFrame, network: Network, turn: int) -> None:
    """Trains every partition on its texts of this round and averages the weights.

    An embedding is averaged over the partitions that moved it, by how often they did.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(network, (turn, TaskContext.get().partitionId()))
        for batch in batches:
            for at in range(0, len(batch), TOGETHER):
                trainer.learn(batch.column(0).slice(at, TOGETHER).to_pylist())
        held = np.flatnonzero(trainer.touched)
        places = np.zeros((2 * SIDE + 1, 2 * WIDTH), dtype=np.float32)
        places[:, :WIDTH] = trainer.places
        buckets = np.concatenate([held, EDGE + 1 + np.arange(len(places))])
        times = np.concatenate([trainer.touched[held], np.full(len(places), trainer.touched.sum())])
        values = np.concatenate([trainer.table[held], places])
        for at in range(0, len(buckets) if len(held) else 0, 10_000):
            part = slice(at, at + 10_000)
            yield pa.RecordBatch.from_arrays(
                [pa.array(buckets[part]), pa.array(times[part]),
                 *(pa.array(x) for x in np.ascontiguousarray(values[part].T))], names)
    names = ["bucket", "times", *(f"w{i}" for i in range(2 * WIDTH))]
    moved = of_round(docs, turn).mapInArrow(run, "bucket long, times long, " + ", ".join(f"{w} float" for w in names[2:]))
    found = moved.groupBy("bucket").agg(*(
        (F.sum(F.col(w) * F.col("times")) / F.sum("times")).cast("float").alias(w) for w in names[2:])).toArrow()
    if len(found):
        buckets = found["bucket"].to_numpy()
        values = np.stack([found[w].to_numpy() for w in names[2:]], axis=1)
        in_table = buckets <= EDGE
        network.table[buckets[in_table]] = values[in_table]
        network.places[buckets[~in_table] - EDGE - 1] = values[~in_table, :WIDTH]


def train(docs: DataFrame) -> Network:
    """A network trained on every token of `docs` (doc_id, text)."""
    network = Network(count_tokens(docs))
    for turn in range(ROUNDS):
        _train_round(docs, network, turn)
    return network


def score(docs: DataFrame, network: Network) -> DataFrame:
    """Rows (doc_id, n_tokens, log_likelihood, score), one for each row of `docs`.

    `log_likelihood` sums the log-probabilities of all tokens and `score` is their
    mean: nearer to 0 for texts like most of the corpus. Null and empty texts have
    no tokens, the sum 0 and a null score.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        usual = network.usual()
        for batch in batches:
            for start in range(0, len(batch), TOGETHER):
                part = batch.slice(start, TOGETHER)
                found, sizes = tokens(part.column(1).to_pylist())
                row, places = _spaced(found, sizes)
                logs = np.zeros(len(row))
                for at in range(0, len(row) - 2 * SIDE, BATCH):
                    seen, hidden = network.ahead(row[at:at + BATCH + 2 * SIDE])
                    n = hidden.shape[1]
                    logs[at + SIDE:at + SIDE + n] = (hidden * seen[WIDTH:, SIDE:SIDE + n]).sum(axis=0)
                sums = np.concatenate([[0], np.cumsum(logs[places] + usual[found])])
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes), pa.array(sums[ends] - sums[ends - sizes])],
                    ["doc_id", "n_tokens", "log_likelihood"])
    found = docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, log_likelihood double")
    return found.withColumn("score", F.try_divide("log_likelihood", "n_tokens"))
