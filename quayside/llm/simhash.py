"""Near duplicates by SimHash fingerprints.

Fingerprints that differ in at most d bits agree on at least some of the blocks
that they are cut into. They are joined on every choice of blocks that must
then be equal, and each candidate is checked by its Hamming distance. A block
shared by very many fingerprints is cut once more by the bits that it leaves
free, which bounds every group without losing a link.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.components import components
from quayside.llm.storage import ROW, numbered, row_order, stored

SEED = 42
#: Fingerprints sharing a block beyond which the block is cut further.
CROWDED = 1_000

ADDED = ["fingerprint", "component_id"]


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) \
        if len(words) >= shingle else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(x, SEED) for x in runs], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[at:at + 65_536].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """Rows (doc_id, bits) of every text; a text without words has 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            bits = [fingerprint(x.as_py(), shingle) for x in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.int64())],
                                             ["doc_id", "bits"])
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, bits long")


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _choices(positions: list[int], parts: int, max_bits: int) -> list[int]:
    """Masks of all but `max_bits` of the parts into which the positions are dealt."""
    part = [sum(1 << p for p in positions[i::parts]) for i in range(parts)]
    return [sum(x) for x in combinations(part, parts - max_bits)]


def _keys(masks: list[int]) -> Column:
    return F.array(*(F.col("bits").bitwiseAND(F.lit(_signed(m))) for m in masks))


def chain(nodes: np.ndarray, bits: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect what lies within `max_bits` of each other, and no more of them."""
    rest, bits = np.arange(len(nodes)), bits.view(np.uint64)  # signed counts leave out the sign
    while len(rest):
        front, rest = [rest[0]], rest[1:]
        while front and len(rest):
            at = front.pop()
            near = np.bitwise_count(bits[rest] ^ bits[at]) <= max_bits
            for other in rest[near]:
                yield int(nodes[at]), int(nodes[other])
            front.extend(rest[near])
            rest = rest[~near]


def near_links(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between nodes that connect all fingerprints within `max_bits`.

    `nodes` has rows (node, bits), one for each fingerprint. Two fingerprints
    within the distance are always connected, though not always directly.
    """
    masks = _choices(list(range(64)), max_bits + 3, max_bits)
    finer = [_choices([p for p in range(64) if not m >> p & 1], max_bits + 5, max_bits)
             for m in masks]
    keyed = nodes.select("node", "bits", F.posexplode(_keys(masks)).alias("choice", "key"))
    shared = keyed.groupBy("choice", "key").agg(F.count("*").alias("n")).filter("n > 1")
    members = stored(keyed.join(shared, ["choice", "key"]), "simhash-blocks")
    few = members.filter(F.col("n") <= CROWDED).select(
        "node", "bits", F.struct("choice", "key", F.lit(-1).alias("part"),
                                 F.lit(0).cast("long").alias("rest")).alias("block"))
    cut = F.array(*(F.array(*(F.lit(_signed(m)) for m in x)) for x in finer))
    many = members.filter(F.col("n") > CROWDED).select(
        "node", "bits", "choice", "key",
        F.posexplode(F.element_at(cut, F.col("choice") + 1)).alias("part", "mask")).select(
        "node", "bits", F.struct("choice", "key", "part",
                                 F.col("bits").bitwiseAND(F.col("mask")).alias("rest")).alias("block"))
    groups = few.union(many).groupBy(F.xxhash64("block").alias("spread"), "block").agg(
        F.collect_list("node").alias("nodes"), F.collect_list("bits").alias("bits")).filter(
        F.size("nodes") > 1).select("nodes", "bits")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {pair for n, b in zip(batch.column(0), batch.column(1))
                     for pair in chain(n.values.to_numpy(), b.values.to_numpy(), max_bits)}
            a, b = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())],
                                             ["a", "b"])
    return groups.mapInArrow(run, "a long, b long")


def mark_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Rows (doc_id, fingerprint, component_id), one for each row of `docs`.

    `component_id` is the smallest doc_id that can be reached from the row over
    fingerprints at most `max_bits` apart. Null and empty texts have the
    fingerprint zero and are linked like any other; a text with fewer words
    than `shingle` is one shingle. Rows without a doc_id are given a fingerprint
    but take part in no link. An empty table gives an empty result.
    """
    marked = stored(fingerprints(docs, shingle), "simhash")
    return marked.join(_groups(marked, max_bits), "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def _groups(marked: DataFrame, max_bits: int) -> DataFrame:
    """Rows (bits, component_id): the smallest doc_id that each fingerprint can reach."""
    nodes = marked.groupBy("bits").agg(F.min("doc_id").alias("node"))
    found = components(near_links(nodes.filter("node is not null"), max_bits))
    return stored(nodes.join(found, "node", "left").select(
        "bits", F.coalesce("component", "node").alias("component_id")), "simhash-groups")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One row of each group of near duplicates, with the columns of `docs`.

    It is the first row with the smallest doc_id. Rows are linked by their
    texts alone, so missing and repeated doc_ids change nothing else.
    """
    known = numbered(docs, "simhash-rows")
    marked = stored(fingerprints(known.select(F.col(ROW).alias("doc_id"), "text"), shingle), "simhash")
    groups = _groups(marked, max_bits)
    order = known.select(F.col(ROW), row_order().alias("_first"))
    firsts = marked.withColumnRenamed("doc_id", ROW).join(order, ROW).groupBy("bits").agg(
        F.min("_first").alias("_first")).join(groups, "bits").groupBy("component_id").agg(
        F.min("_first").alias("_first"))
    return known.withColumn("_first", row_order()).join(firsts, "_first", "left_semi").select(*docs.columns)
