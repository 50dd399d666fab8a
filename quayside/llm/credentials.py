"""Secret scan: which passwords, keys and tokens does a text hold, and are they live?

Candidates are found text by text. Whether one looks live is then told by who else has
it: an example from a manual is copied by many owners, a real credential stays with
its own. So every candidate's hash is counted over the whole corpus by distinct
owners and repositories. The secrets themselves are never stored.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.storage import ROW, stored



class Kind(NamedTuple):
    """A pattern, the group that holds the secret, the fewest characters of that group, and
    texts in lower case of which every match holds one (none: it has no white space)."""

    pattern: re.Pattern
    group: int
    least: int
    hints: tuple[str, ...] = ()


#: Kinds that always count, in the order in which they are listed.
BASE = {
    "assign": Kind(re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.IGNORECASE | re.ASCII), 2, 6, ("passw", "secret", "token", "apikey", "api_key")),
    "access": Kind(re.compile(r"AKIA[A-Z0-9]+"), 0, 20, ("akia",)),
    "hex": Kind(re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}"), 0, 24),
}
#: Kinds that count only where they look live.
WIDER = {
    "url": Kind(re.compile(r"[a-z]://[^\s/:@]+:([^\s/:@]+)@"), 1, 6, ("://",)),
    "private": Kind(re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----([^-]+)"), 1, 40, ("private key",)),
    "random": Kind(re.compile(r"(?<![A-Za-z0-9_])[A-Za-z0-9_]{20,}"), 0, 20),
}
KINDS = [*BASE, *WIDER]

#: Bits for each character, and digits, from which a secret looks random; and the owners of a live one at most.
LEAST_BITS = 3.0
LEAST_DIGITS = 3
MOST_OWNERS = 2
#: A value counts as crowded beyond one part in so many of all candidates, so there are at most as many.
CROWDED = 10_000

SPANS = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()),
                            ("random", pa.bool_()), ("value", pa.binary())]))


def looks_random(value: str) -> bool:
    """Whether the characters are as mixed as in a generated key."""
    bits = sum(n * math.log2(len(value) / n) for n in Counter(value).values())
    return bits >= LEAST_BITS * len(value) and sum(map(str.isdigit, value)) >= LEAST_DIGITS


def _outside(spans: list[tuple]) -> Callable[[re.Match], bool]:
    """A test of whether a match shares no character with any of `spans`."""
    ordered = sorted(span[:3] for span in spans)
    starts, reach = [start for start, *_ in ordered], list(accumulate((end for *_, end in ordered), max))

    def test(match: re.Match) -> bool:
        before = bisect_left(starts, match.end())
        return not before or reach[before - 1] <= match.start()
    return test


def candidates(text: str) -> list[tuple[int, int, int, bool, bytes]]:
    """(start, number in KINDS, end, random, hash) of every match, in order.

    Characters count from 0, and the end is exclusive. Matches of one kind never
    overlap; those of the wider kinds look random and overlap no other.
    """
    lower, unbroken = text.lower(), max(map(len, text.split()), default=0)
    found = []
    for number, (name, kind) in enumerate((BASE | WIDER).items()):
        if not (any(hint in lower for hint in kind.hints) if kind.hints else unbroken >= kind.least):
            continue
        free = _outside(found) if name in WIDER else lambda match: True
        matches = [(m, m[kind.group]) for m in kind.pattern.finditer(text) if len(m[kind.group]) >= kind.least]
        for match, value in matches:
            random = looks_random(value)
            if name in BASE or (random and free(match)):
                found.append((match.start(), number, match.end(), random, hashlib.sha256(value.encode()).digest()))
    return sorted(found)


def find(docs: DataFrame, owner: str, repository: str) -> DataFrame:
    """Rows (doc_id, ROW, owner, repository, spans): the candidates of every text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("start", "kind", "end", "random", "value"), span)) for span in candidates(text or "")]
                     for text in batch.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(spans, SPANS)],
                                             ["doc_id", "owner", "repository", "spans"])
    found = docs.select("doc_id", F.col(owner).cast("string"), F.col(repository).cast("string"), "text").mapInArrow(
        run, "doc_id long, owner string, repository string, spans array<struct<"
             "start: long, kind: int, end: long, random: boolean, value: binary>>")
    return stored(found.withColumn(ROW, F.monotonically_increasing_id()), "secret-candidates")


def ownership(found: DataFrame) -> DataFrame:
    """Rows (value, n, owners, repositories): how many candidates, owners and their repositories have each value."""
    each = found.select("owner", "repository", F.explode("spans.value").alias("value"))
    by_repository = each.groupBy("value", "owner", "repository").agg(F.count("*").alias("n"))
    by_owner = by_repository.groupBy("value", "owner").agg(F.sum("n").alias("n"), F.count("*").alias("repositories"))
    return stored(by_owner.groupBy("value").agg(
        F.sum("n").alias("n"), F.count("*").alias("owners"), F.sum("repositories").alias("repositories")), "secret-owners")


def scan(docs: DataFrame, owner: str = "owner", repository: str = "repository") -> DataFrame:
    """One row for each row of `docs`: doc_id, and `spans`, the secrets in its text in order.

    A span has start, kind, end (exclusive, in characters), owners and repositories
    (how many hold the same secret) and live: whether it looks random and at most
    `MOST_OWNERS` have it. Base kinds are listed in any case, the wider ones only if
    live. `owner` and `repository` name the columns that say whose text it is and
    from which collection.

    Null and empty texts have no spans. Rows that repeat a doc_id, or lack one, are
    scanned one by one. Texts without an owner count as one owner's.
    """
    found = find(docs, owner, repository)
    owners = ownership(found)
    total = owners.agg(F.sum("n")).first()[0] or 0
    each = found.select("doc_id", ROW, F.explode("spans").alias("span")).withColumn("value", F.col("span.value"))
    # few values can be crowded, so these are sent to all tasks; the others are dealt out by value
    crowded = F.broadcast(owners.filter(F.col("n") * CROWDED > total))
    others = each.join(crowded, "value", "left_anti").join(owners.filter(F.col("n") * CROWDED <= total), "value")
    known = each.join(crowded, "value").unionByName(others)
    live = F.col("span.random") & (F.col("owners") <= MOST_OWNERS)
    span = F.struct("span.start", "span.kind", "span.end", "owners", "repositories", live.alias("live"))
    listed = known.filter((F.col("span.kind") < len(BASE)) | live).groupBy(ROW).agg(
        F.array_sort(F.collect_list(span)).alias("spans"))
    with_any = F.size("spans") > 0
    return (found.filter(with_any).drop("spans").join(listed, ROW, "left")
            .select("doc_id", F.coalesce("spans", F.array().cast(listed.schema["spans"].dataType)).alias("spans"))
            .unionByName(found.filter(~with_any).select(
                "doc_id", F.array().cast(listed.schema["spans"].dataType).alias("spans"))))


def listing(spans: Column) -> Column:
    """The spans as kind:start:end, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
