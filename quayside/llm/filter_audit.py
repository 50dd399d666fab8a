"""Filter interaction audit: what does each filter remove, in every order of all filters?

Filters overlap, so what one removes depends on those before it. Every document is
reduced to the set of filters that it fails. How many documents of a part pass all
filters of a set then gives each figure of each order, without filtering anything
again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm import term_matrix
from quayside.llm.storage import stored

#: Fewest words; per cent of them that must be distinct; per cent of capitals allowed; barred symbols.
LEAST_WORDS = 200
LEAST_DISTINCT = 50
MOST_CAPITALS = 2
SYMBOLS = "[#$%&*|]"

FILTERS = "ABCDE"
SETS = 1 << len(FILTERS)
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def failures(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, part, digest, failed): the filters A to D that each text fails, as bits of a number.

    Sums of a document's row in the term matrix tell how many words it has, and the
    number of its entries how many are distinct.
    """
    text = F.coalesce("text", F.lit(""))
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    about = F.struct("doc_id", F.coalesce("source", F.lit("")).alias("part"),
                     F.unhex(F.sha2(text, 256)).alias("digest"),
                     (100 * capitals.cast("long") > MOST_CAPITALS * F.length(text)).alias("capitals"),
                     text.rlike(SYMBOLS).alias("symbols"))
    matrix, _ = term_matrix.build(docs, about)
    few = F.col("n_words") < LEAST_WORDS
    repeated = 100 * F.col("n_distinct") < LEAST_DISTINCT * F.col("n_words")
    fails = (few, repeated, F.col("capitals"), F.col("symbols"))
    bits = [F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(fails)]
    return term_matrix.row_sums(matrix).select(
        "doc_id", "part", "digest", sum(bits[1:], bits[0]).alias("failed"))


def patterns(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows (part, failed, n, good, toxic): the documents that fail exactly these filters.

    The first document of each text passes filter E and its copies fail it. Copies fail
    the same other filters, so it is enough to count all rows and the first ones: no
    text's copies ever have to come together.
    """
    marks = labels.filter("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    found = failures(docs)
    named = found.filter("doc_id is not null").join(marks, "doc_id", "left")
    nameless = found.filter("doc_id is null").withColumns(
        {"good": F.lit(False), "toxic": F.lit(False)})
    rows = stored(named.unionByName(nameless).select(
        "doc_id", "part", "digest", "failed", F.coalesce("good", F.lit(False)).cast("int").alias("good"),
        F.coalesce("toxic", F.lit(False)).cast("int").alias("toxic")), "filter-failures")

    copy = 1 << FILTERS.index("E")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "part", "failed", "good", "toxic")
    first = rows.groupBy("digest").agg(F.min(order).alias("first")).select("first.*")
    count = lambda some, failed, sign: some.groupBy("part", failed.alias("failed")).agg(
        (F.count("*") * sign).alias("n"), (F.sum("good") * sign).alias("good"), (F.sum("toxic") * sign).alias("toxic"))
    failed = F.col("failed")
    return (count(rows, failed + copy, 1).unionByName(count(first, failed + copy, -1))
            .unionByName(count(first, failed, 1)).groupBy("part", "failed")
            .agg(*(F.sum(c).alias(c) for c in ("n", "good", "toxic"))))


def figures(passing: list[int], good: list[int], toxic: list[int]) -> Iterator[tuple]:
    """filter_order, step and `COUNTS` for every step of every order.

    Each list gives, for every set of filters as a number, the documents that pass all of them.
    """
    everything = SETS - 1
    own = [1 << i for i in range(len(FILTERS))]

    def over_all_orders(bit: int) -> int:
        without = [s for s in range(SETS) if not s & bit]
        orders = lambda s: factorial(s.bit_count()) * factorial(len(FILTERS) - 1 - s.bit_count())
        return sum(orders(s) * (passing[s] - passing[s | bit]) for s in without)
    shares = {bit: over_all_orders(bit) for bit in own}
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, bit in enumerate((own[i] for i in order), 1):
            after = before | bit
            removed = passing[before] - passing[after]
            yield ("".join(FILTERS[i] for i in order), step, passing[after], removed,
                   passing[0] - passing[bit] - removed, passing[everything ^ bit] - passing[everything],
                   good[before] - good[after], toxic[before] - toxic[after], shares[bit])
            before = after


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each part (source) of `docs`, order of the filters and step in it.

    Returns part, filter_order, step and, counting documents of the part, `COUNTS`:
    kept after the step, removed by it, redundant (fail its filter but were gone
    already), unique_fails (fail its filter only), good_lost and toxic_lost (removed
    and so labelled), and shapley, which sums what the filter removes over all orders.

    A null source is the empty one, and a null text is empty: it has too few words
    and equals other empty texts. Of rows with equal texts all but the one with the
    smallest doc_id are copies, also where an id is repeated; rows without an id come
    last and have no label. Labels that repeat an id count if any of them does. An
    empty table has no parts.
    """
    passes = lambda column: F.array(*(
        F.coalesce(F.sum(F.when(F.col("failed").bitwiseAND(F.lit(s)) == 0, F.col(column))), F.lit(0))
        for s in range(SETS)))
    sums = patterns(docs, labels).groupBy("part").agg(*(passes(c).alias(c) for c in ("n", "good", "toxic")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, *counts in batch.itertuples(index=False):
                rows = pd.DataFrame(figures(*(list(map(int, c)) for c in counts)),
                                    columns=["filter_order", "step", *COUNTS])
                rows.insert(0, "part", part)
                yield rows
    return sums.mapInPandas(run, "part string, filter_order string, step int, "
                            + ", ".join(f"{c} long" for c in COUNTS))
