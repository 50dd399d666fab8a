"""Order-dependent window work over long, possibly skewed sequences.

A vessel's track can hold a large share of all rows, so a window partitioned
by vessel alone would put it in one task. These helpers split each sequence
into time buckets: the heavy per-row work runs inside ``(keys, bucket)``
partitions, and only one summary row per bucket crosses bucket boundaries.
The result equals the plain window over ``keys``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def deal(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with rows of equal ``keys`` together, in as many partitions as the session shuffles to.

    Naming the number keeps Spark from merging partitions by their packed size: once
    sorted, rows take about twenty times as much memory.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def bucketed_lead(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str],
                  bucket: str = "bucket", prefix: str = "next_") -> DataFrame:
    """Add ``prefix + c``: the value of ``c`` on the next row of the same ``keys`` by ``order``.

    ``order`` must be unique within ``keys`` and the bucket must be a
    non-decreasing function of it. The last row of a sequence gets nulls, and
    ``prefix + order`` tells a missing next row from a null value.
    """
    keys = list(keys)
    local = Window.partitionBy(*keys, bucket).orderBy(order)
    by_bucket = Window.partitionBy(*keys).orderBy(bucket)
    wanted = [order] + [c for c in cols if c != order]
    out = df
    for c in wanted:
        out = out.withColumn(f"_ln_{c}", F.lead(c).over(local))
    firsts = (df.groupBy(*keys, bucket)
                .agg(F.min(F.struct(*wanted)).alias("_first"))
                .select(*keys, bucket, F.lead("_first").over(by_bucket).alias("_nb")))
    out = out.join(firsts, [*keys, bucket], "left")
    has_local = F.col(f"_ln_{order}").isNotNull()
    for c in wanted:
        out = out.withColumn(prefix + c, F.when(has_local, F.col(f"_ln_{c}"))
                             .otherwise(F.col("_nb")[c]))
    return out.drop("_nb", *[f"_ln_{c}" for c in wanted])


def bucketed_row_number(df: DataFrame, keys: Sequence[str], order: str, name: str,
                        bucket: str = "bucket") -> DataFrame:
    """Add ``name``: the 1-based position of each row within ``keys`` by ``order``."""
    keys = list(keys)
    counts = (df.groupBy(*keys, bucket).agg(F.count(F.lit(1)).alias("_n"))
                .select(*keys, bucket,
                        F.coalesce(F.sum("_n").over(
                            Window.partitionBy(*keys).orderBy(bucket)
                            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
                        .alias("_before")))
    local = Window.partitionBy(*keys, bucket).orderBy(order)
    return (df.withColumn("_rn", F.row_number().over(local))
              .join(counts, [*keys, bucket])
              .withColumn(name, (F.col("_before") + F.col("_rn")).cast("int"))
              .drop("_rn", "_before"))


def bucketed_running_sum(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str,
                         bucket: str = "bucket") -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same ``keys`` up to this one by ``order``."""
    keys = list(keys)
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    before = (df.groupBy(*keys, bucket).agg(F.sum(value).alias("_sum"))
              .select(*keys, bucket, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")))
    local = Window.partitionBy(*keys, bucket).orderBy(order)
    return (df.withColumn("_local", F.sum(value).over(local)).join(before, [*keys, bucket])
            .withColumn(out, F.col("_before") + F.col("_local")).drop("_before", "_local"))


def bucketed_last_before(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                         out: str, bucket: str = "bucket", descending: bool = False) -> DataFrame:
    """Add ``out``: the last non-null ``value`` on an earlier row of the same ``keys``.

    Rows are ordered by ``order`` (reversed when ``descending``, which turns
    this into "first non-null value on a later row"). This is an as-of
    lookup: rows carrying ``value`` are the reference points, rows without
    it are the probes. The bucket must be non-decreasing along ``order``.
    """
    keys, order = list(keys), list(order)
    sort = [F.col(c).desc() for c in order] if descending else [F.col(c) for c in order]
    bsort = F.col(bucket).desc() if descending else F.col(bucket)
    before = Window.partitionBy(*keys, bucket).orderBy(*sort) \
        .rowsBetween(Window.unboundedPreceding, -1)
    local = df.withColumn("_local", F.last(value, ignorenulls=True).over(before))
    marked = F.when(F.col(value).isNotNull(), F.struct(*order, F.col(value).alias("_v")))
    pick = F.min(marked) if descending else F.max(marked)
    carry = (df.groupBy(*keys, bucket).agg(pick.alias("_edge"))
             .select(*keys, bucket, F.last(F.col("_edge")["_v"], ignorenulls=True).over(
                 Window.partitionBy(*keys).orderBy(bsort)
                 .rowsBetween(Window.unboundedPreceding, -1)).alias("_carry")))
    return (local.join(carry, [*keys, bucket], "left")
            .withColumn(out, F.coalesce(F.col("_local"), F.col("_carry")))
            .drop("_local", "_carry"))
