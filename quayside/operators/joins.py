"""Join helpers: idempotent insert and upsert."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def insert_if_absent(target: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``target`` plus rows of ``new`` whose key is not in ``target``.

    The stored row always wins. ``new`` must already hold one row per key.
    """
    keys = list(keys)
    fresh = new.join(target.select(*keys), keys, "left_anti")
    return target.unionByName(fresh.select(*target.columns))


def upsert(target: DataFrame, new: DataFrame, keys: Sequence[str],
           new_cols: Sequence[str], defaults: dict | None = None) -> DataFrame:
    """Insert or overwrite: for keys in ``new`` its values win, even when null.

    Columns of ``target`` missing from ``new_cols`` keep the stored value, or
    take ``defaults[c]`` for inserted rows.
    """
    keys = list(keys)
    defaults = defaults or {}
    t = target.withColumn("_in_target", F.lit(True))
    n = new.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in new_cols]) \
        .withColumn("_in_new", F.lit(True))
    joined = t.join(n, keys, "full_outer")
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in new_cols:
            out.append(F.when(F.col("_in_new").isNotNull(), F.col(f"_new_{c}"))
                       .otherwise(F.col(c)).alias(c))
        else:
            fallback = defaults.get(c)
            value = F.col(c) if fallback is None else \
                F.when(F.col("_in_target").isNotNull(), F.col(c)).otherwise(fallback)
            out.append(value.alias(c))
    return joined.select(*out)
