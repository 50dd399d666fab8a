"""Exact duplicates: equal texts, whatever their white space, become one.

Copies are first combined where they are read, then within salted digest
groups, so that a text which makes up a third of the corpus reaches the last
step as a few rows. The whole text is part of the key at each step: texts are
equal because their characters are, the digest only spreads them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.storage import ROW, numbered, row_order

#: Parts into which the copies of one text are dealt before they are combined.
SALTS = 16

ADDED = ["keep_id", "group_size", "kept", "text_sha256"]


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one blank; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def mark_duplicates(docs: DataFrame) -> DataFrame:
    """Every row of `docs` with the group of equal texts that it belongs to.

    Adds `keep_id` (smallest doc_id of the group), `group_size` (rows),
    `kept` (true for the row that stays) and `text_sha256` (hex digest of the
    normalised text). Columns of the input with these names are replaced.

    Null and empty texts are equal to each other. One row of each group stays,
    also where doc_ids are missing or repeated: the first with the smallest
    doc_id. An empty table gives an empty result. Long texts are only ever
    compared and hashed, never split.
    """
    content = normalised(F.col("text"))
    docs = docs.drop(*ADDED)
    known = numbered(docs, "exact-rows")
    rows = known.select("doc_id", ROW, content.alias("content")).select(
        "doc_id", "content", row_order().alias("_first"), F.unhex(F.sha2("content", 256)).alias("digest"),
        F.pmod(F.xxhash64(ROW), F.lit(SALTS)).alias("salt"))
    salted = rows.groupBy("digest", "salt", "content").agg(
        F.min("doc_id").alias("keep_id"), F.min("_first").alias("_first"), F.count("*").alias("group_size"))
    groups = salted.groupBy("digest", "content").agg(
        F.min("keep_id").alias("keep_id"), F.min("_first").alias("_first"), F.sum("group_size").alias("group_size"))
    groups = groups.select(F.lower(F.hex("digest")).alias("text_sha256"), "keep_id", "_first", "group_size")
    return (known.withColumn("text_sha256", F.sha2(content, 256))
            .join(groups, "text_sha256")
            .withColumn("kept", row_order() == F.col("_first"))
            .select(*docs.columns, *ADDED))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that stay, with the columns of `docs` as they are."""
    aside = {c: f"_given_{c}" for c in docs.columns if c.lower() in ADDED}
    kept = mark_duplicates(docs.withColumnsRenamed(aside)).filter("kept")
    return kept.select(*[F.col(aside.get(c, c)).alias(c) for c in docs.columns])
