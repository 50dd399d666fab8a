"""Licence scan: which licences does a text name or quote, and where?

Every pair of neighbouring words is looked up in the known phrases. A hit at word
p of the text and word t of the phrase votes for the diagonal p - t, which is where
the phrase would start. Votes of diagonals next to each other are merged, so that a
quote with a word more or less still counts, and the pairs that they cover are
counted. Of a whole licence text any passage is enough.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Short names of licences; each place where their words stand in a row counts.
NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

#: Notices by which texts are licensed, in lower case and without punctuation.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this "
    "software and associated documentation files": "mit",
    "you may not use this file except in compliance with the license": "apache",
    "this program is free software you can redistribute it and or modify it under the terms "
    "of the gnu general public license": "gpl",
    "redistribution and use in source and binary forms with or without modification are "
    "permitted provided that the following conditions are met": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or "
    "without fee is hereby granted": "isc",
    "subject to the terms of the mozilla public license": "mpl",
    "gnu lesser general public license": "lgpl",
    "licensed under cc by 4 0": "cc-by",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "all rights reserved": "all-rights-reserved",
}

#: Whole licence texts, of which any passage counts.
TEXTS = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software "
    "and associated documentation files the software to deal in the software without restriction "
    "including without limitation the rights to use copy modify merge publish distribute sublicense "
    "and or sell copies of the software and to permit persons to whom the software is furnished to "
    "do so subject to the following conditions the above copyright notice and this permission notice "
    "shall be included in all copies or substantial portions of the software the software is provided "
    "as is without warranty of any kind express or implied including but not limited to the warranties "
    "of merchantability fitness for a particular purpose and noninfringement in no event shall the "
    "authors or copyright holders be liable for any claim damages or other liability whether in an "
    "action of contract tort or otherwise arising from out of or in connection with the software or "
    "the use or other dealings in the software": "mit",
    "permission to use copy modify and or distribute this software for any purpose with or without fee "
    "is hereby granted provided that the above copyright notice and this permission notice appear in "
    "all copies the software is provided as is and the author disclaims all warranties with regard to "
    "this software including all implied warranties of merchantability and fitness in no event shall "
    "the author be liable for any special direct indirect or consequential damages or any damages "
    "whatsoever resulting from loss of use data or profits whether in an action of contract negligence "
    "or other tortious action arising out of or in connection with the use or performance of this "
    "software": "isc",
}

#: Words without which a notice would be another licence's.
TELLING = {"lgpl": "lesser", "mpl": "mozilla", "cc-by": "by", "cc-by-sa": "sa", "cc-by-nc": "nc"}

#: Words by which merged diagonals may differ.
NEAR = 2
#: Pairs of a passage; the share of them, or of a notice's, that may be missing, and how many may
#: in any case. Notices with fewer than `LEAST_PAIRS` must be complete.
PASSAGE = 24
MISSING_SHARE, MISSING = 0.15, 2
LEAST_PAIRS = 4

ADDED = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]


class Phrase(NamedTuple):
    label: str
    words: list[str]
    exact: bool


def known_phrases() -> list[Phrase]:
    return [Phrase(label, text.split(), exact)
            for table, exact in ((NAMES, True), (NOTICES, False), (TEXTS, False)) for text, label in table.items()]


def words(text: Column) -> Column:
    """The lower-cased runs of letters and digits; characters beyond ASCII count as letters."""
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.filter(parts, lambda w: w != "")


def _pairs(of: str) -> Column:
    return F.transform(F.slice(of, 1, F.greatest(F.size(of) - 1, F.lit(0))),
                       lambda w, i: F.xxhash64(w, F.get(of, i + 1)))


def places(docs: DataFrame, phrases: list[Phrase]) -> DataFrame:
    """Rows (doc_id, label, exact, start, covered): where phrases stand in each text.

    Phrases have two words or more. Of an exact phrase every word must be there in
    a row; others may lack a few pairs of words. `covered` is the share of pairs
    found, in long phrases that of the best passage. Where phrases begin at about
    the same word, those with the most pairs count.
    """
    def telling(phrase: Phrase) -> int | None:
        word = None if phrase.exact else TELLING.get(phrase.label)
        return phrase.words.index(word) if word in phrase.words else None
    known = docs.sparkSession.createDataFrame(
        [(i, p.label, p.exact, p.words, telling(p), min(len(p.words) - 1, len(p.words) if p.exact else PASSAGE))
         for i, p in enumerate(phrases)],
        "phrase int, label string, exact boolean, words array<string>, telling int, wanted int")
    spots = known.select("phrase", F.posexplode(_pairs("words")).alias("at", "pair"))
    pairs = docs.select("doc_id", words(F.col("text")).alias("words")).select(
        "doc_id", F.posexplode(_pairs("words")).alias("place", "pair"))
    votes = pairs.join(F.broadcast(spots), "pair").groupBy(
        "doc_id", "phrase", (F.col("place") - F.col("at")).alias("start")).agg(F.collect_set("at").alias("own"))
    around = Window.partitionBy("doc_id", "phrase").orderBy("start").rangeBetween(-NEAR, NEAR)
    lacking = F.when(F.col("exact") | (F.col("wanted") < LEAST_PAIRS), 0).otherwise(
        F.greatest(F.lit(MISSING), F.floor(F.col("wanted") * MISSING_SHARE)))
    near = votes.withColumn("near", F.array_distinct(F.flatten(F.collect_list("own").over(around)))).join(
        F.broadcast(known.drop("words")), "phrase").withColumn("least", F.col("wanted") - lacking)
    merged = near.withColumn("at", F.when(F.col("exact"), F.col("own")).otherwise(F.col("near"))).filter(
        (F.size("at") >= F.col("least")) & (F.col("telling").isNull() | F.exists(
            "at", lambda x: x.isin(F.col("telling") - 1, F.col("telling")))))
    passage = F.array_max(F.transform("at", lambda p: F.size(F.filter(
        "at", lambda x: (x >= p) & (x < p + F.col("wanted"))))))
    rivals = Window.partitionBy("doc_id", "exact").orderBy("start").rangeBetween(-NEAR, NEAR)
    found = merged.withColumn("n", passage).filter("n >= least").withColumn("most", F.max("n").over(rivals))
    return found.filter("exact or n = most").select(
        "doc_id", "label", "exact", "start", (F.col("n") / F.col("wanted")).alias("covered"))


def scan(docs: DataFrame, phrases: list[Phrase] | None = None) -> DataFrame:
    """One row for each row of `docs`: doc_id, and what the scan finds in its text.

    `n_words` counts words; `n_base` the places of exact phrases, `first_word` and
    `last_word` the first and last of them (words from 0, null without any).
    `base_labels` are the exact phrases' labels and `labels` all of them, sorted and
    comma-joined, empty without any. `score` is the largest covered share.

    Null and empty texts have no words. Rows that share a doc_id, or have none,
    are given what is found in any of them.
    """
    found = places(docs, phrases or known_phrases())
    named = lambda column: F.array_join(F.array_sort(F.collect_set(column)), ",")
    base = lambda column: F.when(F.col("exact"), F.col(column))
    marks = found.groupBy("doc_id").agg(
        F.count(base("start")).alias("n_base"),
        F.min(base("start")).cast("long").alias("first_word"),
        F.max(base("start")).cast("long").alias("last_word"),
        named(base("label")).alias("base_labels"), named("label").alias("labels"),
        F.max("covered").alias("score")).withColumnRenamed("doc_id", "found_in")
    sizes = docs.select("doc_id", F.size(words(F.col("text"))).cast("long").alias("n_words"))
    return sizes.join(marks, F.col("doc_id").eqNullSafe(F.col("found_in")), "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        *(F.coalesce(c, F.lit("")).alias(c) for c in ("base_labels", "labels")),
        F.coalesce("score", F.lit(0.0)).alias("score"))
