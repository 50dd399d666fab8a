"""Quality rules: does a text read like the language that it is written in?

Two histograms of each text are compared with those of its language over the
whole corpus by the Jensen-Shannon distance: kinds of characters, and common words
beside all others. Texts too short for a histogram are not judged by it. Two plain limits,
on length and on repetition, come first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.storage import ROW, numbered, stored

#: Frequent words of each language, none of them frequent in another.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "is", "that", "for", "was", "with", "this", "are", "from"],
    "fr": ["le", "les", "et", "des", "une", "dans", "pour", "qui", "sur", "pas", "avec", "elle"],
    "de": ["der", "die", "und", "den", "von", "zu", "das", "mit", "sich", "ist", "nicht", "auf"],
    "es": ["el", "los", "y", "que", "las", "por", "con", "para", "del", "se", "su", "como"],
}

LEAST_WORDS = 50
#: Per cent of the words that may stand in repeated three-word windows.
MOST_REPEATED = 50
#: Characters in words, and words, that a text needs for each comparison.
LEAST_CHARS = 200
LEAST_JUDGED = 100
#: Common words of its language from which a text counts among those that others are compared with.
LEAST_COMMON = 25
#: Distances (0 to 1) beyond which a text is rejected.
FAR_CHARS = 0.22
FAR_WORDS = 0.25

BLANKS = r"[\x20\x09-\x0D]+"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
ADDED = [*COUNTS, "base_failed", "char_distance", "word_distance", "kept"]


def _left_by(text: str, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def _repeated_words(windows: str) -> Column:
    """Words in three-word windows that occur twice or more, from the windows' hashes.

    Sorted with their places, equal windows are neighbours; the places that they
    cover are then counted once each.
    """
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def covered(ordered: Column) -> Column:
        at = lambda i: F.get(ordered, i)["h"]
        twice = F.filter(ordered, lambda x, i: (x["h"] == at(i - 1)) | (x["h"] == at(i + 1)))
        return F.size(F.array_distinct(F.flatten(F.transform(
            twice, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))
    found = F.get(F.transform(F.array(placed), covered), F.lit(0))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), found).otherwise(0)


def measure(docs: DataFrame) -> DataFrame:
    """The counts of each text, its two histograms, and its language.

    The language is the one whose common words are most frequent, or null where a
    text has none of them. `common` counts each of its words, then all other words.
    """
    every = [w for words in COMMON_WORDS.values() for w in words]
    trimmed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text", F.btrim("text", F.lit(" \t\n\x0b\x0c\r")).alias("inner"))
    split = trimmed.select(
        "doc_id", "text", F.when(F.col("inner") == "", F.array().cast("array<string>"))
        .otherwise(F.split("inner", BLANKS)).alias("words"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    counted = split.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", BLANKS, "")).cast("long").alias("word_chars"),
        _left_by("text", "[#*$%&|<>]+").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("words") < 3, F.array().cast("array<bigint>")).otherwise(F.transform(
            F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
            lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))).alias("windows"),
        _left_by("text", r"\p{Lu}+").alias("upper"), _left_by("text", "[0-9]+").alias("digit"),
        _left_by("text", r"[.,;:!?'\"()-]+").alias("mark"),
        F.filter(F.transform(F.filter("words", lambda w: F.length(w) <= 6), lambda w: F.lower(w)),
                 lambda w: w.isin(every)).alias("common"))
    letters = F.col("word_chars") - F.col("upper") - F.col("digit") - F.col("mark") - F.col("n_symbols")
    count = lambda word: F.size(F.filter("common", lambda w: w == word))
    hits = F.array(*map(count, every))
    found = counted.select(
        "doc_id", *COUNTS[:4], _repeated_words("windows").cast("long").alias("n_repeat_words"),
        F.array(letters, *(F.col(c).cast("long") for c in ("upper", "digit", "mark", "n_symbols"))).alias("chars"),
        hits.alias("hits"))
    step = len(every) // len(COMMON_WORDS)
    tongues = F.array(*(F.struct(F.aggregate(F.slice("hits", 1 + step * i, step), F.lit(0), lambda a, b: a + b)
                                 .alias("n"), F.lit(lang).alias("tongue"),
                                 F.slice("hits", 1 + step * i, step).alias("common"))
                        for i, lang in enumerate(COMMON_WORDS)))
    best = found.select("doc_id", *COUNTS, "chars", F.array_max(tongues).alias("best"))
    return best.select("doc_id", *COUNTS, "chars", F.when(F.col("best.n") > 0, F.col("best.tongue")).alias("tongue"),
                       F.col("best.n").alias("n_common"),
                       F.concat("best.common", F.array((F.col("n_words") - F.col("best.n")).cast("int"))).alias("common"))


def _shares(counts: str | Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    return F.transform(counts, lambda x: x / F.greatest(total, F.lit(1e-9)))


def jensen_shannon(p: str, q: str) -> Column:
    """The Jensen-Shannon distance of two histograms of shares: 0 if equal, 1 if disjoint."""
    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)
    terms = F.zip_with(p, q, lambda x, y: (part(x, y) + part(y, x)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b), F.lit(0.0)))


def references(measured: DataFrame) -> DataFrame:
    """The mean histograms of each language's texts, and of all of them where `usual` is null.

    Texts with few common words are compared with these but not part of them.
    """
    means = lambda name, n: F.array(*(F.avg(F.get(_shares(name), F.lit(i))) for i in range(n)))
    n_common = len(next(iter(COMMON_WORDS.values())))
    return measured.filter(F.col("n_common") >= LEAST_COMMON).rollup(F.col("tongue").alias("usual")).agg(
        means("chars", 5).alias("usual_chars"), means("common", n_common + 1).alias("usual_common"))


def judge(docs: DataFrame) -> DataFrame:
    """One row for each row of `docs`, with what the rules count and whether it is kept.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, char_distance, word_distance and kept. A distance is null where
    the text is too short for it and then rejects nothing. Null and empty texts
    have no words and fail. Rows that repeat a doc_id are judged one by one. A long
    text without common words of any language in `COMMON_WORDS` is rejected.
    """
    measured = stored(measure(docs), "quality")
    known = stored(references(measured), "quality-usual")
    overall = known.filter("usual is null").select(
        F.col("usual_chars").alias("any_chars"), F.col("usual_common").alias("any_common"))
    near = (measured.join(F.broadcast(known), F.col("tongue") == F.col("usual"), "left")
            .join(F.broadcast(overall), F.lit(True), "left")
            .withColumn("usual_chars", F.coalesce("usual_chars", "any_chars"))
            .withColumn("usual_common", F.coalesce("usual_common", "any_common")))
    distance = lambda own, usual: jensen_shannon(_shares(own), usual)
    judged = near.select(
        "doc_id", *COUNTS,
        ((F.col("n_words") < LEAST_WORDS)
         | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))).alias("base_failed"),
        F.when(F.col("word_chars") >= LEAST_CHARS, distance("chars", "usual_chars")).alias("char_distance"),
        F.when(F.col("n_words") >= LEAST_JUDGED, distance("common", "usual_common")).alias("word_distance"))
    far = (F.coalesce(F.col("char_distance") > FAR_CHARS, F.lit(False))
           | F.coalesce(F.col("word_distance") > FAR_WORDS, F.lit(False)))
    return judged.withColumn("kept", ~F.col("base_failed") & ~far)


def drop_rejected(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that the rules keep, each by its own text, with the columns of `docs`."""
    known = numbered(docs, "quality-rows")
    gone = judge(known.select(F.col(ROW).alias("doc_id"), "text")).filter("not kept")
    return known.join(gone.select(F.col("doc_id").alias(ROW)), ROW, "left_anti").select(*docs.columns)
