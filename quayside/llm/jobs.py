"""Jobs over the text tables: functions of (spark, data_dir) that apply one operator each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import (byte_bpe, credentials, exact_dedup, filter_audit, licenses, lm_scoring, packing,
                          quality, resampling, simhash, token_files, toxicity)
from quayside.llm.storage import benchmark, documents, labels
from quayside.session import work_dir


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """A third of the documents, by their id, whose labels are never learnt from."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1, F.lit(False))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the near-duplicate group that it belongs to."""
    return simhash.mark_near_duplicates(documents(spark, data_dir), shingle=3, max_bits=3)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, and whether its label was held out from training."""
    docs = documents(spark, data_dir)
    model = toxicity.train(docs, labels(spark, data_dir).filter(~held_out()))
    return toxicity.score(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the quality rules count in every document, and whether they keep it."""
    return quality.judge(documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document's tokens goes in sequences of 4096."""
    return packing.pack_documents(documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and the one that stays."""
    return exact_dedup.mark_duplicates(documents(spark, data_dir)).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-level token ids, and of the text decoded from them."""
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    decoded = byte_bpe.decode(byte_bpe.encode(documents(spark, data_dir), ranks), ranks)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents to a token file and lists what the file holds for each."""
    path = work_dir(spark, "token-file")
    token_files.write(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"), path,
                      vocabulary=50_257, end=0)
    return token_files.checksums(spark, path)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names or quotes."""
    return licenses.scan(documents(spark, data_dir))


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pseudo-likelihood under a network trained on all documents."""
    docs = documents(spark, data_dir)
    return lm_scoring.score(docs, lm_scoring.train(docs))


def target_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document fares in drawing a quarter of them towards the benchmark's texts."""
    return resampling.rank(documents(spark, data_dir), benchmark(spark, data_dir))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds secrets, and how many of them look live.

    The documents name no owners, so each source counts as one, and its texts in one
    language as a repository.
    """
    spans = credentials.scan(documents(spark, data_dir), owner="source", repository="lang")
    base = F.filter("spans", lambda s: s["kind"] < len(credentials.BASE))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == credentials.KINDS.index(kind))).cast("long")
    return spans.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in credentials.BASE),
        F.sha2(credentials.listing(base), 256).alias("base_sha256"), credentials.listing(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five filters removes from each source, in every order of the filters."""
    return filter_audit.audit(documents(spark, data_dir), labels(spark, data_dir))
