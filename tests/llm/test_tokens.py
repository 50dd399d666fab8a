"""Token operators against the tokenizer libraries and exact round trips."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from quayside.llm import byte_bpe, packing, token_files, tokens

PARTS = [" ", "  ", "\n", " \n", "\t", "a", "B", "é", "é", " ́", " ", "　", "\x1c",
         "1", "23", ",", ".", "'s", "'", "###", "中文", "🙂", "<|endoftext|>", "Σ", "İ", "word", "The", "\r\n"]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(2)
    return [None, "", "a" * 9_000, "rope " * 5_000, "x\ny", "word\n" * 5_000,
            *("".join(draw.choices(PARTS, k=draw.randint(1, 30))) for _ in range(800))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def _file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _library(name: str):
    tokenizer = Tokenizer.from_file(_file(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_wise_ids(texts, name):
    encode, library = tokens.encoder(_file(name)).ids, _library(name)
    for text in texts:
        assert np.frombuffer(encode(text), "<u4").tolist() == library(text)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("at_once", [1, 300, tokens.AT_ONCE])
def test_ids_of_many_texts(texts, name, at_once, monkeypatch):
    monkeypatch.setattr(tokens, "AT_ONCE", at_once)
    encoder, library = tokens.Encoder(_file(name), remembered=200), _library(name)
    for some in (texts, texts[::-1], ["", None], []):
        assert [x.tolist() for x in encoder.all_ids(pa.array(some, pa.string()))] == [library(t) for t in some]


def test_repeated_words_are_encoded_once(monkeypatch):
    monkeypatch.setattr(tokens, "LONGEST", 0)  # nothing is remembered
    encoder, asked = tokens.Encoder(_file("byte_bpe_50k.json")), Counter()
    merge = encoder.later.merge
    encoder.later.merge = lambda word: asked.update([word]) or merge(word)
    assert len(list(encoder.all_ids(pa.array(["a rope and a rope", "the rope " * 50])))) == 2
    assert asked["Ġrope"] == 1


@pytest.mark.parametrize("at_once", [1, 300, byte_bpe.AT_ONCE])
def test_byte_ids_of_many_texts(texts, at_once, monkeypatch):
    monkeypatch.setattr(byte_bpe, "AT_ONCE", at_once)
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 200)
    ranks = byte_bpe.read_ranks(_file("byte_bpe_50k.tiktoken"))
    encoder, library = byte_bpe.Encoder(ranks, byte_bpe.PATTERN), _library("byte_bpe_50k.json")
    for some in (texts[3:], texts[:2], []):
        ids = [x for part in encoder.all_ids(pa.array(some, pa.string())) for x in part.to_pylist()]
        assert ids == [library(t) for t in some]


def test_words_are_merged_once_whatever_mark_follows(monkeypatch):
    encoder = byte_bpe.Encoder(byte_bpe.read_ranks(_file("byte_bpe_50k.tiktoken")), byte_bpe.PATTERN)
    asked, merge = Counter(), encoder.merger.encode
    monkeypatch.setattr(encoder.merger, "encode", lambda words: merge(asked.update(w := [*words]) or w))
    for text in ("an oddrope, an oddrope.", "the oddrope! the oddrope;"):
        assert len(list(encoder.all_ids(pa.array([text])))) == 1
    assert asked[b" oddrope"] == 1


def test_byte_bpe_there_and_back(docs, texts):
    ranks = byte_bpe.read_ranks(_file("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect():
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text)
        assert hashlib.sha256(row.decoded).digest() == hashlib.sha256(text.encode()).digest()


def test_blocks_there_and_back():
    draw = np.random.default_rng(0)
    for n in (0, 1, 511, 513, 1_200_000):
        ids = np.minimum(draw.zipf(1.3, n) - 1, 50_000).astype(np.uint32)
        table = token_files.table(np.bincount(ids, minlength=50_001))
        data = token_files.encode(ids, table)
        assert (token_files.decode(data, table) == ids).all()
    part = token_files.CHECKPOINT_ROWS * token_files.LANES
    assert (token_files.decode(data, table, 1, 2) == ids[part:2 * part]).all()
    with pytest.raises(ValueError):
        token_files.decode(data[:-4] + b"\0\0\0\0", table)


def test_token_file(spark, docs, texts, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "TASK_DOCUMENTS", 100)
    monkeypatch.setattr(token_files, "BLOCK_IDS", 500)
    path, library, start = str(tmp_path / "ids"), _library("byte_bpe_50k.json"), 0
    token_files.write(docs, _file("byte_bpe_50k.json"), path, vocabulary=50_257, end=0)
    whole = {r.doc_id: r for r in token_files.read(spark, path).collect()}
    sums = {r.doc_id: r for r in token_files.checksums(spark, path).collect()}
    for i, text in enumerate(texts):
        ids = library(text) + [0]
        assert (whole[i].start, whole[i].ids) == (start, ids)
        assert sums[i].ids_crc32 == zlib.crc32(np.array(ids, "<u4"))
        start += len(ids)


def test_packing(docs, texts):
    rows, library = packing.pack_documents(docs, _file("word_bpe_49k.json"), capacity=64).collect(), \
        _library("word_bpe_49k.json")
    ids = {i: np.array(library(t) + [packing.END], "<u4") for i, t in enumerate(texts)}
    sequences = defaultdict(list)
    for r in rows:
        part = ids[r.doc_id][r.start:r.start + r.length]
        assert r.start == 64 * r.piece and r.ids_crc32 == zlib.crc32(part)
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(places))])
        assert [at for at, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 64
    total = sum(map(len, ids.values()))
    assert sum(r.length for r in rows) == total
    assert len(sequences) <= 1.01 * total / 64 + 1


def test_plan_fills_gaps_exactly():
    assert len(set(packing.plan(Counter([60, 30, 20, 10, 70, 50, 80]), 100).sequence)) == 4
    assert len(packing.plan({}).length) == 0
    plan = packing.plan({3: 10 ** 9, 7: 10 ** 9}, 10)
    assert len(plan.length) == 2 and plan.sequence.tolist() == [0, 0]


def test_empty_tables(docs, spark, tmp_path):
    none = docs.filter("doc_id < 0")
    assert packing.pack_documents(none, _file("word_bpe_49k.json")).count() == 0
    token_files.write(none, _file("byte_bpe_50k.json"), str(tmp_path / "none"), vocabulary=50_257, end=0)
    assert token_files.read(spark, str(tmp_path / "none")).count() == 0
