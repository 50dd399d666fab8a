"""Resampling, secret scan and filter audit against brute-force versions, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from quayside.llm import credentials, filter_audit, resampling, term_matrix

WORDS = "the of and Tide ROPE crane buoy déck mast hull quay-bow stern anchor 42".split()
DOCS = "doc_id long, text string, source string, score string, _part string"


def _texts(seed: int) -> list[str | None]:
    draw = random.Random(seed)
    prose = [" ".join(draw.choice(WORDS) for _ in range(draw.randint(1, 400))) for _ in range(60)]
    mixed = [" ".join(f"w{draw.randrange(5000)}" for _ in range(250)) for _ in range(20)]
    return [*prose, *mixed, mixed[0], mixed[0], mixed[1], prose[2], None, "", " \n ", None, "Quay", "50% | $",
            "\x0b".join(WORDS), "ŁÓDŹ ſecret É", " ".join(mixed) * 20]


@pytest.fixture(scope="module")
def rows():
    return [(3 * i + 1, text, None if i % 11 == 0 else f"s{i % 3}", "mine", "mine")
            for i, text in enumerate(_texts(1))]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def _runs(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return words + [" ".join(pair) for pair in zip(words, words[1:])]


def _expected_draw(rows, targets, percent):
    count = lambda texts: Counter(zlib.crc32(r.encode()) % 10_000 for t in texts for r in _runs(t))
    corpus, target = count(t for _, t, *_ in rows), count(targets)
    s_all, t_all = sum(corpus.values()), sum(target.values())
    gain = lambda b: math.floor(1000 * math.log(
        (target[b] + 1) * (s_all + 10_000) / ((corpus[b] + 1) * (t_all + 10_000))))
    found = {}
    for doc_id, text, *_ in rows:
        gains = [gain(zlib.crc32(r.encode()) % 10_000) for r in _runs(text)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        found[doc_id] = (len(gains), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))))
    able = [i for i, text, *_ in rows if (found[i][0] + 1) // 2 >= 20]
    drawn = sorted(able, key=lambda i: (-found[i][2], i))[:len(able) * percent // 100]
    return {(i, *found[i], drawn.index(i) + 1 if i in drawn else None) for i in found}


@pytest.mark.parametrize("percent", [0, 25, 100])
def test_resampling(spark, docs, rows, percent):
    targets = ["crane buoy", None, "the tide and the rope crane", "w7 w8"]
    target = spark.createDataFrame([(t,) for t in targets], "text string")
    got = resampling.rank(docs, target, percent=percent)
    assert got.columns == ["doc_id", *resampling.SCORED]
    assert {tuple(r) for r in got.collect()} == _expected_draw(rows, targets, percent)


def test_equal_scores_and_repeated_ids(spark, monkeypatch):
    """Every place at which the draw may end, among rows that share scores and ids."""
    draw = random.Random(5)
    keys = [(draw.randint(-3, 3), draw.choice([None, -9, 4, 2 ** 62]), i) for i in range(60)]
    table = spark.createDataFrame(keys, "score long, doc_id long, row long").repartition(3).cache()
    from pyspark.sql import functions as F
    order = [-F.col("score"), F.col("doc_id").isNull().cast("int"), F.coalesce("doc_id", F.lit(0)), F.col("row")]
    ranked = sorted(keys, key=lambda k: (-k[0], k[1] is None, k[1] or 0, k[2]))
    for wanted in (1, 31, 60):
        got = table.filter(resampling.first_rows(table, order, wanted)).collect()
        assert sorted(map(tuple, got), key=ranked.index) == ranked[:wanted]


def test_drawn_documents(spark, docs, rows):
    """Whole rows come back; copies loaded twice and rows without an id are drawn one by one."""
    target = spark.createDataFrame([("the tide",)], "text string")
    doubled = docs.union(docs).union(spark.createDataFrame([(None, rows[4][1], "x", "y", "z")] * 3, DOCS))
    able = doubled.collect()
    able = [r for r in able if (len(_runs(r.text)) + 1) // 2 >= 20]
    drawn = resampling.draw(doubled, target, percent=50)
    assert drawn.columns == docs.columns and drawn.count() == len(able) // 2
    assert resampling.draw(docs.limit(0), target).count() == 0


def _base_spans(text: str) -> list[tuple[int, int, str, int]]:
    patterns = [("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
                ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)]
    return sorted((m.start(), i, kind, m.end()) for i, (kind, pattern, group, least) in enumerate(patterns)
                  for m in re.finditer(pattern, text, re.ASCII | (re.IGNORECASE if kind == "assign" else 0))
                  if len(m[group]) >= least)


def test_base_secrets(spark):
    """Made-up secrets, and random strings of the characters that the patterns name."""
    draw = random.Random(11)
    parts = ["password", "PassWd", "secret", "toKen", "api_key", "apikey", "AKIA", "ſecret", ":", "=", " ", '"', "'",
             "abc", "0f", "=abcdef", "x.y/z", "é", "0123456789abcdef", "ABCDEFGH12345678", "\n"]
    texts = [None, "", *("".join(draw.choices(parts, k=draw.randint(1, 60))) for _ in range(1500))]
    table = spark.createDataFrame([(i, t, "o", "r") for i, t in enumerate(texts)],
                                  "doc_id long, text string, owner string, repository string").repartition(5)
    found = {r.doc_id: r.spans for r in credentials.scan(table).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        base = [(s.start, s.kind, credentials.KINDS[s.kind], s.end) for s in found[i] if s.kind < 3]
        assert base == _base_spans(text or "")


def test_ownership_of_secrets(spark, monkeypatch):
    """A made-up key of one owner is live, the same kind of key in many owners' texts is an example."""
    own, copied = "q7Zt2LmX9vBw4RkP8sDy", "h3Jn6TfC1xUe5GaV0oMi"
    rows = [(1, f"use {own} here", "ann", "a"), (2, f"again {own}", "ann", "b"), (3, f"token={copied}", "ann", "a"),
            (4, f"see {copied}", "bob", "a"), (5, f"see {copied}", "cid", "a"), (5, f"see {own}!", "ann", "a"),
            (None, f"https://me:{own}@host {own}", None, None), (7, "averyveryverylongplainwordindeed", "ann", "a")]
    table = spark.createDataFrame(rows, "doc_id long, text string, owner string, repository string")
    for crowded in (1, 10_000):
        monkeypatch.setattr(credentials, "CROWDED", crowded)
        got = Counter((r.doc_id, tuple((credentials.KINDS[s.kind], s.start, s.end, s.owners, s.repositories, s.live)
                                       for s in r.spans)) for r in credentials.scan(table).collect())
        assert got == Counter([
            (1, (("random", 4, 24, 2, 3, True),)), (2, (("random", 6, 26, 2, 3, True),)),
            (3, (("assign", 0, 26, 3, 3, False),)), (4, ()), (5, ()), (5, (("random", 4, 24, 2, 3, True),)),
            (None, (("url", 4, 32, 2, 3, True), ("random", 37, 57, 2, 3, True))), (7, ())])
    assert credentials.scan(table.limit(0)).count() == 0


@pytest.mark.parametrize("size", [50, 3_000_000])
def test_term_matrix(spark, docs, rows, monkeypatch, size):
    """The matrix and its dictionary give back how often each word stands in each text."""
    from pyspark.sql import functions as F
    monkeypatch.setattr(term_matrix, "SHARD_SIZE", size)
    matrix, dictionary = term_matrix.build(docs, F.struct("doc_id"))
    column = {r.column: r.word for r in dictionary.collect()}
    assert len(column) == dictionary.count() == len(set(column.values()))
    got = {}
    for shard in matrix.collect():
        for i, about in enumerate(shard.about):
            at = slice(shard.first[i], shard.first[i + 1])
            got[about.doc_id] = {column[shard.columns[p]]: n for p, n in zip(shard.places[at], shard["counts"][at])}
    assert got == {i: Counter(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, *_ in rows}


def _expected_audit(rows, labels):
    facts, seen = defaultdict(list), set()
    for doc_id, text, source, *_ in sorted(rows):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": text in seen}
        seen.add(text)
        facts[source or ""].append(({f for f in fails if fails[f]}, *labels.get(doc_id, (None, None))))
    out = set()
    for part, docs in facts.items():
        by_filter, steps = Counter(), []
        for order in permutations("ABCDE"):
            left = docs
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[0]]
                left = [d for d in left if f not in d[0]]
                by_filter[f] += len(gone)
                steps.append((f, part, "".join(order), step, len(left), len(gone),
                              sum(f in d[0] for d in docs) - len(gone), sum(d[0] == {f} for d in docs),
                              sum(d[1] == 1 for d in gone), sum(d[2] == 1 for d in gone)))
        out |= {(*rest, by_filter[f]) for f, *rest in steps}
    return out


def test_filter_audit(spark, docs, rows):
    labels = {i: (n % 2, n % 5 == 0) for n, (i, *_) in enumerate(rows) if n % 3}
    table = spark.createDataFrame([(i, int(q), int(t)) for i, (q, t) in labels.items()] + [(-1, 1, 1), (rows[1][0], None, None)],
                                  "doc_id long, quality int, toxic int")
    got = filter_audit.audit(docs, table).collect()
    assert len(got) == 4 * 600 and {tuple(r) for r in got} == _expected_audit(rows, labels)


def test_filter_audit_without_ids(spark, docs, rows):
    """Rows without doc_ids are all counted; an empty table has no rows."""
    labels = spark.createDataFrame([(None, 1, 1)], "doc_id long, quality int, toxic int")
    nameless = spark.createDataFrame([(None, *r[1:]) for r in rows] * 2, DOCS)
    got = filter_audit.audit(nameless, labels).filter("filter_order = 'EABCD' and step = 1").collect()
    distinct = len({r[1] or "" for r in rows})
    assert sum(r.removed + r.kept for r in got) == 2 * len(rows) and sum(r.kept for r in got) == distinct
    assert sum(r.good_lost + r.toxic_lost for r in got) == 0
    assert filter_audit.audit(docs.limit(0), labels).count() == 0
