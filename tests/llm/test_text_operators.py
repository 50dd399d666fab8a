"""Text operators against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from quayside.llm import (components, exact_dedup, licenses, lm_scoring, quality, simhash,
                          tool_calls, toxicity)

WORDS = "the of and to a tide rope crane buoy deck mast hull quay bow stern anchor".split()
SCHEMA = "doc_id long, text string, keep_id string, fingerprint string, lang string"


def _text(draw: random.Random, n: int) -> str:
    return " ".join(draw.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Prose, copies, odd white space, repetition, null, empty and very long texts."""
    draw = random.Random(7)
    texts = [_text(draw, draw.randint(1, 90)) for _ in range(40)]
    texts += [texts[3], texts[3].replace(" ", "\n\t", 2), None, "", "  ", None, "Quay", "Quay, rope!",
              "MIT License and the mit\nlicense, GNU General Public License", "rope " * 300,
              "line one\nline one\n\n \nline two\nline one", _text(draw, 20_000), "É ß ### 12"]
    return [(i + 5, t, "mine", None, "en") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _cut(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_exact_duplicates(docs, rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    want = {(i, min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest())
            for t, g in groups.items() for i in g}
    got = exact_dedup.mark_duplicates(docs)
    assert sorted(got.columns) == sorted({*docs.columns, *exact_dedup.ADDED})
    assert {tuple(r) for r in got.select("doc_id", *exact_dedup.ADDED).collect()} == want
    left = exact_dedup.drop_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len(groups)
    assert {r.keep_id for r in left.collect()} == {"mine"}


@pytest.mark.parametrize("drop", [exact_dedup.drop_duplicates, simhash.drop_near_duplicates])
def test_one_copy_stays_without_unique_ids(spark, drop):
    """Rows loaded twice, and copies without a doc_id."""
    draw = random.Random(2)
    texts = [_text(draw, 80) for _ in range(4)]
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[0]), (None, texts[1]), (None, texts[1]),
            (None, texts[2]), (7, texts[2]), (-3, texts[3]), (2 ** 63 - 1, texts[3])]
    left = drop(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, left)) == Counter([rows[0], rows[3], rows[6], rows[7]])


def _fingerprint(text: str | None) -> int:
    words = _cut(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_components(docs, rows):
    got = {r.doc_id: r for r in simhash.mark_near_duplicates(docs).collect()}
    bits = {i: _fingerprint(t) for i, t, *_ in rows if len(t or "") < 50_000}
    assert {i: got[i].fingerprint for i in bits} == {i: f"{b:016x}" for i, b in bits.items()}
    for i, b in bits.items():
        for j, c in bits.items():
            if (b ^ c).bit_count() <= 3:
                assert got[i].component_id == got[j].component_id
    assert simhash.drop_near_duplicates(docs).columns == docs.columns


@pytest.mark.parametrize("crowded", [2, 1_000])
def test_near_links_connect_all_close_fingerprints(spark, monkeypatch, crowded):
    """Chains and a dense ball of fingerprints, with and without cutting crowded blocks."""
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    draw = random.Random(3)
    bits = {draw.getrandbits(64) for _ in range(60)}
    for start in list(bits)[:6]:
        for _ in range(25):
            start ^= sum({1 << draw.randrange(64) for _ in range(draw.randint(1, 4))})
            bits.add(start)
    nodes = list(enumerate(sorted(bits)))
    root = {i: i for i, _ in nodes}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, a in nodes:
        for j, b in nodes[:i]:
            if (a ^ b).bit_count() <= 3:
                low, high = sorted((find(i), find(j)))
                root[high] = low
    table = spark.createDataFrame([(i, simhash._signed(b)) for i, b in nodes], "node long, bits long")
    got = {r.node: r.component for r in components.components(simhash.near_links(table, 3)).collect()}
    assert {i: got.get(i, i) for i, _ in nodes} == {i: find(i) for i, _ in nodes}


def test_quality_counts(docs, rows):
    got = {r.doc_id: r for r in quality.judge(docs).collect()}
    for doc_id, text, *_ in rows:
        words = _cut(text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)})
        lines = [x for x in (text or "").split("\n") if _cut(x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                len(lines) - len(set(lines)), repeated)
        row = got[doc_id]
        assert tuple(row[c] for c in quality.COUNTS) == want
        assert row.base_failed == (len(words) < 50 or 100 * repeated > 50 * len(words))
        assert not (row.base_failed and row.kept)


def test_quality_rejects_what_reads_unlike_the_corpus(spark):
    """Texts of marks and of shouting, made up for the test, among plain prose."""
    draw, common = random.Random(1), quality.COMMON_WORDS["en"]
    plain = [" ".join(draw.choice(common + WORDS) for _ in range(200)) for _ in range(60)]
    odd = [" ".join(w + "###$$$" for w in plain[0].split()), plain[1].upper()]
    table = spark.createDataFrame(list(enumerate(plain + odd)), "doc_id long, text string")
    kept = {r.doc_id for r in quality.judge(table).filter("kept").collect()}
    assert kept == set(range(60))


def test_quality_rejects_long_word_lists(spark):
    """Lists made up for the test, with ordinary punctuation, of words that no sentence joins."""
    draw, common = random.Random(1), quality.COMMON_WORDS["en"]
    nouns = [w for w in WORDS if w not in common] + [a + b for a in WORDS[5:] for b in WORDS[5:]]
    text = lambda share: " ".join(draw.choice(common if draw.random() < share else nouns) + draw.choice(["", "", "", ","])
                                  for _ in range(400)).replace(",", " ,")
    table = spark.createDataFrame([(i, text(0.3 if i < 60 else 0)) for i in range(65)], "doc_id long, text string")
    got = quality.judge(table).filter("not base_failed").collect()
    assert len(got) == 65 and {r.doc_id for r in got if r.kept} == set(range(60))
    assert all((r.word_distance > quality.FAR_WORDS) == (r.doc_id >= 60) for r in got)


def test_quality_drops_only_the_rejected_rows(spark):
    """Clean texts stay though a rejected one has their doc_id, or none like them."""
    draw, common = random.Random(1), quality.COMMON_WORDS["en"]
    plain = [" ".join(draw.choice(common + WORDS) for _ in range(200)) for _ in range(20)]
    rows = [(None if i % 2 else 4, t) for i, t in enumerate(plain)]
    table = spark.createDataFrame([*rows, (None, "short"), (4, "rope " * 300)], "doc_id long, text string")
    assert Counter(map(tuple, quality.drop_rejected(table).collect())) == Counter(rows)


def test_licence_places(docs, rows):
    names = {tuple(k.split()): v for k, v in licenses.NAMES.items()}
    got = {r.doc_id: r for r in licenses.scan(docs).collect()}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        at = [(i, v) for i in range(len(words)) for k, v in names.items() if tuple(words[i:i + len(k)]) == k]
        row = got[doc_id]
        assert (row.n_words, row.n_base) == (len(words), len(at))
        assert row.base_labels == ",".join(sorted({v for _, v in at}))
        assert (row.first_word, row.last_word) == ((at[0][0], at[-1][0]) if at else (None, None))


def test_licence_notice_with_a_word_more(spark):
    notice = next(t for t, label in licenses.NOTICES.items() if label == "bsd").split()
    texts = [notice[:9] + ["exactly"] + notice[9:], notice[:8], notice]
    table = spark.createDataFrame([(i, "x y " + " ".join(t)) for i, t in enumerate(texts)],
                                  "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.scan(table).collect()}
    assert [got[i].labels for i in range(3)] == ["bsd", "", "bsd"]
    assert got[2].score == 1 > got[0].score > 0.85


def test_notices_with_one_word_missing_changed_or_more(spark):
    """Only complete notices of three words count, and no licence does without the word that tells it."""
    rows = []
    for text, label in licenses.NOTICES.items():
        notice = text.split()
        for i in range(1, len(notice) - 1) if len(notice) > 3 else ():
            rows.append((label, notice[:i] + ["quay"] + notice[i:]))
            if notice[i] != licenses.TELLING.get(label):
                rows += [(label, notice[:i] + notice[i + 1:]), (label, notice[:i] + ["quay"] + notice[i + 1:])]
        rows.append((label, notice))
    table = spark.createDataFrame([(i, "x y " + " ".join(t)) for i, (_, t) in enumerate(rows)],
                                  "doc_id long, text string")
    got = {r.doc_id: r.labels.split(",") for r in licenses.scan(table).collect()}
    assert [rows[i] for i in got if rows[i][0] not in got[i]] == []
    assert all(len([x for x in found if x.startswith("cc")]) < 2 for found in got.values())


def test_passages_of_a_long_licence(spark):
    whole = next(t for t, label in licenses.TEXTS.items() if label == "mit").split()
    texts = [whole[100:130], whole[100:110], whole[-40:], whole]
    table = spark.createDataFrame([(i, "x y " + " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.labels for r in licenses.scan(table).collect()}
    assert got == {0: "mit", 1: "", 2: "mit", 3: "mit"}


def test_toxicity_on_held_out_texts(spark):
    """Insults are the made-up words glork and zimmer with changing ends."""
    draw, rows = random.Random(5), []
    for i in range(600):
        words = _text(draw, draw.randint(5, 120)).split()
        toxic = i % 4 == 0
        if toxic:
            words.insert(draw.randrange(len(words)), draw.choice(["glork", "zimmer"]) + draw.choice("aeiou"))
        rows.append((i, " ".join(words), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table, table.filter("doc_id < 400").select("doc_id", "toxic"))
    got = toxicity.score(table, model).filter("doc_id >= 400").collect()
    assert all((r.score >= toxicity.THRESHOLD) == r.toxic for r in got)
    left = toxicity.drop_toxic(table.selectExpr("doc_id", "text", "'mine' as score"), model).collect()
    assert {r.doc_id for r in left if r.doc_id >= 400} == {r.doc_id for r in got if not r.toxic}
    assert {r.score for r in left} == {"mine"}


def test_grams_of_each_length():
    """Equal pieces of text share a bucket, and only those; short texts have few or none."""
    def pieces(text):
        text = " " + re.sub(r"\s", " ", text.lower()) + " "
        return [text[i:i + n] for n in toxicity.LENGTHS for i in range(len(text) - n + 1)]
    bucket = {}
    for text in ["", "ab", "Rope\nand CRANE, rope and crane", "ß é 𝄞 quay", "quayside"]:
        found, want = toxicity.grams(text), pieces(text)
        assert len(found) == len(want)
        assert all(bucket.setdefault(piece, at) == at for piece, at in zip(want, found))
    assert len(set(bucket.values())) == len(bucket)


def test_toxicity_labels_without_text(spark, monkeypatch):
    """They take no place among the labels that are learnt from."""
    monkeypatch.setattr(toxicity, "FIT_ROWS", 40)
    table = spark.range(40).selectExpr("id as doc_id", "if(id % 2 = 0, 'rope and glork', 'rope and crane') as text")
    labels = spark.range(4_000).selectExpr("id as doc_id", "cast((id + 1) % 2 as int) as toxic")
    got = toxicity.score(table, toxicity.train(table, labels)).collect()
    assert all((r.score >= toxicity.THRESHOLD) == (r.doc_id % 2 == 0) for r in got)


def test_toxicity_learns_from_every_rare_toxic_label(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "FIT_ROWS", 100)
    rare = spark.range(5_000).selectExpr("id as doc_id", "cast(id % 250 = 0 as int) as toxic")
    often = rare.selectExpr("doc_id", "1 - toxic as toxic")
    sizes = lambda rows: Counter(r.toxic for r in toxicity.sample(rows).collect())
    assert (sizes(rare), sizes(often)) == ({1: 20, 0: 80}, {1: 50, 0: 20})


def test_toxicity_without_labels_or_text(spark, docs):
    none = spark.createDataFrame([(5, None)], "doc_id long, toxic int")
    assert {r.score for r in toxicity.score(docs, toxicity.train(docs, none)).collect()} == {0.5}


def test_tokens_of_texts():
    got, sizes = lm_scoring.tokens(["rope, rope", "", None, "a" * 20, "汉字", "при вет", " rope"])
    assert sizes.tolist() == [3, 0, 0, 2, 2, 2, 1]
    assert got[0] == got[2] == got[-1] and len(set(got.tolist())) == 8


def test_language_model_prefers_real_order(spark, docs):
    """Held-out prose scores higher than the same letters in a shuffled order."""
    weights, draw = lm_scoring.train(docs), random.Random(11)
    prose = [_text(draw, 60) for _ in range(20)]
    mixed = ["".join(draw.sample(t, len(t))) for t in prose]
    table = spark.createDataFrame(list(enumerate([*prose, *mixed, "", None])), "doc_id long, text string")
    got = {r.doc_id: r for r in lm_scoring.score(table, weights).collect()}
    assert all(got[i].score > got[i + 20].score + 0.5 for i in range(20))
    assert (got[40].n_tokens, got[40].log_likelihood, got[41].score) == (0, 0, None)


def test_language_model_tells_order_in_every_script(spark):
    """Held-out texts that follow a made-up word order score higher than the same words shuffled."""
    draw = random.Random(11)
    tongues = [WORDS, "άνεμος κύμα λιμάνι πλοίο σχοινί άγκυρα ναύτης φάρος".split(), list("港口船只海浪灯塔")]

    def text(words: list[str], n: int) -> list[str]:
        at = draw.randrange(len(words))
        return [words[(at + i) % len(words)] for i in range(n)]
    seen = [(i, " ".join(text(tongues[i % 3], 200))) for i in range(900)]
    network = lm_scoring.train(spark.createDataFrame(seen, "doc_id long, text string"))
    prose = [text(tongues[i % 3], 60) for i in range(21)]
    mixed = [draw.sample(t, len(t)) for t in prose]
    table = spark.createDataFrame([*enumerate([*map(" ".join, prose + mixed), "", None])], "doc_id long, text string")
    got = {r.doc_id: r for r in lm_scoring.score(table, network).collect()}
    assert all(got[i].score > got[i + 21].score + 0.5 for i in range(21))
    assert (got[42].n_tokens, got[42].log_likelihood, got[43].score) == (0, 0, None)


def test_language_model_trains_on_every_text(docs):
    dealt = [r.text for turn in range(lm_scoring.ROUNDS) for r in lm_scoring.of_round(docs, turn).collect()]
    assert Counter(dealt) == Counter(r.text for r in docs.collect())


def test_tool_calls(spark):
    """Calls made up for the test: a chain, a circle, malformed and unknown ones."""
    calls = spark.createDataFrame(
        [(1, 0, "a", "find", '{"z":1, "b":"x"}', []), (1, 2, "b", "find", '{"b":3}', ["a"]),
         (1, 1, "c", "find", "{oops", ["b", "gone"]), (1, 5, "d", "other", "{}", None),
         (1, 6, "e", "find", '{"q":[1]}', ["f"]), (1, 7, "f", "find", None, ["e"]),
         (None, 1, None, None, None, None)],
        "conv_id long, turn long, call_id string, name string, arguments string, depends_on array<string>")
    results = spark.createDataFrame([(1, 3, "a", "late"), (1, 1, "a", "early"), (1, 9, "b", None)],
                                    "conv_id long, turn long, call_id string, content string")
    got = {r.call_id: r for r in tool_calls.link(
        calls, results, {"find": {"b": ("string", True), "z": ("number", False)}}).collect()}
    assert got["a"].json == '{"arguments":{"b":"x","z":1},"id":"a","name":"find","result":"early"}'
    assert {k: (r.step, r.level, r.problems) for k, r in got.items()} == {
        None: (0, 0, ["no id"]), "a": (0, 0, []), "d": (1, 0, ["unknown tool"]), "b": (2, 1, ["kind b"]),
        "c": (3, 2, ["arguments are no object"]), "e": (4, None, ["missing b", "unknown q"]),
        "f": (5, None, ["arguments are no object"])}


def _steps(calls):
    """Brute force: calls of one chat by the longest chain that each waits for, or by turn if that is an order."""
    turn, needs = {c: t for t, c, _ in calls}, {c: [d for d in n if d in dict((x[1], 0) for x in calls)] for _, c, n in calls}
    if all(turn[d] < turn[c] for c in needs for d in needs[c]):
        return sorted(turn, key=lambda c: (turn[c], c))
    level = {}
    for _ in calls:
        for c in needs:
            if c not in level and all(d in level for d in needs[c]):
                level[c] = max((level[d] + 1 for d in needs[c]), default=0)
    return sorted(turn, key=lambda c: (level.get(c, len(calls)), turn[c], c))


def test_order_of_tool_calls(spark):
    """Random chats made up for the test, and a chain of 10,000 calls in reverse order of turns."""
    draw, rows = random.Random(4), []
    for chat in range(40):
        names = [f"c{i}" for i in range(draw.randint(1, 9))]
        most = draw.choice([1, 3])
        rows += [(chat, draw.randrange(9), name, draw.sample(names, min(draw.randint(0, most), len(names)))
                  if draw.random() < 0.5 else [names[i - 1]] * (i > 0)) for i, name in enumerate(names)]
    rows += [(99, -i, f"n{i}", [f"n{i - 1}"]) for i in range(10_000)]
    calls = spark.createDataFrame([(c, t, n, "find", "{}", d) for c, t, n, d in rows],
                                  "conv_id long, turn long, call_id string, name string, arguments string, depends_on array<string>")
    none = spark.createDataFrame([], "conv_id long, turn long, call_id string, content string")
    got = defaultdict(dict)
    for r in tool_calls.link(calls, none, {"find": {}}).collect():
        got[r.conv_id][r.step] = r.call_id
    assert [got[99][i] for i in range(10_000)] == [f"n{i}" for i in range(10_000)]
    for chat in range(40):
        assert [got[chat][i] for i in range(len(got[chat]))] == _steps([r[1:] for r in rows if r[0] == chat])


def test_empty_tables(spark, docs):
    none = docs.filter("doc_id < 0")
    for found in (exact_dedup.mark_duplicates(none), simhash.mark_near_duplicates(none),
                  quality.judge(none), licenses.scan(none),
                  lm_scoring.score(none, lm_scoring.train(none))):
        assert found.count() == 0
    assert np.isfinite(lm_scoring.train(none).table).all()
