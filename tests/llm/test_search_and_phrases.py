"""Ranked search, collocations and order fingerprints against brute-force versions
on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from seastate.llm import collocations, order_prints, ranked_search

SHAPE = "doc_id long, text string, lang string, phrase string, n long, position string"


def lower(text: str | None) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None, str | None]]:
    rng = random.Random(11)
    vocabulary = ["The", "the", "sea", "Ice", "ice", "été", "ÉTÉ", "x9", "a\x85b", "a b", "漢字", "cold", "pool", "🙂", "-", "e-mail"]
    gaps = [" ", " ", " ", "\t", "  ", ", ", ". ", "\n", "\r\n", "; "]
    made = ["".join(rng.choice(vocabulary) + rng.choice(gaps) for _ in range(rng.randint(0, 120))) for _ in range(150)]
    made += [None, "", " \t\n", "...", made[3], made[3], "cold pool " * 2000, "x" * 50_000]
    return [(7 * i, text, [None, "en", "de"][i % 3]) for i, text in enumerate(made)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, text, lang, "p", None, "q") for i, text, lang in texts], SHAPE).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SHAPE)


# ---------------------------------------------------------------- ranked search

def slow_ranking(docs, items, top: int = 10) -> list[tuple]:
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    held = [(i, Counter(term.findall(lower(text)))) for i, text in docs]
    held = [(i, terms, sum(terms.values())) for i, terms in held if terms]
    every, longest = len(held), sum(n for *_, n in held)
    df = Counter(t for _, terms, _ in held for t in terms)
    out = []
    for item, text in items:
        scores = []
        for i, terms, n in held:
            size = 25 + 75 * n * every // longest
            score = sum(times * math.floor(1000 * math.log((2 * every + 2) / (2 * df[t] + 1))) * (10**9 * terms[t] // (1000 * terms[t] + 8 * size))
                        for t, times in Counter(term.findall(lower(text))).items() if terms[t])
            if score:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("limit", [ranked_search.BLOCK_CHARS, 30])
def test_ranking_equals_a_full_scan(spark, documents, texts, empty, monkeypatch, limit):
    monkeypatch.setattr(ranked_search, "CELLS", 40)
    items = [(1, "the ICE the cold"), (2, "e-mail été a\x85b"), (3, "漢字 🙂 pool pool pool"), (4, "nowhere"), (5, ""), (6, "xx x")]
    rows = spark.createDataFrame(items + [items[0], (None, "the"), (7, None)], "item_id long, text string")
    found = sorted(map(tuple, ranked_search.rank_documents(documents, rows, limit=limit).collect()))
    assert found == slow_ranking([(i, text) for i, text, _ in texts], items)
    assert ranked_search.rank_documents(empty, rows).count() == ranked_search.rank_documents(documents, rows.limit(0)).count() == 0


# ---------------------------------------------------------------- collocations

def slow_collocations(docs, least: int, top: int) -> list[tuple]:
    counts = defaultdict(Counter)
    for text, lang in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 6):
                for i in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[i:i + size])] += 1
    out = []
    for lang, f in counts.items():
        n = sum(times for phrase, times in f.items() if len(phrase) == 1)
        often = {phrase: a for phrase, a in f.items() if a >= least and len(phrase) > 1}
        inside = {p[i:i + m] for p, a in often.items() for m in range(2, len(p)) for i in range(len(p) - m + 1) if a >= f[p[i:i + m]]}
        rows = []
        for p, a in often.items():
            if p not in inside:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, n, -s) for rank, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("gathered", [collocations.GATHERED, 500])
def test_collocations_equal_plain_counts(documents, texts, empty, monkeypatch, gathered):
    monkeypatch.setattr(collocations, "GATHERED", gathered)
    for least, top in ((4, 60), (100, 2000)):
        found = sorted(map(tuple, collocations.collocations(documents, least, top).collect()))
        wanted = slow_collocations([(text, lang) for _, text, lang in texts], least, top)
        assert found == wanted and wanted
    assert collocations.collocations(empty).count() == 0


def test_united_automata_add_up_and_answer_for_parts():
    read = lambda text: collocations.read_words([text])

    def automaton(text: str):
        words, codes, _ = read(text)
        n = len(codes)
        return collocations.build(words, codes, np.arange(n), np.ones(n, int), np.minimum(3, n - np.arange(n)), np.zeros(n, int))

    whole = collocations.unite([automaton("b a b"), automaton("a b c"), automaton("z")])
    spelled = {phrase: n for phrase, _, n in collocations.spelled_out(whole, 1)}
    assert spelled == {"a": 2, "b": 3, "c": 1, "z": 1, "b a": 1, "a b": 2, "b c": 1, "b a b": 1, "a b c": 1}
    assert {p for p, _, _ in collocations.spelled_out(collocations.keep(whole, 2), 1)} == {"a", "b", "a b"}
    assert collocations.compose(whole, 0, ["a b", "q", "b q", "a b c", "b", "c a"]).tolist() == [2, 0, 0, 1, 3, 0]
    again = collocations.unpacked(collocations.packed(whole))
    assert list(collocations.spelled_out(again, 1)) == list(collocations.spelled_out(whole, 1))


# ---------------------------------------------------------------- order fingerprints

def test_neighbours_are_compared(spark, documents, texts, empty):
    rows = order_prints.compare_neighbours(documents).collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(rows) == len(found) == len(texts)
    prints = {}
    for k, (i, text, _) in enumerate(texts):
        text, following = text or "", texts[(k + 1) % len(texts)]
        quarter = len(text) // 4
        edited = text[:len(text) - quarter] + (following[1] or "")[:quarter]
        assert (found[i]["n_chars"], found[i]["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert prints.setdefault(text, found[i]["fingerprint"]) == found[i]["fingerprint"]
        assert prints.setdefault(edited, found[i]["edited_fingerprint"]) == found[i]["edited_fingerprint"]
        parts = lambda p: [p[j:j + 8] for j in range(0, len(p), 8)]
        for name, other in (("near_edited", found[i]["edited_fingerprint"]), ("near_next", found[following[0]]["fingerprint"])):
            same = sum(a == b for a, b in zip(parts(found[i]["fingerprint"]), parts(other)))
            assert found[i][name] == same / order_prints.SIZE
    assert order_prints.compare_neighbours(empty).count() == 0
    odd = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (1, "other"), (None, "none"), (None, "none")], "doc_id long, text string")
    assert order_prints.compare_neighbours(odd).count() == 5


def test_likeness_follows_order_and_edits(spark):
    rng = random.Random(12)
    words = ["".join(rng.choice("abcdefghijklmnop") for _ in range(8)) for _ in range(400)]
    edited = lambda share: [rng.choice(words) + "x" if rng.random() < share else w for w in words]
    blocks = [words[i:i + 20] for i in range(0, 400, 20)]
    made = [words, edited(0.02), edited(0.2), [w for b in reversed(blocks) for w in b], edited(1.0)]
    rows = spark.createDataFrame([(k, " ".join(text)) for k, text in enumerate(made)], "k int, text string")
    prints = {k: p for k, p in rows.select("k", order_prints.fingerprint(F.col("text"))).collect()}
    near = [np.mean([a == b for a, b in zip(prints[0], prints[k])]) for k in range(5)]
    # Moved blocks hold the same k-mers; only their order tells the texts apart.
    assert near[0] == 1 and near[1] > 0.7 > near[2] > near[4] == 0 and near[3] < 0.7


def test_repeats_count_as_k_mers_of_their_own(spark):
    rows = spark.createDataFrame([(n, "all the same words here " * n) for n in (1, 2, 40, 41)], "n int, text string")
    prints = {n: p for n, p in rows.select("n", order_prints.fingerprint(F.col("text"))).collect()}
    same = lambda a, b: np.mean([x == y for x, y in zip(prints[a], prints[b])])
    assert same(40, 41) > 0.8 and same(1, 40) < 0.2
