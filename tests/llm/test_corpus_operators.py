"""The corpus operators against brute-force versions on small rows made up for
these tests: nulls, empty and long texts, ties, repeated rows, empty tables and
extra columns."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from seastate.llm import decontamination, language, license_scan, mixing, repeats, simhash, tokens, topk, toxicity, warc
from seastate.llm.common import Scratch

SHAPE = "doc_id long, text string, lang string, source string, n_chars long, score string, root string"
ENGLISH = "the house by the river was old and the people of the town went there to see the water every evening"
GERMAN = "das alte haus am fluss war gross und die leute aus der stadt gingen jeden abend dorthin um das wasser zu sehen"


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(5)
    phrases = ["".join(rng.choice("abcdé fghi ") for _ in range(rng.randint(60, 400))) for _ in range(8)]
    made = ["".join(rng.choice([rng.choice(phrases)[rng.randint(0, 50):], "x" * rng.randint(0, 260), "ab " * rng.randint(0, 90),
                                "".join(rng.choice("klmn ") for _ in range(50))]) for _ in range(rng.randint(0, 7))) for _ in range(80)]
    made += [None, "", " \n", "!!!", made[3], made[3], "long " * 4000]
    return [(i, text) for i, text in enumerate(made)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, text, ["en", "de", None][i % 3], None if i % 5 == 0 else f"s{i % 3}", None, "x", "y") for i, text in texts]
    return spark.createDataFrame(rows, SHAPE)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SHAPE)


def test_licence_places_and_labels(spark, empty):
    rows = [(1, "Under the MIT License, and under the mit-license"), (2, "SPDX-License-Identifier: GPL-3.0"),
            (3, "Licensed under the GNU Lesser General Public License, version 2.1"), (4, None), (5, ""),
            (6, "cc by nc cc-by-nc"), (7, "Apache License Version 20"), (7, "Apache License Version 20"), (None, "under the MIT\nlicense")]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [tuple(r)[:6] for r in sorted(found, key=lambda r: (r["doc_id"] or 99))] == [
        (1, 9, 2, 0, 5, "mit"), (2, 6, 0, None, None, ""), (3, 11, 0, None, None, ""), (4, 0, 0, None, None, ""), (5, 0, 0, None, None, ""),
        (6, 6, 2, 0, 3, "cc-by-nc"), (7, 4, 0, None, None, ""), (7, 4, 0, None, None, ""), (None, 4, 1, 0, 0, "mit")]
    labels = {r["doc_id"]: r["labels"] for r in found}
    assert labels[2] == "gpl-3" and labels[3] == "lgpl-2.1"  # the contained "gnu ... license" is suppressed
    assert license_scan.scan_licenses(empty).count() == 0


def slow_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: list[int], radius: int = 4) -> list[int]:
    parent = list(range(len(prints)))

    def root(x: int) -> int:
        while parent[x] != x:
            x = parent[x]
        return x

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius:
                a, b = root(i), root(j)
                parent[max(a, b)] = min(a, b)
    return [root(i) for i in range(len(prints))]


@pytest.mark.parametrize("chunk", [simhash.CHUNK, 3])
def test_near_duplicate_groups(documents, texts, chunk):
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(documents, chunk=chunk).collect()}
    prints = [slow_fingerprint(text) for _, text in texts]
    assert found == {i: (f"{p:016x}", g) for (i, _), p, g in zip(texts, prints, groups(prints))}


def test_near_links_across_a_dense_cluster(spark):
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(40)]
    prints = sorted({c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for c in centres for _ in range(12)})
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    links = simhash.near_links(spark.createDataFrame(signed, "fp long"), 4, 5).collect()
    place, parent = {p: i for i, p in enumerate(prints)}, list(range(len(prints)))
    for _ in range(len(prints)):  # spread the smallest label along the links
        before = list(parent)
        for a, b in links:
            a, b = place[a % (1 << 64)], place[b % (1 << 64)]
            parent[a] = parent[b] = min(parent[a], parent[b])
        if parent == before:
            break
    assert parent == groups(prints)


def test_one_of_each_group_stays(documents, empty):
    kept = simhash.drop_near_duplicates(documents.union(documents))
    assert kept.columns == documents.columns and kept.count() == kept.select("doc_id").distinct().count()
    assert simhash.drop_near_duplicates(empty).count() == 0


def test_mix_meets_its_targets(spark, documents, empty):
    sums = spark.createDataFrame([("a", "en", "t", 10), ("a", "de", "t", 90), ("b", "en", "u", 50), ("b", "de", "t", 50)],
                                 "source string, lang string, topic string, tokens long")
    share = lambda name, values: spark.createDataFrame(list(values.items()), f"{name} string, share double")
    targets = {"source": share("source", {"a": 0.5, "b": 0.5}), "lang": share("lang", {"en": 0.4, "de": 0.6})}
    rows = mixing.rake(sums, targets, Scratch(spark, "test")).collect()
    assert sum(r["weight"] for r in rows if r["source"] == "a") == pytest.approx(0.5, abs=1e-3)
    assert sum(r["weight"] for r in rows if r["lang"] == "en") == pytest.approx(0.4, abs=1e-3)
    mixed = mixing.mix(documents).collect()
    assert len(mixed) == documents.count() and max(r["probability"] for r in mixed) == pytest.approx(1.0)
    assert all(0 < r["probability"] <= 1 + 1e-9 for r in mixed)
    assert mixing.sample_mix(empty).count() == 0


def test_a_tiny_source_does_not_shrink_the_mix(spark):
    rows = [(i, "word " * 20, "en" if i % 4 else "de", f"s{min(i % 10, 2)}") for i in range(2000)]
    rows.append((2000, "word", "rare", "tiny"))
    found = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    whole = sum(r["tokens"] for r in found)
    assert sum(r["tokens"] * r["probability"] for r in found) == pytest.approx(mixing.SAMPLE * whole, rel=1e-3)
    assert [r["probability"] for r in found if r["source"] == "tiny"] == [pytest.approx(1.0)]
    assert min(r["probability"] for r in found) > 0.7


def test_rows_without_an_id_are_sampled_by_their_text(spark):
    rows = [(None, f"text {i}", "en", "s") for i in range(1000)] + [(i, f"text {i}", "de", "s") for i in range(1000)]
    rows += [(5000 + i, "word " * 4, "fr", "t") for i in range(10)]
    kept = mixing.sample_mix(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    without = [r for r in kept if r["doc_id"] is None]
    assert len({r["text"] for r in without}) == len(without)
    assert len(without) == pytest.approx(1000 * without[0]["probability"], abs=60) and len(without) < 1000


def test_language_is_learnt_and_gibberish_rejected(spark, empty):
    rng = random.Random(1)
    shuffled = lambda text: " ".join(rng.sample(text.split(), 12))
    rows = [(i, shuffled(ENGLISH if i % 2 else GERMAN), "en" if i % 2 else "de") for i in range(200)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [(1, shuffled(ENGLISH)), (2, shuffled(GERMAN)), (3, None), (4, "12 !"), (5, "zqxj vvkq " * 30), (5, "zqxj vvkq " * 30)]
    found = language.identify(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()
    assert [r["lang_pred"] for r in found[:4]] == ["en", "de", "und", "und"]
    assert [r["accepted"] for r in found] == [True, True, False, False, False, False]
    assert all(0 <= r["score"] <= 1 for r in found)
    # Probabilities of all characters after a known context sum to one at most.
    context = language.grams(["the"])[0][-1] << np.uint64(16)
    following = context | np.arange(1, 1 << 16, dtype=np.uint64)
    assert np.all(np.exp(model.log_probs(following)).sum(axis=0) < 1.001)
    assert language.keep_accepted(empty).count() == 0


def test_large_language_models_keep_every_sequence(spark):
    rng = random.Random(2)
    shuffled = lambda text: " ".join(rng.sample(text.split(), 12))
    rows = [(i, shuffled(ENGLISH if i % 2 else GERMAN), "en" if i % 2 else "de") for i in range(200)]
    rows += [(200, "ᚠᚢᚦ ᚨᚱᚲ", "rune")]  # made up: a language with one short text
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    whole, cut = language.train(frame), language.train(frame, cells=2000)
    assert isinstance(cut, language.BlockedModel) and len(cut.blocks) > 1 and cut.langs == whole.langs
    asked = [shuffled(ENGLISH), shuffled(GERMAN), "ᚨᚱᚲ ᚠᚢᚦ", "zqxj vvkq", "漢字 🙂 the"]
    assert np.allclose(cut.entropies(asked), whole.entropies(asked), rtol=1e-4)
    assert np.allclose(cut.mean, whole.mean, rtol=1e-4) and np.allclose(cut.spread, whole.spread, rtol=1e-3)
    found = language.identify(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), cut).collect()
    assert [r["lang_pred"] for r in found[:3]] == ["en", "de", "rune"]


def test_token_counts_equal_whole_encoding(spark, documents, texts, empty):
    from tokenizers import Tokenizer

    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    whole = Tokenizer.from_file(path)
    rng = random.Random(3)
    parts = ["a", "É", "́", " ", "\n", " ", "\x1c", "'s", "<|endoftext|>", "9", "Σ", "漢字", "🙂", "!"]
    odd = [(1000 + k, "".join(rng.choice(parts) for _ in range(rng.randint(0, 300)))) for k in range(100)]
    rows = documents.select("doc_id", "text").union(spark.createDataFrame(odd, "doc_id long, text string"))
    wanted = {i: (len((t or "").encode()), len(whole.encode(t or "", add_special_tokens=False).ids)) for i, t in texts + odd}
    for chunk, overlap in ((tokens.CHUNK, tokens.OVERLAP), (60, 8)):
        found = tokens.count_tokens(rows, path, 2048, chunk, overlap).collect()
        assert {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in found} == wanted
        assert all(r["over_limit"] == (r["n_tokens"] > 2048) for r in found)
    assert tokens.count_tokens(empty, path).count() == 0


def test_leaked_items_are_found_and_near_misses_left(spark, empty):
    rng = random.Random(4)
    vocabulary = [f"w{k}" for k in range(400)]
    words = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(k, f"{words(12)}? {words(8)}.") for k in range(60)] + [(60, None), (61, "")]
    docs = [(1, f"{words(300)} {items[5][1]} {words(90)}"), (2, words(500)), (3, f"{words(120)} {items[7][1].split('?')[0]} {words(20)}"),
            (4, None), (5, ""), (6, items[9][1].upper().replace(" ", "\n")), (6, items[9][1])]
    shape = "doc_id long, text string"
    bench = spark.createDataFrame(items, "item_id long, text string")
    for block in (decontamination.ITEMS, 20):
        found = decontamination.find_leaks(spark.createDataFrame(docs, shape), bench, block=block).collect()
        assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 5), (6, 9)}
    assert decontamination.drop_leaks(empty, bench).count() == 0


def test_wand_retrieves_what_a_full_scan_does():
    rng = random.Random(6)
    words = [f"w{k}" for k in range(30)]
    index = decontamination.Index([(k, " ".join(rng.choice(words) for _ in range(rng.randint(3, 9)))) for k in range(400)])
    for _ in range(50):
        terms = sorted(index.terms[w] for w in rng.sample(words, 8))
        total = np.zeros(400)
        for t in terms:
            total[index.items[t]] += index.scores[t]
        assert sorted(i for i, _ in index.retrieve(terms, 0.6)) == np.flatnonzero(total >= 0.6 - 1e-9).tolist()


def test_nearest_vectors_equal_a_full_scan(spark, monkeypatch):
    monkeypatch.setattr(topk, "SHARD_ROWS", 300)
    monkeypatch.setattr(topk, "LEAF_ROWS", 16)
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(900, 6)).round(1)
    vectors[300:500] = vectors[0]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(1000, None, "x"), (1100, [float("nan")] * 6, "x"), (1200, [None] * 6, "x")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank string")
    found = sorted(map(tuple, topk.nearest(frame, F.col("vec_id") % 100 == 0).collect()))
    whole, wanted = np.floor(1024 * vectors).astype(np.int64), []
    for q in range(0, 900, 100):
        score = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(900), -score)) if i != q][:10]
        wanted += [(q, rank + 1, i, score[i]) for rank, i in enumerate(order)]
    assert found == wanted
    assert topk.nearest(frame.limit(0), F.col("vec_id") % 100 == 0).count() == 0


def test_archives_give_back_every_page(spark, tmp_path):
    same = "<p>copy é</p>" * 20
    rows = [(3, "http://a/\r\nX: y", same), (1, None, same), (2, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", "\r\n\r\n" * 300_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    scratch = Scratch(spark, "test")
    index = scratch.write(warc.write_archives(pages, str(tmp_path)), "index")
    found = {r["page_id"]: tuple(r)[1:] for r in warc.read_archives(index).collect()}
    digest = lambda t: hashlib.sha256((t or "").encode()).hexdigest()
    assert found == {i: (len((t or "").encode()), digest(t), *(("revisit", 1) if i == 3 else ("response", None))) for i, _, t in rows}
    place = index.filter("page_id = 1").first()
    headers, body, _ = warc.parse(warc.Reader(place["bundle"]).frame(place["frame"]), place["offset"])
    assert headers["WARC-Record-ID"] == "<urn:page:1>" and body.decode() == same


def slow_cut(texts: list[tuple[int, str | None]], length: int = 100) -> dict[int, tuple[int, int, str]]:
    seen, out = set(), {}
    for i, text in texts:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for k in range(len(data) - length + 1):
            if data[k:k + length] in seen:
                gone[k:k + length] = True
            seen.add(data[k:k + length])
        left = bytes(b for b, g in zip(data, gone) if not g)
        out[i] = int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(left).hexdigest()
    return out


@pytest.mark.parametrize("crowded", [repeats.CROWDED, 2])
def test_repeated_passages(documents, texts, crowded):
    found = {r["doc_id"]: (r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in repeats.cut_repeats(documents, crowded=crowded).collect()}
    wanted = slow_cut(texts)
    assert found == {i: cut for i, cut in wanted.items() if cut[0]}


def test_suffix_arrays_of_one_anchor_are_merged(texts):
    rows = [(i, t.encode()) for i, t in texts if t and 100 <= len(t.encode()) < 5000]
    ids = np.array([i for i, _ in rows])
    wanted = slow_cut([(i, t.decode()) for i, t in rows])
    for most in (6000, 20_000):
        spans: dict[int, list[dict]] = {}
        for i, lo, hi in zip(*repeats.shard_spans(np.ones(len(ids), int), ids, np.zeros(len(ids), int), [t for _, t in rows], suffixes=most)):
            spans.setdefault(int(i), []).append({"lo": int(lo), "hi": int(hi)})
        for i, data in rows:
            assert hashlib.sha256(repeats.remaining(data, spans.get(i, []))[0]).hexdigest() == wanted[i][2]


def test_dropping_repeats_keeps_rows_and_columns(documents, empty):
    left = repeats.drop_repeats(documents.union(documents))
    assert left.columns == documents.columns and left.filter("doc_id = 0").count() == 2
    assert repeats.drop_repeats(empty).count() == 0


def test_toxic_texts_are_told_from_clean_ones(spark, empty):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choice("aeioubdgklmnrst") for _ in range(rng.randint(3, 9))) for _ in range(800)]

    def text(bad: bool) -> str:
        words = [rng.choice(vocabulary) for _ in range(80)]
        for _ in range(3 * bad):  # made-up stems stand for insults
            words[rng.randrange(80)] = "grumpf" + rng.choice(["", "ig", "isch", "er"])
        return " ".join(words)

    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(600)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(frame.filter("doc_id < 400").drop("toxic"), frame.select("doc_id", "toxic"))
    found = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(frame.union(spark.createDataFrame([(900, None, None), (901, "", None)], frame.schema)), model).collect()}
    assert all((found[i] >= toxicity.THRESHOLD) == bool(bad) for i, _, bad in rows if i >= 400)
    assert found[900] == found[901] < toxicity.THRESHOLD
    assert toxicity.train(empty, frame.select("doc_id", "toxic")).weights == {}


def test_segments_are_maximal():
    model = toxicity.Model({"bad": 3.0, "mild": 1.5}, cost=1.0)
    assert model.segments("ok bad ok mild ok ok ok ok bad".split()) == [(1, 4, 3.5), (8, 9, 3.0)]
