"""The whole pipeline, and operators on tables that clash with their own names or
tell them only half.  All texts are made up for these tests."""

from __future__ import annotations

import gc
import math
import random
import weakref
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from seastate.llm import language, mixing, repeats, toxicity
from seastate.llm.common import Scratch, cleared
from seastate.session import shared_dir

ENGLISH = "the old house by the river was empty and the people of the town went there to look at the water every evening".split()
GERMAN = "das alte haus am fluss war leer und die leute aus der stadt gingen jeden abend dorthin um das wasser zu sehen".split()


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    rng, folder = random.Random(3), str(tmp_path_factory.mktemp("corpus"))
    text = lambda i: " ".join(rng.choice(ENGLISH if i % 3 else GERMAN) + str(rng.randint(0, 99)) * (k % 4 == 0) for k in range(60))
    rows = [(i, text(i), "en" if i % 3 else "de", f"s{i % 2}", 0) for i in range(240)]
    passage, item = " ".join(text(1) for _ in range(3)), " ".join(rng.sample(ENGLISH, 20)) + "? " + " ".join(rng.sample(GERMAN, 9)) + "."
    rows += [(300, rows[5][1], "en", "s0", 0), (301, text(1) + " " + passage, "en", "s1", 0), (302, text(1) + " " + passage, "en", None, 0),
             (303, f"{text(1)} {item} {text(1)}", "en", "s1", 0), (304, None, None, None, None), (305, "", "en", "s0", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_every_intermediate_table_is_removed(spark):
    with cleared():
        scratch = Scratch(spark, "test")
        unused = [weakref.ref(scratch.write(spark.range(1), f"table-{k}")) for k in range(2)]
        gc.collect()
        assert all(table() is not None for table in unused)  # else a later table could take its id, and its place in the list
    assert not list(Path(scratch.folder.removeprefix("file:")).iterdir())


def test_pipeline_keeps_clean_documents_and_nothing_else(spark, corpus, tmp_path):
    before = set(Path(shared_dir(spark).removeprefix("file:")).glob("*/*"))
    result = corpus_pipeline.run(spark, corpus)
    kept = {r["doc_id"]: r["text"] for r in result.collect()}
    whole = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{corpus}/documents.parquet").collect()}
    assert not {303, 304, 305} & set(kept) and not {5, 300} <= set(kept)
    assert len(set(range(240)) & set(kept)) > 150
    assert all(kept[i] == whole[i] for i in kept if i < 240)
    if {301, 302} <= set(kept):
        assert len(kept[302]) < len(whole[302]) / 2
    left = {p.name for p in set(Path(shared_dir(spark).removeprefix("file:")).glob("*/*")) - before}
    assert left == {f"stage-{len(corpus_pipeline.STAGES) - 1}"}
    # Its own output is a table it can read.
    result.write.parquet(str(tmp_path / "documents.parquet"))
    spark.read.parquet(f"{corpus}/benchmark.parquet").write.parquet(str(tmp_path / "benchmark.parquet"))
    again = corpus_pipeline.run(spark, str(tmp_path))
    assert again.columns == result.columns and 0 < again.count() <= len(kept)


def test_partial_targets_lose_no_document(spark):
    rows = [(i, "word " * 10, "en", f"s{i % 10}") for i in range(200)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    shares = spark.createDataFrame([("s0", 3.0), ("s1", 1.0), ("elsewhere", 5.0)], "source string, share double")
    found = mixing.mix(documents, targets={"source": shares}, sample=0.5).collect()
    assert len(found) == 200 and all(0 < r["probability"] <= 1 for r in found)
    chance = {r["source"]: r["probability"] for r in found}
    assert chance["s0"] > chance["s1"] and chance["s0"] > chance["s5"]


def test_columns_may_have_the_operators_own_names(spark):
    repeated = "a passage long enough to count as repeated text when it stands in two documents of the very same table, twice"
    rows = [(i, f"{i} {repeated if i < 2 else 'short'}", "en", "s", 0.5, "k", "d") for i in range(20)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, probability double, _kept string, _draw string")
    mixed = mixing.sample_mix(documents)
    assert sorted(mixed.columns) == sorted(documents.columns) and mixed.count() > 0
    left = repeats.drop_repeats(documents)
    assert left.columns == documents.columns and left.count() == 20
    assert left.filter("doc_id = 1").first()["_kept"] == "k" and len(left.filter("doc_id = 1").first()["text"]) < 20


def test_signs_are_no_letters(spark):
    model = language.train(spark.createDataFrame([(i, " ".join(ENGLISH), "en") for i in range(9)], "doc_id long, text string, lang string"))
    found = language.identify(spark.createDataFrame(list(enumerate(["²", "½ ³", "the ²", "漢"])), "doc_id long, text string"), model)
    assert [r["lang_pred"] == "und" for r in found.orderBy("doc_id").collect()] == [True, True, False, False]


def test_segments_equal_a_search_over_all_stretches():
    """Maximal segments are found by taking the best stretch, then those on both sides of it."""
    rng = random.Random(9)
    model = toxicity.Model({"bad": 3.0, "mild": 1.5, "weak": 1.125}, cost=0.5)

    def best(scores: list[float], at: int) -> list[tuple[int, int, float]]:
        stretches = [(sum(scores[i:j]), i - j, i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
        total, _, i, j = max(stretches, default=(0, 0, 0, 0), key=lambda s: (s[0], s[1], -s[2]))
        return best(scores[:i], at) + [(at + i, at + j, total)] + best(scores[j:], at + j) if total > 0 else []

    for _ in range(150):
        words = [rng.choice(["ok", "ok", "ok", "bad", "mild", "weak"]) for _ in range(rng.randint(0, 28))]
        wanted = best([model.weights.get(w, -0.5) for w in words], 0)
        found = model.segments(words)
        assert sorted(s for *_, s in found) == sorted(s for *_, s in wanted)


def test_chance_of_a_word_is_the_hypergeometric_tail():
    draw = lambda y1, y0, n1, n0: math.comb(n1, y1) * math.comb(n0, y0) / math.comb(n1 + n0, y1 + y0)
    for y1, y0, n1, n0 in [(1, 0, 3, 9), (2, 3, 5, 10), (5, 0, 5, 10), (3, 9, 4, 9)]:
        tail = sum(draw(k, y1 + y0 - k, n1, n0) for k in range(y1, min(n1, y1 + y0) + 1) if y1 + y0 - k <= n0)
        assert toxicity.chance_of(y1, y0, n1, n0) == pytest.approx(tail)
