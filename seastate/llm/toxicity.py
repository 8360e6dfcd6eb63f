"""Toxic passages as maximum-scoring segments of word log-odds.

Words and word beginnings (inflected forms share one) get weights from
labelled texts: the log-odds of occurring in a toxic
text against a clean one, with a Dirichlet prior shaped like the whole
vocabulary.  A word is listed if it stands in more toxic texts than chance would
put there: an exact test of its counts, with a stated share of false finds.  A
text counts once per word and by the word's context, so near copies don't add
weight.

In a text, listed words score their weight and each other word costs a little;
one linear scan finds all disjoint maximal segments.  A segment's score is
compared with what chance segments in clean text of that length reach (an
extreme-value law fitted on clean training texts), and the excess over all
segments gives the text's probability through a logistic fit.

Null and empty texts have no segments and get the probability of a text
without evidence.  Without labelled rows that is 0.  Rows are returned as often
as they occur.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seastate.llm.common import Scratch, held_out, shipped, slices, table

# Labelled rows the classifier is fitted on, at most.
TRAIN_ROWS = 10_000
# Weight of the prior, in texts; share of listed words that may be there by chance.
PRIOR, FALSE_FINDS = 100.0, 0.01
# So many unlisted words cost as much as a typical listed word gains.
SPAN = 60
# Segments below this score are noise and not looked at.
LEAST_SCORE = 1.0
THRESHOLD = 0.7
# Lengths of the beginnings that count as features beside the whole word.
BEGINNINGS = (4, 5, 6)
WORD = re.compile(r"[^\W\d_]+")


@dataclass
class Model:
    weights: dict[str, float]
    cost: float = 0.0
    chance: float = 1e-9  # chance segments per clean word, scaled to score 0
    slope: float = 0.0
    intercept: float = -math.inf

    def __post_init__(self):
        self.heads = {feature[:BEGINNINGS[0]] for feature in self.weights}

    def weight(self, word: str) -> float | None:
        """Largest weight of the word and its beginnings, None if none is listed."""
        if word[:BEGINNINGS[0]] not in self.heads:
            return None
        return max((self.weights[f] for f in {word, *(word[:n] for n in BEGINNINGS)} if f in self.weights), default=None)

    def segments(self, words: list[str]) -> list[tuple[int, int, float]]:
        """All maximal segments as (first word, end, score), in order of position.

        Listed words are the only gains, so the scan visits them alone.  Each
        entry keeps the running total before and after it, and the last entry
        before it with a lower total; a new gain is merged with earlier entries as
        long as that raises its total.  Following those links keeps the time in
        proportion to the text.
        """
        found: list[tuple[int, int, float, float, int]] = []
        total, last = 0.0, 0
        for at, word in enumerate(words):
            weight = self.weight(word)
            if weight is None:
                continue
            before = total - self.cost * (at - last)
            total, last = before + weight, at + 1
            start, low, high, k = at, before, total, len(found) - 1
            while k >= 0 and found[k][2] >= low:
                k = found[k][4]
            while k >= 0 and found[k][3] < high:
                start, _, low, _, lower = found[k]
                del found[k:]
                k = lower
            found.append((start, at + 1, low, high, k))
        return [(start, end, high - low) for start, end, low, high, _ in found if high - low >= LEAST_SCORE]

    def evidence(self, segments: list[tuple[int, int, float]], n_words: int) -> float:
        """Score of all segments beyond what chance reaches in a text this long."""
        level = max(0.0, math.log(self.chance * max(n_words, 1)))
        return sum(max(0.0, score - level) for _, _, score in segments)

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-700.0, min(700.0, self.intercept + self.slope * evidence))))


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def chance_of(y1: int, y0: int, n1: int, n0: int) -> float:
    """Probability that at least ``y1`` of ``y1 + y0`` texts drawn from ``n1`` toxic and ``n0`` clean ones are toxic."""
    ways = lambda n, k: math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    drawn = y1 + y0
    return math.fsum(math.exp(ways(n1, k) + ways(n0, drawn - k) - ways(n1 + n0, drawn)) for k in range(max(y1, drawn - n0), min(drawn, n1) + 1))


def word_weights(training: DataFrame) -> dict[str, float]:
    """Log-odds of the words typical of toxic texts, from rows (``doc_id``, ``text``, ``toxic``)."""
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}]+"), lambda w: w != "")
    places = F.flatten(F.transform("words", lambda w, i: F.transform(
        F.array_distinct(F.array(w, *(F.substring(w, 1, n) for n in BEGINNINGS))), lambda feature: F.struct(
            feature.alias("word"), F.xxhash64(F.get("words", i - 1), w, F.get("words", i + 1)).alias("context")))))
    once = (training.select("doc_id", "toxic", words.alias("words"))
            .select("doc_id", "toxic", F.inline(places)).groupBy("doc_id", "toxic", "word").agg(F.min("context").alias("context"))
            .select("toxic", "word", "context").distinct())
    n1, n0 = training.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    scratch = Scratch(training.sparkSession, "toxicity")
    seen = scratch.write(once.groupBy("word").agg(F.count_if(F.col("toxic") == 1).alias("y1"), F.count_if(F.col("toxic") == 0).alias("y0")), "words")
    # Many words share their counts, and the bounded training rows bound both.
    kinds = sorted((chance_of(y1, y0, n1, n0), y1, y0, n) for y1, y0, n in seen.filter("y1 > 0").groupBy("y1", "y0").count().collect())
    every, so_far, level = seen.count(), 0, -1.0
    for chance, _, _, n in kinds:  # the largest level that keeps false finds below their share
        so_far += n
        if chance * every <= FALSE_FINDS * so_far:
            level = chance
    weights = {}
    for chance, y1, y0, _ in kinds:
        prior = PRIOR * (y1 + y0) / (n1 + n0)
        odds = [math.log((y + prior) / (n + PRIOR - y - min(prior, PRIOR - 1))) for y, n in ((y1, n1), (y0, n0))]
        if chance <= level and odds[0] - odds[1] > LEAST_SCORE:
            weights[y1, y0] = odds[0] - odds[1]
    if not weights:
        return {}
    listed = training.sparkSession.createDataFrame([(*key, weight) for key, weight in weights.items()], "y1 long, y0 long, weight double")
    return dict(seen.join(F.broadcast(listed), ["y1", "y0"]).select("word", "weight").collect())


def _scores(documents: DataFrame, model: Model, extra: str = "") -> DataFrame:
    """Segments of each text, its length and probability; ``extra`` names one more column to keep."""
    sent = shipped(documents.sparkSession, model)
    kept = ["doc_id", *([extra] if extra else [])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent()
        for batch in (part for whole in batches for part in slices(whole)):
            rows = []
            for text in batch.column("text").to_pylist():
                words = words_of(text)
                segments = model.segments(words)
                rows.append((len(words), segments, model.probability(model.evidence(segments, len(words)))))
            n, segments, score = zip(*rows) if rows else ((), (), ())
            passage = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(n, pa.int64()),
                 pa.array([[{"first": a, "end": b, "score": s} for a, b, s in x] for x in segments], passage),
                 pa.array(score, pa.float64())], [*kept, "n_words", "passages", "score"])

    columns = "".join(f"{c} {documents.schema[c].dataType.simpleString()}, " for c in kept)
    return documents.select(*kept, "text").mapInArrow(
        run, columns + "n_words long, passages array<struct<first:int,end:int,score:double>>, score double")


def train(documents: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> Model:
    """Fit on at most ``rows`` labelled texts, chosen by a hash of their id."""
    chosen = (labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    training = documents.filter(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    model = Model(word_weights(training))
    if model.weights:
        model.cost = float(np.median(list(model.weights.values()))) / SPAN
    seen = _scores(training, model, "toxic").drop("score").collect()  # at most `rows` rows
    if not seen:
        return model
    clean = [row for row in seen if row["toxic"] == 0]
    by_chance = sum(len(row["passages"]) for row in clean) + 0.5
    model.chance = by_chance * math.exp(LEAST_SCORE) / max(1, sum(row["n_words"] for row in clean))
    x = np.array([model.evidence([(p["first"], p["end"], p["score"]) for p in row["passages"]], row["n_words"]) for row in seen])
    y = np.array([row["toxic"] for row in seen], float)
    beta = np.array([math.log((y.sum() + 1) / (len(y) - y.sum() + 1)), 0.0])
    design, ridge = np.stack([np.ones(len(x)), x], axis=1), np.diag([1e-3, 1e-1])
    for _ in range(50):  # Newton steps of a ridge logistic fit
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -500, 500)))
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + ridge, design.T @ (y - p) - ridge @ beta)
        beta += step / max(1.0, float(np.abs(step).max()))
    model.intercept, model.slope = float(beta[0]), max(0.0, float(beta[1]))
    return model


def score_toxicity(documents: DataFrame, model: Model) -> DataFrame:
    """One row per document: its toxic passages (word positions) and its probability."""
    return _scores(documents, model)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt without the held-out third."""
    documents, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    learn = ~held_out(F.col("doc_id"))
    scored = score_toxicity(documents, train(documents.filter(learn), labels.filter(learn)))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), F.size("passages").alias("n_passages"))
