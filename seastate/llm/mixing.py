"""Mixing documents to target shares of sources, languages and topics.

Tokens are summed per cell (source, language, topic).  Iterative proportional
fitting rakes the cells' weights until their sums over each dimension meet the
targets; a document's inclusion probability is its cell's weight over the
cell's tokens, and a hash of its id decides, alike in every run.

The sample holds at least a stated share of all tokens.  A source, language,
topic or cell with fewer tokens than its target is kept whole, and the others
make up for it, so a tiny one does not lower the rest.  If no cell is exhausted,
all probabilities are raised until the largest is 1.

Targets are the dimensions' own token shares raised to a power below 1, which
lifts small sources and languages, unless a table of shares is given.  A value
that such a table leaves out keeps its share of all tokens; the listed ones
divide the rest.

Null sources, languages and topics are values of their own.  Empty texts count
one token.  Rows without an id are decided by their text; repeated rows are
decided alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seastate.llm.common import Scratch, free_prefix, table

# Power applied to each dimension's token shares.
POWERS = {"source": 0.9, "lang": 0.9, "topic": 1.0}
# Share of all tokens that the sample holds at least.
SAMPLE = 0.8
ROUNDS = 12
# Rounds planned together before the weights are written.
STEP = 3
UNKNOWN = "\u0000"


def topic() -> Column:
    """Kind of content by its plainest marks."""
    text = F.coalesce("text", F.lit(""))
    return (F.when(F.lower(text).rlike("licen[cs]ed? under|all rights reserved"), "legal")
            .when(F.contains(text, F.lit(" | ")), "tables")
            .when(text.rlike(r"https?://|\b[\w.]+@[\w.]+\b"), "contacts").otherwise("prose"))


def marks(topic_of: Column) -> dict[str, Column]:
    """A document's dimensions, size in tokens (white-space runs) and draw in [0, 1)."""
    known = lambda c: F.coalesce(c.cast("string"), F.lit(UNKNOWN))
    text = F.trim(F.coalesce("text", F.lit("")))
    drawn = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id", F.lit("mix")))
    return {"source": known(F.col("source")), "lang": known(F.col("lang")), "topic": known(topic_of),
            "tokens": F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) + 1,
            "draw": F.pmod(drawn, F.lit(1 << 53)) / float(1 << 53)}


def cells(documents: DataFrame, topic_of: Column) -> DataFrame:
    """Each document's id and marks."""
    return documents.select("doc_id", *(mark.alias(name) for name, mark in marks(topic_of).items()))


def target_shares(sums: DataFrame, dimension: str) -> DataFrame:
    """Share of each value: its token share to the dimension's power, normalised."""
    raised = sums.groupBy(dimension).agg(F.pow(F.sum("tokens").cast("double"), POWERS[dimension]).alias("share"))
    return raised.join(F.broadcast(raised.agg(F.sum("share").alias("whole")))).select(dimension, (F.col("share") / F.col("whole")).alias("share"))


def completed(sums: DataFrame, shares: DataFrame, dimension: str) -> DataFrame:
    """A given table of shares with a share for every value of the dimension."""
    listed = shares.filter("share > 0").groupBy(dimension).agg(F.sum("share").alias("given"))
    held = sums.groupBy(dimension).agg(F.sum("tokens").alias("held")).join(listed, dimension, "left")
    left_out = F.col("given").isNull()
    whole = held.agg(F.sum("held").alias("whole"), F.sum("given").alias("asked"), F.sum(F.when(left_out, F.col("held")).otherwise(0)).alias("other"))
    return held.join(F.broadcast(whole)).select(dimension, F.when(left_out, F.col("held") / F.col("whole")).otherwise(
        F.col("given") / F.col("asked") * (1 - F.col("other") / F.col("whole"))).alias("share"))


def target_tokens(sums: DataFrame, shares: DataFrame, dimension: str, size: float, scratch: Scratch) -> DataFrame:
    """Tokens wanted of each value: ``size`` dealt out by share, at most what the value has."""
    held = scratch.write(sums.groupBy(dimension).agg(F.sum("tokens").alias("held")).join(shares, dimension), f"held-{dimension}")
    level = 0.0
    while True:  # each step adds the values that the last level exhausts
        spent = F.col("held") <= level * F.col("share")
        row = held.agg(F.sum(F.when(spent, F.col("held"))).alias("whole"), F.sum(F.when(~spent, F.col("share"))).alias("rest")).first()
        raised = (size - (row["whole"] or 0)) / row["rest"] if row["rest"] else level
        if raised <= level * (1 + 1e-9):
            break
        level = raised
    return scratch.write(held.select(dimension, F.least(F.col("held").cast("double"), level * F.col("share")).alias("share")), f"target-{dimension}")


def rake(sums: DataFrame, targets: dict[str, DataFrame], scratch: Scratch, rounds: int = ROUNDS) -> DataFrame:
    """Cell weights whose sums over each dimension meet its targets.

    ``sums`` has the dimensions and ``tokens``, and the targets list all values; a round scales the weights to
    each dimension's targets in turn.  A weight counts as the cell's tokens at
    most; what such cells can't give is raked onto the value's other cells.
    """
    weights = sums.withColumn("weight", F.col("tokens").cast("double"))
    written = None
    for done in range(1, rounds + 1):
        for dimension, shares in targets.items():
            value = Window.partitionBy(dimension)
            now = F.sum(F.least("weight", "tokens")).over(value)
            free = F.sum(F.when(F.col("weight") < F.col("tokens"), F.col("weight"))).over(value)
            # The second factor is the larger one when weights rise and some cells are whole.
            factor = F.greatest(F.try_divide("share", "now"), 1 + F.try_divide(F.col("share") - F.col("now"), F.col("free")))
            weights = (weights.join(shares, dimension).withColumns({"now": now, "free": free})
                       .withColumn("weight", F.col("weight") * F.coalesce(factor, F.lit(0.0))).select(*sums.columns, "weight"))
        if done % STEP == 0 or done == rounds:
            weights = scratch.write(weights, f"weights-{done}")
            if written is not None:
                scratch.drop(written)
            written = weights
    return weights


def chances(placed: DataFrame, scratch: Scratch, targets: dict[str, DataFrame] | None = None, sample: float = SAMPLE) -> DataFrame:
    """Inclusion probability of each cell."""
    dimensions = list(POWERS)
    sums = scratch.write(placed.groupBy(*dimensions).agg(F.sum("tokens").alias("tokens")), "cells")
    size = sample * (sums.agg(F.sum("tokens")).first()[0] or 0)
    wanted = {d: target_tokens(sums, completed(sums, targets[d], d) if d in (targets or {}) else target_shares(sums, d), d, size, scratch) for d in dimensions}
    ratio = rake(sums, wanted, scratch).withColumn("ratio", F.col("weight") / F.col("tokens"))
    return ratio.join(F.broadcast(ratio.agg(F.max("ratio").alias("most")))).select(
        *dimensions, F.least(F.lit(1.0), F.col("ratio") / F.least(F.lit(1.0), "most")).alias("probability"))


def mix(documents: DataFrame, topic_of: Column | None = None, targets: dict[str, DataFrame] | None = None,
        sample: float = SAMPLE) -> DataFrame:
    """One row per document: its dimensions, inclusion probability and whether it is sampled."""
    scratch = Scratch(documents.sparkSession, "mixing")
    placed = scratch.write(cells(documents, topic() if topic_of is None else topic_of), "documents")
    shown = [F.nullif(d, F.lit(UNKNOWN)).alias(d) for d in POWERS]
    return placed.join(chances(placed, scratch, targets, sample), list(POWERS)).select(
        "doc_id", *shown, "tokens", "probability", (F.col("draw") < F.col("probability")).alias("sampled"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inclusion probability and draw of every document."""
    return mix(table(spark, data_dir, "documents"))


def sample_mix(documents: DataFrame) -> DataFrame:
    """The sampled documents, with or without an id, and their inclusion ``probability`` (in place of an earlier one)."""
    chance = chances(cells(documents, topic()), Scratch(documents.sparkSession, "mixing"))
    prefix = free_prefix(documents, *POWERS, "draw", "probability")
    placed = documents.withColumns({prefix + name: mark for name, mark in marks(topic()).items() if name != "tokens"})
    known = chance.select(*(F.col(d).alias(prefix + d) for d in POWERS), F.col("probability").alias(f"{prefix}probability"))
    return (placed.join(known, [prefix + d for d in POWERS]).filter(F.col(f"{prefix}draw") < F.col(f"{prefix}probability"))
            .select(*(c for c in documents.columns if c.lower() != "probability"), F.col(f"{prefix}probability").alias("probability")))
