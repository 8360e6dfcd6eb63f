"""Language identification with interpolated Kneser-Ney character models.

Four-character sequences are counted over every labelled training text.  The
counts give one interpolated Kneser-Ney model per language; all models share
one array of hashed sequences per order, sorted by hash, with a column of log
probabilities per language, so one search serves every language.  A text gets
the language with the lowest cross-entropy per character.

Every counted sequence is used.  Models too large for one broadcast are fitted
with joins and cut into blocks by a hash of the sequence.  A text's log
probability is then a sum of one term per sequence and context in it, so a task
adds up the blocks' parts and holds one block at a time.

It is rejected when that cross-entropy lies further above the language's own
mean than texts of its length do: the mean and spread per character come from
the training counts, and the allowance shrinks with the square root of the
length.

Null texts and texts without a letter are ``und`` with score 0 and are
rejected.  Without labelled rows every text is ``und``, and those with a letter
are accepted.  Equal entropies go to the
first language in alphabetical order.  Rows are returned as often as they occur.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seastate.llm.common import Scratch, held_out, shipped, slices, table

ORDER = 4
# Sequences times languages up to which the model is one dense broadcast table.
MODEL_CELLS = 1 << 23
# Looked up and added at once, at most (or one text position's terms).
TERMS = 1 << 22
# Rejection: allowed excess over a language's mean, as a share of it and in standard errors.
EXCESS, ERRORS = 0.35, 8.0
# Letters, and a few signs such as superscript digits that are none.
LETTER = re.compile(r"[^\W\d_]")
BITS = np.uint64(16)


def has_letter(text: str) -> bool:
    return any(found.group().isalpha() for found in LETTER.finditer(text))


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each character with the three before it, packed into 64 bits, and the texts' starts.

    Characters are lower-cased; code points keep their low 16 bits, and a
    text begins after three zeros.
    """
    coded = [np.frombuffer(t.lower().encode("utf-32-le", "surrogatepass"), np.uint32) for t in texts]
    pad = np.zeros(ORDER - 1, np.uint32)
    chars = np.concatenate([x for c in coded for x in (pad, c)] or [pad]).astype(np.uint16).astype(np.uint64)
    packed = chars.copy()
    for k in range(1, ORDER):
        packed[k:] |= chars[:-k] << np.uint64(16 * k)
    lengths = np.array([len(c) for c in coded], np.int64)
    real = np.ones(len(chars), bool)
    begin = np.cumsum(lengths + ORDER - 1) - lengths
    for k in range(1, ORDER):
        real[begin - k] = False
    return packed[real], np.cumsum(lengths) - lengths


def count_grams(documents: DataFrame) -> DataFrame:
    """Counts of packed sequences per language over all given rows (``text``, ``lang``)."""

    def merge(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        unique, where = np.unique(np.concatenate(keys), return_inverse=True)
        return unique, np.bincount(where, np.concatenate(counts)).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in (part for whole in batches for part in slices(whole)):
            by_lang: dict[str, list[str]] = {}
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                by_lang.setdefault(lang, []).append(text)
            for lang, texts in by_lang.items():
                found = np.sort(grams(texts)[0])  # sorting values is far faster than sorting positions
                first = np.flatnonzero(np.diff(found, prepend=~found[:1])) if len(found) else np.empty(0, np.int64)
                new = found[first], np.diff(first, append=len(found))
                held[lang] = merge(*zip(held[lang], new)) if lang in held else new
            if sum(len(keys) for keys, _ in held.values()) > 1 << 21:
                yield from emit(held)
                held.clear()
        yield from emit(held)

    def emit(held: dict[str, tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for lang, (keys, counts) in held.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys), pa.string()), pa.array(keys.view(np.int64)),
                                              pa.array(counts.astype(np.int64))], ["lang", "gram", "n"])

    return (documents.filter(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang")
            .mapInArrow(run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))


def mix(keys: np.ndarray) -> np.ndarray:
    keys = keys * np.uint64(0x9E3779B97F4A7C15)
    return (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


class HashArray:
    """Distinct keys as sorted hashes, with an index on the hashes' leading bits."""

    def __init__(self, keys: np.ndarray):
        hashes = mix(keys)
        self.order = np.argsort(hashes)
        self.hashes = np.append(hashes[self.order], np.uint64(0))
        self.shift = np.uint64(64 - max(1, int(len(keys)).bit_length()))
        leading = (self.hashes[:-1] >> self.shift).astype(np.int64)
        self.start = np.searchsorted(leading, np.arange((1 << (64 - int(self.shift))) + 1)).astype(np.int32)
        self.longest = int(np.diff(self.start).max(initial=0))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Position of each key among the sorted hashes, -1 if absent."""
        hashes = mix(keys)
        at = self.start[(hashes >> self.shift).astype(np.int64)]
        found = np.where(self.hashes[at] == hashes, at, -1)
        if len(self.hashes) == 1:
            found[:] = -1
        rest = np.flatnonzero(found < 0)
        for step in range(1, self.longest):
            if not len(rest):
                break
            near = np.minimum(at[rest] + step, len(self.hashes) - 1)
            hit = self.hashes[near] == hashes[rest]
            hit &= near < len(self.hashes) - 1
            found[rest[hit]] = near[hit]
            rest = rest[~hit]
        return found


@dataclass
class Model:
    """Log probabilities of every known sequence and back-off weights of every context."""

    langs: list[str]
    keys: dict[int, HashArray] = field(default_factory=dict)
    logp: dict[int, np.ndarray] = field(default_factory=dict)
    contexts: dict[int, HashArray] = field(default_factory=dict)
    backoff: dict[int, np.ndarray] = field(default_factory=dict)
    mean: np.ndarray = None
    spread: np.ndarray = None

    def log_probs(self, packed: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Log probability of each sequence's last character in every language."""
        keys = packed & np.uint64((1 << 16 * order) - 1)
        at = self.keys[order].find(keys)
        out = self.logp[order][at]
        missing = np.flatnonzero(at < 0)
        if len(missing):
            if order == 1:
                out[missing] = self.backoff[1]
            else:
                context = self.contexts[order].find(keys[missing] >> BITS)
                weight = np.where(context[:, None] < 0, 0, self.backoff[order][context])
                out[missing] = weight + self.log_probs(packed[missing], order - 1)
        return out

    def entropies(self, texts: list[str]) -> np.ndarray:
        """Cross-entropy per character of non-empty texts, a column per language."""
        packed, starts = grams(texts)
        lengths = np.diff(starts, append=len(packed))
        return -np.add.reduceat(self.log_probs(packed), starts, axis=0) / lengths[:, None]


def fit(langs: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> Model:
    """Interpolated Kneser-Ney models from the counts of four-character sequences."""
    names = sorted(set(langs.tolist()))
    model = Model(names)
    column = np.searchsorted(np.array(names, object), langs) if names else np.empty(0, np.int64)
    # Lower orders count the distinct characters seen before a sequence.
    levels = {ORDER: (column, keys, counts.astype(float))}
    for order in range(ORDER - 1, 0, -1):
        above_column, above, _ = levels[order + 1]
        pairs = np.stack([above_column.astype(np.uint64), above & np.uint64((1 << 16 * order) - 1)], axis=1)
        unique, seen = np.unique(pairs, axis=0, return_counts=True)
        levels[order] = unique[:, 0].astype(np.int64), unique[:, 1], seen.astype(float)
    for order in range(1, ORDER + 1):
        column, keys, counts = levels[order]
        known = np.unique(keys)
        context = np.unique(keys >> BITS) if order > 1 else np.zeros(1, np.uint64)
        at, ctx = np.searchsorted(known, keys), np.searchsorted(context, keys >> BITS) if order > 1 else np.zeros(len(keys), int)
        shape = len(context), len(names)
        total, types = np.zeros(shape), np.zeros(shape)
        np.add.at(total, (ctx, column), counts)
        np.add.at(types, (ctx, column), 1)
        once = np.array([[np.sum((counts == n) & (column == k)) for k in range(len(names))] for n in (1, 2)], float)
        discount = np.where(once.min(axis=0) > 0, once[0] / np.maximum(once[0] + 2 * once[1], 1), 0.75)
        own = np.zeros((len(known), len(names)))
        own[at, column] = np.maximum(counts - discount[column], 0) / total[ctx, column]
        weight = np.where(total > 0, discount * types / np.maximum(total, 1), 1.0)
        if order == 1:
            lower = np.full((1, len(names)), 1 / 65536)
            below, weight_of = lower, weight[np.zeros(len(known), int)]
            model.backoff[1] = np.log(weight[0] * lower[0]).astype(np.float32)
        else:
            below = np.exp(model.log_probs(known, order - 1))
            weight_of = weight[np.searchsorted(context, known >> BITS)]
            model.contexts[order] = HashArray(context)
            model.backoff[order] = np.log(weight)[model.contexts[order].order].astype(np.float32)
        model.keys[order] = HashArray(known)
        model.logp[order] = np.log(own + weight_of * below)[model.keys[order].order].astype(np.float32)
    column, keys, counts = levels[ORDER]
    loss = -model.log_probs(keys)[np.arange(len(keys)), column] if len(keys) else np.empty(0)
    total = np.bincount(column, counts, len(names))
    model.mean = np.bincount(column, counts * loss, len(names)) / total
    model.spread = np.sqrt(np.maximum(np.bincount(column, counts * loss**2, len(names)) / total - model.mean**2, 0))
    return model


def low(order: int) -> int:
    """Mask of a packed sequence's last ``order`` characters."""
    return (1 << 16 * order) - 1


@dataclass
class Block:
    """Terms of some sequences, or of some contexts: those of key ``i`` start at ``first[i]``."""

    keys: HashArray
    first: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def add(self, sums: np.ndarray, rows: np.ndarray, keys: np.ndarray) -> None:
        """Add each key's terms to its row of ``sums``."""
        at = self.keys.find(keys)
        rows, at = rows[at >= 0], at[at >= 0]
        sizes = self.first[at + 1] - self.first[at]
        ends = np.cumsum(sizes)
        start = 0
        while start < len(at):
            done = ends[start] - sizes[start]
            stop = max(start + 1, int(np.searchsorted(ends, done + TERMS, "right")))
            size = sizes[start:stop]
            term = np.arange(size.sum()) + np.repeat(self.first[at[start:stop]] - (ends[start:stop] - size - done), size)
            cell = np.repeat(rows[start:stop], size) * sums.shape[1] + self.column[term]
            sums += np.bincount(cell, self.value[term], sums.size).reshape(sums.shape)
            start = stop


@dataclass
class BlockedModel:
    """The same models as sums of terms, in broadcast blocks.

    An unseen character after unseen contexts has log probability ``base``.
    Each known context adds its back-off weight, each known sequence what it
    gains over backing off.
    """

    langs: list[str]
    base: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    blocks: list[Broadcast]

    def entropies(self, texts: list[str]) -> np.ndarray:
        """Cross-entropy per character of non-empty texts, a column per language."""
        packed, starts = grams(texts)
        lengths = np.diff(starts, append=len(packed))
        rows = np.repeat(np.arange(len(texts)), lengths)
        sums = lengths[:, None] * self.base
        for number, sent in enumerate(self.blocks):
            # Read anew each time: ``value`` would keep every block in memory.
            block: dict[int, Block] = sent.load_from_path(sent._path) if sent._path else sent.value
            for kind, part in block.items():
                keys = packed & np.uint64(low(abs(kind)))
                keys = keys if kind > 0 else keys >> BITS
                here = block_of(keys, len(self.blocks)) == number
                part.add(sums, rows[here], keys[here])
        return -sums / lengths[:, None]


def block_of(keys: np.ndarray, blocks: int) -> np.ndarray:
    """Block of each packed sequence, as ``block_column`` gives it."""
    return sum((keys >> np.uint64(16 * k) & np.uint64(0xFFFF)) * np.uint64(31**k) for k in range(ORDER)) % np.uint64(blocks)


def block_column(key: str, blocks: int) -> Column:
    return sum(F.shiftrightunsigned(key, 16 * k).bitwiseAND(F.lit(0xFFFF)) * F.lit(31**k) for k in range(ORDER)) % F.lit(blocks)


def fit_blocks(counts: DataFrame, langs: list[str], blocks: int, scratch: Scratch) -> BlockedModel:
    """The models of ``fit``, computed from the table of counts with joins."""
    levels = {ORDER: counts}
    for order in range(ORDER - 1, 0, -1):
        levels[order] = scratch.write(levels[order + 1].groupBy("lang", F.col("gram").bitwiseAND(F.lit(low(order))).alias("gram"))
                                      .agg(F.count(F.lit(1)).alias("n")), f"level-{order}")
    terms, lower, base = [], None, {}
    for order in range(1, ORDER + 1):
        level = levels[order].withColumn("context", F.shiftrightunsigned("gram", 16))
        once = level.groupBy("lang").agg(F.count_if(F.col("n") == 1).alias("n1"), F.count_if(F.col("n") == 2).alias("n2"))
        discount = F.when((F.col("n1") > 0) & (F.col("n2") > 0), F.col("n1") / (F.col("n1") + 2 * F.col("n2"))).otherwise(0.75)
        contexts = scratch.write(
            level.groupBy("lang", "context").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("types"))
            .join(F.broadcast(once.select("lang", discount.alias("discount"))), "lang")
            .select("lang", "context", "total", "discount", (F.col("discount") * F.col("types") / F.col("total")).alias("weight")),
            f"contexts-{order}")
        if order == 1:
            base = {r["lang"]: np.log(r["weight"] / 65536) for r in contexts.collect()}  # one row per language
            known = level.join(F.broadcast(contexts), ["lang", "context"]).withColumn("below", F.lit(1 / 65536))
        else:
            terms.append(contexts.select(F.lit(-order).alias("kind"), "lang", F.col("context").alias("key"), F.log("weight").alias("value")))
            known = (level.join(contexts, ["lang", "context"]).withColumn("end", F.col("gram").bitwiseAND(F.lit(low(order - 1))))
                     .join(lower.select("lang", F.col("gram").alias("end"), F.col("p").alias("below")), ["lang", "end"]))
        backed = F.col("weight") * F.col("below")
        lower = scratch.write(known.select("lang", "gram", "n", ((F.col("n") - F.col("discount")) / F.col("total") + backed).alias("p"),
                                           backed.alias("backed")), f"order-{order}")
        terms.append(lower.select(F.lit(order).alias("kind"), "lang", F.col("gram").alias("key"), F.log(F.col("p") / F.col("backed")).alias("value")))
    loss = -F.log("p")
    fitted = {r["lang"]: r for r in lower.groupBy("lang").agg(
        (F.sum(F.col("n") * loss) / F.sum("n")).alias("mean"), (F.sum(F.col("n") * loss * loss) / F.sum("n")).alias("square")).collect()}
    mean, square = (np.array([fitted[lang][c] for lang in langs]) for c in ("mean", "square"))
    every = terms[0]
    for more in terms[1:]:
        every = every.union(more)
    every = scratch.write(every.withColumn("block", block_column("key", blocks)).orderBy("block"), "terms")
    context = counts.sparkSession.sparkContext
    sent = [context.broadcast(pack(every.filter(F.col("block") == number).drop("block").toArrow(), langs)) for number in range(blocks)]
    return BlockedModel(langs, np.array([base[lang] for lang in langs]), mean, np.sqrt(np.maximum(square - mean**2, 0)), sent)


def pack(terms: pa.Table, langs: list[str]) -> dict[int, Block]:
    """One block's terms, searchable by key, for each kind."""
    column = pa.compute.index_in(terms["lang"], pa.array(langs, pa.string())).to_numpy().astype(np.int32)
    kinds, keys, values = terms["kind"].to_numpy(), terms["key"].to_numpy().view(np.uint64), terms["value"].to_numpy()
    found = {}
    for kind in np.unique(kinds).tolist():
        chosen = np.flatnonzero(kinds == kind)
        chosen = chosen[np.argsort(mix(keys[chosen]), kind="stable")]
        distinct, sizes = np.unique(mix(keys[chosen]), return_counts=True)
        first = np.append(0, np.cumsum(sizes))
        found[kind] = Block(HashArray(keys[chosen][first[:-1]]), first, column[chosen], values[chosen])
    return found


def train(documents: DataFrame, cells: int = MODEL_CELLS) -> Model | BlockedModel:
    """Fit the models on all labelled rows; beyond ``cells`` probabilities they are cut into blocks."""
    scratch = Scratch(documents.sparkSession, "language")
    counted = scratch.write(count_grams(documents), "counts")
    sizes = {r["lang"]: r["count"] for r in counted.groupBy("lang").count().collect()}
    total = sum(sizes.values())
    if total * len(sizes) > cells:
        # A sequence has about three terms, so blocks hold less than half of ``cells``.
        return fit_blocks(counted, sorted(sizes), -(-8 * total // cells), scratch)
    kept = counted.toArrow()
    return fit(np.array(kept["lang"].to_pylist(), object), kept["gram"].to_numpy().view(np.uint64), kept["n"].to_numpy())


def delivered(spark: SparkSession, model: Model | BlockedModel) -> Callable[[], Model | BlockedModel]:
    """The model for use inside tasks; blocks are broadcast already."""
    return (lambda: model) if isinstance(model, BlockedModel) else shipped(spark, model)


def judge(model: Model | BlockedModel, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Language, score, cross-entropy and acceptance of each text."""
    texts = [text or "" for text in texts]
    lettered = [i for i, text in enumerate(texts) if has_letter(text)]
    lang, score = np.full(len(texts), "und", object), np.zeros(len(texts))
    entropy, accepted = np.full(len(texts), np.nan), np.zeros(len(texts), bool)
    if lettered and not model.langs:
        accepted[lettered] = True
    elif lettered:
        loss = model.entropies([texts[i] for i in lettered])
        best, n = loss.argmin(axis=1), np.array([len(texts[i]) for i in lettered])
        low = loss[np.arange(len(best)), best]
        lang[lettered] = np.array(model.langs, object)[best]
        score[lettered] = 1 / np.exp(-np.minimum((loss - low[:, None]) * n[:, None], 700)).sum(axis=1)
        entropy[lettered] = low
        accepted[lettered] = low <= model.mean[best] * (1 + EXCESS) + ERRORS * model.spread[best] / np.sqrt(n)
    return lang, score, entropy, accepted


def identify(documents: DataFrame, model: Model | BlockedModel) -> DataFrame:
    """One row per document: predicted language, score, cross-entropy and acceptance."""
    sent = delivered(documents.sparkSession, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent()
        for batch in (part for whole in batches for part in slices(whole)):
            lang, score, entropy, accepted = judge(model, batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lang, pa.string()), pa.array(score), pa.array(entropy, from_pandas=True),
                 pa.array(accepted)], ["doc_id", "lang_pred", "score", "entropy", "accepted"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double, entropy double, accepted boolean")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt without the held-out third."""
    documents = table(spark, data_dir, "documents")
    model = train(documents.filter(~held_out(F.col("doc_id"))))
    found = identify(documents, model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "entropy", "accepted")


def keep_accepted(documents: DataFrame) -> DataFrame:
    """The documents in one of the labelled languages.

    Judged in place, so rows keep all their columns and no text is moved;
    without labelled rows nothing can be judged and all texts with a letter stay.
    """
    model = train(documents)
    sent = delivered(documents.sparkSession, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent()
        for batch in (part for whole in batches for part in slices(whole)):
            yield batch.filter(pa.array(judge(model, batch.column("text").to_pylist())[3], pa.bool_()))

    return documents.mapInArrow(run, documents.schema)
