"""Phrases of two to five words that occur together more often than their parts suggest.

Texts are counted with weighted acyclic automata over words.  From its start state
an automaton reads a phrase word by word; the weight of the last transition is how
often the phrase occurs.  Each task builds one from the sorted phrases of every
batch of text and unites them as it goes.  What it sends on is cut by prefix
range, a hash range of a phrase's first two words, so that all counts of a phrase
meet in one place and frequent first words are spread.  There the automata are
united, weights added, and phrases below ``LEAST`` occurrences forgotten.

A frequent phrase has only frequent parts.  So words and pairs are counted first,
and longer phrases only along chains of frequent pairs, known to every task
through a bit table of fixed size (a false bit costs time, not results).  The
counts of a candidate's parts are then looked up by composing the wanted phrases
with the automaton of their prefix range.

Everything is counted per ``lang``, null as ``und``.  Null and empty texts have no
words.  Repeated rows count as often as they stand.  Equal scores go to the more
frequent, then to the smaller phrase.  An empty table gives no rows; other columns
are ignored.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seastate.llm.common import Scratch, shipped, slices, table

LEAST = 100
LONGEST = 5
TOP = 2000
# Transitions gathered before automata are united.
GATHERED = 2_000_000
DOCUMENTS_PER_RANGE = 100_000
FEWEST_RANGES = 64
# The table of frequent pairs has this many bits, in blocks as Spark's bitmap functions make them.
PAIR_BITS, BLOCK_BITS = 27, 15

# What a byte of UTF-8 text is: 0 part of a word, 1 between words, 2 between pieces.
KIND = np.zeros(256, np.uint8)
KIND[list(b" \t")] = 1
KIND[list(b".,;:!?\n\x0b\x0c\r")] = 2
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

# Words in order, and per length the transitions by (source, word): source state, word, weight.
# The transition at place i of one length leads to source i of the next; the first sources are prefix ranges.
Automaton = tuple[pa.Array, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]


def read_words(texts: list[str | None]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words in order, each word's place among them, and its piece."""
    data = np.frombuffer(b"\n".join((t or "").encode() for t in texts), np.uint8)
    kind = KIND[data]
    inside = kind == 0
    turns = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = turns[::2], turns[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    spelled = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(LOWER[data[inside]]))
    words, codes = in_order(spelled)
    return words, codes, np.cumsum(kind == 2)[starts]


def in_order(spelled: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Distinct strings in order, and the place of each given one among them."""
    coded = spelled.dictionary_encode()
    order = pc.sort_indices(coded.dictionary).to_numpy()
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return coded.dictionary.take(pa.array(order)), place[coded.indices.to_numpy(zero_copy_only=False)] if len(order) else np.empty(0, np.int64)


def merged(source: np.ndarray, word: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (source, word) in order, and the place of each given one among them."""
    keys, place = np.unique(source * n_words + word, return_inverse=True)
    return keys // max(n_words, 1), keys % max(n_words, 1), place


def build(words: pa.Array, codes: np.ndarray, at: np.ndarray, shortest: np.ndarray, longest: np.ndarray, start: np.ndarray) -> Automaton:
    """Automaton of the phrases that begin ``at`` some words, from the ``shortest`` to the ``longest``."""
    levels, state, length = [], start, 1
    while len(at):
        source, word, state = merged(state, codes[at + length - 1], len(words))
        counted = np.bincount(state[shortest <= length], minlength=len(source))
        levels.append((source, word, counted))
        more = longest > length
        at, shortest, longest, state, length = at[more], shortest[more], longest[more], state[more], length + 1
    return words, levels


def unite(parts: list[Automaton]) -> Automaton:
    """One automaton with the sums of all weights."""
    if len(parts) == 1:
        return parts[0]
    words, codes = in_order(pa.concat_arrays([own for own, _ in parts]))
    codes = np.split(codes, np.cumsum([len(own) for own, _ in parts])[:-1])
    levels, states = [], [None] * len(parts)
    for depth in range(max(len(own) for _, own in parts)):
        held = [k for k, (_, own) in enumerate(parts) if depth < len(own)]
        rows = [parts[k][1][depth] for k in held]
        source = np.concatenate([states[k][s] if depth else s for k, (s, _, _) in zip(held, rows)])
        source, word, place = merged(source, np.concatenate([codes[k][w] for k, (_, w, _) in zip(held, rows)]), len(words))
        weight = np.zeros(len(source), np.int64)
        np.add.at(weight, place, np.concatenate([n for _, _, n in rows]))
        levels.append((source, word, weight))
        for k, own in zip(held, np.split(place, np.cumsum([len(s) for s, _, _ in rows])[:-1])):
            states[k] = own
    return words, levels


def keep(automaton: Automaton, least: int) -> Automaton:
    """The automaton without phrases below ``least`` and without paths to nowhere."""
    words, levels = automaton
    kept, wanted = [], np.empty(0, np.int64)
    for source, word, weight in reversed(levels):
        stays = weight >= least
        stays[wanted] = True
        place = np.cumsum(stays) - 1
        if kept:
            kept[-1] = (place[kept[-1][0]], *kept[-1][1:])
        kept.append((source[stays], word[stays], weight[stays]))
        wanted = source[stays]
    return with_used_words(words, [level for level in reversed(kept) if len(level[0])])


def with_used_words(words: pa.Array, levels: list) -> Automaton:
    used, place = np.unique(np.concatenate([w for _, w, _ in levels] or [np.empty(0, np.int64)]), return_inverse=True)
    places = np.split(place, np.cumsum([len(w) for _, w, _ in levels])[:-1]) if levels else []
    return words.take(pa.array(used)), [(s, own, n) for (s, _, n), own in zip(levels, places)]


def by_range(automaton: Automaton) -> Iterator[tuple[int, Automaton]]:
    """The parts of an automaton that begin at each prefix range."""
    words, levels = automaton
    for start in np.unique(levels[0][0]).tolist() if levels else ():
        cut, low, high = [], start, start + 1
        for depth, (source, word, weight) in enumerate(levels):
            first, last = np.searchsorted(source, [low, high])
            if first == last:
                break
            cut.append((source[first:last] - (low if depth else 0), word[first:last], weight[first:last]))
            low, high = first, last
        yield start, with_used_words(words, cut)


def packed(automaton: Automaton) -> bytes:
    """Bytes of an automaton with numbers as narrow as they fit."""
    words, levels = automaton
    narrow = lambda a: a.astype(np.min_scalar_type(int(a.max()))) if len(a) else a
    return pickle.dumps(("\n".join(words.to_pylist()), [tuple(map(narrow, level)) for level in levels]))


def unpacked(data: bytes) -> Automaton:
    words, levels = pickle.loads(data)
    return pa.array(words.split("\n"), pa.large_string()), [tuple(a.astype(np.int64) for a in level) for level in levels]


def spelled_out(automaton: Automaton, least: int) -> Iterator[tuple[str, int, int]]:
    """(phrase, words, weight) of every phrase with at least ``least``."""
    words, levels = automaton
    words, before = words.to_pylist(), None
    for length, (source, word, weight) in enumerate(levels, 1):
        before = [words[w] if before is None else f"{before[s]} {words[w]}" for s, w in zip(source.tolist(), word.tolist())]
        yield from ((phrase, length, n) for phrase, n in zip(before, weight.tolist()) if n >= least)


def compose(automaton: Automaton, start: int, phrases: list[str]) -> np.ndarray:
    """Weight of each phrase, 0 for those the automaton does not hold."""
    words, levels = automaton
    place = {word: n for n, word in enumerate(words.to_pylist())}
    asked = [[place.get(word, -1) for word in phrase.split(" ")] for phrase in phrases]
    found, at, state = np.zeros(len(phrases), np.int64), np.arange(len(phrases)), np.full(len(phrases), start)
    for length, (source, word, weight) in enumerate(levels, 1):
        code = np.array([asked[k][length - 1] for k in at.tolist()], np.int64)
        keys, wanted = source * len(words) + word, state * len(words) + code
        there = np.searchsorted(keys, wanted)
        hit = (code >= 0) & (keys[np.minimum(there, len(keys) - 1)] == wanted)
        at, state = at[hit], there[hit]
        ends = np.array([len(asked[k]) == length for k in at.tolist()], bool)
        found[at[ends]] = weight[state[ends]]
        at, state = at[~ends], state[~ends]
    return found


def prefix_hash(words: Column) -> Column:
    """Hash of a phrase's first two words, or of its only one."""
    second = F.when(F.size(words) > 1, F.shiftleft(F.xxhash64(F.get(words, F.lit(1))), 1)).otherwise(F.lit(0).cast("long"))
    return F.xxhash64(F.get(words, F.lit(0))).bitwiseXOR(second)


def pair_bit(lang: Column, words: Column) -> Column:
    """The bit that stands for a pair of words."""
    mixed = prefix_hash(words).bitwiseXOR(F.shiftleft(F.xxhash64(lang), 2))
    return F.shiftright(mixed, 20).bitwiseAND(F.lit((1 << PAIR_BITS) - 1))


def hashes(words: list[str]) -> np.ndarray:
    """What Spark's ``xxhash64`` gives for each word."""
    return np.array([xxhash.xxh64_intdigest(word.encode(), 42) for word in words], np.uint64).view(np.int64)


def counted(documents: DataFrame, ranges: int, least: int, pairs: np.ndarray | None, scratch: Scratch, name: str) -> DataFrame:
    """Automata of the frequent phrases per language and prefix range.

    Without ``pairs`` they hold words and pairs, and ``words`` is how many words the
    range saw; with the bit table of frequent pairs they hold longer phrases.
    """
    listed = shipped(documents.sparkSession, pairs)

    def read(lang: str, texts: list[str | None], frequent: np.ndarray | None) -> Automaton:
        words, codes, piece = read_words(texts)
        own = hashes(words.to_pylist())[codes] if len(codes) else np.empty(0, np.int64)
        prefix, together = own[:-1] ^ (own[1:] << 1), piece[:-1] == piece[1:]
        if frequent is None:
            at = np.flatnonzero(together)
            single, two = np.ones(len(codes), np.int64), np.full(len(at), 2)
            return build(words, codes, np.concatenate([np.arange(len(codes)), at]), np.concatenate([single, two]),
                         np.concatenate([single, two]), np.concatenate([own, prefix[at]]) % ranges)
        bit = (prefix ^ (hashes([lang]) << 2)) >> 20 & (1 << PAIR_BITS) - 1
        linked = together & (frequent[bit >> 3] >> (bit & 7) & 1).astype(bool)
        longest, chain = np.ones(len(codes), np.int64), np.ones(len(codes), bool)
        for k in range(LONGEST - 1):
            chain = chain & np.concatenate([linked[k:], np.zeros(min(k + 1, len(codes)), bool)])
            longest += chain
        at = np.flatnonzero(longest > 2)
        return build(words, codes, at, np.full(len(at), 3), longest[at], prefix[at] % ranges)

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, gathered, size = listed(), {}, 0

        def sent() -> pa.RecordBatch:
            rows = [(lang, start, packed(part)) for lang, parts in gathered.items() for start, part in by_range(unite(parts))]
            langs, starts, data = zip(*rows) if rows else ((), (), ())
            return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(starts, pa.int64()), pa.array(data, pa.binary())],
                                              ["lang", "start", "automaton"])

        for batch in (part for whole in batches for part in slices(whole)):
            for lang in pc.unique(batch.column("lang")).to_pylist():
                own = batch.filter(pc.equal(batch.column("lang"), lang)).column("text").to_pylist()
                gathered.setdefault(lang, []).append(read(lang, own, frequent))
                size += sum(len(source) for source, _, _ in gathered[lang][-1][1])
            if size > GATHERED:
                yield sent()
                gathered, size = {}, 0
        yield sent()

    def together(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for data in (value for batch in batches for value in batch.column("automaton")):
            parts.append(unpacked(data.as_py()))
            size += sum(len(source) for source, _, _ in parts[-1][1])
            if size > GATHERED:
                parts = [unite(parts)]
                size = 0
        whole = unite(parts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([key[0].as_py()], pa.string()), pa.array([key[1].as_py()], pa.int64()),
             pa.array([packed(keep(whole, least))], pa.binary()), pa.array([int(whole[1][0][2].sum())], pa.int64())],
            ["lang", "start", "automaton", "words"])

    shards = documents.mapInArrow(shard, "lang string, start long, automaton binary")
    return scratch.write(shards.groupBy("lang", "start").applyInArrow(together, "lang string, start long, automaton binary, words long"), name)


def frequent_phrases(automata: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase``, ``size`` in words and ``n`` of every phrase of the automata."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, data in zip(batch.column("lang").to_pylist(), batch.column("automaton")):
                phrase, size, n = list(zip(*spelled_out(unpacked(data.as_py()), least))) or ((), (), ())
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(phrase), pa.string()), pa.array(phrase, pa.string()),
                                                  pa.array(size, pa.int32()), pa.array(n, pa.int64())], ["lang", "phrase", "size", "n"])

    return automata.select("lang", "automaton").mapInArrow(spell, "lang string, phrase string, size int, n long")


def pair_table(pairs: DataFrame) -> np.ndarray:
    """The bit table of the given pairs: at most 2**PAIR_BITS bits, whatever their number."""
    bits = pairs.select(pair_bit(F.col("lang"), F.split("phrase", " ")).alias("bit"))
    blocks = bits.groupBy(F.shiftright("bit", BLOCK_BITS).alias("block")).agg(
        F.bitmap_construct_agg(F.col("bit").bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))).alias("bits"))
    whole = np.zeros((1 << PAIR_BITS) // 8, np.uint8)
    for block, data in blocks.toLocalIterator():
        whole[block << (BLOCK_BITS - 3):(block + 1) << (BLOCK_BITS - 3)] = np.frombuffer(data, np.uint8)
    return whole


def part_counts(parts: DataFrame, automata: DataFrame, ranges: int) -> DataFrame:
    """``lang``, ``part`` and ``n`` of each wanted phrase, by composition with the automaton of its prefix range."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, start, data, wanted in zip(*(batch.column(c) for c in ("lang", "start", "automaton", "wanted"))):
                phrases = wanted.as_py()
                n = compose(unpacked(data.as_py()), start.as_py(), phrases)
                yield pa.RecordBatch.from_arrays([pa.array([lang.as_py()] * len(phrases), pa.string()), pa.array(phrases, pa.string()),
                                                  pa.array(n)], ["lang", "part", "n"])

    start = F.pmod(prefix_hash(F.split("part", " ")), F.lit(ranges))
    wanted = parts.distinct().groupBy("lang", start.alias("start")).agg(F.collect_list("part").alias("wanted"))
    return (automata.join(wanted, ["lang", "start"]).select("lang", "start", "automaton", "wanted")
            .mapInArrow(look_up, "lang string, part string, n long").filter("n > 0"))


def collocations(documents: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than chance joins their parts.

    ``a``, ``l`` and ``r`` count the phrase and its two parts at the weakest cut,
    ``n`` all words; ``score`` is 1000 * a * n / (l * r) rounded down.  A phrase
    that only occurs inside a longer one is left out.
    """
    scratch = Scratch(documents.sparkSession, "collocations")
    docs = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").filter("text is not null")
    ranges = max(FEWEST_RANGES, docs.count() // DOCUMENTS_PER_RANGE)
    short = counted(docs, ranges, least, None, scratch, "short")
    pairs = scratch.write(frequent_phrases(short, least).filter("size = 2"), "pairs")
    long = counted(docs, ranges, least, pair_table(pairs), scratch, "long")
    phrases = scratch.write(pairs.union(frequent_phrases(long, least)), "phrases")
    # Every cut into a first part and the rest.
    words = F.split("phrase", " ")
    cuts = (phrases.select("lang", "phrase", "size", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
            .withColumns({"first": F.array_join(F.slice(words, F.lit(1), F.col("k")), " "),
                          "rest": F.array_join(F.slice(words, F.col("k") + 1, F.col("size")), " ")}))
    parts = cuts.select("lang", F.explode(F.array("first", "rest")).alias("part"))
    known = scratch.write(part_counts(parts, short.union(long), ranges), "parts")
    counts = lambda part, name: known.select("lang", F.col("part").alias(part), F.col("n").alias(name))
    total = short.groupBy("lang").agg(F.sum("words").alias("n"))
    score = F.expr("cast(1000 * a as decimal(20,0)) * cast(n as decimal(18,0)) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    scored = scratch.write(cuts.join(counts("first", "l"), ["lang", "first"]).join(counts("rest", "r"), ["lang", "rest"])
                           .join(F.broadcast(total), "lang").withColumn("score", score), "cuts")
    inside = (scored.filter("l = a and k = size - 1").select("lang", F.col("first").alias("phrase"))
              .union(scored.filter("r = a and k = 1").select("lang", F.col("rest").alias("phrase"))).distinct())
    best = (scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
            .join(inside, ["lang", "phrase"], "left_anti"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", F.row_number().over(order).cast("long"))
            .filter(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collocations of every language of the documents."""
    return collocations(table(spark, data_dir, "documents"))
