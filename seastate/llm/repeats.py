"""Repeated passages removed with suffix arrays.

A byte goes if it lies in a string of ``length`` bytes that also starts
earlier: in a document with a smaller id, or earlier in the same one.  Strings
are judged on the input texts, as UTF-8, and never cross documents.

Equal strings have to meet in one shard.  Each window of ``length`` bytes is
filed under its anchor, the leftmost of its short substrings with the smallest
hash; equal windows have equal anchors.  Anchors that occur once can't repeat
and go first, which leaves little more than the repeated text.  The stretches
around the others are dealt to shards by anchor.  A shard sorts its suffixes by
Larsson-Sadakane doubling, finds common prefixes with Kasai's pass and keeps
the earliest window of each run that shares ``length`` bytes.  If an anchor
fills several suffix arrays, the later ones look their windows up in the earlier
ones by binary search; one that would overfill a task has each window compared
through its 128-bit hash by a distributed minimum instead.

Null and empty texts, and rows without an id, lose nothing.  Repeated rows are
one document; if rows share an id but not the text, each loses the positions
found in any of them.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seastate.llm.common import Scratch, free_prefix, slices, table

LENGTH = 100
# Bytes of an anchor (a sum of 16 and 8, see below).
ANCHOR = 24
# Text positions handled at once when anchors are looked for (about), and in one suffix array.
SEGMENT = 1 << 15
SUFFIXES = (1 << 21) - 2
# Stretches of one anchor that a task compares itself, and bytes a shard holds, about.
CROWDED = 40_000
SHARD_BYTES = 12 << 20


def substring_hashes(text: np.ndarray) -> np.ndarray:
    """Hash of the ``ANCHOR`` bytes from each position on."""
    factor = np.uint64(0x9E3779B97F4A7C15)
    grown = {1: text.astype(np.uint64) + np.uint64(1)}
    for size in (1, 2, 4, 8):
        half = grown[size]
        grown[2 * size] = half[:-size] * (factor + np.uint64(2 * size)) + half[size:]
    code = grown[16][:-8] * factor + grown[8][16:]
    code ^= code >> np.uint64(29)
    code *= np.uint64(0xBF58476D1CE4E5B9)
    code ^= code >> np.uint64(32)
    return code


def anchors(pieces: list[bytes], length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, piece, first window and number of windows of each run of windows with one anchor.

    The pieces hold less than ``2 ** 20`` bytes together and at least ``length`` each.
    """
    text = np.frombuffer(b"".join(pieces), np.uint8)
    code = substring_hashes(text)
    # Smallest hash of a window, the leftmost of equal ones: the position is in the low bits.
    low, n = np.uint64(20), len(text) - length + 1
    least = (code >> low << low) | np.arange(len(code), dtype=np.uint64)
    span, width = 1, length - ANCHOR + 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[:n], least[width - span:width - span + n])
    ends = np.cumsum([len(p) for p in pieces])
    starts = np.append(0, ends[:-1])
    inside = np.ones(n, bool)
    for end in ends[:-1].tolist():
        inside[end - length + 1:end] = False
    windows = np.flatnonzero(inside)
    at = (least[windows] & np.uint64((1 << 20) - 1)).astype(np.int64)
    first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    piece = np.searchsorted(starts, windows[first], side="right") - 1
    return code[at[first]], piece, windows[first] - starts[piece], np.diff(first, append=len(at))


def find_anchors(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``h`` (anchor), ``doc_id``, ``lo`` (first window) and ``n`` (windows) of every run."""

    def blocks(batch: pa.RecordBatch) -> Iterator[list[tuple[int, int, bytes]]]:
        block, size = [], 0
        for doc, data in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
            for at in range(0, len(data) - length + 1, SEGMENT - length + 1):
                block.append((doc, at, data[at:at + SEGMENT]))
                size += len(block[-1][2])
                if size >= SEGMENT:
                    yield block
                    block, size = [], 0
        if block:
            yield block

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for whole in batches for part in slices(whole) for block in blocks(part)):
            docs, offsets, pieces = zip(*block)
            code, piece, first, n = anchors(pieces, length)
            yield pa.RecordBatch.from_arrays(
                [pa.array(code.view(np.int64)), pa.array(np.array(docs)[piece]), pa.array((first + np.array(offsets)[piece]).astype(np.int32)),
                 pa.array(n.astype(np.int32))], ["h", "doc_id", "lo", "n"])

    return (documents.filter("doc_id is not null and octet_length(text) >= " + str(length))
            .select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "h long, doc_id long, lo int, n int"))


def suffix_array(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``text`` sorted by their next ``depth`` bytes or more, and their ranks (equal for ties).

    Larsson-Sadakane refinement: ranks by the first bytes are refined by the
    rank of the suffix so many bytes further on, which doubles the sorted
    length; groups of one are done.  Rank, next rank and position share one
    64-bit sort key.
    """
    n, bits = len(text), np.uint64(21)
    padded = np.concatenate([text.astype(np.uint64), np.zeros(5, np.uint64)])
    key = np.zeros(n, np.uint64)
    for k in range(5):
        key = key << np.uint64(8) | padded[k:n + k]
    key = np.sort(key << bits | np.arange(n, dtype=np.uint64))
    low = np.uint64((1 << 21) - 1)
    order = (key & low).astype(np.int64)
    rank = np.zeros(n + 2 * depth, np.uint64)
    slots, group, sorted_to = np.arange(n), key >> bits, 5
    while True:
        # `slots` are the places still unsorted; `group` tells their members apart.
        first = np.append(True, group[1:] != group[:-1])
        start = np.maximum.accumulate(np.where(first, np.arange(len(slots)), 0))
        rank[order[slots]] = slots[start].astype(np.uint64) + np.uint64(1)
        alone = first & np.append(first[1:], True)
        slots = slots[~alone]
        if sorted_to >= depth or not len(slots):
            return order, rank[:n]
        at = order[slots]
        key = np.sort(rank[at] << np.uint64(42) | rank[at + sorted_to] << bits | at.astype(np.uint64))
        order[slots], group = (key & low).astype(np.int64), key >> bits
        sorted_to *= 2


def common_prefixes(text: np.ndarray, order: np.ndarray, rank: np.ndarray, starts: np.ndarray, sizes: np.ndarray,
                    most: int) -> np.ndarray:
    """Bytes each suffix shares with the one sorted before it, counted up to ``most``.

    Kasai's pass in text order, for all stretches (``starts``, ``sizes``) side by
    side: a suffix shares at least one byte less than the suffix before it did.
    Suffixes of equal rank share more than ``most``; as their order is open, a
    suffix that follows one of them and has another rank is counted afresh.
    """
    n = len(text)
    before = np.full(n, n, np.int64)
    before[order[1:]] = order[:-1]
    ranks = np.append(rank, np.uint64(0))
    padded = np.concatenate([text.astype(np.int16), np.full(most + 1, -1, np.int16)])
    other = np.concatenate([text.astype(np.int16), np.full(most + 1, -2, np.int16)])
    shared = np.zeros(n, np.int16)
    by_size = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[by_size], sizes[by_size]
    carried = np.zeros(len(starts), np.int64)
    for step in range(int(sizes.max(initial=0))):
        lanes = int(np.searchsorted(-sizes, -step, side="left"))
        at = starts[:lanes] + step
        near, have = before[at], carried[:lanes]
        afresh = np.flatnonzero((have == most) & (ranks[at] != ranks[near]))
        have = np.maximum(have - 1, 0)
        have[ranks[at] == ranks[near]] = most
        if len(afresh):
            reach = np.arange(most)
            same = padded[at[afresh, None] + reach] == other[near[afresh, None] + reach]
            have[afresh] = np.where(same.all(axis=1), most, same.argmin(axis=1))
        open_ = np.flatnonzero(have < most)
        while len(open_):
            open_ = open_[padded[at[open_] + have[open_]] == other[near[open_] + have[open_]]]
            have[open_] += 1
            open_ = open_[have[open_] < most]
        shared[at], carried = have, have
    return shared[order]


def repeated_windows(bodies: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Which windows of the bodies occur earlier: text, window starts in sorted order, whether each is the
    first of its kind, and the bodies' starts.  Bodies are in order of their documents and positions."""
    text = np.frombuffer(b"".join(bodies), np.uint8)
    sizes = np.array([len(b) for b in bodies])
    starts = np.cumsum(sizes) - sizes
    order, rank = suffix_array(text, length)
    shared = common_prefixes(text, order, rank, starts, sizes, length)
    whole = np.zeros(len(text), bool)
    owner = np.repeat(np.arange(len(bodies)), sizes)
    whole[:] = np.arange(len(text)) + length <= (starts + sizes)[owner]
    kind = np.cumsum(shared < length)
    kept = whole[order]
    order, kind = order[kept], kind[kept]
    begin = np.flatnonzero(np.append(True, kind[1:] != kind[:-1])) if len(kind) else np.empty(0, np.int64)
    earliest = np.repeat(np.minimum.reduceat(order, begin), np.diff(begin, append=len(kind))) if len(kind) else order
    return text, order, order == earliest, starts


def _strings(text: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """The windows as comparable strings; a closing byte keeps trailing zeros."""
    out = np.ones((len(at), length + 1), np.uint8)
    out[:, :length] = np.lib.stride_tricks.sliding_window_view(text, length)[at]
    return out.view(f"S{length + 1}").ravel()


def comparable(h: np.ndarray, bodies: list[bytes], length: int) -> np.ndarray:
    """Which of the different ``bodies`` may share a window with another one.

    Equal windows hold the same anchor at the same place, so at least half of a
    window's other bytes lie on one side of it.  A body whose anchor has no such
    half in common with another body shares no window.
    """
    half = (length - ANCHOR) // 2
    names, sides = h.tolist(), []
    for begin in range(0, len(bodies), 1000):
        part = bodies[begin:begin + 1000]
        sizes = np.array([len(b) for b in part])
        starts = np.cumsum(sizes) - sizes
        text = np.frombuffer(b"".join(part) + bytes(ANCHOR - 1), np.uint8)
        hits = np.flatnonzero(substring_hashes(text).view(np.int64) == np.repeat(h[begin:begin + 1000], sizes))
        owner, first = np.unique(np.searchsorted(starts, hits, side="right") - 1, return_index=True)
        at = np.full(len(part), -1)
        at[owner] = hits[first] - starts[owner]
        for name, body, a in zip(names[begin:], part, at.tolist()):
            if a < 0 or a + ANCHOR > len(body):
                sides.append([name])
            else:
                left, right = body[max(a - half, 0):a], body[a + ANCHOR:a + ANCHOR + half]
                sides.append([(name, left)] * (len(left) == half) + [(right, name)] * (len(right) == half))
    times = Counter(side for both in sides for side in both)
    return np.array([any(times[side] > 1 for side in both) for both in sides], bool)


def shard_spans(h: np.ndarray, docs: np.ndarray, lo: np.ndarray, bodies: list[bytes], length: int = LENGTH,
                suffixes: int = SUFFIXES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Removed spans (document, start, end) of the stretches in one shard."""
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    first: dict[tuple[int, bytes], tuple[int, int]] = {}
    single: list[int] = []
    again: list[int] = []
    order = np.lexsort((lo, docs, h))
    for i, name, *place in zip(*(c.tolist() for c in (order, h[order], docs[order], lo[order]))):
        seen = first.setdefault((name, bodies[i]), place)
        if seen is place:
            single.append(i)
        elif seen != place:
            again.append(i)  # the whole stretch stands earlier
    if single:
        single = np.array(single)[comparable(h[single], [bodies[i] for i in single], length)].tolist()
    again = np.array(again, np.int64)
    out.append((docs[again], lo[again], lo[again] + np.array([len(bodies[i]) for i in again.tolist()], np.int64)))
    block, size = [], 0
    earlier: list[np.ndarray] = []  # sorted windows of the current anchor's full suffix arrays

    def close(rows: list[int], more: bool) -> None:
        text, at, new, starts = repeated_windows([bodies[i] for i in rows], length)
        if earlier or more:
            names = h[np.array(rows)][np.searchsorted(starts, at, side="right") - 1]
            for strings in earlier:
                ask = np.flatnonzero(new & (names == h[rows[0]]))
                wanted = _strings(text, at[ask], length)
                near = np.minimum(np.searchsorted(strings, wanted), len(strings) - 1)
                new[ask[strings[near] == wanted]] = False
            if h[rows[0]] != h[rows[-1]]:
                earlier.clear()
            if more:
                earlier.append(_strings(text, at[new & (names == h[rows[-1]])], length))
        if not more:
            earlier.clear()
        gone = np.sort(at[~new])
        if len(gone):
            body = np.searchsorted(starts, gone, side="right") - 1
            begin = np.flatnonzero(np.append(True, (np.diff(gone) > 1) | (np.diff(body) > 0)))
            end = np.append(begin[1:], len(gone)) - 1
            row = np.array(rows)[body[begin]]
            offset = lo[row] - starts[body[begin]]
            out.append((docs[row], gone[begin] + offset, gone[end] + offset + length))

    for i in single:
        if block and size + len(bodies[i]) > suffixes:
            close(block, h[block[-1]] == h[i])
            block, size = [], 0
        block.append(i)
        size += len(bodies[i])
    if block:
        close(block, False)
    return tuple(np.concatenate(c) for c in zip(*out))


def stretches(batch: pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """Anchor, document, start and bytes of every run listed with the texts of a batch."""
    runs = batch.column("runs")
    h, lo, n = (runs.flatten().field(c).to_numpy(zero_copy_only=False) for c in ("h", "lo", "n"))
    counts = runs.value_lengths().to_numpy(zero_copy_only=False)
    texts = batch.column("text").cast(pa.binary())
    # Rows that share an id share their runs too, and a shorter text may end before one.
    fits = lo + n + length - 1 <= np.repeat(pc.binary_length(texts).to_numpy(zero_copy_only=False), counts)
    ends, bodies, at = (lo + n + length - 1).tolist(), [], 0
    starts, inside = lo.tolist(), fits.tolist()
    for text, count in zip(texts.to_pylist(), counts.tolist()):
        bodies += [text[starts[k]:ends[k]] for k in range(at, at + count) if inside[k]]
        at += count
    docs = np.repeat(batch.column("doc_id").to_numpy(zero_copy_only=False), counts)
    return h[fits], docs[fits], lo[fits].astype(np.int64), bodies


SPANS = "doc_id long, lo long, hi long"


def find_spans(documents: DataFrame, scratch: Scratch, length: int = LENGTH, crowded: int = CROWDED) -> DataFrame:
    """Documents with repeated text: ``doc_id``, ``text`` and ``spans`` (array of removed (lo, hi), may overlap)."""
    found = find_anchors(documents, length)
    often = found.groupBy("h").agg(F.count("*").alias("times")).filter("times > 1")
    hits = (found.join(often, "h").withColumn("crowded", F.col("times") > crowded)
            .groupBy("doc_id").agg(F.collect_list(F.struct("h", "lo", "n", "crowded")).alias("runs")))
    texts = scratch.write(documents.select("doc_id", "text").join(hits, "doc_id"), "texts")
    volume = texts.select(F.sum(F.aggregate("runs", F.lit(0).cast("long"), lambda s, r: s + r["n"] + length - 1))).first()[0] or 0
    shards = int(volume // SHARD_BYTES) + 1

    def bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, limit=1 << 20)):
            *numbers, found = stretches(batch, length)
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in numbers), pa.array(found, pa.binary())], ["h", "doc_id", "lo", "body"])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A stretch that stands earlier in the batch is repeated as a whole; `code` is null and `hi` its end.
        for batch in (part for whole in batches for part in slices(whole, limit=1 << 20)):
            rows, seen = [], {}
            _, docs, lo, found = stretches(batch, length)
            order = np.lexsort((lo, docs))
            for i, doc, at in zip(order.tolist(), docs[order].tolist(), lo[order].tolist()):
                body = found[i]
                if seen.setdefault(body, (doc, at)) != (doc, at):
                    rows.append((None, doc, at, at + len(body)))
                else:
                    rows += [(xxhash.xxh3_128_digest(body[k:k + length]), doc, at + k, at + k + length) for k in range(len(body) - length + 1)]
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.binary()), *(pa.array(c, pa.int64()) for c in columns[1:])],
                                             ["code", "doc_id", "lo", "hi"])

    def holding(crowded: bool) -> DataFrame:
        runs = F.filter("runs", lambda r: r["crowded"] == F.lit(crowded))
        return texts.select("doc_id", "text", runs.alias("runs")).filter(F.size("runs") > 0)

    def shard(group: pa.Table) -> pa.Table:
        spans = shard_spans(*(group[c].to_numpy() for c in ("h", "doc_id", "lo")), group["body"].to_pylist(), length)
        return pa.table(dict(zip(("doc_id", "lo", "hi"), (pa.array(c.astype(np.int64)) for c in spans))))

    spans = (holding(False).mapInArrow(bodies, "h long, doc_id long, lo long, body binary")
             .groupBy(F.pmod("h", F.lit(shards)).alias("shard")).applyInArrow(shard, SPANS))
    if not holding(True).isEmpty():
        hashed = scratch.write(holding(True).mapInArrow(windows, f"code binary, {SPANS}"), "windows")
        least = hashed.filter("code is not null").groupBy("code").agg(F.min(F.struct("doc_id", "lo")).alias("least"))
        later = hashed.join(least, "code").filter(F.struct("doc_id", "lo") > F.col("least"))
        spans = spans.union(hashed.filter("code is null").union(later.drop("least")).select("doc_id", "lo", "hi"))
    removed = spans.groupBy("doc_id").agg(F.collect_list(F.struct("lo", "hi")).alias("spans"))
    return texts.select("doc_id", "text").join(removed, "doc_id")


def remaining(data: bytes, spans: list[dict]) -> tuple[bytes, int]:
    """The bytes outside all spans, and the number of maximal removed runs."""
    kept, at, runs = [], 0, 0
    for lo, hi in sorted((s["lo"], min(s["hi"], len(data))) for s in spans):
        if lo >= hi:
            continue
        if lo > at or not runs:
            kept.append(data[at:lo])
            runs += 1
        at = max(at, hi)
    return b"".join([*kept, data[at:]]), runs


def cut_repeats(documents: DataFrame, length: int = LENGTH, crowded: int = CROWDED) -> DataFrame:
    """Documents that lose text: ``doc_id``, bytes and runs removed, digest of what is left, and ``kept``, the
    remaining text without characters that were cut in two."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            rows = []
            for doc, text, spans in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "spans"))):
                data = text.encode("utf-8", "surrogatepass")
                left, runs = remaining(data, spans)
                rows.append((doc, len(data) - len(left), runs, hashlib.sha256(left).hexdigest(), left.decode("utf-8", "ignore")))
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc_id", "n_removed", "n_spans", "kept_sha256", "kept"])

    found = find_spans(documents, Scratch(documents.sparkSession, "repeats"), length, crowded)
    return found.mapInArrow(run, "doc_id long, n_removed long, n_spans long, kept_sha256 string, kept string")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses to repeated passages."""
    documents = table(spark, data_dir, "documents")
    cut = cut_repeats(documents).drop("kept").distinct()
    whole = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return (whole.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("whole"))
            .join(cut, "doc_id", "left")
            .select("doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
                    F.coalesce("n_spans", F.lit(0)).alias("n_spans"), F.coalesce("kept_sha256", "whole").alias("kept_sha256")))


def drop_repeats(documents: DataFrame) -> DataFrame:
    """The documents without repeated passages; one that loses all its text goes."""
    kept = free_prefix(documents, "kept") + "kept"
    cut = cut_repeats(documents).select("doc_id", F.col("kept").alias(kept)).dropDuplicates(["doc_id"])
    left = documents.join(cut, "doc_id", "left").filter(F.col(kept).isNull() | (F.col(kept) != ""))
    text = F.coalesce(kept, "text")
    chars = {"n_chars": F.when(F.col(kept).isNull(), F.col("n_chars")).otherwise(F.length(kept))} if "n_chars" in documents.columns else {}
    return left.withColumns({"text": text, **chars}).select(*documents.columns)
