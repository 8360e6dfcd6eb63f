"""Near-duplicate documents by SimHash fingerprints.

A fingerprint bit is set if more than half of a text's shingle hashes have it.
Texts link when their fingerprints differ in at most ``radius`` bits, and
linked texts form groups named by their smallest document id.

Candidates come from cutting the 64 bits into blocks: of ``radius + k`` blocks,
``k`` are untouched by the differing bits, so every combination of ``k`` blocks
is a key and all fingerprints with equal keys are compared.  ``k`` grows with
the number of fingerprints so that keys stay selective.  Inside a task the
fingerprints stand as bit planes: one pass compares each with the one so many
places further on, 64 at a time, adds up differing bits in carry-save counters
and abandons words in which every distance is already too large.  Only links
that join two groups are returned, not all pairs.

A key shared by very many fingerprints is dealt out as pairs of chunks, so that
no task holds more than two chunks and no pair is missed.

Null and empty texts have fingerprint zero, which links like any other.  Rows
with a null id keep their fingerprint but belong to no group.  Rows that share
an id are one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seastate.llm.common import Scratch, slices, table
from seastate.llm.components import connected_components

SHINGLE = 4
RADIUS = 4
SEED = 42
# Fingerprints per key that one task compares at once; larger keys are split.
CHUNK = 16_384
# Candidate rows a task holds, about.
GROUP_ROWS = 200_000


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """SimHash of a text's word shingles, repeats included."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: ASCII letters and white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])[:max(1, len(words) - shingle + 1)].tolist()
    stops = (ends[min(shingle, len(words)) - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    total, n = np.zeros(64, np.int64), len(starts)
    for at in range(0, n, 1 << 16):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[at:at + (1 << 16)], stops[at:at + (1 << 16)])], np.uint64)
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > n, bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            found = np.array([fingerprint(text, shingle) for text in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, fp long")


def links(keys: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all prints of equal key within ``radius`` bits: each print with its group's first."""
    order = np.argsort(keys, kind="stable")
    keys, prints = keys[order], prints[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    size = np.diff(first, append=len(keys))
    # Largest keys first, so that far comparisons touch the leading words only.
    by_size = np.argsort(-size, kind="stable")
    lanes = np.concatenate([np.arange(first[k], first[k] + size[k]) for k in by_size]) if size.max() > 1 else np.empty(0, int)
    prints, left = prints[lanes], np.concatenate([np.arange(size[k], 0, -1) for k in by_size]) - 1 if len(lanes) else lanes
    n = len(prints)
    if not n:
        return prints, prints
    words = n // 64 + 1
    planes = np.zeros((64, 2 * words + 2), np.uint64)
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    packed = np.packbits(bits, axis=0, bitorder="little")
    packed = np.pad(packed, ((0, words * 8 - len(packed)), (0, 0)))
    planes[:, :words] = np.ascontiguousarray(packed.T).view(np.uint64)
    parent = np.arange(n)

    def roots(x: np.ndarray) -> np.ndarray:
        while True:
            up = parent[x]
            if (up == x).all():
                return x
            x = up

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for step in range(1, int(size.max())):
        span = int(np.searchsorted(-size[by_size], -step, side="left"))  # keys with more than `step` prints
        until = int(size[by_size][:span].sum())
        valid = np.zeros(-(-until // 64) * 64, np.uint8)
        valid[:until] = left[:until] >= step
        valid = np.packbits(valid, bitorder="little").view(np.uint64)
        at = np.flatnonzero(valid)
        open_ = valid[at]
        skip, shift = step // 64, np.uint64(step % 64)
        counters = [np.zeros(len(at), np.uint64) for _ in range(radius.bit_length())]
        over = np.zeros(len(at), np.uint64)
        for bit in range(64):
            other = planes[bit, at + skip]
            if shift:
                other = (other >> shift) | (planes[bit, at + skip + 1] << (np.uint64(64) - shift))
            carry = planes[bit, at] ^ other
            for k, counter in enumerate(counters):
                counters[k], carry = counter ^ carry, counter & carry
            over |= carry
            if bit % 8 == 7:
                above, equal = np.zeros_like(over), ~np.zeros_like(over)
                for k in reversed(range(len(counters))):
                    if radius >> k & 1:
                        equal &= counters[k]
                    else:
                        above |= equal & counters[k]
                        equal &= ~counters[k]
                open_ &= ~(over | above)
                alive = open_ != 0
                if not alive.all():
                    at, open_, over = at[alive], open_[alive], over[alive]
                    counters = [counter[alive] for counter in counters]
                if not len(at):
                    break
        if len(at):
            row, lane = np.nonzero(np.unpackbits(open_.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            a = at[row] * 64 + lane
            a, b = roots(a), roots(a + step)
            apart = a != b
            for x, y in np.unique(np.stack([a[apart], b[apart]], axis=1), axis=0).tolist():
                x, y = root(x), root(y)
                parent[max(x, y)] = min(x, y)
    top = roots(np.arange(n))
    joined = top != np.arange(n)
    return prints[joined], prints[top[joined]]


def near_links(distinct: DataFrame, radius: int = RADIUS, chunk: int = CHUNK) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints ``fp`` within ``radius`` bits of each other."""
    count = distinct.count()
    kept = 1
    while count > 64 << (64 * kept // (kept + radius)) and kept < 8:
        kept += 1
    blocks = kept + radius
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = [sum((1 << edges[k + 1]) - (1 << edges[k]) for k in chosen) for chosen in combinations(range(blocks), kept)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = distinct.select("fp", F.posexplode(F.array(*(F.col("fp").bitwiseAND(F.lit(m).cast("long")) for m in signed))).alias("t", "v"))
    keyed = keyed.select("fp", F.xxhash64("t", "v").alias("key"))
    # Keys with more prints than a chunk are compared as pairs of chunks.
    crowded = (keyed.groupBy("key").count().filter(F.col("count") > chunk)
               .select("key", F.ceil(F.col("count") / chunk).cast("int").alias("chunks")))
    mine = F.pmod(F.xxhash64("fp"), F.col("chunks")).cast("int")
    dealt = keyed.join(crowded, "key", "left").select("fp", F.when(F.col("chunks").isNull(), F.array("key")).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("chunks") - 1), lambda other: F.xxhash64(
            "key", F.least(mine, other), F.greatest(mine, other)))).alias("keys"))
    groups = max(1, count * len(masks) // GROUP_ROWS)
    dealt = dealt.select("fp", F.explode("keys").alias("key")).withColumn("part", F.pmod("key", F.lit(groups)))

    def run(group: pa.Table) -> pa.Table:
        a, b = links(group["key"].to_numpy(), group["fp"].to_numpy().view(np.uint64), radius)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return dealt.groupBy("part").applyInArrow(run, "a long, b long")


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS, chunk: int = CHUNK) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (hex) and ``component_id``, its group's smallest id."""
    scratch = Scratch(documents.sparkSession, "near-duplicates")
    prints = scratch.write(fingerprints(documents, shingle), "fingerprints")
    distinct = scratch.write(prints.groupBy("fp").agg(F.min("doc_id").alias("least")), "distinct")
    near = scratch.write(near_links(distinct.select("fp"), radius, chunk).distinct(), "near")
    # Components are found on the documents' ids: each fingerprint stands for its smallest one.
    named = distinct.filter(F.col("least").isNotNull())
    grouped = connected_components(near, scratch)
    roots = named.join(grouped, F.col("fp") == F.col("node"), "left").select(
        "fp", "least", F.coalesce("root", "fp").alias("root"))
    least = roots.groupBy("root").agg(F.min("least").alias("component_id"))
    labels = scratch.write(roots.join(least, "root").select("fp", "component_id"), "labels")
    return prints.join(labels, "fp", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(table(spark, data_dir, "documents"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """Keep the document with the smallest id of each group; rows without an id stay."""
    kept = near_duplicates(documents).filter(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    named = documents.filter(F.col("doc_id").isNotNull())
    return (named.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .unionByName(documents.filter(F.col("doc_id").isNull())).select(*documents.columns))
