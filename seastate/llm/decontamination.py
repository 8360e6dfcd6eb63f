"""Benchmark items found in training texts by BM25 retrieval and word overlap.

The test items form an inverted index whose posting lists are cut into blocks
that know their largest score.  Every training text is read as overlapping
passages long enough to hold any item whole, and each passage is a query.  A
first bound per group of items, the largest scores of the passage's rarer terms and
what the widespread ones can add to any item, drops most passages at once; block-max WAND retrieves every item above the threshold for
the rest.  The threshold is a share of the score the item's own text gets, so it
means the same for long and short items.

A retrieved item counts as leaked if the passage holds at least ``OVERLAP`` of
the five-word shingles of both its question (all but the last sentence) and its
answer (the last sentence); a part under five words has to occur whole.

Items are indexed in blocks of ``ITEMS``, so the broadcast index stays bounded.
Null and empty texts and items match nothing, nor do rows without an id; repeated
rows give the same pairs once.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seastate.llm.common import shipped, slices, table

K1, B = 1.2, 0.75
# Share of an item's own score that a passage has to reach.
THRESHOLD = 0.6
# Score that widespread terms may add up to before they count one by one in the first bound.
COMMON = 0.3
# Groups of items that the first bound tells apart.
GROUPS = 256
SHINGLE, OVERLAP = 5, 0.8
# Words from one passage to the next; passages are longer by the longest item.
STRIDE = 128
ITEMS = 20_000
BLOCK = 64
WORD = re.compile(r"\w+")
SENTENCE = re.compile(r"(?<=[.!?])\s+")


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    """Five-word shingles; a shorter text is one shingle."""
    return {tuple(words[i:i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))} if words else set()


class Index:
    """BM25 scores of items, divided by the score of each item's own text."""

    def __init__(self, items: list[tuple[int, str]]):
        items = [(i, text, words_of(text)) for i, text in items if WORD.search(text)]
        self.ids = [i for i, _, _ in items]
        self.parts, counts = [], [Counter(words) for _, _, words in items]
        self.longest = max((len(words) for _, _, words in items), default=0)
        for _, text, words in items:
            last = len(words_of(SENTENCE.split(text.strip())[-1]))
            cut = len(words) - last if 0 < last < len(words) else len(words) // 2
            self.parts.append([part for part in (words[:cut], words[cut:]) if part])
        mean = sum(map(len, (w for _, _, w in items))) / max(1, len(items))
        holding = Counter(word for c in counts for word in c)
        self.terms = {word: n for n, word in enumerate(sorted(holding))}
        rarity = {w: math.log(1 + (len(items) - n + 0.5) / (n + 0.5)) for w, n in holding.items()}
        postings: dict[int, list[tuple[int, float]]] = defaultdict(list)
        for item, (count, (_, _, words)) in enumerate(zip(counts, items)):
            norm = K1 * (1 - B + B * len(words) / mean)
            score = {w: rarity[w] * n * (K1 + 1) / (n + norm) for w, n in count.items()}
            own = sum(score.values())
            for w, s in score.items():
                postings[self.terms[w]].append((item, s / own))
        self.items = {t: [i for i, _ in p] for t, p in postings.items()}
        self.scores = {t: [s for _, s in p] for t, p in postings.items()}
        self.block_most = {t: [max(s[k:k + BLOCK]) for k in range(0, len(s), BLOCK)] for t, s in self.scores.items()}
        self.most = np.array([max(self.scores[t]) for t in range(len(self.terms))])
        # The most widespread terms together give no item more than `common`.
        self.rare, gained = np.ones(len(self.terms), bool), np.zeros(len(items))
        self.common = 0.0
        for t in sorted(postings, key=lambda t: -len(postings[t])):
            gained[self.items[t]] += self.scores[t]
            if gained.max() > COMMON:
                break
            self.rare[t], self.common = False, float(gained.max())
        # Per rarer term, its largest score in each group of neighbouring items.
        size = max(1, -(-len(items) // GROUPS))
        grouped = [{} if self.rare[t] else None for t in range(len(self.terms))]
        for t, best in enumerate(grouped):
            for item, score in zip(self.items[t], self.scores[t]) if best is not None else ():
                best[item // size] = max(best.get(item // size, 0.0), score)
        self.groups = len(items) // size + 1
        self.held = np.array([len(best or ()) for best in grouped], np.int64)
        self.held_from = np.cumsum(self.held) - self.held
        self.held_group = np.array([g for best in grouped for g in best or ()], np.int64)
        self.held_most = np.array([m for best in grouped for m in (best or {}).values()])

    def retrieve(self, terms: list[int], threshold: float) -> list[tuple[int, float]]:
        """All items scoring at least ``threshold`` for the terms, by block-max WAND."""
        end, found = len(self.ids), []
        lists = [[self.items[t][0], 0, t] for t in terms]  # current item, position, term
        while lists:
            lists.sort()
            bound, pivot = 0.0, None
            for k, (_, _, t) in enumerate(lists):
                bound += self.most[t]
                if bound >= threshold - 1e-9:
                    pivot = k
                    break
            if pivot is None:
                break
            item = lists[pivot][0]
            while pivot + 1 < len(lists) and lists[pivot + 1][0] == item:
                pivot += 1
            # The blocks that would hold the pivot item bound its score more tightly.
            block, beyond = 0.0, lists[pivot + 1][0] if pivot + 1 < len(lists) else end
            for entry in lists[:pivot + 1]:
                held, t = self.items[entry[2]], entry[2]
                at = bisect_left(held, item, entry[1])
                if at < len(held):
                    block += self.block_most[t][at // BLOCK]
                    last = min(len(held), (at // BLOCK + 1) * BLOCK)
                    beyond = min(beyond, held[last] if last < len(held) else end)
            if block < threshold - 1e-9:
                target = max(item + 1, min(beyond, end)) if block else item + 1
            else:
                target, score = item + 1, 0.0
                for entry in lists[:pivot + 1]:
                    held = self.items[entry[2]]
                    at = bisect_left(held, item, entry[1])
                    if at < len(held) and held[at] == item:
                        score += self.scores[entry[2]][at]
                if score >= threshold - 1e-9:
                    found.append((item, score))
            for entry in lists[:pivot + 1]:
                held = self.items[entry[2]]
                entry[1] = bisect_left(held, target, entry[1])
                entry[0] = held[entry[1]] if entry[1] < len(held) else end
            lists = [entry for entry in lists if entry[0] < end]
        return found

    def leaks(self, texts: list[str], threshold: float) -> list[tuple[int, int, float, float]]:
        """(text, item, score, smaller overlap) of every verified item."""
        words = [words_of(text) for text in texts]
        coded = [np.array([self.terms.get(w, -1) for w in ws], np.int64) for ws in words]
        size = STRIDE + self.longest
        keys, windows = [], []
        for text, codes in enumerate(coded):
            at = np.flatnonzero(codes >= 0)
            # A word lies in its own stretch's passage and in earlier ones that reach this far.
            for back in range(-(-size // STRIDE)):
                start = at // STRIDE - back
                inside = (start >= 0) & (at < start * STRIDE + size)
                keys.append((len(windows) + start[inside]) << 32 | codes[at[inside]])
            windows += [(text, k * STRIDE) for k in range(len(codes) // STRIDE + 1)]
        pairs = np.unique(np.concatenate(keys)) if keys else np.empty(0, np.int64)
        passage, term = pairs >> 32, pairs & 0xFFFFFFFF
        first = np.flatnonzero(np.diff(passage, prepend=-1))
        out: dict[tuple[int, int], tuple[float, float]] = {}
        if not len(first):
            return []
        times = self.held[term]
        entry = np.repeat(self.held_from[term] - np.cumsum(times) + times, times) + np.arange(times.sum())
        place = np.repeat(np.repeat(np.arange(len(first)), np.diff(first, append=len(term))), times)
        sums = np.bincount(place * self.groups + self.held_group[entry], self.held_most[entry], len(first) * self.groups)
        bound = self.common + sums.reshape(len(first), self.groups).max(axis=1)
        ends = np.append(first[1:], len(pairs))
        for k in np.flatnonzero(bound >= threshold - 1e-9).tolist():
            text, start = windows[passage[first[k]]]
            found = self.retrieve(term[first[k]:ends[k]].tolist(), threshold)
            here = None
            for item, score in found:
                if here is None:
                    near = words[text][start:start + size]
                    here = shingles(near)
                overlap = min(self._share(part, near, here) for part in self.parts[item])
                if overlap >= OVERLAP:
                    out[text, item] = max(out.get((text, item), (0.0, 0.0)), (score, overlap))
        return [(text, self.ids[item], *best) for (text, item), best in out.items()]

    @staticmethod
    def _share(part: list[str], near: list[str], here: set[tuple[str, ...]]) -> float:
        if len(part) < SHINGLE:
            return float(any(near[i:i + len(part)] == part for i in range(len(near) - len(part) + 1)))
        wanted = shingles(part)
        return len(wanted & here) / len(wanted)


def find_leaks(documents: DataFrame, items: DataFrame, threshold: float = THRESHOLD, block: int = ITEMS) -> DataFrame:
    """``doc_id``, ``item_id``, ``score`` and ``overlap`` of every benchmark item held by a document."""
    shape = "doc_id long, item_id long, score double, overlap double"
    listed = items.filter("item_id is not null and text is not null").select("item_id", "text").distinct()
    blocks = listed.count() // block + 1

    def search(part: int) -> DataFrame:
        rows = listed.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == part).orderBy("item_id", "text").collect()
        index = shipped(documents.sparkSession, Index([tuple(row) for row in rows]))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = index()
            for batch in (part for whole in batches for part in slices(whole)):
                ids = batch.column("doc_id").to_pylist()
                rows = [(ids[text], *rest) for text, *rest in own.leaks(batch.column("text").to_pylist(), threshold)]
                kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 4, kinds)],
                                                 ["doc_id", "item_id", "score", "overlap"])

        return documents.filter("doc_id is not null and text is not null").select("doc_id", "text").mapInArrow(run, shape)

    found = search(0)
    for part in range(1, blocks):
        found = found.union(search(part))
    return found.groupBy("doc_id", "item_id").agg(F.max("score").alias("score"), F.max("overlap").alias("overlap"))


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items held by each training document."""
    return find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def drop_leaks(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item."""
    return documents.join(find_leaks(documents, items).select("doc_id").distinct(), "doc_id", "left_anti").select(*documents.columns)
