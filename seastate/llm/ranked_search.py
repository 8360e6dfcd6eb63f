"""Documents ranked for each of a set of short items, without a document index.

All terms of the items form one Aho-Corasick automaton.  A term is guarded by a
blank on either side, so that it only matches whole words, and a document is
scanned as it is: one pass over its text counts every item term it holds.  The
first scan gathers how many documents hold each term, the second scores.  A task
keeps the best documents of each item it has seen, so what is shuffled depends
on the number of tasks and items, not on the documents.

Terms are runs of ASCII letters and digits and of any character outside ASCII,
with A-Z lower-cased.  Scores are whole numbers: rare terms weigh more, and
repeats and long documents gain less and less.

The items are read in blocks of at most ``BLOCK_CHARS`` characters (or a single
longer item), which bounds the automaton sent to every task; each block scans
the documents twice.

Rows without an id take no part.  Null and empty texts have no terms: such
documents are not counted and such items rank nothing.  Repeated item rows count
once, different texts of one item add up; repeated documents are each a document
of their own.  Equal scores go to the smaller ``doc_id``.  Empty tables give no
rows.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seastate.llm.common import Scratch, shipped, slices, table

TOP = 10
BLOCK_CHARS = 4_000_000
# Scores held at once by a task: documents times items.
CELLS = 4_000_000
# Bytes of UTF-8 text: A-Z become a-z, other ASCII characters outside terms a blank.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def plain(text: str | None) -> bytes:
    """The text's terms with blanks between them."""
    return (text or "").encode().translate(PLAIN)


def guarded(terms: bytes) -> str:
    """Terms between blanks, one character per byte, as the automaton reads them."""
    return f" {terms.decode('latin-1')} "


class Scanner:
    """Counts the given terms in texts."""

    def __init__(self, terms: list[bytes]):
        self.automaton = ahocorasick.Automaton()
        for number, term in enumerate(terms):
            self.automaton.add_word(guarded(term), number)
        self.automaton.make_automaton()
        self.size = len(terms)

    def count(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Terms of each text with repeats, and the (text, term, times) found."""
        lengths, found = np.zeros(len(texts), np.int64), []
        for at, text in enumerate(texts):
            terms = plain(text)
            lengths[at] = len(terms.split())
            found.append(np.fromiter((number for _, number in self.automaton.iter(guarded(terms))), np.int64))
        place = np.repeat(np.arange(len(texts)), [len(f) for f in found])
        keys, times = np.unique(place * self.size + np.concatenate(found or [place]), return_counts=True)
        return lengths, keys // max(self.size, 1), keys % max(self.size, 1), times


class Ranking:
    """The best documents of every item seen so far."""

    def __init__(self, items: int, top: int):
        self.top, self.least = top, np.ones(items, np.int64)
        self.item = self.doc = self.score = np.empty(0, np.int64)

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        """Take in one row of scores per document, one column per item."""
        row, item = np.nonzero(scores >= self.least)
        item, doc = np.concatenate([self.item, item]), np.concatenate([self.doc, docs[row]])
        score = np.concatenate([self.score, scores[row, item[len(self.item):]]])
        order = np.lexsort((doc, -score, item))
        item, doc, score = item[order], doc[order], score[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        self.item, self.doc, self.score = (column[rank < self.top] for column in (item, doc, score))
        full = rank == self.top - 1
        self.least[item[full]] = score[full]


def item_blocks(items: DataFrame, limit: int) -> Iterator[dict[int, Counter]]:
    """Terms of each item with their repeats, in blocks of bounded size."""
    block, size = defaultdict(Counter), 0
    rows = items.filter("item_id is not null and text is not null").select("item_id", "text").distinct().orderBy("item_id")
    for item, text in rows.toLocalIterator():
        if size and item not in block and size + len(text) > limit:
            yield block
            block, size = defaultdict(Counter), 0
        block[item].update(plain(text).split())
        size += len(text)
    if size:
        yield block


def rank_documents(documents: DataFrame, items: DataFrame, top: int = TOP, limit: int = BLOCK_CHARS) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of each item's ``top`` documents."""
    spark, scratch = documents.sparkSession, Scratch(documents.sparkSession, "ranked")
    docs = documents.filter("doc_id is not null and text is not null").select("doc_id", "text")
    best = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for number, block in enumerate(item_blocks(items, limit)):
        best = best.union(scratch.write(_best_of_block(docs, block, top), f"block-{number}"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("item_id", "rank", "doc_id", "score"))


def _best_of_block(docs: DataFrame, block: dict[int, Counter], top: int) -> DataFrame:
    """At least the ``top`` documents of each item of one block."""
    spark, terms = docs.sparkSession, sorted({term for counts in block.values() for term in counts})
    place = {term: number for number, term in enumerate(terms)}
    listed = shipped(spark, terms)

    def holding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Two more counters follow the terms': documents with a term, and all their terms.
        scanner = Scanner(listed())
        total = np.zeros(scanner.size + 2, np.int64)
        for batch in (part for whole in batches for part in slices(whole)):
            lengths, _, term, _ = scanner.count(batch.column("text").to_pylist())
            total[:-2] += np.bincount(term, minlength=scanner.size)
            total[-2:] += np.count_nonzero(lengths), lengths.sum()
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["term", "n"])

    counted = dict(docs.mapInArrow(holding, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    n_docs, n_terms = counted.pop(len(terms), 0), counted.pop(len(terms) + 1, 0)
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * counted.get(t, 0) + 1))) for t in range(len(terms))], np.int64)
    # Per term, the items that hold it and how often.
    held = sorted((place[term], number, times) for number, counts in enumerate(block.values()) for term, times in counts.items())
    term_of, item_of, times_of = (np.array(column, np.int64) for column in zip(*held)) if held else [np.empty(0, np.int64)] * 3
    first = np.searchsorted(term_of, np.arange(len(terms) + 1))
    scoring = shipped(spark, (weight, first, item_of, times_of, np.array(list(block), np.int64)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(listed())
        weight, first, item_of, times_of, ids = scoring()
        ranking, rows = Ranking(len(ids), top), max(1, CELLS // len(ids))
        for batch in (part for whole in batches for part in slices(whole)):
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                lengths, doc, term, tf = scanner.count(part.column("text").to_pylist())
                size = np.array([100 - 75 + 75 * n * n_docs // max(n_terms, 1) for n in lengths.tolist()], np.int64)
                gain = weight[term] * (1_000_000_000 * tf // (1000 * tf + 8 * size[doc]))
                holders = first[term + 1] - first[term]
                entry = np.repeat(first[term + 1] - np.cumsum(holders), holders) + np.arange(holders.sum())
                scores = np.zeros((part.num_rows, len(ids)), np.int64)
                np.add.at(scores, (np.repeat(doc, holders), item_of[entry]), np.repeat(gain, holders) * times_of[entry])
                ranking.add(part.column("doc_id").to_numpy(), scores)
        yield pa.RecordBatch.from_arrays([pa.array(ids[ranking.item]), pa.array(ranking.doc), pa.array(ranking.score)],
                                         ["item_id", "doc_id", "score"])

    return docs.mapInArrow(score, "item_id long, doc_id long, score long")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents of every benchmark item."""
    return rank_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
