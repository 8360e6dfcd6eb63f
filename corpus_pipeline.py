"""From raw documents to a training mix: five stages over whole tables.

Each stage takes ``(spark, docs, data_dir)`` and returns what it keeps; the
result is written and read again before the next stage starts, and the tables
a stage made on its way, its input among them, are removed then.

Documents with a null or empty text belong to no language and go in the first
stage.  Repeated rows are copies, of which the second stage keeps one, whatever
their ids; rows without an id stay as long as their text does.  An empty table gives an
empty one.  Columns besides those of ``documents`` are kept; a ``probability``
from an earlier run is replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seastate.llm import decontamination, language, mixing, repeats, simhash
from seastate.llm.common import Scratch, cleared, table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text is in none of the labelled languages."""
    return language.keep_accepted(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that stand in an earlier document or earlier in the same one."""
    return repeats.drop_repeats(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return decontamination.drop_leaks(docs, table(spark, data_dir, "benchmark"))


def target_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents to the target shares of sources, languages and topics."""
    return mixing.sample_mix(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark leaks", benchmark_leaks),
    ("mix", target_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    scratch = Scratch(spark, "corpus")
    docs = table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        with cleared():
            kept = scratch.write(stage(spark, docs, data_dir), f"stage-{number}")
        if number:
            scratch.drop(docs)
        docs = kept
    return docs
