"""Token counts of whole texts with a public tokenizer file.

Texts are encoded whole.  A huge one is encoded in overlapping chunks: each
chunk yields the end offsets of its tokens, and two neighbours are spliced
at an offset that ends a token in both and lies at white space, which no
token of these vocabularies spans.  If the overlap holds no such offset it
is widened, in the end to the whole rest of the text, so the count always
equals that of the text encoded at once.

For vocabularies that drop white space before they merge pairs, the runs
between white space are encoded independently of each other; each distinct
run is encoded once per worker and its tokens are reused.

Null and empty texts have no tokens.  Rows are returned as often as they
occur.
"""

from __future__ import annotations

import json
import os
import re
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from seastate.llm.common import slices, table

TOKEN_LIMIT = 2048
# A text longer than this many characters is encoded in chunks that overlap by OVERLAP.
CHUNK = 1 << 18
OVERLAP = 1 << 10
# Distinct runs a worker remembers before it starts afresh.
REMEMBERED = 1 << 20
SPACE = re.compile(r"[ \t\n\r\f\v]+")

Ends = Callable[[str], list[int]]


def drops_space(tokenizer_json: str) -> bool:
    """Whether the file's splitting rule removes white space, so that no token spans it."""
    rule = json.loads(tokenizer_json).get("pre_tokenizer") or {}
    steps = rule.get("pretokenizers", [rule])
    first = steps[0] if steps else {}
    return (first.get("type") == "Split" and first.get("behavior") == "Removed" and bool(first.get("invert"))
            and r"[^\s\p{L}\p{N}]" in first.get("pattern", {}).get("Regex", ""))


def splice(text: str, ends: Ends, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of ``text`` from overlapping chunks; ``ends`` encodes one chunk.

    ``done`` is a proven boundary: everything before it is counted.  The next
    chunk starts there and overlaps the one after it by ``overlap``.
    """
    done = total = 0
    while len(text) - done > chunk + overlap:
        wide = overlap
        while True:
            stop = done + chunk + wide
            if stop >= len(text):
                return total + len(ends(text[done:]))
            left = ends(text[done:stop])
            start = stop - wide
            right = {start + e for e in ends(text[start:min(start + 2 * wide, len(text))])}
            # The last place where both encodings end a token and white space follows.
            common = next((k for k in range(len(left) - 1, bisect_right(left, start - done) - 1, -1)
                           if done + left[k] in right and SPACE.match(text, done + left[k])), None)
            if common is not None:
                total, done = total + common + 1, done + left[common]
                break
            wide *= 2
    return total + len(ends(text[done:]))


class Counter:
    """Counts tokens of texts with a ``tokenizers`` (.json) or ``sentencepiece`` (.model) file."""

    def __init__(self, path: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        self.chunk, self.overlap = chunk, overlap
        self.runs: dict[str, int] = {}
        self.by_run = False
        if path.endswith(".json"):
            from tokenizers import Tokenizer

            with open(path, encoding="utf-8") as f:
                self.by_run = drops_space(f.read())
            tokenizer = Tokenizer.from_file(path)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self.encode = lambda texts: [len(e.ids) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            self.ends = lambda text: [e for _, e in tokenizer.encode(text, add_special_tokens=False).offsets]
        else:
            from sentencepiece import SentencePieceProcessor

            pieces = SentencePieceProcessor(model_file=path)
            self.encode = lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
            self.ends = None

    def _count_runs(self, texts: list[str]) -> list[int]:
        split = [SPACE.split(text) for text in texts]
        known = self.runs
        if len(known) > REMEMBERED:
            known.clear()
            known[""] = 0
        new = list({run for runs in split for run in runs if run not in known})
        known.update(zip(new, self.encode(new)))
        return [sum(map(known.__getitem__, runs)) for runs in split]

    def count(self, texts: list[str]) -> list[int]:
        count = self._count_runs if self.by_run else self.encode
        whole = count([text if self.ends is None or len(text) <= self.chunk else "" for text in texts])
        return [splice(text, self.ends, self.chunk, self.overlap) if self.ends and len(text) > self.chunk else n
                for text, n in zip(texts, whole)]


def count_tokens(documents: DataFrame, tokenizer_file: str, limit: int = TOKEN_LIMIT,
                 chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """One row per document: UTF-8 bytes, tokens, and whether they exceed ``limit``.

    The file is shipped to the executors with the job.
    """
    documents.sparkSession.sparkContext.addFile(tokenizer_file)
    name = os.path.basename(tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        counter = Counter(SparkFiles.get(name), chunk, overlap)
        for batch in (part for whole in batches for part in slices(whole)):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            tokens = counter.count(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(text.encode()) for text in texts], pa.int64()),
                 pa.array(tokens, pa.int64()), pa.array([n > limit for n in tokens], pa.bool_())],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document with the lower-casing word vocabulary."""
    return count_tokens(table(spark, data_dir, "documents"), f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
