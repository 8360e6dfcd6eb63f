"""Document fingerprints that follow edit distance, by order min-hashing.

A text is read as k-mers: the next ``WIDTH`` characters from the start of every
word, and from every character of scripts written without blanks.  A k-mer that
occurs again counts as another one (the second, the third ...), so repetition
matters.  For each of ``SIZE`` orders of all numbered k-mers the ``PICKED``
smallest are taken, put back into text order and hashed together.  Two texts
agree in such a part only if they share those k-mers and their order, so the
share of equal parts falls with every insertion, deletion and move.

The orders are rotations of one hash ring: the smallest k-mers of an order are
the next ones after its mark.  The ring is sorted once per text, and everything is
column expressions, without a Python worker.

Texts are compared with the next document by ascending ``doc_id``, after the last
the first.  Only a quarter of each text and the fingerprints travel to their
neighbours.

A null text is an empty one; texts without a k-mer are alike.  Equal rows count as
one document and get the same result each; rows sharing an id with different
texts follow each other; rows without an id come last.  An empty table gives no
rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seastate.llm.common import Scratch, bound, table
from seastate.operators.ordering import with_position

WIDTH = 16
SIZE = 64
PICKED = 2
# A run of word characters, at most one k-mer long, then the ASCII characters between words.
# Thai, Lao, ideographs and kana, written without blanks, stand alone.
KMER = (r"(?s)(?=(.{1,%d}))(?:[0-9A-Za-z\x80-\u0DFF\u0F00-\u2E7F\uA000-\x{10FFFF}]{1,%d}+|.)"
        r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]{0,%d}+" % (WIDTH, WIDTH, WIDTH))
# Low bits of a ring entry hold the k-mer's place in the text, the others its hash.
PLACE_BITS = 28
PLACE = (1 << PLACE_BITS) - 1
MARKS = [((2 * i + 1 - SIZE) * ((1 << 63) // SIZE)) | PLACE for i in range(SIZE)]


def placed(hashed: Column, place: Column) -> Column:
    return hashed.bitwiseAND(F.lit(~PLACE)).bitwiseOR(place.cast("long"))


def runs_from(entries: Column) -> Column:
    """Per sorted entry, the index at which the entries of its hash begin."""
    same = lambda x, i: F.shiftright(F.get(entries, i - 1), PLACE_BITS) == F.shiftright(x, PLACE_BITS)
    begins = F.transform(entries, lambda x, i: F.when((i > 0) & same(x, i), 0).otherwise(i))
    # A running maximum: every step looks twice as far back, up to the number of repeats.
    repeats = lambda b: F.size(F.filter(b, lambda x: x == 0)) - 1
    steps = lambda b: F.slice(F.array(*[F.lit(1 << j) for j in range(PLACE_BITS)]), 1, F.when(repeats(b) > 0, F.length(F.bin(repeats(b)))).otherwise(0))
    return bound(begins, lambda b: F.reduce(steps(b), b, lambda seen, back: F.transform(
        seen, lambda x, i: F.greatest(x, F.get(seen, i - back)))))


def fingerprint(text: Column) -> Column:
    """``SIZE`` whole numbers below 2**32."""
    hashes = F.transform(F.regexp_extract_all(text, F.lit(KMER), F.lit(1)), lambda kmer: F.xxhash64(kmer))

    def ring_of(entries: Column) -> Column:
        return bound(runs_from(entries), lambda begins: F.sort_array(F.transform(entries, lambda x, i: placed(
            F.xxhash64(F.shiftright(x, PLACE_BITS), i - F.get(begins, i)), x.bitwiseAND(F.lit(PLACE))))))

    def parts(content: Column, ring: Column) -> Column:
        merged = F.sort_array(F.concat(ring, F.array(*[F.lit(m) for m in MARKS])))
        marks = F.filter(F.transform(merged, lambda x, i: F.when(x.bitwiseAND(F.lit(PLACE)) == PLACE, i)), lambda i: i.isNotNull())
        taken = F.least(F.size(ring), F.lit(PICKED))
        return bound(F.concat(ring, F.slice(ring, 1, PICKED)), lambda around: F.transform(marks, lambda at, i: F.xxhash64(F.transform(
            F.sort_array(F.transform(F.slice(around, at - i + 1, taken), lambda x: x.bitwiseAND(F.lit(PLACE)).cast("int"))),
            lambda place: F.get(content, place))).bitwiseAND(F.lit(0xFFFFFFFF))))

    return bound(hashes, lambda content: bound(F.sort_array(F.transform(content, placed)), lambda entries: bound(
        ring_of(entries), lambda ring: parts(content, ring))))


def as_text(parts: Column) -> Column:
    """A fingerprint as hexadecimal digits, eight for each part."""
    return F.array_join(F.transform(parts, lambda p: F.lpad(F.lower(F.hex(p)), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal parts, from 0 to 1."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.lit(float(SIZE))


def compare_neighbours(documents: DataFrame) -> DataFrame:
    """Each document's fingerprint against that of its edited text and of the next document.

    The edited text ends in the beginning of the next document instead of its
    own last quarter.
    """
    scratch, key = Scratch(documents.sparkSession, "prints"), ["_id", "_digest"]
    # The digest's lowest bit marks rows without an id.
    digest = F.xxhash64("text").bitwiseAND(F.lit(~1)).bitwiseOR(F.col("doc_id").isNull().cast("long"))
    docs = (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .select(F.coalesce("doc_id", F.lit(0)).cast("long").alias("_id"), digest.alias("_digest"), "text"))
    without = F.col("_digest").bitwiseAND(F.lit(1)) == 1
    size = F.length("text")
    quarter = F.floor(size / 4).cast("int")
    listed = docs.select(*key, quarter.alias("quarter")).distinct().withColumn("_without", without)
    numbered = with_position(listed, ["_without", *key])
    total = numbered.count()
    before = numbered.select(F.col("_id").alias("own_id"), F.col("_digest").alias("own_digest"), "quarter",
                             (F.col("position") % F.lit(max(total, 1)) + 1).alias("position"))
    wanted = numbered.select(*key, "position").join(before, "position").drop("position")
    # Cut before equal rows are removed, so that only the beginnings move.
    heads = (docs.join(wanted, key)
             .select("own_id", "own_digest", F.col("_id").alias("next_id"), F.col("_digest").alias("next_digest"),
                     F.expr("substring(text, 1, quarter)").alias("head"))
             .dropDuplicates(["own_id", "own_digest"]))
    edited = F.concat(F.substring("text", F.lit(1), size - quarter), F.col("head"))
    printed = scratch.write(
        docs.join(heads, (F.col("_id") == F.col("own_id")) & (F.col("_digest") == F.col("own_digest")))
        .select(*key, "next_id", "next_digest", size.cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"),
                fingerprint(F.col("text")).alias("own"), fingerprint(edited).alias("edited")), "own")
    following = printed.select(F.col("_id").alias("next_id"), F.col("_digest").alias("next_digest"),
                               F.col("own").alias("following")).dropDuplicates(["next_id", "next_digest"])
    return printed.join(following, ["next_id", "next_digest"]).select(
        F.when(~without, F.col("_id")).alias("doc_id"), "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("edited")).alias("edited_fingerprint"), likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        likeness(F.col("own"), F.col("following")).alias("near_next"))


def document_prints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document, compared with its neighbour's."""
    return compare_neighbours(table(spark, data_dir, "documents"))
