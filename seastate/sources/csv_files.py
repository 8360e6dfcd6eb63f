"""Landed CSV files whose columns are found by each file's own header line.

Files of one folder may order and spell their columns differently, and quoted
fields may hold commas, quotes and line breaks.  A CSV file with line breaks
inside fields cannot be split, so each file is parsed by one task; the parsed
lines are written once, and the headers, one per file, join back to them.

Lines end with a line feed, or in all of a file with a carriage return before it;
in such a file a last field that itself ends with a carriage return loses it.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seastate.session import broadcast_if_small
from seastate.sources.sinks import staged

# Fields kept of each line; later ones are dropped.
MOST_FIELDS = 64


class MissingColumnError(ValueError):
    """Raised when the header of a landed file lacks a wanted column."""


def parsed_lines(spark: SparkSession, folder: str, most_fields: int = MOST_FIELDS) -> DataFrame:
    """``file``, ``line`` (ascending within a file) and ``fields`` of every line."""
    names = [f"f{k}" for k in range(most_fields)]
    rows = (spark.read.schema(", ".join(f"{name} string" for name in names))
            .option("header", False).option("multiLine", True).option("lineSep", "\n").option("quote", '"').option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("recursiveFileLookup", True).csv(folder))
    return rows.select(F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("line"),
                       F.array(*names).alias("fields"))


@contextmanager
def csv_folder(spark: SparkSession, folder: str, columns: list[str]) -> Iterator[DataFrame]:
    """The named ``columns`` of every file in ``folder`` as text, one row per line.

    Names match whatever their case, and empty fields are null.  A file without
    one of the columns raises ``MissingColumnError``.
    """
    with (staged(parsed_lines(spark, folder), "csv_lines") as lines,
          staged(lines.groupBy("file").agg(F.min("line").alias("line")), "csv_first_lines") as first):
        # Numbers alone find the first lines: an aggregate that carries fields would sort every line.
        headers = lines.join(broadcast_if_small(first), ["file", "line"]).select("file", F.col("line").alias("header"), F.col("fields").alias("names"))
        last = F.array_max(F.transform("names", lambda name, k: F.when(name.isNotNull(), k + 1)))
        clean = F.transform("names", lambda name: F.lower(F.regexp_replace(name, r"^[\s\uFEFF]+|\s+$", "")))
        places = headers.select(
            "file", "header", last.alias("last"), F.endswith(F.get("names", last - 1), F.lit("\r")).alias("returns"),
            *[F.array_position(clean, F.lit(c.lower())).cast("int").alias(f"at_{k}") for k, c in enumerate(columns)])

        def field(k: int) -> Column:
            value, at = F.get("fields", F.col(f"at_{k}") - 1), F.col(f"at_{k}")
            bare = F.regexp_replace(value, r"\r\z", "")
            return F.when(F.col("returns") & (at == F.col("last")), F.when(bare != "", bare)).otherwise(value)

        with staged(places, "csv_headers") as known:
            for row in known.filter(F.least(*[F.coalesce(f"at_{k}", F.lit(0)) for k in range(len(columns))]) == 0).limit(1).collect():
                lacking = [c for k, c in enumerate(columns) if not row[f"at_{k}"]]
                raise MissingColumnError(f"{row['file']} has no column {', '.join(lacking)}")
            rows = lines.join(broadcast_if_small(known), "file").filter(F.col("line") > F.col("header"))
            yield rows.select(*[field(k).alias(c) for k, c in enumerate(columns)])
