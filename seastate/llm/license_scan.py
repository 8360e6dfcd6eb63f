"""Licence notices found by ordered signature rules.

A text is read as its words: runs of ASCII letters and digits and of any
other character outside ASCII, with A-Z lower-cased.  Three base phrases are
counted at every place.  Around each word that licence notices cannot do
without (an anchor), every signature whose keyword occurs nearby is tried;
a detection inside a longer one of the same or a stronger rank is dropped,
and equal spans go to the earlier signature.  A containing detection holds
the same anchor, so suppression looks at one anchor at a time and the work
grows with the text.  All of it is column expressions inside one scan: no
shuffle, join or Python worker.

Null and empty texts have no words; rows are returned as often as they
occur, whatever their ``doc_id``.
"""

from __future__ import annotations

import json
import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seastate.llm.common import bound, table

# Phrases counted at every place, with their labels.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Label, keyword and name pattern of each licence, as words.
LICENSES = [
    ("mit", "mit", "(?:the )?(?:mit|expat)"),
    ("mit-0", "mit", "mit (?:0|no attribution)"),
    ("x11", "x11", "(?:mit )?x11"),
    ("apache-2", "apache", "(?:the )?apache(?: software)?(?: license)?(?: version)? ?v?2(?: 0)?"),
    ("apache-1.1", "apache", "(?:the )?apache(?: software)?(?: license)?(?: version)? ?v?1 1"),
    ("gpl-3", "gnu", "(?:the )?gnu general public license(?: as published by the free software foundation)?(?: either)? version 3"),
    ("gpl-2", "gnu", "(?:the )?gnu general public license(?: as published by the free software foundation)?(?: either)? version 2"),
    ("gpl", "gnu", "(?:the )?gnu (?:general public license|gpl)"),
    ("gpl-3", "gpl", "(?:the )?(?:gnu )?gpl ?v?3(?: 0)?"),
    ("gpl-2", "gpl", "(?:the )?(?:gnu )?gpl ?v?2(?: 0)?"),
    ("lgpl-3", "lesser", "(?:the )?gnu lesser general public license version 3"),
    ("lgpl-2.1", "lesser", "(?:the )?gnu lesser general public license version 2 1"),
    ("lgpl", "lesser", "(?:the )?gnu lesser general public license"),
    ("lgpl", "lgpl", "(?:the )?(?:gnu )?lgpl(?: ?v?[23](?: [01])?)?"),
    ("agpl-3", "affero", "(?:the )?gnu affero general public license(?: version 3)?"),
    ("agpl-3", "agpl", "(?:the )?(?:gnu )?agpl(?: ?v?3(?: 0)?)?"),
    ("gfdl", "gnu", "(?:the )?gnu free documentation license"),
    ("bsd-2-clause", "bsd", "(?:the )?(?:simplified bsd|freebsd|bsd 2 clause|2 clause bsd|two clause bsd)"),
    ("bsd-3-clause", "bsd", "(?:the )?(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd|three clause bsd)"),
    ("bsd-4-clause", "bsd", "(?:the )?(?:original bsd|bsd 4 clause|4 clause bsd)"),
    ("bsd", "bsd", "(?:the |a )?bsd(?: style)?"),
    ("0bsd", "bsd", "(?:the )?(?:0bsd|zero clause bsd)"),
    ("isc", "isc", "(?:the )?isc"),
    ("mpl-2", "mozilla", "(?:the )?mozilla public license(?: version)? ?v?2(?: 0)?"),
    ("mpl-1.1", "mozilla", "(?:the )?mozilla public license(?: version)? ?v?1 1"),
    ("mpl-2", "mpl", "(?:the )?mpl ?v?2(?: 0)?"),
    ("epl-2", "eclipse", "(?:the )?eclipse public license(?: version)? ?v?2(?: 0)?"),
    ("epl-1", "eclipse", "(?:the )?eclipse public license(?: version)? ?v?1(?: 0)?"),
    ("eupl", "union", "(?:the )?european union public licen[cs]e(?: version)?(?: 1 [12])?"),
    ("cddl", "cddl", "(?:the )?cddl(?: 1 [01])?"),
    ("cddl", "distribution", "(?:the )?common development and distribution license"),
    ("artistic-2", "artistic", "(?:the )?artistic license(?: version)? 2(?: 0)?"),
    ("boost", "boost", "(?:the )?boost software license(?: version)?(?: 1 0)?"),
    ("zlib", "zlib", "(?:the )?zlib(?: libpng)?"),
    ("unlicense", "unlicense", "(?:the )?unlicense"),
    ("wtfpl", "wtfpl", "(?:the )?wtfpl"),
    ("python", "python", "(?:the )?python software foundation license"),
    ("postgresql", "postgresql", "(?:the )?postgresql"),
    ("ofl-1.1", "font", "(?:the )?(?:sil )?open font license(?: version)?(?: 1 1)?"),
    ("odbl", "database", "(?:the )?open database license"),
    ("cc0", "cc0", "(?:creative commons )?cc0(?: 1 0)?(?: universal)?"),
    ("cc0", "zero", "creative commons zero"),
    ("cc-by-nc-nd", "nc", "(?:creative commons )?cc by nc nd(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "nc", "(?:creative commons )?cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc", "nc", "(?:creative commons )?cc by nc(?: [1-4] [05])?"),
    ("cc-by-nd", "nd", "(?:creative commons )?cc by nd(?: [1-4] [05])?"),
    ("cc-by-sa", "sa", "(?:creative commons )?cc by sa(?: [1-4] [05])?"),
    ("cc-by", "cc", "(?:creative commons )?cc by(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "commons", "(?:a |the )?creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc-nd", "commons", "(?:a |the )?creative commons attribution non ?commercial no ?deriv(?:ative)?s"),
    ("cc-by-nc", "commons", "(?:a |the )?creative commons attribution non ?commercial"),
    ("cc-by-sa", "commons", "(?:a |the )?creative commons attribution share ?alike"),
    ("cc-by", "commons", "(?:a |the )?creative commons attribution"),
]

# How notices name a licence: rank (1 is strongest), confidence and wording.
WORDINGS = [
    (1, 1.0, "spdx license identifier {}"),
    (2, 0.95, "(?:released|licensed|distributed|published|available|provided|covered) under(?: the)?(?: terms(?: and conditions)? of)? {}(?: licen[cs]e)?"),
    (2, 0.85, "licen[cs]ed? (?:is |type )?{}"),
    (3, 0.7, "{} licen[cs]ed?"),
]

# Sentences of licence texts: label, keyword, confidence and pattern.
SENTENCES = [
    ("mit", "hereby", 0.9, "permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "fee", 0.9, "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("bsd", "redistribution", 0.9, "redistribution and use in source and binary forms with or without modification are permitted"),
    ("apache-2", "apache", 0.9, "(?:http|https) www apache org licenses license 2 0"),
    ("gpl", "gnu", 0.8, "you should have received a copy of the gnu general public license"),
    ("unlicense", "unencumbered", 0.9, "free and unencumbered software released into the public domain"),
    ("public-domain", "domain", 0.7, "(?:released into|dedicated to|in) the public domain"),
    ("all-rights-reserved", "reserved", 0.6, "copyright (?:[^ ]+ ){0,6}all rights reserved"),
    ("cc-by", "creativecommons", 0.9, "creativecommons org licenses by [1-4] [05]"),
    ("cc-by-sa", "creativecommons", 0.9, "creativecommons org licenses by sa [1-4] [05]"),
    ("cc-by-nc", "creativecommons", 0.9, "creativecommons org licenses by nc [1-4] [05]"),
    ("cc0", "creativecommons", 0.9, "creativecommons org publicdomain zero 1 0"),
]

# Every signature holds at least one of these words.
ANCHORS = ("license", "licence", "licensed", "licenced", "licenses", "under", "permission", "redistribution", "domain",
           "copyright", "publicdomain")
# Texts without any of these strings hold no signature.
GATE = ("licen", "copyright", "permission", "redistribution", "public domain", "publicdomain", " under ")
# Words on either side of an anchor; no signature is longer.
REACH = 28
MARK = "\u0001"
BASE_CONFIDENCE = 0.9


def signatures() -> list[dict]:
    """All rules in order: ranked wordings of every licence name, then sentences."""
    rules = [(rank, sure, label, key, wording.format(f"(?:{name})"))
             for rank, sure, wording in WORDINGS for label, key, name in LICENSES]
    rules += [(1, sure, label, key, pattern) for label, key, sure, pattern in SENTENCES]
    # An optional mark before each word tells where the anchor stands.
    return [{"n": n, "rank": rank, "sure": sure, "label": label, "key": key,
             "pattern": f" {MARK}?" + re.sub(r"(?<!\^) (?!\?)", f" {MARK}?", pattern) + "(?= )"}
            for n, (rank, sure, label, key, pattern) in enumerate(rules)]


def spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _detections(words: Column, rules: Column) -> Column:
    """Surviving detections of a text's words: array of (label, sure)."""

    def around(at: Column) -> Column:
        low = F.greatest(at - REACH, F.lit(0))
        left, right = F.slice(words, low + 1, at - low), F.slice(words, at + 1, F.lit(REACH + 1))
        return F.concat(F.lit(" "), F.array_join(F.concat(left, F.array(F.lit(""))), " "), F.lit(MARK),
                        F.array_join(right, " "), F.lit(" "))

    def match(near: Column, rule: Column) -> Column:
        found = F.filter(F.regexp_extract_all(near, rule["pattern"], F.lit(0)), lambda m: F.contains(m, F.lit(MARK)))
        return bound(F.get(found, F.lit(0)), lambda m: F.struct(
            rule["n"].alias("n"), rule["rank"].alias("rank"), rule["sure"].alias("sure"), rule["label"].alias("label"),
            spaces(F.substring_index(m, MARK, 1)).alias("before"), spaces(F.substring_index(m, MARK, -1)).alias("after")))

    def survivors(near: Column) -> Column:
        tried = F.filter(rules, lambda r: F.contains(near, r["key"]))
        found = F.filter(F.transform(tried, lambda r: match(near, r)), lambda d: d["before"].isNotNull())
        return bound(found, lambda all_: F.filter(all_, lambda d: ~F.exists(all_, lambda e: (
            (e["before"] >= d["before"]) & (e["after"] >= d["after"]) & (e["rank"] <= d["rank"])
            & ((e["before"] + e["after"] > d["before"] + d["after"]) | (e["rank"] < d["rank"]) | (e["n"] < d["n"]))))))

    places = F.filter(F.transform(words, lambda w, i: F.when(w.isin(*ANCHORS), i)), lambda i: i.isNotNull())
    found = F.flatten(F.transform(places, lambda i: bound(around(i), survivors)))
    return F.array_distinct(F.transform(found, lambda d: F.struct(d["label"].alias("label"), d["sure"].alias("sure"))))


def scan_licenses(documents: DataFrame) -> DataFrame:
    """One row per document with its base places, its labels and a confidence.

    ``score`` is the largest confidence of a surviving detection or base
    phrase, 0 without any.
    """
    fields = "array<struct<n:int,rank:int,sure:double,label:string,key:string,pattern:string>>"
    rules = F.from_json(F.lit(json.dumps(signatures())), fields)
    # Lower-casing other alphabets changes neither word borders nor the base phrases.
    plain = F.trim(F.regexp_replace(F.lower(F.coalesce("text", F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))
    docs = (documents.select("doc_id", F.concat(F.lit(" "), plain, F.lit(" ")).alias("_t"))
            .withColumn("n_words", F.when(F.col("_t") == "  ", 0).otherwise(spaces(F.col("_t")) - 1).cast("long")))
    counts, firsts, lasts, labels = [], [], [], []
    for phrase, label in BASE_PHRASES.items():
        there = F.contains("_t", F.lit(f" {phrase} "))
        parts = F.when(there, F.split("_t", f"(?<= ){phrase}(?= )", -1))
        counts.append(F.when(there, F.size(parts) - 1).otherwise(0))
        firsts.append(spaces(F.element_at(parts, 1)) - 1)
        lasts.append(F.col("n_words") - spaces(F.element_at(parts, -1)) + 1 - len(phrase.split()))
        labels.append(F.when(there, F.lit(label)))
    gate = reduce(or_, [F.contains("_t", F.lit(part)) for part in GATE])
    scanned = docs.select(
        "doc_id", "n_words", sum(counts[1:], counts[0]).cast("long").alias("n_base"),
        F.least(*firsts).cast("long").alias("first_word"), F.greatest(*lasts).cast("long").alias("last_word"),
        F.array_compact(F.array(*labels)).alias("_base"),
        F.when(gate, bound(F.split(F.trim("_t"), " "), lambda w: _detections(w, rules))).alias("_found"))
    own = F.coalesce(F.transform("_found", lambda d: d["label"]), F.array().cast("array<string>"))
    sure = F.coalesce(F.array_max(F.transform("_found", lambda d: d["sure"])), F.lit(0.0))
    return scanned.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join(F.array_sort("_base"), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("_base", own)), ",").alias("labels"),
        F.greatest(sure, F.when(F.col("n_base") > 0, BASE_CONFIDENCE).otherwise(0.0)).alias("score"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document."""
    return scan_licenses(table(spark, data_dir, "documents"))
