"""Find documents that are the text of a known licence.

A whole text is brought to a canonical form, so that copies which differ only
in case, punctuation, line breaks, spelling, the title or who holds the copyright
become equal, and its digest is joined with the digests of known licences.

Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.licence_texts import DIGESTS, LICENCES

# Spellings that mean the same in a licence, each with the form used here.
EQUIVALENT = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "sub license": "sublicense",
    "non commercial": "noncommercial",
    "merchantibility": "merchantability",
    "copyright owner": "copyright holder",
    "copyright owners": "copyright holders",
    "https": "http",
    "favour": "favor",
    "acknowledgement": "acknowledgment",
    "whilst": "while",
}

# Words with which the terms of a short licence begin, after any title and copyright statement.
OPENINGS = ("permission is hereby granted", "permission to use", "redistribution and use in source", "this software is provided as is")

# A statement of who holds the copyright: "Copyright (c) 2020 A. Name", "(c) 2020", "All rights reserved." It ends with its line, or where the terms begin.
_TERMS = "|".join(opening.replace(" ", r"\s+") for opening in OPENINGS[:3])
_COPYRIGHT = rf"(?m)^[^\p{{L}}\p{{N}}\n(©]*(?:copyright\s*(?:\(c\)|©|\d|<|\[)|\(c\)|©|all rights reserved)(?:(?!{_TERMS})[^\n])*"

_WORDS = r"(?:[\p{L}\p{N}]+ )"
# Parts that differ between copies, in the words of a text, and what stands for them here.
_NAMED = {
    # A title such as "The MIT License (MIT)" or one with version and date, and a copyright statement in any other form.
    rf"^ (?:{_WORDS}{{0,6}}license (?:mit |isc |x11 |version (?:\d+ )+)*(?:\p{{L}}+ \d+\p{{L}}* \d+ )?)?(?:copyright {_WORDS}{{1,40}}?)?(?={'|'.join(OPENINGS)})": " ",
    rf" neither the names? of {_WORDS}{{1,15}}?nor the names of (?:its|their|other) contributors ": " neither the name of the copyright holder nor the names of its contributors ",
    rf" provided by {_WORDS}{{1,15}}?and contributors as is ": " provided by the copyright holders and contributors as is ",
    rf" in no event shall {_WORDS}{{1,15}}?or contributors be liable ": " in no event shall the copyright holder or contributors be liable ",
}


def canonical(text: Column | str) -> Column:
    """The words of a text in lower case with single blanks and one spelling each, without title and copyright statement (NULL: empty)."""
    text = F.col(text) if isinstance(text, str) else text
    words = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), _COPYRIGHT, " ")
    words = F.concat(F.lit(" "), F.regexp_replace(words, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for variant, usual in EQUIVALENT.items():
        words = F.replace(words, F.lit(f" {variant} "), F.lit(f" {usual} "))
    words = F.regexp_replace(words, " +", " ")
    for pattern, usual in _NAMED.items():
        words = F.regexp_replace(words, pattern, usual)
    return F.trim(words)


def known_licences(spark: SparkSession) -> DataFrame:
    """``license_id`` (SPDX) and ``text`` of the licences whose texts this package holds."""
    rows = [F.struct(F.lit(name).alias("license_id"), F.lit(text).alias("text")) for name, text in LICENCES.items()]
    return spark.range(1).select(F.explode(F.array(*rows)).alias("known")).select("known.*")


def _known_digests(spark: SparkSession) -> DataFrame:
    """``license_id`` (SPDX) and ``digest`` of the longer licences."""
    rows = [F.struct(F.lit(name).alias("license_id"), F.lit(digest).alias("digest")) for name, digests in DIGESTS.items() for digest in digests]
    return spark.range(1).select(F.explode(F.array(*rows)).alias("known")).select("known.*")


def scan(documents: DataFrame, licences: DataFrame | None = None) -> DataFrame:
    """Name the licence that each document is a copy of.

    ``licences`` has ``license_id`` and ``text``, by default the known ones;
    where two have one canonical text, the first name in order counts. Returns
    one row per row of ``documents``: ``doc_id``, ``digest`` (SHA-256 of the
    canonical text) and ``license_id``, NULL for any other text and for a text
    without words.
    """
    texts = known_licences(documents.sparkSession) if licences is None else licences
    known = texts.select("license_id", canonical("text").alias("words")).where("words <> ''").select("license_id", F.sha2("words", 256).alias("digest"))
    if licences is None:
        known = known.unionByName(_known_digests(documents.sparkSession))
    digests = known.groupBy("digest").agg(F.min("license_id").alias("license_id"))
    scanned = documents.select(F.col("doc_id").cast("long"), F.sha2(canonical(F.col("text").cast("string")), 256).alias("digest"))
    return scanned.join(digests, "digest", "left").select("doc_id", "digest", "license_id")
