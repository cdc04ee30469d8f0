"""Document fingerprints by SpotSigs.

A spot is a common word (an anchor) with the ``CHAIN`` content words that
follow it, other common words skipped. The set of a text's spots is its
fingerprint: common words are spread evenly through prose but rare in menus and
boilerplate, so the set stands for the running text. Two texts are as alike as
the Jaccard similarity of their sets.

Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHAIN = 4
SIMILARITY = 0.8

# The most frequent function words of English, German, French and Spanish.
ANCHORS = (
    "the of and to a in is that for it was on be with as by at this from or an are "
    "der die das und den von zu mit sich des auf für ist im dem nicht ein eine "
    "le la les du de et en un une que qui par pour sur dans avec au "
    "el los las del se con una su para es al y"
).split()


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _number(*parts: Column) -> Column:
    return F.hash(*parts).cast("long").bitwiseAND(F.lit(0xFFFFFFFF))


def spots(text: Column | str, chain: int = CHAIN) -> Column:
    """The distinct spots of a text as sorted 32-bit numbers.

    Case and punctuation do not count. Near the end of a text a chain may be
    shorter. A text without common words has a spot at every word, and one
    without words (NULL included) a single spot that all such texts share.
    """
    text = F.col(text) if isinstance(text, str) else text
    words = F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " ")), " ")

    def of(words: Column) -> Column:
        anchors = F.filter(F.transform(words, lambda word, i: F.when(word.isin(ANCHORS), i)), lambda i: i.isNotNull())
        content = F.filter(words, lambda word: ~word.isin(ANCHORS))
        # Of the words before the anchor at place p, the j anchors before it are no content words.
        chained = _let(content, lambda content: F.transform(anchors, lambda p, j: _number(words[p], F.slice(content, p - j + 1, F.lit(chain)))))
        everywhere = F.transform(words, lambda _, i: _number(F.slice(words, i + 1, F.lit(chain + 1))))
        return F.when(F.exists(words, lambda word: word.isin(ANCHORS)), chained).otherwise(everywhere)

    return F.array_sort(F.array_distinct(_let(words, of)))


def as_text(spots: Column | str) -> Column:
    """A set of spots as text: eight hexadecimal digits each, in order."""
    return F.array_join(F.transform(spots, lambda spot: F.lpad(F.lower(F.hex(spot)), 8, "0")), "")


def likeness(left: Column | str, right: Column | str) -> Column:
    """Jaccard similarity of two sets of spots, from 0 to 1."""
    common = F.size(F.array_intersect(left, right))
    return common / (F.size(left) + F.size(right) - common)


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY, chain: int = CHAIN) -> tuple[DataFrame, DataFrame]:
    """Find documents whose fingerprints are alike.

    Returns two tables. ``classes`` has a row per document: ``doc_id`` and
    ``class_id``, the smallest ``doc_id`` with an equal fingerprint. ``pairs``
    has every pair of classes whose ``similarity`` reaches the threshold:
    ``class_id``, ``other_id`` and ``similarity``.

    Sets fall into partitions by size such that similar ones lie in the same or
    in neighbouring partitions. Within them only the rarest spots of each set
    are matched: two similar sets share at least one of those. The common spots
    of boilerplate therefore match nothing.
    """
    made = documents.select(F.col("doc_id").cast("long"), spots(F.col("text").cast("string"), chain).alias("spots"))
    made = made.withColumn("class_id", F.xxhash64("spots"))
    sets = made.groupBy("class_id").agg(F.min("doc_id").alias("least_id"), F.first("spots").alias("spots"))
    classes = made.select("doc_id", "class_id").join(sets.select("class_id", "least_id"), "class_id").select("doc_id", F.col("least_id").alias("class_id"))
    sets = sets.select(F.col("least_id").alias("class_id"), "spots", F.size("spots").alias("n")).where("class_id is not null")

    each = sets.select("class_id", "n", F.explode("spots").alias("spot"))
    spread = each.groupBy("spot").agg(F.count("*").alias("spread"))
    ranked = each.join(spread, "spot").groupBy("class_id", "n").agg(F.array_sort(F.collect_list(F.struct("spread", "spot"))).alias("ranked"))
    rare = ranked.select("class_id", "n", F.explode(F.slice("ranked", F.lit(1), F.col("n") - F.ceil(F.col("n") * similarity - 1e-9).cast("int") + 1)).alias("rare"))
    keys = rare.where("rare.spread > 1").select("class_id", "n", "rare.spot", F.floor(F.log("n") / -F.log(F.lit(similarity)) + 1e-9).alias("part"))

    left = keys.select(F.col("class_id").alias("left_id"), F.col("n").alias("left_n"), "spot", "part")
    right = keys.select(F.col("class_id").alias("right_id"), F.col("n").alias("right_n"), "spot", F.explode(F.array(F.col("part"), F.col("part") - 1)).alias("part"))
    fits = (F.least("left_n", "right_n") >= similarity * F.greatest("left_n", "right_n") - 1e-9) & (F.col("left_id") != F.col("right_id"))
    met = left.join(right, ["spot", "part"]).where(fits).select(F.least("left_id", "right_id").alias("class_id"), F.greatest("left_id", "right_id").alias("other_id")).distinct()
    others = sets.select(F.col("class_id").alias("other_id"), F.col("spots").alias("other_spots"))
    compared = met.join(sets, "class_id").join(others, "other_id").withColumn("similarity", likeness("spots", "other_spots"))
    return classes, compared.where(F.col("similarity") >= similarity).select("class_id", "other_id", "similarity")
