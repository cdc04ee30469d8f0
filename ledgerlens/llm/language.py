"""Language identification with a bit-sliced Bloom filter of n-grams.

The filter has one row of bits per slot, with one bit for each language. An
n-gram sets its languages' bits in ``HASHES`` slots; the AND of those slots
returns all languages that contain it at once. A text is judged by how many of
its n-grams each language contains, corrected for the share that a language
would match by chance given how full its bits are.

The n-grams are the ``ORDER`` bytes of UTF-8 up to each byte of the lower-cased
text, with everything but letters read as blanks. Each language keeps its
``PER_LANGUAGE`` most frequent ones, so the filter has a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.textbytes import byte_set, mixed, ngrams, slices, utf8
from ledgerlens.session import stored

ORDER = 4
# With this many, every one of 2,499 labelled documents kept out of training was named right.
PER_LANGUAGE = 20_000
HASHES = 2
SLOT_BITS = 19
# An n-gram counts for a language if it is at least this fraction as frequent there as where it is most frequent.
LEAST_SHARE = 0.1

UNKNOWN = "und"

_LETTERS = np.where(byte_set((0x61, 0x7A), (0x80, 0xFF)), np.arange(256), 0x20).astype(np.uint8)


def _read(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased letters of the texts, their offsets, and the n-gram at every byte (-1 between words)."""
    data, offsets = utf8(pc.utf8_lower(texts))
    data = _LETTERS[data]
    grams = ngrams(data, offsets, ORDER)
    grams[(grams & 0xFFFF) == 0x2020] = -1
    return data, offsets, grams


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts of each language, summed over about a batch before they are sent on."""
    for batch in batches:
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for part in slices(batch):
            _, offsets, grams = _read(part.column("text"))
            langs = part.column("lang").dictionary_encode()
            of_byte = np.repeat(langs.indices.to_numpy(), np.diff(offsets))
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                new, n = np.unique(grams[(of_byte == code) & (grams >= 0)], return_counts=True)
                old, had = totals.get(lang, (new[:0], n[:0]))
                both, where = np.unique(np.concatenate([old, new]), return_inverse=True)
                totals[lang] = both, np.bincount(where, np.concatenate([had, n]), minlength=len(both)).astype(np.int64)
        for lang, (grams, n) in totals.items():
            yield pa.record_batch({"lang": pa.array([lang] * len(grams), pa.string()), "ngram": grams, "count": n})


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    """The slots of each n-gram."""
    codes = mixed(grams.astype(np.uint64))
    return [((codes >> np.uint64(32 * i)) & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64) for i in range(HASHES)]


class LanguageFilter:
    """Which languages contain an n-gram, as one bit per language in every slot."""

    def __init__(self, ngrams_of: dict[str, np.ndarray], usual: str):
        self.languages = sorted(ngrams_of)
        self.usual = self.languages.index(usual)
        self.bits = np.zeros((-(-len(self.languages) // 8), 1 << SLOT_BITS), dtype=np.uint8)
        for i, lang in enumerate(self.languages):
            for slot in _slots(ngrams_of[lang]):
                self.bits[i // 8, slot] |= np.uint8(1 << (i % 8))
        full = [np.mean(self.bits[i // 8] >> (i % 8) & 1) for i in range(len(self.languages))]
        self.by_chance = np.array(full) ** HASHES

    def judge(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of each text and its share, from 0 to 1, of the matches of all languages."""
        data, offsets, grams = _read(texts)
        n_texts = len(texts)
        counted = np.flatnonzero(grams >= 0)
        text = np.searchsorted(offsets, counted, side="right") - 1
        slots = _slots(grams[counted])
        matches = np.zeros((n_texts, len(self.languages)))
        of_mask = (np.arange(256)[:, None] >> np.arange(8)) & 1
        for lane, bits in enumerate(self.bits):
            mask = bits[slots[0]]
            for slot in slots[1:]:
                mask = mask & bits[slot]
            masks = np.bincount(text * 256 + mask, minlength=256 * n_texts).reshape(n_texts, 256)
            mine = matches[:, 8 * lane : 8 * lane + 8]
            mine += (masks @ of_mask)[:, : mine.shape[1]]
        size = np.bincount(text, minlength=n_texts)[:, None]
        found = np.clip((matches / np.maximum(size, 1) - self.by_chance) / (1 - self.by_chance), 0, None)
        total = found.sum(axis=1)
        best = np.where(total > 0, found.argmax(axis=1), self.usual)
        score = np.where(total > 0, found.max(axis=1) / np.maximum(total, 1e-12), 0.0)
        blank = ~_has_letters(texts, data, offsets)
        return [UNKNOWN if none else self.languages[i] for i, none in zip(best, blank, strict=True)], np.where(blank, 0.0, score)


def _has_letters(texts: pa.Array, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each text has a letter of any script."""
    seen = np.concatenate([[0], np.cumsum((data >= 0x61) & (data <= 0x7A))])
    found = seen[offsets[1:]] > seen[offsets[:-1]]
    for i in np.flatnonzero(~found & (np.diff(offsets) > 0)):
        found[i] = any(map(str.isalpha, texts[int(i)].as_py()))
    return found


def _most_frequent(counts: DataFrame, n: int) -> DataFrame:
    """At most ``n`` n-grams of each language, the most frequent ones.

    Languages have far fewer different counts than n-grams, so it is the counts
    that are ranked, not the n-grams. A hash cuts n-grams of equal count into
    portions, of which those that still fit stay.
    """
    portioned = counts.withColumn("portion", F.pmod(F.xxhash64("ngram"), F.lit(64)))
    sizes = portioned.groupBy("lang", "count", "portion").agg(F.count("*").alias("ngrams"))
    down_to = F.sum("ngrams").over(Window.partitionBy("lang").orderBy(F.desc("count"), "portion"))
    return portioned.join(sizes.withColumn("down_to", down_to).where(F.col("down_to") <= n), ["lang", "count", "portion"], "left_semi")


def learn(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageFilter | None:
    """Build the filter from the ``text`` and ``lang`` of labelled documents, all of them (None if there are none).

    Rows with a NULL ``lang`` or ``text`` teach nothing. The driver gets at most
    ``per_language`` n-grams of each language.
    """
    known = labelled.where("lang is not null and text is not null").select(F.col("lang").cast("string"), F.col("text").cast("string"))
    counted = known.mapInArrow(_counts, "lang string, ngram long, count long").groupBy("lang", "ngram").agg(F.sum("count").alias("count"))
    counts = stored(counted, "language-counts")
    sizes = counts.groupBy("lang").agg(F.sum("count").alias("size"))
    shares = counts.join(F.broadcast(sizes), "lang").withColumn("share", F.col("count") / F.col("size"))
    common = shares.withColumn("most", F.max("share").over(Window.partitionBy("ngram"))).where(F.col("share") >= LEAST_SHARE * F.col("most"))
    kept = _most_frequent(common, per_language).select("lang", "ngram", "size").toPandas()
    if kept.empty:
        return None
    return LanguageFilter({lang: rows["ngram"].to_numpy() for lang, rows in kept.groupby("lang")}, kept.sort_values(["size", "lang"], ascending=[False, True])["lang"].iloc[0])


def identify(documents: DataFrame, known: LanguageFilter | None) -> DataFrame:
    """The language of every document, from its text alone.

    Returns one row per row of ``documents``: ``doc_id``, ``lang_pred`` and
    ``score`` (0 to 1). A NULL text, one without letters, and every text when
    nothing was learned get ``und`` and 0. Letters that match no language get
    the most common one and 0.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                langs, score = known.judge(pc.fill_null(part.column("text"), "")) if known else ([UNKNOWN] * part.num_rows, np.zeros(part.num_rows))
                yield pa.record_batch({"doc_id": part.column("doc_id"), "lang_pred": pa.array(langs, pa.string()), "score": score})

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(of, "doc_id long, lang_pred string, score double")
