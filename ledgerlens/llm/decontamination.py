"""Benchmark decontamination by winnowing.

Words are ASCII letters and digits (A-Z as lower case) and all other Unicode
characters; everything else in ASCII separates them. A passage of ``WINDOW``
consecutive words of a benchmark item that occurs in a document is a hit, and
so is a whole item that has fewer words.

Winnowing keeps, of every ``WINDOW`` words, the smallest hash of ``GRAM``
consecutive words as their fingerprint. A shared passage of that length has the
same fingerprint on both sides, so a join of the fingerprints finds every one.
Each match is extended word by word to both sides, as far as a window with this
fingerprint can reach, and counts if the common words fill a window. Items
shorter than a window have no such guarantee; their whole word sequence is
looked up at every position.

A bitmap of the hashes of all windows of the benchmark, whose size is fixed, goes
to every task: it keeps most fingerprints that match nothing out of the join. A
large benchmark fills the bitmap, which makes the join larger but never changes
its result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.simhash import text_key
from ledgerlens.llm.textbytes import LOWER, byte_set, run_hashes, runs, sequence_hashes, slices, utf8
from ledgerlens.session import stored

WINDOW = 10
GRAM = 5
# The bitmap has two to this power bits.
BITMAP_POWER = 27

_WORD = byte_set((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))


def _words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a batch's texts, and where each text begins among them."""
    data, offsets = utf8(batch.column("text"))
    data = LOWER[data]
    starts, ends = runs(data, offsets, _WORD)
    return run_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def _whole(first: np.ndarray, length: int, n: int) -> np.ndarray:
    """Whether the ``length`` words from each of the ``n`` positions lie in one text."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    return text[:n] == text[length - 1 : length - 1 + n]


def _winnowed(words: np.ndarray, first: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """For every full window of a text: its first word and where its smallest hash of ``gram`` words begins, the first on a tie."""
    hashes = sequence_hashes(words, gram)
    n = max(0, len(words) - window + 1)
    least, place = hashes[:n].copy(), np.arange(n)
    for shift in range(1, window - gram + 1):
        lower = hashes[shift : shift + n] < least
        least[lower] = hashes[shift : shift + n][lower]
        place[lower] = np.flatnonzero(lower) + shift
    at = np.flatnonzero(_whole(first, window, n))
    return at, place[at]


def _around(words: np.ndarray, first: np.ndarray, place: np.ndarray, window: int, gram: int, outside: int) -> pa.Array:
    """The words that a window with its fingerprint at ``place`` can reach, ``outside`` beyond the text."""
    reach = place[:, None] + np.arange(gram - window, window)
    text = np.searchsorted(first, place, side="right") - 1
    inside = (reach >= first[text][:, None]) & (reach < first[text + 1][:, None])
    around = np.where(inside, words[np.clip(reach, 0, max(0, len(words) - 1))] if len(words) else 0, np.uint64(outside))
    return pa.ListArray.from_arrays(np.arange(0, around.size + 1, 2 * window - gram, dtype=np.int32), around.ravel().view(np.int64))


def _fingerprints(words: np.ndarray, first: np.ndarray, lengths: list[int], window: int, gram: int, outside: int, keep) -> tuple[np.ndarray, pa.Table]:
    """The fingerprints of a batch's texts and the word at which each begins.

    ``length`` is that of the passages they stand for and ``around`` the words
    around them, NULL for passages shorter than a window. Only passages whose
    hash ``keep`` accepts have one.
    """
    tables, places = [], []
    for length in lengths:
        hashes = sequence_hashes(words, length)
        if length == window:
            at, place = _winnowed(words, first, window, gram)
            place = np.unique(place[keep(hashes[at])])
            hashes, around = sequence_hashes(words, gram), _around(words, first, place, window, gram, outside)
        else:
            place = np.flatnonzero(_whole(first, length, len(hashes)))
            place = place[keep(hashes[place])]
            around = pa.nulls(len(place), pa.list_(pa.int64()))
        places.append(place)
        tables.append(pa.table({"length": np.full(len(place), length, dtype=np.int32), "hash": hashes[place].view(np.int64), "around": around}))
    return np.concatenate(places), pa.concat_tables(tables)


def _passages(batch: pa.RecordBatch, window: int, gram: int) -> Iterator[pa.RecordBatch]:
    """The fingerprints of benchmark items, and the hashes of all their passages (a short item is one) in rows without ``item``."""
    words, first = _words(batch)
    sizes = np.diff(first)
    of_word = np.repeat(np.minimum(sizes, window), sizes)
    for length in np.unique(of_word).tolist():
        mine = np.flatnonzero(np.minimum(sizes, window) == length)
        own, begins = words[of_word == length], np.concatenate([[0], np.cumsum(sizes[mine])])
        place, found = _fingerprints(own, begins, [length], window, gram, 0, lambda hashes: np.ones(len(hashes), dtype=bool))
        item = mine[np.searchsorted(begins, place, side="right") - 1]
        columns = {"item": np.ones(len(place), dtype=bool), "item_id": batch.column("item_id").take(pa.array(item))}
        yield from pa.table({**columns, **{name: found.column(name) for name in found.column_names}}).to_batches()
        hashes = sequence_hashes(own, length)
        hashes = np.unique(hashes[_whole(begins, length, len(hashes))])
        blank = {"item": np.zeros(len(hashes), dtype=bool), "item_id": pa.nulls(len(hashes), pa.string()), "length": np.full(len(hashes), length, dtype=np.int32)}
        yield pa.record_batch({**blank, "hash": hashes.view(np.int64), "around": pa.nulls(len(hashes), pa.list_(pa.int64()))})


def _bitmap(passages: DataFrame, power: int) -> np.ndarray:
    """A bitmap of the first ``power`` bits of every ``hash``."""
    place = F.shiftrightunsigned("hash", 64 - power) + 1
    parts = passages.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    bitmap = np.zeros((max(1, (1 << power) >> 15), 1 << 12), dtype=np.uint8)
    for row in parts.collect():
        bitmap[row.part - 1] = np.frombuffer(row.bits, dtype=np.uint8)
    return bitmap.ravel()


def _marked(hashes: np.ndarray, bitmap: np.ndarray, power: int) -> np.ndarray:
    """Whether the bit of each hash is set."""
    place = hashes >> np.uint64(64 - power)
    return (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _candidates(batch: pa.RecordBatch, lengths: list[int], bitmap: np.ndarray, power: int, window: int, gram: int) -> pa.RecordBatch:
    """The number of words of each text, and its fingerprints that the bitmap does not rule out."""
    words, first = _words(batch)
    place, found = _fingerprints(words, first, lengths, window, gram, 1, lambda hashes: _marked(hashes, bitmap, power)) if lengths else (np.zeros(0, dtype=np.int64), None)
    if len(place):
        order = np.argsort(place, kind="stable")
        place, found = place[order], found.take(pa.array(order)).combine_chunks()
        start = place - first[np.searchsorted(first, place, side="right") - 1]
        seen = pa.StructArray.from_arrays([pa.array(start), *[found.column(name).combine_chunks() for name in found.column_names]], ["start", *found.column_names])
        seen = pa.ListArray.from_arrays(pa.array(np.searchsorted(place, first).astype(np.int32)), seen)
    else:
        seen = pa.nulls(batch.num_rows, pa.list_(_SEEN))
    return pa.record_batch({"row": batch.column("row"), "doc_id": batch.column("doc_id"), "text_key": batch.column("text_key"), "n_words": np.diff(first), "seen": seen})


_SEEN = pa.struct({"start": pa.int64(), "length": pa.int32(), "hash": pa.int64(), "around": pa.list_(pa.int64())})


def _extended(window: int, gram: int) -> list[Column]:
    """``start`` and ``end`` of the words that a document and an item have in common around one fingerprint."""
    same, side = F.zip_with("around", "known_around", lambda own, other: own == other), window - gram

    def run(side_words: Column) -> Column:
        return F.coalesce(F.nullif(F.array_position(side_words, False), F.lit(0)) - 1, F.lit(side))

    before, after = run(F.reverse(F.slice(same, 1, side))), run(F.slice(same, window + 1, side))
    short = F.col("length") < window
    return [F.when(short, F.col("start")).otherwise(F.col("start") - before).alias("start"), F.when(short, F.col("start") + F.col("length")).otherwise(F.col("start") + gram + after).alias("end")]


_SPANS = "array<struct<start: bigint, end: bigint>>"


def contamination(documents: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """Find benchmark passages in every document.

    ``benchmark`` has ``item_id`` and ``text``; items without words match
    nothing, and items without an id match but are not named. Returns one row per row of ``documents``: ``doc_id``,
    ``n_words``, ``spans`` (the runs of hit words as word positions, end
    exclusive) and ``items`` (distinct ids, as strings, of the items with a
    passage in it). A NULL text has no words.
    """
    return _found(documents, benchmark, **settings).drop("text_key")


def _found(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, gram: int = GRAM, bitmap_power: int = BITMAP_POWER) -> DataFrame:
    """The rows of ``contamination`` with the ``text_key`` of each."""
    items = benchmark.where("text is not null").select(F.col("item_id").cast("string"), F.col("text").cast("string"))

    def passages_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield from _passages(part, window, gram)

    passages = stored(items.mapInArrow(passages_of, "item boolean, item_id string, length int, hash long, around array<long>"), "benchmark-passages")
    lengths = sorted(row.length for row in passages.select("length").distinct().collect())
    bitmap = _bitmap(passages.where("NOT item"), bitmap_power)
    # Items that share a fingerprint and the words around it are looked up as one.
    known = passages.where("item").groupBy("length", "hash", F.col("around").alias("known_around")).agg(F.collect_set("item_id").alias("items"))
    known = stored(known.withColumn("passage", F.monotonically_increasing_id()), "benchmark-fingerprints")

    def candidates_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield _candidates(part, lengths, bitmap, bitmap_power, window, gram)

    # Stored, so that each row keeps its number.
    texts = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), text_key().alias("text_key"), F.col("text").cast("string"))
    seen = "array<struct<start: bigint, length: int, hash: bigint, around: array<bigint>>>"
    rows = stored(texts.mapInArrow(candidates_of, f"row long, doc_id long, text_key long, n_words long, seen {seen}"), "benchmark-candidates")

    met = rows.select("row", F.inline("seen")).join(known.drop("items"), ["length", "hash"])
    hits = met.select("row", "passage", "length", *_extended(window, gram)).where(F.col("end") - F.col("start") >= F.col("length"))
    hits = stored(hits.drop("length"), "benchmark-hits")
    named = hits.select("row", "passage").distinct().join(known.select("passage", "items"), "passage")
    items_of = named.groupBy("row").agg(F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    found = rows.join(_merged(hits), "row", "left").join(items_of, "row", "left")
    return found.select("doc_id", "text_key", "n_words", F.coalesce("spans", F.array().cast(_SPANS)).alias("spans"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def _merged(hits: DataFrame) -> DataFrame:
    """The hits of each ``row`` as ``spans`` in order, those that overlap or touch joined."""
    in_text = Window.partitionBy("row").orderBy("start", "end")
    reached = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    numbered = hits.select("row", "start", "end").distinct().withColumn("apart", F.coalesce(F.col("start") > reached, F.lit(True)))
    spans = numbered.withColumn("span", F.count_if("apart").over(in_text)).groupBy("row", "span").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return spans.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))


def hit_words(spans="spans"):
    """The number of words in the hit spans."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])


def clean(documents: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """The documents without any benchmark passage, with all their columns.

    Each text is judged by itself, also where several share an id or have none.
    """
    leaks = _found(documents, benchmark, **settings).where(F.size("spans") > 0).select(F.col("doc_id").alias("leak_id"), F.col("text_key").alias("leak_key")).distinct()
    same = documents["doc_id"].cast("long").eqNullSafe(leaks["leak_id"]) & (text_key() == leaks["leak_key"])
    return documents.join(leaks, same, "left_anti")
