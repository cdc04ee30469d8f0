"""Toxicity scores from logistic regression trained by FTRL-proximal.

The features of a text are its distinct words, pairs of neighbouring words and
pairs with one word skipped, hashed to ``BITS`` bits. The beginnings of a word
count as well, so that the inflected forms of an insult teach about each other
and a form that training never showed is still known. FTRL-proximal gives each
weight its own learning rate and sets weights without enough evidence to zero,
so the trained model is a short list of weights that every task can hold.

Training reads a bounded sample of labelled documents, at most ``SAMPLE`` rows
chosen by a hash of their id, one after the other in a single task. Scoring
reads every text whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.textbytes import LOWER, byte_set, mixed, run_hashes, runs, slices, utf8

BITS = 20
SAMPLE = 12_000
EPOCHS = 5
# Lengths in bytes of the beginnings of a word that are features of their own.
STEMS = range(3, 11)

_WORD = byte_set((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))


@dataclass
class Settings:
    """Learning rate, its smoothing, and the L1 and L2 penalties."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 6.0
    l2: float = 0.0


def _features(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All features of a batch's texts, with repeats, and the text each belongs to."""
    data, offsets = utf8(batch.column("text"))
    data = LOWER[data]
    starts, ends = runs(data, offsets, _WORD)
    words = run_hashes(data, starts, ends)
    text = np.searchsorted(offsets, starts, side="right") - 1
    codes, texts = [words], [text]
    for length in STEMS:
        longer = ends - starts > length
        codes.append(mixed(run_hashes(data, starts[longer], starts[longer] + length) + np.uint64(length)))
        texts.append(text[longer])
    for gap in (1, 2):
        pairs = mixed(words[:-gap] * np.uint64(2 * gap + 1) + words[gap:])
        inside = text[:-gap] == text[gap:]
        codes.append(pairs[inside])
        texts.append(text[:-gap][inside])
    return (np.concatenate(codes) >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate(texts)


def _train(batches: Iterator[pa.RecordBatch], settings: Settings, epochs: int) -> Iterator[pa.RecordBatch]:
    size = (1 << BITS) + 1
    z, n = np.zeros(size), np.zeros(size)
    a, b, l1, l2 = settings.alpha, settings.beta, settings.l1, settings.l2

    def weights(at) -> np.ndarray:
        pull = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -pull / ((b + np.sqrt(n[at])) / a + l2)

    examples = []
    for batch in batches:
        for part in slices(batch):
            code, text = _features(part)
            by_text = np.argsort(text, kind="stable")
            cuts = np.searchsorted(text[by_text], np.arange(1, part.num_rows))
            labels = part.column("toxic").to_pylist()
            examples += [(np.append(np.unique(mine), size - 1).astype(np.int32), y) for mine, y in zip(np.split(code[by_text], cuts), labels, strict=True)]
    for _ in range(epochs):
        for at, y in examples:
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - y
            z[at] += slope - (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / a * w
            n[at] += slope * slope
    w = weights(np.arange(size))
    kept = np.flatnonzero(w)
    yield pa.record_batch({"feature": kept, "weight": w[kept]})


def train(labelled: DataFrame, labels: DataFrame, settings: Settings | None = None, sample: int = SAMPLE, epochs: int = EPOCHS) -> dict[int, float]:
    """Learn weights from ``toxic`` (0 or 1) of the labelled documents; NULL labels teach nothing.

    Returns the weights that are not zero; an empty model scores every text 0.5.
    """
    order = F.xxhash64("doc_id", F.lit("toxicity"))
    drawn = labels.where("toxic is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("double")).orderBy(order, "doc_id", "toxic").limit(sample)
    texts = labelled.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(drawn), "doc_id")
    ordered = texts.repartition(1).sortWithinPartitions(order, "doc_id").select("text", "toxic")
    rows = ordered.mapInArrow(lambda batches: _train(batches, settings or Settings(), epochs), "feature long, weight double").collect()
    return {row.feature: row.weight for row in rows}


def score(documents: DataFrame, weights: dict[int, float]) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: more likely toxic) of every document; an empty or NULL text gets the score of no words."""
    at, values = np.array(list(weights), dtype=np.int64), np.array(list(weights.values()))

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((1 << BITS) + 1)
        table[at] = values
        for batch in batches:
            for part in slices(batch):
                code, text = _features(part)
                found = table[code] != 0
                pairs = np.unique((text[found] << BITS) | code[found])
                sums = table[-1] + np.bincount(pairs >> BITS, table[pairs & ((1 << BITS) - 1)], minlength=part.num_rows)
                yield pa.record_batch({"doc_id": part.column("doc_id"), "score": 1 / (1 + np.exp(-np.clip(sums, -35, 35)))})

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(of, "doc_id long, score double")
