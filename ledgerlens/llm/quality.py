"""Quality classifier: perplexity under an n-gram model of trusted text.

An interpolated modified Kneser-Ney model over UTF-8 bytes is counted on
trusted documents. Each document gets its mean negative log-probability per
byte, and a document is rejected when that lies far beyond a high quantile for
its own language, measured on trusted documents held out of the counts.

The model never leaves the executors. Documents are spread over blocks; a
block asks for the distinct n-grams it contains, the requests are joined with
the count tables, which are spread by n-gram, and the answers go back to the
block, where the documents are scored. Traffic is the distinct n-grams of each
block, not the n-grams of each document, so frequent n-grams cost nothing extra.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.simhash import text_key
from ledgerlens.llm.textbytes import ngrams, slices, utf8
from ledgerlens.session import stored

ORDER = 4
BLOCK_BYTES = 32 << 20
QUANTILE = 0.99
MARGIN = 2.0
HELD_OUT = 5


def _counts(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[pa.RecordBatch]:
    """Counts of the n-grams of a partition's texts, summed before they are sent on."""
    grams, counts = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

    def row_batch() -> pa.RecordBatch:
        return pa.record_batch({"ngram": grams, "count": counts})

    for batch in batches:
        for part in slices(batch):
            new, n = np.unique(ngrams(*utf8(part.column("text")), order), return_counts=True)
            grams, where = np.unique(np.concatenate([grams, new]), return_inverse=True)
            counts = np.bincount(where, np.concatenate([counts, n]), minlength=len(grams)).astype(np.int64)
            if len(grams) > 1 << 21:
                yield row_batch()
                grams, counts = grams[:0], counts[:0]
    yield row_batch()


def _suffix(length: int) -> Column:
    """The last ``length`` bytes of an n-gram."""
    return F.col("ngram").bitwiseAND(F.lit((1 << (8 * length)) - 1))


def train(trusted: DataFrame, order: int = ORDER) -> DataFrame:
    """Count the model on the ``text`` of trusted documents.

    Returns one row per level and byte sequence: ``own`` is its discounted
    probability after the bytes before it, ``rest`` the weight that the bytes
    following it leave to the next shorter level. Levels below ``order`` count
    the distinct bytes seen before a sequence, as Kneser-Ney smoothing asks.
    An empty table gives an empty model, under which all bytes are alike.
    """
    counted = trusted.select("text").mapInArrow(lambda batches: _counts(batches, order), "ngram long, count long")
    counts = stored(counted.groupBy("ngram").agg(F.sum("count").alias("count")), "quality-counts")
    levels = []
    for level in range(order, 0, -1):
        if level < order:
            counts = counts.groupBy(_suffix(level).alias("ngram")).agg(F.count("*").alias("count"))
        of_counts = counts.agg(*[F.count_if(F.col("count") == n).alias(f"n{n}") for n in (1, 2, 3, 4)])
        n1, n2, n3, n4 = (max(1, n) for n in of_counts.first())
        share = n1 / (n1 + 2 * n2)
        discounts = [min(k - 0.05, max(0.05, k - (k + 1) * share * more / few)) for k, more, few in ((1, n2, n1), (2, n3, n2), (3, n4, n3))]
        discount = F.when(F.col("count") == 1, discounts[0]).when(F.col("count") == 2, discounts[1]).otherwise(discounts[2])
        contexts = counts.groupBy(F.shiftright("ngram", 8).alias("context")).agg(F.sum("count").alias("total"), F.sum(discount).alias("taken"))
        own = counts.withColumn("context", F.shiftright("ngram", 8)).join(contexts, "context")
        levels += [
            own.select(F.lit(level).alias("level"), "ngram", ((F.col("count") - discount) / F.col("total")).alias("own"), F.lit(None).cast("double").alias("rest")),
            contexts.select(F.lit(level - 1).alias("level"), F.col("context").alias("ngram"), F.lit(None).cast("double").alias("own"), (F.col("taken") / F.col("total")).alias("rest")),
        ]
    model = levels[0]
    for more in levels[1:]:
        model = model.unionByName(more)
    return model.groupBy("level", "ngram").agg(F.max("own").alias("own"), F.max("rest").alias("rest"))


def surprisal(wanted: DataFrame, model: DataFrame, order: int = ORDER) -> DataFrame:
    """The negative log-probability of the last byte of each distinct ``ngram``, from one join with the model."""
    parts = []
    for level in range(1, order + 1):
        parts.append(F.struct(F.lit(f"own{level}").alias("role"), F.lit(level).alias("level"), _suffix(level).alias("part")))
        parts.append(F.struct(F.lit(f"rest{level}").alias("role"), F.lit(level - 1).alias("level"), F.shiftright(_suffix(level), 8).alias("part")))
    asked = wanted.select("ngram", F.explode(F.array(*parts)).alias("asked")).select("ngram", "asked.*")
    found = asked.join(model.withColumnRenamed("ngram", "part"), ["level", "part"], "left")
    p = F.lit(1 / 256)
    for level in range(1, order + 1):
        own = F.max(F.when(F.col("role") == f"own{level}", F.col("own")))
        rest = F.max(F.when(F.col("role") == f"rest{level}", F.col("rest")))
        p = F.coalesce(own, F.lit(0.0)) + F.coalesce(rest, F.lit(1.0)) * p
    return found.groupBy("ngram").agg((-F.log(p)).alias("surprisal"))


def _distinct(block: pa.Table, order: int) -> pa.Table:
    found = np.zeros(0, dtype=np.int64)
    for batch in block.to_batches():
        for part in slices(batch):
            found = np.union1d(found, ngrams(*utf8(part.column("text")), order))
    return pa.table({"block": np.full(len(found), block.column("block")[0].as_py(), dtype=np.int64), "ngram": found})


def _scores(block: pa.Table, answers: pa.Table, order: int) -> pa.Table:
    known, values = answers.column("ngram").to_numpy(), answers.column("surprisal").to_numpy()
    by_ngram = np.argsort(known)
    known, values = known[by_ngram], values[by_ngram]
    means = [np.zeros(0)]
    for batch in block.to_batches():
        for part in slices(batch):
            data, offsets = utf8(part.column("text"))
            sums = np.zeros(len(data) + 1)
            if len(data):
                np.cumsum(values[np.searchsorted(known, ngrams(data, offsets, order))], out=sums[1:])
            means.append((sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(np.diff(offsets), 1))
    return block.select(["doc_id", "lang", "text_key"]).append_column("surprisal", pa.array(np.concatenate(means)))


def _dealt(texts: DataFrame, n_blocks: int) -> DataFrame:
    """Add ``block``, drawn from a row's place in its file, so that neither equal ids nor equal texts meet in one block.

    The place is the same each time the rows are read. Rows that do not come
    straight from Parquet files have none and are stored first.
    """
    block = F.pmod(F.xxhash64("_metadata.file_path", "_metadata.row_index"), F.lit(n_blocks)).alias("block")
    try:
        return texts.select("*", block)
    except AnalysisException:
        return stored(texts, "quality-texts").select("*", block)


def perplexity(documents: DataFrame, model: DataFrame, order: int = ORDER, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id``, ``lang``, ``text_key`` and mean surprisal per byte (log-perplexity) of every document; 0 for an empty or NULL text."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = size // block_bytes + 1
    texts = documents.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), text_key().alias("text_key"), F.col("text").cast("string"))
    texts = _dealt(texts, n_blocks).repartition("block")
    asked = stored(texts.groupBy("block").applyInArrow(lambda rows: _distinct(rows, order), "block long, ngram long"), "quality-asked")
    answers = asked.join(surprisal(asked.select("ngram").distinct(), model, order), "ngram")
    return (
        texts.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInArrow(lambda rows, found: _scores(rows, found, order), "doc_id long, lang string, text_key long, surprisal double")
    )


def _judged(documents: DataFrame, labels: DataFrame, order: int = ORDER, quantile: float = QUANTILE, margin: float = MARGIN, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The rows of ``classify`` with the ``text_key`` of each."""
    trusted = labels.where(F.col("quality") == 1).select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    counted = F.pmod(F.xxhash64("doc_id", F.lit("held out")), F.lit(HELD_OUT)) != 0
    model = stored(train(documents.select("doc_id", "text").where(counted).join(trusted, "doc_id", "left_semi"), order), "quality-model")
    scores = stored(perplexity(documents, model, order, block_bytes), "quality-scores")

    held_out = scores.where(~counted & (F.col("surprisal") > 0)).join(trusted, "doc_id", "left_semi")
    middle = F.percentile_approx("surprisal", 0.5, 10_000)
    thresholds = held_out.rollup("lang").agg((middle + margin * (F.percentile_approx("surprisal", quantile, 10_000) - middle)).alias("own"), F.grouping("lang").alias("all"))
    common = thresholds.where("all = 1").agg(F.max("own")).first()[0]
    limit = F.coalesce("own", F.lit(float("inf") if common is None else common))
    # One row for each language of the trusted documents.
    own = F.broadcast(thresholds.where("all = 0 and lang is not null").select("lang", "own"))
    return (
        scores.join(own, "lang", "left")
        .select("doc_id", "lang", "text_key", F.col("surprisal").alias("log_perplexity"), limit.alias("threshold"), ((F.col("surprisal") > 0) & (F.col("surprisal") <= limit)).alias("accepted"))
    )


def classify(documents: DataFrame, labels: DataFrame, **settings) -> DataFrame:
    """Judge every document by the perplexity of its text.

    ``labels`` marks trusted documents with ``quality`` 1. One in ``HELD_OUT``
    of them (by hash of the id) is kept out of the counts. The threshold of a
    language lies ``margin`` times as far above the median of their
    log-perplexities as the ``quantile`` does, so that good documents a little
    beyond the held-out ones stay. A language without
    any (a NULL one included) uses the threshold over all languages, and with
    no trusted document at all nothing is rejected.

    Returns one row per row of ``documents``: ``doc_id``, ``lang``,
    ``log_perplexity`` (0 for an empty or NULL text), ``threshold`` and
    ``accepted``. An empty text is rejected, since it holds nothing to learn.
    """
    return _judged(documents, labels, **settings).drop("text_key")


def accepted(documents: DataFrame, labels: DataFrame, **settings) -> DataFrame:
    """The documents that ``classify`` accepts, with all their columns.

    Each text is judged by itself, also where several share an id or have none.
    """
    rejected = _judged(documents, labels, **settings).where(~F.col("accepted"))
    rejected = rejected.select(F.col("doc_id").alias("rejected_id"), F.col("lang").alias("rejected_lang"), F.col("text_key").alias("rejected_key")).distinct()
    same = documents["doc_id"].cast("long").eqNullSafe(rejected["rejected_id"]) & documents["lang"].cast("string").eqNullSafe(rejected["rejected_lang"])
    return documents.join(rejected, same & (text_key() == rejected["rejected_key"]), "left_anti")
