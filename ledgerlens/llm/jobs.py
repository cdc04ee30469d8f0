"""Runnable jobs over a folder of tables with documents for training.

Every job takes a session and the folder holding ``documents`` (``doc_id``,
``text``, ``lang``) and, where it needs them, ``labels`` and ``benchmark``. It
works on whole texts of the whole table and returns a row per document, or per
piece of one where it says so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm import clusters, codes, decontamination, language, licences, neighbours, packing, personal, quality, sharding, simhash, spots, toxicity
from ledgerlens.sources.billing import read_table

N_SHARDS = 24
TOXIC_SCORE = 0.7


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def _held_out(parts: int, part: int) -> Column:
    """Documents kept out of training, by the CRC-32 of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's log-perplexity under a model of trusted text, and whether its language's threshold accepts it."""
    return quality.classify(_documents(spark, tables_dir), read_table(spark, tables_dir, "labels"))


def identify_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, learned from three in four labelled documents; ``held_out`` marks the fourth."""
    documents = _documents(spark, tables_dir)
    known = language.learn(documents.where(~_held_out(4, 2)))
    return language.identify(documents, known).withColumn("held_out", _held_out(4, 2)).select("doc_id", "held_out", "lang_pred", "score")


def _in_ranges(documents: DataFrame) -> DataFrame:
    """Send each row once to its ``range`` of the order of ``doc_id``, and the last row of a range also to the one after it.

    Rows with equal ids are ordered by a hash of their text; ``place`` holds
    both. Ranges are cut to hold about equally many rows, a few per shuffle
    partition. ``home`` is -1 for the row from the range before, else 0. The
    last range comes before the first.
    """
    n_ranges = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = F.struct(F.col("doc_id").isNotNull().alias("named"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("text_key"))
    dealt = documents.select(place.alias("place")).repartitionByRange(n_ranges, "place").withColumn("part", F.spark_partition_id())
    edges = dealt.groupBy("part").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    ranges = edges.agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("ranges")).select(F.col("ranges.first").alias("firsts"), F.col("ranges.last").alias("lasts"))

    # Binary search for the last range that begins at or before the row.
    steps = F.array(*[F.lit(1 << power) for power in range(20, -1, -1)])
    own = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.try_element_at("firsts", at + step) <= F.col("place"), at + step).otherwise(at))
    found = documents.withColumn("place", place).crossJoin(F.broadcast(ranges)).withColumn("range", own)
    guest = F.when(F.element_at("lasts", F.col("range")) == F.col("place"), F.struct((F.col("range") % F.size("lasts") + 1).alias("range"), F.lit(-1).alias("home")))
    sent = F.array_compact(F.array(F.struct("range", F.lit(0).alias("home")), guest))
    return found.select(*documents.columns, "place", F.explode(sent).alias("sent")).select(*documents.columns, "place", "sent.*")


def _with_next(documents: DataFrame) -> DataFrame:
    """Add ``next_text``, the text of the next smaller ``doc_id``; rows without one follow the smallest, and the last row gets the text of the first."""
    before = Window.partitionBy("range").orderBy("home", "place")
    return _in_ranges(documents).withColumn("next_text", F.lag("text").over(before)).where("home = 0").drop("range", "home", "place")


def fingerprint_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far a document's fingerprint survives an edit.

    The last third of each text is replaced by the beginning of the next
    document (by descending id), and the fingerprint is compared with that of
    the edited text and with that of the next document. Rows without an id come
    last in that order.
    """
    text = F.coalesce("text", F.lit(""))
    documents = _documents(spark, tables_dir).select("doc_id", text.alias("text"))
    replaced = "floor(char_length(text) / 3)"
    edited = F.expr(f"concat(left(text, char_length(text) - {replaced}), left(next_text, {replaced}))")
    both = _with_next(documents).withColumn("edited", edited)
    made = both.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        spots.spots("text").alias("own"),
        spots.spots("edited").alias("edited"),
        spots.spots("next_text").alias("next"),
    )
    return made.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        spots.as_text("own").alias("fingerprint"),
        spots.as_text("edited").alias("edited_fingerprint"),
        spots.likeness("own", "edited").alias("near_edited"),
        spots.likeness("own", "next").alias("near_next"),
    )


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of personal data in each document, as ``kind:start:end`` in code points."""
    found = personal.find_personal_data(_documents(spark, tables_dir))
    basic = ("email", "ip", "card", "phone")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"].cast("string"), span["end"].cast("string"))), ",")

    def of_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in basic]
    digest = F.sha2(joined(of_kind(*basic)), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and of which items."""
    found = decontamination.contamination(_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
    hit = decontamination.hit_words("spans")
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def scan_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence that each document is a copy of, if any."""
    return licences.scan(_documents(spark, tables_dir))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's shard, of ``N_SHARDS`` contiguous ones with nearly equal bytes, and its place there."""
    sizes = _documents(spark, tables_dir).select(
        "doc_id",
        (sharding.text_bytes() + 8).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    placed = sharding.assign_shards(sizes, N_SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity score, learned from two in three labelled documents; ``held_out`` marks the third."""
    documents = _documents(spark, tables_dir)
    weights = toxicity.train(documents, read_table(spark, tables_dir, "labels").where(~_held_out(3, 1)))
    scored = toxicity.score(documents, weights)
    return scored.select("doc_id", _held_out(3, 1).alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id among its near-duplicates."""
    return simhash.near_duplicates(_documents(spark, tables_dir))


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens, one row per piece."""
    pieces = packing.pack(_documents(spark, tables_dir))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def _embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "embeddings")


def cluster_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector's cluster, its squared distance to the centroid, and how tight the clusters are."""
    return clusters.cluster(_embeddings(spark, tables_dir))


def compress_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector's 16-byte code and what it loses by it."""
    return codes.compress(_embeddings(spark, tables_dir))


def link_near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector's number of near-duplicates, the smallest id of its group, and whether it stays when one of a group does."""
    return neighbours.near_duplicates(_embeddings(spark, tables_dir))
