"""Each text operator against a plain version of the same rule, on small made-up documents."""

from __future__ import annotations

import hashlib
import os
import re
import time
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm import decontamination, jobs, language, licences, packing, personal, quality, sharding, simhash, spots, toxicity
from ledgerlens.llm.licence_texts import LICENCES
from ledgerlens.operators.components import components

WORDS = "the river runs past a mill and the old bridge where children of the village play with small boats every warm evening".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans string"


def _text(seed: int, n: int = 60) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    long = _text(1, 3000)
    return {1: long, 2: long, 3: None, 4: "", 5: "Ünïcode, ÉTÉ… 你好   x", 6: "word", 7: long + " mill", 8: _text(8), 9: "  \n\t ", 10: "the the the the the the the the the the the the"}


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Odd rows, with a column whose name the operators also use and NULLs in the others."""
    return spark.createDataFrame([(i, t, None, None, None, "own") for i, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_simhash_groups_match_all_pairs(docs, texts, empty):
    def plain(text):
        words = (text or "").encode().lower().split()
        grams = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(gram, 42) for gram in grams]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    codes = {i: plain(t) for i, t in texts.items()}
    group = {i: i for i in codes}
    for _ in codes:
        for a, b in combinations(codes, 2):
            if (codes[a] ^ codes[b]).bit_count() <= 2:
                group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: (codes[i], group[i]) for i in codes}
    assert group[2] == 1 and group[4] == 3
    kept = simhash.first_of_each_group(docs.unionAll(docs))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))
    assert simhash.near_duplicates(empty).count() == 0


def test_one_document_of_each_group_stays(spark):
    """Rows without an id, and different texts under one id, are not lost."""
    one, two, three = (" ".join(f"{name}{n}" for n in range(40)) for name in ("amber", "birch", "cedar"))
    rows = [(5, one, "a"), (5, two, "b"), (7, one, "c"), (None, two, "d"), (None, three, "e"), (None, three, "f"), (5, one, "a")]
    kept = simhash.first_of_each_group(spark.createDataFrame(rows, "doc_id long, text string, kept_id string")).collect()
    assert sorted((row.doc_id or 0, row.text) for row in kept) == sorted([(5, one), (5, two), (0, three)])


def test_a_dropped_text_takes_no_other_along(spark):
    """A rejected or leaked text leaves the others that share its id, or also have none."""
    good, leak = _text(21), _text(22)
    rows = [(None, good), (None, ""), (None, leak), (5, good), (5, None), (5, leak)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, lang string")
    kept = quality.accepted(docs, spark.createDataFrame([(9, 1)], "doc_id long, quality int"))
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(0, good), (0, leak), (5, good), (5, leak)])
    kept = decontamination.clean(docs, spark.createDataFrame([(1, leak)], "item_id long, text string"))
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted([(0, good), (0, ""), (5, good), (5, "")])


def test_documents_without_an_id_are_spread_over_blocks(spark, scratch):
    """No task holds all texts that lack an id, whether they are read from files or made on the way."""
    made = spark.range(400).select(F.lit(None).cast("long").alias("doc_id"), F.lit("en").alias("lang"), F.lit(_text(30)).alias("text"))
    made.write.parquet(scratch + "/documents")
    for docs in (made, spark.read.parquet(scratch + "/documents")):
        sizes = [row["count"] for row in quality._dealt(docs, 8).groupBy("block").count().collect()]
        assert len(sizes) == 8 and max(sizes) < 100
        scores = quality.perplexity(docs, quality.train(docs), block_bytes=10_000).collect()
        assert len(scores) == 400 and len({round(row.surprisal, 9) for row in scores}) == 1


def test_close_codes_are_all_found():
    rng = np.random.default_rng(3)
    codes = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    codes = np.unique(np.concatenate([codes, codes[:80] ^ np.uint64(1 << 50), codes[:40] ^ np.uint64(9), codes[:40] ^ np.uint64(7)]))
    codes = codes[np.argsort(simhash.gray_rank(codes))]
    found = {(int(a), int(b)) for left, right in simhash.close_pairs(codes, 2) for a, b in zip(left, right, strict=True)}
    assert found == {(a, b) for a, b in combinations(range(len(codes)), 2) if int(codes[a] ^ codes[b]).bit_count() <= 2}


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).unionAll(spark.createDataFrame([(100, 101), (101, 100), (7, 7)], "a long, b long"))
    assert {(r.node, r.root) for r in components(edges).collect()} == {(n, 1) for n in range(2, 61)} | {(101, 100)}


def test_a_million_hits_in_one_text_are_joined_quickly(spark):
    """Every second word is an item of one word; the rest of the text is one long passage of another item."""
    common = "the mill " * 1_000_000
    docs = spark.createDataFrame([(1, common + _text(40, 30)), (2, "mill")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "The"), (2, _text(40, 30)), (3, "mill pond")], "item_id long, text string")
    started = time.monotonic()
    found = {row.doc_id: row for row in decontamination.contamination(docs, items).collect()}
    assert time.monotonic() - started < 60
    assert found[1].n_words == 2_000_030 and found[2].spans == []
    assert len(found[1].spans) == 1_000_001 and sorted(found[1].items) == ["1", "2"]
    assert tuple(found[1].spans[-1]) == (2_000_000, 2_000_030) and tuple(found[1].spans[1]) == (2, 3)


@pytest.mark.parametrize("bitmap_power", [27, 2])
def test_benchmark_passages_match_every_window(spark, docs, texts, empty, bitmap_power):
    items = [(1, " ".join(texts[8].split()[5:20])), (2, "Word"), (3, None), (4, "..."), (5, "the " * 11), (6, texts[8].upper() + " else"), (None, "word"), (None, "x")]
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")

    def words(text):
        return word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows: dict[tuple, set] = {}
    for item, text in items:
        own = words(text)
        size = min(10, len(own))
        for i in range(len(own) - size + 1 if size else 0):
            windows.setdefault(tuple(own[i : i + size]), set()).update([str(item)] if item else [])
    expected = {}
    for doc, text in texts.items():
        own, hit, names = words(text), set(), set()
        for window, found in windows.items():
            for i in range(len(own) - len(window) + 1):
                if tuple(own[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    names |= found
        expected[doc] = (len(own), len(hit), sorted(names))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.contamination(docs, benchmark, bitmap_power=bitmap_power).withColumn("hit", decontamination.hit_words())
    assert {r.doc_id: (r.n_words, r.hit, sorted(r["items"])) for r in found.collect()} == expected
    assert {r.doc_id for r in decontamination.clean(docs, benchmark).collect()} == {doc for doc, (_, hit, _) in expected.items() if not hit}
    assert decontamination.contamination(empty, benchmark).count() == 0
    assert decontamination.contamination(docs, benchmark.limit(0)).where(F.size("spans") > 0).count() == 0


def test_each_row_keeps_its_own_benchmark_passages(spark):
    """Rows with one id, or none, and equally many words stay apart, also with a benchmark of over 16 MB."""
    one, two = _text(31), _text(32)
    docs = spark.createDataFrame([(i, text) for i in (None, 5) for text in (one, two, _text(33))], "doc_id long, text string")
    filler = spark.range(17).select((F.col("id") + 10).cast("string").alias("item_id"), F.repeat(F.concat(F.lit("filler"), "id", F.lit(" ")), 130_000).alias("text"))
    benchmark = spark.createDataFrame([("1", one), ("2", " ".join(two.split()[:12]))], "item_id string, text string").unionAll(filler)
    found = decontamination.contamination(docs, benchmark).withColumn("hit", decontamination.hit_words()).collect()
    assert sorted((r.doc_id or 0, r.hit, r["items"]) for r in found) == [(i, *rest) for i in (0, 5) for rest in ((0, []), (12, ["2"]), (60, ["1"]))]


def test_personal_data_is_found_and_replaced(spark, docs, empty):
    # All addresses, numbers and keys here are made up for the test.
    text = "é a.b@mail.example.org, 10.0.0.300 10.0.0.30, 4111 1111 1111 1111 +1 (555) 010-7788 x@y IBAN GB82 WEST 1234 5698 7654 32 token = 'abcdefghij0123456789'"
    found = [(kind, text[start:end]) for kind, start, end in personal.find(text)]
    assert found == [
        ("email", "a.b@mail.example.org"),
        ("ip", "10.0.0.30"),
        ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-7788"),
        ("account", "GB82 WEST 1234 5698 7654 32"),
        ("secret", "abcdefghij0123456789"),
    ]
    row = personal.redact(spark.createDataFrame([(1, text, 0)], "doc_id long, text string, n_chars int")).first()
    assert row.text.startswith("é [EMAIL], 10.0.0.300 [IP], [CARD] [PHONE] x@y IBAN [ACCOUNT]") and row.n_chars == len(row.text)
    assert personal.find_personal_data(docs).where(F.size("spans") == 0).count() == docs.count()
    assert personal.redact(docs).where("doc_id = 3 and text is null").count() == 1 and personal.redact(empty).count() == 0


def test_packing_keeps_every_token(docs, texts, empty):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = packing.pack(docs, length=64, pool_tokens=500).orderBy("doc_id", "start").collect()
    for doc, text in texts.items():
        own = [r for r in rows if r.doc_id == doc]
        ids = np.frombuffer(b"".join(r["ids"] for r in own), dtype="<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert all(r.doc_tokens == len(ids) and len(r["ids"]) == 4 * r.length for r in own)
    by_sequence: dict[int, list] = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in by_sequence.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [at for at, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert packing.pack(empty).count() == 0


def test_best_fit_takes_the_tightest_sequence():
    sequence, offset, made = packing.best_fit(np.array([5, 7, 3, 2, 3]), 10)
    assert (sequence.tolist(), offset.tolist(), made) == ([1, 0, 0, 1, 1], [0, 0, 7, 8, 5], 2)


def test_shards_are_contiguous_and_even(spark, docs, empty):
    sizes = spark.range(1000).select((F.col("id") * 3).alias("doc_id"), (F.col("id") % 7 + 1).alias("size"))
    rows = sharding.assign_shards(sizes, 8).orderBy("doc_id").collect()
    shards = [r.shard for r in rows]
    assert shards == sorted(shards) and set(shards) == set(range(8))
    for shard in range(8):
        own = [r for r in rows if r.shard == shard]
        assert [r.slot for r in own] == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - sum(r["size"] for r in rows) / 8) <= 7
    assert sharding.assign_shards(docs.select("doc_id", (sharding.text_bytes() + 8).alias("size")), 3).count() == docs.count()
    assert sharding.assign_shards(empty.select("doc_id", sharding.text_bytes().alias("size")), 3).count() == 0


def test_written_shards_hold_all_rows(spark, docs, scratch):
    sharding.write_shards(docs, 4, scratch + "/shards")
    assert spark.read.parquet(scratch + "/shards").count() == docs.count()


def test_the_next_text_is_found_for_any_ids(spark):
    """Ids over the whole range of 64 bits, one of them far from the rest, do not crowd one task."""
    ids = [-(1 << 63), *range(1000), (1 << 63) - 1]
    docs = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string")
    sizes = [row["count"] for row in jobs._in_ranges(docs).groupBy("range").count().collect()]
    assert len(sizes) > 16 and max(sizes) < 150
    found = {row.doc_id: row.next_text for row in jobs._with_next(docs).collect()}
    assert found == {i: f"text {ids[at - 1]}" for at, i in enumerate(ids)}


def test_documents_without_an_id_are_fingerprinted(spark, scratch):
    """They follow the smallest id, and the last of them is followed by the largest."""
    rows = [(1, "one" * 9), (2, "two" * 9), (None, "red" * 9), (None, "tan" * 9), (None, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(scratch + "/documents.parquet")
    made = jobs.fingerprint_edits(spark, scratch).collect()
    assert sorted((row.doc_id or 0, row.n_chars) for row in made) == [(0, 0), (0, 27), (0, 27), (1, 27), (2, 27)]
    keyed = spark.createDataFrame([(i, text or "") for i, text in rows], "doc_id long, text string")
    nameless = [row.text for row in keyed.where("doc_id is null").orderBy(F.xxhash64("text").desc()).collect()]
    order = ["two" * 9, "one" * 9, *nameless]
    assert {row.text: row.next_text for row in jobs._with_next(keyed).collect()} == dict(zip(order, [*order[1:], order[0]], strict=True))


def test_similar_spots_match_all_pairs(spark, docs):
    rows = [(i, " ".join(_text(i, 80).split()[: 80 - cut])) for i in range(20) for cut in (0,)] + [(100 + i, _text(i, 80) + " quiet harbour" * i) for i in range(6)]
    made = spark.createDataFrame(rows, "doc_id long, text string").unionByName(docs.select("doc_id", "text").where("doc_id = 3").withColumn("doc_id", F.lit(300).cast("long")))
    classes, pairs = spots.near_duplicates(made)
    sets = {r.doc_id: frozenset(r.spots) for r in made.select("doc_id", spots.spots("text").alias("spots")).collect()}
    least = {s: min(i for i, other in sets.items() if other == s) for s in sets.values()}
    assert {r.doc_id: r.class_id for r in classes.collect()} == {i: least[s] for i, s in sets.items()}
    expected = {(min(least[a], least[b]), max(least[a], least[b])) for a, b in combinations(least, 2) if len(a & b) / len(a | b) >= 0.8}
    assert {(r.class_id, r.other_id) for r in pairs.collect()} == expected and expected


def test_spots_skip_common_words(spark):
    rows = spark.createDataFrame([("The cat, and a dog ran off home!",), ("the CAT dog ran off home",), ("cat dog ran",), (None,)], "text string")
    one, two, plain, none = (set(r[0]) for r in rows.select(spots.spots("text")).collect())
    assert one & two and len(plain) == 3 and len(none) == 1


def test_licence_copies_are_named(spark, docs, empty):
    mit = "Copyright (c) 2020 Some Body\n\n" + LICENCES["MIT"].upper().replace("SUBLICENSE", "SUB-LICENSE").replace("\n", "\n  ")
    rows = spark.createDataFrame([(1, mit), (2, LICENCES["MIT"] + " more"), (3, LICENCES["ISC"])], "doc_id long, text string")
    assert {r.doc_id: r.license_id for r in licences.scan(rows).collect()} == {1: "MIT", 2: None, 3: "ISC"}
    assert licences.scan(docs).where("license_id is null").count() == docs.count() and licences.scan(empty).count() == 0
    digest = licences.scan(rows).where("doc_id = 1").first().digest
    assert re.fullmatch("[0-9a-f]{64}", digest) and digest != hashlib.sha256(mit.encode()).hexdigest()


def test_licence_files_as_people_write_them_are_named(spark):
    """With a title, any form of copyright statement, another organisation, or all on one line (names made up)."""
    mit, isc, bsd = LICENCES["MIT"], LICENCES["ISC"], LICENCES["BSD-3-Clause"]
    texts = {
        "MIT License\n\nCopyright (c) 2020 Some Body\n" + mit: "MIT",
        "The MIT License (MIT)\n\nCopyright A B 2020, C D 2021" + mit: "MIT",
        "Copyright (c) 2020 Some Body " + " ".join(mit.split()): "MIT",
        "ISC License\n" + isc: "ISC",
        "BSD 3-Clause License\n\nCopyright (c) 2011, Some Org\nAll rights reserved.\n" + bsd.replace("the copyright holder nor", "Some Org nor"): "BSD-3-Clause",
        "Boost Software License - Version 1.0 - August 17th, 2003\n" + LICENCES["BSL-1.0"]: "BSL-1.0",
        "MIT License\n" + mit[: len(mit) // 2]: None,
        "We read the MIT license and liked it. " + mit: None,
        "MIT License": None,
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.license_id for r in licences.scan(docs).collect()} == dict(enumerate(texts.values()))


def test_copies_of_long_licences_are_named(spark):
    """The texts that Debian installs, whole and without their appendix."""
    folder = "/usr/share/common-licenses"
    if not os.path.isdir(folder):
        pytest.skip("no licence texts installed")
    names = {"Apache-2.0": "Apache-2.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-2.1": "LGPL-2.1", "LGPL-3": "LGPL-3.0", "MPL-1.1": "MPL-1.1", "MPL-2.0": "MPL-2.0"}
    rows = []
    for file, name in names.items():
        with open(os.path.join(folder, file), encoding="utf-8") as text:
            whole = text.read()
        rows += [(name, whole), (name, whole.partition("END OF TERMS AND CONDITIONS")[0]), (None, whole[: len(whole) // 2])]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    assert {r.doc_id: r.license_id for r in licences.scan(docs).collect()} == {i: name for i, (name, _) in enumerate(rows)}


def test_odd_rows_get_an_answer_from_every_classifier(spark, docs, empty):
    labels = spark.createDataFrame([(1, 1, 1), (8, None, 0), (10, 1, None), (99, 0, 0)], "doc_id long, quality int, toxic int")
    judged = {r.doc_id: r.accepted for r in quality.classify(docs, labels).collect()}
    assert len(judged) == docs.count() and not judged[3] and not judged[4]
    assert quality.accepted(docs, labels).columns == docs.columns
    for none in (quality.classify(empty, labels), toxicity.score(empty, {}), language.identify(empty, None)):
        assert none.count() == 0
    assert quality.classify(docs, labels.limit(0)).where("accepted").count() > 0
    scores = toxicity.score(docs, toxicity.train(docs, labels)).collect()
    assert len(scores) == docs.count() and all(0 <= r.score <= 1 for r in scores)
    assert {r.lang_pred for r in language.identify(docs, language.learn(docs)).collect()} == {"und"}


def test_held_out_documents_are_judged_well(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    documents, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.col("doc_id") % 4 == 1
    found = language.identify(documents.where(held_out), language.learn(documents.where(~held_out))).join(documents.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    judged = quality.classify(documents, labels.where(~held_out)).join(labels.where(held_out), "doc_id")
    kept = {r.quality: r.share for r in judged.groupBy("quality").agg(F.avg(F.col("accepted").cast("int")).alias("share")).collect()}
    assert kept[1] > 0.9 and kept[0] < 0.2
    scored = toxicity.score(documents, toxicity.train(documents, labels.where(~held_out))).join(labels.where(held_out), "doc_id")
    mean = {r.toxic: r.mean for r in scored.groupBy("toxic").agg(F.avg("score").alias("mean")).collect()}
    assert mean[1] > 3 * mean[0]
