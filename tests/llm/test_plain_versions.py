"""Text operators against plain Python versions of the same rules."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import personal, quality, sharding, toxicity

WORDS = "river mill größe größer größen bridge été étés child children warm evening boats boat small old".split()


def _text(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def _plain_spans(text: str) -> list[tuple[str, int, int]]:
    def luhn(digits: str) -> bool:
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0

    def digits(match: re.Match) -> str:
        return re.sub("[^0-9]", "", match[0])

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return [(kind, m.start(), m.end()) for kind, (pattern, valid) in rules.items() for m in re.finditer(pattern, text) if valid(m)]


def test_personal_data_matches_plain_patterns():
    """Random strings of the characters that matter, so that matches touch, overlap and fail in every way."""
    rng = np.random.default_rng(11)
    pieces = [*"0123456789+-.@ ()a_%é\n", "4111111111111111", "10.0.0.1", "@b.cd", "+4930123456", "x.y@", "http://"]
    texts = ["".join(rng.choice(pieces, rng.integers(0, 40))) for _ in range(20_000)]
    found = 0
    for text in texts:
        basic = [span for span in personal.find(text) if span[0] in ("email", "ip", "card", "phone")]
        assert basic == _plain_spans(text), repr(text)
        found += len(basic)
    assert found > 5_000


def test_perplexity_matches_plain_kneser_ney(spark):
    """Interpolated modified Kneser-Ney over bytes, with dictionaries instead of joins."""
    order = 4
    trusted = [_text(seed, 50) for seed in range(6)]
    judged = [_text(99, 40), "zzz ~~ 你好", trusted[0], "b"]

    def grams(text: str) -> list[bytes]:
        padded = bytes(order) + text.encode()
        return [padded[i + 1 : i + 1 + order] for i in range(len(text.encode()))]

    counts = Counter(gram for text in trusted for gram in grams(text))
    levels = {}
    for level in range(order, 0, -1):
        if level < order:
            counts = Counter(gram[1:] for gram in counts)
        n = [max(1, sum(count == k for count in counts.values())) for k in (1, 2, 3, 4)]
        share = n[0] / (n[0] + 2 * n[1])
        discounts = [min(k - 0.05, max(0.05, k - (k + 1) * share * n[k] / n[k - 1])) for k in (1, 2, 3)]
        total, taken = defaultdict(float), defaultdict(float)
        for gram, count in counts.items():
            total[gram[:-1]] += count
            taken[gram[:-1]] += discounts[min(count, 3) - 1]
        levels[level] = counts, discounts, total, taken

    def probability(gram: bytes) -> float:
        if not gram:
            return 1 / 256
        counts, discounts, total, taken = levels[len(gram)]
        shorter = probability(gram[1:])
        if gram[:-1] not in total:
            return shorter
        count = counts.get(gram, 0)
        own = count - discounts[min(count, 3) - 1] if count else 0
        return (own + taken[gram[:-1]] * shorter) / total[gram[:-1]]

    expected = {i: -sum(math.log(probability(gram)) for gram in grams(text)) / len(text.encode()) for i, text in enumerate(judged)}
    model = quality.train(spark.createDataFrame([(text,) for text in trusted], "text string"), order)
    docs = spark.createDataFrame([(i, "en", text) for i, text in enumerate(judged)], "doc_id long, lang string, text string")
    for block_bytes in (1 << 25, 100):
        found = {row.doc_id: row.surprisal for row in quality.perplexity(docs, model, order, block_bytes).collect()}
        assert found == pytest.approx(expected)


def test_toxicity_matches_plain_ftrl(spark):
    """Follow-the-regularised-leader over named features instead of hashed ones (the marked word is made up)."""
    texts = {i: _text(i, 12) + (" größtes gruntling" if i % 3 == 0 else "") for i in range(60)} | {60: "", 61: None}
    settings = toxicity.Settings(alpha=0.5, beta=1.0, l1=0.3, l2=0.1)

    def features(text: str | None) -> set:
        words = [word.encode() for word in (text or "").split()]
        pairs = {(gap, a, b) for gap in (1, 2) for a, b in zip(words, words[gap:], strict=False)}
        return {"always"} | set(words) | pairs | {(word[:n], "...") for word in words for n in toxicity.STEMS if len(word) > n}

    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(40)], "doc_id long, toxic int")
    order = [row.doc_id for row in labels.orderBy(F.xxhash64("doc_id", F.lit("toxicity"))).collect()]
    z, n = defaultdict(float), defaultdict(float)

    def weight(name) -> float:
        if abs(z[name]) <= settings.l1:
            return 0.0
        return (math.copysign(settings.l1, z[name]) - z[name]) / ((settings.beta + math.sqrt(n[name])) / settings.alpha + settings.l2)

    def chance(text: str | None) -> float:
        return 1 / (1 + math.exp(-sum(map(weight, features(text)))))

    for _ in range(3):
        for doc in order:
            slope = chance(texts[doc]) - (doc % 3 == 0)
            for name, w in {name: weight(name) for name in features(texts[doc])}.items():
                z[name] += slope - (math.sqrt(n[name] + slope**2) - math.sqrt(n[name])) / settings.alpha * w
                n[name] += slope**2
    weights = toxicity.train(docs, labels, settings, epochs=3)
    assert len(weights) == sum(weight(name) != 0 for name in list(z))
    found = {row.doc_id: row.score for row in toxicity.score(docs, weights).collect()}
    assert found == pytest.approx({doc: chance(text) for doc, text in texts.items()})
    assert min(found[i] for i in range(42, 60, 3)) > 0.7 > max(found[i] for i in range(40, 62) if i % 3)


def test_shards_match_plain_prefix_sums(spark):
    rng = np.random.default_rng(5)
    sizes = {int(i): int(n) for i, n in zip(rng.permutation(5_000)[:700] - 2_000, rng.pareto(1, 700) * 20 + 8, strict=True)}
    total, before, slots, expected = sum(sizes.values()), 0, Counter(), {}
    for doc in sorted(sizes):
        shard = min(6, int((before + sizes[doc] / 2) * 7 // total))
        expected[doc] = (shard, slots[shard])
        slots[shard] += 1
        before += sizes[doc]
    rows = sharding.assign_shards(spark.createDataFrame(list(sizes.items()), "doc_id long, size long"), 7).collect()
    assert {row.doc_id: (row.shard, row.slot) for row in rows} == expected


def test_written_shards_replace_a_column_of_that_name(spark, scratch):
    docs = spark.createDataFrame([(i, _text(i, 5), "old", i) for i in (1, 2, 3, 3, None)], "doc_id long, text string, shard string, sharded_id long")
    sharding.write_shards(docs, 2, scratch + "/shards")
    found = spark.read.parquet(scratch + "/shards")
    assert sorted(found.columns) == sorted(docs.columns)
    assert sorted((row.sharded_id or 0, row.shard) for row in found.collect()) == [(0, 0), (1, 0), (2, 0), (3, 1), (3, 1)]
