"""Importance resampling against plain Python, over made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import pytest

from shopstream.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, weight string, slice int, n double"


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def made_up(seed: int, n: int) -> list[str | None]:
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeÉé0", k=rng.randint(1, 4))) for _ in range(400)]
    texts = [rng.choice(" .-").join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(n)]
    return [*texts, texts[0], texts[0], None, "", " ", "--", "One TWO ÉTÉ", " ".join(rng.choices(words, k=9000))]


def features_of(text: str | None, longest: int) -> list[bytes]:
    words = WORD.findall(lowered(text))
    return [" ".join(words[k : k + n]).encode() for n in range(1, longest + 1) for k in range(len(words) - n + 1)]


@pytest.mark.parametrize(("longest", "share", "step"), [(1, 10, 200_000), (3, 45, 7)])
def test_resampling(spark, monkeypatch, longest, share, step):
    monkeypatch.setattr(resampling, "STEP_WORDS", step)
    monkeypatch.setattr(resampling, "STEP_BYTES", 1000)
    texts, aims, buckets = made_up(1, 300), made_up(2, 20), 50
    counts = []
    for side in (texts, aims):
        hashed = [zlib.crc32(f) % buckets for t in side for f in features_of(t, longest)]
        counts.append([hashed.count(b) for b in range(buckets)])
    sums = [sum(x) + buckets for x in counts]
    gain = [math.floor(1000 * math.log((t + 1) * sums[0] / ((s + 1) * sums[1]))) for s, t in zip(*counts, strict=True)]
    expected, able = {}, []
    for k, text in enumerate(texts):
        found = features_of(text, longest)
        weight = sum(gain[zlib.crc32(f) % buckets] for f in found)
        h = int(hashlib.sha256(f"2024:{k}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected[k] = [len(found), weight, score, None]
        if len(features_of(text, 1)) >= 20:
            able.append((-score, k))
    for rank, (_, k) in enumerate(sorted(able)[: share * len(able) // 100], 1):
        expected[k][3] = rank
    docs = spark.createDataFrame([(k, t, "x", 1, 0.5) for k, t in enumerate(texts)], SCHEMA).repartition(5)
    target = spark.createDataFrame([(t,) for t in aims], "text string")
    got = resampling.resample(docs, target, buckets=buckets, longest=longest, share=share)
    assert {r.doc_id: list(r[1:]) for r in got.collect()} == expected


def test_rows_without_id_and_repeated_rows(spark):
    long = "word " * 30
    docs = spark.createDataFrame([(None, long), (7, long), (7, long), (8, None)], "doc_id long, text string")
    got = resampling.resample(docs, docs.limit(0), share=100).collect()
    ranks = {(r.doc_id, r.rank, r.score is None) for r in got}
    assert len(got) == 4 and ranks == {(None, None, True), (7, 1, False), (7, 2, False), (8, None, False)}


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(none, none).count() == 0
