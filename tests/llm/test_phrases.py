"""Collocations against plain Python, over made-up texts with odd rows."""

from __future__ import annotations

import collections
import random
import re

import pytest

from shopstream.llm import collocations


def brute_force(rows, longest: int, least: int, subsumed: int, top: int) -> list[tuple]:
    counts, words = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(found[k : k + size]) for k in range(len(found) - size + 1))
    result = []
    for lang, own in counts.items():
        phrases, ranked = {p: a for p, a in own.items() if len(p) > 1 and a >= least}, []
        most = collections.Counter()
        for p, a in phrases.items():
            for inner in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}:
                most[inner] = max(most[inner], a)
        for p, a in phrases.items():
            if not most[p] or 100 * most[p] < subsumed * a:
                cuts = [(own[p[:k]], own[p[k:]]) for k in range(1, len(p))]
                score, _, (l, r) = min((10**6 * a * a // (l * r), k, (l, r)) for k, (l, r) in enumerate(cuts))
                ranked.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(ranked)[:top], 1):
            result.append((lang, rank, p.decode(), -a, l, r, words[lang], -score))
    return sorted(result)


def made_up() -> list[tuple[str | None, str | None]]:
    rng = random.Random(3)
    words = ["".join(rng.choices("abcé\x00 ", k=rng.randint(1, 2))) for _ in range(25)]
    marks = [" "] * 12 + ["  ", "\t", ".", ", ", "\n", "\r\n", "!?", " - ", "\x0b"]

    def text(n):
        return "".join(rng.choice(words) + rng.choice(marks) for _ in range(n))

    rows = [(rng.choice(["en", "en", "fr", None, "und"]), text(rng.randint(0, 80))) for _ in range(200)]
    rows += [("en", "New York City is New York City"), ("en", "new york CITY was")] * 8
    return [*rows, rows[0], ("en", None), (None, ""), ("fr", "..."), ("de", text(20_000))]


@pytest.mark.parametrize(("longest", "least", "top"), [(3, 10, 2000), (4, 3, 40), (2, 5, 7)])
def test_collocations(spark, monkeypatch, longest, least, top):
    monkeypatch.setattr(collocations, "STEP_BYTES", 3000)
    monkeypatch.setattr(collocations, "MERGE_WORDS", 5000)
    rows = made_up()
    docs = spark.createDataFrame([(*x, 1, "x", 0) for x in rows], "lang string, text string, n int, phrase string, a int")
    got = collocations.collocations(docs.repartition(4), longest=longest, least=least, top=top)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, longest, least, 50, top)


def test_no_phrases(spark):
    docs = spark.createDataFrame([("en", None), (None, "one two")], "lang string, text string")
    assert collocations.collocations(docs).count() == 0
    assert collocations.collocations(docs.limit(0)).count() == 0
