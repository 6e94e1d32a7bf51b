"""Operators on documents against plain Python, over made-up texts with odd rows."""

from __future__ import annotations

import collections
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopstream.llm import lines, mixing, personal, quality, repeats, similar, tokens
from shopstream.llm.storage import with_ids_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string"


def made_up_texts() -> list[str | None]:
    """Random words, with copies, near copies, shared passages, and odd texts."""
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(3000)]

    def text(n):
        return "\n".join(" ".join(rng.choices(words, k=12)) for _ in range(n))

    passage, long = text(7), text(60)
    near = long.split(" ")
    near[100] = "changed"
    texts = [text(rng.randint(1, 30)) for _ in range(25)]
    texts += [f"{text(5)}\n{passage}\n{text(4)}" for _ in range(6)]
    texts += [long, long, " ".join(near), " ".join(near[:-3]), text(3) + passage[40:]]
    return [*texts, None, "", " \t\n", "one", "one", "One two", "one two", "ha " * 400, "ha " * 400, "\n\n\n"]


@pytest.fixture(scope="module")
def docs(spark):
    # "size" clashes with names that the operators use themselves
    rows = [(i, t, "en", f"s{i % 4}" if i % 9 else None, 0, "x") for i, t in enumerate(made_up_texts())]
    rows += [rows[3], (None, rows[4][1], None, None, None, None), (None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def by_id(frame) -> dict:
    return {r.doc_id: r for r in frame.collect() if r.doc_id is not None}


def texts_by_id(docs) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in docs.collect() if r.doc_id is not None}


def test_quality_measurements(docs):
    got = by_id(quality.apply_policy(quality.measure(docs)))
    for doc_id, text in texts_by_id(docs).items():
        words, row = WORD.findall(text), got[doc_id]
        seen = collections.Counter(zip(words, words[1:], words[2:], strict=False))
        again = {i + k for i in range(len(words) - 2) if seen[tuple(words[i : i + 3])] > 1 for k in range(3)}
        full = [x for x in text.split("\n") if WORD.search(x)]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert (row.n_repeat_words, row.n_dup_lines) == (len(again), len(full) - len(set(full)))
        assert row.size == "x"
        if len(words) < 50 or 2 * len(again) > len(words):
            assert not row.kept


def test_quality_ablation(docs):
    ledger = quality.measure(docs)
    rows = {r.rule: r for r in quality.ablate(ledger, "base").collect()}
    few = ledger.where("n_words < 50").count()
    both = ledger.where("n_words < 50 and 2 * n_repeat_words > n_words").count()
    assert (rows["few_words"].rejected, rows["few_words"].rejected_alone) == (few, few - both)


def test_repeated_word_sequences(docs):
    texts = {i: WORD.findall(t) for i, t in texts_by_id(docs).items()}
    first: dict[tuple, int] = {}
    for doc_id in sorted(texts):
        for k in range(len(texts[doc_id]) - 49):
            first.setdefault(tuple(texts[doc_id][k : k + 50]), doc_id)
    got = by_id(repeats.drop_repeated_words(docs))
    for doc_id, words in texts.items():
        gone = set()
        for k in range(len(words) - 49):
            if first[tuple(words[k : k + 50])] < doc_id:
                gone.update(range(k, k + 50))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (got[doc_id].n_removed, got[doc_id].kept) == (len(gone), kept)


def shingles(text: str, size: int) -> set:
    words = WORD.findall(text.lower())
    return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize(("size", "share"), [(4, 85), (5, 80)])
def test_near_duplicate_groups(docs, size, share):
    sets = {i: shingles(t, size) for i, t in texts_by_id(docs).items()}
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= share * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    got = by_id(similar.duplicate_groups(docs, size=size, share=share))
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(sets[i]), root[i]) for i in sets}


def test_large_groups_are_joined_in_blocks(docs, monkeypatch):
    expected = by_id(similar.duplicate_groups(docs, size=4, share=60))
    monkeypatch.setattr(similar, "BLOCK_SHINGLES", 300)
    assert by_id(similar.duplicate_groups(docs, size=4, share=60)) == expected


def test_large_group_of_near_copies(spark, monkeypatch):
    """Copies of one text with more and more other words: clusters, and texts that only link to some copies."""
    rng = np.random.RandomState(2)
    rows = []
    for k in range(240):
        words = [f"w{x}" for x in range(150)]
        for place in rng.choice(150, k % 12, replace=False):
            words[place] = f"other{rng.randint(0, 10**9)}"
        rows.append((k, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sets = {k: shingles(t, 5) for k, t in rows}
    root = dict.fromkeys(sets)
    for start in sets:
        todo = [start] if root[start] is None else []
        while todo:
            a = todo.pop()
            root[a] = start
            todo += [b for b in sets if root[b] is None and b not in todo
                     and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    assert len(set(root.values())) > 3
    monkeypatch.setattr(similar, "BLOCK_SHINGLES", 5000)
    got = by_id(similar.duplicate_groups(docs))
    assert {i: r.component_id for i, r in got.items()} == root


def test_one_of_each_group_stays(docs):
    kept = similar.drop_near_duplicates(docs)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns
    assert ids.count(None) == 2 and ids.count(3) == 1 and 31 in ids and 32 not in ids


def test_chunks_of_lines_join_to_the_text(docs):
    chunks = lines.chunks_of(F.col("text"))
    for row in docs.select("text", chunks.alias("chunks")).where("text is not null").collect():
        assert "\n".join(row.chunks) == row.text
        assert all(WORD.search(c.split("\n")[0]) for c in row.chunks[1:])


def without_repeated_blocks(texts: dict[int, str]) -> dict[int, str]:
    """The texts without each two lines in a row that occur before; blank lines go with the line before."""
    seen, left = set(), {}
    for doc_id in sorted(texts):
        rows = texts[doc_id].split("\n")
        full = [k for k, row in enumerate(rows) if WORD.search(row)]
        gone = set()
        for a, b in zip(full, full[1:], strict=False):
            if (rows[a], rows[b]) in seen:
                end = next((k for k in full if k > b), len(rows))
                gone.update(range(a, end))
            seen.add((rows[a], rows[b]))
        left[doc_id] = "\n".join(row for k, row in enumerate(rows) if k not in gone)
    return left


def test_repeated_blocks_go_and_the_first_stay(docs):
    expected = without_repeated_blocks(texts_by_id(docs))
    got = by_id(lines.drop_repeated_chunks(docs))
    assert {i: got[i].text or "" for i in expected} == expected
    assert got[32].text == "" and got[31].text


def test_shared_passages_go_from_their_first_line_to_their_last(spark):
    passage = [f"shared line {k}" for k in range(7)]
    rows = [(i, "\n".join([f"own {i}", "", *passage, "", f"last {i}", "single", f"end {i}"])) for i in range(20)]
    got = by_id(lines.drop_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")))
    assert got[0].text == rows[0][1]
    assert all(got[i].text == f"own {i}\n\nlast {i}\nsingle\nend {i}" for i in range(1, 20))


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(1, 60), None, rng.choice(["a", "b", "c", None]), None, None) for i in range(800)]
    docs = spark.createDataFrame([*rows, (801, None, None, "a", None, None)], SCHEMA)
    plan = mixing.plan_mix(docs).collect()
    total = collections.Counter()
    for row in plan:
        total[row.source] += row["size"]
    share = {"a": 5, "b": 2, "c": 1, None: 5}
    taken = collections.Counter()
    for row in plan:
        taken[row.source] += row["size"] * row.copies
        assert 0 <= row.copies <= 3
        assert row.target == pytest.approx(sum(total.values()) * share[row.source] / 13)
    assert all(abs(taken[s] - sum(total.values()) * share[s] / 13) < 60 for s in share)
    again = {(r.doc_id, r.copies) for r in mixing.plan_mix(docs.repartition(7)).collect()}
    assert again == {(r.doc_id, r.copies) for r in plan}
    assert mixing.mix(docs).count() == sum(r.copies for r in plan)


def test_longer_documents_have_better_odds(spark):
    rng = random.Random(11)  # made-up texts of 1 to 400 words, a third of them in one source
    sizes = [rng.choice((1, 3, 20, 90, 400)) for _ in range(6000)]
    rows = [(k, "ab"[k % 3 == 0], " ".join(["w"] * n)) for k, n in enumerate(sizes)]
    plan = mixing.plan_mix(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    for source in "ab":
        own = [r for r in plan if r.source == source]
        whole = int(own[0].target // own[0].source_size)
        rest = own[0].target - whole * own[0].source_size
        assert {r.copies for r in own} <= {whole, whole + 1}
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= own[0].target / 1000
        low, high = 0.0, 1.0  # the level at which the expected words are the rest of the target
        for _ in range(60):
            level = (low + high) / 2
            odds = {n: min(1.0, level * 2 ** ((n.bit_length() - 1) / 2)) for n in set(sizes)}
            low, high = (level, high) if sum(odds[r.size] * r.size for r in own) < rest else (low, level)
        for n, chance in odds.items():
            drawn = [r.copies - whole for r in own if r.size == n]
            assert abs(sum(drawn) / len(drawn) - chance) < 0.1
        assert odds[1] < odds[90]


def test_targets_stop_at_the_copies_allowed(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert got == {"a": 30.0, "b": pytest.approx(1980 * 2 / 3), "c": pytest.approx(1980 / 3)}


def test_tokens_round_trip(spark, docs):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = docs.select("text", tokens.token_ids(spark, F.col("text"), ranks).alias("ids"))
    back = encoded.withColumn("back", tokens.token_bytes(spark, F.col("ids"), ranks)).collect()
    by = tokens.encoding(open(ranks, "rb").read())
    for row in back:
        assert bytes(row.back) == (row.text or "").encode()
        assert row.ids == by.encode_ordinary(row.text or "")


def test_long_texts_encode_in_parts_as_they_do_whole():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        by = tokens.encoding(file.read())
    rng = random.Random(4)
    pieces = ["a", "word", " ", "  ", "\n", "'s", "'", "12", "é", "　", "\xa0", "!", "\t", "\x1c"]
    for _ in range(300):
        text = "".join(rng.choices(pieces, k=200))
        assert [i for p in tokens.parts(text, 20) for i in by.encode_ordinary(p)] == by.encode_ordinary(text)
    for text in (" " * 6000 + "x", "x" + "\n " * 5000 + " y" + "\t" * 7000, "ab " * 60_000):
        assert tokens.encode(text, by) == by.encode_ordinary(text)


EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def test_strict_finds_equal_the_plain_patterns():
    rng = random.Random(9)
    for _ in range(5000):
        text = "".join(rng.choices("0123456789.+-() a@b.%", k=40))
        got = personal.strict_spans(text)
        assert got["email"] == [m.span() for m in EMAIL.finditer(text)]
        phones = [m for m in PHONE.finditer(text) if 9 <= len(re.sub(r"\D", "", m[0])) <= 15]
        assert got["phone"] == [m.span() for m in phones]


def test_trees_find_loose_forms_and_leave_other_numbers(spark):
    # people, addresses and numbers here are made up
    rng = random.Random(5)
    rows = []
    for i in range(400):
        number = f"{rng.randint(200, 999)}) {rng.randint(100, 999)}-{rng.randint(1000, 9999)}"
        rows += [(f"call +1 ({number} or mail p{i}@mail{i % 7}.example.com now",), (f"order {rng.randint(10**7, 10**9)} came",)]
    model = personal.train(spark.createDataFrame(rows, "text string"))
    held_out = {
        "ring (476) 555-6291 today": "phone",
        "mail bo.x [at] mail [dot] example [dot] com": "email",
        "version 1.2.3.4567 is out": None,
        "order 4111 1111 1111 1112": None,
    }
    for text, kind in held_out.items():
        found = model.more_spans(text, personal.strict_spans(text))
        assert [x[0] for x in found] == ([kind] if kind else []), text


def test_national_numbers_and_written_out_addresses_are_proposed():
    # numbers and addresses are made up
    numbers = ["020 7946 0958", "01 23 45 67 89", "612 345 678", "030 1234567", "5551234567", "(476) 555-6291"]
    for kind, span in [*(("phone", x) for x in numbers), ("email", "jo at ex dot org"), ("email", "jo at ex.org")]:
        text = f"so {span}, they said"
        assert (kind, 3, 3 + len(span)) in list(personal.proposals(text)), span
    two = "020 7946 0958 020 7946 0959"
    assert {two[a:b] for _, a, b in personal.proposals(two)} >= {two[:13], two[14:]}


def test_trees_find_numbers_in_other_groupings(spark):
    # people, addresses and numbers here are made up
    rng = random.Random(6)
    rows = []
    for i in range(400):
        number = f"{rng.randint(200, 999)} {rng.randint(100, 999)} {rng.randint(100, 999)}"
        rows += [(f"call +44 {number} or mail p{i}@mail{i % 7}.example.com now",)]
        rows += [(f"order {rng.randint(10**7, 10**9)} of {rng.randint(10, 28)}.{rng.randint(10, 12)}.2024 came",)]
    model = personal.train(spark.createDataFrame(rows, "text string"))
    held_out = {"call 020 7946 0958 today": "phone", "call 01 23 45 67 89 today": "phone", "call 612 345 678 today": "phone",
                "call 030 1234567 today": "phone", "call 5551234567 today": "phone", "or mail jo at ex dot org now": "email",
                "please look at example.com now": None, "order 20794609 came": None, "it was 12.11.2024 then": None}
    found = {text: [x[0] for x in model.more_spans(text, personal.strict_spans(text))] for text in held_out}
    assert found == {text: [kind] if kind else [] for text, kind in held_out.items()}


def test_redaction_keeps_the_rest(spark):
    model = personal.Model([], dict.fromkeys(personal.KINDS, float("inf")))
    frame = spark.createDataFrame([("é to a.b@c.example, +1 (476) 555-6291.",), ("",), (None,)], "text string")
    got = frame.select(personal.redact(F.col("text"), personal.spans(F.col("text"), model)).alias("r")).collect()
    assert [r.r for r in got] == ["é to <email>, <phone>.", "", None]


def test_overlapping_finds_are_redacted_whole(spark):
    spans = "array(named_struct('kind', 'card', 'start', 2, 'end', 8), named_struct('kind', 'phone', 'start', 5, 'end', 12))"
    frame = spark.sql(f"select 'a 1234567890 b' as text, {spans} as found")
    assert frame.select(personal.redact(F.col("text"), F.col("found"))).first()[0] == "a <card> b"


def test_long_texts_full_of_finds_are_judged_in_time():
    # 40,000 made-up addresses in one text, each proposed again by the loose forms
    text = " ".join(f"10.{i % 200}.{i % 7}.{i % 251} ." for i in range(40_000))
    strict = personal.strict_spans(text)
    model = personal.Model([], dict.fromkeys(personal.KINDS, float("inf")))
    started = time.monotonic()
    assert len(strict["ip"]) == 40_000 and model.more_spans(text, strict) == []
    assert time.monotonic() - started < 20


def test_less_similar_sets_get_shorter_bands():
    assert similar.band_rows(85) == similar.band_rows(80) == similar.BAND_ROWS > similar.band_rows(60)
    with pytest.raises(ValueError, match="too different"):
        similar.band_rows(5)


def test_empty_tables(docs):
    none = docs.limit(0)
    for frame in (
        quality.measure(none), repeats.drop_repeated_words(none), similar.drop_near_duplicates(none),
        lines.drop_repeated_chunks(none), mixing.mix(none),
        none.select(personal.spans(F.col("text"), personal.train(none))),
    ):
        assert frame.count() == 0


def test_rows_without_a_partner_are_left_out_before_a_join(spark):
    rows = spark.range(-5000, 5000).selectExpr("if(id = 17, null, id) as _id", "'x' as text")
    wanted = spark.range(-5000, 5000, 100).withColumnRenamed("id", "node")
    found = {r._id for r in with_ids_of(rows, "_id", wanted, "node").collect()}
    assert set(range(-5000, 5000, 100)) <= found and len(found) < 110
