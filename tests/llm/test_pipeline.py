"""The stages of the corpus pipeline and the registered jobs, on made-up tables with odd rows."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re

import pytest

import corpus_pipeline
from shopstream.llm import personal, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Columns with names that the operators might use themselves.
EXTRA = ["_found", "_id", "_text", "_gone", "_first", "_draw", "_copies", "_copy", "found", "size", "root"]


def prose(rng: random.Random, n: int) -> str:
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n)]
    return "\n".join(" ".join(words[k : k + 12]) + "." for k in range(0, n, 12))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(4)
    found = [prose(rng, rng.randint(80, 300)) for _ in range(40)]
    return [*found, found[0], found[1] + " more", prose(rng, 30_000), "few words", "", None, "ha " * 300]


@pytest.fixture(scope="module")
def docs(spark, texts):
    fields = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(k, t, "en", f"s{k % 3}", len(t or ""), *["x"] * len(EXTRA)) for k, t in enumerate(texts)]
    rows.append((None, texts[3], None, None, None, *[None] * len(EXTRA)))
    return spark.createDataFrame(rows, ", ".join([fields, *(f"{x} string" for x in EXTRA)])).repartition(3)


def by_id(frame) -> dict:
    return {r.doc_id: r for r in frame.collect()}


def test_quality_stage_keeps_rows_as_they_are(spark, docs, texts):
    kept = corpus_pipeline.keep_good_documents(spark, docs, "")
    got = by_id(kept)
    assert kept.columns == docs.columns
    assert set(range(43)) <= set(got) and not set(got) & {43, 44, 45, 46}
    assert all(got[k].text == texts[k] and got[k].found == "x" for k in range(43))


def test_line_stage_cuts_copies_only(spark, docs, texts):
    got = by_id(corpus_pipeline.cut_repeated_lines(spark, docs, ""))
    assert all(got[k].text == texts[k] and got[k].n_chars == len(texts[k]) for k in [*range(40), 42])
    assert 40 not in got and len(got[41].text) < 200 and got[41]._gone == "x"
    assert got[45].text is None and got[43].text == "few words"


def test_near_duplicate_stage_keeps_the_first(spark, docs):
    got = [r.doc_id for r in corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()]
    assert sorted(got, key=str) == sorted([k for k in range(47) if k not in (40, 41)] + [None], key=str)


def test_mix_stage_repeats_whole_documents(spark, docs, texts):
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    rows = mixed.collect()
    taken = collections.Counter(r.doc_id for r in rows)
    assert mixed.columns == docs.columns and max(taken.values()) <= 3
    assert all(r.text == texts[r.doc_id] for r in rows if r.doc_id is not None)


def test_token_stage_encodes_every_text(spark, docs, texts):
    import tiktoken
    from tiktoken.load import load_tiktoken_bpe

    ranks = load_tiktoken_bpe(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    decoder = tiktoken.Encoding("test", pat_str=r".", mergeable_ranks=ranks, special_tokens={})
    for doc_id, row in by_id(corpus_pipeline.encode_texts(spark, docs, "")).items():
        if doc_id is not None:
            assert row.n_tokens == len(row.token_ids)
            assert decoder.decode_bytes(row.token_ids) == (texts[doc_id] or "").encode()


def test_stages_take_an_empty_table(spark, docs):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0


@pytest.fixture(scope="module")
def folder(spark, docs, texts, tmp_path_factory) -> str:
    """The tables that the jobs read."""
    path = str(tmp_path_factory.mktemp("tables"))
    docs.where("doc_id is not null").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(0, texts[5][:300])], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_pipeline(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert rows and {r.doc_id for r in rows} <= set(range(43)) - {40}


def test_word_job_digests(spark, folder, texts):
    got = by_id(queries.words_without_repeats(spark, folder))
    for doc_id in (3, 44, 45):
        kept = " ".join(WORD.findall(texts[doc_id] or ""))
        assert got[doc_id].kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()
    assert got[40].n_removed == got[40].n_words > 0 == got[3].n_removed


def test_mix_job_meets_its_targets(spark, folder, texts):
    rows = queries.source_mix(spark, folder).collect()
    assert {r.doc_id: r.size for r in rows} == {k: len(WORD.findall(t or "")) for k, t in enumerate(texts)}
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        # documents are taken whole, so the largest one says how near the mix can come
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own) / 2
        assert all(r.taken in {0, r.size, 2 * r.size, 3 * r.size} for r in own)


def test_quality_job(spark, folder, texts):
    got = by_id(queries.quality_verdicts(spark, folder))
    for doc_id, text in enumerate(texts):
        row, few = got[doc_id], len(WORD.findall(text or "")) < 50
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert row.base_failed == (few or 2 * row.n_repeat_words > row.n_words)


def test_resampling_job(spark, folder, texts):
    rows = queries.resampled_documents(spark, folder).collect()
    able = sum(len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t or "")) >= 20 for t in texts)
    assert len(rows) == len(texts) and sorted(r.rank for r in rows if r.rank) == list(range(1, able // 10 + 1))


def test_small_shares_still_draw_texts(spark):
    """A share far below one millionth, as very large tables need."""
    ids = spark.range(20_000_000).selectExpr("cast(id as string) as text")
    assert 1 <= ids.where(personal.drawn(ids.text, 5e-7)).count() <= 30
    assert ids.where(personal.drawn(ids.text, 1.0)).limit(10).count() == 10
