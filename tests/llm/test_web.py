"""Url filters, nearest vectors and archive records on small made-up rows."""

from __future__ import annotations

import gzip
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shopstream.llm import neighbours, urls, web_archive


def test_longest_rule_wins(spark):
    expected = {
        "http://Blog.Example.com/en/7?x": ("blog.example.com", "/en/7", "example.com/en/", "block"),
        "https://www.example.com/en/7": ("www.example.com", "/en/7", "www.example.com/en/", "allow"),
        "https://a.b.net/es/": ("a.b.net", "/es/", "net/es/", "block"),
        "https://xnet/es/": ("xnet", "/es/", None, "allow"),
        "http://example.com#en/": ("example.com", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(expected)], "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge(pages).collect()}
    assert [got[i] for i in range(len(expected))] == list(expected.values())


def test_pure_templates_are_blocked(spark):
    rows = [(i, f"http://a.org/ads/{i}", "block" if i < 150 else None) for i in range(160)]
    rows += [(i, f"http://a.org/news/{i}", "allow" if i < 350 else None) for i in range(200, 360)]
    pages = spark.createDataFrame(rows, "page_id long, url string, label string")
    got = {r.page_id: r.verdict for r in urls.judge(pages, label="label").collect()}
    assert got[155] == "block" and got[355] == "allow"


def test_hosts_without_labels_share_those_of_similar_branches(spark):
    rows = [(f"http://h{h}.org/{kind}/{i}", label) for h in range(12) for i in range(30)
            for kind, label in (("ads", "block"), ("news", "allow"), ("mixed", "block" if h % 2 else "allow"))]
    rows += [(f"http://one.org/rare/{i}", "block") for i in range(100)]
    rows += [(f"http://fair.org/ads/{i}", "allow") for i in range(30)]
    new = [f"http://new.org/{kind}/7" for kind in ("ads", "news", "mixed", "rare")]
    pages = [(i, *row) for i, row in enumerate([*rows, *((url, None) for url in [*new, "http://fair.org/ads/99"])])]
    frame = spark.createDataFrame(pages, "page_id long, url string, label string")
    got = {r.page_id - len(rows): r.verdict for r in urls.judge(frame, label="label").collect()}
    assert [got[i] for i in range(5)] == ["block", "allow", "allow", "allow", "allow"]


def test_one_site_does_not_judge_others(spark):
    """A rule for one domain labels many of its hosts, but says nothing about other domains."""
    rows = [(k, f"http://h{k % 9}.example.com/en/{k}") for k in range(200)] + [(999, "http://a.org/en/5")]
    got = {r.page_id: r.verdict for r in urls.judge(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert got[5] == "block" and got[999] == "allow"


def test_deep_segments_are_told_apart(spark):
    rows = [(k, f"http://a.org/x/y/z/w/{'ads' if k % 2 else 'news'}/{k}", "block" if k % 2 else "allow") for k in range(400)]
    rows += [(500, "http://a.org/x/y/z/w/ads/7", None), (501, "http://a.org/x/y/z/w/news/7", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, label string")
    got = {r.page_id: r.verdict for r in urls.judge(pages, label="label").collect()}
    assert (got[500], got[501]) == ("block", "allow")


def test_no_pages(spark):
    assert urls.judge(spark.createDataFrame([], "page_id long, url string")).count() == 0


@pytest.mark.parametrize(("cell", "halvings", "sample", "several"), [(200, 10, 20_000, False), (50, 2, 300, True)])
def test_nearest_vectors(spark, monkeypatch, cell, halvings, sample, several):
    for name, value in (("CELL_ROWS", cell), ("HALVINGS", halvings), ("SAMPLE_ROWS", sample)):
        monkeypatch.setattr(neighbours, name, value)
    trees, branches = [], neighbours._branches
    monkeypatch.setattr(neighbours, "_branches", lambda *tree: trees.append(tree) or branches(*tree))
    rng = np.random.RandomState(3)
    centres = rng.standard_normal((30, 16))
    vectors = centres[rng.randint(0, 30, 1500)] + 0.3 * rng.standard_normal((1500, 16))
    vectors[100:140] = vectors[100]  # ties
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(None, rows[0][1], "x"), (2000, None, "x"), (2020, [0.0] * 16, "x"), (2040, [float("nan")] * 16, "x"),
           (2060, [1.0], "x"), (2080, [None, *rows[0][1][1:]], "x"), rows[20]]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score string")
    got: dict[int, list] = {}
    for r in neighbours.nearest(frame, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(got) == set(range(0, 1500, 20))
    hits = 0
    for query, found in got.items():
        scores = np.cumsum(vectors * vectors[query], axis=1)[:, -1]
        order = [i for i in np.lexsort((np.arange(1500), -scores)) if i != query][:20]
        assert found == sorted(found, key=lambda x: (-x[1], x[0])) and len(found) == 20
        assert all(score == scores[i] for i, score in found)
        hits += len({i for i, _ in found} & set(order))
    assert hits >= 0.9 * 20 * len(got)
    (index, steps), = trees
    assert (steps > 2) == several
    assert index.groupBy("cell").count().agg(F.max("count")).first()[0] <= 2 * cell


def test_cells_split_ties():
    points = np.array([[0.0, 1.0]] + [[2.0, 1.0]] * 5)
    assert len(set(neighbours.Cells.fit(points, 1)(points))) == 2


def test_nearest_vectors_of_no_rows(spark):
    frame = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert neighbours.nearest(frame.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_a_page_without_closing_tags_keeps_its_text():
    assert web_archive.visible_text("<head><title>A</title><meta x><body>One<p>two<script>x") == "One\ntwo"


def test_derived_records_refer_to_their_response(spark):
    page = "<html><head><title>A &amp; B</title></head><body><script>x='</p>'</script><p>One <b>two</b></p><a href='/z'>Three</a>"
    message = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\n\r\n{page}é".encode("latin-1")
    source = {"WARC-Type": "response", "WARC-Record-ID": "<urn:x:1>", "WARC-Target-URI": "http://a.example/"}
    rows = [(source, message), ({**source, "WARC-Type": "request"}, b""), (None, None), ({**source, "WARC-Record-ID": "<urn:x:2>"}, None)]
    frame = spark.createDataFrame(rows, "headers map<string,string>, block binary")
    found = web_archive.derived_records(frame)
    got = {(r.refers_to, r.warc_type): r for r in found.collect()}
    assert len(got) == 4
    text, about = got["<urn:x:1>", "conversion"], got["<urn:x:1>", "metadata"]
    assert bytes(text.block).decode() == "One two\nThreeé"
    assert text.headers["WARC-Block-Digest"] == web_archive.digest(bytes(text.block))
    assert b"http-content-type: text/html; charset=latin-1\r\n" in bytes(about.block)
    assert f"source-block-digest: {web_archive.digest(message)}\r\n".encode() in bytes(about.block)
    assert b"title: A & B\r\n" in bytes(about.block) and b"outlink: /z\r\n" in bytes(about.block)
    assert bytes(got["<urn:x:2>", "conversion"].block) == b""
    whole = found.select(web_archive.record_bytes(F.col("headers"), F.col("block")).alias("r")).first().r
    assert bytes(whole).startswith(b"WARC/1.1\r\n") and bytes(whole).endswith(b"\r\n\r\n")
    with pytest.raises(Exception, match="headers"):
        web_archive.derived_records(spark.range(1))


def test_chunked_and_compressed_responses_are_decoded(spark):
    page = ("<title>A</title><p>One é</p><a href='/z'>Two</a>" + "<p>more</p>" * 2000).encode()
    raw = zlib.compressobj(wbits=-15)
    packed = gzip.compress(page[:60]) + gzip.compress(page[60:])
    chunked = b"".join(b"%x;a=b\r\n%s\r\n" % (len(packed[k : k + 50]), packed[k : k + 50]) for k in range(0, len(packed), 50))
    bodies = {
        "Content-Encoding: gzip": packed,
        "Content-Encoding: deflate": zlib.compress(page),
        "Content-Encoding: Deflate": raw.compress(page) + raw.flush(),
        "Content-Encoding: br": pa.compress(page, "brotli", asbytes=True),
        "Transfer-Encoding: chunked\r\nContent-Encoding: x-gzip": chunked + b"0\r\n\r\n",
        "Transfer-Encoding: chunked\r\nContent-Encoding:  gzip": page,  # decoded before it was archived
    }
    head = "HTTP/1.1 200 OK\r\nSet-Cookie: a=1\r\nSet-Cookie: b=2\r\n"
    rows = [({"WARC-Type": "response", "WARC-Record-ID": name}, f"{head}{name}\r\n\r\n".encode() + body) for name, body in bodies.items()]
    found = web_archive.derived_records(spark.createDataFrame(rows, "headers map<string,string>, block binary"))
    got = {(r.refers_to, r.warc_type): bytes(r.block) for r in found.collect()}
    for name in bodies:
        assert got[name, "conversion"].decode() == "One é\nTwo" + "\nmore" * 2000, name
        about = got[name, "metadata"]
        assert b"title: A\r\n" in about and b"outlink: /z\r\n" in about
        assert b"http-set-cookie: a=1\r\nhttp-set-cookie: b=2\r\n" in about
