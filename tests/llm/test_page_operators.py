"""Pages, archives, URLs, near-duplicates and vector search on small made-up rows."""

from __future__ import annotations

import gzip
import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from relaysync.llm import html_text, simhash, topk, urls, warc
from relaysync.llm.components import components


def test_main_text_of_odd_pages():
    page = (
        "<html><head><title>T</title></head><body><header>Site</header><div class='cookie-notice'>We use</div>"
        "<article><header><h2>Title &amp; co</h2></header><p>One <b>bo</b>ld<p>Two&nbsp;x<form>Sub</form></article>"
        "<section id=comments><article><p>nice</p></article></section><footer>f</footer>"
    )
    assert html_text.main_text(page) == "Title & co One bold Two x"
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<script>x") == ""
    assert html_text.main_text("<div>" * 5000 + "x") == "x"


def test_names_of_wrappers_dont_drop_the_article():
    for start in (
        "<div class='content-sidebar-wrap'>", "<article class='post no-sidebar'>", "<div data-title='The hidden cost'>",
        "<div class=widget>", "<form action='/'>", "<div title='display: none'>",
    ):
        page = f"<body>{start}<p>The whole story of the day</p><div class='site-footer'>foot</div></body>"
        assert html_text.main_text(page) == "The whole story of the day", start
    for start in ("<div hidden>", "<div aria-hidden=true>", "<div style='display: none'>", "<div id=comments>"):
        assert html_text.main_text(f"<p>Story</p>{start}Much longer than the story</div>") == "Story", start


def test_named_parts_longer_than_the_story_go():
    long = "<p>Much longer than the story of the day, and of no interest to anyone who reads it</p>"
    for part in (
        f"<div class='cookie-notice'>{long}</div>", f"<div class=sidebar>{long}</div>", f"<form action=x>{long}<input></form>",
        f"<div id=newsletter><form>{long}</form></div>", f"<div class=widget>{long}</div>",
    ):
        for page in (f"<p>Story</p>{part}", f"{part}<div><p>Story</p></div>", f"<form><h1>Story</h1>{part}</form>"):
            assert html_text.main_text(page) == "Story", page
    assert html_text.main_text("<div class='cookie-notice'>We use cookies</div>") == ""
    assert html_text.main_text(f"<a href=x>Skip</a><form><p>Story</p><div class=sidebar>{long}</div></form>") == "Skip Story"


def test_dropped_parts_go_at_any_depth():
    for depth in (10, 298, 299, 300, 20_000):
        page = "<div>" * depth + "Story<script>var secret = 1</script><nav><b>menu</b></nav> ends" + "</div>" * depth
        assert html_text.main_text(page) == "Story ends", depth


def test_site_template_goes(spark):
    rows = [(i, f"http://a.b/{i}", f"<body><div><p>Buy our shoes</p></div><div><p>Story {i} of {i * i}</p></div>") for i in range(20)]
    pages = spark.createDataFrame([*rows, (99, None, None)], "page_id long, url string, html string")
    found = html_text.extract(pages, "page_id", "url", "html", urls.host(F.col("url"))).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Story {i} of {i * i}" for i in range(20)} | {99: ""}


def test_notices_longer_than_the_articles_go(spark):
    notices = f"<div>{'All prices without warranty. ' * 9}</div><div>{'Opinions are those of the authors. ' * 8}</div>"
    rows = [(i, f"http://a.b/{i}", f"<article><p>Story {i}</p>{notices}</article>") for i in range(20)]
    # Copies of one article on a site of its own.
    rows += [(i, f"http://c.d/{i}", "<article><p>The same story</p><p>again</p></article>") for i in range(20, 40)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = html_text.extract(pages, "page_id", "url", "html", urls.host(F.col("url"))).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Story {i}" if i < 20 else "The same story again" for i in range(40)}


def test_a_notice_on_many_pages_of_a_large_site_goes(spark):
    notice = "<p>Our summer sale of garden furniture ends on Sunday</p>"
    rows = [(i, f"http://a.b/{i}", f"<article><p>Story {i}</p><p>yes</p>{notice if i % 3 else ''}</article>") for i in range(300)]
    rows = [(i, u, h if i % 2 else h.replace("<p>yes</p>", "")) for i, u, h in rows]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = html_text.extract(pages.where("page_id % 3 = 0 or page_id < 180"), "page_id", "url", "html", urls.host(F.col("url")))
    assert {r.page_id: r.text for r in found.collect()} == {
        i: f"Story {i}" + " yes" * (i % 2) for i in range(300) if i % 3 == 0 or i < 180
    }


def test_archives_give_back_what_was_written(spark, tmp_path):
    texts = {1: "é" * 40 + "WARC/1.0\r\nWARC/1.0\r\n\r\nfoo", 2: "", 3: None, None: "zz", 5: "zz"}
    pages = spark.createDataFrame([(k, "u\r\nx", t) for k, t in texts.items()], "page_id long, url string, html string")
    path = str(tmp_path / "archives")
    warc.write_archives(warc.plan_records(pages, "page_id", "url", "html"), path, chunk_bytes=7)
    found = {r.key: (r.record_type, r.payload_bytes, r.refers_to) for r in warc.read_archives(spark, path).collect()}
    assert found == {
        "1": ("response", 105, None), "2": ("revisit", 0, "3"), "3": ("response", 0, None),
        None: ("revisit", 2, "5"), "5": ("response", 2, None),
    }


def test_base32_digest(spark):
    import base64

    found = spark.range(50).select(F.col("id"), warc.base32_sha1(F.col("id").cast("string").cast("binary")).alias("d"))
    assert all(r.d == base64.b32encode(hashlib.sha1(str(r.id).encode()).digest()).decode() for r in found.collect())


def test_url_rules_and_templates(spark):
    rules = {"net/": "block", "a.net/en/": "allow", "bad.com/ads/": "block"}
    rows = [f"http://bad.com/ads/{i}" for i in range(30)] + [f"http://bad.com/news/{i}" for i in range(30)]
    rows += ["HTTP://X.A.NET/en/1?q", "http://b.net/x", "http://b.net", "http://net.com/x", "nothing", None]
    df = spark.createDataFrame(list(enumerate(rows)), "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge(df, "page_id", "url", rules).collect()}
    assert found[0] == ("bad.com", "/ads/0", "bad.com/ads/", "block")
    assert found[30] == ("bad.com", "/news/0", None, "allow")
    assert [found[i] for i in range(60, 66)] == [
        ("x.a.net", "/en/1", "a.net/en/", "allow"), ("b.net", "/x", "net/", "block"), ("b.net", "", None, "allow"),
        ("net.com", "/x", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
    ]


def test_a_template_of_bad_urls_is_rejected(spark):
    rows = [("h", "shop/*", 1)] * 20 + [("h", "shop/*", None)] * 2 + [("h", "news/*", 0)] * 20
    df = spark.createDataFrame(rows, "host string, shape string, bad int")
    assert {r["shape"]: r.rejected for r in urls.path_templates(df).collect()} == {"shop/*": True, "news/*": False}


def test_branches_are_compared_by_their_labelled_urls(spark):
    kinds = {"shop/*": (5, 5), "news/*": (0, 5)}
    rows = [("h", shape, int(i < bad) if i < known else None) for shape, (bad, known) in kinds.items() for i in range(400)]
    rows += [("h", "blog/*", None)] * 30
    found = urls.path_templates(spark.createDataFrame(rows, "host string, shape string, bad int")).collect()
    assert {r["shape"]: (r.template, r.labelled, r.bad) for r in found} == {
        "shop/*": ("/shop/*", 5, 5), "news/*": ("/news/*", 5, 0), "blog/*": ("/*/*", 0, 0),
    }


def test_sections_deep_in_a_path_have_templates_of_their_own(spark):
    shapes = {"*/*/*/casino/*": 1, "*/*/*/news/*": 0, "*/*/*/*/a/b/c/spam/x": 1, "*/*/*/*/a/b/c/ham/x": 0, "*": 0, "": 0}
    rows = [("h", shape, bad) for shape, bad in shapes.items() for _ in range(40)]
    found = urls.path_templates(spark.createDataFrame(rows, "host string, shape string, bad int")).collect()
    assert {r["shape"]: r.rejected for r in found} == {shape: bad == 1 for shape, bad in shapes.items()}
    assert spark.range(1).select(urls.shape(F.lit("/2024/05/12/casino/x"))).first()[0] == "*/*/*/casino/x"


def test_components_of_near_fingerprints(spark):
    r = random.Random(2)
    prints = [r.getrandbits(64) for _ in range(5)]
    for _ in range(150):
        prints.append(r.choice(prints) ^ sum(1 << b for b in r.sample(range(64), r.randint(1, 4))))
    values = np.unique(np.array(prints, np.uint64))
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 2
    expected = simhash._smallest(*np.nonzero(near), len(values))
    df = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    roots = {x.node: x.root for x in components(simhash.links(df)).collect()}
    found = [roots.get(int(v), int(v)) for v in values.view(np.int64)]
    assert len(set(zip(found, expected.tolist(), strict=True))) == len(set(found)) == len(set(expected.tolist()))


def test_search_equals_brute_force(spark):
    random_ = np.random.default_rng(3)
    vectors = random_.integers(-9, 9, (1500, 4))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5050, [1, None, 1, 1])]
    df = spark.createDataFrame(rows, "vec_id long, v array<long>")
    found = topk.top_k(df, "vec_id", F.col("v"), F.col("vec_id") % 50 == 0, 3).collect()
    scores = vectors[::50] @ vectors.T
    expected = set()
    for q, line in enumerate(scores):
        line[q * 50] = -(10**9)
        expected |= {(q * 50, k + 1, int(i), int(line[i])) for k, i in enumerate(np.argsort(-line, kind="stable")[:3])}
    assert {tuple(r) for r in found} == expected


def test_pipeline_keeps_one_of_each_copy(spark):
    text = " ".join(f"word{i}" for i in range(80))
    rows = [(1, text), (1, text), (2, text), (3, text[::-1]), (None, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert kept.count() == 3


def test_a_repeated_query_asks_once(spark):
    rows = [(1, [9, 0]), (2, [5, 5]), (3, [1, 1]), (7, [0, 1]), (7, [1, 0])]
    vectors = spark.createDataFrame(rows, "id long, v array<long>")
    found = topk.top_k(vectors, "id", F.col("v"), F.col("id") == 7, 2).collect()
    assert [(r["rank"], r["id"], r["score"]) for r in sorted(found, key=lambda r: r["rank"])] == [(1, 1, 9), (2, 2, 5)]


def test_records_carry_the_headers_other_readers_need(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a/", "x" * 100), (2, "http://a/", "y")], "id long, url string, html string")
    path = str(tmp_path / "archives")
    warc.write_archives(warc.plan_records(pages, "id", "url", "html"), path, chunk_bytes=40)
    text = "".join(gzip.decompress(f.read_bytes()).decode() for f in (tmp_path / "archives").glob("*.gz"))
    records = [r.partition("\r\n\r\n") for r in text.split("WARC/1.0\r\n")[1:]]
    assert len(records) == 4
    for head, _, block in records:
        headers = dict(line.split(": ", 1) for line in head.split("\r\n"))
        assert {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"} <= set(headers)
        assert block.removesuffix("\r\n\r\n") == block[: int(headers["Content-Length"])]
        assert ("Content-Type" in headers) == (headers["WARC-Segment-Number"] == "1")
    last = [head for head, _, _ in records if "WARC-Segment-Number: 3" in head]
    total = sum(len(b.removesuffix("\r\n\r\n")) for h, _, b in records if "record:1:" in h)
    assert len(last) == 1 and f"WARC-Segment-Total-Length: {total}" in last[0]
