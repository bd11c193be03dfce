"""Web archives, page texts and vector links over small made-up rows, odd ones included."""

import gzip
import hashlib
import io
import tracemalloc

import numpy as np
import pytest

from logtide.llm import vectors
from logtide.llm.html_text import extract_main_text, main_text
from logtide.llm.warc import archive_pages, archived_pages, read_records
from logtide.session import new_work_dir

PAGES = [
    (1, "http://a.example/1", "x" * 1200),
    (2, "http://a.example/2", "x" * 1200),
    (3, None, "short"),
    (4, "http://a.example/\nodd", "short"),
    (5, "no url", None),
    (6, "http://b.example/", "é" * 700),
    (7, "http://b.example/", "é" * 700),
    (None, "http://b.example/", "y"),
]


def test_archive_round_trip(spark):
    path = new_work_dir(spark, "warc")
    archive_pages(spark.createDataFrame(PAGES, "page_id long, url string, html string"), path)
    found = {x[0]: tuple(x[1:]) for x in archived_pages(spark, path).collect()}
    refers = {1: 2, 6: 7}
    for page, _, html in PAGES:
        html = (html or "").encode()
        kind = "revisit" if page in refers else "response"
        assert found[page] == (len(html), hashlib.sha1(html).hexdigest(), kind, refers.get(page))
    read = spark.read.format("warc").option("payload", "false").load(path)
    assert read.where("record_type = 'revisit'").count() == 2
    assert read.where("payload is not null").count() == 0


def test_empty_tables(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    path = new_work_dir(spark, "warc")
    archive_pages(pages, path)
    assert archived_pages(spark, path).collect() == []
    assert extract_main_text(pages).collect() == []
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []


def test_bodies_are_not_read_when_payloads_are_not_wanted():
    http = b"HTTP/1.1 200 OK\r\nContent-Length: 9000\r\n\r\n"
    record = b"WARC/1.1\r\nWARC-Type: response\r\nContent-Type: application/http\r\nContent-Length: %d\r\n\r\n" % (len(http) + 9000)
    stream = io.BytesIO((record + http + b"x" * 9000 + b"\r\n\r\n") * 2)
    seen, read = [], stream.read
    stream.read = lambda n=-1: seen.append(n) or read(n)
    assert [(n, body) for _, n, body in read_records(stream, payload=False)] == [(9000, None)] * 2
    assert not seen
    stream.seek(0)
    assert [len(body) for *_, body in read_records(stream)] == [9000] * 2


def test_unwanted_records_are_skipped_in_compressed_files():
    record = lambda kind, body: f"WARC/1.1\r\nWARC-Type: {kind}\r\nContent-Length: {len(body)}\r\n\r\n{body}\r\n\r\n".encode()
    packed = b"".join(gzip.compress(record(k, b)) for k, b in [("warcinfo", "a: b"), ("resource", "text"), ("metadata", "c")])
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(packed)))
    found = list(read_records(stream, lambda headers: headers["warc-type"] == "resource"))
    assert [(n, body) for _, n, body in found] == [(4, b"text")]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<title>t</title><nav>menu</nav><article><h1>A &amp; b</h1><p>one<br>two\n three<p>four</article><footer>f</footer>", "A & b\none two three\nfour"),
        ('<article><p>text</p><div class="comments"><p>said</p></div></article><article class="comment">no</article>', "text"),
        ('<div class="sidebar-left">s</div><div id=main><p>Long enough text</p></div><form>f</form><script>if (a<b) "</p>"</script>', "Long enough text"),
        ("<article><p>1 < 2 <b>bold</b></p><p>cut off <a href='x", "1 < 2 bold\ncut off"),
        ('<article><div class="elementor-widget-container"><p>one</p></div><div class="elementor-widget-container"><p>two</p></div></article>', "one\ntwo"),
        ('<div class="content-area has-sidebar"><p>text</p></div><div class="left-sidebar"><p>side</p></div>', "text"),
        ('<article><div class="header-fixed"><p>all of the text</p></div><div class="related-posts"><p>more</p></div></article>', "all of the text"),
        ('<article><p>text</p><div id="comments"><p>more words than the article has</p></div></article>', "text"),
        *(
            (f'<body><div id="main"><p>short text</p></div><div class="{name}"><p>words that are longer than the article</p></div></body>', "short text")
            for name in ("post-comments", "reader-comments", "user-comments", "comments-wrapper", "ad", "ad-slot-2", "top-advert")
        ),
        ('<div class="no-ads has-comments"><p>text</p></div>', "text"),
        ("", ""),
    ],
)
def test_main_text(html, text):
    assert main_text(html, None) == text


def test_memory_does_not_grow_with_the_square_of_depth():
    deep = '<div class="widget">' * 20_000 + "<p>text</p>"
    tracemalloc.start()
    assert main_text(deep, None) == "text"
    assert tracemalloc.get_traced_memory()[1] < 50 << 20
    tracemalloc.stop()


def test_pages_of_a_host_agree(spark):
    usual = '<div class="post-{}"><p>{}</p></div><div class="box"><p>{}</p></div>'
    pages = [(k, f"http://h.example/{k}", usual.format(k, "a long article text " * 5, "box")) for k in range(5)]
    pages += [(9, "http://h.example/9", usual.format(9, "short", "a box that is longer than its article")), (10, None, None)]
    found = {x.page_id: x.text for x in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found[9] == "short" and found[10] == ""


def test_articles_in_several_elements_stay_whole(spark):
    split = '<div class="content"><h1>Title {0}</h1><div class="intro"><p>{1}</p></div><div class="text"><p>{2}</p><ul><li>{2}</li><li>{2}</li></ul></div></div><div class="box"><p>box</p></div>'
    pages = [(k, f"http://s.example/{k}", split.format(k, "an intro " * 9, "a longer text " * 9)) for k in range(3)]
    found = extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    text = ("a longer text " * 9).strip()
    assert {x.page_id: x.text for x in found} == {k: "\n".join([f"Title {k}", ("an intro " * 9).strip(), text, text, text]) for k in range(3)}


def test_vector_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 20)
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(12, 8))
    rows = [(int(k), (centres[k % 12] + draw.normal(size=8) * 0.25).tolist()) for k in range(200)]
    rows += [(300 + k, rows[0][1]) for k in range(30)] + [(400, (np.array(rows[1][1]) * 1e200).tolist())]
    odd = [(500, None), (501, []), (502, [0.0] * 8), (503, [float("nan")] * 8), (504, [None] * 8), (505, [1.0])]
    found = {x[0]: tuple(x[1:]) for x in vectors.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    ids, x = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    x /= np.abs(x).max(axis=1, keepdims=True)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.95
    component = ids.copy()
    for _ in ids:
        component = np.where(near, component[None], ids.max()).min(axis=1)
    for i, n, c in zip(ids.tolist(), (near.sum(axis=1) - 1).tolist(), component.tolist(), strict=True):
        assert found[i] == (n, c, i == c)
    assert all(found[i] == (0, i, True) for i, _ in odd)
